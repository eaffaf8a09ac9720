"""Small building blocks shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unique_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop exact repeated rows, keeping ``columns`` (all columns if none given).

    The shop exports repeat some rows verbatim; a reload would hold them
    twice, so every business figure counts each distinct row once. In the
    order, line and payment exports, rows that share the key are copies of
    one another, so removing repeats of the columns a query reads (its key
    among them) removes exactly the repeated rows, and the shuffle carries
    only those columns. Spark plans this as a partial aggregate before the
    shuffle, so repeats within a task are dropped before they are sent.
    """
    return (df.select(*columns) if columns else df).distinct()


def unique_rows_by(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Like :func:`unique_rows`, with the rows dealt to tasks by ``key``, one of ``columns``.

    For tables whose keys hardly repeat: a join or aggregate by ``key`` needs
    no second shuffle, and no task collects rows before the first one. The
    number of tasks is fixed, so they stay small while a table grows.
    """
    rows = df.select(*columns) if columns else df
    return rows.repartition(default_buckets(df), key).distinct()


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order_cols``, numbered 1..k.

    ``order_cols`` must end in a unique key so the ranking is deterministic.
    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each task sends at most ``k`` rows per group and a
    group holding a third of the data does not land whole on one task.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) <= k)
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def ordered_ranges(df: DataFrame, order_cols, buckets: int) -> DataFrame:
    """Split rows into contiguous key ranges, tagged and numbered inside each range.

    Adds ``_bucket`` (0 holds the smallest keys) and ``_pos`` (1-based position
    inside the range in ``order_cols`` order). ``repartitionByRange`` samples
    the keys to pick balanced boundaries, so every range holds a similar
    number of rows whatever the key distribution. Within a sorted partition,
    ``monotonically_increasing_id`` counts rows in order (its low 33 bits are
    the row's index in the partition), so no further shuffle is needed.

    The result is checkpointed to the session's checkpoint folder: the range
    boundaries come from a sample, and every later use of the ranges must see
    the same boundaries, including after a lost executor.
    """
    from tillroll.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(buckets, *order_cols).sortWithinPartitions(*order_cols)
    index_in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    tagged = ranged.withColumn("_bucket", F.spark_partition_id()).withColumn("_pos", index_in_partition + 1)
    return tagged.checkpoint(eager=True)


def default_buckets(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
