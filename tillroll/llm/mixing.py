"""Mix sources to target shares by weighted sampling without replacement.

Each document gets an exponential key divided by its quality weight
(Efraimidis and Spirakis): taking the smallest keys draws documents with
probability in proportion to weight. A source whose target exceeds its size is
first taken whole as often as it fits; the rest is drawn by key until the
remaining budget of words is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.lineage import checkpointed
from tillroll.llm.text import word_array

# Cells per source for the prefix sums: one task sums one cell, so a source
# with a third of all rows is still spread over many tasks.
CELLS = 1024
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source (columns source, source_size: one row each).

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share the
    total size. A target stops at ``max_epochs`` times its source's size; what
    is cut off is shared again by weight among the others until none is above.
    Only the row-per-source table passes through this step. The final level
    (target per weight) is found by trying each source's own ratio as the
    point where capping stops, so no loop is needed.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    by_ratio = Window.orderBy("ratio", F.col("source").isNull(), F.col("source").cast("binary"))
    ranked = sizes.withColumn("share", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))
    capped = ranked.withColumn("ratio", max_epochs * F.col("source_size") / F.col("share"))
    everything = Window.partitionBy()
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    # Level if every source with a smaller ratio is capped and the others are not.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(max_epochs * F.col("source_size")).over(before), F.lit(0))) / (
        F.sum("share").over(everything) - F.coalesce(F.sum("share").over(before), F.lit(0.0))
    )
    fits = capped.withColumn("level", level).withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
    target = F.least(F.col("level") * F.col("share"), F.lit(max_epochs) * F.col("source_size")).cast("double")
    return fits.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def quality_weight(words: Column) -> Column:
    """A document's sampling weight, 0.1 to 1: its share of distinct words, so repetitive texts are drawn last."""
    share = F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1))
    return F.greatest(F.lit(0.1), share)


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with a column ``draw``: size, cell, and the sort key within the source."""
    uniform = F.expr(f"(shiftrightunsigned(xxhash64({int(seed)}, doc_id, text), 11) + 1) / 9007199254740993D")

    def drawn(words: Column) -> Column:
        key = -F.log(uniform) / quality_weight(words)
        return F.struct(F.size(words).cast("bigint").alias("size"), key.alias("key"))

    def placed(x: Column) -> Column:
        return F.struct(
            x["size"].alias("size"),
            # Keys lie mostly below 10; the map to cells only has to keep their order.
            F.floor((1 - F.exp(-x["key"] / 2)) * CELLS).cast("int").alias("cell"),
            F.struct(x["key"].alias("key"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")).alias("place"),
        )

    once = F.transform(F.array(word_array(F.col("text"))), drawn)
    return docs.withColumn("draw", F.transform(once, placed)[0])


def _cutoffs(rows: DataFrame, max_epochs: int) -> DataFrame:
    """Per source: its size, target, complete epochs, and the last document of the fractional one."""
    cells = rows.groupBy("source", "draw.cell").agg(F.sum("draw.size").alias("cell_size"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), max_epochs)
    targets = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("earlier", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)))
    edge = (
        cells.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where("earlier <= budget")
        .groupBy("source", "source_size", "target", "epochs", "budget")
        .agg(F.max("cell").alias("cell"), F.max_by("earlier", "cell").alias("earlier"))
    )
    # Only the cell that the budget ends in is put in order.
    inside = rows.select(F.col("source").alias("of"), "draw").join(
        edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("draw.cell") == F.col("cell"))
    )
    upto = Window.partitionBy("of").orderBy("draw.place").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("earlier") + F.sum("draw.size").over(upto) - F.col("draw.size") / 2
    return (
        inside.withColumn("middle", middle)
        .groupBy("source", "source_size", "target", "epochs", "cell")
        .agg(F.max(F.when(F.col("middle") <= F.col("budget"), F.col("draw.place"))).alias("last"))
    )


def mix_sources(docs: DataFrame, seed: int = 17, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``docs`` with size, source_size, target and taken: the words the mix takes, repeats counted.

    Reads doc_id, source and text; other columns pass through, and columns
    named like the four are replaced. The draw depends on the seed, doc_id and
    text only, so reruns agree, and equal rows are taken together. A document
    is taken whole or not at all in each epoch; the last one of a source's
    fractional epoch is taken if at least half of it fits the budget. Null and
    empty texts have size 0 and are taken with 0 words; a null source is a
    source of its own; an empty table gives an empty result.
    """
    docs = docs.drop("size", "source_size", "target", "taken", "draw")
    rows = checkpointed(_measured(docs.select("doc_id", "source", "text"), seed).select("source", "draw"))
    cut = checkpointed(_cutoffs(rows, max_epochs))
    # One row per source, so far below this bound that the texts need no shuffle.
    cut = F.broadcast(cut) if cut.count() <= 100_000 else cut
    chosen = _measured(docs, seed).alias("d").join(
        cut.withColumnRenamed("source", "of"), F.col("d.source").eqNullSafe(F.col("of")), "left"
    )
    again = (F.col("draw.cell") < F.col("cell")) | ((F.col("draw.cell") == F.col("cell")) & (F.col("draw.place") <= F.col("last")))
    epochs = F.col("epochs") + F.coalesce(again, F.lit(False)).cast("int")
    return chosen.select(
        *(F.col(f"d.`{c}`") for c in docs.columns),
        F.col("draw.size").alias("size"),
        "source_size",
        "target",
        (F.col("draw.size") * epochs).cast("bigint").alias("taken"),
    )


def mixed_documents(docs: DataFrame, seed: int = 17, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with the columns of ``docs``."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    chosen = mix_sources(docs.select("doc_id", "source", "text", whole), seed, max_epochs).where("taken > 0")
    copies = F.explode(F.array_repeat(F.lit(1), (F.col("taken") / F.col("size")).cast("int")))
    return chosen.select("row", copies.alias("copy")).select("row.*")
