"""Documents with their labels, for fitting models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.filters import key_filter, passes


def fold(parts: int) -> Column:
    """The part from 0 to ``parts`` - 1 that a doc_id falls in; null counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """Text and ``label`` of at most ``size`` labelled documents, picked by a hash of doc_id."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "label").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def all_labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Text and ``label`` of every labelled document; other texts are left out before the shuffle."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).alias("label"))
    bits = key_filter(known.select("doc_id"))

    def chosen(batches):
        for batch in batches:
            yield batch.filter(pa.array(passes(bits, batch.column(0).to_numpy())))

    texts = docs.where("doc_id IS NOT NULL").selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    return texts.mapInArrow(chosen, "doc_id long, text string").join(known, "doc_id").select("text", "label")
