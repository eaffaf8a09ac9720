"""From raw documents to training input, in five stages.

Documents that fail the quality rules go, one document of each group of near
copies stays, secrets are masked, sources are mixed to their target shares,
and what is left is encoded. Each stage is a function of (spark, docs,
source_dir); ``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import jaccard, mixing, pieces, rules, secrets
from tillroll.session import new_work_dir


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id and text, and the whole row beside them, so that no column of ``docs`` meets one that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return rules.ledger(_packed(docs)).where(rules.passes("v2")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies.

    Rows that share a doc_id and text count once; rows without doc_id stay.
    """
    groups = jaccard.near_duplicates(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    once = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("text")
    kept = _packed(docs).join(first, "doc_id", "left_semi").withColumn("place", F.row_number().over(once)).where("place = 1")
    return kept.select("row.*").unionByName(docs.where("doc_id IS NULL"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    masked = secrets.mask_secrets(docs, secrets.fit(docs))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of every document, by the vocabulary in the folder TOKENIZER_DIR."""
    return pieces.encode(docs, pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to documents.parquet in ``source_dir``; returns the encoded documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
