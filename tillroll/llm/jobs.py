"""The text operations applied to a folder of tables, ``(spark, source_dir) -> DataFrame``.

``source_dir`` holds documents.parquet (doc_id, text, lang, source),
labels.parquet (doc_id, quality, toxic) and embeddings.parquet (vec_id,
embedding). Every job reads its whole table and is lazy after the steps it has
to write for itself. Encoding takes its vocabulary from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    jaccard,
    licenses,
    line_quality,
    mixing,
    neighbours,
    pieces,
    rules,
    secrets,
    sharding,
    suffixes,
    toxicity,
    whitening,
)
from tillroll.llm.labelled import fold
from tillroll.llm.lineage import checkpointed
from tillroll.session import new_work_dir


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def _labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/labels.parquet")


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's rule measurements, failure bits and the current policy's verdict."""
    judged = rules.ledger(_documents(spark, source_dir).select("doc_id", "text"))
    return judged.select(
        "doc_id",
        *(F.col(f"ledger.{name}").alias(name) for name in rules.MEASUREMENTS),
        F.col("ledger.failed").alias("failed_rules"),
        (~rules.passes("base")).alias("base_failed"),
        rules.passes("v2").alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies and number of links: 3-word shingles, similarity 0.9 or more."""
    return jaccard.near_duplicates(_documents(spark, source_dir), width=3, percent=90, count_links=True)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mixed = mixing.mix_sources(_documents(spark, source_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def repeats_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's size, removed bytes and digest after repeated 400-byte strings are cut out."""
    cut = suffixes.remove_repeats(_documents(spark, source_dir), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's chance of being toxic, learned from four fifths of the labelled ones."""
    docs, held_out = _documents(spark, source_dir), fold(5) == 0
    model = toxicity.fit(docs, _labels(spark, source_dir).where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def line_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's chance of being of good quality, learned from two thirds of the labelled ones."""
    docs, held_out = _documents(spark, source_dir), fold(3) == 1
    model = line_quality.fit(docs, _labels(spark, source_dir).where(~held_out))
    return line_quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's licence notices, by paragraph, with their families."""
    docs = _documents(spark, source_dir)
    found = licenses.find_licences(docs, licenses.fit(docs))
    return found.select("doc_id", F.size("notices").alias("n_notices"), "notices")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's secrets: counts and a digest of the fixed patterns' matches, and all spans as kind:start:end."""
    docs = _documents(spark, source_dir)
    found = secrets.find_secrets(docs, secrets.fit(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.expr(f"size(filter(found, x -> x.kind = '{kind}'))").cast("bigint").alias(f"n_{kind}") for kind in secrets.KINDS]
    fixed = F.filter("found", lambda x: x["kind"] != "tagged")
    return found.select("doc_id", *counts, F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def encoded_documents(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as piece ids, with the scores and pieces of its next best segmentations."""
    vocabulary = pieces.load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = pieces.encode(_documents(spark, source_dir), vocabulary)
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "scores", "others")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_shards(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and its place there; the slot map behind it is written as version 1."""
    rows = checkpointed(sharding.records(_documents(spark, source_dir)))
    sizes = {slot: size for slot, (size, _) in sharding.slot_loads(rows).items()}
    maps = sharding.SlotMaps(spark, new_work_dir(spark, "slot-maps"))
    maps.write(sharding.assign(sizes, shards))
    return sharding.positions(rows, maps.read()).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's first four whitened components."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    fitted = whitening.fit_list(vectors)
    model = whitening.fit(fitted)
    return whitening.whiten(vectors, model).select(
        "vec_id",
        "component",
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(whitening.identity_error(fitted, model)).alias("identity_error"),
    )
