"""From raw documents to tokens: drop poor text, near copies and benchmark leaks, then tokenise.

``run`` applies the stages to the documents of a folder. Each stage is a
function of (spark, docs, folder) over what the one before it kept, and its
result is written before the next one reads it, so a lost executor costs no
more than the stage at work. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightplan.llm import byte_pairs, decontaminate, quality, similar_sets
from lightplan.llm.cluster import stored
from lightplan.llm.queries import LEAST_QUALITY, quality_model, table, vocabulary


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is rejected; only the ids of rejects travel."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = quality.score_quality(docs, "doc_id", "text", quality_model(docs, table(spark, folder, "labels")))
    return without(docs, scores.where(F.col("score") < LEAST_QUALITY))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the least id."""
    groups = similar_sets.similar_sets(docs, "doc_id", "text", width=5, percent=80)
    return without(docs, groups.where("component_id != doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, decontaminate.find_items(docs, "doc_id", "text", table(spark, folder, "benchmark"), "item_id", "text"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a digest of what they decode to."""
    coded = byte_pairs.encode_texts(docs, "doc_id", "text", vocabulary("byte_bpe_multi_50k.tiktoken"), decoded=True)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("good text", keep_good_text),
    ("one of similar", keep_one_of_similar),
    ("no benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents that pass every stage."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
