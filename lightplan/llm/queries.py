"""Each operator applied to its whole table, by name: functions of (spark, folder of tables).

Vocabulary files are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lightplan.llm import (
    byte_pairs, decontaminate, fill_in_middle, filter_audit, html_text, near_vectors, quality, sharding, similar_sets, token_counts,
    token_files, url_filter, warc,
)
from lightplan.llm.cluster import new_folder

# Verdicts on domains and their paths; a rule also holds for subdomains.
ADDRESS_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# From this score on a document counts as good.
LEAST_QUALITY = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(table(spark, folder, "pages"), "page_id", "html")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with few edits."""
    return decontaminate.find_items(table(spark, folder, "documents"), "doc_id", "text", table(spark, folder, "benchmark"), "item_id", "text")


def address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return url_filter.judge_addresses(table(spark, folder, "pages"), "page_id", "url", ADDRESS_RULES)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the bytes decoded from them."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.encode_texts(table(spark, folder, "documents"), "doc_id", "text", path, decoded=True)
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and list their records."""
    files = warc.write_archives(table(spark, folder, "pages"), "page_id", "url", "html", 1000, new_folder(spark, "warc"))
    return warc.read_archives(files, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def written_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's tokens to files, read them back, and list where each document lies with a checksum."""
    docs = table(spark, folder, "documents")
    files = token_files.write_token_files(docs, "doc_id", "text", vocabulary("byte_bpe_50k.json"), 2, new_folder(spark, "tokens"))
    ids = F.col("token_ids")
    return token_files.read_token_files(files).select(F.col("key").alias("doc_id"), "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))


def document_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 2048 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), "doc_id", "text", vocabulary("word_bpe_49k.json"), 2048)


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A model of the labelled documents that are not held out."""
    return quality.fit_quality(docs, labels.where(~held_out(F.col("doc_id"))), "doc_id", "text", "quality")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those that are not held out."""
    docs = table(spark, folder, "documents")
    scores = quality.score_quality(docs, "doc_id", "text", quality_model(docs, table(spark, folder, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_sets.similar_sets(table(spark, folder, "documents"), "doc_id", "text", width=4, percent=85)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of at least 0.93."""
    return near_vectors.near_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", "label", 0.93)


def middle_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text restored from it."""
    tasks = fill_in_middle.fill_in_middle(table(spark, folder, "documents"), "doc_id", "text")
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return tasks.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters do to the documents of each language, in every order of the filters."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), "doc_id", "text", "lang", table(spark, folder, "labels"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in random order to 24 shards of equal length, and list where each one lies."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    written = sharding.write_shards(docs, "doc_id", "text", 24, new_folder(spark, "shards"))
    return written.select(
        "doc_id", sharding.record_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
