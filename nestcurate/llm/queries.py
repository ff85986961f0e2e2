"""The text operators applied to whole tables, each as ``query(spark, tables_dir)``."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcurate.llm import (
    archives,
    decontamination,
    line_chunks,
    merkle,
    mixing,
    page_text,
    personal_data,
    quality,
    ranking,
    secrets,
    sharding,
    simhash,
    toxicity,
)
from nestcurate.sources.tables import fresh_dir, load

SHARDS = 24
TOXIC_SCORE = 0.3
BENCHMARK_WINDOW = 10
SHINGLE_WORDS = 4
FINGERPRINT_BITS = 4
#: Below 1, large sources, languages and topics give way to small ones.
MIX_EXPONENT = 0.7
#: Tokens of the mix as a share of all tokens.
MIX_KEEP = 0.7
#: Documents listed per search.
LISTED = 10
#: Pages come without the time of their capture; archives need one.
CAPTURED = "2024-01-01T00:00:00Z"


def shard_key():
    return sharding.sort_key(F.col("doc_id"), F.col("text"))


def shard_size():
    """Bytes of a stored document: its text and an eight-byte id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in shards of nearly equal bytes, with their place in the shard."""
    docs = load(spark, tables_dir, "documents").select(
        "doc_id", shard_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        shard_key().alias("key"))
    sharded = sharding.histogram_shards(docs, F.col("key"), F.col("size"), SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurs verbatim in benchmark items, and in which."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.verbatim_matches(docs, "text", load(spark, tables_dir, "benchmark"), BENCHMARK_WINDOW)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc.doc_id",
        decontamination.word_count(F.col("doc.text")).cast("long").alias("n_words"),
        decontamination.words_hit(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["length"])), F.lit(0)).alias("longest_match"),
        "matches",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of all ids is held out of training."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labels = load(spark, tables_dir, "labels").where(~held_out)
    weights = toxicity.toxicity_model(docs, labels)
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         toxicity.toxicity_score(weights, F.col("text"), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash and the near-duplicate group of every document."""
    docs = load(spark, tables_dir, "documents")
    simhash.shared_dir(spark)
    prints = docs.select("doc_id", simhash.fingerprint(F.col("text"), SHINGLE_WORDS).alias("fp")).checkpoint()
    return simhash.near_duplicates(prints, FINGERPRINT_BITS).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def calibrated_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's cell, calibration factor and sampling probability, and how often it is in the mix."""
    mixed = mixing.mix_corpus(load(spark, tables_dir, "documents"), MIX_EXPONENT, MIX_KEEP)
    return mixed.select("doc.doc_id", "source", "lang", "topic", "tokens", "factor", "probability", "selected", "copies")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document; a document is a repository, and its source the owner."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "source")
    found = secrets.find_secrets(docs, "text", F.col("doc_id"), F.col("source"))
    return secrets.secret_report(found).select("doc.doc_id", F.col("*")).drop("doc")


def personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail addresses, IP addresses, card and phone numbers in every document, and likely further ones."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, "text")
    return personal_data.personal_data_report(found).select("doc.doc_id", F.col("*")).drop("doc")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that already stand in another one."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return line_chunks.dedupe_chunks(docs, "doc_id", "text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = load(spark, tables_dir, "documents")
    forest = quality.quality_model(docs, load(spark, tables_dir, "labels"))
    return docs.select("doc_id", quality.quality_verdict(forest, F.col("text"), spark).alias("q")).select("doc_id", "q.*")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = load(spark, tables_dir, "pages")
    text = page_text.main_text(page_text.page_model(pages), F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle leaf, roots and proof of every document, and whether an altered copy of a third of them is noticed."""
    docs = load(spark, tables_dir, "documents")

    def leaf(text):
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), F.when(altered, leaf(lowered)).alias("altered"))
    found = merkle.manifest(rows, F.col("leaf"), F.col("lang"), F.col("doc_id"))
    return found.select(
        "row.doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"),
        merkle.folded(F.coalesce("row.altered", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page's record as read back from the WARC archives it was written to."""
    folder = fresh_dir(spark, "warc")
    pages = load(spark, tables_dir, "pages")
    archives.write_archives(pages, folder, F.col("page_id"), F.col("url"), F.col("html"), CAPTURED)
    return archives.read_archives(spark, folder, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "intact")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are lexically closest to each benchmark item."""
    return ranking.top_documents(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"), LISTED)
