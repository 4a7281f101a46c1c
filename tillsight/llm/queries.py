"""Predefined queries, each applying one operator to a full table in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.batches import to_utf8_bytes
from tillsight.llm.bpe import round_trip
from tillsight.llm.chats import format_chats
from tillsight.llm.decontamination import find_contamination
from tillsight.llm.importance import importance_resample
from tillsight.llm.ngram_model import select_toxic_documents, select_trusted_documents
from tillsight.llm.quality_rules import evaluate_quality
from tillsight.llm.repeats import find_repeats
from tillsight.llm.sharding import HashRing, assign_shards
from tillsight.llm.simhash import near_duplicate_groups
from tillsight.llm.style_tree import extract_main_text
from tillsight.sources.tables import get_table_path

NUM_SHARDS = 24
# Storage overhead per document, in addition to its text.
ID_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shard row counts differ by at most one."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(to_utf8_bytes()).cast("long") + ID_BYTES).alias("size"),
        F.crc32(to_utf8_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(doc_metadata, HashRing(NUM_SHARDS)).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the trusted set and whether it is sampled."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    trusted = select_trusted_documents(docs, labels)
    toxic = select_toxic_documents(docs, labels)
    return importance_resample(docs, trusted, shunned=toxic)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing site boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations for training, excluding any that are a prefix of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate passage statistics and a digest of the remaining text."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_removed") > 0).alias("has_repeats"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents")
    scored = evaluate_quality(
        docs, select_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    )
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return scored.select("doc_id", *base_cols, "kept", "log_ratio")
