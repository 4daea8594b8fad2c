"""Queries that run the text operators with production settings on a folder of Parquet datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha1, sha2, size

from pedalhouse.llm import (
    decontamination,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    suffix_dedup,
    warc,
)
from pedalhouse.llm.corpus import read_table
from pedalhouse.llm.tokenizer import Tokenizer
from pedalhouse.llm.warc_records import RESPONSE
from pedalhouse.storage import materialize, create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def dedupe_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of repeated 200-byte substrings and return per-document stats."""
    return suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def dedupe_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and return per-document stats."""
    docs = read_table(spark, data_dir, "documents")
    return substring_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with one of five folds held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    held_out = coalesce(fold == 0, lit(True))
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.train_classifier(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def pack_token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into token sequences and read them back from the written shards."""
    folder = create_scratch_folder(spark, "packed")
    packing.pack_documents(
        read_table(spark, data_dir, "documents"), folder, Tokenizer()
    )
    return packing.read_sequences(spark, folder)


def vote_on_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals, rule votes and resulting filter decision."""
    return quality_rules.assess_quality(read_table(spark, data_dir, "documents"))


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives and read back each record with its payload size and digest.

    Both are computed from the bytes read back; revisit records use their original response's bytes.
    """
    folder = create_scratch_folder(spark, "warc")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    metrics = {
        "payload_bytes": length("payload").cast("long"),
        "read_digest": sha1("payload"),
    }
    records = (
        warc.read_records(index, folder).withColumns(metrics).drop("payload", "url")
    )
    records = materialize(records, "records")
    payloads = (
        records.filter(col("record_type") == RESPONSE)
        .select(col("read_digest").alias("payload_digest"), "payload_bytes")
        .distinct()
    )
    return (
        records.drop("payload_bytes")
        .join(materialize(payloads, "payloads"), "payload_digest", "left")
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def flag_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the matching tiles as evidence."""
    return decontamination.flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
