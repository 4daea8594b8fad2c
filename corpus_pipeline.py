"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the Parquet dataset directory. Every stage except the last preserves the input schema
and row values. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pedalhouse.llm import decontamination, mixing, packing, quality_rules, simhash
from pedalhouse.llm.corpus import read_table, stored
from pedalhouse.llm.queries import SOURCE_WEIGHTS
from pedalhouse.llm.tokenizer import Tokenizer
from pedalhouse.storage import create_unique_folder, release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, very short or rejected by a weighted vote of quality rules."""
    return quality_rules.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster (nulls last)."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashRule(shingle_words=4, max_distance=4)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table; keep null and empty texts."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share. Repeated rows keep their ids."""
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into persistent shards.

    Return each packed sequence with its output folder.
    """
    folder = create_unique_folder(spark, "packed")
    packing.pack_documents(docs, folder, Tokenizer())
    return packing.read_sequences(spark, folder).withColumn("folder", lit(folder))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_input = docs
        docs = stored(stage(spark, docs, sf_dir), name)
        release(stage_input)
    return docs
