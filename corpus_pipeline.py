"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, is written as Parquet and read again,
so no plan grows long. A run with a work folder of its own can be started again:
it goes on after the last stage that was finished there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import lines, mixing, near_dedup, packing, quality
from flightlens.llm.queries import word_tokenizer
from flightlens.session import scratch_path, write_once
from flightlens.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that break a quality rule."""
    return quality.keep_good_documents(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes the lines that ten or more documents share out of all of them."""
    cleaned = lines.drop_common_lines(docs).select("doc.*")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of small sources until every source has its target weight, and stores all in mixed order."""
    return mixing.mix_sources(docs).repartitionByRange("place").sortWithinPartitions("place").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document in sequences of 4,096 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs, word_tokenizer()))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_common_lines),
    ("near-duplicate documents", remove_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces.

    Stages are kept in ``work_dir``, by default a new folder. Those that an earlier
    run finished there are read, not repeated.
    """
    work_dir = work_dir or scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{work_dir}/{number}-{name.replace(' ', '-')}"
        write_once(spark, path, lambda new: stage(spark, docs, data_dir).write.parquet(new))
        docs = spark.read.parquet(path)
    return docs
