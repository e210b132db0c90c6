"""Report folders read straight from a file system: read-back and audit of many runs.

``runs_glob`` names run folders, for example ``gs://bucket/runs/*``; each
holds ``problem1/`` and ``problem2/``. Files are read whole, one row per file,
with their path, size and modification time from the scan's metadata, and then
go through the same latest-file choice and shape checks as stored report
tables. Paths are fully qualified, as Spark reports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.report_shapes import parse_document
from flightlens.operators.reports import audit_latest, latest_report_files, pair_entries, summary_entries

FILE_SCHEMA = "generation bigint, path string, size_bytes bigint, updated_at timestamp, content string"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with scheme and authority, as Spark's file metadata spells it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()


def report_files_on_disk(spark: SparkSession, runs_glob: str) -> DataFrame:
    """Every non-empty file under the report folders of the matching runs; none when nothing matches."""
    pattern = f"{runs_glob.rstrip('/')}/{{problem1,problem2}}/*"
    try:
        files = spark.read.text(pattern, wholetext=True)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], FILE_SCHEMA)
        raise
    return files.select(
        F.lit(None).cast("bigint").alias("generation"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("updated_at"),
        F.col("value").alias("content"),
    )


def audit_report_folders(spark: SparkSession, base_paths: list[str], runs_glob: str) -> DataFrame:
    """ok / missing / invalid for both reports of each expected run folder, and whether the run succeeded."""
    expected = spark.createDataFrame([(qualified(spark, p),) for p in base_paths], "base_path string").select(
        "base_path", F.explode(F.array(F.lit("problem1"), F.lit("problem2"))).alias("report")
    )
    latest = latest_report_files(report_files_on_disk(spark, runs_glob))
    return audit_latest(expected, latest).select("base_path", "report", "state", "run_ok")


def read_run_reports(spark: SparkSession, runs_glob: str) -> DataFrame:
    """Rows of every readable pair and summary report of every matching run folder."""
    latest = latest_report_files(report_files_on_disk(spark, runs_glob))
    runs = latest.select("base_path").distinct().select(
        "base_path", F.explode(F.array(F.lit("problem1"), F.lit("problem2"))).alias("report")
    )
    audited = audit_latest(runs, latest).where(F.col("state") == F.lit("ok"))

    docs = audited.select("base_path", "report", parse_document(F.col("content")).alias("doc"))
    pairs = pair_entries(docs).withColumn("answer", F.lit(None).cast("string"))
    answers = summary_entries(docs).select(
        "base_path",
        "report",
        "key",
        F.lit(None).cast("string").alias("flight_1"),
        F.lit(None).cast("string").alias("flight_2"),
        F.lit(None).cast("long").alias("common_origin"),
        "answer",
    )
    return pairs.unionByName(answers)
