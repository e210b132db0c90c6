"""Writing the two JSON report documents and reading them back.

A report folder holds one JSON document as its single part file. The
document is built as a one-row DataFrame (at most ten pairs, or five
sentences), so the only data on the Spark driver is that one document.
Writing with mode ``overwrite`` replaces only the report folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.report_shapes import PAIR_REPORT, SUMMARY_REPORT, as_list, as_object, parse_document, shape_ok

JSON_OPTIONS = {"pretty": "true", "ignoreNullFields": "false"}


def pair_document(top: DataFrame) -> DataFrame:
    """One row, column ``document``: ``{"1": {flight_1, flight_2, common_origin}, ...}`` ordered by rank."""
    entry = F.struct(
        F.col("rank").alias("rank"),
        F.struct("flight_1", "flight_2", F.col("common_origin").cast("long").alias("common_origin")).alias("v"),
    )
    entries = F.array_sort(F.collect_list(entry))
    as_map = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["rank"].cast("string"), e["v"])))
    return top.agg(F.to_json(as_map, JSON_OPTIONS).alias("document"))


def summary_document(sentences: DataFrame) -> DataFrame:
    """One row, column ``document``: ``[{"q1": ...}, ..., {"q5": ...}]`` in question order."""
    entries = F.array_sort(F.collect_list(F.struct("question", "answer")))
    as_list_of_maps = F.transform(entries, lambda e: F.create_map(e["question"], e["answer"]))
    return sentences.agg(F.to_json(as_list_of_maps, JSON_OPTIONS).alias("document"))


def write_document(document: DataFrame, folder: str) -> None:
    """Replace ``folder`` with one part file holding the document text."""
    document.select("document").coalesce(1).write.mode("overwrite").option("lineSep", "\n").text(folder)


def write_document_text(spark: SparkSession, text: str, folder: str) -> None:
    write_document(spark.createDataFrame([(text,)], "document string"), folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every part file of a report folder as ``(path, content)``; an absent folder gives no rows."""
    try:
        files = spark.read.text(f"{folder.rstrip('/')}/part-*", wholetext=True)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], "path string, content string")
        raise
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def pair_rows(docs: DataFrame) -> DataFrame:
    """Rows ``rank, flight_1, flight_2, common_origin`` of pair documents with the right shape."""
    parsed = docs.select(parse_document(F.col("content")).alias("doc"))
    valid = parsed.where(shape_ok(F.lit(PAIR_REPORT), F.col("doc")))
    return valid.select(F.explode(as_object(F.col("doc"))).alias("key", "v")).select(
        F.col("key").cast("int").alias("rank"),
        F.variant_get("v", "$.flight_1", "string").alias("flight_1"),
        F.variant_get("v", "$.flight_2", "string").alias("flight_2"),
        F.variant_get("v", "$.common_origin", "bigint").alias("common_origin"),
    )


def summary_rows(docs: DataFrame) -> DataFrame:
    """Rows ``question, answer`` of summary documents with the right shape."""
    parsed = docs.select(parse_document(F.col("content")).alias("doc"))
    valid = parsed.where(shape_ok(F.lit(SUMMARY_REPORT), F.col("doc")))
    return valid.select(F.posexplode(as_list(F.col("doc"))).alias("i", "v")).select(
        F.concat(F.lit("q"), (F.col("i") + 1).cast("string")).alias("question"),
        F.variant_get(F.get(F.map_values(as_object(F.col("v"))), F.lit(0)), "$", "string").alias("answer"),
    )
