"""Jobs that write the pair and summary reports and the end-to-end analysis run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import cooccurrence as co
from flightlens.operators.summary import summary_answers, summary_sentences
from flightlens.plans.documents import (
    pair_document,
    pair_rows,
    read_documents,
    summary_document,
    summary_rows,
    write_document,
    write_document_text,
)
from flightlens.session import scratch_path
from flightlens.sources.csv import normalize_flights, read_flights_csv
from flightlens.sources.lines import LINE, line_triples, read_flight_lines, require_well_formed
from flightlens.sources.tables import read_table

TEXT_INPUT = "flights_data.txt"
CSV_INPUT = "flights_data.csv"


def write_pair_report(flights: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """Write the top-``k`` pair document of a flight table to ``folder`` and return it read back."""
    write_document(pair_document(co.top_pairs(co.pair_counts(flights), k)), folder)
    return pair_rows(read_documents(flights.sparkSession, folder))


def write_summary_report(flights: DataFrame, folder: str) -> DataFrame:
    """Write the summary document (five sentences, one scan) to ``folder`` and return it read back."""
    write_document(summary_document(summary_sentences(summary_answers(flights))), folder)
    return summary_rows(read_documents(flights.sparkSession, folder))


def run_analysis(spark: SparkSession, base_path: str, k: int = 10) -> DataFrame:
    """Read the text and CSV inputs under ``base_path`` and write ``problem1`` and ``problem2`` there.

    Any blank or short text line fails the run before either report is
    written: both documents are computed first (each is one small row), then
    the two report folders are replaced. Inputs and other paths stay as they
    are. A carriage return at the end of a line belongs to the line break.
    Returns the written documents read back as rows.
    """
    base = base_path.rstrip("/")
    lines = read_flight_lines(spark, f"{base}/{TEXT_INPUT}").withColumn(LINE, F.regexp_replace(LINE, r"\r\z", ""))
    lines = require_well_formed(lines)
    triples = line_triples(lines)
    pairs = co.pair_counts(triples, ("flight_date", "origin"), "airline")
    pair_text = pair_document(co.top_pairs(pairs, k)).first()["document"]
    flights = normalize_flights(read_flights_csv(spark, f"{base}/{CSV_INPUT}"))
    summary_text = summary_document(summary_sentences(summary_answers(flights))).first()["document"]
    write_document_text(spark, pair_text, f"{base}/problem1")
    write_document_text(spark, summary_text, f"{base}/problem2")
    return read_run(spark, base)


def read_run(spark: SparkSession, base_path: str) -> DataFrame:
    """Rows ``report, key, flight_1, flight_2, common_origin, answer`` from a run's two reports."""
    base = base_path.rstrip("/")
    pairs = pair_rows(read_documents(spark, f"{base}/problem1")).select(
        F.lit("problem1").alias("report"),
        F.col("rank").cast("string").alias("key"),
        "flight_1",
        "flight_2",
        "common_origin",
        F.lit(None).cast("string").alias("answer"),
    )
    answers = summary_rows(read_documents(spark, f"{base}/problem2")).select(
        F.lit("problem2").alias("report"),
        F.col("question").alias("key"),
        F.lit(None).cast("string").alias("flight_1"),
        F.lit(None).cast("string").alias("flight_2"),
        F.lit(None).cast("long").alias("common_origin"),
        "answer",
    )
    return pairs.unionByName(answers)


def pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair report of the stored flight table, written to a fresh folder and read back."""
    folder = scratch_path(spark, "pair-report")
    return write_pair_report(read_table(spark, data_dir, "flight_records"), folder)


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary report of the stored flight table, written to a fresh folder and read back."""
    folder = scratch_path(spark, "summary-report")
    return write_summary_report(read_table(spark, data_dir, "flight_records"), folder)
