"""Loading raw flight files into typed tables, with quarantine for bad input.

Each load is a single pass: the output is written once, partitioned by the
quarantine flag, so the clean table is ``<out>/quarantined=false`` (or
``flag_error=false``) and the quarantine table is the ``=true`` folder, and
no input is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators.clean import clean_legs, unusable_rows
from flightlens.operators.reconcile import line_departures, reconcile_departures
from flightlens.session import scratch_path
from flightlens.sources.csv import FLIGHT_COLUMNS, normalize_flights, read_flights_csv
from flightlens.sources.lines import parse_flight_lines
from flightlens.sources.tables import read_table

LINE_COLUMNS = ("line", "flight_date", "airline", "origin", "quarantined", "reason")


def ingest_flight_lines(lines: DataFrame, out_path: str) -> DataFrame:
    """Parse text lines and write them to ``out_path``: kept lines and quarantined ones apart.

    Returns every written row, read back: one per input line.
    """
    parse_flight_lines(lines).write.mode("overwrite").partitionBy("quarantined").parquet(out_path)
    return read_ingested_lines(lines.sparkSession, out_path)


def read_ingested_lines(spark: SparkSession, out_path: str) -> DataFrame:
    written = spark.read.parquet(out_path)
    return written.withColumn("quarantined", F.col("quarantined").cast("boolean")).select(*LINE_COLUMNS)


def parsed_lines_table(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).where("quarantined = false").drop("quarantined")


def quarantined_lines_table(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).where("quarantined = true").drop("quarantined")


def ingest_flight_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load CSV extracts by column name into the canonical typed table at ``out_path``.

    Rows whose flags are unreadable land under ``flag_error=true`` (the
    quarantine); the rest under ``flag_error=false``. Returns all rows read back.
    """
    typed = normalize_flights(read_flights_csv(spark, csv_path))
    typed.write.mode("overwrite").partitionBy("flag_error").parquet(out_path)
    written = spark.read.parquet(out_path)
    return written.withColumn("flag_error", F.col("flag_error").cast("boolean")).select(*FLIGHT_COLUMNS, "flag_error")


def flight_table(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).where("flag_error = false").drop("flag_error")


def flag_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).where("flag_error = true").drop("flag_error")


def flight_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored flight lines into a fresh output folder and return all rows."""
    return ingest_flight_lines(read_table(spark, data_dir, "flight_lines"), scratch_path(spark, "flight-lines"))


def write_clean_flights(flights: DataFrame, out_path: str) -> DataFrame:
    """Write the clean flight table to ``<out_path>/clean`` and unusable rows to ``<out_path>/quarantine``.

    Returns the clean table, read back.
    """
    unusable_rows(flights).write.parquet(f"{out_path}/quarantine")
    clean_legs(flights).write.parquet(f"{out_path}/clean")
    return flights.sparkSession.read.parquet(f"{out_path}/clean")


def clean_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stored flight table into a fresh output folder."""
    return write_clean_flights(read_table(spark, data_dir, "flight_records"), scratch_path(spark, "clean-flights"))


def reconcile_inputs(lines: DataFrame, flights: DataFrame, quarantine_path: str) -> DataFrame:
    """Compare the text lines with the flight table; lines without a departure go to ``quarantine_path``."""
    departures = line_departures(lines)
    departures.where("reason is not null").select("line", "reason").write.parquet(quarantine_path)
    return reconcile_departures(departures, flights)


def flight_inputs_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored lines with the stored flight table; quarantined lines go to a fresh folder."""
    lines, flights = (read_table(spark, data_dir, name) for name in ("flight_lines", "flight_records"))
    return reconcile_inputs(lines, flights, scratch_path(spark, "unread-lines"))
