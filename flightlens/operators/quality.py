"""Data-quality views of the flight extracts: copies, re-deliveries, gaps, spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.flags import flag_reading, trim_space
from flightlens.functions.times import utc_date
from flightlens.operators.names import plain_name
from flightlens.operators.task_sizes import dealt_by_value
from flightlens.sources.lines import split_fields

LEG_KEY = ("FlightDate", "Airline", "Flight_Number", "Origin", "Dest", "CRSDepTime")


def dedup_rows(flights: DataFrame) -> DataFrame:
    """Distinct rows with ``copies``, the number of times each occurs.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; partial
    aggregation removes copies inside each map task before the shuffle. A large
    table is dealt out first, which bounds the rows that a task holds.
    """
    cols = flights.columns
    return dealt_by_value(flights).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(*cols, "copies")


def latest_legs(flights: DataFrame, key=LEG_KEY) -> DataFrame:
    """One row per flight leg: the latest delivery, with the number of distinct deliveries.

    One grouping on the leg, combined before the shuffle. Only load times are
    gathered per leg, and there are no more of these than loads.
    """
    rest = ("Cancelled", "Diverted", "DepTime", "AirTime", "ingested_at")
    loaded = F.struct("ingested_at")  # a missing load time counts as the earliest
    legs = flights.groupBy(*key).agg(
        F.max_by(F.struct(*rest), loaded).alias("latest"), F.size(F.collect_set(loaded)).cast("long").alias("deliveries")
    )
    return legs.select(*key, *[f"latest.{c}" for c in rest], "deliveries")


def late_rows_by_load_day(flights: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Rows per UTC load day, how many arrived more than ``late_after_days`` after the flight, and the worst lag."""
    lag = F.datediff(F.col("load_date"), F.col("FlightDate"))
    return (
        flights.where(F.col("FlightDate").isNotNull())
        .select(utc_date("ingested_at").alias("load_date"), "FlightDate")
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag > late_after_days).alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def _column_profile(table: DataFrame, name: str, kind: str) -> DataFrame:
    c = F.col(name)
    per_value = table.groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
    v = F.col("v")
    blank = F.coalesce(trim_space(v) == F.lit(""), F.lit(False)) if kind == "string" else F.lit(False)
    nan = F.coalesce(F.isnan(v), F.lit(False)) if kind in ("double", "float") else F.lit(False)
    return per_value.agg(
        F.lit(name).alias("column_name"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("cnt"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("cnt"))), F.lit(0)).cast("long").alias("blanks"),
        F.coalesce(F.sum(F.when(nan, F.col("cnt"))), F.lit(0)).cast("long").alias("nans"),
        F.count(v).cast("long").alias("distinct_values"),
    )


def null_profile(table: DataFrame) -> DataFrame:
    """Per column: total rows, NULLs, blank text, NaN doubles and distinct non-NULL values.

    One small aggregation per column, unioned into one job: each branch reads
    only its own column from the columnar scan and counts rows per distinct
    value in its native type (grouping treats NaN as one value), so the
    table is never widened into one row per cell.
    """
    dtypes = dict(table.dtypes)
    parts = [_column_profile(table, name, dtypes[name]) for name in table.columns]
    return reduce(lambda a, b: a.unionByName(b), parts)


def flag_census(flights: DataFrame, columns=("Cancelled", "Diverted")) -> DataFrame:
    """Every distinct raw text of each flag column, how it reads, and how often it occurs."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    return (
        flights.select(F.inline(pairs))
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("column_name", "raw_value", flag_reading("raw_value").alias("reading"), "rows")
    )


def name_variants(flights: DataFrame, column: str = "Airline") -> DataFrame:
    """Spellings that differ only in case, surrounding spaces or Unicode form.

    Rows are counted per raw spelling first, so the Python normalisation runs
    once per distinct spelling, never per row.
    """
    spellings = (
        flights.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    canon = spellings.withColumn("canonical", plain_name("raw_value"))
    w = Window.partitionBy("canonical")
    ranked = canon.withColumn("spellings", F.count(F.lit(1)).over(w)).withColumn(
        "rk", F.row_number().over(w.orderBy(F.col("rows").desc(), F.col("raw_value").asc()))
    )
    return ranked.where(F.col("spellings") > 1).select(
        "canonical", "raw_value", "rows", (F.col("rk") == 1).alias("is_majority")
    )


def city_conflicts(flights: DataFrame) -> DataFrame:
    """Airport codes whose city text varies, with the rows of each (code, city) over both roles."""
    roles = F.array(
        F.struct(F.col("Origin").alias("code"), F.col("OriginCityName").alias("city")),
        F.struct(F.col("Dest").alias("code"), F.col("DestCityName").alias("city")),
    )
    per_city = flights.select(F.inline(roles)).groupBy("code", "city").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("code")
    return (
        per_city.withColumn("cities", F.count(F.lit(1)).over(w))
        .where(F.col("cities") > 1)
        .select("code", "city", "rows")
    )


def line_shapes(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Text lines per field count, with blank, carriage-return, empty-airline and ISO-date counts."""
    p = split_fields(line_col)
    v = F.col(line_col)
    return (
        lines.select(v.alias("v"), p.alias("p"))
        .groupBy(F.size("p").alias("fields"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("v") == F.lit("")).alias("blank_lines"),
            F.count_if(F.endswith(F.col("v"), F.lit("\r"))).alias("cr_lines"),
            F.count_if((F.size("p") >= 3) & (F.col("p")[1] == F.lit(""))).alias("empty_airline"),
            F.count_if((F.size("p") >= 2) & (F.length(F.col("p")[0]) == 10) & F.col("p")[0].rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}")).alias("iso_dates"),
        )
    )
