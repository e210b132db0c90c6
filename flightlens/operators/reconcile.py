"""Comparing the flight text file with the flight table, departure by departure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.flags import trim_space
from flightlens.operators.names import plain_name
from flightlens.sources.lines import LINE, split_fields


def line_date(text: Column) -> Column:
    """The date written as ``2021-01-31`` or ``1/31/2021``; NULL for any other text and for days that do not exist."""
    american = F.regexp_replace(text, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$1-$2")
    return F.when(american.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$") & (text.contains("/") | (F.length(text) == 10)), american.try_cast("date"))


def line_departures(lines: DataFrame) -> DataFrame:
    """Each line with its ``flight_date``, ``airline`` and ``origin``, trimmed, or the ``reason`` why it has none."""
    fields = split_fields(LINE)
    parts = lines.select(F.col(LINE).alias("line"), *[trim_space(F.get(fields, F.lit(i))).alias(f"f{i}") for i in range(3)])
    date = line_date(F.col("f0"))
    return parts.select(
        "line",
        date.alias("flight_date"),
        F.col("f1").alias("airline"),
        F.col("f2").alias("origin"),
        F.when(F.col("f2").isNull(), F.lit("short_line")).when(date.isNull(), F.lit("invalid_date")).alias("reason"),
    )


def reconcile_departures(lines: DataFrame, flights: DataFrame) -> DataFrame:
    """Lines and flight rows per date, airline and origin, and which of the two inputs has any.

    ``lines`` are ``line_departures``; quarantined ones are left out, as are flight rows without
    date or airline. Airlines are compared by plain name. Both inputs are
    counted in one grouping instead of a join, so a busy departure is added up
    within each task first.
    """
    one, none = F.lit(1), F.lit(0)
    texts = lines.where("reason is null").select("flight_date", "airline", "origin", one.alias("l"), none.alias("r"))
    rows = flights.where("FlightDate is not null and Airline is not null").select(
        F.col("FlightDate").alias("flight_date"),
        trim_space("Airline").alias("airline"),
        trim_space("Origin").alias("origin"),
        none.alias("l"),
        one.alias("r"),
    )
    total = lambda c: F.sum(c).cast("long").alias(c)
    spelled = texts.unionByName(rows).groupBy("flight_date", "airline", "origin").agg(total("l"), total("r"))
    return (
        spelled.withColumn("airline", plain_name("airline"))
        .groupBy("flight_date", "airline", "origin")
        .agg(F.sum("l").alias("line_count"), F.sum("r").alias("record_count"))
        .withColumn(
            "status",
            F.when(F.col("record_count") == 0, F.lit("only_lines"))
            .when(F.col("line_count") == 0, F.lit("only_records"))
            .otherwise(F.lit("both")),
        )
    )
