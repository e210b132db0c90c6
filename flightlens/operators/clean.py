"""The flight table that reports should run on: one current row per leg, under settled names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.flags import flag_boolean, trim_space
from flightlens.operators.names import settled_airlines, settled_cities
from flightlens.operators.quality import LEG_KEY

CURRENT = ("Cancelled", "Diverted", "DepTime", "AirTime")


def defect() -> Column:
    """Why a flight row cannot be used, or NULL: it has no date or no airline."""
    unnamed = F.coalesce(trim_space("Airline") == "", F.lit(True))
    return F.when(F.col("FlightDate").isNull(), F.lit("missing_date")).when(unnamed, F.lit("missing_airline"))


def unusable_rows(flights: DataFrame) -> DataFrame:
    """The rows that ``clean_legs`` leaves out, unchanged, with their ``reason``."""
    return flights.withColumn("reason", defect()).where("reason is not null")


def clean_legs(flights: DataFrame) -> DataFrame:
    """One row per flight leg with settled airline and city names, typed flags and current times.

    Airlines are settled before legs are formed, so spelling never splits a leg.
    Of a leg's rows those loaded last count. Where these disagree, each column
    takes its largest value; unreadable flags and NaN are no values. Names are
    counted over all rows, also those that cannot be used.

    Legs are combined within each task before the only shuffle of the rows. The
    name tables have one row per spelling and airport code.
    """
    typed = flights.where(defect().isNull()).select(
        "FlightDate",
        F.col("Airline").alias("spelling"),
        "Flight_Number",
        "Origin",
        "Dest",
        "CRSDepTime",
        "ingested_at",
        flag_boolean("Cancelled").alias("Cancelled"),
        flag_boolean("Diverted").alias("Diverted"),
        F.nanvl("DepTime", F.lit(None).cast("double")).alias("DepTime"),
        F.nanvl("AirTime", F.lit(None).cast("double")).alias("AirTime"),
    )
    named = typed.join(settled_airlines(flights), "spelling").withColumnRenamed("airline", "Airline")
    # Structs compare by load time first, then by value, and NULL is less than any value.
    legs = named.groupBy(*LEG_KEY).agg(*[F.max(F.struct("ingested_at", c)).getField(c).alias(c) for c in CURRENT])
    cities = settled_cities(flights)
    origins = cities.select(F.col("code").alias("Origin"), F.col("city").alias("OriginCityName"))
    dests = cities.select(F.col("code").alias("Dest"), F.col("city").alias("DestCityName"))
    return (
        legs.join(origins, "Origin", "left")
        .join(dests, "Dest", "left")
        .select(*LEG_KEY, "OriginCityName", "DestCityName", *CURRENT)
    )
