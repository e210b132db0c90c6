"""How lateness travels with an aircraft through its day.

Each aircraft's legs on a day are ordered by scheduled departure. Windows are
partitioned by aircraft and day and hold one row per departure time, whatever
the number of messages about a leg.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from flightlens.functions.flags import flag_is_true
from flightlens.operators.names import with_plain_names

LATE_MINUTES = 15


def _day() -> WindowSpec:
    """An aircraft's legs of one day in order of departure."""
    return Window.partitionBy("Tail_Number", "FlightDate").orderBy("CRSDepTime")


def flown_legs(movements: DataFrame) -> DataFrame:
    """One row per aircraft, date and scheduled departure: what the latest message says.

    Legs that it calls cancelled are left out only then, so an earlier message
    cannot bring them back. Missing and NaN delays are NULL.
    """
    said = F.struct("Airline", "Origin", "Dest", "Cancelled", "DepDelay", "ArrDelay")
    delay = lambda c: F.nanvl(c, F.lit(None).cast("double")).alias(c)
    return (
        movements.groupBy("Tail_Number", "FlightDate", "CRSDepTime")
        .agg(F.max_by(said, F.struct("ingested_at", "message_id")).alias("r"))
        .select("Tail_Number", "FlightDate", "CRSDepTime", "r.*")
        .where(~flag_is_true("Cancelled"))
        .select("Tail_Number", "FlightDate", "CRSDepTime", "Airline", "Origin", "Dest", delay("DepDelay"), delay("ArrDelay"))
    )


def delay_propagation(movements: DataFrame) -> DataFrame:
    """Per airline, how much arrival delay carries into the aircraft's next departure.

    A pair is a leg and the next one, if that starts where the first ended and
    both delays are known; it counts for the first leg's airline.
    ``passed_on_share`` is the share of late arrivals followed by a late
    departure, and ``carry_slope`` the least-squares slope of the next departure
    delay on the arrival delay, NULL if arrivals do not vary.
    """
    day = _day()
    pairs = (
        flown_legs(movements)
        .select(
            F.col("Airline").alias("airline"),
            F.col("ArrDelay").alias("x"),
            F.lead("DepDelay").over(day).alias("y"),
            (F.lead("Origin").over(day) == F.col("Dest")).alias("connected"),
        )
        .where("connected and x is not null and y is not null")
    )
    late = F.col("x") >= LATE_MINUTES
    return (
        with_plain_names(pairs, "airline")
        .groupBy("airline")
        .agg(
            F.count(F.lit(1)).alias("leg_pairs"),
            F.avg("x").alias("avg_arr_delay"),
            F.avg("y").alias("avg_next_dep_delay"),
            F.count_if(late).alias("late_arrivals"),
            F.try_divide(F.count_if(late & (F.col("y") >= LATE_MINUTES)), F.count_if(late)).alias("passed_on_share"),
            F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")).alias("carry_slope"),
        )
    )


def _is_late(delay: Column) -> Column:
    return F.coalesce(delay >= LATE_MINUTES, F.lit(False))


def late_departure_causes(movements: DataFrame) -> DataFrame:
    """Every late departure with the leg and airport where the lateness began.

    A late leg is fed by the aircraft's previous one if that arrived late where
    this one starts. Lateness begins at a late leg without a feeder (cause
    'departure') or with a feeder that had left in time (cause 'flight', at the
    feeder). Legs between a beginning and a later leg that it feeds are all late
    and linked, so the last beginning seen along the day is the root: one pass
    over the window replaces walking each chain back.
    """
    day = _day()
    feeds = (F.lag("Dest").over(day) == F.col("Origin")) & F.lag(_is_late(F.col("ArrDelay"))).over(day)
    legs = flown_legs(movements).select(
        "Tail_Number",
        "FlightDate",
        "CRSDepTime",
        "Origin",
        _is_late(F.col("DepDelay")).alias("late"),
        F.coalesce(feeds, F.lit(False)).alias("fed"),
        F.lag(_is_late(F.col("DepDelay"))).over(day).alias("feeder_left_late"),
        F.lag("CRSDepTime").over(day).alias("feeder_time"),
        F.lag("Origin").over(day).alias("feeder_origin"),
        F.row_number().over(day).alias("place"),
    )
    root = lambda time, origin, cause, place: F.struct(
        F.col(time).alias("root_dep_time"), F.col(origin).alias("root_origin"), F.lit(cause).alias("cause"), place.alias("place")
    )
    begins = F.when(F.col("late") & ~F.col("fed"), root("CRSDepTime", "Origin", "departure", F.col("place"))).when(
        F.col("late") & ~F.col("feeder_left_late"), root("feeder_time", "feeder_origin", "flight", F.col("place") - 1)
    )
    return (
        legs.withColumn("root", F.last(begins, ignorenulls=True).over(day))
        .where("late")
        .select(
            "Tail_Number", "FlightDate", "CRSDepTime",
            "root.root_dep_time", "root.root_origin", "root.cause", (F.col("place") - F.col("root.place")).alias("legs_back"),
        )
    )
