"""Questions about cancellations, diversions, air time and departure times.

Periods, cities and flags are parameters; the defaults are the questions of
the summary report. Every answer is a DataFrame with exactly the rows the
question defines, also when nothing matches (one row of defaults for the
single answers), so callers never branch in driver code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.dates import in_days, month_bounds
from flightlens.functions.flags import flag_is_false, flag_is_true

ROUTE_ORIGIN = "Los Angeles, CA"
ROUTE_DEST = "New York, NY"


def winner_by_count(count: Column, name: Column) -> Column:
    """Ordering for ``min_by``: largest count first, then lowest name, NULL name last."""
    return F.struct((-count).alias("neg"), name.isNull().alias("null_name"), name.alias("name"))


def most_cancelled(
    flights: DataFrame, first: dt.date, last: dt.date, airline: str = "Airline", flag: str = "Cancelled"
) -> DataFrame:
    """One row ``(airline, cancelled_count)``: the airline with most cancelled rows in ``[first, last]``.

    Repeated rows each count; NULL airline is a group and can win; ties go to
    the lowest name; ``('', 0)`` when no row qualifies.
    """
    counts = (
        flights.where(in_days("FlightDate", first, last) & flag_is_true(flag))
        .groupBy(F.col(airline).alias("a"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.agg(
        F.max("n").alias("n"), F.min_by("a", winner_by_count(F.col("n"), F.col("a"))).alias("a")
    )
    return best.select(
        F.when(F.col("n").isNull(), F.lit("")).otherwise(F.col("a")).alias("airline"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("cancelled_count"),
    )


def most_cancelled_in_month(flights: DataFrame, year: int, month: int) -> DataFrame:
    return most_cancelled(flights, *month_bounds(year, month))


def diverted_count(
    flights: DataFrame, first: dt.date = dt.date(2021, 11, 1), last: dt.date = dt.date(2021, 11, 30)
) -> DataFrame:
    """One row: rows in ``[first, last]`` whose Diverted flag reads true."""
    return flights.where(in_days("FlightDate", first, last) & flag_is_true("Diverted")).agg(
        F.count(F.lit(1)).cast("long").alias("diverted_count")
    )


def route_filter(origin_city: str = ROUTE_ORIGIN, dest_city: str = ROUTE_DEST) -> Column:
    return (F.col("OriginCityName") == F.lit(origin_city)) & (F.col("DestCityName") == F.lit(dest_city))


def route_avg_airtime(flights: DataFrame, origin_city: str = ROUTE_ORIGIN, dest_city: str = ROUTE_DEST) -> DataFrame:
    """One row ``(avg_airtime, flight_count)`` over rows of one direction with an air time.

    Exact city text; 0.0 when nothing matches; a NaN air time makes the mean NaN.
    """
    return flights.where(route_filter(origin_city, dest_city) & F.col("AirTime").isNotNull()).agg(
        F.coalesce(F.avg("AirTime"), F.lit(0.0)).alias("avg_airtime"),
        F.count(F.lit(1)).cast("long").alias("flight_count"),
    )


def missing_departure_dates(flights: DataFrame) -> DataFrame:
    """One row: distinct non-NULL dates with a NULL DepTime (NaN is a value)."""
    return flights.where(F.col("DepTime").isNull()).agg(
        F.count_distinct("FlightDate").cast("long").alias("missing_dates")
    )


def cancellations_by_airline_month(flights: DataFrame) -> DataFrame:
    """Cancelled rows per calendar month and airline (exact text, NULL a group)."""
    return (
        flights.where(F.col("FlightDate").isNotNull() & flag_is_true("Cancelled"))
        .groupBy(F.trunc("FlightDate", "month").alias("month"), F.col("Airline").alias("airline"))
        .agg(F.count(F.lit(1)).alias("cancelled_count"))
    )


def most_cancelled_by_month(flights: DataFrame) -> DataFrame:
    """Per month with a cancellation: the airline with most, ties to the lowest name, NULL last."""
    counts = cancellations_by_airline_month(flights)
    return (
        counts.groupBy("month")
        .agg(
            F.min_by(
                F.struct("airline", "cancelled_count"),
                winner_by_count(F.col("cancelled_count"), F.col("airline")),
            ).alias("w")
        )
        .select("month", "w.airline", "w.cancelled_count")
    )


def route_airtime_all_routes(flights: DataFrame) -> DataFrame:
    """Count, mean, min and max air time per (origin city, destination city)."""
    return (
        flights.where(F.col("AirTime").isNotNull())
        .groupBy("OriginCityName", "DestCityName")
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            F.avg("AirTime").alias("avg_airtime"),
            F.min("AirTime").alias("min_airtime"),
            F.max("AirTime").alias("max_airtime"),
        )
    )


def missing_departure_by_airline(flights: DataFrame) -> DataFrame:
    """Rows and distinct dates with a NULL DepTime per airline and cancelled flag."""
    return (
        flights.where(F.col("DepTime").isNull())
        .groupBy(F.col("Airline").alias("airline"), flag_is_true("Cancelled").alias("cancelled"))
        .agg(
            F.count(F.lit(1)).alias("missing_rows"),
            F.count_distinct("FlightDate").alias("missing_dates"),
        )
    )


def cancellation_rate_by_origin(flights: DataFrame) -> DataFrame:
    """Per origin and year: flights, cancelled, diverted, unreadable flags and the two rates."""
    readable_c = flag_is_true("Cancelled") | flag_is_false("Cancelled")
    readable_d = flag_is_true("Diverted") | flag_is_false("Diverted")
    agg = (
        flights.where(F.col("FlightDate").isNotNull())
        .groupBy("Origin", F.year("FlightDate").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(flag_is_true("Cancelled")).alias("cancelled"),
            F.count_if(flag_is_true("Diverted")).alias("diverted"),
            F.count_if(~(readable_c & readable_d)).alias("unknown"),
        )
    )
    return agg.withColumn("cancel_rate", F.col("cancelled") / F.col("flights")).withColumn(
        "divert_rate", F.col("diverted") / F.col("flights")
    )


def delay_by_airline_month(flights: DataFrame) -> DataFrame:
    """Mean departure and arrival delay and arrivals 15+ minutes late, over flights not cancelled."""
    return (
        flights.where(F.col("FlightDate").isNotNull() & ~flag_is_true("Cancelled"))
        .groupBy(F.col("Airline").alias("airline"), F.trunc("FlightDate", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg("DepDelay").alias("avg_dep_delay"),
            F.avg("ArrDelay").alias("avg_arr_delay"),
            F.count_if(F.col("ArrDelay") >= 15).alias("late_15"),
        )
    )


def cancellation_streaks_by_origin(flights: DataFrame) -> DataFrame:
    """Per origin and year: days with a cancelled departure and the longest run of such consecutive days.

    Gaps and islands: distinct (origin, date) days with a cancellation are
    numbered in date order per origin and year; date minus number is constant
    along a run of consecutive days. The window holds at most 366 rows. Ties
    between equally long runs go to the earliest.
    """
    days = (
        flights.where(F.col("FlightDate").isNotNull() & flag_is_true("Cancelled"))
        .select("Origin", F.year("FlightDate").alias("year"), "FlightDate")
        .distinct()
    )
    w = Window.partitionBy("Origin", "year").orderBy("FlightDate")
    islands = days.withColumn("island", F.date_sub(F.col("FlightDate"), F.row_number().over(w)))
    runs = islands.groupBy("Origin", "year", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("FlightDate").alias("start"), F.max("FlightDate").alias("end")
    )
    return runs.groupBy("Origin", "year").agg(
        F.sum("length").alias("cancel_days"),
        F.max("length").alias("longest_streak_days"),
        F.min_by(F.struct("start", "end"), F.struct(-F.col("length"), F.col("start"))).alias("s"),
    ).select(
        "Origin",
        "year",
        F.col("cancel_days").cast("long"),
        F.col("longest_streak_days").cast("long"),
        F.col("s.start").alias("streak_start"),
        F.col("s.end").alias("streak_end"),
    )


def cancellation_excess_by_origin(flights: DataFrame, window_days: int = 28) -> DataFrame:
    """Per origin and date, cancellations beyond what the days before predict.

    The rate of the ``window_days`` calendar days before the date is the
    prediction; days without flights add nothing to it, and no earlier ones take
    their place. ``excess`` is NULL if no flight is left to predict from. The
    window holds one row per day of an airport.
    """
    days = (
        flights.where(F.col("FlightDate").isNotNull())
        .groupBy("Origin", "FlightDate")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(flag_is_true("Cancelled")).alias("cancelled"))
    )
    before = Window.partitionBy("Origin").orderBy(F.unix_date("FlightDate")).rangeBetween(-window_days, -1)
    based = days.withColumn("base_flights", F.coalesce(F.sum("flights").over(before), F.lit(0))).withColumn(
        "base_cancelled", F.coalesce(F.sum("cancelled").over(before), F.lit(0))
    )
    predicted = F.try_divide(F.col("flights") * F.col("base_cancelled"), F.col("base_flights"))
    return based.withColumn("excess", F.round(F.col("cancelled") - predicted, 6))
