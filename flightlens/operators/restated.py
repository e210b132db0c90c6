"""Monthly answers as first reported and as they stand after late-loaded flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.flags import flag_is_true
from flightlens.functions.times import MICROS_PER_DAY
from flightlens.operators.metrics import route_filter, winner_by_count

VIEWS = ("first", "final")


def monthly_answers(flights: DataFrame, close_days: int = 7) -> DataFrame:
    """Per month of flights each summary answer twice: from rows loaded before the month closed, and from all.

    A month closes ``close_days`` days after the first day of the next one. One
    scan feeds both views: rows are counted per month and airline within each
    task, then the few rows per month are combined.
    """
    month = F.trunc("FlightDate", "month")
    close = (F.unix_date(F.add_months(month, 1)) + close_days).cast("long") * F.lit(MICROS_PER_DAY)
    on_route = route_filter() & F.col("AirTime").isNotNull()
    rows = flights.where(F.col("FlightDate").isNotNull()).select(
        month.alias("month"),
        F.col("Airline").alias("airline"),
        (F.unix_micros("ingested_at") < close).alias("first"),
        F.lit(True).alias("final"),
        flag_is_true("Cancelled").alias("cancelled"),
        flag_is_true("Diverted").alias("diverted"),
        F.when(on_route, F.col("AirTime")).alias("airtime"),
        F.when(F.col("DepTime").isNull(), F.dayofmonth("FlightDate")).alias("missing_day"),
    )
    per_airline = rows.groupBy("month", "airline").agg(
        F.count_if(~F.col("first")).alias("late_rows"), *[c for view in VIEWS for c in _airline_counts(view)]
    )
    return per_airline.groupBy("month").agg(
        *[c for pair in zip(*[_answers(view) for view in VIEWS]) for c in pair], F.sum("late_rows").alias("late_rows")
    )


def _airline_counts(view: str) -> list[Column]:
    seen = F.col(view)
    return [
        F.count_if(seen & F.col("cancelled")).alias(f"{view}_n"),
        F.count_if(seen & F.col("diverted")).alias(f"{view}_diverted"),
        F.sum(F.when(seen, F.col("airtime"))).alias(f"{view}_air"),
        F.count(F.when(seen, F.col("airtime"))).alias(f"{view}_air_n"),
        F.collect_set(F.when(seen, F.col("missing_day"))).alias(f"{view}_days"),
    ]


def _answers(view: str) -> list[Column]:
    n, airline = F.col(f"{view}_n"), F.col("airline")
    # min_by would name no airline both for a NULL one that wins and for a month without cancellations.
    winner = F.when(F.max(n) > 0, F.min_by(airline, F.when(n > 0, winner_by_count(n, airline)))).otherwise(F.lit(""))
    days = F.size(F.array_distinct(F.flatten(F.collect_list(f"{view}_days"))))
    return [
        winner.alias(f"{view}_airline"),
        F.max(n).alias(f"{view}_cancelled"),
        F.sum(f"{view}_diverted").alias(f"{view}_diverted"),
        F.coalesce(F.try_divide(F.sum(f"{view}_air"), F.sum(f"{view}_air_n")), F.lit(0.0)).alias(f"{view}_avg_airtime"),
        days.cast("long").alias(f"{view}_missing_dates"),
    ]
