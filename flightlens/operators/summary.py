"""The five summary answers, computed in one pass over the flight table.

Branching one DataFrame into five queries scans it five times. Here one scan
feeds two aggregation levels:

1. per airline (partial aggregation on every map task): January and November
   cancellations, November diversions, the sum and count of route air times,
   and the set of dates with a missing departure time;
2. globally, over one row per airline: the two arg-max winners, the sums, the
   mean as total over count (never a mean of means) and the size of the
   union of the date sets.

State is bounded by airlines x calendar days, whatever the row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.dates import in_days, month_bounds
from flightlens.functions.flags import flag_is_true
from flightlens.functions.text import python_float_text
from flightlens.operators.metrics import ROUTE_DEST, ROUTE_ORIGIN, route_filter, winner_by_count

# Fixed wording of the five report sentences, after the answer.
Q1_SUFFIX = " had the most canceled flights in January 2021."
Q2_SUFFIX = " flights were diverted between the period of 1st-30th November 2021."
Q3_SUFFIX = " is the average airtime for flights that were flying from Los Angeles to New York."
Q4_SUFFIX = " unique dates where departure time (DepTime) was not recorded."
Q5_SUFFIX = " had the most canceled flights in November 2021."

def summary_answers(
    flights: DataFrame,
    first_month: tuple[int, int] = (2021, 1),
    second_month: tuple[int, int] = (2021, 11),
    diverted_days: tuple[dt.date, dt.date] = (dt.date(2021, 11, 1), dt.date(2021, 11, 30)),
    origin_city: str = ROUTE_ORIGIN,
    dest_city: str = ROUTE_DEST,
) -> DataFrame:
    """One row with the five answers as typed values, from a single scan."""
    cancelled = flag_is_true("Cancelled")
    rows = flights.select(
        F.col("Airline").alias("a"),
        (in_days("FlightDate", *month_bounds(*first_month)) & cancelled).alias("jan"),
        (in_days("FlightDate", *month_bounds(*second_month)) & cancelled).alias("nov"),
        (in_days("FlightDate", *diverted_days) & flag_is_true("Diverted")).alias("div"),
        F.when(route_filter(origin_city, dest_city) & F.col("AirTime").isNotNull(), F.col("AirTime")).alias("air"),
        (route_filter(origin_city, dest_city) & F.col("AirTime").isNotNull()).alias("on_route"),
        F.when(F.col("DepTime").isNull(), F.col("FlightDate")).alias("missing_date"),
    )
    per_airline = rows.groupBy("a").agg(
        F.count_if("jan").alias("jan"),
        F.count_if("nov").alias("nov"),
        F.count_if("div").alias("div"),
        F.sum("air").alias("air_sum"),
        F.count_if("on_route").alias("air_n"),
        F.collect_set("missing_date").alias("dates"),
    )
    g = per_airline.agg(
        F.max("jan").alias("jan_n"),
        F.min_by("a", F.when(F.col("jan") > 0, winner_by_count(F.col("jan"), F.col("a")))).alias("jan_a"),
        F.max("nov").alias("nov_n"),
        F.min_by("a", F.when(F.col("nov") > 0, winner_by_count(F.col("nov"), F.col("a")))).alias("nov_a"),
        F.sum("div").alias("div_n"),
        F.sum("air_sum").alias("air_sum"),
        F.sum("air_n").alias("air_n"),
        F.size(F.array_distinct(F.flatten(F.collect_list("dates")))).alias("missing"),
    )
    jan_n = F.coalesce(F.col("jan_n"), F.lit(0))
    nov_n = F.coalesce(F.col("nov_n"), F.lit(0))
    air_n = F.coalesce(F.col("air_n"), F.lit(0))
    return g.select(
        F.when(jan_n > 0, F.col("jan_a")).otherwise(F.lit("")).alias("jan_airline"),
        jan_n.cast("long").alias("jan_cancelled"),
        F.coalesce(F.col("div_n"), F.lit(0)).cast("long").alias("diverted_count"),
        F.when(air_n > 0, F.col("air_sum") / air_n).otherwise(F.lit(0.0)).alias("avg_airtime"),
        air_n.cast("long").alias("airtime_flights"),
        F.greatest(F.col("missing"), F.lit(0)).cast("long").alias("missing_dates"),
        F.when(nov_n > 0, F.col("nov_a")).otherwise(F.lit("")).alias("nov_airline"),
        nov_n.cast("long").alias("nov_cancelled"),
    )


def _name_text(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit("None"))


def answer_sentences() -> dict[str, F.Column]:
    """The sentence of each question q1..q5, made from the columns of the typed answers.

    A NULL winning airline prints as ``None``; an empty answer keeps the
    leading space; the mean prints as Python prints floats (``301.0``).
    """
    return {
        "q1": F.concat(_name_text("jan_airline"), F.lit(Q1_SUFFIX)),
        "q2": F.concat(F.col("diverted_count").cast("string"), F.lit(Q2_SUFFIX)),
        "q3": F.concat(python_float_text("avg_airtime"), F.lit(Q3_SUFFIX)),
        "q4": F.concat(F.col("missing_dates").cast("string"), F.lit(Q4_SUFFIX)),
        "q5": F.concat(_name_text("nov_airline"), F.lit(Q5_SUFFIX)),
    }


def summary_sentences(answers: DataFrame) -> DataFrame:
    """Five rows ``(question, answer)`` q1..q5 from the one-row answers."""
    rows = [F.struct(F.lit(q).alias("question"), text.alias("answer")) for q, text in answer_sentences().items()]
    return answers.select(F.inline(F.array(*rows)))
