"""Published summary answers checked against the flights that were loaded when each report was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.dates import in_days, month_bounds
from flightlens.functions.flags import flag_is_true
from flightlens.functions.report_shapes import SUMMARY_REPORT, as_list, as_object
from flightlens.operators.metrics import route_filter, winner_by_count
from flightlens.operators.reports import airtime_answer, valid_reports
from flightlens.operators.summary import answer_sentences
from flightlens.session import checkpoint_root


def _loaded_changes(flights: DataFrame) -> DataFrame:
    """What the flights loaded at each moment (``at``) add to the five answers, per airline.

    A date with a missing departure time counts once, from its first such row on.
    """
    loaded = flights.where(F.col("ingested_at").isNotNull())
    cancelled = flag_is_true("Cancelled")
    january, november = (in_days("FlightDate", *month_bounds(2021, month)) for month in (1, 11))
    counts = (
        loaded.select(
            F.col("ingested_at").alias("at"),
            F.struct(F.col("Airline").alias("name")).alias("airline"),
            F.coalesce(january & cancelled, F.lit(False)).alias("jan"),
            F.coalesce(november & cancelled, F.lit(False)).alias("nov"),
            F.coalesce(november & flag_is_true("Diverted"), F.lit(False)).alias("diverted"),
            F.when(route_filter(), F.col("AirTime")).alias("air"),
        )
        .where("jan or nov or diverted or air is not null")
        .groupBy("at", "airline")
        .agg(
            *[F.count_if(c).alias(c) for c in ("jan", "nov", "diverted")],
            F.sum("air").alias("air"),
            F.count("air").alias("air_n"),
        )
    )
    first_missing = (
        loaded.where("DepTime is null and FlightDate is not null").groupBy("FlightDate").agg(F.min("ingested_at").alias("at"))
    )
    return counts.unionByName(first_missing.groupBy("at").agg(F.count(F.lit(1)).alias("dates")), allowMissingColumns=True)


def _so_far(ranged: DataFrame, by: list[str], sums: list[str], lows: list[str]) -> DataFrame:
    """Turns ``sums`` and ``lows`` into the total and the lowest value of all rows up to each row's moment.

    Rows lie in time ranges (``part``). Each range is summed by itself and takes
    over one row per group ``by`` from the ranges before it.
    """
    aggregates = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(lows, F.min)}
    until_now = Window.partitionBy("part", *by).orderBy("at")  # includes rows of the same moment
    earlier = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ranged.groupBy("part", *by)
        .agg(*[aggregate(c).alias(c) for c, aggregate in aggregates.items()])
        .select("part", *by, *[aggregate(c).over(earlier).alias(f"{c}_before") for c, aggregate in aggregates.items()])
    )
    within = ranged.withColumns({c: aggregate(c).over(until_now) for c, aggregate in aggregates.items()})
    total = lambda c: F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"{c}_before"), F.lit(0))
    lowest = lambda c: F.least(F.col(c), F.col(f"{c}_before"))
    return (
        within.join(carried, ["part", *by], "left")
        .withColumns({**{c: total(c) for c in sums}, **{c: lowest(c) for c in lows}})
        .drop(*[f"{c}_before" for c in aggregates])
    )


def answers_at(flights: DataFrame, moments: DataFrame, partitions: int = 64) -> DataFrame:
    """The five summary answers at each distinct moment ``at``, from the flights loaded by then.

    Flights are not joined to moments. Both lie in one order of time, and every
    answer is a running value over it. An airline's cancellations only grow, so
    the leader at any moment is the best (count, name) seen until then.
    """
    checkpoint_root(flights.sparkSession)
    asked = moments.select("at", F.lit(True).alias("asked")).distinct()
    changes = _loaded_changes(flights).unionByName(asked, allowMissingColumns=True)
    # The ranges come from a sample, so they are written once and every step reads the same ones.
    ranged = changes.repartitionByRange(partitions, "at").withColumn("part", F.spark_partition_id()).checkpoint()
    leader = lambda n: F.when(F.col(n) > 0, winner_by_count(F.col(n), F.col("airline.name")))
    per_airline = _so_far(ranged, ["airline"], ["jan", "nov"], []).withColumns({"jan": leader("jan"), "nov": leader("nov")})
    name = lambda c: F.when(F.col(c).isNull(), F.lit("")).otherwise(F.col(f"{c}.name")).alias(f"{c}_airline")
    return _so_far(per_airline, [], ["diverted", "air", "air_n", "dates"], ["jan", "nov"]).where("asked").select(
        "at",
        name("jan"),
        F.col("diverted").alias("diverted_count"),
        F.coalesce(F.try_divide("air", "air_n"), F.lit(0.0)).alias("avg_airtime"),
        F.col("dates").alias("missing_dates"),
        name("nov"),
    )


def _airtimes_agree(published: Column, sentence: Column) -> Column:
    a, b = airtime_answer(published), airtime_answer(sentence)
    gap = F.abs(a - b)
    return F.coalesce((gap < float("inf")) & (gap <= 1e-9 * F.greatest(F.abs(a), F.abs(b))), F.lit(False))


def recheck_summaries(flights: DataFrame, files: DataFrame) -> DataFrame:
    """Every valid summary report with the answers it should have given and the questions it got wrong.

    Flights loaded after a report was written do not count against it. Air times
    may differ by rounding.
    """
    sentence = lambda entry: F.variant_get(F.get(F.map_values(as_object(entry)), F.lit(0)), "$", "string")
    reports = valid_reports(files).where(F.col("report") == SUMMARY_REPORT).select(
        "generation", "path", F.col("updated_at").alias("at"), F.transform(as_list(F.col("doc")), sentence).alias("published")
    )
    wrong = []
    for i, (question, expected) in enumerate(answer_sentences().items()):
        published = F.get("published", F.lit(i))
        same = published == expected
        wrong.append(F.when(~(same | _airtimes_agree(published, expected) if question == "q3" else same), F.lit(question)))
    return reports.join(answers_at(flights, reports), "at").select(
        "generation",
        "path",
        "jan_airline",
        "diverted_count",
        "avg_airtime",
        "missing_dates",
        "nov_airline",
        F.array_compact(F.array(*wrong)).alias("wrong_answers"),
    )
