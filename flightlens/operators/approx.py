"""Approximate answers with stated error bounds, for very large inputs.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``): each
map task builds a sketch per group and only sketches are shuffled, never the
distinct values. With ``lg_k = 16`` the relative standard error is about
0.4%, so 5% is more than ten standard errors; below a few thousand values the
sketch still keeps its exact list of hashed values, so small counts come out
exact. Quantiles use Spark's ``percentile_approx`` whose rank error is at most
``n / accuracy``. Shared groups of two airlines come from theta sketches, which can
be intersected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_LG_K = 16
PAIR_SKETCH_LG_K = 22
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Estimated distinct values; the prefix makes the sketch count empty text, which it would skip."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(col).cast("string")), lg_k))


def distinct_tails_by_airline(flights: DataFrame) -> DataFrame:
    """Estimated distinct aircraft per airline and year."""
    return (
        flights.where(F.col("Tail_Number").isNotNull() & F.col("FlightDate").isNotNull())
        .groupBy(F.col("Airline").alias("airline"), F.year("FlightDate").alias("year"))
        .agg(distinct_estimate("Tail_Number").alias("tails_estimate"))
    )


def missing_departure_dates_by_airline(flights: DataFrame) -> DataFrame:
    """Estimated distinct dates with a missing departure time, per airline."""
    return (
        flights.where(F.col("DepTime").isNull() & F.col("FlightDate").isNotNull())
        .groupBy(F.col("Airline").alias("airline"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_date("FlightDate"), SKETCH_LG_K)).alias("dates_estimate"))
    )


def airtime_quantiles_by_route(flights: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact flight count and approximate median and 90th percentile air time per airport pair."""
    q = F.percentile_approx("AirTime", [0.5, 0.9], accuracy)
    return (
        flights.where(
            F.col("AirTime").isNotNull() & ~F.isnan("AirTime") & F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
        )
        .groupBy("Origin", "Dest")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
        .select("Origin", "Dest", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def pair_count_estimates(flights: DataFrame, lg_k: int = PAIR_SKETCH_LG_K, parts: int = 8) -> DataFrame:
    """Estimated number of (date, origin) groups that each pair of airlines shares, for groups of any size.

    One theta sketch per airline holds its groups; the intersection of two
    sketches estimates what they share. Groups are never gathered or expanded, so
    one with very many airlines costs no more than its rows. A sketch keeps up to
    2 ** ``lg_k`` hashed groups and is exact below that. Beyond, the relative
    standard error is the root of (groups of either / shared groups) / 2 ** ``lg_k``:
    half a percent for pairs that share a hundredth of their groups.

    Airlines meet in blocks: each is dealt into one of ``parts`` and sent to every
    pair of parts that includes its own.
    """
    group = F.concat_ws("|", F.coalesce(F.unix_date("FlightDate").cast("string"), F.lit("-")), F.coalesce(F.concat(F.lit("="), "Origin"), F.lit("-")))
    sketches = (
        flights.where(F.col("Airline").isNotNull())
        .groupBy("Airline")
        .agg(F.theta_sketch_agg(group, lg_k).alias("sketch"))
        .withColumn("part", F.pmod(F.xxhash64("Airline"), F.lit(parts)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        .select("Airline", "sketch", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    left = sketches.select("low", "high", F.col("Airline").alias("flight_1"), F.col("sketch").alias("s1"), F.col("part").alias("p1"))
    right = sketches.select("low", "high", F.col("Airline").alias("flight_2"), F.col("sketch").alias("s2"), F.col("part").alias("p2"))
    shared = F.theta_sketch_estimate(F.theta_intersection("s1", "s2"))
    return (
        left.join(right, ["low", "high"])
        .where("flight_1 < flight_2 and (p1 != p2 or low = high)")
        .select("flight_1", "flight_2", shared.cast("long").alias("common_origin_estimate"))
        .where("common_origin_estimate > 0")
    )
