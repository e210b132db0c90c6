"""Sets of airlines that depart the same airport on the same date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.flags import trim_space
from flightlens.operators.cooccurrence import airline_groups
from flightlens.operators.names import with_plain_names

#: Airlines are dealt into so many classes, and each shuffle takes the airlines of one class out of the sets.
CLASSES = 6


def shared_set_counts(groups: DataFrame, min_size: int = 3) -> DataFrame:
    """For every set of at least ``min_size`` airlines found together, ``common_origin``: the groups that hold all of it.

    Counting each subset of each group directly would repeat the same sums for
    every group. Here equal groups are first counted as one. Then each step adds
    every set's count to the sets left when any airlines of one class are taken
    out, and equal results are summed before the next step. After the last class
    each set has the counts of all sets that contain it.

    There are up to 2 ** n sets for the largest group of n airlines. That suits
    carriers at an airport, of which there are a few dozen, not long lists.
    """
    sets = groups.where(F.size("airlines") >= min_size).groupBy("airlines").agg(F.count(F.lit(1)).alias("common_origin"))
    for number in range(CLASSES):
        of_class = _members(number)
        subsets = F.aggregate(
            of_class,
            F.array(F.array().cast("array<string>")),
            lambda done, airline: F.concat(done, F.transform(done, lambda s: F.concat(s, F.array(airline)))),
        )
        others = F.array_except("airlines", of_class)
        sets = (
            sets.select(F.explode(F.transform(subsets, lambda s: F.sort_array(F.concat(others, s)))).alias("airlines"), "common_origin")
            .where(F.size("airlines") >= min_size)
            .groupBy("airlines")
            .agg(F.sum("common_origin").alias("common_origin"))
        )
    return sets


def _members(number: int) -> F.Column:
    """The airlines of one class."""
    return F.filter("airlines", lambda airline: F.pmod(F.xxhash64(airline), F.lit(CLASSES)) == number)


def top_airline_groups(flights: DataFrame, k: int = 10) -> DataFrame:
    """For each size from three up, the ``k`` sets of airlines that share most (date, origin) groups, ranked.

    Airlines count by plain name, blank ones not at all. Ties go to the set whose
    sorted names come first.
    """
    named = with_plain_names(flights.where(trim_space("Airline") != "").select("FlightDate", "Origin", "Airline"), "Airline")
    counts = shared_set_counts(airline_groups(named)).withColumn("size", F.size("airlines"))
    best = Window.partitionBy("size").orderBy(F.col("common_origin").desc(), F.col("airlines"))
    return counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("size", "rank", "airlines", "common_origin")
