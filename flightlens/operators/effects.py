"""How often airlines cancel once airports and days are evened out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.flags import flag_is_true, trim_space
from flightlens.operators.graph import connected_components
from flightlens.operators.names import with_plain_names
from flightlens.session import checkpoint_root

DEPARTURES = ("Origin", "FlightDate")


def departure_counts(flights: DataFrame) -> DataFrame:
    """``flights`` and ``cancelled`` per plain airline name, origin and date."""
    dated = flights.where(F.col("FlightDate").isNotNull() & (trim_space("Airline") != ""))
    counts = dated.groupBy("Airline", *DEPARTURES).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(flag_is_true("Cancelled")).alias("cancelled")
    )
    total = lambda c: F.sum(c).cast("double").alias(c)
    return with_plain_names(counts, "Airline").groupBy("Airline", *DEPARTURES).agg(total("flights"), total("cancelled"))


def _beyond_departure(cells: DataFrame, value: F.Column) -> dict[str, float]:
    """Per airline, the sum over its flights of ``value`` less its mean over all flights of that origin and date."""
    departure = Window.partitionBy(*DEPARTURES)
    mean = F.sum(value).over(departure) / F.sum("flights").over(departure)
    rest = cells.select("Airline", (value - F.col("flights") * mean).alias("rest"))
    return dict(rest.groupBy("Airline").agg(F.sum("rest")).collect())


def airline_effects(flights: DataFrame, tolerance: float = 1e-11) -> DataFrame:
    """Per airline its cancellation rate, and ``excess_rate``: what is left of it after airport and day.

    Each airline and each (origin, date) gets a number, such that their sum is the
    least-squares estimate of a flight's cancellation. Only differences between
    airlines that share departures, directly or through others, are determined;
    in each such set the numbers average 0 over the set's flights.

    The numbers of departures are eliminated, and those of airlines found by
    conjugate gradients. A step is one grouping of the counts per airline, origin
    and date. The Spark driver holds one number per airline, never a matrix.
    """
    spark = flights.sparkSession
    checkpoint_root(spark)
    cells = departure_counts(flights).checkpoint()
    totals = cells.groupBy("Airline").agg(F.sum("flights"), F.sum("cancelled")).orderBy("Airline").collect()
    names = [row[0] for row in totals]
    weight = np.array([row[1] for row in totals])
    vector = lambda sums: np.array([sums[name] for name in names])

    def applied(effects: np.ndarray) -> np.ndarray:
        known = spark.createDataFrame(list(zip(names, effects.tolist())), "Airline string, effect double")
        return vector(_beyond_departure(cells.join(known, "Airline"), F.col("flights") * F.col("effect")))

    effects = np.zeros(len(names))
    rest = vector(_beyond_departure(cells, F.col("cancelled"))) if names else effects
    step, size = rest / np.maximum(weight, 1), 0.0
    size = float(rest @ step)
    start = size
    while size > tolerance**2 * max(start, 1.0):
        change = applied(step)
        length = size / float(step @ change)
        effects, rest = effects + length * step, rest - length * change
        scaled = rest / weight
        size, before = float(rest @ scaled), size
        step = scaled + size / before * step

    first = cells.withColumn("first", F.min("Airline").over(Window.partitionBy(*DEPARTURES)))
    sets = connected_components(
        cells.select(F.col("Airline").alias("node")), first.select(F.col("first").alias("src"), F.col("Airline").alias("dst")).distinct()
    )
    rows = [(name, int(n), int(c), e) for (name, n, c), e in zip(totals, effects.tolist())]
    found = spark.createDataFrame(rows, "airline string, flights bigint, cancelled bigint, effect double")
    of_set = Window.partitionBy("component")
    mean = F.sum(F.col("flights") * F.col("effect")).over(of_set) / F.sum("flights").over(of_set)
    return found.join(sets, F.col("airline") == F.col("node")).select(
        "airline",
        "flights",
        "cancelled",
        (F.col("cancelled") / F.col("flights")).alias("cancel_rate"),
        (F.round(F.col("effect") - mean, 6) + F.lit(0.0)).alias("excess_rate"),
    )
