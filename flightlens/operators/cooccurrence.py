"""Airline pairs that depart the same airport on the same date.

A *group* is a distinct ``(FlightDate, Origin)``; NULL keys form groups of
their own. Within a group the airlines are the distinct non-NULL names, exact
text. A pair of different airlines counts once per group holding both, however
many flights each has there.

Plan shape (two shuffles, both with map-side combining):

1. ``groupBy(keys).agg(collect_set(item))``: partial aggregation removes repeated
   rows before the shuffle, so a hot airport-day ships one short list of names
   per map task, not its rows.
2. Each sorted name list is expanded into its ``n(n-1)/2`` ordered pairs with two
   generators, without building the quadratic array. Lists longer than
   ``block_size`` are cut into blocks, and each block pair becomes its own row,
   repartitioned so that one large group spreads over many tasks.
3. ``groupBy(flight_1, flight_2).count()`` with partial counts per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_KEYS = ("FlightDate", "Origin")
DEFAULT_ITEM = "Airline"
BLOCK_SIZE = 1024


def airline_groups(
    flights: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    item: str = DEFAULT_ITEM,
) -> DataFrame:
    """One row per distinct key: ``airlines``, the sorted distinct non-NULL items, and ``airline_count``.

    A group whose items are all NULL keeps an empty list.
    """
    return (
        flights.groupBy(*keys)
        .agg(F.sort_array(F.collect_set(item)).alias("airlines"))
        .withColumn("airline_count", F.size("airlines"))
    )


def _pairs_of_block(blocks: DataFrame, keys: Sequence[str], block_size: int) -> DataFrame:
    """Pairs ``flight_1 < flight_2`` from rows of (left, right, same) name blocks.

    On the diagonal (``same``) each name pairs with the names after it; off the
    diagonal every left name pairs with every right name, since the blocks are
    cut from one sorted list and every left name sorts first.
    """
    return blocks.select(
        *keys, "same", "right", F.posexplode("left").alias("i", "flight_1")
    ).select(
        *keys,
        "flight_1",
        F.explode(
            F.when(F.col("same"), F.slice("right", F.col("i") + F.lit(2), F.lit(block_size))).otherwise(F.col("right"))
        ).alias("flight_2"),
    )


def expand_pairs(
    groups: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    items: str = "airlines",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Every unordered pair of different items of each group, ``flight_1 < flight_2``.

    ``items`` must hold sorted distinct values. No group is capped: groups
    longer than ``block_size`` are split into block pairs that run as separate
    tasks, so one hot group never lands whole on one task's generator.
    """
    n = F.size(items)
    small = groups.where((n >= 2) & (n <= block_size)).select(
        *keys, F.lit(True).alias("same"), F.col(items).alias("left"), F.col(items).alias("right")
    )
    nblocks = F.ceil(n / F.lit(block_size)).cast("int")
    large = (
        groups.where(n > block_size)
        .select(*keys, items, F.explode(F.sequence(F.lit(0), nblocks - 1)).alias("bi"), nblocks.alias("nb"))
        .select(*keys, items, "bi", F.explode(F.sequence(F.col("bi"), F.col("nb") - 1)).alias("bj"))
        .select(
            *keys,
            (F.col("bi") == F.col("bj")).alias("same"),
            F.slice(items, F.col("bi") * block_size + 1, F.lit(block_size)).alias("left"),
            F.slice(items, F.col("bj") * block_size + 1, F.lit(block_size)).alias("right"),
        )
        .repartition(*keys, "left")
    )
    return _pairs_of_block(small, keys, block_size).unionByName(_pairs_of_block(large, keys, block_size))


def expand_cross_pairs(
    groups: DataFrame,
    keys: Sequence[str],
    left_items: str,
    right_items: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Every pair of one ``left_items`` name with one ``right_items`` name of the same group.

    The two lists of a row must be disjoint; each pair comes out as
    ``flight_1 < flight_2``. Lists are cut into blocks of ``block_size`` and
    each (left block, right block) is its own row, repartitioned when a group
    has more than one block pair, so a hot group's p x q pairs spread over
    many tasks instead of one.
    """
    nl = F.ceil(F.size(left_items) / F.lit(block_size)).cast("int")
    nr = F.ceil(F.size(right_items) / F.lit(block_size)).cast("int")
    live = groups.where((F.size(left_items) > 0) & (F.size(right_items) > 0))
    single = live.where((nl == 1) & (nr == 1)).select(
        *keys, F.col(left_items).alias("left"), F.col(right_items).alias("right")
    )
    multi = (
        live.where((nl > 1) | (nr > 1))
        .select(*keys, left_items, right_items, nr.alias("nr"), F.explode(F.sequence(F.lit(0), nl - 1)).alias("bi"))
        .select(*keys, left_items, right_items, "bi", F.explode(F.sequence(F.lit(0), F.col("nr") - 1)).alias("bj"))
        .select(
            *keys,
            F.slice(left_items, F.col("bi") * block_size + 1, F.lit(block_size)).alias("left"),
            F.slice(right_items, F.col("bj") * block_size + 1, F.lit(block_size)).alias("right"),
        )
        .repartition(*keys, "left", "right")
    )

    def pairs(blocks: DataFrame) -> DataFrame:
        return (
            blocks.select(*keys, F.explode("left").alias("a"), "right")
            .select(*keys, "a", F.explode("right").alias("b"))
            .select(*keys, F.least("a", "b").alias("flight_1"), F.greatest("a", "b").alias("flight_2"))
        )

    return pairs(single).unionByName(pairs(multi))


def count_pairs(pairs: DataFrame) -> DataFrame:
    """``flight_1, flight_2, common_origin``: groups per pair."""
    return pairs.groupBy("flight_1", "flight_2").agg(F.count(F.lit(1)).alias("common_origin"))


def pair_counts(
    flights: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    item: str = DEFAULT_ITEM,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """For each unordered pair of different items, the number of groups holding both."""
    groups = airline_groups(flights.select(*keys, item), keys, item)
    return count_pairs(expand_pairs(groups, keys, "airlines", block_size))


def pair_order() -> list[Column]:
    """Count descending, then both names ascending by code point."""
    return [F.col("common_origin").desc(), F.col("flight_1").asc(), F.col("flight_2").asc()]


def top_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` pairs by ``pair_order``, ranked 1..k (ties get distinct ranks).

    ``orderBy().limit()`` plans as a per-partition top-k, so at most ``k`` rows
    per partition move; numbering runs on those ``k`` rows only.
    """
    top = pairs.orderBy(*pair_order()).limit(k)
    w = Window.orderBy(*pair_order())
    return top.select(
        F.row_number().over(w).alias("rank"), "flight_1", "flight_2", F.col("common_origin").cast("long")
    )


def pair_counts_by_month(flights: DataFrame, date_col: str = "FlightDate", block_size: int = BLOCK_SIZE) -> DataFrame:
    """Pair counts per calendar month (rows with a NULL date left out)."""
    keys = (date_col, "Origin")
    groups = airline_groups(flights.where(F.col(date_col).isNotNull()).select(*keys, "Airline"), keys)
    pairs = expand_pairs(groups, keys, "airlines", block_size)
    return (
        pairs.groupBy(F.trunc(date_col, "month").alias("month"), "flight_1", "flight_2")
        .agg(F.count(F.lit(1)).alias("common_origin"))
    )


def top_pair_by_origin(flights: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Per origin, the pair sharing the most departure dates there (ties by names)."""
    keys = ("FlightDate", "Origin")
    groups = airline_groups(flights.select(*keys, "Airline"), keys)
    counts = (
        expand_pairs(groups, keys, "airlines", block_size)
        .groupBy("Origin", "flight_1", "flight_2")
        .agg(F.count(F.lit(1)).alias("common_origin"))
    )
    best = counts.groupBy("Origin").agg(
        F.min_by(
            F.struct("flight_1", "flight_2", "common_origin"),
            F.struct(-F.col("common_origin"), F.col("flight_1"), F.col("flight_2")),
        ).alias("b")
    )
    return best.select("Origin", "b.flight_1", "b.flight_2", "b.common_origin")


def airline_presence(flights: DataFrame) -> DataFrame:
    """Per airline: groups, distinct origins, rows and groups shared with another airline."""
    keys = ("FlightDate", "Origin")
    named = flights.where(F.col("Airline").isNotNull()).select(*keys, "Airline")
    per_member = named.groupBy(*keys, "Airline").agg(F.count(F.lit(1)).alias("rows"))
    group_size = Window.partitionBy(*[F.col(k) for k in keys])
    with_size = per_member.withColumn("members", F.count(F.lit(1)).over(group_size))
    return with_size.groupBy("Airline").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_distinct("Origin").alias("origins"),
        F.sum("rows").cast("long").alias("flights"),
        F.count_if(F.col("members") > 1).alias("shared_groups"),
    )


def pair_overlap(flights: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Jaccard overlap per pair: shared groups over groups of either airline.

    Pairs and presence both come from one grouping of the flights, so Spark
    reuses its shuffle; presence has one row per airline, and AQE broadcasts
    it only when its measured size is small.
    """
    keys = ("FlightDate", "Origin")
    groups = airline_groups(flights.select(*keys, "Airline"), keys)
    pairs = count_pairs(expand_pairs(groups, keys, "airlines", block_size))
    presence = (
        groups.select(F.explode("airlines").alias("Airline"))
        .groupBy("Airline")
        .agg(F.count(F.lit(1)).alias("presence"))
    )
    p1 = presence.select(F.col("Airline").alias("flight_1"), F.col("presence").alias("presence_1"))
    p2 = presence.select(F.col("Airline").alias("flight_2"), F.col("presence").alias("presence_2"))
    return (
        pairs.join(p1, "flight_1")
        .join(p2, "flight_2")
        .select(
            "flight_1",
            "flight_2",
            "common_origin",
            "presence_1",
            "presence_2",
            (F.col("common_origin") / (F.col("presence_1") + F.col("presence_2") - F.col("common_origin"))).alias(
                "jaccard"
            ),
        )
    )
