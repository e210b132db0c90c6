"""Graph analyses over airports and airlines, as iterative DataFrame jobs.

Edges and labels stay DataFrames; each round is a join and a grouped minimum
or sum, and the Spark driver only sees one number per round (how much changed).
Lineage is cut with ``checkpoint()`` into the session's checkpoint folder
every few rounds, so long iterations neither grow their plans nor recompute
from the source after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.flags import flag_is_true
from flightlens.operators.cooccurrence import pair_counts
from flightlens.operators.ordering import global_row_number
from flightlens.session import checkpoint_root

CHECKPOINT_EVERY = 1


def _cut(df: DataFrame, step: int) -> DataFrame:
    if step % CHECKPOINT_EVERY == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of each edge ``(src, dst)``, without self loops, distinct."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node reachable from it.

    Minimum-label propagation: every round each node takes the smallest label
    among itself and its neighbours; it stops when no label changes. Rounds
    grow with the graph's diameter, not its size.
    """
    checkpoint_root(nodes.sparkSession)
    both = undirected(edges).checkpoint(eager=True)
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct()
    step = 0
    while True:
        step += 1
        offered = both.join(labels, both.src == labels.node).select(F.col("dst").alias("node"), "label")
        updated = (
            labels.unionByName(offered)
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        updated = _cut(updated, step)
        changed = updated.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")


def route_edges(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()).select(
        F.col("Origin").alias("src"), F.col("Dest").alias("dst")
    ).distinct()


def route_components(flights: DataFrame) -> DataFrame:
    """Per airport: its connected part of the undirected route network, the part's size and routes."""
    edges = route_edges(flights).cache()
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("airports"))
    pairs = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    routes = (
        pairs.join(comp, pairs.a == comp.node)
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("routes"))
    )
    return (
        comp.join(sizes, "component")
        .join(routes, "component", "left")
        .select(
            F.col("node").alias("airport"),
            "component",
            "airports",
            F.coalesce(F.col("routes"), F.lit(0)).cast("long").alias("routes"),
        )
    )


def airline_components(flights: DataFrame, min_common: int = 100) -> DataFrame:
    """Per airline: its cluster of airlines linked by at least ``min_common`` shared groups."""
    nodes = flights.where(F.col("Airline").isNotNull()).select(F.col("Airline").alias("node")).distinct()
    strong = pair_counts(flights.select("FlightDate", "Origin", "Airline")).where(F.col("common_origin") >= min_common)
    comp = connected_components(nodes, strong.select(F.col("flight_1").alias("src"), F.col("flight_2").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("airline"), "component", "component_size")


def weighted_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11, check_every: int = 3
) -> DataFrame:
    """Stationary scores of a damped random walk on an undirected weighted graph ``(a, b, w)``.

    ``score(v) = (1 - d) / N + d * sum_u score(u) * w(u, v) / W(u)``; scores sum
    to 1. Power iteration runs until the largest change over ``check_every``
    rounds is below ``tolerance``.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("w").cast("double").alias("w"))
    both = both.unionByName(both.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")).checkpoint(eager=True)
    totals = both.groupBy("src").agg(F.sum("w").alias("total"))
    shares = both.join(totals, "src").select("src", "dst", (F.col("w") / F.col("total")).alias("share")).cache()
    nodes = shares.select(F.col("src").alias("node")).distinct().cache()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    # Without damping the walk's stationary vector on an undirected graph is
    # proportional to weighted degree; starting there shortens the iteration.
    grand = totals.agg(F.sum("total")).first()[0]
    scores = totals.select(F.col("src").alias("node"), (F.col("total") / F.lit(grand)).alias("score"))
    step = 0
    while True:
        previous = scores
        for _ in range(check_every):
            step += 1
            flow = shares.join(scores, shares.src == scores.node).groupBy("dst").agg(
                F.sum(F.col("score") * F.col("share")).alias("inflow")
            )
            scores = nodes.join(flow, nodes.node == flow.dst, "left").select(
                "node", (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score")
            )
        checkpoint_root(scores.sparkSession)
        scores = scores.checkpoint(eager=True)
        delta = scores.join(previous.withColumnRenamed("score", "old"), "node").agg(
            F.max(F.abs(F.col("score") - F.col("old")))
        ).first()[0]
        if delta is None or delta < tolerance:
            break
    shares.unpersist()
    return scores


def airline_rank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Airlines ranked by their damped random-walk score in the pair co-occurrence graph."""
    pairs = pair_counts(flights.select("FlightDate", "Origin", "Airline"))
    scores = weighted_rank(
        pairs.select(F.col("flight_1").alias("a"), F.col("flight_2").alias("b"), F.col("common_origin").alias("w")),
        damping,
    )
    ranked = global_row_number(scores, [F.col("score").desc(), F.col("node").asc()], "rank")
    return ranked.select(F.col("node").alias("airline"), "score", "rank")


def hops_from(flights: DataFrame, hub: str = "ATL") -> DataFrame:
    """Fewest flown legs from ``hub`` to every reachable airport, with the lowest-coded previous airport.

    Edges come from legs not cancelled. Breadth-first search: each round joins
    the newest frontier with the edges and keeps airports not reached before.
    """
    flown = flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & ~flag_is_true("Cancelled"))
    edges = flown.select(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).distinct().cache()
    spark = flights.sparkSession
    reached = spark.createDataFrame([(hub, 0, None)], "airport string, hops int, via string")
    frontier = reached
    hops = 0
    while True:
        hops += 1
        candidates = (
            frontier.join(edges, frontier.airport == edges.src)
            .groupBy(F.col("dst").alias("airport"))
            .agg(F.min("src").alias("via"))
        )
        fresh = candidates.join(reached, "airport", "left_anti").select(
            "airport", F.lit(hops).alias("hops"), "via"
        )
        fresh = _cut(fresh, 0)
        if fresh.limit(1).count() == 0:
            break
        reached = _cut(reached.unionByName(fresh), hops)
        frontier = fresh
    edges.unpersist()
    return reached
