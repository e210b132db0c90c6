"""Operators checked against brute-force Python versions on small made-up inputs."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.functions.text import python_float_text
from flightlens.operators import approx, graph, quality
from flightlens.operators.cooccurrence import airline_groups, count_pairs, expand_pairs, pair_counts


def brute_pairs(rows):
    groups = {}
    for d, o, a in rows:
        if a is not None:
            groups.setdefault((d, o), set()).add(a)
    out = {}
    for names in groups.values():
        for x, y in itertools.combinations(sorted(names), 2):
            out[(x, y)] = out.get((x, y), 0) + 1
    return out


@pytest.mark.parametrize("block", [2, 3, 1024])
def test_pairs_match_brute_force_for_any_block_size(spark, block):
    rnd = random.Random(block)
    names = ["A", "b", "B", "", " A", "Ä", None, "Z", "a"]
    rows = [
        (rnd.choice([dt.date(2021, 1, 1), dt.date(2021, 1, 2), None]), rnd.choice(["X", "Y", None]), rnd.choice(names))
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "FlightDate date, Origin string, Airline string")
    got = {(r.flight_1, r.flight_2): r.common_origin for r in pair_counts(df, block_size=block).collect()}
    assert got == brute_pairs(rows)


def test_large_group_expands_into_every_pair_once(spark):
    names = [f"N{i:03d}" for i in range(50)]
    rows = [(dt.date(2021, 1, 1), "HUB", n) for n in names] * 3
    df = spark.createDataFrame(rows, "FlightDate date, Origin string, Airline string")
    pairs = expand_pairs(airline_groups(df), block_size=7)
    got = sorted((r.flight_1, r.flight_2) for r in pairs.collect())
    assert got == list(itertools.combinations(names, 2))
    assert count_pairs(pairs).agg(F.sum("common_origin")).first()[0] == 50 * 49 // 2


def test_float_text_matches_python(spark):
    values = [301.0, 304.7315773471014, 0.1 + 0.2, 1e7, 1e-4, 1.5e-5, 1e16, 123456.789, -2.5, 0.0, float("nan"), float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(python_float_text("x").alias("t")).collect()]
    assert got == [repr(v) for v in values]


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"P{i:02d}" for i in range(30)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(18)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(members[find(n)]) for n in nodes}
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(nd, ed).collect()}
    assert got == expected


def test_rank_matches_dense_power_iteration(spark):
    edges = [("A", "B", 5), ("B", "C", 1), ("A", "C", 2), ("C", "D", 4), ("D", "E", 1)]
    names = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    p = w / w.sum(axis=1, keepdims=True)
    s = np.full(len(names), 1 / len(names))
    for _ in range(2000):
        s = 0.15 / len(names) + 0.85 * p.T @ s
    df = spark.createDataFrame(edges, "a string, b string, w long")
    got = {r.node: r.score for r in graph.weighted_rank(df).collect()}
    for n in names:
        assert got[n] == pytest.approx(s[idx[n]], rel=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-12)


def test_hops_match_breadth_first_search(spark):
    legs = [("ATL", "B"), ("B", "C"), ("ATL", "D"), ("D", "C"), ("C", "E"), ("E", "ATL"), ("F", "G")]
    rows = [(o, d, "False") for o, d in legs] + [("ATL", "G", "True")]
    df = spark.createDataFrame(rows, "Origin string, Dest string, Cancelled string")
    got = {r.airport: (r.hops, r.via) for r in graph.hops_from(df, "ATL").collect()}
    assert got == {"ATL": (0, None), "B": (1, "ATL"), "D": (1, "ATL"), "C": (2, "B"), "E": (3, "C")}


def test_distinct_estimates_within_bounds(spark):
    rows = [("big", f"T{i}") for i in range(30000)] + [("small", f"T{i % 37}") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: r.e for r in df.groupBy("g").agg(approx.distinct_estimate("v").alias("e")).collect()}
    assert got["small"] == 37
    assert abs(got["big"] - 30000) / 30000 < 0.05


def test_quantiles_within_rank_bound(spark):
    rnd = random.Random(5)
    values = [float(rnd.randint(30, 400)) for _ in range(2000)] + [float("nan")]
    rows = [("A", "B", v) for v in values] + [("A", "C", None)]
    df = spark.createDataFrame(rows, "Origin string, Dest string, AirTime double")
    r = approx.airtime_quantiles_by_route(df).collect()
    assert len(r) == 1 and r[0].flights == 2000
    ordered = sorted(v for v in values if v == v)
    for q, got in ((0.5, r[0].p50), (0.9, r[0].p90)):
        exact_rank = int(np.ceil(q * len(ordered)))
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
        assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(ordered))


def test_null_profile_counts(spark):
    rows = [("a", 1.0), (" ", float("nan")), (None, None), ("a", 1.0)]
    df = spark.createDataFrame(rows, "s string, x double")
    got = {r.column_name: tuple(r)[1:] for r in quality.null_profile(df).collect()}
    assert got == {"s": (4, 1, 1, 0, 2), "x": (4, 1, 0, 1, 2)}


def test_global_row_number_is_a_total_order(spark):
    from flightlens.operators.ordering import global_row_number

    rnd = random.Random(9)
    rows = [(float(rnd.randint(0, 20)), f"n{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "score double, node string")
    got = global_row_number(df, [F.col("score").desc(), F.col("node").asc()], "rank", partitions=5).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r.score, r.node) for r in sorted(got, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in got) == list(range(1, 501))
