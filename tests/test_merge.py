"""Incremental merges equal a full recount, whatever the batching, replays or interruptions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from flightlens.operators.cooccurrence import expand_cross_pairs, pair_counts
from flightlens.plans.merge import current_pairs, merge_pair_batch, merge_status_batch, rows_in_range, rows_meeting
from flightlens.plans.versioned import VersionedState


def _rows(n, seed):
    rnd = random.Random(seed)
    return [
        (dt.date(2021, 1, rnd.randint(1, 4)), rnd.choice(["X", "Y", None]), rnd.choice(["A", "B", "C", "D", None, ""]), rnd.randint(0, 5))
        for _ in range(n)
    ]


def _as_dict(df):
    return {(r.flight_1, r.flight_2): r.common_origin for r in df.collect()}


def test_pair_merge_equals_recount(spark, tmp_path):
    rows = _rows(400, 1)
    df = spark.createDataFrame(rows, "FlightDate date, Origin string, Airline string, batch int")
    root = str(tmp_path / "state")
    for b in range(6):
        merge_pair_batch(spark, root, df.where(F.col("batch") == b), f"b{b}")
    merge_pair_batch(spark, root, df.where(F.col("batch") == 2), "b2")
    merge_pair_batch(spark, root, df.where(F.col("batch") == 3), "b3-again")
    assert _as_dict(current_pairs(spark, root)) == _as_dict(pair_counts(df))


def test_pair_merge_with_small_blocks_equals_recount(spark, tmp_path):
    rnd = random.Random(7)
    names = [f"N{i:02d}" for i in range(12)]
    rows = [(dt.date(2021, 1, 1), "HOT", rnd.choice(names), rnd.randint(0, 3)) for _ in range(300)]
    rows += _rows(100, 8)
    df = spark.createDataFrame(rows, "FlightDate date, Origin string, Airline string, batch int")
    root = str(tmp_path / "state")
    for b in range(6):
        merge_pair_batch(spark, root, df.where(F.col("batch") == b), f"b{b}", block_size=2)
    assert _as_dict(current_pairs(spark, root)) == _as_dict(pair_counts(df))


def test_cross_pairs_equal_the_product(spark):
    groups = [
        ("g1", ["A", "C", "E", "G", "I"], ["B", "D", "F"]),
        ("g2", ["Z"], ["A", "B", "C", "D", "E", "F", "G"]),
        ("g3", [], ["A"]),
        ("g4", ["Q"], ["P"]),
        (None, ["X", "Y"], ["W"]),
    ]
    df = spark.createDataFrame(groups, "g string, left array<string>, right array<string>")
    def key(t):
        return (t[0] or "", t[0] is None, t[1], t[2])

    got = sorted((tuple(r) for r in expand_cross_pairs(df, ["g"], "left", "right", block_size=2).collect()), key=key)
    want = sorted(((g, min(a, b), max(a, b)) for g, left, right in groups for a in left for b in right), key=key)
    assert got == want


def test_interrupted_batch_leaves_no_trace(spark, tmp_path):
    rows = _rows(200, 2)
    df = spark.createDataFrame(rows, "FlightDate date, Origin string, Airline string, batch int")
    root = str(tmp_path / "state")
    merge_pair_batch(spark, root, df.where("batch < 3"), "first")
    state = VersionedState(spark, root)
    # An interrupted run wrote members but never committed them.
    df.where("batch >= 3").select("FlightDate", "Origin", "Airline").write.parquet(state.new_path("members"))
    merge_pair_batch(spark, root, df.where("batch >= 3"), "second")
    assert _as_dict(current_pairs(spark, root)) == _as_dict(pair_counts(df))


def test_compaction_keeps_the_same_pairs(spark, tmp_path):
    rows = _rows(300, 5)
    df = spark.createDataFrame(rows, "FlightDate date, Origin string, Airline string, batch int")
    root = str(tmp_path / "state")
    for b in range(6):
        merge_pair_batch(spark, root, df.where(F.col("batch") == b), f"b{b}")
    state = VersionedState(spark, root)
    assert len(state.tables()["members"]) == 6
    folders = state.appended("members", state.tables()["members"][-1], fan=7)
    assert len(folders) == 1
    assert spark.read.parquet(*folders).count() == spark.read.parquet(*state.tables()["members"]).count() + spark.read.parquet(state.tables()["members"][-1]).count()
    assert _as_dict(current_pairs(spark, root)) == _as_dict(pair_counts(df))


def test_a_large_old_folder_is_not_rewritten(spark, tmp_path):
    state = VersionedState(spark, str(tmp_path / "state"))
    for i in range(11):
        path = state.new_path("rows")
        spark.range(1000 if i == 0 else 1).write.parquet(path)
        state.commit(f"b-{i}", {"rows": state.appended("rows", path, fan=4)})
        if i == 3:
            (large,) = state.tables()["rows"]
    folders = state.tables()["rows"]
    assert large in folders and len(folders) == 5  # two merged ones of four rows' folders, and three new ones
    assert state.read("rows").count() == 1010


def test_stored_rows_are_cut_to_the_batch_dates(spark):
    stored = spark.createDataFrame(
        [(dt.date(2021, 1, 1), "A"), (dt.date(2021, 1, 2), "B"), (None, "C"), (dt.date(2021, 1, 3), "D")],
        "FlightDate date, Airline string",
    )
    batch = spark.createDataFrame([(dt.date(2021, 1, 2),), (dt.date(2021, 1, 3),)], "FlightDate date")
    assert sorted(r.Airline for r in rows_meeting(stored, batch, "FlightDate").collect()) == ["B", "D"]
    with_null = batch.unionByName(spark.createDataFrame([(None,)], "FlightDate date"))
    assert sorted(r.Airline for r in rows_meeting(stored, with_null, "FlightDate").collect()) == ["B", "C", "D"]


def test_pair_merge_with_missing_dates_and_spread_batches(spark, tmp_path):
    rnd = random.Random(7)
    rows = [
        (rnd.choice([dt.date(2021, 1, d) for d in range(1, 9)] + [None]), rnd.choice(["X", "Y"]),
         rnd.choice(["A", "B", "C", "D", "E"]), rnd.randint(0, 7))
        for _ in range(500)
    ]
    df = spark.createDataFrame(rows, "FlightDate date, Origin string, Airline string, batch int")
    root = str(tmp_path / "state")
    for b in range(8):
        merge_pair_batch(spark, root, df.where(F.col("batch") == b), f"b{b}")
    assert _as_dict(current_pairs(spark, root)) == _as_dict(pair_counts(df))


def test_stored_rows_are_cut_to_the_batch_range(spark):
    t = dt.datetime(2022, 3, 1, 12)
    stored = spark.createDataFrame(
        [(t, "a"), (t + dt.timedelta(hours=1), "b"), (None, "c"), (t + dt.timedelta(days=3), "d")],
        "recorded_at timestamp, job_id string",
    )
    batch = spark.createDataFrame([(t + dt.timedelta(hours=1),), (t + dt.timedelta(days=3),)], "recorded_at timestamp")
    assert sorted(r.job_id for r in rows_in_range(stored, batch, "recorded_at").collect()) == ["b", "d"]
    with_null = batch.unionByName(spark.createDataFrame([(None,)], "recorded_at timestamp"))
    assert sorted(r.job_id for r in rows_in_range(stored, with_null, "recorded_at").collect()) == ["b", "c", "d"]
    only_null = spark.createDataFrame([(None,)], "recorded_at timestamp")
    assert [r.job_id for r in rows_in_range(stored, only_null, "recorded_at").collect()] == ["c"]


def test_a_batch_of_one_job_leaves_other_buckets_in_place(spark, tmp_path):
    t = dt.datetime(2022, 1, 1)
    schema = "job_id string, state string, state_start_time timestamp, recorded_at timestamp, details string"
    root = str(tmp_path / "jobs")
    merge_status_batch(spark, root, spark.createDataFrame([(f"j{i}", "PENDING", t, t, None) for i in range(40)], schema), "poll-0")
    before = VersionedState(spark, root).tables()["jobs"]
    later = t + dt.timedelta(minutes=1)
    out = merge_status_batch(spark, root, spark.createDataFrame([("j7", "DONE", later, later, None)], schema), "poll-1")
    after = VersionedState(spark, root).tables()["jobs"]
    assert len(before) > 10 and before.keys() == after.keys()
    assert sum(before[bucket] != after[bucket] for bucket in before) == 1
    assert {r.job_id for r in out.collect() if r.finished} == {"j7"} and out.count() == 40


def test_batch_ids_are_told_apart(spark, tmp_path):
    state = VersionedState(spark, str(tmp_path / "log"))
    for batch in ("load-3", "load-1", "load-2", "load", "load-007"):
        state.commit(batch, {})
    applied = VersionedState(spark, str(tmp_path / "log")).applied
    assert all(map(applied, ["load-1", "load-2", "load-3", "load", "load-007"]))
    assert not any(map(applied, ["load-0", "load-4", "load-7", "load-03", "other-1"]))
