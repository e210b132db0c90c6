"""Incremental jobs that merge new batches into stored tables.

``merge_pair_batch`` keeps airline pair counts equal to a full recount while
flights arrive in batches; ``merge_status_batch`` keeps the current state of
every job while status observations arrive. Both keep exactly the state
needed to merge later batches (group membership; distinct observations) and
skip batch ids they have already applied.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.times import utc_date
from flightlens.operators.cooccurrence import BLOCK_SIZE, expand_cross_pairs, expand_pairs
from flightlens.operators.jobs import FINAL_STATES, OBSERVATION_COLUMNS, distinct_observations, state_rank
from flightlens.plans.versioned import VersionedState, buckets_of
from flightlens.session import scratch_path
from flightlens.sources.tables import read_table

PAIR_SCHEMA = "flight_1 string, flight_2 string, common_origin bigint"


def null_safe_equal(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> F.Column:
    """Join condition: every column equal, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def merge_pair_batch(
    spark: SparkSession,
    state_root: str,
    rows: DataFrame,
    batch_id: str | list[str],
    keys: Sequence[str] = ("FlightDate", "Origin"),
    item: str = "Airline",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Merge a batch of rows into the stored pair counts and return the current pair table.

    Only (group, item) memberships not seen before count: each adds a pair
    with every other new member of its group and with every earlier member.
    Repeated rows, re-delivered rows and re-applied batches add nothing.
    New and stored members meet as one sorted list per group on each side,
    and lists longer than ``block_size`` are expanded block by block, so a
    hot group's pairs never run in one task. ``batch_id`` may name several
    batches whose rows are merged at once; they count as applied together.
    """
    state = VersionedState(spark, state_root)
    if all(map(state.applied, [batch_id] if isinstance(batch_id, str) else batch_id)):
        return current_pairs(spark, state_root)
    cols = [*keys, item]
    batch = rows.where(F.col(item).isNotNull()).select(*cols).distinct()
    old = state.read("members")
    if old is not None:
        old = rows_meeting(old, batch, keys[0])
    new = batch if old is None else batch.join(old, null_safe_equal(batch, old, cols), "left_anti")
    members_path = state.new_path("members")
    new.sortWithinPartitions(*keys).write.parquet(members_path)
    new = spark.read.parquet(members_path)

    # Groups are keyed by one struct of the key columns: struct equality
    # matches NULL fields, and joining on the grouping column reuses the
    # grouping's partitioning instead of shuffling both sides again.
    # Every new pair occurrence enters the one final aggregation with the
    # stored counts as a 1; partial sums on the map side combine them.
    new_groups = group_members(new, keys, item, "new_members")
    pairs = expand_pairs(
        new_groups.select("g.*", F.col("new_members").alias("airlines")), keys, block_size=block_size
    ).select("flight_1", "flight_2")
    if old is not None:
        both = new_groups.join(group_members(old, keys, item, "old_members"), "g").select(
            "g.*", "new_members", "old_members"
        )
        pairs = pairs.unionByName(
            expand_cross_pairs(both, keys, "new_members", "old_members", block_size).select("flight_1", "flight_2")
        )
    previous = state.read("pairs")
    if previous is None:
        previous = spark.createDataFrame([], PAIR_SCHEMA)
    merged = (
        previous.unionByName(pairs.select("flight_1", "flight_2", F.lit(1).cast("long").alias("common_origin")))
        .groupBy("flight_1", "flight_2")
        .agg(F.sum("common_origin").cast("long").alias("common_origin"))
    )
    pairs_path = state.new_path("pairs")
    merged.write.parquet(pairs_path)
    state.commit(batch_id, {"members": state.appended("members", members_path), "pairs": pairs_path})
    return current_pairs(spark, state_root)


def group_members(members: DataFrame, keys: Sequence[str], item: str, name: str) -> DataFrame:
    """``g`` (a struct of the key columns) and ``name``, the sorted distinct items of that group."""
    return members.groupBy(F.struct(*keys).alias("g")).agg(F.sort_array(F.collect_set(item)).alias(name))


def rows_meeting(stored: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """The stored rows whose ``column`` value occurs in ``batch``: the only ones a merge on it can meet.

    The batch's range of values reaches the Parquet scan, where member files are
    sorted on the keys; a semi-join then keeps its exact values. NULL matches NULL.
    """
    near, values = rows_in_range(stored, batch, column), batch.select(column).distinct()
    return near.join(values, near[column].eqNullSafe(values[column]), "left_semi")


def rows_in_range(stored: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """The stored rows whose ``column`` lies within the batch's range (or is NULL when the batch has NULLs).

    Status observations are identified together with their recording time,
    and a batch is a period of recordings, so stored observations outside
    that period cannot match any of them; the range reaches the Parquet scan.
    """
    lo, hi, nulls = batch.agg(F.min(column), F.max(column), F.count_if(F.col(column).isNull())).first()
    keep = F.col(column).between(lo, hi) if lo is not None else F.lit(False)
    if nulls:
        keep = keep | F.col(column).isNull()
    return stored.where(keep)


def current_pairs(spark: SparkSession, state_root: str) -> DataFrame:
    pairs = VersionedState(spark, state_root).read("pairs")
    return pairs if pairs is not None else spark.createDataFrame([], PAIR_SCHEMA)


JOB_STATE_SCHEMA = (
    "job_id string, state string, state_start_time timestamp, details string, recorded_at timestamp, "
    "first_seen timestamp, observations bigint"
)


def _ranked(prefix: str) -> F.Column:
    """Observation order first, then the payload, so ``greatest`` picks the later observation."""

    def c(name: str) -> F.Column:
        return F.col(f"{prefix}.{name}")

    return F.when(
        c("job_id").isNotNull(),
        F.struct(
            F.struct(
                c("state_start_time"), c("recorded_at"), state_rank(c("state")), c("state"), F.coalesce(c("details"), F.lit(""))
            ).alias("order"),
            c("state").alias("state"),
            c("state_start_time").alias("state_start_time"),
            c("details").alias("details"),
            c("recorded_at").alias("recorded_at"),
        ),
    )


def merge_status_batch(spark: SparkSession, state_root: str, events: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of status observations into the stored job state table and return it.

    Jobs are stored in hash buckets; only buckets with a job of the batch are read and rewritten.
    """
    state = VersionedState(spark, state_root)
    if state.applied(batch_id):
        return current_job_state(spark, state_root)
    batch = distinct_observations(events)
    old_obs = state.read("observations")
    if old_obs is not None:
        old_obs = rows_in_range(old_obs, batch, "recorded_at")
    new = batch if old_obs is None else batch.join(
        old_obs, null_safe_equal(batch, old_obs, OBSERVATION_COLUMNS), "left_anti"
    )
    obs_path = state.new_path("observations")
    new.write.parquet(obs_path)
    new = spark.read.parquet(obs_path)
    touched = buckets_of(new, "job_id")
    per_job = new.groupBy("job_id").agg(
        F.max_by(
            F.struct("state", "state_start_time", "details", "recorded_at"),
            F.struct(
                "state_start_time", "recorded_at", state_rank(F.col("state")), "state", F.coalesce(F.col("details"), F.lit(""))
            ),
        ).alias("w"),
        F.min("state_start_time").alias("first_seen"),
        F.count(F.lit(1)).alias("observations"),
    ).select("job_id", "w.state", "w.state_start_time", "w.details", "w.recorded_at", "first_seen", "observations")
    previous = state.read("jobs", touched)
    if previous is None:
        previous = spark.createDataFrame([], JOB_STATE_SCHEMA)
    a, b = previous.alias("a"), per_job.alias("b")
    best = F.greatest(_ranked("a"), _ranked("b"))
    merged = a.join(b, F.col("a.job_id") == F.col("b.job_id"), "full_outer").select(
        F.coalesce(F.col("a.job_id"), F.col("b.job_id")).alias("job_id"),
        best["state"].alias("state"),
        best["state_start_time"].alias("state_start_time"),
        best["details"].alias("details"),
        best["recorded_at"].alias("recorded_at"),
        F.least(F.col("a.first_seen"), F.col("b.first_seen")).alias("first_seen"),
        (F.coalesce(F.col("a.observations"), F.lit(0)) + F.coalesce(F.col("b.observations"), F.lit(0))).alias(
            "observations"
        ),
    )
    jobs = state.replaced_buckets("jobs", state.write_buckets("jobs", merged, "job_id"))
    state.commit(batch_id, {"observations": state.appended("observations", obs_path), "jobs": jobs})
    return current_job_state(spark, state_root)


def current_job_state(spark: SparkSession, state_root: str) -> DataFrame:
    jobs = VersionedState(spark, state_root).read("jobs")
    if jobs is None:
        jobs = spark.createDataFrame([], JOB_STATE_SCHEMA)
    return jobs.select(
        "job_id",
        "state",
        "state_start_time",
        "details",
        "first_seen",
        F.col("observations").cast("long").alias("observations"),
        F.col("state").isin(*FINAL_STATES).alias("finished"),
    )


def batch_keys(df: DataFrame, ts_col: str, batch_days: int) -> list[int]:
    """Ids of the ``batch_days``-wide UTC periods from the earliest to the latest timestamp."""
    bucket = F.floor(F.unix_date(utc_date(ts_col)) / F.lit(batch_days)).cast("long")
    lo, hi = df.agg(F.min(bucket), F.max(bucket)).first()
    return [] if lo is None else list(range(lo, hi + 1))


def in_batch(ts_col: str, batch_days: int, key: int, first_day: int = 0) -> F.Column:
    """Rows of period ``key`` counted from ``first_day``, as a range on the raw column so the scan can skip row groups."""
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=first_day + key * batch_days)
    end = start + dt.timedelta(days=batch_days)
    return (F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end))


def merge_pending_days(spark: SparkSession, state_root: str, flights: DataFrame, days: Sequence[int]) -> DataFrame:
    """Merge the flights loaded on those of ``days`` (UTC, since 1970) not applied yet, in one commit."""
    state = VersionedState(spark, state_root)
    pending = [day for day in days if not state.applied(f"load-{day}")]
    if not pending:
        return current_pairs(spark, state_root)
    rows = flights.where(in_batch("ingested_at", pending[-1] - pending[0] + 1, 0, pending[0]))
    if pending != list(range(pending[0], pending[-1] + 1)):
        rows = rows.where(F.unix_date(utc_date("ingested_at")).isin(pending))
    return merge_pair_batch(spark, state_root, rows, [f"load-{day}" for day in pending])


def pair_counts_merge(spark: SparkSession, data_dir: str, single_days: int = 2) -> DataFrame:
    """Bring a fresh pair-count state up to date with the stored flights, by day of loading.

    All days that are waiting go into one commit, each recorded as a batch of its
    own; the last ``single_days`` are merged one by one, as a daily run would. The
    result equals a full recount after every commit.
    """
    flights = read_table(spark, data_dir, "flight_records")
    root = scratch_path(spark, "pair-counts-state")
    days = batch_keys(flights, "ingested_at", 1)
    merge_pending_days(spark, root, flights, days[:-single_days])
    for day in days[-single_days:]:
        merge_pending_days(spark, root, flights, [day])
    return current_pairs(spark, root)


def job_state_upsert(spark: SparkSession, data_dir: str, batch_days: int = 182) -> DataFrame:
    """Merge the stored status observations into a fresh job state table, period by period.

    One batch is also re-applied under a new id: its observations are already
    stored, so nothing changes.
    """
    events = read_table(spark, data_dir, "job_status_events")
    root = scratch_path(spark, "job-state")
    keys = batch_keys(events, "recorded_at", batch_days)
    for key in keys:
        merge_status_batch(spark, root, events.where(in_batch("recorded_at", batch_days, key)), f"poll-{key}")
    if keys:
        merge_status_batch(spark, root, events.where(in_batch("recorded_at", batch_days, keys[-1])), "replay")
    return current_job_state(spark, root)
