"""Streaming jobs: each takes a streaming DataFrame and output locations and starts a query.

Progress lives in the query's checkpoint folder; outputs are either Spark's
exactly-once file sink or a versioned state (``plans.versioned``) written from
``foreachBatch`` with query and epoch as the batch id, so a restarted query
neither loses nor double-counts a micro-batch.
"""

from __future__ import annotations

import json
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.functions.flags import flag_is_true
from flightlens.functions.times import utc_date
from flightlens.operators.jobs import FINAL_STATES, OBSERVATION_COLUMNS, distinct_observations, polling_sessions
from flightlens.operators.reports import audit_states, latest_report_files, report_state, run_reports
from flightlens.operators.task_sizes import dealt_by_value
from flightlens.plans.merge import merge_pair_batch, merge_status_batch, null_safe_equal, rows_in_range
from flightlens.plans.versioned import VersionedState, buckets_of, read_text
from flightlens.sources.lines import line_triples

SECONDS_PER_DAY = 86_400


def _start(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def batch_name(spark: SparkSession, checkpoint: str, epoch_id: int) -> str:
    """Names a micro-batch by its query and epoch.

    Epochs count from 0 again under a new checkpoint; the query's own id, kept in
    its checkpoint, tells those batches from the ones an earlier query applied.
    """
    query = json.loads(read_text(spark, f"{checkpoint}/metadata"))["id"]
    return f"{query}-{epoch_id}"


def versioned_snapshot(state_root: str, name: str, checkpoint: str):
    """A ``foreachBatch`` function storing each micro-batch output as the table's new version."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        state = VersionedState(batch.sparkSession, state_root)
        named = batch_name(batch.sparkSession, checkpoint, epoch_id)
        if state.applied(named):
            return
        path = state.new_path(name)
        batch.write.parquet(path)
        state.commit(named, {name: path})

    return write


def read_state_table(spark, state_root: str, name: str) -> DataFrame | None:
    return VersionedState(spark, state_root).read(name)


def line_pair_counts_stream(
    lines: DataFrame, state_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep pair counts of text lines current; each micro-batch adds only new group members."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_pair_batch(
            batch.sparkSession, state_root, line_triples(batch), batch_name(batch.sparkSession, checkpoint, epoch_id), ("flight_date", "origin"), "airline"
        )

    return _start(lines.writeStream.foreachBatch(apply), checkpoint, available_now)


def job_state_stream(events: DataFrame, state_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep every job's current state as status observations arrive."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_status_batch(batch.sparkSession, state_root, batch, batch_name(batch.sparkSession, checkpoint, epoch_id))

    return _start(events.writeStream.foreachBatch(apply), checkpoint, available_now)


def lateness_deadline(date_col: str = "FlightDate", grace_days: int = 7) -> F.Column:
    """Midnight UTC ``grace_days + 1`` days after a flight date: the end of its date plus the grace."""
    return F.timestamp_seconds((F.unix_date(F.col(date_col)) + F.lit(grace_days + 1)) * F.lit(SECONDS_PER_DAY))


def daily_cancellations_stream(
    flights: DataFrame,
    state_root: str,
    late_path: str,
    checkpoint_root: str,
    grace_days: int = 7,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Daily flights and cancellations per airline; rows past the lateness limit go to ``late_path``.

    A row is late when it was loaded more than ``grace_days`` after the end of
    its flight date. Counts are a streaming aggregation (state: one row per
    date and airline) written as a new version after each micro-batch; late
    rows go to a file sink and are counted nowhere else.
    """
    dated = flights.where(F.col("FlightDate").isNotNull()).withColumn("deadline", lateness_deadline("FlightDate", grace_days))
    kept = dated.where(F.col("ingested_at") <= F.col("deadline"))
    late = dated.where(F.col("ingested_at") > F.col("deadline")).drop("deadline")
    counts = kept.groupBy("FlightDate", F.col("Airline").alias("airline")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(flag_is_true("Cancelled")).alias("cancelled")
    )
    q_counts = _start(
        counts.writeStream.outputMode("complete").foreachBatch(versioned_snapshot(state_root, "daily", f"{checkpoint_root}/daily")),
        f"{checkpoint_root}/daily",
        available_now,
    )
    q_late = _start(late.writeStream.format("parquet").option("path", late_path), f"{checkpoint_root}/late", available_now)
    return q_counts, q_late


def report_audit_stream(files: DataFrame, state_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the audit state of each run's reports current as report files land.

    A later file replaces an earlier one (by write time, then version) even if
    it is worse. The table ``states`` holds verdicts, not contents, in hash
    buckets by run folder; a micro-batch rewrites only the buckets it touches.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        state = VersionedState(batch.sparkSession, state_root)
        named = batch_name(batch.sparkSession, checkpoint, epoch_id)
        if state.applied(named):
            return
        landed = latest_report_files(batch)
        states = landed.select(
            "base_path", "report", report_state(F.col("report"), F.col("content")).alias("state"), "generation", "updated_at"
        )
        stored = state.read("states", buckets_of(landed, "base_path"))
        if stored is not None:
            states = states.unionByName(stored)
        latest = states.groupBy("base_path", "report").agg(
            F.max_by(F.struct("state", "generation", "updated_at"), F.struct("updated_at", "generation")).alias("s")
        )
        written = state.write_buckets("states", latest.select("base_path", "report", "s.*"), "base_path")
        state.commit(named, {"states": state.replaced_buckets("states", written)})

    return _start(files.writeStream.foreachBatch(apply), checkpoint, available_now)


def current_report_audit(spark: SparkSession, state_root: str, submissions: DataFrame) -> DataFrame:
    """The streamed audit states of both reports of every accepted run, and whether the run succeeded."""
    states = read_state_table(spark, state_root, "states")
    if states is None:
        states = spark.createDataFrame([], "base_path string, report string, state string")
    return audit_states(run_reports(submissions), states)


def flight_dedup_stream(flights: DataFrame, state_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each distinct flight row once in the stored table ``flights``, however late it arrives.

    Copies share ``ingested_at``, so a micro-batch is compared with the stored rows
    of its own range of load times only. No row is dropped for its age.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        state = VersionedState(batch.sparkSession, state_root)
        named = batch_name(batch.sparkSession, checkpoint, epoch_id)
        if state.applied(named):
            return
        fresh, stored = dealt_by_value(batch).distinct(), state.read("flights")
        if stored is not None:
            near = rows_in_range(stored, batch, "ingested_at")
            fresh = fresh.join(near, null_safe_equal(fresh, near, batch.columns), "left_anti")
        path = state.new_path("flights")
        fresh.write.parquet(path)
        state.commit(named, {"flights": state.appended("flights", path)})

    return _start(flights.writeStream.foreachBatch(apply), checkpoint, available_now)


def ingest_volume_hourly_stream(
    flights: DataFrame, state_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Rows per UTC hour of load time, rows without a flight date, and the largest load lag in days."""
    lag = F.datediff(utc_date("ingested_at"), F.col("FlightDate"))
    hourly = flights.groupBy(F.window("ingested_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("FlightDate").isNull()).alias("null_dates"),
        F.max(lag).cast("int").alias("max_lag_days"),
    ).select(F.col("w.start").alias("window_start"), "rows", "null_dates", "max_lag_days")
    return _start(
        hourly.writeStream.outputMode("complete").foreachBatch(versioned_snapshot(state_root, "hourly", checkpoint)),
        checkpoint,
        available_now,
    )


def job_run_sessions_stream(
    events: DataFrame,
    state_root: str,
    checkpoint: str,
    silence_seconds: int = 1800,
    available_now: bool = True,
) -> StreamingQuery:
    """Polling sessions per job, kept current as status observations arrive.

    Each micro-batch stores its observations not seen before, then recomputes
    the sessions of only the jobs it touched from their stored observations,
    so late or out-of-order observations land in the right session. Both tables
    lie in hash buckets by job, and only the buckets of these jobs are read.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        state = VersionedState(spark, state_root)
        named = batch_name(spark, checkpoint, epoch_id)
        if state.applied(named):
            return
        fresh = distinct_observations(batch)
        stored = state.read("observations", buckets_of(batch, "job_id"))
        if stored is not None:
            near = rows_in_range(stored, batch, "recorded_at")
            fresh = fresh.join(near, null_safe_equal(fresh, near, OBSERVATION_COLUMNS), "left_anti")
        added = state.write_buckets("observations", fresh, "job_id")
        observations = state.appended_buckets("observations", added)
        if not added:
            state.commit(named, state.tables())
            return
        touched = spark.read.parquet(*chain(*added.values())).select("job_id").distinct()
        everything = spark.read.parquet(*chain(*(observations[bucket] for bucket in added)))
        sessions = polling_sessions(everything.join(touched, "job_id", "left_semi"), silence_seconds)
        previous = state.read("sessions", list(added))
        if previous is not None:
            sessions = previous.join(touched, "job_id", "left_anti").unionByName(sessions)
        written = state.write_buckets("sessions", sessions, "job_id")
        state.commit(named, {"observations": observations, "sessions": state.replaced_buckets("sessions", written)})

    return _start(events.writeStream.foreachBatch(apply), checkpoint, available_now)


def submissions_and_observations(submissions: DataFrame, events: DataFrame) -> DataFrame:
    """Both as one stream: a job's request and ids with ``submitted_at``, an observation's job and state with ``recorded_at``."""
    text, number, time = (F.lit(None).cast(kind) for kind in ("string", "bigint", "timestamp"))
    accepted = (F.col("http_status") == 201) & F.col("job_id").isNotNull()
    return submissions.select(
        "request_id", F.when(accepted, F.col("job_id")).alias("job_id"), "cluster_name", "submitted_at", time.alias("recorded_at"), text.alias("state")
    ).unionByName(
        events.select(number.alias("request_id"), "job_id", text.alias("cluster_name"), time.alias("submitted_at"), "recorded_at", "state")
    )


def unfinished_jobs_stream(
    arriving: DataFrame, state_root: str, checkpoint: str, limit_minutes: int = 60, available_now: bool = True
) -> StreamingQuery:
    """Add to the stored table ``unfinished`` every accepted job not known to have ended within the limit.

    ``arriving`` are ``submissions_and_observations``, each kind in its order of
    time. A job is judged once both kinds have passed its deadline, since an end
    recorded in time could arrive until then. The size of micro-batches therefore
    does not matter, and nothing already judged is taken back.

    The state holds only jobs that still wait, and ends that could still matter:
    about the last ``limit_minutes`` of both, however long the history.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        state = VersionedState(spark, state_root)
        named = batch_name(spark, checkpoint, epoch_id)
        if state.applied(named):
            return
        waiting = state.read("waiting")
        rows = batch if waiting is None else batch.unionByName(waiting)
        submitted, recorded = rows.agg(F.max(F.unix_micros("submitted_at")), F.max(F.unix_micros("recorded_at"))).first()
        passed = F.lit(None if None in (submitted, recorded) else min(submitted, recorded)).cast("long")
        limit = F.make_dt_interval(mins=F.lit(limit_minutes))
        started = F.col("submitted_at").isNotNull()
        is_judged = lambda start: F.coalesce(F.unix_micros(start + limit) < passed, F.lit(False))
        rows = rows.withColumn("done", is_judged(F.coalesce("submitted_at", "recorded_at")))
        due = rows.where(started & F.col("job_id").isNotNull() & F.col("done")).withColumn("deadline", F.col("submitted_at") + limit)
        ends = rows.where(~started & F.col("state").isin(*FINAL_STATES)).select(F.col("job_id").alias("ended"), F.col("recorded_at").alias("ended_at"))
        in_time = (F.col("job_id") == F.col("ended")) & F.col("ended_at").between(F.col("submitted_at"), F.col("deadline"))
        unfinished, kept = state.new_path("unfinished"), state.new_path("waiting")
        late = due.join(ends, in_time, "left_anti")
        late.select("request_id", "job_id", "cluster_name", "submitted_at", "deadline").write.parquet(unfinished)
        # The latest row of each kind stays too: it tells up to when that kind has arrived.
        latest = (F.unix_micros("submitted_at") == F.lit(submitted)) | (F.unix_micros("recorded_at") == F.lit(recorded))
        matters = F.when(started, F.col("job_id").isNotNull()).otherwise(F.col("state").isin(*FINAL_STATES))
        rows.where(F.coalesce(latest, F.lit(False)) | (matters & ~F.col("done"))).drop("done").distinct().write.parquet(kept)
        state.commit(named, {"unfinished": state.appended("unfinished", unfinished), "waiting": [kept]})

    return _start(arriving.writeStream.foreachBatch(apply), checkpoint, available_now)
