"""Streaming jobs on small made-up flight and status rows, replayed from files."""

import datetime as dt

from flightlens.streaming import jobs

FLIGHT_SCHEMA = "FlightDate date, Airline string, Cancelled string, ingested_at timestamp"


def _stream(spark, rows, schema, folder, slices):
    df = spark.createDataFrame(rows, schema)
    for i, part in enumerate(slices):
        spark.createDataFrame([rows[j] for j in part], schema).coalesce(1).write.parquet(f"{folder}/s{i:03d}")
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_daily_cancellations_drop_late_rows(spark, tmp_path):
    d = dt.date(2022, 3, 1)
    limit = dt.datetime(2022, 3, 9, 0, 0, 0)
    rows = [
        (d, "A", "True", dt.datetime(2022, 3, 2)),
        (d, "A", "False", dt.datetime(2022, 3, 2)),
        (d, "A", "1.00", limit),
        (d, "A", "True", limit + dt.timedelta(microseconds=1)),
        (d, None, "true", dt.datetime(2022, 3, 3)),
        (None, "A", "True", dt.datetime(2022, 3, 3)),
    ]
    source = _stream(spark, rows, FLIGHT_SCHEMA, str(tmp_path / "src"), [[0, 1], [2, 3], [4, 5]])
    root = str(tmp_path / "state")
    q1, q2 = jobs.daily_cancellations_stream(source, root, str(tmp_path / "late"), str(tmp_path / "ck"))
    q1.awaitTermination()
    q2.awaitTermination()
    got = {(r.FlightDate, r.airline): (r.flights, r.cancelled) for r in jobs.read_state_table(spark, root, "daily").collect()}
    assert got == {(d, "A"): (3, 2), (d, None): (1, 1)}
    late = spark.read.parquet(str(tmp_path / "late")).collect()
    assert [r.ingested_at for r in late] == [limit + dt.timedelta(microseconds=1)]


def test_dedup_stream_forwards_each_row_once(spark, tmp_path):
    t = dt.datetime(2022, 3, 2, 10)
    rows = [
        (dt.date(2022, 3, 1), "A", "False", t),
        (dt.date(2022, 3, 1), "A", "False", t),
        (dt.date(2022, 3, 1), "A", "False", t + dt.timedelta(hours=1)),
        (None, None, None, t),
        (None, None, None, t),
    ]
    source = _stream(spark, rows, FLIGHT_SCHEMA, str(tmp_path / "src"), [[0, 3], [1, 2, 4]])
    state = str(tmp_path / "state")
    jobs.flight_dedup_stream(source, state, str(tmp_path / "ck")).awaitTermination()
    got = jobs.read_state_table(spark, state, "flights").collect()
    assert len(got) == len(set(got)) == 3


def test_late_rows_and_a_new_checkpoint_lose_nothing(spark, tmp_path):
    t = dt.datetime(2022, 3, 2, 10)
    rows = [(dt.date(2022, 3, 1), str(i), "False", t - dt.timedelta(days=40 * i)) for i in range(4)]
    source = _stream(spark, rows, FLIGHT_SCHEMA, str(tmp_path / "src"), [[0], [1, 2]])
    state = str(tmp_path / "state")
    jobs.flight_dedup_stream(source, state, str(tmp_path / "ck")).awaitTermination()
    later = _stream(spark, rows, FLIGHT_SCHEMA, str(tmp_path / "later"), [[3, 0]])
    jobs.flight_dedup_stream(later, state, str(tmp_path / "new-ck")).awaitTermination()
    assert sorted(r.Airline for r in jobs.read_state_table(spark, state, "flights").collect()) == list("0123")


def test_hourly_volume_windows(spark, tmp_path):
    t = dt.datetime(2022, 3, 2, 10, 59, 59)
    rows = [
        (dt.date(2022, 3, 1), "A", "False", t),
        (None, "A", "False", t),
        (dt.date(2022, 2, 20), "A", "False", t + dt.timedelta(seconds=1)),
    ]
    source = _stream(spark, rows, FLIGHT_SCHEMA, str(tmp_path / "src"), [[0], [1, 2]])
    root = str(tmp_path / "state")
    jobs.ingest_volume_hourly_stream(source, root, str(tmp_path / "ck")).awaitTermination()
    got = {r.window_start: (r.rows, r.null_dates, r.max_lag_days) for r in jobs.read_state_table(spark, root, "hourly").collect()}
    assert got == {dt.datetime(2022, 3, 2, 10): (2, 1, 1), dt.datetime(2022, 3, 2, 11): (1, 0, 10)}


def test_session_stream_handles_late_observations(spark, tmp_path):
    t = dt.datetime(2022, 1, 1)
    schema = "job_id string, state string, state_start_time timestamp, recorded_at timestamp, details string"
    rows = [
        ("j", "PENDING", t, t, None),
        ("j", "DONE", t, t + dt.timedelta(minutes=50), None),
        ("j", "RUNNING", t, t + dt.timedelta(minutes=25), None),
        ("j", "RUNNING", t, t + dt.timedelta(minutes=25), None),
    ]
    source = _stream(spark, rows, schema, str(tmp_path / "src"), [[0, 1], [2], [3]])
    root = str(tmp_path / "state")
    jobs.job_run_sessions_stream(source, root, str(tmp_path / "ck")).awaitTermination()
    got = [tuple(r) for r in jobs.read_state_table(spark, root, "sessions").collect()]
    assert got == [("j", t, t + dt.timedelta(minutes=50), 3, "DONE")]


def test_unfinished_jobs_do_not_depend_on_batches(spark, tmp_path):
    t = dt.datetime(2022, 3, 2, 10)
    at = lambda minutes: t + dt.timedelta(minutes=minutes)
    submissions = [(1, "a", None, at(0), 201), (2, "b", "c", at(1), 201), (3, "c", "c", at(2), 201), (4, None, "c", at(3), 400), (5, "e", "c", at(62), 201)]
    events = [("a", "RUNNING", at(1)), ("a", "DONE", at(60)), ("a", "DONE", at(60)), ("b", "DONE", at(61.5)), ("x", "DONE", at(61.9)), ("c", "RUNNING", at(63))]
    results = []
    for number, cuts in enumerate(([5, 6], [1, 1], [2, 3])):
        folder = str(tmp_path / str(number))
        parts = lambda rows, n: [range(len(rows))[i : i + n] for i in range(0, len(rows), n)]
        schemas = ("request_id long, job_id string, cluster_name string, submitted_at timestamp, http_status int", "job_id string, state string, recorded_at timestamp")
        sources = [_stream(spark, rows, schema, f"{folder}/{k}", parts(rows, cuts[k])) for k, (rows, schema) in enumerate(zip((submissions, events), schemas))]
        jobs.unfinished_jobs_stream(jobs.submissions_and_observations(*sources), f"{folder}/state", f"{folder}/ck").awaitTermination()
        results.append(sorted(tuple(r) for r in jobs.read_state_table(spark, f"{folder}/state", "unfinished").collect()))
    assert results[0] == results[1] == results[2] == [(2, "b", "c", at(1), at(61))]
