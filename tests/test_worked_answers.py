"""Answers worked out by hand on a few made-up rows with NULLs, ties and repeats."""

import datetime as dt

from flightlens.operators import cooccurrence, metrics, quality, reports

T = dt.datetime(2022, 1, 1, 10)
D1, D2 = dt.date(2022, 1, 1), dt.date(2022, 1, 2)
SUBMISSIONS = "request_id bigint, job_id string, cluster_name string, submitted_at timestamp, http_status int, base_path string"
EVENTS = "job_id string, state string, state_start_time timestamp, recorded_at timestamp, details string"


def after(seconds):
    return T + dt.timedelta(seconds=seconds)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def submissions_and_events(spark):
    submissions = [
        (1, "a", "c1", T, 201, "r"),
        (2, "b", None, T, 201, "r"),
        (3, "c", "c1", T, 201, "r"),
        (4, None, "c1", T, 400, "r"),
        (5, None, None, T, 500, "r"),
    ]
    events = [
        ("a", "RUNNING", after(10), after(20), None),
        ("a", "RUNNING", after(10), after(20), None),
        ("a", "ERROR", after(90.7), after(95), "boom"),
        ("a", "DONE", after(90.7), after(100), None),
        ("b", "RUNNING", after(10), after(20), None),
        ("unknown", "DONE", after(10), after(20), None),
    ]
    return spark.createDataFrame(submissions, SUBMISSIONS), spark.createDataFrame(events, EVENTS)


def test_airline_name_variants(spark):
    composed, decomposed, spaced = "É", "É", " é"
    flights = spark.createDataFrame([(n,) for n in (composed, decomposed, spaced, "Solo", "Solo", None)], "Airline string")
    got = {tuple(r) for r in quality.name_variants(flights).collect()}
    assert got == {("é", composed, 1, False), ("é", decomposed, 1, False), ("é", spaced, 1, True)}


def shared_groups(spark):
    flights = [
        (D1, "X", "A"), (D1, "X", "A"), (D1, "X", "B"), (D1, None, "A"), (None, None, "A"), (None, None, "B"), (D2, "X", None),
    ]
    return spark.createDataFrame(flights, "FlightDate date, Origin string, Airline string")


def test_airline_presence(spark):
    assert rows(cooccurrence.airline_presence(shared_groups(spark))) == [("A", 3, 1, 4, 2), ("B", 2, 1, 2, 2)]


def test_airline_pair_overlap(spark):
    assert rows(cooccurrence.pair_overlap(shared_groups(spark))) == [("A", "B", 2, 3, 2, 2 / 3)]


def test_cancellation_rate_by_origin(spark):
    flights = [
        (D1, "X", " TRUE ", "0"),
        (D1, "X", " TRUE ", "0"),
        (D2, "X", None, "1.0"),
        (D2, "X", "false", "maybe"),
        (None, "X", "true", "true"),
        (D1, None, "0", "0"),
    ]
    df = spark.createDataFrame(flights, "FlightDate date, Origin string, Cancelled string, Diverted string")
    assert rows(metrics.cancellation_rate_by_origin(df)) == [
        ("X", 2022, 4, 2, 1, 2, 0.5, 0.25),
        (None, 2022, 1, 0, 0, 0, 0.0, 0.0),
    ]


def test_missing_departure_by_airline(spark):
    flights = [
        (D1, "A", None, "true"),
        (D1, "A", None, "true"),
        (D2, "A", None, "1"),
        (None, "A", None, "true"),
        (D1, "A", None, None),
        (D1, "A", float("nan"), "true"),
        (D1, None, None, "false"),
    ]
    df = spark.createDataFrame(flights, "FlightDate date, Airline string, DepTime double, Cancelled string")
    assert rows(metrics.missing_departure_by_airline(df)) == [("A", False, 1, 1), ("A", True, 4, 2), (None, False, 1, 1)]


def test_report_owners(spark):
    submissions = [(1, "a", None, T, 201, "x/run"), (2, "b", None, after(10), 201, "x/run"), (3, "c", None, after(10), 201, "x/run")]
    files = [
        (1, "x/run/problem1/part-0", "{}", after(-1)),
        (2, "x/run/problem1/part-0", "{}", after(5)),
        (3, "x/run/problem1/part-0", "{}", after(10)),
        (4, "x/run/problem1/_SUCCESS", "", after(11)),
    ]
    owned = reports.report_owners(
        spark.createDataFrame(submissions, SUBMISSIONS),
        spark.createDataFrame(files, "generation bigint, path string, content string, updated_at timestamp"),
    )
    assert sorted((r.generation, r.owner_job_id, r.owner_submitted_at, r.latest_job_id, r.stale) for r in owned.collect()) == [
        (1, None, None, "c", True),
        (2, "a", T, "c", True),
        (3, "c", after(10), "c", False),
    ]


def test_latest_flight_legs(spark):
    leg, unnamed = (D1, "A", 7, "X", "Y", 900), (None,) * 6
    flights = [
        (*leg, "False", "False", 905.0, 60.0, T),
        (*leg, "False", "False", 905.0, 60.0, T),
        (*leg, "True", None, None, None, after(1)),
        (*unnamed, "True", None, 1.0, None, after(2)),
        (*unnamed, "False", None, 2.0, None, after(1)),
    ]
    schema = (
        "FlightDate date, Airline string, Flight_Number bigint, Origin string, Dest string, CRSDepTime int, "
        "Cancelled string, Diverted string, DepTime double, AirTime double, ingested_at timestamp"
    )
    legs = quality.latest_legs(spark.createDataFrame(flights, schema))
    assert legs._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
    assert rows(legs) == sorted(
        [(*leg, "True", None, None, None, after(1), 2), (*unnamed, "True", None, 1.0, None, after(2), 2)], key=repr
    )
