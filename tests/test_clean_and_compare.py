"""Hand-worked answers of the clean flight table, the comparison of inputs and reports, and busy clusters. All rows are made up."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from flightlens.operators.airline_sets import top_airline_groups
from flightlens.operators.approx import pair_count_estimates
from flightlens.operators.concurrency import peak_concurrency
from flightlens.operators.cooccurrence import pair_counts
from flightlens.operators.delays import delay_propagation, late_departure_causes
from flightlens.operators.effects import airline_effects
from flightlens.operators.metrics import cancellation_excess_by_origin
from flightlens.operators.report_diff import report_changes
from flightlens.operators.restated import monthly_answers
from flightlens.plans.ingest import reconcile_inputs, write_clean_flights
from tests.test_worked_answers import D1, D2, EVENTS, SUBMISSIONS, T, after, rows

FLIGHTS = (
    "FlightDate date, Airline string, Flight_Number bigint, Origin string, Dest string, CRSDepTime int, OriginCityName string, "
    "DestCityName string, Cancelled string, Diverted string, DepTime double, AirTime double, ingested_at timestamp"
)


def leg(day, airline, loaded, cancelled="False", dep=900.0, air=60.0, city="Xtown", number=7):
    return (day, airline, number, "X", "Y", 900, city, None, cancelled, "0", dep, air, after(loaded))


def test_spelling_never_splits_a_leg(spark, tmp_path):
    flights = [
        leg(D1, "Éclair", 0),
        leg(D1, "Éclair", 5, cancelled="1.0", dep=float("nan"), air=None),
        leg(D1, " ÉCLAIR ", 5, cancelled="no", dep=None, air=70.0, city="xtown"),
        leg(D2, "Éclair", 1, number=8),
        leg(None, "Éclair", 1),
        leg(D1, " \t", 1),
        leg(None, None, 1),
    ]
    out = str(tmp_path / "clean")
    clean = write_clean_flights(spark.createDataFrame(flights, FLIGHTS), out)
    names = ("X", "Y", 900, "Xtown", None)
    assert rows(clean) == sorted(
        [(D1, "Éclair", 7, *names, True, False, None, 70.0), (D2, "Éclair", 8, *names, False, False, 900.0, 60.0)], key=repr
    )
    reasons = [r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()]
    assert sorted(reasons) == ["missing_airline", "missing_date", "missing_date"]


def test_inputs_are_reconciled_and_unread_lines_set_aside(spark, tmp_path):
    lines = ["2022-01-01, Éclair,X\r", "1/1/2022,ÉCLAIR,X,more", "2022-01-02,,X", "date,airline,origin", "2022-02-30,A,X", "", "2022-1-01,A,X", "13/1/2022,A,X"]
    flights = [(D1, "éclair", "X "), (D1, "éclair", "X"), (D1, "Solo", "X"), (D1, None, "X"), (None, "Solo", "X")]
    unread = str(tmp_path / "unread")
    got = reconcile_inputs(
        spark.createDataFrame([(v,) for v in lines], "value string"),
        spark.createDataFrame(flights, "FlightDate date, Airline string, Origin string"),
        unread,
    )
    assert rows(got) == sorted(
        [(D1, "éclair", "X", 2, 2, "both"), (D2, "", "X", 1, 0, "only_lines"), (D1, "solo", "X", 0, 1, "only_records")], key=repr
    )
    assert sorted((r.line, r.reason) for r in spark.read.parquet(unread).collect()) == sorted(
        [(v, "short_line" if v == "" else "invalid_date") for v in lines[3:]]
    )


def test_peak_concurrency_matches_a_count_at_every_moment(spark):
    rng = random.Random(3)
    hour = 3600
    submissions, events, spans = [], [], []
    for i in range(120):
        start, length = rng.randrange(0, 96) * hour, rng.choice([0, 1, 2, 30, 70]) * hour
        cluster = rng.choice(["a", "b", None])
        submissions.append((i, f"j{i}", cluster, after(start), 201, "r"))
        state = rng.choice(["DONE", "RUNNING"])
        events += [(f"j{i}", state, after(start + length), after(start + length), None)] * 2
        spans.append((cluster, after(start), after(start + length)))
    expected = {}
    for hours in range(-10, 180):
        at = after(hours * hour)
        for cluster in ("a", "b", None):
            n = sum(c == cluster and s <= at < e for c, s, e in spans)
            if n > expected.get((cluster, at.date()), (0,))[0]:
                expected[cluster, at.date()] = (n, at)
    got = peak_concurrency(spark.createDataFrame(submissions, SUBMISSIONS), spark.createDataFrame(events, EVENTS))
    assert {(r.cluster, r.day): (r.peak_jobs, r.peak_at) for r in got.collect()} == expected


def test_excess_counts_calendar_days(spark):
    day = lambda n: dt.date(2022, 3, 1) + dt.timedelta(days=n)
    flights = [(day(0), "X", "true")] + [(day(1), "X", "0")] * 3 + [(day(28), "X", "1")] * 2 + [(day(60), "X", "true"), (day(28), "Z", None)]
    got = cancellation_excess_by_origin(spark.createDataFrame(flights, "FlightDate date, Origin string, Cancelled string"))
    assert rows(got) == sorted(
        [
            ("X", day(0), 1, 1, 0, 0, None),
            ("X", day(1), 3, 0, 1, 1, -3.0),
            ("X", day(28), 2, 2, 4, 1, 1.5),
            ("X", day(60), 1, 1, 0, 0, None),
            ("Z", day(28), 1, 0, 0, 0, None),
        ],
        key=repr,
    )


def test_months_are_restated_from_one_scan(spark, tmp_path):
    closed = dt.datetime(2022, 2, 8)
    early, late = closed - dt.timedelta(microseconds=1), closed
    flight = lambda airline, loaded, dep=1.0: (D1, airline, "Los Angeles, CA", "New York, NY", "true", "false", dep, 300.0, loaded)
    flights = [flight("B", early), flight(None, late, None), flight(None, late, None)]
    schema = (
        "FlightDate date, Airline string, OriginCityName string, DestCityName string, Cancelled string, Diverted string, "
        "DepTime double, AirTime double, ingested_at timestamp"
    )
    spark.createDataFrame(flights, schema).write.parquet(str(tmp_path / "flights"))
    got = monthly_answers(spark.read.parquet(str(tmp_path / "flights")))
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert rows(got) == [(D1, "B", None, 1, 2, 0, 0, 300.0, 300.0, 0, 1, 2)]


def test_reports_written_at_the_same_time_follow_their_version(spark):
    # Pair and summary documents made up for the test.
    pair = lambda *names: "{" + ",".join(f'"{i}":{{"flight_1":"{a}","flight_2":"{b}","common_origin":1}}' for i, (a, b) in enumerate(names, 1)) + "}"
    answers = lambda first: "[" + ",".join(f'{{"q{i}":"{first if i == 1 else "same"}"}}' for i in range(1, 6)) + "]"
    files = [
        (3, "r/problem1/part-0", pair(("A", "B"), ("B", "C")), T),
        (1, "r/problem1/part-0", pair(("A", "C"), ("A", "B")), T),
        (2, "r/problem1/part-0", "{oops", T),
        (4, "r/problem1/part-0", pair(("B", "C"), ("A", "B")), after(1)),
        (5, "r/problem2/part-0", answers("\\u00e9"), T),
        (6, "r/problem2/part-0", answers("é"), after(1)),
        (7, "r/problem2/part-0", answers("e"), after(2)),
        (8, "other/problem2/part-0", answers("x"), after(2)),
    ]
    got = report_changes(spark.createDataFrame(files, "generation bigint, path string, content string, updated_at timestamp"))
    assert rows(got) == sorted(
        [
            ("r", "problem1", 1, 3, "entered", "B", "C", None, None, None),
            ("r", "problem1", 1, 3, "left", "A", "C", None, None, None),
            ("r", "problem2", 6, 7, "changed", None, None, "q1", "é", "e"),
        ],
        key=repr,
    )


def movements(spark, legs):
    schema = (
        "message_id bigint, ingested_at timestamp, FlightDate date, Tail_Number string, Airline string, Origin string, Dest string, "
        "Cancelled string, CRSDepTime int, DepDelay double, ArrDelay double"
    )
    return spark.createDataFrame([(i, T, D1, *leg) for i, leg in enumerate(legs)], schema)


def test_an_airline_with_one_pair_of_legs_has_no_slope(spark):
    legs = [("N1", "Solo", "X", "Y", "0", 900, 0.0, 20.0), ("N1", "Other", "Y", "Z", "0", 1100, 30.0, None)]
    assert rows(delay_propagation(movements(spark, legs))) == [("solo", 1, 20.0, 30.0, 1, 1.0, None)]


def test_lateness_is_traced_to_its_root(spark):
    late, fine = 15.0, 14.0
    legs = [
        ("N1", "A", "P", "Q", "0", 600, fine, late),  # left in time, arrived late
        ("N1", "A", "Q", "R", "0", 800, late, late),
        ("N1", "A", "R", "S", "0", 1000, late, fine),
        ("N1", "A", "S", "T", "0", 1200, late, late),  # the aircraft was there in time
        ("N1", "A", "U", "V", "0", 1400, late, late),  # it came from elsewhere
        ("N1", "A", "V", "W", "0", 1600, float("nan"), late),
        ("N1", "A", "W", "X", "1", 1700, late, late),
        ("N1", "A", "W", "X", "0", 1800, late, None),
    ]
    got = {r.CRSDepTime: tuple(r[3:]) for r in late_departure_causes(movements(spark, legs)).collect()}
    assert got == {
        800: (600, "P", "flight", 1),
        1000: (600, "P", "flight", 2),
        1200: (1200, "S", "departure", 0),
        1400: (1400, "U", "departure", 0),
        1800: (1600, "V", "flight", 1),
    }


def test_airline_groups_of_every_size(spark):
    members = {(D1, "X"): "abcd", (D2, "X"): "abc", (D1, "Y"): "bcd", (None, "X"): "ab", (None, "Y"): "bcd"}
    flights = [(d, o, a.upper() if d == D1 else f" {a}") for (d, o), names in members.items() for a in names * 2]
    got = top_airline_groups(spark.createDataFrame([*flights, (D1, "X", " "), (D1, "X", None)], "FlightDate date, Origin string, Airline string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (3, 1, ["b", "c", "d"], 3), (3, 2, ["a", "b", "c"], 2), (3, 3, ["a", "b", "d"], 1), (3, 4, ["a", "c", "d"], 1),
        (4, 1, ["a", "b", "c", "d"], 1),
    ]


def test_cancellation_effects_match_least_squares(spark):
    rng = random.Random(8)
    flights = [(D1 if rng.random() < 0.5 else D2, rng.choice("abcd"), rng.choice("XYZ"), str(rng.randrange(2))) for _ in range(200)]
    flights += [(D1, name, "apart", str(rng.randrange(2))) for name in "ppqqq"] + [(D2, "alone", "W", "1"), (D1, " A ", "X", "1")]
    got = airline_effects(spark.createDataFrame([*flights, (None, "a", "X", "1")], "FlightDate date, Airline string, Origin string, Cancelled string"))
    names = [f[1].strip().lower() for f in flights]
    columns = sorted(set(names)) + sorted({(str(f[0]), f[2]) for f in flights}, key=repr)
    model = np.array([[c == name or c == (str(f[0]), f[2]) for c in columns] for f, name in zip(flights, names)], float)
    effects = dict(zip(columns, np.linalg.lstsq(model, [int(f[3]) for f in flights], rcond=None)[0]))
    for together in ("abcd", "pq", ["alone"]):
        mean = np.mean([effects[name] for name in names if name in together])
        for r in got.where(F.col("airline").isin(*together)).collect():
            assert abs(r.excess_rate - (effects[r.airline] - mean)) < 2e-6
            assert r.flights == names.count(r.airline) and r.cancel_rate == r.cancelled / r.flights


def test_shared_groups_are_estimated_from_sketches(spark):
    flights = [(D1 + dt.timedelta(days=i), a, "X") for i in range(3000) for a in "abc" if i % {"a": 2, "b": 3, "c": 1}[a] == 0]
    df = spark.createDataFrame([*flights, (None, "a", None), (None, "b", None)], "FlightDate date, Airline string, Origin string")
    exact = {tuple(r) for r in pair_counts(df).collect()}
    assert {tuple(r) for r in pair_count_estimates(df).collect()} == exact
    rough = {tuple(r)[:2]: r[2] for r in pair_count_estimates(df, lg_k=10).collect()}
    assert all(abs(rough[a, b] / n - 1) < 0.25 for a, b, n in exact)
