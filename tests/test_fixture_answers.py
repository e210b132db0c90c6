"""Hand-built flight inputs with known answers, covering the edge rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlens.operators import cooccurrence as co
from flightlens.operators import metrics as m
from flightlens.operators.summary import summary_answers, summary_sentences
from flightlens.plans.report_jobs import run_analysis
from flightlens.sources.csv import normalize_flights, read_flights_csv
from flightlens.sources.lines import line_triples, parse_flight_lines

# Text lines with a header, a duplicate, extra fields, a lone airline, mixed case and an empty airline.
LINES = [
    "date,airline,origin",
    "2021-01-01,Alpha,LAX",
    "2021-01-01,Alpha,LAX",
    "2021-01-01,Bravo,LAX",
    "2021-01-01,Cedar,LAX,extra,fields",
    "2021-01-01,Bravo,JFK",
    "2021-01-01,Alpha,JFK",
    "2021-01-02,Alpha,LAX",
    "2021-01-02,Bravo,LAX",
    "2021-01-02,Cedar,JFK",
    "2021-01-03,alpha,ORD",
    "2021-01-03,Cedar,ORD",
    "2021-01-04,,SEA",
    "2021-01-04,Bravo,SEA",
]

# CSV rows whose answers pin down period bounds, NULL flags, route direction and ties.
CSV = """FlightDate,Airline,Origin,OriginCityName,DestCityName,Cancelled,Diverted,AirTime,DepTime
2021-01-01,Bravo,LAX,"Los Angeles, CA","New York, NY",True,False,,
2021-01-31,Bravo,JFK,"New York, NY","Miami, FL",True,False,,
2021-01-31,Alpha,JFK,"New York, NY","Miami, FL",True,False,,
2021-02-01,Alpha,JFK,"New York, NY","Miami, FL",True,False,,
2020-01-15,Alpha,JFK,"New York, NY","Miami, FL",True,False,,
2021-01-20,Alpha,LAX,"Los Angeles, CA","New York, NY",,False,300.0,800.0
2020-06-01,Bravo,LAX,"Los Angeles, CA","New York, NY",False,False,301.0,905.0
2021-10-31,Cedar,LAX,"Los Angeles, CA","New York, NY",False,True,303.0,1010.0
2021-11-01,Cedar,ORD,"Chicago, IL","Boston, MA",False,True,,600.0
2021-11-30,Bravo,ORD,"Chicago, IL","Boston, MA",False,True,,2359.0
2021-12-01,Bravo,ORD,"Chicago, IL","Boston, MA",False,True,,5.0
2021-11-10,Cedar,SEA,"Seattle, WA","Miami, FL",True,False,,
2021-11-11,Alpha,SEA,"Seattle, WA","Miami, FL",True,False,,700.0
2021-11-12,Alpha,JFK,"New York, NY","Los Angeles, CA",False,,350.0,1200.0
,Cedar,SEA,"Seattle, WA","Miami, FL",True,True,,
"""

FLIGHT_SCHEMA = (
    "FlightDate date, Airline string, Origin string, OriginCityName string, DestCityName string, "
    "Cancelled string, Diverted string, AirTime double, DepTime double"
)


@pytest.fixture()
def csv_flights(spark, tmp_path):
    path = tmp_path / "flights.csv"
    path.write_text(CSV)
    return read_flights_csv(spark, str(path))


def test_line_pairs_follow_text_exactly(spark):
    lines = spark.createDataFrame([(v,) for v in LINES], "value string")
    pairs = co.pair_counts(line_triples(lines), ("flight_date", "origin"), "airline")
    top = co.top_pairs(pairs, 10).collect()
    assert [tuple(r) for r in top] == [
        (1, "Alpha", "Bravo", 3),
        (2, "", "Bravo", 1),
        (3, "Alpha", "Cedar", 1),
        (4, "Bravo", "Cedar", 1),
        (5, "Cedar", "alpha", 1),
    ]


def test_line_parse_quarantines_short_lines(spark):
    lines = spark.createDataFrame([("",), ("a,b",), ("d,x,o\r",), ("d,x,o,extra",)], "value string")
    rows = parse_flight_lines(lines).collect()
    assert [(r.quarantined, r.reason) for r in rows] == [
        (True, "short_line"),
        (True, "short_line"),
        (False, None),
        (False, None),
    ]
    assert rows[2].origin == "o\r"
    assert rows[3].origin == "o"


def test_answers_from_csv(csv_flights):
    flights = csv_flights
    assert tuple(m.most_cancelled_in_month(flights, 2021, 1).first()) == ("Bravo", 2)
    assert tuple(m.most_cancelled_in_month(flights, 2021, 11).first()) == ("Alpha", 1)
    assert m.diverted_count(flights).first()[0] == 2
    avg, n = m.route_avg_airtime(flights).first()
    assert n == 3 and avg == pytest.approx(301.3333333333333, rel=1e-15)
    assert m.missing_departure_dates(normalize_flights(flights)).first()[0] == 5


def test_one_pass_agrees_with_single_answers(csv_flights):
    row = summary_answers(csv_flights).first().asDict()
    assert row == {
        "jan_airline": "Bravo",
        "jan_cancelled": 2,
        "diverted_count": 2,
        "avg_airtime": pytest.approx(301.3333333333333),
        "airtime_flights": 3,
        "missing_dates": 5,
        "nov_airline": "Alpha",
        "nov_cancelled": 1,
    }


def test_sentences(csv_flights):
    rows = {r.question: r.answer for r in summary_sentences(summary_answers(csv_flights)).collect()}
    assert rows == {
        "q1": "Bravo had the most canceled flights in January 2021.",
        "q2": "2 flights were diverted between the period of 1st-30th November 2021.",
        "q3": "301.3333333333333 is the average airtime for flights that were flying from Los Angeles to New York.",
        "q4": "5 unique dates where departure time (DepTime) was not recorded.",
        "q5": "Alpha had the most canceled flights in November 2021.",
    }


def test_empty_table_defaults(spark):
    empty = spark.createDataFrame([], FLIGHT_SCHEMA)
    assert tuple(m.most_cancelled_in_month(empty, 2021, 1).first()) == ("", 0)
    assert m.diverted_count(empty).first()[0] == 0
    assert tuple(m.route_avg_airtime(empty).first()) == (0.0, 0)
    assert m.missing_departure_dates(empty).first()[0] == 0
    assert co.pair_counts(empty.select("FlightDate", "Origin", "Airline")).count() == 0
    answers = summary_answers(empty).first()
    assert (answers.jan_airline, answers.jan_cancelled, answers.avg_airtime) == ("", 0, 0.0)
    sentences = {r.question: r.answer for r in summary_sentences(summary_answers(empty)).collect()}
    assert sentences["q1"] == " had the most canceled flights in January 2021."
    assert sentences["q3"].startswith("0.0 is")


def test_null_airline_can_win(spark):
    d = dt.date(2021, 1, 5)
    rows = [(d, None, "X", "a", "b", "1.00", "0", None, None)] * 2 + [(d, "Zed", "X", "a", "b", " TRUE", "0", None, None)]
    flights = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    assert tuple(m.most_cancelled_in_month(flights, 2021, 1).first()) == (None, 2)
    q1 = summary_sentences(summary_answers(flights)).where("question = 'q1'").first().answer
    assert q1 == "None had the most canceled flights in January 2021."


def test_tie_goes_to_lowest_name_and_null_last(spark):
    d = dt.date(2021, 11, 5)
    rows = [(d, n, "X", "a", "b", "true", "0", None, None) for n in (None, "b", "B")]
    flights = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    assert tuple(m.most_cancelled_in_month(flights, 2021, 11).first()) == ("B", 1)


def test_one_group_of_six_airlines(spark):
    names = ["F", "E", "D", "C", "B", "A"]
    rows = [(dt.date(2021, 1, 1), n, "LAX") for n in names]
    flights = spark.createDataFrame(rows, "FlightDate date, Airline string, Origin string")
    pairs = co.pair_counts(flights)
    assert pairs.count() == 15
    assert pairs.agg(F.sum("common_origin")).first()[0] == 15
    top = [tuple(r)[1:3] for r in co.top_pairs(pairs, 10).collect()]
    assert top[:3] == [("A", "B"), ("A", "C"), ("A", "D")]


def test_null_airline_ignored_null_origin_is_a_group(spark):
    d = dt.date(2021, 1, 1)
    rows = [(d, "A", None), (d, "B", None), (d, None, None), (d, "C", "X")]
    flights = spark.createDataFrame(rows, "FlightDate date, Airline string, Origin string")
    assert [tuple(r) for r in co.pair_counts(flights).collect()] == [("A", "B", 1)]


def test_flags_as_numbers_and_shuffled_columns(spark, tmp_path):
    header, *body = CSV.strip().splitlines()
    text = CSV.replace(",True,", ",1.00,").replace(",False,", ",0.00,")
    path = tmp_path / "numeric.csv"
    path.write_text(text)
    flights = read_flights_csv(spark, str(path))
    shuffled = flights.select(*reversed(flights.columns), F.lit("x").alias("Extra"))
    assert tuple(m.most_cancelled_in_month(shuffled, 2021, 1).first()) == ("Bravo", 2)
    assert m.diverted_count(shuffled).first()[0] == 2


def test_run_fails_on_short_line_and_writes_nothing(spark, tmp_path):
    base = tmp_path / "run"
    (base / "flights_data.txt").mkdir(parents=True)
    (base / "flights_data.txt" / "part-0.txt").write_text("\n".join(LINES + ["2021-01-05,Alpha"]) + "\n")
    (base / "flights_data.csv").mkdir()
    (base / "flights_data.csv" / "part-0.csv").write_text(CSV)
    with pytest.raises(Exception, match="fewer than three fields"):
        run_analysis(spark, str(base)).collect()
    assert not (base / "problem1").exists() and not (base / "problem2").exists()


def test_run_writes_both_reports(spark, tmp_path):
    base = tmp_path / "run"
    (base / "flights_data.txt").mkdir(parents=True)
    (base / "flights_data.txt" / "part-0.txt").write_text("\n".join(LINES) + "\n")
    (base / "flights_data.csv").mkdir()
    (base / "flights_data.csv" / "part-0.csv").write_text(CSV)
    rows = run_analysis(spark, str(base)).collect()
    pairs = sorted((r.key, r.flight_1, r.flight_2, r.common_origin) for r in rows if r.report == "problem1")
    assert ("1", "Alpha", "Bravo", 3) in pairs and len(pairs) == 5
    answers = {r.key: r.answer for r in rows if r.report == "problem2"}
    assert answers["q3"].startswith("301.3333333333333 is")
    assert (base / "flights_data.txt" / "part-0.txt").exists()


def test_a_carriage_return_belongs_to_the_line_break(spark, tmp_path):
    (tmp_path / "flights_data.csv").write_text(CSV)
    runs = []
    for end in ("\n", "\r\n"):
        (tmp_path / "flights_data.txt").write_bytes("\n".join(LINES[:8] + [line + end.strip("\n") for line in LINES[8:]]).encode())
        runs.append(sorted(map(tuple, run_analysis(spark, str(tmp_path)).collect()), key=repr))
    assert runs[0] == runs[1]
