"""Hand-worked answers for odd input: corrupt documents, unusual numbers, empty text and empty tables."""

import datetime as dt

from pyspark.sql import functions as F

from flightlens.functions.flags import flag_reading
from flightlens.functions.report_shapes import PAIR_REPORT, parse_document, shape_ok
from flightlens.operators.approx import distinct_tails_by_airline
from flightlens.operators.quality import null_profile
from flightlens.plans import ingest
from flightlens.plans.merge import current_pairs, merge_pending_days
from flightlens.plans.versioned import VersionedState

# Corrupted on purpose for the test.
ENTRY = '{"1":{"flight_1":"A","flight_2":"B","common_origin":%s}}'
DOCUMENTS = {
    ENTRY % 5: True,
    f" {ENTRY % 5}\n": True,
    ENTRY % 5 + "]": False,
    ENTRY % 5 + "],[junk": False,
    ENTRY % 5 + "}": False,
    ENTRY % ("9" * 25): False,
    "": False,
}


def test_corrupt_reports_are_rejected(spark):
    docs = spark.createDataFrame([(c,) for c in DOCUMENTS], "content string")
    got = docs.select("content", shape_ok(F.lit(PAIR_REPORT), parse_document(F.col("content"))).alias("ok")).collect()
    assert {r.content: r.ok for r in got} == DOCUMENTS


def test_only_plain_decimals_are_flags(spark):
    expected = {"1": "true", "1.00": "true", "1e0": "true", " 0. ": "false", "1d": "invalid", "1f": "invalid", "0x1p0": "invalid", "": "null", None: "null"}
    rows = spark.createDataFrame([(f,) for f in expected], "f string").select("f", flag_reading("f").alias("r")).collect()
    assert {r.f: r.r for r in rows} == expected


def test_empty_tail_numbers_are_counted(spark):
    d = dt.date(2022, 1, 1)
    flights = spark.createDataFrame([("A", "", d), ("A", "N1", d), ("A", "N1", d), ("A", None, d)], "Airline string, Tail_Number string, FlightDate date")
    assert round(distinct_tails_by_airline(flights).first().tails_estimate) == 2


def test_empty_tables_give_zero_totals_and_an_empty_quarantine(spark, tmp_path):
    assert {r.total for r in null_profile(spark.createDataFrame([], "a string, b double")).collect()} == {0}
    lines = spark.createDataFrame([("2022-01-01,A,X",)], "value string")
    ingest.ingest_flight_lines(lines, str(tmp_path / "lines"))
    assert ingest.quarantined_lines_table(spark, str(tmp_path / "lines")).count() == 0
    assert ingest.parsed_lines_table(spark, str(tmp_path / "lines")).count() == 1


def test_days_are_merged_together_or_singly(spark, tmp_path):
    day = 19_000
    at = lambda n: dt.datetime(1970, 1, 1, 12) + dt.timedelta(days=day + n)
    d = dt.date(2022, 1, 1)
    rows = [(d, "X", "A", at(0)), (d, "X", "B", at(1)), (d, "X", "C", at(3)), (d, "X", "A", at(4))]
    flights = spark.createDataFrame(rows, "FlightDate date, Origin string, Airline string, ingested_at timestamp")
    root = str(tmp_path / "state")
    merge_pending_days(spark, root, flights, [day, day + 1, day + 2])
    assert current_pairs(spark, root).count() == 1
    for _ in range(2):
        merge_pending_days(spark, root, flights, [day + 1, day + 3, day + 4])
        assert sorted(tuple(r) for r in current_pairs(spark, root).collect()) == [("A", "B", 1), ("A", "C", 1), ("B", "C", 1)]
    state = VersionedState(spark, root)
    assert [n for n in range(-2, 8) if state.applied(f"load-{day + n}")] == list(range(5))
    assert state.latest()["batches"] == {"load": [[day, day + 4]]}
