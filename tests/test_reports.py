"""Report files: classification, audit, read-back and typed answers on made-up run folders."""

import datetime as dt

import pytest

from flightlens.operators import reports
from flightlens.plans.documents import pair_document, pair_rows, read_documents, summary_document, summary_rows, write_document

T0 = dt.datetime(2022, 1, 1, 0, 0, 0)

# Report documents invented for the tests.
PAIRS_OK = '{"1": {"flight_1": "Aerol\\u00edneas", "flight_2": "Bravo", "common_origin": 7}, "2": {"flight_1": "A", "flight_2": "C", "common_origin": 3}}'
PAIRS_RAW_UNICODE = '{"1":{"flight_1":"Aerolíneas","flight_2":"Bravo","common_origin":7}}'
PAIRS_STRING_COUNT = '{"1": {"flight_1": "A", "flight_2": "B", "common_origin": "x"}}'
PAIRS_GAP = '{"1": {"flight_1": "A", "flight_2": "B", "common_origin": 1}, "3": {"flight_1": "A", "flight_2": "C", "common_origin": 1}}'
SUMMARY_OK = (
    '[{"q1": "Bravo had the most canceled flights in January 2021."},'
    ' {"q2": "2 flights were diverted between the period of 1st-30th November 2021."},'
    ' {"q3": "301.0 is the average airtime for flights that were flying from Los Angeles to New York."},'
    ' {"q4": "5 unique dates where departure time (DepTime) was not recorded."},'
    ' {"q5": "None had the most canceled flights in November 2021."}]'
)
SUMMARY_BAD_WORDING = SUMMARY_OK.replace("2 flights were", "two flights were")
SUMMARY_WRONG_ORDER = SUMMARY_OK.replace('"q1"', '"qx"')

SUBMISSIONS = [
    (1, "job-complete", T0, None, "main.py", None, "gs://b/complete", 201),
    (2, "job-partial", T0, None, "main.py", None, "gs://b/partial", 201),
    (3, "job-corrupt", T0, "c1", "main.py", [], "gs://b/corrupt", 201),
    (4, None, T0, None, "", None, "gs://b/rejected", 400),
    (5, "job-unicode", T0, None, "main.py", ["--x"], "gs://b/unicode", 201),
]
SUB_SCHEMA = (
    "request_id bigint, job_id string, submitted_at timestamp, cluster_name string, main_python_file string, "
    "args array<string>, base_path string, http_status int"
)
FILE_SCHEMA = "generation bigint, path string, size_bytes bigint, updated_at timestamp, content string"


def _files(spark):
    rows = [
        (1, "gs://b/complete/problem1/part-00000", 1, T0, PAIRS_OK),
        (2, "gs://b/complete/problem2/part-00000-abc-c000.txt", 1, T0, SUMMARY_OK),
        (3, "gs://b/complete/problem2/_SUCCESS", 0, T0, ""),
        (4, "gs://b/partial/problem1/part-00000", 1, T0, PAIRS_GAP),
        (5, "gs://b/partial/problem1/part-00001", 1, T0 + dt.timedelta(hours=1), PAIRS_OK),
        (6, "gs://b/corrupt/problem1/part-00000", 1, T0, "{oops"),
        (7, "gs://b/corrupt/problem2/part-00000", 1, T0, SUMMARY_OK),
        (8, "gs://b/unicode/problem1/part-00000", 1, T0, PAIRS_RAW_UNICODE),
        (9, "gs://b/unicode/problem2/part-00000", 1, T0, SUMMARY_BAD_WORDING),
        (10, "gs://b/other/problem1/part-00000", 1, T0, PAIRS_STRING_COUNT),
        (11, "gs://b/other/problem2/part-00000", 1, T0, SUMMARY_WRONG_ORDER),
        (12, "gs://b/other/problem2/part-00001", 0, T0, ""),
        (13, "gs://b/other/problem1/part-00002", 1, T0, '{"1": {"flight_1": "A", "flight_2": "B", "common_origin": 1}} trailing'),
    ]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def _subs(spark):
    return spark.createDataFrame(SUBMISSIONS, SUB_SCHEMA)


def test_file_verdicts(spark):
    got = {r.generation: (r.report, r.verdict, r.entries) for r in reports.classify_files(_files(spark)).collect()}
    assert got[1] == ("problem1", "valid", 2)
    assert got[2] == ("problem2", "valid", 5)
    assert got[3][1] == "marker"
    assert got[4][1] == "wrong_shape"
    assert got[6] == ("problem1", "unparsable", None)
    assert got[10][1] == "wrong_shape"
    assert got[11][1] == "wrong_shape"
    assert got[12][1] == "empty"
    assert got[13][1] == "unparsable"


def test_audit_states(spark):
    got = {(r.base_path, r.report): (r.state, r.run_ok) for r in reports.audit_reports(_subs(spark), _files(spark)).collect()}
    assert got == {
        ("gs://b/complete", "problem1"): ("ok", True),
        ("gs://b/complete", "problem2"): ("ok", True),
        ("gs://b/partial", "problem1"): ("ok", False),
        ("gs://b/partial", "problem2"): ("missing", False),
        ("gs://b/corrupt", "problem1"): ("invalid", False),
        ("gs://b/corrupt", "problem2"): ("ok", False),
        ("gs://b/unicode", "problem1"): ("ok", True),
        ("gs://b/unicode", "problem2"): ("ok", True),
    }


def test_readback_decodes_escapes(spark):
    rows = reports.readback(_subs(spark), _files(spark)).collect()
    names = {(r.base_path, r.key): r.flight_1 for r in rows if r.report == "problem1"}
    assert names[("gs://b/complete", "1")] == "Aerolíneas" == names[("gs://b/unicode", "1")]
    answers = [r for r in rows if r.report == "problem2" and r.base_path == "gs://b/complete"]
    assert sorted(r.key for r in answers) == ["q1", "q2", "q3", "q4", "q5"]
    assert all(r.base_path != "gs://b/corrupt" or r.report == "problem2" for r in rows)


def test_answers_by_run(spark):
    got = {r.base_path: r for r in reports.answers_by_run(_subs(spark), _files(spark)).collect()}
    ok = got["gs://b/complete"]
    assert (ok.q1_airline, ok.q2_diverted, ok.q3_avg_airtime, ok.q4_missing_dates, ok.q5_airline, ok.wording_ok) == (
        "Bravo", 2, 301.0, 5, "None", True
    )
    bad = got["gs://b/unicode"]
    assert bad.q2_diverted is None and bad.wording_ok is False and bad.q4_missing_dates == 5


def test_consensus(spark):
    got = {(r.flight_1, r.flight_2): r for r in reports.pair_consensus(_subs(spark), _files(spark)).collect()}
    r = got[("Aerolíneas", "Bravo")]
    assert (r.reports, r.best_rank, r.avg_rank, r.max_common_origin) == (3, 1, 1.0, 7)


@pytest.mark.parametrize("k", [0, 3])
def test_pair_document_round_trip(spark, tmp_path, k):
    rows = [(i + 1, f"A{i}", f"B{i}", 10 - i) for i in range(k)]
    top = spark.createDataFrame(rows, "rank int, flight_1 string, flight_2 string, common_origin bigint")
    folder = str(tmp_path / "problem1")
    write_document(pair_document(top), folder)
    write_document(pair_document(top), folder)
    assert len([p for p in (tmp_path / "problem1").iterdir() if p.name.startswith("part-")]) == 1
    back = sorted(tuple(r) for r in pair_rows(read_documents(spark, folder)).collect())
    assert back == rows


def test_summary_document_round_trip(spark, tmp_path):
    rows = [(f"q{i}", f"answer ñ {i}") for i in range(1, 6)]
    sentences = spark.createDataFrame(list(reversed(rows)), "question string, answer string")
    folder = str(tmp_path / "problem2")
    write_document(summary_document(sentences), folder)
    assert sorted(tuple(r) for r in summary_rows(read_documents(spark, folder)).collect()) == rows


def test_absent_folder_reads_empty(spark, tmp_path):
    assert read_documents(spark, str(tmp_path / "nothing")).count() == 0


def test_run_folders_on_disk(spark, tmp_path):
    from flightlens.plans.documents import write_document_text
    from flightlens.plans.run_folders import audit_report_folders, read_run_reports

    runs = tmp_path / "runs"
    write_document_text(spark, PAIRS_OK, str(runs / "complete" / "problem1"))
    write_document_text(spark, SUMMARY_OK, str(runs / "complete" / "problem2"))
    write_document_text(spark, "{oops", str(runs / "corrupt" / "problem1"))
    write_document_text(spark, SUMMARY_OK, str(runs / "corrupt" / "problem2"))
    write_document_text(spark, PAIRS_OK, str(runs / "partial" / "problem1"))
    bases = [str(runs / n) for n in ("complete", "corrupt", "partial", "never")]
    got = {(r.base_path.rsplit("/", 1)[1], r.report): (r.state, r.run_ok) for r in audit_report_folders(spark, bases, str(runs / "*")).collect()}
    assert got == {
        ("complete", "problem1"): ("ok", True),
        ("complete", "problem2"): ("ok", True),
        ("corrupt", "problem1"): ("invalid", False),
        ("corrupt", "problem2"): ("ok", False),
        ("partial", "problem1"): ("ok", False),
        ("partial", "problem2"): ("missing", False),
        ("never", "problem1"): ("missing", False),
        ("never", "problem2"): ("missing", False),
    }
    rows = read_run_reports(spark, str(runs / "*")).collect()
    assert sorted({r.base_path.rsplit("/", 1)[1] for r in rows}) == ["complete", "corrupt", "partial"]
    assert len([r for r in rows if r.report == "problem2"]) == 10
    assert read_run_reports(spark, str(tmp_path / "nothing" / "*")).count() == 0
