"""Report files left in run folders: classification, audit, read-back and answers.

Report files live at ``<base_path>/<report>/<file>``; the two reports are
``problem1`` (top airline pairs) and ``problem2`` (summary sentences). A run's
report is its latest ``part-*`` file (by write time, then object version);
``_SUCCESS`` markers and other names are not reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.report_shapes import (
    PAIR_REPORT,
    REPORTS,
    SUMMARY_REPORT,
    as_list,
    as_object,
    parse_document,
    shape_ok,
    top_level_entries,
)
from flightlens.operators.jobs import accepted_jobs, job_durations
from flightlens.operators.summary import Q1_SUFFIX, Q2_SUFFIX, Q3_SUFFIX, Q4_SUFFIX, Q5_SUFFIX

def file_parts(files: DataFrame) -> DataFrame:
    """Adds ``base_path``, ``report`` (folder name) and ``file_name`` parsed from ``path``."""
    return files.withColumns(
        {
            "file_name": F.regexp_extract("path", r"([^/]*)$", 1),
            "folder": F.regexp_extract("path", r"([^/]*)/[^/]*$", 1),
            "base_path": F.regexp_extract("path", r"^(.*)/[^/]*/[^/]*$", 1),
        }
    )


def _judged_files(files: DataFrame) -> DataFrame:
    """Every object with its ``base_path``, parsed document ``doc`` and ``verdict``."""
    parts = file_parts(files)
    report = F.when(F.col("folder").isin(*REPORTS), F.col("folder")).otherwise(F.lit("other"))
    doc = parse_document(F.col("content"))
    verdict = (
        F.when(~F.startswith(F.col("file_name"), F.lit("part-")), F.lit("marker"))
        .when(F.col("content") == F.lit(""), F.lit("empty"))
        .when(F.col("doc").isNull(), F.lit("unparsable"))
        .when(~shape_ok(F.col("report"), F.col("doc")), F.lit("wrong_shape"))
        .otherwise(F.lit("valid"))
    )
    named = parts.withColumns({"report": report, "doc": doc})
    return named.withColumn("verdict", verdict)


def classify_files(files: DataFrame) -> DataFrame:
    """Every object's verdict: marker, empty, unparsable, wrong_shape or valid."""
    return _judged_files(files).select(
        "generation",
        "path",
        "report",
        "verdict",
        F.when(F.startswith(F.col("file_name"), F.lit("part-")), top_level_entries(F.col("doc"))).alias("entries"),
    )


def valid_reports(files: DataFrame) -> DataFrame:
    """``generation, path, base_path, report, updated_at, doc`` of every valid pair and summary report."""
    return _judged_files(files).where("verdict = 'valid'").select("generation", "path", "base_path", "report", "updated_at", "doc")


def latest_report_files(files: DataFrame) -> DataFrame:
    """Per (base_path, report): the latest ``part-*`` file's content, generation and write time."""
    parts = file_parts(files).where(
        F.col("folder").isin(*REPORTS) & F.startswith(F.col("file_name"), F.lit("part-"))
    )
    return (
        parts.groupBy("base_path", F.col("folder").alias("report"))
        .agg(F.max_by(F.struct("content", "generation", "updated_at"), F.struct("updated_at", "generation")).alias("f"))
        .select("base_path", "report", "f.content", "f.generation", "f.updated_at")
    )


def report_state(report, content) -> F.Column:
    doc = parse_document(content)
    return (
        F.when(content.isNull() | (content == F.lit("")), F.lit("missing"))
        .when(shape_ok(report, doc), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def run_reports(submissions: DataFrame) -> DataFrame:
    """One row per run folder of an accepted job and per report."""
    runs = submissions.where(F.col("http_status") == 201).select("base_path").distinct()
    return runs.select("base_path", F.explode(F.array(*[F.lit(r) for r in REPORTS])).alias("report"))


def audit_latest(expected: DataFrame, latest: DataFrame) -> DataFrame:
    """States of expected (run, report) rows given the latest file of each."""
    joined = expected.join(latest, ["base_path", "report"], "left")
    states = joined.select(
        "base_path", "report", report_state(F.col("report"), F.col("content")).alias("state"), "content"
    )
    run = Window.partitionBy("base_path")
    return states.select(
        "base_path", "report", "state", F.min(F.col("state") == F.lit("ok")).over(run).alias("run_ok"), "content"
    )


def audit_states(expected: DataFrame, states: DataFrame) -> DataFrame:
    """Expected (run, report) rows with their known ``state``, missing where there is none, and the run's outcome."""
    known = expected.join(states.select("base_path", "report", "state"), ["base_path", "report"], "left").withColumn(
        "state", F.coalesce("state", F.lit("missing"))
    )
    ok = F.min(F.col("state") == F.lit("ok")).over(Window.partitionBy("base_path"))
    return known.select("base_path", "report", "state", ok.alias("run_ok"))


def audit_reports(submissions: DataFrame, files: DataFrame) -> DataFrame:
    """ok / missing / invalid for both reports of every accepted run, and whether the run succeeded."""
    return audit_latest(run_reports(submissions), latest_report_files(files)).select(
        "base_path", "report", "state", "run_ok"
    )


def ok_documents(submissions: DataFrame, files: DataFrame) -> DataFrame:
    """The parsed documents of reports whose state is ok."""
    audited = audit_latest(run_reports(submissions), latest_report_files(files))
    return audited.where(F.col("state") == F.lit("ok")).select(
        "base_path", "report", parse_document(F.col("content")).alias("doc")
    )


def pair_entries(docs: DataFrame, named: tuple[str, ...] = ("base_path", "report")) -> DataFrame:
    """One row per entry of each pair report: rank text, both airlines and the count, after the columns ``named``."""
    return (
        docs.where(F.col("report") == F.lit(PAIR_REPORT))
        .select(*named, F.explode(as_object(F.col("doc"))).alias("key", "v"))
        .select(
            *named,
            "key",
            F.variant_get("v", "$.flight_1", "string").alias("flight_1"),
            F.variant_get("v", "$.flight_2", "string").alias("flight_2"),
            F.variant_get("v", "$.common_origin", "bigint").alias("common_origin"),
        )
    )


def summary_entries(docs: DataFrame, named: tuple[str, ...] = ("base_path", "report")) -> DataFrame:
    """One row per answer of each summary report: question key and sentence, after the columns ``named``."""
    return (
        docs.where(F.col("report") == F.lit(SUMMARY_REPORT))
        .select(*named, F.posexplode(as_list(F.col("doc"))).alias("i", "v"))
        .select(
            *named,
            F.concat(F.lit("q"), (F.col("i") + 1).cast("string")).alias("key"),
            F.get(F.map_values(as_object(F.col("v"))), F.lit(0)).alias("vv"),
        )
        .select(*named, "key", F.variant_get("vv", "$", "string").alias("answer"))
    )


def readback(submissions: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of every ok pair and summary report of every accepted run."""
    docs = ok_documents(submissions, files)
    pairs = pair_entries(docs).withColumn("answer", F.lit(None).cast("string"))
    answers = summary_entries(docs).select(
        "base_path",
        "report",
        "key",
        F.lit(None).cast("string").alias("flight_1"),
        F.lit(None).cast("string").alias("flight_2"),
        F.lit(None).cast("long").alias("common_origin"),
        "answer",
    )
    return pairs.unionByName(answers)


def _prefix(sentence: F.Column, suffix: str) -> F.Column:
    """Text before ``suffix`` when the sentence ends with it, else NULL."""
    return F.when(
        F.endswith(sentence, F.lit(suffix)),
        F.substr(sentence, F.lit(1), F.length(sentence) - F.lit(len(suffix))),
    )


def airtime_answer(sentence: F.Column) -> F.Column:
    """The number in the air-time sentence; NULL if the wording differs or it is no number."""
    text = _prefix(sentence, Q3_SUFFIX)
    decimal = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$|^(nan|inf|-inf)$"
    return F.when(text.rlike(decimal), text.try_cast("double"))


def answers_by_run(submissions: DataFrame, files: DataFrame) -> DataFrame:
    """Typed answers parsed back from each ok summary report's sentences."""
    entries = summary_entries(ok_documents(submissions, files))
    wide = entries.groupBy("base_path").agg(
        *[F.max(F.when(F.col("key") == F.lit(f"q{i}"), F.col("answer"))).alias(f"s{i}") for i in range(1, 6)]
    )
    q1 = _prefix(F.col("s1"), Q1_SUFFIX)
    q5 = _prefix(F.col("s5"), Q5_SUFFIX)
    p2 = _prefix(F.col("s2"), Q2_SUFFIX)
    p4 = _prefix(F.col("s4"), Q4_SUFFIX)
    q2 = F.when(p2.rlike(r"^-?[0-9]+$"), p2.try_cast("long"))
    q4 = F.when(p4.rlike(r"^-?[0-9]+$"), p4.try_cast("long"))
    q3 = airtime_answer(F.col("s3"))
    return wide.select(
        "base_path",
        q1.alias("q1_airline"),
        q2.alias("q2_diverted"),
        q3.alias("q3_avg_airtime"),
        q4.alias("q4_missing_dates"),
        q5.alias("q5_airline"),
        F.coalesce(
            q1.isNotNull() & q2.isNotNull() & q3.isNotNull() & q4.isNotNull() & q5.isNotNull(), F.lit(False)
        ).alias("wording_ok"),
    )


def pair_consensus(submissions: DataFrame, files: DataFrame) -> DataFrame:
    """How often each pair appears across ok pair reports, its best and mean rank, largest count."""
    entries = pair_entries(ok_documents(submissions, files)).withColumn("rank", F.col("key").cast("int"))
    return entries.groupBy("flight_1", "flight_2").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("rank").alias("best_rank"),
        F.avg("rank").alias("avg_rank"),
        F.max("common_origin").alias("max_common_origin"),
    )


def finished_without_reports(submissions: DataFrame, events: DataFrame, files: DataFrame) -> DataFrame:
    """DONE jobs whose run is not ok, and failed or cancelled jobs that still left report files."""
    audit = audit_reports(submissions, files)
    per_run = audit.groupBy("base_path").agg(
        F.max(F.when(F.col("report") == F.lit(PAIR_REPORT), F.col("state"))).alias("problem1_state"),
        F.max(F.when(F.col("report") == F.lit(SUMMARY_REPORT), F.col("state"))).alias("problem2_state"),
        F.bool_and("run_ok").alias("run_ok"),
    )
    jobs = job_durations(submissions, events).select("job_id", "final_state").join(
        accepted_jobs(submissions).select("job_id", "base_path"), "job_id"
    )
    joined = jobs.join(per_run, "base_path")
    finding = (
        F.when((F.col("final_state") == F.lit("DONE")) & ~F.col("run_ok"), F.lit("done_without_reports"))
        .when(
            F.col("final_state").isin("ERROR", "CANCELLED")
            & ((F.col("problem1_state") != F.lit("missing")) | (F.col("problem2_state") != F.lit("missing"))),
            F.lit("failed_with_files"),
        )
    )
    return joined.select(
        "job_id", "base_path", "final_state", "problem1_state", "problem2_state", finding.alias("finding")
    ).where(F.col("finding").isNotNull())


def report_owners(submissions: DataFrame, files: DataFrame) -> DataFrame:
    """Each report part file with the accepted job that most plausibly wrote it.

    The owner is the latest accepted submission to the file's run folder at or
    before the file's write time (ties to the higher request id): an as-of
    join, done as one time-ordered stream per folder in which every file takes
    the last job id seen before it. ``stale`` marks files whose owner is not
    the folder's latest job (or that predate every job), the files a reader
    of a reused folder could mistake for the latest run's output.
    """
    parts = file_parts(files).where(F.col("folder").isin(*REPORTS) & F.startswith(F.col("file_name"), F.lit("part-")))
    jobs = submissions.where((F.col("http_status") == 201) & F.col("job_id").isNotNull())
    events = jobs.select(
        "base_path",
        F.col("submitted_at").alias("at"),
        F.lit(0).alias("kind"),
        F.col("request_id").alias("seq"),
        "job_id",
        F.col("submitted_at").alias("job_submitted_at"),
        F.lit(None).cast("string").alias("report"),
        F.lit(None).cast("bigint").alias("generation"),
    ).unionByName(
        parts.select(
            "base_path",
            F.col("updated_at").alias("at"),
            F.lit(1).alias("kind"),
            F.col("generation").alias("seq"),
            F.lit(None).cast("string").alias("job_id"),
            F.lit(None).cast("timestamp").alias("job_submitted_at"),
            F.col("folder").alias("report"),
            "generation",
        )
    )
    timeline = Window.partitionBy("base_path").orderBy("at", "kind", "seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    owned = events.select(
        "base_path",
        "report",
        "generation",
        F.col("at").alias("updated_at"),
        "kind",
        F.last("job_id", ignorenulls=True).over(timeline).alias("owner_job_id"),
        F.last("job_submitted_at", ignorenulls=True).over(timeline).alias("owner_submitted_at"),
    ).where(F.col("kind") == 1)
    latest = jobs.groupBy("base_path").agg(
        F.max_by("job_id", F.struct("submitted_at", "request_id")).alias("latest_job_id")
    )
    return owned.join(latest, "base_path", "left").select(
        "base_path",
        "report",
        "generation",
        "updated_at",
        "owner_job_id",
        "owner_submitted_at",
        "latest_job_id",
        F.coalesce(F.col("owner_job_id") != F.col("latest_job_id"), F.lit(True)).alias("stale"),
    )
