"""Data-quality, job-tracking and report-file analyses over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import concurrency, jobs, quality, recheck, report_diff, reports
from flightlens.sources.tables import read_table

# Moment at which job_state_as_of looks at the job table by default.
DEFAULT_AS_OF = dt.datetime(2022, 6, 30, 0, 0, 0, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def flight_records_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_rows(_t(spark, data_dir, "flight_records"))


def latest_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_legs(_t(spark, data_dir, "flight_records"))


def late_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_rows_by_load_day(_t(spark, data_dir, "flight_records"))


def flight_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(_t(spark, data_dir, "flight_records"))


def flag_value_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_census(_t(spark, data_dir, "flight_records"))


def airline_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.name_variants(_t(spark, data_dir, "flight_records"))


def airport_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.city_conflicts(_t(spark, data_dir, "flight_records"))


def line_shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.line_shapes(_t(spark, data_dir, "flight_lines"))


def submission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.submission_checks(_t(spark, data_dir, "job_submissions"))


def job_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.job_state(_t(spark, data_dir, "job_status_events"))


def job_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.job_state_as_of(_t(spark, data_dir, "job_status_events"), DEFAULT_AS_OF)


def job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.job_durations(_t(spark, data_dir, "job_submissions"), _t(spark, data_dir, "job_status_events"))


def job_outcomes_by_cluster_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.outcomes_by_cluster_day(
        _t(spark, data_dir, "job_submissions"), _t(spark, data_dir, "job_status_events")
    )


def reused_output_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.reused_output_folders(_t(spark, data_dir, "job_submissions"))


def job_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.error_summary(_t(spark, data_dir, "job_status_events"))


def orphan_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.orphan_events(_t(spark, data_dir, "job_submissions"), _t(spark, data_dir, "job_status_events"))


def report_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.classify_files(_t(spark, data_dir, "report_files"))


def report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.audit_reports(_t(spark, data_dir, "job_submissions"), _t(spark, data_dir, "report_files"))


def report_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.readback(_t(spark, data_dir, "job_submissions"), _t(spark, data_dir, "report_files"))


def summary_answers_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.answers_by_run(_t(spark, data_dir, "job_submissions"), _t(spark, data_dir, "report_files"))


def pair_report_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pair_consensus(_t(spark, data_dir, "job_submissions"), _t(spark, data_dir, "report_files"))


def finished_runs_without_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.finished_without_reports(
        _t(spark, data_dir, "job_submissions"),
        _t(spark, data_dir, "job_status_events"),
        _t(spark, data_dir, "report_files"),
    )


def report_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_owners(_t(spark, data_dir, "job_submissions"), _t(spark, data_dir, "report_files"))


def cluster_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrency.peak_concurrency(_t(spark, data_dir, "job_submissions"), _t(spark, data_dir, "job_status_events"))


def report_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_diff.report_changes(_t(spark, data_dir, "report_files"))


def summary_report_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    return recheck.recheck_summaries(_t(spark, data_dir, "flight_records"), _t(spark, data_dir, "report_files"))
