"""What changed from one run's reports to the next in the same output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.report_shapes import PAIR_REPORT
from flightlens.operators.ordering import global_row_number
from flightlens.operators.reports import pair_entries, summary_entries, valid_reports


def consecutive_reports(reports: DataFrame) -> DataFrame:
    """``(base_path, report, old_generation, new_generation)`` for each report and the one before it.

    Reports of one folder follow each other by write time, then object version.
    All folders are numbered in one order and each report is joined to the next
    number, so a folder with a very long history is not one task.
    """
    order = [F.col(c) for c in ("base_path", "report", "updated_at", "generation")]
    numbered = global_row_number(reports.select(*order), order, "place")
    old = numbered.select("base_path", "report", F.col("generation").alias("old_generation"), (F.col("place") + 1).alias("place"))
    new = numbered.select("base_path", "report", F.col("generation").alias("new_generation"), "place")
    return old.join(new, ["place", "base_path", "report"]).drop("place")


def report_changes(files: DataFrame) -> DataFrame:
    """Pairs that entered or left the top ten, and answers that changed, between consecutive valid reports.

    A pair's rank and count do not matter. Both documents' entries meet in one
    grouping by the newer report, so each difference is found without comparing
    whole documents.
    """
    reports = valid_reports(files)
    steps = consecutive_reports(reports)
    named = ("generation",)
    text = lambda name: F.lit(None).cast("string").alias(name)
    entries = (
        pair_entries(reports, named)
        .select("generation", "flight_1", "flight_2", text("question"), text("answer"))
        .unionByName(
            summary_entries(reports, named).select(
                "generation", text("flight_1"), text("flight_2"), F.col("key").alias("question"), "answer"
            )
        )
    )
    sides = steps.select("*", F.explode(F.array("old_generation", "new_generation")).alias("generation"))
    is_new = F.col("generation") == F.col("new_generation")
    change = (
        F.when(F.col("report") != PAIR_REPORT, F.when(~F.col("old_answer").eqNullSafe(F.col("new_answer")), F.lit("changed")))
        .when(~F.col("in_old"), F.lit("entered"))
        .when(~F.col("in_new"), F.lit("left"))
    )
    return (
        sides.join(entries, "generation")
        .groupBy("base_path", "report", "old_generation", "new_generation", "flight_1", "flight_2", "question")
        .agg(
            F.bool_or(~is_new).alias("in_old"),
            F.bool_or(is_new).alias("in_new"),
            F.max(F.when(~is_new, F.col("answer"))).alias("old_answer"),
            F.max(F.when(is_new, F.col("answer"))).alias("new_answer"),
        )
        .withColumn("change", change)
        .where("change is not null")
        .select(
            "base_path", "report", "old_generation", "new_generation", "change",
            "flight_1", "flight_2", "question", "old_answer", "new_answer",
        )
    )
