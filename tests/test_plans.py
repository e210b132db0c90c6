"""Physical plans have the intended shape: pruned scans, pushed filters, one pass, no Python."""

import pytest
from pyspark.sql import functions as F

from flightlens.operators.cooccurrence import airline_groups
from flightlens.plans import flight_tables as ft
from flightlens.plans.merge import group_members


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_pairs_use_a_top_k_node(spark, sf_medium):
    assert "TakeOrderedAndProject" in plan_text(ft.top_airline_pairs(spark, sf_medium))


def test_summary_scans_the_table_once(spark, sf_medium):
    plan = plan_text(ft.summary_answers_one_pass(spark, sf_medium))
    assert plan.count("FileScan parquet") == 1


def test_month_questions_push_date_bounds(spark, sf_medium):
    plan = plan_text(ft.most_cancelled_january_2021(spark, sf_medium))
    assert "GreaterThanOrEqual(FlightDate,2021-01-01)" in plan
    assert "LessThan(FlightDate,2021-02-01)" in plan


def test_pair_counts_read_three_columns(spark, sf_medium):
    plan = plan_text(ft.airline_pair_counts(spark, sf_medium))
    assert "ReadSchema: struct<FlightDate:date,Airline:string,Origin:string>" in plan


@pytest.mark.parametrize(
    "name",
    ["airline_pair_counts", "top_airline_pairs", "summary_answers_one_pass", "line_pair_counts", "delay_by_airline_month"],
)
def test_no_python_evaluation(spark, sf_medium, name):
    plan = plan_text(getattr(ft, name)(spark, sf_medium))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_pair_counts_ignore_order_partitioning_and_copies(spark, sf_medium):
    flights = spark.read.parquet(f"{sf_medium}/flight_records.parquet").select("FlightDate", "Origin", "Airline")
    base = {tuple(r) for r in ft.co.pair_counts(flights).collect()}
    shuffled = flights.unionByName(flights.sample(fraction=0.3, seed=1)).repartition(13).orderBy(F.rand(7))
    assert {tuple(r) for r in ft.co.pair_counts(shuffled).collect()} == base


def test_pair_counts_add_up_to_pairs_per_group(spark, sf_medium):
    flights = spark.read.parquet(f"{sf_medium}/flight_records.parquet")
    groups = airline_groups(flights.select("FlightDate", "Origin", "Airline"))
    expected = groups.agg(F.sum(F.col("airline_count") * (F.col("airline_count") - 1) / 2)).first()[0]
    got = ft.airline_pair_counts(spark, sf_medium).agg(F.sum("common_origin")).first()[0]
    assert got == expected


def test_member_groups_join_without_a_new_shuffle(spark, sf_medium):
    flights = spark.read.parquet(f"{sf_medium}/flight_records.parquet").select("FlightDate", "Origin", "Airline")
    keys = ("FlightDate", "Origin")
    left = group_members(flights.where(F.col("Airline") < "M"), keys, "Airline", "new_members")
    right = group_members(flights.where(F.col("Airline") >= "M"), keys, "Airline", "old_members")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(left.join(right, "g"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 2
