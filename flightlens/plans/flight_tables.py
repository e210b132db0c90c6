"""Flight analyses over the stored ``flight_records`` and ``flight_lines`` tables.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import airline_sets
from flightlens.operators import cooccurrence as co
from flightlens.operators import metrics as m
from flightlens.operators.effects import airline_effects
from flightlens.operators.restated import monthly_answers
from flightlens.operators.summary import summary_answers, summary_sentences
from flightlens.sources.lines import line_triples
from flightlens.sources.tables import read_table


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def airline_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.pair_counts(flights(spark, data_dir))


def top_airline_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.top_pairs(co.pair_counts(flights(spark, data_dir)), 10)


def airline_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.airline_groups(flights(spark, data_dir).select("FlightDate", "Origin", "Airline"))


def airline_pair_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    groups = co.airline_groups(flights(spark, data_dir).select("FlightDate", "Origin", "Airline"))
    return co.expand_pairs(groups)


def line_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    triples = line_triples(read_table(spark, data_dir, "flight_lines"))
    return co.pair_counts(triples, ("flight_date", "origin"), "airline")


def top_pair_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.top_pair_by_origin(flights(spark, data_dir))


def pair_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.pair_counts_by_month(flights(spark, data_dir))


def airline_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.pair_overlap(flights(spark, data_dir))


def airline_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.airline_presence(flights(spark, data_dir))


def most_cancelled_january_2021(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.most_cancelled_in_month(flights(spark, data_dir), 2021, 1)


def most_cancelled_november_2021(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.most_cancelled_in_month(flights(spark, data_dir), 2021, 11)


def diverted_november_2021(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.diverted_count(flights(spark, data_dir), dt.date(2021, 11, 1), dt.date(2021, 11, 30))


def route_avg_airtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.route_avg_airtime(flights(spark, data_dir))


def missing_departure_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.missing_departure_dates(flights(spark, data_dir))


def cancellations_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.cancellations_by_airline_month(flights(spark, data_dir))


def most_cancelled_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.most_cancelled_by_month(flights(spark, data_dir))


def route_airtime_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.route_airtime_all_routes(flights(spark, data_dir))


def missing_departure_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.missing_departure_by_airline(flights(spark, data_dir))


def cancellation_rate_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.cancellation_rate_by_origin(flights(spark, data_dir))


def delay_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.delay_by_airline_month(flights(spark, data_dir))


def summary_answers_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_answers(flights(spark, data_dir))


def summary_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_sentences(summary_answers(flights(spark, data_dir)))


def cancellation_streaks_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.cancellation_streaks_by_origin(flights(spark, data_dir))


def cancellation_excess_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.cancellation_excess_by_origin(flights(spark, data_dir))


def monthly_answers_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_answers(flights(spark, data_dir))


def top_airline_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_sets.top_airline_groups(flights(spark, data_dir))


def airline_cancellation_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_effects(flights(spark, data_dir))
