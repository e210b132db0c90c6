"""Airline and city names as extracts spell them, and the name to settle on."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flightlens.functions.flags import trim_space


@F.pandas_udf(StringType())
def nfc_lower(values: pd.Series) -> pd.Series:
    """Unicode NFC form, lower-cased (Spark has no Unicode normalisation function)."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).lower())


def plain_name(name: Column | str) -> Column:
    """The name without outer white space, in NFC and lower case: equal for all spellings of one name."""
    return nfc_lower(trim_space(name))


def with_plain_names(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with the names in ``column`` replaced by their plain form; NULL stays NULL.

    Python reads each distinct spelling once, not every row.
    """
    spellings = rows.select(F.col(column).alias("_spelling")).where(F.col("_spelling").isNotNull()).distinct()
    plain = spellings.withColumn("_plain", plain_name("_spelling"))
    joined = rows.join(plain, rows[column] == plain["_spelling"], "left")
    return joined.withColumn(column, F.col("_plain")).drop("_spelling", "_plain")


def most_frequent(text: str, rows: str = "rows") -> Column:
    """The text with most rows; ties go to the lowest text by code point."""
    return F.min_by(text, F.struct(-F.col(rows), F.col(text)))


def settled_airlines(flights: DataFrame) -> DataFrame:
    """``(spelling, airline)``: for each spelling of an airline, the most frequent one of that airline.

    Spellings belong together if their plain names agree. Blank names have none.
    """
    counts = (
        flights.where(trim_space("Airline") != "")
        .groupBy(F.col("Airline").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("plain", plain_name("spelling"))
    )
    names = counts.groupBy("plain").agg(most_frequent("spelling").alias("airline"), F.collect_list("spelling").alias("spellings"))
    return names.select(F.explode("spellings").alias("spelling"), "airline")


def settled_cities(flights: DataFrame) -> DataFrame:
    """``(code, city)``: the most frequent city text of each airport code, as origin or destination."""
    roles = F.array(
        F.struct(F.col("Origin").alias("code"), F.col("OriginCityName").alias("city")),
        F.struct(F.col("Dest").alias("code"), F.col("DestCityName").alias("city")),
    )
    counts = flights.select(F.inline(roles)).where("city is not null").groupBy("code", "city").agg(F.count(F.lit(1)).alias("rows"))
    return counts.groupBy("code").agg(most_frequent("city").alias("city"))
