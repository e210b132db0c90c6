"""Flight CSV extracts and the canonical typed flight table.

Columns are found by header name, never by position: the CSV reader binds a
given schema by position, so every column is read as text and cast by name.
Flags become booleans by the rule in ``functions.flags``; text that reads as
neither true, false nor blank sets ``flag_error``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.flags import flag_boolean, flag_is_false, flag_is_true, trim_space

# Canonical flight columns and their Spark types.
FLIGHT_COLUMNS = {
    "FlightDate": "date",
    "Airline": "string",
    "Origin": "string",
    "Dest": "string",
    "OriginCityName": "string",
    "DestCityName": "string",
    "Cancelled": "boolean",
    "Diverted": "boolean",
    "AirTime": "double",
    "DepTime": "double",
}


FLAG_COLUMNS = ("Cancelled", "Diverted")

# Spark reads a field equal to ``nullValue`` as NULL, and a quoted empty field
# equals the default ``""``. A NUL character never occurs in flight text, so
# with it as the marker only unquoted empty fields read as NULL.
NULL_MARKER = "\u0000"


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of CSV file(s) with a header, as text.

    Quoted fields may hold commas (``"Los Angeles, CA"``) and an empty quoted
    field stays an empty string, while an unquoted empty field is NULL.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def _flag_error(c) -> F.Column:
    t = trim_space(c)
    blank = t.isNull() | (t == F.lit(""))
    return ~(blank | flag_is_true(c) | flag_is_false(c))


def _typed(spark_type: str, raw: F.Column) -> F.Column:
    if spark_type == "string":
        return raw
    if spark_type == "boolean":
        return flag_boolean(raw)
    if spark_type == "date":
        return F.coalesce(F.try_to_date(raw, "yyyy-MM-dd"), F.to_date(raw.try_cast("timestamp")))
    java_suffix = trim_space(raw).rlike(r"(?i)^[+-]?(0x.*|[0-9.].*[df])$")
    return F.when(~java_suffix, raw.try_cast(spark_type))


def normalize_flights(raw: DataFrame) -> DataFrame:
    """Cast a text flight table to the canonical columns plus ``flag_error``.

    Columns absent from the input read as NULL; extra columns are dropped.
    Values already of the right type pass through unchanged.
    """
    present = set(raw.columns)
    dtypes = dict(raw.dtypes)
    out = []
    for name, spark_type in FLIGHT_COLUMNS.items():
        if name not in present:
            out.append(F.lit(None).cast(spark_type).alias(name))
            continue
        src = F.col(name)
        if dtypes[name] == spark_type:
            out.append(src.alias(name))
        else:
            out.append(_typed(spark_type, src.cast("string")).alias(name))
    errors = [_flag_error(F.col(c)) for c in FLAG_COLUMNS if c in present and dtypes[c] == "string"]
    flag_error = F.lit(False)
    for e in errors:
        flag_error = flag_error | e
    return raw.select(*out, flag_error.alias("flag_error"))
