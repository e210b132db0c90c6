"""The plain-text flight file: ``date,airline,origin`` per line.

Lines are split on every comma and nothing is trimmed, unquoted or parsed, so
``SEA`` and ``SEA`` followed by a carriage return are different airports and a
header line is an ordinary line. The CSV reader would unquote fields and turn
empty ones into NULL, so the file is read as text and split with ``split``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "value"


def split_fields(c: Column | str = LINE) -> Column:
    """Every comma-separated field of a line, empty ones kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, ",", -1)


def read_flight_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``, in column ``value``.

    Spark's line reader splits on ``\\n``, ``\\r\\n`` and a lone ``\\r``; a line
    separator of ``\\n`` keeps a trailing carriage return inside the line, as
    the flight file's defective lines require.
    """
    return spark.read.text(path, lineSep="\n")


def parse_flight_lines(lines: DataFrame, line_col: str = LINE) -> DataFrame:
    """Split lines into ``flight_date, airline, origin`` text fields.

    Every line yields one row. Lines with fewer than three fields (a blank line
    has one) get NULL fields, ``quarantined`` true and reason ``short_line``.
    """
    parts = split_fields(line_col)
    ok = F.size(parts) >= 3
    return lines.select(
        F.col(line_col).alias("line"),
        F.when(ok, parts[0]).alias("flight_date"),
        F.when(ok, parts[1]).alias("airline"),
        F.when(ok, parts[2]).alias("origin"),
        (~ok).alias("quarantined"),
        F.when(~ok, F.lit("short_line")).alias("reason"),
    )


def line_triples(lines: DataFrame, line_col: str = LINE) -> DataFrame:
    """``(flight_date, origin, airline)`` of every line with at least three fields."""
    parts = split_fields(line_col)
    return (
        lines.select(parts.alias("p"))
        .where(F.size("p") >= 3)
        .select(F.col("p")[0].alias("flight_date"), F.col("p")[2].alias("origin"), F.col("p")[1].alias("airline"))
    )


def require_well_formed(lines: DataFrame, line_col: str = LINE) -> DataFrame:
    """The lines, failing the job on the first blank or short line.

    The check is an expression on each row, so it runs on the executors during
    the first pass over the data and needs no separate scan.
    """
    parts = split_fields(line_col)
    return lines.select(
        F.when(F.size(parts) >= 3, F.col(line_col))
        .otherwise(F.raise_error(F.concat(F.lit("flight line has fewer than three fields: "), F.col(line_col))))
        .alias(line_col)
    )
