"""Dealing the rows of a large table out, so that no task holds more of them when the table grows.

A compact Parquet file of 128 MB can hold tens of millions of rows, which Spark
reads in one task. That is too much for a task that keeps its rows in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task may hold at a time.
ROWS_PER_TASK = 500_000


def _tasks_needed(rows: DataFrame, tasks: int) -> int:
    """How many tasks ``rows`` need, or 0 if ``tasks`` are enough."""
    needed = -(-rows.count() // ROWS_PER_TASK)
    return needed if needed > tasks else 0


def dealt_evenly(rows: DataFrame) -> DataFrame:
    """``rows`` in more and equally large partitions, if they are too many for the present ones."""
    needed = _tasks_needed(rows, rows.rdd.getNumPartitions())
    return rows.repartition(needed, F.monotonically_increasing_id()) if needed else rows


def dealt_by_value(rows: DataFrame) -> DataFrame:
    """The same, with equal rows in one partition, so that grouping by all columns moves no row again.

    Floating-point columns do not count here: grouping holds some of their values equal that differ in bits.
    """
    exact = [name for name, kind in rows.dtypes if kind in ("string", "int", "bigint", "date", "timestamp", "boolean")]
    tasks = min(rows.rdd.getNumPartitions(), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    needed = _tasks_needed(rows, tasks) if exact else 0
    return rows.repartition(needed, *exact) if needed else rows
