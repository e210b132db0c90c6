"""Numbering rows in one global order without gathering them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.session import checkpoint_root


def running_total(df: DataFrame, order: list[Column], value: Column, name: str, partitions: int = 64) -> DataFrame:
    """Adds ``name``, the sum of ``value`` over all rows up to this one in the total order ``order``.

    Rows are range-partitioned by the order (partition ids follow the ranges),
    summed inside each partition, and shifted by the sums of all earlier
    partitions, which is one number per partition. The ranges are drawn from a
    sample, so they are written once and both uses read the same ones.
    """
    checkpoint_root(df.sparkSession)
    ranged = (
        df.withColumn("_value", value).repartitionByRange(partitions, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    )
    so_far = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum("_value").over(so_far))
    sums = ranged.groupBy("_part").agg(F.sum("_value").alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset", "_value")
    )


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", partitions: int = 64) -> DataFrame:
    """Adds ``name`` = 1, 2, ... in the total order ``order``."""
    numbered = running_total(df, order, F.lit(1), name, partitions)
    return numbered.withColumn(name, F.col(name).cast("int"))
