"""Large tables are dealt out, so that no task holds too many of their rows."""

from pyspark.sql import functions as F

from flightlens.operators import task_sizes
from flightlens.operators.quality import dedup_rows


def test_many_rows_are_grouped_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 100)
    delay = F.when(F.col("id") % 2 == 0, F.lit(0.0)).otherwise(F.lit(-0.0))
    tail = F.when(F.col("id") % 8 < 4, F.lit("N1"))
    rows = spark.range(0, 4000, 1, 2).select((F.col("id") / 4).cast("long").alias("flight"), tail.alias("tail"), delay.alias("delay"))
    found = dedup_rows(rows)
    assert {(r["flight"], r["copies"]) for r in found.collect()} == {(i, 4) for i in range(1000)}
    sizes = found.rdd.glom().map(len).collect()
    assert len(sizes) > 30 and max(sizes) < 100


def test_rows_are_dealt_evenly_only_if_they_are_many(spark, monkeypatch):
    rows = spark.range(0, 4000, 1, 2).select((F.col("id") % 3).alias("same"))
    assert task_sizes.dealt_evenly(rows).rdd.getNumPartitions() == 2
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 100)
    sizes = task_sizes.dealt_evenly(rows).rdd.glom().map(len).collect()
    assert len(sizes) == 40 and sum(sizes) == 4000 and max(sizes) < 200
