"""How many analysis jobs run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.times import MICROS_PER_DAY, utc_date
from flightlens.operators.jobs import accepted_jobs, final_states
from flightlens.operators.ordering import running_total


def job_spans(submissions: DataFrame, events: DataFrame) -> DataFrame:
    """``(cluster, started, ended)`` of every accepted job that was seen running for some time.

    A job without a final state ends when it was last heard of.
    """
    last = events.groupBy("job_id").agg(F.max("recorded_at").alias("last_heard"))
    ends = final_states(events).join(last, "job_id").select("job_id", F.coalesce("f.state_start_time", "last_heard").alias("ended"))
    return (
        accepted_jobs(submissions)
        .join(ends, "job_id")
        .select(F.col("cluster_name").alias("cluster"), F.col("submitted_at").alias("started"), "ended")
        .where("started < ended")
    )


def peak_concurrency(submissions: DataFrame, events: DataFrame) -> DataFrame:
    """Per cluster and UTC day the most jobs in progress at once, and the earliest moment with that many.

    Each start counts 1 and each end -1; the running total is the number in
    progress. Every job that starts also ends, so each cluster's changes add up to
    nothing, and one running total over all clusters in turn serves them all. It
    is summed range by range: a busy cluster spreads over many tasks. Changes of
    0 at midnight carry the number into days on which nothing starts or ends.
    """
    spans = job_spans(submissions, events)
    midnight = lambda day: F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))
    next_day, last_day = F.date_add(utc_date("started"), 1), utc_date("ended")
    midnights = F.when(next_day <= last_day, F.transform(F.sequence(next_day, last_day), midnight)).otherwise(F.array())
    changes = F.concat(
        F.array(F.struct(F.col("started").alias("at"), F.lit(1).alias("change")), F.struct(F.col("ended").alias("at"), F.lit(-1).alias("change"))),
        F.transform(midnights, lambda at: F.struct(at.alias("at"), F.lit(0).alias("change"))),
    )
    moments = spans.select("cluster", F.inline(changes)).groupBy("cluster", "at").agg(F.sum("change").alias("change"))
    running = running_total(moments, [F.col("cluster"), F.col("at")], F.col("change"), "jobs")
    return (
        running.where("jobs > 0")
        .groupBy("cluster", utc_date("at").alias("day"))
        .agg(F.max("jobs").alias("peak_jobs"), F.min_by("at", F.struct(-F.col("jobs"), F.col("at"))).alias("peak_at"))
    )
