"""What each text filter of a chain removes, in every order in which the chain could run."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.byte_scan import count_texts

#: Letter of each filter and what a text that fails it meets, as SQL over the counts of ``byte_scan``.
FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_characters",
    "D": "n_symbols > 0",
}
#: The filter that fails every text with an identical one under a smaller id.
COPIES = "E"


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (their language), set of failed filters and label.

    ``failed`` is the set as a number with one bit per filter, in the order of
    ``FILTERS`` and then ``COPIES``; ``n``, ``good`` and ``toxic`` count documents.

    A NULL text is empty and a NULL language is the part ''. Copies are found by
    SHA-256 over the whole table. Repeated rows of one id are no copies of each
    other, and a document without an id neither is a copy nor has any. If an id
    is labelled more than once, its highest labels count.

    Texts leave the scan as counts and a digest. A large group of copies is
    counted within each task first, so no task gathers it.
    """
    texts = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        "text",
    )
    bits = [F.when(F.expr(test), F.lit(1 << i)).otherwise(F.lit(0)) for i, test in enumerate(FILTERS.values())]
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    one = lambda label: F.coalesce((F.col(label) == 1).cast("long"), F.lit(0))
    each_id = (
        count_texts(texts)
        .select("doc_id", "part", "digest", sum(bits[1:], bits[0]).alias("failed"))
        .join(known, "doc_id", "left")
        .groupBy("doc_id", "part", "digest", "failed", one("quality").alias("good"), one("toxic").alias("toxic"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    same_text = each_id.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("least"),
        F.min_by("n", "doc_id").alias("n_least"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("n_nameless"),
    )
    # Few rows share a digest by now: one for each language and label.
    least = same_text.groupBy("digest").agg(F.min("least").alias("least_of_all"))
    first = F.when(F.col("least") == F.col("least_of_all"), F.col("n_least")).otherwise(F.lit(0)) + F.col("n_nameless")
    copies = F.struct((F.col("failed") + F.lit(1 << len(FILTERS))).alias("failed"), (F.col("n") - first).alias("n"))
    return (
        same_text.join(least, "digest")
        .select("part", "good", "toxic", F.inline(F.array(F.struct("failed", first.alias("n")), copies)))
        .where("n > 0")
        .groupBy("part", "failed")
        .agg(F.sum("n").alias("n"), F.sum(F.expr("n * good")).alias("good"), F.sum(F.expr("n * toxic")).alias("toxic"))
    )


def filter_steps(spark: SparkSession, letters: str) -> DataFrame:
    """What becomes of each set of failed filters at each step of each order of the filters.

    ``kept``, ``removed``, ``redundant`` and ``unique_fails`` are 1 or 0, and
    ``orders_removing`` is the number of orders in which the step's filter is
    the one that removes such a text. The size depends on the filters alone.
    """
    total = len(list(permutations(letters)))
    rows = []
    for order in permutations(letters):
        earlier = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << letters.index(letter)
            for failed in range(1 << len(letters)):
                fails, gone = bool(failed & bit), bool(failed & earlier)
                share = total // failed.bit_count() if fails else 0
                kept = not fails and not gone
                rows.append(
                    ("".join(order), step, failed, int(kept), int(fails and not gone), int(fails and gone), int(failed == bit), share)
                )
            earlier |= bit
    return spark.createDataFrame(
        rows,
        "filter_order string, step int, failed int, kept int, removed int, redundant int, unique_fails int, orders_removing int",
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per language, order of the filters and step: what the step's filter does there.

    ``kept`` documents are left after the step and ``removed`` ones go in it;
    ``redundant`` ones fail the filter but went earlier, and ``unique_fails`` ones
    fail no other filter. ``good_lost`` and ``toxic_lost`` are the removed ones so
    labelled. ``shapley`` sums what the filter removes over all orders.
    Every order and step has a row, also if all its counts are zero; an empty
    table has none.
    """
    steps = filter_steps(docs.sparkSession, "".join(FILTERS) + COPIES)
    total = lambda rule: F.sum(F.expr(rule)).cast("long")
    return (
        failed_filters(docs, labels)
        .join(steps, "failed")
        .groupBy("part", "filter_order", "step")
        .agg(
            total("kept * n").alias("kept"),
            total("removed * n").alias("removed"),
            total("redundant * n").alias("redundant"),
            total("unique_fails * n").alias("unique_fails"),
            total("removed * good").alias("good_lost"),
            total("removed * toxic").alias("toxic_lost"),
            total("orders_removing * n").alias("shapley"),
        )
    )
