"""Removing lines that many documents share (menus, licences, boilerplate)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.text import WHITE, ascii_lower, whole_row


def _line_keys(text: Column) -> Column:
    """Per line its 128-bit key: white space stripped at both ends, A-Z lower-cased; NULL for a blank line."""
    normal = F.transform(F.split(ascii_lower(text), "\n"), lambda line: F.btrim(line, F.lit(WHITE)))
    return F.transform(
        normal,
        lambda line: F.when(
            line != "", F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))
        ),
    )


def drop_common_lines(docs: DataFrame, min_docs: int = 10, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` as struct ``doc``, with the lines found in at least ``min_docs`` documents removed from ``text``.

    Lines are compared by key (see ``_line_keys``). Each line is exploded to its
    hash, distinct documents are counted per hash, and every occurrence of a hash
    that reaches the threshold is dropped; the other lines are joined again in
    their old order. Two columns follow: ``line_count`` (lines
    before dropping) and ``lines_dropped``.

    Blank lines are never dropped. A NULL text is one empty line and becomes ''.
    Every row is a document of its own, so repeated rows count separately. All
    other columns pass through untouched, whatever their names.

    Only hashes and line positions are shuffled until the last join, which moves
    each text once. A line that every document holds is one counted row per task.
    """
    row = F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash"))
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(row.alias("row"), _line_keys(body).alias("keys"))
    common = (
        docs.select(F.explode_outer(F.array_distinct(_line_keys(body))).alias("key"))
        .where(F.col("key").isNotNull())
        .select("key.a", "key.b")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_docs)
        .select("a", "b")
    )
    dropped = (
        keyed.select("row", F.posexplode_outer("keys").alias("at", "key"))
        .where(F.col("key").isNotNull())
        .select("row", "at", "key.a", "key.b")
        .join(common, ["a", "b"], "left_semi")
        .groupBy("row")
        .agg(F.collect_set("at").alias("gone"))
    )
    whole = docs.select(whole_row(docs), row.alias("row"))
    split = (
        whole.join(dropped, whole["row"].eqNullSafe(dropped["row"]), "left")
        .select("doc", F.coalesce("gone", F.array().cast("array<int>")).alias("gone"))
        .withColumn("lines", F.split(F.coalesce(F.col(f"doc.{text}"), F.lit("")), "\n"))
    )
    kept_at = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.when(F.size("gone") == 0, F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(kept_at, lambda i: F.get(F.col("lines"), i)), "\n")
    )
    columns = [kept.alias(c) if c == text else F.col(f"doc.`{c}`").alias(c) for c in docs.columns]
    return split.select(
        F.struct(*columns).alias("doc"),
        F.size("lines").cast("long").alias("line_count"),
        F.size("gone").cast("long").alias("lines_dropped"),
    )
