"""A trie of conversations whose heads come from another conversation, without building their texts.

A sequence of turns has a fingerprint: the sum over its turns of turn hash times
``BASE`` to the power of the turn's place, modulo 2**64, in two independent
lanes. Fingerprints form a monoid: that of two sequences in a row follows from
theirs and the first one's length. The base is odd, so a head can also be taken
off again. One running sum over the whole sorted table therefore gives the
fingerprint of any stretch of any conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.llm.text import words
from flightlens.session import checkpoint_root

BASE = 0x9E3779B97F4A7C15
LANES = StructType().add("a", "long").add("b", "long")
#: The longest head that a conversation takes from another, in turns.
LONGEST_HEAD = 3
#: Member ids of a node are joined in blocks of this many before they are hashed.
BLOCK = 4096


def power(steps: np.ndarray) -> np.ndarray:
    """``BASE ** steps`` modulo 2**64; the order of the base divides 2**62, so negative steps work too."""
    left = np.asarray(steps, np.int64).astype(np.uint64) & np.uint64((1 << 62) - 1)
    out, square = np.ones(len(left), np.uint64), np.uint64(BASE)
    while left.any():
        out = np.where(left & np.uint64(1), out * square, out)
        left = left >> np.uint64(1)
        square = np.uint64(int(square) ** 2 % (1 << 64))
    return out


def _unsigned(values: pd.Series) -> np.ndarray:
    return values.fillna(0).to_numpy(np.int64).view(np.uint64)


@F.pandas_udf(LANES)
def followed_by(head: pd.DataFrame, whole: pd.DataFrame, skipped: pd.DataFrame, steps: pd.Series) -> pd.DataFrame:
    """``head`` followed by what ``whole`` holds after its own head ``skipped``, whose places move by ``steps``."""
    moved = power(steps.to_numpy())
    joined = {c: _unsigned(head[c]) + (_unsigned(whole[c]) - _unsigned(skipped[c])) * moved for c in ("a", "b")}
    return pd.DataFrame({c: v.view(np.int64) for c, v in joined.items()})


def nothing() -> Column:
    """The fingerprint of no turns."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the rows of a partition and adds ``sum``, the fingerprint of all its turns so far, and ``said``, their words."""
    seen, said, lanes = 0, 0, {"a": np.uint64(0), "b": np.uint64(0)}
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        place = np.arange(seen, seen + len(table))
        moved, sums = power(place), []
        for c in lanes:
            turn = batch.column("turn").field(c).to_numpy().view(np.uint64)
            total = lanes[c] + np.cumsum(turn * moved)
            lanes[c] = total[-1]
            sums.append(pa.array(total.view(np.int64)))
        words_said = said + np.cumsum(batch.column("n_words").to_numpy())
        seen, said = seen + len(table), int(words_said[-1])
        added = [pa.array(place + 1), pa.StructArray.from_arrays(sums, ["a", "b"]), pa.array(words_said)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "place", "sum", "said"])


def running_turns(conversations: DataFrame) -> DataFrame:
    """All turns in one order, by conversation, with running sums over the whole table.

    Columns: ``conv_id``, ``turn`` (two hashes), ``ref`` (SHA-256 of role and
    text), ``n_words``, ``place`` from 1, ``sum`` and ``said``. Turns of equal
    number are ordered by ``ref``. A conversation of any length is spread over
    as many partitions as it fills; one row per partition links the sums.
    """
    spark = conversations.sparkSession
    checkpoint_root(spark)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    order = [F.col("conv_id"), F.col("number").asc_nulls_first(), F.col("ref")]
    local = (
        conversations.where(F.col("conv_id").isNotNull())
        .select(
            "conv_id",
            F.col("turn").alias("number"),
            F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b")).alias("turn"),
            F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("ref"),
            F.size(words(text)).cast("long").alias("n_words"),
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(F.spark_partition_id().alias("part"), "conv_id", "turn", "ref", "n_words")
    )
    schema = StructType([*local.schema]).add("place", "long").add("sum", LANES).add("said", "long")
    local = local.mapInArrow(_running_sums, schema).checkpoint()
    ends = local.groupBy("part").agg(F.max_by(F.struct("place", "sum", "said"), "place").alias("end")).orderBy("part").collect()
    place, said, sums, before = 0, 0, np.zeros(2, np.uint64), []
    for part, end in ends:
        before.append((part, place, tuple(sums.view(np.int64).tolist()), said))
        sums = sums + np.array(end.sum, np.int64).view(np.uint64) * power([place])
        place, said = place + end.place, said + end.said
    schema = StructType().add("part", "integer").add("place_before", "long").add("sum_before", LANES).add("said_before", "long")
    starts = spark.createDataFrame(before, schema)
    return local.join(starts, "part").select(
        "conv_id",
        "turn",
        "ref",
        "n_words",
        (F.col("place") + F.col("place_before")).alias("place"),
        followed_by("sum_before", "sum", nothing(), "place_before").alias("sum"),
        (F.col("said") + F.col("said_before")).alias("said"),
    )


def prefixes(conversations: DataFrame) -> DataFrame:
    """Every prefix of every conversation: its ``depth``, fingerprint ``print``, words ``said`` and last turn.

    ``length`` is the number of turns of the whole conversation.
    """
    turns = running_turns(conversations)
    whole = turns.groupBy("conv_id").agg(
        F.min_by(F.struct("place", "sum", "said", "turn", "n_words"), "place").alias("first"), F.count(F.lit(1)).alias("length")
    )
    start = F.col("first.place") - 1
    whole = whole.select(
        "conv_id",
        "length",
        start.alias("start"),
        # The running sum before the first turn is the one after it less that turn.
        followed_by("first.sum", nothing(), "first.turn", start).alias("sum_before"),
        (F.col("first.said") - F.col("first.n_words")).alias("said_before"),
    )
    return turns.join(whole, "conv_id").select(
        "conv_id",
        (F.col("place") - F.col("start")).alias("depth"),
        followed_by(nothing(), "sum", "sum_before", -F.col("start")).alias("print"),
        (F.col("said") - F.col("said_before")).alias("said"),
        "turn",
        "ref",
        "n_words",
        "length",
    )


def rebuilt_prefixes(own: DataFrame, base: Column, head: Column) -> DataFrame:
    """Prefixes of all conversations after their first ``head`` turns gave way to those of conversation ``base``.

    ``own`` are the ``prefixes``; ``base`` and ``head`` (at most ``LONGEST_HEAD``)
    are expressions over ``conv_id``. If the base has fewer turns, all of them are
    taken; if there is no such conversation, none. Depth 0 is the empty prefix,
    and ``last`` marks the whole conversation. Fingerprints of heads and rests
    are combined; no text is read.
    """
    entry = F.struct("depth", "print", "said", "turn", "ref", "n_words")
    heads = own.where(F.col("depth") <= LONGEST_HEAD).groupBy("conv_id", "length").agg(F.sort_array(F.collect_list(entry)).alias("head"))
    taken = F.coalesce(F.slice("base_head", F.lit(1), F.col("cut")), F.slice("own_head", 1, 0))
    nowhere = F.struct(nothing().alias("print"), F.lit(0).cast("long").alias("said"))
    at_end = lambda turns: F.when(F.size(turns) > 0, F.struct(F.element_at(turns, -1)["print"].alias("print"), F.element_at(turns, -1)["said"].alias("said"))).otherwise(nowhere)
    joints = (
        heads.select("conv_id", "length", F.col("head").alias("own_head"), base.alias("base"), head.alias("cut"))
        .join(heads.select(F.col("conv_id").alias("base"), F.col("head").alias("base_head")), "base", "left")
        .select("conv_id", "length", "cut", taken.alias("taken"), F.slice("own_head", F.lit(1), F.col("cut")).alias("left_out"))
        .select("conv_id", "length", "cut", "taken", at_end(F.col("taken")).alias("head"), at_end(F.col("left_out")).alias("skipped"))
    )
    root = F.struct(
        F.lit(0).cast("long").alias("depth"), nothing().alias("print"), F.lit(0).cast("long").alias("said"),
        nothing().alias("turn"), F.unhex(F.lit("")).alias("ref"), F.lit(0).cast("long").alias("n_words"),
    )
    in_head = joints.select("conv_id", "length", "cut", F.size("taken").alias("n"), F.inline(F.concat(F.array(root), "taken"))).withColumn(
        "last", (F.col("depth") == F.col("n")) & (F.col("length") <= F.col("cut"))
    )
    after = (
        own.where("depth > 0")
        .join(joints.drop("length"), "conv_id")
        .where("depth > cut")
        .withColumn("moved", F.size("taken") - F.col("cut"))
        .select(
            "conv_id",
            (F.col("depth") + F.col("moved")).alias("depth"),
            followed_by("head.print", "print", "skipped.print", F.col("moved").cast("long")).alias("print"),
            (F.col("head.said") + F.col("said") - F.col("skipped.said")).alias("said"),
            "turn",
            "ref",
            "n_words",
            (F.col("depth") == F.col("length")).alias("last"),
        )
    )
    return in_head.select(after.columns).unionByName(after)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ``ids`` of each node joined by commas; rows come sorted by node and number of block."""
    node, digest = None, None
    out = lambda: pa.RecordBatch.from_arrays(
        [pa.array([node[0]], pa.int64()), pa.array([{"a": node[1], "b": node[2]}], pa.struct([("a", pa.int64()), ("b", pa.int64())])), pa.array([digest.hexdigest()])],
        ["depth", "print", "ends_sha256"],
    )
    for batch in batches:
        for depth, mark, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "print", "ids"))):
            if node != (depth, mark["a"], mark["b"]):
                if node:
                    yield out()
                node, digest = (depth, mark["a"], mark["b"]), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if node:
        yield out()


def hashed_ends(ends: DataFrame) -> DataFrame:
    """Per node ``(depth, print)`` the SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    A digest needs its input in order, so each node is hashed by one task. The ids
    reach it in blocks, already sorted and joined, and pass through without being held.
    """
    order = ["depth", "print.a", "print.b", "conv_id"]
    part = Window.partitionBy("part", "depth", "print").orderBy("conv_id")
    blocks = (
        ends.select("depth", "print", "conv_id")
        .repartitionByRange(*order)
        .select("*", F.spark_partition_id().alias("part"))
        .withColumn("block", F.floor((F.row_number().over(part) - 1) / BLOCK))
        .groupBy("part", "depth", "print", "block")
        .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select("depth", "print", F.col("ids")[0].alias("first"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    )
    return (
        blocks.repartition("depth", "print")
        .sortWithinPartitions("depth", "print.a", "print.b", "first")
        .mapInArrow(_hash_lists, StructType().add("depth", "long").add("print", LANES).add("ends_sha256", "string"))
    )


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the trie over ``paths``, the prefixes of all conversations from depth 0 on.

    A node is a distinct prefix. It is named by its smallest member ``conv_id``
    and its ``depth``; ``parent_conv_id`` names its parent (NULL for the root).
    ``n_convs`` are its members, ``n_children`` its children, ``n_leaves`` the
    childless nodes of its subtree, itself included. ``saved_tokens`` are the
    words that storing each turn of the subtree once saves, and ``ends_sha256``
    is a digest of the members that end here. No conversations give no nodes.

    Members are grouped by fingerprint, and all of a group must refer to the same
    last turn. That proves whole prefixes equal: two different ones with one
    fingerprint would still share it without the equal turns at their ends, and
    there they refer to different turns.

    Subtrees are summed without walking them. A conversation owns the nodes of
    which it is the smallest member; these are the last ones of its path. So the
    owned nodes of a node's members are its whole subtree, and grouping the
    members once more adds them up.
    """
    checkpoint_root(paths.sparkSession)
    paths = paths.checkpoint()
    key = ["depth", "print"]
    same_turn = F.min("ref") == F.max("ref")
    nodes = (
        paths.groupBy(*key)
        .agg(
            F.when(same_turn, F.min("conv_id"))
            .otherwise(F.raise_error(F.lit("different conversations share a fingerprint: change BASE")))
            .alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.count_if("last").alias("n_ends"),
            F.min("said").alias("said"),
            F.min("n_words").alias("n_words"),
            F.min("turn").alias("turn"),
        )
        .withColumn("parent", followed_by("print", nothing(), "turn", F.col("depth") - 1))
        .select(*key, "conv_id", "n_convs", "n_ends", (F.col("said") - F.col("n_words")).alias("said_before"), "parent")
        .checkpoint()
    )
    owned = nodes.groupBy("conv_id").agg(
        F.min_by("said_before", "depth").alias("shared"), F.count_if(F.col("n_convs") == F.col("n_ends")).alias("leaves")
    )
    # Words of each conversation that a smaller one holds already: all before its first own node.
    ends = paths.where("last")
    stored = ends.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "said").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves")
    )
    subtrees = paths.select("conv_id", *key).join(stored, "conv_id").groupBy(*key).agg(
        F.sum("leaves").alias("n_leaves"), (F.sum("shared") - F.min_by("shared", "conv_id")).alias("shared")
    )
    above = (F.col("depth") + 1).alias("depth")
    parents = nodes.select(above, F.col("print").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print")).count()
    return (
        nodes.join(subtrees, key)
        .join(children, key, "left")
        .join(hashed_ends(ends), key, "left")
        .join(parents, ["depth", "parent"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("count", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves",
            (F.col("shared") - (F.col("n_convs") - 1) * F.col("said_before")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
