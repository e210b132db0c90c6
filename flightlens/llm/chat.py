"""Conversations as training text: turn markers, bounded windows and a loss mask.

A window opens with the conversation's system turn, repeats some of the turns
before it as history, and then carries new turns. Only the assistant texts of
new turns are learned from, so each is a target exactly once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightlens.session import checkpoint_root

#: Turns of one conversation that are formatted together; the next ones start a new section.
SECTION_TURNS = 4096

MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST] ", " [/INST]"), "assistant": ("", "</s>")}
_OTHER = ("[ROLE {}]", "[/ROLE]")

#: What the markers are made of, after their first character; a text may hold any of it.
_CONTROL = r"(?:/?s>|</?SYS>>|/?INST\]|/?ROLE[ \]])"
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")
_TURN = re.compile(
    r"<<SYS>>(?P<system>.*?)<</SYS>>|\[INST\] (?P<user>.*?) \[/INST\]"
    r"|\[ROLE (?P<role>[^\]]*)\](?P<other>.*?)\[/ROLE\]|(?P<assistant>.*?)</s>",
    re.DOTALL,
)

WINDOW_SCHEMA = (
    "conv_id bigint, section bigint, window int, text string, n_repeated int, "
    "loss_starts array<int>, loss_ends array<int>"
)


def escape(text: str) -> str:
    """Puts a backslash into every control string, after any that are there already."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undoes ``escape`` exactly."""
    return _ESCAPED.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The marked turn, and where its escaped text starts and ends in it."""
    before, after = MARKS.get(role) or (_OTHER[0].format(quote(role, safe="")), _OTHER[1])
    body = escape(text)
    return f"{before}{body}{after}", len(before), len(before) + len(body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    turns = []
    for m in _TURN.finditer(formatted):
        kind = m.lastgroup
        role = unquote(m["role"]) if kind == "other" else kind
        turns.append((role, unescape(m[kind])))
    return turns


def choose_spans(tokens: np.ndarray, budget: int, history: int, new: int = 0) -> Iterator[tuple[int, int, int]]:
    """Turn-aligned windows ``(first repeated, first new, end)`` over turns of the given token counts.

    Prefix sums tell how many new turns fit beside at most ``history`` tokens of
    repeated ones. A turn longer than the budget has a window to itself, whole.
    The first ``new`` turns were shown before and serve as history only.
    """
    total = np.r_[0, np.cumsum(tokens)]
    while new < len(tokens):
        first = int(np.searchsorted(total, total[new] - history)) if new else 0
        end = int(np.searchsorted(total, total[first] + budget, side="right")) - 1
        if end <= new:  # the next turn leaves no room for all of the history
            first = min(new, int(np.searchsorted(total, total[new + 1] - budget)))
            end = new + 1
        yield first, new, end
        new = end


def _numbered(turns: DataFrame) -> DataFrame:
    """Adds ``place``, the number of each turn in its conversation from 0, whatever ``turn`` says.

    A conversation may spread over many partitions; one row for each of them links the numbers.
    """
    checkpoint_root(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    # The start of a text sorts like the text, and keeps the sampled bounds of the ranges small.
    ranges = turns.repartitionByRange(*order[:3], F.substring("text", 1, 32)).sortWithinPartitions(*order)
    # The bounds come from a sample, so the numbers are stored once.
    rows = ranges.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint()
    earlier = Window.partitionBy("c").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy(F.col("conv_id").alias("c"), F.col("part").alias("p"))
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n_part"))
        .select("c", "p", (F.coalesce(F.sum("n_part").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    )
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p"))
    return rows.join(parts, same).select(*turns.columns, (F.col("at") + F.col("shift")).alias("place"))


def format_conversations(
    turns: DataFrame, tokenizer: str, budget: int = 1024, history: int = 256, section_turns: int = SECTION_TURNS
) -> DataFrame:
    """Windows (``WINDOW_SCHEMA``) over all rows of ``turns (conv_id, turn, role, text)``.

    Turns are taken in the order of ``turn``, then role and text, so ties and
    repeated rows have a fixed place; NULL turns come first. NULL roles and texts
    are empty. ``loss_starts`` and ``loss_ends`` are code point ranges of ``text``;
    ``n_repeated`` turns at the start of a window were shown before (or are the
    system turn again). Columns other than the four are ignored.

    A conversation of more than ``section_turns`` turns is cut after every so many
    into sections that are formatted in parallel, so that no conversation is one
    task's work. Each has the system turn and the last turns of the section before
    as history.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    whole = (
        rows.groupBy(F.col("conv_id").alias("c"))
        .agg(F.min(F.struct("turn", "role", "text")).alias("o"), F.count(F.lit(1)).alias("n"))
        .select("c", "n", F.when(F.col("o.role") == "system", F.col("o.text")).alias("system"))
        .where(F.col("n") > section_turns)
    )
    same = F.col("conv_id").eqNullSafe(F.col("c"))
    short = rows.join(whole, same, "left_anti").select(
        "conv_id", F.lit(0).cast("long").alias("section"), "turn", "role", "text", F.lit(None).cast("string").alias("system"),
        F.lit(False).alias("shown"), F.lit(0).cast("long").alias("place"),
    )
    own = F.floor(F.col("place") / section_turns)
    # A turn has a token at least, so no more turns than this can be history.
    repeated = (F.col("place") % section_turns >= section_turns - history) & ((own + 1) * section_turns < F.col("n"))
    repeated &= (F.col("place") > 0) | F.col("system").isNull()
    long = (
        _numbered(rows.join(whole, same).drop("c"))
        .select("*", own.alias("own"), F.explode(F.when(repeated, F.array(own, own + 1)).otherwise(F.array(own))).alias("section"))
        .select(
            "conv_id", "section", "turn", "role", "text", F.when(F.col("section") > 0, F.col("system")).alias("system"),
            (F.col("section") > F.col("own")).alias("shown"), "place",
        )
    )
    ready = (
        short.unionByName(long)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "place", "turn", "role", "text")
    )

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[c.to_pylist() for c in batch.columns])

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = Tokenizer.from_file(tokenizer)
        for (conv, section), group in groupby(rows_of(batches), key=lambda r: r[:2]):
            told = list(group)
            turns_ = [(r[3], r[4]) for r in told]
            opening = turns_[:1] if section == 0 and turns_[0][0] == "system" else []
            system = [("system", told[0][5])] if told[0][5] is not None else opening
            repeated_system = told[0][5] is not None
            rest = turns_ if repeated_system else turns_[len(system) :]
            marked = [format_turn(*t) for t in rest]
            head = "".join(format_turn(*t)[0] for t in system)
            sizes = [len(e.ids) for e in count.encode_batch([head, *[m[0] for m in marked]], add_special_tokens=False)]
            room = max(1, budget - sizes[0])
            shown_before = sum(r[6] for r in told)
            spans = list(choose_spans(np.array(sizes[1:], dtype=np.int64), room, min(history, room // 2), shown_before)) or [(0, 0, 0)]
            out = []
            for k, (first, new, end) in enumerate(spans):
                text, starts, ends = [head], [], []
                at = len(head)
                for i in range(first, end):
                    piece, a, b = marked[i]
                    if i >= new and rest[i][0] == "assistant":
                        starts.append(at + a)
                        ends.append(at + b)
                    text.append(piece)
                    at += len(piece)
                shown = new - first + (len(system) if k or repeated_system else 0)
                out.append((conv, section, k, "".join(text), shown, starts, ends))
            ints = pa.list_(pa.int32())
            types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int32(), ints, ints]
            names = [part.split()[0] for part in WINDOW_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ready.mapInArrow(form, WINDOW_SCHEMA)
