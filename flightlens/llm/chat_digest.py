"""Digests of formatted conversations, to compare what was written with what came in."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from flightlens.llm.chat import parse_turns, unescape

SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold: turns and targets, each once and in order.

    Reads the formatted text back. Windows stream through a task in order, so
    memory holds one batch, however long a conversation is.
    """
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "section", "window")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for conv, group in groupby(rows, key=lambda r: r[0]):
            turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0, 0]
            for _, _, _, text, repeated, starts, ends in group:
                for role, said in parse_turns(text)[repeated:]:
                    turns.update(f"{role}\n{said}\n".encode())
                    counts[0] += 1
                for a, b in zip(starts, ends):
                    target = unescape(text[a:b])
                    loss.update(target.encode())
                    counts[1] += len(target)
                counts[2] += len(text)
                counts[3] += 1
            row = (conv, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2], counts[3])
            names = [part.split()[0] for part in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in row], names=names)

    return ordered.mapInArrow(digest, SCHEMA)
