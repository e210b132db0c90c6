"""Comparing all members of a group without ever holding a large group in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paired_blocks(members: DataFrame, group: str, member: str, weight: Column, limit: int) -> DataFrame:
    """``members`` dealt into blocks so that any two of a group meet, plus columns ``left`` and ``right``.

    A group whose weights add up to at most ``limit`` is one block. A larger one
    is dealt into parts by the hash of ``member``, and every pair of parts is a block;
    each row is repeated once per other part. Blocks are about ``limit`` in weight.
    """
    large = (
        members.groupBy(F.col(group).alias("large_group"))
        .agg(F.ceil(F.sum(weight) * 2 / limit).cast("int").alias("parts"))
        .where(F.col("parts") > 2)
    )
    part = F.coalesce(F.pmod(F.xxhash64(member), F.col("parts")).cast("int"), F.lit(0))
    others = F.when(
        F.col("parts").isNotNull(),
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("part")),
    ).otherwise(F.array(F.lit(0)))
    return (
        members.join(large, F.col(group) == F.col("large_group"), "left")
        .withColumn("part", part)
        .withColumn("other", F.explode(others))
        .withColumn("left", F.least("part", "other"))
        .withColumn("right", F.greatest("part", "other"))
        .drop("large_group", "parts", "part", "other")
    )


def each_block(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[pa.ChunkedArray]]:
    """The columns of each run of rows with equal first ``keys`` (64-bit) columns, however batches cut them."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if not held.num_rows:
            continue
        change = np.zeros(held.num_rows - 1, bool)
        for k in range(keys):
            values = held.column(k).to_numpy()
            change |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield held.slice(a, b - a).columns
        held = held.slice(cuts[-1])
    if held is not None and held.num_rows:
        yield held.columns
