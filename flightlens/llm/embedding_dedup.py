"""Near-duplicate embeddings: an exact similarity join on cosine.

Unit vectors with cosine ``c`` lie ``2 - 2c`` apart (squared). Cut into blocks
of coordinates, two vectors within that distance are within a proportional
share of it in at least one block. So each block is joined on its own, by a
grid over its first coordinates, and every pair found is checked on the whole
vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.blocks import each_block
from flightlens.llm.components import connected_components
from flightlens.session import checkpoint_root

BLOCKS = 8
GRID_DIMS = 2
SIDE_ROWS = 65_536  # most rows of either side of a grid cell that one task compares

#: What a row does in a cell: it lives elsewhere; it lives there; in a crowded cell, it is compared as one
#: that lives there, and once more as a partner of those.
NEAR, HOME, CROWDED_HOME, CROWDED_PARTNER = range(4)


def rotated_units(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors after a fixed rotation that spreads any pattern over all coordinates.

    Random signs and a Hadamard transform (zero-padded to a power of two). It only
    adds and subtracts element by element, so a vector gives the same bits in any batch.
    """
    x = vectors.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    n = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, n - x.shape[1])))
    for turn in range(2):
        x = x * np.random.default_rng(turn).choice([-1.0, 1.0], n)
        width = 1
        while width < n:
            pairs = x.reshape(len(x), -1, 2, width)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
            width *= 2
        x /= np.sqrt(n)
    return np.ascontiguousarray(x)


def block_distances(a: np.ndarray, b: np.ndarray, blocks: int) -> np.ndarray:
    """Squared distance of each pair of rows in each block of coordinates."""
    return np.square(a - b).reshape(len(a), blocks, a.shape[1] // blocks).sum(axis=2)


def _cells(units: np.ndarray, blocks: int, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """``(row numbers, cell ids, is home)``: where each vector lives, and every later cell its ball reaches into.

    Of two close vectors in different cells, the one in the earlier cell thus visits the other, and no pair meets twice.
    """
    dims = min(GRID_DIMS, units.shape[1] // blocks)
    side, reach, rows = 2.001 * radius, radius * (1 + 1e-9), np.arange(len(units))
    for block in range(blocks):
        at = units.reshape(len(units), blocks, -1)[:, block, :dims]
        low, high = np.floor((at - reach) / side).astype(np.int64), np.floor((at + reach) / side).astype(np.int64)
        number = lambda cell: np.ravel_multi_index(
            (np.full(len(cell), block), *(cell + (1 << 19)).T), (64, *[1 << 20] * dims)
        )
        home = number(np.floor(at / side).astype(np.int64))
        yield rows, home, True
        for corner in product((False, True), repeat=dims):
            cell = number(np.where(corner, high, low))
            fresh = ~((low == high) & np.array(corner)).any(axis=1) & (cell > home)
            yield rows[fresh], cell[fresh], False


def _links(
    home: tuple[np.ndarray, ...], others: tuple[np.ndarray, ...], own: int, block: int, blocks: int, share: float, cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (home, others) of the pairs that link and that no earlier block finds, in strips.

    The first ``own`` of the others live in the cell too. They, like the home rows,
    come by falling id, and only pairs with the greater id at home count.
    """
    (ids, units), (other_ids, other_units) = home, others
    width = units.shape[1] // blocks
    part = slice(block * width, (block + 1) * width)
    a, b = units[:, part].astype(np.float32), other_units[:, part].astype(np.float32)
    half = (b * b).sum(axis=1) / 2
    rows = min(1024, max(1, (1 << 22) // max(1, len(b))))
    for start in range(0, len(a), rows):
        strip = a[start : start + rows]
        skip = int(np.searchsorted(-other_ids[:own], -ids[start], side="right"))
        close = strip @ b[skip:].T - half[skip:] >= ((strip * strip).sum(axis=1, keepdims=True) - share) / 2 - 1e-5
        close[:, : own - skip] &= ids[start : start + rows, None] > other_ids[skip:own]
        i, j = np.nonzero(close)
        for k in range(0, len(i), 1 << 16):
            x, y = i[k : k + (1 << 16)] + start, j[k : k + (1 << 16)] + skip
            same = (units[x] * other_units[y]).sum(axis=1) >= cosine
            x, y = x[same], y[same]
            within = block_distances(units[x], other_units[y], blocks) <= share
            first = within[:, block] & ~within[:, :block].any(axis=1)
            yield x[first], y[first]


def _prepared(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` with the vector as doubles and its digest, both NULL if it has no direction."""

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, digests = [], []
            for vector in batch.column(1):
                x = np.array([np.nan if v is None else v for v in vector.as_py() or []], dtype=np.float64)
                usable = len(x) > 0 and np.isfinite(x).all() and x.any()
                values.append((x + 0.0).tobytes() if usable else None)
                digests.append(hashlib.blake2b(values[-1], digest_size=16).digest() if usable else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values, pa.binary()), pa.array(digests, pa.binary())], names=["vec_id", "vector", "same"]
            )

    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{embedding}`").alias("v"))
    return rows.mapInArrow(prepare, "vec_id bigint, vector binary, same binary")


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Per row: ``vec_id, n_links, component_id, kept`` under links of cosine at least ``cosine``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest
    id reachable, ``kept`` marks that row. Vectors that are NULL, empty, zero or
    hold a NULL or non-finite value link with nothing; vectors of different length
    are never compared. A row without an id is kept and has neither links nor component.

    Equal vectors are one from the start, with their number as weight. No pair
    leaves a task: each pair is counted in the first block that finds it, so tasks
    send link counts per vector and a spanning tree. Crowded grid cells are dealt
    over several tasks.
    """
    checkpoint_root(vectors.sparkSession)
    rows = _prepared(vectors, vec_id, embedding).checkpoint()
    copies = (
        rows.where("same is not null and vec_id is not null")
        .groupBy("same")
        .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
        .checkpoint()
    )
    distance = 2 - 2 * cosine + 1e-12

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, count, vector = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            lengths = np.array([len(v) // 8 for v in vector])
            for n in np.unique(lengths):
                of = np.flatnonzero(lengths == n)
                units = rotated_units(np.frombuffer(b"".join(vector[of]), np.float64).reshape(len(of), n))
                blocks = min(BLOCKS, units.shape[1])
                packed = np.array([u.tobytes() for u in units.astype(np.float64)], dtype=object)
                for at, cell, home in _cells(units, blocks, float(np.sqrt(distance / blocks))):
                    columns = [np.full(len(at), n), cell, np.full(len(at), home), first[of][at], count[of][at]]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, columns), pa.array(packed[at], pa.binary())],
                        names=["dims", "cell", "home", "id", "copies", "unit"],
                    )

    cells = copies.select("first", "copies", "vector").mapInArrow(
        spread, "dims bigint, cell bigint, home boolean, id bigint, copies bigint, unit binary"
    )
    parts = lambda rows: F.ceil(rows / SIDE_ROWS).cast("int")
    crowded = (
        cells.groupBy(F.col("dims").alias("d"), F.col("cell").alias("c"))
        .agg(parts(F.count_if("home")).alias("homes"), parts(F.count(F.lit(1))).alias("others"))
        .where("others > 1")
    )
    crowded_roles = F.when(F.col("home"), F.array(F.lit(CROWDED_HOME), F.lit(CROWDED_PARTNER))).otherwise(F.array(F.lit(NEAR)))
    roles = F.when(F.col("d").isNotNull(), crowded_roles).otherwise(F.array(F.when(F.col("home"), F.lit(HOME)).otherwise(F.lit(NEAR))))
    at_home = F.col("role").isin(HOME, CROWDED_HOME)
    own = F.when(at_home, F.col("homes")).otherwise(F.col("others"))
    other = F.when(at_home, F.col("others")).otherwise(F.col("homes"))
    dealt = (
        cells.join(crowded, (F.col("dims") == F.col("d")) & (F.col("cell") == F.col("c")), "left")
        .withColumn("role", F.explode(roles))
        .withColumn("mine", F.coalesce(F.pmod(F.xxhash64("id"), own), F.lit(0)).cast("long"))
        .withColumn("theirs", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1)).cast("long") - 1)))
        .withColumn("task", F.when(at_home, F.col("mine") * 2**31 + F.col("theirs")).otherwise(F.col("theirs") * 2**31 + F.col("mine")))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dims, cell, _, role, ids, count, unit in each_block(batches, 3):
            role, ids, count = (c.to_numpy() for c in (role, ids, count))
            falling = np.argsort(-ids, kind="stable")
            home = falling[np.isin(role[falling], (HOME, CROWDED_HOME))]
            own = falling[np.isin(role[falling], (HOME, CROWDED_PARTNER))]
            others = np.r_[own, np.flatnonzero(role == NEAR)]
            if not len(home) or len(ids) < 2:
                continue
            units = np.frombuffer(b"".join(unit.to_pylist()), np.float64).reshape(len(ids), -1)
            blocks = min(BLOCKS, units.shape[1])
            grid = min(GRID_DIMS, units.shape[1] // blocks)
            sides = [(ids[s], units[s]) for s in (home, others)]
            weights = [count[s] for s in (home, others)]
            links = [np.zeros(len(w), np.int64) for w in weights]
            root, edges = np.arange(len(weights[1])), []
            for x, y in _links(*sides, len(own), int(cell[0].as_py()) >> (20 * grid), blocks, distance / blocks, cosine):
                np.add.at(links[0], x, weights[1][y])
                np.add.at(links[1], y, weights[0][x])
                for i, found in zip(*_by_first(x, y)):
                    roots = np.unique(root[found])
                    edges += [(sides[0][0][i], sides[1][0][r], 0) for r in roots]
                    if len(roots) > 1:
                        root[np.isin(root, roots)] = roots[0]
            for (own_ids, _), n in zip(sides, links):
                edges += [(i, i, k) for i, k in zip(own_ids[n > 0], n[n > 0])]
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*edges)], names=["a", "b", "links"])

    order = ["dims", "cell", "task"]
    found = (
        dealt.select(*order, "role", "id", "copies", "unit")
        .repartition(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(compare, "a bigint, b bigint, links bigint")
        .checkpoint()
    )
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    classes = (
        copies.join(counts, F.col("first") == F.col("id"), "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(
            F.col("same").alias("s"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "first").alias("component"),
        )
    )
    known = F.col("vec_id").isNotNull()
    return (
        rows.join(classes, F.col("same") == F.col("s"), "left")
        .select(
            "vec_id",
            F.when(known, F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
            F.when(known, F.coalesce("component", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _by_first(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The ``y`` of each distinct ``x``; ``x`` is sorted."""
    values, starts = np.unique(x, return_index=True)
    return values, np.split(y, starts[1:]) if len(values) else []
