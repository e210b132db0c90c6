"""Near-duplicate documents by the Jaccard similarity of their word shingles.

MinHash bands propose groups of similar documents, odd sketches (parity bitmaps
of the MinHash samples) estimate the similarity of the pairs in a group, and
the documents that may be linked are compared exactly on their whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.blocks import each_block, paired_blocks
from flightlens.llm.components import connected_components
from flightlens.session import checkpoint_root

BANDS, ROWS = 25, 4  # a pair of similarity 0.8 shares no band with probability 2e-6
SKETCH_BITS = 1024
SLACK = 0.2  # five standard deviations of the estimate at 0.8

_rng = np.random.default_rng(20)
_FACTORS = (_rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]
_ODD = np.uint64(0x9E3779B97F4A7C15)
_words: dict[bytes, int] = {}


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _hash_of(word: bytes) -> int:
    if len(_words) > 1_000_000:
        _words.clear()
    return _words.setdefault(word, xxhash.xxh64_intdigest(word))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``size``-word shingles of a UTF-8 text.

    A-Z are lower-cased. A text of fewer words is one shingle; one without words has none.
    """
    words = text.lower().split()
    known = _words.get
    hashes = np.array([known(w) or _hash_of(w) for w in words], dtype=np.uint64)
    size = min(size, len(hashes))
    if not size:
        return hashes
    shingles = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        shingles = _mixed(shingles * _ODD + hashes[k : len(hashes) - size + 1 + k])
    return np.unique(shingles)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """One minimum per hash function over the whole set."""
    values, least = (shingles >> np.uint64(32)).astype(np.uint32), None
    for a in range(0, len(values), 2048):
        part = (_FACTORS * values[None, a : a + 2048] + _SHIFTS).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity per bit of how many samples hash to it, packed into 64-bit words."""
    place = np.arange(1, len(samples) + 1, dtype=np.uint64) << np.uint64(32)
    bits = _mixed(_mixed(place | samples)) % np.uint64(SKETCH_BITS)
    parity = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.uint64)


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Jaccard estimates from the population count of XORed sketches."""
    flips = np.bitwise_count(one[None] ^ many).sum(axis=1, dtype=np.int64)
    free = np.maximum(1 - 2 * flips / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS * np.log(free) / (4 * BANDS * ROWS)


def exact_intersections(one: np.ndarray, many: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many values of each segment of ``many`` are in the sorted ``one``."""
    at = np.minimum(np.searchsorted(one, many), len(one) - 1)
    return np.add.reduceat(one[at] == many, starts, dtype=np.int64)


def _spanning(n: int, linked) -> Iterator[tuple[int, int]]:
    """Edges that connect ``range(n)`` as ``linked(i, others) -> bool per other`` does, fewer than ``n``."""
    left = np.arange(n)
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            i = queue.pop()
            near = linked(i, left)
            found = left[near].tolist()
            yield from ((i, j) for j in found)
            queue += found
            left = left[~near]


def _edges(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def signatures(docs: DataFrame, size: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row: ``doc_id, n_shingles, same`` (digest of the set), ``bands`` and ``sketch``; row-local."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_set(body.as_buffer().to_pybytes() if body.is_valid else b"", size)
                if not len(shingles):
                    out.append((key, 0, None, None, None))
                    continue
                samples = min_hashes(shingles).astype(np.uint64)
                bands = np.arange(BANDS, dtype=np.uint64)
                for row in samples.reshape(BANDS, ROWS).T:
                    bands = _mixed(bands * _ODD + row)
                same = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                out.append((key, len(shingles), same, bands.view(np.int64), odd_sketch(samples).tobytes()))
            if out:
                types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
                names = ["doc_id", "n_shingles", "same", "bands", "sketch"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInArrow(sign, "doc_id bigint, n_shingles bigint, same binary, bands array<bigint>, sketch binary")


def _proposed(sets: DataFrame, threshold: float) -> DataFrame:
    """Edges over documents that share a band and whose sketches look similar; per band bucket a spanning tree."""
    buckets = sets.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy(F.col("bucket").alias("b")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("b")
    members = buckets.join(shared, F.col("bucket") == F.col("b"), "left_semi")
    members = members.join(sets.select(F.col("doc_id").alias("d"), "sketch"), F.col("doc_id") == F.col("d"))
    dealt = paired_blocks(members.select("bucket", "doc_id", "sketch"), "bucket", "doc_id", F.lit(1), 8192)
    order = ["bucket", "left", "right"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int]] = []
        for *_, ids, sketches in each_block(batches, 3):
            ids = ids.to_numpy()
            sketch = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(len(ids), -1)
            similar = lambda i, rest: estimated_similarity(sketch[i], sketch[rest]) >= threshold - SLACK
            out += [(int(ids[i]), int(ids[j])) for i, j in _spanning(len(ids), similar)]
            if len(out) > 50_000:
                yield _edges(out)
                out = []
        if out:
            yield _edges(out)

    return dealt.select(*order, "doc_id", "sketch").repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "a bigint, b bigint")


def _confirmed(families: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges that span the exact links within each family; ``families (doc_id, family)``, ``docs (doc_id, text)``."""
    order = ["family", "left", "right"]
    texts = docs.join(families, "doc_id").select("family", "doc_id", "text")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_buffer().to_pybytes(), size).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary())], names=["family", "doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, ids, sets in each_block(batches, 3):
            ids = ids.to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in sets.to_pylist()]
            count = np.array([len(s) for s in sets])

            def linked(i: int, rest: np.ndarray) -> np.ndarray:
                low, high = np.minimum(count[i], count[rest]), np.maximum(count[i], count[rest])
                near = 100 * low >= percent * high
                some = rest[near]
                if len(some):
                    starts = np.r_[0, np.cumsum(count[some])[:-1]]
                    both = exact_intersections(sets[i], np.concatenate([sets[j] for j in some]), starts)
                    near[near] = 100 * both >= percent * (count[i] + count[some] - both)
                return near

            out = [(int(ids[i]), int(ids[j])) for i, j in _spanning(len(ids), linked)]
            if out:
                yield _edges(out)

    sets = texts.mapInArrow(gather, "family bigint, doc_id bigint, shingles binary")
    checkpoint_root(docs.sparkSession)
    dealt = paired_blocks(sets.checkpoint(), "family", "doc_id", F.octet_length("shingles"), 1 << 26)
    return dealt.select(*order, "doc_id", "shingles").repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if ``100 * common shingles >= percent * shingles of
    either``. ``component_id`` is the smallest id reachable over links, ``kept`` marks
    that document. Texts without words (NULL and empty ones too) link with nothing.
    Rows that share an id stay or go together; a row without an id is kept and has
    no component. Other columns are ignored.

    Documents with equal sets are one from the start, so thousands of copies cost
    one member. Of each larger group only a spanning tree of links leaves a task,
    and groups beyond a task's share are compared block by block.
    """
    checkpoint_root(docs.sparkSession)
    signed = signatures(docs, size, text, doc_id).checkpoint()
    first = signed.where("same is not null and doc_id is not null").groupBy("same").agg(F.min("doc_id").alias("first"))
    first = first.checkpoint()
    sets = signed.join(first, (F.col("doc_id") == F.col("first")) & (signed["same"] == first["same"]), "left_semi")
    families = connected_components(_proposed(sets.repartition("doc_id").dropDuplicates(["doc_id", "same"]), percent / 100))
    bodies = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    links = _confirmed(families, bodies.where("text is not null"), size, percent)
    groups = connected_components(links)
    smallest = first.join(groups, F.col("first") == F.col("node"), "left").select(
        F.col("same").alias("s"), F.coalesce("component", "first").alias("smallest")
    )
    found = signed.join(smallest, F.col("same") == F.col("s"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs (doc_id, text, ...)`` without near copies of a document with a smaller id."""
    copies = near_duplicates(docs, size, percent).where("not kept").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
