"""Fitting the attention model to every text of a corpus.

Texts are encoded once and stored in parts by hash. Subword counts and the
company ids keep are summed over all of them. The weights start from a sample,
fitted on the driver; then every part of the corpus gives one gradient, summed
over all its partitions, so each text has its say.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.attention import END, IDS, OWN, START, AttentionModel, add_company, ascend, in_strips, own_columns, train_attention
from flightlens.llm.subwords import word_encoder
from flightlens.session import scratch_path

#: Parts of the corpus, each good for one step.
PARTS = 32
#: Sums travel in so many pieces, so that adding them up is several tasks' work.
PIECES = 16
#: Partitions whose sums one task adds up at a time, which bounds its memory.
ADDED_TOGETHER = 32
#: Smaller files than this take longer to open than to read.
FEWEST_IN_FILE = 64
TEXTS_TOGETHER, STRIPS_TOGETHER = 256, 512


def encoded_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs (doc_id, text)`` without NULL texts as ``random``, a hash of the row, and ``ids``, 16 bits each."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            ids = [np.frombuffer(encoder(t.as_buffer().to_pybytes()), "<u4").astype("<u2").tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["random", "ids"])
        encoder.known.clear()  # workers live on, and later steps need the memory

    text = F.col("text").cast("string")
    return docs.where("text is not null").select(F.xxhash64("doc_id", text), text).mapInArrow(encode, "random long, ids binary")


def _whole(ids: bytes) -> np.ndarray:
    return np.r_[START, np.frombuffer(ids, "<u2").astype(np.int64), END]


def summed(stored: DataFrame, add: Callable[[np.ndarray, list[np.ndarray]], None], zeros: np.ndarray) -> np.ndarray:
    """What ``add(total, texts)`` adds to ``zeros`` over all texts of ``stored (ids)``, a few hundred at a time."""
    size, kind = len(zeros), zeros.dtype

    def pieces(found: dict[int, np.ndarray], group: int) -> pa.RecordBatch:
        columns = [pa.array(list(found), pa.int32()), pa.array([group] * len(found), pa.int32()), pa.array([p.tobytes() for p in found.values()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["piece", "group", "total"])

    def partition_total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_TOGETHER):
                add(total, [_whole(t.as_buffer()) for t in batch.column(0).slice(first, TEXTS_TOGETHER)])
        yield pieces(dict(enumerate(np.array_split(total, PIECES))), TaskContext.get().partitionId() // ADDED_TOGETHER)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, part in zip(batch.column(0).to_pylist(), batch.column(2)):
                found[piece] = found.get(piece, 0) + np.frombuffer(part.as_buffer(), kind)
        if found:
            yield pieces(found, TaskContext.get().partitionId() // (PIECES * ADDED_TOGETHER))

    schema = "piece int, group int, total binary"
    sums, partitions = stored.select("ids").mapInArrow(partition_total, schema), stored.rdd.getNumPartitions()
    while partitions:  # a stated number of partitions keeps Spark from putting many pieces into one task
        groups = -(-partitions // ADDED_TOGETHER)
        place = F.col("group") * PIECES + F.col("piece")
        sums = sums.repartitionById(groups * PIECES, place).mapInArrow(add_up, schema)
        partitions = groups if groups > 1 else 0
    rows = [(r["piece"], r["total"]) for r in sums.select("piece", "total").collect()]
    return np.concatenate([np.frombuffer(total, kind) for _, total in sorted(rows)]) if rows else zeros


def corpus_profile(stored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each id is to be predicted in all texts, and the frequent ids around it."""

    def count(total: np.ndarray, texts: list[np.ndarray]) -> None:
        total += np.bincount(np.concatenate([t[1:] for t in texts]), minlength=IDS)

    counts = summed(stored, count, np.zeros(IDS))
    columns = own_columns(counts)
    company = summed(stored, lambda total, texts: add_company(total.reshape(IDS, OWN), texts, columns), np.zeros(IDS * OWN, np.float32))
    return counts, company.reshape(IDS, OWN).astype(np.float64)


def corpus_slopes(stored: DataFrame, model: AttentionModel) -> dict[str, np.ndarray]:
    """Gradients of the mean log-likelihood of all ids of ``stored``."""
    shared = stored.sparkSession.sparkContext.broadcast(model)
    names, shapes = list(model.weights), [w.shape for w in model.weights.values()]
    ends = np.cumsum([1, *(w.size for w in model.weights.values())])

    def add(total: np.ndarray, texts: list[np.ndarray]) -> None:
        ids, opens, targets, real = in_strips(texts)
        for first in range(0, len(ids), STRIPS_TOGETHER):
            run = slice(first, first + STRIPS_TOGETHER)
            n = real[run].sum()
            slopes = shared.value.sparse_gradients(ids[run], np.r_[True, opens[run][1:]], targets[run], real[run])
            total[0] += n
            for name, shape, a, b in zip(names, shapes, ends, ends[1:]):
                at, g = slopes[name] if name == "embed" else (slice(None), slopes[name])
                total[a:b].reshape(shape)[at] += n * g

    total = summed(stored, add, np.zeros(ends[-1], np.float32))
    shared.destroy()
    return {name: total[a:b].reshape(shape) / max(1, total[0]) for name, shape, a, b in zip(names, shapes, ends, ends[1:])}


def stored_parts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded_texts`` and their ``part``, stored so that one part alone is work for every core."""
    spark = docs.sparkSession
    path = scratch_path(spark, "subwords")
    parts = encoded_texts(docs, tokenizer).withColumn("part", F.pmod("random", F.lit(PARTS)).cast("int"))
    per_file = docs.count() // (PARTS * spark.sparkContext.defaultParallelism) + 1
    files = parts.hint("rebalance", "part").write.partitionBy("part").option("maxRecordsPerFile", max(per_file, FEWEST_IN_FILE))
    files.option("compression", "zstd").parquet(path)
    return spark.read.schema("random long, ids binary, part int").parquet(path)


def fit_to_corpus(docs: DataFrame, tokenizer: str, sample: int) -> AttentionModel:
    """The attention model of all texts in ``docs (doc_id, text)``; its weights start from ``sample`` of them."""
    stored = stored_parts(docs, tokenizer)
    counts, company = corpus_profile(stored)
    last = stored.select("random").orderBy("random").limit(sample).agg(F.max("random")).first()[0]
    chosen = stored.where(F.col("random") <= F.lit(last)).select("random", "ids").limit(sample).collect()
    model = train_attention([_whole(r["ids"])[1:-1] for r in sorted(chosen)], profile=(counts, company))
    squares = {name: np.full_like(w, 1e-12) for name, w in model.weights.items()}
    for part in range(PARTS):
        ascend(model.weights, squares, corpus_slopes(stored.where(F.col("part") == part), model), 0.03 * (1 - part / PARTS))
    return model
