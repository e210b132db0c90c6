"""Log-probabilities of whole texts under a model of the corpus.

Two parts are mixed word by word: how often the whole corpus uses the word, and
a causal self-attention model over subword ids, which adapts to what the text
has said so far. Both learn from every training document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.attention import END, START, STRIP, AttentionModel, laid_out, spread_out
from flightlens.llm.corpus_fit import fit_to_corpus
from flightlens.llm.subwords import word_encoder
from flightlens.session import checkpoint_root

#: A word is sent to every task if it is one in so many training tokens; there can be no more such words.
COMMON = 600_000
END_HASH = -1
SCORED_TOGETHER = 1 << 14
#: Shares that the attention model may have in the mix; each text weighs all of them by how well they predict it.
SHARES = (0.02, 0.1, 0.3, 0.6)


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) >> 1


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (63-bit hash) and ``n`` over all rows of ``docs (text)``; every text adds one end, ``END_HASH``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        ends = 0

        def told() -> pa.RecordBatch:
            words = pa.array([END_HASH, *map(_hash, counts)], pa.int64())
            return pa.RecordBatch.from_arrays([words, pa.array([ends, *counts.values()], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(text.as_buffer().to_pybytes().lower().split() if text.is_valid else ())
                ends += 1
            if len(counts) > 1_000_000:
                yield told()
                counts.clear()
                ends = 0
        if ends:
            yield told()

    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word bigint, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


class _Words:
    """What a worker knows of the words it has met: hash, count if common, and subword ids."""

    def __init__(self, encode, common: np.ndarray, counts: np.ndarray):
        self.encode, self.common, self.counts = encode, common, counts
        self.clear()

    def clear(self) -> None:
        self.index: dict[bytes, int] = {}
        self.hashes, self.seen = np.zeros(1024, np.int64), np.zeros(1024)
        self.starts, self.sizes, self.ids, self.used = np.zeros(1024, np.int64), np.zeros(1024, np.int64), np.zeros(4096, np.int32), 0

    @staticmethod
    def _room(a: np.ndarray, n: int) -> np.ndarray:
        return a if n <= len(a) else np.concatenate([a, np.zeros(max(len(a), n - len(a)), a.dtype)])

    def rows(self, words: list[bytes]) -> np.ndarray:
        """A row number per word; new words are looked up once."""
        rows = list(map(self.index.get, words))
        if None in rows:
            new = list({w for w, r in zip(words, rows) if r is None})
            first = len(self.index)
            n = first + len(new)
            for name in ("hashes", "seen", "starts", "sizes"):
                setattr(self, name, self._room(getattr(self, name), n))
            hashes = np.array([_hash(w) for w in new], np.int64)
            at = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
            self.hashes[first:n] = hashes
            self.seen[first:n] = np.where(self.common[at] == hashes, self.counts[at], -1)
            packed = [self.encode(w) for w in new]
            self.sizes[first:n] = sizes = np.array([len(p) for p in packed]) // 4
            self.starts[first:n] = self.used + np.cumsum(sizes) - sizes
            ids = np.frombuffer(b"".join(packed), "<u4")
            self.ids = self._room(self.ids, self.used + len(ids))
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            self.index.update(zip(new, range(first, n)))
            rows = [self.index[w] if r is None else r for w, r in zip(words, rows)]
        return np.array(rows, np.int64)


def _word_chances(model: AttentionModel, words: _Words, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each word, and then the end, of every text in a row."""
    rows = np.concatenate(texts)
    per_text = np.array([len(t) for t in texts])
    sizes = words.sizes[rows]
    ids = words.ids[spread_out(sizes, words.starts[rows])].astype(np.int64)
    word_ends = np.r_[0, np.cumsum(sizes)]
    text_ends = word_ends[np.cumsum(per_text)]
    lengths = np.diff(np.r_[0, text_ends])
    starts, opens, strips = laid_out(lengths + 1)
    inputs, targets = np.full(strips * STRIP, END), np.full(strips * STRIP, END)
    at = spread_out(lengths, starts)
    inputs[at + 1 - (at + 1 == len(inputs))] = ids
    inputs[starts], targets[at] = START, ids
    chances = np.empty(strips * STRIP)
    for a in range(0, strips, 512):  # the strip before the first is scored again, as context only
        b = max(0, a - 1)
        part = [m.reshape(-1, STRIP)[b : a + 512] for m in (inputs, targets)]
        chances[a * STRIP : (a + 512) * STRIP] = model.log_probabilities(part[0], opens[b : a + 512], part[1])[a - b :].ravel()
    total = np.r_[0.0, np.cumsum(chances[at])]
    by_word = total[word_ends[1:]] - total[word_ends[:-1]]
    return np.insert(by_word, np.cumsum(per_text), chances[starts + lengths])


_state: dict[str, tuple] = {}


def score_texts(
    docs: DataFrame, training: Column, tokenizer: str, sample: int = 2000
) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: token counts, a unigram score and the model's, both log10.

    ``training`` selects the documents to learn from; the attention weights start
    from ``sample`` of them before all have their say. Tokens are words (A-Z
    lower-cased) and one end per text; NULL and empty texts are the end alone.
    ``base_score`` adds up ``log10((c + 1) / (N + V + 1))`` with a token's count ``c``
    among the ``N`` training tokens, ``V`` of them distinct. ``score`` mixes that chance
    with the attention model's, word by word, for each of ``SHARES``, and averages the
    resulting chances of the text. Repeated rows score alike.

    Attention runs over strips of ids that see the strip before, each id scored
    once. Counts of common words, whose number is bounded, go to every task; those
    of rare words are joined by hash, so the vocabulary may grow without limit.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    learnt = F.coalesce(training, F.lit(False))
    counts = word_counts(docs.where(learnt)).checkpoint()
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    floor = n_all / COMMON
    common = counts.where((F.col("n") > floor) | (F.col("word") == END_HASH)).toPandas().sort_values("word")
    model = fit_to_corpus(docs.where(learnt).select("doc_id", "text"), tokenizer, sample)
    shared = spark.sparkContext.broadcast((model, common["word"].to_numpy(np.int64), common["n"].to_numpy(np.float64)))
    total, shares = n_all + n_distinct + 1, np.array(SHARES)[:, None]
    key = f"{id(shared)}-{n_all}-{n_distinct}-{spark.sparkContext.applicationId}"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _state:
            model, hashes, known = shared.value
            _state.clear()
            _state[key] = (model.prepared(), _Words(word_encoder(tokenizer).ids_of, np.r_[hashes, 2**63 - 1], np.r_[known, -1.0]))
        model, words = _state[key]
        end_count = float(words.counts[np.searchsorted(words.common, END_HASH)]) if END_HASH in words.common[:1] else 0.0

        def scored(rows: list[np.ndarray]) -> Iterator[tuple]:
            chances = _word_chances(model, words, rows)
            at = 0
            for r in rows:
                mine = np.exp(chances[at : at + len(r) + 1])
                at += len(r) + 1
                seen = np.r_[words.seen[r], end_count]
                told = seen >= 0
                base = (seen[told] + 1) / total
                mixed = np.log10((1 - shares) * base + shares * mine[told]).sum(axis=1)
                rare = ~told[:-1]
                yield len(r) + 1, int((seen > 0).sum()), np.log10(base).sum(), mixed, words.hashes[r[rare]], mine[:-1][rare]

        for batch in batches:
            if len(words.index) > 1_500_000:
                words.clear()
            out, waiting, size = [], [], 0
            for text in batch.column(1):
                found = words.rows(text.as_buffer().to_pybytes().lower().split() if text.is_valid else [])
                waiting.append(found)
                size += len(found) + 1
                if size > SCORED_TOGETHER:
                    out += scored(waiting)
                    waiting, size = [], 0
            out += scored(waiting) if waiting else []
            if out:
                n, known, base, mixed, rare, chance = zip(*out)
                columns = [pa.array(n), pa.array(known), pa.array(base), pa.array(list(mixed), pa.list_(pa.float64()))]
                columns += [pa.array(rare, pa.list_(pa.int64())), pa.array(chance, pa.list_(pa.float64()))]
                names = ["doc_id", "n_tokens", "n_known", "base", "mixed", "rare", "chance"]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base double, mixed array<double>, rare array<bigint>, chance array<double>"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = rows.mapInArrow(score, schema).checkpoint().withColumn("row", F.monotonically_increasing_id())
    base = (F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total))
    rare = (
        found.select("row", F.explode(F.arrays_zip("rare", "chance")).alias("w"))
        .select("row", F.col("w.rare").alias("h"), F.col("w.chance").alias("chance"))
        .join(counts, F.col("h") == F.col("word"), "left")
        .groupBy(F.col("row").alias("r"))
        .agg(
            F.count("n").alias("known"),
            F.sum(F.log10(base)).alias("rare_base"),
            F.array(*[F.sum(F.log10((1 - s) * base + s * F.col("chance"))) for s in SHARES]).alias("rare_mixed"),
        )
    )
    mixed = F.when(F.col("r").isNull(), F.col("mixed")).otherwise(F.zip_with("mixed", "rare_mixed", lambda a, b: a + b))
    best = F.array_max("mixed")
    average = F.aggregate("mixed", F.lit(0.0), lambda all_, m: all_ + F.pow(F.lit(10.0), m - best)) / len(SHARES)
    return found.join(rare, F.col("row") == F.col("r"), "left").withColumn("mixed", mixed).select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (best + F.log10(average)).alias("score"),
    )
