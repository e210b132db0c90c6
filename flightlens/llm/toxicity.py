"""Toxic spans by a linear-chain conditional random field, summed up per document.

Labels exist for documents only. Words and word beginnings that occur almost
only in toxic documents mark the tokens the chain learns from; it then tags
words it has never seen by how they are spelt and by what stands next to them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
SEGMENT = 40
SPANS = "array<struct<start:int,end:int>>"
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def features(word: bytes) -> tuple[int, ...]:
    """Hashed features of a lower-cased word: itself, its beginnings, its ending, and a constant."""
    named = (b"w" + word, b"3" + word[:3], b"4" + word[:4], b"5" + word[:5], b"6" + word[:6], b"e" + word[-3:])
    return (0, *[1 + zlib.crc32(f) % (FEATURES - 1) for f in named])


def _odds_through(odds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log odds of 'toxic' at the next token, before its own evidence. ``moves[i, j]``: from state i to j."""
    return np.logaddexp(moves[0, 1], moves[1, 1] + odds) - np.logaddexp(moves[0, 0], moves[1, 0] + odds)


def marginals(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward-backward over texts laid end to end: chance of 'toxic' per token.

    ``evidence`` holds each token's log odds from its features. All texts advance
    together, longest first, so a step costs one vector operation.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), side="right")
    before, after = np.empty(len(evidence)), np.zeros(len(evidence))
    odds = np.zeros(0)
    for t, n in enumerate(active.tolist()):
        at = starts[:n] + t
        before[at] = odds = (_odds_through(odds[:n], moves) if t else 0.0) + evidence[at]
    back = np.ascontiguousarray(moves.T)
    ends = starts + sizes - 1
    for t, n in enumerate(active.tolist()):
        at = ends[:n] - t
        if t:
            after[at] = _odds_through(after[at + 1] + evidence[at + 1], back)
    return 1 / (1 + np.exp(-np.clip(before + after, -60, 60)))


@dataclass
class SpanTagger:
    """Weights of the chain and the line that turns a document's toxic tokens into a score."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    known: dict[bytes, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def _evidence(self, word: bytes) -> float:
        value = float(self.weights[list(features(word))].sum())
        if len(self.known) < 1_000_000:
            self.known[word] = value
        return value

    def tag(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Chance per token of all texts in a row, and the number of tokens per text."""
        known = self.known.get
        evidence, lengths = [], []
        for text in texts:
            words = text.lower().split()
            values = [known(w) for w in words]
            if None in values:
                values = [self._evidence(w) if v is None else v for v, w in zip(values, words)]
            evidence.append(np.array(values, dtype=np.float64))
            lengths.append(len(words))
        lengths = np.array(lengths, dtype=np.int64)
        return marginals(np.concatenate(evidence) if evidence else np.zeros(0), lengths, self.moves), lengths

    def strength(self, chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log of the summed squared chances per text: clear cases count, faint doubts over a long text do not."""
        total = np.r_[0.0, np.cumsum(chances**2)]
        ends = np.cumsum(lengths)
        return np.log(np.maximum(total[ends] - total[ends - lengths], 0) + 1e-4)

    def score(self, chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.strength(chances, lengths) + self.offset, -30, 30)))


def _telling(texts: list[bytes], toxic: np.ndarray) -> set[bytes]:
    """Words and beginnings of 4 to 6 bytes whose documents are toxic far more often than chance allows.

    They must also occur in a fortieth of the toxic documents: the rare words of a
    few near copies would pass the test of chance alone.
    """
    counts = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        words = set(text.lower().split())
        counts[int(label)].update(words | {w[:n] + b"*" for w in words for n in (4, 5, 6) if len(w) > n})
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    found = set()
    for mark, bad in counts[1].items():
        if bad < max(4, toxic.sum() / 40):
            continue
        good = counts[0][mark]
        rate = bad / (bad + good)
        if rate >= 0.9:
            evidence = bad * np.log(rate / share) + (good * np.log((1 - rate) / (1 - share)) if good else 0)
            if evidence >= 12:
                found.add(mark)
    return found


def _segments(texts: list[bytes], toxic: np.ndarray, telling: set[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token features, token labels and a mask, in segments that cover every text; the last of a text is padded."""
    ids, labels, mask = [], [], []
    known = lru_cache(1 << 18)(features)
    for text, label in zip(texts, toxic):
        words = text.lower().split()
        marks = [bool(label) and (w in telling or any(w[:n] + b"*" in telling for n in (4, 5, 6) if len(w) > n)) for w in words]
        for a in range(0, len(words), SEGMENT):
            part, told = words[a : a + SEGMENT], marks[a : a + SEGMENT]
            pad = SEGMENT - len(part)
            ids.append(np.array([known(w) for w in part] + [(0,) * 7] * pad, np.int32))
            labels.append(told + [False] * pad)
            mask.append([True] * len(part) + [False] * pad)
    return np.array(ids, np.int32).reshape(-1, SEGMENT, 7), np.array(labels, int).reshape(-1, SEGMENT), np.array(mask, bool).reshape(-1, SEGMENT)


def _pairwise(evidence: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token marginals and summed transition marginals of equally long segments, by forward-backward."""
    n, length = evidence.shape
    score = np.stack([np.zeros_like(evidence), evidence], axis=2)
    ahead, behind = np.zeros((length, n, 2)), np.zeros((length, n, 2))
    ahead[0] = score[:, 0]
    for t in range(1, length):
        ahead[t] = np.logaddexp(ahead[t - 1][:, :1] + moves[0], ahead[t - 1][:, 1:] + moves[1]) + score[:, t]
    for t in range(length - 2, -1, -1):
        nxt = behind[t + 1] + score[:, t + 1]
        behind[t] = np.logaddexp(nxt[:, :1] + moves[:, 0], nxt[:, 1:] + moves[:, 1])
    whole = np.logaddexp(ahead[-1][:, 0], ahead[-1][:, 1])
    token = np.exp(ahead + behind - whole[None, :, None])[:, :, 1].T
    into = (behind + score.transpose(1, 0, 2))[1:, :, None, :]
    pairs = np.exp(ahead[:-1][:, :, :, None] + moves + into - whole[None, :, None, None])
    return token, pairs.sum(axis=0)


def train_tagger(texts: list[bytes], toxic: np.ndarray, epochs: int = 6, seed: int = 3) -> SpanTagger:
    """Fits the chain by adaptive gradient steps on its log-likelihood, then the document score."""
    tagger = SpanTagger(np.zeros(FEATURES), np.zeros((2, 2)))
    tagger.weights[0] = -4.0
    ids, labels, mask = _segments(texts, toxic, _telling(texts, toxic))
    rng, squares, move_squares = np.random.default_rng(seed), np.full(FEATURES, 1e-2), np.full((2, 2), 1.0)
    for _ in range(epochs if len(ids) else 0):
        for batch in np.array_split(rng.permutation(len(ids)), -(-len(ids) // 256)):
            evidence = np.where(mask[batch], tagger.weights[ids[batch]].sum(axis=2), -20.0)
            token, pairs = _pairwise(evidence, tagger.moves)
            error = np.where(mask[batch], labels[batch] - token, 0.0)
            slope = np.bincount(ids[batch].ravel(), np.repeat(error.ravel(), 7), FEATURES) / len(batch)
            slope -= 1e-6 * tagger.weights
            squares += slope**2
            tagger.weights += 0.5 * slope / np.sqrt(squares)
            seen = np.zeros((2, 2))
            np.add.at(seen, (labels[batch][:, :-1].ravel(), labels[batch][:, 1:].ravel()), 1)
            change = (seen - pairs.sum(axis=0)) / len(batch)
            move_squares += change**2
            tagger.moves += 0.1 * change / np.sqrt(move_squares)
    x = tagger.strength(*tagger.tag(texts))
    tagger.slope, tagger.offset = _fitted_line(x, toxic)
    return tagger


def _fitted_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one input, lightly held back, by Newton steps."""
    line = np.array([1.0, 0.0])
    inputs = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        slope = inputs.T @ (y - p) - 0.1 * line
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        line = line + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(line[0]), float(line[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels of at most ``per_class`` documents of each class, chosen by hash; equal texts once.

    ``docs (doc_id, text)``, ``labels (doc_id, toxic)``. This bound is what limits
    training, whatever the size of the corpus; rows without a label are left out.
    """
    classes = [
        labels.where(F.col("toxic") == label).select(F.col("doc_id").alias("labelled"), "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for label in (0, 1)
    ]
    chosen = F.broadcast(classes[0].unionByName(classes[1]))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(chosen, F.col("doc_id") == F.col("labelled")).select("text", "toxic").collect()
    by_text = {row["text"].encode(): int(row["toxic"]) for row in sorted(rows)}
    return list(by_text), np.array(list(by_text.values()), dtype=np.int64)


def score_toxicity(docs: DataFrame, tagger: SpanTagger, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row: ``doc_id``, ``score`` (0 to 1) and ``spans``, the code point ranges of words more likely toxic than not.

    Whole texts are tagged. NULL and empty texts score what no toxic word scores.
    Only the text is looked at. Row-local: no shuffle; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(1)]
            chances, lengths = model.tag(texts)
            ends = np.cumsum(lengths)
            spans: list[list[dict]] = [[] for _ in texts]
            hits = np.flatnonzero(chances >= 0.5)
            owners = np.searchsorted(ends, hits, side="right")
            for i in np.unique(owners):
                words = list(_WORD.finditer(texts[i]))
                for k in hits[owners == i] - (ends[i] - lengths[i]):
                    start = len(texts[i][: words[k].start()].decode())
                    spans[i].append({"start": start, "end": start + len(words[k][0].decode())})
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(chances, lengths)), pa.array(spans, kind)], names=["doc_id", "score", "spans"]
            )

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInArrow(score, f"doc_id bigint, score double, spans {SPANS}")
