"""One pass over the bytes of texts: words, distinct words, capitals, code points and symbols."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightlens.llm.text import UPPER, WHITE

SYMBOLS = "#$%&*|"
COUNTS = ("n_words", "n_distinct", "n_capitals", "n_characters", "n_symbols")

#: What a byte can report: a word begins, A to Z, a symbol, more of a character begun earlier.
BEGIN, CAPITAL, SYMBOL, MORE = 1, 2, 4, 8
#: Texts are scanned together up to this many bytes; a longer one is scanned alone.
SLICE = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """Tables of a finite-state transducer with the states 0, between words, and 1, inside a word.

    The first gives the next state by byte, the second what is reported by
    ``256 * state + byte``.
    """
    byte = np.arange(256)
    inside = ~np.isin(byte, list(WHITE.encode()))
    marks = (
        CAPITAL * np.isin(byte, list(UPPER.encode()))
        + SYMBOL * np.isin(byte, list(SYMBOLS.encode()))
        + MORE * (byte & 0xC0 == 0x80)
    )
    return inside.astype(np.uint8), np.concatenate([marks + BEGIN * inside, marks]).astype(np.uint8)


NEXT_STATE, REPORT = _transducer()


def scan_texts(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """``COUNTS`` of every text; text ``i`` is UTF-8 in ``data[bounds[i]:bounds[i + 1]]``.

    A byte leads to the same state from either state, so the state before each
    byte is known from the byte before it, and numpy takes all steps at once.
    """
    if not len(data):
        return [np.zeros(len(bounds) - 1, int)] * len(COUNTS)
    after = NEXT_STATE[data]
    before = np.zeros(len(data) + 1, np.uint8)
    before[1:-1] = after[:-1]
    before[bounds] = 0
    reports = REPORT[before[:-1] * np.uint16(256) + data]
    begins = np.flatnonzero(reports & BEGIN)
    following = np.append(after[1:], np.uint8(0))
    following[bounds[1:] - 1] = 0
    ends = np.flatnonzero(after > following) + 1
    per_text = lambda places: np.diff(np.searchsorted(places, bounds))
    n_words = per_text(begins)
    text_of = np.repeat(np.arange(len(n_words)), n_words)
    distinct = text_of[_first_occurrences(data, begins, ends, text_of)]
    capitals, symbols, more = (per_text(np.flatnonzero(reports & mark)) for mark in (CAPITAL, SYMBOL, MORE))
    return [n_words, np.bincount(distinct, minlength=len(n_words)), capitals, np.diff(bounds) - more, symbols]


def _first_occurrences(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """For each word, whether it stands for all equal words of its text.

    All words enter a hash table at once. A word takes its slot if that is free.
    Otherwise it is compared with the word found there, byte by byte: if equal,
    it is a repetition, else it tries the next slot.
    """
    bits = int(2 * len(begins) + 1).bit_length()
    powers = np.cumprod(np.full(len(data) + 1, BASE))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:-1], out=sums[1:])
    # Hashes are moved to the end of the data, so that equal words agree wherever they stand.
    hashes = (sums[ends] - sums[begins]) * powers[len(data) - begins] + text_of.astype(np.uint64) * BASE
    slot = (hashes * BASE >> np.uint64(64 - bits)).astype(np.int64)
    table = np.full(1 << bits, -1)
    first = np.zeros(len(begins), bool)
    waiting = np.arange(len(begins))
    while len(waiting):
        free = waiting[table[slot[waiting]] < 0]
        table[slot[free]] = free
        found = table[slot[waiting]]
        first[waiting[found == waiting]] = True
        alike = (hashes[found] == hashes[waiting]) & (text_of[found] == text_of[waiting])
        alike &= (ends - begins)[found] == (ends - begins)[waiting]
        alike[alike] = _equal_bytes(data, begins[found[alike]], begins[waiting[alike]], (ends - begins)[waiting[alike]])
        waiting = waiting[~alike]
        slot[waiting] = (slot[waiting] + 1) & ((1 << bits) - 1)
    return first


def _equal_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the ``length`` bytes from ``a`` are those from ``b``, for each pair of places."""
    if not len(a):
        return np.zeros(0, bool)
    start = np.cumsum(length) - length
    at = np.arange(length.sum()) + np.repeat(a - start, length)
    return np.add.reduceat(data[at] != data[at + np.repeat(b - a, length)], start, dtype=np.int64) == 0


def count_texts(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with the text column replaced by its ``COUNTS``; a NULL text counts as empty.

    Words are runs of characters other than ASCII white space and are told apart
    by case. Whole texts are scanned, in slices of about a megabyte.
    """
    others = [c for c in rows.columns if c != text]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).cast(pa.large_binary()).fill_null(b"")
            _, places, content = texts.buffers()
            places = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            content = np.frombuffer(content or b"", np.uint8)
            counts, i = [], 0
            while i < len(texts):
                j = max(i + 1, int(np.searchsorted(places, places[i] + SLICE, "right")) - 1)
                counts.append(scan_texts(content[places[i] : places[j]], places[i : j + 1] - places[i]))
                i = j
            if counts:
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*counts)]
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + columns, others + list(COUNTS))

    schema = rows.select(*[f"`{c}`" for c in others]).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return rows.mapInArrow(scan, schema)
