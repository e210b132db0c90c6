"""Packing documents into fixed-length token sequences with little padding.

Documents are cut into pieces of at most ``capacity`` tokens (only longer ones
are cut), and the pieces are packed by best fit followed by a swap-based local
search. The search works on shards of bounded size, so it parallelises: each
shard wastes at most a bin or so, out of many thousands.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.subwords import word_encoder
from flightlens.session import checkpoint_root

END_OF_TEXT = 1
SHARD_PIECES = 50_000


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    text: str = "text",
    doc_id: str = "doc_id",
    with_ids: bool = False,
) -> DataFrame:
    """Each document's subword ids and a closing id, cut into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, on request, ``ids``
    (little-endian unsigned 32-bit, as binary). A NULL or empty text is the
    closing id alone. Repeated rows give repeated pieces. Row-local: no shuffle.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, step = word_encoder(tokenizer), END_OF_TEXT.to_bytes(4, "little"), 4 * capacity
        names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids
        for batch in batches:
            rows = []
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(body.as_buffer().to_pybytes() if body.is_valid else b"") + end
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    row = (key, at // step, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, part) if with_ids else row)
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    columns = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return columns.mapInArrow(cut, schema)


class _Bins:
    """Bins of one shard: which pieces lie where, and how full each bin is."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bin_of = np.full(len(lengths), -1)
        self.members: list[list[int]] = []
        self.room: list[int] = []
        self._best_fit()

    def _best_fit(self) -> None:
        """Longest first, each piece into the fullest bin that still has room for it."""
        with_room: dict[int, list[int]] = {}
        rooms = 0  # bit r is set if some bin has exactly r tokens free
        for i in np.argsort(-self.lengths, kind="stable").tolist():
            n = int(self.lengths[i])
            fitting = rooms >> n
            if fitting:
                room = n + (fitting & -fitting).bit_length() - 1
                b = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
            else:
                b, room = len(self.members), self.capacity
                self.members.append([])
                self.room.append(room)
            self.members[b].append(i)
            self.bin_of[i] = b
            self.room[b] = room = room - n
            if room:
                with_room.setdefault(room, []).append(b)
                rooms |= 1 << room

    def put(self, i: int, b: int) -> None:
        """Moves piece ``i`` to bin ``b``."""
        old, n = int(self.bin_of[i]), int(self.lengths[i])
        self.members[old].remove(i)
        self.room[old] += n
        self.members[b].append(i)
        self.room[b] -= n
        self.bin_of[i] = b

    def fewest(self) -> int:
        """No packing has fewer bins: all tokens, or one bin per piece over half the capacity."""
        return max(-(-int(self.lengths.sum()) // self.capacity), int((2 * self.lengths > self.capacity).sum()))

    def improve(self, patience: int = 16) -> None:
        """Empties the emptiest bins by shifting their tokens to fuller ones.

        A step moves one piece out of the donor bin, or gives one or two of its
        pieces for a shorter one of a bin that is at least as full. Each step
        raises the sum of squared fills, so the search ends: when the number of
        bins cannot fall further, or ``patience`` donors in a row stay filled.
        """
        room = np.array(self.room)
        fills = np.array([len(m) for m in self.members])
        spare, failures = len(fills) - self.fewest(), 0
        donors = np.flatnonzero(room > 0)
        donors = donors[np.argsort(-room[donors], kind="stable")]
        pieces = np.flatnonzero(np.isin(self.bin_of, donors))
        self.room = room
        for donor in donors.tolist():
            if spare <= 0 or failures >= patience:
                return
            while self.members[donor] and self._step(donor, pieces):
                pass
            emptied = not self.members[donor]
            spare -= emptied
            failures = 0 if emptied else failures + 1

    def _step(self, donor: int, pieces: np.ndarray) -> bool:
        where = self.bin_of[pieces]
        open_to = pieces[(where != donor) & (self.room[where] > 0) & (self.room[where] <= self.room[donor])]
        if not len(open_to):
            return False
        theirs, free = self.lengths[open_to], self.room[self.bin_of[open_to]]
        own = {int(self.lengths[i]): i for i in self.members[donor]}
        lengths = sorted(own, reverse=True)
        pairs = [(a + b, (own[a], own[b])) for k, a in enumerate(lengths) for b in lengths[k + 1 :]]
        moves = ((0 * theirs, [(n, (own[n],)) for n in lengths]), (theirs, [(n, (own[n],)) for n in lengths]), (theirs, pairs))
        for given_back, offers in moves:  # move, one for one, two for one
            for n, given in sorted(offers, reverse=True):
                left = free + given_back - n
                good = np.flatnonzero((given_back < n) & (left >= 0))
                if len(good):
                    partner = int(open_to[good[left[good].argmin()]])
                    b = int(self.bin_of[partner])
                    if given_back is theirs:
                        self.put(partner, donor)
                    for i in given:
                        self.put(i, b)
                    return True
        return False


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset in the bin for each length (1 to ``capacity``)."""
    bins = _Bins(lengths, capacity)
    bins.improve()
    order = np.argsort(bins.bin_of, kind="stable")
    ends = np.cumsum(lengths[order])
    starts = ends - lengths[order]
    numbers = bins.bin_of[order]
    first = np.r_[True, numbers[1:] != numbers[:-1]] if len(order) else np.zeros(0, bool)
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = starts - np.maximum.accumulate(np.where(first, starts, 0))
    return bins.bin_of, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 4096, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``: their places in sequences of ``capacity`` tokens.

    Neighbouring rows are packed together, in shards of up to ``shard_pieces`` rows, so
    sequences follow the order of ``pieces`` as far as packing allows. The
    sequences of a shard are numbered from a range of its own.
    Lengths must lie between 1 and ``capacity``. No rows give no sequences.
    """
    checkpoint_root(pieces.sparkSession)
    columns = pieces.columns
    # The id of a row holds the number of its partition and, in the lower 33 bits, its place there.
    placed = pieces.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    total = F.sum("_rows").over(Window.partitionBy())
    sizes = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), total.alias("_total"))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        number, offset = pack_lengths(shard["length"].to_numpy(np.int64), capacity)
        return shard[columns].assign(sequence_id=number + (int(shard["_shard"].iloc[0]) << 32), offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    number = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    dealt = placed.join(sizes, part == F.col("_part")).select(
        *columns, F.floor(number * F.ceil(F.col("_total") / shard_pieces) / F.col("_total")).alias("_shard")
    )
    return dealt.groupBy("_shard").applyInPandas(pack, f"{schema}, sequence_id bigint, offset bigint")


def token_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id, ids`` (binary) from placed pieces that carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids")
    )
