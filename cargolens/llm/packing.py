"""Packing of tokenised documents into fixed-length sequences with next to no padding.

Minimum bin slack: a subset-sum dynamic program over the lengths of the open pieces
finds the multiset that fills a sequence closest to capacity, longest pieces first.  The set of reachable fills is one integer used as a bitset; walking the
bitsets backwards tells how many pieces of each length were taken.  Where the best fill
still leaves a gap, one more piece is cut to close it.

Every task packs the rows of its own partition, so nothing is shuffled and a lost task
is redone alone.  A task holds at most ``POOL_TOKENS`` tokens of open pieces besides
the document at hand.  What is left at its end is shorter than a sequence; it is cut
into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cargolens.llm.word_bpe import word_bpe

POOL_TOKENS = 4_000_000
BATCH_BYTES = 16_000_000

PIECES = pa.schema([
    ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def best_fill(lengths: list[int], pieces: dict[int, list], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` most closely.

    ``pieces`` lists the pieces by length; ``lengths`` holds its keys in ascending order.
    Of pieces longer than half the capacity only one can be taken, so they all enter the
    bitset in a single step.
    """
    half, whole = bisect_right(lengths, capacity // 2), bisect_right(lengths, capacity)
    reached, steps = 1 | sum(1 << length for length in lengths[half:whole]), []
    mask, full = (2 << capacity) - 1, 1 << capacity
    for length in reversed(lengths[:half]):
        left, times = min(len(pieces[length]), capacity // length), 1
        while left and not reached & full:
            times = min(times, left)
            steps.append((reached, length, times))
            reached |= reached << length * times & mask
            left -= times
            times *= 2
        if reached & full:
            break
    fill, taken = reached.bit_length() - 1, {}
    for before, length, times in reversed(steps):
        if not before >> fill & 1:  # only reachable with this step
            taken[length] = taken.get(length, 0) + times
            fill -= length * times
    return taken | ({fill: 1} if fill else {})


class Pool:
    """Open pieces by length, from which full sequences are taken."""

    def __init__(self):
        self.pieces: dict[int, list] = {}
        self.lengths: list[int] = []
        self.total = 0

    def add(self, piece: tuple) -> None:
        """``piece``: document, start in it, token ids as bytes, tokens of the document."""
        length = len(piece[2]) // 4
        if length not in self.pieces:
            self.pieces[length] = []
            insort(self.lengths, length)
        self.pieces[length].append(piece)
        self.total += length

    def take(self, length: int) -> tuple:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.pieces[length]
            self.lengths.remove(length)
        self.total -= length
        return piece

    def cut(self, size: int) -> tuple:
        """The first ``size`` tokens of the longest piece; the rest goes back."""
        doc, start, ids, tokens = self.take(self.lengths[-1])
        if len(ids) > 4 * size:
            self.add((doc, start + size, ids[4 * size :], tokens))
        return doc, start, ids[: 4 * size], tokens

    def fill(self, capacity: int) -> list[tuple]:
        """Pieces that fill ``capacity`` exactly; the pool must hold as many tokens."""
        chosen = []
        for length, times in best_fill(self.lengths, self.pieces, capacity).items():
            chosen += [self.take(length) for _ in range(times)]
            capacity -= length * times
        return chosen + ([self.cut(capacity)] if capacity else [])


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and lay them into sequences.

    Returns one row per piece: the document's id, the piece's ``start`` and ``length``
    in its document, its ``token_ids`` (little-endian unsigned 32-bit integers), the
    document's token count, and the ``sequence_id`` and ``offset`` where it lies.  Each
    token lies in exactly one piece and sequences have no gaps.  A null text is a
    document of ``end_id`` alone; repeated rows and null ids are packed like any other.
    Columns besides the two named are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = word_bpe(vocabulary), np.uint32(end_id).tobytes()
        pool, rows, size = Pool(), [], 0
        sequence = TaskContext.get().partitionId() << 33

        def lay(pieces: list[tuple]) -> None:
            nonlocal sequence, size
            offset = 0
            for doc, start, ids, tokens in pieces:
                rows.append((doc, start, len(ids) // 4, ids, tokens, sequence, offset))
                offset += len(ids) // 4
            sequence, size = sequence + 1, size + 4 * offset

        def written() -> pa.RecordBatch:
            nonlocal rows, size
            columns = zip(*rows) if rows else [[]] * 7
            out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            rows, size = [], 0
            return out

        for batch in batches:
            schema = pa.schema([pa.field(id_col, batch.schema.field(0).type), *PIECES])
            for doc, text in zip(batch.column(0), batch.column(1)):
                doc, ids = doc.as_py(), bpe.encode(text.as_py() or "") + end
                tokens = len(ids) // 4
                whole = tokens - tokens % capacity
                for start in range(0, whole, capacity):
                    lay([(doc, start, ids[4 * start : 4 * (start + capacity)], tokens)])
                if whole < tokens:
                    pool.add((doc, whole, ids[4 * whole :], tokens))
                while pool.total > max(POOL_TOKENS, capacity):
                    lay(pool.fill(capacity))
                if size > BATCH_BYTES:
                    yield written()
        while pool.total:
            lay(pool.fill(min(capacity, 1 << pool.total.bit_length() - 1)))
            if size > BATCH_BYTES:
                yield written()
        if rows:
            yield written()

    chosen = docs.select(id_col, text_col)
    kind = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(pack, f"`{id_col}` {kind}, start long, length long, token_ids binary, doc_tokens long, "
                                   "sequence_id long, offset long")
