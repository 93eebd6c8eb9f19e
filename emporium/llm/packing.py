"""Sum-of-squares packing of tokenized documents into sequences of a fixed length.

Documents are packed as they come. What a document has beyond full sequences
goes into the fill level that leaves the smallest sum of squared counts of
partly filled sequences; an array holds the count of each level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from emporium.llm.storage import bound_batches
from emporium.llm.tokens import word_memory
from emporium.llm.words import slices

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, "
                "sequence_id long, offset long, ids binary")
# Bytes of ids that a task gathers before it returns them.
RESULT_BYTES = 2 << 20
# Partly filled sequences a task holds before it closes them.
MOST_OPEN = 4096

Piece = tuple[int | None, int, int, np.ndarray]  # doc_id, start in the document, its tokens, ids


class Packer:
    """Fill levels of the open sequences of one task."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.counts = np.zeros(length + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(length + 1)]

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece shorter than a sequence in its level; returns the sequence if that fills it."""
        size = len(piece[3])
        # Moving a sequence from level h to h + size changes the sum of squares by
        # 2 * (counts[h + size] - counts[h]) + 2; a new or a completed sequence counts at one end only.
        change = np.full(self.length - size + 1, np.iinfo(np.int64).max)
        usable = self.counts[:len(change)] > 0
        usable[0] = True
        after = 2 * self.counts[size:] + 1
        after[-1] = 0
        before = 2 * self.counts[:len(change)] - 1
        before[0] = 0
        change[usable] = (after - before)[usable]
        level = len(change) - 1 - int(change[::-1].argmin())
        sequence = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        sequence.append(piece)
        if level + size == self.length:
            return sequence
        self.open[level + size].append(sequence)
        self.counts[level + size] += 1
        return None

    def close(self) -> Iterator[list[Piece]]:
        """Lay what is still open end to end and cut it into full sequences, then powers of two."""
        pieces = [piece for level in self.open for sequence in level for piece in sequence]
        left = sum(len(piece[3]) for piece in pieces)
        self.__init__(self.length)
        pieces.reverse()
        while left:
            room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                doc, start, total, ids = pieces.pop()
                sequence.append((doc, start, total, ids[:room]))
                if len(ids) > room:
                    pieces.append((doc, start + room, total, ids[room:]))
                room -= len(sequence[-1][3])
            yield sequence


def sequences(documents: Iterator[tuple[int | None, np.ndarray]], length: int) -> Iterator[list[Piece]]:
    """Sequences of pieces of ``documents`` (doc_id and ids)."""
    packer = Packer(length)
    for doc, ids in documents:
        rest = len(ids) % length
        for start in range(0, len(ids) - rest, length):
            yield [(doc, start, len(ids), ids[start:start + length])]
        if rest:
            full = packer.place((doc, len(ids) - rest, len(ids), ids[len(ids) - rest:].copy()))
            if full:
                yield full
            elif packer.counts.sum() > MOST_OPEN:
                yield from packer.close()
    yield from packer.close()


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents, placed in sequences of ``length`` tokens.

    A document is its token ids, without special tokens, and ``end_id``; a null or
    empty text is ``end_id`` alone. Returns one row per piece: ``doc_id``,
    ``start`` (its document's ids before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian
    unsigned 32-bit integers). Every id lies in one piece and sequences have
    no gaps. Sequences that a partition can't fill have a power of two of
    tokens. Repeated rows are packed as often as they come, and null doc_ids stay null.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_memory(tokenizer_path)
        end = np.array([end_id], np.uint32)

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for part in slices(batch):
                    ids, starts = memory.encode(part.column("text"))
                    for doc, a, b in zip(part.column("doc_id").to_pylist(), starts[:-1], starts[1:]):
                        yield doc, np.concatenate([ids[a:b], end])

        number, rows, held = TaskContext.get().partitionId() << 36, [], 0
        for sequence in sequences(documents(), length):
            offset = 0
            for doc, start, total, ids in sequence:
                rows.append((doc, start, len(ids), total, number, offset, ids.astype("<u4").tobytes()))
                offset += len(ids)
            number += 1
            held += 4 * offset
            if held > RESULT_BYTES:
                yield _batch(rows)
                rows, held = [], 0
        yield _batch(rows)

    bound_batches(docs.sparkSession)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(packed, PIECE_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    columns = zip(*rows) if rows else [[]] * len(names)
    types = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
