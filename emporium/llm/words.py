"""Word and shingle hashes of Arrow text columns, computed with numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
# Everything in ASCII but letters and digits.
PUNCTUATED = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_CODES = np.random.RandomState(7).randint(1, 1 << 63, size=256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C13)


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: close inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows of ``batch`` in runs of about ``limit`` bytes of text; a row is never split."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (null counts as empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array, cut_before: bytes = b"", between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash for each word of each text, where each text's words start, and each word's first byte.

    A word is a run of characters other than space, tab and line breaks, with
    A-Z in lower case. It also ends before a character of ``cut_before`` that
    follows one of A-Z. ``between`` marks other bytes that separate words. First bytes count from the first text's start.
    """
    data, starts = text_bytes(column)
    none = np.zeros(0, np.uint64), np.zeros(len(starts), np.int64), np.zeros(0, np.int64)
    if not len(data):
        return none
    blank = between[data]
    begins = np.empty_like(blank)
    begins[0] = True
    begins[1:] = blank[:-1]
    if cut_before:
        letter = (_LOWER[data[:-1]] - np.uint8(97)) < 26
        begins[1:] |= letter & np.isin(data[1:], np.frombuffer(cut_before, np.uint8))
    begins[starts[:-1][starts[:-1] < len(data)]] = True
    first = np.flatnonzero(begins & ~blank)
    if not len(first):
        return none
    codes = _CODES[_LOWER[data[first[0]:]]]
    codes[blank[first[0]:]] = 0
    begins = first - first[0]
    lengths = np.diff(np.append(begins, len(codes)))
    powers = np.full(int(lengths.max()), _STEP, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    hashes = mixed(np.add.reduceat(codes * powers[np.arange(len(codes)) - np.repeat(begins, lengths)], begins))
    return hashes, np.searchsorted(first, starts), first


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    words, starts, _ = word_hashes(column)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for k in range(size):
        runs = runs * _STEP + padded[k:k + len(words)]
    runs = mixed(runs)
    sets = []
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if end - begin >= size:
            sets.append(np.unique(runs[begin:end - size + 1]))
        elif end > begin:
            whole = np.uint64(end - begin)
            with np.errstate(over="ignore"):
                for word in words[begin:end]:
                    whole = whole * _STEP + word
            sets.append(mixed(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
