"""Removal of repeated byte strings, found by sorting suffixes bucket by bucket.

A string counts as repeated where the same ``WIDTH`` bytes also start earlier in
the corpus. Every run of that many bytes holds an anchor, the place of its
smallest hash of ``ANCHOR`` bytes, and equal runs hold equal anchors. Only texts
that share anchors send suffixes to be sorted, in buckets by anchor. A bucket is
sorted by its first bytes; longer ties are resolved by the ranks of a sample of
positions, a difference cover, in which any two suffixes have a pair at the same
distance. So memory is bounded by the bucket, not by the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import Scratch
from emporium.llm.words import mixed, slices, text_bytes

WIDTH = 100
ANCHOR = 32
# Bytes of one bucket that are sorted at a time.
BUCKET_BYTES = 4 << 20
# An anchor of more texts than this is split further.
COMMON = 1000
# Distinct texts or stretches that a task remembers to send only once.
REMEMBERED = 500_000
LAST = (1 << 63) - 1

# Every distance modulo PERIOD is a difference of two of these residues.
PERIOD = 32
COVER = np.array([0, 1, 2, 4, 8, 13, 18, 22])
_SHIFT = np.full((PERIOD, PERIOD), -1)
for _a in COVER:
    for _b in COVER:
        for _k in range(PERIOD):
            _SHIFT[(_a - _k) % PERIOD, (_b - _k) % PERIOD] = _k
assert (_SHIFT >= 0).all()


def _words(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position of ``text``, as numbers that sort like them."""
    return as_strided(text, (len(text) - 7, 8), (1, 1))[at].copy().view(">u8").ravel()


def _ranks(*columns: np.ndarray) -> np.ndarray:
    """Dense ranks of the rows of ``columns``, the first being the most significant."""
    order = np.lexsort(columns[::-1])
    changed = np.zeros(len(order), bool)
    for column in columns:
        changed[1:] |= column[order][1:] != column[order][:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(changed)
    return ranks


def sorted_suffixes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts`` in the order of the text that follows them, for at least 4 * PERIOD bytes.

    ``text`` is followed by zeros for comparison.
    """
    text = np.concatenate([text, np.zeros(8 * PERIOD, np.uint8)])
    whole = (len(text) - 8) // PERIOD
    sample = (np.arange(whole)[:, None] * PERIOD + COVER).ravel()
    rank = _ranks(*(_words(text, np.minimum(sample + 8 * i, len(text) - 8)) for i in range(4)))
    for ahead in (1, 2):
        later = np.concatenate([rank[ahead * len(COVER):] + 1, np.zeros(ahead * len(COVER), np.int64)])
        rank = _ranks(rank, later)
    column = np.zeros(PERIOD, np.int64)
    column[COVER] = np.arange(len(COVER))

    group = _ranks(*(_words(text, starts + 8 * i) for i in range(4)))
    order = np.argsort(group, kind="stable")
    starts, group = starts[order], group[order]
    tied = np.arange(len(starts))
    while True:
        # Split each tied group around its middle suffix; what equals it is settled.
        first = np.flatnonzero(np.diff(group[tied], prepend=-1))
        size = np.diff(np.append(first, len(tied)))
        keep = np.repeat(size > 1, size)
        tied = tied[keep]
        if not len(tied):
            return starts
        first = np.flatnonzero(np.diff(group[tied], prepend=-1))
        size = np.diff(np.append(first, len(tied)))
        here, pivot = starts[tied], np.repeat(starts[tied[first + size // 2]], size)
        shift = _SHIFT[here % PERIOD, pivot % PERIOD]
        a, b = here + shift, pivot + shift
        side = np.sign(rank[a // PERIOD * len(COVER) + column[a % PERIOD]]
                       - rank[b // PERIOD * len(COVER) + column[b % PERIOD]])
        split = np.repeat(np.arange(len(first)), size) * 3 + side + 1
        order = np.argsort(split, kind="stable")
        starts[tied] = here[order]
        split = split[order]
        group[tied] = split
        tied = tied[split % 3 != 1]


def repeated_starts(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For ascending ``starts``, whether the same WIDTH bytes start at an earlier one."""
    order = sorted_suffixes(text, starts)
    same = np.ones(len(order) - 1, bool)
    for i in [*range(0, WIDTH - 7, 8), WIDTH - 8]:
        word = _words(text, order + i)
        same &= word[1:] == word[:-1]
    group = np.concatenate([[0], np.cumsum(~same)])
    first = np.minimum.reduceat(order, np.flatnonzero(np.diff(group, prepend=-1)))
    return np.isin(starts, order[order != first[group]], assume_unique=True)


REACH = WIDTH - ANCHOR + 1


def _slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of REACH values."""
    count, span = len(values) - REACH + 1, 1
    while span * 2 <= REACH:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:count], values[REACH - span:][:count])


def place_hashes(data: np.ndarray, seed: int = 0) -> np.ndarray:
    """A hash of the ANCHOR bytes at each place of one text."""
    word = as_strided(np.concatenate([data, np.zeros(8, np.uint8)]), (len(data), 8), (1, 1)).copy().view("<u8").ravel()
    code = np.full(len(data) - ANCHOR + 1, seed, np.uint64)
    for i in range(0, ANCHOR, 8):
        code = (code ^ word[i:i + len(code)]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    return code


def least_hashes(data: np.ndarray, seed: int = 0) -> np.ndarray:
    """For each run of WIDTH bytes of one text, the smallest hash of ANCHOR bytes in it."""
    return _slide(place_hashes(data, seed), np.minimum)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each distinct text; ``inside`` tells that the text alone may repeat itself there."""
    seen: set[int] = set()
    for batch in batches:
        for part in slices(batch):
            data, starts = text_bytes(part.column("text"))
            found = []
            for key, a, b in zip(part.column("text_key").to_pylist(), starts[:-1], starts[1:]):
                if key in seen or b - a < WIDTH:
                    continue
                if len(seen) < REMEMBERED:
                    seen.add(key)
                code = place_hashes(data[a:b])
                edge = np.zeros(REACH - 1, np.uint64)
                least = np.concatenate([edge, _slide(code, np.minimum), edge])
                # An anchor is the smallest of some run, so no run around it has a greater smallest hash.
                value, count = np.unique(code[_slide(least, np.maximum) == code], return_counts=True)
                inside = count > 1
                found.append((value.view(np.int64), np.full(len(value), key), inside))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor", "text_key", "inside"])


SUFFIX_SCHEMA = "bucket long, doc_id long, text_key long, start int, inside boolean, bytes binary"


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of text whose suffixes belong in one bucket.

    A stretch that an earlier text of this task has word for word is repeated
    for certain, and only its length goes on. ``inside`` marks stretches that may repeat themselves.
    """
    seen: dict[bytes, tuple[int, int, int]] = {}
    for batch in batches:
        for part in slices(batch):
            data, starts = text_bytes(part.column("text"))
            rows = []
            for doc, key, shared, common, inner, a, b in zip(
                    *(part.column(c).to_pylist() for c in ("doc_id", "text_key", "shared", "common", "inner")),
                    starts[:-1].tolist(), starts[1:].tolist()):
                text = data[a:b]
                least = least_hashes(text)
                wanted = np.isin(least, np.array(shared, np.int64).view(np.uint64))
                inside = np.isin(least, np.array(inner, np.int64).view(np.uint64))
                if common:
                    # Anchors of very many texts are told apart by further hashes.
                    hot = np.isin(least, np.array(common, np.int64).view(np.uint64))
                    for seed in (1, 2, 3):
                        least = np.where(hot, mixed(least ^ least_hashes(text, seed)), least)
                first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
                last = np.append(first[1:], len(least))
                whole = text.tobytes()
                for i in np.flatnonzero(wanted[first]).tolist():
                    start, stretch = int(first[i]), whole[first[i]:last[i] + WIDTH - 1]
                    mark, place = hashlib.blake2b(stretch, digest_size=12).digest(), (doc, key, start)
                    earlier = seen.get(mark)
                    if earlier and earlier < place:
                        rows.append((None, doc, key, start, False, len(stretch).to_bytes(4, "little")))
                        continue
                    if earlier or len(seen) < REMEMBERED:
                        seen[mark] = place
                    rows.append((int(least[first[i]].view(np.int64)), doc, key, start, bool(inside[start]), stretch))
            yield _table(rows, SUFFIX_SCHEMA)


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


SPAN_SCHEMA = "text_key long, begin int, end int"


def _repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of rows that arrive sorted by bucket and place."""
    spans: list[tuple] = []
    waiting: list[tuple] = []
    known: dict[bytes, None] = {}
    bucket, size, first, inner = None, 0, 0, False
    for batch in batches:
        for key, _, text, start, inside, stretch in zip(*(c.to_pylist() for c in batch.columns)):
            if key is None:
                spans.append((text, start, start + int.from_bytes(stretch, "little")))
                continue
            if key != bucket:
                if len(waiting) == first + 1 and not inner:
                    size -= len(waiting.pop()[2])  # nothing to compare it with
                if size > BUCKET_BYTES:
                    spans += _sorted_out(waiting)
                    waiting, size = [], 0
                bucket, known, first, inner = key, {}, len(waiting), False
            if stretch in known:
                spans.append((text, start, start + len(stretch)))
            else:
                known[stretch] = None
                waiting.append((text, start, stretch))
                size += len(stretch)
                inner |= inside
        if len(spans) > 10_000:
            yield _table(spans, SPAN_SCHEMA)
            spans = []
    yield _table(spans + _sorted_out(waiting), SPAN_SCHEMA)


def _sorted_out(waiting: list[tuple]) -> list[tuple]:
    if len(waiting) < 1:
        return []
    sizes = np.array([len(stretch) for _, _, stretch in waiting])
    begins = np.cumsum(sizes) - sizes
    runs = sizes - WIDTH + 1
    owner = np.repeat(np.arange(len(waiting)), runs)
    starts = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + begins[owner]
    found = repeated_starts(np.frombuffer(b"".join(s for _, _, s in waiting), np.uint8), starts)
    starts, owner = starts[found], owner[found]
    if not len(starts):
        return []
    fresh = np.concatenate([[True], (np.diff(starts) > WIDTH) | (np.diff(owner) > 0)])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(starts)) - 1
    shift = np.array([start for _, start, _ in waiting]) - begins
    return [(waiting[o][0], int(a + shift[o]), int(b + shift[o]) + WIDTH)
            for o, a, b in zip(owner[first].tolist(), starts[first].tolist(), starts[last].tolist())]


def _kept(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            rows = []
            for text, copy, spans in zip(*(part.column(c).to_pylist() for c in ("text", "copy", "spans"))):
                data = (text or "").encode()
                if copy and len(data) >= WIDTH:
                    spans = [{"begin": 0, "end": len(data)}]
                kept, at, runs = [], 0, 0
                for span in sorted(spans or [], key=lambda s: s["begin"]):
                    if span["begin"] > at or not runs:
                        kept.append(data[at:span["begin"]])
                        runs += 1
                    at = max(at, span["end"])
                kept.append(data[at:])
                removed = len(data) - sum(map(len, kept))
                if whole:
                    kept = [run.decode(errors="ignore").encode() for run in kept]
                rows.append((len(data), removed, runs, b"".join(kept)))
            table = _table(rows, "n_bytes long, n_removed long, n_spans long, kept binary")
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("carried"), *table.columns],
                ["doc_id", "carried", *table.schema.names])


def without_repeats(docs: DataFrame, carry: list[str] | None = None, whole_characters: bool = False) -> DataFrame:
    """All texts without the bytes that repeat WIDTH bytes or more from earlier in the corpus.

    Earlier means a smaller ``doc_id`` or an earlier place in the same document; no match
    runs across documents, and matches are judged on the texts as given. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the
    remaining bytes. A cut may fall inside a character; with ``whole_characters`` what is left of
    such a character goes too. Null texts count as empty. Rows with the same doc_id and
    text are one document and get the same result; documents without doc_id come
    last. Of the other columns those named in ``carry`` are returned as well.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    text = F.coalesce("text", F.lit(""))
    carried = F.struct(F.lit(0).alias("_"), *(F.col(c) for c in carry or []))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.xxhash64(text).alias("text_key"), carried.alias("carried"))
    first = F.min(F.coalesce("doc_id", F.lit(LAST))).alias("first")
    leaders = scratch.keep(docs.groupBy("text_key").agg(first), "leaders")

    rows = docs.select("text", "text_key").mapInArrow(_anchor_rows, "anchor long, text_key long, inside boolean")
    alike = Window.partitionBy("anchor")
    rows = rows.select("anchor", "text_key", "inside", F.count("*").over(alike).alias("texts"),
                       (F.min("text_key").over(alike) != F.max("text_key").over(alike)).alias("several"))
    shared = rows.where("several or inside").groupBy("text_key").agg(
        F.collect_set("anchor").alias("shared"),
        F.collect_set(F.when(F.col("texts") > COMMON, F.col("anchor"))).alias("common"),
        F.collect_set(F.when(F.col("inside"), F.col("anchor"))).alias("inner"))
    shared = scratch.keep(shared.join(leaders, "text_key"), "shared")
    scratch.release()

    same = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(LAST)))
    sharing = same.join(shared.withColumnRenamed("first", "doc_id"), ["text_key", "doc_id"])
    suffixes = sharing.select("doc_id", "text", "text_key", "shared", "common", "inner").mapInArrow(_suffix_rows, SUFFIX_SCHEMA)
    dealt = suffixes.repartition(F.coalesce("bucket", F.xxhash64("text_key", "start")))
    spans = dealt.sortWithinPartitions("bucket", "doc_id", "text_key", "start").mapInArrow(_repeated_spans, SPAN_SCHEMA)
    spans = spans.groupBy("text_key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    found = scratch.keep(leaders.join(spans, "text_key", "left"), "spans")
    scratch.drop(leaders, shared)
    scratch.release()
    copy = F.coalesce("doc_id", F.lit(LAST)) != F.col("first")
    rest = docs.join(found, "text_key").select("doc_id", "text", copy.alias("copy"), "spans", "carried")
    schema = docs.select("doc_id", "carried").schema
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")):
        schema = schema.add(name, kind)
    result = rest.mapInArrow(lambda batches: _kept(batches, whole_characters), schema)
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept", *(f"carried.{c}" for c in carry or []))
