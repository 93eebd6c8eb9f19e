"""Parity-sketch join: documents whose sets of word n-grams have a high Jaccard similarity.

The hash space is cut into pieces, and a document's sketch holds, for each
piece, the XOR of its shingle hashes there. Equal shingles cancel, so two
sketches differ in at most as many pieces as the symmetric difference has
shingles. With one piece more than that difference may have, two similar
documents agree in a piece (pigeonhole) and meet when sketches are joined on
pieces, separately for each band of set sizes. Documents that meet form
candidate clusters, and every pair within a cluster is then verified on the
full sets, block against block, so that a group of any size stays bounded in
memory and yields links in proportion to its documents, not to its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.storage import Scratch
from emporium.llm.words import mixed, shingle_sets, slices

BAND_GROWTH = 1.5
BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 1_000
# Copies of a document within a task send their sketch once; this many digests are remembered.
REMEMBERED = 1_000_000


def size_bands(largest: int, percent: int) -> list[tuple[int, int]]:
    """Ranges of set sizes such that any two sizes that allow a link share a range."""
    bands, low, high = [], 1, 1
    while True:
        bands.append((low, high))
        if high >= largest:
            return bands
        low = math.ceil((high + 1) * percent / 100)
        high = max(high + 1, int(high * BAND_GROWTH))


def allowed_difference(a: int, b: int, percent: int) -> int:
    """The largest symmetric difference of linked sets with sizes ``a`` and ``b``."""
    return (a + b) * (100 - percent) // (100 + percent)


def sketch_keys(shingles: np.ndarray, percent: int, bands: list[tuple[int, int]]) -> np.ndarray:
    """Join keys of one document: pieces of its sketch in every band of its size.

    Of a document's pieces those with the most shingles are kept, one more than
    can differ, with all others as full as the emptiest kept. Of two similar documents, the
    one with the higher bar has a kept piece on which both agree, and it
    clears the lower bar too.
    """
    n, keys = len(shingles), []
    for number, (low, high) in enumerate(bands):
        if not low <= n <= high:
            continue
        pieces = allowed_difference(high, high, percent) * 11 // 10 + 1
        index = ((shingles >> np.uint64(32)) * np.uint64(pieces)) >> np.uint64(32)
        filled, begins = np.unique(index, return_index=True)
        loads = np.diff(np.append(begins, n))
        parity = np.bitwise_xor.reduceat(shingles, begins)
        needed = allowed_difference(n, min(high, n * 100 // percent), percent) + 1
        if needed > len(filled):
            empty = np.setdiff1d(np.arange(pieces, dtype=np.uint64), filled, assume_unique=True)
            filled = np.concatenate([filled, empty])
            parity = np.concatenate([parity, np.zeros(len(empty), np.uint64)])
        else:
            kept = loads >= np.partition(loads, len(loads) - needed)[len(loads) - needed]
            filled, parity = filled[kept], parity[kept]
        keys.append(mixed(parity ^ mixed(filled + np.uint64((number + 1) << 32))))
    return np.concatenate(keys)


def digest(shingles: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(mixed(shingles * np.uint64(3)))) ^ len(shingles) if len(shingles) else 0


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _profiles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(part.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_signed(digest(s)) for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "digest"])


def _keys(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    bands, seen = size_bands(1024, percent), set()
    for batch in batches:
        for part in slices(batch):
            ids, keys = [], []
            for doc, shingles in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text"), size)):
                if doc is None or not len(shingles):
                    continue
                while len(shingles) > bands[-1][1]:
                    bands = size_bands(2 * bands[-1][1], percent)
                same = digest(shingles)
                if same in seen:
                    continue
                if len(seen) < REMEMBERED:
                    seen.add(same)
                own = sketch_keys(shingles, percent, bands)
                ids.append(np.full(len(own), doc, np.int64))
                keys.append(own.view(np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.array(np.concatenate(ids))], ["key", "doc_id"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = [s.tobytes() for s in shingle_sets(part.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("cluster"), part.column("blocks"), pa.array(sets, pa.binary())],
                ["doc_id", "cluster", "blocks", "shingles"])


def linked_neighbours(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (positions in ``sets``) that connect whatever linked pairs connect, each found on full sets."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = np.array([[0, len(np.intersect1d(sets[0], sets[1], assume_unique=True))]] * 2)
        common[1] = common[0][::-1]
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[shingle] > 1
        owner, shingle = owner[shared], shingle[shared]
        order = np.argsort(shingle, kind="stable")
        owner, shingle = owner[order], np.unique(shingle[order], return_inverse=True)[1]
        common = np.zeros((len(sets), len(sets)), np.float32)
        width = max(64, (1 << 22) // len(sets))
        for begin in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, width):
            a, b = np.searchsorted(shingle, [begin, begin + width])
            member = np.zeros((len(sets), width), np.float32)
            member[owner[a:b], shingle[a:b] - begin] = 1
            common += member @ member.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links, waiting = [], np.ones(len(sets), bool)
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first], reached = False, [first]
        while reached:
            here = reached.pop()
            found = np.flatnonzero(linked[here] & waiting)
            waiting[found] = False
            links += [(here, there) for there in found.tolist()]
            reached += found.tolist()
    return links


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Verify groups of rows that arrive sorted by ``cluster`` and ``pair``."""
    group, ids, sets = None, [], []

    def verified() -> Iterator[pa.RecordBatch]:
        if len(ids) > 1:
            found = linked_neighbours(sets, percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[a] for a, _ in found], pa.int64()),
                 pa.array([ids[b] for _, b in found], pa.int64())], ["a", "b"])

    for batch in batches:
        for doc, cluster, pair, shingles in zip(*(c.to_pylist() for c in batch.columns)):
            if (cluster, pair) != group:
                yield from verified()
                group, ids, sets = (cluster, pair), [], []
            ids.append(doc)
            sets.append(np.frombuffer(shingles, np.uint64))
    yield from verified()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that links connect, by sets of ``size``-word shingles.

    ``docs`` needs ``doc_id`` (long) and ``text``. Two documents link when their
    sets' intersection has at least ``percent`` percent of the union. Returns
    ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the smallest
    doc_id that links reach. Words are runs of characters other than ASCII white
    space, with A-Z in lower case; a text of fewer words has one shingle, its
    whole sequence. Texts that are null, empty or blank have no shingles and
    link with nothing. A repeated doc_id keeps its rows and shares a
    component. Rows without doc_id get a null component. Other columns of ``docs``
    are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ngram-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    profiles = scratch.keep(docs.mapInArrow(
        lambda batches: _profiles(batches, size), "doc_id long, n_shingles long, digest long"), "profiles")
    copies = profiles.where("doc_id is not null and n_shingles > 0")
    leaders = copies.groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("leader"))
    same = scratch.keep(copies.join(leaders, ["n_shingles", "digest"]).select("doc_id", "leader"), "copies")

    keys = docs.mapInArrow(lambda batches: _keys(batches, size, percent), "key long, doc_id long")
    before = F.lag("doc_id").over(Window.partitionBy("key").orderBy("doc_id"))
    met = keys.select(F.col("doc_id").alias("b"), before.alias("a")).where("a < b").distinct()
    met = scratch.keep(met, "met")
    scratch.release()
    leader = same.distinct()
    pairs = (met.join(leader.toDF("a", "leader_a"), "a").join(leader.toDF("b", "leader_b"), "b")
             .select(F.col("leader_a").alias("a"), F.col("leader_b").alias("b")))
    grouped = connected_components(pairs, scratch)
    clusters = grouped.toDF("doc_id", "cluster")

    sized = clusters.join(copies.select("doc_id", "n_shingles"), "doc_id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    members = scratch.keep(clusters.join(blocks, "cluster"), "members")
    scratch.drop(met, grouped)
    sets = docs.join(members, "doc_id").select("doc_id", "text", "cluster", "blocks").mapInArrow(
        lambda batches: _sets(batches, size), "doc_id long, cluster long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (
        F.least(own, other) * F.col("blocks") + F.greatest(own, other)))).alias("pair")
    paired = sets.select("doc_id", "cluster", pair, "shingles")
    links = (paired.repartition("cluster", "pair").sortWithinPartitions("cluster", "pair")
             .mapInArrow(lambda batches: _links(batches, percent), "a long, b long"))
    found = connected_components(same.toDF("b", "a").union(links.select("b", "a")), scratch)
    scratch.drop(same, members)
    scratch.release()
    return profiles.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
