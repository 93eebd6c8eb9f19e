"""Hard negatives: vectors of other labels that come close to an anchor's nearest vectors of its own label.

Vectors are laid along a Hilbert curve, label by label, and stored in blocks of neighbours. Each
block has a zone map, the smallest and largest value of every component, from which interval arithmetic
tells between which bounds an anchor's scores in the block must lie. Anchors look for scores in
windows: first for the highest ones of their label, then for those just below each of these among other
labels. A block is unpacked only for anchors that can find something better than they have there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import Scratch
from emporium.operators.patterns import top_k_per_group

# Rows of a block, anchors that are compared at a time, and rows that one task holds.
BLOCK, GROUP, TILE = 1024, 256, 131_072
# Directions that span the space of the Hilbert curve, and steps along each.
AXES, BITS = 8, 7
UNBOUNDED = 1 << 62

PACKED = "tile int, number long, label long, ids binary, kind string, vectors binary, low array<long>, high array<long>"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
FOUND = "number long, window int, anchor_id long, id long, score long"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """How far along a Hilbert curve each point lies; ``points`` has a row of whole numbers below 2 ** bits for each axis."""
    x = points.astype(np.int64)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in range(len(x)):  # turn and mirror the part of the cube that the point is in
            upper, swap = (x[axis] & bit) > 0, (x[0] ^ x[axis]) & (bit - 1)
            x[0] ^= np.where(upper, bit - 1, swap)
            if axis:
                x[axis] ^= np.where(upper, 0, swap)
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> b & 1)
    return key


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are padded with zeros."""
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return rows


def _along_curve(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` with ``key``, their place on the curve."""
    directions = np.random.RandomState(6).normal(size=(width, AXES))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column("vector"), width)
            rows /= np.maximum(np.abs(rows).max(axis=1, keepdims=True, initial=0), 1e-300)
            along = rows @ directions / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1)
            steps = np.clip((along + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1)  # nearly all lie between -3 and 3
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(hilbert_keys(steps.T, BITS))], [*batch.schema.names, "key"])

    return vectors.mapInArrow(keyed, "id long, label long, vector array<double>, anchor boolean, key long")


def _packed(vectors: DataFrame, partitions: int, rows: int, width: int, scale: int) -> DataFrame:
    """Blocks of up to ``rows`` neighbours of one label; ``tile`` is the partition that holds a block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, number = TaskContext.get().partitionId(), 0
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).sort_by("id").combine_chunks()
            values = np.floor(_rows(table.column("vector").combine_chunks(), width) * scale).astype(np.int64)
            low, high = values.min(axis=0), values.max(axis=0)
            kind = next(k for k in ("<i2", "<i4", "<i8") if low.min() >= np.iinfo(k).min and high.max() <= np.iinfo(k).max)
            row = {"tile": tile, "number": tile << 36 | number, "label": table.column("label")[0].as_py(),
                   "ids": table.column("id").to_numpy().astype("<i8").tobytes(), "kind": kind,
                   "vectors": values.astype(kind).tobytes(), "low": low.tolist(), "high": high.tolist()}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("tile", pa.int32()), ("number", pa.int64()), ("label", pa.int64()), ("ids", pa.binary()),
                ("kind", pa.string()), ("vectors", pa.binary()), ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64()))]))

        for batch in batches:
            labels = batch.column("label").to_numpy()
            start = 0
            for stop in [*(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]:
                while start < stop:
                    room = rows - sum(part.num_rows for part in held)
                    if held and (not room or held[0].column("label")[0].as_py() != labels[start]):
                        yield block()
                        held, number, room = [], number + 1, rows
                    held.append(batch.slice(start, min(room, stop - start)))
                    start += held[-1].num_rows
        if held:
            yield block()

    dealt = vectors.repartitionByRange(partitions, "label", "key", "id").sortWithinPartitions("label", "key", "id")
    return dealt.mapInArrow(pack, PACKED)


@dataclass
class Block:
    """Vectors of one label and the bounds of their components."""

    label: int
    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def of(row: dict) -> Block:
        ids = np.frombuffer(row["ids"], "<i8")
        vectors = np.frombuffer(row["vectors"], row["kind"]).reshape(len(ids), -1)
        return Block(row["label"], ids, vectors, np.array(row["low"]), np.array(row["high"]))


def _products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, by way of floats where these are exact."""
    largest = float(np.abs(one).max(initial=0)) * float(np.abs(two).max(initial=0)) * one.shape[1]
    if largest < 1 << 53:
        return (one.astype(np.float64) @ two.astype(np.float64).T).astype(np.int64)
    return one.astype(np.int64) @ two.astype(np.int64).T


class Windows:
    """The ``k`` highest scores between ``low`` and ``high`` for each of several windows, the smallest ids first among equals."""

    def __init__(self, anchors: Block, place: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> None:
        self.anchors, self.place, self.least, self.high, self.k = anchors, place, low.copy(), high, k
        self.found = np.zeros((3, 0), np.int64)  # window, score, id

    def search(self, blocks: list[Block]) -> None:
        """Go through the blocks, those with the highest possible scores first."""
        if not blocks or not len(self.place):
            return
        vectors = self.anchors.vectors.astype(np.int64)
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        low, high = np.array([b.low for b in blocks]), np.array([b.high for b in blocks])
        most = _products(up, high) + _products(down, low)
        least = _products(up, low) + _products(down, high)
        for b in np.argsort(-most.max(axis=0), kind="stable").tolist():
            open_ = np.flatnonzero((most[self.place, b] >= self.least) & (least[self.place, b] <= self.high))
            if len(open_):
                rows, at = np.unique(self.place[open_], return_inverse=True)
                self._add(open_, _products(vectors[rows], blocks[b].vectors)[at], blocks[b].ids)

    def _add(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        own = self.anchors.ids[self.place[windows]]
        fits = (scores >= self.least[windows, None]) & (scores <= self.high[windows, None]) & (ids != own[:, None])
        row, column = np.nonzero(fits)
        found = np.concatenate([self.found, [windows[row], scores[row, column], ids[column]]], axis=1)
        window, score, _ = found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        last = rank == self.k - 1
        self.least[window[last]] = score[last]
        self.found = found[:, rank < self.k]


def _search(blocks: DataFrame, sent: DataFrame, tiles: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of each tile for every window of the anchors in ``sent``.

    ``sent`` has packed anchors with a ``tile`` to look in and ``windows`` (place of the anchor, lowest and highest score).
    """
    windows = "array<struct<place: int, low: long, high: long>>"
    both = blocks.withColumn("windows", F.lit(None).cast(windows)).unionByName(sent)
    both = both.repartitionById(tiles, F.col("tile")).sortWithinPartitions(F.col("windows").isNotNull())

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Block] = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["windows"] is None:
                    held.append(Block.of(row))
                    continue
                anchors = Block.of(row)
                place, low, high = (np.array([w[c] for w in row["windows"]], np.int64) for c in ("place", "low", "high"))
                search = Windows(anchors, place, low, high, k)
                search.search([b for b in held if (b.label == anchors.label) == same_label])
                window, score, ids = search.found
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(window), row["number"])), pa.array(window.astype(np.int32)),
                     pa.array(anchors.ids[place[window]]), pa.array(ids), pa.array(score)],
                    ["number", "window", "anchor_id", "id", "score"])

    return both.mapInArrow(found, FOUND)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
         percent: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """The best negatives for every anchor and each of its positives.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` tells anchors by these columns. Components
    count as floor(scale * x), and a score is the inner product with the anchor. Higher scores come first,
    then smaller vec_ids. An anchor's positives are its first ``positives`` rows of the same label;
    its negatives for a positive are the first ``negatives`` rows of other labels whose scores are
    between the two ``percent`` of the positive's. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows without vec_id or label, and vectors that are null or hold null or non-finite components, take
    no part. Shorter vectors count as padded with zeros. A row with the anchor's own vec_id is neither its
    positive nor its negative; apart from that, repeated rows count one by one. Scores must fit 64 bits.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "negatives")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    total = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    if not total.anchors:
        return spark.createDataFrame([], RESULT)
    rows, width = _along_curve(rows, max(1, total.width)), max(1, total.width)
    least = min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total.rows // (4 * BLOCK)))
    blocks = scratch.keep(_packed(rows, max(least, -(-total.rows // TILE)), BLOCK, width, scale), "blocks")
    anchors = scratch.keep(_packed(rows.where("anchor"), -(-total.anchors // (16 * GROUP)), GROUP, width, scale).drop("tile"), "anchors")
    tiles = blocks.agg(F.max("tile")).first()[0] + 1

    anywhere = F.transform(F.sequence(F.lit(0), (F.octet_length("ids") / 8 - 1).cast("int")), lambda place: F.struct(
        place.alias("place"), F.lit(-UNBOUNDED).alias("low"), F.lit(UNBOUNDED).alias("high")))
    sent = anchors.join(blocks.select("label", "tile").distinct(), "label").withColumn("windows", anywhere)
    found = _search(blocks, sent, tiles, positives, same_label=True)
    best = top_k_per_group(scratch.keep(found, "found"), ["number", "window"], [F.desc("score"), F.asc("id")], positives)

    low, high = percent
    window = F.struct(
        F.col("window").alias("place"), "rank",
        F.expr(f"cast(ceil({low} * cast(score as decimal(20, 0)) / 100) as long)").alias("low"),
        F.expr(f"cast(floor({high} * cast(score as decimal(20, 0)) / 100) as long)").alias("high"),
        F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    wanted = scratch.keep(best.groupBy("number").agg(F.sort_array(F.collect_list(window)).alias("wanted")), "windows")
    plain = F.transform("wanted", lambda w: F.struct(w["place"].alias("place"), w["low"].alias("low"), w["high"].alias("high")))
    sent = anchors.join(wanted, "number").withColumn("windows", plain).drop("wanted")
    sent = sent.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    found = _search(blocks, sent, tiles, negatives, same_label=False)
    best = top_k_per_group(scratch.keep(found, "found"), ["number", "window"], [F.desc("score"), F.asc("id")], negatives)
    named = wanted.select("number", F.posexplode("wanted").alias("window", "positive"))
    return best.join(named, ["number", "window"]).select(
        "anchor_id", "positive.positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive.positive_score", F.col("score").alias("negative_score"))
