"""Ranked search for texts by their words, as an exact search for the largest inner products.

A document's vector holds, for each word of the queries, what one occurrence in a query adds to
its score. Tasks arrange their documents in ball trees: each node knows the centre of its vectors and
a radius around it, which bound the scores of all documents below it. A query opens the most
promising nodes first and leaves out those that can't reach its best results so far. Bounds are
rounded up by more than the error of floating-point sums; scores at the leaves are whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from emporium.llm.storage import Scratch
from emporium.llm.words import PUNCTUATED, slices, word_hashes
from emporium.operators.patterns import top_k_per_group

# Queries searched for in one pass over the documents, and bytes of their texts (or one longer text).
PASS_QUERIES, PASS_BYTES = 256, 256 << 10
# Documents in a tree and in a leaf.
TREE, LEAF = 4096, 64
# Stands for a null doc_id, which comes last among equals.
LAST = (1 << 63) - 1

COUNT_SCHEMA = "doc_id long, n long, terms array<int>, counts array<int>"
FOUND_SCHEMA = "query int, doc_id long, score long"


class BallTree:
    """Sparse vectors of whole numbers in nested balls.

    ``sizes`` has the number of entries of each vector, at least 1; ``terms`` and ``values`` the
    entries of all vectors in a row, with terms below ``width``.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int) -> None:
        self.width = width
        # More than the relative error of a sum of ``width`` products.
        self.slack = 8 * (width + 8) * np.finfo(np.float64).eps
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.below: list[tuple] = []  # the two nodes below each node, or the vectors of a leaf
        self._add(ids, sizes, terms, values)

    def _add(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray) -> int:
        starts, real = np.cumsum(sizes) - sizes, values.astype(np.float64)
        centre = np.bincount(terms, real, self.width) / len(ids)
        norms, middle = np.add.reduceat(real * real, starts), centre @ centre

        def products(dense: np.ndarray) -> np.ndarray:
            return np.add.reduceat(real * dense[terms], starts)

        apart = norms - 2 * products(centre) + middle
        node = len(self.radii)
        self.centres.append(centre)
        self.radii.append(math.sqrt(max(apart.max(), 0) + self.slack * (norms.max() + middle)))
        self.below.append((ids, starts, terms, values))
        if len(ids) > LEAF:
            # Close to the direction in which the vectors differ most; groups of like vectors keep together along it.
            draw = products(np.random.RandomState(node).normal(size=self.width))
            direction = np.bincount(terms, real * np.repeat(draw - draw.mean(), sizes), self.width)
            near = np.zeros(len(ids), bool)
            near[np.argpartition(products(direction), len(ids) // 2)[:len(ids) // 2]] = True
            inside = np.repeat(near, sizes)
            self.below[node] = (self._add(ids[near], sizes[near], terms[inside], values[inside]),
                                self._add(ids[~near], sizes[~near], terms[~inside], values[~inside]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query (row) and node, a number that no score of a vector below the node exceeds."""
        lengths = np.sqrt((queries * queries).sum(axis=1))
        reach = queries @ np.array(self.centres).T + lengths[:, None] * np.array(self.radii)
        return reach * (1 + self.slack) + 1

    def search(self, query: np.ndarray, bounds: np.ndarray, best: Best) -> None:
        """Enter the vectors with the largest inner products with ``query`` in ``best``."""
        nodes = [(-bounds[0], 0)]
        while nodes:
            bound, node = heapq.heappop(nodes)
            if -bound < best.least:
                return
            below = self.below[node]
            if len(below) == 2:
                for child in below:
                    heapq.heappush(nodes, (max(bound, -bounds[child]), child))
            else:
                ids, starts, terms, values = below
                best.add(ids, np.add.reduceat(values * query[terms], starts))


class Best:
    """The ``k`` highest scores above 0; of equal scores the smallest ids."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, 1
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            first = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[first], scores[first]
            if len(first) == self.k:
                self.least = int(self.scores[-1])


def _passes(queries: DataFrame) -> Iterator[list[Row]]:
    """The queries in runs that a task can hold."""
    run, size = [], 0
    for row in queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).toLocalIterator():
        if run and (len(run) == PASS_QUERIES or size + len(row.text) > PASS_BYTES):
            yield run
            run, size = [], 0
        run.append(row)
        size += len(row.text)
    if run:
        yield run


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Words in each text that has any, and how often each word of ``vocabulary`` (sorted hashes) occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, starts, _ = word_hashes(part.column("text"), between=PUNCTUATED)
                term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                row = np.repeat(np.arange(part.num_rows), np.diff(starts))
                known = vocabulary[term] == hashes
                pairs, counts = np.unique(row[known] * len(vocabulary) + term[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
                table = pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(starts)),
                    pa.ListArray.from_arrays(ends, (pairs % len(vocabulary)).astype(np.int32)),
                    pa.ListArray.from_arrays(ends, counts.astype(np.int32))], ["doc_id", "n", "terms", "counts"])
                yield table.filter(pa.array(np.diff(starts) > 0))

    return docs.mapInArrow(counted, COUNT_SCHEMA)


def _search(counted: DataFrame, queries: np.ndarray, weights: np.ndarray, docs: int, words: int, k: int) -> DataFrame:
    """The ``k`` best documents for each query (row of term counts) in each partition of ``counted``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        real = queries.astype(np.float64)
        best = [Best(k) for _ in queries]
        for table in _rows_together(batches, TREE):
            terms, tf = (table.column(c).combine_chunks() for c in ("terms", "counts"))
            sizes = np.diff(terms.offsets.to_numpy())
            terms, tf = terms.flatten().to_numpy(), tf.flatten().to_numpy().astype(np.int64)
            longer = 75 + 25 * table.column("n").to_numpy() * docs // words
            values = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(longer, sizes)))
            ids = table.column("doc_id").fill_null(LAST).to_numpy()
            tree = BallTree(ids, sizes, terms, values, len(weights))
            for query, bounds, results in zip(queries, tree.bounds(real), best):
                tree.search(query, bounds, results)
        number = np.repeat(np.arange(len(best), dtype=np.int32), [len(b.ids) for b in best])
        ids = np.concatenate([b.ids for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), pa.array(ids), pa.array(np.concatenate([b.scores for b in best]))],
            ["query", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(found, FOUND_SCHEMA)


def _rows_together(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``rows`` rows; the last may be shorter."""
    held, count = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, rows - count)
            held.append(part)
            count += part.num_rows
            batch = batch.slice(part.num_rows)
            if count == rows:
                yield pa.Table.from_batches(held)
                held, count = [], 0
    if held:
        yield pa.Table.from_batches(held)


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each query best: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are ignored. Words are
    runs of letters, digits and characters outside ASCII, with A-Z in lower case. Rare words weigh more;
    further occurrences in a document add less and less, the less the shorter it is. A word
    that a query repeats counts each time. Scores of 0 give no row, so queries and texts without words
    have none. Equal scores are ranked by doc_id, null last. Repeated rows are ranked one by one, and so
    are queries with the same item_id.

    The queries are held by every task, up to PASS_QUERIES at a time; more queries take further passes over the documents.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "search")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    results = []
    for run in _passes(queries):
        hashes, starts, _ = word_hashes(pa.array([row.text for row in run]), between=PUNCTUATED)
        if not len(hashes):
            continue
        vocabulary, term = np.unique(hashes, return_inverse=True)
        wanted = np.zeros((len(run), len(vocabulary)), np.int64)
        np.add.at(wanted, (np.repeat(np.arange(len(run)), np.diff(starts)), term), 1)
        counted = scratch.keep(_word_counts(docs, vocabulary), "counts")
        total = counted.agg(F.count("*").alias("docs"), F.sum("n").alias("words")).first()
        if not total.docs:
            continue
        holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
        weights = np.zeros(len(vocabulary), np.int64)
        for term, df in holding.collect():  # at most one row for each word of the queries
            weights[term] = math.floor(1000 * math.log((2 * total.docs + 2) / (2 * df + 1)))
        found = scratch.keep(_search(counted, wanted, weights, total.docs, total.words, k), "found")
        scratch.drop(counted)
        ranked = top_k_per_group(found, ["query"], [F.desc("score"), F.asc("doc_id")], k)
        items = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(run)], "query int, item_id long")
        results.append(ranked.join(F.broadcast(items), "query").select(
            "item_id", F.col("rank").cast("int").alias("rank"),
            F.when(F.col("doc_id") != LAST, F.col("doc_id")).alias("doc_id"), "score"))
    empty = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, results) if results else empty
