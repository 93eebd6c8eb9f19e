"""Near-duplicate embeddings through an inverted multi-index.

Each half of the vectors has its own codebook, and the pair of nearest codes is
a vector's cell in the product grid. A query visits cells in ascending order of
their distance (multi-sequence traversal), as many as it takes to reach the
target share of true neighbours, and verifies what it meets by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.storage import Scratch

# Vectors that codebooks are fitted on.
FITTED = 20_000
# Queries that are compared with all rows to set the cells visited; more are drawn if fewer than LINKED_PROBES have links.
PROBES = 400, 2000
LINKED_PROBES = 100
ROWS_PER_CELL = 16
MOST_CODES = 2048
# Distances to cells that are sorted at a time.
MOST_SUMS = 500_000
# Numbers in the rows that a task deals out at a time.
MOST_DEALT = 4_000_000
# Indexed vectors of one cell that a task holds at a time.
BLOCK = 2000
# Vectors of one cell that one task indexes.
SHARE = 8000


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision; shorter ones are padded with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def codebook(points: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of ``points``."""
    centres = points[np.linspace(0, len(points) - 1, codes).astype(int)].copy()
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=codes)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the squared length of each point."""
    return (centres * centres).sum(axis=1) - 2 * points @ centres.T


class Grid:
    """Two codebooks and the cells that they span."""

    def __init__(self, sample: np.ndarray, codes: int) -> None:
        self.half, self.codes = sample.shape[1] // 2, codes
        self.books = codebook(sample[:, :self.half], codes), codebook(sample[:, self.half:], codes)

    def _distances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return distances(rows[:, :self.half], self.books[0]), distances(rows[:, self.half:], self.books[1])

    def cells(self, rows: np.ndarray) -> np.ndarray:
        one, two = self._distances(rows)
        return one.argmin(axis=1) * self.codes + two.argmin(axis=1)

    def nearest_cells(self, rows: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each row, in ascending order of distance."""
        count = min(count, self.codes ** 2)
        one, two = self._distances(rows)
        first, second = np.argsort(one, axis=1, kind="stable"), np.argsort(two, axis=1, kind="stable")
        one, two = np.take_along_axis(one, first, 1), np.take_along_axis(two, second, 1)
        # All (i, j) up to (a, b) precede it, so only these pairs can be among the first.
        sizes = np.minimum(count // np.arange(1, self.codes + 1), self.codes)
        a = np.repeat(np.arange(self.codes), sizes)
        b = np.arange(len(a)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        near, block = np.empty((len(rows), count), np.int64), max(1, MOST_SUMS // len(a))
        for start in range(0, len(rows), block):
            part = slice(start, start + block)
            order = np.argsort(one[part, a] + two[part, b], axis=1, kind="stable")[:, :count]
            near[part] = (np.take_along_axis(first[part], a[order], 1) * self.codes
                          + np.take_along_axis(second[part], b[order], 1))
        return near

    def places(self, rows: np.ndarray, which: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """For each of ``cells``, its place from 1 on among all cells by distance from row ``which``."""
        found = np.empty(len(cells), np.int64)
        for start in range(0, len(cells), 500):
            part = slice(start, start + 500)
            one, two = self._distances(rows[which[part]])
            a, b = np.divmod(cells[part], self.codes)
            each = np.arange(len(a))
            # Cells at the same distance count as nearer, whatever way the sums are rounded.
            far = one[each, a] + two[each, b] + 1e-9
            two.sort(axis=1)
            found[part] = [np.searchsorted(two[i], far[i] - one[i], side="right").sum() for i in each]
        return found


def _cells_needed(vectors: DataFrame, grid: Grid, queries: np.ndarray, ids: np.ndarray, width: int, least: float,
                  target: float) -> tuple[int, int]:
    """Cells to visit so that ``queries`` meet on average a share of ``target`` of the other rows linked with them.

    Also returns how many of the queries have links.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [np.empty(0, np.int64)]
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = unit_rows(part.column("embedding"), width)
                query, row = np.nonzero((queries @ rows.T >= least) & (ids[:, None] != part.column("vec_id").to_numpy()))
                pairs.append(query * grid.codes ** 2 + grid.cells(rows)[row])
            pair, found = np.unique(np.concatenate(pairs), return_counts=True)
            query, cell = np.divmod(pair, grid.codes ** 2)
            place = grid.places(queries, query, cell)
            # Rounded up by less than a hundredth, so that few different places are left.
            step = 1 << np.maximum(0, np.log2(place).astype(np.int64) - 7)
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(-(-place // step) * step), pa.array(found)],
                                             ["query", "place", "found"])

    found = vectors.select("vec_id", "embedding").mapInArrow(places, "query long, place long, found long")
    found = found.groupBy("place", "query").agg(F.sum("found").alias("found")).toArrow().sort_by("place")
    place, query, count = (column.to_numpy() for column in found.columns)
    if not len(place):
        return 1, 0
    links = np.bincount(query, count, len(queries))
    reached = np.cumsum(count / links[query])
    return int(place[np.searchsorted(reached, target * reached[-1])]), int((links > 0).sum())


def _cells_for_any(grid: Grid, rows: np.ndarray, least: float, target: float) -> int:
    """Cells to visit so that a share of ``target`` of all links would be found if they were as weak as links can be.

    Each row is paired with a vector at a cosine of ``least`` in a random direction.
    """
    away = np.random.default_rng(0).normal(size=rows.shape)
    away -= (away * rows).sum(axis=1, keepdims=True) * rows
    away /= np.sqrt((away * away).sum(axis=1, keepdims=True))
    others, each = least * rows + max(0.0, 1 - least * least) ** 0.5 * away, np.arange(len(rows))
    # It is enough that one of the two visits the other's cell.
    places = np.minimum(grid.places(rows, each, grid.cells(others)), grid.places(others, each, grid.cells(rows)))
    return int(np.quantile(places, target, method="higher"))


def _visits(vectors: DataFrame, grid: Grid, sample: np.ndarray, ids: np.ndarray, width: int, least: float,
            target: float) -> int:
    """Cells that each query visits: measured on links, or enough for any link where the rows have few."""
    visits = 1
    for probes in PROBES:
        visits, linked = _cells_needed(vectors, grid, sample[:probes], ids[:probes], width, least, target)
        if linked >= LINKED_PROBES:
            return visits
        if len(sample) <= probes:
            break
    return max(visits, _cells_for_any(grid, sample[:PROBES[-1]], least, target))


ROW_SCHEMA = "cell long, share int, query boolean, vec_id long, copies long, home long, visited array<long>, embedding array<double>"


def near_vectors(vectors: DataFrame, least: float = 0.95, target: float = 0.995) -> DataFrame:
    """Groups of vectors that links connect; two vectors link at a cosine of ``least`` or more.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers). Returns for each
    row ``vec_id``, ``n_links`` (other rows linked with it), ``component_id`` (smallest
    vec_id that links reach) and ``kept`` (vec_id = component_id). No pair below ``least`` is linked;
    about a share of ``target`` of the others is found. Vectors that are null, empty, all zero or hold a
    null, NaN or infinite component link with nothing. Rows without vec_id link
    with nothing, and rows with the same vec_id and vector count as copies.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "vectors")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.coalesce(F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    sound = vectors.where(usable & F.col("vec_id").isNotNull())
    groups = scratch.keep(sound.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "groups")
    count, width = groups.agg(F.count("*"), F.max(F.size("embedding"))).first()
    nothing = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                             F.lit(True).alias("kept"))
    if not count:
        return nothing
    width = max(2, width)
    sample = groups.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED).select("vec_id", "embedding").toArrow()
    ids, sample = sample.column(0).to_numpy(), unit_rows(sample.column(1).combine_chunks(), width)
    grid = Grid(sample, min(MOST_CODES, len(sample), max(1, int((count / ROWS_PER_CELL) ** 0.5))))
    visits = _visits(groups, grid, sample, ids, width, least, target)

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(grid.cells(unit_rows(batch.column("embedding"), width)))], ["cell"])

    # Cells are at most MOST_CODES squared; those with many vectors are shared out among tasks.
    filled = groups.select("embedding").mapInArrow(homes, "cell long").groupBy("cell").count()
    shares = {cell: -(-size // SHARE) for cell, size in filled.where(F.col("count") > SHARE).collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once in its own cell, and as a query in all cells that it visits."""
        for batch in batches:
            block = max(1, min(500, MOST_DEALT // (visits * (visits + width))))
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                rows = unit_rows(part.column("embedding"), width)
                home, near = grid.cells(rows), grid.nearest_cells(rows, visits)
                who = np.concatenate([np.arange(len(rows)), np.repeat(np.arange(len(rows)), near.shape[1])])
                cell, query = np.concatenate([home, near.ravel()]), np.arange(len(who)) >= len(rows)
                parts = np.array([shares.get(c, 1) for c in cell.tolist()])
                share = (part.column("vec_id").to_numpy()[who] % parts).astype(np.int32)
                # A query goes to every share of a cell.
                times = np.where(query, parts, 1)
                turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                who, cell, query, share = (np.repeat(x, times) for x in (who, cell, query, share))
                share = np.where(query, turn, share).astype(np.int32)
                lists = pa.FixedSizeListArray.from_arrays
                yield pa.RecordBatch.from_arrays([
                    pa.array(cell), pa.array(share), pa.array(query),
                    part.column("vec_id").take(pa.array(who)), part.column("copies").take(pa.array(who)),
                    pa.array(home[who]), lists(pa.array(near[who].ravel()), near.shape[1]).cast(pa.list_(pa.int64())),
                    lists(pa.array(rows[who].ravel()), width).cast(pa.list_(pa.float64())),
                ], ["cell", "share", "query", "vec_id", "copies", "home", "visited", "embedding"])

    dealt = groups.select("vec_id", "copies", "embedding").mapInArrow(deal, ROW_SCHEMA)
    met = (dealt.repartition("cell", "share").sortWithinPartitions("cell", "share", "query")
           .mapInArrow(lambda batches: _linked(batches, width, least), "a long, b long, found long"))
    met = scratch.keep(met, "met")
    links = met.where("found > 0").groupBy(F.col("a").alias("leader")).agg(F.sum("found").alias("found"))
    component = connected_components(met.where("b is not null"), scratch).toDF("leader", "component")
    result = (groups.withColumnRenamed("vec_id", "leader").join(links, "leader", "left")
              .join(component, "leader", "left")
              .select("embedding", (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "leader").alias("component_id")))
    usable_id = F.when(usable & F.col("vec_id").isNotNull(), F.col("embedding"))
    return vectors.select("vec_id", usable_id.alias("embedding")).join(result, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))


def _linked(batches: Iterator[pa.RecordBatch], width: int, least: float) -> Iterator[pa.RecordBatch]:
    """Verify queries against the vectors of their cell; rows arrive by cell, its own vectors first.

    Returns how many rows each vector links with, and links enough to connect what
    the found ones connect. A pair that both sides find is counted from either side once.
    """
    cell, indexed = None, []

    def column(part, name):
        return part.column(name).to_numpy(zero_copy_only=False)

    def fields(part):
        rows = part.column("embedding").flatten().to_numpy().reshape(-1, width)
        visited = part.column("visited").flatten().to_numpy().reshape(part.num_rows, -1)
        return column(part, "vec_id"), column(part, "copies"), column(part, "home"), visited, rows

    for batch in batches:
        cells, shares, query = column(batch, "cell"), column(batch, "share"), column(batch, "query")
        change = np.flatnonzero((np.diff(cells) != 0) | (np.diff(shares) != 0) | (np.diff(query.astype(int)) != 0)) + 1
        for start, stop in zip([0, *change], [*change, len(cells)]):
            part = batch.slice(start, stop - start)
            if (cells[start], shares[start]) != cell:
                cell, indexed = (cells[start], shares[start]), []
            if not query[start]:
                indexed += [fields(part.slice(i, BLOCK)) for i in range(0, part.num_rows, BLOCK)]
                continue
            for own in indexed:
                for i in range(0, part.num_rows, BLOCK):
                    yield from _compare(fields(part.slice(i, BLOCK)), own, least)


def _compare(queries, indexed, least: float) -> Iterator[pa.RecordBatch]:
    ids, copies, home, _, rows = queries
    other_ids, other_copies, _, other_visited, other_rows = indexed
    linked = (rows @ other_rows.T >= least) & (ids[:, None] != other_ids)
    if not linked.any():
        return
    found = linked @ other_copies
    query, other = np.nonzero(linked)
    # The indexed side misses this pair if it doesn't visit the query's own cell.
    size = max(1, MOST_DEALT // other_visited.shape[1])
    missed = np.concatenate([~(other_visited[other[i:i + size]] == home[query[i:i + size], None]).any(axis=1)
                             for i in range(0, len(other), size)])
    back = np.bincount(other[missed], copies[query[missed]], len(other_ids)).astype(np.int64)
    label, links = np.arange(len(other_ids)), []
    for i in np.flatnonzero(found):
        joined = np.unique(label[linked[i]])
        links += [(ids[i], other_ids[j]) for j in joined]
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    a, b = zip(*links)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([ids, other_ids, a])),
         pa.array([None] * (len(ids) + len(other_ids)) + list(b), pa.int64()),
         pa.array(np.concatenate([found, back, np.zeros(len(a), np.int64)]).astype(np.int64))], ["a", "b", "found"])
