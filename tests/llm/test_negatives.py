"""Hard negatives equal those found by scoring every pair, over small rows made up for the test."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, key int, tile int, rank int"


def plain_negatives(rows, is_anchor):
    usable = [(i, np.floor(256 * np.array(v, np.float64)).astype(int), label) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    for anchor, vector, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(v @ vector), i, other) for i, v, other in usable if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(s, i) for s, i, other in scored if other != label and 80 * -positive <= 100 * -s <= 100 * -positive]
            for rank, (score, i) in enumerate(fits[:5], 1):
                yield anchor, positive_id, rank, i, -positive, -score


@pytest.fixture(scope="module")
def rows():
    chance = np.random.RandomState(9)
    centres = chance.normal(size=(12, 16)) / 4
    rows = [(i, (centres[chance.randint(12)] + chance.normal(size=16) / 20).tolist(), int(chance.randint(5))) for i in range(900)]
    rows += [(1000 + i, rows[3][1], i % 2) for i in range(80)]  # one vector again and again
    rows += [(2000, None, 1), (2010, [None] * 16, 1), (2020, [float("nan")] * 16, 1), (2030, [float("inf")] * 16, 1),
             (2040, rows[0][1], None), (None, rows[0][1], 1), (2050, [0.0] * 16, 2), (2060, rows[7][1], 77),
             (2070, [-x for x in rows[5][1]], 1)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, 2, 3) for row in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("block, group, tile", [(1024, 256, 131_072), (16, 4, 200)])
def test_negatives_equal_those_of_all_pairs(spark, rows, monkeypatch, block, group, tile):
    for name, value in (("BLOCK", block), ("GROUP", group), ("TILE", tile)):
        monkeypatch.setattr(negatives, name, value)
    found = negatives.mine(frame(spark, rows), F.col("vec_id") % 10 == 0).collect()
    expected = list(plain_negatives(rows, lambda i: i % 10 == 0))
    assert sorted(map(tuple, found)) == sorted(expected) and expected


def test_nothing_to_mine(spark, rows):
    assert negatives.mine(frame(spark, rows).limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert negatives.mine(frame(spark, rows), F.col("vec_id") < 0).count() == 0
    one_label = frame(spark, [(i, v, 1) for i, v, _ in rows])
    assert negatives.mine(one_label, F.col("vec_id") % 10 == 0).count() == 0


def test_large_values_are_exact(spark):
    rows = [(i, [float((i * 7919 % 5000) * 1000), float(i), -float(i % 3)], i % 2) for i in range(300)]
    found = negatives.mine(frame(spark, rows), F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(plain_negatives(rows, lambda i: i % 50 == 0))


def test_steps_along_the_curve_lead_to_neighbours():
    for axes, bits in ((2, 4), (3, 3)):
        points = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        keys = negatives.hilbert_keys(points.T, bits)
        assert sorted(keys) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_blocks_out_of_reach_stay_packed(monkeypatch):
    def block(label, centre):
        vectors = np.array([[centre, 100 - centre, i] for i in range(4)])
        return negatives.Block(label, np.arange(4) + 10 * centre, vectors, vectors.min(axis=0), vectors.max(axis=0))
    anchors = negatives.Block(0, np.array([7]), np.array([[1, 0, 0]]), None, None)
    search = negatives.Windows(anchors, np.array([0]), np.array([40]), np.array([60]), 2)
    opened, add = [], search._add
    monkeypatch.setattr(search, "_add", lambda windows, scores, ids: (opened.append(ids[0]), add(windows, scores, ids)))
    search.search([block(1, centre) for centre in (0, 20, 45, 50, 70, 100)])
    assert opened == [500] and search.found.tolist() == [[0, 0], [50, 50], [500, 501]]
