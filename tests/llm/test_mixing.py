"""Mixes against plain versions of the targets and the order, over small rows made up for the test."""

import random

import pytest

from emporium.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target int, row int, words string"


def documents():
    chance = random.Random(8)
    rows = [(i, " ".join(["wä"] * chance.choice([1, 7, 90, 300])), chance.choice(["b", "a", "a", "a", "Z", "é", None]))
            for i in range(400)]
    rows += [(400, None, "a"), (401, " \n", "empty"), (402, "x\x0by\xa0z " * 20_000, "a"), (403, "one", "tiny")]
    return rows + [(404, "same row twice", "b")] * 2 + [(None, "no id", "b"), (None, "nor this", "b")]


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 1, 2, "y") for i, t, s in rows], SCHEMA)


def shared_out(sizes, weights, total, most):
    """Give each open source its part; close those above their cap and share again."""
    capped = {}
    while True:
        left = total - sum(capped.values())
        weight = sum(w for s, w in weights.items() if s not in capped)
        level = {s: left * w / weight for s, w in weights.items() if s not in capped}
        over = {s: most * sizes[s] for s, part in level.items() if part > most * sizes[s]}
        if not over:
            return level | capped
        capped |= over


def test_targets_and_taken_words(docs, rows):
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.encode("latin-1", "replace").split() if text else [])
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    expected = shared_out(sizes, weights, 1.5 * sum(sizes.values()), 2)
    found = mixing.taken(docs, mixing.weights_in_turn(docs, (3, 1, 2))).collect()
    assert sorted((r.doc_id or -1) for r in found) == sorted((i or -1) for i, _, _ in rows)
    for source in order:
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sizes[source] == sum(r.size for r in own)
        assert own[0].target == pytest.approx(expected[source])
        assert abs(sum(r.taken for r in own) - expected[source]) <= 1
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    again = mixing.taken(docs.repartition(7), mixing.weights_in_turn(docs, (3, 1, 2))).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_sources_stay_in_proportion_over_the_mix(spark):
    rows = [(i, "w " * (1 + i % 9), "abc"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 0.0)], "source string, weight double")
    mix = mixing.mix(docs, weights, share=0.5, most=1).collect()
    sent = {"a": 0, "b": 0}
    for r in mix:
        assert r.position == sum(sent.values())
        sent[r.source] += r.words
        assert abs(sent["b"] - 2 * sent["a"]) <= 27
    assert abs(sum(sent.values()) - sum(1 + i % 9 for i, _, _ in rows) / 2) <= 2


def test_mix_of_nothing(spark, docs):
    for few in (docs.limit(0), docs.where("size(split(text, ' ')) < 0"), docs.where("doc_id = 401")):
        found = mixing.taken(few, mixing.weights_in_turn(few, (3, 1, 2))).collect()
        assert all((r.taken, r.target) == (0, 0.0) for r in found) and len(found) == few.count()
