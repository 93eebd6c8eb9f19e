"""Search results equal those of scoring every document, over small rows made up for the test."""

import math
import random
import re

import numpy as np
import pytest

from emporium.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in TERM.findall(text or "")]


def plain_search(docs, queries, k):
    found = [(i, terms(text)) for i, text in docs]
    found = [(i, words) for i, words in found if words]
    n, length, df = len(found), sum(len(words) for _, words in found), {}
    for _, words in found:
        for word in set(words):
            df[word] = df.get(word, 0) + 1
    rows = []
    for item, text in queries:
        scores = []
        for i, words in found:
            m, score = 75 + 25 * len(words) * n // length, 0
            for word in terms(text):
                if tf := words.count(word):
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[word] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        rows += [(item, rank, None if i == math.inf else i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.fixture(scope="module")
def tables():
    chance = random.Random(11)
    words = ["".join(chance.choices("abcdeÉß7", k=chance.randint(1, 5))) for _ in range(300)]
    docs = [(i, ",".join(chance.choices(words[:chance.choice([20, 300])], k=chance.choice([3, 40, 200])))) for i in range(700)]
    docs += [(1000 + i, docs[5][1].upper()) for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, " .!?"), (2003, "x" * 100_000), (2004, "ab cd " * 9000), (None, docs[5][1])]
    docs += [(2005, "same row")] * 2
    queries = [(i, " ".join(chance.choices(words, k=chance.choice([1, 5, 30])))) for i in range(40)]
    queries += [(50, docs[5][1]), (51, None), (52, "?!"), (53, "unheard-of"), (54, "same Same SAME"), (54, words[0])]
    return docs, queries


def frames(spark, docs, queries):
    return (spark.createDataFrame([(*row, 1, "x") for row in docs], "doc_id long, text string, score int, terms string").repartition(4),
            spark.createDataFrame([(*row, 1) for row in queries], "item_id long, text string, rank int"))


def test_results_equal_plain_search(spark, tables, monkeypatch):
    monkeypatch.setattr(search, "PASS_QUERIES", 25)
    found = search.search(*frames(spark, *tables), k=20).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_search(*tables, 20)))


def test_nothing_to_find(spark, tables):
    docs, queries = frames(spark, *tables)
    assert search.search(docs.limit(0), queries).count() == 0
    assert search.search(docs, queries.limit(0)).count() == 0


def test_a_query_leaves_out_most_of_a_tree_of_separate_topics():
    chance = np.random.RandomState(3)
    topic = np.repeat(np.arange(32), 64)
    terms = (topic[:, None] * 10 + np.arange(10)).ravel()
    values = chance.randint(900, 1000, len(terms))
    tree = search.BallTree(np.arange(len(topic)), np.full(len(topic), 10), terms, values, 320)
    query = np.zeros(320, np.int64)
    query[50:60] = 1
    best, opened = search.Best(5), []
    add = best.add
    best.add = lambda ids, scores: (opened.append(len(ids)), add(ids, scores))
    tree.search(query, tree.bounds(query[None].astype(float))[0], best)
    expected = sorted((-int(v), i) for i, v in enumerate(np.add.reduceat(values * query[terms], np.arange(0, len(terms), 10))))[:5]
    assert list(zip((-best.scores).tolist(), best.ids.tolist())) == expected
    assert sum(opened) <= 256
