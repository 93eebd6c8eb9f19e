"""Operators on documents against plain versions of what they compute, over small rows made up for the test."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from emporium.llm import fingerprints, language, ngram_join, packing, pages, repeats, token_files, vectors

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, n_shingles string, part string, ids string"


def corpus() -> list[tuple[int, str | None]]:
    chance = random.Random(3)
    words = ["".join(chance.choices("abcdefgéß", k=chance.randint(1, 8))) for _ in range(400)]
    texts = [None, "", " \n\t", "One", "one", "two words", "x" * 5000, "ab" * 300]
    for _ in range(25):
        base = chance.choices(words, k=chance.choice([5, 40, 200, 1500]))
        edited = base[:]
        edited[len(base) // 2] = "EDITED"
        texts += [" ".join(base), " ".join(base).upper(), " ".join(edited), " ".join(base[:len(base) // 2])]
    texts += [texts[-1]] * 30
    return list(enumerate(texts, 7))


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", "y", "z") for i, t in rows], SCHEMA).repartition(5)


def components(ids, links):
    smallest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_documents(docs, rows, size, percent):
    sets = {}
    for i, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in ngram_join.near_duplicates(docs, size=size, percent=percent).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i in sets}


def test_repeated_passages(docs, rows):
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = bytes(value for value, out in zip(data, gone) if not out)
        expected[i] = len(data), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum()), kept
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    assert found == expected


def tokens(rows):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in rows}


def test_packing_keeps_every_id_once(docs, rows):
    ids, used, filled = tokens(rows), {i: 0 for i, _ in rows}, {}
    pieces = packing.pack(docs, TOKENIZER).collect()
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == used[piece.doc_id] and piece.doc_tokens == len(ids[piece.doc_id])
        part = np.array(ids[piece.doc_id][piece.start:piece.start + piece.length], "<u4")
        assert bytes(piece.ids) == part.tobytes()
        used[piece.doc_id] += piece.length
    assert used == {i: len(found) for i, found in ids.items()}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert max(filled.values()) <= 2048


def test_token_files_give_back_every_id(spark, docs, rows, scratch_dir):
    token_files.write_token_files(docs, f"{scratch_dir}/files", TOKENIZER)
    start, expected = 0, {}
    for i, ids in tokens(rows).items():
        expected[i] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    found = token_files.read_token_files(spark, f"{scratch_dir}/files").collect()
    assert {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in found} == expected


def test_fingerprints(docs, rows):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    texts = [text or "" for _, text in rows]
    for (i, _), text, following in zip(rows, texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
        if edited == text:
            assert found[i].fingerprint == found[i].edited_fingerprint


def test_languages_of_held_out_texts(spark):
    chance, letters = random.Random(1), {"aa": "abcdeou", "bb": "klmnoie", "cc": "éàçstui"}
    rows = [(i, " ".join("".join(chance.choices(letters[lang], k=5)) for _ in range(20)), lang)
            for i, lang in enumerate(chance.choices(list(letters), k=300))]
    known = spark.createDataFrame(rows[:200], "doc_id long, text string, lang string")
    odd = [(900, None, None), (901, "", None), (902, "12 345 !?", None)]
    trees = language.learn(known)
    unseen = spark.createDataFrame([(i, text) for i, text, _ in rows[200:] + odd], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(unseen, trees).collect()}
    assert np.mean([found[i] == lang for i, _, lang in rows[200:]]) > 0.97
    assert [found[i] for i in (900, 901, 902)] == ["und"] * 3


def test_similar_vectors(spark):
    chance = np.random.RandomState(2)
    centres = chance.normal(size=(40, 16))
    points = np.concatenate([centres[chance.randint(40, size=600)] + chance.normal(size=(600, 16)) * 0.12, centres[:5], centres[:5]])
    rows = [(i, row.tolist()) for i, row in enumerate(points)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in vectors.near_vectors(frame).collect()}
    counts = np.array([found[i].n_links for i in range(len(points))])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.9 * linked.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


@pytest.mark.parametrize("count, links", [(1500, 3), (4000, 40)])
def test_few_links_among_many_vectors(spark, count, links):
    chance = np.random.RandomState(4)
    points = chance.normal(size=(count, 64))
    points[-links:] = points[:links] + 0.3 * chance.normal(size=(links, 64))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(points)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vectors.near_vectors(frame).collect()}
    assert linked.sum() >= links
    assert found == dict(enumerate(linked.sum(axis=1)))


def test_cells_of_a_large_grid_take_little_memory():
    sample = np.random.RandomState(5).normal(size=(1500, 8))
    grid = vectors.Grid(sample, 1)
    grid.codes, grid.books = 1500, (sample[:, :4], sample[:, 4:])
    tracemalloc.start()
    near = grid.nearest_cells(sample[:50], 20)
    places = [grid.places(sample, np.arange(50), near[:, k]) for k in range(20)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (np.array(places) == np.arange(1, 21)[:, None]).all()
    assert peak < 8 * grid.codes ** 2  # less than one number for each cell


def test_main_text_of_pages(spark):
    article = ["A headline", "First paragraph & more of it, " + "long enough to matter. " * 12, "Second paragraph. " * 20]
    page = (f"<html><head><title>t</title><script>var a='<p>no</p>';</script></head><body><nav><a href=/>Home</a></nav>"
            f"<article><h1>{article[0]}</h1><p>{article[1].replace('&', '&amp;')}</p>\n<p>{article[2]}</p></article>"
            "<div class='comments'><p>Nice post, thanks for it</p></div><footer>All rights reserved</footer></body></html>")
    frame = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.extract(frame).collect()}
    assert found == {1: "\n\n".join(text.strip() for text in article), 2: "", 3: ""}


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.limit(0)
    assert ngram_join.near_duplicates(none, size=3, percent=90).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert packing.pack(none, TOKENIZER).count() == 0
    assert fingerprints.compare_with_edits(none).count() == 0
    token_files.write_token_files(none, f"{scratch_dir}/none", TOKENIZER)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
