"""License statements are found wherever they stand, and nothing else is."""

import random

from emporium.llm import licenses

FILLER = "the river crossed a wide valley while nobody watched its slow brown water".split()


def found(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    return sorted(licenses.scan(docs, **options).collect())


def test_every_statement_is_found_at_any_place(spark):
    chance, texts, places = random.Random(5), [], []
    for _, statement in licenses.STATEMENTS:
        for length in (0, 1, 2, 3, 7, 50, 3000):
            before = "".join(chance.choice(FILLER) + " " for _ in range(length)) + "é, "
            texts.append(before + statement.upper() + " and " + " ".join(chance.choices(FILLER, k=length)))
            places.append((len(before), len(statement.rstrip("."))))  # a passage ends with its last word
    result = found(spark, texts)
    names = [name for name, _ in licenses.STATEMENTS for _ in range(7)]
    for i, (name, place) in enumerate(zip(names, places)):
        assert (i, name, 1.0, *place) in {tuple(r) for r in result}, texts[i][:200]


def test_each_statement_names_one_license(spark):
    result = found(spark, [f"{' '.join(FILLER)} {statement}. {' '.join(FILLER)}" for _, statement in licenses.STATEMENTS])
    assert [(r.doc_id, r.license) for r in result] == [(i, name) for i, (name, _) in enumerate(licenses.STATEMENTS)]


def test_variants_and_other_licenses(spark):
    opening = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    terms = opening + """the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution. """
    names = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission. """
    disclaimer = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    texts = [terms + disclaimer, terms + names + disclaimer, "Licensed under CC BY-NC-SA 4.0.", "Licensed under CC BY-ND 4.0.",
             "Licensed under CC0 1.0.", "Released under the ISC License.",
             "It is licensed under the GNU Lesser General Public License, version 2.1."]
    assert [(r.doc_id, r.license) for r in found(spark, texts)] == list(enumerate(
        ["BSD-2-Clause", "BSD-3-Clause", "CC-BY-NC-SA-4.0", "CC-BY-ND-4.0", "CC0-1.0", "ISC", "LGPL-2.1"]))


def test_versions_side_by_side(spark):
    line = "This work is licensed under the GNU General Public License, version {}."
    result = found(spark, [line.format(3), line.format(2), f"{line.format(2)} {line.format(3)} {line.format(3)}"])
    assert [(r.doc_id, r.license) for r in result] == [
        (0, "GPL-3.0"), (1, "GPL-2.0"), (2, "GPL-2.0"), (2, "GPL-3.0"), (2, "GPL-3.0")]


def test_changed_words(spark):
    name, statement = licenses.STATEMENTS[-2]
    words = statement.split()
    near, far = words[:-3] + ["other"], words[:10] + ["other"] + words[11:18] + ["more"] + words[19:]
    result = found(spark, [" ".join(near), " ".join(far)])
    assert [(r.doc_id, r.license) for r in result] == [(0, name)]
    assert 0.8 <= result[0].containment < 1


def test_two_statements_and_repeats(spark):
    text = "Released under the MIT License. " + " ".join(FILLER) + " Released under the MIT License."
    assert [r.start for r in found(spark, [text])] == [0, text.rindex("Released")]


def test_odd_texts(spark):
    assert found(spark, [None, "", " ", "MIT", "license " * 5000, " ".join(FILLER * 500)]) == []
    assert found(spark, []) == []
    own = [("house", "for internal use by the house only")]
    assert [r.license for r in found(spark, ["For internal use by the House only!"], statements=own)] == ["house"]
