"""Languages, line labels and license wording. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from chainsignals.llm import language_codes as LC
from chainsignals.llm import line_labels as LL
from chainsignals.llm.license_templates import TEMPLATES, compile_template, find_licenses
from chainsignals.llm.text import plain_words

SOUNDS = {"en": "the and ing tion of th er", "de": "der und ung sch ein ich ß", "fr": "les que eau ment é ou ç"}


def sample(language, count, seed):
    rng = random.Random(seed)
    parts = SOUNDS[language].split()
    return [" ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(3, 40))) for _ in range(count)]


def test_languages_of_held_out_texts(corpus, odd_corpus):
    rows = [(i * 3 + k, t, lang) for k, lang in enumerate(SOUNDS) for i, t in enumerate(sample(lang, 60, k))]
    model = LC.train(corpus([(*r, "a") for r in rows]))
    assert model.languages == ["de", "en", "fr"] and model.codes.shape == (3, 3)
    wrong = [t for k, lang in enumerate(SOUNDS) for t in sample(lang, 50, 100 + k) if model.predict(t)[0] != lang]
    assert len(wrong) <= 2
    found = LC.identify_languages(odd_corpus, model).collect()
    assert len(found) == 10 and all(0 <= r["score"] <= 1 for r in found)
    assert sorted(r["doc_id"] for r in found if r["lang_pred"] == "und") == [2, 3, 4, 9]
    assert LC.identify_languages(corpus([]), model).count() == 0


def test_codewords_and_models_of_few_or_many_languages(corpus):
    for count in (2, 5, 12):
        codes = LC.codewords(count)
        assert len({tuple(c) for c in codes}) == count
    assert LC.train(corpus([(1, "abc", None, "a")])).predict("abc") == ("und", 0.0, True)
    assert LC.train(corpus([(1, "abc", "en", "a")])).predict("xyz") == ("en", 1.0, False)


def test_training_data_stay_small_with_many_languages(corpus, monkeypatch):
    sizes = []
    monkeypatch.setattr(LC, "fit", lambda profiles, labels: sizes.append((len(profiles), len(set(labels)))))
    docs = corpus([(i, f"word {i}", f"l{i % 50}", "a") for i in range(2000)])
    LC.train(docs)
    LC.train(docs, max_documents=200)
    assert sizes[0] == (4000, 50)
    assert 200 < sizes[1][0] < 600


def test_viterbi_equals_trying_every_labelling():
    rng = np.random.default_rng(1)
    for _ in range(30):
        field = LL.LineField(rng.normal(size=LL.FEATURES), rng.normal(size=(2, 2)))
        x = rng.normal(size=(7, LL.FEATURES))
        best, score = None, -np.inf
        for n in range(2**7):
            y = [n >> i & 1 for i in range(7)]
            value = sum((x[i] @ field.weights) * y[i] for i in range(7)) + sum(field.moves[a, b] for a, b in zip(y, y[1:]))
            if value > score:
                best, score = y, value
        assert field.decode(x).astype(int).tolist() == best


def test_field_learns_which_lines_are_content(corpus, spark):
    rng = random.Random(2)
    good = [(i, "\n".join(f"{t.capitalize()}." for t in sample("en", 6, i)), "en", "a") for i in range(150)]
    bad = [(1000 + i, "\n".join(" ".join(w + rng.choice(["###", "%%", " |"]) for w in t.split()) for t in sample("en", 6, i)), "en", "a") for i in range(150)]
    labels = spark.createDataFrame([(r[0], int(r[0] < 1000), 0) for r in good + bad], "doc_id long, quality int, toxic int")
    field = LL.train(corpus(good + bad), labels)
    kept = {r["doc_id"]: r["kept"] for r in LL.keep_by_content(corpus(good + bad), field).collect() if not r["base_failed"]}
    assert sum(kept[i] != (i < 1000) for i in kept) <= 2
    mixed = f"{good[0][1]}\n{bad[0][1]}"
    assert [y for _, y in LL.content_lines(mixed, field)] == [True] * 6 + [False] * 6


def test_counts_of_odd_rows(odd_corpus, corpus, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    field = LL.train(odd_corpus, none)
    rows = {r["doc_id"]: r for r in LL.keep_by_content(odd_corpus, field).collect()}
    assert [rows[i]["n_words"] for i in (1, 2, 3, 4, 5)] == [7, 0, 0, 0, 12000]
    assert (rows[5]["word_chars"], rows[5]["n_repeat_words"], rows[5]["kept"]) == (64000, 12000, False)
    assert (rows[9]["n_symbols"], rows[9]["word_chars"]) == (3, 9)
    assert LL.keep_by_content(corpus([]), field).count() == 0
    assert LL.repeated_words(b"a b c d e f a b c d e x".split()) == 10
    assert LL.judge(b"x\n \nx\nx \n", field, 0.5)[3] == 1


def accepts(markup, text):
    words = plain_words(text.encode())
    return compile_template("x", markup).match(words, 0) == len(words)


def test_template_regions():
    markup = "Copyright <<optional>>(c) <<var year 1-1>><</optional>> <<var holder 0-2>> all <<optional>>rights<</optional>> kept"
    assert accepts(markup, "Copyright all kept")
    assert accepts(markup, "COPYRIGHT (C) 2020, all rights kept.")
    assert accepts(markup, "copyright c 2020 some one all rights kept")
    assert not accepts(markup, "copyright c 2020 one two three all kept")
    assert not accepts(markup, "copyright all not kept")
    for bad in ("a <<optional>> b", "a <</optional>>", "<<var x 0-2>>"):
        with pytest.raises(ValueError):
            compile_template("x", bad)


def full_text(opening):
    """The shortest wording of the template with this opening: optional regions left out, one word for each holder."""
    markup = next(m for _, m in TEMPLATES if opening in m)
    while "<<optional>>" in markup:
        markup = re.sub(r"<<optional>>(?:(?!<</?optional>>).)*<</optional>>", "", markup, flags=re.S)
    markup = re.sub(r"<<number \d-2>>", "2.0", markup.replace("<<number 0-1>>", "1."))
    return re.sub(r"<<var \w+ \d+-\d+>>", "Someone", markup)


def test_licenses_with_an_added_condition_are_refused(corpus):
    mit, bsd = full_text("Permission is hereby granted"), full_text("Redistribution and use")
    name = "3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. THIS SOFTWARE IS"
    rows = [
        mit,
        mit.replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil. THE SOFTWARE IS PROVIDED"),
        bsd,
        bsd.replace("THIS SOFTWARE IS", name),
        bsd.replace("THIS SOFTWARE IS", "3. Commercial use is forbidden. THIS SOFTWARE IS"),
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: no commercial use",
    ]
    found = {r["doc_id"]: r["labels"] for r in find_licenses(corpus(list(enumerate(rows)))).collect()}
    assert found == {0: "mit", 1: "", 2: "bsd", 3: "bsd", 4: "", 5: ""}


def test_every_template_accepts_its_own_wording_and_no_changed_one(corpus):
    rows = []
    for i, (label, markup) in enumerate(TEMPLATES):
        text, word = full_text(markup).lower(), compile_template(label, markup).anchor.decode().split()[1]
        rows += [(i, text), (-1 - i, re.sub(rf"\b{word}\b", "other", text))]
    found = {r["doc_id"]: r["labels"].split(",") for r in find_licenses(corpus(rows), phrases={}).collect()}
    for i, (label, _) in enumerate(TEMPLATES):
        assert label in found[i] and label not in found[-1 - i], label


def test_notices_at_the_head_of_files(corpus):
    rows = [
        "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not distributed with this\n// file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Permission to use, copy, modify, and distribute this software for any purpose without fee is hereby granted",
        "# Distributed under the Boost Software License, Version 1.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0",
        "To the extent possible under law, Some One has waived all copyright and related or neighboring rights to This Page.",
    ]
    found = {r["doc_id"]: r["labels"] for r in find_licenses(corpus(list(enumerate(rows)))).collect()}
    assert found == {0: "mpl", 1: "", 2: "boost", 3: "epl", 4: "cc0"}


def test_licenses_in_texts(corpus, odd_corpus):
    rows = [
        (1, "x general public license. All rights reserved, all RIGHTS\nreserved"),
        (2, "This work is licensed under the GNU General Public License, version 3. Bye."),
        (3, "Released under the MIT License"),
        (4, "the MIT was released; under License"),
        (5, "licensed under CC BY-NC 4.0 cc-by"),
    ]
    found = {r["doc_id"]: r for r in find_licenses(corpus(rows)).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["labels"]) == (3, 1, 7, "gpl,reserved")
    assert (found[2]["base_labels"], found[2]["labels"]) == ("gpl", "gpl")
    assert found[2]["score"] == pytest.approx(12 / 13)
    assert (found[3]["base_labels"], found[3]["labels"], found[3]["first_word"]) == ("", "mit", None)
    assert found[4]["labels"] == ""
    assert (found[5]["n_base"], found[5]["labels"]) == (2, "cc-by,cc-by-nc")
    odd = {r["doc_id"]: r["n_words"] for r in find_licenses(odd_corpus).collect()}
    assert odd == {1: 7, 2: 0, 3: 0, 4: 0, 5: 12000, 6: 1, 7: 5, 8: 1, 9: 1}
    assert find_licenses(corpus([])).count() == 0


def test_long_and_repeated_documents_teach_a_bounded_number_of_lines(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(LL, "fit_field", lambda features, labels: seen.append((len(features), labels.tolist())))
    long = "\n".join(f"line {i}" for i in range(5000))
    docs = spark.createDataFrame([(1, long), (2, "one\n\ntwo"), (2, "one\n\ntwo"), (2, None), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "doc_id long, quality int")
    LL.train(docs, labels, most_lines=100)
    assert [(n, sum(y)) for n, y in seen] == [(102, 100)]
