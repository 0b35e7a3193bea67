"""The jobs over a whole corpus folder against plain Python. All texts are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from odd_rows import ODD
from xxhash import xxh64_intdigest

from chainsignals.llm import interleaving, language_codes, license_templates, line_labels, mixing, simhash, winnowing

BLANK_WORDS, PLAIN_WORDS = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A corpus folder with documents, benchmark items and labels, and its documents as (doc_id, text, lang, source)."""
    rng = random.Random(12)
    sounds = {"en": "the and ing tion of th er", "de": "der und ung sch ein ich ß"}

    def line(lang, count):
        return " ".join("".join(rng.choices(sounds[lang].split(), k=rng.randint(1, 3))) for _ in range(count))

    items = [(i, line("en", n)) for i, n in enumerate([2, 13, 20, 40])] + [(9, None), (10, ""), (11, "x")]
    docs = []
    for i in range(20, 220):
        lang = rng.choice(["en", "de"])
        lines = [line(lang, rng.randint(1, 30)) for _ in range(rng.randint(1, 5))]
        if i % 4 == 0:
            lines += [lines[0], rng.choice(["CC BY 4.0", "the General  Public\nLicense", "ALL rights-reserved. # * $", items[i % 3 + 1][1]])]
        docs.append((i, "\n".join(lines), lang if i % 9 else None, rng.choice("aaab")))
    docs += [(300 + i, docs[i][1] + " more", "en", "b") for i in range(20)]
    docs += [r for r in ODD if r[0] != 7] + [(7, "same text in two rows", "en", "a")]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(i, i % 2, 0) for i in range(20, 200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, docs, items


def rows_by_id(frame, docs):
    rows = {r["doc_id"]: r for r in frame.collect()}
    assert sorted(rows) == sorted(d[0] for d in docs)
    return rows


def test_base_counts_of_texts(spark, folder):
    root, docs, _ = folder
    rows = rows_by_id(line_labels.quality_by_lines(spark, root), docs)
    for i, text, *_ in docs:
        words = BLANK_WORDS.findall(text or "")
        lines = [x for x in (text or "").split("\n") if BLANK_WORDS.search(x)]
        windows = {}
        for at in range(len(words) - 4):
            windows.setdefault(tuple(words[at : at + 5]), []).append(at)
        repeated = {at + k for places in windows.values() if len(places) > 1 for at in places for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed)
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == want, i
        assert not (failed and r["kept"])


def test_languages_are_judged_on_documents_not_learned_from(spark, folder):
    root, docs, _ = folder
    rows = rows_by_id(language_codes.language_of_documents(spark, root), docs)
    right = []
    for i, text, lang, _ in docs:
        assert rows[i]["held_out"] == (crc32(str(i).encode()) % 4 == 2)
        assert (rows[i]["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", text or ""))
        if rows[i]["held_out"] and lang and 20 <= i < 220:
            right.append(rows[i]["lang_pred"] == lang)
    assert len(right) > 20 and sum(right) >= 0.9 * len(right)


def test_license_phrases(spark, folder):
    root, docs, _ = folder
    rows = rows_by_id(license_templates.licenses_of_documents(spark, root), docs)
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for i, text, *_ in docs:
        words = PLAIN_WORDS.findall((text or "").translate(LOWER))
        places = [(at, label) for p, label in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        labels = ",".join(sorted({label for _, label in places}))
        starts = [at for at, _ in places] or [None]
        r = rows[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(words), len(places), min(starts), max(starts)), i
        assert r["base_labels"] == labels and set(labels.split(",")) - {""} <= set(r["labels"].split(","))


def test_fingerprints_and_groups(spark, folder):
    root, docs, _ = folder
    rows = rows_by_id(simhash.simhash_groups(spark, root), docs)
    prints = {}
    for i, text, *_ in docs:
        words = BLANK_WORDS.findall((text or "").translate(LOWER))
        runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxh64_intdigest(r.encode(), 42) for r in runs], np.uint64)
        bits = [2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(runs) for b in range(64)]
        prints[i] = sum(1 << b for b, one in enumerate(bits) if one)
        assert rows[i]["fingerprint"] == f"{prints[i]:016x}", i
    group = {i: i for i in prints}
    for _ in range(9):
        group = {i: min(group[k] for k in prints if (prints[i] ^ prints[k]).bit_count() <= 2) for i in prints}
    assert {i: r["component_id"] for i, r in rows.items()} == group and len(set(group.values())) < len(group)


def test_overlap_with_benchmark(spark, folder):
    root, docs, items = folder
    rows = rows_by_id(winnowing.benchmark_overlap(spark, root), docs)
    words_of = lambda text: PLAIN_WORDS.findall((text or "").translate(LOWER))
    for i, text, *_ in docs:
        words, hit, found = words_of(text), set(), set()
        for item, body in items:
            asked = words_of(body)
            n = min(13, len(asked))
            windows = {tuple(asked[k : k + n]) for k in range(len(asked) - n + 1)} if n else set()
            places = [at for at in range(len(words) - n + 1) if tuple(words[at : at + n]) in windows] if windows else []
            hit |= {at + k for at in places for k in range(n)}
            found |= {str(item)} if places else set()
        digest = sha256(",".join(sorted(found)).encode()).hexdigest()
        r = rows[i]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == (len(words), len(hit), len(found), digest), i
        assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_shards_and_mixture(spark, folder):
    root, docs, _ = folder
    rows = rows_by_id(interleaving.interleaved_shards(spark, root), docs)
    slots = {}
    for i, text, *_ in docs:
        r, data = rows[i], (text or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, crc32(data), "rows", None)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {r["doc_id"] for r in mixing.temperature_mixture(spark, root).collect()} <= set(rows)
