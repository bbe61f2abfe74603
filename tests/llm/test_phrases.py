"""Phrase mining against plain counting, on rows made up for the test."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from reviewhouse.llm import phrases

SCHEMA = "doc_id long, text string, lang string, rank string, words string, n string"


def brute_force(rows: list[tuple], top: int) -> list[tuple]:
    seen, total = collections.defaultdict(collections.Counter), collections.Counter()
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(small)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            seen[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in seen.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        covered = {
            p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= 80 * f[p[i : i + k]]
        }
        ranked = []
        for p, a in frequent.items():
            if p not in covered:
                cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                worth, _, left, right = min(cuts)
                ranked.append((-worth, -a, " ".join(p).encode(), left, right))
        for place, (worth, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, place, p.decode(), -a, left, right, total[lang], -worth))
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    own = random.Random(3)
    common = ["New York", "in spite of", "the", "of", "é à", "la la la la la", "one two three four five", "x\ty", "end.Start", "a,b"]
    texts = [" ".join(own.choices(common, [1, 1, 9, 9, 1, 1, 1, 1, 1, 1], k=60)) for _ in range(40)]
    rows = [(i, t, own.choice(["en", "en", "fr", None])) for i, t in enumerate(texts)]
    odd = [(40, None, "en"), (41, "", "fr"), (42, " \n\t", None), (43, "word", "de"), (None, "the of " * 3000, "en"), (0, *rows[0][1:])]
    return [(*r, "r", "w", "n") for r in rows + odd]


def test_equals_plain_counting(spark, rows):
    found = sorted(tuple(r) for r in phrases.collocations(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == brute_force(rows, 2000) and len(found) > 20
    assert {r[0] for r in found} == {"en", "fr", "und"}


def test_many_small_tries_and_ties_at_the_last_rank(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "MOST_PHRASES", 7)
    monkeypatch.setattr(phrases, "TOP", 5)
    found = sorted(tuple(r) for r in phrases.collocations(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == brute_force(rows, 5)


def test_no_rows_and_no_frequent_phrase(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, "just a few words", "en", "", "", "")], SCHEMA)).count() == 0


def test_trie_finds_exactly_its_phrases():
    rng = np.random.default_rng(1)
    words = rng.integers(-(1 << 62), 1 << 62, 700)
    known = np.unique(words[rng.integers(0, 600, (5000, 3)) ** 2 % 700], axis=0)
    trie = phrases.make_trie(known)
    tokens = np.append(rng.integers(0, 701, 50_000), np.zeros(3, np.int64))
    tokens[:15_000] = np.searchsorted(np.sort(words), known[rng.integers(0, len(known), 5000)]).ravel() + 1
    words = np.sort(words)
    at, phrase = phrases.find_phrases(trie, tokens, words, 3)
    index = {tuple(p): i for i, p in enumerate(known.tolist())}
    spelled = [0, *words.tolist()]
    expected = {i: index[t] for i in range(50_000) if (t := tuple(spelled[w] for w in tokens[i : i + 3])) in index}
    assert dict(zip(at.tolist(), phrase.tolist())) == expected and len(expected) >= 5000
