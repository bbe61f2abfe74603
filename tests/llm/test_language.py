"""Language identification against plain rank-order profiles, on rows made up for the test."""

from __future__ import annotations

import collections
import random
import re
import zlib

from reviewhouse.llm import language

SCHEMA = "doc_id long, text string, lang string, held_out string, score string"
SYLLABLES = {"aa": ["ka", "lo", "mi", "nu"], "bb": ["ers", "ün", "gef", "tz"], "cc": ["при", "вет", "да"], "dd": ["言語", "文", "字"]}


def rows() -> list[tuple]:
    own = random.Random(5)
    out = []
    for i in range(160):
        lang = own.choice(sorted(SYLLABLES))
        words = ["".join(own.choices(SYLLABLES[lang], k=own.randint(1, 4))) for _ in range(own.randint(3, 60))]
        out.append((i, " ".join(words).title() + ", 12!", None if i % 20 == 19 else lang))
    odd = [(200, None, "aa"), (201, "", "aa"), (202, "12 34 !?", "bb"), (203, "Kalo " * 40_000, "aa"), (None, "kalo mi", "aa"), (3, *out[3][1:])]
    return [(*r, "h", "s") for r in out + odd]


def profile(texts: list[str]) -> dict[tuple, int]:
    counts = collections.Counter()
    for text in texts:
        for word in re.findall(r"[^\W\d_]+", text):
            w = (language.EDGE, *(ord(c.lower()) for c in word), language.EDGE)
            counts.update((0, 0, c) for c in w[1:-1])
            counts.update((0, *p) for p in zip(w, w[1:]))
            counts.update(zip(w, w[1:], w[2:]))
    ranked = sorted(counts, key=lambda g: (-counts[g], g))[: language.RANKS]
    return {g: i for i, g in enumerate(ranked)}


def test_equals_plain_profiles(spark):
    data = rows()
    held = {i: zlib.crc32(str("" if i is None else i).encode()) % 5 == 0 for i, *_ in data}
    known = {x: profile([t for i, t, lang, *_ in data if lang == x and t and not held[i]]) for x in SYLLABLES}
    expected = []
    for i, text, *_ in data:
        own = profile([text or ""])
        apart = {x: sum(abs(ranks[g] - n) if g in ranks else language.RANKS for g, n in own.items()) for x, ranks in known.items()}
        best = min(apart, key=lambda x: (apart[x], x))
        score = 1 - apart[best] / (len(own) * language.RANKS) if own else 0.0
        expected.append((i, held[i], best if own else "und", round(score, 9)))
    found = language.identify(spark.createDataFrame(data, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.held_out, r.lang_pred, round(r.score, 9)) for r in found), key=str) == sorted(expected, key=str)
    truth = {i: lang for i, _, lang, *_ in data if i is not None and i < 200 and lang}
    unseen = [r.lang_pred == truth[r.doc_id] for r in found if r.held_out and r.doc_id in truth]
    assert len(unseen) > 20 and sum(unseen) / len(unseen) > 0.95


def test_nothing_to_learn_from(spark):
    assert language.identify(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = language.identify(spark.createDataFrame([(1, "some text", None, "", "")], SCHEMA)).collect()
    assert [(r.lang_pred, r.score) for r in alone] == [("und", 0.0)]
