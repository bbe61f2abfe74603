"""Personal data found by plain patterns: equal to the patterns as written, and quick on any text.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
import time
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from reviewhouse.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected(text: str) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]
            if right():
                out.append((kind, *m.span()))
    return out


def random_text(own: random.Random) -> str:
    parts = ["a@b.c", "@", ".", "x_y", "é", " ", "-", "+1", "(", ")", "10.0.0.255", "256.1", "4795326016703902", "007", "1", "5555", "\n", "a-b.c-d@e", ",", "%"]
    return "".join(own.choices(parts, k=own.randint(0, 30)))


def test_base_spans_equal_the_patterns(spark):
    own = random.Random(11)
    texts = [random_text(own) for _ in range(4000)]
    found = personal.find_personal(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = expected(texts[row.doc_id])
        assert row.base_sha256 == sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest(), texts[row.doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in PATTERNS]
        assert {f"{k}:{a}:{b}" for k, a, b in spans} <= set(row.spans.split(","))


@pytest.mark.parametrize("text", [
    "0" * 5000 + "1.2.3.4", "1" * 1_000_000, "a" * 1_000_000 + "@", "a@" * 300_000, "1." * 300_000, "+1 " * 200_000, "1 2-3 " * 100_000, "+1" + " (" * 300_000,
], ids=["zeros", "digits", "letters", "signs", "dots", "plus", "short numbers", "brackets"])
def test_long_runs_take_seconds(text):
    began = time.monotonic()
    list(personal.finder(np.ones((4, personal.N_FEATURES)))(pa.array([text])))
    assert time.monotonic() - began < 60


def test_address_after_many_zeros():
    (base, _), = personal.finder(np.zeros((4, personal.N_FEATURES)))(pa.array(["0" * 5000 + "1.2.3.4"]))
    assert base == [personal.Span("ip", 0, 5007)]
