"""Packing: limits that bind by themselves, and many short texts, all made up for the test."""

from __future__ import annotations

import os
import time
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from reviewhouse.llm import packing


def test_each_limit_binds_by_itself(spark):
    """Long texts without loss fill up tokens, long ones with loss fill up loss-bearing tokens, short ones segments."""
    texts = [("plain", "word " * 70, 30), ("learned", "word " * 70, 30), ("short", "a", 60)]
    rows = [(i, text, kind) for i, (kind, text) in enumerate((k, t) for k, t, n in texts for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string").coalesce(1)
    limits = packing.Limits(64, 3, 40)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(docs, tokenizer, limits, bears_loss=F.col("kind") == "learned", with_ids=False).collect()
    kind_of = {i: kind for i, _, kind in rows}
    used = defaultdict(lambda: np.zeros(3, int))
    for p in pieces:
        used[p.sequence_id] += (p.length, 1, p.length * (kind_of[p.doc_id] == "learned"))
    used = np.array(list(used.values()))
    assert (used <= limits).all()
    full = used == limits
    assert all((full[:, k] & (full.sum(axis=1) == 1)).any() for k in range(3))
    done = defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == done[p.doc_id]
        done[p.doc_id] += p.length
    assert all(done[p.doc_id] == p.doc_tokens for p in pieces) and len(done) == len(rows)


def test_many_short_examples_take_seconds():
    packer = packing.Packer(packing.Limits(), 0)
    began = time.monotonic()
    for i in range(100_000):
        packer.add(packing.Example(i, np.full(4 + i % 5, 7), 0, 4 + i % 5, True))
    packer.fill()
    packer.fill(last=True)
    assert time.monotonic() - began < 60 and len(packer.out) >= 100_000
    assert sum(row[2] for row in packer.out) == sum(4 + i % 5 for i in range(100_000))
