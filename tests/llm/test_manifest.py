"""The Merkle manifest against a tree built in plain Python, on rows made up for the test."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from reviewhouse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, path string, leaf string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def siblings(tree: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    out = []
    for level in tree[:-1]:
        start = at // 8 * 8
        out.append((level[start:at], level[at + 1 : start + 8]))
        at //= 8
    return out


def brute_force(rows: list[tuple]) -> list[tuple]:
    order = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))) for x in order]
    trees = [levels([leaf(r, r[4]) for r in group]) for group in groups]
    top = levels([tree[-1][0] for tree in trees])
    out = []
    for k, group in enumerate(groups):
        for i, row in enumerate(group):
            text = row[4]
            if text is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            path = siblings(trees[k], i) + siblings(top, k)
            node = leaf(row, text)
            for before, after in path:
                node = digest(*before, node, *after)
            proof = digest(*(x for before, after in path for x in before + after))
            out.append((row[0], leaf(row, row[4]), trees[k][-1][0], top[-1][0], proof, node, node == top[-1][0]))
    return sorted(out, key=str)


def table(sizes: dict[str | None, int]) -> list[tuple]:
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 1
            text = [None, "", f"Text É {n}", "no capitals", "LONG " * 2000][n % 5]
            rows.append((n * 7 % 1009, None if n % 4 == 0 else "web", lang, None if n % 6 == 0 else n, text, "t", "p", "l"))
    return rows


@pytest.mark.parametrize("sizes", [
    {"en": 75, "fr": 9, None: 8, "de": 1, "": 3}, {"en": 1}, {"en": 65}, {f"l{i}": 1 + i % 3 for i in range(11)},
], ids=["several", "one document", "one language", "many languages"])
def test_equals_plain_tree(spark, sizes):
    rows = table(sizes)
    if len(sizes) == 5:
        rows += [rows[0], rows[1], (None, None, None, None, None, "t", "p", "l")]
    found = [tuple(r) for r in manifest.audit(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == brute_force(rows)


def test_no_documents(spark):
    assert manifest.audit(spark.createDataFrame([], SCHEMA)).count() == 0
