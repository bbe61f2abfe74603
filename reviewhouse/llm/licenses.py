"""Finding licence notices and texts in documents by patience alignment.

A template is compared with a stretch of the document word by word, without
case and punctuation.  Words that occur once in both are anchors; their longest
run in the same order in both divides the two texts, and each gap is aligned
the same way, where more words are unique.  The share of the template's words
that find a partner is its coverage.  Documents without enough of a template's
words are never aligned; in the others the stretches come from where the
template's own words would put its start.

A null or empty text has no licence; every row gives one row.  Of overlapping
finds the one with more words in common counts, then the more complete one,
then the shorter one, so a notice that follows on itself is found each time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewhouse.llm import text as T
from reviewhouse.llm.license_texts import TEMPLATES

MIN_COVERAGE = 0.85
SCHEMA = "doc_id long, n_licenses long, licenses string, coverage double, spans string"

#: Letters, digits and everything outside ASCII make up words; capitals become small.
WORD = T.LOWER.copy()
WORD[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


class Template(NamedTuple):
    name: str
    words: list[int]
    #: Where words stand that occur once.
    once: dict[int, int]


class Found(NamedTuple):
    name: str
    first: int
    last: int
    matched: int
    coverage: float


def align(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, rising in both texts."""
    out: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        i, j, k, m = gaps.pop()
        while i < j and k < m and a[i] == b[k]:
            out.append((i, k))
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            j, m = j - 1, m - 1
            out.append((j, m))
        in_a, in_b = Counter(a[i:j]), Counter(b[k:m])
        place = {w: p for p, w in enumerate(b[k:m], k) if in_b[w] == 1}
        anchors = rising([(p, place[w]) for p, w in enumerate(a[i:j], i) if in_a[w] == 1 and w in place])
        for x, y in anchors:
            out.append((x, y))
            gaps.append((i, x, k, y))
            i, k = x + 1, y + 1
        if anchors:
            gaps.append((i, j, k, m))
    return sorted(out)


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of the pairs, sorted by their first numbers, whose second numbers rise."""
    piles: list[int] = []
    tops: list[int] = []
    before: list[int] = []
    for n, (_, y) in enumerate(pairs):
        pile = bisect_left(piles, y)
        before.append(tops[pile - 1] if pile else -1)
        piles[pile : pile + 1], tops[pile : pile + 1] = [y], [n]
    out, n = [], tops[-1] if tops else -1
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]


def find(words: np.ndarray, template: Template, min_coverage: float) -> Iterator[Found]:
    """Where a document's words (numbers, -1 for words in no template) cover the template."""
    size = len(template.words)
    own = np.flatnonzero(np.isin(words, list(template.once)))
    starts = own - np.array([template.once[w] for w in words[own].tolist()], np.int64)
    order = np.argsort(starts, kind="stable")
    slack = 3 + size // 5
    for group in np.split(order, np.flatnonzero(np.diff(starts[order]) > slack) + 1):
        if len(group) < 2:
            continue
        windows = [(max(0, int(starts[group[0]]) - slack), int(starts[group[-1]]) + size + slack)]
        for first, last in windows + copies(words, np.sort(own[group]).tolist(), template):
            pairs = align(words[first:last].tolist(), template.words)
            if pairs and len(pairs) >= min_coverage * size:
                yield Found(template.name, first + pairs[0][0], first + pairs[-1][0], len(pairs), len(pairs) / size)


def copies(words: np.ndarray, own: list[int], template: Template) -> list[tuple[int, int]]:
    """Where a notice stands each time, without its neighbours: a new copy begins with a word that the last one has had.

    ``own`` has the positions of words that occur once in the template.
    """
    parts: list[list[int]] = [[]]
    seen: set[int] = set()
    for place, word in zip(own, words[own].tolist()):
        if word in seen:
            parts.append([])
            seen.clear()
        seen.add(word)
        parts[-1].append(place)
    ends = [0] + [p[-1] + 1 for p in parts]
    nexts = [p[0] for p in parts[1:]] + [len(words)]
    out = []
    for part, before, after in zip(parts, ends, nexts):
        first, last = (template.once[int(words[p])] for p in (part[0], part[-1]))
        out.append((max(before, part[0] - first), min(after, part[-1] + len(template.words) - last)))
    return out


@lru_cache(1)
def templates() -> tuple[np.ndarray, list[Template]]:
    """Hashes of all templates' words in rising order, and the templates with words numbered by them."""
    texts = pa.array([text for _, text in TEMPLATES])
    data, at = T.text_bytes(texts)
    words = T.find_words(WORD[data], at)
    vocabulary, numbers = np.unique(T.word_hashes(WORD[data], words), return_inverse=True)
    out = []
    for (name, _), a, b in zip(TEMPLATES, words.first, words.first[1:]):
        own = numbers[a:b].tolist()
        n = Counter(own)
        out.append(Template(name, own, {w: p for p, w in enumerate(own) if n[w] == 1}))
    return vocabulary, out


def _scan(min_coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = templates()
        for block in T.blocks(batches):
            data, at = T.text_bytes(block.column("text"))
            data_words = WORD[data]
            words = T.find_words(data_words, at)
            hashes = T.word_hashes(data_words, words)
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            numbers = np.where(vocabulary[place] == hashes, place, -1)
            n = len(at) - 1
            has = np.zeros((n, len(vocabulary)), dtype=bool)
            some = numbers >= 0
            has[np.repeat(np.arange(n), np.diff(words.first))[some], numbers[some]] = True

            found: list[list[Found]] = [[] for _ in range(n)]
            for template in known:
                different = list(set(template.words))
                missing = len(different) - has[:, different].sum(axis=1)
                for i in np.flatnonzero(missing <= (1 - min_coverage) * len(template.words)):
                    found[i] += find(numbers[words.first[i] : words.first[i + 1]], template, min_coverage)

            char = T.char_positions(data)
            rows = []
            for i, every in enumerate(found):
                kept: list[Found] = []
                for f in sorted(every, key=lambda f: (-f.matched, -f.coverage, f.last - f.first, f.first)):
                    if all(f.last < k.first or k.last < f.first for k in kept):
                        kept.append(f)
                kept.sort(key=lambda f: f.first)
                place = [(char[words.start[words.first[i] + f.first]] - char[at[i]], char[words.end[words.first[i] + f.last]] - char[at[i]]) for f in kept]
                spans = ",".join(f"{f.name}:{a}:{b}" for f, (a, b) in zip(kept, place))
                rows.append((len(kept), ",".join(sorted({f.name for f in kept})), max((f.coverage for f in kept), default=0.0), spans))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.float64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *columns], ["doc_id", "n_licenses", "licenses", "coverage", "spans"])

    return run


def find_licenses(docs: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Per document: how many notices or texts, of which licences, the best coverage, and where they stand (characters)."""
    return docs.select("doc_id", "text").mapInArrow(_scan(min_coverage), SCHEMA)
