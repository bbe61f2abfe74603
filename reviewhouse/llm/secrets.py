"""Finding credentials in texts, by plain patterns and by learned formats.

The plain patterns find assignments, access keys and long hexadecimal strings.
What they find is labelled by kind and serves as examples: for each kind the
examples form a prefix tree, whose states are merged where the symbols that
follow them are statistically alike, which leaves a small probabilistic
automaton of the format.  Another one is learned from ordinary long words.
Every other candidate in a text is then scored by all automata and reported as
``format`` if a credential's format explains it far better than ordinary words
do.

A null or empty text has no spans; every row gives one row.  A corpus without
credentials teaches no format, and only the patterns are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewhouse.llm import text as T
from reviewhouse.llm.spans import Finder, Span, bounded_sample, find

KINDS = ("assign", "access", "hex")
ORDER = {k: i for i, k in enumerate((*KINDS, "format"))}
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
TOKEN = T.byte_set(ALPHABET)
LEAST_LENGTH = 12

#: Symbols of the automata: digits, a to f, other small letters, capitals, each other mark, the end.
SYMBOL = np.zeros(256, dtype=np.uint8)
SYMBOL[97:103], SYMBOL[103:123], SYMBOL[65:91] = 1, 2, 3
SYMBOL[list(b"+/_.=-")] = range(4, 10)
END, N_SYMBOLS = 10, 11

#: Most examples per kind to learn from, and the longest ones taken.
EXAMPLES, LONGEST_EXAMPLE = 2000, 200
#: States with fewer arrivals than this are too rare to tell apart.
RARE = 30
#: Confidence of the test that tells states apart.
ALPHA = 0.01
#: A format must explain a candidate so many times better than ordinary words (natural logarithm).
MARGIN = 12.0


class Automaton(NamedTuple):
    """Next state and log probability by state and symbol."""

    next: np.ndarray
    log_p: np.ndarray

    def score(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Log likelihood of each run of bytes, all runs one symbol at a time."""
        state = np.zeros(len(start), np.int64)
        out = np.zeros(len(start))
        active = np.arange(len(start))
        step = 0
        while len(active := active[start[active] + step < end[active]]):
            symbol = SYMBOL[data[start[active] + step]]
            out[active] += self.log_p[state[active], symbol]
            state[active] = self.next[state[active], symbol]
            step += 1
        return out + self.log_p[state, END]


def learn_automaton(examples: list[bytes]) -> Automaton:
    """Merges compatible states of the examples' prefix tree, from the root on."""
    children: list[dict[int, int]] = [{}]
    counts = [np.zeros(N_SYMBOLS)]
    for example in examples:
        at = 0
        for symbol in SYMBOL[list(example)].tolist():
            counts[at][symbol] += 1
            if symbol not in children[at]:
                children[at][symbol] = len(children)
                children.append({})
                counts.append(np.zeros(N_SYMBOLS))
            at = children[at][symbol]
        counts[at][END] += 1

    def alike(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = counts[a].sum(), counts[b].sum()
            if min(n, m) < RARE:
                continue
            if (np.abs(counts[a] / n - counts[b] / m) > np.sqrt(0.5 * np.log(2 / ALPHA)) * (n**-0.5 + m**-0.5)).any():
                return False
            pairs += [(x, children[b][s]) for s, x in children[a].items() if s in children[b]]
        return True

    def fold(a: int, b: int) -> None:
        """Adds the tree below ``b`` to ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            counts[a] += counts[b]
            for symbol, below in children[b].items():
                if symbol in children[a]:
                    pairs.append((children[a][symbol], below))
                else:
                    children[a][symbol] = below

    settled, order = {0}, [0]
    while edges := [(s, symbol, x) for s in order for symbol, x in children[s].items() if x not in settled]:
        parent, symbol, state = max(edges, key=lambda e: counts[e[2]].sum())
        match = next((s for s in order if alike(s, state)), None)
        if match is not None:
            children[parent][symbol] = match
            fold(match, state)
        else:
            settled.add(state)
            order.append(state)

    index = {s: i for i, s in enumerate(order)}
    rest = len(order)  # where symbols lead that were never seen at a state
    follow = np.full((rest + 1, N_SYMBOLS), rest)
    seen = np.zeros((rest + 1, N_SYMBOLS))
    for s, i in index.items():
        seen[i] = counts[s]
        for symbol, x in children[s].items():
            follow[i, symbol] = index[x]
    seen += 0.05
    return Automaton(follow, np.log(seen / seen.sum(axis=1, keepdims=True)))


def typical_score(automaton: Automaton, examples: list[bytes]) -> float:
    """What all but one in a hundred of the format's own examples reach per symbol."""
    end = np.cumsum([len(x) for x in examples])
    start = np.append(0, end[:-1])
    return float(np.quantile(automaton.score(np.frombuffer(b"".join(examples), np.uint8), start, end) / (end - start), 0.01))


def plain_spans(text: str) -> Iterator[tuple[Span, str]]:
    """Spans of the plain patterns with the credential in each."""
    if "=" in text or ":" in text:
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= LEAST_LENGTH:
                yield Span("assign", *m.span()), m[2]
    for m in ACCESS.finditer(text):
        yield Span("access", *m.span()), m[0]
    for m in HEX.finditer(text):
        yield Span("hex", *m.span()), m[0]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct credentials of each block, and its ordinary words (kind ``word``)."""
    for block in T.blocks(batches):
        found = {(s.kind, value) for text in block.column("text").to_pylist() if text for s, value in plain_spans(text) if len(value) <= LONGEST_EXAMPLE}
        data, at = T.text_bytes(block.column("text"))
        start, end = T.runs(TOKEN[data], at)
        long = (end - start >= LEAST_LENGTH) & (end - start <= LONGEST_EXAMPLE)
        words = {data[a:b].tobytes().decode() for a, b in zip(start[long], end[long])}
        secret = {value for _, value in found}
        found |= {("word", w) for w in words if not any(x in w for x in secret)}
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())], ["kind", "value"])


Formats = dict[str, tuple[Automaton, list[bytes]]]


def learn(docs: DataFrame, examples: int = EXAMPLES) -> Formats:
    """An automaton for each kind of credential and for ordinary words, from a bounded sample of each, with that sample."""
    rows = bounded_sample(docs.select("text").mapInArrow(_examples, "kind string, value string"), examples)
    samples = {kind: [r.value.encode() for r in rows if r.kind == kind] for kind in {r.kind for r in rows}}
    return {kind: (learn_automaton(sample), sample) for kind, sample in samples.items()}


def finder(automata: Formats) -> Finder:
    formats = [(a, typical_score(a, examples)) for k, (a, examples) in automata.items() if k != "word"]

    def run(texts: pa.Array) -> Iterator[tuple[list[Span], list[Span]]]:
        data, at = T.text_bytes(texts)
        start, end = T.runs(TOKEN[data], at)
        long = end - start >= LEAST_LENGTH
        start, end = start[long], end[long]
        if formats and "word" in automata:
            scores = [(a.score(data, start, end), least) for a, least in formats]
            best = np.max([np.where(s >= least * (end - start), s, -np.inf) for s, least in scores], axis=0)
            words = np.maximum(*(automata["word"][0].score(x, start, end) for x in (data, T.LOWER[data])))  # a word may be in capitals
            like = best > words + MARGIN
            start, end = start[like], end[like]
        else:
            start, end = start[:0], end[:0]
        char = T.char_positions(data)
        first = np.searchsorted(start, at)
        for i, text in enumerate(texts.to_pylist()):
            base = [s for s, _ in plain_spans(text or "")]
            own = slice(first[i], first[i + 1])
            more = [Span("format", int(a), int(b)) for a, b in zip(char[start[own]] - char[at[i]], char[end[own]] - char[at[i]])]
            yield base, base + [s for s in more if not any(b.start < s.end and s.start < b.end for b in base)]

    return run


def find_secrets(docs: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Counts, checksum and list of the spans in each document."""
    return find(docs, finder(learn(docs, examples)), KINDS, lambda s: (s.start, ORDER[s.kind]))
