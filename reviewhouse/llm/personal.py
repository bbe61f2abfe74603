"""Finding and masking personal data: e-mail addresses, IP addresses, card and phone numbers.

Plain patterns with their checks (digits, checksum, ranges) find what stands
alone.  Numbers that follow each other ("+1 (569) 555-6633 4795326016703902")
run together there and fail.  A semi-Markov conditional random field takes
those apart: it scores whole candidate spans, at most ``MOST_UNITS`` words
long, by features of the span, and dynamic programming chooses boundaries and
kinds together.  Its weights are learned from a bounded sample of number
groups that the plain patterns explain.  What the field calls a card, phone or
IP address must still pass that kind's check.

A null or empty text has no spans and is left as it is; every row gives one
row.  A corpus without personal data teaches nothing, and only the patterns
are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reviewhouse.llm import text as T
from reviewhouse.llm.rows import in_small_batches
from reviewhouse.llm.spans import Finder, Span, bounded_sample, find

KINDS = ("email", "ip", "card", "phone")
ORDER = {k: i for i, k in enumerate(KINDS)}

# A match never begins inside a run of digits: what fails at the run's start fails all along it.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
DIGITS = T.byte_set(b"0123456789")
NUMBER_CHARS = T.byte_set(b"0123456789 ().+-")
EMAIL_CHARS = T.byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-@")

#: Most words in one entity.
MOST_UNITS = 6
#: Number groups to learn from, and the longest ones taken.
EXAMPLES, LONGEST_EXAMPLE = 500, 120
LABELS = ("other", "ip", "card", "phone")
N_FEATURES = 16


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def valid(kind: str, value: str) -> bool:
    """Whether a match of a number pattern passes its check."""
    if kind == "ip":
        parts = [part.lstrip("0") for part in value.split(".")]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    digits = re.sub("[^0-9]", "", value)
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits)


def plain_emails(run: str) -> list[Span]:
    """Addresses in a run of their characters, each ``@`` looked at once: what stands before it is the name."""
    out, start, sign = [], 0, run.find("@")
    while sign >= 0:
        after = sign + 1
        if start < sign and (domain := DOMAIN.match(run, after)):
            out.append(Span("email", start, domain.end()))
            after = domain.end()
        start, sign = after, run.find("@", after)
    return out


def plain_numbers(text: str) -> list[Span]:
    return [Span(kind, *m.span()) for kind, pattern in NUMBERS.items() for m in pattern.finditer(text) if valid(kind, m[0])]


def features(value: str) -> np.ndarray:
    """What a candidate span looks like as a whole."""
    digits = sum(c.isdigit() for c in value)
    groups = re.findall("[0-9]+", value)
    longest = max(map(len, groups), default=0)
    return np.array([
        1, value[:1] == "+", "(" in value, value.count(".") == 3, value.count("-") == 1, value.count("-") > 1, " " in value,
        digits < 9, 9 <= digits <= 12, 13 <= digits <= 15, 16 <= digits <= 19, digits > 19, longest >= 13, longest <= 4, len(groups) >= 4, value.count("+") > 1,
    ], dtype=float)


def units(group: str) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(r"\S+", group)]


def segments(group: str, words: list[tuple[int, int]]) -> list[list[tuple[int, int, Span, np.ndarray]]]:
    """By last word: each candidate's first word, label, span and features."""
    out: list[list[tuple[int, int, Span, np.ndarray]]] = []
    digits = T.sums(np.array([sum(map(str.isdigit, group[a:b])) for a, b in words], np.int64)).tolist()
    for j in range(len(words)):
        start, end = words[j]
        out.append([(j, 0, Span("other", start, end), features(group[start:end]))])
        for i in range(max(0, j - MOST_UNITS + 1), j + 1):
            start = words[i][0]
            if not 9 <= digits[j + 1] - digits[i] <= 19 and "." not in group[start:end]:
                continue
            value = group[start:end].rstrip(" .-(")
            for label, kind in enumerate(LABELS):
                if label and NUMBERS[kind].fullmatch(value) and valid(kind, value):
                    out[-1].append((i, label, Span(kind, start, start + len(value)), features(value)))
    return out


def _forward(groups: list, weights: np.ndarray) -> np.ndarray:
    total = np.zeros(len(groups) + 1)
    for j, candidates in enumerate(groups):
        total[j + 1] = np.logaddexp.reduce([total[i] + weights[label] @ f for i, label, _, f in candidates])
    return total


def learn_weights(examples: list[str], rounds: int = 40, rate: float = 1.0) -> np.ndarray:
    """Weights by label and feature that make the plain patterns' reading of the examples most likely."""
    known = []
    for group in examples:
        words, spans = units(group), {(s.kind, s.start, s.end) for s in plain_numbers(group)}
        options = segments(group, words)
        covered = {i for _, a, b in spans for i, (c, d) in enumerate(words) if a < d and c < b}
        right = [(i, j) for j, own in enumerate(options) for i, label, s, _ in own if label and tuple(s) in spans]
        if len(right) == len(spans) and len(covered) == sum(j - i + 1 for i, j in right):  # no overlaps, nothing cut off
            known.append((options, spans, covered))
    weights = np.zeros((len(LABELS), N_FEATURES))
    for _ in range(rounds if known else 0):
        gradient = -0.01 * weights * len(known)
        for options, spans, covered in known:
            ahead = _forward(options, weights)
            back = np.full(len(options) + 1, -np.inf)
            back[-1] = 0
            for j in range(len(options) - 1, -1, -1):
                for i, label, span, f in options[j]:
                    score = weights[label] @ f + back[j + 1]
                    gradient[label] -= np.exp(ahead[i] + score - ahead[-1]) * f
                    back[i] = np.logaddexp(back[i], score)
                    if tuple(span) in spans or not label and j not in covered:
                        gradient[label] += f
        weights += rate * gradient / len(known)
    return weights


def decode(group: str, weights: np.ndarray) -> list[Span]:
    """The best division of a number group into entities and other words."""
    options = segments(group, units(group))
    best, chosen = np.zeros(len(options) + 1), []
    for j, candidates in enumerate(options):
        scores = [best[i] + weights[label] @ f for i, label, _, f in candidates]
        k = int(np.argmax(scores))
        best[j + 1] = scores[k]
        chosen.append(candidates[k])
    out, j = [], len(options)
    while j:
        i, label, span, _ = chosen[j - 1]
        if label:
            out.append(span)
        j = i
    return out[::-1]


def number_groups(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of digits and what may stand between them, none across documents; all matches of the number patterns lie within one."""
    start, end = T.runs(NUMBER_CHARS[data], at)
    digits = T.sums(DIGITS[data])
    some = digits[end] - digits[start] >= 4
    return start[some], end[some]


def whole_words(data: np.ndarray, at: np.ndarray, start: int, end: int) -> tuple[int, int]:
    """A group without the words at its ends that go on in other characters of its document."""
    doc = int(np.searchsorted(at, start, side="right"))
    edge = lambda i: i < at[doc - 1] or i >= at[doc] or T.SPACES[data[i]] or data[i] in b",;:!?\"'"
    text = data[start:end].tobytes()
    if not edge(start - 1) and text[:1] != b" ":
        start += text.find(b" ") if b" " in text else len(text)
    if start < end and not edge(end) and text[-1:] != b" ":
        end = max(start, end - (len(text) - 1 - text.rfind(b" ")) if b" " in text else start)
    return start, end


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in T.blocks(batches):
        data, at = T.text_bytes(block.column("text"))
        found = set()
        for a, b in zip(*number_groups(data, at)):
            a, b = whole_words(data, at, a, b)
            value = data[a:b].tobytes().decode().strip()
            if value and len(value) <= LONGEST_EXAMPLE:
                spans = plain_numbers(value)
                found.add(("+".join(sorted({s.kind for s in spans})) or "other", value))
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())], ["kind", "value"])


def learn(docs: DataFrame, examples: int = EXAMPLES) -> np.ndarray:
    """Weights of the random field, from at most ``examples`` number groups of each make-up."""
    rows = bounded_sample(docs.select("text").mapInArrow(_examples, "kind string, value string"), examples)
    return learn_weights([r.value for r in rows])


def finder(weights: np.ndarray) -> Finder:
    learned = bool(weights.any())

    def run(texts: pa.Array) -> Iterator[tuple[list[Span], list[Span]]]:
        data, at = T.text_bytes(texts)
        char = T.char_positions(data)
        base: list[list[Span]] = [[] for _ in texts]
        more: list[list[Span]] = [[] for _ in texts]

        def keep(to: list[list[Span]], spans: list[Span], start: int) -> None:
            doc = int(np.searchsorted(at, start, side="right")) - 1
            shift = int(char[start] - char[at[doc]])
            to[doc] += [Span(s.kind, s.start + shift, s.end + shift) for s in spans]

        start, end = T.runs(EMAIL_CHARS[data], at)
        signs = T.sums(data == 0x40)
        some = signs[end] > signs[start]
        for a, b in zip(start[some], end[some]):
            keep(base, plain_emails(data[a:b].tobytes().decode()), a)
        for a, b in zip(*number_groups(data, at)):
            keep(base, plain_numbers(data[a:b].tobytes().decode()), a)
            a, b = whole_words(data, at, a, b)
            if learned and b > a:
                keep(more, decode(data[a:b].tobytes().decode(), weights), a)
        for plain, other in zip(base, more):
            yield plain, plain + [s for s in other if not any(b.start < s.end and s.start < b.end for b in plain)]

    return run


def find_personal(docs: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Counts, checksum and list of the spans in each document."""
    return find(docs, finder(learn(docs, examples)), KINDS, lambda s: (ORDER[s.kind], s.start))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; of overlapping spans the first counts, with the others' rest."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done : span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join(out) + text[done:]


def mask(docs: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """The documents, in their own columns, with personal data replaced by its kind."""
    spans = finder(learn(in_small_batches(docs), examples))

    @F.arrow_udf(StringType())
    def without(texts: pa.Array) -> pa.Array:
        out = []
        for block in T.blocks([pa.RecordBatch.from_arrays([texts], ["text"])]):
            own = block.column("text")
            out += [text if text is None or not every else masked(text, every) for text, (_, every) in zip(own.to_pylist(), spans(own))]
        return pa.array(out, pa.string())

    return docs.withColumn("text", without("text"))
