"""Language identification by rank-order profiles of character n-grams.

A text's profile is its ``RANKS`` most frequent runs of one to three letters, a word's
start and end counting as letters, in falling order of frequency.  A language's profile is
made in the same way from all of its training documents.  A document gets the language whose
profile is least out of place: each n-gram adds the difference of its two ranks, or ``RANKS``
where the language's profile lacks it.

N-grams of the training documents are summed within each block before Spark sums them over the
corpus; only the profiles, ``RANKS`` rows for each language, go to every task.

The score is 1 less the mean distance as a share of ``RANKS``.  A text that is null or has no letter
is ``und`` with score 0, as is every text if no training document has a language and a letter.
Equal distances go to the language that sorts first, equal frequencies to the n-gram with the lower
code points.  Documents without a language aren't trained on.  Every row gives one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm import text as T

RANKS = 300
#: One document in so many is held out from training.
FOLDS = 5
UNKNOWN = "und"
#: Stands for the start and end of a word; just above all code points.
EDGE = 0x110000
#: Counts kept at once, over as many documents as fit.
CELLS = 1 << 24


@lru_cache(1)
def letters() -> np.ndarray:
    """For each code point: its lower-case form if it's a letter, else 0."""
    out = np.zeros(EDGE, np.int64)
    for code in range(EDGE):
        char = chr(code)
        if char.isalpha():
            small = char.lower()
            out[code] = ord(small) if len(small) == 1 else code
    return out


@lru_cache(1)
def letter_values() -> np.ndarray:
    """A random 64-bit value for each code point, for hashes of words."""
    return T.mix(np.arange(1, EDGE + 1, dtype=np.uint64))


class Grams(NamedTuple):
    """How often each distinct n-gram (``codes``, 21 bits a letter) occurs in each group: parallel arrays."""

    codes: np.ndarray
    group: np.ndarray
    gram: np.ndarray
    count: np.ndarray


def _word_grams(chars: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams of each word, and where each word's begin, with the total last."""
    size = end - start + 2
    first = T.sums(size)
    padded = np.full(first[-1], EDGE, np.int64)
    inner = np.ones(len(padded), bool)
    inner[first[:-1]] = inner[first[1:] - 1] = False
    padded[inner] = chars[np.repeat(start - T.sums(end - start)[:-1], end - start) + np.arange((end - start).sum())]
    # At each letter: the letter, the pair that begins before it and the triple around it; and at each end, the last pair.
    at = np.flatnonzero(inner)
    last = first[1:] - 1
    pair = (padded[:-1] << 21) | padded[1:]
    n = end - start
    begin = T.sums(3 * n + 1)
    place = np.arange(len(at)) + np.repeat(begin[:-1] - T.sums(n)[:-1], n)
    codes = np.empty(begin[-1], np.int64)
    codes[place] = padded[at]
    codes[place + np.repeat(n, n)] = pair[at - 1]
    codes[place + np.repeat(2 * n, n)] = (pair[at - 1] << 21) | padded[at + 1]
    codes[begin[1:] - 1] = pair[last - 1]
    return codes, begin


def _distinct(codes: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams in order, and the place of each n-gram among them.

    Where the letters are few, n-grams are numbered by their letters' numbers, so that nothing is sorted.
    """
    used = np.zeros(EDGE + 1, bool)
    used[chars] = used[[0, EDGE]] = True
    number = T.sums(used)[:-1]
    n = int(used.sum())
    if n**3 > CELLS:
        return np.unique(codes, return_inverse=True)
    mask = (1 << 21) - 1
    small = (number[codes >> 42] * n + number[(codes >> 21) & mask]) * n + number[codes & mask]
    seen = np.zeros(n**3, bool)
    seen[small] = True
    found, letter = np.flatnonzero(seen), np.flatnonzero(used)
    place = np.zeros(n**3, np.int64)
    place[found] = np.arange(len(found))
    return (letter[found // n**2] << 42) | (letter[found // n % n] << 21) | letter[found % n], place[small]


def count_grams(texts: pa.Array, group: np.ndarray | None = None) -> Iterator[tuple[int, Grams]]:
    """N-gram counts of each text, or of each group of texts, in batches; with the number of the first group.

    The n-grams are looked up once for each distinct word.
    """
    texts = texts.fill_null("")
    chars = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    at = T.sums(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
    chars = letters()[chars]
    start, end = T.runs(chars > 0, at)
    if not len(start):
        return
    owner = np.searchsorted(at, start, side="right") - 1
    if group is not None:
        owner = group[owner]
    hashes = T.span_hashes(T.prefix_sums(letter_values()[chars]), start, end)
    _, example, word = np.unique(hashes, return_index=True, return_inverse=True)
    codes, first = _word_grams(chars, start[example], end[example])
    codes, gram = _distinct(codes, chars)
    step, groups = max(1, CELLS // len(codes)), int(owner.max()) + 1
    for low in range(0, groups, step):
        here = (owner >= low) & (owner < low + step) if step < groups else slice(None)
        pairs, times = np.unique((owner[here] - low) * len(example) + word[here], return_counts=True)
        which = pairs % len(example)
        size = first[which + 1] - first[which]
        place = np.repeat(first[which] - T.sums(size)[:-1], size) + np.arange(size.sum())
        cell = np.repeat(pairs // len(example) * len(codes), size) + gram[place]
        counts = np.bincount(cell, np.repeat(times, size)) if len(cell) else np.zeros(0)
        found = np.flatnonzero(counts)
        yield low, Grams(codes, found // len(codes), found % len(codes), counts[found].astype(np.int64))


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in T.blocks(batches):
        langs = block.column("lang").dictionary_encode()
        for low, grams in count_grams(block.column("text"), langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)):
            names = langs.dictionary.take(pa.array(low + grams.group))
            yield pa.RecordBatch.from_arrays([names, pa.array(grams.codes[grams.gram]), pa.array(grams.count)], ["lang", "gram", "count"])


def profiles(labelled: DataFrame) -> DataFrame:
    """``lang, gram, place``: the most frequent n-grams of each language, counted from 0, over all rows."""
    counts = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").mapInArrow(
        _language_counts, "lang string, gram long, count long"
    )
    falling = Window.partitionBy("lang").orderBy(F.col("count").desc(), "gram")
    total = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    return total.withColumn("place", F.row_number().over(falling) - 1).where(F.col("place") < RANKS).select("lang", "gram", "place")


class Profiles(NamedTuple):
    langs: list[str]
    #: Sorted n-grams of all profiles, and the rank of each in each language.
    codes: np.ndarray
    ranks: np.ndarray


def gathered(rows: pa.Table) -> Profiles:
    langs, lang = np.unique(np.array(rows.column("lang").to_pylist(), dtype=object), return_inverse=True)
    codes, gram = np.unique(rows.column("gram").to_numpy(), return_inverse=True)
    ranks = np.full((len(codes), len(langs)), RANKS, np.int64)
    ranks[gram, lang] = rows.column("place").to_numpy()
    return Profiles(langs.tolist(), codes, ranks)


def distances(known: Profiles, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How far each text's profile is out of place with each language's, and its number of ranks."""
    far, size = np.zeros((len(texts), len(known.langs)), np.int64), np.zeros(len(texts), np.int64)
    for low, grams in count_grams(texts):
        if not len(grams.count):
            continue
        most, n = int(grams.count.max()) + 1, len(grams.codes)
        falling = np.sort((grams.group * most + most - 1 - grams.count) * n + grams.gram)
        group = falling // (n * most)
        place = np.arange(len(group)) - np.searchsorted(group, group)
        top = place < RANKS
        group, gram, place = group[top] + low, grams.codes[falling[top] % n], place[top]
        at = np.minimum(np.searchsorted(known.codes, gram), len(known.codes) - 1)
        known_here = known.codes[at] == gram
        size += np.bincount(group, minlength=len(texts))
        for k in range(len(known.langs)):
            rank = np.where(known_here, known.ranks[at, k], RANKS)
            apart = np.where(rank < RANKS, np.abs(rank - place), RANKS)
            far[:, k] += np.bincount(group, apart, minlength=len(texts)).astype(np.int64)
    return far, size


def predict(docs: DataFrame, known: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, the named columns, ``lang_pred`` and ``score`` of every text, by the given ``profiles``."""
    table = gathered(known.toArrow())  # RANKS rows a language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches):
            n = block.num_rows
            pred, score = np.full(n, UNKNOWN, dtype=object), np.zeros(n)
            if table.langs:
                far, size = distances(table, block.column("text"))
                best, some = far.argmin(axis=1), size > 0
                pred[some] = np.array(table.langs, dtype=object)[best[some]]
                score[some] = 1 - far[some, best[some]] / (size[some] * RANKS)
            kept = [block.column(c) for c in ("doc_id", *columns)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(pred, pa.string()), pa.array(score)], ["doc_id", *columns, "lang_pred", "score"])

    plain = docs.select("doc_id", *columns)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    return docs.select("doc_id", *columns, "text").mapInArrow(run, f"{fields}, lang_pred string, score double")


def held_out() -> Column:
    """Marks the documents kept from training, by the CRC-32 of their ids as text (null: empty text)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS == 0


def identify(docs: DataFrame) -> DataFrame:
    """Predicts the language of every document from the others: ``doc_id, held_out, lang_pred, score``."""
    marked = docs.select("doc_id", "lang", "text", held_out().alias("held_out"))
    return predict(marked, profiles(marked.where(~F.col("held_out"))), "held_out")
