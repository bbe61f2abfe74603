"""Collocations: phrases of two to four words that occur together more than their parts would suggest.

Texts are lower-cased and cut into pieces at punctuation and line ends, pieces into words at
spaces and tabs; everything is counted for each language by itself.  Phrases grow word by word.
A phrase can only be frequent if the phrase without its last word is, so each round

* puts the frequent phrases of one length into double-array tries of at most about
  ``MOST_PHRASES`` phrases each, one after the other, and broadcasts them;
* runs them over the encoded corpus: all positions of a block of text step through the trie
  together, and those that reach a phrase are counted by phrase;
* gathers the words that follow these positions: the next round's candidates, if frequent enough.  As a
  phrase without its first word must be frequent as well, most others are left out at once by a filter
  of fixed size, which may let some through but never misses one.

Spark sums the counts of all blocks.  A trie's size is bounded however large the corpus is; what
grows is the number of tries, each of which is a pass over the encoded text.

Words are known by 64-bit hashes of language and word until the report.  A null text is empty, a null
language is ``und``.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm import text as T
from reviewhouse.llm.rows import if_small, stored
from reviewhouse.sources.workspace import fresh_folder

LONGEST = 4
LEAST = 30
#: A phrase is dropped if a longer one with its words has this percentage of its occurrences.
COVERED = 80
TOP = 2000
#: Phrases in one trie.
MOST_PHRASES = 500_000
#: Words in an encoded block.  Larger blocks repeat fewer pairs of phrase and next word.
BLOCK_WORDS = 1_500_000
#: Keys that a task holds to sum their counts over its blocks.
HELD = 3_000_000
#: Bits of the filter of frequent phrases.
FILTER_BITS = 27
#: A phrase's number and so many bits of the next word's hash make one 64-bit key.
TAIL_BITS = 43

BREAKS = T.byte_set(b".,;:!?\n\v\f\r")
GAPS = BREAKS | T.byte_set(b" \t")
BLOCKS = "words array<long>, counts array<long>, groups array<long>, langs array<string>, names array<string>, tokens binary"


def _encode_text(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], list[str], np.ndarray]:
    """Distinct words of some texts with their counts, languages (as hash and name) and spellings; and all words by number, gaps as 0."""
    data, at = T.text_bytes(block.column("text"))
    data = T.LOWER[data]
    start, end = T.runs(~GAPS[data], at)
    if not len(start):
        return *np.zeros((3, 0), np.int64), [], [], np.zeros(0, np.int32)
    langs = block.column("lang").dictionary_encode()
    names = langs.dictionary.to_pylist()
    salt = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in names], np.uint64)
    lang = langs.indices.to_numpy()[np.searchsorted(at, start, side="right") - 1]
    keys = T.mix(T.span_hashes(T.prefix_hashes(data), start, end) ^ salt[lang]).view(np.int64)
    keys, example, word, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    broken = T.sums(BREAKS[data])
    fresh = np.zeros(len(start), bool)
    fresh[1:] = broken[start[1:]] > broken[end[:-1]]
    first = np.searchsorted(start, at[:-1])
    fresh[first[first < len(start)]] = True
    tokens = np.insert(word + 1, np.flatnonzero(fresh), 0).astype(np.int32)
    raw = data.tobytes()
    spelled = [raw[a:b].decode() for a, b in zip(start[example].tolist(), end[example].tolist())]
    return keys, counts, salt[lang[example]].view(np.int64), [names[i] for i in lang[example]], spelled, tokens


def _joined_block(parts: list[tuple]) -> pa.RecordBatch:
    """One block from several pieces of encoded text."""
    keys, counts, groups, langs, names, tokens = zip(*parts)
    distinct, example, number = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    total = np.bincount(number, np.concatenate(counts), minlength=len(distinct)).astype(np.int64)
    ends = T.sums(np.array([len(k) for k in keys]))
    renumbered = [np.append(0, number[a:b] + 1).astype("<i4")[t] for a, b, t in zip(ends, ends[1:], tokens)]
    langs, names = ([x for part in column for x in part] for column in (langs, names))
    every = np.concatenate(renumbered)
    row = [distinct, total, np.concatenate(groups)[example], [langs[i] for i in example], [names[i] for i in example], pa.compress(every.tobytes(), codec="zstd", asbytes=True)]
    kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.binary()]
    out = [pa.array([x], k) for x, k in zip(row, kinds)]
    return pa.RecordBatch.from_arrays([*out, pa.array([len(every)])], ["words", "counts", "groups", "langs", "names", "tokens", "size"])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of text as word numbers from 1, with 0 between pieces, and each block's distinct words."""
    parts = []
    for block in T.blocks(batches):
        parts.append(_encode_text(block))
        if sum(len(p[-1]) for p in parts) >= BLOCK_WORDS:
            yield _joined_block(parts)
            parts = []
    if any(len(p[-1]) for p in parts):
        yield _joined_block(parts)


class Trie(NamedTuple):
    """A double-array trie over the bytes of word numbers.

    From state ``s``, byte ``b`` leads to ``base[s] + b`` if ``check`` says ``s`` there.
    """

    #: The words of all phrases in order; a word's number is its place here, written with ``width`` bytes.
    words: np.ndarray
    width: int
    base: np.ndarray
    check: np.ndarray
    #: The phrase that ends at a state, or -1.
    phrase: np.ndarray


def _place(used: np.ndarray, sizes: np.ndarray, symbols: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A base for each node so that its children (``sizes`` of them, their ``symbols`` in order) fall on free places.

    All nodes try random bases at once, over and over; those still without one, and large ones, get 256 new places each.
    """
    base = np.full(len(sizes), -1, np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    waiting = np.flatnonzero(sizes <= 16)
    for _ in range(40):
        if not len(waiting) or len(used) <= 512:
            break
        tried = np.full(len(sizes), -1, np.int64)
        tried[waiting] = rng.integers(0, len(used) - 256, len(waiting))
        mine = np.flatnonzero(tried[owner] >= 0)
        slots = tried[owner[mine]] + symbols[mine]
        claim = np.full(len(used), -1, np.int64)
        claim[slots] = owner[mine]
        clash = np.bincount(owner[mine], used[slots] | (claim[slots] != owner[mine]), minlength=len(sizes))
        settled = waiting[clash[waiting] == 0]
        base[settled] = tried[settled]
        own = np.isin(owner, settled, kind="table")
        used[base[owner[own]] + symbols[own]] = True
        waiting = waiting[clash[waiting] > 0]
    rest = np.flatnonzero(base < 0)
    base[rest] = len(used) + 256 * np.arange(len(rest))
    used = np.append(used, np.zeros(256 * len(rest), bool))
    own = np.isin(owner, rest, kind="table")
    used[base[owner[own]] + symbols[own]] = True
    return base, used


def make_trie(phrases: np.ndarray) -> Trie:
    """A trie of distinct phrases: one row each, of equally many words."""
    words, number = np.unique(phrases, return_inverse=True)
    number = number.reshape(phrases.shape)
    width = max(1, (int(len(words) - 1).bit_length() + 7) // 8)
    path = np.stack([(number[:, k] >> (8 * b)) & 255 for k in range(phrases.shape[1]) for b in reversed(range(width))], axis=1)
    order = np.lexsort(path.T[::-1])
    path = path[order]
    rng = np.random.default_rng(0)
    used = np.zeros(4 * len(path) + 512, bool)
    used[0] = True
    base, check = {}, {}
    state, new = np.zeros(len(path), np.int64), np.zeros(len(path), bool)
    new[:1] = True
    for depth in range(path.shape[1]):
        node = np.flatnonzero(new)
        parent = np.cumsum(new) - 1
        new = new | np.append(True, path[1:, depth] != path[:-1, depth])[: len(path)]
        child = np.flatnonzero(new)
        bases, used = _place(used, np.bincount(parent[child], minlength=len(node)), path[child, depth], rng)
        base[depth] = (state[node], bases)
        places = bases[parent[child]] + path[child, depth]
        check[depth] = (places, state[child])
        state = places[np.cumsum(new) - 1]
    arrays = [np.full(len(used) + 256, -1, np.int32) for _ in range(3)]
    for depth in base:
        arrays[0][base[depth][0]] = base[depth][1]
        arrays[1][check[depth][0]] = check[depth][1]
    arrays[2][state] = order
    return Trie(words, width, *arrays)


def _steps(trie: Trie, words: np.ndarray) -> np.ndarray:
    """The bytes of each word's number by column; -1 for words that no phrase has.  Row 0 is the gap between pieces."""
    out = np.full((len(words) + 1, trie.width), -1, np.int16)
    at = np.minimum(np.searchsorted(trie.words, words), len(trie.words) - 1)
    known = trie.words[at] == words
    for b in range(trie.width):
        out[1:, b] = np.where(known, (at >> (8 * (trie.width - 1 - b))) & 255, -1)
    return out


def find_phrases(trie: Trie, tokens: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases begin, and which.  ``tokens`` must end with ``length`` gaps."""
    steps = _steps(trie, words)
    at, state = np.arange(len(tokens) - length), np.zeros(len(tokens) - length, np.int64)
    for k in range(length):
        for b in range(trie.width):
            symbol = steps[tokens[at + k], b]
            place = trie.base[state] + symbol
            alive = (symbol >= 0) & (trie.check[place] == state)
            at, state = at[alive], place[alive]
    return at, trie.phrase[state]


def _filter_places(windows: np.ndarray) -> np.ndarray:
    """The bit that stands for each run of words (a row each) in a filter."""
    out = np.zeros(len(windows), np.uint64)
    for k in range(windows.shape[1]):
        out = T.mix(out * np.uint64(T.MULTIPLIER) + windows[:, k].view(np.uint64))
    return out >> np.uint64(64 - FILTER_BITS)


def _filled(bits: np.ndarray, phrases: np.ndarray) -> None:
    places = _filter_places(phrases)
    np.bitwise_or.at(bits, places >> np.uint64(3), np.left_shift(1, places & np.uint64(7), dtype=np.uint64).astype(np.uint8))


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    key, n = (np.concatenate(c) for c in zip(*held))
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[first], np.add.reduceat(n[order], first)


def _scan(blocks: DataFrame, phrases: np.ndarray, bits: np.ndarray, vocabulary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``words`` and ``n`` of the given phrases over all blocks, as far as frequent, and candidates one word longer.

    Phrases with their next words make up most of what is shuffled, so they travel as one number: the
    phrase's, and part of the next word's hash.  Every frequent word with that part makes a candidate; the
    next round counts it exactly.  ``bits`` is the filter of all frequent phrases of this length.
    """
    length = phrases.shape[1]
    shared = blocks.sparkSession.sparkContext.broadcast((phrases, make_trie(phrases), bits))

    def count_block(words: np.ndarray, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        _, trie, bits = shared.value
        tokens = np.append(tokens, np.zeros(length + 1, np.int32))
        at, phrase = find_phrases(trie, tokens, words, length)
        if not len(at):
            return
        times = np.bincount(phrase)
        found = np.flatnonzero(times)
        yield -1 - found, times[found]
        if length < LONGEST:
            more = tokens[at + length] > 0
            at, phrase = at[more], phrase[more].astype(np.int64)
            place = _filter_places(np.column_stack([words[tokens[at + k] - 1] for k in range(1, length + 1)]))
            likely = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
            tail = words[tokens[at[likely] + length] - 1] & ((1 << TAIL_BITS) - 1)
            yield np.unique((phrase[likely] << TAIL_BITS) | tail, return_counts=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for row in range(batch.num_rows):
                size = batch.column("size")[row].as_py()
                tokens = np.frombuffer(pa.decompress(batch.column("tokens")[row].as_py(), 4 * size, codec="zstd"), "<i4")
                held += count_block(batch.column("words")[row].values.to_numpy(), tokens)
                if sum(len(key) for key, _ in held) > HELD:
                    held = [_merged(held)]
                    if len(held[0][0]) > HELD // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held.pop()], ["key", "n"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _merged(held)], ["key", "n"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value[0]
        for batch in batches:
            key = batch.column("key").to_numpy()
            words = phrases[np.where(key < 0, -1 - key, key >> TAIL_BITS)]
            lists = pa.ListArray.from_arrays(np.arange(0, words.size + 1, length, dtype=np.int32), pa.array(words.ravel()))
            tail = pa.array(key & ((1 << TAIL_BITS) - 1), mask=key < 0)
            yield pa.RecordBatch.from_arrays([lists, tail, batch.column("n")], ["words", "tail", "n"])

    counts = blocks.select("words", "tokens", "size").mapInArrow(count, "key long, n long")
    # Each task has summed its counts, so they are dealt out as they are: summing them once more in the
    # same task would hold another table in memory beside the Python worker's arrays.
    summed = counts.repartition("key").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)
    found = stored(summed.mapInArrow(spell, "words array<long>, tail long, n long"))
    shared.destroy()
    longer = found.join(vocabulary, "tail").select(F.concat("words", F.array("word")).alias("words"))
    return found.where("tail IS NULL").select("words", "n"), longer


def _gathered(level: DataFrame, part: int, parts: int, length: int) -> np.ndarray:
    """The phrases of one trie, a row each."""
    rows = level.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).toArrow().column("words").combine_chunks()
    return rows.flatten().to_numpy().reshape(-1, length)


def frequent_phrases(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """``words`` and ``n`` of all phrases that occur at least ``LEAST`` times, single words included."""
    vocabulary = words.select("word", F.col("word").bitwiseAND(F.lit((1 << TAIL_BITS) - 1)).alias("tail"))
    level = words.select(F.array("word").alias("words"))
    found = [words.select(F.array("word").alias("words"), "n")]
    for length in range(1, LONGEST + 1):
        tries = -(-level.count() // MOST_PHRASES)
        bits, longer = np.zeros(1 << (FILTER_BITS - 3), np.uint8), []
        for part in range(tries):
            _filled(bits, _gathered(level, part, tries, length))
        for part in range(tries):
            phrases = _gathered(level, part, tries, length)
            if len(phrases):
                counted, candidates = _scan(blocks, phrases, bits, vocabulary)
                longer.append(candidates)
                if length > 1:
                    found.append(counted)
        if not longer:
            break
        level = stored(reduce(DataFrame.unionByName, longer))
    return reduce(DataFrame.unionByName, found)


def _parts(words: str, least: int) -> Column:
    """All runs of at least ``least`` words inside a phrase, the phrase itself left out."""
    size = F.size(words)
    lengths = F.filter(F.array(*(F.lit(n) for n in range(least, LONGEST))), lambda n: n < size)
    return F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice(words, i, n))))


def score(counted: DataFrame) -> DataFrame:
    """``words, a, l, r, score`` of each phrase that no longer one covers.

    A phrase is judged by its weakest cut: ``2000000 * a / (l + r)``, rounded down, for the counts of
    the phrase and of its two parts; ties go to the cut with the shorter first part.
    """
    phrases = counted.where(F.size("words") > 1).withColumnRenamed("n", "a")
    size = F.size("words")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    first, rest = F.slice("words", F.lit(1), F.col("k")), F.slice("words", F.col("k") + 1, size - F.col("k"))
    cuts = cuts.withColumn("first", first).withColumn("rest", rest)
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counted.select(F.col("words").alias(part), F.col("n").alias(name)), part)
    exact = F.expr("cast(cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r) as bigint)")
    weakest = cuts.groupBy("words", "a").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))
    inside = phrases.where(size > 2).select(F.explode(_parts("words", 2)).alias("words"), F.col("a").alias("longer"))
    covers = inside.groupBy("words").agg(F.max("longer").alias("longer"))
    kept = weakest.join(covers, "words", "left").where(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True)))
    return kept.select("words", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame) -> DataFrame:
    """The ``TOP`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``n`` counts all words of the language.  Ranks go by score, then by count, then by the phrase's bytes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    folder = fresh_folder(spark, "phrases")
    texts.mapInArrow(_encode, BLOCKS + ", size long").write.parquet(folder)
    blocks = spark.read.parquet(folder)
    each = blocks.select(F.explode(F.arrays_zip("words", "counts", "groups")).alias("w")).select("w.*")
    totals = if_small(stored(each.groupBy("groups").agg(F.sum("counts").alias("total"))))
    counted = each.groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("n"), F.min("groups").alias("groups"))
    words = stored(counted.where(F.col("n") >= LEAST))
    scored = score(frequent_phrases(blocks, words.drop("groups")))

    # Phrases that may be among the first, ties at the last place included, are few; only they are spelled out.
    groups = words.select(F.col("word").alias("_first"), "groups")
    best = [F.col("score").desc(), F.col("a").desc()]
    by_lang = scored.withColumn("_first", F.col("words")[0]).join(groups, "_first").drop("_first")
    front = stored(by_lang.withColumn("rank", F.rank().over(Window.partitionBy("groups").orderBy(*best))).where(F.col("rank") <= TOP))
    used = if_small(stored(front.select(F.explode("words").alias("words")).distinct()))
    names = blocks.select(F.explode(F.arrays_zip("words", "langs", "names")).alias("w")).select("w.*")
    names = stored(names.join(used, "words", "left_semi").dropDuplicates(["words"])).withColumnRenamed("words", "word")
    spelled = front.select("*", F.posexplode("words").alias("i", "word")).join(names, "word")
    ordered = F.array_sort(F.collect_list(F.struct("i", "names")))
    phrase = F.array_join(F.transform(ordered, lambda w: w["names"]), " ").alias("phrase")
    named = spelled.groupBy("groups", "langs", "words", "a", "l", "r", "score").agg(phrase)
    place = F.row_number().over(Window.partitionBy("groups").orderBy(*best, "phrase")).cast("long")
    ranked = named.withColumn("rank", place).where(F.col("rank") <= TOP).join(totals, "groups")
    return ranked.select(F.col("langs").alias("lang"), "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
