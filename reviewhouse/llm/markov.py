"""A hidden Markov language model, trained on a whole corpus and used to score it.

Texts are lower-cased and read as words with one end token.  Documents are
first written as blocks: token numbers with a list of the block's distinct
words.  Words are counted over all training documents.  Each word that makes up
at least ``LEAST_SHARE`` of them has its own emission probabilities, so there
are at most ``1 / LEAST_SHARE`` such words however large the corpus is; the
rarer words share one symbol and divide its probability by their counts, with
one share kept for words never seen.

Every round of training goes over all training documents: each task adds up the
expected counts of its blocks (Baum-Welch), and the model is made from the sums.
Rounds follow until the documents' likelihood settles.  Scoring runs the scaled forward recursion
over each whole document, which gives its exact probability under the model.

A null or empty text consists of the end token.  A document belongs to the
held-out part if the CRC-32 of its id as text leaves remainder 2 when divided
by 7 (null id: empty text).  Every row gives one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm import text as T
from reviewhouse.llm.rows import stored

FOLDS, HELD_OUT = 7, 2
STATES = 8
LEAST_SHARE = 1 / 40_000
#: Training has settled when a round raises the log likelihood by no more than this share of it.
SETTLED = 0.001
#: Tokens in a block.  Larger blocks repeat fewer words.
BLOCK_TOKENS = 3_000_000
#: Training reads longer documents in stretches of this many tokens, and so many tokens at a time.
STRETCH, AT_ONCE = 512, 400_000
END = np.uint64(0)
RARE = 0

BLOCKS = "doc_ids array<long>, held_out array<boolean>, sizes array<int>, words array<long>, counts array<long>, tokens binary"


def packed(tokens: np.ndarray) -> bytes:
    """Token numbers, compressed byte by byte: the frequent ones are small."""
    planes = np.ascontiguousarray(tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, codec="zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4")[:, 0]


def _block(hashes: list[np.ndarray], sizes: list[np.ndarray], ids: list) -> pa.RecordBatch:
    tokens, size = np.concatenate(hashes), np.concatenate(sizes)
    held = np.array([crc32(str("" if i is None else i).encode()) % FOLDS == HELD_OUT for i in ids])
    words, tokens, every = np.unique(tokens, return_inverse=True, return_counts=True)
    order = np.argsort(-every, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    tokens = place[tokens]
    counts = np.bincount(tokens[np.repeat(~held, size)], minlength=len(words))
    row = [ids, held.tolist(), size.tolist(), words[order].view(np.int64), counts, packed(tokens)]
    kinds = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], [c.split()[0] for c in BLOCKS.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, sizes, ids = [], [], []
    for block in T.blocks(batches):
        data, at = T.text_bytes(block.column("text"))
        data = T.LOWER[data]
        words = T.find_words(data, at)
        hashes.append(np.insert(T.word_hashes(data, words), words.first[1:], END))
        sizes.append(np.diff(words.first) + 1)
        ids += block.column("doc_id").to_pylist()
        if sum(map(len, hashes)) >= BLOCK_TOKENS:
            yield _block(hashes, sizes, ids)
            hashes, sizes, ids = [], [], []
    if ids:
        yield _block(hashes, sizes, ids)


class Model(NamedTuple):
    """``emission`` has a row for each symbol and a column for each state."""

    start: np.ndarray
    move: np.ndarray
    emission: np.ndarray


class Counts(NamedTuple):
    """Expected counts for each part of a model, and the log likelihood of what was counted."""

    start: np.ndarray
    move: np.ndarray
    emission: np.ndarray
    fit: float


def added(a: Counts | None, b: Counts) -> Counts:
    return b if a is None else Counts(*(x + y for x, y in zip(a, b)))


def steps(first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences by falling length, their first tokens, and how many are left at each step."""
    order = np.argsort(-sizes, kind="stable")
    left = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
    return order, first[order], left


def forward(model: Model, symbols: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log probability of each sequence."""
    order, at, left = steps(first, sizes)
    total = np.zeros(len(sizes))
    state = np.tile(model.start, (len(sizes), 1))
    for t, n in enumerate(left):
        state = (state[:n] @ model.move if t else state[:n]) * model.emission[symbols[at[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(sizes))
    out[order] = total
    return out


def expected_counts(model: Model, symbols: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> Counts:
    """How often each state starts, follows another and emits each symbol, as far as the model can tell."""
    _, at, left = steps(first, sizes)
    states, scales, emitted = [], [], []
    state = np.tile(model.start, (len(sizes), 1))
    for t, n in enumerate(left):
        emitted.append(model.emission[symbols[at[:n] + t]])
        state = (state[:n] @ model.move if t else state[:n]) * emitted[-1]
        scales.append(state.sum(axis=1, keepdims=True))
        state /= scales[-1]
        states.append(state)
    move = np.zeros_like(model.move)
    shares = [np.zeros(0)] * len(left)
    after = np.ones((0, len(model.start)))
    for t in range(len(left) - 1, -1, -1):
        after = np.concatenate([after, np.ones((left[t] - len(after), after.shape[1]))])
        shares[t] = states[t] * after
        after *= emitted[t] / scales[t]
        if t:
            move += states[t - 1][: left[t]].T @ after
            after = after @ model.move.T
    seen = np.concatenate([symbols[at[:n] + t] for t, n in enumerate(left)])
    share = np.concatenate(shares)
    emission = np.stack([np.bincount(seen, share[:, k], len(model.emission)) for k in range(share.shape[1])], axis=1)
    return Counts(shares[0].sum(axis=0), move * model.move, emission, float(sum(np.log(s).sum() for s in scales)))


def stretches(sizes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token and length of each stretch of the wanted documents."""
    first = np.cumsum(sizes) - sizes
    first, sizes = first[wanted], sizes[wanted]
    parts = -(-sizes // STRETCH)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(first, parts) + nth * STRETCH, np.minimum(STRETCH, np.repeat(sizes, parts) - nth * STRETCH)


def counts_of(model: Model, symbols: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> Counts:
    first, size = stretches(sizes, wanted)
    order = np.argsort(-size, kind="stable")
    group = np.cumsum(size[order]) // AT_ONCE
    total = Counts(*(np.zeros_like(x) for x in model), 0.0)
    for own in np.split(order, np.flatnonzero(np.diff(group)) + 1):
        if len(own):
            total = added(total, expected_counts(model, symbols, first[own], size[own]))
    return total


def estimated(counts: Counts, shares: np.ndarray) -> Model:
    """The model that the counts make most likely, with a little of each symbol's overall share in every state."""
    emission = counts.emission + 50 * shares[:, None]
    return Model((counts.start + 1) / (counts.start + 1).sum(), (counts.move + 1) / (counts.move + 1).sum(axis=1, keepdims=True), emission / emission.sum(axis=0))


def symbols_of(frequent: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Symbol of each word: its place among the sorted frequent ones from 1 on, or ``RARE``."""
    place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[place] == words, place + 1, RARE)


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array(row["sizes"], np.int64)
    return sizes, np.array(row["held_out"], bool), np.asarray(row["words"], np.int64), unpacked(row["tokens"], int(sizes.sum()))


def _rows(batch: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    """One block at a time; its words stay an array."""
    for i in range(batch.num_rows):
        row = {c: batch.column(c)[i] for c in ("doc_ids", "held_out", "sizes", "tokens")}
        yield {k: v.as_py() for k, v in row.items()} | {"words": batch.column("words")[i].values.to_numpy()}


def train(blocks: DataFrame, frequent: np.ndarray, shares: np.ndarray) -> Model:
    def add_up(model: Model):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for row in _rows(batch):
                    sizes, held, words, tokens = _read(row)
                    total = added(total, counts_of(model, symbols_of(frequent, words)[tokens], sizes, ~held))
            if total is not None:
                values = np.concatenate([np.eye(1, STATES) * total.fit, total.start[None], total.move, total.emission])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.reshape(-1)))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), lists], ["line", "counts"])

        return run

    noise = np.random.default_rng(7)
    emission = shares[:, None] * noise.uniform(0.2, 1, (len(shares), STATES))
    move = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(move, 0.9)
    model = Model(np.full(STATES, 1 / STATES), move, emission / emission.sum(axis=0))
    before = -np.inf
    while True:
        lines = blocks.mapInArrow(add_up(model), "line long, counts array<double>")
        lines = lines.groupBy("line").agg(*(F.sum(F.col("counts")[k]).alias(f"s{k}") for k in range(STATES))).orderBy("line").collect()
        if not lines:
            return model
        values = np.array([r[1:] for r in lines])  # the likelihood, then one for each state and frequent word
        fit = values[0, 0]
        model = estimated(Counts(values[1], values[2 : STATES + 2], values[STATES + 2 :], fit), shares)
        if fit - before <= SETTLED * abs(fit):
            return model
        before = fit


def score(docs: DataFrame) -> DataFrame:
    """Per document: token counts, its score by plain word frequencies and by the model (log 10)."""
    blocks = stored(docs.select("doc_id", "text").mapInArrow(_blocks, BLOCKS).withColumn("block", F.monotonically_increasing_id()))
    words = blocks.select("block", F.explode(F.arrays_zip("words", "counts")).alias("w")).select("block", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counts = stored(words.groupBy("word").agg(F.sum("n").alias("count")))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()
    # At most 1 / LEAST_SHARE words make up so much of all tokens.
    rows = counts.where((F.col("count") > 0) & (F.col("count") >= LEAST_SHARE * total)).orderBy("word").collect()
    frequent, often = np.array([r["word"] for r in rows] or [-1], np.int64), np.array([r["count"] for r in rows] or [0], np.int64)
    rare_total = total - int(often.sum()) + distinct - len(rows) + 1
    shares = np.append(rare_total, often) / (rare_total + often.sum())
    model = train(blocks, frequent, shares)

    def run(block: pa.Table, known: pa.Table) -> pa.Table:
        row = next(_rows(block))
        sizes, held, words, tokens = _read(row)
        count = np.empty(len(words), np.int64)
        count[np.argsort(words)] = known.column("count").to_numpy()[np.argsort(known.column("word").to_numpy())]
        symbols = symbols_of(frequent, words)
        first = np.append(0, np.cumsum(sizes))
        base = np.log10((count + 1) / (total + distinct + 1))
        within = np.where(symbols == RARE, np.log10((count + 1) / rare_total), 0)
        add = lambda x: np.add.reduceat(x[tokens], first[:-1])
        whole = forward(model, symbols[tokens], first[:-1], sizes) / np.log(10) + add(within)
        return pa.table([
            pa.array(row["doc_ids"], pa.int64()), pa.array(held), pa.array(sizes), pa.array(add((count > 0).astype(np.int64))),
            pa.array(np.full(len(sizes), total)), pa.array(add(base)), pa.array(whole),
        ], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    known = words.join(counts, "word").select(F.col("block").alias("of_block"), "word", "count")
    return blocks.drop("counts").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
