"""Packing documents or conversation turns into training sequences of limited size.

Every sequence obeys three limits at once: tokens, segments, and tokens that
bear loss.  An example is a vector of these three; the next one for a sequence
is the one that fits with the largest dot product with the room that is left.
If none fits whole, the best one is cut to fill the sequence and its rest waits
for a later one.  Each task packs its own documents, a block at a time, so it
never holds more than a block of text and what waits.  At the end of a task
what is left over is cut into sequences whose lengths are powers of two, which
need no padding.

A null or empty text consists of the end token alone.  Longer documents than a
sequence are cut.  Every row of the input is packed, repeated ones each time.
"""

from __future__ import annotations

from array import array
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm import text as T

END_ID = 1
KEPT_PIECES = 800_000
#: Bytes of text that are packed at a time; more of them leave more choice.
BLOCK = 1 << 20
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Limits(NamedTuple):
    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class WordTokenizer:
    """Ids of a word-level BPE tokenizer, which drops white space; each distinct word is encoded once."""

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        # Taken one by one, the steps know no special tokens: their names in a text are ordinary text.
        tokenizer = Tokenizer.from_buffer(definition)
        self.normalizer, self.pre_tokenizer, self.model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def _ids(self, piece: bytes) -> bytes:
        """Ids of a piece, four bytes each, by the tokenizer's own steps; a word of plain small letters needs the last one only."""
        text = piece.decode("utf-8", "replace").strip(" ")
        if text.isascii() and text.isalpha():
            parts = [text]
        else:
            parts = [part for part, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))]
        self.known[piece] = ids = array("I", [token.id for part in parts for token in self.model.tokenize(part)]).tobytes()
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in a row, each with the end token, and where each document starts, with the total last."""
        data, at = T.text_bytes(texts)
        data = T.LOWER[data]
        space = T.SPACES[data]
        data[space] = 0x20
        letter = (data >= 97) & (data <= 122)
        mark = ~letter & ~space & (data < 128) & ((data < 48) | (data > 57))
        # The tokenizer never joins a letter and a mark after it, or a mark and a letter, except in contractions.
        begins = np.zeros(len(data), dtype=bool)
        begins[1:] = letter[:-1] & mark[1:] | mark[:-1] & (data[:-1] != 0x27) & letter[1:]
        begins[T.find_words(data, at).start] = True
        starts = np.flatnonzero(begins)
        pieces = T.slices(data, starts)
        words = pieces.dictionary.to_pylist()
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        ids, total = T.joined_ids([self.known.get(w) or self._ids(w) for w in words], pieces.indices.to_numpy())
        ends = total[np.searchsorted(starts, at)]
        return np.insert(ids, ends[1:], END_ID), ends + np.arange(len(ends))


@lru_cache(1)
def word_tokenizer(definition: bytes) -> WordTokenizer:
    return WordTokenizer(definition)


class Example(NamedTuple):
    doc_id: int | None
    ids: np.ndarray
    start: int
    doc_tokens: int
    loss: bool


class Packer:
    """Places examples into sequences; ``out`` gets a row for each piece.

    Waiting examples stand in queues by length and by whether they bear loss.  Those of one queue are
    alike to the limits, so only queues are compared, however many examples wait.
    """

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.longest = limits.tokens + 1  # one queue for all that never fit as a whole
        self.queues: dict[int, deque[Example]] = defaultdict(deque)
        length, loss = np.divmod(np.arange(2 * self.longest + 2), 2)
        self.sizes = np.column_stack([length, np.ones_like(length), length * loss]).astype(float)
        self.counts = np.zeros(len(length), np.int64)
        self.tokens = 0
        self.out: list[tuple] = []

    def add(self, example: Example) -> None:
        """Cuts whole sequences off a long example; the rest waits."""
        most = min(self.limits.tokens, self.limits.loss_tokens) if example.loss else self.limits.tokens
        while most == self.limits.tokens and len(example.ids) >= most:
            example = self._place(example, most, 0)
            self.sequence += 1
        self._wait(example)

    def _wait(self, example: Example) -> None:
        if len(example.ids):
            queue = 2 * min(len(example.ids), self.longest) + bool(example.loss)
            self.queues[queue].append(example)
            self.counts[queue] += 1
            self.tokens += len(example.ids)

    def _next(self, queue: int) -> Example:
        example = self.queues[queue].popleft()
        self.counts[queue] -= 1
        self.tokens -= len(example.ids)
        return example

    def _place(self, example: Example, n: int, offset: int) -> Example:
        """Puts the first ``n`` ids into the current sequence and returns the rest."""
        ids = example.ids[:n]
        self.out.append((example.doc_id, example.start, n, crc32(ids.astype("<u4").tobytes()), example.doc_tokens, self.sequence, offset, ids))
        return example._replace(ids=example.ids[n:], start=example.start + n)

    def fill(self, last: bool = False) -> None:
        """Makes sequences while what waits can fill them, or until nothing waits."""
        scale = np.array(self.limits, dtype=float)
        while self.tokens >= self.limits.tokens or last and self.tokens:
            room = scale.copy()
            room[0] = min(room[0], 1 << (self.tokens.bit_length() - 1)) if last else room[0]
            offset = 0
            while min(room[:2]) >= 1:
                waiting = np.flatnonzero(self.counts)
                sizes = self.sizes[waiting]
                fits = (sizes <= room).all(axis=1)
                whole = bool(fits.any())
                usable = fits if whole else (sizes[:, 2] == 0) | (room[2] >= 1)
                if not usable.any():
                    break
                example = self._next(int(waiting[np.argmax(np.where(usable, (sizes / scale) @ (room / scale), -1))]))
                n = int(min(len(example.ids), room[0], room[2] if example.loss else np.inf))
                self._wait(self._place(example, n, offset))
                offset += n
                room -= (n, 1, n * bool(example.loss))
            self.sequence += 1


def pack(docs: DataFrame, tokenizer_file: str, limits: Limits = Limits(), bears_loss: Column | None = None, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence, and its ids.

    ``bears_loss`` tells whether a row's tokens are learned from (null: no);
    without it all are.
    """
    definition = Path(tokenizer_file).read_bytes()
    schema = PIECES + ", input_ids array<int>" * with_ids

    def rows(packer: Packer) -> pa.RecordBatch:
        *columns, ids = zip(*packer.out)
        packer.out = []
        arrays = [pa.array(c, pa.int64()) for c in columns]
        if with_ids:
            arrays.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(x) for x in ids])), pa.int32()), pa.array(np.concatenate(ids).astype(np.int32))))
        return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        for block in T.blocks(batches, size=BLOCK):
            ids, at = word_tokenizer(definition).encode(block.column("text"))
            for doc_id, loss, a, b in zip(block.column("doc_id").to_pylist(), block.column("loss").to_pylist(), at, at[1:]):
                packer.add(Example(doc_id, ids[a:b], 0, int(b - a), loss))
            packer.fill()
            if packer.out:
                yield rows(packer)
        packer.fill(last=True)
        if packer.out:
            yield rows(packer)

    loss = F.lit(True) if bears_loss is None else F.coalesce(bears_loss, F.lit(False))
    return docs.select("doc_id", "text", loss.alias("loss")).mapInArrow(run, schema)
