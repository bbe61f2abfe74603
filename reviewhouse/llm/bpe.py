"""Byte-level BPE: text to token ids and back.

Texts are first split into pieces (contractions, words, numbers, other marks,
white space) without a regular expression: each code point has a class, and
each class is a function from the state before it to the state after it.
Those functions compose associatively, so the states at all positions come
from a scan over blocks.  The pieces are slices of the text itself; each
distinct one is merged once, pair by pair in rank order, and kept.

A null or empty text has no ids.  Very long texts and pieces are encoded
whole.  Every row of the input gives one row.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewhouse.llm import text as T

#: Classes of characters.  A last white-space character stands before something else.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, LAST_SPACE, LAST_OTHER_SPACE = range(8)
#: States: what the piece so far is.  SHORT and LONG contractions still want one or two letters.
START, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, AFTER_SPACE, WANT_1, WANT_2 = range(8)
STATES, STEP = 8, 64

#: Characters with the Unicode property White_Space.
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Most distinct pieces that a Python worker keeps the ids of.
KEPT_PIECES = 500_000


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a new piece begins, by class and state; classes from 8 on begin a document."""
    state, begins = np.zeros((16, STATES), np.uint8), np.ones((16, STATES), bool)
    for kind, own in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER), (SPACE, IN_SPACE)):
        state[kind] = own
        begins[kind, own] = False
    state[SHORT], state[LONG] = WANT_1, WANT_2
    for kind in (SHORT, LONG):  # after a space or other marks it's a mark like others
        state[kind, [IN_OTHER, AFTER_SPACE]] = IN_OTHER
        begins[kind, IN_OTHER] = False
    begins[:SPACE, AFTER_SPACE] = False
    state[LETTER, WANT_1], state[LETTER, WANT_2] = START, WANT_1
    begins[LETTER, [WANT_1, WANT_2]] = False
    state[LAST_SPACE], state[LAST_OTHER_SPACE] = AFTER_SPACE, START
    state[8:] = state[:8, START, None]
    return state.reshape(-1), begins.reshape(-1)


NEXT, BEGINS = _transitions()


@lru_cache(1)
def classes() -> np.ndarray:
    """Letter, number, white space or other, for each code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    out[WHITE] = SPACE
    return out


def scan(symbols: np.ndarray) -> np.ndarray:
    """The state before each symbol, by composing the symbols' transition functions."""
    n = len(symbols)
    rows = -(-n // STEP)
    steps = np.zeros(rows * STEP, np.uint8)
    steps[:n] = symbols
    steps = np.ascontiguousarray(steps.reshape(rows, STEP).T) * np.uint8(STATES)
    whole = np.tile(np.arange(STATES, dtype=np.uint8), (rows, 1))
    for step in steps:
        whole = NEXT[step[:, None] + whole]
    shift = 1
    while shift < rows:  # afterwards each row has the function of all blocks up to its own
        whole[shift:] = np.take_along_axis(whole[shift:], whole[:-shift].astype(np.intp), axis=1)
        shift *= 2
    state = np.append(np.uint8(START), whole[:-1, START])
    out = np.empty((STEP, rows), np.uint8)
    for step, before in zip(steps, out):
        before[:] = state
        state = NEXT[step + state]
    return out.T.reshape(-1)[:n]


def piece_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Byte positions where pieces begin."""
    chars = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    position = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(position, at[:-1][np.diff(at) > 0])
    symbols = classes()[chars]

    then = np.append(chars, [0, 0])
    then[first] = 0  # what follows the end of a document isn't looked at
    one, two = then[1:-1], then[2:]
    quotes = np.flatnonzero(chars == 0x27)
    a, b = one[quotes], two[quotes]
    symbols[quotes[np.isin(a, [ord(c) for c in "stmd"])]] = SHORT
    symbols[quotes[((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))]] = LONG

    spaces = np.flatnonzero(symbols == SPACE)
    ends = np.zeros(len(chars) + 1, bool)
    ends[first], ends[-1] = True, True
    after = np.append(symbols, np.uint8(SPACE))[spaces + 1]
    last = spaces[(after != SPACE) & ~ends[spaces + 1]]
    symbols[last] = np.where(chars[last] == 0x20, LAST_SPACE, LAST_OTHER_SPACE)
    symbols[first] += 8
    return position[BEGINS[symbols * np.uint8(STATES) + scan(symbols)]]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the pair with the lowest rank is joined first, the leftmost of equal ones."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end = list(range(1, n + 1))  # of the part that starts here; 0 once it's part of another
    before = list(range(-1, n))
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and end[start] < n:
            until = end[end[start]]
            if (rank := ranks.get(piece[start:until])) is not None:
                heapq.heappush(heap, (rank, start, until))

    for i in range(n):
        offer(i)
    while heap:
        _, start, until = heapq.heappop(heap)
        middle = end[start]
        if not middle or middle >= n or end[middle] != until:
            continue
        end[start], end[middle] = until, 0
        before[until] = start
        offer(before[start])
        offer(start)
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


class Encoded(NamedTuple):
    """Ids of all documents in a row, and where each document's ids start, with the total last."""

    ids: np.ndarray
    at: np.ndarray


class Codec:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        table = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            table[rank] = token
        self.tokens = pa.array(table, pa.large_binary())
        self.known: dict[bytes, bytes] = {}

    def _ids(self, piece: bytes) -> bytes:
        """The piece's ids, four bytes each."""
        if (ids := self.known.get(piece)) is None:
            ids = array("I", merge(piece, self.ranks)).tobytes()
            if len(piece) < 100:
                self.known[piece] = ids
        return ids

    def encode(self, texts: pa.Array) -> Encoded:
        data, at = T.text_bytes(texts)
        if not len(data):
            return Encoded(np.zeros(0, np.uint32), np.zeros(len(at), np.int64))
        starts = piece_starts(data, at)
        pieces = T.slices(data, starts)
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        ids, total = T.joined_ids([self._ids(p) for p in pieces.dictionary.to_pylist()], pieces.indices.to_numpy())
        return Encoded(ids, total[np.searchsorted(starts, at)])

    def decode(self, encoded: Encoded) -> tuple[memoryview, np.ndarray]:
        """The bytes of all documents in a row, and where each starts, with the total last."""
        out = self.tokens.take(pa.array(encoded.ids))
        _, offsets, data = out.buffers()
        ends = np.frombuffer(offsets, np.int64)[: len(out) + 1] if len(out) else np.zeros(1, np.int64)
        return memoryview(data or b""), ends[encoded.at]


@lru_cache(2)
def codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and the document's token ids."""
    ranks = Path(ranks_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches):
            ids, at = codec(ranks).encode(block.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and the text that the ids stand for."""
    ranks = Path(ranks_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            offsets = lists.offsets.to_numpy()
            data, at = codec(ranks).decode(Encoded(lists.flatten().to_numpy().astype(np.uint32), offsets - offsets[0]))
            texts = pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(at, at[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Checksums of each document's ids and of the bytes that they decode to, without moving the ids between processes."""
    ranks = Path(ranks_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches):
            encoded = codec(ranks).encode(block.column("text"))
            data, ends = codec(ranks).decode(encoded)
            ids = memoryview(encoded.ids.astype("<u4")).cast("B")
            at = encoded.at * 4
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array(np.diff(encoded.at)),
                pa.array([sha256(ids[a:b]).hexdigest() for a, b in zip(at, at[1:])]),
                pa.array([sha256(data[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
