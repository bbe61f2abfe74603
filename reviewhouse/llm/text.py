"""Byte-level views of Arrow text columns: blocks of documents, words and hashes.

Texts are handled as one run of UTF-8 bytes per block with an offset for each
document, so that the work on characters and words is vectorised over many
documents at once.  A block holds a bounded number of bytes (one longer
document makes a block of its own), whatever size the Arrow batches have.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

#: Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[list(b" \t\n\v\f\r")] = True

#: Bytes with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    #: Position of the first word of each document, and the number of words last.
    first: np.ndarray


@lru_cache(1)
def _trim():
    """The C library's function that returns freed memory, where there is one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def release_memory() -> None:
    """Gives freed memory back to the machine.

    Spark keeps Python workers for later tasks, and what their large arrays took
    would stay with them, beside the memory that the next stage needs.
    """
    pa.default_memory_pool().release_unused()
    _trim()(0)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold at most ``size`` bytes of text, or one document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            until = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, until - at)
            at = until
        release_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column (null: empty), and where each document starts, with the total last."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8), at - at[0]


def runs(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of marked bytes; none crosses documents."""
    padded = np.zeros(len(inside) + 2, dtype=bool)
    padded[1:-1] = inside
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[at] = True
    return np.flatnonzero(padded[1:] & (~padded[:-1] | edge)), np.flatnonzero(padded[:-1] & (~padded[1:] | edge))


def find_words(data: np.ndarray, at: np.ndarray) -> Words:
    """Runs of bytes other than white space."""
    start, end = runs(~SPACES[data], at)
    return Words(start, end, np.searchsorted(start, at))


def sums(counts: np.ndarray) -> np.ndarray:
    """Running sums from 0."""
    out = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=out[1:])
    return out


def char_positions(data: np.ndarray) -> np.ndarray:
    """For each byte position, how many characters begin before it."""
    return sums((data & 0xC0) != 0x80)


def byte_set(members: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(members)] = True
    return out


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (a one-to-one mapping)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


#: A random 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


@lru_cache(6)
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of a number modulo 2**64."""
    return _powers(base, max(20, (n - 1).bit_length()))[:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any run of 64-bit values."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(MULTIPLIER, len(values) or 1)[: len(values)], out=out[1:])
    return out


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """The same for runs of bytes."""
    return prefix_sums(BYTE_VALUES[data])


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs start to end; equal runs have equal hashes wherever they stand."""
    return mix((prefix[end] - prefix[start]) * powers(INVERSE, len(prefix))[start] + (end - start).astype(np.uint64))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    return span_hashes(prefix_hashes(data), words.start, words.end)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` successive words."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out *= np.uint64(MULTIPLIER)
        out += hashes[k : k + n]
    return mix(out)


def per_document(counts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of a per-byte or per-word measure over each document."""
    return np.diff(sums(counts)[at])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def slices(data: np.ndarray, starts: np.ndarray) -> pa.DictionaryArray:
    """The runs of bytes between successive starts, each distinct one stored once."""
    ends = np.append(starts, len(data))
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()


def joined_ids(distinct: list[bytes], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a sequence of pieces, given the ids of distinct ones (four bytes each), and each piece's first position."""
    sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
    first = (np.cumsum(sizes) - sizes)[which]
    sizes = sizes[which]
    total = np.append(0, np.cumsum(sizes))
    return np.frombuffer(b"".join(distinct), np.uint32)[np.repeat(first - total[:-1], sizes) + np.arange(total[-1])], total
