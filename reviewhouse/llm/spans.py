"""Spans found in texts: a kind, and the first and last position in characters (end exclusive)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewhouse.llm import text as T


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def joined(spans: Sequence[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


#: Finds the spans of a block of texts: those of plain patterns, and all, for each document.
Finder = Callable[[pa.Array], Iterator[tuple[list[Span], list[Span]]]]


def find(docs: DataFrame, finder: Finder, kinds: Sequence[str], order: Callable[[Span], tuple]) -> DataFrame:
    """Per document: how many spans of each plain kind, a checksum of those, and all spans."""
    names = ["doc_id", *(f"n_{k}" for k in kinds), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches):
            counts, sums, spans = [], [], []
            for base, every in finder(block.column("text")):
                counts.append([sum(s.kind == k for s in base) for k in kinds])
                sums.append(sha256(joined(sorted(base, key=order)).encode()).hexdigest())
                spans.append(joined(sorted(every, key=order)))
            columns = [pa.array(c, pa.int64()) for c in zip(*counts)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *columns, pa.array(sums), pa.array(spans)], names)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"n_{k} long" for k in kinds) + ", base_sha256 string, spans string")


#: Most examples in one share of a sample; up to 1000 rows of a group, Spark applies the limit before it shuffles them.
MOST_SHARED = 500


def bounded_sample(examples: DataFrame, most: int) -> list:
    """Up to ``most`` distinct examples (``kind``, ``value``) of each kind, those with the smallest hashes.

    Larger samples are put together from equal shares, which the hash deals
    out, so that each task passes on no more than its part of the sample.
    """
    shares = -(-most // MOST_SHARED)
    hashed = examples.distinct().withColumn("hash", F.xxhash64("value")).withColumn("share", F.pmod("hash", F.lit(shares)))
    by_hash = Window.partitionBy("kind", "share").orderBy("hash", "value")
    return hashed.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= -(-most // shares)).select("kind", "value").collect()
