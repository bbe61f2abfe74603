"""Resolving the append-only tables to their current rows.

The reviews table is an append log: a review key can hold many versions,
written by several loads, and a load can repeat a row verbatim.  The current
review of a key is the version with the greatest review time; equal times go
to the latest arrival ``(load_id, source_file, line_seq)``.  Image rows are
resolved by arrival alone, whatever the time of the review they came with.

Both are a top-1-per-key window.  Spark plans ``row_number() == 1`` as a
``WindowGroupLimit`` that keeps one row per key inside each map task before
the shuffle, so a key with very many versions is collapsed before it moves
and the shuffle carries at most one row per key per task.  The shuffle is
hash-partitioned on the whole key, so a product that holds a large share of
all reviews is still spread over every partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.schemas import ARRIVAL, KEY


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per ``key``, the single row that sorts first under ``order``.

    Rows identical in every ordering column are interchangeable (they are
    repeated copies of one stored row), so whichever survives is the same.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def review_order() -> list[Column]:
    """Latest review time first, then the latest arrival."""
    return [F.col("timestamp").desc()] + [F.col(c).desc() for c in ARRIVAL]


def arrival_order() -> list[Column]:
    """Latest arrival first."""
    return [F.col(c).desc() for c in ARRIVAL]


def latest_reviews(stored_reviews: DataFrame) -> DataFrame:
    """The current reviews: one row per key, all columns of the kept row."""
    return latest_per_key(stored_reviews, KEY, review_order())


def last_images(stored_images: DataFrame) -> DataFrame:
    """The current image rows: one row per key, the last one to arrive."""
    return latest_per_key(stored_images, KEY, arrival_order())
