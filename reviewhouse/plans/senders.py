"""Data quality by the source that delivers the files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import cleaning as fc
from reviewhouse.sources.jsonl import MAX_BROADCAST_FILES


def is_late(min_lag_days: int) -> Column:
    """Accepted, and more than ``min_lag_days`` days older than its file (``file_time``; null: not listed)."""
    lag_us = F.expr("timestampdiff(MICROSECOND, review_time, file_time)")
    late = F.col("reject_reason").isNull() & (lag_us > F.lit(int(min_lag_days) * 86400 * 1_000_000))
    return F.coalesce(late, F.lit(False))


def with_file_time(assessed: DataFrame, files: DataFrame) -> DataFrame:
    """Verdict, review time and time of the file of each record.

    Listings of a counted size are broadcast, so that one very large file stays spread over its tasks.
    """
    listing = files.select(F.col("path").alias("source_file"), F.col("modified_at").alias("file_time"))
    if listing.count() <= MAX_BROADCAST_FILES:
        listing = F.broadcast(listing)
    rows = assessed.select("source_file", "reject_reason", fc.epoch_ms_to_timestamp().alias("review_time"))
    return rows.join(listing, "source_file", "left")


def source_quality(assessed: list[DataFrame], files: DataFrame, senders: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Per source: its files, records, rejected and late records.

    Records are counted per file first; only these counts are joined with ``senders``
    (``path, source``).  Files without a known sender share the row of the null source.
    """
    per_file = None
    for part in assessed:
        counts = with_file_time(part, files).groupBy("source_file").agg(
            F.count("*").alias("records"), F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
            F.count_if(is_late(min_lag_days)).alias("late"),
        )
        per_file = counts if per_file is None else per_file.unionByName(counts)
    sent_by = senders.select(F.col("path").alias("source_file"), "source")
    whole = per_file.groupBy("source_file").agg(*[F.sum(c).alias(c) for c in ("records", "rejected", "late")])
    totals = whole.join(sent_by, "source_file", "left").groupBy("source").agg(
        F.count("*").alias("files"), *[F.sum(c).alias(c) for c in ("records", "rejected", "late")]
    )
    return totals.select(
        "source", "files", "records", "rejected", (F.col("rejected") / F.col("records")).alias("reject_rate"), "late",
        F.try_divide("late", F.col("records") - F.col("rejected")).alias("late_share"),
    )
