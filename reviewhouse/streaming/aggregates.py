"""Running counts over a stream of arriving records.

Each function turns a stream of positioned raw records into a streaming
aggregate; ``run_complete`` keeps it up to date in a folder.  The groups are
few (ratings, calendar months, reject reasons, landing folders), so the state
store holds one row per group and ``complete`` output rewrites a few rows
per micro-batch.  No watermark is set: a review arriving years late still
counts in its own month, and no group is ever closed.

The checkpoint makes the counts exactly-once: after a restart the query
resumes from the state of the last committed micro-batch, and a replayed
micro-batch rewrites its own output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewhouse.functions import cleaning as fc
from reviewhouse.operators import records as R
from reviewhouse.plans.senders import is_late, with_file_time


def rating_counts(records: DataFrame) -> DataFrame:
    """Accepted records per (truncated) rating; every copy and version counts."""
    return (
        R.accepted(R.assess(records))
        .groupBy(fc.rating_smallint().alias("rating"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def monthly_volume(records: DataFrame) -> DataFrame:
    """Accepted records and mean rating per calendar month of the review time."""
    review_time = fc.epoch_ms_to_timestamp()
    return (
        R.accepted(R.assess(records))
        .groupBy(F.year(review_time).alias("year"), F.month(review_time).alias("month"))
        .agg(F.count(F.lit(1)).alias("records"), F.avg(fc.rating_smallint()).alias("avg_rating"))
    )


def reject_counts(records: DataFrame) -> DataFrame:
    """Rejected records per reason."""
    return R.rejected(R.assess(records)).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("records"))


def late_share(records: DataFrame, files: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Per folder: accepted records, and how many are older than their file by more than ``min_lag_days``.

    ``files`` is a static listing (``path, modified_at``), joined with each micro-batch.  Records of files
    that it lacks are never late.  A subfolder counts only for itself.
    """
    timed = with_file_time(R.accepted(R.assess(records)), files)
    folder = F.regexp_extract("source_file", "(?s)^(.*)/", 1)
    counts = timed.groupBy(folder.alias("folder")).agg(
        F.count("*").alias("accepted"), F.count_if(is_late(min_lag_days)).alias("late")
    )
    return counts.withColumn("late_share", F.col("late") / F.col("accepted"))


class _WriteSnapshot:
    """Write each complete result into one of two slots, alternating.

    The slot being rewritten is never the one holding the newest finished
    result, so a reader that takes the rows with the greatest ``batch_id``
    across both slots always sees one whole result.  Storage stays at two
    results however long the stream runs, and a replayed micro-batch
    rewrites the same slot with the same rows.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        slot = os.path.join(self.folder, f"slot={int(batch_id) % 2}")
        batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite").parquet(slot)


def run_complete(
    aggregate: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``aggregate`` up to date in ``folder``; ``latest`` reads it."""
    w = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(_WriteSnapshot(folder))
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def latest(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent complete result written by ``run_complete``."""
    written = spark.read.parquet(folder)
    newest = written.select(F.max("batch_id")).scalar()
    return written.where(F.col("batch_id") == newest).drop("batch_id", "slot")
