"""The batch load and its bookkeeping.

``load_records`` is the ``ingest`` command: it takes raw records (already
parsed, or parsed from raw lines by ``sources.jsonl``), assesses every record,
and writes one load into the ``Warehouse``: accepted reviews, their first
images and the rejects, each into its own ``load_id`` partition.  Rerunning
a load id replaces its rows.  Parsed lines are persisted once so the
writes parse the files a single time; lost cached blocks are recomputed
from the immutable input.  Records that come as a table are read once per
output instead, each time only the columns it needs.  The per-file counters
of every load are kept in the ``load_file_stats`` table and logged.

The other functions are the counters and checks a load reports: per-file
and per-folder totals, reject summaries, reconciliation of lines read, and
records that arrive long after they were written.
"""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import cleaning as fc
from reviewhouse.operators import records as R
from reviewhouse.operators.dedup import latest_per_key
from reviewhouse.operators.keys import insert_if_absent
from reviewhouse.plans.files import list_landing_files, pending_files, with_checksums
from reviewhouse.schemas import KEY
from reviewhouse.sources.jsonl import MAX_BROADCAST_FILES, is_blank, parse_lines, read_feed_lines
from reviewhouse.sources.warehouse import Warehouse
from reviewhouse.sources.workspace import ensure_checkpoint_dir, folder_prefix, relative_to

log = logging.getLogger(__name__)

BATCH_SIZE = 5000


@dataclass
class LoadResult:
    """What one load wrote."""

    load_id: int
    reviews_written: int
    images_written: int
    rejects_written: int
    file_stats: DataFrame


def assess_records(records: DataFrame) -> DataFrame:
    """Assess already-parsed raw records (``source_file, line_no`` plus raw fields)."""
    return R.assess(records)


def assess_lines(lines: DataFrame) -> DataFrame:
    """Parse and assess raw text lines; blank lines are dropped here.

    The raw line is kept (as ``record``) only on rejected lines, the one
    place it is stored, so a cached load does not hold every line twice.
    """
    assessed = R.assess(parse_lines(lines).withColumnRenamed("line", "record"), F.col("malformed"))
    return assessed.withColumn("record", F.when(F.col("reject_reason").isNotNull(), F.col("record")))


def load_records(
    warehouse: Warehouse,
    assessed: DataFrame,
    load_id: int,
    load_time: datetime.datetime,
    batch_size: int = BATCH_SIZE,
    files: DataFrame | None = None,
    first_load_wins: bool = False,
    stored: tuple[DataFrame, DataFrame] | None = None,
) -> LoadResult:
    """Write one load of assessed records into ``warehouse`` and count it.

    ``files`` (a column ``source_file``) names the files of the load, so that
    those without a single record are counted too.  With ``first_load_wins``,
    only reviews with new keys are stored, each once (see ``first_of_new_keys``),
    and images only for keys without one; what counts as known is what other
    loads have stored, or ``stored`` (reviews and images) if given.
    """
    warehouse.create_tables()
    has_text = "record" in assessed.columns
    if has_text:
        assessed = assessed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reviews, images = R.accepted(assessed), R.accepted(assessed).where(F.col("has_image"))
        if first_load_wins:
            ensure_checkpoint_dir(warehouse.spark)
            known = stored or tuple(t.where(F.col("load_id") != int(load_id)) for t in (warehouse.reviews(), warehouse.images()))
            # Checkpoints, as the load is about to write to the tables that these are compared with.
            reviews = first_of_new_keys(reviews, known[0]).checkpoint()
            images = first_of_new_keys(images, known[1]).checkpoint()
        warehouse.write_reviews(R.review_rows(reviews, load_id, load_time), load_id)
        warehouse.write_images(R.image_rows(images, load_id, load_time), load_id)
        record = F.col("record") if has_text else None
        warehouse.write_rejects(R.reject_rows(assessed, load_id, record), load_id)
        counters = file_stats(assessed, batch_size, files)
        if first_load_wins:
            counters = _count_inserted(counters, reviews, images, batch_size)
        warehouse.write_load("load_file_stats", counters, load_id)
    finally:
        if has_text:
            assessed.unpersist()
    stats = warehouse.load_rows("load_file_stats", load_id).drop("load_id")
    for f in stats.orderBy("source_file").toLocalIterator():
        log.info(
            "%s: %d records stored in %d batches, %d images, %d errors",
            f.source_file, f.total_inserted, f.batches_processed, f.images_processed, f.errors,
        )
    # The counters hold exactly the rows written to each table: one small
    # aggregate instead of counting three tables.
    totals = stats.agg(
        F.sum("total_inserted").alias("reviews"), F.sum("images_processed").alias("images"), F.sum("errors").alias("rejects"),
        F.count(F.lit(1)).alias("files"),
    ).first()
    *counts, n_files = (int(v or 0) for v in totals)
    log.info("load %d stored %d reviews and %d images, rejected %d records of %d files", load_id, *counts, n_files)
    return LoadResult(load_id, *counts, file_stats=stats)


def first_of_new_keys(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Of each key that ``stored`` lacks, the accepted record that arrived first: least file name, then line.

    Later versions of a new key are left out even if they are newer.  The window
    keeps one record per key within each task before it shuffles.
    """
    return latest_per_key(insert_if_absent(accepted, stored), KEY, [F.col("source_file").asc(), F.col("line_no").asc()])


def _count_inserted(counters: DataFrame, reviews: DataFrame, images: DataFrame, batch_size: int) -> DataFrame:
    """File counters whose inserted records and images are those that a first-load-wins load stores."""
    inserted = reviews.groupBy("source_file").agg(F.count("*").alias("_reviews"))
    pictured = images.groupBy("source_file").agg(F.count("*").alias("_images"))
    joined = counters.join(inserted, "source_file", "left").join(pictured, "source_file", "left")
    n_reviews, n_images = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("_reviews", "_images"))
    return joined.withColumns({
        "total_inserted": n_reviews, "batches_processed": _ceil_div(n_reviews, batch_size), "images_processed": n_images,
    }).select(*counters.columns)


def line_outcomes(assessed: DataFrame) -> DataFrame:
    """Per assessed line: ``accepted`` or ``rejected`` and the reason."""
    return assessed.select(
        "source_file",
        "line_no",
        F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reject_reason",
    )


def stored_outcomes(warehouse: Warehouse, load_id: int) -> DataFrame:
    """Per-line outcomes of a written load, read back from its tables."""
    ok = warehouse.load_rows("reviews", load_id).select(
        "source_file", F.col("line_seq").alias("line_no"), F.lit("accepted").alias("status"),
        F.lit(None).cast("string").alias("reject_reason"),
    )
    bad = warehouse.load_rows("rejects", load_id).select(
        "source_file", F.col("line_seq").alias("line_no"), F.lit("rejected").alias("status"), "reject_reason"
    )
    return ok.unionByName(bad)


def _ceil_div(c: Column, d: int) -> Column:
    return ((c + F.lit(d - 1)) / F.lit(d)).cast("bigint")


def file_stats(assessed: DataFrame, batch_size: int = BATCH_SIZE, lines: DataFrame | None = None) -> DataFrame:
    """Counters per file, as the load logs them.

    ``total_processed`` and ``total_inserted`` count accepted records (before
    any deduplication), ``batches_processed`` is how many batches of
    ``batch_size`` they fill, ``images_processed`` counts accepted records
    with an image and ``errors`` every rejected one.  When ``lines`` (the raw
    lines) is given, files holding only blank lines still get a row of zeros.
    """
    accepted = F.col("reject_reason").isNull()
    per_file = assessed.groupBy("source_file").agg(
        F.count_if(accepted).alias("total_processed"),
        F.count_if(accepted & F.col("has_image")).alias("images_processed"),
        F.count_if(~accepted).alias("errors"),
    )
    if lines is not None:
        per_file = lines.select("source_file").distinct().join(per_file, "source_file", "left")
    processed = F.coalesce(F.col("total_processed"), F.lit(0))
    return per_file.select(
        "source_file",
        processed.alias("total_processed"),
        processed.alias("total_inserted"),
        _ceil_div(processed, batch_size).alias("batches_processed"),
        F.coalesce(F.col("images_processed"), F.lit(0)).alias("images_processed"),
        F.coalesce(F.col("errors"), F.lit(0)).alias("errors"),
    )


def line_stats(lines: DataFrame) -> DataFrame:
    """Per file: total, blank, accepted and rejected lines."""
    assessed = assess_lines(lines).select("source_file", "line_no", "reject_reason")
    blank = lines.where(is_blank()).select(
        "source_file", "line_no", F.lit(None).cast("string").alias("reject_reason"), F.lit(True).alias("_blank")
    )
    outcome = assessed.withColumn("_blank", F.lit(False)).unionByName(blank)
    return outcome.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("_blank")).alias("blank_lines"),
        F.count_if(~F.col("_blank") & F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )


def folder_stats(file_counters: DataFrame, files: DataFrame) -> DataFrame:
    """Sum the per-file counters over ``files`` (a ``path`` column), counting files.

    Files that produced no counters (an empty file) add zeros.
    """
    joined = files.select(F.col("path").alias("source_file")).join(file_counters, "source_file", "left")
    sums = [
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
        for c in ["total_processed", "total_inserted", "batches_processed", "images_processed", "errors"]
    ]
    return joined.agg(*sums, F.count(F.lit(1)).alias("files_processed"))


def reconciliation(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: do lines read equal blank plus accepted plus rejected?"""
    stats = line_stats(lines)
    out = files.select(F.col("path").alias("source_file")).join(stats, "source_file", "left")
    cols = ["total_lines", "blank_lines", "accepted", "rejected"]
    out = out.select("source_file", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return out.withColumn(
        "balanced", F.col("total_lines") == F.col("blank_lines") + F.col("accepted") + F.col("rejected")
    )


def reject_summary(assessed: DataFrame) -> DataFrame:
    """Rejected lines per file and reason, with the first such line."""
    return (
        R.rejected(assessed)
        .groupBy("source_file", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejected"), F.min("line_no").alias("first_line_no"))
    )


def late_reviews(assessed: DataFrame, files: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Accepted records whose file arrived more than ``min_lag_days`` after the review.

    The lag is measured from the review time to the file's modification time;
    ``lag_days`` is that difference in whole days, rounded down.
    """
    rows = R.accepted(assessed).select(
        "source_file", "line_no", "asin", "user_id", fc.epoch_ms_to_timestamp().alias("review_time")
    )
    listing = files.select(F.col("path").alias("source_file"), F.col("modified_at").alias("file_time"))
    # One listing row per file: broadcast it when the count allows, so the
    # records of a very large file are never gathered into one join task.
    if listing.count() <= MAX_BROADCAST_FILES:
        listing = F.broadcast(listing)
    lag_us = F.expr("timestampdiff(MICROSECOND, review_time, file_time)")
    return (
        rows.join(listing, "source_file")
        .where(lag_us > F.lit(int(min_lag_days) * 86400 * 1_000_000))
        .select(
            "source_file",
            "line_no",
            "asin",
            "user_id",
            "review_time",
            "file_time",
            F.floor(lag_us / F.lit(86400 * 1_000_000)).cast("bigint").alias("lag_days"),
        )
    )


def load_folder(
    warehouse: Warehouse,
    landing: str,
    load_id: int | None,
    load_time: datetime.datetime,
    batch_size: int = BATCH_SIZE,
    first_load_wins: bool = False,
) -> LoadResult | None:
    """The ``ingest`` command: load every pending ``*.jsonl.gz`` file under ``landing``.

    Every file's lines are hashed, so a rewritten file is found even if its
    size and modification time are as before.  Those whose (path, checksum)
    pair is not in the ledger are assessed and stored under a load id that is
    reserved for this load.  A given ``load_id`` repeats an earlier load of the
    same folder; if it belongs to any other load, that load stays as it is and
    this one gets a new id (see the result).  The ledger rows are written last, so a failure anywhere before leaves the
    files pending and a rerun loads them again, replacing whatever the failed
    attempt wrote.  Returns None when nothing is pending.
    """
    spark = warehouse.spark
    warehouse.refresh()
    ensure_checkpoint_dir(spark)
    listing = list_landing_files(spark, landing).checkpoint(eager=True)
    hashed = with_checksums(spark, landing, listing)
    pending = pending_files(hashed, warehouse.ledger()).checkpoint(eager=True)
    base = folder_prefix(landing)
    paths = [base + r.path for r in pending.select("path").toLocalIterator()]
    if not paths:
        return None
    load_id = warehouse.reserve_load_id(f"folder {base}", load_id)
    lines = read_feed_lines(spark, paths)
    relative = lines.withColumn("source_file", relative_to(F.col("source_file"), landing))
    files = pending.select(F.col("path").alias("source_file"))
    result = load_records(warehouse, assess_lines(relative), load_id, load_time, batch_size, files, first_load_wins)
    warehouse.write_ledger(ledger_rows(pending, load_time), load_id)
    return result


def ledger_rows(files: DataFrame, load_time: datetime.datetime) -> DataFrame:
    """Ledger entries of loaded files (``path, checksum, size_bytes, modified_at``)."""
    recorded_at = fc.timestamp_ntz_literal(load_time).alias("recorded_at")
    return files.select(F.col("path").alias("name"), "checksum", recorded_at, "size_bytes", "modified_at")
