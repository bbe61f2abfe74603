"""The landing folders and the ledger of loaded files.

A load reads every ``*.jsonl.gz`` file at any depth of the landing folders,
skipping names that start with ``_`` or ``.`` anywhere in their path (the
same files Spark's own file listing skips).  The ledger records each file by
name and checksum once its rows are stored, so a file is pending
when its (name, checksum) pair is not recorded: new names with known bytes
and known names with new bytes both load.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions import cleaning as fc
from reviewhouse.functions.ordinal import with_position
from reviewhouse.sources.workspace import file_path, folder_prefix, literal_path, relative_to

LOAD_SUFFIX = ".jsonl.gz"


def is_load_file(path: Column | str = "path") -> Column:
    """True for ``*.jsonl.gz`` paths with no component starting with ``_`` or ``.``."""
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(LOAD_SUFFIX) & ~p.rlike(r"(^|/)[_.]")


def load_files(listing: DataFrame) -> DataFrame:
    """Rows of a file listing that a load reads."""
    return listing.where(is_load_file())


def scan_folder(listing: DataFrame) -> DataFrame:
    """Paths a load reads, with their 1-based position in byte order of path."""
    return with_position(load_files(listing).select("path"), "path")


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, ``size_bytes`` and ``modified_at`` of each load file in a real landing folder.

    Uses the ``binaryFile`` source with a recursive lookup and a name filter,
    so Spark lists the folder in parallel and reads no contents.  A missing
    folder raises.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*" + LOAD_SUFFIX)
        .load(literal_path(folder))
    )
    return files.select(
        relative_to(file_path(), folder).alias("path"),
        F.col("length").alias("size_bytes"),
        # The listing holds UTC wall-clock times, whatever the session time zone.
        F.expr("timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ'1970-01-01 00:00:00')")
        .alias("modified_at"),
    )


def fingerprints(lines: DataFrame) -> DataFrame:
    """``path`` and a ``checksum`` of the lines and their order, from rows of the text reader (``path``, ``line``).

    A gzip file is read by one task, where row ids rise by one: the sum of
    each line's hash times its id, less the first id times all hashes,
    depends on the lines' places in the file only.
    """
    rows = lines.select(
        "path",
        F.shiftrightunsigned(F.xxhash64("line"), 16).cast("decimal(15,0)").alias("h"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).cast("decimal(10,0)").alias("n"),
    )
    sums = rows.groupBy("path").agg(
        F.count("*").alias("lines"), F.sum("h").alias("h"), F.sum(F.col("h") * F.col("n")).alias("hn"), F.min("n").alias("first")
    )
    placed = F.col("hn") - F.col("first") * F.col("h")
    return sums.select("path", F.sha2(F.concat_ws(":", "lines", "h", placed), 256).alias("checksum"))


def with_checksums(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Add the ``checksum`` of its lines to each listed file (``path`` relative to ``folder``), whatever its size."""
    paths = [literal_path(folder_prefix(folder) + r.path) for r in files.select("path").toLocalIterator()]
    if not paths:
        return files.withColumn("checksum", F.lit(None).cast("string")).limit(0)
    text = spark.read.option("lineSep", "\n").text(paths)
    sums = fingerprints(text.select(relative_to(file_path(), folder).alias("path"), F.col("value").alias("line")))
    empty = F.sha2(F.lit("0"), 256)  # a file without lines
    return files.join(sums, "path", "left").withColumn("checksum", F.coalesce("checksum", empty))


def duplicate_deliveries(listing: DataFrame) -> DataFrame:
    """Checksums shared by two or more load files, with their sorted paths."""
    return (
        load_files(listing)
        .groupBy("checksum")
        .agg(F.count(F.lit(1)).alias("n_files"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("n_files") >= 2)
    )


def pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Load files whose (path, checksum) pair is not in the ledger."""
    recorded = ledger.select(F.col("name").alias("path"), "checksum")
    return (
        load_files(listing)
        .join(recorded, ["path", "checksum"], "left_anti")
        .select("path", "checksum", "size_bytes", "modified_at")
    )


def record_loaded_files(
    listing: DataFrame, ledger: DataFrame, load_id: int, recorded_at: datetime.datetime
) -> DataFrame:
    """The ledger with every pending file recorded under ``load_id``.

    Recording is idempotent: files already recorded are not pending, so a
    second run with the same inputs adds nothing.
    """
    new = pending_files(listing, ledger).select(
        F.col("path").alias("name"),
        "checksum",
        F.lit(int(load_id)).cast("bigint").alias("load_id"),
        fc.timestamp_ntz_literal(recorded_at).alias("recorded_at"),
    )
    return ledger.select("name", "checksum", "load_id", "recorded_at").unionByName(new)


def rewritten_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Load files recorded under their name before, but never with these bytes."""
    history = ledger.groupBy("name").agg(
        F.array_sort(F.collect_set("checksum")).alias("recorded_checksums"),
        F.max("load_id").alias("last_load_id"),
    )
    return (
        load_files(listing)
        .join(history, F.col("path") == F.col("name"))
        .where(~F.array_contains(F.col("recorded_checksums"), F.col("checksum")))
        .select("path", "checksum", "recorded_checksums", "last_load_id")
    )


# SQL twins over the ``feed_files`` listing and the ``file_ledger`` table.
LOAD_FILES_SQL = (
    "SELECT * FROM feed_files WHERE suffix(path, '.jsonl.gz') AND NOT regexp_matches(path, '(^|/)[_.]')"
)

SCAN_FOLDER_SQL = f"""
SELECT path, row_number() OVER (ORDER BY path)::BIGINT AS position FROM ({LOAD_FILES_SQL})"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT checksum, count(*)::BIGINT AS n_files, list_sort(list(path)) AS paths
FROM ({LOAD_FILES_SQL}) GROUP BY checksum HAVING count(*) >= 2"""

PENDING_FILES_SQL = f"""
SELECT path, checksum, size_bytes, modified_at FROM ({LOAD_FILES_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.name = f.path AND l.checksum = f.checksum)"""

REWRITTEN_FILES_SQL = f"""
WITH h AS (SELECT name, list_sort(list(DISTINCT checksum)) AS recorded_checksums,
                  max(load_id) AS last_load_id FROM file_ledger GROUP BY name)
SELECT f.path, f.checksum, h.recorded_checksums, h.last_load_id
FROM ({LOAD_FILES_SQL}) f JOIN h ON h.name = f.path
WHERE NOT list_contains(h.recorded_checksums, f.checksum)"""


def record_loaded_files_sql(load_id: int, recorded_at: str) -> str:
    """SQL twin of ``record_loaded_files``; ``recorded_at`` is a timestamp literal."""
    return f"""
SELECT name, checksum, load_id, recorded_at FROM file_ledger
UNION ALL
SELECT path AS name, checksum, {int(load_id)}::BIGINT AS load_id, TIMESTAMP '{recorded_at}' AS recorded_at
FROM ({PENDING_FILES_SQL})"""
