"""The stored tables: append-only Parquet logs, one partition per load.

``Warehouse`` owns a database of tables under one root folder:

* ``reviews``: every accepted review version, partitioned by ``load_id``;
* ``review_images``: the first image of every accepted record that has one;
* ``rejects``: records set aside, with their reason and raw text;
* ``file_ledger``: the files each load read, by name and checksum;
* ``load_file_stats``: the counters of each load, per file;
* ``snapshots``: compacted current rows, one folder per compaction, and (without
  a folder) loads that were written again after a compaction had covered them;
* ``withdrawals``: files whose rows have been taken out of the store.

Two folders beside them say whose a load id is: ``load_claims`` (one folder per
claim, see ``reserve_load_id``) and ``stream_loads`` (the load id of each
micro-batch of a continuous load).

A load writes only the folder of its own ``load_id`` partition: a new load
appends and a retried load replaces exactly what it wrote before, never more.
Loads that run at the same time share no folder, not even a temporary one.
Rows are range-partitioned and sorted on the review key before the write, so
each file covers a narrow key range and Parquet min/max statistics let key
lookups skip most files.  Files hold at most ``max_rows_per_file`` rows.

Readers see the log through ``current_reviews`` and ``current_images``,
which resolve every key to its current row (see ``operators.dedup``).
"""

from __future__ import annotations

import datetime
import hashlib
import random
import re
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.dedup import last_images, latest_reviews
from reviewhouse.operators.keys import split_by_keys
from reviewhouse.schemas import IMAGE_COLUMNS, KEY, REVIEW_COLUMNS

MAX_ROWS_PER_FILE = 50000

_REVIEWS_DDL = """
  user_id STRING, parent_asin STRING, asin STRING, title STRING, text STRING,
  rating SMALLINT, helpful_vote BIGINT, verified_purchase BOOLEAN,
  timestamp TIMESTAMP_NTZ, ingest_ts TIMESTAMP_NTZ, source_file STRING, line_seq BIGINT,
  load_id BIGINT"""

_IMAGES_DDL = """
  asin STRING, parent_asin STRING, user_id STRING, small_image_url STRING,
  medium_image_url STRING, large_image_url STRING, attachment_type STRING,
  ingest_ts TIMESTAMP_NTZ, source_file STRING, line_seq BIGINT, load_id BIGINT"""

_REJECTS_DDL = """
  source_file STRING, line_seq BIGINT, reject_reason STRING, record STRING, load_id BIGINT"""

_LEDGER_DDL = """
  name STRING, checksum STRING, recorded_at TIMESTAMP_NTZ, size_bytes BIGINT, modified_at TIMESTAMP_NTZ,
  load_id BIGINT"""

_SNAPSHOTS_DDL = """
  kind STRING, covered_through BIGINT, path STRING, written_at TIMESTAMP_NTZ"""

_WITHDRAWALS_DDL = "source_file STRING, through BIGINT, withdrawn_at TIMESTAMP_NTZ"

_FILE_STATS_DDL = """
  source_file STRING, total_processed BIGINT, total_inserted BIGINT, batches_processed BIGINT,
  images_processed BIGINT, errors BIGINT, load_id BIGINT"""

# Tables with one partition per load.
_LOAD_TABLES = {
    "reviews": _REVIEWS_DDL,
    "review_images": _IMAGES_DDL,
    "rejects": _REJECTS_DDL,
    "file_ledger": _LEDGER_DDL,
    "load_file_stats": _FILE_STATS_DDL,
}

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)


class Warehouse:
    """The reviews, review_images, rejects, file_ledger and load_file_stats tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "reviews_db",
                 max_rows_per_file: int = MAX_ROWS_PER_FILE):
        if not _NAME.match(database):
            raise ValueError(f"bad database name: {database!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.max_rows_per_file = int(max_rows_per_file)

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def create_tables(self) -> None:
        """Create the database and every table if missing; safe to repeat.

        Re-attaching to an existing root picks up the loads already written.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for name, ddl in _LOAD_TABLES.items():
            if self.spark.catalog.tableExists(self.table(name)):
                continue
            self.spark.sql(
                f"CREATE TABLE {self.table(name)} ({ddl}) USING parquet PARTITIONED BY (load_id) "
                f"LOCATION '{self.root}/{name}'"
            )
            self._recover_partitions(name)
        for name, folder, ddl in (("snapshots", "snapshot_log", _SNAPSHOTS_DDL), ("withdrawals", "withdrawals", _WITHDRAWALS_DDL)):
            if not self.spark.catalog.tableExists(self.table(name)):
                self.spark.sql(f"CREATE TABLE {self.table(name)} ({ddl}) USING parquet LOCATION '{self.root}/{folder}'")

    def refresh(self) -> None:
        """See the loads that other sessions have written since this one attached the tables."""
        self.create_tables()
        for name in _LOAD_TABLES:
            self._recover_partitions(name)
        self.spark.catalog.refreshTable(self.table("withdrawals"))

    # Load ids -------------------------------------------------------------

    def next_load_id(self) -> int:
        """An id above every load that any table holds.  It is not taken: loads call ``reserve_load_id``."""
        number = F.regexp_extract("partition", r"load_id=(\d+)", 1).try_cast("bigint")
        partitions = [self.spark.sql(f"SHOW PARTITIONS {self.table(n)}") for n in _LOAD_TABLES]
        top = reduce(DataFrame.union, partitions).agg(F.max(number)).first()[0]
        return int(top or 0) + 1

    def reserve_load_id(self, owner: str, wanted: int | None = None, least: int = 1) -> int:
        """Take a load id that no other load has or ever gets, before the load does any work.

        Each load writes a claim into a folder of its own under the id, and only
        then reads all claims on that id.  Of two loads that meet, the later
        writer is sure to see the other's claim, so at most one goes on with the
        id; the others (perhaps both) leave it unused and try a higher one.
        This needs nothing from the storage but that a listing shows finished
        writes, so batch loads and streams of different sessions can share a store.

        ``owner`` says whose the load is.  ``wanted`` repeats an earlier load of
        the same owner under its id; if the id belongs to another load, a new one
        is taken instead.
        """
        self.refresh()
        if wanted is not None:
            owners = {r.owner for r in self._claims(int(wanted))}
            if owners == {owner}:
                return int(wanted)
            if not owners and self._claim(int(wanted), owner):
                return int(wanted)
        candidate = max(self.next_load_id(), int(least))
        while self._claims(candidate) or not self._claim(candidate, owner):
            candidate += 1
        return candidate

    def _claims(self, load_id: int) -> list:
        return self._small_rows(f"load_claims/load_id={load_id}", "owner string, claim string")

    def _claim(self, load_id: int, owner: str) -> bool:
        """Write a claim on ``load_id``; true if it's the only one."""
        self._write_small_row(f"load_claims/load_id={load_id}/claim={uuid.uuid4().hex}", owner=F.lit(owner))
        if len(self._claims(load_id)) == 1:
            return True
        time.sleep(random.uniform(0, 1))  # so that loads which met here don't meet at the next id as well
        return False

    def _write_small_row(self, folder: str, **values: Column) -> None:
        self.spark.range(1, numPartitions=1).select(*(v.alias(k) for k, v in values.items())).write.parquet(f"{self.root}/{folder}")

    def _small_rows(self, folder: str, schema: str) -> list:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}").collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    @staticmethod
    def _stream_folder(stream: str) -> str:
        return "stream_loads/stream=" + hashlib.sha256(stream.encode()).hexdigest()[:32]

    def known_stream_load(self, stream: str, batch_id: int) -> int | None:
        """The load id that a micro-batch got before, if it is replayed."""
        rows = self._small_rows(f"{self._stream_folder(stream)}/batch_id={int(batch_id)}", "load_id bigint")
        return int(rows[0].load_id) if rows else None

    def stream_load_id(self, stream: str, batch_id: int, least: int = 1) -> int:
        """The load id of a micro-batch: its own if it is replayed, else a new one (at least ``least``)."""
        load_id = self.known_stream_load(stream, batch_id)
        if load_id is None:
            load_id = self.reserve_load_id(f"stream {stream}", least=least)
            self._write_small_row(f"{self._stream_folder(stream)}/batch_id={int(batch_id)}", load_id=F.lit(load_id).cast("bigint"))
        return load_id

    def stream_loads(self, stream: str) -> DataFrame:
        """The load ids (``load_id``) of all micro-batches of ``stream``."""
        schema = "load_id bigint, batch_id bigint"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{self._stream_folder(stream)}").select("load_id")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], "load_id bigint")

    def _recover_partitions(self, name: str) -> None:
        """Register load partitions already present under the table folder.

        A brand-new table has no folder yet, and so nothing to recover.
        """
        try:
            self.spark.sql(f"ALTER TABLE {self.table(name)} RECOVER PARTITIONS")
        except Exception as err:
            text = str(err)
            if "FileNotFoundException" not in text and "does not exist" not in text:
                raise

    def write_load(self, name: str, rows: DataFrame, load_id: int, sort_key: list[str] | None = None) -> None:
        """Replace partition ``load_id`` of table ``name`` with ``rows``."""
        self._outdate_snapshots(name, load_id)
        columns = [c for c in self.spark.table(self.table(name)).columns if c != "load_id"]
        data = rows.select(*columns)
        if sort_key:
            position = [*sort_key, "source_file", "line_seq"]  # spreads the copies of one review over tasks
            data = data.repartitionByRange(*position).sortWithinPartitions(*position)
        # Written straight into the partition's folder: jobs that write into one
        # table folder at the same time would clear away each other's temporary files.
        folder = f"{self.root}/{name}/load_id={int(load_id)}"
        try:
            data.write.mode("overwrite").option("maxRecordsPerFile", self.max_rows_per_file).parquet(folder)
            self.spark.sql(f"ALTER TABLE {self.table(name)} ADD IF NOT EXISTS PARTITION (load_id = {int(load_id)})")
            self.spark.catalog.refreshTable(self.table(name))
        finally:
            self._outdate_snapshots(name, load_id)  # also those made while the load was written

    def write_reviews(self, rows: DataFrame, load_id: int) -> None:
        self.write_load("reviews", rows, load_id, KEY)

    def write_images(self, rows: DataFrame, load_id: int) -> None:
        self.write_load("review_images", rows, load_id, KEY)

    def write_rejects(self, rows: DataFrame, load_id: int) -> None:
        self.write_load("rejects", rows, load_id)

    def write_ledger(self, rows: DataFrame, load_id: int) -> None:
        """Record the files of load ``load_id``; done last, after its rows are stored."""
        self.write_load("file_ledger", rows, load_id)

    def ledger(self) -> DataFrame:
        return self.spark.table(self.table("file_ledger")).select("name", "checksum", "load_id", "recorded_at")

    def adopt_ledger(self, entries: DataFrame) -> None:
        """Take over ledger entries of an earlier store (``name, checksum, load_id, recorded_at``)."""
        self.create_tables()
        columns = self.spark.table(self.table("file_ledger")).columns
        unknown = {"size_bytes": F.lit(None).cast("bigint"), "modified_at": F.lit(None).cast("timestamp_ntz")}
        entries.withColumns(unknown).select(*columns).repartition("load_id").write.insertInto(self.table("file_ledger"))
        self._recover_partitions("file_ledger")

    def reviews(self) -> DataFrame:
        return self._without_withdrawn(self.spark.table(self.table("reviews"))).select(*REVIEW_COLUMNS)

    def images(self) -> DataFrame:
        return self._without_withdrawn(self.spark.table(self.table("review_images"))).select(*IMAGE_COLUMNS)

    # Withdrawn files ------------------------------------------------------

    def _without_withdrawn(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of withdrawn files; loads after the withdrawal count again."""
        withdrawn = self.spark.table(self.table("withdrawals"))
        if not withdrawn.inputFiles():
            return rows
        latest = withdrawn.groupBy(F.col("source_file").alias("_file")).agg(F.max("through").alias("_through"))
        gone = (F.col("source_file") == F.col("_file")) & (F.col("load_id") <= F.col("_through"))
        return rows.join(latest, gone, "left_anti")

    def withdraw_file(self, source_file: str) -> None:
        """Take every stored row of ``source_file`` out of the reviews and images.

        One row notes the file and the last load it could have come with, and
        every reader leaves the file's rows out from then on, so that undoing a
        delivery costs the same whatever the size of the store, and a failure
        can't leave half of it behind.  Snapshots that hold rows of the file are
        no longer used.  The ledger keeps the file's checksum: the same bytes
        stay out, while a corrected file of that name loads as a new one.
        """
        self.refresh()
        now = _now()
        first = {}
        for kind in ("reviews", "review_images"):
            rows = self.spark.table(self.table(kind)).where(F.col("source_file") == source_file)
            first[kind] = rows.agg(F.min("load_id")).first()[0]
        through = self.reserve_load_id(f"withdrawal of {source_file}")
        row = self.spark.createDataFrame([(source_file, through, now)], self.spark.table(self.table("withdrawals")).schema)
        row.coalesce(1).write.insertInto(self.table("withdrawals"))
        for kind, load_id in first.items():
            if load_id is not None:
                self._log_snapshot(kind, load_id, None, _now())

    def rejects(self) -> DataFrame:
        return self.spark.table(self.table("rejects"))

    def file_counters(self) -> DataFrame:
        return self.spark.table(self.table("load_file_stats"))

    def load_rows(self, name: str, load_id: int) -> DataFrame:
        """Rows of one load; the filter on the partition column prunes the scan."""
        return self.spark.table(self.table(name)).where(F.col("load_id") == int(load_id))

    def current_reviews(self) -> DataFrame:
        """One row per key: the latest compacted snapshot folded with later loads."""
        return self._current("reviews", self.reviews(), latest_reviews)

    def current_images(self) -> DataFrame:
        """One image row per key: the latest compacted snapshot folded with later loads."""
        return self._current("review_images", self.images(), last_images)

    def current_reviews_from_log(self) -> DataFrame:
        """The current reviews resolved from the whole log, ignoring snapshots."""
        return latest_reviews(self.reviews())

    # Compaction -----------------------------------------------------------
    #
    # Resolving a key's versions takes a maximum under a total order, so the
    # current rows of (snapshot of loads <= n) + (loads > n) equal those of
    # the whole log.  Only snapshot rows whose key occurs in the later loads
    # need resolving again; they are picked out by a size-checked broadcast
    # of key fingerprints, so the snapshot itself is never shuffled.  A
    # snapshot is no longer used once a load that it covers is written again.

    def _outdate_snapshots(self, kind: str, load_id: int) -> None:
        """Notes that a load was written again, if a snapshot in use covers it."""
        if kind in ("reviews", "review_images") and (snap := self._snapshot(kind)) and snap[0] >= int(load_id):
            self._log_snapshot(kind, load_id, None, _now())

    def _log_snapshot(self, kind: str, load_id: int, path: str | None, at: datetime.datetime) -> None:
        row = self.spark.createDataFrame(
            [(kind, int(load_id), path, at)], "kind string, covered_through bigint, path string, written_at timestamp_ntz"
        )
        row.coalesce(1).write.insertInto(self.table("snapshots"))

    def _snapshot(self, kind: str) -> tuple[int, str] | None:
        self.create_tables()
        rows = self.spark.table(self.table("snapshots")).where(F.col("kind") == kind).collect()  # one per compaction
        again = [r for r in rows if r.path is None]
        usable = [
            r for r in rows
            if r.path and not any(a.covered_through <= r.covered_through and a.written_at >= r.written_at for a in again)
        ]
        top = max(usable, key=lambda r: (r.covered_through, r.written_at, r.path), default=None)
        return None if top is None else (int(top.covered_through), top.path)

    def _current(self, kind: str, log: DataFrame, resolve) -> DataFrame:
        snap = self._snapshot(kind)
        if snap is None:
            return resolve(log)
        covered, path = snap
        base = self.spark.read.parquet(path).select(*log.columns)
        later = log.where(F.col("load_id") > covered)
        touched, untouched = split_by_keys(base, later.select(*KEY))
        return untouched.unionByName(resolve(touched.unionByName(later)))

    def compact(self, kind: str = "reviews", from_log: bool = False) -> str | None:
        """Write the current rows of ``kind`` as a new snapshot folder and record it.

        Returns the folder, or None when no load is newer than the last
        snapshot.  The snapshot is written under a fresh name, never over one
        being read, and recorded last.
        """
        began = _now()
        log = self.reviews() if kind == "reviews" else self.images()
        resolve = latest_reviews if kind == "reviews" else last_images
        through = log.agg(F.max("load_id")).first()[0]
        if through is None:
            return None
        snap = self._snapshot(kind)
        if snap is not None and snap[0] >= through and not from_log:
            return None
        current = resolve(log) if from_log else self._current(kind, log, resolve)
        path = f"{self.root}/snapshots/{kind}/through={int(through)}-{uuid.uuid4().hex[:8]}"
        current.repartitionByRange(*KEY).sortWithinPartitions(*KEY).write.parquet(path)
        self._log_snapshot(kind, through, path, began)
        return path

    def register_views(self) -> None:
        """Expose the current rows as temporary views ``reviews`` and ``review_images``."""
        self.current_reviews().createOrReplaceTempView("reviews")
        self.current_images().createOrReplaceTempView("review_images")
