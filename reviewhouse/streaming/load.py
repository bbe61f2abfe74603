"""Continuous load: new files are cleaned and stored as they arrive.

Two stream sources feed the same micro-batch writer:

* ``landing_line_stream`` watches a landing folder for ``*.jsonl.gz`` files
  at any depth and yields their raw lines; line numbers are assigned inside
  each micro-batch, where every gzip file is read whole by one task.
* ``record_stream`` watches a folder of Parquet files holding raw records
  that already carry ``source_file`` and ``line_no``.

``StreamLoad`` is a ``foreachBatch`` writer.  It loads only files that the
ledger does not record yet, by name and checksum, whether a batch load or
another stream recorded them, and records them once their rows are stored.  A
new micro-batch reserves a load id, which is noted for it, and is written with
the batch load's own code (``plans.ingest``).  Each write replaces its own
``load_id`` partition, so a micro-batch that Spark replays after a failure
overwrites exactly its own earlier output and never that of another load.

Files read as lines are hashed as they pass.  Records that were parsed elsewhere
need a ``listing`` of the delivered files with their checksums; without one, every
record is stored and no file recorded.  The records of one file may come
in several micro-batches, so what this stream itself has recorded keeps nothing
out.  A file is picked up once, by path: the stream checkpoint
records the files it has consumed.  A file without any line gives a stream nothing
to see; a batch load records it.  No watermark is used and nothing is deduplicated
on the way in, so late reviews are always stored; the current-review views resolve
versions on read.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewhouse.functions import cleaning as fc
from reviewhouse.plans import ingest as IG
from reviewhouse.plans.files import fingerprints, pending_files
from reviewhouse.schemas import RAW_RECORD
from reviewhouse.sources.jsonl import MAX_BROADCAST_FILES, number_lines
from reviewhouse.sources.warehouse import Warehouse
from reviewhouse.sources.workspace import ensure_checkpoint_dir, file_path, relative_to

Listing = Callable[[SparkSession], DataFrame]

POSITIONED_RECORD = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()), *RAW_RECORD.fields]
)


def record_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of positioned raw records from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(POSITIONED_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


# Files per micro-batch of the landing stream, so that a backlog is worked
# off in bounded batches rather than one huge one.
LANDING_FILES_PER_TRIGGER = 1000


def landing_line_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = LANDING_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream of ``(source_file, line)`` from ``*.jsonl.gz`` files at any depth of ``folder``.

    ``source_file`` is the path relative to ``folder``.
    """
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.jsonl.gz")
        .option("lineSep", "\n")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rel = relative_to(file_path(), folder)
    return reader.load(folder).select(rel.alias("source_file"), F.col("value").alias("line"))


class StreamLoad:
    """``foreachBatch`` writer that stores each micro-batch as one load.

    ``listing`` gives the delivered files as they stand (``path, checksum,
    size_bytes, modified_at``); it's asked again for each micro-batch.
    """

    def __init__(self, warehouse_root: str, database: str, stream: str, first_load_id: int, lines: bool,
                 clock=None, batch_size: int = IG.BATCH_SIZE, listing: Listing | None = None):
        self.warehouse_root = warehouse_root
        self.database = database
        self.stream = stream
        self.first_load_id = int(first_load_id)
        self.lines = lines
        self.clock = clock or (lambda: datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None))
        self.batch_size = batch_size
        self.listing = listing

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch.sparkSession, self.warehouse_root, self.database)
        warehouse.refresh()
        if self.lines:
            cached = batch.persist()
            try:
                files = fingerprints(cached.select(F.col("source_file").alias("path"), "line"))
                unknown = {"size_bytes": F.lit(None).cast("bigint"), "modified_at": F.lit(None).cast("timestamp_ntz")}
                pending = self._pending(warehouse, files.withColumns(unknown))
                if (count := pending.count()) or warehouse.known_stream_load(self.stream, batch_id):
                    numbered = number_lines(cached, cached.select("source_file").distinct().count())
                    self._store(warehouse, batch_id, IG.assess_lines(_of_files(numbered, pending, count)), pending)
            finally:
                cached.unpersist()
        elif self.listing:
            sent = batch.select(F.col("source_file").alias("path")).distinct()
            pending = self._pending(warehouse, self.listing(batch.sparkSession).join(sent, "path", "left_semi"))
            if (count := pending.count()) or warehouse.known_stream_load(self.stream, batch_id):
                self._store(warehouse, batch_id, IG.assess_records(_of_files(batch, pending, count)), pending)
        else:
            self._store(warehouse, batch_id, IG.assess_records(batch))

    def _pending(self, warehouse: Warehouse, files: DataFrame) -> DataFrame:
        """The ``files`` that no other load has recorded.  Fixed, as they also say what to record in the end."""
        ensure_checkpoint_dir(warehouse.spark)
        others = warehouse.ledger().join(warehouse.stream_loads(self.stream), "load_id", "left_anti")
        return pending_files(files, others).checkpoint()

    def _store(self, warehouse: Warehouse, batch_id: int, assessed: DataFrame, files: DataFrame | None = None) -> None:
        load_id = warehouse.stream_load_id(self.stream, batch_id, self.first_load_id)
        now = self.clock()
        IG.load_records(warehouse, assessed, load_id, now, self.batch_size)
        if files is not None:
            warehouse.write_ledger(IG.ledger_rows(files, now), load_id)


def _of_files(rows: DataFrame, files: DataFrame, count: int) -> DataFrame:
    """``rows`` of the given files.  Under a counted bound the rows aren't shuffled, however large one file is."""
    names = files.select(F.col("path").alias("source_file"))
    return rows.join(F.broadcast(names) if count <= MAX_BROADCAST_FILES else names, "source_file", "left_semi")


def loaded_files(warehouse: Warehouse, stream: str) -> DataFrame:
    """Each file that ``stream`` has loaded and recorded, with its counters over all of its micro-batches."""
    loads = warehouse.stream_loads(stream)
    recorded = warehouse.ledger().join(loads, "load_id", "left_semi")
    checksums = recorded.groupBy("name").agg(F.max_by("checksum", "load_id").alias("checksum"))
    counters = warehouse.file_counters().join(loads, "load_id", "left_semi").withColumnRenamed("source_file", "name")
    sums = [F.sum(c).alias(c) for c in ("total_processed", "images_processed", "errors")]
    return checksums.join(counters.groupBy("name").agg(*sums), "name")


def start_load(
    stream: DataFrame,
    warehouse_root: str,
    checkpoint: str,
    database: str,
    first_load_id: int = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    listing: Listing | None = None,
) -> StreamingQuery:
    """Start the continuous load of ``stream`` into the warehouse at ``warehouse_root``.

    ``stream`` is either ``record_stream`` (records) or ``landing_line_stream``
    (raw lines).  With ``available_now`` the query consumes what has arrived
    and stops; otherwise it polls every ``processing_time``.  ``listing`` lets a
    stream of records consult the ledger (see ``StreamLoad``).
    """
    spark = stream.sparkSession
    Warehouse(spark, warehouse_root, database).create_tables()
    writer = StreamLoad(warehouse_root, database, checkpoint, first_load_id, lines="line" in stream.columns, listing=listing)
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", os.path.join(checkpoint, "load"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()
