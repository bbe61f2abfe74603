"""Joining decisions about documents back to the documents themselves.

A document is known by its ``doc_id`` together with a fingerprint of its text,
so rows that repeat an id, or have none, each get the decision made for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.sources.workspace import ensure_checkpoint_dir


#: Most bytes that Spark hands to Python at once; its own limit of 64 MB fills much memory in each task.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same documents, whose texts go to Python in small batches.

    This holds for the whole session; a limit that the session was given stays.
    """
    conf = docs.sparkSession.conf
    if BATCH_SETTING not in conf.getAll:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return docs


def text_key() -> Column:
    return F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_key")


def documents(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``text_key``, ``text`` and the named columns; others, whatever their names, stay out of the way."""
    return in_small_batches(docs).select("doc_id", text_key(), F.coalesce("text", F.lit("")).alias("text"), *columns)


def if_small(frame: DataFrame, most: int = 1_000_000) -> DataFrame:
    """The frame, to be broadcast in a join if it has at most so many (narrow) rows; otherwise Spark chooses the join."""
    return F.broadcast(frame) if frame.limit(most + 1).count() <= most else frame


def same_document(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Joins rows of ``documents`` or of a whole table (``row``, see ``as_rows``) with decisions on ``doc_id`` and ``text_key``."""
    right = decisions.withColumnsRenamed({"doc_id": "decided_id", "text_key": "decided_key"})
    on = docs["doc_id"].eqNullSafe(right["decided_id"]) & (docs["text_key"] == right["decided_key"])
    return docs.join(right, on, how)


def as_rows(docs: DataFrame) -> DataFrame:
    """All columns of each document in ``row``, beside what identifies it, so that no names clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", text_key())


def stored(frame: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read from there."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
