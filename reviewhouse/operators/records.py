"""Turning raw review records into stored rows, image rows and rejects.

A raw record is one line of a delivered file, with the fields of
``schemas.RAW_RECORD`` plus its position ``(source_file, line_no)``.
``assess`` adds the verdict on each record in one projection; the other
functions are projections of its output.  Nothing here shuffles: a load's
cleaning is one narrow stage that runs wherever the input partitions are.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import cleaning as fc
from reviewhouse.schemas import IMAGE_COLUMNS, IMAGE_FIELDS, KEY, RAW_FIELDS, REVIEW_COLUMNS


def assess(records: DataFrame, malformed: Column | None = None) -> DataFrame:
    """Add ``has_image`` and ``reject_reason`` (NULL when the record is accepted)."""
    return records.withColumn("has_image", fc.has_image()).withColumn(
        "reject_reason", fc.reject_reason(malformed)
    )


def accepted(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reject_reason").isNull())


def rejected(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reject_reason").isNotNull())


def _load_columns(load_id: int, load_time: datetime.datetime) -> list[Column]:
    return [
        fc.timestamp_ntz_literal(load_time).alias("ingest_ts"),
        F.lit(load_id).cast("bigint").alias("load_id"),
        F.col("source_file"),
        F.col("line_no").alias("line_seq"),
    ]


def review_rows(assessed: DataFrame, load_id: int, load_time: datetime.datetime) -> DataFrame:
    """Accepted records typed as rows of the reviews table.

    Key parts are kept exactly as sent; a missing title becomes ''; the text
    is cleaned as ``functions.cleaning.clean_text`` describes.
    """
    rows = accepted(assessed).select(
        "user_id",
        "parent_asin",
        "asin",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(fc.clean_text("text", F.col("has_image")), F.lit("")).alias("text"),
        fc.rating_smallint().alias("rating"),
        fc.vote_value().alias("helpful_vote"),
        fc.verified_boolean().alias("verified_purchase"),
        fc.epoch_ms_to_timestamp().alias("timestamp"),
        *_load_columns(load_id, load_time),
    )
    return rows.select(*REVIEW_COLUMNS)


def image_rows(assessed: DataFrame, load_id: int, load_time: datetime.datetime) -> DataFrame:
    """Key and first image of every accepted record that carries one."""
    img = fc.first_image()
    return (
        accepted(assessed)
        .where(F.col("has_image"))
        .select(
            *[F.col(c) for c in ["asin", "parent_asin", "user_id"]],
            *[img.getField(f).alias(f) for f in IMAGE_FIELDS],
            *_load_columns(load_id, load_time),
        )
        .select(*IMAGE_COLUMNS)
    )


def raw_record_text() -> Column:
    """The record as JSON text, for records that arrive already parsed."""
    return F.to_json(F.struct(*RAW_FIELDS))


def reject_rows(assessed: DataFrame, load_id: int, record: Column | None = None) -> DataFrame:
    """Rejected records with position, reason and the raw record text."""
    text = raw_record_text() if record is None else record
    return rejected(assessed).select(
        "source_file",
        F.col("line_no").alias("line_seq"),
        "reject_reason",
        text.alias("record"),
        F.lit(load_id).cast("bigint").alias("load_id"),
    )


def incoming_keys(records: DataFrame) -> DataFrame:
    """Distinct review keys of a batch whose three parts are all present."""
    return records.where(
        F.col("asin").isNotNull() & F.col("user_id").isNotNull() & F.col("parent_asin").isNotNull()
    ).select(*KEY).distinct()
