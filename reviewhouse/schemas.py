"""Schemas and column groups shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# A review is identified by product, reviewer and product family.
KEY = ["asin", "user_id", "parent_asin"]

# Arrival order of a stored row: the load that wrote it, then the file and
# the line within that file.  Used only to break ties between versions.
ARRIVAL = ["load_id", "source_file", "line_seq"]

IMAGE_FIELDS = ["small_image_url", "medium_image_url", "large_image_url", "attachment_type"]

IMAGE_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f in IMAGE_FIELDS])

# One review as it appears on a line of a delivered file.  The vote and the
# purchase flag are read as text so that dirty values reach the cleaning step.
RAW_RECORD = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("helpful_vote", T.StringType()),
        T.StructField("verified_purchase", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("images", T.ArrayType(IMAGE_STRUCT)),
    ]
)

RAW_FIELDS = [f.name for f in RAW_RECORD.fields]

# Columns of the stored reviews table, in order.
REVIEW_COLUMNS = [
    "user_id",
    "parent_asin",
    "asin",
    "title",
    "text",
    "rating",
    "helpful_vote",
    "verified_purchase",
    "timestamp",
    "ingest_ts",
    "load_id",
    "source_file",
    "line_seq",
]

REVIEW_TABLE = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("rating", T.ShortType()),
        T.StructField("helpful_vote", T.LongType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_seq", T.LongType()),
    ]
)

# Business columns: everything a reader of the reviews table cares about,
# without the load bookkeeping.
REVIEW_BUSINESS = [
    "asin",
    "user_id",
    "parent_asin",
    "title",
    "text",
    "rating",
    "helpful_vote",
    "verified_purchase",
    "timestamp",
]

IMAGE_COLUMNS = ["asin", "parent_asin", "user_id", *IMAGE_FIELDS, "ingest_ts", "load_id", "source_file", "line_seq"]

IMAGE_TABLE = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["asin", "parent_asin", "user_id", *IMAGE_FIELDS]]
    + [
        T.StructField("ingest_ts", T.TimestampNTZType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_seq", T.LongType()),
    ]
)

REJECT_TABLE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_seq", T.LongType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("record", T.StringType()),
        T.StructField("load_id", T.LongType()),
    ]
)

# Reasons a record is set aside, in the order they are tested; the first
# that applies is reported.
REJECT_REASONS = [
    "malformed_json",
    "null_text_with_image",
    "incomplete_image",
    "missing_key",
    "bad_rating",
    "bad_verified",
    "bad_helpful_vote",
    "bad_timestamp",
]

LEDGER_TABLE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)
