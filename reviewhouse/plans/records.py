"""Per-record views of a delivered batch: the load's cleaning, one step at a time.

Each function takes raw records (``source_file, line_no`` and the raw review
fields) and shows what one cleaning step does to every record, or which
records a step keeps.  They are projections and filters only, so a batch of
any size is handled in one narrow stage.  SQL twins in DuckDB syntax follow
each function and read the batch as ``review_records``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import cleaning as fc
from reviewhouse.operators import keys as K
from reviewhouse.operators import records as R
from reviewhouse.plans import ingest
from reviewhouse.schemas import IMAGE_FIELDS

POSITION = ["source_file", "line_no"]

# DuckDB fragments mirroring ``functions.cleaning``.
WS = r"[ \t\n\x0B\f\r]"
HAS_IMAGE_SQL = "coalesce(len(images) > 0, false)"
RATING_SQL = "CASE WHEN rating > -1 AND rating < 256 THEN trunc(rating)::SMALLINT END"
VERIFIED_SQL = (
    f"CASE WHEN lower(regexp_replace(verified_purchase, '^{WS}+|{WS}+$', '', 'g')) "
    "IN ('true', 't', 'yes', 'y', '1') THEN true "
    f"WHEN lower(regexp_replace(verified_purchase, '^{WS}+|{WS}+$', '', 'g')) "
    "IN ('false', 'f', 'no', 'n', '0') THEN false END"
)
VOTE_UNKNOWN_SQL = (
    f"(helpful_vote IS NULL OR regexp_full_match(helpful_vote, '{WS}*') OR lower(helpful_vote) = 'null')"
)
VOTE_INT_SQL = "CASE WHEN regexp_full_match(helpful_vote, '-?[0-9]+') THEN TRY_CAST(helpful_vote AS BIGINT) END"
VOTE_SQL = f"CASE WHEN NOT {VOTE_UNKNOWN_SQL} THEN {VOTE_INT_SQL} END"
VOTE_OK_SQL = f"({VOTE_UNKNOWN_SQL} OR {VOTE_INT_SQL} IS NOT NULL)"
SECONDS_SQL = "CAST(trunc(timestamp / 1000.0) AS BIGINT)"
REVIEW_TIME_SQL = (
    f"CASE WHEN {SECONDS_SQL} BETWEEN 0 AND 4294967295 "
    f"THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds({SECONDS_SQL}) END"
)
FIRST_IMAGE_COMPLETE_SQL = (
    "coalesce(images[1] IS NOT NULL AND images[1].small_image_url IS NOT NULL "
    "AND images[1].medium_image_url IS NOT NULL AND images[1].large_image_url IS NOT NULL "
    "AND images[1].attachment_type IS NOT NULL, false)"
)
REJECT_REASON_SQL = f"""CASE
  WHEN {HAS_IMAGE_SQL} AND text IS NULL THEN 'null_text_with_image'
  WHEN {HAS_IMAGE_SQL} AND NOT {FIRST_IMAGE_COMPLETE_SQL} THEN 'incomplete_image'
  WHEN asin IS NULL OR user_id IS NULL OR parent_asin IS NULL THEN 'missing_key'
  WHEN ({RATING_SQL}) IS NULL THEN 'bad_rating'
  WHEN ({VERIFIED_SQL}) IS NULL THEN 'bad_verified'
  WHEN NOT {VOTE_OK_SQL} THEN 'bad_helpful_vote'
  WHEN ({REVIEW_TIME_SQL}) IS NULL THEN 'bad_timestamp'
END"""
ACCEPTED_SQL = f"SELECT * FROM review_records WHERE ({REJECT_REASON_SQL}) IS NULL"


def cast_rating(records: DataFrame) -> DataFrame:
    return records.select(*POSITION, fc.rating_smallint().alias("rating"))


CAST_RATING_SQL = f"SELECT source_file, line_no, {RATING_SQL} AS rating FROM review_records"


def cast_verified_purchase(records: DataFrame) -> DataFrame:
    return records.select(*POSITION, fc.verified_boolean().alias("verified_purchase"))


CAST_VERIFIED_PURCHASE_SQL = f"SELECT source_file, line_no, {VERIFIED_SQL} AS verified_purchase FROM review_records"


def clean_review_text(records: DataFrame) -> DataFrame:
    return records.select(*POSITION, fc.clean_text("text").alias("text_clean"))


CLEAN_REVIEW_TEXT_SQL = f"""
SELECT source_file, line_no,
       CASE WHEN {HAS_IMAGE_SQL} THEN replace(text, '<br /><br />', chr(10))
            ELSE coalesce(text, '') END AS text_clean
FROM review_records"""


def normalize_helpful_votes(records: DataFrame) -> DataFrame:
    return records.select(*POSITION, fc.vote_value().alias("helpful_vote"), fc.vote_ok().alias("vote_ok"))


NORMALIZE_HELPFUL_VOTES_SQL = (
    f"SELECT source_file, line_no, {VOTE_SQL} AS helpful_vote, {VOTE_OK_SQL} AS vote_ok FROM review_records"
)


def epoch_to_timestamp(records: DataFrame) -> DataFrame:
    return records.select(*POSITION, fc.epoch_ms_to_timestamp().alias("review_time"))


EPOCH_TO_TIMESTAMP_SQL = f"SELECT source_file, line_no, {REVIEW_TIME_SQL} AS review_time FROM review_records"


def split_review(records: DataFrame) -> DataFrame:
    return records.select(*POSITION, fc.has_image().alias("has_image"), fc.image_count().alias("image_count"))


SPLIT_REVIEW_SQL = f"""
SELECT source_file, line_no, {HAS_IMAGE_SQL} AS has_image,
       coalesce(len(images), 0)::INTEGER AS image_count
FROM review_records"""


def extract_first_image(records: DataFrame) -> DataFrame:
    """First-image rows of the accepted records, with their position."""
    assessed = R.assess(records)
    img = fc.first_image()
    return (
        R.accepted(assessed)
        .where(F.col("has_image"))
        .select(*POSITION, "asin", "parent_asin", "user_id", *[img.getField(f).alias(f) for f in IMAGE_FIELDS])
    )


EXTRACT_FIRST_IMAGE_SQL = f"""
SELECT source_file, line_no, asin, parent_asin, user_id,
       images[1].small_image_url AS small_image_url, images[1].medium_image_url AS medium_image_url,
       images[1].large_image_url AS large_image_url, images[1].attachment_type AS attachment_type
FROM ({ACCEPTED_SQL}) WHERE {HAS_IMAGE_SQL}"""


def quarantine_bad_records(records: DataFrame) -> DataFrame:
    """Rejected records with the first reason that applies."""
    return R.rejected(R.assess(records)).select(*POSITION, "reject_reason")


QUARANTINE_BAD_RECORDS_SQL = f"""
SELECT source_file, line_no, reason AS reject_reason FROM (
  SELECT source_file, line_no, {REJECT_REASON_SQL} AS reason FROM review_records)
WHERE reason IS NOT NULL"""


def stamp_ingest_time(records: DataFrame, load_time: datetime.datetime) -> DataFrame:
    """Every accepted record of one load carries the same load time."""
    return R.accepted(R.assess(records)).select(
        *POSITION, fc.timestamp_ntz_literal(load_time).alias("ingest_ts")
    )


def ingest_rows(records: DataFrame, load_id: int, load_time: datetime.datetime) -> DataFrame:
    """The rows the batch load appends to the reviews table, without writing them."""
    return R.review_rows(R.assess(records), load_id, load_time)


def ingest_rows_sql(load_id: int, load_time: str) -> str:
    """SQL twin of ``ingest_rows``; ``load_time`` is a timestamp literal."""
    return f"""
SELECT user_id, parent_asin, asin, coalesce(title, '') AS title,
       coalesce(CASE WHEN {HAS_IMAGE_SQL} THEN replace(text, '<br /><br />', chr(10)) ELSE text END, '') AS text,
       {RATING_SQL} AS rating, {VOTE_SQL} AS helpful_vote, {VERIFIED_SQL} AS verified_purchase,
       {REVIEW_TIME_SQL} AS timestamp, TIMESTAMP '{load_time}' AS ingest_ts,
       {int(load_id)}::BIGINT AS load_id, source_file, line_no AS line_seq
FROM ({ACCEPTED_SQL})"""


def existing_keys(records: DataFrame, stored: DataFrame) -> DataFrame:
    return K.existing_keys(R.incoming_keys(records), stored)


EXISTING_KEYS_SQL = """
SELECT DISTINCT asin, user_id, parent_asin FROM review_records r
WHERE asin IS NOT NULL AND user_id IS NOT NULL AND parent_asin IS NOT NULL
  AND EXISTS (SELECT 1 FROM stored_reviews s
              WHERE s.asin = r.asin AND s.user_id = r.user_id AND s.parent_asin = r.parent_asin)"""


def insert_if_absent(records: DataFrame, stored: DataFrame) -> DataFrame:
    batch = R.accepted(R.assess(records)).select(*POSITION, "asin", "user_id", "parent_asin")
    return K.insert_if_absent(batch, stored).select(*POSITION, "asin", "user_id", "parent_asin")


INSERT_IF_ABSENT_SQL = f"""
SELECT source_file, line_no, asin, user_id, parent_asin FROM ({ACCEPTED_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM stored_reviews s
                  WHERE s.asin = r.asin AND s.user_id = r.user_id AND s.parent_asin = r.parent_asin)"""

# One row per new key: the rows that ``ingest.first_of_new_keys`` lets in.
FIRST_WINS_SQL = f"""
SELECT asin, user_id, parent_asin, title, text, rating, helpful_vote, verified_purchase, timestamp, source_file, line_seq
FROM ({ingest_rows_sql(0, "1970-01-01 00:00:00")}) n
WHERE NOT EXISTS (SELECT 1 FROM stored_reviews s
                  WHERE s.asin = n.asin AND s.user_id = n.user_id AND s.parent_asin = n.parent_asin)
QUALIFY row_number() OVER (PARTITION BY asin, user_id, parent_asin ORDER BY source_file, line_seq) = 1"""


def approx_existing_keys(records: DataFrame, stored: DataFrame) -> DataFrame:
    return K.maybe_stored(R.incoming_keys(records), stored)


def late_reviews(records: DataFrame, files: DataFrame, min_lag_days: int = 30) -> DataFrame:
    return ingest.late_reviews(R.assess(records), files, min_lag_days)


LATE_REVIEWS_SQL = f"""
WITH a AS (SELECT source_file, line_no, asin, user_id, {REVIEW_TIME_SQL} AS review_time
           FROM ({ACCEPTED_SQL})),
j AS (SELECT a.*, f.modified_at AS file_time,
             epoch_us(f.modified_at) - epoch_us(a.review_time) AS lag_us
      FROM a JOIN feed_files f ON f.path = a.source_file)
SELECT source_file, line_no, asin, user_id, review_time, file_time,
       floor(lag_us / 86400000000)::BIGINT AS lag_days
FROM j WHERE lag_us > 30 * 86400000000"""
