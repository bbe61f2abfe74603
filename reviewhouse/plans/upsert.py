"""Folding a new load into the stored tables.

An upsert never rewrites the table it reads.  It unions the stored rows with
the new load, resolves every key to one row, and writes the result as a new
snapshot folder.  Reviews resolve by review time, then by arrival; images by
arrival only.  Stored rows arrived before any row of the new load; inside
each side arrival is ``(load_id, source_file, line_seq)`` and
``(source_file, line_no)`` respectively.

The resolution is the same top-1-per-key window as ``operators.dedup``, so
its partial form collapses a key's versions inside each map task before the
shuffle.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import cleaning as fc
from reviewhouse.operators import records as R
from reviewhouse.operators.dedup import latest_per_key, latest_reviews
from reviewhouse.operators.keys import rows_for_keys
from reviewhouse.plans.analytics import CURRENT_REVIEWS_SQL
from reviewhouse.plans.records import ACCEPTED_SQL, HAS_IMAGE_SQL, REVIEW_TIME_SQL, ingest_rows_sql
from reviewhouse.schemas import ARRIVAL, IMAGE_FIELDS, KEY, REVIEW_BUSINESS, REVIEW_COLUMNS

NEW_LOAD_TIME = datetime.datetime(1970, 1, 1)


def _with_side(stored: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Union stored and new rows; new rows rank after every stored row and
    among themselves by (source_file, line_seq) only."""
    return stored.select(*columns, F.lit(0).alias("_side")).unionByName(
        new.withColumn("load_id", F.lit(0).cast("bigint")).select(*columns, F.lit(1).alias("_side"))
    )


def _arrival_desc() -> list:
    return [F.col("_side").desc()] + [F.col(c).desc() for c in ["load_id", "source_file", "line_seq"]]


def resolve_reviews(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """One row per key over stored rows and new typed review rows.

    Latest review time wins; equal times go to the later arrival.  Output:
    the business columns and ``source_file`` of the winning row.
    """
    both = _with_side(stored, new_rows, REVIEW_COLUMNS)
    order = [F.col("timestamp").desc()] + _arrival_desc()
    return latest_per_key(both, KEY, order).select(*REVIEW_BUSINESS, "source_file")


def resolve_images(stored_images: DataFrame, new_rows: DataFrame) -> DataFrame:
    """One image row per key: the last to arrive over stored and new rows."""
    cols = [*KEY, *IMAGE_FIELDS, "load_id", "source_file", "line_seq"]
    both = _with_side(stored_images, new_rows, cols)
    return latest_per_key(both, KEY, _arrival_desc()).select(*KEY, *IMAGE_FIELDS, "source_file")


def upsert_reviews(stored: DataFrame, assessed: DataFrame) -> DataFrame:
    """Stored reviews folded with the accepted records of a assessed batch."""
    return resolve_reviews(stored, R.review_rows(assessed, 0, NEW_LOAD_TIME))


def upsert_images(stored_images: DataFrame, assessed: DataFrame) -> DataFrame:
    """Stored image rows folded with the first images of a assessed batch."""
    return resolve_images(stored_images, R.image_rows(assessed, 0, NEW_LOAD_TIME))


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder ``path`` (failing if it exists) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def snapshot_changes(stored: DataFrame, assessed: DataFrame) -> DataFrame:
    """For each incoming key: new, newer, same_time or older than the stored review."""
    incoming = (
        R.accepted(assessed)
        .select(*KEY, fc.epoch_ms_to_timestamp().alias("ts"))
        .groupBy(*KEY)
        .agg(F.max("ts").alias("incoming_timestamp"))
    )
    # Only the versions of incoming keys can matter: filter them first, then
    # resolve just those keys.
    relevant = rows_for_keys(stored.select(*KEY, *ARRIVAL, "timestamp"), incoming.select(*KEY))
    current = latest_reviews(relevant).select(*KEY, F.col("timestamp").alias("stored_timestamp"))
    s, i = F.col("stored_timestamp"), F.col("incoming_timestamp")
    status = (
        F.when(s.isNull(), F.lit("new"))
        .when(i > s, F.lit("newer"))
        .when(i == s, F.lit("same_time"))
        .otherwise(F.lit("older"))
    )
    return incoming.join(current, KEY, "left").select(
        *KEY, status.alias("status"), "stored_timestamp", "incoming_timestamp"
    )


UPSERT_SNAPSHOT_SQL = f"""
WITH new_rows AS ({ingest_rows_sql(0, "1970-01-01 00:00:00")}),
both_sides AS (
  SELECT *, 0 AS side FROM stored_reviews
  UNION ALL BY NAME
  SELECT *, 1 AS side FROM new_rows)
SELECT asin, user_id, parent_asin, title, text, rating, helpful_vote, verified_purchase, timestamp,
       source_file
FROM both_sides
QUALIFY row_number() OVER (PARTITION BY asin, user_id, parent_asin
                           ORDER BY timestamp DESC, side DESC, load_id DESC, source_file DESC,
                                    line_seq DESC) = 1"""

UPSERT_IMAGES_SNAPSHOT_SQL = f"""
WITH new_rows AS (
  SELECT asin, user_id, parent_asin, images[1].small_image_url AS small_image_url,
         images[1].medium_image_url AS medium_image_url, images[1].large_image_url AS large_image_url,
         images[1].attachment_type AS attachment_type, 0::BIGINT AS load_id, source_file,
         line_no AS line_seq, 1 AS side
  FROM ({ACCEPTED_SQL}) WHERE {HAS_IMAGE_SQL}),
both_sides AS (
  SELECT asin, user_id, parent_asin, small_image_url, medium_image_url, large_image_url,
         attachment_type, load_id, source_file, line_seq, 0 AS side FROM stored_images
  UNION ALL SELECT * FROM new_rows)
SELECT asin, user_id, parent_asin, small_image_url, medium_image_url, large_image_url,
       attachment_type, source_file
FROM both_sides
QUALIFY row_number() OVER (PARTITION BY asin, user_id, parent_asin
                           ORDER BY side DESC, load_id DESC, source_file DESC, line_seq DESC) = 1"""

SNAPSHOT_CHANGES_SQL = CURRENT_REVIEWS_SQL + f""",
incoming AS (SELECT asin, user_id, parent_asin, max({REVIEW_TIME_SQL}) AS incoming_timestamp
             FROM ({ACCEPTED_SQL}) GROUP BY 1, 2, 3)
SELECT i.asin, i.user_id, i.parent_asin,
       CASE WHEN c.timestamp IS NULL THEN 'new'
            WHEN i.incoming_timestamp > c.timestamp THEN 'newer'
            WHEN i.incoming_timestamp = c.timestamp THEN 'same_time'
            ELSE 'older' END AS status,
       c.timestamp AS stored_timestamp, i.incoming_timestamp
FROM incoming i LEFT JOIN current_reviews c USING (asin, user_id, parent_asin)"""
