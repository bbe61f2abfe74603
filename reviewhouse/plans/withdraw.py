"""Undoing a bad delivery.

Taking a file out of the store changes the current review of exactly those keys
whose current review came from the file: an earlier version returns if another
file holds one, else the review is gone.  Only the versions of the file's own keys
are looked at; all others are dropped by a key filter before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.dedup import latest_reviews
from reviewhouse.operators.keys import rows_for_keys
from reviewhouse.plans.analytics import CURRENT_REVIEWS_SQL
from reviewhouse.schemas import ARRIVAL, KEY
from reviewhouse.sources.warehouse import Warehouse
from reviewhouse.sources.workspace import ensure_checkpoint_dir


def greatest_file(stored_reviews: DataFrame) -> str | None:
    """The greatest file name of the log, in byte order."""
    return stored_reviews.agg(F.max("source_file")).first()[0]


def withdrawn_reviews(stored_reviews: DataFrame, source_file: str | None) -> DataFrame:
    """One row per key whose current review came from ``source_file``, with what replaces it.

    ``outcome`` is ``restored`` if a row of another file takes over, else ``removed``.
    """
    rows = stored_reviews.select(*KEY, *ARRIVAL, "timestamp", "rating")
    of_file = F.col("source_file") == F.lit(source_file)
    versions = rows_for_keys(rows, rows.where(of_file).select(*KEY))
    withdrawn = latest_reviews(versions).where(of_file).select(
        *KEY, F.col("timestamp").alias("withdrawn_timestamp"), F.col("rating").alias("withdrawn_rating")
    )
    restored = latest_reviews(versions.where(~of_file)).select(
        *KEY, F.col("timestamp").alias("restored_timestamp"), F.col("rating").alias("restored_rating"),
        F.col("source_file").alias("restored_file"),
    )
    outcome = F.when(F.col("restored_file").isNull(), F.lit("removed")).otherwise(F.lit("restored"))
    return withdrawn.join(restored, KEY, "left").select(
        *KEY, outcome.alias("outcome"), "withdrawn_timestamp", "withdrawn_rating",
        "restored_timestamp", "restored_rating", "restored_file",
    )


def withdraw(warehouse: Warehouse, source_file: str) -> DataFrame:
    """Take the file's rows out of the warehouse and say what became of its reviews."""
    warehouse.refresh()
    ensure_checkpoint_dir(warehouse.spark)
    changes = withdrawn_reviews(warehouse.reviews(), source_file).checkpoint()  # the store as it was before
    warehouse.withdraw_file(source_file)
    return changes


WITHDRAWN_REVIEWS_SQL = CURRENT_REVIEWS_SQL + """,
bad AS (SELECT max(source_file) AS file FROM stored_reviews),
after AS (
  SELECT * FROM stored_reviews WHERE source_file <> (SELECT file FROM bad)
  QUALIFY row_number() OVER (PARTITION BY asin, user_id, parent_asin
                             ORDER BY timestamp DESC, load_id DESC, source_file DESC, line_seq DESC) = 1)
SELECT c.asin, c.user_id, c.parent_asin,
       CASE WHEN a.asin IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       c.timestamp AS withdrawn_timestamp, c.rating AS withdrawn_rating,
       a.timestamp AS restored_timestamp, a.rating AS restored_rating, a.source_file AS restored_file
FROM current_reviews c LEFT JOIN after a
  ON a.asin = c.asin AND a.user_id = c.user_id AND a.parent_asin = c.parent_asin
WHERE c.source_file = (SELECT file FROM bad)"""
