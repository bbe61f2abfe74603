"""Named jobs over a folder of tables.

Every function here takes a ``SparkSession`` and the folder that holds the
tables (``<folder>/<table>.parquet``) and returns a lazy DataFrame.  They
are thin: reading the inputs and calling the DataFrame-level functions of
``plans``, ``operators`` and ``functions``, where the work is described.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.dedup import last_images, latest_reviews
from reviewhouse.plans import analytics as A
from reviewhouse.plans import audit as AU
from reviewhouse.plans import charts as C
from reviewhouse.plans import files as FL
from reviewhouse.plans import ingest as IG
from reviewhouse.plans import recommend as RE
from reviewhouse.plans import records as RC
from reviewhouse.plans import report as RP
from reviewhouse.plans import senders as SD
from reviewhouse.plans import sketches as S
from reviewhouse.plans import texts as TX
from reviewhouse.plans import trends as TR
from reviewhouse.plans import upsert as U
from reviewhouse.plans import withdraw as W
from reviewhouse.schemas import REVIEW_BUSINESS
from reviewhouse.sources.jsonl import parse_lines
from reviewhouse.sources.tables import read_table
from reviewhouse.sources.warehouse import Warehouse
from reviewhouse.sources.workspace import fresh_folder


def current_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The current reviews of the stored append log."""
    return latest_reviews(read_table(spark, folder, "stored_reviews"))


def current_images(spark: SparkSession, folder: str) -> DataFrame:
    """The current image rows of the stored append log."""
    return last_images(read_table(spark, folder, "stored_images"))


def dedup_reviews_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current reviews: one row per key, the latest review time winning, ties to the latest arrival."""
    return current_reviews(spark, folder)


def dedup_images_last(spark: SparkSession, folder: str) -> DataFrame:
    """Current image rows: one per key, the last to arrive, whatever the time of its review."""
    return current_images(spark, folder)


def total_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Number of current reviews (one per key)."""
    return A.total_reviews(read_table(spark, folder, "stored_reviews"))


def unique_products(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct products among the current reviews."""
    return A.unique_products(read_table(spark, folder, "stored_reviews"))


def unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct reviewers among the current reviews."""
    return A.unique_users(read_table(spark, folder, "stored_reviews"))


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest review time of the current reviews (NULL when empty)."""
    return A.date_range(current_reviews(spark, folder))


def basic_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures in one row: reviews, products, reviewers and the time range."""
    return A.basic_overview(current_reviews(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per star rating and each rating's share of all reviews."""
    return A.rating_distribution(current_reviews(spark, folder))


def verified_vs_unverified(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and mean rating for verified and unverified purchases."""
    return A.verified_vs_unverified(current_reviews(spark, folder))


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most reviewed products with at least 5 reviews: ratings, votes, reviewers."""
    return A.product_popularity(current_reviews(spark, folder))


def product_stats_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every product with at least 5 reviews, same figures as the popularity report."""
    return A.product_popularity(current_reviews(spark, folder), limit=None)


def temporal_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month: reviews, mean rating, distinct products and reviewers."""
    return A.temporal_trends(current_reviews(spark, folder))


def user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """The 1000 most active reviewers with at least 3 reviews: ratings, products, votes."""
    return A.user_behavior(current_reviews(spark, folder))


def user_stats_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every reviewer with at least 3 reviews, with the verified-purchase share."""
    return A.user_stats_all(current_reviews(spark, folder))


def parent_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Product families by number of reviews, with variants and reviewers."""
    return A.parent_product_popularity(current_reviews(spark, folder))


def product_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and calendar month: reviews and mean rating."""
    return A.product_monthly_trends(current_reviews(spark, folder))


def monthly_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month and rating: reviews and share of the month."""
    return A.monthly_rating_distribution(current_reviews(spark, folder))


def top_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The three most reviewed products of each calendar month."""
    return A.top_products_by_month(current_reviews(spark, folder))


def verified_rating_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and purchase flag: reviews and mean rating."""
    return A.verified_rating_by_product(current_reviews(spark, folder))


def helpful_vote_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per helpful-vote value, unknown votes included, with shares."""
    return A.helpful_vote_distribution(current_reviews(spark, folder))


def review_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews stored in two or more versions: count, time span, rating movement."""
    return A.review_version_history(read_table(spark, folder, "stored_reviews"))


def orphan_images(spark: SparkSession, folder: str) -> DataFrame:
    """Current images that do not come from the current review of their key."""
    return A.orphan_images(current_reviews(spark, folder), current_images(spark, folder))


def reviews_with_images(spark: SparkSession, folder: str) -> DataFrame:
    """Every current review with its current image, if any."""
    return A.reviews_with_images(current_reviews(spark, folder), current_images(spark, folder))


def month_start_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trends with the first day of each month, for time axes."""
    return C.month_start_dates(current_reviews(spark, folder))


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data: monthly volume and mean rating by date."""
    return C.monthly_series(current_reviews(spark, folder))


def rating_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data: reviews per rating."""
    return C.rating_bars(current_reviews(spark, folder))


def user_verified_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Verified-purchase share of the most active reviewers."""
    return C.user_verified_ratio(current_reviews(spark, folder))


def user_helpfulness_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """The helpfulness figure of the most active reviewers, as the report plots it."""
    return C.user_helpfulness_ratio(current_reviews(spark, folder))


def user_activity_points(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data: activity against helpfulness of the most active reviewers."""
    return C.user_activity_points(current_reviews(spark, folder))


def hist_reviews_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of review counts of the most active reviewers (30 bins)."""
    return C.hist_reviews_per_user(current_reviews(spark, folder))


def hist_user_avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of mean ratings of the most active reviewers (20 bins)."""
    return C.hist_user_avg_rating(current_reviews(spark, folder))


def hist_verified_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of verified-purchase shares of the most active reviewers (20 bins)."""
    return C.hist_verified_ratio(current_reviews(spark, folder))


def top20_products(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data: the 20 most reviewed products."""
    return C.top20_products(current_reviews(spark, folder))


def product_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data: a repeatable seeded sample of the popular products."""
    return C.product_sample(current_reviews(spark, folder))



# ---------------------------------------------------------------------------
# A delivered batch: the load's cleaning steps, one at a time.


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_records")


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None, microsecond=0)


def _next_load_id(spark: SparkSession, folder: str) -> int:
    """One more than the greatest load id already stored (1 for an empty log)."""
    top = read_table(spark, folder, "stored_reviews").agg(F.max("load_id")).first()[0]
    return 1 if top is None else int(top) + 1


def cast_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered record: the rating truncated to a whole number in 0..255, else NULL."""
    return RC.cast_rating(_records(spark, folder))


def cast_verified_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered record: the purchase flag read as a boolean, else NULL."""
    return RC.cast_verified_purchase(_records(spark, folder))


def clean_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered record: the text as stored (line breaks cleaned only with an image)."""
    return RC.clean_review_text(_records(spark, folder))


def normalize_helpful_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered record: the helpful vote as an integer and whether it was readable."""
    return RC.normalize_helpful_votes(_records(spark, folder))


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered record: the review time as UTC wall-clock time in whole seconds."""
    return RC.epoch_to_timestamp(_records(spark, folder))


def split_review(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered record: whether it carries an image and how many items it lists."""
    return RC.split_review(_records(spark, folder))


def extract_first_image(spark: SparkSession, folder: str) -> DataFrame:
    """Image rows of the batch: key and first image of each accepted record with one."""
    return RC.extract_first_image(_records(spark, folder))


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the batch set aside, with the first reason that applies."""
    return RC.quarantine_bad_records(_records(spark, folder))


def stamp_ingest_time(spark: SparkSession, folder: str, load_time: datetime.datetime | None = None) -> DataFrame:
    """Accepted records of the batch with the one load time they are stored with."""
    return RC.stamp_ingest_time(_records(spark, folder), load_time or _now())


def existing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the delivered batch that are already stored."""
    return RC.existing_keys(_records(spark, folder), read_table(spark, folder, "stored_reviews"))


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records of the batch whose key is not stored yet (first load wins)."""
    return RC.insert_if_absent(_records(spark, folder), read_table(spark, folder, "stored_reviews"))


def approx_existing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each incoming key flagged when it may be stored (no false negatives)."""
    return RC.approx_existing_keys(_records(spark, folder), read_table(spark, folder, "stored_reviews"))


def late_reviews(spark: SparkSession, folder: str, min_lag_days: int = 30) -> DataFrame:
    """Accepted records whose file arrived more than 30 days after the review."""
    return RC.late_reviews(_records(spark, folder), read_table(spark, folder, "feed_files"), min_lag_days)


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per incoming key: new, newer, same time or older than the stored review."""
    assessed = IG.assess_records(_records(spark, folder))
    return U.snapshot_changes(read_table(spark, folder, "stored_reviews"), assessed)


def upsert_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Fold the delivered batch into the stored reviews; write and return the snapshot."""
    assessed = IG.assess_records(_records(spark, folder))
    snap = U.upsert_reviews(read_table(spark, folder, "stored_reviews"), assessed)
    return U.write_snapshot(snap, target or fresh_folder(spark, "reviews-snapshot"))


def upsert_images_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Fold the batch's first images into the stored image rows; write and return the snapshot."""
    assessed = IG.assess_records(_records(spark, folder))
    snap = U.upsert_images(read_table(spark, folder, "stored_images"), assessed)
    return U.write_snapshot(snap, target or fresh_folder(spark, "images-snapshot"))


# ---------------------------------------------------------------------------
# The batch load into a warehouse of Parquet tables.


def ingest_reviews(
    spark: SparkSession,
    folder: str,
    warehouse_root: str | None = None,
    load_id: int | None = None,
    load_time: datetime.datetime | None = None,
) -> DataFrame:
    """Load the delivered batch; return the review rows the load stored."""
    wh = Warehouse(spark, warehouse_root or fresh_folder(spark, "warehouse"), database=_db_name())
    load_id = _next_load_id(spark, folder) if load_id is None else load_id
    IG.load_records(wh, IG.assess_records(_records(spark, folder)), load_id, load_time or _now())
    return wh.load_rows("reviews", load_id).select(*wh.reviews().columns)


def append_reviews(
    spark: SparkSession,
    folder: str,
    warehouse_root: str | None = None,
    load_id: int | None = None,
    load_time: datetime.datetime | None = None,
) -> DataFrame:
    """Load the delivered batch; return ``(load_id, rows_written)``."""
    wh = Warehouse(spark, warehouse_root or fresh_folder(spark, "warehouse"), database=_db_name())
    load_id = _next_load_id(spark, folder) if load_id is None else load_id
    result = IG.load_records(wh, IG.assess_records(_records(spark, folder)), load_id, load_time or _now())
    return spark.createDataFrame([(result.load_id, result.reviews_written)], "load_id bigint, rows_written bigint")


def load_first_wins(
    spark: SparkSession,
    folder: str,
    warehouse_root: str | None = None,
    load_time: datetime.datetime | None = None,
) -> DataFrame:
    """Load only delivered reviews with new keys, each once; return the rows inserted."""
    wh = Warehouse(spark, warehouse_root or fresh_folder(spark, "warehouse"), database=_db_name())
    load_id = wh.reserve_load_id("delivered records", least=_next_load_id(spark, folder))
    stored = tuple(read_table(spark, folder, name) for name in ("stored_reviews", "stored_images"))
    assessed = IG.assess_records(_records(spark, folder))
    IG.load_records(wh, assessed, load_id, load_time or _now(), first_load_wins=True, stored=stored)
    return wh.load_rows("reviews", load_id).select(*REVIEW_BUSINESS, "source_file", "line_seq")


def withdraw_file(spark: SparkSession, folder: str, source_file: str | None = None) -> DataFrame:
    """What becomes of each current review of a file (by default the last by name) once the file is taken out."""
    stored = read_table(spark, folder, "stored_reviews")
    return W.withdrawn_reviews(stored, source_file or W.greatest_file(stored))


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months of the review trend that the delivered batch changes, before and after."""
    stored = read_table(spark, folder, "stored_reviews")
    published = TR.month_totals(latest_reviews(stored))
    return TR.restated_months(published, stored, IG.assess_records(_records(spark, folder)))


def reviewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per starting month of reviewers: how many are active again in each later month."""
    return TR.reviewer_retention(current_reviews(spark, folder))


def word_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: the current reviews that use it and their mean rating."""
    return TX.word_ratings(current_reviews(spark, folder))


def copied_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review texts that several reviewers posted."""
    return TX.copied_reviews(read_table(spark, folder, "stored_reviews"))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each reviewer that they haven't reviewed yet, by expected rating."""
    current = current_reviews(spark, folder).select("user_id", "asin", "rating")
    return RE.recommend(RE.learn(current), current)


def source_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivering source: records, rejects and late arrivals over parsed records and raw lines."""
    parts = [IG.assess_records(_records(spark, folder)), IG.assess_lines(_lines(spark, folder))]
    return SD.source_quality(parts, *(read_table(spark, folder, name) for name in ("feed_files", "file_sources")))


def _db_name() -> str:
    """A database name of its own for each warehouse a job creates."""
    return "reviews_" + uuid.uuid4().hex[:16]


# ---------------------------------------------------------------------------
# Raw lines of newly arrived files.


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def parse_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines parsed into the raw record schema, malformed lines flagged."""
    return parse_lines(_lines(spark, folder)).drop("line")


def ingest_review_lines(
    spark: SparkSession,
    folder: str,
    warehouse_root: str | None = None,
    load_id: int | None = None,
    load_time: datetime.datetime | None = None,
) -> DataFrame:
    """Load the raw lines; return each non-blank line's outcome, read back from the tables."""
    wh = Warehouse(spark, warehouse_root or fresh_folder(spark, "warehouse"), database=_db_name())
    load_id = _next_load_id(spark, folder) if load_id is None else load_id
    IG.load_records(wh, IG.assess_lines(_lines(spark, folder)), load_id, load_time or _now())
    return IG.stored_outcomes(wh, load_id)


def ingest_file_stats(spark: SparkSession, folder: str, batch_size: int = IG.BATCH_SIZE) -> DataFrame:
    """Per delivered file: records stored, batches, images and errors."""
    lines = _lines(spark, folder)
    return IG.file_stats(IG.assess_lines(lines), batch_size, lines=lines)


def ingest_folder_stats(spark: SparkSession, folder: str, landing: str = "incoming/") -> DataFrame:
    """Totals of the file counters over the landing folder, with the number of files."""
    lines = _lines(spark, folder)
    counters = IG.file_stats(IG.assess_lines(lines), lines=lines)
    files = FL.load_files(read_table(spark, folder, "feed_files")).where(F.col("path").startswith(landing))
    return IG.folder_stats(counters, files)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per file and reason, with the first such line."""
    return IG.reject_summary(IG.assess_lines(_lines(spark, folder)))


def load_reconciliation(spark: SparkSession, folder: str, landing: str = "incoming/") -> DataFrame:
    """Per landing file: lines read against blank, stored and rejected lines."""
    files = FL.load_files(read_table(spark, folder, "feed_files")).where(F.col("path").startswith(landing))
    return IG.reconciliation(_lines(spark, folder), files)


# ---------------------------------------------------------------------------
# Landing folders and the ledger of loaded files.


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files a load reads, with their position in path order."""
    return FL.scan_folder(read_table(spark, folder, "feed_files"))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once with the same bytes under different names."""
    return FL.duplicate_deliveries(read_table(spark, folder, "feed_files"))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files whose (name, checksum) pair is not yet in the ledger."""
    return FL.pending_files(read_table(spark, folder, "feed_files"), read_table(spark, folder, "file_ledger"))


def record_loaded_files(
    spark: SparkSession,
    folder: str,
    load_id: int | None = None,
    recorded_at: datetime.datetime | None = None,
) -> DataFrame:
    """The ledger with every pending landing file recorded under a new load id."""
    ledger = read_table(spark, folder, "file_ledger")
    if load_id is None:
        top = ledger.agg(F.max("load_id")).first()[0]
        load_id = 1 if top is None else int(top) + 1
    return FL.record_loaded_files(read_table(spark, folder, "feed_files"), ledger, load_id, recorded_at or _now())


def rewritten_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files loaded before under their name whose current bytes were never loaded."""
    return FL.rewritten_files(read_table(spark, folder, "feed_files"), read_table(spark, folder, "file_ledger"))


# ---------------------------------------------------------------------------
# Estimates for very large tables, and free-form SQL.


def approx_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers (HyperLogLog, within a few percent)."""
    return S.approx_unique_users(read_table(spark, folder, "stored_reviews"))


def approx_unique_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products (HyperLogLog, within a few percent)."""
    return S.approx_unique_products(read_table(spark, folder, "stored_reviews"))


def approx_monthly_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: exact reviews, estimated distinct reviewers and products."""
    return S.approx_monthly_unique_users(current_reviews(spark, folder))


def approx_top_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Products holding at least 1% of current reviews, from one bounded sketch per task."""
    return S.approx_top_products(current_reviews(spark, folder), share)


DEFAULT_ADHOC_SQL = (
    "SELECT r.asin, count(*) AS reviews, count(i.asin) AS with_image, avg(r.rating) AS avg_rating "
    "FROM reviews r LEFT JOIN review_images i USING (asin, user_id, parent_asin) GROUP BY r.asin"
)

# The default query in DuckDB, with the two views spelled out.
DEFAULT_ADHOC_SQL_TWIN = (
    A.CURRENT_REVIEWS_SQL
    + ", "
    + A.CURRENT_IMAGES_SQL
    + """
SELECT r.asin, count(*)::BIGINT AS reviews, count(i.asin)::BIGINT AS with_image, avg(r.rating)::DOUBLE AS avg_rating
FROM current_reviews r LEFT JOIN current_images i USING (asin, user_id, parent_asin) GROUP BY r.asin"""
)


def adhoc_sql(spark: SparkSession, folder: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Run ``sql`` over temporary views ``reviews`` and ``review_images`` of the current rows."""
    current_reviews(spark, folder).createOrReplaceTempView("reviews")
    current_images(spark, folder).createOrReplaceTempView("review_images")
    return spark.sql(sql)


def generate_report(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Run the report over the current reviews; return its manifest."""
    return RP.generate_report(current_reviews(spark, folder), out_folder or fresh_folder(spark, "report"))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: rows stored, distinct rows and keys, rows still current, time range."""
    return A.load_summary(read_table(spark, folder, "stored_reviews"))


def monthly_verified_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month: reviews, verified purchases and their share."""
    return A.monthly_verified_share(current_reviews(spark, folder))


def rating_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys stored in several versions, counted per (first rating, current rating)."""
    return A.rating_revisions(read_table(spark, folder, "stored_reviews"))


def product_rating_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per product with 5 or more reviews: shares of 1-star and 5-star reviews."""
    return A.product_rating_spread(current_reviews(spark, folder))


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: reviews, first and latest review, months with a review."""
    return A.reviewer_activity(current_reviews(spark, folder))


def image_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month: reviews and the share whose key has a current image."""
    return A.image_share_by_month(current_reviews(spark, folder), current_images(spark, folder))


def parent_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per product family and calendar month: reviews, mean rating and products."""
    return A.parent_rating_trend(current_reviews(spark, folder))


def audit_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and load: whether the ledger and the stored rows agree."""
    return AU.audit_store(*(read_table(spark, folder, t) for t in ("file_ledger", "stored_reviews", "stored_images")))


def rating_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: the moment at which its ratings changed most."""
    return TR.rating_turning_points(current_reviews(spark, folder))
