"""Analyses over the current reviews.

Each function takes the current reviews (see ``operators.dedup``) and returns
a lazy DataFrame.  All of them are single aggregations: Spark computes a
partial aggregate inside every map task and shuffles one row per group per
task, so a product or reviewer holding a large share of all reviews costs
no more network than any other.  Distinct counts are exact; top-k reports
plan as ``TakeOrderedAndProject`` (a bounded heap per task, no global sort).

Each query whose result can be stated in plain SQL has a DuckDB-compatible
twin below it, named for what it computes.  They read ``stored_reviews``
and ``stored_images`` by name and serve as tests of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.operators.dedup import latest_reviews
from reviewhouse.schemas import KEY

# Current reviews in SQL: the latest review time per key, ties to the latest
# arrival.  Every SQL twin below starts from this.
CURRENT_REVIEWS_SQL = """
WITH current_reviews AS (
  SELECT * FROM stored_reviews
  QUALIFY row_number() OVER (
    PARTITION BY asin, user_id, parent_asin
    ORDER BY timestamp DESC, load_id DESC, source_file DESC, line_seq DESC) = 1
)"""


DEDUP_REVIEWS_LATEST_SQL = CURRENT_REVIEWS_SQL + """
SELECT user_id, parent_asin, asin, title, text, rating, helpful_vote, verified_purchase, timestamp,
       ingest_ts, load_id, source_file, line_seq
FROM current_reviews"""

DEDUP_IMAGES_LAST_SQL = """
SELECT asin, parent_asin, user_id, small_image_url, medium_image_url, large_image_url, attachment_type,
       ingest_ts, load_id, source_file, line_seq
FROM stored_images
QUALIFY row_number() OVER (
  PARTITION BY asin, user_id, parent_asin ORDER BY load_id DESC, source_file DESC, line_seq DESC) = 1"""


def _positive_votes() -> Column:
    return F.sum(F.when(F.col("helpful_vote") > 0, F.col("helpful_vote")).otherwise(F.lit(0))).cast("bigint")


def _negative_votes() -> Column:
    return F.sum(F.when(F.col("helpful_vote") < 0, F.col("helpful_vote")).otherwise(F.lit(0))).cast("bigint")


def _month_columns() -> list[Column]:
    return [F.year("timestamp").alias("year"), F.month("timestamp").alias("month")]


# Every stored key keeps one current review with its own product and reviewer,
# so these three counts need no look at the versions: the log itself will do.


def total_reviews(reviews: DataFrame) -> DataFrame:
    """Number of current reviews, which is the number of distinct keys."""
    return reviews.select(*KEY).distinct().agg(F.count(F.lit(1)).alias("count"))


TOTAL_REVIEWS_SQL = CURRENT_REVIEWS_SQL + """
SELECT count(*)::BIGINT AS count FROM current_reviews"""


def unique_products(reviews: DataFrame) -> DataFrame:
    """Exact number of distinct products."""
    return reviews.agg(F.count_distinct("asin").alias("count"))


UNIQUE_PRODUCTS_SQL = CURRENT_REVIEWS_SQL + """
SELECT count(DISTINCT asin)::BIGINT AS count FROM current_reviews"""


def unique_users(reviews: DataFrame) -> DataFrame:
    """Exact number of distinct reviewers."""
    return reviews.agg(F.count_distinct("user_id").alias("count"))


UNIQUE_USERS_SQL = CURRENT_REVIEWS_SQL + """
SELECT count(DISTINCT user_id)::BIGINT AS count FROM current_reviews"""


def date_range(current: DataFrame) -> DataFrame:
    """Earliest and latest review time; both NULL when there are no reviews."""
    return current.agg(F.min("timestamp").alias("min_date"), F.max("timestamp").alias("max_date"))


DATE_RANGE_SQL = CURRENT_REVIEWS_SQL + """
SELECT min(timestamp) AS min_date, max(timestamp) AS max_date FROM current_reviews"""


def basic_overview(current: DataFrame) -> DataFrame:
    """Headline figures in one row, from a single aggregation."""
    return current.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_distinct("asin").alias("unique_products"),
        F.count_distinct("user_id").alias("unique_users"),
        F.min("timestamp").alias("min_date"),
        F.max("timestamp").alias("max_date"),
    )


def overview_bundle(current: DataFrame) -> dict[str, DataFrame | None]:
    """The headline results by name, each planned separately.

    A part whose plan cannot be built (a missing column, say) is ``None``
    rather than failing the others; nothing runs until a result is used.
    """
    parts = {
        "total_reviews": total_reviews,
        "unique_products": unique_products,
        "unique_users": unique_users,
        "date_range": date_range,
        "rating_distribution": rating_distribution,
        "verified_vs_unverified": verified_vs_unverified,
    }
    out: dict[str, DataFrame | None] = {}
    for name, build in parts.items():
        try:
            df = build(current)
            # Listing the columns resolves the plan, so a broken part fails here.
            out[name] = df if df.columns else None
        except Exception:
            out[name] = None
    return out


BASIC_OVERVIEW_SQL = CURRENT_REVIEWS_SQL + """
SELECT count(*)::BIGINT AS total_reviews,
       count(DISTINCT asin)::BIGINT AS unique_products,
       count(DISTINCT user_id)::BIGINT AS unique_users,
       min(timestamp) AS min_date, max(timestamp) AS max_date
FROM current_reviews"""


def rating_distribution(current: DataFrame) -> DataFrame:
    """Count per rating and its unrounded share of all reviews (0-100).

    The share divides by a window total over the grouped rows; a rating is a
    small integer (0-255), so that window never sees more than 256 rows.
    """
    counts = current.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "rating", "count", (F.col("count").cast("double") * F.lit(100.0) / total).alias("percentage")
    ).orderBy("rating")


RATING_DISTRIBUTION_SQL = CURRENT_REVIEWS_SQL + """
SELECT rating, count(*)::BIGINT AS count,
       count(*) * 100.0::DOUBLE / (SELECT count(*) FROM current_reviews) AS percentage
FROM current_reviews GROUP BY rating ORDER BY rating"""


def verified_vs_unverified(current: DataFrame) -> DataFrame:
    """Count and mean rating per purchase-flag value."""
    return current.groupBy("verified_purchase").agg(
        F.count(F.lit(1)).alias("count"), F.avg("rating").alias("avg_rating")
    )


VERIFIED_VS_UNVERIFIED_SQL = CURRENT_REVIEWS_SQL + """
SELECT verified_purchase, count(*)::BIGINT AS count, avg(rating)::DOUBLE AS avg_rating
FROM current_reviews GROUP BY verified_purchase"""


def product_stats(current: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Per product with at least ``min_reviews`` reviews: ratings, votes, reviewers."""
    return (
        current.groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg("rating").alias("avg_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            _positive_votes().alias("total_helpful_votes"),
            _negative_votes().alias("total_negative_votes"),
            F.count_distinct("user_id").alias("unique_reviewers"),
        )
        .where(F.col("review_count") >= min_reviews)
    )


def product_popularity(current: DataFrame, min_reviews: int = 5, limit: int | None = 100) -> DataFrame:
    """The most reviewed products; ties by ``asin``.  ``limit=None`` keeps all."""
    out = product_stats(current, min_reviews).orderBy(F.col("review_count").desc(), F.col("asin"))
    return out if limit is None else out.limit(limit)


_PRODUCT_STATS_SQL = CURRENT_REVIEWS_SQL + """
SELECT asin, count(*)::BIGINT AS review_count, avg(rating)::DOUBLE AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       sum(CASE WHEN helpful_vote > 0 THEN helpful_vote ELSE 0 END)::BIGINT AS total_helpful_votes,
       sum(CASE WHEN helpful_vote < 0 THEN helpful_vote ELSE 0 END)::BIGINT AS total_negative_votes,
       count(DISTINCT user_id)::BIGINT AS unique_reviewers
FROM current_reviews GROUP BY asin HAVING count(*) >= 5"""

PRODUCT_POPULARITY_SQL = _PRODUCT_STATS_SQL + """
ORDER BY review_count DESC, asin LIMIT 100"""

PRODUCT_STATS_ALL_SQL = _PRODUCT_STATS_SQL


def temporal_trends(current: DataFrame, limit: int | None = 1000) -> DataFrame:
    """Per calendar month: volume, mean rating, distinct products and users."""
    out = (
        current.groupBy(*_month_columns())
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg("rating").alias("avg_rating"),
            F.count_distinct("asin").alias("unique_products"),
            F.count_distinct("user_id").alias("unique_users"),
        )
        .orderBy("year", "month")
    )
    return out if limit is None else out.limit(limit)


TEMPORAL_TRENDS_SQL = CURRENT_REVIEWS_SQL + """
SELECT year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month,
       count(*)::BIGINT AS review_count, avg(rating)::DOUBLE AS avg_rating,
       count(DISTINCT asin)::BIGINT AS unique_products,
       count(DISTINCT user_id)::BIGINT AS unique_users
FROM current_reviews GROUP BY 1, 2 ORDER BY 1, 2 LIMIT 1000"""


def user_stats(current: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Per reviewer with at least ``min_reviews`` reviews."""
    return (
        current.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_reviews"),
            F.avg("rating").alias("avg_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.count_distinct("asin").alias("unique_products"),
            _positive_votes().alias("total_helpful_votes"),
            _negative_votes().alias("total_negative_votes"),
            F.count_if(F.col("verified_purchase")).alias("verified_purchases"),
        )
        .where(F.col("total_reviews") >= min_reviews)
    )


def user_behavior(current: DataFrame, min_reviews: int = 3, limit: int | None = 1000) -> DataFrame:
    """The most active reviewers; ties by ``user_id``.  ``limit=None`` keeps all."""
    out = user_stats(current, min_reviews).orderBy(F.col("total_reviews").desc(), F.col("user_id"))
    return out if limit is None else out.limit(limit)


_USER_STATS_SQL = CURRENT_REVIEWS_SQL + """
SELECT user_id, count(*)::BIGINT AS total_reviews, avg(rating)::DOUBLE AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       count(DISTINCT asin)::BIGINT AS unique_products,
       sum(CASE WHEN helpful_vote > 0 THEN helpful_vote ELSE 0 END)::BIGINT AS total_helpful_votes,
       sum(CASE WHEN helpful_vote < 0 THEN helpful_vote ELSE 0 END)::BIGINT AS total_negative_votes,
       count(*) FILTER (WHERE verified_purchase)::BIGINT AS verified_purchases
FROM current_reviews GROUP BY user_id HAVING count(*) >= 3"""

USER_BEHAVIOR_SQL = _USER_STATS_SQL + """
ORDER BY total_reviews DESC, user_id LIMIT 1000"""


def user_stats_all(current: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Every reviewer with enough reviews, with the verified-purchase share."""
    return user_stats(current, min_reviews).withColumn(
        "verified_ratio", F.col("verified_purchases").cast("double") / F.col("total_reviews")
    )


USER_STATS_ALL_SQL = (
    "WITH s AS (" + _USER_STATS_SQL + ")\n"
    "SELECT *, verified_purchases::DOUBLE / total_reviews AS verified_ratio FROM s"
)


def parent_product_popularity(current: DataFrame, min_reviews: int = 5, limit: int | None = 100) -> DataFrame:
    """Product families by number of reviews, with variants and reviewers."""
    out = (
        current.groupBy("parent_asin")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count_distinct("asin").alias("products"),
            F.avg("rating").alias("avg_rating"),
            F.count_distinct("user_id").alias("unique_reviewers"),
        )
        .where(F.col("review_count") >= min_reviews)
        .orderBy(F.col("review_count").desc(), F.col("parent_asin"))
    )
    return out if limit is None else out.limit(limit)


PARENT_PRODUCT_POPULARITY_SQL = CURRENT_REVIEWS_SQL + """
SELECT parent_asin, count(*)::BIGINT AS review_count, count(DISTINCT asin)::BIGINT AS products,
       avg(rating)::DOUBLE AS avg_rating, count(DISTINCT user_id)::BIGINT AS unique_reviewers
FROM current_reviews GROUP BY parent_asin HAVING count(*) >= 5
ORDER BY review_count DESC, parent_asin LIMIT 100"""


def product_monthly_trends(current: DataFrame) -> DataFrame:
    """Monthly volume and mean rating per product; empty months have no row."""
    return current.groupBy("asin", *_month_columns()).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating")
    )


PRODUCT_MONTHLY_TRENDS_SQL = CURRENT_REVIEWS_SQL + """
SELECT asin, year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month,
       count(*)::BIGINT AS review_count, avg(rating)::DOUBLE AS avg_rating
FROM current_reviews GROUP BY 1, 2, 3"""


def monthly_rating_distribution(current: DataFrame) -> DataFrame:
    """Count per month and rating, and its share of the month (0-100).

    The month total is a window over the grouped rows of one month, which
    hold at most 256 ratings.
    """
    counts = current.groupBy(*_month_columns(), "rating").agg(F.count(F.lit(1)).alias("count"))
    month_total = F.sum("count").over(Window.partitionBy("year", "month"))
    return counts.select(
        "year",
        "month",
        "rating",
        "count",
        (F.col("count").cast("double") * F.lit(100.0) / month_total).alias("percentage"),
    )


MONTHLY_RATING_DISTRIBUTION_SQL = CURRENT_REVIEWS_SQL + """
, c AS (SELECT year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month, rating,
               count(*)::BIGINT AS count
        FROM current_reviews GROUP BY 1, 2, 3)
SELECT year, month, rating, count,
       count * 100.0::DOUBLE / sum(count) OVER (PARTITION BY year, month) AS percentage
FROM c"""


def top_products_by_month(current: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most reviewed products of each month; ties by ``asin``.

    ``row_number() <= k`` plans as a partial ``WindowGroupLimit`` ahead of
    the shuffle by month, so each task sends at most ``k`` rows per month.
    """
    counts = current.groupBy(*_month_columns(), "asin").agg(F.count(F.lit(1)).alias("review_count"))
    w = Window.partitionBy("year", "month").orderBy(F.col("review_count").desc(), F.col("asin"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "month", "rank", "asin", "review_count")
    )


TOP_PRODUCTS_BY_MONTH_SQL = CURRENT_REVIEWS_SQL + """
, c AS (SELECT year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month, asin,
               count(*)::BIGINT AS review_count
        FROM current_reviews GROUP BY 1, 2, 3)
SELECT year, month, rank::INTEGER AS rank, asin, review_count FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY review_count DESC, asin) AS rank
  FROM c) WHERE rank <= 3"""


def verified_rating_by_product(current: DataFrame) -> DataFrame:
    """Per product and purchase flag: count and mean rating."""
    return current.groupBy("asin", "verified_purchase").agg(
        F.count(F.lit(1)).alias("count"), F.avg("rating").alias("avg_rating")
    )


VERIFIED_RATING_BY_PRODUCT_SQL = CURRENT_REVIEWS_SQL + """
SELECT asin, verified_purchase, count(*)::BIGINT AS count, avg(rating)::DOUBLE AS avg_rating
FROM current_reviews GROUP BY 1, 2"""


def helpful_vote_distribution(current: DataFrame) -> DataFrame:
    """Count per helpful-vote value (unknown votes as NULL) and its share.

    The number of distinct vote values is not bounded, so the total comes
    from an uncorrelated scalar subquery over the same grouped rows instead
    of a global window that would gather every group into one task.
    """
    counts = current.groupBy("helpful_vote").agg(F.count(F.lit(1)).alias("count"))
    total = counts.select(F.sum("count")).scalar()
    return counts.select(
        "helpful_vote", "count", (F.col("count").cast("double") * F.lit(100.0) / total).alias("percentage")
    )


HELPFUL_VOTE_DISTRIBUTION_SQL = CURRENT_REVIEWS_SQL + """
SELECT helpful_vote, count(*)::BIGINT AS count,
       count(*) * 100.0::DOUBLE / (SELECT count(*) FROM current_reviews) AS percentage
FROM current_reviews GROUP BY helpful_vote"""


def review_version_history(stored_reviews: DataFrame) -> DataFrame:
    """Keys stored in two or more distinct versions, with how the rating moved.

    One aggregation per key: repeated copies of a row share their arrival
    columns, so distinct arrivals count versions, and ``max_by`` over the
    version order picks the current rating without a second pass.
    """
    version = F.struct("timestamp", "load_id", "source_file", "line_seq")
    return (
        stored_reviews.groupBy(*KEY)
        .agg(
            F.count_distinct("load_id", "source_file", "line_seq").alias("versions"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.max_by("rating", version).alias("current_rating"),
        )
        .where(F.col("versions") >= 2)
    )


REVIEW_VERSION_HISTORY_SQL = CURRENT_REVIEWS_SQL + """
, v AS (SELECT asin, user_id, parent_asin,
               count(DISTINCT (load_id, source_file, line_seq))::BIGINT AS versions,
               min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
               min(rating) AS min_rating, max(rating) AS max_rating
        FROM stored_reviews GROUP BY 1, 2, 3 HAVING versions >= 2)
SELECT v.*, c.rating AS current_rating
FROM v JOIN current_reviews c USING (asin, user_id, parent_asin)"""


def orphan_images(current: DataFrame, images: DataFrame) -> DataFrame:
    """Current image rows that do not come from the current review of their key."""
    r = current.select(
        *KEY,
        F.col("load_id").alias("review_load_id"),
        F.col("source_file").alias("review_source_file"),
        F.col("line_seq").alias("review_line_seq"),
    )
    i = images.select(
        *KEY,
        F.col("load_id").alias("image_load_id"),
        F.col("source_file").alias("image_source_file"),
        F.col("line_seq").alias("image_line_seq"),
    )
    same_row = (
        (F.col("image_load_id") == F.col("review_load_id"))
        & (F.col("image_source_file") == F.col("review_source_file"))
        & (F.col("image_line_seq") == F.col("review_line_seq"))
    )
    return (
        i.join(r, KEY, "left")
        .where(F.col("review_load_id").isNull() | ~same_row)
        .select(*KEY, "image_load_id", "image_line_seq", "review_load_id", "review_line_seq")
    )


CURRENT_IMAGES_SQL = """
current_images AS (
  SELECT * FROM stored_images
  QUALIFY row_number() OVER (
    PARTITION BY asin, user_id, parent_asin
    ORDER BY load_id DESC, source_file DESC, line_seq DESC) = 1
)"""

ORPHAN_IMAGES_SQL = CURRENT_REVIEWS_SQL + ", " + CURRENT_IMAGES_SQL + """
SELECT i.asin, i.user_id, i.parent_asin, i.load_id AS image_load_id, i.line_seq AS image_line_seq,
       r.load_id AS review_load_id, r.line_seq AS review_line_seq
FROM current_images i LEFT JOIN current_reviews r USING (asin, user_id, parent_asin)
WHERE r.load_id IS NULL OR i.load_id <> r.load_id OR i.source_file <> r.source_file
   OR i.line_seq <> r.line_seq"""


def reviews_with_images(current: DataFrame, images: DataFrame) -> DataFrame:
    """Every current review with its current image, if any."""
    i = images.select(*KEY, "large_image_url", "attachment_type", F.lit(True).alias("_img"))
    return current.select(*KEY, "rating", "timestamp").join(i, KEY, "left").select(
        *KEY,
        "rating",
        "timestamp",
        F.coalesce(F.col("_img"), F.lit(False)).alias("has_image"),
        "large_image_url",
        "attachment_type",
    )


REVIEWS_WITH_IMAGES_SQL = CURRENT_REVIEWS_SQL + ", " + CURRENT_IMAGES_SQL + """
SELECT r.asin, r.user_id, r.parent_asin, r.rating, r.timestamp,
       i.asin IS NOT NULL AS has_image, i.large_image_url, i.attachment_type
FROM current_reviews r LEFT JOIN current_images i USING (asin, user_id, parent_asin)"""


def load_summary(stored_reviews: DataFrame) -> DataFrame:
    """What each load contributed to the reviews log and how much of it is still current.

    Per ``load_id``: rows stored (copies included), distinct rows, distinct
    keys, rows that are the current review of their key, the review-time
    range and the load time.  Two aggregations over the log and one over the
    current reviews, joined on the load id (one row per load).
    """
    per_load = stored_reviews.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file", "line_seq").alias("distinct_rows"),
        F.count_distinct(*KEY).alias("keys"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.max("ingest_ts").alias("ingest_ts"),
    )
    current = latest_reviews(stored_reviews).groupBy("load_id").agg(F.count(F.lit(1)).alias("current_rows"))
    return per_load.join(current, "load_id", "left").select(
        "load_id",
        "rows",
        "distinct_rows",
        "keys",
        F.coalesce(F.col("current_rows"), F.lit(0)).alias("current_rows"),
        "min_timestamp",
        "max_timestamp",
        "ingest_ts",
    )


LOAD_SUMMARY_SQL = CURRENT_REVIEWS_SQL + """
, p AS (SELECT load_id, count(*)::BIGINT AS rows,
               count(DISTINCT (source_file, line_seq))::BIGINT AS distinct_rows,
               count(DISTINCT (asin, user_id, parent_asin))::BIGINT AS keys,
               min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
               max(ingest_ts) AS ingest_ts
        FROM stored_reviews GROUP BY load_id),
c AS (SELECT load_id, count(*)::BIGINT AS current_rows FROM current_reviews GROUP BY load_id)
SELECT p.load_id, rows, distinct_rows, keys, coalesce(current_rows, 0)::BIGINT AS current_rows,
       min_timestamp, max_timestamp, ingest_ts
FROM p LEFT JOIN c USING (load_id)"""


def monthly_verified_share(current: DataFrame) -> DataFrame:
    """Per calendar month: reviews, verified purchases and their share."""
    return current.groupBy(*_month_columns()).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("verified_purchase")).alias("verified_purchases"),
        (F.count_if(F.col("verified_purchase")) / F.count(F.lit(1))).alias("verified_share"),
    )


MONTHLY_VERIFIED_SHARE_SQL = CURRENT_REVIEWS_SQL + """
SELECT year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month,
       count(*)::BIGINT AS review_count,
       count(*) FILTER (WHERE verified_purchase)::BIGINT AS verified_purchases,
       (count(*) FILTER (WHERE verified_purchase))::DOUBLE / count(*) AS verified_share
FROM current_reviews GROUP BY 1, 2"""


def rating_revisions(stored_reviews: DataFrame) -> DataFrame:
    """How ratings move between the first and the current version of a review.

    For keys stored in two or more distinct versions: the rating of the
    earliest version (by review time, ties to the earliest arrival) and of
    the current one, counted per pair.  ``min_by``/``max_by`` pick both in
    the same per-key aggregation; no window, no self-join.
    """
    version = F.struct("timestamp", "load_id", "source_file", "line_seq")
    per_key = stored_reviews.groupBy(*KEY).agg(
        F.count_distinct("load_id", "source_file", "line_seq").alias("versions"),
        F.min_by("rating", version).alias("first_rating"),
        F.max_by("rating", version).alias("current_rating"),
    )
    return (
        per_key.where(F.col("versions") >= 2)
        .groupBy("first_rating", "current_rating")
        .agg(F.count(F.lit(1)).alias("keys"))
    )


RATING_REVISIONS_SQL = """
WITH v AS (
  SELECT asin, user_id, parent_asin,
         count(DISTINCT (load_id, source_file, line_seq)) AS versions,
         arg_min(rating, (timestamp, load_id, source_file, line_seq)) AS first_rating,
         arg_max(rating, (timestamp, load_id, source_file, line_seq)) AS current_rating
  FROM stored_reviews GROUP BY 1, 2, 3)
SELECT first_rating, current_rating, count(*)::BIGINT AS keys FROM v WHERE versions >= 2 GROUP BY 1, 2"""


def product_rating_spread(current: DataFrame, min_reviews: int = 5) -> DataFrame:
    """How polarised each product's ratings are: shares of 1-star and 5-star reviews.

    Per product with at least ``min_reviews`` current reviews, in one
    aggregation with conditional counts.
    """
    n = F.count(F.lit(1))
    ones = F.count_if(F.col("rating") == 1)
    fives = F.count_if(F.col("rating") == 5)
    return (
        current.groupBy("asin")
        .agg(
            n.alias("review_count"),
            ones.alias("one_star"),
            fives.alias("five_star"),
            (ones / n).alias("one_star_share"),
            (fives / n).alias("five_star_share"),
            ((ones + fives) / n).alias("polarisation"),
        )
        .where(F.col("review_count") >= min_reviews)
    )


PRODUCT_RATING_SPREAD_SQL = CURRENT_REVIEWS_SQL + """
SELECT asin, count(*)::BIGINT AS review_count,
       count(*) FILTER (WHERE rating = 1)::BIGINT AS one_star,
       count(*) FILTER (WHERE rating = 5)::BIGINT AS five_star,
       (count(*) FILTER (WHERE rating = 1))::DOUBLE / count(*) AS one_star_share,
       (count(*) FILTER (WHERE rating = 5))::DOUBLE / count(*) AS five_star_share,
       (count(*) FILTER (WHERE rating IN (1, 5)))::DOUBLE / count(*) AS polarisation
FROM current_reviews GROUP BY asin HAVING count(*) >= 5"""


def reviewer_activity(current: DataFrame) -> DataFrame:
    """Per reviewer: first and latest current review, reviews and months with a review."""
    month = F.date_trunc("month", F.col("timestamp"))
    return current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.min("timestamp").alias("first_review"),
        F.max("timestamp").alias("last_review"),
        F.count_distinct(month).alias("active_months"),
    )


REVIEWER_ACTIVITY_SQL = CURRENT_REVIEWS_SQL + """
SELECT user_id, count(*)::BIGINT AS total_reviews, min(timestamp) AS first_review,
       max(timestamp) AS last_review,
       count(DISTINCT date_trunc('month', timestamp))::BIGINT AS active_months
FROM current_reviews GROUP BY user_id"""


def image_share_by_month(current: DataFrame, images: DataFrame) -> DataFrame:
    """Per calendar month: current reviews, those whose key has a current image, and the share.

    Both inputs come out of their dedup hash-partitioned on the key, so the
    join needs no exchange of its own.
    """
    flagged = current.select(*KEY, "timestamp").join(
        images.select(*KEY, F.lit(True).alias("_img")), KEY, "left"
    )
    with_image = F.count_if(F.col("_img").isNotNull())
    return flagged.groupBy(*_month_columns()).agg(
        F.count(F.lit(1)).alias("review_count"),
        with_image.alias("with_image"),
        (with_image / F.count(F.lit(1))).alias("image_share"),
    )


IMAGE_SHARE_BY_MONTH_SQL = CURRENT_REVIEWS_SQL + ", " + CURRENT_IMAGES_SQL + """
SELECT year(r.timestamp)::INTEGER AS year, month(r.timestamp)::INTEGER AS month,
       count(*)::BIGINT AS review_count, count(i.asin)::BIGINT AS with_image,
       count(i.asin)::DOUBLE / count(*) AS image_share
FROM current_reviews r LEFT JOIN current_images i USING (asin, user_id, parent_asin)
GROUP BY 1, 2"""


def parent_rating_trend(current: DataFrame) -> DataFrame:
    """Per product family and calendar month: current reviews, mean rating and products."""
    return current.groupBy("parent_asin", *_month_columns()).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("rating").alias("avg_rating"),
        F.count_distinct("asin").alias("products"),
    )


PARENT_RATING_TREND_SQL = CURRENT_REVIEWS_SQL + """
SELECT parent_asin, year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month,
       count(*)::BIGINT AS review_count, avg(rating)::DOUBLE AS avg_rating,
       count(DISTINCT asin)::BIGINT AS products
FROM current_reviews GROUP BY 1, 2, 3"""
