"""Chart-ready datasets derived from the analyses.

The report's panels (rating bars, monthly volume and mean rating, top
products, reviewer histograms and scatters) are produced as tables rather
than pictures, so any plotting tool can draw them.  Each function here is a
projection or small aggregation over a result of ``plans.analytics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.histogram import equal_width_histogram, histogram_sql
from reviewhouse.plans import analytics as A


def month_start_dates(current: DataFrame, limit: int | None = 1000) -> DataFrame:
    """Monthly trends with ``date``, the first day of the month, for time axes."""
    return with_month_start(A.temporal_trends(current, limit))


def with_month_start(trends: DataFrame) -> DataFrame:
    """Add ``date`` to rows of ``temporal_trends``."""
    return trends.select(
        "year",
        "month",
        F.make_date("year", "month", F.lit(1)).alias("date"),
        "review_count",
        "avg_rating",
        "unique_products",
        "unique_users",
    )


MONTH_START_DATES_SQL = A.CURRENT_REVIEWS_SQL + """
, t AS (SELECT year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month,
               count(*)::BIGINT AS review_count, avg(rating)::DOUBLE AS avg_rating,
               count(DISTINCT asin)::BIGINT AS unique_products,
               count(DISTINCT user_id)::BIGINT AS unique_users
        FROM current_reviews GROUP BY 1, 2 ORDER BY 1, 2 LIMIT 1000)
SELECT year, month, make_date(year, month, 1) AS date, review_count, avg_rating,
       unique_products, unique_users FROM t"""


def monthly_series(current: DataFrame) -> DataFrame:
    """Monthly volume and mean rating, ordered by date; no row for empty months."""
    return series_of(month_start_dates(current))


def series_of(month_starts: DataFrame) -> DataFrame:
    """Chart columns of ``month_start_dates`` rows, by date."""
    return month_starts.select("date", "review_count", "avg_rating").orderBy("date")


MONTHLY_SERIES_SQL = A.CURRENT_REVIEWS_SQL + """
SELECT make_date(year(timestamp)::INTEGER, month(timestamp)::INTEGER, 1) AS date,
       count(*)::BIGINT AS review_count, avg(rating)::DOUBLE AS avg_rating
FROM current_reviews GROUP BY 1 ORDER BY 1 LIMIT 1000"""


def rating_bars(current: DataFrame) -> DataFrame:
    """Reviews per rating, ascending."""
    return bars_of(A.rating_distribution(current))


def bars_of(distribution: DataFrame) -> DataFrame:
    return distribution.select("rating", "count").orderBy("rating")


RATING_BARS_SQL = A.CURRENT_REVIEWS_SQL + """
SELECT rating, count(*)::BIGINT AS count FROM current_reviews GROUP BY rating ORDER BY rating"""


def user_verified_ratio(current: DataFrame) -> DataFrame:
    """Share of verified purchases for the most active reviewers."""
    return verified_ratio_of(A.user_behavior(current))


def verified_ratio_of(users: DataFrame) -> DataFrame:
    """Verified-purchase share of ``user_behavior`` rows."""
    return users.select(
        "user_id",
        "total_reviews",
        "verified_purchases",
        (F.col("verified_purchases").cast("double") / F.col("total_reviews")).alias("verified_ratio"),
    )


_TOP_USERS_SQL = A.CURRENT_REVIEWS_SQL + """
, u AS (SELECT user_id, count(*)::BIGINT AS total_reviews, avg(rating)::DOUBLE AS avg_rating,
               sum(CASE WHEN helpful_vote > 0 THEN helpful_vote ELSE 0 END)::BIGINT AS total_helpful_votes,
               sum(CASE WHEN helpful_vote < 0 THEN helpful_vote ELSE 0 END)::BIGINT AS total_negative_votes,
               count(*) FILTER (WHERE verified_purchase)::BIGINT AS verified_purchases
        FROM current_reviews GROUP BY user_id HAVING count(*) >= 3
        ORDER BY total_reviews DESC, user_id LIMIT 1000)"""

USER_VERIFIED_RATIO_SQL = _TOP_USERS_SQL + """
SELECT user_id, total_reviews, verified_purchases,
       verified_purchases::DOUBLE / total_reviews AS verified_ratio FROM u"""


def _helpfulness_ratio():
    # The divisor is the negative-vote total when it is above zero, else 1.
    # That total sums only negative votes and so is never above zero: the
    # figure always equals the helpful-vote total.  Kept as the report plots it.
    neg = F.col("total_negative_votes")
    return (
        F.col("total_helpful_votes").cast("double")
        / F.when(neg > 0, neg.cast("double")).otherwise(F.lit(1.0))
    ).alias("helpfulness_ratio")


def user_helpfulness_ratio(current: DataFrame) -> DataFrame:
    """The helpfulness figure of the most active reviewers."""
    return helpfulness_of(A.user_behavior(current))


def helpfulness_of(users: DataFrame) -> DataFrame:
    return users.select("user_id", "total_helpful_votes", "total_negative_votes", _helpfulness_ratio())


USER_HELPFULNESS_RATIO_SQL = _TOP_USERS_SQL + """
SELECT user_id, total_helpful_votes, total_negative_votes,
       total_helpful_votes::DOUBLE / CASE WHEN total_negative_votes > 0
                                          THEN total_negative_votes::DOUBLE ELSE 1.0 END
         AS helpfulness_ratio FROM u"""


def user_activity_points(current: DataFrame) -> DataFrame:
    """Scatter data: activity against helpfulness for the most active reviewers."""
    return activity_points_of(A.user_behavior(current))


def activity_points_of(users: DataFrame) -> DataFrame:
    return users.select("user_id", "total_reviews", _helpfulness_ratio())


USER_ACTIVITY_POINTS_SQL = _TOP_USERS_SQL + """
SELECT user_id, total_reviews,
       total_helpful_votes::DOUBLE / CASE WHEN total_negative_votes > 0
                                          THEN total_negative_votes::DOUBLE ELSE 1.0 END
         AS helpfulness_ratio FROM u"""


def hist_reviews_per_user(current: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of review counts of the most active reviewers."""
    return equal_width_histogram(A.user_behavior(current), "total_reviews", bins)


HIST_REVIEWS_PER_USER_SQL = histogram_sql(_TOP_USERS_SQL + " SELECT * FROM u", "total_reviews", 30)


def hist_user_avg_rating(current: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of mean ratings of the most active reviewers."""
    return equal_width_histogram(A.user_behavior(current), "avg_rating", bins)


HIST_USER_AVG_RATING_SQL = histogram_sql(_TOP_USERS_SQL + " SELECT * FROM u", "avg_rating", 20)


def hist_verified_ratio(current: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of verified-purchase shares of the most active reviewers."""
    return equal_width_histogram(user_verified_ratio(current), "verified_ratio", bins)


HIST_VERIFIED_RATIO_SQL = histogram_sql(
    _TOP_USERS_SQL + " SELECT verified_purchases::DOUBLE / total_reviews AS verified_ratio FROM u",
    "verified_ratio",
    20,
)


def top20_products(current: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most reviewed products of the popularity report."""
    return top_of(A.product_popularity(current, limit=n), n)


def top_of(popularity: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows of ``product_popularity`` rows, in report order."""
    return (
        popularity.orderBy(F.col("review_count").desc(), F.col("asin"))
        .limit(n)
        .select("asin", "review_count")
    )


TOP20_PRODUCTS_SQL = A.CURRENT_REVIEWS_SQL + """
SELECT asin, count(*)::BIGINT AS review_count FROM current_reviews
GROUP BY asin HAVING count(*) >= 5 ORDER BY review_count DESC, asin LIMIT 20"""


def product_sample(current: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """Up to ``n`` popular products, chosen by a seeded hash of ``asin``.

    The choice depends only on the seed and the data, so a rerun draws the
    same rows; when ``n`` covers every row, every row is returned.
    """
    return sample_of(A.product_popularity(current), n, seed)


def sample_of(popularity: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    rows = popularity.select("asin", "review_count", "avg_rating")
    return rows.orderBy(F.xxhash64(F.lit(seed), F.col("asin")), F.col("asin")).limit(n)


PRODUCT_SAMPLE_SQL = A.CURRENT_REVIEWS_SQL + """
SELECT asin, count(*)::BIGINT AS review_count, avg(rating)::DOUBLE AS avg_rating
FROM current_reviews GROUP BY asin HAVING count(*) >= 5 ORDER BY review_count DESC, asin LIMIT 100"""
