"""What reviewers write: words and how they rate, and texts posted by several reviewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.dedup import latest_reviews
from reviewhouse.plans.analytics import CURRENT_REVIEWS_SQL
from reviewhouse.schemas import ARRIVAL, KEY


def _words(text: str) -> Column:
    """The runs of letters of a text in lower case; line-break markup is no text."""
    plain = F.regexp_replace(text, "(?i)<br />", " ")
    return F.transform(F.regexp_extract_all(plain, F.lit(r"(\p{L}+)")), F.lower)


def word_ratings(current: DataFrame) -> DataFrame:
    """Per word: the reviews that use it in title or text, each counted once, and their mean rating.

    Counts are summed within each task before the shuffle, so a word that every review
    uses is as cheap as a rare one.
    """
    words = F.array_distinct(F.concat(_words("title"), _words("text")))
    return current.select(F.explode(words).alias("word"), "rating").groupBy("word").agg(
        F.count("*").alias("review_count"), F.avg("rating").alias("avg_rating")
    )


def _plain_text() -> Column:
    """Text in lower case with single spaces; line-break markup counts as a space."""
    spaced = F.replace(F.lower("text"), F.lit("<br />"), F.lit(" "))
    return F.trim(F.regexp_replace(spaced, "[ \t\r\n]+", " "))


def copied_reviews(stored_reviews: DataFrame) -> DataFrame:
    """Texts that at least two reviewers posted, apart from letter case and spacing.

    Reviews are resolved and counted by the SHA-256 digest of their text, so long texts
    are never shuffled for it.  Only the texts of the copies found are gathered at the
    end, one per task and digest; two texts under one digest would stop the query.
    """
    digest = F.unhex(F.sha2("review_text", 256)).alias("digest")
    texts = stored_reviews.withColumn("review_text", _plain_text()).withColumn("digest", digest)
    hidden = F.when(F.col("review_text") != "", F.col("digest")).alias("digest")
    current = latest_reviews(texts.select(*KEY, *ARRIVAL, "timestamp", hidden)).where("digest IS NOT NULL")
    copied = current.groupBy("digest").agg(
        F.count_distinct("user_id").alias("reviewers"), F.count_distinct("asin").alias("products"),
        F.count("*").alias("review_count"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
    ).where("reviewers >= 2")
    bounds = texts.select("digest", "review_text").join(copied.select("digest"), "digest", "left_semi").groupBy("digest").agg(
        F.min("review_text").alias("lo"), F.max("review_text").alias("hi")
    )
    text = F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.raise_error(F.lit("two texts share a digest")))
    return copied.join(bounds, "digest").select(
        text.alias("review_text"), "reviewers", "products", "review_count", "first_timestamp", "last_timestamp"
    )


WORD_RATINGS_SQL = CURRENT_REVIEWS_SQL + r""",
parts AS (SELECT row_number() OVER () AS id, rating, unnest([title, text]) AS part FROM current_reviews),
words AS (SELECT DISTINCT id, rating,
                 lower(unnest(regexp_extract_all(regexp_replace(part, '<br />', ' ', 'gi'), '\p{L}+'))) AS word FROM parts)
SELECT word, count(*)::BIGINT AS review_count, avg(rating) AS avg_rating FROM words GROUP BY word"""

COPIED_REVIEWS_SQL = CURRENT_REVIEWS_SQL + r"""
SELECT trim(regexp_replace(replace(lower(text), '<br />', ' '), '[ \t\r\n]+', ' ', 'g'), ' ') AS review_text,
       count(DISTINCT user_id)::BIGINT AS reviewers, count(DISTINCT asin)::BIGINT AS products,
       count(*)::BIGINT AS review_count, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM current_reviews GROUP BY 1 HAVING review_text <> '' AND count(DISTINCT user_id) >= 2"""
