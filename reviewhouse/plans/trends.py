"""How published figures and reviewers develop over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.operators import records as R
from reviewhouse.operators.dedup import latest_reviews
from reviewhouse.operators.keys import rows_for_keys
from reviewhouse.plans.analytics import CURRENT_REVIEWS_SQL
from reviewhouse.plans.upsert import NEW_LOAD_TIME, UPSERT_SNAPSHOT_SQL, resolve_reviews
from reviewhouse.schemas import KEY, REVIEW_COLUMNS


def _month() -> list[Column]:
    return [F.year("timestamp").alias("year"), F.month("timestamp").alias("month")]


def month_totals(reviews: DataFrame) -> DataFrame:
    """Number of reviews and sum of their ratings per calendar month."""
    return reviews.groupBy(*_month()).agg(F.count("*").alias("reviews"), F.sum("rating").alias("stars"))


def restated_months(published: DataFrame, stored_reviews: DataFrame, assessed: DataFrame) -> DataFrame:
    """The months whose figures a new load changes, with the figures before and after.

    ``published`` holds the ``month_totals`` of the current reviews.  Only the keys of the load
    are resolved again: each takes its old version out of one month and puts its new one into
    the same or another.  A month whose number of reviews and sum of ratings stay gives no row.
    """
    new = R.review_rows(assessed, 0, NEW_LOAD_TIME)
    touched = rows_for_keys(stored_reviews.select(*REVIEW_COLUMNS), new.select(*KEY))
    out = latest_reviews(touched).select(*_month(), F.lit(-1).alias("_n"), (-F.col("rating").cast("bigint")).alias("_stars"))
    back = resolve_reviews(touched, new).select(*_month(), F.lit(1).alias("_n"), F.col("rating").cast("bigint").alias("_stars"))
    moved = out.unionByName(back).groupBy("year", "month").agg(F.sum("_n").alias("_n"), F.sum("_stars").alias("_stars"))
    changed = moved.where((F.col("_n") != 0) | (F.col("_stars") != 0))
    count, stars = (F.coalesce(c, F.lit(0)) for c in ("reviews", "stars"))
    after, after_stars = count + F.col("_n"), stars + F.col("_stars")
    return changed.join(published, ["year", "month"], "left").select(
        "year", "month", count.alias("count_before"), after.alias("count_after"),
        F.try_divide(stars, count).alias("avg_before"), F.try_divide(after_stars, after).alias("avg_after"),
    )


def reviewer_retention(current: DataFrame) -> DataFrame:
    """Per month in which reviewers started and later month: how many of them are active again.

    Each reviewer is reduced to their active months before anything is grouped, so even the
    busiest holds only a few rows.
    """
    months = current.select("user_id", F.trunc(F.col("timestamp").cast("date"), "month").alias("month")).distinct()
    started = months.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    later = F.months_between("month", "cohort").cast("int")
    active = started.groupBy("cohort", later.alias("months_later")).agg(F.count("*").alias("active_reviewers"))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("active_reviewers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_reviewers", everyone).withColumn(
        "share", F.col("active_reviewers") / F.col("cohort_reviewers")
    )


def rating_turning_points(current: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Per product, the moment that best parts its ratings into two levels, if they differ.

    A moment is the time of a review with ``min_reviews`` or more reviews before it and from it on.
    The best one leaves the least squared differences from the two means; the earliest of equals
    counts.  Running totals are made within each day and over the days, so the reviews of a
    popular product are never sorted in one task.
    """
    day = F.col("timestamp").cast("date").alias("day")
    rating = F.col("rating").cast("bigint")
    times = current.groupBy("asin", day, "timestamp").agg(F.count("*").alias("n"), F.sum(rating).alias("s"), F.sum(rating * rating).alias("q"))
    days = times.groupBy("asin", "day").agg(*(F.sum(c).alias(c) for c in "nsq"))
    whole, before = Window.partitionBy("asin"), Window.partitionBy("asin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "asin", "day", *(F.sum(c).over(whole).alias(f"all_{c}") for c in "nsq"), *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"day_{c}") for c in "ns")
    ).where(F.col("all_n") >= 2 * min_reviews)
    earlier = Window.partitionBy("asin", "day").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    within = times.select("asin", "day", "timestamp", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"in_{c}") for c in "ns"))
    splits = within.join(days, ["asin", "day"]).select(
        "asin", "timestamp", "all_n", "all_s", "all_q", (F.col("day_n") + F.col("in_n")).alias("n1"), (F.col("day_s") + F.col("in_s")).alias("s1")
    ).withColumn("n2", F.col("all_n") - F.col("n1")).where((F.col("n1") >= min_reviews) & (F.col("n2") >= min_reviews))

    # What a split explains is gap * gap / sides, up to a factor of the product. Whole part and
    # remainder are taken in whole numbers, so equal splits compare as equal.
    exact = "decimal(19,0)"
    splits = splits.withColumn("gap", (F.col("all_n") * F.col("s1") - F.col("n1") * F.col("all_s")).cast(exact)).withColumn("sides", (F.col("n1") * F.col("n2")).cast(exact))
    splits = splits.where("gap != 0").withColumn("square", F.col("gap") * F.col("gap"))
    rank = [F.expr("-(square div sides)").alias("whole"), F.expr("-(cast(square % sides as double) / cast(sides as double))").alias("rest")]
    best = splits.groupBy("asin").agg(F.min(F.struct(*rank, "timestamp", "n1", "s1", "n2", "all_n", "all_s", "all_q", "square", "sides")).alias("b")).select("asin", "b.*")
    spread = (F.col("all_n") * F.col("all_q") - F.col("all_s") * F.col("all_s")).cast("double")
    return best.select(
        "asin", F.col("timestamp").alias("turned_at"), F.col("n1").alias("reviews_before"), F.col("n2").alias("reviews_after"),
        (F.col("s1") / F.col("n1")).alias("avg_before"), ((F.col("all_s") - F.col("s1")) / F.col("n2")).alias("avg_after"),
        F.least(F.col("square").cast("double") / F.col("sides").cast("double") / spread, F.lit(1.0)).alias("explained"),
    )


RESTATED_MONTHS_SQL = CURRENT_REVIEWS_SQL + f""",
b AS (SELECT year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month, count(*) AS n, sum(rating) AS s
      FROM current_reviews GROUP BY 1, 2),
a AS (SELECT year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month, count(*) AS n, sum(rating) AS s
      FROM ({UPSERT_SNAPSHOT_SQL}) GROUP BY 1, 2)
SELECT year, month, coalesce(b.n, 0)::BIGINT AS count_before, coalesce(a.n, 0)::BIGINT AS count_after,
       (b.s / b.n)::DOUBLE AS avg_before, (a.s / a.n)::DOUBLE AS avg_after
FROM b FULL JOIN a USING (year, month)
WHERE b.n IS DISTINCT FROM a.n OR b.s IS DISTINCT FROM a.s"""

REVIEWER_RETENTION_SQL = CURRENT_REVIEWS_SQL + """,
m AS (SELECT DISTINCT user_id, date_trunc('month', timestamp)::DATE AS month FROM current_reviews),
f AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY user_id),
size AS (SELECT cohort, count(*) AS n FROM f GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_later, count(*)::BIGINT AS active_reviewers,
       any_value(n)::BIGINT AS cohort_reviewers, count(*) / any_value(n) AS share
FROM m JOIN f USING (user_id) JOIN size USING (cohort) GROUP BY cohort, month"""


RATING_TURNING_POINTS_SQL = CURRENT_REVIEWS_SQL + """,
m AS (SELECT DISTINCT asin, timestamp AS t FROM current_reviews),
split AS (
  SELECT m.asin, t, count(*) FILTER (timestamp < t) AS n1, count(*) FILTER (timestamp >= t) AS n2,
         sum(rating::HUGEINT) FILTER (timestamp < t) AS s1, sum(rating::HUGEINT) FILTER (timestamp >= t) AS s2,
         sum(rating::HUGEINT * rating) AS q
  FROM m JOIN current_reviews c ON c.asin = m.asin GROUP BY m.asin, t),
best AS (
  SELECT *, s1 * s1 * n2 + s2 * s2 * n1 AS top, n1::HUGEINT * n2 AS bottom FROM split WHERE n1 >= 5 AND n2 >= 5
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY top // bottom DESC, (top % bottom) / bottom DESC, t) = 1)
SELECT asin, t AS turned_at, n1 AS reviews_before, n2 AS reviews_after, s1 / n1 AS avg_before, s2 / n2 AS avg_after,
       ((s1 * n2 - s2 * n1) ^ 2 / (n1 * n2)) / (q * (n1 + n2) - (s1 + s2) ^ 2) AS explained
FROM best WHERE s1 * n2 <> s2 * n1"""
