"""The report command: every analysis over the current reviews, saved as tables.

The current reviews are resolved once and written, with only the columns
the analyses use, to a folder inside the report; every analysis then reads
that table.  Writing it, rather than caching it, cuts the lineage: a lost
executor costs a re-read of a small Parquet table, never a second
deduplication of the whole log.  Chart datasets read the written result of
the analysis they are drawn from, so ``user_behavior`` and friends are
computed once.

Each result replaces its folder under the report root.  A failing analysis
is recorded as ``failed`` and everything that depends on it as ``skipped``;
the rest still run.  The manifest lists, per analysis, its status and the
number of rows written.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewhouse.functions.histogram import equal_width_histogram
from reviewhouse.plans import analytics as A
from reviewhouse.plans import charts as C

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["asin", "user_id", "parent_asin", "rating", "helpful_vote", "verified_purchase", "timestamp"]

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)

# name -> (what it needs, how to compute it from the needed results).
# "current" is the written table of current reviews.
ANALYSES: dict[str, tuple[tuple[str, ...], Callable[..., DataFrame]]] = {
    "total_reviews": (("current",), A.total_reviews),
    "unique_products": (("current",), A.unique_products),
    "unique_users": (("current",), A.unique_users),
    "date_range": (("current",), A.date_range),
    "rating_distribution": (("current",), A.rating_distribution),
    "verified_vs_unverified": (("current",), A.verified_vs_unverified),
    "product_popularity": (("current",), A.product_popularity),
    "temporal_trends": (("current",), A.temporal_trends),
    "user_behavior": (("current",), A.user_behavior),
    "month_start_dates": (("temporal_trends",), C.with_month_start),
    "user_verified_ratio": (("user_behavior",), C.verified_ratio_of),
    "user_helpfulness_ratio": (("user_behavior",), C.helpfulness_of),
    "rating_bars": (("rating_distribution",), C.bars_of),
    "monthly_series": (("month_start_dates",), C.series_of),
    "user_activity_points": (("user_behavior",), C.activity_points_of),
    "hist_reviews_per_user": (("user_behavior",), lambda u: equal_width_histogram(u, "total_reviews", 30)),
    "hist_user_avg_rating": (("user_behavior",), lambda u: equal_width_histogram(u, "avg_rating", 20)),
    "hist_verified_ratio": (("user_verified_ratio",), lambda v: equal_width_histogram(v, "verified_ratio", 20)),
    "top20_products": (("product_popularity",), C.top_of),
    "product_sample": (("product_popularity",), C.sample_of),
}


def generate_report(current: DataFrame, out_folder: str, parallelism: int = 4) -> DataFrame:
    """Write every analysis of ``current`` under ``out_folder``; return the manifest.

    Analyses run in waves: each wave holds every analysis whose inputs are
    written, and its members run as concurrent Spark jobs from
    ``parallelism`` threads, so small aggregations share the cluster instead
    of queueing behind each other.
    """
    spark: SparkSession = current.sparkSession
    base = os.path.join(out_folder, "_current_reviews")
    current.select(*REPORT_COLUMNS).write.mode("overwrite").parquet(base)
    written: dict[str, DataFrame] = {"current": spark.read.parquet(base)}
    outcome: dict[str, tuple[str, int | None]] = {}

    def run(name: str) -> tuple[str, tuple[str, int | None]]:
        needs, compute = ANALYSES[name]
        path = os.path.join(out_folder, name)
        try:
            compute(*[written[n] for n in needs]).write.mode("overwrite").parquet(path)
            return name, ("ok", spark.read.parquet(path).count())
        except Exception:
            log.exception("analysis %s failed", name)
            return name, ("failed", None)

    pending = list(ANALYSES)
    while pending:
        blocked = [n for n in pending if any(outcome.get(d, ("ok",))[0] != "ok" for d in ANALYSES[n][0])]
        for name in blocked:
            outcome[name] = ("skipped", None)
        ready = [n for n in pending if n not in blocked and all(d in written for d in ANALYSES[n][0])]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for name, result in pool.map(run, ready):
                outcome[name] = result
                if result[0] == "ok":
                    written[name] = spark.read.parquet(os.path.join(out_folder, name))
        pending = [n for n in pending if n not in outcome]
    manifest = [(name, *outcome[name]) for name in ANALYSES]
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)
