"""Equal-width histograms computed as Spark aggregations.

Bins follow the usual equal-width rule: ``lo`` and ``hi`` are the least and
greatest value (widened by 0.5 each way when equal), edge ``i`` is
``i * ((hi - lo) / n) + lo`` with the last edge exactly ``hi``, bin ``i``
holds ``edge_i <= x < edge_(i+1)`` and the last bin also holds ``hi``.  A
value's bin is first estimated arithmetically and then corrected by
comparing it with the computed edges, so values that sit exactly on an
edge (0.3, 0.6, ...) land where a true comparison puts them.

``lo`` and ``hi`` enter the plan as one uncorrelated scalar subquery: Spark
runs it once and inlines the result, so there is no join and no task that
sees every value.  The values are checkpointed once, as a single column, so
the bounds and the binning read them instead of recomputing the upstream
plan twice.  Empty bins come from a ``range`` of bin numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.sources.workspace import ensure_checkpoint_dir


def equal_width_histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Histogram of ``values[column]`` in ``bins`` bins: (bin, bin_lo, bin_hi, count).

    Null values are ignored.  With no values at all every count is 0 and the
    edges are NULL.
    """
    ensure_checkpoint_dir(values.sparkSession)
    x = values.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull()).checkpoint(eager=True)
    stats = x.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi")).alias("s")).scalar()
    raw_lo = stats.getField("lo")
    raw_hi = stats.getField("hi")
    lo = F.when(raw_lo == raw_hi, raw_lo - F.lit(0.5)).otherwise(raw_lo)
    hi = F.when(raw_lo == raw_hi, raw_hi + F.lit(0.5)).otherwise(raw_hi)
    n = F.lit(bins)
    step = (hi - lo) / n

    def edge(i):
        return F.when(i >= n, hi).otherwise(i.cast("double") * step + lo)

    guess = F.least(F.floor((F.col("x") - lo) * (n / (hi - lo))).cast("int"), F.lit(bins - 1))
    x = x.withColumn("b", guess)
    x = x.withColumn("b", F.when(F.col("x") < edge(F.col("b")), F.col("b") - 1).otherwise(F.col("b")))
    x = x.withColumn(
        "b",
        F.when(
            (F.col("b") < bins - 1) & (F.col("x") >= edge(F.col("b") + 1)), F.col("b") + 1
        ).otherwise(F.col("b")),
    )
    counts = x.groupBy("b").agg(F.count(F.lit(1)).alias("count"))
    all_bins = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("b"))
    return (
        all_bins.join(counts, "b", "left")
        .select(
            F.col("b").alias("bin"),
            edge(F.col("b")).alias("bin_lo"),
            edge(F.col("b") + 1).alias("bin_hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def histogram_sql(values_sql: str, column: str, bins: int) -> str:
    """The same histogram as DuckDB SQL over the rows of ``values_sql``."""
    return f"""
WITH v AS ({values_sql}),
x AS (SELECT {column}::DOUBLE AS x FROM v WHERE {column} IS NOT NULL),
s0 AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
s AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM s0),
g AS (SELECT x.x, least(floor((x.x - s.lo) * ({bins} / (s.hi - s.lo)))::INTEGER, {bins - 1}) AS b,
             s.lo, s.hi FROM x, s),
g1 AS (SELECT x, lo, hi, CASE WHEN x < b * ((hi - lo) / {bins}) + lo THEN b - 1 ELSE b END AS b FROM g),
g2 AS (SELECT CASE WHEN b < {bins - 1} AND x >= CASE WHEN b + 1 >= {bins} THEN hi
                                                    ELSE (b + 1) * ((hi - lo) / {bins}) + lo END
                   THEN b + 1 ELSE b END AS b FROM g1),
c AS (SELECT b, count(*) AS n FROM g2 GROUP BY b),
r AS (SELECT range::INTEGER AS b FROM range({bins}))
SELECT r.b AS bin,
       CASE WHEN r.b >= {bins} THEN s.hi ELSE r.b * ((s.hi - s.lo) / {bins}) + s.lo END AS bin_lo,
       CASE WHEN r.b + 1 >= {bins} THEN s.hi ELSE (r.b + 1) * ((s.hi - s.lo) / {bins}) + s.lo END AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS count
FROM r CROSS JOIN s LEFT JOIN c ON c.b = r.b ORDER BY bin"""
