"""Checking that the ledger of loaded files and the stored rows agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD = ["source_file", "load_id"]


def audit_store(ledger: DataFrame, stored_reviews: DataFrame, stored_images: DataFrame) -> DataFrame:
    """One row per file and load that is recorded or has stored rows, with the lines it stored.

    ``status`` is ``unrecorded`` if the ledger lacks the pair, else ``stored`` or, without any
    review, ``empty``.  ``lone_images`` counts image lines whose review is missing.  Lines stored
    twice are reduced to one first, spread by line, so that no large file burdens one task.
    """
    def rows(table: DataFrame, line: str, **marks: int) -> DataFrame:
        flags = [F.lit(marks.get(m, 0)).alias(m) for m in ("recorded", "review", "image")]
        return table.select(*LOAD, F.expr(line).alias("line_seq"), *flags)

    recorded = rows(ledger.withColumnRenamed("name", "source_file"), "cast(null as bigint)", recorded=1)
    every = recorded.union(rows(stored_reviews, "line_seq", review=1)).union(rows(stored_images, "line_seq", image=1))
    lines = every.groupBy(*LOAD, "line_seq").agg(*(F.max(m).alias(m) for m in ("recorded", "review", "image")))
    loads = lines.groupBy(*LOAD).agg(
        F.max("recorded").alias("recorded"), F.sum("review").alias("reviews"), F.sum("image").alias("images"),
        F.sum(F.greatest(F.col("image") - F.col("review"), F.lit(0))).alias("lone_images"),
    )
    status = F.when(F.col("recorded") == 0, "unrecorded").when(F.col("reviews") > 0, "stored").otherwise("empty")
    return loads.select(*LOAD, status.alias("status"), "reviews", "images", "lone_images")


AUDIT_STORE_SQL = """
WITH r AS (SELECT DISTINCT source_file, load_id, line_seq FROM stored_reviews),
i AS (SELECT DISTINCT source_file, load_id, line_seq FROM stored_images),
pairs AS (SELECT name AS source_file, load_id FROM file_ledger
          UNION SELECT source_file, load_id FROM r UNION SELECT source_file, load_id FROM i),
nr AS (SELECT source_file, load_id, count(*) AS n FROM r GROUP BY ALL),
ni AS (SELECT source_file, load_id, count(*) AS n FROM i GROUP BY ALL),
nl AS (SELECT source_file, load_id, count(*) AS n FROM i ANTI JOIN r USING (source_file, load_id, line_seq) GROUP BY ALL)
SELECT source_file, load_id,
       CASE WHEN (source_file, load_id) NOT IN (SELECT (name, load_id) FROM file_ledger) THEN 'unrecorded'
            WHEN nr.n > 0 THEN 'stored' ELSE 'empty' END AS status,
       coalesce(nr.n, 0)::BIGINT AS reviews, coalesce(ni.n, 0)::BIGINT AS images, coalesce(nl.n, 0)::BIGINT AS lone_images
FROM pairs LEFT JOIN nr USING (source_file, load_id) LEFT JOIN ni USING (source_file, load_id)
     LEFT JOIN nl USING (source_file, load_id)"""
