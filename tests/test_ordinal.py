"""Global positions without a single-task window equal a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewhouse.functions.ordinal import with_position


def test_positions_follow_sorted_order(spark):
    n = 5000
    df = spark.range(n).select(F.sha2(F.col("id").cast("string"), 256).alias("k")).repartition(13)
    got = with_position(df, "k").collect()
    assert sorted(r.position for r in got) == list(range(1, n + 1))
    by_pos = [r.k for r in sorted(got, key=lambda r: r.position)]
    assert by_pos == sorted(by_pos)


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert with_position(df, "k").count() == 0
