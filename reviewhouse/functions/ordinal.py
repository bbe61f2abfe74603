"""Global 1-based positions in sorted order, without a single-task window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into
one task.  Instead the rows are range-partitioned and sorted on the order
key, each row is tagged with its partition and its index inside it, the
tagged rows are checkpointed (so the tags can never change on recompute),
and a per-partition count gives each partition's starting offset.  The
offsets table has one row per partition, a number fixed by configuration,
so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.sources.workspace import ensure_checkpoint_dir


def with_position(df: DataFrame, order_by: str, name: str = "position") -> DataFrame:
    """Add ``name``: the row's 1-based rank in ascending ``order_by`` order.

    ``order_by`` must be unique (ties would get arbitrary but distinct ranks).
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(order_by)
        .sortWithinPartitions(order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_mid", "_offset")
    )
