"""Checking incoming review keys against the stored ones.

Every check starts with a semi-join reduction: the distinct 64-bit
fingerprints of the incoming keys are counted and, under a fixed bound,
broadcast, so each map task drops stored rows of other keys before anything
is shuffled and the stored log is never moved as a whole.  ``existing_keys``
and ``insert_if_absent`` then compare keys exactly.  ``maybe_stored``, the
cheap pre-check, stops at fingerprints: a stored key is never missed, and an
absent key is flagged only when its fingerprint collides with a stored one,
which for 64-bit hashes is far rarer than one in a million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.schemas import KEY


def key_fingerprint() -> Column:
    """64-bit hash of the three key parts; parts are hashed separately, so
    moving characters between parts changes the value."""
    return F.xxhash64(*[F.col(c) for c in KEY])


# Most distinct incoming keys whose fingerprints are broadcast to filter the
# stored rows; eight bytes each.  Beyond it the filter is a shuffled join.
MAX_BROADCAST_KEYS = 10_000_000


def _fingerprints(keys: DataFrame) -> tuple[DataFrame, bool]:
    """Distinct fingerprints of ``keys`` and whether they are few enough to broadcast."""
    fps = keys.select(key_fingerprint().alias("_fp")).distinct()
    small = fps.count() <= MAX_BROADCAST_KEYS
    return (F.broadcast(fps) if small else fps), small


def rows_for_keys(stored: DataFrame, incoming_keys: DataFrame) -> DataFrame:
    """Stored rows whose key fingerprint matches an incoming key.

    A semi-join reduction: the incoming batch is usually far smaller than the
    stored log, so its distinct fingerprints are counted and, when few
    enough, broadcast; every map task then drops the stored rows of other
    keys before anything is shuffled.  Keys are compared exactly afterwards,
    so fingerprint collisions only let a few extra rows through.  Filtering
    on the key never changes which version of a key is current.
    """
    fps, _ = _fingerprints(incoming_keys)
    return stored.withColumn("_fp", key_fingerprint()).join(fps, "_fp", "left_semi").drop("_fp")


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key fingerprint occurs in ``keys`` and the rest.

    Both halves are filtered inside each map task against the same
    fingerprint set (broadcast under the counted bound), so together they
    hold every row exactly once; a fingerprint collision only moves a row
    into the first half.
    """
    fps, _ = _fingerprints(keys)
    tagged = rows.withColumn("_fp", key_fingerprint())
    return (
        tagged.join(fps, "_fp", "left_semi").drop("_fp"),
        tagged.join(fps, "_fp", "left_anti").drop("_fp"),
    )


def _matching_stored_keys(stored: DataFrame, incoming_keys: DataFrame) -> DataFrame:
    """Distinct stored keys that an incoming batch can match.

    Deduplicating first (partially, inside every map task) means a key
    stored in very many versions or copies reaches the join as one row.  How
    that join runs is left to adaptive execution, which knows the size of the
    matching keys by then and splits a key repeated many times in the batch.
    """
    fps, _ = _fingerprints(incoming_keys)
    keys = stored.select(*KEY).withColumn("_fp", key_fingerprint()).join(fps, "_fp", "left_semi")
    return keys.drop("_fp").distinct()


def existing_keys(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming keys (distinct, all parts present) that are already stored."""
    return incoming.join(_matching_stored_keys(stored, incoming), KEY, "left_semi")


def insert_if_absent(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose key is not stored yet; repeats of a new key all pass."""
    return batch.join(_matching_stored_keys(stored, batch.select(*KEY)), KEY, "left_anti")


def maybe_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Flag each incoming key that may already be stored (no false negatives)."""
    incoming_fp, small = _fingerprints(incoming)
    stored_fp = (
        stored.select(key_fingerprint().alias("_fp"))
        .join(incoming_fp, "_fp", "left_semi")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    if small:
        stored_fp = F.broadcast(stored_fp)
    return (
        incoming.withColumn("_fp", key_fingerprint())
        .join(stored_fp, "_fp", "left")
        .select(*KEY, F.coalesce(F.col("_hit"), F.lit(False)).alias("maybe_stored"))
    )
