"""Column expressions that type and clean one raw review record.

Every function here returns a ``Column`` built from built-in Spark SQL
functions, so the whole cleaning step stays inside whole-stage codegen and
never calls into Python.  None of them depends on the session time zone or
on ANSI mode: casts that can fail use ``try_cast``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewhouse.schemas import IMAGE_FIELDS

# Spellings of the purchase flag, compared after lower-casing and trimming.
TRUE_SPELLINGS = ["true", "t", "yes", "y", "1"]
FALSE_SPELLINGS = ["false", "f", "no", "n", "0"]

# Double line-break markup that the load turns into one newline.
DOUBLE_BREAK = "<br /><br />"

# Largest review time accepted, in seconds since 1970 (unsigned 32-bit).
MAX_EPOCH_SECONDS = 4294967295

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# ASCII white space: space, tab, newline, vertical tab, form feed, return.
WHITE_SPACE = r"[ \t\n\x0B\f\r]"


def timestamp_ntz_literal(value: datetime.datetime) -> Column:
    """A wall-clock literal of type TIMESTAMP_NTZ.

    Built from text, because a Python ``datetime`` literal would be read as
    local time and shifted by the session time zone.
    """
    if value.tzinfo is not None:
        value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def has_image(images: Column | str = "images") -> Column:
    """True when the image list is present and holds at least one item."""
    imgs = _col(images)
    return F.coalesce(F.size(imgs) > 0, F.lit(False))


def image_count(images: Column | str = "images") -> Column:
    """Number of attached items; 0 for a missing list."""
    imgs = _col(images)
    return F.when(imgs.isNull(), F.lit(0)).otherwise(F.size(imgs)).cast("int")


def first_image(images: Column | str = "images") -> Column:
    """First attached item, or NULL when there is none (never throws)."""
    return F.get(_col(images), 0)


def first_image_complete(images: Column | str = "images") -> Column:
    """True when the first item exists and all four of its fields are set."""
    img = first_image(images)
    checks = [img.isNotNull()] + [img.getField(f).isNotNull() for f in IMAGE_FIELDS]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))


def clean_text(text: Column | str = "text", with_image: Column | None = None) -> Column:
    """Review text as the load stores it.

    Only records that carry an image have each ``<br /><br />`` replaced by a
    newline (left to right, without overlap); a lone ``<br />`` stays.  Text
    without an image is kept as sent, and missing text becomes ''.  Missing
    text on a record with an image stays NULL, which the load rejects.
    """
    t = _col(text)
    flag = has_image() if with_image is None else with_image
    return F.when(flag, F.replace(t, F.lit(DOUBLE_BREAK), F.lit("\n"))).otherwise(F.coalesce(t, F.lit("")))


def rating_smallint(rating: Column | str = "rating") -> Column:
    """Star rating truncated toward zero; NULL unless the result is 0..255."""
    r = _col(rating)
    # (-1, 256) is exactly the set of doubles that truncate into 0..255.
    # NaN compares greater than every number in Spark, so it falls out too.
    return F.when((r > -1.0) & (r < 256.0), r.try_cast("smallint"))


def verified_boolean(flag: Column | str = "verified_purchase") -> Column:
    """Purchase flag as a boolean; NULL for null or unreadable values."""
    v = F.lower(strip_space(flag))
    return F.when(v.isin(TRUE_SPELLINGS), F.lit(True)).when(v.isin(FALSE_SPELLINGS), F.lit(False))


def vote_is_unknown(vote: Column | str = "helpful_vote") -> Column:
    """Null, blank, or exactly 'null' in any letter case: an unknown vote."""
    v = _col(vote)
    return v.isNull() | v.rlike(f"^{WHITE_SPACE}*$") | (F.lower(v) == F.lit("null"))


def _vote_integer(vote: Column | str) -> Column:
    v = _col(vote)
    return F.when(v.rlike(r"\A-?[0-9]+\z"), v.try_cast("bigint"))


def vote_value(vote: Column | str = "helpful_vote") -> Column:
    """Helpful-vote count as a nullable integer (negatives kept)."""
    return F.when(~vote_is_unknown(vote), _vote_integer(vote))


def vote_ok(vote: Column | str = "helpful_vote") -> Column:
    """False when the vote is neither unknown nor a 64-bit integer."""
    return vote_is_unknown(vote) | _vote_integer(vote).isNotNull()


def epoch_ms_to_timestamp(ts_ms: str = "timestamp") -> Column:
    """Epoch milliseconds to a UTC wall-clock TIMESTAMP_NTZ in whole seconds.

    Values whose seconds fall outside 0..2^32-1, and nulls, give NULL.  The
    arithmetic is on TIMESTAMP_NTZ, so the session time zone plays no part.
    """
    s = f"(`{ts_ms}` div 1000)"
    return F.expr(
        f"CASE WHEN {s} BETWEEN 0 AND {MAX_EPOCH_SECONDS} "
        f"THEN timestampadd(SECOND, {s}, {_EPOCH_NTZ}) END"
    )


def reject_reason(malformed: Column | None = None) -> Column:
    """First reason that keeps a raw record out of the reviews table, or NULL.

    Expects the raw record columns (``text``, ``images``, key parts,
    ``rating``, ``verified_purchase``, ``helpful_vote``, ``timestamp``).
    """
    img = has_image()
    key_missing = F.col("asin").isNull() | F.col("user_id").isNull() | F.col("parent_asin").isNull()
    chain = F.when(F.lit(False), F.lit(None).cast("string"))
    if malformed is not None:
        chain = F.when(malformed, F.lit("malformed_json"))
    return (
        chain.when(img & F.col("text").isNull(), F.lit("null_text_with_image"))
        .when(img & ~first_image_complete(), F.lit("incomplete_image"))
        .when(key_missing, F.lit("missing_key"))
        .when(rating_smallint().isNull(), F.lit("bad_rating"))
        .when(verified_boolean().isNull(), F.lit("bad_verified"))
        .when(~vote_ok(), F.lit("bad_helpful_vote"))
        .when(epoch_ms_to_timestamp().isNull(), F.lit("bad_timestamp"))
    )
