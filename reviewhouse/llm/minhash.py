"""Near duplicates among documents, by MinHash with one permutation.

A document is the set of its distinct runs of five lower-cased words.  One hash
of each run gives all minima of the sketch; ranges without any take another
range's, so short texts are compared as fairly as long ones.  Documents with
equal sets are one class from there on.  Classes that agree on a band of minima
share a bucket, and a bucket gives a star of candidates: one member with each
other one.  Every candidate is confirmed on full sets.  Where that does not join
a whole bucket, all its members are compared with each other, so that similar
texts in a large family of less similar ones are linked as well.

A text with fewer than five words is one run of its own; one without words, or
a null text, has an empty set and is linked with nothing.  Rows are linked by
their texts alone: different texts that repeat an id stay apart, and copies
without an id are linked.  Ids only name a component, and the row with the
smallest one is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm import text as T
from reviewhouse.llm.graph import components
from reviewhouse.llm.rows import as_rows, documents, if_small, same_document, stored

WIDTH = 5
BANDS, ROWS = 28, 6
BINS = BANDS * ROWS
#: Buckets are compared in parts of about so many shingles and members at most, and so many distinct shingles at a time.
PART_SHINGLES, PART_MEMBERS, COLUMNS = 200_000, 1000, 4096
#: Links need this share of common runs, in percent.
SIMILARITY = 85


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's distinct shingles in rising order, and where each document's start, with the total last."""
    data, at = T.text_bytes(texts)
    data = T.LOWER[data]
    words = T.find_words(data, at)
    hashes = T.word_hashes(data, words)
    n = np.diff(words.first)
    of_word = np.repeat(np.arange(len(n)), n)
    windows = T.window_hashes(hashes, WIDTH)
    whole = np.flatnonzero(of_word[: len(windows)] == of_word[WIDTH - 1 :][: len(windows)])
    short = np.flatnonzero((n > 0) & (n < WIDTH))
    all_words = T.span_hashes(T.prefix_sums(hashes), words.first[short], words.first[short + 1])
    values, of = np.concatenate([windows[whole], all_words]), np.concatenate([of_word[whole], short])
    order = np.argsort(values)
    order = order[np.argsort(of[order], kind="stable")]
    values, of = values[order], of[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
    return values[new], np.searchsorted(of[new], np.arange(len(n) + 1))


def set_keys(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each document's whole set."""
    return T.span_hashes(T.prefix_sums(T.mix(values)), at[:-1], at[1:]).view(np.int64)


def bin_minima(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One-permutation hashing: the least shingle in each of ``BINS`` ranges of hashes, for each document that has any.

    An empty range takes the value of another one, tried in a fixed random
    order of its own, so equal sets agree and similar ones agree as often as
    they should.
    """
    of = np.repeat(np.arange(len(at) - 1), np.diff(at))
    bins = ((values >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    cell = of * BINS + bins
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    out = np.zeros((len(at) - 1) * BINS, np.uint64)
    full = np.zeros(len(out), dtype=bool)
    out[cell[first]] = values[first]
    full[cell[first]] = True
    empty = np.flatnonzero(~full & np.repeat(np.diff(at) > 0, BINS))
    attempt = 0
    while len(empty):
        attempt += 1
        own = empty % BINS
        source = empty - own + (T.mix((own + attempt * BINS).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        found = full[source]
        out[empty[found]] = out[source[found]]
        empty = empty[~found]
    return out.reshape(-1, BINS)


def band_keys(minima: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """A hash for each document and band; ``bands`` has the columns of each band in a row."""
    keys = np.tile(np.arange(1, len(bands) + 1, dtype=np.uint64) + np.uint64(bands.size), (len(minima), 1))
    for columns in bands.T:
        keys = T.mix(keys * np.uint64(T.MULTIPLIER) + minima[:, columns])
    return keys


WIDE = np.arange(BINS).reshape(BANDS, ROWS)


def key_lists(keys: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()), pa.array(keys.reshape(-1).view(np.int64)))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in T.blocks(batches):
        values, at = shingles(block.column("text"))
        size = np.diff(at)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), block.column("text_key"), pa.array(size), pa.array(set_keys(values, at), mask=size == 0), key_lists(band_keys(bin_minima(values, at), WIDE))],
            ["doc_id", "text_key", "n_shingles", "set_key", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in T.blocks(batches):
        values, at = shingles(block.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values.view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(set_keys(values, at)), lists], ["id", "shingles"])


def stars(members: DataFrame) -> DataFrame:
    """For each bucket of ``members`` (``id``, ``bucket``), links between the member with the least id and each other one."""
    centres = members.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("members")).where("members > 1")
    return members.join(centres, "bucket").select("id", "centre")


def common_shingles(lists: pa.ListArray, some: np.ndarray) -> np.ndarray:
    """How many shingles some of the sets (rows) have in common with each set (columns)."""
    size = np.diff(lists.offsets.to_numpy())
    _, column, held = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    column, of = (np.cumsum(held > 1) - 1)[column[shared]], np.repeat(np.arange(len(size)), size)[shared]
    order = np.argsort(column, kind="stable")
    column, of = column[order], of[order]
    common = np.zeros((len(some), len(size)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(size), COLUMNS), np.float32)
        has[of[a:b], column[a:b] - first] = 1
        common += has[some] @ has.T
    return common.astype(np.int64)


def forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Links that join what a symmetric matrix joins, fewer than it has rows."""
    out, left = [], np.ones(len(near), dtype=bool)
    for start in range(len(near)):
        reached = [start] if left[start] else []
        left[start] = False
        while reached:
            i = reached.pop()
            new = np.flatnonzero(near[i] & left)
            left[new] = False
            out += [(i, j) for j in new.tolist()]
            reached += new.tolist()
    return out


def _links(similarity: int):
    def run(group: pa.Table) -> pa.Table:
        ids, lists = group.column("id").to_numpy(), group.column("shingles").combine_chunks()
        _, component, members = np.unique(group.column("component_id").to_numpy(), return_inverse=True, return_counts=True)
        rest = np.flatnonzero(component != members.argmax())  # the largest component is joined already
        size, common = np.diff(lists.offsets.to_numpy()).astype(np.int64), common_shingles(lists, rest)
        near = np.zeros((len(ids), len(ids)), dtype=bool)
        near[rest] = 100 * common >= similarity * (size[rest, None] + size - common)
        near |= near.T
        links = np.array(forest(near), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return run


def links_within(members: DataFrame, found: DataFrame, full: DataFrame, similarity: int) -> DataFrame:
    """Links among all members of each bucket (``id``, ``n_shingles``, ``bucket``) that is not within one component yet."""
    members = members.join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    parts = F.greatest(F.ceil(F.sum("n_shingles") / PART_SHINGLES), F.ceil(F.count("*") / PART_MEMBERS)).cast("int")
    least, most = F.min("component_id").alias("least"), F.max("component_id").alias("most")
    open_buckets = members.groupBy("bucket").agg(parts.alias("parts"), least, most, F.count("*").alias("members")).where("members > 2 and least != most")
    dealt = members.join(open_buckets.select("bucket", "parts"), "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("parts = 1 or part != other")
    dealt = dealt.select("id", "component_id", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return dealt.join(full, "id").groupBy("bucket", "low", "high").applyInArrow(_links(similarity), "a long, b long")


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Per document: ``doc_id``, ``text_key``, ``n_shingles``, the smallest id reachable by links, and whether it is the one to keep."""
    texts = documents(docs)
    sketches = texts.mapInArrow(_sketches, "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>")
    sketches = stored(sketches.withColumn("row_id", F.monotonically_increasing_id()))
    some = sketches.where("set_key is not null")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key", "row_id")).alias("first")
    classes = some.groupBy(F.col("set_key").alias("id")).agg(first, F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    classes = stored(classes)

    members = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    wide = stored(stars(members).distinct())
    sharing = stored(classes.join(wide.select("id").distinct(), "id").select("first.doc_id", "first.text_key"))
    full = same_document(texts, if_small(sharing), "left_semi")
    if some.groupBy("doc_id", "text_key").count().where("count > 1").limit(1).count():
        full = full.dropDuplicates(["doc_id", "text_key"])
    full = stored(full.mapInArrow(_sets, "id long, shingles array<long>"))

    pairs = wide.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    pairs = pairs.join(full.withColumnsRenamed({"id": "a", "shingles": "in_a"}), "a").join(full.withColumnsRenamed({"id": "b", "shingles": "in_b"}), "b")
    common = F.size(F.array_intersect("in_a", "in_b"))
    links = stored(pairs.where(100 * common >= similarity * (F.size("in_a") + F.size("in_b") - common)).select("a", "b"))
    found = components(links)
    more = stored(links_within(members, found, full, similarity))
    if more.limit(1).count():
        found = components(links.union(more))

    found = classes.select("id", "first").join(found, "id", "left")
    heads = found.where("component_id is not null").groupBy("component_id").agg(F.min("first").alias("head"))
    named = found.join(if_small(heads), "component_id", "left").select(F.col("id").alias("set_key"), F.coalesce("head", "first").alias("head"))
    return sketches.drop("bands").join(named, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("head.doc_id", "doc_id").alias("component_id"), F.coalesce(F.col("row_id") == F.col("head.row_id"), F.lit(True)).alias("kept")
    )


def deduplicate(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The documents, in their own columns, with one of each component."""
    found = near_duplicates(docs, similarity).groupBy("doc_id", "text_key").agg(F.max("kept").alias("one"), F.min("kept").alias("every"))
    changed = stored(found.where("not every"))
    left = same_document(as_rows(docs), if_small(changed.where("not one")), "left_anti")
    copied = changed.where("one")
    if copied.limit(1).count():  # equal rows, of which one stays
        copied = if_small(copied)
        left = same_document(left, copied, "left_anti").union(same_document(left, copied, "left_semi").dropDuplicates(["doc_id", "text_key"]))
    return left.select("row.*")
