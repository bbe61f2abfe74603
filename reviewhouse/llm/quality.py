"""Quality rules: repetition inside a document, and lines that a host repeats across documents.

``assess`` measures every document and finds each host's boilerplate: lines
(compared without case, spacing and digits) that stand in a large share of the
host's documents.  Texts whose words are all equal in that comparison count as
one document there, so a text that was copied often is not taken for
boilerplate; all other texts count each by itself.  A document that consists
almost only of boilerplate is depleted and not kept.  ``clean`` applies the
verdicts: it drops rejected documents and takes boilerplate lines out of the
others.

A null text is an empty text and fails.  A null host is a host of its own.
Rows that repeat an id are assessed each by its own text; equal rows get equal
verdicts.  No documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reviewhouse.llm import text as T
from reviewhouse.llm.rows import as_rows, documents, if_small, same_document, stored

MIN_WORDS = 20
#: Most words, in percent, that may stand in 8-word windows found twice or more in the text.
MAX_REPEATED_PERCENT = 30
#: A line is boilerplate if more than this share of a host's documents have it, and more than so many.
LINE_SHARE, LINE_DOCUMENTS = 0.02, 20
#: A document is depleted if less than this share of its words stands outside boilerplate.
LEAST_LEFT = 0.25

SYMBOLS = T.byte_set(b"#*$%&|<>")

#: Lower case, and one digit for all.
NORMAL = T.LOWER.copy()
NORMAL[48:58] = 48

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SUMMARY = f"doc_id long, text_key long, host string, {MEASURES}, normal_text long, lines array<long>, line_words array<long>"


def find_lines(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each line between line feeds, and the document that it is in."""
    feeds = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([at[:-1], feeds + 1]))
    end = np.sort(np.concatenate([at[1:], feeds]))
    return start, end, np.repeat(np.arange(len(at) - 1), np.diff(np.searchsorted(feeds, at)) + 1)


def line_hashes(data: np.ndarray, words: T.Words, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each line's normalised words, its number of words, and the words' own hashes."""
    hashes = T.word_hashes(NORMAL[data], words)
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    return T.span_hashes(T.prefix_sums(hashes), first, last), last - first, hashes


def _measure(block: pa.RecordBatch) -> list[pa.Array]:
    data, at = T.text_bytes(block.column("text"))
    words = T.find_words(data, at)
    n = np.diff(words.first)
    of_word = np.repeat(np.arange(len(n)), n)
    salt = T.mix(np.arange(1, len(n) + 1, dtype=np.uint64))

    chars = T.per_document(((data & 0xC0) != 0x80) & ~T.SPACES[data], at)
    symbols = T.per_document(SYMBOLS[data], at)

    sums = T.prefix_hashes(data)
    windows = T.window_hashes(T.span_hashes(sums, words.start, words.end), 8)
    whole = np.flatnonzero(of_word[: len(windows)] == of_word[7:]) if len(windows) else np.zeros(0, np.int64)
    twice = whole[T.repeated(windows[whole] ^ salt[of_word[whole]])]
    cover = np.zeros(len(of_word) + 1, dtype=np.int64)
    cover[twice] += 1
    cover[twice + 8] -= 1
    repeats = T.per_document(np.cumsum(cover)[:-1] > 0, words.first)

    start, end, of_line = find_lines(data, at)
    normal, line_words, hashes = line_hashes(data, words, start, end)
    start, end, of_line, normal, line_words = (x[line_words > 0] for x in (start, end, of_line, normal, line_words))
    raw = T.span_hashes(sums, start, end) ^ salt[of_line]
    _, earliest = np.unique(raw, return_index=True)
    per_line = np.bincount(of_line, minlength=len(n))
    duplicates = per_line - np.bincount(of_line[earliest], minlength=len(n))

    normal_text = T.span_hashes(T.prefix_sums(hashes), words.first[:-1], words.first[1:])

    ends = pa.array(np.append(0, np.cumsum(per_line)), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(x.view(np.int64))) for x in (normal, line_words)]
    return [pa.array(x) for x in (n, chars, symbols, duplicates, repeats, normal_text.view(np.int64))] + lists


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in T.blocks(batches):
        names = ["doc_id", "text_key", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "normal_text", "lines", "line_words"]
        yield pa.RecordBatch.from_arrays([block.column(c) for c in names[:3]] + _measure(block), names)


def assess(docs: DataFrame, host: str = "source", line_share: float = LINE_SHARE, line_documents: int = LINE_DOCUMENTS, least_left: float = LEAST_LEFT) -> DataFrame:
    """Measures and verdict of each document, with the hashes of its boilerplate lines (``removed_lines``)."""
    rows = documents(docs, F.col(host).cast("string").alias("host")).mapInArrow(_summaries, SUMMARY)
    named = F.coalesce(F.concat(F.lit("host "), "host"), F.lit(""))  # null is a host of its own, and joins need a value
    summary = stored(rows.withColumn("host", named).withColumn("row_id", F.monotonically_increasing_id()))

    hosts = summary.select("host", "normal_text").distinct().groupBy("host").agg(F.count("*").alias("host_documents"))
    lines = summary.select("host", "normal_text", F.explode(F.array_distinct("lines")).alias("line")).distinct()
    spread = lines.groupBy("host", "line").agg(F.count("*").alias("line_documents")).where(F.col("line_documents") > line_documents)
    boilerplate = spread.join(hosts, "host").where(F.col("line_documents") > line_share * F.col("host_documents")).select("host", "line")

    found = summary.select("row_id", "host", F.explode(F.arrays_zip(F.col("lines").alias("line"), F.col("line_words").alias("words"))).alias("l"))
    found = found.select("row_id", "host", F.col("l.line").alias("line"), F.col("l.words").alias("words")).join(boilerplate, ["host", "line"])
    removed = found.groupBy("row_id").agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed_lines"))

    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    out = summary.join(removed, "row_id", "left").withColumn("base_failed", failed)
    return out.select(
        "doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~failed & (left >= least_left * F.col("n_words"))).alias("kept"), F.coalesce("removed_words", F.lit(0)).alias("boilerplate_words"), "removed_lines",
    )


@F.arrow_udf(StringType())
def without_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Each text without the lines whose hashes are given."""
    out = []
    for block in T.blocks([pa.RecordBatch.from_arrays([texts, gone], ["text", "gone"])]):
        data, at = T.text_bytes(block.column("text"))
        start, end, of_line = find_lines(data, at)
        hashes, _, _ = line_hashes(data, T.find_words(data, at), start, end)
        first = np.searchsorted(of_line, np.arange(len(at)))
        for i, lines in enumerate(block.column("gone").to_pylist()):
            own = np.arange(first[i], first[i + 1])
            own = own[~np.isin(hashes[own].view(np.int64), lines or [])]
            out.append(b"\n".join(data[start[k] : end[k]].tobytes() for k in own))
    return pa.array(out, pa.binary()).cast(pa.string())


def clean(docs: DataFrame, **limits) -> DataFrame:
    """The kept documents, in their own columns, without their boilerplate lines."""
    changes = stored(assess(docs, **limits).where(~F.col("kept") | F.col("removed_lines").isNotNull()).dropDuplicates(["doc_id", "text_key"]))
    rows = same_document(as_rows(docs), if_small(changes.select("doc_id", "text_key", "kept", "removed_lines")), "left")
    gone = F.col("removed_lines")
    # Only texts that lose lines are sent to Python; the function itself would be run on every row.
    text = F.when(gone.isNull(), F.col("row.text")).otherwise(without_lines(F.when(gone.isNotNull(), F.col("row.text")), gone))
    return rows.where(F.coalesce("kept", F.lit(True))).select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
