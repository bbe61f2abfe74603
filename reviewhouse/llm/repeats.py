"""Removing passages that repeat across documents, by prefix-free parsing.

A byte goes if it lies in a run of ``LENGTH`` bytes that also starts in a
document with a smaller id.  The text is cut into phrases at triggers: each run
of ``LENGTH`` bytes belongs to the place within it whose short window has the
least hash, and runs that share a trigger form a phrase.  Successive phrases
overlap by ``LENGTH`` - 1 bytes, so every run lies in exactly one phrase, and
equal runs lie at the same distance from equal triggers.  Repeated text becomes
repeated phrases, and the order of all suffixes to the depth of ``LENGTH``
follows from the distinct phrases alone.

The corpus is written as compressed blocks of documents.  First the blocks'
triggers are compared; most stand in one document only and are done.  Then the
distinct phrases around shared triggers are dealt out by trigger, their suffixes
are ordered, and every suffix learns whether a smaller document has it.  A
block sends each trigger and phrase once, however many documents repeat it.

A null or empty text has nothing to remove.  Documents without an id come after
all others.  Rows with the same id are not compared with each other: neither is
smaller.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reviewhouse.llm import text as T
from reviewhouse.llm.rows import as_rows, documents, if_small, same_document, stored

LENGTH = 50
#: Bytes that a trigger is chosen by; a run has so many places for it.
TRIGGER = 16
PLACES = LENGTH - TRIGGER + 1
#: Bytes of text in a block, and for each group that triggers or phrases are dealt to.
BLOCK, GROUP = 8 << 20, 4 << 20
#: Bytes that are compressed, and that hashes are taken of, at a time.
PIECE, AT_ONCE = 1 << 20, 1 << 18
LAST = np.iinfo(np.int64).max

#: Rows of a block: its triggers of one part, or (part null) some of its documents.
BLOCKS = "block long, part int, sent binary, nth int, doc_ids array<long>, text_keys array<long>, sizes array<long>"
RESULT = "doc_id long, text_key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<long>"


class Phrases(NamedTuple):
    """Hashes of trigger and phrase; first and last start of the runs in each; the document."""

    trigger: np.ndarray
    phrase: np.ndarray
    first: np.ndarray
    last: np.ndarray
    doc: np.ndarray


def packed(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=9).compress(data, asbytes=True)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    n = 1
    while 2 * n <= width:
        values = np.minimum(values[:-n], values[n:])
        n *= 2
    return np.minimum(values[: len(values) - (width - n)], values[width - n :])


def parse(data: np.ndarray, at: np.ndarray) -> Phrases:
    """The phrases of all documents that lie in a row."""
    ends = np.repeat(at[1:], np.diff(at))
    runs = np.flatnonzero(np.arange(LENGTH, len(data) + LENGTH) <= ends)
    if not len(runs):
        return Phrases(*(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64)))
    prefix = T.prefix_hashes(data)
    start = np.arange(len(data) - TRIGGER + 1)
    # The upper half chooses the place, the lower half is the place itself; of equal ones the first counts.
    chosen = T.span_hashes(prefix, start, start + TRIGGER) & np.uint64(0xFFFFFFFF00000000) | start.astype(np.uint64)
    place = (sliding_min(chosen, PLACES)[runs] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cut = np.flatnonzero((np.diff(place) != 0) | (np.diff(runs) != 1)) + 1
    first, last = runs[np.append(0, cut)], runs[np.append(cut, len(runs)) - 1]
    place = place[np.append(0, cut)]
    return Phrases(  # the triggers' hashes are small ones, which are mixed again to deal them out evenly
        T.mix(T.span_hashes(prefix, place, place + TRIGGER)), T.span_hashes(prefix, first, last + LENGTH), first, last, np.searchsorted(at, first, side="right") - 1
    )


def stretches(at: np.ndarray) -> Iterator[tuple[int, int]]:
    """Successive items, given their first positions and the end, that hold ``AT_ONCE`` bytes at most, or one item."""
    i = 0
    while i < len(at) - 1:
        j = max(i + 1, int(np.searchsorted(at, at[i] + AT_ONCE, side="right")) - 1)
        yield i, j
        i = j


def parse_block(data: np.ndarray, at: np.ndarray) -> Phrases:
    """The same for a whole block, some documents at a time."""
    out = []
    for i, j in stretches(at):
        p = parse(data[at[i] : at[j]], at[i : j + 1] - at[i])
        out.append(p._replace(first=p.first + at[i], last=p.last + at[i], doc=p.doc + i))
    return Phrases(*(np.concatenate(x) for x in zip(*out)))


def part_of(trigger: np.ndarray, parts: int) -> np.ndarray:
    return ((trigger >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def by_part(part: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each part that occurs in a sorted array, and where."""
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(part))):
        yield int(part[a]), slice(int(a), int(b))


def _blocks(parts: int):
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.int32()] + [pa.list_(pa.int64())] * 3

    def rows(block: int, held: list[tuple[np.ndarray, np.ndarray, list, list]]) -> pa.RecordBatch:
        data, size = np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held])
        triggers, n = np.unique(parse_block(data, np.append(0, np.cumsum(size))).trigger, return_counts=True)
        out = [(block, p, triggers[s].astype(np.uint32).tobytes() + np.packbits(n[s] > 1).tobytes(), None, None, None, None) for p, s in by_part(part_of(triggers, parts))]
        out += [(block, None, packed(text.tobytes()), nth, ids, keys, sizes) for nth, (text, sizes, ids, keys) in enumerate(held)]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], [c.split()[0] for c in BLOCKS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0
        for some in T.blocks(batches, size=PIECE):
            data, at = T.text_bytes(some.column("text"))
            held.append((data.copy(), np.diff(at), some.column("doc_id").to_pylist(), some.column("text_key").to_pylist()))
            size += len(data)
            if size >= BLOCK:
                yield rows(block, held)
                block, held, size = block + 1, [], 0
        if held:
            yield rows(block, held)

    return run


def _shared_triggers(rows: pa.Table) -> pa.Table:
    """For each block's triggers of one part, whether another place in the corpus has them too.

    Within a part their lower halves tell triggers apart; the few that agree by chance are compared as phrases later.
    """
    triggers, several = [], []
    for sent in rows.column("sent").to_pylist():
        n = len(sent) * 8 // 33
        triggers.append(np.frombuffer(sent, np.uint32, n))
        several.append(np.unpackbits(np.frombuffer(sent, np.uint8, offset=4 * n), count=n).astype(bool))
    own = np.concatenate(triggers)
    shared = T.repeated(own)
    known = np.unique(own[np.concatenate(several)])
    shared |= np.isin(own, known)
    answers = [np.packbits(x).tobytes() for x in np.split(shared, np.cumsum([len(x) for x in triggers])[:-1])]
    return pa.table([rows.column("block"), rows.column("part"), pa.array(answers, pa.binary())], ["block", "part", "answer"])


class Block(NamedTuple):
    """A block's text, and its phrases around shared triggers; ``distinct`` has the place of one of each, by part."""

    data: np.ndarray
    at: np.ndarray
    ids: np.ndarray
    phrases: Phrases
    part: np.ndarray
    distinct: np.ndarray
    #: For each phrase its place in ``distinct``.
    which: np.ndarray


def _open(rows: pa.Table, shared: list[dict], parts: int) -> Block:
    T.release_memory()
    rows = rows.sort_by("nth")
    sizes = rows.column("sizes").to_pylist()
    at = np.append(0, np.cumsum(np.concatenate(sizes).astype(np.int64)))
    data = np.concatenate([np.frombuffer(pa.decompress(text, sum(n), codec="zstd"), np.uint8) for text, n in zip(rows.column("sent").to_pylist(), sizes)])
    ids = np.array([LAST if i is None else i for own in rows.column("doc_ids").to_pylist() for i in own], np.int64)
    phrases = parse_block(data, at)
    triggers = np.unique(phrases.trigger)
    answers, known = {x["part"]: x["answer"] for x in shared}, np.zeros(len(triggers), dtype=bool)
    for part, s in by_part(part_of(triggers, parts)):
        known[s] = np.unpackbits(np.frombuffer(answers[part], np.uint8), count=s.stop - s.start)
    some = known[np.searchsorted(triggers, phrases.trigger)]
    phrases = Phrases(*(x[some] for x in phrases))
    part = part_of(phrases.trigger, parts)
    order = np.lexsort((ids[phrases.doc], phrases.phrase, part))
    new = np.diff(phrases.phrase[order], prepend=~phrases.phrase[order[:1]]) != 0
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return Block(data, at, ids, phrases, part[order[new]], order[new], which)


def _distinct_phrases(parts: int):
    def run(block: pa.Table, shared: pa.Table) -> pa.Table:
        own = _open(block, shared.select(["part", "answer"]).to_pylist(), parts)
        sent: tuple[list, list] = ([], [])
        for part, s in by_part(own.part):
            one = own.distinct[s]
            first, size = own.phrases.first[one], own.phrases.last[one] - own.phrases.first[one] + LENGTH
            ends = np.cumsum(size)
            text = own.data[np.repeat(first - ends + size, size) + np.arange(ends[-1])]
            head = np.int64(len(one)).tobytes() + own.ids[own.phrases.doc[one]].tobytes() + size.astype(np.uint8).tobytes()
            body = head + text.tobytes()
            sent[0].append(part)
            sent[1].append(np.int64(len(body)).tobytes() + packed(body))
        n = len(sent[0])
        return pa.table([pa.array([block.column("block")[0].as_py()] * n, pa.int64()), pa.array(sent[0], pa.int32()), pa.array(sent[1], pa.binary())], ["block", "part", "sent"])

    return run


def _known_runs(rows: pa.Table) -> pa.Table:
    """For each phrase a bit for each run in it: whether a document smaller than the block's first one with it has the run."""
    T.release_memory()
    docs, sizes, texts = [], [], []
    for sent in rows.column("sent").to_pylist():
        body = pa.decompress(sent[8:], int(np.frombuffer(sent, np.int64, 1)[0]), codec="zstd", asbytes=True)
        n = int(np.frombuffer(body, np.int64, 1)[0])
        docs.append(np.frombuffer(body, np.int64, n, 8))
        sizes.append(np.frombuffer(body, np.uint8, n, 8 + 8 * n).astype(np.int64))
        texts.append(np.frombuffer(body, np.uint8, offset=8 + 9 * n))
    doc, size, text = np.concatenate(docs), np.concatenate(sizes), np.concatenate(texts)
    at = np.append(0, np.cumsum(size))
    phrase = np.concatenate([T.span_hashes(T.prefix_hashes(text[at[i] : at[j]]), at[i:j] - at[i], at[i + 1 : j + 1] - at[i]) for i, j in stretches(at)])
    order = np.lexsort((doc, phrase))
    new = np.diff(phrase[order], prepend=~phrase[order[:1]]) != 0
    first, of = order[new], np.empty(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    place = np.argsort(first)  # as they lie in the text
    one = first[place]
    of = np.argsort(place)[of]

    # The dictionary's suffixes, as far as they are LENGTH long, brought into an order that puts equal ones together.
    runs = size[one] - LENGTH + 1
    ends = np.cumsum(runs)
    nth = (np.arange(ends[-1]) - np.repeat(ends - runs, runs)).astype(np.uint8)
    suffix = np.empty(len(nth), np.uint64)
    for i, j in stretches(at):
        a, b = np.searchsorted(one, (i, j))
        own = slice(ends[a] - runs[a], ends[b - 1]) if a < b else slice(0, 0)
        start = np.repeat(at[one[a:b]] - at[i], runs[a:b]) + nth[own]
        suffix[own] = T.span_hashes(T.prefix_hashes(text[at[i] : at[j]]), start, start + LENGTH)
    order = np.argsort(suffix)
    group = np.flatnonzero(np.diff(suffix[order], prepend=~suffix[order[:1]]))
    has = np.repeat(doc[one], runs)
    least = np.empty(len(order), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(has[order], group), np.diff(np.append(group, len(order))))
    bits = np.add.reduceat((least < has).astype(np.uint64) << nth.astype(np.uint64), ends - runs)

    masks = np.where(doc > doc[one][of], np.uint64(2**64 - 1), bits[of])
    answers = [x.tobytes() for x in np.split(masks, np.cumsum([len(x) for x in docs])[:-1])]
    return pa.table([rows.column("block"), rows.column("part"), pa.array(answers, pa.binary())], ["block", "part", "answer"])


def _remove(parts: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.select(["part", "answer", "step"]).to_pylist()
        own = _open(block, [x for x in answers if x["step"] == 1], parts)
        masks = b"".join(x["answer"] for x in sorted((x for x in answers if x["step"] == 2), key=lambda x: x["part"]))
        mask = np.frombuffer(masks, np.uint64)[own.which]
        p = own.phrases
        later = own.ids[p.doc] > own.ids[p.doc[own.distinct]][own.which]
        mask = np.where(later, np.uint64(2**64 - 1), mask)
        change = np.zeros(len(own.data) + LENGTH, np.int8)  # a byte lies in at most LENGTH runs
        for nth in range(PLACES):
            hit = p.first[(mask >> np.uint64(nth) & np.uint64(1)).astype(bool) & (p.first + nth <= p.last)] + nth
            change[hit] += 1
            change[hit + LENGTH] -= 1
        gone = np.cumsum(change, dtype=np.int8)[: len(own.data)] > 0
        start, end = T.runs(gone, own.at)
        first = np.searchsorted(start, own.at)
        names = block.sort_by("nth").select(["doc_ids", "text_keys"]).to_pylist()
        names = [pair for row in names for pair in zip(row["doc_ids"], row["text_keys"])]
        out = []
        for i, (a, b) in enumerate(zip(own.at, own.at[1:])):
            spans = np.stack([start[first[i] : first[i + 1]], end[first[i] : first[i + 1]]], axis=1) - a
            kept = own.data[a:b][~gone[a:b]]
            out.append((*names[i], b - a, b - a - len(kept), len(spans), sha256(kept.tobytes()).hexdigest(), spans.reshape(-1)))
        kinds = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.int64())]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], [c.split()[0] for c in RESULT.split(", ")])

    return run


def find_repeats(docs: DataFrame) -> DataFrame:
    """Per document: its size, what goes, a checksum of what stays, and ``spans``, the bytes to remove as start, end, start, end ..."""
    texts = documents(docs)
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // GROUP + 1
    blocks = stored(texts.mapInArrow(_blocks(parts), BLOCKS))
    triggers = blocks.where("part is not null").select("block", "part", "sent")
    shared = stored(triggers.groupBy("part").applyInArrow(_shared_triggers, "block long, part int, answer binary"))

    text = blocks.where("part is null").drop("part")
    answers = shared.withColumnRenamed("block", "of_block")
    phrases = text.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(_distinct_phrases(parts), "block long, part int, sent binary")
    known = phrases.groupBy("part").applyInArrow(_known_runs, "block long, part int, answer binary").withColumnRenamed("block", "of_block")
    answers = answers.withColumn("step", F.lit(1)).union(known.withColumn("step", F.lit(2)))
    return text.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(_remove(parts), RESULT)


@F.arrow_udf(StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the given bytes; a character that is cut through goes whole."""
    T.release_memory()
    out = []
    for text, ends in zip(texts.to_pylist(), spans.to_pylist()):
        if ends:
            data, ends = text.encode(), [0, *ends, None]
            text = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2])).decode("utf-8", "ignore")
        out.append(text)
    return pa.array(out, pa.string())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents, in their own columns, without repeated passages; those with nothing left are empty."""
    found = stored(find_repeats(docs).where("n_removed > 0").select("doc_id", "text_key", "spans").dropDuplicates(["doc_id", "text_key"]))
    rows = same_document(as_rows(docs), if_small(found), "left")
    gone = F.col("spans")
    # Only texts that lose passages are sent to Python; the function itself would be run on every row.
    text = F.when(gone.isNull(), F.col("row.text")).otherwise(without_spans(F.when(gone.isNotNull(), F.col("row.text")), gone))
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
