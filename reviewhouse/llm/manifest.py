"""A Merkle manifest of a dataset: one root that vouches for every document, and a proof for each.

Each document is a leaf: the SHA-256 of its columns.  Leaves of one language stand in the
order of their ids, and every ``FANOUT`` consecutive nodes are hashed into one of the next level
until one is left, the language's subroot.  The subroots, in the order of their languages,
form a tree of the same kind, which ends in the root.

Nodes are labelled with the interval of leaf ranks that they cover.  Levels have fixed
widths, so a node finds its parent by an equality join on the start of the enclosing interval,
checked for containment, and its siblings are what the parent covers beyond the node's own
interval.  Paths to the root are attached from the top down to runs of ``FANOUT`` leaves, so
that a path is moved once for each run and not for each document.

Everything runs on built-in functions.  Each level is written to the checkpoint folder, as the
next one up and the paths down both need it.

Null values and missing ids are hashed as ``-``; a null language comes first.  Rows that repeat
an id are leaves of their own, ordered by their hashes.  An empty table gives no rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.ordinal import with_position
from reviewhouse.llm.rows import if_small, stored

FANOUT = 8
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
PATH = "array<struct<before: string, after: string>>"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(text: Column) -> Column:
    """Hash of a document's columns, each with its length in bytes, with the given text."""

    def part(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*(part(F.col(c).cast("string")) for c in COLUMNS[:-1]), part(text))


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


class Tree(NamedTuple):
    """``levels[0]`` holds runs of leaves, each later one runs of the nodes before.

    Columns: ``tree``, ``size`` (leaves of the tree), the interval ``lo`` to ``hi``, ``members`` and ``digest``.
    """

    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """``tree`` and ``digest`` of each tree's last node."""
        tops = [level.where(F.col("size") <= FANOUT ** (n + 1)).select("tree", "digest") for n, level in enumerate(self.levels)]
        out = tops[0]
        for top in tops[1:]:
            out = out.unionByName(top)
        return out


def _hash_runs(nodes: DataFrame, width: int, *extra: str) -> DataFrame:
    """Hashes the nodes of each interval of ``width`` ranks into one; a lone leaf stays as it is."""
    start = F.col("lo") - F.col("lo") % width
    runs = nodes.groupBy("tree", "size", start.alias("start")).agg(
        F.array_sort(F.collect_list(F.struct("lo", "hi", "digest", *extra))).alias("members")
    )
    hashed = F.when(F.col("size") == 1, F.col("members")[0]["digest"]).otherwise(digest(_joined(F.col("members"))))
    return runs.select(
        "tree", "size", F.col("start").alias("lo"), F.least(F.col("start") + width, "size").alias("hi"), "members", hashed.alias("digest")
    )


def build(leaves: DataFrame, *extra: str) -> Tree:
    """Trees over leaves with ``place`` (a struct of ``tree`` and what orders its leaves) and ``digest``."""
    ranked = with_position(leaves, "place").withColumn("tree", F.col("place.tree"))
    sizes = stored(ranked.groupBy("tree").agg(F.count("*").alias("size"), F.min("position").alias("first")))
    labelled = ranked.join(if_small(sizes), "tree").withColumn("lo", F.col("position") - F.col("first"))
    levels = [stored(_hash_runs(labelled.withColumn("hi", F.col("lo") + 1), FANOUT, *extra))]
    largest, width = sizes.agg(F.max("size")).first()[0] or 0, FANOUT
    while width < largest:
        below = levels[-1].where(F.col("size") > width)
        width *= FANOUT
        levels.append(stored(_hash_runs(below, width)))
    return Tree(levels)


def _step(members: Column, lo: Column, hi: Column) -> Column:
    """The siblings of a node: what its parent covers before and after the node's interval."""
    before, after = F.filter(members, lambda m: m["hi"] <= lo), F.filter(members, lambda m: m["lo"] >= hi)
    return F.array(F.struct(_joined(before).alias("before"), _joined(after).alias("after")))


def leaf_paths(tree: Tree, above: DataFrame) -> DataFrame:
    """Every leaf (``leaf``) with its ``path``: siblings level by level, then the path ``above`` its tree.

    ``above`` has ``tree``, ``path`` and columns to hand down to the leaves.
    """
    handed = [c for c in above.columns if c != "tree"]
    parents = None
    for n in reversed(range(len(tree.levels))):
        width = FANOUT ** (n + 1)
        tops = tree.levels[n].where(F.col("size") <= width).join(above, "tree")
        if parents is None:
            parents = tops
            continue
        nodes = tree.levels[n].where(F.col("size") > width).alias("node")
        enclosing = F.col("node.lo") - F.col("node.lo") % (width * FANOUT)
        inside = (F.col("node.tree") == F.col("parent.tree")) & (enclosing == F.col("parent.lo")) & (F.col("node.hi") <= F.col("parent.hi"))
        path = F.concat(_step(F.col("parent.members"), F.col("node.lo"), F.col("node.hi")), F.col("parent.path")).alias("path")
        joined = nodes.join(parents.alias("parent"), inside).select("node.*", *(path if c == "path" else f"parent.{c}" for c in handed))
        parents = tops.unionByName(joined)
    leaves = parents.select("*", F.explode("members").alias("leaf"))
    first = F.when(F.col("size") > 1, _step(F.col("members"), F.col("leaf.lo"), F.col("leaf.hi"))).otherwise(F.array().cast(PATH))
    return leaves.select("tree", "leaf", F.concat(first, "path").alias("path"), *(c for c in handed if c != "path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def verify(docs: DataFrame, tampered: Column, tampered_text: Column) -> DataFrame:
    """The manifest of ``docs``, checked against documents whose text may have changed since.

    Where ``tampered`` holds, the text is taken to be ``tampered_text`` now.  ``folded_root`` is what
    the document as it is now leads to; ``verified`` says if that's the root.
    """
    text = F.col("text")
    now = F.when(tampered & ~text.eqNullSafe(tampered_text), leaf_digest(tampered_text))
    order = F.struct(F.coalesce(F.concat(F.lit("+"), "lang"), F.lit("")).alias("tree"), "doc_id", F.col("digest").alias("leaf"))
    leaves = stored(docs.select(*COLUMNS).select("doc_id", "lang", leaf_digest(text).alias("digest"), now.alias("now")).withColumn("place", order))
    by_lang = build(leaves.drop("lang"), "doc_id", "now")
    subroots = by_lang.roots().select(F.struct(F.lit("").alias("tree"), F.col("tree").alias("lang")).alias("place"), "digest", F.col("tree").alias("lang"))
    over_langs = build(subroots, "lang")
    top = over_langs.roots().select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    above = leaf_paths(over_langs, top).select(F.col("leaf.lang").alias("tree"), "path", F.col("leaf.digest").alias("subroot"), "root")
    proofs = leaf_paths(by_lang, if_small(stored(above)))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    folded = fold(F.coalesce("leaf.now", "leaf.digest"), F.col("path"))
    return proofs.select(
        "leaf.doc_id", F.col("leaf.digest").alias("leaf"), "subroot", "root", digest(siblings).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def lower_cased(text: Column) -> Column:
    """The text with A to Z in lower case."""
    return F.translate(text, _CAPITALS, _SMALL)


def audit(docs: DataFrame, every: int = 3) -> DataFrame:
    """A drill: checks the manifest after the letters of about one document in ``every`` were lower-cased."""
    chosen = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % every == 0, F.lit(False))
    return verify(docs, chosen, lower_cased(F.col("text")))
