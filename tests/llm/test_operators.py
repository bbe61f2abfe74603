"""Each operator against a brute-force version on small rows made up for the test, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from reviewhouse.llm import bpe, licenses, markov, minhash, packing, personal, quality, repeats, secrets, vectors
from reviewhouse.llm.rows import BATCH_SETTING, in_small_batches

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, row string, text_key string, n_words string"


def prose(n: int, seed: int) -> str:
    own = random.Random(seed)
    return " ".join(own.choice("abcdefgh") + own.choice("aeiou") + own.choice("lmnrst") + own.choice("aeiou") for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    long = prose(200, 1)
    changed = long.split()
    changed[100] = "other"
    secret = 'token = "0641917ea4e9feb9cda83477b57ac2654884f485"'  # made up for the test
    return [
        (1, long), (2, long), (3, " ".join(changed)), (4, prose(150, 2)), (5, ""), (6, None), (7, "one"), (8, "one two three"), (9, "ONE two\tthree"),
        (10, f"{secret} and +1 (569) 555-6633 4795326016703902, a.b@mail.example.com"), (11, prose(3000, 3)), (12, "é" * 70), (13, "x" + "é" * 70),
        (14, "Released under the MIT License.\n" + prose(30, 4)), (15, "  \n\n "), (16, prose(40, 5) + " " + prose(60, 1)), (16, prose(20, 6)), (None, prose(25, 7)), (4, prose(150, 2)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i == 4 else "host", "r", "k", "w") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_tokens_match_the_library_and_decode(docs, none, texts):
    import base64

    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    raw = open(tokenizer("byte_bpe_50k.tiktoken"), "rb").read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    own = random.Random(1)
    odd = ["".join(own.choice(["'", "s", "re", "ll", " ", "\n", " ", "1", "é", "漢", "!", "🙂"]) for _ in range(own.randint(0, 12))) for _ in range(3000)]
    encoded = bpe.codec(raw).encode(pa.array(odd))
    assert [encoded.ids[a:b].tolist() for a, b in zip(encoded.at, encoded.at[1:])] == [library.encode_ordinary(t) for t in odd]
    back = bpe.decode(bpe.encode(docs, tokenizer("byte_bpe_50k.tiktoken")), tokenizer("byte_bpe_50k.tiktoken"))
    assert collections.Counter((r.doc_id, r.text) for r in back.collect()) == collections.Counter((i, t or "") for i, t in texts)
    assert bpe.round_trip(none, tokenizer("byte_bpe_50k.tiktoken")).count() == 0


def test_near_duplicates(docs, none, texts):
    def runs(text):
        words = WORDS.findall((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = minhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    component = {r.doc_id: r.component_id for r in rows if r.doc_id != 16}
    assert {i: c for i, c in component.items() if i != c} == {2: 1, 3: 1, 9: 8}
    assert collections.Counter((r.doc_id, r.n_shingles) for r in rows) == collections.Counter((i, len(runs(t))) for i, t in texts)
    kept = minhash.deduplicate(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15, 16, 16]
    assert minhash.deduplicate(none).count() == 0


def test_all_links_in_a_family_of_less_similar_texts_are_found(spark):
    own, base, family = random.Random(3), prose(150, 1).split(), []
    for i in range(300):
        words = list(base)
        for k in range(2):
            for place in own.sample(range(5, 145), 2):
                words[place] = f"w{i}x{k}x{place}"
            family.append(" ".join(words))
    runs = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, family)]
    component = list(range(len(family)))
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            common = len(a & b)
            if component[i] != component[j] and 100 * common >= 85 * (len(a) + len(b) - common):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = minhash.near_duplicates(spark.createDataFrame([(i, t, "", "", "", "") for i, t in enumerate(family)], SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(component))
    assert len(set(component)) > 100


def test_documents_are_linked_by_text_and_not_by_id(spark):
    a, b, c = prose(60, 1), prose(60, 2), prose(60, 3)
    rows = [(1, a), (1, b), (2, b), (None, c), (None, c), (None, c + " more"), (3, a), (3, a)]
    kept = minhash.deduplicate(spark.createDataFrame([(i, t, "", "", "", "") for i, t in rows], SCHEMA)).collect()
    assert sorted(r.text[:50] for r in kept) == sorted(t[:50] for t in (a, b, c))


def test_pipeline_reduces_documents_that_share_80_percent(spark):
    words = prose(104, 1).split()
    changed = [f"other{i}" if i in (30, 70) else w for i, w in enumerate(words)]  # 90 of 110 runs in common
    rows = spark.createDataFrame([(i, " ".join(w), "", "", "", "") for i, w in enumerate((words, changed))], SCHEMA)
    assert minhash.deduplicate(rows).count() == 2
    assert corpus_pipeline.near_duplicates(spark, rows, "").count() == 1


def test_repeated_passages(docs, none, texts):
    first: dict[bytes, float] = {}
    order = lambda i: float("inf") if i is None else i
    for i, text in texts:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first[data[k : k + 50]] = min(order(i), first.get(data[k : k + 50], order(i)))
    want = collections.Counter()
    for i, text in texts:
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < order(i):
                gone |= set(range(k, k + 50))
        want[i, len(data), len(gone), hashlib.sha256(bytes(b for k, b in enumerate(data) if k not in gone)).hexdigest()] += 1
    assert collections.Counter((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.find_repeats(docs).collect()) == want
    assert repeats.remove_repeats(docs).columns == docs.columns
    assert {r.text for r in repeats.remove_repeats(docs).where("doc_id = 2").collect()} == {""}
    assert repeats.remove_repeats(none).count() == 0


def test_secrets_and_personal_data(docs, none):
    text = docs.where("doc_id = 10").first().text
    found = secrets.find_secrets(docs).where("doc_id = 10").first()
    assert (found.n_assign, found.n_access, found.n_hex) == (1, 0, 2)  # the card number is one too
    found = personal.find_personal(docs).where("doc_id = 10").first()
    assert (found.n_email, found.n_card, found.n_phone) == (1, 0, 0)
    alone = ["+1 (569) 555-6633", "4795326016703902", "62.86.10.4", "2019 12"] * 3  # made up for the test
    spans = personal.decode("+1 (569) 555-6633 4795326016703902", personal.learn_weights(alone))
    assert [(s.kind, s.start, s.end) for s in spans] == [("phone", 0, 17), ("card", 18, 34)]
    assert "a.b@mail" in text and "a.b@mail" not in personal.mask(docs).where("doc_id = 10").first().text
    assert personal.mask(docs).columns == docs.columns
    assert secrets.find_secrets(none).count() == personal.mask(none).count() == 0


def test_personal_data_at_the_ends_of_a_text_does_not_depend_on_its_neighbours():
    alone = ["+1 (569) 555-6633", "4795326016703902", "62.86.10.4", "2019 12"] * 3  # made up for the test
    find = personal.finder(personal.learn_weights(alone))
    numbers = "+1 (569) 555-6633 4795326016703902"  # made up for the test
    for before, after in (("", ""), ("ends in a letter", "starts with one"), ("ends in a stop.", "7 of them")):
        _, (_, spans), _ = find(pa.array([before, numbers, after]))
        assert [(s.kind, s.start, s.end) for s in spans] == [("phone", 0, 17), ("card", 18, 34)]


def test_learned_formats_tell_held_out_credentials_from_words():
    own = random.Random(2)
    keys = [("AKIA" + "".join(own.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16))).encode() for _ in range(600)]  # made up
    words = [prose(4, i).replace(" ", "").encode() for i in range(600)]
    formats, plain = secrets.learn_automaton(keys[:400]), secrets.learn_automaton(words[:400])
    for rest, more in ((keys[400:], 1), (words[400:], -1)):
        end = np.cumsum([len(x) for x in rest])
        data, start = np.frombuffer(b"".join(rest), np.uint8), np.append(0, end[:-1])
        assert (more * (formats.score(data, start, end) - plain.score(data, start, end)) > 0).mean() > 0.98


def test_licenses(docs, none):
    rows = {r.doc_id: r.licenses for r in licenses.find_licenses(docs).collect()}
    assert {i: x for i, x in rows.items() if x} == {14: "MIT"}
    assert licenses.align([1, 2, 9, 3, 4], [1, 2, 3, 8, 4]) == [(0, 0), (1, 1), (3, 2), (4, 4)]
    assert licenses.find_licenses(none).count() == 0


def test_quality_rules(spark, docs, none):
    line = "this line stands on every page of the site"
    pages = [(i, f"{line}\n{prose(40, i + 50)}", "a", "", "", "") for i in range(60)] + [(99, line + "\n" + line + "\n" + "more words here", "a", "", "", "")]
    site = spark.createDataFrame(pages, SCHEMA)
    kept = {r.doc_id: r.text for r in quality.clean(site).collect()}
    assert set(kept) == set(range(60)) and all(line not in t for t in kept.values())
    row = quality.assess(site).where("doc_id = 99").first()
    assert (row.n_words, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (21, 1, 18, True)
    assert quality.clean(docs).columns == docs.columns
    assert {r.doc_id for r in quality.clean(docs).collect()} == {None, 1, 2, 3, 4, 11, 14, 16}
    assert quality.clean(none).count() == 0


def test_texts_that_are_mostly_boilerplate_count_each_by_itself(spark):
    shared = "\n".join(prose(15, i) for i in range(1800, 1806))
    depleted = [(i, f"{shared}\n{prose(10, i)}", "a", "", "", "") for i in range(60)]
    copies = [(i, prose(60, 700), "a", "", "", "") for i in range(100, 160)]
    others = [(i, prose(60, i), "a", "", "", "") for i in range(200, 240)]
    kept = quality.clean(spark.createDataFrame(depleted + copies + others, SCHEMA))
    assert {r.doc_id for r in kept.collect()} == {*range(100, 160), *range(200, 240)}


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 40)])
def test_packing_keeps_every_token_once_within_limits(docs, none, texts, limits):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    want = collections.Counter(t for _, text in texts for t in [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID])
    rows = packing.pack(docs, tokenizer("word_bpe_49k.json"), limits).collect()
    assert collections.Counter(t for r in rows for t in r.input_ids) == want
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        assert len(pieces) <= limits.segments and sum(p.length for p in pieces) <= min(limits.tokens, limits.loss_tokens)
        assert sorted(p.offset for p in pieces) == np.cumsum([0] + [p.length for p in sorted(pieces, key=lambda p: p.offset)])[:-1].tolist()
    assert packing.pack(none, tokenizer("word_bpe_49k.json")).count() == 0


def test_forward_recursion_sums_over_all_paths(docs, none, texts):
    own = np.random.default_rng(1)
    model = markov.Model(*(x / x.sum(axis=a, keepdims=True) for x, a in ((own.random(2), 0), (own.random((2, 2)), 1), (own.random((3, 2)), 0))))
    symbols = np.array([0, 2, 1, 1])
    total = sum(
        np.prod([model.emission[s, z] * (model.move[path[t - 1], z] if t else model.start[z]) for t, (s, z) in enumerate(zip(symbols, path))])
        for path in np.ndindex(2, 2, 2, 2)
    )
    assert np.isclose(markov.forward(model, symbols, np.array([0]), np.array([4]))[0], np.log(total))
    rows = markov.score(docs).collect()
    assert collections.Counter((r.doc_id, r.n_tokens) for r in rows) == collections.Counter((i, len(WORDS.findall(t or "")) + 1) for i, t in texts)
    assert all(np.isfinite(r.score) and r.score < 0 for r in rows)
    assert markov.score(none).count() == 0


def test_embeddings(spark):
    own = np.random.default_rng(4)
    base = own.normal(size=(40, 16))
    near = base[:15] + own.normal(scale=0.12, size=(15, 16))
    rows = [(i, v.astype("float32").tolist()) for i, v in enumerate([*base, *near, near[0]])]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, []), (105, [1.0, 2.0])]
    unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in vectors.near_duplicates(frame).collect()}
    assert [got[i].n_links for i, _ in rows] == (links.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    assert got[55].component_id == got[40].component_id == 0
    assert vectors.near_duplicates(frame.limit(0)).count() == 0


def test_language_model_learns_from_all_documents_alike(spark):
    """Made-up documents of two kinds: the model doesn't depend on which of them come first."""
    own = np.random.default_rng(3)
    text = lambda kind: " ".join(f"{kind}{'xy'[i % 2]}{own.integers(30)}" for i in range(400))
    rows = [(i, text("ab"[i >= 200])) for i in range(400)]
    there, back = ({r.doc_id: r.score for r in markov.score(spark.createDataFrame(x, "doc_id long, text string").coalesce(1)).collect()} for x in (rows, rows[::-1]))
    assert there.keys() == back.keys() and np.allclose([there[i] for i in there], [back[i] for i in there], rtol=1e-4)


def test_texts_go_to_python_in_small_batches(spark):
    """A session's own limit stays; without one, a batch holds a small part of many long texts."""
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('word ', 10000) AS text").coalesce(1)
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["n"]) for b in batches)
    before = spark.conf.getAll.get(BATCH_SETTING)
    try:
        spark.conf.unset(BATCH_SETTING)
        assert max(r.n for r in in_small_batches(docs).mapInArrow(sizes, "n long").collect()) < 4_000_000
        spark.conf.set(BATCH_SETTING, "1m")
        in_small_batches(docs)
        assert spark.conf.get(BATCH_SETTING) == "1m"
    finally:
        spark.conf.set(BATCH_SETTING, before) if before else spark.conf.unset(BATCH_SETTING)
