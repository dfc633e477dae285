"""Text operators against brute-force versions, round trips and held-out accuracy, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riverflow.llm import (bpe, exact_dedup, html_text, jaccard_join, packing, quality, substring_dedup, toxicity,
                           url_rules, vector_search)

SCHEMA = "doc_id long, text string, runs string, holder int"  # the last two clash with names used inside
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented_docs():
    """Texts made up for the tests: random words with copies, near copies and shared passages."""
    r = random.Random(5)
    words = lambda n: [r.choice("abcdefghij") + str(r.randrange(400)) for _ in range(n)]
    passage, base = words(70), words(300)
    texts = [" ".join(words(20) + passage + words(r.randrange(40))) for _ in range(6)]
    texts += [" ".join(base[:i * 20] + ["changed"] + base[i * 20 + 1:]) for i in range(12)]
    texts += [texts[0], texts[0], "", None, None, "one", "one", "two  words\n", " \t\n", " ".join(words(9000)), "x " * 3000]
    return [(i * 3 % 97, t, "r", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_docs(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, nothing):
    documents = docs.toPandas()
    expected = duckdb.sql(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.label_copies(docs).collect())) == sorted(expected)
    assert exact_dedup.drop_copies(docs).count() == documents.text.fillna("").nunique()
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.label_copies(nothing).count() == 0


def test_exact_copies_of_the_sample_tables(spark, sf0001):
    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).toPandas()
    assert len(documents)
    assert sorted(map(tuple, exact_dedup.exact_copies(spark, sf0001).collect())) == sorted(
        duckdb.sql(exact_dedup.EXACT_COPIES_SQL).fetchall())


def test_repeated_passages_match_brute_force(docs, nothing):
    first, expected = {}, {}
    for doc_id, text, *_ in sorted(invented_docs()):
        words = WORD.findall(text or "")
        cut = [False] * len(words)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), doc_id) < doc_id:
                cut[k:k + 50] = [True] * 50
        expected[doc_id] = " ".join(w for w, c in zip(words, cut) if not c), len(words), sum(cut)
    got = {r.row.doc_id: tuple(r.cut) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == expected
    assert substring_dedup.drop_repeats(docs).columns == docs.columns
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_near_duplicates_match_brute_force(docs, nothing):
    sets = {}
    for doc_id, text, *_ in invented_docs():
        words = WORD.findall(text or "")
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    links = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    for _ in sets:
        label = {i: min([label[i], *(label[j] for j in links[i])]) for i in sets}
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (label[i], len(links[i])) for i in sets}
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_links_of_a_large_group_match_brute_force(spark):
    """700 different near copies, made up for the test, some further apart than the threshold, and copies of one."""
    r = random.Random(11)
    base = [f"w{r.randrange(10 ** 6)}" for _ in range(300)]
    texts = []
    for i in range(700):
        words = list(base)
        for at in r.sample(range(300), r.randrange(1, 9)):
            words[at] = f"x{r.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    texts += texts[:3]
    sets = jaccard_join.shingle_sets(pa.array(texts))
    all_, row = np.unique(np.concatenate(sets), return_inverse=True)[1], np.repeat(np.arange(len(sets)), list(map(len, sets)))
    held = np.zeros((len(sets), all_.max() + 1), np.float32)
    held[row, all_] = 1
    common, size = held @ held.T, held.sum(1)
    alike = common >= 0.8 * (size[:, None] + size[None, :] - common)
    links, label = alike.sum(1) - 1, np.arange(len(sets))
    while (label != (label := np.where(alike, label, len(sets)).min(1))).any():
        pass
    assert links.min() < 100 and links.max() > 500
    got = {d.doc_id: (d.class_id, d.n_links) for d in jaccard_join.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == dict(enumerate(zip(label.tolist(), links.tolist())))


def test_similar_pairs_share_a_bucket_of_the_last_level():
    """Pairs at the threshold whose buckets are all split, as those of texts in a common template are."""
    r, missed = np.random.default_rng(7), 0
    for _ in range(3000):
        shingles = r.integers(1, 2 ** 63, 300).astype(np.uint64)
        ends = []
        for apart in (shingles[240:270], shingles[270:]):
            level, _, children, node = jaccard_join.paths(np.unique(np.concatenate([shingles[:240], apart])))
            ends.append(node[np.repeat(level, children) == level.max()])
        missed += not len(np.intersect1d(*ends))
    assert missed <= 2


def test_tokens_equal_the_tokenizers_library():
    r = random.Random(3)
    letters = "aaabnothe  \n\t \xa0\x85'sdtl<|endoftext|>ñéßΣ漢🙂012--=_"
    texts = ["".join(r.choice(letters) for _ in range(r.randrange(80))) for _ in range(3000)]
    texts += ["", "<|endoftext|>x<|endoftext|>", "a" * 3000, " " * 500 + "x", "the" * 700]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        automaton, library = bpe.BpeAutomaton(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
        for ids, expected in zip(automaton.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
            ids = np.frombuffer(ids, "<i4")
            assert ids.tolist() == expected.ids
            if name.startswith("byte"):
                assert automaton.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_encoding_round_trip(docs, nothing):
    text = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    got = {r.doc_id: r.decoded for r in bpe.encode_decode(docs, text).collect()}
    assert got == {i: t or "" for i, t, *_ in invented_docs()}
    assert bpe.encode_decode(nothing, text).count() == 0


def test_packing_places_every_token_once(docs, nothing):
    pieces = packing.pack_documents(docs).toPandas()
    assert set(pieces.doc_id) == {i for i, *_ in invented_docs()}
    for _, rows in pieces.groupby("doc_id"):
        rows = rows.sort_values("piece")
        assert (rows.start == rows.length.cumsum() - rows.length).all() and (rows.length[:-1] == 2048).all()
    for _, rows in pieces.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert (rows.offset == rows.length.cumsum() - rows.length).all() and rows.length.sum() <= 2048
    assert packing.pack_documents(nothing).count() == 0


def test_bin_completion_fills_all_bins():
    sizes = [6, 5, 5, 4, 4, 3, 3] * 2 + [10]
    bins = packing.pack(sizes, 10)
    assert sorted(x for b in bins for x in b) == sorted(sizes) and max(map(sum, bins)) <= 10 and len(bins) == 7


def test_top_inner_products_match_brute_force(spark):
    r = np.random.default_rng(1)
    rows = [(i, r.integers(-9, 9, 8).astype(float).tolist()) for i in range(900)] + [(i, [1.0] * 8) for i in range(900, 1500)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    expected = []
    for q, x in rows[::300]:
        best = sorted((-int(np.dot(x, v)), i) for i, v in rows if i != q)[:10]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, vector_search.top_inner_products(vectors, vectors.where("vec_id % 300 = 0")).collect())) == sorted(expected)
    assert vector_search.top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_url_rules(spark):
    urls = ["http://A.example.NET/en/x", "https://example.com/de/1", "http://b.org/fr/", "http://b.net/q", "http://b.org/de/", "junk", None, ""]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = [tuple(r)[1:] for r in sorted(url_rules.judge_urls(pages).collect())]
    assert [g[2] for g in got] == ["example.net/en/", "example.com/de/", "org/fr/", "net/", None, None, None, None]
    assert got[0][:2] == ("a.example.net", "/en/x") and got[5][:2] == got[6][:2] == ("", "")
    assert [g[3] for g in got[:4]] == ["allow", "block", "allow", "block"] and {g[3] for g in got} <= {"allow", "block"}
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_main_text(spark):
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li>Home</ul></nav><article><h1>Title {0}</h1>'
            '<p>Caf&eacute; {0}\n is <b>open</b><p>Second<div class="comments"><p>First!</p></div></article><footer>&copy;</footer>')
    rows = [(i, "http://h.example/1", page.format(i)) for i in range(4)] + [(4, None, None), (5, "x", ""), (6, "http://o.example/", "<p>Plain &lt;b&gt;")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert got == {**{i: f"Title {i}\nCafé {i} is open\nSecond" for i in range(4)}, 4: "", 5: "", 6: "Plain <b>"}
    assert html_text.main_text(pages.limit(0)).count() == 0


def test_main_text_of_a_host_with_two_layouts(spark):
    rows = [(0, None, "<nav>Home</nav><main><p>In main</main><p>Beside"), (1, None, "<nav>Home</nav><div><p>Plain</div>"), (2, "", "<p>Short")]
    got = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {0: "In main", 1: "Plain", 2: "Short"}


@pytest.mark.parametrize("score, label", [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_classifiers_on_held_out_documents(spark, label, score):
    r = random.Random(2)
    # Invented insults stand for the toxic class, and repeated symbols for the low-quality class.
    marks = {"toxic": ["grubbler", "snotfink"], "quality": ["fine", "good"]}[label]
    rows = []
    for i in range(600):
        words = ["".join(r.choice("aeiostrn") for _ in range(6)) for _ in range(40)]
        if i % 2:
            words[::8] = [r.choice(marks) for _ in words[::8]]
        rows.append((i, " ".join(words), i % 2))
    labelled = spark.createDataFrame(rows, f"doc_id long, text string, {label} int")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (None, "x")], "doc_id long, text string")
    scored = score(labelled.select("doc_id", "text").unionByName(odd), labelled.select("doc_id", label)).collect()
    assert len(scored) == 603 and all(0 <= s.score <= 1 for s in scored)
    held_out = [s for s in scored if s.held_out and s.doc_id < 600]
    assert len(held_out) > 100 and np.mean([s.predicted == s.doc_id % 2 for s in held_out]) > 0.95
    assert score(labelled.select("doc_id", "text"), labelled.limit(0)).count() == 600


def test_digest_columns(spark, sf0001):
    got = substring_dedup.deduplicated_words(spark, sf0001).where(F.col("n_words") == 0).first()
    assert got is None or got.kept_sha256 == hashlib.sha256(b"").hexdigest()
