"""Language of texts: accuracy on texts that were not learned, and odd rows."""

from __future__ import annotations

import os
import random

from riverflow.llm.language import document_languages, identify_languages

#: Texts in three languages, made up for the test from letters that each of them prefers.
LETTERS = {"xa": "aeioubdgl", "xb": "äöüßzkst", "xc": "жщицаоен"}


def invented(r, lang, words):
    return " ".join("".join(r.choices(LETTERS[lang], k=r.randrange(2, 8))) for _ in range(words))


def test_texts_that_were_not_learned(spark, sf001):
    documents = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang").collect()}
    rows = document_languages(spark, sf001).collect()
    assert len(rows) == len(documents) and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == documents[r.doc_id] for r in held_out) >= 0.98 * len(held_out) > 100
    assert sum(r.rejected for r in held_out) <= 0.05 * len(held_out)


def test_odd_rows(spark):
    r = random.Random(2)
    rows = [(i, invented(r, lang, 30), lang, 0.5) for i, lang in enumerate(["xa", "xb", "xc"] * 80)]
    rows += [(900, None, "xa", 0.5), (901, "", "xa", 0.5), (902, "12 + 3!\n", "xb", 0.5), (903, invented(r, "xc", 300_000), None, 0.5),
             (904, "ä", None, 0.5), (905, invented(r, "xa", 9), None, 0.5), (905, invented(r, "xa", 9), None, 0.5),
             (None, invented(r, "xb", 9), "xb", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = {}
    for row in identify_languages(docs).collect():
        got.setdefault(row.doc_id, []).append((row.lang_pred, row.rejected))
    assert sum(map(len, got.values())) == len(rows)
    assert [got[i][0] for i in (900, 901, 902)] == [("und", True)] * 3
    assert got[903][0][0] == "xc" and got[904][0][0] == "xb" and got[None][0][0] == "xb"
    assert [p for p, _ in got[905]] == ["xa", "xa"]
    assert all(got[i][0][0] == lang for i, _, lang, _ in rows[:240])


def test_tables_without_languages(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in identify_languages(docs).collect()] == [("und", 0.0)]
    assert identify_languages(docs.limit(0)).count() == 0
