"""Phrase mining against plain counting, on texts made up for the tests, and the compact counters by themselves."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from riverflow.llm import collocations, quotient_filter


def expected(rows, best):
    """Rows of (text, lang)."""
    found, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                found[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        covered = {p[i:i + m] for p, a in often.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                   if 100 * a >= 80 * f[p[i:i + m]]}
        scored = []
        for p, a in often.items():
            if p not in covered:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best])]
    return sorted(result)


def invented_texts(seed, n):
    r = random.Random(seed)
    words = ["Ab", "b", "cé", "d", "Über", "f g", "\U0001F600", "h", "I", "j"] + [f"rare{i}" for i in range(300)]
    weights = [60 // (i + 1) + 1 for i in range(len(words))]
    rows = []
    for i in range(n):
        parts = r.choices(words, weights, k=r.randrange(60))
        if i % 3 == 0:
            parts += ["New", "York", "City", "Hall"][:r.randrange(5)]
        rows.append((r.choice([" ", " ", "\t", "  "]).join(w + r.choice(["", "", "", ", ", ".", "\n", "\x0b", "\x85"]) for w in parts),
                     r.choice(["en", "en", "de", None])))
    return rows + [(None, "en"), ("", "fr"), (" . ", "de"), ("x y " * 40_000, "long"), ("x y z", None)]


@pytest.mark.parametrize("piecemeal", [False, True])
def test_phrases_match_plain_counting(spark, monkeypatch, piecemeal):
    if piecemeal:  # several slices of each dictionary, shards of each task and parts of the filters
        monkeypatch.setattr(collocations, "SLICE", 11)
        monkeypatch.setattr(collocations, "SHARD", 500)
        monkeypatch.setattr(collocations, "PART", 4000)
    rows = invented_texts(piecemeal, 900)
    docs = spark.createDataFrame([(t, lang, 1, "key") for t, lang in rows], "text string, lang string, n int, key string")
    for best in (2000, 7):
        want = expected(rows, best)
        assert want and sorted(map(tuple, collocations.collocations(docs, best).collect())) == want


def test_tables_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("one two", "en"), (None, None)], "text string, lang string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("width", [1, 2, 7, 34, 62])
def test_filters_keep_every_key_and_count(width):
    r = np.random.default_rng(width)
    high = min(1 << width, 1 << 62)
    keys = np.concatenate([r.integers(0, high, 3000), r.integers(0, min(high, 40), 30_000)])
    assert len(np.unique(quotient_filter.permute(np.arange(min(high, 5000)).astype(np.uint64), width))) == min(high, 5000)
    part_bits = min(3, width)
    parts = defaultdict(list)
    for some in np.array_split(keys, 4):
        for part, data in quotient_filter.filters(some, width, part_bits):
            parts[part].append(data)
    got = {}
    for part, data in parts.items():
        got |= dict(zip(*(a.tolist() for a in quotient_filter.merge(data, part, width, part_bits))))
    assert got == Counter(keys.tolist())
