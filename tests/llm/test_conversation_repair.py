"""Repair of conversations against a search of all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
from functools import cache
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riverflow.llm import conversation_repair
from riverflow.llm.conversation_repair import Repair, repair_conversations

SPACE = " \t\n\x0b\x0c\r"
AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def expected(rows):
    """rows: (turn, role, text) in order, without nulls but for turns."""
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(SPACE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, last, inserted):
        """Least (cost, audit, repaired lines) of the turns from ``i`` on."""
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        after = AFTER[last]

        def add(cost, letter, j, role, text, count=0):
            rest = best(j, role[:1], count)
            if rest:
                options.append((cost + rest[0], letter + rest[1], (f"{role}:{text}", *rest[2])))
        if inserted < 3:
            add(3, "I", i, NAMES[after], "", inserted + 1)
        if i < len(rows):
            rest = best(i + 1, last, 0)
            if rest:
                options.append((4 + rest[0], "D" + rest[1], rest[2]))
            if faults[i] in ("", "truncated"):
                more = 3 if faults[i] else 0
                _, role, text = rows[i]
                if role[:1] == after or (not last and role[:1] == "s"):
                    add(more, "K", i + 1, role, text)
                add(3 + more, "R", i + 1, NAMES[after], text)
        return min(options, default=None)

    cost, audit, lines = best(0, "", 0)
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def invented(r, n):
    texts = ["Yes.", "Yes.", "No! ", "Well", "", " \n", "Why?\t", "So it ends", "One.", "Two.", "Three."]
    return [(r.choice([None, i, i, i + 1]) if i < 2 else i, r.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
             r.choice(texts) + r.choice(["", "", f" {r.randrange(9)}."])) for i in range(n)]


def in_order(rows):
    return sorted(rows, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


@pytest.mark.parametrize("block", [1, 2, 3, 1000])
def test_the_search_finds_the_cheapest_edits(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    r = random.Random(block)
    for _ in range(300):
        rows = in_order(invented(r, r.randrange(1, 12)))
        seen, faulty = set(), []
        for turn, role, text in rows:
            end = text.rstrip(SPACE)
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
            seen.add((role, text))
            faulty.append((turn, role, text, fault))
        assert Repair().read(faulty) == expected(rows)


def test_tables_of_odd_conversations(spark):
    r = random.Random(3)
    talks = {c: in_order(invented(r, r.randrange(1, 9))) for c in range(60)}
    talks[60] = [(i, "user" if i % 2 == 0 else "assistant", f"Number {i}.") for i in range(2500)]
    talks[61] = [(0, "user", "Long " * 50_000 + "."), (1, "assistant", "Yes.")]
    rows = [(c, *turn, "x") for c, talk in talks.items() for turn in talk]
    rows += [(62, None, None, None, None), (None, 1, "user", "Who?", None)]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string")
    want = {c: expected(talk) for c, talk in talks.items() if c != 60}
    got = {row[0]: tuple(row)[1:] for row in repair_conversations(turns).collect()}
    assert {c: got[c] for c in want} == want
    assert got[60][5:7] == (0, "K" * 2500)
    assert got[62] == expected([(None, " ", " ")]) and got[None][5:7] == (3, "KI")
    named = repair_conversations(turns.withColumn("conv_id", F.concat(F.lit("c"), "conv_id")))
    assert {row[0]: tuple(row)[1:] for row in named.collect()}["c5"] == want[5]
    assert repair_conversations(turns.limit(0)).count() == 0
