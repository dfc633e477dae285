"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is an optional system turn, then pairs of a user and an assistant turn, or nothing at
all. The cheapest edits that reach this form are found as Knuth's lightest derivation. An item says that the first
``i`` turns are settled and which role came last. A deduction joins an item with an edit of the next turn, or with an
inserted turn, into a new item; its weight is the pair (cost, audit): costs are added and the letters of the edits are
joined. The result is never less than what it was made from, and a lesser item gives a lesser result, so the least item
on the agenda is final when it is popped, and the search ends with the first complete conversation.

Spark sorts the turns of each conversation, and the search reads them as a stream in blocks of ``BLOCK`` turns. At the
end of a block only one derivation for each last role is carried on, so a conversation may be of any length. One task
reads it whole, since the digest of the repaired text can only be taken from front to back.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns, and characters of their text, that are held at a time.
BLOCK, BLOCK_CHARS = 1000, 4_000_000
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: The role that comes after another one, by initials; "" is the beginning, where a system turn may stand as well.
#: A conversation may end at "" or "a".
NEXT, ENDS = {"": "u", "s": "u", "u": "a", "a": "u"}, ("", "a")
ROLES = {"u": "user", "a": "assistant"}
SPACES = " \t\n\x0b\x0c\r"
RESULT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def lightest(turns: list[tuple[str, str, str]], starts: list[tuple[int, str, str]], goals: tuple[str, ...],
             wanted: int) -> list[tuple[int, str, str]]:
    """The ``wanted`` least of the derivations that settle all ``turns``, one for each last role among ``goals``.

    ``turns`` are (role, text, fault) with the faults "", "blank", "duplicate" and "truncated". A derivation is
    (cost, audit, last role); ``starts`` are those that the turns may follow.
    """
    agenda = [(cost, audit, 0, last) for cost, audit, last in starts]
    heapq.heapify(agenda)
    final, found = set(), []
    while agenda and len(found) < wanted:
        cost, audit, i, last = heapq.heappop(agenda)
        if (i, last) in final:
            continue
        final.add((i, last))
        after = NEXT[last]
        heapq.heappush(agenda, (cost + INSERT, audit + "I", i, after))
        if i == len(turns):
            if last in goals:
                found.append((cost, audit, last))
            continue
        role, _, fault = turns[i]
        heapq.heappush(agenda, (cost + DELETE, audit + "D", i + 1, last))
        if fault not in ("blank", "duplicate"):
            cost += TRUNCATED if fault else 0
            if role[:1] == after or (last == "" and role[:1] == "s"):
                heapq.heappush(agenda, (cost, audit + "K", i + 1, role[:1]))
            heapq.heappush(agenda, (cost + REROLE, audit + "R", i + 1, after))
    return found


class Repair:
    """The lightest derivations of one conversation so far, and what was counted on the way."""

    def __init__(self) -> None:
        self.turns: list[tuple[str, str, str]] = []
        self.chars = 0
        #: By last role: cost, audit and the digest of the repaired text.
        self.reached = {"": (0, "", sha256())}
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.before = 0, None
        self.numbers, self.first, self.latest = 0, None, None

    def read(self, turns: Iterable[tuple[int | None, str, str, str]]) -> tuple:
        """Gaps, the number of each fault, illegal neighbours, cost, audit and digest of (turn, role, text, fault) rows."""
        for number, role, text, fault in turns:
            if self.chars >= BLOCK_CHARS or len(self.turns) >= BLOCK:
                self._settle(tuple(NEXT), len(NEXT))
            self.turns.append((role, text, fault))
            self.chars += len(text)
            if fault:
                self.faults[fault] += 1
            if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = role[:1]
            if number is not None and number != self.latest:
                self.first = number if self.first is None else self.first
                self.latest, self.numbers = number, self.numbers + 1
        self._settle(ENDS, 1)
        (cost, audit, digest), = self.reached.values()
        gaps = self.latest - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, cost, audit, digest.hexdigest()

    def _settle(self, goals: tuple[str, ...], wanted: int) -> None:
        """Carry the derivations over the turns that are held, and let go of those.

        The search gets one letter for each audit so far. Two audits over the same turns either differ somewhere, which
        settles their order for good, or one is the other with inserted turns at its end. The search finds the longer
        one again, so only the shorter one is handed to it.
        """
        starts, sources = [], {}
        for last, (cost, audit, _) in sorted(self.reached.items(), key=lambda item: item[1][1]):
            if not starts or not audit.startswith(self.reached[starts[-1][2]][1]):
                rank = "ABCD"[len(starts)]
                starts.append((cost, rank, last))
                sources[rank] = last
        found = {}
        for cost, audit, last in lightest(self.turns, starts, goals, wanted):
            source, edits = sources[audit[0]], audit[1:]
            _, before, digest = self.reached[source]
            found[last] = cost, before + edits, self._add_text(digest.copy(), source, edits)
        self.reached, self.turns, self.chars = found, [], 0

    def _add_text(self, digest, last: str, edits: str):
        """``digest`` with the turns that ``edits`` leave, after one of the role ``last``."""
        turns = iter(self.turns)
        for edit in edits:
            role, text, _ = next(turns) if edit != "I" else ("", "", "")
            if edit != "D":
                role = role if edit == "K" else ROLES[NEXT[last]]
                digest.update(f"{chr(10) if last else ''}{role}:{text}".encode())
                last = role[:1]
        return digest


def turn_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and the first fault of each turn: blank, duplicate, truncated or "".

    Null roles and texts count as one space.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    end: Column = F.rtrim("text", F.lit(SPACES))
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
            .repartition("conv_id")  # one shuffle serves the window and the search
            .withColumn("fault", F.when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
                        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): what is wrong with it and its cheapest repair.

    Turns are taken by number, nulls first, then by role and text. A turn is blank without a character other than
    white space, a duplicate if an earlier one has its role and text, truncated if it doesn't end in ``.``, ``!`` or
    ``?``; the first of these counts. Keeping a turn (K) costs nothing, giving it another role (R) 3, deleting it (D) 4
    and inserting an empty turn (I) 3; a truncated turn that stays costs 3 more; blank and duplicate ones are always
    deleted. Of equally cheap repairs, the one whose audit (the letters in order) sorts first is taken.

    Returns conv_id, gaps (absent turn numbers), blank, duplicate, truncated, illegal (neighbours that no valid
    conversation has), cost, audit and repaired_sha256 (of the ``role:text`` lines). Rows with a null conv_id are one
    conversation, repeated rows are duplicates, other columns are not read, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = next(batches, None)
        if head is None:
            return
        types = [head.schema.types[0], *[pa.int64()] * 6, *[pa.string()] * 2]
        rows = (row for batch in chain([head], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        repaired = ((conv_id, *Repair().read(row[1:] for row in part)) for conv_id, part in groupby(rows, itemgetter(0)))
        for some in batched(repaired, 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], RESULT)

    ordered = turn_faults(turns).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {id_type}, " + ", ".join(f"{c} long" for c in RESULT[1:7])
                              + ", audit string, repaired_sha256 string")
