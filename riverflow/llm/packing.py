"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are dealt evenly over groups
of bounded size, and each group is packed by bin completion: around the largest piece left, the undominated
fillings are enumerated, the tightest first. A branch ends when its waste can no longer beat the incumbent,
which starts as the best-fit packing.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.llm.bpe import kept_automaton
from riverflow.llm.words import slices
from riverflow.session import materialize, prepare

SEQUENCE_LENGTH, END_OF_DOCUMENT = 2048, 0
#: Pieces that one task packs together. Each group wastes less than about one sequence more than a whole packing would.
GROUP = 16_384
#: Fillings tried around one largest piece, and bins that a group's search may fill before it keeps the incumbent.
FILLINGS, SEARCHED = 6, 60_000


def cut_pieces(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of the pieces of every row of ``docs`` (doc_id, text)."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = kept_automaton(shipped.value)
        for batch in batches:
            for part in slices(batch):
                row, piece, size, checksum = [], [], [], []
                for i, ids in enumerate(automaton.encode(part["text"].to_pylist())):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * length)):
                        cut = ids[at:at + 4 * length]
                        row.append(i)
                        piece.append(k)
                        size.append(len(cut) // 4)
                        checksum.append(zlib.crc32(cut))
                piece = np.array(piece, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), pa.array(piece), pa.array(piece.astype(np.int64) * length),
                     pa.array(size, pa.int64()), pa.array(checksum, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Largest first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        at = bisect_left(room, (size, -1))
        if at == len(room):
            bins.append([size])
            left, k = capacity - size, len(bins) - 1
        else:
            left, k = room.pop(at)
            bins[k].append(size)
            left -= size
        insort(room, (left, k))
    return bins


def fillings(sizes: Counter, present: int, room: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with up to three of the sizes left, the tightest first.

    ``present`` has a bit for each size left. A filling is dominated if swapping its pieces for larger ones
    gives another; taking the largest that fits as the last piece leaves those out.
    """
    def largest(limit: int) -> int:
        return (present & ((1 << (limit + 1)) - 1)).bit_length() - 1 if limit > 0 else 0

    found = []
    first = largest(room)
    while first > 0 and len(found) < 4 * FILLINGS:
        filling, left = [first], room - first
        while left and len(filling) < 4:
            other = largest(left)
            while other > 0 and filling.count(other) >= sizes[other]:
                other = largest(other - 1)
            if other <= 0:
                break
            filling.append(other)
            left -= other
        found.append((left, len(filling), tuple(filling)))
        if left == 0:
            break
        first = largest(first - 1)
    return [filling for _, _, filling in sorted(found)[:FILLINGS]] or [()]


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of the given sizes (1 to ``capacity``) whose sums stay within ``capacity``, as few as the search finds."""
    incumbent, total = best_fit(sizes, capacity), sum(sizes)
    least = -(-total // capacity)
    left = Counter(sizes)
    present = sum(1 << size for size in left)
    bins: list[list[int]] = []
    choices: list[list[tuple[int, ...]]] = []
    waste, searched = 0, 0

    def put(size: int, sign: int) -> None:
        nonlocal present
        left[size] += sign
        if left[size] == (sign > 0):
            present ^= 1 << size

    back = False
    while len(incumbent) > least and searched < SEARCHED:
        if not back:
            if not present:
                incumbent, back = [list(b) for b in bins], True
                continue
            size = present.bit_length() - 1
            put(size, -1)
            bins.append([size])
            choices.append(fillings(left, present, capacity - size)[::-1])
        elif not bins:
            break
        else:
            for size in bins[-1][1:]:
                put(size, 1)
            waste -= capacity - sum(bins[-1])
            del bins[-1][1:]
        if not choices[-1]:
            put(bins.pop()[0], 1)
            choices.pop()
            back = True
            continue
        for size in choices[-1].pop():
            put(size, -1)
            bins[-1].append(size)
        waste += capacity - sum(bins[-1])
        searched += 1
        back = waste > (len(incumbent) - 1) * capacity - total
    return incumbent


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with the sequence_id that each goes to and its offset there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        sizes = table["length"].to_numpy()
        waiting: dict[int, list[int]] = {}
        for i, size in enumerate(sizes.tolist()):
            waiting.setdefault(size, []).append(i)
        sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        for k, filled in enumerate(pack(sizes.tolist(), capacity)):
            at = 0
            for size in filled:
                i = waiting[size].pop()
                sequence[i], offset[i] = k, at
                at += size
        sequence += TaskContext.get().partitionId() << 32
        yield from table.append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset)).combine_chunks().to_batches()

    groups = -(-pieces.count() // GROUP)
    return pieces.repartition(max(1, groups)).mapInArrow(
        run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) in sequences of SEQUENCE_LENGTH tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. A null or empty text
    still holds the end mark, so it has a piece of length 1. Repeated rows are packed once each, an empty
    table gives an empty result, and other columns are not read. ``tokenizer`` is the path of a tokenizer
    file, by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return pack_pieces(materialize(cut_pieces(docs, file.read()), "document-pieces"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents."""
    prepare(spark)
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
