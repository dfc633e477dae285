"""Removal of passages that an earlier document already holds.

A window of WINDOW words repeats only if every shorter window in it does, so lengths are doubled step by
step and only what repeats at one length is looked at again at the next:

1. Of the short windows in each long one, the one with the smallest hash is its anchor. Equal long windows
   have equal anchors, so no repeat is missed although few short windows are compared. Neighbouring long
   windows with one anchor form a run. Runs whose anchor occurs in one document only end here.
2. Runs double to their whole stretch of text. Of runs with equal text, all but those in the first document
   are settled: each of their windows starts in that earlier document.
3. What is left, one document for each text of a run whose anchor has several texts, is compared window by
   window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.llm.words import Spans, slices, split
from riverflow.session import materialize, prepare

WINDOW = 50
_LOW = np.uint64(0xFFFFFFFF)


def anchored_runs(text: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: row of the text, anchor hash, text hash, first and last window
    (as word positions in the text)."""
    words = split(text)
    n, short = len(words.hashes), max(1, window // 4)
    if n < window:
        return (np.zeros(0, np.int64),) + (np.zeros(0, np.int64),) * 4
    spans = Spans(words.hashes)
    at = np.arange(n - short + 1)
    grams = spans.hash(at, at + short)
    least, width, reach = (grams & ~_LOW) | at.astype(np.uint64), window - short + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:n - window + 1], least[width - reach:][:n - window + 1])
    row = words.text_of_word()[:n - window + 1]
    inside = np.flatnonzero(np.arange(n - window + 1) + window <= words.first[row + 1])
    anchor, row = (least[inside] & _LOW).astype(np.int64), row[inside]
    new = np.ones(len(inside) + 1, bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    cuts = np.flatnonzero(new)
    first, last, row, anchor = inside[cuts[:-1]], inside[cuts[1:] - 1], row[cuts[:-1]], anchor[cuts[:-1]]
    start = words.first[row]
    return row, grams[anchor].view(np.int64), spans.hash(first, last + window).view(np.int64), first - start, last - start


def _runs(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, anchor, stretch, first, last = anchored_runs(part["text"], window)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), pa.array(anchor), pa.array(stretch),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    ["doc_id", "anchor", "stretch", "first", "last"])

    return docs.mapInArrow(run, "doc_id long, anchor long, stretch long, first int, last int")


def _windows(runs_of_docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, window, position) of each window in the given runs (doc_id, text, runs)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split(part["text"])
                runs = part["runs"]
                row = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
                first, last = (runs.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
                count = last - first + 1
                position = np.arange(int(count.sum())) + np.repeat(first - (np.cumsum(count) - count), count)
                row = np.repeat(row, count)
                at = words.first[row] + position
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), pa.array(Spans(words.hashes).hash(at, at + window).view(np.int64)),
                     pa.array(position.astype(np.int32))], ["doc_id", "window", "position"])

    return runs_of_docs.mapInArrow(run, "doc_id long, window long, position int")


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, runs) for each document with windows that also start in a document with a smaller id.

    ``runs`` lists the first and last position of such windows, in no order. ``docs``: doc_id and text,
    without nulls.
    """
    runs = _runs(docs, window)
    shared = runs.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    runs = materialize(runs.join(materialize(shared, "shared-anchors"), "anchor"), "shared-runs")

    stretches = materialize(runs.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("holder")), "stretches")
    several = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("anchor")
    later = runs.join(stretches, ["anchor", "stretch"]).where("doc_id > holder").select("doc_id", "first", "last")
    open_runs = runs.join(stretches.join(several, "anchor"), ["anchor", "stretch"]).where("doc_id = holder")

    place = F.struct("first", "last")
    windows = materialize(_windows(
        docs.join(open_runs.groupBy("doc_id").agg(F.collect_list(place).alias("runs")), "doc_id"), window), "open-windows")
    holders = windows.groupBy("window").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("b")).where("holder < b")
    found = windows.join(materialize(holders.select("window", "holder"), "window-holders"), "window").where("doc_id > holder")
    return later.unionByName(found.select("doc_id", F.col("position").alias("first"), F.col("position").alias("last"))).groupBy(
        "doc_id").agg(F.collect_list(place).alias("runs"))


def cut_words(text: pa.Array, runs: pa.Array, window: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Kept words joined by spaces, number of words and of removed words of each text."""
    words = split(text)
    n_words = np.diff(words.first)
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    row = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
    first, last = (runs.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
    np.add.at(edges, words.first[row] + first, 1)
    np.add.at(edges, words.first[row] + last + window, -1)
    kept = np.cumsum(edges)[:-1] == 0
    running = np.concatenate([[0], np.cumsum(kept)])
    n_kept = running[words.first[1:]] - running[words.first[:-1]]
    raw = words.data.tobytes()
    spans = list(zip(words.starts[kept].tolist(), words.ends[kept].tolist()))
    ends = np.cumsum(n_kept).tolist()
    texts = [b" ".join([raw[a:b] for a, b in spans[end - n:end]]).decode() for end, n in zip(ends, n_kept.tolist())]
    return texts, n_words, n_words - n_kept


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text, ...) with the words kept of each text, ``kept_text``,
    and the counts ``n_words`` and ``n_removed``, in the struct column ``cut``; the row is in ``row``.

    A word is removed if a window that covers it also starts in a document with a smaller id. Null texts
    have no words. Rows without an id are neither compared nor changed. Rows with one id are one document
    and should hold the same text; a repeat within one document stays.
    """
    plain = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    repeats = materialize(repeated_windows(plain, window), "repeated-windows")
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row"))
    joined = rows.join(repeats, F.col("id") == F.col("doc_id"), "left").select(
        "row", F.coalesce("row.text", F.lit("")).alias("text"),
        F.coalesce("runs", F.array().cast("array<struct<first:int,last:int>>")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, n_words, n_removed = cut_words(part["text"], part["runs"], window)
                cut = pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(n_words), pa.array(n_removed)],
                                                 ["kept_text", "n_words", "n_removed"])
                yield pa.RecordBatch.from_arrays([part["row"], cut], ["row", "cut"])

    row_type = rows.schema["row"].dataType.simpleString()
    return joined.mapInArrow(run, f"row {row_type}, cut struct<kept_text:string,n_words:long,n_removed:long>")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the kept words as text, where words were removed, and without rows that lost all their
    words; an ``n_chars`` column follows the text."""
    changed = remove_repeats(docs).where("cut.n_removed = 0 or cut.n_removed < cut.n_words")
    new = {"text": F.when(F.col("cut.n_removed") > 0, F.col("cut.kept_text")).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("cut.n_removed") > 0, F.length("cut.kept_text").cast(docs.schema["n_chars"].dataType)).otherwise(
            F.col("row.n_chars"))
    return changed.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def deduplicated_words(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated passages from all documents; return the counts of words and a digest of what is kept."""
    prepare(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("row.doc_id", "cut.n_words", "cut.n_removed",
                                       F.sha2("cut.kept_text", 256).alias("kept_sha256"))
