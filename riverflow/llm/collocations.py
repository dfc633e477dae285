"""Phrases whose words belong together, mined from the phrases of each language.

Words and word pairs that are frequent in a language get numbers, so that a phrase of up to four words packs into 64
bits: a word pair and a word, or two word pairs. Every task counts the packed phrases of its texts in counting quotient
filters, and the filters of all tasks are merged part by part. Only phrases whose word pairs are all frequent are
counted, as no other can be frequent itself.

Dictionaries reach the tasks in slices of at most ``SLICE`` keys of 8 bytes; a larger one takes several passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow.functions.indexing import dense_index
from riverflow.llm import quotient_filter
from riverflow.llm.words import Words, mix, slices, split, text_bytes
from riverflow.session import materialize, prepare

#: Occurrences a phrase needs, and phrases that are reported for each language.
MIN_COUNT, BEST = 30, 2000
#: A phrase goes if a longer one around it has at least this percentage of its occurrences.
COVERED = 80
SLICE = 4_000_000
#: Phrases that a task counts at a time, and occurrences in one part of the merged filters on average.
SHARD, PART = 2_000_000, 2_000_000
#: Keys and ids of consecutive words or word pairs; 0 is a gap.
Sequences = Iterator[tuple[np.ndarray, np.ndarray]]
Reader = Callable[[Iterator[pa.RecordBatch]], Sequences]
FILTERS = "size int, part long, filter binary"
_PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_LOWER = np.where(_PIECE_ENDS, 10, np.arange(256) + 32 * np.isin(np.arange(256), np.arange(65, 91))).astype(np.uint8)


def _words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Words of the texts, A-Z lower-cased, and a 64-bit key of each that depends on its language, too."""
    data, starts = text_bytes(batch["text"])
    plain = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(starts), pa.py_buffer(_LOWER[data]))
    words = split(plain)
    langs = batch["lang"].dictionary_encode()
    salts = [int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in langs.dictionary.to_pylist()]
    keys = mix(words.hashes + np.array(salts, np.uint64)[langs.indices.to_numpy()][words.text_of_word()])
    return words, np.where(keys == 0, np.uint64(1), keys).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words, keys = _words(part)
            keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
            data = words.data.tobytes()
            spelt = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), part["lang"].take(pa.array(words.text_of_word()[first])),
                 pa.array(spelt, pa.binary()).cast(pa.string()), pa.array(counts)], ["key", "lang", "word", "n"])


def _read_words(batches: Iterator[pa.RecordBatch]) -> Sequences:
    """The keys of the words in order, with a 0 wherever a piece of text ends."""
    for batch in batches:
        for part in slices(batch):
            words, keys = _words(part)
            ends = np.r_[0, np.cumsum(_PIECE_ENDS[words.data])]
            apart = ends[words.starts[1:]] > ends[words.ends[:-1]]
            apart |= np.diff(words.text_of_word()) > 0
            keys = np.insert(keys, np.flatnonzero(apart) + 1, 0)
            yield keys, np.zeros(len(keys), np.int32)


def _read(batches: Iterator[pa.RecordBatch]) -> Sequences:
    for batch in batches:
        for keys, ids in zip(batch["keys"], batch["ids"]):
            yield np.frombuffer(keys.as_py(), np.int64), np.frombuffer(ids.as_py(), np.int32)


def _write(sequences: Sequences) -> Iterator[pa.RecordBatch]:
    for arrays in sequences:
        yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], ["keys", "ids"])


def numbered(rows: DataFrame, read: Reader, dictionary: DataFrame) -> tuple[DataFrame, Reader]:
    """Rows and a reader that gives every key of their sequences its id in ``dictionary``, and other keys 0.

    ``read`` finds the sequences in ``rows``. ``dictionary`` (key, id) has ids from 1 on in the order of keys. With one
    slice these are the rows that were given, so nothing is stored; each further slice stores the sequences once.
    """
    size = dictionary.count()
    for start in range(0, max(size, 1), SLICE):
        part = dictionary.where((F.col("id") > start) & (F.col("id") <= start + SLICE)).select("key").toArrow()
        known = np.r_[np.sort(part["key"].to_numpy()), np.iinfo(np.int64).max]

        def found(batches: Iterator[pa.RecordBatch], read=read, known=known, start=start) -> Sequences:
            for keys, ids in read(batches):
                at = np.searchsorted(known[:-1], keys)
                yield keys, np.where(known[at] == keys, at + start + 1, ids).astype(np.int32)

        if start + SLICE >= size:
            return rows, found
        stored = rows.mapInArrow(lambda batches, found=found: _write(found(batches)), "keys binary, ids binary")
        rows, read = materialize(stored, "numbered-sequences"), _read


def shards(packings: dict[int, Callable[[np.ndarray, np.ndarray], np.ndarray]], width: int,
           part_bits: int) -> Callable[[Sequences], Iterator[pa.RecordBatch]]:
    """Count the phrases of each size in filters. A function for each size packs the phrases of a sequence into keys of
    ``width`` bits."""
    def count(sequences: Sequences) -> Iterator[pa.RecordBatch]:
        held = {size: [] for size in packings}

        def packed(size: int) -> pa.RecordBatch:
            keys, held[size] = np.concatenate(held[size]), []
            parts, data = zip(*quotient_filter.filters(keys, width, part_bits))
            return pa.RecordBatch.from_arrays([pa.array([size] * len(parts), pa.int32()), pa.array(parts, pa.int64()),
                                               pa.array(data, pa.binary())], ["size", "part", "filter"])
        for keys, ids in sequences:
            for size, pack in packings.items():
                phrases = pack(keys, ids)
                if len(phrases):
                    held[size].append(phrases)
                if sum(map(len, held[size])) >= SHARD:
                    yield packed(size)
        for size in packings:
            if held[size]:
                yield packed(size)
    return count


def merged(filters: DataFrame, width: int, part_bits: int) -> DataFrame:
    """``size``, ``key`` and count ``a`` of the frequent phrases in the filters of all tasks."""
    def merge(key: tuple, table: pa.Table) -> pa.Table:
        size, part = (k.as_py() for k in key)
        keys, counts = quotient_filter.merge((f.as_py() for f in table["filter"]), part, width, part_bits)
        often = counts >= MIN_COUNT
        return pa.table({"size": pa.array(np.full(often.sum(), size, np.int32)), "key": keys[often], "a": counts[often]})

    return filters.groupBy("size", "part").applyInArrow(merge, "size int, key long, a long")


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ids from 1 on in the order of ``key``."""
    return materialize(dense_index(rows, ["key"], "place").withColumn("id", F.col("place") + 1).drop("place"), "numbered-keys")


def frequent_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """lang, phrase, size and count ``a`` of the frequent phrases of 1 to 4 words, and all words ``n`` of each lang."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    words = materialize(texts.mapInArrow(_count_words, "key long, lang string, word string, n long")
                        .groupBy("key", "lang", "word").agg(F.sum("n").alias("a")), "word-counts")
    if not words.groupBy("key").count().where("count > 1").isEmpty():
        raise ValueError("two words have the same 64-bit key")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    known = _numbered(words.where(F.col("a") >= MIN_COUNT))
    size, tokens = known.count(), totals.agg(F.sum("n")).first()[0] or 0
    word_bits, part_bits = size.bit_length(), max(0, int(tokens // PART).bit_length())

    texts, read_words = numbered(texts, _read_words, known)

    def read_pairs(batches: Iterator[pa.RecordBatch]) -> Sequences:
        for _, ids in read_words(batches):
            left, right = ids[:-1].astype(np.int64), ids[1:]
            keys = np.where((left > 0) & (right > 0), left << word_bits | right, 0)
            yield keys, np.zeros(len(keys), np.int32)

    width = max(1, 2 * word_bits)
    part_bits = min(part_bits, width)
    count_pairs = shards({2: lambda keys, _: keys[keys > 0]}, width, part_bits)
    filters = texts.mapInArrow(lambda batches: count_pairs(read_pairs(batches)), FILTERS)
    two = _numbered(merged(filters, width, part_bits).select("key", "a"))
    pair_bits = two.count().bit_length()

    def three(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        return ids[at].astype(np.int64) << word_bits | keys[at + 1] & ((1 << word_bits) - 1)

    def four(_: np.ndarray, ids: np.ndarray) -> np.ndarray:
        at = np.flatnonzero((ids[:-2] > 0) & (ids[1:-1] > 0) & (ids[2:] > 0))
        return ids[at].astype(np.int64) << pair_bits | ids[at + 2]

    width = max(1, pair_bits + max(word_bits, pair_bits))
    part_bits = min(part_bits, width)
    texts, read_numbered = numbered(texts, read_pairs, two)
    count_longer = shards({3: three, 4: four}, width, part_bits)
    filters = texts.mapInArrow(lambda batches: count_longer(read_numbered(batches)), FILTERS)
    longer = materialize(merged(filters, width, part_bits), "long-phrases")

    def spelt(rows: DataFrame, bits: int, left: DataFrame, right: DataFrame) -> DataFrame:
        """The phrases of ``rows``, whose keys are made of an id of ``left`` and, in the last ``bits``, one of ``right``."""
        last = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
        return (rows.select("id", "a", F.shiftright("key", bits).alias("left"), last.alias("right"))
                .join(left.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("head")), "left")
                .join(right.select(F.col("id").alias("right"), F.col("phrase").alias("tail")), "right")
                .select("id", "lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "a"))

    one = known.select("id", "lang", F.col("word").alias("phrase"), "a")
    two = materialize(spelt(two, word_bits, one, one), "spelt-pairs")
    longer = longer.withColumn("id", F.lit(0))
    found = [one, two, spelt(longer.where("size = 3"), word_bits, two, one), spelt(longer.where("size = 4"), pair_bits, two, two)]
    sized = [rows.select("lang", "phrase", F.lit(i + 1).alias("size"), "a") for i, rows in enumerate(found)]
    return materialize(reduce(DataFrame.unionByName, sized), "frequent-phrases"), totals


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with the cut that scores lowest: counts ``l`` and ``r`` of its sides, and ``score``.

    A cut scores the share of the occurrences of both sides that the phrase takes, in millionths, rounded down.
    """
    words, size = F.split("phrase", " "), F.col("size")
    counts = phrases.select("lang", "phrase", "a")
    cuts = (phrases.where(size > 1).select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.concat_ws(" ", F.slice("words", 1, F.col("k"))).alias("head"),
                    F.concat_ws(" ", F.expr("slice(words, k + 1, size(words))")).alias("tail"))
            .join(counts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
            .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"]))
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")  # may pass 64 bits
    return (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def covered_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases within a longer one that has at least ``COVERED`` percent of their occurrences."""
    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> "
                   "concat_ws(' ', slice(split(phrase, ' '), i, m)))))")
    around = (phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return phrases.join(around, ["lang", "phrase"]).where(100 * F.col("longer") >= COVERED * F.col("a")).select("lang", "phrase")


def collocations(docs: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of 2 to 4 words of each language in ``docs`` (text, lang).

    Words stand between spaces and tabs, and phrases don't cross ``. , ; : ! ?`` or line ends; A-Z are lower-cased. A
    phrase needs ``MIN_COUNT`` occurrences, overlapping ones included. Null texts are empty, a null lang is ``und``.
    Returns lang, rank, phrase, its count a, the counts l and r of the two sides of its weakest cut, all words n of the
    language, and the score. Ties go to the more frequent phrase, then to the one that sorts first by its bytes. Repeated
    rows count each time, other columns are not read, and a table without frequent phrases gives an empty result. Very
    long texts are read whole; a task holds one of them at a time.
    """
    phrases, totals = frequent_phrases(docs)
    kept = weakest_cuts(phrases).join(covered_phrases(phrases), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language among all documents."""
    prepare(spark)
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
