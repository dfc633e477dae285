"""Quality scores from a logistic regression over hashed word n-grams.

Single words and pairs of neighbours are hashed into a fixed number of weights, which are learnt by
follow-the-regularised-leader updates. L1 regularisation keeps most weights at zero. A score is the sparse
dot product of a text's n-gram shares with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.llm.labelled import is_held_out, training_sample
from riverflow.llm.words import mix, slices, split
from riverflow.session import prepare

#: Training texts of each class at most, and characters of a training text at most.
SAMPLE_OF_CLASS, SAMPLE_CHARS = (3000, 3000), 20_000
GOOD_FROM = 0.5
BITS = 20
EPOCHS, ALPHA, BETA, L1, L2 = 6, 0.5, 1.0, 0.02, 0.01
#: Stand for a word that repeats the one before it, a word in capitals, and the start of a text.
_REPEATED, _CAPITALS, _START = np.uint64(11), np.uint64(12), np.uint64(13)
_PAIR = np.uint64(0xA0761D6478BD642F)


def ngram_buckets(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each text, text after text, and where each text's begin (and the end)."""
    words = split(text, punctuation_apart=True)
    hashes, first = words.hashes, words.first
    n = len(hashes)
    capitals = np.concatenate([[0], np.cumsum((words.data >= 65) & (words.data <= 90))])
    lengths = words.ends - words.starts
    shouted = (lengths > 1) & (capitals[words.ends] - capitals[words.starts] == lengths)
    begins = np.zeros(n, bool)
    begins[first[:-1][first[:-1] < n]] = True
    before = np.concatenate([[_START], hashes[:-1]]) if n else hashes
    codes = np.where((hashes == before) & ~begins, _REPEATED, np.where(shouted, _CAPITALS, hashes))
    before = np.where(begins, _START, np.concatenate([[_START], codes[:-1]])) if n else codes
    grams = np.empty(2 * n, np.uint64)
    grams[0::2], grams[1::2] = mix(codes), mix(before * _PAIR + codes)
    return (grams >> np.uint64(64 - BITS)).astype(np.int64), 2 * first


def fit(texts: list[str], labels: list[int], seed: int = 7) -> np.ndarray:
    """Weights by bucket; the last is the constant part."""
    gradients, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        z = gradients[at]
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(squares[at])) / ALPHA + L2))

    bags = []
    for text in texts:
        buckets, counts = np.unique(ngram_buckets(pa.array([text]))[0], return_counts=True)
        bags.append((np.append(buckets, 1 << BITS).astype(np.int32),
                     np.append(SCALE * counts / max(1, counts.sum()), 1.0).astype(np.float32)))
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)):
            at, share = bags[i]
            now = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(now @ share, -35, 35))) - labels[i]) * share
            gradients[at] += slope - (np.sqrt(squares[at] + slope ** 2) - np.sqrt(squares[at])) / ALPHA * now
            squares[at] += slope ** 2
    return weights(np.arange((1 << BITS) + 1))


#: Shares of a text's n-grams are multiplied by this, so that they weigh against the constant part.
SCALE = 10.0


def score(text: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of class 1 of each text (no nulls)."""
    buckets, first = ngram_buckets(text)
    sums = np.concatenate([[0], np.cumsum(weights[buckets], dtype=np.float64)])
    margin = weights[-1] + SCALE * (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
    return 1 / (1 + np.exp(-np.clip(margin, -700, 700)))


def score_quality(docs: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (0 or 1) of every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality) gives the training classes. A null text counts as empty, and an empty
    text gets the constant part of the model. Without labels all scores are 0.5. Repeated rows are scored
    alike, and other columns are not read.
    """
    texts, classes = training_sample(docs, labels, "quality", SAMPLE_OF_CLASS, SAMPLE_CHARS)
    weights = fit(texts, classes).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score(part["text"], weights))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, f"doc_id {id_type}, score double")
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= good_from).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality."""
    prepare(spark)
    return score_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
