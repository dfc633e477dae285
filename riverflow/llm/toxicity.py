"""Toxicity scores from subword embeddings.

A text is the average of the embeddings of its character n-grams, which a linear softmax turns into two
class probabilities. Embeddings and softmax are trained together. A misspelt insult that no training text
holds still shares most n-grams, and so most vectors, with the spelling that one does.

In the average, an n-gram weighs more the fewer training texts hold it, and the weights of a text have the
Euclidean length 1, so that a few insults count in a long text too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.llm.labelled import is_held_out, training_sample
from riverflow.llm.words import mix, slices
from riverflow.session import prepare

#: Clean and toxic training texts at most, and characters of a training text at most.
SAMPLE_OF_CLASS, SAMPLE_CHARS = (4000, 2000), 20_000
#: A score from here on counts as toxic.
TOXIC_FROM = 0.7
BITS, DIMENSIONS, NGRAMS = 18, 8, (3, 4, 5, 6)
#: An n-gram that fewer of the training texts hold has no vector; it says more about them than about the class.
MIN_SHARE = 0.006
EPOCHS, RATE, SOFTMAX_RATE, SCALE = 5, 0.5, 0.05, 3.0
_SPACE, _STEP = 32, np.uint64(0x9E3779B97F4A7C15)
_APART = np.array([not chr(c).isalnum() for c in range(128)] + [False])


def subword_bags(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the character n-grams of each text (no nulls), and how often each occurs.

    N-grams lie within a word; the white space or punctuation beside the word counts as its first or last
    character, so that prefixes and suffixes differ from what stands inside.
    """
    texts = pc.utf8_lower(text).to_pylist()
    chars = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    apart = _APART[np.minimum(chars, 128)]
    codes = np.where(apart, _SPACE, chars).astype(np.uint64)
    hashes, whole, found = codes, np.ones(len(codes), bool), []
    for n in range(2, NGRAMS[-1] + 1):
        hashes = hashes[:-1] * _STEP + codes[n - 1:]
        whole = whole[:-1] & ~apart[n - 2:-1] if n > 2 else whole[:-1]
        if n in NGRAMS:
            at = np.flatnonzero(whole)
            found.append((at, (mix(hashes[at]) >> np.uint64(64 - BITS)).astype(np.int32)))
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])  # the space before a text belongs to it
    cuts = [np.searchsorted(at, starts) for at, _ in found]
    for i in range(len(texts)):
        yield np.unique(np.concatenate([b[c[i]:c[i + 1]] for c, (_, b) in zip(cuts, found)]), return_counts=True)


@dataclass
class SubwordModel:
    """``rarity`` weighs the n-grams of a text. The softmax is linear in their average, so one number for
    each bucket, ``toward`` class 1, says all that its vector does in scoring."""

    rarity: np.ndarray
    toward: np.ndarray
    constant: float

    def score(self, text: pa.Array) -> np.ndarray:
        """Probability of class 1 of each text (no nulls)."""
        margins = [self.constant + _weights(bag, self.rarity) @ self.toward[bag[0]] for bag in subword_bags(text)]
        return 1 / (1 + np.exp(-np.clip(np.array(margins, np.float64), -700, 700)))


def _weights(bag: tuple[np.ndarray, np.ndarray], rarity: np.ndarray) -> np.ndarray:
    weights = bag[1] * rarity[bag[0]]
    return SCALE * weights / max(1e-9, float(np.sqrt(weights @ weights)))


def fit(texts: list[str], labels: list[int], seed: int = 7) -> SubwordModel:
    """Train embeddings and softmax together by stochastic gradient descent on the log loss."""
    holders = np.zeros(1 << BITS)
    for text in texts:
        for buckets, _ in subword_bags(pa.array([text])):
            holders[buckets] += 1
    known = holders >= max(2, MIN_SHARE * len(texts))
    rarity = np.where(known, np.log((len(texts) + 1) / np.maximum(holders, 1)), 0).astype(np.float32)
    examples = []
    for text in texts:  # read twice, as the n-grams that get no vector would take most of the memory
        for buckets, counts in subword_bags(pa.array([text])):
            kept = known[buckets]
            bag = buckets[kept], counts[kept].astype(np.float32)
            examples.append((bag[0], _weights(bag, rarity)))

    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-0.1 / DIMENSIONS, 0.1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    softmax = rng.uniform(-1, 1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    steps = np.linspace(1, 0, EPOCHS * len(examples), endpoint=False)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(EPOCHS)])
    for step, i in zip(steps, order):
        buckets, weights = examples[i]
        average = weights @ vectors[buckets]
        logits = average @ softmax + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        vectors[buckets] -= np.outer(RATE * step * weights, softmax @ error)
        softmax -= SOFTMAX_RATE * step * np.outer(average, error)
        bias -= SOFTMAX_RATE * step * error
    return SubwordModel(rarity, vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (0 or 1) of every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) gives the training classes. A null text counts as empty, and an empty text
    gets the constant part of the model. Without labels all scores are 0.5. Repeated rows are scored alike,
    and other columns are not read.
    """
    model = fit(*training_sample(docs, labels, "toxic", SAMPLE_OF_CLASS, SAMPLE_CHARS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(model.score(part["text"]))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, f"doc_id {id_type}, score double")
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= toxic_from).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` whose score stays below ``toxic_from``; all columns stay."""
    model = fit(*training_sample(docs, labels, "toxic", SAMPLE_OF_CLASS, SAMPLE_CHARS))
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(model.score(pc.fill_null(part.column(text), "")) < toxic_from))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity."""
    prepare(spark)
    return score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
