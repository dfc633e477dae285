"""Language of texts from averaged subword embeddings.

A text is the average of the embeddings of its character n-grams, each found by a hash, and a linear softmax
over that average gives a probability for every learned language. Both are trained together by stochastic
gradient descent on passages of labelled documents.

A fifth of the passages is kept out of the training and calibrates the result: a temperature makes the
probabilities match the share of right answers, and the smallest score above which that share reaches
``RIGHT`` decides from where on an answer is ``rejected`` as unsure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow.llm.words import mix, slices
from riverflow.session import prepare

#: Training documents of a language and of all languages at most, and characters of the passage taken from each.
SAMPLE_OF_LANGUAGE, SAMPLE, PASSAGE_CHARS = 2000, 40_000, 600
#: Answers are rejected where fewer than this share of equally sure ones is right.
RIGHT = 0.99
UNKNOWN = "und"
BITS, DIMENSIONS, NGRAMS = 17, 16, 4
EPOCHS, RATE = 3, 0.5
#: Characters whose n-grams are looked up at a time, so that a very long text takes no more memory.
CHUNK = 1 << 19
_SPACE, _STEP = 32, np.uint64(0x9E3779B97F4A7C15)
_APART = np.array([not chr(c).isalpha() for c in range(128)] + [False])


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by the checksum of the id, is kept for testing and never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def subwords(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the character n-grams of ``texts``, in parts, with the number of the text that holds each.

    N-grams of up to ``NGRAMS`` characters lie within a word; what stands beside the word counts as a space at its edge.
    Digits and ASCII punctuation separate words, too.
    """
    lower = [text.lower() for text in texts]  # may change the length
    chars = np.frombuffer("".join([" ", *(t + " " for t in lower)]).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in lower])
    for start in range(0, len(chars), CHUNK):
        part = chars[start:start + CHUNK + NGRAMS - 1]
        apart = _APART[np.minimum(part, 128)]
        codes = np.where(apart, _SPACE, part).astype(np.uint64)
        hashes, before = codes, np.r_[0, np.cumsum(apart)]  # separators before each character
        for n in range(1, NGRAMS + 1):
            if n > 1:
                hashes = hashes[:-1] * _STEP + codes[n - 1:]
            inside = before[n - 1:-1] <= before[1:len(hashes) + 1]
            within = inside & (before[n:] - before[:len(hashes)] < n)
            at = np.flatnonzero(within[:CHUNK])
            yield (mix(hashes[at] + np.uint64(n)) >> np.uint64(64 - BITS)).astype(np.int32), np.searchsorted(ends, at + start)


@dataclass
class LanguageModel:
    """The softmax is linear in the average, so ``toward`` (bucket, language) says all that vectors do in scoring."""

    languages: list[str]
    toward: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, texts: list[str]) -> np.ndarray:
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for buckets, holder in subwords(texts):
            if len(holder):
                first = np.flatnonzero(np.r_[True, holder[1:] != holder[:-1]])
                total[holder[first]] += np.add.reduceat(self.toward[buckets], first, axis=0)
                count += np.bincount(holder, minlength=len(texts))
        return total / np.maximum(count, 1)[:, None] + self.bias

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, and its calibrated probability."""
        chance = _softmax(self.logits(texts) / self.temperature)
        best = chance.argmax(1)
        return best, chance[np.arange(len(texts)), best]


def _softmax(logits: np.ndarray) -> np.ndarray:
    chance = np.exp(logits - logits.max(-1, keepdims=True))
    return chance / chance.sum(-1, keepdims=True)


def fit(texts: list[str], labels: list[str], seed: int = 5) -> LanguageModel:
    """Train embeddings and softmax on four fifths of the texts and calibrate them on the rest."""
    languages = sorted(set(labels))
    classes = np.array([languages.index(label) for label in labels])
    rng = np.random.default_rng(seed)
    aside = rng.permutation(len(texts)) % 5 == 0
    if len(texts) < 50:
        aside[:] = False
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    softmax = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)

    examples = []
    for i in np.flatnonzero(~aside):
        buckets, counts = np.unique(np.concatenate([b for b, _ in subwords([texts[i]])]), return_counts=True)
        if len(buckets):
            examples.append((classes[i], buckets, (counts / counts.sum()).astype(np.float32)))
    steps = np.linspace(1, 0, EPOCHS * len(examples), endpoint=False)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(EPOCHS)])
    for step, i in zip(steps * RATE, order):
        label, buckets, weights = examples[i]
        average = weights @ vectors[buckets]
        error = _softmax(average @ softmax + bias)
        error[label] -= 1
        # An n-gram's share of the average is small, so its vector moves by a step as long as the whole bag's.
        vectors[buckets] -= np.outer(step * weights / weights.max(), softmax @ error)
        softmax -= step * np.outer(average, error)
        bias -= 0.1 * step * error
    model = LanguageModel(languages, vectors @ softmax, bias.astype(np.float64))
    return _calibrated(model, [texts[i] for i in np.flatnonzero(aside)], classes[aside])


def _calibrated(model: LanguageModel, texts: list[str], classes: np.ndarray) -> LanguageModel:
    """Set the temperature by the log loss and ``reject_below`` by the share of right answers."""
    if not texts:
        return model
    logits, row = model.logits(texts), np.arange(len(texts))
    temperatures = np.geomspace(0.05, 20, 60)
    loss = [-np.log(np.maximum(_softmax(logits / t)[row, classes], 1e-12)).mean() for t in temperatures]
    model.temperature = float(temperatures[int(np.argmin(loss))])
    best, score = model.predict(texts)
    falling = np.argsort(-score, kind="stable")
    right = np.cumsum(best[falling] == classes[falling]) / (row + 1)
    enough = np.flatnonzero(right >= RIGHT)
    model.reject_below = float(score[falling][enough[-1]]) if len(enough) else 1.0
    return model


def training_passages(docs: DataFrame) -> tuple[list[str], list[str]]:
    """One passage, and the language, of documents chosen by a hash of the id, evenly over the languages.

    Held-out documents and null languages are left out. Passages begin anywhere in the text and have between 20
    and ``PASSAGE_CHARS`` characters. At most ``SAMPLE`` of them reach the driver, however many languages there are.
    """
    labelled = (docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
                .select("doc_id", "lang", F.xxhash64("doc_id").alias("draw")))
    # Of a large language only the lowest hashes, about twice as many as are wanted, come to the window.
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(SAMPLE)
    low = (F.col("draw") / 2.0 ** 64 + 0.5) * F.col("count") <= 2 * SAMPLE_OF_LANGUAGE
    by_hash = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = (labelled.join(F.broadcast(sizes), "lang").where(low)
              .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= SAMPLE_OF_LANGUAGE)
              .orderBy("place", "draw", "lang").limit(SAMPLE).select("doc_id", "lang", "draw").distinct())
    size = 20 + F.pmod(F.shiftright("draw", 20), F.lit(PASSAGE_CHARS - 19))
    start = 1 + F.pmod("draw", F.greatest(F.length("text") - size + 1, F.lit(1)))
    rows = (docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
            .select("doc_id", "lang", F.substring("text", start.cast("int"), size.cast("int")).alias("passage"))
            .where(F.col("passage").rlike(r"\p{L}")).collect())
    rows.sort(key=lambda r: (r.doc_id, r.lang, r.passage))
    return [r.passage for r in rows], [r.lang for r in rows]


def identify_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score (0 to 1) and rejected of every row of ``docs`` (doc_id, text, lang).

    ``lang_pred`` is the likeliest learned language and ``score`` its calibrated probability. Texts that are null,
    empty or without a letter are ``und`` with score 0 and count as rejected, and so does every text if no language could
    be learned. Whole texts are read, however long. Repeated rows are judged alike; ties go to the language that
    sorts first; other columns are not read. An empty table gives an empty result.
    """
    texts, labels = training_passages(docs)
    model = fit(texts, labels) if texts else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                best, score = model.predict(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([model.languages[i] for i in best], pa.string()), pa.array(score),
                     pa.array(score < model.reject_below), part["lettered"]],
                    ["doc_id", "lang_pred", "score", "rejected", "lettered"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), lettered.alias("lettered"))
    if model is None:
        judged = rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                             F.lit(True).alias("rejected"), F.lit(False).alias("lettered"))
    else:
        judged = rows.mapInArrow(
            run, f"doc_id {id_type}, lang_pred string, score double, rejected boolean, lettered boolean")
    return judged.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
        (F.col("rejected") | ~F.col("lettered")).alias("rejected"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document."""
    prepare(spark)
    return identify_languages(spark.read.parquet(f"{root}/documents.parquet"))
