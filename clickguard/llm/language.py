"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weighted, hashed n-grams
of 1 to 4 characters.  Its weights come from follow-the-regularised-leader
updates with elastic-net penalties, which keep most of them at zero; a
temperature fitted on examples left out of training turns its scores into
probabilities.

Document frequencies cover every labelled document.  Only the weights are
fitted on a bounded sample, one example at a time, in a single task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.common import bounded_batches, uniform
from clickguard.llm.text_features import code_points, ngram_counts

BITS = 15
LONGEST = 4
SAMPLE_DOCS = 6_000
"""Most documents, on average, that the weights are fitted on; shared evenly by the languages."""

UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_OTHER = re.compile(r"[\W\d_]+")


def _has_letter(text: str | None) -> bool:
    return bool(text) and (_LETTER.search(text) is not None)


def _counts(text: str) -> np.ndarray:
    """N-gram counts of the lower-cased letters; runs of anything else count as one space."""
    return ngram_counts(code_points(_OTHER.sub(" ", text.lower())), LONGEST, BITS)


def _weighted(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets a text uses and their TF-IDF weights, scaled to length 1."""
    counts = _counts(text)
    used = np.flatnonzero(counts)
    x = np.log1p(counts[used]) * idf[used]
    return used, x / max(1e-9, float(np.sqrt(x @ x)))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    """One row per n-gram bucket, one column per language."""
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not _has_letter(text):
            return UNKNOWN, 0.0
        used, x = _weighted(text, self.idf)
        p = _softmax(x @ self.weights[used] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def fit_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    n_buckets: int,
    n_languages: int,
    epochs: int = 2,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> np.ndarray:
    """Weights after ``epochs`` passes of follow-the-regularised-leader updates.

    ``l1`` and ``l2`` are the elastic-net penalties.  An example holds its
    buckets, their values and the number of its language.
    """
    z = np.zeros((n_buckets, n_languages))
    squares = np.zeros((n_buckets, n_languages))

    def weights(rows) -> np.ndarray:
        zr = z[rows]
        return np.where(np.abs(zr) <= l1, 0.0, (np.sign(zr) * l1 - zr) / ((beta + np.sqrt(squares[rows])) / alpha + l2))

    for _ in range(epochs):
        for used, x, language in examples:
            w = weights(used)
            error = _softmax(x @ w)
            error[language] -= 1.0
            g = x[:, None] * error
            before = squares[used]
            after = before + g * g
            z[used] += g - (np.sqrt(after) - np.sqrt(before)) / alpha * w
            squares[used] = after
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """The temperature with the least log loss, by golden-section search on its logarithm."""
    if not len(scores):
        return 1.0

    def loss(t: float) -> float:
        p = _softmax(scores / np.exp(t))[np.arange(len(scores)), languages]
        return float(-np.log(np.maximum(p, 1e-12)).mean())

    low, high, ratio = np.log(0.05), np.log(10.0), (np.sqrt(5.0) - 1) / 2
    for _ in range(40):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        if loss(a) <= loss(b):
            high = b
        else:
            low = a
    return float(np.exp((low + high) / 2))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << BITS, dtype=np.int64)
    for batch in batches:
        for text in batch["text"].to_pylist():
            total += _counts(text) > 0
    used = np.flatnonzero(total)
    yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "docs"])


def fit(examples: DataFrame, text: str, lang: str, key: str, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from every row whose text holds a letter and whose language isn't null.

    ``key`` draws the sample: about ``sample_docs`` documents at most, with as
    many of each language as there are, up to an even share.
    """
    spark = examples.sparkSession
    bounded_batches(spark)
    known = examples.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    idf = np.ones(1 << BITS)
    if not languages:
        return LanguageModel([], idf, np.zeros((1 << BITS, 0)), 1.0)

    found = known.select("text").mapInArrow(_document_frequencies, "bucket int, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas()
    n = sum(sizes.values())
    docs = np.zeros(1 << BITS)
    docs[found["bucket"]] = found["docs"]
    idf = np.log((1.0 + n) / (1.0 + docs)) + 0.1

    share = {name: min(1.0, sample_docs / len(languages) / size) for name, size in sizes.items()}
    rates = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate((x, share[x]) for x in languages)], "lang string, number int, rate double")
    sample = (
        known.join(F.broadcast(rates), "lang")  # one row per language
        .withColumn("drawn", uniform(F.col("key"), seed=3))
        .filter("drawn < rate")
        .select("text", "number", uniform(F.col("key"), seed=4).alias("place"))
    )

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [_weighted(t, idf) for t in batch["text"].to_pylist()]
            yield pa.record_batch(
                [
                    pa.array([u.astype(np.uint16).tobytes() for u, _ in pairs], pa.binary()),
                    pa.array([x.astype(np.float32).tobytes() for _, x in pairs], pa.binary()),
                    batch["number"],
                    batch["place"],
                ],
                ["used", "x", "number", "place"],
            )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (np.frombuffer(r["used"], np.uint16), np.frombuffer(r["x"], np.float32), r["number"])
            for batch in batches
            for r in batch.to_pylist()
        ]
        if not rows:
            return
        left_out = rows[::5] if len(rows) >= 50 else []
        w = fit_ftrl([r for i, r in enumerate(rows) if not left_out or i % 5], 1 << BITS, len(languages))
        scores = np.array([x @ w[used] for used, x, _ in left_out])
        t = fit_temperature(scores, np.array([r[2] for r in left_out], dtype=int))
        yield pa.record_batch([pa.array([w.astype(np.float32).tobytes()], pa.binary()), pa.array([t])], ["weights", "temperature"])

    fitted = (
        sample.mapInArrow(vectors, "used binary, x binary, number int, place double")
        .repartition(1)  # a bounded sample
        .sortWithinPartitions("place")
        .mapInArrow(train, "weights binary, temperature double")
        .first()
    )
    if fitted is None:
        return LanguageModel([], idf, np.zeros((1 << BITS, 0)), 1.0)
    weights = np.frombuffer(fitted["weights"], np.float32).reshape(1 << BITS, len(languages))
    return LanguageModel(languages, idf.astype(np.float32), weights, fitted["temperature"])


def predict(docs: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, from each whole text.

    Texts that are null or hold no letter get ``und`` and 0.  Columns already
    called so are replaced.
    """
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    guess = docs.select(*rest, predicted(F.col(text)).alias("_guess"))
    return guess.select(*rest, F.col("_guess.lang").alias("lang_pred"), F.col("_guess.score").alias("score"))
