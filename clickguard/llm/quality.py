"""Document quality from trusted examples only (positive-unlabelled learning).

Good documents are known, bad ones are not: a classifier is trained on trusted
documents against untouched web text, of which an unknown share is good too.
The share is estimated first.  Training then minimises the non-negative
unbiased risk: the loss of bad documents is the loss of all web text taken as
bad, less the part that its good documents cause, and never below zero.

Spark tasks turn whole texts into feature vectors and score every document.
Only the model is fitted in one place, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.common import bounded_batches, uniform
from clickguard.llm.text_features import quality_features

SAMPLE_DOCS = 4_000
"""Most documents, on average, of either kind (trusted, web) that the model is fitted on."""

ACCEPT = 0.3
"""The least score of an accepted document."""

MARGIN = 0.4
"""How far below the least accepted trusted documents the cut is placed, in log odds."""


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30.0, 30.0)))


def _descend(gradient, size: int, steps: int, rate: float = 0.05) -> np.ndarray:
    """Adam from zero weights; ``gradient`` maps weights to a gradient."""
    w, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for i in range(1, steps + 1):
        g = gradient(w.astype(np.float32))
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        w -= rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return w


def estimate_prior(trusted: np.ndarray, web: np.ndarray, steps: int = 100) -> float:
    """The share of good documents in the web sample.

    Among the documents that look most like trusted ones there are hardly any
    bad ones, so web text reaches any high score at ``prior`` times the rate of
    trusted text.  The lowest such ratio, with an allowance for sampling
    error, is the estimate.  Scores come from weights fitted on every other row
    and are compared on the rest.
    """
    p, u = trusted[::2], web[::2]

    def gradient(w: np.ndarray) -> np.ndarray:
        return p.T @ (_sigmoid(p @ w) - 1) / len(p) + u.T @ _sigmoid(u @ w) / len(u) + 1e-3 * w

    w = _descend(gradient, trusted.shape[1], steps)
    a, b = np.sort(trusted[1::2] @ w), np.sort(web[1::2] @ w)
    if not len(a) or not len(b):
        return 0.5
    cuts = np.quantile(a, np.linspace(0.0, 0.8, 41))
    above_a = 1 - np.searchsorted(a, cuts) / len(a)
    above_b = 1 - np.searchsorted(b, cuts) / len(b)
    slack = np.sqrt(above_b * (1 - above_b) / len(b)) + np.sqrt(above_a * (1 - above_a) / len(a))
    return float(np.clip(np.min((above_b + slack) / above_a), 0.02, 0.98))


def fit_weights(trusted: np.ndarray, web: np.ndarray, prior: float, steps: int = 250) -> np.ndarray:
    """Weights of a logistic model that minimise the non-negative unbiased risk."""

    def gradient(w: np.ndarray) -> np.ndarray:
        on_p, on_u = trusted @ w, web @ w
        good = trusted.T @ (_sigmoid(on_p) - 1) / len(trusted)
        bad = web.T @ _sigmoid(on_u) / len(web) - prior * (trusted.T @ _sigmoid(on_p)) / len(trusted)
        risk = np.logaddexp(0, on_u).mean() - prior * np.logaddexp(0, on_p).mean()
        # Below zero the sample is being memorised: step back instead.
        return (prior * good + bad if risk >= 0 else -bad) + 1e-4 * w

    return _descend(gradient, trusted.shape[1], steps)


def place_cut(weights: np.ndarray, trusted: np.ndarray, web: np.ndarray, prior: float, accept: float = ACCEPT) -> np.ndarray:
    """Shift the scores so that ``accept`` divides good from bad documents.

    The cut leaves out as much web text as the prior calls bad, but at least
    0.2% and at most 1% of the trusted documents; then it is lowered by a
    margin, as good documents outside the sample may score a little less.
    """
    p, u = trusted @ weights, web @ weights
    cut = np.clip(np.quantile(u, 1.0 - prior), np.quantile(p, 0.002), np.quantile(p, 0.01)) - MARGIN
    out = weights.copy()
    out[-1] += np.log(accept / (1.0 - accept)) - cut  # the last feature is always 1
    return out


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [quality_features(text).tobytes() for text in batch["text"].to_pylist()]
        yield pa.record_batch([pa.array(rows, pa.binary()), batch["trusted"], batch["web"]], ["vector", "trusted", "web"])


def fit(docs: DataFrame, text: str, key: str, trusted: DataFrame, sample_docs: int = SAMPLE_DOCS) -> np.ndarray | None:
    """Fit a model on ``docs``.

    The only column of ``trusted`` has the keys of the known good documents;
    every document, trusted or not, may serve as web text.  Both samples are
    drawn by a hash of the key and hold about ``sample_docs`` documents at most.
    Documents with a null key aren't used.  Returns None if no document is
    trusted.
    """
    bounded_batches(docs.sparkSession)
    good = trusted.select(F.col(trusted.columns[0]).alias("key"), F.lit(True).alias("trusted")).distinct()
    keys = docs.select(F.col(key).alias("key")).filter("key IS NOT NULL")
    marked = keys.join(good, "key", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    n = marked.agg(F.count_if("trusted").alias("trusted"), F.count(F.lit(1)).alias("web")).first()
    if not n["trusted"]:
        return None
    drawn = marked.distinct().withColumns(
        {
            "trusted": F.col("trusted") & (uniform(F.col("key"), seed=1) < min(1.0, sample_docs / n["trusted"])),
            "web": uniform(F.col("key"), seed=2) < min(1.0, sample_docs / n["web"]),
        }
    )
    # The keys of a bounded sample are sent to the texts, not texts to the keys.
    chosen = docs.select(F.col(text).alias("text"), F.col(key).alias("key")).join(F.broadcast(drawn.filter("trusted or web")), "key")
    rows = chosen.select("text", "trusted", "web").mapInArrow(_vectors, "vector binary, trusted boolean, web boolean").toPandas()
    x = np.stack([np.frombuffer(v, np.float32) for v in rows["vector"]]).astype(np.float32)
    order = np.lexsort(x[:, :64].T)  # the order of arrival doesn't matter
    x, rows = x[order], rows.iloc[order]
    p, u = x[rows["trusted"].to_numpy(bool)], x[rows["web"].to_numpy(bool)]
    if not len(p) or not len(u):
        p = u = x
    prior = estimate_prior(p, u)
    return place_cut(fit_weights(p, u, prior), p, u, prior)


def score(docs: DataFrame, text: str, weights: np.ndarray | None, out: str = "score") -> DataFrame:
    """Add the probability that a document is good, from its whole text.

    Null text counts as empty.  Without a model every score is 0.5.  A column
    that is already called ``out`` is replaced.
    """
    bounded_batches(docs.sparkSession)
    if weights is None:
        return docs.withColumn(out, F.lit(0.5))

    @F.pandas_udf("double")
    def scored(texts):
        return texts.map(lambda t: float(_sigmoid(quality_features(t if isinstance(t, str) else "") @ weights)))

    return docs.withColumn(out, scored(F.col(text)))
