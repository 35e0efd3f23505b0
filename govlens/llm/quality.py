"""Quality classifier learned from trusted documents and unlabelled web text.

Only documents known to be good are trusted; all other text is unlabelled, a
mixture of good and bad. Training minimises the non-negative unbiased risk of
positive-unlabelled learning: the loss of calling unlabelled text bad, less the
part of it that good documents of the estimated share (the class prior) must
cause, and never below zero. With the logistic loss the minimiser is the
probability that a document is good.

A text is described by its shape alone (letter case, symbols, word lengths,
repetition), so the model is a short list of numbers, whatever the corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.llm.shared import fold, fresh, text_of
from govlens.sources.tables import read_table

#: Most documents whose features the fit gathers on the driver: of all documents, on
#: average, and of reviewed ones. The two are chosen apart, so that reviewed documents
#: stay however large the corpus is.
FIT_DOCUMENTS = 40_000
FIT_REVIEWED = 20_000
#: A document with at least this score is kept.
KEEP_SCORE = 0.3

_BYTE_CLASSES = np.zeros((256, 7))
for _i, _chars in enumerate(
    (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"abcdefghijklmnopqrstuvwxyz",
        b"0123456789",
        b" ",
        b"\n\r\t",
        b".,;:?'\"()-",
        bytes(range(33, 127)),
    )
):
    for _b in _chars:
        if not _BYTE_CLASSES[_b].any():
            _BYTE_CLASSES[_b, _i] = 1


def text_features(text: str) -> list[float]:
    """Shape of one whole text: shares of character classes, word length,
    vocabulary growth, and how much of it repeats."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    shares = np.bincount(data, minlength=256) @ _BYTE_CLASSES / max(1, len(data))
    words = text.split()
    lines = text.split("\n")
    count = len(words)
    return [
        *shares,
        np.log1p(count),
        len(text) / (count + 1),
        len(set(words)) / (count + 1) ** 0.8,
        sum(map(eq, words, words[1:])) / (count + 1),
        len(set(lines)) / len(lines),
        max(map(len, words), default=0) / (len(text) + 1) * min(count, 30),
    ]


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over binned text features."""

    edges: np.ndarray
    weights: np.ndarray

    def design(self, features: np.ndarray) -> np.ndarray:
        """Steps passed by each feature, and a constant."""
        steps = features[:, :, None] > self.edges[None, :, :]
        return np.hstack([np.ones((len(features), 1)), steps.reshape(len(features), -1)])

    def score(self, texts: pd.Series) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        features = np.array([text_features(t) for t in texts])
        return _sigmoid(self.design(features) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_features(
    features: np.ndarray,
    good_features: np.ndarray,
    prior: float,
    bins: int = 12,
    steps: int = 600,
    rate: float = 0.05,
    ridge: float = 1e-4,
) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk by gradient descent
    (Adam). ``features`` are those of unlabelled documents, ``good_features`` of ones
    known to be good. Without any of either, every text scores the prior."""
    width = features.shape[1]
    if not len(features) or not len(good_features):
        constant = np.zeros(1 + width * (bins - 1))
        constant[0] = np.log(prior / (1 - prior))
        return QualityModel(np.full((width, bins - 1), np.inf), constant)
    # Half of the steps follow the unlabelled text, half the trusted documents,
    # whose outer quantiles show where usual text ends.
    inner = np.linspace(0, 1, bins // 2 + 1)[1:-1]
    outer = np.linspace(0.002, 0.998, bins - 1 - len(inner))
    edges = np.vstack([np.quantile(features, inner, axis=0), np.quantile(good_features, outer, axis=0)]).T
    model = QualityModel(np.sort(edges, axis=1), np.zeros(1 + width * (bins - 1)))
    x = model.design(features)
    good = model.design(good_features)
    w = np.zeros(x.shape[1])
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p_all, p_good = _sigmoid(x @ w), _sigmoid(good @ w)
        bad_risk = -np.log(1 - p_all + 1e-12).mean() + prior * np.log(1 - p_good + 1e-12).mean()
        bad_gradient = x.T @ p_all / len(x) - prior * (good.T @ p_good) / len(good)
        if bad_risk >= 0:
            gradient = prior * (good.T @ (p_good - 1)) / len(good) + bad_gradient
        else:  # overfitted: step back until the risk of the bad class is possible again
            gradient = -bad_gradient
        gradient = gradient + ridge * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(model.edges, w)


def reviewed(labels: DataFrame, column: str) -> DataFrame:
    """One row per reviewed document: ``doc_id`` and ``label``, 1 if at least
    half of its non-null labels are positive."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
        .groupBy("doc_id")
        .agg((F.avg(F.col(column)) >= 0.5).cast("int").alias("label"))
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample: int = FIT_DOCUMENTS, most_reviewed: int = FIT_REVIEWED, folds: int = 5
) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    Documents of fold 0 are never looked at. Features of about ``sample``
    documents, and of at most ``most_reviewed`` reviewed ones, both chosen by a hash of
    the id, are gathered on the driver: about a dozen numbers each. The class prior is the share of good documents among
    the reviewed ones. Null texts are empty; null or missing labels leave a
    document unlabelled.
    """
    narrow = docs.select("doc_id", text_of().alias("text")).where(fold(F.col("doc_id"), folds) != 0)
    share = min(1.0, sample / max(1, docs.count()))
    place = F.xxhash64("doc_id", F.lit(17))
    sampled = F.coalesce(F.pmod(place, F.lit(1_000_000_000)) < int(share * 1_000_000_000), F.lit(False))
    known = reviewed(labels, "quality").where(fold(F.col("doc_id"), folds) != 0).orderBy(place, "doc_id").limit(most_reviewed)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    rows = (
        # At most ``most_reviewed`` ids and labels.
        narrow.join(F.broadcast(known), "doc_id", "left")
        .withColumn("sampled", sampled)
        .where(F.col("sampled") | F.col("label").isNotNull())
        .select(features("text").alias("features"), "label", "sampled")
        .toPandas()
    )
    label = rows["label"].to_numpy(dtype=float)
    known = ~np.isnan(label)
    prior = float(np.clip((np.nansum(label) + 1) / (known.sum() + 2), 0.02, 0.98))
    values = np.array(rows["features"].tolist()) if len(rows) else np.zeros((0, len(text_features(""))))
    return fit_features(values[rows["sampled"].to_numpy(dtype=bool)], values[label == 1], prior)


def quality_scores(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good. A null text
    scores as an empty one. An existing column called ``name`` is replaced."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return docs.withColumn(name, score(text_of()))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = KEEP_SCORE) -> DataFrame:
    """The documents whose quality score reaches ``threshold``, columns unchanged."""
    name = fresh(docs, "quality_score")
    return quality_scores(docs, fit_quality(docs, labels), name).where(F.col(name) >= threshold).drop(name)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned without the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality_scores(docs, model).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
