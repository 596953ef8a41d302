"""Document quality by pairwise ranking.

A Bradley-Terry model gives every document a strength; the better document of
a pair is preferred with a probability that is the logistic function of the
difference in strength.  Strength is linear in features of the text, so the
model is learned from the feature differences of preference pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the model is fitted on at most.
SAMPLE_DOCS = 12_000
PAIRS = 100_000
#: Score of a document at the cut between accepted and rejected ones.
CUT_SCORE = 0.7
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
SYMBOLS, STOPS = b"#$%&*+/<=>@\\^_`|~{}[]", b".,;:!?"
#: Shares that matter most near zero are also given on a logarithmic scale.
TINY = 1e-3


def features(text: str) -> list[float]:
    """Numbers that describe the form of a whole text, for any language."""
    words, raw = text.split(), text.encode("utf-8", "surrogatepass")
    n, size = max(1, len(words)), max(1, len(raw))
    without = lambda some: (len(raw) - len(raw.translate(None, some))) / size
    lines = text.split("\n")
    shares = [
        without(SYMBOLS),
        without(UPPER),
        without(DIGITS),
        without(b"!"),
        sum(map(eq, words, words[1:])) / n,
        sum(map(eq, words, words[2:])) / n,
        1 - len(set(lines)) / len(lines),
    ]
    rest = [
        len(set(words)) / n**0.85,
        without(STOPS),
        size / n / 10,
        np.log1p(n),
        np.log1p(n / len(lines)),
        float(not words),
    ]
    return [*shares, *(np.log(s + TINY) for s in shares), *rest]


@dataclass
class QualityModel:
    """``weights`` of standardised features, and the raw score that gets ``CUT_SCORE``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights

    def scores(self, texts: pd.Series) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        raw = self.strengths(np.array([features(t or "") for t in texts])) - self.cut
        return 1 / (1 + np.exp(-np.clip(raw + np.log(CUT_SCORE / (1 - CUT_SCORE)), -50, 50)))

    def score(self, text: Column) -> Column:
        """Quality from 0 to 1; a null text counts as empty."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.scores(texts))

        return scored(text)


def learn_pairs(rows: np.ndarray, good: np.ndarray, seed: int = 7) -> QualityModel:
    """Fits the weights by Newton steps on the logistic loss of feature differences."""
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    unit = np.clip((rows - mean) / scale, -8, 8)
    draw = np.random.default_rng(seed)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(rows.shape[1])
    if len(better) and len(worse):
        gaps = unit[draw.choice(better, PAIRS)] - unit[draw.choice(worse, PAIRS)]
        for _ in range(30):
            chance = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
            slope = gaps.T @ chance / PAIRS - 1e-3 * weights
            bend = (gaps * (chance * (1 - chance))[:, None]).T @ gaps / PAIRS + 1e-3 * np.eye(len(weights))
            step = np.linalg.solve(bend, slope)
            weights += step
            if np.abs(step).max() < 1e-6:
                break
    # The cut is the quantile of all scores that the share of poor documents gives.
    cut = np.quantile(unit @ weights, (~good).mean(), method="midpoint")
    return QualityModel(mean, scale, weights, float(cut))


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from ``labels(doc_id, quality)`` whose texts are in ``docs``.

    At most ``SAMPLE_DOCS`` labelled documents are used, drawn by the hash of
    ``doc_id``.  Without labels of both kinds all documents get equal scores.
    """
    some = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    described = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    number = F.pandas_udf(lambda texts: pd.Series([features(t or "") for t in texts]), "array<double>")
    found = described.select("doc_id", "quality", number("text").alias("features")).toPandas().sort_values("doc_id")
    if not len(found):
        width = len(features(""))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    return learn_pairs(np.array(found["features"].tolist()), found["quality"].to_numpy() == 1)
