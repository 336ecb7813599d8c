"""Document quality from preference pairs (Bradley-Terry).

Every document gets a strength, a weighted sum of features of its whole text, such that
good documents beat bad ones: the weights minimise the logistic loss of the feature
differences of (good, bad) pairs.  A quantile of the strengths then parts good from bad.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from vireo.llm.sampling import sample_per_class

# Labelled documents of each class that the weights are learned from.
DOCS_PER_CLASS = 3000
# Good documents that each sampled document is compared with.
RIVALS = 8
RIDGE = 1.0
# Rates per word are damped in texts of about this many words or fewer.
FEW = 10

MARKS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)


def text_features(text: str | None) -> np.ndarray:
    """Shares between 0 and 1 that tell prose from tables, noise, shouting and repetition."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return np.append(np.zeros(len(MARKS) + 9), 1.0)  # the last feature marks a text without words
    n, k = len(raw), len(words)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower, digits, beyond = seen[65:91].sum(), seen[97:123].sum(), seen[48:58].sum(), seen[128:].sum()
    lines = [x for x in raw.split(b"\n") if x]
    shares = [
        upper / max(1, upper + lower),
        (upper + lower + beyond) / n,
        digits / n,
        beyond / n,
        sum(map(eq, words, words[1:])) / (k + FEW),
        len(set(words)) / k,
        min(1.0, n / k / 20),
        len(set(lines)) / max(1, len(lines)),
        min(1.0, np.log1p(k) / 12),
        0.0,
    ]
    return np.concatenate([np.minimum(1.0, seen[MARKS] / (k + FEW)), shares])


@dataclass
class QualityModel:
    centre: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Chance that a document beats one at the threshold."""
        strength = (features - self.centre) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(strength, -30, 30)))


def bradley_terry(good: np.ndarray, bad: np.ndarray, seed: int = 3) -> QualityModel:
    """Weights and threshold from the feature rows of good and of bad documents."""
    both = np.vstack([good, bad])
    centre, spread = both.mean(0), both.std(0) + 1e-3
    rng = np.random.default_rng(seed)
    rounds = RIVALS * max(len(good), len(bad))
    gap = (good[rng.integers(0, len(good), rounds)] - bad[rng.integers(0, len(bad), rounds)]) / spread
    w = np.zeros(gap.shape[1])
    for _ in range(30):
        lost = 1 / (1 + np.exp(np.clip(gap @ w, -30, 30)))
        curve = (gap * (lost * (1 - lost))[:, None]).T @ gap + RIDGE * np.eye(len(w))
        step = np.linalg.solve(curve, gap.T @ lost - RIDGE * w)
        w += step * min(1.0, 2.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    w /= spread
    return QualityModel(centre, w, best_cut((good - centre) @ w, (bad - centre) @ w))


def best_cut(strong: np.ndarray, weak: np.ndarray) -> float:
    """The quantile of the strengths of good and bad documents that parts them with the fewest errors of either kind."""
    cuts = np.quantile(np.concatenate([strong, weak]), np.linspace(0.001, 0.999, 999))
    errors = [(strong < c).mean() + (weak >= c).mean() for c in cuts]
    return float(cuts[np.flatnonzero(np.isclose(errors, min(errors)))].mean())


@F.pandas_udf(ArrayType(DoubleType()))
def feature_column(texts: pd.Series) -> pd.Series:
    return texts.map(text_features)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = DOCS_PER_CLASS) -> QualityModel | None:
    """Learn from about ``per_class`` documents of each label, 1 for good and 0 for bad.

    ``labels`` has ``doc_id`` and ``quality``; other or null values and ids with both
    labels are left out.  Unless both classes have documents there is no model.
    """
    clear = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
    clear = clear.where("quality = _most").select("doc_id", "quality")
    known = clear.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = sample_per_class(known, "doc_id", "quality", per_class)
    # The sample's size is bounded by ``per_class``, so every task can hold its ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", feature_column("text").alias("x")).toPandas()
    good, bad = (np.array(rows["x"][rows["quality"] == v].tolist()) for v in (1, 0))
    if not len(good) or not len(bad):
        return None
    model = bradley_terry(good, bad)

    @F.pandas_udf("double")
    def strength(features: pd.Series) -> pd.Series:
        return pd.Series((np.stack(features.to_numpy()) - model.centre) @ model.weights if len(features) else [], dtype=float)

    # The threshold comes from all labelled documents: a thousand quantiles describe each class.
    # Texts are measured where they are read, so that the join moves numbers only.
    measured = docs.select("doc_id", strength(feature_column("text")).alias("s")).join(known, "doc_id")
    shares = F.array(*[F.lit(i / 1000) for i in range(1, 1000)])
    spread = dict(measured.groupBy("quality").agg(F.percentile_approx("s", shares)).collect())
    model.threshold = best_cut(np.array(spread[1]), np.array(spread[0]))
    return model


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``quality_score``, 0 to 1, and ``good`` (a score of at least 0.5) from the whole text.

    A null text counts as an empty one.  Without a model every score is 0.5.  Columns
    of these names are replaced; all other columns and rows stay as they are.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or texts.empty:
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(model.scores(np.stack(texts.map(text_features).to_numpy())))

    return docs.withColumn("quality_score", score("text")).withColumn("good", F.col("quality_score") >= 0.5)
