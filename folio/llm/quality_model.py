"""Document quality learnt from preferences between pairs of documents.

A Bradley-Terry model gives every document a strength so that the better one of a
pair wins with the logistic function of the difference.  With strengths linear in
measures of the text, learning is a logistic regression on feature differences.

All pairs of a document labelled 1 and one labelled 0 count.  They are never listed:
documents of about equal strength are summed up first, and the sums are paired.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from folio.session import work_folder

#: Number of measures that ``text_features`` takes.
FEATURES = 10
#: Width of the steps of strength within which documents are summed up for learning.
STEP = 0.05

_KINDS = {
    "upper": bytes(range(65, 91)),
    "digit": bytes(range(48, 58)),
    "stop": b".,;:",
    "shout": b"!?",
    "symbol": b"#*$%&|<>@^~=+_{}[]\\/",
}


def text_features(text: str | None) -> list[float]:
    """Measures of a whole text; an empty text and null have zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * FEATURES
    count, size = len(words), len(raw)
    shares = [(size - len(raw.translate(None, chars))) / count for chars in _KINDS.values()]
    distinct = len(set(words))
    # Long texts repeat words anyway: natural text keeps about count ** 0.85 distinct ones.
    variety = np.log(distinct) / np.log(count) if count > 1 else 1.0
    pairs = len(set(zip(words, words[1:]))) / max(1, count - 1)
    return [np.log(count), size / count, *shares, variety, pairs, float(count < 10)]


@dataclass(frozen=True)
class QualityModel:
    """Weights of standardised features, and the map from strengths to scores."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float
    score_at_cut: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -8, 8) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 that rise with strength and pass ``score_at_cut`` at the cut."""
        shift = np.log(self.score_at_cut / (1 - self.score_at_cut))
        return 1 / (1 + np.exp(-np.clip((self.strength(features) - self.cut) / self.spread + shift, -50, 50)))


def _strength(weights: np.ndarray) -> Column:
    """Strength of standardised features.  As a function of Python its plan, and so the compiled code around it, is the same for all weights."""

    @pandas_udf("double")
    def weigh(*x: pd.Series) -> pd.Series:
        return sum(column * weight for column, weight in zip(x, weights))

    return weigh(*(F.col(f"x{i}") for i in range(FEATURES)))


def _sums(rows: DataFrame, strength: Column) -> pd.DataFrame:
    """Per label and step of strength: the documents' number, and sums of their features and of the features' products."""
    x = [F.col(f"x{i}") for i in range(FEATURES)]
    products = [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(FEATURES) for j in range(i, FEATURES)]
    return rows.groupBy("label", F.floor(strength / STEP).alias("step")).agg(F.count("*").alias("size"), *map(F.sum, x), *products).toPandas()


def _unpack(sums: pd.DataFrame, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per step: number, sums of features and of products, mean strength, and sums of features times the distance from that mean."""
    values = sums.drop(columns=["label", "step"]).to_numpy(dtype=float)
    size, x, products = values[:, 0], values[:, 1 : 1 + FEATURES], np.zeros((len(values), FEATURES, FEATURES))
    rows, columns = np.triu_indices(FEATURES)
    products[:, rows, columns] = products[:, columns, rows] = values[:, 1 + FEATURES :]
    strength = x @ weights / size
    return size, x, products, strength, products @ weights - strength[:, None] * x


def _newton_step(weights: np.ndarray, sums: pd.DataFrame) -> np.ndarray:
    """The change of weights that makes better documents win more of all pairs; a small ridge keeps separable classes finite.

    Within a step of strength, the chance to lose is taken as a straight line.
    """
    good = _unpack(sums[sums["label"] == 1], weights)
    bad_size, bad_x, bad_products, bad_strength, bad_slant = _unpack(sums[sums["label"] == 0], weights)
    gradient, curvature = np.zeros(FEATURES), np.zeros((FEATURES, FEATURES))
    for start in range(0, len(good[0]), 256):  # bounds the memory for pairs of steps
        size, x, products, strength, slant = (part[start : start + 256] for part in good)
        losses = 1 / (1 + np.exp(np.clip(strength[:, None] - bad_strength, -50, 50)))
        doubt = losses * (1 - losses)
        gradient += losses @ bad_size @ x - doubt @ bad_size @ slant - size @ losses @ bad_x - size @ doubt @ bad_slant
        crossed = x.T @ doubt @ bad_x
        curvature += np.tensordot(doubt @ bad_size, products, 1) + np.tensordot(size @ doubt, bad_products, 1) - crossed - crossed.T
    pairs = good[0].sum() * bad_size.sum()
    return np.linalg.solve(curvature / pairs + 1e-3 * np.eye(FEATURES), gradient / pairs - 1e-3 * weights)


def _quantile(rows: DataFrame, column: str, rank: int, total: int, low: float, high: float) -> float:
    """The quantile that ``rank`` of all ``total`` rows lie below, found by counting rows in ever narrower ranges.

    ``low`` and ``high`` are the column's extremes.  The result lies between two
    different values, so that rounding can't part equal rows.
    """
    below, share = low, rank / total
    while low < high:
        part = F.floor((F.col(column) - low) / ((high - low) / 1000))
        ranges = rows.filter(F.col(column).between(low, high)).groupBy(part.alias("part")).agg(F.count("*"), F.min(column), F.max(column))
        for _, count, low, high in ranges.orderBy("part").collect():
            if rank < count:
                break
            rank, below = rank - count, high
    return below + (low - below) * (1 - share)


def learn(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", score_at_cut: float = 0.3) -> QualityModel:
    """Fit a model on all labelled documents.

    The cut is a quantile of the labelled documents' strengths: as large a share
    lies below it as is labelled 0.  With only one class there is nothing to learn
    from, and every text scores 0.5.

    Rows with a null label or id teach nothing; a document labelled twice counts
    twice.  Texts are measured before they meet their labels, so that only ten
    numbers each are shuffled.  These are written to the session's shared folder;
    only sums reach the driver.
    """
    spark = docs.sparkSession
    measure = pandas_udf(lambda texts: pd.Series([text_features(t) for t in texts]), "array<double>")
    labelled = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, (F.col(label_col) == 1).cast("int").alias("label"))
    path = f"{work_folder(spark, 'quality')}/features"
    docs.select(id_col, measure(text_col).alias("features")).join(labelled, id_col).select("label", "features").write.parquet(path)
    measured = spark.read.parquet(path)

    features = [F.get("features", F.lit(i)) for i in range(FEATURES)]
    total, good, *moments = measured.agg(F.count("*"), F.count_if(F.col("label") == 1), *map(F.avg, features), *map(F.stddev_pop, features)).first()
    if good in (0, total):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0, 1.0, 0.5)
    centre, scale = np.array(moments[:FEATURES]), np.array(moments[FEATURES:]) + 1e-6
    standard = [F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (f - float(c)) / float(s))) for f, c, s in zip(features, centre, scale)]
    rows = measured.select("label", *(x.alias(f"x{i}") for i, x in enumerate(standard)))

    weights = np.zeros(FEATURES)
    for _ in range(30):
        step = _newton_step(weights, _sums(rows, _strength(weights)))
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    strengths = rows.select(_strength(weights).alias("strength"))
    low, high, deviation = strengths.agg(F.min("strength"), F.max("strength"), F.stddev_pop("strength")).first()
    cut = _quantile(strengths, "strength", total - good, total, low, high)
    return QualityModel(centre, scale, weights, cut, deviation / 4 + 1e-9, score_at_cut)


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each whole text's score from 0 to 1; null texts score like empty ones."""

    @pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t) for t in texts]).reshape(-1, FEATURES)))

    return docs.withColumn(score_col, rate(F.col(text_col)))
