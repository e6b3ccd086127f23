"""Expected quality grade of a text by ordinal cumulative-link regression.

Ratings are ordered grades.  One weight vector over hashed text features gives
a text's position s, and ordered thresholds t_1 < t_2 < ... cut that line into
grades: P(grade <= k) = sigmoid(t_(k+1) - s).  From these follow the expected
grade and the probability of reaching a grade, by which texts are selected.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallkit.llm.words import BoundedMemo, split_words

FEATURES = 1 << 18
STEM = 5
# Most rated texts of one grade that the regression is fitted on.
TEXTS_PER_GRADE = 3_000
# Standard deviations by which a feature's count in some grade must differ from an even share.
MIN_DEVIATION = 4
PASSES = 12
BATCH = 64
# Least probability of the best grade for a text to be selected.
MIN_TAIL = 0.5


def rating_grade(quality: Column, toxic: Column) -> Column:
    """0 for toxic text, 1 for poor text, 2 for good text; null without a quality rating."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when(quality == 1, 2)


def text_features(memo: dict, text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers: each lower-case word and its first letters."""
    if not text:
        return np.empty(0, np.int64)
    return np.unique(np.array([memo[w] for w in set(split_words(text.lower()))], np.int64).reshape(-1))


def feature_memo() -> BoundedMemo:
    """Feature numbers of a word, computed once."""
    def numbers(word: bytes) -> tuple[int, int]:
        return zlib.crc32(word) % FEATURES, zlib.crc32(word[:STEM], 1) % FEATURES

    return BoundedMemo(numbers, 300_000)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class GradeModel:
    """Weights shared by all grades, and the thresholds between them."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """Probability of reaching grade 1, 2, ... for one text."""
        return _sigmoid(self.weights[features].sum() - self.thresholds)


def fit(features: list[np.ndarray], grades: np.ndarray, levels: int) -> GradeModel:
    """Maximise the cumulative-link likelihood by adaptive gradient steps over small batches."""
    # Features that the grades share evenly would only be learned by heart.
    seen = np.bincount(np.concatenate(features), minlength=FEATURES)
    telling = np.zeros(FEATURES, bool)
    for grade in range(levels):
        own = [f for f, g in zip(features, grades) if g == grade]
        if own:
            expected = seen * len(own) / len(grades)
            times = np.bincount(np.concatenate(own), minlength=FEATURES)
            telling |= np.abs(times - expected) > MIN_DEVIATION * np.sqrt(expected + 0.1)
    features = [f[telling[f]] for f in features]
    weights, squares = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    steps = np.arange(levels - 1) - (levels - 2) / 2.0
    order = np.random.default_rng(0)
    for run in range(PASSES):
        for at in np.array_split(order.permutation(len(grades)), max(1, len(grades) // BATCH)):
            sizes = np.array([len(features[i]) for i in at])
            where = np.concatenate([features[i] for i in at]).astype(np.int64)
            owner = np.repeat(np.arange(len(at)), sizes)
            position = np.bincount(owner, weights[where], len(at))
            edges = np.concatenate([[-np.inf], steps, [np.inf]])
            upper = _sigmoid(edges[grades[at] + 1] - position)
            lower = _sigmoid(edges[grades[at]] - position)
            # Gradient of the negative log likelihood by position.
            pull = 1 - upper - lower
            slope = np.bincount(where, pull[owner], FEATURES) / len(at)
            used = np.unique(where)
            grad = slope[used] + 1e-4 * weights[used]
            squares[used] += grad ** 2
            weights[used] -= 0.05 * grad / np.sqrt(squares[used])
            chance = np.maximum(upper - lower, 1e-9)
            for k in range(levels - 1):
                move = np.where(grades[at] == k, upper * (1 - upper), 0) - np.where(
                    grades[at] == k + 1, lower * (1 - lower), 0)
                steps[k] += 0.3 * (move / chance).mean()
            steps = np.maximum.accumulate(steps + np.arange(levels - 1) * 1e-6)
    return GradeModel(weights.astype(np.float32), steps)


def train(docs: DataFrame, ratings: DataFrame, levels: int = 3, per_grade: int = TEXTS_PER_GRADE) -> GradeModel:
    """Fit on the texts of ``docs`` that ``ratings`` (doc_id, grade from 0) rates.

    At most ``per_grade`` texts of each grade take part, chosen by a hash of the
    id, so the fit is one task of bounded size for any corpus.  Without rated
    texts every text gets the same grade probabilities.
    """
    rated = ratings.where(F.col("doc_id").isNotNull() & F.col("grade").isNotNull())
    drawn = None
    for grade in range(levels):
        part = rated.where(F.col("grade") == grade).groupBy("doc_id").agg(F.min("grade").alias("grade")).orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(per_grade)
        drawn = part if drawn is None else drawn.unionByName(part)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")

    def hashed(frames):
        memo = feature_memo()
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "grade": frame["grade"],
                                "features": [text_features(memo, t).astype(np.int32) for t in frame["text"]]})

    def fitted(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc_id")
        model = fit(list(frame["features"]), frame["grade"].to_numpy(np.int64), levels)
        return pd.DataFrame({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds.tobytes()]})

    found = sample.mapInPandas(hashed, "doc_id long, grade int, features array<int>").groupBy(
        (F.col("grade") * 0).alias("all")).applyInPandas(fitted, "weights binary, thresholds binary").first()
    if found is None:
        return GradeModel(np.zeros(FEATURES, np.float32), np.arange(levels - 1) - (levels - 2) / 2.0)
    return GradeModel(np.frombuffer(found["weights"], np.float32), np.frombuffer(found["thresholds"]))


def graded(docs: DataFrame, model: GradeModel, min_tail: float = MIN_TAIL) -> DataFrame:
    """(doc_id, expected_grade, tail_probability, selected) of every row of ``docs`` (doc_id, text).

    tail_probability is the chance of the best grade, and a text is selected
    from ``min_tail`` on.  A null or empty text has no evidence and gets the
    probabilities of the thresholds alone.  Repeated rows come back each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        memo = feature_memo()
        for batch in batches:
            tails = [shared.value.tails(text_features(memo, t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([float(t.sum()) for t in tails], pa.float64()),
                pa.array([float(t[-1]) for t in tails], pa.float64())],
                names=["doc_id", "expected_grade", "tail_probability"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, expected_grade double, tail_probability double")
    return scored.withColumn("selected", F.col("tail_probability") >= min_tail)
