"""Quality scores by naive Bayes support vectors.

A text is the set of its n-grams of words and of word shapes (case, last
character, whether the word repeats the one before). Each indicator is scaled
by the log ratio of its counts in the two classes, taken over all labelled
rows, and a linear model with hinge loss is fitted to the scaled indicators by
dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.hashing import mix, row_blocks, word_hashes
from rxmart.llm.rows import with_text_column

FEATURES = 1 << 18
SAMPLE_ROWS = 3000
"""Labelled rows that the support vectors are drawn from; counts use all rows."""

PENALTY = 1.0
EPOCHS = 12

_UPPER = np.zeros(256, np.int64)
_UPPER[65:91] = 1
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def row_features(column: pa.Array) -> Iterator[np.ndarray]:
    """For each row the distinct numbers of its n-grams, below ``FEATURES``."""
    for _, data, offsets in row_blocks(column):
        words, starts, ends, first = word_hashes(data, offsets)
        upper = np.concatenate(([0], np.cumsum(_UPPER[data])))
        capitals = np.minimum(upper[ends + 1] - upper[starts], 2) if len(words) else starts
        last = np.where(_LETTER[data[ends]], 0, data[ends]) if len(words) else starts
        repeats = np.zeros(len(words), np.int64)
        repeats[1:] = words[1:] == words[:-1]
        shapes = mix((((capitals * 256 + last) * 2 + repeats) * 2 + (starts == ends)).astype(np.uint64) + np.uint64(1))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            w, s = words[a:b], shapes[a:b]
            grams = [w, s, mix(w[:-1] + w[1:] * np.uint64(3)), mix(s[:-1] + s[1:] * np.uint64(5)), mix(s[:-2] + s[1:-1] * np.uint64(7) + s[2:] * np.uint64(9))]
            yield np.unique(np.concatenate(grams) >> np.uint64(64 - 18)).astype(np.int32)


def fit_hinge(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, penalty: float = PENALTY, epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Weights and bias with the least hinge loss, by dual coordinate descent.

    Rows are indicator sets, scaled by ``scale`` and then to length 1; ``y`` is
    1 or -1. The classes weigh the same in total.
    """
    w, bias, dual = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    values = [scale[r].astype(np.float32) for r in rows]
    values = [v / max(np.linalg.norm(v), 1e-9) for v in values]
    most = np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum()))) * penalty
    rng = np.random.default_rng(5)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            r, v = rows[i], values[i]
            slope = y[i] * (w[r] @ v + bias) - 1
            new = min(max(dual[i] - slope / (v @ v + 1), 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * y[i]
                w[r] += step * v
                bias += step
                dual[i] = new
    return w, bias


def fit_sigmoid(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton steps with smoothed targets."""
    up = (y > 0).sum()
    target = np.where(y > 0, (up + 1) / (up + 2), 1 / (len(y) - up + 2))
    x, beta = np.column_stack((margins, np.ones(len(y)))), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * beta)
        beta = beta + np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


@dataclass
class QualityModel:
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, row: np.ndarray) -> float:
        length = np.linalg.norm(self.scale[row])
        return float(self.weights[row] @ self.scale[row]) / max(length, 1e-9) + self.bias

    def score(self, row: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(row) + self.offset, -30, 30))))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(row_features(batch.column(1)))
        offsets = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.zeros(0, np.int32)]))], ["label", "features"])


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        for label, row in zip(batch.column(0).to_pylist(), row_features(batch.column(1))):
            counts[label, row] += 1
    seen = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["feature", "low", "high"])


def _draw(rows: DataFrame, most: int) -> tuple[list[int], list[np.ndarray]]:
    """Labels and features of up to ``most`` different labelled texts; copies count once."""
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    # A second hash leaves a few times the sample, so that the last draw stays small on any number of rows.
    share = min(1.0, 4 * most / max(1, hashed.agg(F.approx_count_distinct("hash")).first()[0]))
    likely = hashed.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30)))
    drawn = likely.groupBy("hash", "label").agg(F.first("text").alias("text")).orderBy("hash", "label").limit(most)
    table = drawn.select("label", "text").mapInArrow(_features, "label int, features array<int>").toArrow()
    return table["label"].to_pylist(), [row.values.to_numpy() for chunk in table["features"].chunks for row in chunk]


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from rows with a label of 0 or 1; others are ignored. Unless both classes occur, every text scores 0.5.

    Class counts cover every labelled row. The linear model is fitted to at most
    ``sample_rows`` different texts, drawn by a hash; a class too rare to be
    among them adds up to a tenth of that.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("int").alias("label"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = (rows.mapInArrow(_class_counts, "feature long, low long, high long").groupBy("feature")
              .agg(F.sum("low").alias("low"), F.sum("high").alias("high")).toPandas())  # at most FEATURES rows
    both = np.ones((2, FEATURES))
    both[0, counts["feature"]] += counts["low"]
    both[1, counts["feature"]] += counts["high"]
    scale = np.log(both[1] / both[1].sum()) - np.log(both[0] / both[0].sum())
    labels, found = _draw(rows, sample_rows)
    for rare in {0, 1} - set(labels):
        more = _draw(rows.where(F.col("label") == rare), max(1, sample_rows // 10))
        labels, found = labels + more[0], found + more[1]
    y = np.where(np.array(labels) == 1, 1, -1)
    if len(set(y.tolist())) < 2:
        return QualityModel(scale, np.zeros(FEATURES), 0.0)
    fold = np.arange(len(y)) % 5 == 0  # margins of rows that the weights haven't seen calibrate the scores
    if len(set(y[fold].tolist())) == 2 and len(set(y[~fold].tolist())) == 2:
        trial = QualityModel(scale, *fit_hinge([f for f, out in zip(found, fold) if not out], y[~fold], scale))
        slope, offset = fit_sigmoid(np.array([trial.margin(f) for f, out in zip(found, fold) if out]), y[fold])
    else:
        slope, offset = 2.0, 0.0
    return QualityModel(scale, *fit_hinge(found, y, scale), slope, offset)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1, higher for better texts, added or replaced.

    Only the whole text is looked at. Null and empty texts get the score of a
    text about which nothing is known.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(row) for row in row_features(texts)], pa.float64())

    return with_text_column(docs, text_col, score_col, "double", scores)
