"""Quality scores from positive and unlabelled texts.

Good texts are labelled by hand; everything else on the web is unlabelled, not
bad. A logistic model is fitted by the non-negative unbiased risk: the loss of
unlabelled texts as bad ones, less the part that the good texts among them
would cause, given the share of good texts. That difference is kept from going
below zero, which would mean that the model learns single texts by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.frames import slices, texts_of

#: Trusted positives and unlabelled texts that the model is fitted on, at most.
TRAINING_ROWS = 6000
STEPS, LEARNING_RATE, PENALTY = 600, 0.05, 1e-4


class Model(NamedTuple):
    """Standardisation and weights of a fitted model."""

    middle: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def text_features(text: str) -> np.ndarray:
    """Shares of single bytes and of word shapes, all between 0 and 1 or close to it."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    letters = np.bincount(data, minlength=256)
    words = text.split()
    n = max(1, len(words))
    shares = np.sqrt(np.r_[letters[:128], letters[128:].sum(), letters[65:91].sum(), letters[33:48].sum()] / max(1, len(data)))
    repeated = sum(map(str.__eq__, words, words[1:])) / n
    shape = [np.log1p(len(words)) / 10, np.log1p(len(data) / n) / 3, len(set(words)) / n / (1 + np.log(n)) * 3,
             np.sqrt(repeated), 1.0 if words else 0.0]
    return np.r_[shares, shape].astype(np.float32)


def feature_matrix(texts: list[str]) -> np.ndarray:
    return np.stack([text_features(text) for text in texts])


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """Weights that minimise the non-negative risk; ``prior`` is the share of good texts among the unlabelled."""
    both = np.concatenate([positive, unlabelled])
    middle, scale = both.mean(axis=0), both.std(axis=0) + 0.01
    good, mixed = (np.c_[(x - middle) / scale, np.ones(len(x))] for x in (positive, unlabelled))
    weights = np.zeros(good.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    for step in range(1, STEPS + 1):
        p, u = chance(good), chance(mixed)
        # Losses of good texts as good ones, and of the rest as bad ones.
        bad_risk = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
        bad_slope = mixed.T @ u / len(u) - prior * (good.T @ p) / len(p)
        good_slope = -prior * (good.T @ (1 - p)) / len(p)
        slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
        slope = slope + PENALTY * np.r_[weights[:-1], 0]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(middle, scale, weights)


def score(model: Model, features: np.ndarray) -> np.ndarray:
    """Chance of each text to be good."""
    return 1 / (1 + np.exp(-np.clip(((features - model.middle) / model.scale) @ model.weights[:-1] + model.weights[-1], -30, 30)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        features = pa.array(list(feature_matrix(texts_of(batch.column("text")))), pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch.column("positive"), features], names=["positive", "features"])


def fit_on(df: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, usable: Column,
           rows: int = TRAINING_ROWS) -> Model:
    """A model from at most ``rows`` good texts and ``rows`` texts of any kind, drawn by the hash of their id.

    ``usable`` says which ids may serve. The share of good texts is estimated
    from the labels of these. Without labels all texts count as good.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).filter("id is not null and label is not null")
    known = known.filter(usable).dropDuplicates(["id"])
    prior, positives = known.agg(F.avg("label"), F.sum("label")).first()
    texts = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter(usable & F.col("id").isNotNull())
    drawn = lambda salt, total: F.expr(f"pmod(xxhash64(id, {salt}), 1000000) < {1_000_000 * rows * 0.9 / max(total or 1, rows * 0.9)}")
    # At most ``rows`` ids, so the table that every task gets stays small.
    trusted = F.broadcast(known.filter((F.col("label") == 1) & drawn(1, positives)).limit(rows).select("id", F.lit(True).alias("trusted")))
    both = (texts.join(trusted, "id", "left").withColumn("drawn", drawn(2, df.count()))
            .filter("trusted or drawn")
            .select("text", F.explode(F.expr("filter(array(if(trusted, true, null), if(drawn, false, null)), x -> x is not null)"))
                    .alias("positive")))
    found = both.mapInArrow(_features, "positive boolean, features array<float>").limit(2 * rows).toArrow()
    width = len(text_features(""))
    features = found.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    positive = found.column("positive").to_numpy().astype(bool)
    if not positive.any() or positive.all():
        return Model(np.zeros(width), np.ones(width), np.r_[np.zeros(width), 1.0])
    return fit(features[positive], features[~positive], float(prior))


def score_texts(df: DataFrame, id_column: str, text_column: str, model: Model) -> DataFrame:
    """``id`` and ``score`` between 0 and 1 of every text; null counts as empty."""
    texts = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = score(model, feature_matrix(texts_of(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.astype(np.float64))], names=["id", "score"])

    return texts.mapInArrow(scored, f"id {dict(texts.dtypes)['id']}, score double")
