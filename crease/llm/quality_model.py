"""Text quality scores learned from trusted examples and unlabelled text.

Good examples are easy to name, while "bad" web text has no clear boundary. The
model therefore learns from trusted positives and unlabelled documents. With a
class prior ``p``, the risk on negatives is that of the unlabelled text less the
part that positives contribute; it is kept from going below zero, which is what
a flexible model would otherwise exploit to overfit. The prior is estimated from
the share of good texts among the labelled ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.near_duplicates import saved
from crease.llm.text_measures import text_measures
from crease.session import run_folder
from crease.sources.tables import read_table

HIDDEN_UNITS = 16
STEPS = 1500
RATE = 0.01
# The fit uses at most so many trusted positives, and as many unlabelled texts.
SAMPLE_ROWS = 20_000
FOLDS = 5
THRESHOLD = 0.3


def features(m: str) -> Column:
    """Feature vector from the measures in column ``m``; no text is too short or too long for it."""
    value = lambda name: F.col(f"{m}.{name}").cast("double")
    per = lambda name, total: value(name) / (value(total) + 1)
    return F.array(F.log1p(value("n_words")), value("word_chars") / (value("n_words") + 1),
                   *[F.sqrt(per(name, "word_chars")) for name in ("n_symbols", "n_exclamations", "n_capitals", "n_digits")],
                   per("n_dup_lines", "n_lines"), per("n_repeat_words", "n_words"))


def network(weights: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Standardised inputs, hidden layer and output of the two-layer model."""
    mean, scale, w1, b1, w2, b2 = weights
    x = np.clip((x - mean) / scale, -5, 5)
    hidden = np.tanh(x @ w1 + b1)
    return x, hidden, hidden @ w2 + b2[0]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = STEPS, seed: int = 0) -> list[np.ndarray]:
    """Weights that minimise the non-negative risk of the logistic loss."""
    rng = np.random.default_rng(seed)
    both = np.concatenate([positive, unlabelled])
    weights = [both.mean(0), both.std(0) + 1e-6, rng.normal(0, 0.5, (both.shape[1], HIDDEN_UNITS)),
               np.zeros(HIDDEN_UNITS), rng.normal(0, 0.3, HIDDEN_UNITS), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights[2:]]
    n_positive, n_unlabelled = len(positive), len(unlabelled)
    for step in range(1, steps + 1):
        x, hidden, z = network(weights, both)
        p = sigmoid(z)
        loss_as_negative = np.logaddexp(0, z)
        negative_risk = loss_as_negative[n_positive:].mean() - prior * loss_as_negative[:n_positive].mean()
        slope = np.empty(len(both))
        if negative_risk >= 0:
            # The positives' two loss terms differ by -z, so their slope is constant.
            slope[:n_positive] = -prior / n_positive
            slope[n_positive:] = p[n_positive:] / n_unlabelled
        else:
            # Walk back until the negative risk is no longer below zero.
            slope[:n_positive] = prior * p[:n_positive] / n_positive
            slope[n_positive:] = -p[n_positive:] / n_unlabelled
        back = slope[:, None] * weights[4] * (1 - hidden ** 2)
        gradients = [x.T @ back + 1e-4 * weights[2], back.sum(0), hidden.T @ slope + 1e-4 * weights[4],
                     np.array([slope.sum()])]
        for i, gradient in enumerate(gradients):
            first, second = moments[i]
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient ** 2 - second)
            weights[2 + i] = weights[2 + i] - RATE * (first / (1 - 0.9 ** step)) / (
                np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


def quality_scores(rows: DataFrame, weights: list[np.ndarray], name: str = "score") -> DataFrame:
    """``rows`` with the probability that their ``features`` belong to a good text."""
    @F.arrow_udf("double")
    def score(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        return pa.array(sigmoid(network(weights, x)[2]) if len(x) else [], pa.float64())
    return rows.withColumn(name, score("features"))


def sample_of(rows: DataFrame, count: int) -> np.ndarray:
    """Features of at most ``count`` rows, chosen by a hash of the id."""
    chosen = rows.orderBy(F.xxhash64("doc_id")).limit(count).select("features").collect()
    return np.array([row[0] for row in chosen], float)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned without the rows of one fold in five.

    Labels serve only to name the trusted positives and to estimate the prior. Null and
    empty texts are scored like others. Without trusted positives every score is the prior,
    or 0.5 if nothing is labelled.
    """
    folder = run_folder(spark, "quality_model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = docs.select("doc_id", text_measures()(F.col("text").cast("string")).alias("m"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    rows = saved(measured.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                                 features("m").alias("features")), f"{folder}/features")
    labels = read_table(spark, data_dir, "labels").where("quality is not null").select("doc_id", "quality")
    learned = rows.where("not held_out")
    known = saved(learned.join(labels, "doc_id"), f"{folder}/known")
    prior = known.agg(F.avg("quality")).first()[0]
    positive = sample_of(known.where("quality = 1"), SAMPLE_ROWS)
    if not len(positive):
        scored = rows.withColumn("score", F.lit(0.5 if prior is None else float(prior)))
    else:
        scored = quality_scores(rows, fit_positive_unlabelled(positive, sample_of(learned, SAMPLE_ROWS), float(prior)))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
