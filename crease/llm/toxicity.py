"""Expected severity of toxic language.

Texts get a grade: 0 clean, 1 toxic, 2 severely toxic. A cumulative-link model
learns one weight for each text feature and one threshold between neighbouring
grades: ``P(grade >= k) = sigmoid(w . x - t_k)``. The grades thus share what they
know about words, and the expected grade is a severity on a continuous scale.

Features are the words of a text and their beginnings, which catches inflected
and compound forms. They are kept as 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.near_duplicates import saved
from crease.llm.words import LOWER_CASE, mix, span_hashes, text_bytes, word_spans
from crease.session import run_folder
from crease.sources.tables import read_table

BEGINNINGS = (4, 5, 6)
# The fit uses at most so many labelled texts, and so many features that tell toxic texts apart.
SAMPLE_ROWS = 12_000
FEATURES = 3_000
MIN_TOXIC_TEXTS = 3
MIN_CHI_SQUARE = 12.0
STEPS = 600
SEVERITY = 0.5

# A-Z as a-z, and ASCII punctuation as a space.
LETTERS = LOWER_CASE.copy()
LETTERS[[c for c in range(128) if not chr(c).isalnum()]] = 0x20


def text_features(data: np.ndarray) -> np.ndarray:
    """Hashes of the distinct words of a text and of their beginnings."""
    data = LETTERS[data]
    starts, ends = word_spans(data)
    found = [span_hashes(data, starts, ends)]
    for length in BEGINNINGS:
        longer = ends - starts > length
        found.append(mix(span_hashes(data, starts[longer], starts[longer] + length) + np.uint64(length)))
    return np.unique(np.concatenate(found)).view(np.int64)


def fit_cumulative_link(rows: list[np.ndarray], grades: np.ndarray, features: int,
                        steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and rising thresholds, by maximum likelihood with a small penalty on weights.

    ``rows`` holds the feature numbers of every text, ``grades`` its grade from 0 up.
    """
    top = int(grades.max())
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    above = grades[:, None] >= np.arange(1, top + 1)
    weights = np.zeros(features)
    # Thresholds rise because their steps are exponentials.
    steps_up = np.concatenate([[2.0], np.zeros(top - 1)])
    values, moments = np.concatenate([weights, steps_up]), [0.0, 0.0]
    for step in range(1, steps + 1):
        weights, steps_up = values[:features], values[features:]
        gaps = np.concatenate([[steps_up[0]], np.exp(steps_up[1:])])
        thresholds = np.cumsum(gaps)
        total = np.bincount(row, weights[column], len(rows))
        p = 0.5 * (1 + np.tanh(0.5 * (total[:, None] - thresholds)))
        # P(grade = k) is the difference of neighbouring P(grade >= k).
        edge = np.concatenate([np.ones((len(rows), 1)), p, np.zeros((len(rows), 1))], 1)
        index = np.arange(len(rows))
        likelihood = np.maximum(edge[index, grades] - edge[index, grades + 1], 1e-12)
        slope = p * (1 - p)
        sign = np.zeros_like(p)
        sign[index[grades > 0], grades[grades > 0] - 1] = 1
        sign[index[grades < top], grades[grades < top]] = -1
        by_threshold = -(sign * slope) / likelihood[:, None] / len(rows)
        gradient_gaps = -by_threshold.sum(0)[::-1].cumsum()[::-1]
        gradient = np.concatenate([
            np.bincount(column, by_threshold.sum(1)[row], features) + 1e-5 * weights,
            gradient_gaps * np.concatenate([[1.0], gaps[1:]])])
        moments = [0.9 * moments[0] + 0.1 * gradient, 0.999 * moments[1] + 0.001 * gradient ** 2]
        values = values - 0.05 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.999 ** step)) + 1e-8)
    steps_up = values[features:]
    return values[:features], np.cumsum(np.concatenate([[steps_up[0]], np.exp(steps_up[1:])]))


def feature_numbers(vocabulary: np.ndarray):
    """Arrow function: text to the positions of its features in a sorted vocabulary."""
    @F.arrow_udf("array<int>")
    def numbers(texts: pa.Array) -> pa.Array:
        return pa.array([np.flatnonzero(np.isin(vocabulary, text_features(data))).astype(np.int32)
                         for data in text_bytes(texts)], pa.list_(pa.int32()))
    return numbers


class ToxicityModel:
    """Vocabulary, weights and thresholds; ``severity`` scores texts."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.vocabulary, self.weights, self.thresholds = vocabulary, weights, thresholds

    def severity(self):
        """Arrow function: text to its expected grade; null and empty texts have no features."""
        vocabulary, weights, thresholds = self.vocabulary, self.weights, self.thresholds

        @F.arrow_udf("double")
        def expected(texts: pa.Array) -> pa.Array:
            totals = []
            for data in text_bytes(texts):
                found = text_features(data)
                at = np.minimum(np.searchsorted(vocabulary, found), max(len(vocabulary) - 1, 0))
                totals.append(weights[at[vocabulary[at] == found]].sum() if len(vocabulary) else 0.0)
            total = np.array(totals, float).reshape(-1, 1)
            return pa.array((0.5 * (1 + np.tanh(0.5 * (total - thresholds)))).sum(1), pa.float64())
        return expected


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text).

    Labels only tell toxic from clean. A toxic text with more than the usual number of
    distinguishing features is taken as severe. Null labels are left out; without toxic
    examples nothing counts as toxic.
    """
    folder = run_folder(docs.sparkSession, "toxicity")
    chosen = (labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id")).limit(sample_rows))
    chosen = saved(chosen, f"{folder}/chosen")

    @F.arrow_udf("array<bigint>")
    def all_features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(data) for data in text_bytes(texts)], pa.list_(pa.int64()))

    texts = saved(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id"), f"{folder}/texts")
    sizes = texts.agg(F.sum("toxic"), F.count("*")).first()
    toxic, total = float(sizes[0] or 0), float(sizes[1])
    counts = (texts.select("toxic", F.explode(all_features("text")).alias("feature")).groupBy("feature")
                   .agg(F.sum("toxic").alias("a"), F.count("*").alias("n")).where(f"a >= {MIN_TOXIC_TEXTS}"))
    expected = F.col("n") * toxic / max(total, 1.0)
    chi_square = (F.col("a") - expected) ** 2 / expected
    telling = [row[0] for row in counts.where((F.col("a") > expected) & (chi_square > MIN_CHI_SQUARE))
               .orderBy(chi_square.desc(), "feature").limit(FEATURES).select("feature").collect()]
    vocabulary = np.array(sorted(telling), np.int64)
    if not len(vocabulary):
        return ToxicityModel(vocabulary, np.empty(0), np.array([50.0, 51.0]))
    rows = texts.select("toxic", feature_numbers(vocabulary)("text").alias("x")).collect()
    found = [np.array(row.x, np.int64) for row in rows]
    grades = np.array([row.toxic for row in rows], np.int64)
    sizes = np.array([len(x) for x in found])
    grades[(grades == 1) & (sizes > np.median(sizes[grades == 1]))] = 2
    return ToxicityModel(vocabulary, *fit_cumulative_link(found, grades, len(vocabulary)))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text", severity: float = SEVERITY) -> DataFrame:
    """``docs`` below the given severity, columns unchanged."""
    return docs.where(model.severity()(F.col(text_column).cast("string")) < severity)


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", model.severity()(F.col("text").cast("string")).alias("severity"))
    return scored.withColumn("toxic", F.col("severity") >= SEVERITY)
