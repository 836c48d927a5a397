"""Quality scores by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  Both classes get a
mean and a covariance shrunk towards the pooled one; a text's score comes from
the difference of the two Gaussian log-densities, whose Mahalanobis terms use
Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from martkit.llm.common import held_out, save, text_bytes, text_udf
from martkit.llm.quality_rules import measure

FEATURES = (
    "log_words", "log_word_length", "symbols", "repeated_lines", "repeated_words",
    "distinct_words", "capitals", "digits", "marks", "log_line_length",
)


def features(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; a missing text gives those of an empty one."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = measure(text)
    data = text_bytes(text)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines, chars = max(n_words, 1), data.count(b"\n") + 1, max(word_chars, 1)
    capitals, small, digits = (int(counts[a : b + 1].sum()) for a, b in ((65, 90), (97, 122), (48, 57)))
    marks = int(counts[33:48].sum() + counts[58:65].sum())
    return [
        np.log1p(n_words),
        np.log(chars / words),
        np.log1p(10 * n_symbols / words),
        np.sqrt(n_dup_lines / lines),
        np.sqrt(n_repeat_words / words),
        len(set(data.split())) / words,
        np.sqrt(capitals / max(capitals + small, 1)),
        np.sqrt(digits / chars),
        np.sqrt(marks / chars),
        np.log1p(word_chars / lines),
    ]


text_features = text_udf(lambda texts: pa.array([features(text) for text in texts], pa.list_(pa.float64())), ArrayType(DoubleType()))


@dataclass
class QuadraticDiscriminant:
    """Gaussian per class with cached Cholesky factors of its shrunk covariance."""

    means: np.ndarray
    factors: np.ndarray  # inverse Cholesky factors
    offsets: np.ndarray  # log prior minus half the log determinant

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrinkage: float = 0.2) -> QuadraticDiscriminant:
        """Fit from each class's row count, feature sums and sums of feature products.

        A class without rows takes the pooled Gaussian, so that it is told from
        the other by its prior alone.
        """
        d = sums.shape[1]
        total = max(counts.sum(), 1)
        mean = sums.sum(axis=0) / total
        pooled = squares.sum(axis=0) / total - np.outer(mean, mean) + 1e-3 * np.eye(d)
        means, factors, offsets = [], [], []
        for n, total_x, total_xx in zip(counts, sums, squares):
            centre = total_x / n if n else mean
            own = total_xx / n - np.outer(centre, centre) if n else pooled
            weight = shrinkage + (1 - shrinkage) * d / (d + n)
            factor = np.linalg.cholesky((1 - weight) * own + weight * pooled + 1e-6 * np.eye(d))
            means.append(centre)
            factors.append(np.linalg.inv(factor))
            offsets.append(np.log((n + 1) / (total + 2)) - np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(factors), np.array(offsets))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row."""
        densities = [
            offset - 0.5 * np.square((x - mean) @ factor.T).sum(axis=1)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -500, 500)))


def train_quality(labelled: DataFrame, vector: str = "features", label: str = "quality") -> QuadraticDiscriminant:
    """Fit on all rows whose label is 0 or 1; Spark sums the moments, so one row per class reaches the driver."""
    d = len(FEATURES)
    x = [F.col(vector)[i] for i in range(d)]
    upper = [(i, j) for i in range(d) for j in range(i, d)]
    moments = (
        labelled.where(F.col(label).isin(0, 1))
        .groupBy(F.col(label).alias("class"))
        .agg(F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("sums"), F.array(*(F.sum(x[i] * x[j]) for i, j in upper)).alias("products"))
    )
    counts, sums, squares = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in moments.collect():
        k = row["class"]
        counts[k], sums[k] = row["n"], row["sums"]
        for (i, j), value in zip(upper, row["products"]):
            squares[k, i, j] = squares[k, j, i] = value
    return QuadraticDiscriminant.fit(counts, sums, squares)


def score_quality(vectors: DataFrame, model: QuadraticDiscriminant, vector: str = "features") -> DataFrame:
    """Add ``score``, the probability that a text is good."""

    @F.arrow_udf(DoubleType())
    def scored(rows: pa.Array) -> pa.Array:
        return pa.array(model.scores(rows.flatten().to_numpy().reshape(len(rows), -1)))

    return vectors.withColumn("score", scored(vector))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out third.

    A document with several labels counts once for each; one without text is scored as an empty text.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    vectors = save(documents.select("doc_id", text_features("text").alias("features")), "text-features")
    model = train_quality(vectors.where(~held_out(F.col("doc_id"))).join(labels, "doc_id"))
    return score_quality(vectors, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
