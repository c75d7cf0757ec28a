"""Quality scores from a regularised quadratic discriminant over document statistics.

Each class of labelled documents is described by a Gaussian over transformed
statistics of the text.  Its covariance is shrunk towards the pooled one and
towards a diagonal, so that few labels suffice.  The score compares the two
log-densities, whose Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import written
from quayside.session import read_table

SENTENCE_END = re.compile(r"[.!?]")
N_STATISTICS = 12


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; ratios enter as smoothed logarithms."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    n, chars = len(words), max(int(raw.sum()), 1)
    letters, capitals = raw[65:91].sum() + raw[97:123].sum() + raw[128:].sum(), raw[65:91].sum()
    symbols = raw[[35, 36, 37, 38, 42, 43, 60, 61, 62, 64, 92, 94, 95, 96, 123, 124, 125, 126]].sum()
    counts = Counter(words)
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    share = raw[raw > 0] / chars

    def ratio(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (whole + 10.0)))

    return [
        float(np.log1p(n)), ratio(symbols, n), ratio(capitals, letters), ratio(raw[33] + raw[63], n), ratio(repeats, n),
        ratio(len(lines) - len(set(lines)), len(lines)), ratio(max(counts.values(), default=0), n),
        float(np.log1p(chars / max(n, 1))), ratio(raw[48:58].sum(), chars), float(-(share * np.log(share)).sum()),
        float(np.log(len(counts) + 1.0) - 0.8 * np.log(n + 1.0)), ratio(raw[46] + raw[44], n),
    ]


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors, log-determinants and log priors."""

    means: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray
    log_prior: np.ndarray
    scale: float = 0.25

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrink: float = 20.0, ridge: float = 0.02) -> Discriminant:
        """Fit from each class's row count, sum and sum of outer products.

        A class with n rows keeps n / (n + ``shrink``) of its own covariance and
        takes the rest from the pooled one; ``ridge`` is added to every variance.
        A class without rows takes the pooled mean and covariance.
        """
        total, d = max(counts.sum(), 1.0), sums.shape[1]
        centre = sums.sum(0) / total
        pooled = squares.sum(0) / total - np.outer(centre, centre)
        means, whiten, log_det = [], [], []
        for n, s, q in zip(counts, sums, squares):
            mean = s / n if n else centre
            own = q / n - np.outer(mean, mean) if n else pooled
            part = n / (n + shrink)
            factor = np.linalg.cholesky(part * own + (1 - part) * np.diag(np.diag(pooled)) + ridge * np.eye(d))
            means.append(mean)
            whiten.append(np.linalg.inv(factor))
            log_det.append(2 * np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(whiten), np.array(log_det), np.log((counts + 1) / (total + 2)))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1; ``scale`` tempers densities that treat correlated evidence as certain."""
        density = [p - 0.5 * (((rows - m) @ w.T) ** 2).sum(1) - 0.5 * d
                   for m, w, d, p in zip(self.means, self.whiten, self.log_det, self.log_prior)]
        return 1 / (1 + np.exp(-np.clip(self.scale * (density[1] - density[0]), -50, 50)))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by ``stats``, its transformed statistics."""
    @F.pandas_udf("array<double>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([statistics(t) for t in batch], dtype=object)

    return docs.withColumn("stats", of(text)).drop(text)


def fit_quality(measured: DataFrame, labels: DataFrame, key: str = "doc_id") -> Discriminant:
    """Fit on every labelled row; only counts, sums and products of each class reach the driver."""
    d = N_STATISTICS
    rows = measured.join(labels.where(F.col("quality").isin(0, 1)).select(key, "quality"), key)
    sums = F.expr(f"transform(sequence(0, {d * d - 1}), i -> struct(i AS cell, stats[i div {d}] * stats[i % {d}] AS product, stats[i % {d}] AS value))")
    cells = rows.select("quality", F.explode(sums).alias("c")).groupBy("quality", "c.cell").agg(
        F.count("*").alias("n"), F.sum("c.product").alias("product"), F.sum("c.value").alias("value")).collect()
    counts, first, second = np.zeros(2), np.zeros((2, d)), np.zeros((2, d * d))
    for c in cells:
        counts[c["quality"]] = c["n"]
        first[c["quality"], c["cell"] % d], second[c["quality"], c["cell"]] = c["value"], c["product"]
    return Discriminant.fit(counts, first, second.reshape(2, d, d))


def score_quality(measured: DataFrame, model: Discriminant) -> DataFrame:
    """Replace ``stats`` by ``score``, the probability that a document is of good quality."""
    @F.pandas_udf("double")
    def of(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(stats)) if len(stats) else [], dtype="float64")

    return measured.withColumn("score", of("stats")).drop("stats")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for measuring accuracy."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    measured = written(spark, with_statistics(docs.select("doc_id", "text")), "text-statistics")
    scored = score_quality(measured, fit_quality(measured.where(~held_out), labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
