"""Document quality classifier: a regularised quadratic discriminant over text statistics.

Each text becomes a vector of statistics, transformed to be roughly symmetric.
One normal distribution is fitted per class, whose covariance is shrunk
towards the pooled one and towards a multiple of the identity. A document's
score comes from the difference of the two log densities, with Mahalanobis
distances through Cholesky factors that are computed once per model.

A null text counts as empty, and an empty text gets the score of its all-zero
statistics like any other. Labelled rows whose label is null, and labels
without a document, are left out of the fit. Repeated rows get equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import split_words

FEATURES = (
    "words",
    "word_length",
    "distinct_words",
    "followed_by_itself",
    "upper_case",
    "non_letters",
    "symbols",
    "bars",
    "exclamations",
    "digits",
    "worst_line",
    "repeated_lines",
)
POOLED_SHARE = 0.2
IDENTITY_SHARE = 0.02
# Log densities of related statistics overstate the evidence; this divides their difference.
TEMPERATURE = 4.0
ACCEPT_SCORE = 0.3


def _root(part: float, whole: float) -> float:
    """Square root of a share: spreads the small values out."""
    return math.sqrt(min(part / whole, 1.0)) if whole else 0.0


def _noise(line: str) -> float:
    """Share of a line's words that are symbols, bars, shouted or repeated."""
    words = line.split()
    if len(words) < 5:
        return 0.0
    marks = sum(map(line.count, "#*$%&|<>!"))
    return min(max(marks, sum(map(eq, words, words[1:]))) / len(words), 1.0)


def text_statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text, in the order of ``FEATURES``."""
    text = text or ""
    words = split_words(text)
    n, chars = len(words), len(text)
    lines = [line for line in text.split("\n") if line]
    raw = text.encode("utf-8", "surrogatepass")
    letters = len(raw.translate(None, _NOT_LETTERS))
    noisy = [(_noise(line), len(line)) for line in lines]
    return [
        math.log1p(n),
        math.log1p(sum(map(len, words)) / n) if n else 0.0,
        math.log1p(len(set(words))) / math.log1p(n) if n else 0.0,
        _root(sum(map(eq, words, words[1:])), n),
        _root(len(raw.translate(None, _NOT_UPPER)), letters),
        _root(len(raw) - letters, len(raw)),
        _root(sum(map(text.count, "#*$%&<>")), n),
        _root(text.count("|"), n),
        _root(text.count("!"), n),
        _root(len(raw.translate(None, _NOT_DIGITS)), chars),
        _root(sum(share * size for share, size in noisy), chars),
        _root(len(lines) - len(set(lines)), len(lines)),
    ]


_UPPER = bytes(range(65, 91))
_NOT_UPPER = bytes(b for b in range(256) if b not in _UPPER)
_NOT_DIGITS = bytes(b for b in range(256) if not 48 <= b <= 57)
# White space counts with the letters, so that the share of other characters is left.
_LETTERS = _UPPER + _UPPER.lower() + bytes(range(128, 256)) + b" \n"
_NOT_LETTERS = bytes(b for b in range(256) if b not in _LETTERS)


def statistics(text: Column | str) -> Column:
    """Array of transformed statistics for each text."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_statistics(text) for text in texts], dtype=object)

    return F.pandas_udf(compute, "array<double>").asNondeterministic()(text)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Class means, inverse Cholesky factors, log determinants and log priors, for classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        logs = [
            offset - 0.5 * np.square((x - mean) @ factor.T).sum(axis=1)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip((logs[0] - logs[1]) / TEMPERATURE, -500, 500)))


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count, sums and products of each class in one partition."""
    k = len(FEATURES)
    totals = np.zeros((2, 1 + k + k * k))
    for batch in batches:
        x, y = np.array(batch["statistics"].tolist()).reshape(-1, k), batch["label"].to_numpy()
        for label in (0, 1):
            rows = x[y == label]
            totals[label] += np.concatenate([[len(rows)], rows.sum(axis=0), (rows.T @ rows).ravel()])
    yield pd.DataFrame({"label": [0, 1], "totals": totals.tolist()})


def fit(rows: DataFrame) -> QuadraticDiscriminant:
    """Fit on columns ``statistics`` and ``label`` (0 or 1), over all rows.

    Each partition sends one row of sums per class to the driver. Unless both
    classes have rows, every text scores alike: high with class 1 only, low
    with class 0 only, and 0.5 without any rows.
    """
    k = len(FEATURES)
    partial = rows.filter("label in (0, 1)").mapInPandas(_moments, "label int, totals array<double>")
    sums = partial.select("label", F.posexplode("totals")).groupBy("label", "pos").agg(F.sum("col").alias("total"))
    totals = np.zeros((2, 1 + k + k * k))
    for row in sums.collect():
        totals[row["label"], row["pos"]] = row["total"]
    counts = totals[:, 0]
    if counts.min() < 1:
        shares = (counts + 1) / (counts.sum() + 2)
        return QuadraticDiscriminant(np.zeros((2, k)), np.zeros((2, k, k)), np.log(shares))
    means = totals[:, 1 : k + 1] / counts[:, None]
    spreads = totals[:, k + 1 :].reshape(2, k, k) / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(counts / counts.sum(), spreads, axes=1)
    pooled += np.eye(k) * 1e-6
    # Shrinking in units of the pooled deviations treats all statistics alike.
    units = np.sqrt(np.diag(pooled))
    identity = np.diag(units**2)
    shrunk = (1 - POOLED_SHARE - IDENTITY_SHARE) * spreads + POOLED_SHARE * pooled + IDENTITY_SHARE * identity
    factors = np.linalg.cholesky(shrunk)
    log_determinants = 2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return QuadraticDiscriminant(means, np.linalg.inv(factors), np.log(counts / counts.sum()) - 0.5 * log_determinants)


def scores(model: QuadraticDiscriminant, column: Column | str) -> Column:
    """Score between 0 and 1 for each array of statistics."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(np.array(batch.tolist()).reshape(-1, len(FEATURES))))

    return F.pandas_udf(compute, "double")(column)
