"""Language of a text, by a small convolutional network over its bytes.

A text is cut into windows of fixed length. In each, filters of several widths
look at every run of bytes, the strongest response of each filter is kept, and
a softmax over those gives the languages' probabilities. A text's prediction
weighs all its windows by their length. The network is trained in numpy on
labelled texts.

Null texts and texts without a letter are ``und`` with a score of 0, as is
every text when there was nothing to learn from. Very long texts are read in
full, a few windows at a time. Repeated rows get equal results, only the text
column is read, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 24
# Training data: at most this many texts of each language, and of each text this many windows. Up to 1000 texts,
# Spark drops the rest before it shuffles them.
TEXTS_PER_LANGUAGE = 1000
WINDOWS_PER_TEXT = 4
EPOCHS, BATCH, STEP = 6, 64, 0.01
# Windows looked at together, so that their responses stay in the cache.
READ_WINDOWS = 64
UNKNOWN = "und"
RESULT = "lang_pred string, score double"


def byte_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's bytes in rows of ``WINDOW``, the last one filled up with zeros, and how many each holds."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    windows = np.concatenate([raw, np.zeros(-len(raw) % WINDOW, dtype=np.uint8)]).reshape(-1, WINDOW)
    sizes = np.full(len(windows), WINDOW)
    sizes[-1:] -= windows.size - len(raw)
    return windows, sizes


@dataclass
class ByteNetwork:
    """Filters as one table per place in them (256 bytes by ``FILTERS``), and the softmax layer over their maxima."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        filters = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        weights = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        return cls(languages, filters, weights, np.zeros(len(languages), dtype=np.float32))

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Each width's responses at every place of every window."""
        for table in self.filters:
            places = WINDOW - len(table) + 1
            total = np.take(table[0], windows[:, :places], axis=0)
            for i in range(1, len(table)):
                total += np.take(table[i], windows[:, i : i + places], axis=0)
            yield total

    def log_probabilities(self, maxima: np.ndarray) -> np.ndarray:
        out = np.maximum(maxima, 0) @ self.weights + self.bias
        out -= out.max(axis=1, keepdims=True)
        return out - np.log(np.exp(out).sum(axis=1, keepdims=True))

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Log probabilities of the languages for each window."""
        parts = [windows[i : i + READ_WINDOWS] for i in range(0, len(windows), READ_WINDOWS)]
        maxima = [np.hstack([r.max(axis=1) for r in self.responses(part)]) for part in parts]
        return self.log_probabilities(np.concatenate(maxima))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy for all parameters, filters first."""
        places, maxima = [], []
        for responses in self.responses(windows):
            places.append(responses.argmax(axis=1))
            maxima.append(np.take_along_axis(responses, places[-1][:, None], axis=1)[:, 0])
        hidden = np.hstack(maxima)
        error = np.exp(self.log_probabilities(hidden))
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = np.split((error @ self.weights.T) * (hidden > 0), len(WIDTHS), axis=1)
        found = []
        for table, at, part in zip(self.filters, places, back, strict=True):
            gradient = np.zeros_like(table)
            for i in range(len(table)):
                # Only the bytes under a filter's strongest response take part.
                seen = np.take_along_axis(windows, at + i, axis=1)
                np.add.at(gradient[i], (seen, np.arange(FILTERS)), part)
            found.append(gradient)
        return [*found, np.maximum(hidden, 0).T @ error, error.sum(axis=0)]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 7) -> ByteNetwork:
    """Train on windows and the places of their languages in the list, by Adam steps over shuffled batches."""
    network = ByteNetwork.untrained(languages, seed)
    parameters = [*network.filters, network.weights, network.bias]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    rng, step = np.random.default_rng(seed), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), BATCH):
            rows = order[start : start + BATCH]
            step += 1
            rate = STEP * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for value, gradient, mean, square in zip(
                parameters, network.gradients(windows[rows], labels[rows]), means, squares, strict=True
            ):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                value -= rate * mean / (np.sqrt(square) + 1e-8)
    return network


def _training_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows spread evenly over each text."""
    for batch in batches:
        rows = []
        for lang, text in batch.itertuples(index=False):
            windows, _ = byte_windows(text)
            for i in np.unique(np.linspace(0, len(windows) - 1, WINDOWS_PER_TEXT).astype(int)):
                rows.append((lang, windows[i].tobytes()))
        yield pd.DataFrame(rows, columns=["lang", "window"])


def fit(docs: DataFrame) -> ByteNetwork | None:
    """Train on ``text`` and ``lang``; rows without a language or a letter are left out.

    At most ``TEXTS_PER_LANGUAGE`` texts of each language are used, drawn by
    hash, so what reaches the driver is bounded. None without such rows.
    """
    usable = docs.filter(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("lang", "text")
    drawn = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    chosen = usable.withColumn("drawn", drawn).filter(F.col("drawn") <= TEXTS_PER_LANGUAGE).select("lang", "text")
    rows = chosen.mapInPandas(_training_windows, "lang string, window binary").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["lang", "window"])
    languages = sorted(set(rows["lang"]))
    windows = np.frombuffer(b"".join(rows["window"]), dtype=np.uint8).reshape(-1, WINDOW)
    return train(windows, np.searchsorted(languages, rows["lang"]), languages)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def languages_of(network: ByteNetwork, texts: list[str]) -> list[tuple[str, float]]:
    """The likeliest language of each text, and its probability."""
    results = []
    for text in texts:
        windows, sizes = byte_windows(text)
        logs = sizes @ network.predict(windows) / sizes.sum()
        shares = np.exp(logs - logs.max())
        best = int(shares.argmax())
        results.append((network.languages[best], float(shares[best] / shares.sum())))
    return results


def predicted(network: ByteNetwork | None, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for each text."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            known = texts.notna()
            results = pd.Series([(UNKNOWN, 0.0)] * len(texts), index=texts.index, dtype=object)
            results[known] = pd.Series(languages_of(network, list(texts[known])), index=texts.index[known], dtype=object)
            yield pd.DataFrame(results.tolist(), columns=["lang_pred", "score"])

    return F.pandas_udf(predict, RESULT).asNondeterministic()(F.when(has_letter(text), text))
