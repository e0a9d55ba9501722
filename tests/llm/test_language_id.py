"""Language prediction on invented languages: held-out accuracy, odd texts, and the gradients of the network."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tarmac.llm import language_id as li

DOCS = "doc_id long, text string, lang string, score double"
SYLLABLES = {"aa": "ka to mi ru ne", "bb": "ström väg ung isch der", "cc": "ção est une que là"}


def text_in(lang: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(1)
    rows = [(i, text_in(lang, rng.choice([2, 40, 300]), rng), lang, 0.0) for i, lang in enumerate(["aa", "bb", "cc"] * 100)]
    rows += [(1000, None, "aa", None), (1001, "", "bb", None), (1002, "words without a language", None, None)]
    return li.fit(spark.createDataFrame(rows, DOCS))


def test_held_out_accuracy_and_odd_texts(spark, network):
    rng = random.Random(2)
    labels = ["aa", "bb", "cc"] * 40
    texts = [text_in(lang, rng.choice([3, 30, 400]), rng) for lang in labels]
    # The language of a long text is that of most of it, not of its beginning.
    texts += [text_in("aa", 100, rng) + " " + text_in("bb", 5000, rng), None, "", "12 + 34 = 46!", "\n"]
    labels += ["bb", "und", "und", "und", "und"]
    docs = spark.createDataFrame([(i, t, "x", 9.0) for i, t in enumerate(texts)], DOCS)
    found = docs.select("doc_id", li.predicted(network, docs["text"]).alias("p")).orderBy("doc_id").collect()
    right = [row["p"]["lang_pred"] == label for row, label in zip(found, labels, strict=True)]
    assert sum(right[:120]) >= 117 and all(right[120:])
    assert all(0 <= row["p"]["score"] <= 1 for row in found)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], DOCS)
    assert li.fit(empty) is None
    docs = spark.createDataFrame([(1, "some text", None, None)], DOCS)
    assert docs.select(li.predicted(None, docs["text"]).alias("p")).first()["p"]["lang_pred"] == "und"
    assert empty.select(li.predicted(None, empty["text"])).count() == 0


def test_gradients_match_small_changes():
    rng = np.random.default_rng(4)
    network = li.ByteNetwork.untrained(["a", "b"])
    network.filters = [table.astype(np.float64) for table in network.filters]
    network.weights = network.weights.astype(np.float64)
    windows, labels = rng.integers(97, 100, (6, li.WINDOW), dtype=np.uint8), np.array([0, 1, 0, 1, 1, 0])

    def loss() -> float:
        return -network.predict(windows)[np.arange(6), labels].mean()

    gradients = network.gradients(windows, labels)
    for value, gradient in zip([*network.filters, network.weights], gradients, strict=False):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, value[place] = loss(), value[place] + 1e-6
        assert abs((loss() - before) / 1e-6 - gradient[place]) < 1e-3
        value[place] -= 1e-6
