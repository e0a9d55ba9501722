"""Text operators against brute force and exact round trips, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import (
    components,
    license_scan,
    line_rules,
    near_duplicates,
    piece_codec,
    private_data,
    quality_model,
    rare_shingles,
    repeated_passages,
    source_mix,
    url_rules,
    vector_search,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)) + "."


def make_docs(spark, texts, sources=None):
    sources = sources or ["web"] * len(texts)
    rows = [(i, text, "en", source, 0) for i, (text, source) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 200)
    near = base.replace(base.split()[50], "changed")
    return [base, None, "", base, near, " \n\t ", "one", prose(2, 3000), base.upper(), "é😀 " * 40, prose(3, 60)]


def test_line_verdicts_leave_the_worker_in_short_frames():
    texts = pd.Series([f"word {i}" for i in range(1200)] + [None])
    frames = list(line_rules._judge_batches(iter([texts])))
    assert max(map(len, frames)) <= line_rules.FRAME_TEXTS and sum(map(len, frames)) == 1201
    assert [n for frame in frames for n in frame["n_words"]] == [2] * 1200 + [0]


def test_line_rules_counts_and_verdicts():
    clean = prose(4, 40)
    n_words, chars, symbols, repeated_lines, repeated, failed, _, kept, _ = line_rules.judge(f"{clean}\n{clean}\n")
    assert (n_words, repeated_lines, repeated, failed, kept) == (80, 1, 80, True, False)
    assert chars == len(re.sub(r"\s", "", clean)) * 2 and symbols == 0
    assert line_rules.judge(clean)[7]
    assert line_rules.judge(None)[:8] == (0, 0, 0, 0, 0, True, 0, False)
    assert line_rules.line_failure("Home | News | About | Contact") == "navigation"
    assert line_rules.judge(clean + "\nAll rights reserved.")[8] == clean


RECIPE = """Pancakes

Ingredients

- milk
- 2 eggs
Flour
Sugar
A pinch of salt

## To serve

**Note** serve hot, with **plenty of syrup**

| Size | Time |
| --- | --- |
| small | 2 min |
| large | 4 min |

 name | count
------+-------
 a    | 1
"""


def test_code_lists_headings_and_tables_lose_nothing():
    import heapq
    import statistics

    sources = [open(module.__file__, encoding="utf-8").read() for module in (heapq, statistics)]
    shell = "ls -l | sort -k 5 | tail -n 3\nx = a | b | c;\nif (a && b) *p = &x;\nfor (;;) {\n}"
    for text in (RECIPE, shell, *sources):
        lines = text.split("\n")
        failed = [(line, rule) for line, rule in zip(lines, line_rules.line_failures(lines)) if rule]
        assert failed == []


def test_menus_go_and_their_neighbours_stay():
    text = "Home\nAbout us\nNews\n\nContact\nA day at the sea was all they had wanted.\nHome | News | About us\nNews\nIt rained."
    lines = text.split("\n")
    kept = [line for line, rule in zip(lines, line_rules.line_failures(lines)) if not rule and line]
    assert kept == ["A day at the sea was all they had wanted.", "News", "It rained."]
    assert line_rules.line_failure("wordy### and&&& noisy$$$ lines") == "symbols"


def test_length_alone_does_not_make_a_line_repetitive():
    rng = random.Random(12)
    vocabulary = prose(13, 1500).split()
    # As in natural text, the word of rank r comes up about 1 / r as often as the first.
    words = rng.choices(vocabulary, weights=[1 / rank for rank in range(5, len(vocabulary) + 5)], k=6000)
    assert len(set(words)) * 3 <= len(words)
    text = " ".join(words) + "."
    assert line_rules.line_failure(text) is None and line_rules.judge(text)[7]
    phrase = prose(14, 30)
    for repeated in ("buy now " * 2000, " ".join([phrase] * 100), "word " * 400 + " ".join(words[:300])):
        assert line_rules.line_failure(repeated) == "repetition"


def test_repeated_words_counts_covered_words_once():
    words = [b"a", b"b", b"c", b"d"] * 3 + [b"x"]
    brute = set()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    for i, window in enumerate(windows):
        if windows.count(window) > 1:
            brute.update(range(i, i + 8))
    assert line_rules.repeated_words(words) == len(brute)


def test_quality_model_separates_held_out_noise(spark):
    texts = [prose(i, 80) for i in range(60)] + [" | ".join(prose(i, 60).split()) for i in range(60)]
    rows = make_docs(spark, texts).select("doc_id", quality_model.statistics("text").alias("statistics"))
    rows = rows.withColumn("label", (F.col("doc_id") < 60).cast("int")).cache()
    model = quality_model.fit(rows.filter("doc_id % 5 <> 0"))
    held = rows.filter("doc_id % 5 = 0").withColumn("score", quality_model.scores(model, "statistics"))
    assert held.filter((F.col("score") >= 0.3) != (F.col("label") == 1)).count() == 0
    assert len(quality_model.text_statistics(None)) == len(quality_model.FEATURES)


def test_a_batch_is_encoded_a_few_texts_at_a_time():
    class Counting:
        most = 0

        def encode(self, texts):
            self.most = max(self.most, len(texts))
            return ((np.arange(len(text), dtype=np.int32), True, True) for text in texts)

    pieces, texts = Counting(), [*["ab"] * 1000, None, ""]
    parts = list(piece_codec.encoded_parts(pieces, pa.array(texts)))
    assert pieces.most <= 200 and max(map(len, parts)) <= 200
    rows = [row for part in parts for row in part.to_pylist()]
    assert [row["ids"] for row in rows] == [[0, 1]] * 1000 + [[], []]
    assert [row["n_tokens"] for row in rows] == [2] * 1000 + [0, 0]


def test_piece_codec_round_trip_and_parity():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = piece_codec.codec(file.read())
    texts = ["", " ", "  a  b ", "<s>hello</s> <0x0A>", "\n\n a\tb", "日本語🎉 \x00 x", "a" * 5000, prose(5, 300)]
    for text, (ids, round_trip, parity) in zip(texts, codec.encode(texts), strict=True):
        assert round_trip and parity and codec.decode(ids) == text
        assert list(ids) == codec.original.encode(text)


def test_vector_search_is_exact_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 8)).round(1)
    vectors[100:500] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("vec_id") % 100 == 0, k=5).collect()
    for query in range(0, 900, 100):
        scores = (vectors * vectors[query]).sum(axis=1).round(9)
        scores[query] = -np.inf
        expected = np.lexsort((np.arange(900), -scores))[:5].tolist()
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == expected
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_vector_search_keeps_to_vectors_of_one_dimension(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PIVOT_VECTORS", 50)
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 30)
    rng = np.random.default_rng(8)
    rows = [(i, (rng.normal(size=5 if i % 3 else 9) * rng.choice([1e-3, 1, 1e3])).tolist()) for i in range(600)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    # An own column of a name that the search uses inside doesn't matter.
    table = table.withColumn("dimension", F.lit("x")).withColumn("score", F.lit(None))
    found = vector_search.nearest(table, F.col("vec_id") % 2 == 0, k=4).collect()
    got = {}
    for row in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(row.query_id, []).append(row.vec_id)
    assert len(got) == 300
    for query, ids in got.items():
        others = [i for i, v in rows if len(v) == len(rows[query][1]) and i != query]
        assert ids == sorted(others, key=lambda i: (-np.dot(rows[i][1], rows[query][1]), i))[:4]


def test_vantage_trees_leave_out_most_of_clustered_vectors():
    rng = np.random.default_rng(9)
    vectors = np.repeat(rng.normal(size=(40, 32)), 100, axis=0) + 0.15 * rng.normal(size=(4000, 32))
    queries = np.arange(0, 4000, 20)

    def searched(vectors, pruning):
        """Recall of the ten nearest, and the share of pairs compared for it."""
        scores = vectors[queries] @ vectors.T
        scores[np.arange(len(queries)), queries] = -np.inf
        expected = np.argsort(-scores, axis=1)[:, :10]
        tree = vector_search.VantageTree(np.arange(4000), vectors, np.linalg.norm(vectors, axis=1).max())
        found, _ = tree.search(queries, vectors[queries], 10, pruning)
        recall = np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, expected, strict=True)])
        return recall, tree.compared / scores.size

    recall, compared = searched(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)
    assert recall == 1 and compared < 0.35
    # Lengths that differ blur the clusters: exact search compares more, and a smaller factor costs some recall.
    exact, relaxed = searched(vectors, 1.0), searched(vectors, 0.8)
    assert exact[0] == 1 and 0.9 <= relaxed[0] < 1 and relaxed[1] < exact[1]


def test_source_targets_share_what_small_sources_cannot_give(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    # b stops at 30; a and c share the remaining 1480 by weights 1 and 3.
    assert got == pytest.approx({"a": 370.0, "b": 30.0, "c": 1110.0, None: 0.0})


def test_mix_comes_near_targets_and_repeats_alike(spark):
    docs = make_docs(spark, [prose(i, 5 + i % 20) for i in range(300)], [["a", "b", None][i % 3] for i in range(300)])
    first, again = (sorted(r.doc_id for r in source_mix.mixed(docs).collect()) for _ in range(2))
    assert first == again
    sizes = {r.source: r.n for r in source_mix.mixed(docs).groupBy("source").agg(F.sum(source_mix.text_size("text")).alias("n")).collect()}
    total = docs.agg(F.sum(source_mix.text_size("text"))).first()[0]
    for source, weight in (("a", 1), ("b", 2), (None, 3)):
        assert abs(sizes[source] - total * weight / 6) <= 25


def test_private_spans_and_redaction(spark):
    # All names, numbers and credentials here are made up.
    text = "To jo@mail.example.com or +1 (212) 555-0199, 10.0.0.256 10.0.0.1, 4111111111111111 4111111111111112 password=ab12cd34ef56ab78"
    docs = make_docs(spark, [text, None, "", "Nothing here, version 2.0."])
    model = private_data.fit_candidates(private_data.training_texts(spark, 1500))
    rows = private_data.with_spans(docs, model).orderBy("doc.doc_id").collect()
    assert [s.value for s in rows[0].formats] == ["jo@mail.example.com", "+1 (212) 555-0199", "10.0.0.1"]
    assert "ab12cd34ef56ab78" in [s.value for s in rows[0].spans]
    assert [len(r.spans) for r in rows[1:]] == [0, 0, 0]
    redacted = private_data.redact(docs, model).orderBy("doc_id").collect()
    assert redacted[0].text.startswith("To [EMAIL] or [PHONE], 10.0.0.256 [IP], ")
    assert [r.text for r in redacted[1:]] == [None, "", "Nothing here, version 2.0."]


def test_time_of_private_spans_grows_with_their_number(spark):
    # Made-up contact lists: every line has an address and a number.
    model = private_data.fit_candidates(private_data.training_texts(spark, 1500))

    def seconds(lines: int) -> float:
        text = "\n".join(f"Zoë {i}: user{i}@mail.example.com, 10.0.{i % 256}.1" for i in range(lines))
        docs = make_docs(spark, [text]).persist()
        docs.count()
        start = time.perf_counter()
        redacted = private_data.redact(docs, model).first()["text"]
        assert redacted == "\n".join(f"Zoë {i}: [EMAIL], [IP]" for i in range(lines))
        return time.perf_counter() - start

    seconds(500)
    few, many = seconds(8_000), seconds(32_000)
    assert many < 8 * few


def plain_formats(text: str) -> list[tuple[int, int, str]]:
    """Matches of the four formats that pass their checks, one after the other."""
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    found = [(m.start(), i, m.end(), kind) for i, (kind, (p, ok)) in enumerate(patterns.items()) for m in re.finditer(p, text) if ok(m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_formats_equal_plain_search(spark):
    # Random strings of the characters that the formats are made of.
    rng = random.Random(8)
    parts = ["@", ".", "+1", " ", "-", "a.b", "12", "255", "0", "4111111111111111", "é", "(", "x@y.z", "10.0.0.1"]
    texts = ["".join(rng.choices(parts, k=rng.choice([5, 40, 300]))) for _ in range(300)]
    docs = make_docs(spark, texts)
    rows = docs.select("doc_id", private_data.format_spans(F.col("text")).alias("spans")).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        assert [(s["start"], s["end"], s["kind"]) for s in row["spans"]] == plain_formats(text)


def test_secret_around_a_card_number_is_redacted_whole(spark):
    # The token and the address are made up; the token's run of digits passes the check of a card number.
    text = "password=ab12cd4111111111111111ef56ab78cd90ef, or write to jo@mail.example.com."
    model = private_data.fit_candidates(private_data.training_texts(spark, 1500))
    docs = make_docs(spark, [text])
    assert [s.kind for s in private_data.with_spans(docs, model).first().spans] == ["secret", "card", "email"]
    assert private_data.redact(docs, model).first().text == "password=[SECRET], or write to [EMAIL]."


def test_short_and_plain_passwords_are_found(spark):
    # All passwords are made up.
    texts = {
        "Use password=hunter2, then go on.": "Use password=[PASSWORD], then go on.",
        "password: correct-horse-battery": "password: [PASSWORD]",
        '{"user": "jo", "Password": "four plain words here"}': '{"user": "jo", "Password": "[PASSWORD]"}',
        "pwd = swordfish": "pwd = [PASSWORD]",
        "password: required, token=None, secret: the way": None,
        "No password was set: see chapter 4.": None,
    }
    model = private_data.fit_candidates(private_data.training_texts(spark))
    rows = private_data.redact(make_docs(spark, list(texts)), model).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [new or old for old, new in texts.items()]


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    parent = {i: i for edge in edges for i in edge}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    rows = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: root(i) for i in parent if root(i) != i}


def edited_copies(n: int) -> list[str]:
    """Copies of one text with a few words each changed, so that only some pairs are near enough."""
    rng = random.Random(11)
    base = prose(7, 150).split()
    return [" ".join(f"w{i}x{at}" if rng.random() < 0.025 else word for at, word in enumerate(base)) for i in range(n)]


def templated_pages(n: int) -> list[str]:
    """Pages with a common frame of 150 words and 50 words of their own; every tenth is a near copy of the one before."""
    frame = prose(8, 150)
    own = [prose(1000 + i - (i % 10 == 9), 50 - (i % 10 == 9)) for i in range(n)]
    return [f"{frame}\n{text}" for text in own]


@pytest.mark.parametrize("case", ["odd", "edited copies", "templated pages", "copies of two pages"])
def test_near_duplicates_match_brute_force(spark, odd_texts, case):
    texts = {
        "odd": odd_texts,
        "edited copies": edited_copies(150),
        "templated pages": templated_pages(200),
        "copies of two pages": [f"{prose(8, 150)} {prose(9 + i % 2, 30)} {prose(20 + i, 5)}" for i in range(120)],
    }[case]

    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for text in texts]
    expected = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((expected[i], expected[j]), reverse=True)
                expected = [new if e == old else e for e in expected]
    rows = near_duplicates.duplicate_groups(make_docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), e) for s, e in zip(sets, expected, strict=True)]


def test_pairs_grow_with_the_pages_of_a_template(spark):
    def count(n):
        rows = [(i, i, np.unique(s.view(np.int64)).tolist()) for i, s in enumerate(near_duplicates.shingle_sets(templated_pages(n), 5))]
        sets = spark.createDataFrame(rows, "doc_id long, component long, shingles array<long>")
        return rare_shingles.possible_pairs(sets, 80).count()

    assert 20 <= count(200) <= 40
    assert 80 <= count(800) <= 160


def test_one_row_stays_of_repeated_ids(spark):
    docs = make_docs(spark, [prose(18, 50), prose(19, 50), None, prose(18, 50)])
    rows = near_duplicates.one_of_each(docs.unionByName(docs)).orderBy("doc_id").collect()
    assert rows == docs.filter("doc_id < 3").orderBy("doc_id").collect()


def left_without_repeats(texts):
    """By brute force: bytes, removed bytes, removed runs, hash and bytes left of each text."""
    seen, rows = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = set()
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(raw[i : i + 100])
        kept = bytes(b for i, b in enumerate(raw) if i not in gone)
        rows.append((len(raw), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest(), kept))
    return rows


def test_repeated_passages_match_brute_force(spark, odd_texts):
    line = prose(21, 30)
    texts = [*odd_texts, "ab" * 200, "x" + "ab" * 130, prose(1, 200)[37:300] + prose(8, 50)]
    texts += [f"{prose(100 + i, 20)} {line} {prose(200 + i, i % 3)}" for i in range(60)] + [line] * 20
    docs = make_docs(spark, texts).withColumns({"name": F.lit("x"), "place": F.lit(1), "is_copy": F.lit(None)})
    got = repeated_passages.without_repeats(docs).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in got] == left_without_repeats(texts)
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def test_repeated_passages_across_slices_of_long_texts(spark):
    edge = repeated_passages.SLICE
    text = random.Random(5).randbytes(edge).hex()[: edge + 5000]
    copied = text[edge - 300 : edge + 300]
    texts = [text, "z" + copied, text[: edge - 50] + copied[:120] + text[edge - 200 :]]
    got = repeated_passages.without_repeats(make_docs(spark, texts)).orderBy("doc_id").collect()
    expected = left_without_repeats(texts)
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got] == [row[:4] for row in expected]


def test_repeated_passages_take_little_memory_for_a_long_text():
    raw = np.frombuffer(random.Random(6).randbytes(16_000_000), dtype=np.uint8)
    tracemalloc.start()
    places = np.concatenate([part[1] for part in repeated_passages._anchors(1, raw)])
    found = sum(len(part[1]) for part in repeated_passages._passages(1, raw, places))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == len(raw) - repeated_passages.LENGTH + 1 and peak < 250e6


def judged(spark, urls, rules=None):
    """Each URL's verdict row, in order; the table has columns named like results."""
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_rules.judged_urls(pages, url_rules.rule_table(spark, rules)).orderBy("row.page_id").collect()
    assert [(r.row.page_id, r.row.url, r.row.host) for r in rows] == [(i, u, "own") for i, u in enumerate(urls)]
    return rows


def test_url_rules_agree_with_running_every_rule(spark):
    urls = [
        "http://a.example.net/en/1", "https://EXAMPLE.net/de/1", "http://x.net", "http://b.example.com/de/?q=http://c.net/",
        "ftp://b.org/fr/x#y", "http://casino.example.com/", "no scheme.net/", None, "http://notnet/", "http://a.com/x?u=http://b.net/",
        "http://a.example.net/en/1",
    ]
    rows = judged(spark, urls)
    assert [r.rule for r in rows] == ["example.net/en/", "net/", None, "example.com/de/", "org/fr/", *[None] * 5, "example.net/en/"]
    assert [r.verdict for r in rows] == ["allow", "block", "allow", "block", "allow", "block"] + ["allow"] * 5
    assert [r.host for r in rows[:2]] == ["a.example.net", "example.net"] and rows[3].path == "/de/"
    for row in rows:
        fits = {rule.name for rule in url_rules.default_rules() if re.search(rule.pattern, row.host + row.path)}
        assert {row.rule, row.pattern} - {None} <= fits and bool(fits) == bool(row.rule or row.pattern)


def test_url_rules_for_paths_run(spark):
    rule = url_rules.Rule("casino pages", "block", ("casino",), r"/[Cc]asino/", False)
    urls = ("http://a.org/casino/1", "http://a.org/x/Casino/", "http://a.org/?u=/casino/", "http://casino.org/")
    assert [r.verdict for r in judged(spark, urls, [rule])] == ["block", "block", "allow", "allow"]


def test_url_rules_for_any_host_and_in_any_number(spark):
    sites = [url_rules.site_rule("block", f"site{i}.com/") for i in range(20_000)]
    sites += [url_rules.site_rule("block", "пример.рф/"), url_rules.site_rule("block", "-/")]
    urls = ["http://www.site777.com/a", "http://site20000.com/", "http://a.пример.рф/x", "http://-/x", "http://рф/"]
    assert [r.rule for r in judged(spark, urls, sites)] == ["site777.com/", None, "пример.рф/", "-/", None]
    assert [r.verdict for r in judged(spark, urls[:1], [])] == ["allow"]
    assert judged(spark, []) == []


def test_license_scan_finds_what_full_comparison_finds(spark):
    lines = [
        "Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "all rights are reserved", prose(9, 30), "",
        "This program: you can redistribute it and/or modify it under the terms of the GNU General Public License as published",
    ]
    docs = make_docs(spark, ["\n".join(lines), None, "mit license mit license"])
    rows = docs.select(license_scan.scanned(docs).alias("s")).select("s.*").collect()
    expected = set()
    for number, line in enumerate(lines):
        block = set(license_scan.words_of(line))
        shares = {}
        for label, template in license_scan.TEMPLATES:
            words = set(license_scan.words_of(template))
            shares[label] = max(shares.get(label, 0), len(words & block) / len(words))
        best = max(shares.values())
        expected |= {(number, label) for label, share in shares.items() if share == best >= license_scan.CONTAINMENT}
    assert {(b.line, b.label) for b in rows[0].blocks} == expected
    assert (rows[1].n_words, rows[1].labels, rows[1].score) == (0, "", 0.0)
    assert (rows[2].n_base, rows[2].first_word, rows[2].last_word, rows[2].base_labels) == (2, 0, 2, "mit")


def license_index():
    return license_scan.TemplateIndex(license_scan.TEMPLATES, {}, license_scan.CONTAINMENT)


def test_license_notices_are_found_across_line_ends():
    notices = {
        "bsd": "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy",
    }
    for label, notice in notices.items():
        result = license_scan.scan(f"{prose(15, 40)}\n{notice}\n{prose(16, 40)}", license_index(), license_scan.PHRASES)
        assert result[5] == label and result[6] == 1.0
        assert [block[:2] for block in result[7]] == [(1, label)]


def test_license_blocks_are_those_of_comparing_every_block():
    index, rng = license_index(), random.Random(17)
    vocabulary = [word for _, template in license_scan.TEMPLATES for word in license_scan.words_of(template)]
    words = []
    for _ in range(300):
        notice = license_scan.words_of(rng.choice(license_scan.TEMPLATES)[1])
        words += [rng.choice(vocabulary) if rng.random() < 0.1 else word for word in notice] + rng.choices(vocabulary, k=5)
    expected = set()
    for template, (_, wanted, needed, width) in enumerate(index.templates):
        for start, word in enumerate(words):
            shared = len(wanted & set(words[start : start + width]))
            if word in wanted and shared >= needed:
                expected.add((template, start, shared))
    found = list(index.windows(words))
    assert len(found) == len(expected) > 300 and set(found) == expected


def test_every_license_of_a_line_is_found():
    texts = {
        "Released under the MIT License. Redistribution and use in source and binary forms with or without changes are permitted": "bsd,mit",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY-SA 4.0, parts licensed under CC BY-NC 4.0.": "cc-by-nc,cc-by-sa",
        "This work is released under the GNU General Public License version 3": "gpl",
    }
    for text, labels in texts.items():
        assert license_scan.scan(text, license_index(), license_scan.PHRASES)[5] == labels


def test_quality_without_rows_of_both_classes(spark):
    texts = make_docs(spark, [prose(1, 50), None, ""]).select(quality_model.statistics("text").alias("statistics")).persist()
    for labelled, inside in ((texts.limit(0), (0.5, 0.5)), (texts, (0.5001, 1.0))):
        model = quality_model.fit(labelled.withColumn("label", F.lit(1)))
        scores = {row[0] for row in texts.select(quality_model.scores(model, "statistics")).collect()}
        assert len(scores) == 1 and inside[0] <= scores.pop() <= inside[1]


def test_shingles_of_a_batch_take_little_memory_at_once():
    # Made-up texts for the test: 4 million characters in all.
    texts = pd.Series([" ".join(f"w{i * j % 9973}" for j in range(180)) for i in range(4500)])
    tracemalloc.start()
    try:
        assert sum(len(shingles) > 0 for shingles in near_duplicates.shingle_sets(texts, 5)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 20_000_000
    finally:
        tracemalloc.stop()
