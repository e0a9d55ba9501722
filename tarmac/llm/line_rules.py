"""Line-first cleaning: judge each line, drop the failing ones, then reject documents that lost too much.

A line fails when it is navigation (a few words between bars), symbol noise,
shouting, the same words over and over, boilerplate, or one of several menu
entries in a row. Tables, lists, headings and code look alike in part; they are
told apart by the lines around them and by their own signs. A document is rejected when the lines that pass hold less than
``MIN_KEPT_SHARE`` of its words, or when it fails the document-wide base rule
(too few words, or too many words in repeated passages).

A null or empty text has no words and is rejected. Repeated rows are judged
alike, and no column but the text is read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import eq

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import result_frame, split_words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
STRETCH_WORDS = 50
MIN_KEPT_SHARE = 0.7
# Texts whose results leave a Python worker together.
FRAME_TEXTS = 500

SYMBOLS = "#*$%&|<>"
# Marks hung on the end of a word, once emphasis in Markdown is taken off.
HUNG_MARKS = re.compile(r"(?<=[^\s#*$%&|<>])[#*$%&|<>]{2,}(?=\s|$)")
EMPHASIS = re.compile(r"(\*{1,3})(?=\S)([^*]+)(?<=\S)\1")
# What code and commands have, and menus don't.
CODE = re.compile(r"[=;{}()\[\]\\]|->|\s--?\w")
TABLE_RULE = re.compile(r"[\s|+:]*-{2,}[\s|+:-]*")
MENU_ENTRIES = frozenset(
    "about account archive back blog careers cart categories contact cookies download faq forum help home imprint jobs"
    " language login logout menu news newsletter next press previous privacy products profile register search services"
    " share shop sitemap subscribe support tags terms".split()
)
MENU_LINES = 3
# Phrases of page furniture; a short line that holds one is boilerplate.
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|enable javascript"
    r"|subscribe to our|click here|skip to content|sign up for|follow us on",
    re.IGNORECASE,
)
BOILERPLATE_MAX_WORDS = 15

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept_words long, kept boolean, clean_text string"
)


def _few_distinct(words: list[str]) -> bool:
    n = len(words)
    if n < 10 or (distinct := len(set(words))) * 2 > n:
        return False
    followed_by_itself = sum(map(eq, words, words[1:]))
    return distinct * 3 <= n or followed_by_itself * 2 >= n


def is_repetitive(words: list[str]) -> bool:
    """Whether most of a line says the same words, or the same passage, over and over.

    The share of distinct words falls with length in any text, so it is taken
    in stretches of ``STRETCH_WORDS`` words. Passages too long to show within
    a stretch count where they return word for word.
    """
    n = len(words)
    stretches = (words[i : i + STRETCH_WORDS] for i in range(0, n, STRETCH_WORDS))
    if sum(len(stretch) for stretch in stretches if _few_distinct(stretch)) * 2 > n:
        return True
    return len(set(words)) * 3 <= n and repeated_words(words) * 2 > n


def is_navigation(line: str) -> bool:
    """Whether a line lists short entries between bars. Some sign of code for every few bars makes it code."""
    bars, entries = line.count("|"), [entry.split() for entry in line.split("|") if entry.strip()]
    return bars >= 2 and sum(map(len, entries)) <= 2 * len(entries) and len(CODE.findall(line)) * 5 < bars


def line_failure(line: str) -> str | None:
    """The first rule that a line breaks by itself, or None for a line to keep."""
    words = line.split()
    n = len(words)
    if n == 0:
        return None
    if is_navigation(line):
        return "navigation"
    if len(HUNG_MARKS.findall(EMPHASIS.sub(r"\2", line))) * 3 >= n:
        return "symbols"
    if n >= 3 and line.isupper() and line.count("!") * 2 >= n:
        return "shouting"
    if is_repetitive(words):
        return "repetition"
    if n <= BOILERPLATE_MAX_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def table_lines(lines: list[str]) -> set[int]:
    """Places of lines in tables: neighbours with equally many bars, with a ruled line or bars at their start."""
    found: set[int] = set()
    start = 0
    while start < len(lines):
        end = start
        while end < len(lines) and ("|" in lines[end] or TABLE_RULE.fullmatch(lines[end])):
            end += 1
        ruled = [bool(TABLE_RULE.fullmatch(line)) for line in lines[start:end]]
        rows = [line.strip() for line, is_rule in zip(lines[start:end], ruled) if not is_rule]
        even = len({row.count("|") for row in rows}) == 1
        if even and len(rows) + sum(ruled) > 1 and (any(ruled) or all(row.startswith("|") for row in rows)):
            found.update(range(start, end))
        start = end + 1
    return found


def menu_lines(lines: list[str]) -> set[int]:
    """Places of menu entries, one a line: several short lines in a row, of which a good part are well-known entries."""
    found: set[int] = set()
    run: list[int] = []
    for place, line in enumerate([*lines, "the end of the last run"]):
        words = line.split()
        if not words:
            continue
        if len(words) <= 3 and all(word.isalpha() for word in words):
            run.append(place)
            continue
        known = sum(not MENU_ENTRIES.isdisjoint(lines[i].lower().split()) for i in run)
        if len(run) >= MENU_LINES and known >= 2 and known * 3 >= len(run):
            found.update(run)
        run = []
    return found


def line_failures(lines: list[str]) -> list[str | None]:
    """The first rule that each line of a document breaks, or None for those to keep."""
    tables, menus = table_lines(lines), menu_lines(lines)
    return [None if i in tables else "menu" if i in menus else line_failure(line) for i, line in enumerate(lines)]


def repeated_words(words: list[bytes] | list[str], window: int = WINDOW_WORDS) -> int:
    """Words inside a window of ``window`` words that stands in the text at least twice."""
    if len(words) <= window:
        return 0
    windows = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for start, key in enumerate(windows):
        if counts[key] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def judge(text: str | None) -> tuple:
    """Counts, the base verdict, the final verdict and the cleaned text of one document."""
    text = text or ""
    words = split_words(text)
    n = len(words)
    lines = text.split("\n")
    seen: set[str] = set()
    duplicates, kept_words, kept_lines = 0, 0, []
    for line, failure in zip(lines, line_failures(lines), strict=True):
        size = len(split_words(line))
        if size:
            duplicates += line in seen
            seen.add(line)
        if failure is None:
            kept_words += size
            kept_lines.append(line)
    repeated = repeated_words(words)
    base_failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    kept = not base_failed and kept_words >= MIN_KEPT_SHARE * n
    chars = len(text) - sum(text.count(c) for c in " \t\n\x0b\x0c\r")
    symbols = sum(text.count(c) for c in SYMBOLS)
    return n, chars, symbols, duplicates, repeated, base_failed, kept_words, kept, "\n".join(kept_lines)


def _judge_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        # Short frames leave the worker as they are made, so a batch's cleaned texts are never held together.
        for start in range(0, len(texts), FRAME_TEXTS):
            yield result_frame(map(judge, texts.iloc[start : start + FRAME_TEXTS]), RESULT)


def line_verdict(text: Column | str) -> Column:
    """Struct of counts, ``base_failed``, ``kept`` and ``clean_text`` for each text.

    Marked nondeterministic so that a filter on the verdict does not make
    Spark judge every text a second time.
    """
    return F.pandas_udf(_judge_batches, RESULT).asNondeterministic()(text)


def keep_clean(docs: DataFrame) -> DataFrame:
    """Documents that pass, with their failing lines removed; other columns stay as they are."""
    judged = docs.select(F.struct("*").alias("doc"), line_verdict("text").alias("verdict")).filter("verdict.kept")
    text = F.col("verdict.clean_text")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return judged.select(*(new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))
