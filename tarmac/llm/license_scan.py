"""License scan: an exact set-similarity join between text blocks and license templates.

Blocks are all runs of consecutive words of about a template's length, across
line ends, since notices are often wrapped. A block matches a template when it
holds at least ``CONTAINMENT`` of the template's distinct words. The join is
exact: the words of each template are put in order of their frequency over the
whole corpus, rarest first, and a block can only reach the threshold if it
holds one of the template's first words (prefix filter). Only blocks around
such words are compared in full.

Every match counts, save those that rest on the words of a closer one: a
CC BY-NC notice also holds most words of the one for CC BY-SA.

License names in running text are found as phrases beside that. A null or
empty text has no words, no labels and score 0. Repeated rows are judged
alike, and only the text column is read.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import result_frame

# Words are runs of letters, digits and any character beyond ASCII, after A-Z became a-z.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CONTAINMENT = 0.8

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Notices and opening sentences of common licenses, by label.
TEMPLATES = [
    ("all-rights-reserved", "all rights reserved"),
    ("apache", "licensed under the apache license version 2 0"),
    (
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    (
        "gpl",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by"
        " the free software foundation",
    ),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

RESULT = (
    "n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double, blocks array<struct<line:int,label:string,containment:double>>"
)


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def word_frequencies(docs: DataFrame, templates: list[tuple[str, str]], column: str = "text") -> dict[bytes, int]:
    """In how many lines of the corpus each template word stands; as many entries as the templates have words."""
    wanted = {word for _, template in templates for word in words_of(template)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for text in batch.iloc[:, 0]:
                for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n"):
                    for word in wanted.intersection(WORD.findall(line)):
                        counts[word] += 1
        if counts:
            yield pd.DataFrame({"word": [w.decode() for w in counts], "n": list(counts.values())})

    partial = docs.select(column).mapInPandas(count, "word string, n long")
    rows = partial.groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {row["word"].encode(): row["n"] for row in rows}


class TemplateIndex:
    """Templates filed under the words of their prefixes."""

    def __init__(self, templates: list[tuple[str, str]], frequencies: dict[bytes, int], containment: float):
        self.prefixes: dict[bytes, list[int]] = defaultdict(list)
        self.templates = []
        for label, template in templates:
            in_order = words_of(template)
            words = sorted(set(in_order), key=lambda word: (frequencies.get(word, 0), word))
            needed = math.ceil(containment * len(words) - 1e-9)
            # As a notice may lack some words of the template, it may have some more.
            width = math.ceil(len(in_order) / containment - 1e-9)
            for word in words[: len(words) - needed + 1]:
                self.prefixes[word].append(len(self.templates))
            self.templates.append((label, frozenset(words), needed, width))

    def windows(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Template, start and number of shared words of every block that reaches the threshold.

        Blocks start at a word of their template.
        """
        held = self.prefixes.keys() & set(words)
        hits: dict[int, list[int]] = defaultdict(list)
        for at, word in enumerate(words) if held else ():
            if word in held:
                for template in self.prefixes[word]:
                    hits[template].append(at)
        for template, places in hits.items():
            _, wanted, needed, width = self.templates[template]
            start = 0
            for hit in places:
                start = max(start, hit - width + 1)
                if len(wanted.intersection(words[start : hit + width])) < needed:
                    continue
                for start in range(start, hit + 1):
                    if words[start] in wanted:
                        shared = len(wanted.intersection(words[start : start + width]))
                        if shared >= needed:
                            yield template, start, shared
                start = hit + 1

    def matches(self, words: list[bytes]) -> list[tuple[int, str, float]]:
        """Start, label and containment of every match, in order."""
        found = []
        for template, start, shared in self.windows(words):
            _, wanted, _, width = self.templates[template]
            places, seen = [], set()
            for at in range(start, min(start + width, len(words))):
                if words[at] in wanted:
                    places.append(at)
                    seen.add(words[at])
                    if len(seen) == shared:
                        break
            found.append((-shared / len(wanted), places[-1] - start, start, template, places))
        # Closest first. A match goes when most of its words are in a closer one, or in one of the same template.
        taken: dict[int, list[tuple[float, int]]] = defaultdict(list)
        kept = []
        for rank, _, start, template, places in sorted(found):
            covered = sum(any(r < rank or t == template for r, t in taken.get(at, ())) for at in places)
            if 2 * covered <= len(places):
                kept.append((start, self.templates[template][0], -rank))
                for at in places:
                    taken[at].append((rank, template))
        return sorted(kept)


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Start and label of every place where a phrase's words stand one after the other."""
    places = []
    for phrase, label in phrases.items():
        parts = phrase.encode().split()
        # The last word is the telling one: "license" is rarer than "general" or "public".
        at = len(parts) - 1
        while True:
            try:
                at = words.index(parts[-1], at)
            except ValueError:
                break
            start = at - len(parts) + 1
            if words[start : at + 1] == parts:
                places.append((start, label))
            at += 1
    return sorted(places)


def scan(text: str | None, index: TemplateIndex, phrases: dict[str, str]) -> tuple:
    """Word count, phrase places, labels, score and matching blocks of one document.

    A block has the number of the line it starts in; of several with one label, a line gives the closest.
    """
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    words = WORD.findall(raw)
    places = phrase_places(words, phrases)
    closest: dict[tuple[int, str], float] = {}
    if matches := index.matches(words):
        line_ends = list(accumulate(len(WORD.findall(line)) for line in raw.split(b"\n")))
        for start, label, share in matches:
            block = (bisect_right(line_ends, start), label)
            closest[block] = max(share, closest.get(block, 0.0))
    blocks = [(line, label, share) for (line, label), share in closest.items()]
    base = {label for _, label in places}
    labels = base | {label for _, label, _ in blocks}
    starts = [start for start, _ in places]
    return (
        len(words),
        len(places),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        1.0 if base else max((share for _, _, share in blocks), default=0.0),
        blocks,
    )


def scanned(docs: DataFrame, column: str = "text", templates=None, phrases=None, containment: float = CONTAINMENT) -> Column:
    """Struct of counts, labels, score and matching ``blocks`` for each text of a table.

    Orders the template words by their frequency over the whole table first.
    """
    templates = TEMPLATES if templates is None else templates
    phrases = PHRASES if phrases is None else phrases
    frequencies = word_frequencies(docs, templates, column)

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = TemplateIndex(templates, frequencies, containment)
        for texts in batches:
            yield result_frame((scan(text, index, phrases) for text in texts), RESULT)

    return F.pandas_udf(judge, RESULT).asNondeterministic()(F.col(column))
