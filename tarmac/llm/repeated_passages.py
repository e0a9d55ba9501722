"""Remove passages that occur earlier in the corpus, by prefix doubling over byte positions.

A passage of ``LENGTH`` bytes is removed wherever it also starts earlier: in a
document with a smaller id, or before in the same one. Strings get names that
are equal when the strings are; the name of a longer string is made from those
of two shorter ones, at growing offsets. Positions whose name is unique can't
start a repeated passage and drop out, so each round works on fewer of them:

1. ``ANCHOR`` bytes, at sampled positions. Every passage holds the position with
   its smallest name, and equal passages hold it at the same place, so those
   anchors stand for all positions.
2. All passages around an anchor, as one string. A later copy of it is removed
   as a whole; the first one is settled if no other text surrounds its anchor.
3. ``LENGTH`` bytes, at every position around the anchors that are left.

Names that decide on a removal have 128 bits. A task sends on only the first of
its own equal strings, so a string found in every document stays a small group.
Texts are worked on in slices, so memory doesn't grow with their length beyond a
few copies of the text itself. Documents should be read from files: a task that
is run again must meet its rows in the same order.

A null or empty text has no bytes. Repeated rows with one id count as one
document after the other in no set order; ids should be unique. Passages never
cross documents, and only id and text are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm.tables import result_frame, stored

LENGTH = 100
ANCHOR = 32
# How far an anchor can lie behind the start of a passage that holds it.
REACH = LENGTH - ANCHOR
# Bytes of a text and rows of a result that are worked on at once.
SLICE, SLICE_ROWS = 1 << 19, 100_000

_RANDOM = np.random.default_rng(19930101)
_BYTES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHAIN = np.uint64(0x9E3779B97F4A7C15)
_OTHER_BYTES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64)
_POWERS = np.cumprod(np.full(SLICE + 2 * LENGTH, 0xD1342543DE82EF95, dtype=np.uint64))


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The name of each pair of names."""
    x = first * _CHAIN + second
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def doubled_names(raw: np.ndarray, up_to: int) -> dict[int, np.ndarray]:
    """Names of the strings of 1, 2, 4 ... ``up_to`` bytes that start at each position, where they fit."""
    names, length = {1: _BYTES[raw]}, 1
    while length < up_to:
        last = names[length]
        fit = max(0, len(last) - length)
        names[2 * length] = _pair(last[:fit], last[length : length + fit])
        length *= 2
    return names


def string_names(names: dict[int, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Names of strings of ``LENGTH`` to ``LENGTH + REACH`` bytes, from two that cover them."""
    found = np.zeros(len(starts), dtype=np.uint64)
    sizes = ends - starts
    for half, fits in ((64, sizes < 128), (128, sizes >= 128)):
        if fits.any():
            s, e = starts[fits], ends[fits]
            found[fits] = _pair(names[half][s], names[half][e - half])
    return found


def other_names(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Second names of strings in a slice, independent of the first: polynomials of random byte values."""
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_OTHER_BYTES[raw] * _POWERS[: len(raw)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _POWERS[len(_POWERS) - 1 - starts]


def smallest_places(short: np.ndarray) -> np.ndarray:
    """For each passage, the leftmost position in it that has its smallest name."""
    places, span, width = np.arange(len(short), dtype=np.int32), 1, REACH + 1
    if len(short) < width:
        return places[:0]
    while span < width:
        step = min(span, width - span)
        left, right = places[:-step], places[step:]
        places = np.where(short[right] < short[left], right, left)
        span += step
    return places


def slices(raw: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
    """Parts of a text with all that its passages reach: each one's place, its bytes, and where its own positions start."""
    for start in range(0, len(raw), SLICE):
        before = min(start, REACH)
        yield start - before, raw[start - before : start + SLICE + LENGTH], before


def marked_copies(rows: Iterator[tuple[np.ndarray, ...]], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of ``doc_id``, ``place`` and names, where ``is_copy`` marks strings that a task has met at an earlier place.

    Marked rows need no comparison with other tasks' rows. Their document's id takes
    the place of the first name, which deals them evenly, and zeros that of the others. Strings found twice in one
    frame are remembered for the next, so frequent ones are sent on once a task.
    """
    known = [np.zeros(0, dtype=t) for t in (np.int64, np.int32, *[np.uint64] * (len(columns) - 2))]

    def frame(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        nonlocal known
        n_known = len(known[0])
        values = [np.concatenate(arrays) for arrays in zip(known, *parts, strict=True)]
        order = np.lexsort((values[1], values[0], values[-1]))
        same = np.ones(max(len(order) - 1, 0), dtype=bool)
        for names in values[2:]:
            ordered = names[order]
            same &= ordered[1:] == ordered[:-1]
        is_copy = np.zeros(len(order), dtype=bool)
        is_copy[order[1:]] = same
        frequent = order[:-1][same & ~is_copy[order[:-1]]]
        known = [v[frequent] for v in values]
        new, is_copy = [v[n_known:] for v in values], is_copy[n_known:]
        new[2] = np.where(is_copy, new[0].view(np.uint64), new[2])
        new[3:] = (np.where(is_copy, np.uint64(0), v) for v in new[3:])
        names = [v.view(np.int64) for v in new[2:]]
        return pd.DataFrame(dict(zip(columns, [*new[:2], *names], strict=True)) | {"is_copy": is_copy})

    parts, size = [], 0
    for part in rows:
        parts.append(part)
        size += len(part[0])
        if size >= SLICE_ROWS:
            yield frame(parts)
            parts, size = [], 0
    if size:
        yield frame(parts)


def _raw(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


ANCHOR_ROWS = "doc_id long, place int, anchor long, around long, around_too long, is_copy boolean"


def _anchors(doc_id: int, raw: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    for offset, part, first in slices(raw):
        names = doubled_names(part, 128)
        places = np.unique(smallest_places(names[ANCHOR]))
        places = places[(places >= first) & (places < first + SLICE)].astype(np.int64)
        starts, ends = np.maximum(places - REACH, 0), np.minimum(places + LENGTH, len(part))
        # In periodic text, strings of other sizes can be covered by the same two.
        shape = (places - starts) * 1000 + (ends - starts)
        around = _pair(string_names(names, starts, ends), shape.astype(np.uint64))
        ids = np.full(len(places), doc_id, dtype=np.int64)
        yield ids, (places + offset).astype(np.int32), names[ANCHOR][places], around, other_names(part, starts, ends)


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    texts = ((doc_id, _raw(text)) for batch in batches for doc_id, text in batch.itertuples(index=False))
    rows = (part for doc_id, raw in texts if len(raw) >= LENGTH for part in _anchors(doc_id, raw))
    yield from marked_copies(rows, ["doc_id", "place", "anchor", "around", "around_too"])


PASSAGE_ROWS = "doc_id long, place int, name long, name_too long, is_copy boolean"


def _passages(doc_id: int, raw: np.ndarray, open_places: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The passages whose smallest name lies at one of the given places."""
    open_places = np.sort(open_places)
    for offset, part, first in slices(raw):
        here = open_places[slice(*np.searchsorted(open_places, (offset, offset + len(part))))] - offset
        if not len(here):
            continue
        names = doubled_names(part, 64)
        chosen = np.zeros(len(part), dtype=bool)
        chosen[here] = True
        starts = np.flatnonzero(chosen[smallest_places(names[ANCHOR])])
        starts = starts[(starts >= first) & (starts < first + SLICE)]
        ends = starts + LENGTH
        ids = np.full(len(starts), doc_id, dtype=np.int64)
        yield ids, (starts + offset).astype(np.int32), string_names(names, starts, ends), other_names(part, starts, ends)


def _passage_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    texts = (row for batch in batches for row in batch.itertuples(index=False))
    rows = (
        part
        for doc_id, packed, places in texts
        for part in _passages(doc_id, np.frombuffer(zstandard.decompress(packed), dtype=np.uint8), places)
    )
    yield from marked_copies(rows, ["doc_id", "place", "name", "name_too"])


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _without(raw: np.ndarray, copies: np.ndarray, passages: np.ndarray) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs and the bytes left."""
    starts = np.concatenate([np.maximum(copies - REACH, 0), passages])
    if not len(starts):
        return 0, 0, raw.tobytes()
    ends = np.concatenate([np.minimum(copies + LENGTH, len(raw)), passages + LENGTH])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
    starts, ends = starts[first], ends[np.append(first[1:], len(ends)) - 1]
    kept = b"".join(raw[a:b].tobytes() for a, b in zip([0, *ends], [*starts, len(raw)], strict=True))
    return int((ends - starts).sum()), len(starts), kept


def _kept_rows(with_bytes: bool):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, packed, copies, passages in batch.itertuples(index=False):
                raw = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8)
                places = (np.array([] if p is None else p, dtype=np.int64) for p in (copies, passages))
                removed, runs, kept = _without(raw, *places)
                digest = hashlib.sha256(kept).hexdigest()
                rows.append((doc_id, len(raw), removed, runs, digest, kept if with_bytes else None))
            yield result_frame(rows, RESULT)

    return cut


def packed(text: Column | str) -> Column:
    """Compressed UTF-8 bytes, to halve what joins on whole texts move."""

    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        packer = zstandard.ZstdCompressor(level=3)
        for texts in batches:
            yield pd.Series([packer.compress((t or "").encode("utf-8", "surrogatepass")) for t in texts], dtype=object)

    return F.pandas_udf(pack, "binary").asNondeterministic()(text)


def without_repeats(docs: DataFrame, with_bytes: bool = True) -> DataFrame:
    """``doc_id``, byte counts, ``kept_sha256`` and, if asked for, the ``kept`` bytes of each document."""
    docs = docs.select("doc_id", "text")
    found = docs.mapInPandas(_anchor_rows, ANCHOR_ROWS)
    same_anchor = W.partitionBy("anchor")
    earlier = W.partitionBy("anchor", "around", "around_too").orderBy("doc_id", "place")
    found = found.withColumn("is_copy", F.col("is_copy") | (F.row_number().over(earlier) > 1))
    differ = (F.min(name).over(same_anchor) != F.max(name).over(same_anchor) for name in ("around", "around_too"))
    found = found.withColumn("is_open", next(differ) | next(differ))
    tied = stored(found.filter("is_copy or is_open").select("doc_id", "place", "is_copy"), "tied-anchors")

    texts = docs.select("doc_id", packed("text").alias("packed"))
    open_places = tied.filter("not is_copy").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    passages = texts.join(open_places, "doc_id").select("doc_id", "packed", "places").mapInPandas(_passage_rows, PASSAGE_ROWS)
    repeated = F.row_number().over(W.partitionBy("name", "name_too").orderBy("doc_id", "place")) > 1
    passages = passages.withColumn("repeated", F.col("is_copy") | repeated).filter("repeated").select("doc_id", "place")
    passages = stored(passages, "repeated-passages")

    places = tied.filter("is_copy").select("doc_id", "place", F.lit(True).alias("is_copy"))
    places = places.unionByName(passages.withColumn("is_copy", F.lit(False))).groupBy("doc_id")
    places = places.agg(*(F.collect_list(F.when(F.col("is_copy") == c, F.col("place"))).alias(n) for c, n in ((True, "copies"), (False, "passages"))))
    cut = texts.join(places, "doc_id", "left").select("doc_id", "packed", "copies", "passages")
    kept = cut.mapInPandas(_kept_rows(with_bytes), RESULT)
    return kept if with_bytes else kept.drop("kept")
