"""Near-duplicate documents: MinHash bands propose pairs, full shingle sets confirm them.

A document's set holds its distinct runs of ``words`` words, A to Z lower-cased;
a shorter document is one run. Documents with equal sets form a class and only
its first document goes on. Each set gets ``BANDS * BAND_ROWS`` universal hash
minima; documents that agree in a whole band share a bucket. Two sets at the
threshold miss each other in every band with a chance below 1e-7.

Buckets can be very large, so pairs are not listed. First every document is
paired with one centre of its bucket, and confirmed pairs are joined to
components. Most buckets then lie in one component and are done; in the others,
only documents outside the bucket's largest component are compared with the
rest. Where these are many, as among pages with a common template, documents
are compared only if they share one of their rarest shingles. No link between
buckets' documents is lost that way.

Before full sets are compared, signatures are: bits of the minima, and the
set's parity bitmap, in which every shingle flips one bit. Two bitmaps never
differ in more bits than the sets do in shingles, so that test loses no pair.

A null or empty text has an empty set and is linked with nothing. Repeated
texts are linked at similarity 1. Only id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.rare_shingles import possible_pairs
from tarmac.llm.tables import stored

SIMILARITY_PERCENT = 80
BANDS, BAND_ROWS = 32, 4
SKETCH_BITS = 256
# Pairs at 80 % similarity differ in 26 sketch bits on average; 57 lies over five deviations above.
MAX_SKETCH_DIFFERENCE = 57
PARITY_BITS = 1024
SLICE_CHARS = 500_000
# With more documents outside its largest component, a bucket's pairs come from rare shingles.
CROWD = 32

SKETCH = "n_shingles long, set_key array<long>, bands array<long>, bits array<long>, parity array<long>"

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)[:, None]
_CHAIN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pd.Series, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    part: list[list[bytes]] = []
    chars = 0
    for text in texts:
        part.append((text or "").encode("utf-8", "surrogatepass").lower().split())
        chars += len(text or "")
        if chars >= SLICE_CHARS:
            yield from _hashed_sets(part, words)
            part, chars = [], 0
    yield from _hashed_sets(part, words)


def _hashed_sets(split: list[list[bytes]], words: int) -> Iterator[np.ndarray]:
    flat = np.empty(sum(map(len, split)), dtype=object)
    flat[:] = [word for text in split for word in text]
    hashes = pd.util.hash_array(flat, categorize=True) if len(flat) else np.zeros(0, dtype=np.uint64)
    start = 0
    for text in split:
        own = hashes[start : start + len(text)]
        start += len(text)
        width = min(words, len(own))
        if width == 0:
            yield own
            continue
        runs = np.full(len(own) - width + 1, width, dtype=np.uint64)
        for i in range(width):
            runs = _mixed(runs * _CHAIN + own[i : i + len(runs)])
        yield np.unique(runs)


def sketch(shingles: np.ndarray) -> tuple[int, list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Set size, a 128-bit key of the whole set, band keys, a bit sketch of the minima, and the parity bitmap."""
    if not len(shingles):
        return 0, [0, 0], *(np.zeros(0, dtype=np.int64) for _ in range(3))
    step = max(1, 60_000 // len(shingles))
    minima = np.concatenate(
        [
            (_FACTORS[i : i + step] * shingles + _SHIFTS[i : i + step]).min(axis=1)
            for i in range(0, len(_FACTORS), step)
        ]
    )
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in minima.reshape(BANDS, BAND_ROWS).T:
        keys = _mixed(keys * _CHAIN + row)
    bits = np.unpackbits(_mixed(minima).view(np.uint8).reshape(-1, 8)[:, : SKETCH_BITS // 8 // 16], axis=1)
    packed = np.packbits(bits[:, : SKETCH_BITS // len(minima)])
    set_key = [int(part) for part in np.array([shingles.sum(), _mixed(shingles).sum()], dtype=np.uint64).view(np.int64)]
    flips = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    parity = np.packbits((flips % 2).astype(np.uint8)).view(np.int64)
    return len(shingles), set_key, keys.view(np.int64), packed.view(np.int64), parity


def sketches(text: Column | str, words: int) -> Column:
    """Struct of ``n_shingles``, ``set_key``, ``bands``, ``bits`` and ``parity`` for each text."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [sketch(shingles) for shingles in shingle_sets(texts, words)]
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "bits", "parity"])

    return F.pandas_udf(compute, SKETCH).asNondeterministic()(text)


def _shingles(text: Column | str, words: int) -> Column:
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingles.view(np.int64) for shingles in shingle_sets(texts, words)], dtype=object)

    return F.pandas_udf(compute, "array<long>").asNondeterministic()(text)


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets reach the similarity."""
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-documents")
    sets = stored(
        docs.join(needed, "doc_id", "left_semi").select("doc_id", _shingles("text", words).alias("shingles")), "shingle-sets"
    )
    left, right = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    joined = pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return joined.filter(100 * F.col("shared") >= SIMILARITY_PERCENT * union).select("a", "b")


def _different_bits(left: str, right: str, size: int) -> Column:
    longs = range(size // 64)
    return sum((F.bit_count(F.col(left)[i].bitwiseXOR(F.col(right)[i])) for i in longs), F.lit(0))


def _alike(left: str, right: str) -> Column:
    """Whether two signatures are near enough for the pair to be compared in full."""
    total = F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")
    # Sets at the similarity differ in at most this share of their summed sizes.
    few = (100 + SIMILARITY_PERCENT) * _different_bits(f"{left}.parity", f"{right}.parity", PARITY_BITS)
    near = _different_bits(f"{left}.bits", f"{right}.bits", SKETCH_BITS) <= MAX_SKETCH_DIFFERENCE
    return near & (few <= (100 - SIMILARITY_PERCENT) * total)


def _likely(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose signatures are near enough."""
    joined = pairs.join(signatures.alias("l"), F.col("a") == F.col("l.doc_id"))
    joined = joined.join(signatures.alias("r"), F.col("b") == F.col("r.doc_id"))
    return joined.filter(_alike("l", "r")).select("a", "b")


def duplicate_groups(docs: DataFrame, words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id that a document is linked to, itself included."""
    docs = docs.select("doc_id", "text")
    sketched = stored(docs.select("doc_id", sketches("text", words).alias("s")).select("doc_id", "s.*"), "sketches")
    full = sketched.filter("n_shingles > 0")
    classes = stored(full.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("first_id")), "equal-sets")
    firsts = full.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    members = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    # A bucket's centre is drawn by hash, so that each band of a large group tries another one.
    drawn = F.min(F.struct(F.xxhash64("doc_id", "bucket"), "doc_id"))["doc_id"].alias("centre")
    buckets = members.groupBy("bucket").agg(drawn, F.count("*").alias("n")).filter("n > 1")
    members = stored(members.join(buckets, "bucket").select("bucket", "doc_id", "centre"), "buckets")
    signatures = firsts.select("doc_id", "n_shingles", "bits", "parity")

    ends = (F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
    stars = members.filter("doc_id <> centre").select(*ends).distinct()
    links = _confirmed(stored(_likely(stars, signatures), "star-pairs"), docs, words)
    links = stored(links, "star-links")
    components = connected_components(links)

    # Buckets that still span components: compare what lies outside their largest one.
    placed = members.join(components, F.col("doc_id") == F.col("node"), "left")
    placed = placed.select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = F.max(F.struct("n", "component")).alias("largest")
    mixed = sizes.groupBy("bucket").agg(largest, F.sum("n").alias("n")).filter("n > largest.n")
    mixed = mixed.select("bucket", F.col("largest.component").alias("main"), (F.col("n") - F.col("largest.n") > CROWD).alias("crowded"))
    placed = stored(placed.join(mixed, "bucket"), "open-buckets")
    open_ = placed.filter("not crowded").join(signatures, "doc_id")
    left, right = open_.filter("component <> main").alias("l"), open_.alias("r")
    apart = (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.component") != F.col("r.component"))
    once = (F.col("r.component") == F.col("r.main")) | (F.col("l.doc_id") < F.col("r.doc_id"))
    pairs = left.join(right, apart & once & _alike("l", "r"))
    pairs = pairs.select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b"))

    crowded = stored(placed.filter("crowded").select("doc_id", "component").distinct(), "crowded-documents")
    sets = docs.join(crowded, "doc_id").select("doc_id", "component", _shingles("text", words).alias("shingles"))
    rare = possible_pairs(stored(sets, "crowded-sets"), SIMILARITY_PERCENT)
    pairs = pairs.unionByName(_likely(rare, signatures)).distinct()
    more = _confirmed(stored(pairs, "open-pairs"), docs, words)
    components = connected_components(stored(links.unionByName(more), "links"))

    grouped = sketched.join(classes, ["n_shingles", "set_key"], "left")
    grouped = grouped.join(components, F.col("first_id") == F.col("node"), "left")
    component = F.coalesce("component", "first_id", "doc_id").alias("component_id")
    return grouped.select("doc_id", "n_shingles", component)


def one_of_each(docs: DataFrame, words: int = 5) -> DataFrame:
    """The documents without those that have a near duplicate with a lower id; all columns stay.

    Of rows that repeat a document's id, one stays.
    """
    copies = F.max(F.col("component_id") != F.col("doc_id")).alias("is_copy")
    marked = duplicate_groups(docs, words).groupBy("doc_id").agg(copies, F.count("*").alias("n"))
    marked = stored(marked.filter("is_copy or n > 1"), "near-duplicates")
    kept = docs.join(marked, "doc_id", "left_anti").select(docs.columns)
    repeated = marked.filter("not is_copy")
    if repeated.isEmpty():
        return kept
    first = F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("doc")
    once = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(first)
    return kept.unionByName(once.select("doc.*"))
