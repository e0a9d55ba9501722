"""Prefix trie of conversations: who shares which opening, and what storing it once would save.

A node of the trie is a distinct sequence of first turns; its members are the
conversations that start with it. Turns are known by a digest of role and text,
so texts are hashed where they are read and never move.

Equal conversations are counted as one sequence. The sorted sequences are cut
into shards of bounded size, and each shard writes its part of the trie as
balanced parentheses: one opens where a node begins and closes after all that
lies below it. Finding a node's closing parenthesis delimits its subtree;
leaves are pairs that close at once, and running totals over the nodes give the
rest. A path that two neighbouring shards share is counted by the first of
them only, so the parts of a node that shards split add up to the whole.

Null roles and texts count as empty. Turns are ordered by their number, nulls
first, and rows with the same number by role and digest. Repeated rows are
turns like any other. A sequence is held by one task at 16 bytes a turn. An
empty table has no nodes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

DIGEST = 16
SHARD_NODES = 250_000
# Ids are joined to text in runs of this many, so that no list grows with the copies of a conversation.
ID_RUN = 65_536
BLOCK = 32

SEQUENCES = "key binary, sizes array<long>, first_id long, copies long, ends_sha256 string"
NODES = (
    "shard int, shared string, shared_parent string, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``steps`` in order: the ``digest`` of each turn's role and text, and the text's ``size`` in bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    step = F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    steps = F.sort_array(F.collect_list(step))
    return turns.groupBy("conv_id").agg(F.transform(steps, lambda s: F.struct(s["digest"], s["size"])).alias("steps"))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per sequence from its runs of ids, which arrive in order."""
    current, ids = None, None
    for batch in batches:
        done = []
        for key, sizes, first_id, copies, run in batch.itertuples(index=False):
            if current and current[0] == key:
                current[3] += copies
                ids.update(b"," + run.encode())
                continue
            if current:
                done.append((*current, ids.hexdigest()))
            current, ids = [key, sizes, first_id, copies], hashlib.sha256(run.encode())
        yield pd.DataFrame(done, columns=["key", "sizes", "first_id", "copies", "ends_sha256"])
    if current:
        yield pd.DataFrame([(*current, ids.hexdigest())], columns=["key", "sizes", "first_id", "copies", "ends_sha256"])


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """Each sequence once, with its least conversation, their number, and the hash of all their ids."""
    keyed = sequences.select(
        "conv_id",
        F.unhex(F.array_join("steps.digest", "")).alias("key"),
        F.col("steps.size").alias("sizes"),
    )
    runs = keyed.groupBy("key", F.floor(F.col("conv_id") / ID_RUN).alias("run")).agg(
        F.first("sizes").alias("sizes"),
        F.min("conv_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    runs = runs.repartition("key").sortWithinPartitions("key", "run")
    return runs.select("key", "sizes", "first_id", "copies", "ids").mapInPandas(_counted, SEQUENCES)


class Parentheses:
    """Balanced parentheses, with the least and greatest excess of each block and of each pair of blocks above."""

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1))
        # Filled up with a value that no search looks for.
        fill = np.full(-len(opens) % BLOCK, len(opens) + 1)
        self.blocks = np.concatenate([self.excess, fill]).reshape(-1, BLOCK)
        self.bounds = [(self.blocks.min(axis=1), self.blocks.max(axis=1))]
        while len(self.bounds[-1][0]) > 1:
            low, high = (np.pad(side, (0, len(side) % 2), mode="edge").reshape(-1, 2) for side in self.bounds[-1])
            self.bounds.append((low.min(axis=1), high.max(axis=1)))

    def _holds(self, level: int, nodes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        low, high = self.bounds[level]
        inside = np.minimum(nodes, len(low) - 1)
        return (nodes < len(low)) & (low[inside] <= wanted) & (wanted <= high[inside])

    def _first(self, blocks: np.ndarray, after: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Place of the first wanted excess in each block beyond ``after``, or -1."""
        hits = (self.blocks[blocks] == wanted[:, None]) & (np.arange(BLOCK) > after[:, None])
        return np.where(hits.any(axis=1), blocks * BLOCK + hits.argmax(axis=1), -1)

    def closing(self, opening: np.ndarray) -> np.ndarray:
        """Where each opening parenthesis closes: the next place with an excess of one less."""
        wanted = self.excess[opening] - 1
        found = self._first(opening // BLOCK, opening % BLOCK, wanted)
        far = np.flatnonzero(found < 0)
        wanted, nodes = wanted[far], opening[far] // BLOCK + 1
        levels = np.full(len(far), -1)
        for level in range(len(self.bounds)):
            for _ in range(2):
                seeking = levels < 0
                levels[seeking & self._holds(level, nodes, wanted)] = level
                # An even node begins its parent, which is looked at next; an odd one is passed.
                nodes = np.where((levels < 0) & (nodes % 2 == 1), nodes + 1, nodes)
            nodes = np.where(levels < 0, nodes // 2, nodes)
        for level in range(len(self.bounds) - 1, 0, -1):
            below = levels >= level
            left = 2 * nodes
            nodes = np.where(below, left + ~self._holds(level - 1, left, wanted), nodes)
        found[far] = self._first(nodes, np.full(len(far), -1), wanted)
        return found


def _shared_turns(left: bytes, right: bytes) -> int:
    """How many first turns two sequences have in common."""
    size = min(len(left), len(right)) // DIGEST
    a, b = (np.frombuffer(key, dtype=np.uint64, count=2 * size).reshape(-1, 2) for key in (left, right))
    differ = (a != b).any(axis=1)
    return int(differ.argmax()) if differ.any() else size


def _shared_with_previous(keys: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """How many first turns each sequence has in common with the one before; -1 for the first, which opens the root."""
    digests = np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2)
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(keys)), lengths)
    depth = np.arange(len(digests)) - starts[owner]
    before = np.maximum(owner - 1, 0)
    comparable = (owner > 0) & (depth < lengths[before])
    other = np.where(comparable, starts[before] + depth, 0)
    differs = ~comparable | (digests != digests[other]).any(axis=1)
    shared = lengths.copy()
    np.minimum.at(shared, owner[differs], depth[differs])
    shared[0] = -1
    return shared


def _least_in_ranges(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The least value of each range, from two runs of a power-of-two length that cover it."""
    levels = np.frexp((stops - starts).astype(float))[1] - 1
    least = np.empty(len(starts), dtype=values.dtype)
    span = 1
    for level in range(int(levels.max(initial=0)) + 1):
        at = levels == level
        least[at] = np.minimum(values[starts[at]], values[stops[at] - span])
        if span < len(values):
            values = np.minimum(values[:-span], values[span:])
        span *= 2
    return least


def _path_names(key: bytes, deepest: int) -> list[str]:
    """A name for each node from the root down to a depth of the key's path."""
    running, names = hashlib.md5(), []
    for depth in range(deepest + 1):
        names.append(running.hexdigest())
        running.update(key[depth * DIGEST : (depth + 1) * DIGEST])
    return names


def shard_nodes(shard: int, sequences: pd.DataFrame, before: bytes | None, after: bytes | None) -> pd.DataFrame:
    """The trie nodes of one shard; ``before`` and ``after`` are the sequences next to it in other shards.

    Nodes that such a neighbour has too are named in ``shared``. Sums are left
    without what the shards before have counted.
    """
    sequences = sequences.sort_values("key")
    keys = list(sequences["key"])
    lengths = np.array([len(key) // DIGEST for key in keys])
    common = _shared_with_previous(keys, lengths)
    opened = lengths - common
    closed = np.append(lengths[:-1] - common[1:], lengths[-1] + 1)
    parentheses = np.repeat(np.tile([True, False], len(keys)), np.column_stack([opened, closed]).ravel())

    # Nodes in the order in which they open.
    n = int(opened.sum())
    sequence = np.repeat(np.arange(len(keys)), opened)
    ends = np.cumsum(opened) - 1
    depth = lengths[sequence] - (ends[sequence] - np.arange(n))
    sizes = np.concatenate([[0], *sequences["sizes"]]).astype(np.int64)
    size = np.where(depth > 0, sizes[(np.cumsum(lengths) - lengths)[sequence] + depth], 0)
    opening = np.flatnonzero(parentheses)
    stop = np.cumsum(parentheses)[Parentheses(parentheses).closing(opening)]

    left = -1 if before is None else _shared_turns(before, keys[0])
    right = -1 if after is None else _shared_turns(keys[-1], after)
    counted_before = (sequence == 0) & (depth <= left)
    at_end = (stop == n) & (depth <= right)
    is_leaf = ~parentheses[opening + 1]
    # The last sequence may go on in the next shard.
    is_leaf[-1] &= right < lengths[-1]

    def below(values: np.ndarray) -> np.ndarray:
        totals = np.concatenate([[0], np.cumsum(values)])
        return totals[stop] - totals[:n]

    copies = np.zeros(n, dtype=np.int64)
    copies[ends] = sequences["copies"]
    n_convs = below(copies)
    next_sequence = np.append(sequence, len(keys))[stop]
    first_id = _least_in_ranges(sequences["first_id"].to_numpy(), sequence, next_sequence)
    # A node's parent is the last node before it that lies one level higher.
    by_depth = np.sort(depth * n + np.arange(n))
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * n + np.arange(n)) - 1] % n
    new_children = parent[(depth > 0) & ~counted_before]

    names = np.full(n, None, dtype=object)
    for place, key, deepest in ((counted_before, keys[0], left), (at_end, keys[-1], right)):
        if place.any():
            names[place] = np.array(_path_names(key, deepest), dtype=object)[depth[place]]
    hashes = np.full(n, NO_ENDS, dtype=object)
    hashes[ends] = sequences["ends_sha256"]
    is_root = depth == 0
    return pd.DataFrame(
        {
            "shard": shard,
            "shared": names,
            "shared_parent": np.where(is_root, None, names[parent]),
            "conv_id": first_id,
            "depth": depth,
            "parent_conv_id": pd.array(first_id[parent], dtype="Int64"),
            "n_convs": n_convs,
            "n_children": np.bincount(new_children, minlength=n),
            "n_leaves": below(is_leaf),
            "saved_bytes": below((n_convs - ~counted_before) * size),
            "ends_sha256": hashes,
        }
    ).assign(parent_conv_id=lambda nodes: nodes["parent_conv_id"].mask(is_root))


def prefix_trie(sequences: DataFrame, nodes_per_shard: int = SHARD_NODES) -> DataFrame:
    """One row per node of the trie over ``conv_id`` and ``steps``, as ``turn_sequences`` gives them.

    ``conv_id`` is the node's least member and ``parent_conv_id`` its parent's
    (null for the root, at ``depth`` 0). ``n_convs``, ``n_children`` and
    ``n_leaves`` count members, child nodes and the subtree's childless nodes.
    ``saved_bytes`` is what the subtree's texts would save if each node kept its
    text once. ``ends_sha256`` hashes the ids of the members that end here.
    """
    distinct = stored(distinct_sequences(sequences), "conversation-sequences")
    total = distinct.agg(F.sum(F.size("sizes") + 1)).first()[0] or 1
    # Only the keys that bound the shards are sampled to the driver, 100 a shard.
    ranged = distinct.repartitionByRange(math.ceil(total / nodes_per_shard), "key")
    sharded = stored(ranged.withColumn("shard", F.spark_partition_id()), "conversation-shards")
    in_order = W.orderBy("shard")
    bounds = sharded.groupBy("shard").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    bounds = bounds.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))

    def encode(key: tuple, rows: pd.DataFrame, bound: pd.DataFrame) -> pd.DataFrame:
        return shard_nodes(key[0], rows, *bound[["before", "after"]].iloc[0])

    nodes = sharded.groupBy("shard").cogroup(bounds.groupBy("shard")).applyInPandas(encode, NODES)
    nodes = stored(nodes, "conversation-nodes")
    counts = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
    split = nodes.filter("shared is not null")
    merged = split.groupBy("shared", "depth").agg(
        F.min("shard").alias("shard"),
        F.first("shared_parent").alias("shared_parent"),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in counts),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    merged = stored(merged, "shared-nodes")
    # A shared parent's least member is looked up per shard, so that the root's many children don't meet in one task.
    parents = split.select("shard", "shared").join(merged.select("shared", "conv_id"), "shared")
    parents = parents.select("shard", F.col("shared").alias("shared_parent"), F.col("conv_id").alias("parent_conv_id"))
    result = ["conv_id", "depth", "parent_conv_id", *counts, "ends_sha256"]
    own = nodes.filter("shared is null")
    both = own.drop("parent_conv_id").unionByName(merged.select(*(c for c in own.columns if c != "parent_conv_id")))
    found = both.filter("shared_parent is not null").join(parents, ["shard", "shared_parent"]).select(*result)
    roots = merged.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*result)
    return own.filter("shared_parent is null").select(*result).unionByName(found).unionByName(roots)
