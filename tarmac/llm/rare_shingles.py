"""Exact candidate search for similar sets through their rarest members.

Each set's members are put in one order for all sets, rarest first. Two sets at
the wanted similarity then share a member among the first of both (prefix
filter), and the places of the first one shared bound how much they can have in
common (positional filter). Text that very many documents have, such as a page
template, comes last in the order and so proposes nothing.

Any common order gives the same links, so frequencies may be coarse: members
are counted by hash slot, in a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

SLOTS = 1 << 20


def slot_counts(sets: DataFrame) -> np.ndarray:
    """How many set members fall into each of the ``SLOTS`` hash slots."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for members in batch["shingles"]:
                np.add.at(held, np.asarray(members, dtype=np.int64) % SLOTS, 1)
        slots = np.flatnonzero(held)
        yield pd.DataFrame({"slot": slots, "n": held[slots]})

    partial = sets.select("shingles").mapInPandas(count, "slot long, n long")
    found = partial.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, dtype=np.float32)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest(counts: np.ndarray, percent: int) -> Column:
    """Struct of the first ``members`` of each set in order of rarity, and their ``places``.

    Members that no other set has are left out, where the counts show it.
    """

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for members in batch:
                members = np.asarray(members, dtype=np.int64)
                frequency = counts[members % SLOTS]
                order = np.lexsort((members, frequency))[: len(members) - (percent * len(members) + 99) // 100 + 1]
                places = np.flatnonzero(frequency[order] > 1)
                rows.append((members[order[places]], places))
            yield pd.DataFrame(rows, columns=["members", "places"])

    return F.pandas_udf(compute, "members array<long>, places array<long>").asNondeterministic()("shingles")


def possible_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of different components that may reach a Jaccard similarity of ``percent``; none is missed.

    ``sets`` has ``doc_id``, ``component`` and ``shingles``, an array of distinct longs.
    """
    first = sets.select("doc_id", "component", F.size("shingles").alias("n"), rarest(slot_counts(sets), percent).alias("r"))
    first = first.select("doc_id", "component", "n", F.inline(F.arrays_zip("r.members", "r.places")).alias("member", "place"))
    first = stored(first, "rare-members")

    # As most holders of a member can lie in one component, pairs within the largest one are never formed.
    sizes = first.groupBy("member", "component").agg(F.count("*").alias("held"))
    largest = F.max(F.struct("held", "component"))["component"].alias("main")
    shared = sizes.groupBy("member").agg(largest, F.count("*").alias("parts")).filter("parts > 1").drop("parts")
    first = stored(first.join(shared, "member").withColumn("in_main", F.expr("component = main")).drop("main"), "shared-members")

    # The smaller set of a pair shares a member among even fewer of its first ones.
    smaller = first.filter((100 + percent) * (F.col("n") - F.col("place")) >= 2 * percent * F.col("n")).alias("l")
    meets = F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    larger = first.withColumn("meets_main", F.explode(meets)).alias("r")
    same = (F.col("l.member") == F.col("r.member")) & (F.col("l.in_main") == F.col("r.meets_main"))
    ordered = F.struct("l.n", "l.doc_id") < F.struct("r.n", "r.doc_id")
    common = F.least(F.expr("l.n - l.place"), F.expr("r.n - r.place"))
    enough = (100 + percent) * common >= percent * (F.col("l.n") + F.col("r.n"))
    pairs = smaller.join(larger, same & ordered & enough & (F.col("l.component") != F.col("r.component")))
    return pairs.select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b")).distinct()
