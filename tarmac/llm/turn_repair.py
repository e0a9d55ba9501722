"""Repair the turn order of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by user
and assistant turns in pairs. Rows are kept, given another role or deleted, and
empty turns are inserted. Blank rows and rows that repeat an earlier one must
go; keeping a truncated one costs extra. The edits are written as an audit, one
letter each, and of the cheapest audits the least in ASCII order is taken.

Every row and place in the turn order is a node of a graph whose arcs are the
edits. After their costs are known, nodes are ranked by the first letter of
their least audit along cheapest arcs, then by 2, 4, 8 and more letters, each
time from the ranks of two halves. The ranks choose one arc at each node, and
doubled pointers along those give the path.

Null roles and texts count as one space, and a role that starts with none of
the three initials has to be replaced. Rows are ordered by turn, nulls first,
then by role and text. Repeated rows are duplicates. A conversation's rows are
held together by one task; only two letters of each go through the search. An
empty table has no conversations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm.tables import result_frame

KEEP, REROLE, DELETE, INSERT, KEEP_TRUNCATED = 0, 1, 2, 5, 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# What may follow: nothing yet, a system, a user or an assistant turn; places are numbered in this order.
FOLLOWS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
MAY_END = (0, 3)
PLACES = len(FOLLOWS)
# Roles that a row can be given and an inserted turn can have.
GIVEN = "ua"
LEGAL_PAIRS = ("su", "ua", "au")
NEVER = 1 << 40
# Rows times conversations that are searched at a time.
SEARCH_ROWS = 100_000

EDITS = "cost long, audit string, rows array<int>, roles array<string>"


def edit_arcs(initials: np.ndarray, faults: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every possible edit as source node, letter, cost, target node and the new role's initial (0 if unchanged).

    Node ``PLACES * row + place`` stands before a row; each conversation has one more row at its end (``last``).
    """
    rows = np.arange(len(initials))
    may_stay = ~last & ~np.isin(faults, [ord("b"), ord("d")])
    extra = np.where(faults == ord("t"), KEEP_TRUNCATED, 0)
    parts = []

    def add(chosen: np.ndarray, place: int, letter: str, cost: np.ndarray | int, step: int, to: int, role: int) -> None:
        source = rows[chosen] * PLACES + place
        costs = np.broadcast_to(cost, len(rows))[chosen]
        parts.append((source, np.full(len(source), ord(letter)), costs, (rows[chosen] + step) * PLACES + to, np.full(len(source), role)))

    for place, follows in enumerate(FOLLOWS):
        add(~last, place, "D", DELETE, 1, place, 0)
        for initial, to in follows.items():
            add(may_stay & (initials == ord(initial)), place, "K", KEEP + extra, 1, to, 0)
            if initial in GIVEN:
                add(may_stay, place, "R", REROLE + extra, 1, to, ord(initial))
                add(rows >= 0, place, "I", INSERT, 0, to, ord(initial))
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def cheapest(arcs: tuple[np.ndarray, ...], last: np.ndarray) -> np.ndarray:
    """The least cost from each node to an allowed end, for all conversations side by side from their ends."""
    source, _, cost, target, _ = arcs
    best = np.full(len(last) * PLACES, NEVER)
    ends = np.flatnonzero(last)
    best[(ends[:, None] * PLACES + np.array(MAY_END)).ravel()] = 0
    to_end = ends[np.searchsorted(ends, np.arange(len(last)))] - np.arange(len(last))
    inserts = source // PLACES == target // PLACES
    # Edits of rows first, then insertions, which can follow each other through all places.
    order = np.lexsort((inserts, to_end[source // PLACES]))
    group = 2 * to_end[source // PLACES][order] + inserts[order]
    bounds = np.searchsorted(group, np.arange(group[-1] + 2))
    for step, (start, stop) in enumerate(zip(bounds, bounds[1:])):
        part = order[start:stop]
        for _ in range(PLACES if step % 2 else 1):
            np.minimum.at(best, source[part], best[target[part]] + cost[part])
    return best


def _dense(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks of pairs of ranks, from 0; equal pairs share one."""
    return np.unique(first * (second.max(initial=0) + 1) + second, return_inverse=True)[1]


def audit_ranks(source: np.ndarray, letter: np.ndarray, target: np.ndarray, nodes: int) -> np.ndarray:
    """Rank of every node by its least audit along the given arcs; a node without arcs is at its end."""
    is_end = np.ones(nodes, dtype=bool)
    is_end[source] = False
    ends = np.flatnonzero(is_end)

    def least(at: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.full(nodes, NEVER)
        np.minimum.at(result, at, values)
        return result

    # Each node with those that the letters of its least audit so far can lead to. An end stays where it is.
    at, to = np.concatenate([source, ends]), np.concatenate([target, ends])
    letters = np.concatenate([letter, np.zeros(len(ends), dtype=letter.dtype)])
    first = least(at, letters)
    chosen = letters == first[at]
    at, to = at[chosen], to[chosen]
    rank = _dense(np.zeros(nodes, dtype=np.int64), first)
    while not is_end[to].all():
        order = np.argsort(at, kind="stable")
        at, to = at[order], to[order]
        starts, sizes = np.searchsorted(at, np.arange(nodes)), np.bincount(at, minlength=nodes)
        second = least(at, rank[to])
        chosen = rank[to] == second[at]
        # Going on from each chosen node by its own pairs doubles the length.
        copies = sizes[to[chosen]]
        within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        pairs = np.unique(np.repeat(at[chosen], copies) * nodes + to[np.repeat(starts[to[chosen]], copies) + within])
        at, to = pairs // nodes, pairs % nodes
        rank = _dense(rank, second)
    return rank


def repair_group(initials: list[str], faults: list[str]) -> list[tuple]:
    """Cost, audit, kept rows (from 0, -1 if inserted) and new roles (None if unchanged) of some conversations."""
    sizes = np.array([len(rows) + 1 for rows in initials])
    joined = (np.frombuffer("".join(f"{row}." for row in rows).encode(), dtype=np.uint8) for rows in (initials, faults))
    last = np.zeros(sizes.sum(), dtype=bool)
    last[np.cumsum(sizes) - 1] = True
    arcs = edit_arcs(*joined, last)
    best = cheapest(arcs, last)
    source, letter, cost, target, role = arcs
    good = best[source] == cost + best[target]
    source, letter, target, role = source[good], letter[good], target[good], role[good]
    rank = audit_ranks(source, letter, target, len(best))

    # One arc for each node, by its letter and then by the rank of what follows.
    order = np.lexsort((rank[target], letter, source))
    leaving, first = np.unique(source[order], return_index=True)
    arc = np.full(len(best), -1)
    arc[leaving] = order[first]
    jump = np.arange(len(best))
    jump[leaving] = target[arc[leaving]]
    starts = np.cumsum(sizes) - sizes
    path = starts[:, None] * PLACES
    while (arc[path[:, -1]] >= 0).any():
        path = np.hstack([path, jump[path]])
        jump = jump[jump]

    results = []
    for start, nodes in zip(starts, path, strict=True):
        edits = arc[nodes]
        edits = edits[edits >= 0]
        audit = letter[edits].astype(np.uint8).tobytes().decode()
        left = edits[letter[edits] != ord("D")]
        rows = np.where(letter[left] == ord("I"), -1, source[left] // PLACES - start)
        results.append((int(best[start * PLACES]), audit, rows.tolist(), [ROLES.get(chr(r)) for r in role[left]]))
    return results


def _repair_batches(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for initials, faults in batches:
        sizes = initials.str.len().to_numpy()
        results: list[tuple] = [()] * len(sizes)
        # Conversations of like length go together, as each takes as much room as the longest.
        order, start = np.argsort(-sizes, kind="stable"), 0
        while start < len(order):
            part = order[start : start + max(1, SEARCH_ROWS // (sizes[order[start]] + 1))]
            for place, result in zip(part, repair_group(*(list(column.iloc[part]) for column in (initials, faults))), strict=True):
                results[place] = result
            start += len(part)
        yield result_frame(results, EDITS)


def with_faults(turns: DataFrame) -> DataFrame:
    """Each turn with its ``fault``: b for blank, d for a duplicate, t for truncated, else a dash.

    ``copy`` counts the rows of a conversation with the same role and text so far.
    """
    role, text = F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    rows = turns.select("conv_id", "turn", role, text).repartition("conv_id")
    same = W.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ending = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(ending == "", "b").when(F.col("copy") > 1, "d").when(~ending.isin(*".!?"), "t").otherwise("-")
    return rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)


def repaired(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``conv_id``, ``turn``, ``role`` and ``text``: what was wrong, and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the faulty rows, and ``illegal`` neighbours whose roles can't
    follow each other. ``cost`` and ``audit`` describe the edits, and
    ``turns`` holds role and text of the repaired conversation.
    """
    row = F.struct("turn", "role", "text", "copy", "fault")
    rows = with_faults(turns).groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    number = F.filter(F.array_distinct("rows.turn"), lambda turn: turn.isNotNull())
    numbers = F.array_max(number) - F.array_min(number) + 1 - F.size(number)
    initials = F.transform("rows.role", lambda role: F.left(role, F.lit(1)))
    pairs = F.zip_with(initials, F.slice(initials, F.lit(2), F.size(initials)), lambda a, b: F.concat(a, b))
    known = F.transform(initials, lambda i: F.when(i.isin(*ROLES), i).otherwise("?"))

    def count(fault: str) -> Column:
        return F.size(F.filter("rows.fault", lambda f: f == fault)).cast("long")

    edits = F.pandas_udf(_repair_batches, EDITS).asNondeterministic()
    found = rows.select(
        "conv_id",
        "rows",
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
        count("b").alias("blank"),
        count("d").alias("duplicate"),
        count("t").alias("truncated"),
        F.size(F.filter(pairs, lambda pair: ~pair.isin(*LEGAL_PAIRS))).cast("long").alias("illegal"),
        edits(F.array_join(known, ""), F.array_join("rows.fault", "")).alias("edits"),
    )

    def turn(place: Column, role: Column) -> Column:
        old = F.get("rows", place)
        return F.struct(F.coalesce(role, old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    turns = F.zip_with("edits.rows", "edits.roles", turn).alias("turns")
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "edits.cost", "edits.audit", turns)
