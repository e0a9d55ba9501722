"""The prefix trie against a plain dictionary of prefixes, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tarmac.llm import prefix_trie as pt

TURNS = "conv_id long, turn long, role string, text string, digest string"


def plain_trie(turns):
    """The same result from every prefix of every conversation."""
    convs = defaultdict(list)
    for conv_id, turn, role, text, _ in turns:
        convs[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((role, text) for _, _, role, text in sorted(rows)) for c, rows in convs.items()}
    members = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        ends = ",".join(map(str, sorted(i for i in ids if paths[i] == node)))
        children = [o for o in below if len(o) == len(node) + 1]
        leaves = [o for o in below if not any(x[: len(o)] == o and len(x) > len(o) for x in below)]
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


def found(sequences, **options):
    return sorted((tuple(row) for row in pt.prefix_trie(sequences, **options).collect()), key=str)


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(5)
    rows = []
    for conv_id in range(70):
        for turn in range(rng.choice([1, 2, 3, 6])):
            rows.append((conv_id, turn, rng.choice(["user", "assistant"]), rng.choice(["", "hé", "yes, please"]), "clash"))
    rows += [(900, None, None, None, None), (900, 0, "user", "hé", None), (900, 0, "user", "hé", None)]
    rows += [(901 + i, t, "user", f"turn {t}", None) for i in range(3) for t in range(100 - i)]
    return rows


@pytest.mark.parametrize("nodes_per_shard", [4, 60, 250_000])
def test_trie_equals_a_dictionary_of_prefixes(spark, turns, nodes_per_shard):
    sequences = pt.turn_sequences(spark.createDataFrame(turns, TURNS))
    assert found(sequences, nodes_per_shard=nodes_per_shard) == plain_trie(turns)


def test_ids_of_many_copies_are_hashed_in_order(spark, monkeypatch):
    monkeypatch.setattr(pt, "ID_RUN", 7)
    turns = [(conv_id, 0, "user", "hello", None) for conv_id in range(0, 400, 3)]
    assert found(pt.turn_sequences(spark.createDataFrame(turns, TURNS))) == plain_trie(turns)


def test_empty_table_and_conversations_without_turns(spark):
    none = pt.turn_sequences(spark.createDataFrame([], TURNS))
    assert found(none) == []
    bare = spark.createDataFrame([(4, []), (2, [])], none.schema)
    assert found(bare) == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]


def test_closing_parentheses():
    rng = random.Random(1)
    opens, depth = [], 0
    while len(opens) < 3000 or depth:
        opening = depth == 0 or (len(opens) < 3000 and rng.random() < 0.52)
        opens.append(opening)
        depth += 1 if opening else -1
    stack, partner = [], {}
    for place, opening in enumerate(opens):
        if opening:
            stack.append(place)
        else:
            partner[stack.pop()] = place
    places = np.array(sorted(partner))
    assert pt.Parentheses(np.array(opens)).closing(places).tolist() == [partner[p] for p in places]
