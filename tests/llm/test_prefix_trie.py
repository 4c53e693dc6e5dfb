"""The trie of conversations against a plain one built in Python."""

import hashlib
import random
from collections import defaultdict

from almanac.llm import prefix_trie
from almanac.llm.jobs import trie_nodes

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(chats):
    """(conv_id, depth) of each node to the other columns, from lists of turns."""
    members = defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def totals(path):
        below = [totals(child) for child in children[path]]
        saved = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        return sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)

    found = {}
    for path, convs in members.items():
        ended = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(path))
        found[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None, len(convs), len(children[path]), *totals(path),
            hashlib.sha256(ended.encode()).hexdigest(),
        )
    return found


def _rows(chats):
    return [(conv, k, *turn) for conv, turns in chats.items() for k, turn in enumerate(turns)]


def _found(spark, rows, ids):
    turns = spark.createDataFrame(rows, TURNS)
    nodes = trie_nodes(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return {(r[0], r[1]): tuple(r[2:]) for r in nodes.collect()}


def test_trie_equals_a_plain_one(spark):
    # Made-up turns: beginnings of all lengths are shared, within blocks and across them.
    rng = random.Random(3)
    chats = {-5: [], 7: []}
    for conv in rng.sample(range(-70_000, 300_000), 150):
        begun = rng.choice(list(chats.values()))
        kept = begun[: rng.randint(0, len(begun))]
        chats[conv] = kept + [(rng.choice("ua"), rng.choice(["", "é", "ab", "a b c"])) for _ in range(rng.choice([0, 0, 1, 3, 20]))]
    rows = _rows(chats)
    rng.shuffle(rows)
    assert _found(spark, rows, chats) == plain_trie(chats)


def test_growing_copies_of_one_conversation(spark):
    whole = [("u", f"turn {k}") for k in range(40)]
    chats = {conv: whole[:conv] for conv in range(1, 41)}
    assert _found(spark, _rows(chats), []) == plain_trie(chats)


def test_odd_turns(spark):
    # Nulls count as empty and come first, equal numbers are ordered by content, and unknown conversations are left out.
    rows = [(1, None, None, None), (1, 5, "u", "b"), (1, 5, "u", "a"), (2, 5, "u", "a"), (2, 5, "u", "b"), (2, None, "", ""), (None, 1, "u", "x")]
    found = _found(spark, rows, [])
    assert [found[1, d][1] for d in range(4)] == [2, 2, 2, 2] and len(found) == 4
    assert _found(spark, [], []) == {}


def test_many_children_of_one_turn(spark):
    chats = {conv: [("u", "hi"), ("a", str(conv))] for conv in range(3000)}
    assert _found(spark, _rows(chats), []) == plain_trie(chats)


def test_digest_of_a_node_whose_ids_span_lists(spark):
    step = 1 << prefix_trie.LIST_BITS
    chats = {conv: [("u", "hi")] for conv in (-step, -1, 3, 20, step, 9 * step)}
    assert _found(spark, _rows(chats), []) == plain_trie(chats)
