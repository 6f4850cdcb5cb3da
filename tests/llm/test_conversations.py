"""The prefix tree of conversations against a plain one, odd rows included."""

from __future__ import annotations

import hashlib
import random

import pytest

from fareway.llm import conversation_trie
from fareway.llm.conversation_trie import FatTrie, handle_depth, prefix_tree
from fareway.llm.id_digests import id_digests


def plain_tree(conversations: dict[int, list]) -> dict:
    """Made from the definition: a row for each beginning, by smallest member and depth."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    below = {node: [n for n in members if n[: len(node)] == node] for node in members}
    parents = {n[:-1] for n in members if n}
    found = {}
    for node, own in members.items():
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below[node] if n)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        found[min(own), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(own),
            sum(len(n) == len(node) + 1 for n in below[node]),
            sum(n not in parents for n in below[node]),
            saved,
            hashlib.sha256(ends.encode()).hexdigest() if ends else None,
        )
    return found


def tree_of(spark, conversations: dict[int, list]) -> dict:
    rows = [(c, i, *turn, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    tree = prefix_tree(table.repartition(3), ids=ids)
    found = tree.nodes.join(id_digests(tree.ends, "node", "conv_id"), "node", "left").collect()
    assert len({(r.conv_id, r.depth) for r in found}) == len(found)
    return {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.sha256)
        for r in found
    }


def made_up(count: int, most: int, seed: int) -> dict[int, list]:
    """Made-up conversations over few turns, so that many begin alike."""
    rng = random.Random(seed)
    turns = [("user", "a"), ("user", "bé"), ("tool", "a"), ("", ""), ("us", "era")]
    return {c * 3: rng.choices(turns, [9, 3, 1, 1, 1], k=rng.randint(0, most)) for c in range(count)}


def test_tree_equals_the_plain_one(spark):
    conversations = made_up(150, 12, 1)
    conversations[1000] = conversations[30] * 9  # long
    conversations |= {c: conversations[30] for c in range(2001, 2030)}  # copies
    assert tree_of(spark, conversations) == plain_tree(conversations)


def test_pieces_of_long_conversations_and_small_tries_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "PIECE_TURNS", 4)
    monkeypatch.setattr(conversation_trie, "HELD_TURNS", 5)
    conversations = made_up(60, 14, 2)
    assert tree_of(spark, conversations) == plain_tree(conversations)


def test_odd_conversations(spark):
    kind = "conv_id long, turn long, role string, text string"
    assert prefix_tree(spark.createDataFrame([], kind)).nodes.collect() == []
    rows = [(1, None, None, "x"), (1, 2, "user", None), (2, 5, "", "x"), (2, 5, "user", ""), (None, 1, "user", "x")]
    nodes = prefix_tree(spark.createDataFrame(rows, kind)).nodes.collect()
    assert max(r.n_convs for r in nodes) == 2 and all(r.conv_id is not None for r in nodes)


@pytest.mark.parametrize("seed", range(20))
def test_search_finds_the_lowest_place_on_a_path(seed):
    rng, trie, held = random.Random(seed), FatTrie(), []
    for conv in range(80):
        word = [b"", *(bytes(rng.choices(b"ab", [7, 1], k=rng.randint(0, 40))))]
        path = [str(word[: i + 1]).encode() for i in range(len(word))]
        trie.insert(path, [0] * len(path), conv)
        held.append(path)
    for path in held:
        place = trie.exit_place(path)
        assert trie.depths[place] == len(path) and trie.paths[place][len(path) - 1] == path[-1]
    assert {row[0] for row in trie.expanded()} == {key for path in held for key in path}


def test_handle_is_divided_by_the_highest_power_of_two():
    for above in range(40):
        for below in range(above + 1, 60):
            assert handle_depth(above, below) == max(range(above + 1, below + 1), key=lambda x: x & -x)
