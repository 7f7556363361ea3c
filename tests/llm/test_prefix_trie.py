"""The prefix trie against one built from the texts themselves. All chat turns are made up for the tests."""

import hashlib
import random

import pytest

from pricetide.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(turns, rebuilt):
    stored = {}
    for conv, turn, role, text in turns:
        if conv is not None:
            stored.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    stored = {conv: [row[2:] for row in sorted(rows)] for conv, rows in stored.items()}
    paths = {member: tuple(stored.get(base, [])[:head] + stored.get(member, [])[head:]) for member, base, head in rebuilt}
    members = {}
    for member, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(member)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[child] for child in below) or 1
        saved[node] = sum(saved[child] for child in below) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
    return {(min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children.get(node, [])), leaves[node], saved[node],
             hashlib.sha256(",".join(str(m) for m in sorted(found) if len(paths[m]) == len(node)).encode()).hexdigest())
            for node, found in members.items()}


def check(spark, turns, rebuilt):
    stored = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "'clash' as node", "1 as member")
    recipes = spark.createDataFrame(rebuilt, "member long, base long, head long")
    got = prefix_trie.build_trie(stored, recipes)
    assert got.columns == COLUMNS
    rows, expected = [tuple(row) for row in got.collect()], plain_trie(turns, rebuilt)
    assert len(rows) == len(expected) and set(rows) == expected


def test_trie_equals_one_built_from_texts(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHAIN_ROWS", 7)
    rng = random.Random(4)
    turns = [(conv, turn, ("user", "assistant")[turn % 2], f"text é {rng.randrange(3)}" * rng.randrange(3))
             for conv in range(-3, 120) for turn in range(rng.randrange(6))]
    turns += [(500, turn, "user", f"long {turn}") for turn in range(700)]
    turns += [(501, turn, "user", f"long {turn}") for turn in range(400)]
    # Odd rows: no conversation, turn, role or text, a repeated row, two rows of one turn.
    turns += [(None, 1, "user", "lost"), (130, None, "user", "first"), (130, 0, None, "x"), (130, 1, "user", None), (130, 1, "user", None),
              (131, 2, "user", "b"), (131, 2, "user", "a")]
    rng.shuffle(turns)
    ids = sorted({conv for conv, *_ in turns if conv is not None} | {900, 901})
    check(spark, turns, [(c, rng.choice([c - c % 5, 500, None, 777]), rng.choice([0, 1, 2, 5, 300])) for c in ids])


def test_conversations_without_turns_and_none_at_all(spark):
    check(spark, [], [(3, 1, 2), (12, None, 0)])
    check(spark, [(1, 1, "user", "hello")], [])


def test_joined_fingerprints_are_those_of_the_whole():
    prints = prefix_trie.Fingerprints(0)
    values = [5, 7, 2 ** 126, 0, 9]
    whole = lambda part: part and prints.join(whole(part[:-1]), part[-1], 1) or 0
    assert prints.join(whole(values[:2]), whole(values[2:]), 3) == whole(values)


def test_equal_fingerprints_of_unequal_turns_are_found(spark, monkeypatch):
    names = prefix_trie._name
    monkeypatch.setattr(prefix_trie, "_name", lambda attempt: names(attempt).substr(1, 0 if attempt == 0 else 16))
    check(spark, [(1, 1, "user", "one"), (2, 1, "user", "two"), (2, 2, "user", "three")], [(1, 1, 0), (2, 2, 0)])
