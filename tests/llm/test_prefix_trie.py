import hashlib
import random

import pytest

from tidewater.llm import prefix_trie
from tidewater.llm.prefix_trie import conversation_trie


def brute(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every opening with its members, by definition."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(node))))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves),
                  saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture
def conversations():
    chance = random.Random(5)  # made-up turns, few enough that openings are shared
    turns = [("user", "hello there"), ("assistant", "hi"), ("user", ""), ("", "a b  c\n"), ("user:", "x")]
    found = {c: [chance.choice(turns) for _ in range(chance.randrange(5))] for c in range(200)}
    found |= {c: [turns[0], turns[1]] for c in range(200, 400)}  # many copies
    found[400] = [turns[0], turns[1]] * 40  # one very long
    return found


def test_equals_the_definition(spark, conversations):
    rows = [(c, t, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation"))
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumnRenamed("x", "key")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(spark, turns, ids).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute(conversations)


@pytest.mark.parametrize("held, stretches", [(3, 1), (3, 7), (1000, 2), (1000, 60)])
def test_stretches_and_pieces_do_not_change_the_nodes(conversations, monkeypatch, held, stretches):
    monkeypatch.setattr(prefix_trie, "HELD_ENDS", held)
    key = {turn: hashlib.md5(repr(turn).encode()).digest() for turns in conversations.values() for turn in turns}
    order = sorted((([key[t] for t in turns], -c, [len(t[1].split()) for t in turns]) for c, turns in conversations.items()),
                   reverse=True)
    order = [(-c, path, words) for path, c, words in order]
    size = -(-len(order) // stretches)
    rows = [row for at in range(0, len(order), size) for row in prefix_trie.peel(iter(order[at:at + size]))]
    pieces = sorted((r for r in rows if not r[-1]), key=lambda r: -1 if r[9] is None else r[9])
    nodes = [r for r in rows if r[-1]] + list(prefix_trie.join_pieces(iter(pieces)))
    parents = {r[0]: r[4] for r in nodes}
    assert len(nodes) == len(parents)
    assert {(r[4], r[2], parents.get(r[1]), *r[5:9], r[10]) for r in nodes} == brute(conversations)


def test_no_conversations_no_nodes_and_null_turns_first(spark):
    kind = "conv_id long, turn int, role string, text string, depth int, parent string, n_convs int"
    assert conversation_trie(spark, spark.createDataFrame([], kind)).count() == 0
    rows = [(1, None, "user", "first", 0, "", 0), (1, 0, "user", "second", 0, "", 0), (2, 5, "user", "first", 0, "", 0)]
    found = conversation_trie(spark, spark.createDataFrame(rows, kind)).collect()
    assert {(r.conv_id, r.depth, r.n_convs) for r in found} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
