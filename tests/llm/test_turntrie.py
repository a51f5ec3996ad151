"""Prefix tries of edited conversations against a trie built turn by turn."""

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from studyflow.llm import turntrie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def trie_by_hand(rows, base=lambda c: c, shared=lambda c: 0):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    edited = {c: own.get(base(c), [])[:shared(c)] + ts[shared(c):] for c, ts in own.items()}
    members = defaultdict(list)
    for c, ts in edited.items():
        for d in range(len(ts) + 1):
            members[tuple(ts[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(edited[c]) == len(node)).encode()).hexdigest())
        for node, m in members.items())


def made_up_conversations():
    """Made-up chat turns: few different ones, so that many conversations begin alike."""
    rng = random.Random(5)
    rows = []
    for conv in [*range(0, 60), *range(63, 66), 103]:
        for turn in range(rng.choice([1, 2, 3, 5, 9, 14])):
            rows.append((conv, turn if turn else rng.choice([0, None]), rng.choice(["user", None]), rng.choice(["ä", "no", "", None]), "x"))
    return rows


def found(trie):
    return sorted(tuple(r) for r in trie.collect())


def test_edited_conversations(spark):
    rows = made_up_conversations()
    conv = F.col("conv_id")
    trie = turntrie.prefix_trie(
        spark.createDataFrame(rows, SCHEMA).repartition(3), conv - conv % 5, F.crc32(conv.cast("string").cast("binary")) % 9)
    assert found(trie) == trie_by_hand(rows, lambda c: c - c % 5, lambda c: zlib.crc32(str(c).encode()) % 9)


def test_one_long_conversation_and_nested_ones(spark, monkeypatch):
    monkeypatch.setattr(turntrie, "PATH_BLOCK", 64)
    rows = [(7, i, "user", f"t{i % 50}", None) for i in range(3000)]
    rows += [(c, i, "user", f"t{i}", None) for c in range(20, 32) for i in range(c - 19)]
    rows += [(c, 0, "user", "t0", None) for c in range(40, 140)]
    assert found(turntrie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == trie_by_hand(rows)


def test_other_multipliers_after_a_collision(spark, monkeypatch):
    """With a multiplier of 1 the order of turns doesn't count."""
    draw, attempts = turntrie.multipliers, []

    def weak_at_first(attempt):
        attempts.append(attempt)
        return draw(attempt) if attempt else (1, 1, 1, 1)

    monkeypatch.setattr(turntrie, "multipliers", weak_at_first)
    rows = [(1, 0, "user", "a", None), (1, 1, "user", "b", None), (2, 0, "user", "b", None), (2, 1, "user", "a", None)]
    assert found(turntrie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == trie_by_hand(rows)
    assert attempts == [0, 1]


def test_rows_without_conversation_and_empty_table(spark):
    rows = [(None, 0, "user", "a", None), (3, 0, "user", "a", None), (3, 0, "user", "a", None)]
    assert found(turntrie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == trie_by_hand(rows[1:])
    assert found(turntrie.prefix_trie(spark.createDataFrame(rows[:1], SCHEMA))) == []
