"""The conversation trie against a brute-force one, over made-up chats with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from claimsight.llm import prefix_trie
from claimsight.llm.double_array import DoubleArray

DICE = random.Random(3)


def expected_nodes(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in own:
        h = zlib.crc32(str(c).encode()) % 4
        path = tuple(own.get(c - c % 20, [])[:h] + own[c][h:])
        ends[path].append(c)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in children[node])
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p], digest(ends[p]))
                  for p, m in members.items())


def made_up_chats():
    rows = [(None, 0, "user", "no id"), (45, None, None, None), (45, 3, "user", "  \n"), (46, None, "user", "lost turn"), (9000, 0, "user", "alone")]
    for conv in range(160):
        # Every third chat is the same, many share a long beginning, some have a single turn.
        n = 1 if conv % 7 == 0 else DICE.randrange(2, 14)
        same = [(t, "user" if t % 2 == 0 else "assistant", f"words  of turn {t}") for t in range(14)]
        if conv % 3:
            same[n - 1:] = [(t, "user", f"turn {t} of {DICE.randrange(3)}") for t in range(n - 1, n)]
        rows += [(conv + 100, *turn) for turn in same]
    return rows


@pytest.mark.parametrize("shard_turns", [500_000, 60, 5])
def test_trie_equals_brute_force_however_it_is_split(spark, shard_turns):
    rows = made_up_chats()
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, depth int")
    got = sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie.prefix_nodes(table, shard_turns).collect())
    assert got == expected_nodes(rows)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_ids_of_a_path_are_hashed_in_ascending_order(spark):
    ids = [*range(5, 4000, 3), -7, 10**12]
    members = spark.createDataFrame([("a", i) for i in ids] + [("b", 1)], "path_id string, conv_id long")
    got = dict(map(tuple, prefix_trie.id_digests(members).collect()))
    assert got["a"] == hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    assert got["b"] == hashlib.sha256(b"1").hexdigest()


def test_double_array_holds_exactly_its_sequences():
    sequences = [[DICE.randrange(6) * DICE.randrange(9) for _ in range(DICE.randrange(7))] for _ in range(500)]
    flat = np.array([n for s in sequences for n in s], np.int64)
    trie = DoubleArray(flat, np.array([len(s) for s in sequences]))
    slots = {}
    for depth, which, at in trie.walk():
        for i, slot in zip(which.tolist(), at.tolist()):
            assert slots.setdefault(slot, sequences[i][:depth]) == sequences[i][:depth]
    assert len(slots) == len({tuple(s[:d]) for s in sequences for d in range(1, len(s) + 1)})
    assert (trie.check >= 0).sum() == len(slots) + 1
