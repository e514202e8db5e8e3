"""The tree of shared beginnings against a plain count of all prefixes. All
conversation turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripstar.llm import prefix_trie
from tripstar.llm.prefix_trie import NO_TURNS, ZFastTrie, prefix_nodes
from tripstar.llm.storage import new_workspace


def conversations():
    rng = random.Random(6)
    said = {}
    for member in range(60):
        shared = said[rng.randrange(member)] if member else []
        said[member] = shared[: rng.randrange(12)] + [(rng.choice(["user", None]), rng.choice(["a b", "c", "", None, "d"])) for _ in range(rng.randrange(1, 6))]
    said |= {60: said[3], 61: said[3], 62: [("user", f"turn {i}") for i in range(700)], 63: [("user", f"turn {i}") for i in range(650)], 64: []}
    return said


def nodes_by_hand(said):
    members, below, ends, leaves, saved = defaultdict(list), defaultdict(set), defaultdict(list), Counter(), Counter()
    for member, turns in sorted(said.items()):
        path = tuple((role or "", text or "") for role, text in turns)
        ends[path].append(member)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(member)
            if depth:
                below[path[: depth - 1]].add(path[:depth])
    for path, of in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in below
            saved[path[:depth]] += (len(of) - 1) * len(path[-1][1].split()) if path else 0
    listed = lambda path: hashlib.sha256(",".join(map(str, ends.get(path, []))).encode()).hexdigest()
    return Counter(
        (of[0], len(path), members[path[:-1]][0] if path else None, len(of), len(below.get(path, ())), leaves[path], saved[path], listed(path))
        for path, of in members.items()
    )


@pytest.mark.parametrize("largest", [200_000, 40])
def test_nodes_equal_those_of_a_plain_count(spark, monkeypatch, largest):
    monkeypatch.setattr(prefix_trie, "LARGEST_TRIE", largest)
    said = conversations()
    rows = [(member, i or None, role, text) for member, turns in said.items() for i, (role, text) in enumerate(turns)] + [(None, 1, "user", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    clash = turns.select("*", *(F.lit("x").alias(c) for c in ("id", "digest", "words", "key", "depth")))
    ids = spark.createDataFrame([(member,) for member in [*said, None, 64]], "conv_id long")
    got = prefix_nodes(clash, new_workspace(spark, "test"), ["turn"], ids)
    assert Counter(map(tuple, got.collect())) == nodes_by_hand(said)


def test_repeated_turns_count_each_time_and_no_turns_give_no_nodes(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a")] * 2 + [(2, 0, "user", "a")], "conv_id long, turn int, role string, text string")
    got = prefix_nodes(turns, new_workspace(spark, "test"), ["turn"]).orderBy("depth").select("conv_id", "depth", "n_convs", "saved_tokens").collect()
    assert [tuple(r) for r in got] == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 0)]
    assert prefix_nodes(turns.limit(0), new_workspace(spark, "test"), ["turn"]).count() == 0


def test_a_trie_finds_every_exit():
    rng = random.Random(1)
    for _ in range(300):
        trie, n = ZFastTrie(), Counter()
        for member in range(rng.randrange(1, 30)):
            turns = "".join(rng.choice("ab") for _ in range(rng.choice([2, 9, 40])))
            path = [turns[: i + 1].encode() for i in range(len(turns))]
            trie.insert(path, [1] * len(path), member, True)
            n.update([NO_TURNS, *path])
        assert {key: of for key, _, _, _, _, of, _ in trie.expanded()} == n
