"""Periodic runs against a search over all periods. All texts are made up."""

import random

import pytest

from tripstar.llm.repetitions import collapse, find_runs, periodic_runs
from tripstar.llm.storage import new_workspace


def runs_by_hand(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [i >= period and words[i] == words[i - period] for i in range(len(words))] + [False]
        for start in [i for i, s in enumerate(same) if s and not same[i - 1]]:
            end = same.index(False, start)
            stretch = words[start - period : end]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(6, 4 * period) and not smaller:
                found.append((start - period, len(stretch), period))
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(4))
def test_all_runs_are_found(seed):
    rng = random.Random(seed)
    for _ in range(300):
        pick = lambda n: [rng.choice("abcd"[: rng.choice([1, 2, 3, 4])]) for _ in range(n)]
        words = pick(rng.randrange(30)) + pick(rng.randrange(1, 9)) * rng.randrange(1, 9) + (["a"] * rng.randrange(30) + ["b"]) * rng.randrange(6)
        assert find_runs(words) == runs_by_hand(words)


def test_one_word_over_and_over_takes_no_longer_than_others():
    assert find_runs(["a"] * 200_000) == [(0, 200_000, 1)]
    assert find_runs((["a"] * 30_000 + ["b"]) * 5)[1] == (0, 150_005, 30_001)


def test_runs_of_odd_texts(spark):
    new_workspace(spark, "test")
    long = " ".join(f"w{i % 5000}" for i in range(25_000))
    rows = [(1, None), (2, ""), (3, " \n"), (None, "x y " * 4), (5, "A\ta\nA a A a A a b"), (5, "A\ta\nA a A a A a b"), (6, long)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, runs string, collapsed string")
    got = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()), key=str)
    five = (5, [(0, 8, 2)], "A a b")
    want = [(1, [], ""), (2, [], ""), (3, [], ""), (None, [(0, 8, 2)], "x y"), five, five, (6, [(0, 25_000, 5000)], " ".join(long.split()[:5000]))]
    assert got == sorted(want, key=str)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_overlapping_runs_drop_words_of_each_other():
    words = list("aaaaaab" * 4)
    runs = find_runs(words)
    assert (0, 28, 7) in runs and "".join(collapse(words, runs)) == "ab"
