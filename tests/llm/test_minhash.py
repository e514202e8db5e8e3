"""Near-duplicate groups against a comparison of all pairs. All texts are made up."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstar.llm import minhash
from tripstar.llm.storage import new_workspace


def texts():
    """A chain of ever more changed texts, a large group of near copies, texts
    that share half their words, exact copies and odd texts."""
    rng = np.random.default_rng(2)
    some = lambda n: [f"w{i}" for i in rng.integers(0, 10**6, n)]
    chain = [some(200)]
    for _ in range(15):
        chain.append([*chain[-1][8:], *some(8)])
    base, found = some(150), []
    for _ in range(60):
        copy = list(base)
        copy[int(rng.integers(150))] = some(1)[0]
        found.append(copy)
    half = [base[:75] + some(75) for _ in range(20)]
    plain = [" ".join(words) for words in chain + found + half]
    return [*plain, plain[3].upper(), plain[3], "", None, " \n", "one two", "One\ttwo", "one", " ".join(some(20_000))]


def groups_by_hand(rows, similarity, words):
    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[k : k + words]) for k in range(len(found) - words + 1)} or ({tuple(found)} if found else set())

    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    named = lambda g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None)
    return Counter((i, len(s), named(g)) for (i, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize(("similarity", "words"), [(0.8, 5), (0.9, 1)])
def test_groups_equal_those_of_all_pairs(spark, similarity, words):
    rows = [*enumerate(texts()), (3, "one two"), (None, texts()[0]), (None, "no other has these words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    clash = docs.select("*", *(F.lit("x").alias(c) for c in ("id", "row", "set", "name", "n_shingles", "component_id")))
    got = minhash.near_duplicates(clash, new_workspace(spark, "test"), similarity, words)
    assert Counter(map(tuple, got.collect())) == groups_by_hand(rows, similarity, words)


def test_no_documents_give_no_groups(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicates(docs, new_workspace(spark, "test")).count() == 0


def test_estimates_are_close(spark):
    rng = np.random.default_rng(4)
    values = rng.integers(-(2**63), 2**63, 3000)
    rows = []
    for shared in (0, 1000, 1600, 2000):
        a, b = np.unique(values[:2000]), np.unique(values[2000 - shared : 4000 - shared])
        rows.append((len(np.intersect1d(a, b)) / len(np.union1d(a, b)), *(minhash.pack_low_bits(minhash.minima(x)).tolist() for x in (a, b))))
    df = spark.createDataFrame(rows, "exact double, a array<long>, b array<long>")
    for exact, guess in df.select("exact", minhash.estimated_similarity(F.col("a"), F.col("b"))).collect():
        assert abs(exact - guess) < 0.17
    assert guess == 1


def test_sketches_rule_out_pairs_but_never_a_link(spark):
    """Near copies of one text, most of them just not alike enough."""
    rng = np.random.default_rng(6)
    base, rows = rng.integers(-(2**63), 2**63, 150), []
    for changed in range(40):
        other = np.unique(np.concatenate([base[changed:], rng.integers(-(2**63), 2**63, changed)]))
        rows.append((len(np.setxor1d(base, other)), *(minhash.odd_sketch(x).tolist() for x in (np.sort(base), other))))
    df = spark.createDataFrame(rows, "exact long, a array<long>, b array<long>")
    found = df.select("exact", minhash.least_difference(F.col("a"), F.col("b"))).collect()
    assert all(exact * 0.8 <= least <= exact for exact, least in found)
