"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects texts in which a share (of symbols, capitals, repeats ...) is
above a cutoff. The cutoffs are not set by hand: they are tightened one by one,
for as long as an exact binomial test on labelled documents still shows that all
rules together reject few good ones. Every stratum, such as a language, is tested
on its own if it has enough good documents, the others as one pool, and the error
level is shared out between all tests.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = "#*$%&|<>"
WINDOW = 8
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters", "n_capitals", "n_letters", "n_lines")

#: The shares that rules look at, as numerator and denominator, and the cutoffs
#: tried, from the most lenient to the strictest.
RULES = {"symbols": ("n_symbols", "n_words"), "capitals": ("n_capitals", "n_letters"), "stutters": ("n_stutters", "n_words"), "repeated_lines": ("n_dup_lines", "n_lines")}
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1)

#: At most this share of good documents is falsely rejected by all rules
#: together, in every stratum, but for the given chance of error.
FALSE_REJECTIONS, ERROR = 0.02, 0.05


def measure(text: str | None) -> tuple[int, ...]:
    """The figures named in ``FEATURES``; all 0 for a null text.

    Words are runs without ASCII white space. Repeated words lie in a window of
    eight words that the text has twice or more; stutters are words equal to the
    one before; capitals and letters count A-Z and a-z only.
    """
    if not text:
        return (0,) * len(FEATURES)
    raw = text.encode()
    words = raw.split()
    n = len(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    repeated = 0
    if n >= WINDOW:
        last = n - WINDOW + 1
        windows = np.zeros(last, np.uint64)
        for k in range(WINDOW):
            windows = (windows ^ codes[k : k + last]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
            windows ^= windows >> np.uint64(29)
        order = np.argsort(windows)
        ranked = windows[order]
        same = np.zeros(last + 1, bool)
        same[1:-1] = ranked[1:] == ranked[:-1]
        again = order[same[1:] | same[:-1]]
        if len(again):
            edges = np.zeros(n + 1, np.int64)
            np.add.at(edges, again, 1)
            np.add.at(edges, again + WINDOW, -1)
            repeated = int((np.cumsum(edges) > 0).sum())
    letters = np.frombuffer(raw, np.uint8)
    capitals = int(((letters >= 65) & (letters <= 90)).sum())
    small = int(((letters >= 97) & (letters <= 122)).sum())
    white = sum(map(text.count, "\t\n\x0b\x0c\r "))
    return (
        n, len(text) - white, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
        int((codes[1:] == codes[:-1]).sum()), capitals, capitals + small, len(lines),
    )


@F.arrow_udf(T.StructType([T.StructField(f, T.LongType()) for f in FEATURES]))
def measured(texts: pa.Array) -> pa.Array:
    """``measure`` for a column of texts."""
    columns = zip(*map(measure, texts.to_pylist())) if len(texts) else [()] * len(FEATURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], FEATURES)


def base_failed(f: Column) -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated windows."""
    return (f["n_words"] < 20) | (100 * f["n_repeat_words"] > 30 * f["n_words"])


def _share(f: Column, rule: str) -> Column:
    part, whole = RULES[rule]
    return F.when(f[whole] > 0, f[part] / f[whole]).otherwise(0.0)


class Cutoff(NamedTuple):
    """Texts of the stratum with a larger share are rejected by the rule. With
    ``besides``, the cutoff holds for all strata but those."""

    stratum: str | None
    rule: str
    above: float
    besides: tuple[str | None, ...] | None = None


def binomial_tail(most: int, n: int, p: float) -> float:
    """The chance of at most ``most`` hits in ``n`` trials."""
    if most >= n:
        return 1.0
    terms = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p) for k in _last_terms(most, n, p)]
    top = max(terms)
    return min(1.0, math.exp(top) * math.fsum(math.exp(t - top) for t in terms))


def _last_terms(most: int, n: int, p: float) -> range:
    # Terms far below the mean add nothing that a double can hold.
    return range(max(0, int(min(most, n * p) - 40 * math.sqrt(n * p + 1) - 40)), most + 1)


def _tightening_order(bad: np.ndarray, n: np.ndarray) -> list[int]:
    """The rule to tighten by one cutoff at each turn.

    ``bad``: for each rule, the number of its cutoffs at which documents are
    first rejected; ``n``: how many documents. Cutoffs that reject the most bad
    documents for the turns they take come first, and those that reject no more
    of them last, all rules in step.
    """
    at, order = [0] * len(RULES), []
    while min(at) < len(CUTOFFS):
        left = (bad > at).all(axis=1)
        steps = [(to, r) for to in range(1, len(CUTOFFS) + 1) for r in range(len(RULES)) if to > at[r]]
        to, r = max(steps, key=lambda step: n[left & (bad[:, step[1]] <= step[0])].sum() / (step[0] - at[step[1]]))  # of equals the most lenient
        order += [r] * (to - at[r])
        at[r] = to
    return order


def _safe_turns(turns: np.ndarray, n: np.ndarray, level: float) -> int:
    """How many turns can be shown safe, one after the other. ``turns``: when
    good documents are first rejected; ``n``: how many documents."""
    hits = np.bincount(turns, n, len(RULES) * len(CUTOFFS) + 1)[:-1].cumsum()
    unsafe = (i for i, h in enumerate(hits) if binomial_tail(int(h), int(n.sum()), FALSE_REJECTIONS) > level)
    return next(unsafe, len(hits))


def fit_cutoffs(labelled: DataFrame, features: str = "features", stratum: str = "stratum", good: str = "good", pool: bool = False) -> list[Cutoff]:
    """The strictest safe cutoffs of all rules in each stratum.

    ``labelled``: a struct of features, a stratum and whether the document is
    good; null labels are left out, documents that fail the base rules too. The
    null hypothesis is that all rules together reject more than
    ``FALSE_REJECTIONS`` of the good documents. The cutoffs are tightened in one
    order, which depends on the bad documents only, and the first turn that can't
    be shown safe ends it, so each stratum spends its error level once; it is
    ``ERROR`` over the number of strata.

    A stratum with too few good documents to show anything gets no cutoff of its
    own. With ``pool``, all such strata, and those without labels, share cutoffs
    tested on the good documents of all strata together. Their guarantee holds
    for that pool, not for each stratum in it.

    Only counts by stratum and by each rule's first rejecting cutoff reach the
    driver.
    """
    f = F.col(features)
    firsts = [sum(((_share(f, rule) <= cut).cast("int") for cut in CUTOFFS), F.lit(1)).alias(rule) for rule in RULES]
    judged = labelled.where(F.col(good).isNotNull() & ~base_failed(f)).select(F.col(stratum).alias("stratum"), F.col(good).alias("good"), *firsts)
    rows = judged.groupBy("stratum", "good", *RULES).agg(F.count("*").alias("n")).collect()
    first, n = np.array([[r[rule] for rule in RULES] for r in rows], int).reshape(-1, len(RULES)), np.array([r["n"] for r in rows], int)
    is_good = np.array([r["good"] for r in rows], bool)
    order = _tightening_order(first[~is_good], n[~is_good])
    turn_of = np.array([[*(i for i, r in enumerate(order) if r == rule), len(order)] for rule in range(len(RULES))])
    turns = turn_of[np.arange(len(RULES)), first - 1].min(axis=1)

    strata = {r["stratum"] for r in rows if r["good"]}
    level = ERROR / max(1, len(strata))
    safe, few = {}, False
    for name in strata:
        own = is_good & np.array([r["stratum"] == name for r in rows])
        if binomial_tail(0, int(n[own].sum()), FALSE_REJECTIONS) <= level:
            safe[name] = _safe_turns(turns[own], n[own], level)
        else:
            few = True
    found = [Cutoff(name, *cutoff) for name, last in safe.items() for cutoff in _cutoffs_after(order[:last])]
    if pool and strata:
        # What is safe in every stratum is safe in the pool, without a test more.
        last = _safe_turns(turns[is_good], n[is_good], level) if few else min(safe.values())
        found += [Cutoff(None, *cutoff, tuple(safe)) for cutoff in _cutoffs_after(order[:last])]
    return found


def _cutoffs_after(order: list[int]) -> list[tuple[str, float]]:
    return [(rule, CUTOFFS[order.count(r) - 1]) for r, rule in enumerate(RULES) if r in order]


def rejected(f: Column, stratum: Column, cutoffs: list[Cutoff]) -> Column:
    """Whether the base rules or a stratum's cutoffs reject a text."""
    failed = base_failed(f)
    for c in cutoffs:
        if c.besides is None:
            concerned = stratum.eqNullSafe(F.lit(c.stratum))
        else:
            concerned = ~reduce(or_, (stratum.eqNullSafe(F.lit(s)) for s in c.besides), F.lit(False))
        failed = failed | (concerned & (_share(f, c.rule) > c.above))
    return failed


def labelled_features(features: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality") -> DataFrame:
    """Features of the labelled documents. A document with several labels is
    good if all of them say so."""
    marks = labels.where(F.col(label_column).isNotNull()).groupBy(id_column).agg((F.min(label_column) > 0).alias("good"))
    return features.join(marks, id_column)
