"""Allow and block verdicts for URLs, from rules and from the link graph.

A rule names a host and the start of a path, and holds for the host and its
subdomains. Where no rule fits, the page's host is judged by its neighbours:
trust flows from hosts with allowed pages along their links, and distrust flows
from hosts with blocked pages against the links, to those that link to them.
Both are personalised PageRank over host edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""

#: Share of a host's score that its neighbours give, and steps of the flow
#: between two looks at whether it has settled.
DAMPING, STEPS = 0.85, 4
#: A host is blocked if distrust reaches the first figure and makes up more
#: than the second of all its score.
LEAST_DISTRUST, DISTRUST_SHARE = 0.01, 0.75
#: Scores have settled when no host's can grow by more than this.
SETTLED = LEAST_DISTRUST / 1000


class Rule(NamedTuple):
    """A verdict, ``allow`` or ``block``, for a host, its subdomains and all
    paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for null or without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, else null."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Links between different hosts: source, target and their number."""
    found = pages.select(
        url_host(F.col(url_column)).alias("source"),
        F.explode(F.regexp_extract_all(F.col(html_column), F.lit(_LINK), F.lit(1))).alias("link"),
    )
    links = found.select("source", F.translate("link", UPPER, LOWER).alias("target"))
    return links.where("source != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("n"))


def spread_scores(links: DataFrame, seeds: DataFrame, folder: str) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them.

    ``links``: source, target, n. ``seeds``: host, kind (``trust`` or
    ``distrust``) and weight. Returns host, kind and score. Each step is one
    join on the sending host and one sum by the receiving host, so a host with
    very many links is summed in parts. Scores are written below ``folder``
    every few steps, which keeps plans short.

    Scores start from what the seeds give and only grow, each step adding at
    most ``DAMPING`` times what the step before added to all hosts together. So
    the growth of their sum bounds what any host can still gain, even where many
    long chains of links meet, and steps go on until that is below ``SETTLED``.
    """
    ways = [("trust", "source", "target"), ("distrust", "target", "source")]
    parts = []
    for kind, sender, receiver in ways:
        sent = links.groupBy(F.col(sender).alias("host")).agg(F.sum("n").alias("of"))
        ends = links.select(F.col(sender).alias("host"), F.col(receiver).alias("to"), "n")
        parts.append(ends.join(sent, "host").select("host", F.lit(kind).alias("kind"), "to", (F.col("n") / F.col("of")).alias("share")))
    flows = stored(parts[0].union(parts[1]), f"{folder}/flows")
    restart = seeds.select("host", "kind", ((1 - DAMPING) * F.col("weight")).alias("score"))
    total = lambda scores: scores.agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    scores, before, turn, fading = restart, total(restart), 0, DAMPING**STEPS
    while True:
        for _ in range(STEPS):
            passed = flows.join(scores, ["host", "kind"]).select(F.col("to").alias("host"), "kind", (DAMPING * F.col("share") * F.col("score")).alias("score"))
            scores = restart.union(passed).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        turn += 1
        scores = stored(scores, f"{folder}/scores-{turn}")
        after = total(scores)
        if (after - before) * fading / (1 - fading) < SETTLED:
            return scores
        before = after


def judge_urls(pages: DataFrame, rules: Sequence[Rule], folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Judge every page's URL.

    Returns one row per page: its id, host, path, rule (host and path of the
    rule that decided, else null), verdict (``allow`` or ``block``), and its
    host's trust and distrust. A host's seeds are the shares of its pages that
    rules allow and block. Hosts without a score are allowed. Null URLs have an
    empty host and path and are allowed unless a rule fits them; null pages have
    no links. Repeated rows are each judged. Other columns are ignored.
    """
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    judged = pages.select(id_column, host.alias("host"), path.alias("path")).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0))
    hosts = judged.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = stored(hosts.unpivot("host", ["trust", "distrust"], "kind", "weight").where("weight > 0"), f"{folder}/seeds")
    links = stored(host_links(pages, url_column, html_column), f"{folder}/links")
    score = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    scores = spread_scores(links, seeds, folder).groupBy("host").agg(score("trust"), score("distrust"))
    blocked = (F.col("distrust") >= LEAST_DISTRUST) & (F.col("distrust") > DISTRUST_SHARE * (F.col("trust") + F.col("distrust")))
    return judged.join(scores, "host", "left").select(
        id_column, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
