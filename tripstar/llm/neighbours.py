"""Each row beside the one that follows it in descending order of id."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _edges_from(edges: list, value: Column, strictly: bool) -> Column:
    """How many of the descending ``edges`` are at least ``value`` (or above it).
    Looks at one edge in every group first, then at that group's."""
    width = isqrt(len(edges)) + 1
    groups = [edges[i : i + width] for i in range(0, len(edges), width)]
    beyond = lambda edge: F.coalesce(edge > value if strictly else edge >= value, F.lit(True))
    whole = F.size(F.filter(F.array(*(F.lit(g[-1]) for g in groups)), beyond))
    rest = F.coalesce(F.get(F.array(*(F.array(*map(F.lit, g)) for g in groups)), whole), F.array())
    return F.least(whole * width, F.lit(len(edges))) + F.size(F.filter(rest, beyond))


def with_following(rows: DataFrame, columns: list[str], id_column: str = "doc_id") -> DataFrame:
    """Add next_<column> for each of the columns: the value in the row with the
    next smaller id; after the last, that of the first.

    Ids are numbers. Null ids come last; rows with equal ids follow each other by
    the hash of the columns. A single row follows itself; an empty table gives no
    rows. Rows are dealt into ranges of about as many rows each, and a range also
    gets a copy of the row that comes after it.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.percentile_approx(id_column, [i / ranges for i in range(1, ranges)] or [1.0], 100 * ranges)
    highest, inner = rows.agg(F.max(id_column), cuts).first()
    edges = sorted({highest, *(inner or ())} - {None}, reverse=True)  # the first id of each range
    if edges:
        place = _edges_from(edges, F.col(id_column), strictly=False) - 1
        first = F.col(id_column).isNotNull() & (_edges_from(edges, F.col(id_column), strictly=True) == place)
        before = F.when(place > 0, place - 1).otherwise(F.lit(len(edges) - 1))
    else:
        place, first, before = F.lit(0), F.lit(True), F.lit(0)
    home = F.struct(place.alias("range"), F.lit(False).alias("copy"))
    homes = F.when(first, F.array(home, F.struct(before.alias("range"), F.lit(True).alias("copy")))).otherwise(F.array(home))
    dealt = rows.select("*", F.explode(homes).alias("_at"))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", F.desc_nulls_last(id_column), F.xxhash64(*columns))
    return dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("not _at.copy").drop("_at")
