"""Joins against small tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a computed lookup table may have and still be sent to
# every task; beyond it the join falls back to a shuffle join, for which
# adaptive execution splits skewed partitions.
DEFAULT_BROADCAST_ROWS = 2_000_000


_HELD: list[DataFrame] = []


def checked_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Materialise a lookup table, count it, and mark it for broadcast only
    when it is within ``max_rows``.

    The table is persisted first so the count and the join read the same
    rows; a lost block is recomputed from its lineage. Writers call
    ``release_lookups`` once their output is committed.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    _HELD.append(small)
    rows = small.count()
    return F.broadcast(small) if rows <= max_rows else small


def release_lookups() -> None:
    """Unpersist the lookup tables materialised so far. A plan that still
    refers to one simply recomputes it, so releasing never changes results."""
    while _HELD:
        _HELD.pop().unpersist()


def bounded_broadcast(small: DataFrame) -> DataFrame:
    """Broadcast a table whose size is bounded by construction, such as the
    24 hours of a day or a fixed code table."""
    return F.broadcast(small)
