"""DuckDB SQL that states independently what each job returns.

The cleaning statement reads ``raw_feed``: the typed trip files by default,
the parsed text export (``text_feed.sql``) when a job file starts with
``-- feed: text``, or both feeds together with ``-- feed: both``.

Each file in ``sql/`` is named after the job it describes and reads the raw
tables under their own names. Two shared files hold common steps as common
table expressions: ``silver_trips.sql`` (bronze, typed rows, stage and rule
flags, fare bounds and silver rows, written in SQL from the rules) and
``star_tables.sql`` (dimension keys and the numbered fact). A job file that
names one of their tables gets the fragment prepended.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
TRIP_FEED = "raw_feed AS (SELECT *, CAST(NULL AS VARCHAR) AS ehailFee FROM trip_records)"
FEEDS = {
    "trips": [TRIP_FEED],
    "text": ["TEXT", "raw_feed AS (SELECT * FROM text_feed)"],
    "both": ["TEXT", TRIP_FEED.replace("FROM trip_records)", "FROM trip_records UNION ALL BY NAME SELECT * FROM text_feed)")],
}
FRAGMENTS = {
    "silver_trips": {"bronze", "typed", "staged", "bounds", "verdict", "judged", "silver"},
    "star_tables": {"d_date", "d_time", "d_rate", "d_pay", "fact", "silver_ordered"},
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _ctes(text: str) -> str:
    """The CTE list of a fragment, without its leading WITH."""
    assert text.upper().startswith("WITH ")
    return text[5:]


def oracle_query(name: str) -> str:
    """The full statement for one job, with the shared fragments it uses."""
    body = _read(name)
    feed = "trips"
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- feed:"):
        feed = first.split(":", 1)[1].strip()
        body = "\n".join(body.splitlines()[1:]).strip()
    words = set(re.findall(r"[A-Za-z_]+", body))
    needed = []
    if words & (FRAGMENTS["silver_trips"] | FRAGMENTS["star_tables"]):
        for part in FEEDS[feed]:
            needed.append(_ctes(_read("text_feed")) if part == "TEXT" else part)
        needed.append(_ctes(_read("silver_trips")))
    if words & FRAGMENTS["star_tables"]:
        needed.append(_ctes(_read("star_tables")))
    if not needed:
        return body
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(needed + [_ctes(body)])
    return "WITH " + ",\n".join(needed) + "\n" + body


def oracle_queries() -> dict[str, str]:
    shared = set(FRAGMENTS) | {"text_feed"}
    return {p.stem: oracle_query(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in shared}
