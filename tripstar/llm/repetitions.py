"""Periodic runs of words: stretches that repeat themselves over and over.

A run is a stretch of consecutive words with smallest period q (words q apart
are identical) that is long enough and that no neighbouring word extends.

``find_runs`` reads a text's words once. A lag q is active while each word
equals the one q before it; every further match lengthens the lag's stretch, and
the first mismatch ends it, so a run is reported as soon as it is over. Few lags
are ever active: an earlier occurrence of the word opens its lag q only at every
2^k-th word, 2^k being the largest power of two up to q, and only if the last q
words repeat the q before them. Every run has such a place, since it holds its
period four times. Time hardly grows faster than the text, even if it is one word
over and over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A run has at least so many words, and its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start, then period. Equal words
    must be the same object."""
    runs, active = [], {}  # active: lag -> words matched so far
    last, earlier = {}, []  # where each word was last, and where the word at each place was before

    def close(lag: int, end: int) -> None:
        length = active.pop(lag) + lag
        if length >= max(LEAST_WORDS, LEAST_TIMES * lag):
            runs.append((end - length, length, lag))

    for i, word in enumerate(words):
        if active:
            for lag in list(active):
                if words[i - lag] is word:
                    active[lag] += 1
                else:
                    close(lag, i)
        place = last.get(word, -1)
        last[word] = i
        earlier.append(place)
        most = 1 if i & 1 else min(2 * (i & -i) - 1, (i + 1) // 2)
        if place < i - most or place < 0:
            continue
        # A lag that a smaller one has matched already has that one's period.
        most = min([most, *(lag for lag, matched in active.items() if matched >= most)]) if active else most
        while place >= i - most:
            lag = i - place
            if (lag == 1 or words[i - 1] is words[place - 1]) and lag not in active and _repeats(words, i, lag, active):
                first = place
                while first >= lag and words[first] is words[first - lag]:
                    first -= 1
                active[lag] = i - first
            place = earlier[place]
    for lag in list(active):
        close(lag, len(words))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _repeats(words: list, i: int, lag: int, active: dict[int, int]) -> bool:
    """Whether the last ``lag`` words up to i repeat the ``lag`` before them,
    and no active smaller lag does so too."""
    for smaller, matched in active.items():
        edge = matched + smaller  # the word there breaks the smaller period, so the same word must stand a lag before it
        if smaller < lag and (matched >= lag or edge < lag and words[i - edge] is not words[i - lag - edge]):
            return False
    back = 1
    while back < min(lag, 40) and words[i - back] is words[i - lag - back]:
        back += 1
    # Most lags fail within a few words, so whole stretches are compared last.
    return back == lag or back == 40 and words[i - lag + 1 : i] == words[i - 2 * lag + 1 : i - lag]


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that only repeat: each run keeps its first
    period, unless another run drops words of it."""
    ends = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        ends[start + period] += 1
        ends[start + length] -= 1
    return [word for word, inside in zip(words, np.cumsum(ends)) if not inside]


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The runs of every whole text, and the text without their repeats.

    Words are split at ASCII white space and compared exactly. Returns one row
    per row of ``documents``: the id; runs, an array of (start, length, period)
    by start, then period; and collapsed, the remaining words joined by one
    space. Null texts and texts without words have no runs and collapse to the
    empty text. Null and repeated ids stay as they are; other columns are
    ignored.
    """
    run = T.StructType().add("start", "long").add("length", "long").add("period", "long")
    schema = T.StructType().add(id_column, documents.schema[id_column].dataType).add("runs", T.ArrayType(run)).add("collapsed", "string")
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in run.names]))

    def search(batches):
        for batch in batches:
            found, short = [], []
            for text in batch.column(1):
                known: dict = {}
                words = [known.setdefault(word, word) for word in (text.as_py() or "").encode().split()]
                runs = find_runs(words)
                found.append([dict(zip(run.names, r)) for r in runs])
                short.append(b" ".join(collapse(words, runs) if runs else words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind), pa.array(short, pa.string())], schema.names)

    return documents.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(search, schema)
