"""The following row against a plain sort. All rows are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripstar.llm.neighbours import with_following


@pytest.mark.parametrize("ids", [[], [7], [None], [None, 3], [*range(100), *range(10**9, 10**9 + 50), -5, None]])
def test_each_row_meets_the_next(spark, ids):
    rows = [(i, f"text {i}") for i in ids]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("range", F.lit(1))
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    want = Counter((*row, 1, ordered[(i + 1) % len(ordered)][1]) for i, row in enumerate(ordered))
    assert Counter(map(tuple, with_following(docs, ["text"]).collect())) == want


def test_rows_with_equal_ids_form_one_round(spark):
    rows = [(i // 3, f"text {i}") for i in range(60)]
    got = dict(with_following(spark.createDataFrame(rows, "doc_id long, text string"), ["text"]).select("text", "next_text").collect())
    place, seen = "text 59", []
    for _ in rows:
        seen.append(int(place.split()[1]) // 3)
        place = got[place]
    assert place == "text 59" and len(set(got.values())) == 60
