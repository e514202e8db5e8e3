"""Distributed trip numbering equals a brute-force global row_number."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripstar.operators import keys
from tripstar.operators.keys import number_rows_by_group, number_rows_globally


def test_numbering_matches_global_row_number_with_a_hot_key(spark):
    # Made-up rows for the test.
    rnd = random.Random(3)
    # A third of the rows share one key; there are exact copies and NULLs.
    rows = [("2024-01-01", 5, 1.0)] * 300
    rows += [(f"2024-01-{rnd.randint(1, 28):02d}", rnd.randint(0, 9), rnd.choice([None, 2.0, 3.5])) for _ in range(600)]
    df = spark.createDataFrame(rows, "d string, k int, v double").repartition(7)
    order = [F.col("d").asc_nulls_first(), F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()]
    got = number_rows_globally(spark, df, order, "id", offset=10, partitions=5)
    want = df.withColumn("id", F.row_number().over(Window.orderBy(*order)) + 10)
    assert got.count() == 900
    assert got.select("d", "k", "v", "id").exceptAll(want.select("d", "k", "v", "id")).count() == 0


@pytest.mark.parametrize("largest", [1000, 5])
def test_numbering_by_day_stores_rows_only_for_a_very_large_day(spark, monkeypatch, largest):
    # Made-up rows for the test.
    rows = [(None, 2), (None, None), ("2024-01-02", 1), *[("2024-01-01", k % 4) for k in range(9)], ("2024-01-03", 0)]
    df = spark.createDataFrame(rows, "d string, k int").repartition(3)
    monkeypatch.setattr(keys, "LARGEST_GROUP", largest)
    got = number_rows_by_group(spark, df, "d", [F.col("k").asc_nulls_first()], "id", offset=10)
    want = sorted(rows, key=lambda r: [(v is not None, v) for v in r])
    assert [tuple(r) for r in got.orderBy("id").collect()] == [(*r, n) for n, r in enumerate(want, 11)]
    assert (got._numbering.folder is None) == (largest == 1000) and got._numbering.rows == len(rows)
