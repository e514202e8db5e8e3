"""Where jobs keep their working tables, and how they run long expressions.

Jobs that write tables need a folder every executor can reach. They use the
cluster's shared ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder, which is then also registered as
its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# For the writes of trip tables. Spark never splits a row group between tasks, and
# by default one holds up to 128 MB, millions of trips, so that a single task would
# read most of a month. These hold some 300,000 trips.
SMALL_ROW_GROUPS = {"parquet.block.size": 8 * 1024 * 1024}


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tripstar-")
        sc.setCheckpointDir(root)
        return root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/tripstar-work/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def unsorted_folders(spark: SparkSession) -> AbstractContextManager[None]:
    """For writes into partition folders.

    Spark sorts all rows of a task by folder, to have one file open at a time,
    and holds them in memory for that. Within this context a task keeps up to
    50 files open instead, and sorts only what belongs to further folders.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "50")


def long_expressions(spark: SparkSession) -> AbstractContextManager[None]:
    """For writes whose rows pass very many rules.

    Spark joins the rules into one Java method. Java never compiles methods above
    8,000 bytes but interprets them, many times slower. Within this context Spark
    runs such steps one by one instead, in methods that Java compiles.
    """
    return _setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")
