"""Files and intermediate tables in the folder that all executors share."""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from functools import lru_cache
from pathlib import Path

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

import tripstar
from tripstar import session

__all__ = ["new_workspace", "open_input", "open_output", "stored", "then_none", "unique_name"]


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh shared folder for one run of one job.

    Call it first: tasks defined afterwards can import this library on every
    executor."""
    _share_library(spark.sparkContext.applicationId, session.shared_root(spark))
    return session.new_workspace(spark, label)


@lru_cache(maxsize=1)
def _share_library(application: str, root: str) -> None:
    """Send the library's source files to the executors, once."""
    home, packed = Path(tripstar.__file__).parent, io.BytesIO()
    with zipfile.ZipFile(packed, "w") as files:
        for source in sorted(home.rglob("*.py")):
            files.write(source, source.relative_to(home.parent))
    path = f"{root}/tripstar-work/library-{uuid.uuid4().hex[:12]}/tripstar-library.zip"
    with open_output(path) as out:
        out.write(packed.getvalue())
    SparkSession.active().sparkContext.addPyFile(path)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes local paths as file:/x, which Arrow does not read as a URI.
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def open_output(uri: str):
    """A new binary file at any address Arrow knows (local, HDFS, S3, GCS)."""
    system, path = _locate(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str):
    """A seekable binary file for reading."""
    system, path = _locate(uri)
    return system.open_input_file(path)


def unique_name(part: int, suffix: str) -> str:
    """A file name no other attempt of the same task uses.

    Tasks may run twice when an executor is lost. Each attempt writes its own
    file, and only the files named in a finished task's output rows count.
    """
    return f"part-{part:05d}-{uuid.uuid4().hex}{suffix}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table once and read it back, so that later steps neither
    compute it again nor depend on the executors that made it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def then_none(batches):
    """The batches of a partition, then None to say that there are no more."""
    yield from batches
    yield None
