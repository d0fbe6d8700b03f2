"""Tables and files that a job keeps in the shared checkpoint folder, where every executor can read them.

Every call makes a folder of its own. Files get their final name only when they are whole, and the
name depends on the partition alone, so a repeated task replaces its own file.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import checkpoint_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return it read back.

    This cuts the lineage, survives lost executors, and gives the planner a
    known size to judge broadcasts by.
    """
    spark, folder = df.sparkSession, new_folder(df.sparkSession, label)
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")  # what was shuffled is of no use once the table is written
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.unset(_DROP_SHUFFLES) if before is None else spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)


def _file_system(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


def make_folder(folder: str) -> None:
    """Create the folder, so that it can be read even when no task writes to it."""
    system, root = _file_system(folder)
    system.create_dir(root, recursive=True)


@contextmanager
def output_file(folder: str, name: str) -> Iterator:
    """Open ``folder/name`` for writing; it appears under that name once it is complete."""
    system, root = _file_system(folder)
    system.create_dir(root, recursive=True)
    draft = f"{root}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as sink:
        yield sink
    system.move(draft, f"{root}/{name}")


def held_out(key: str, parts: int):
    """Whether a row belongs to the held-out share: crc32 of the key as text leaves remainder 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == 0, F.lit(False))
