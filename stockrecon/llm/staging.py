"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stockrecon.sources.storage import _fs_path, shared_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and return the re-read.

    Later steps then start from the files: nothing is computed twice, and a lost executor
    costs only its own tasks. Each call takes a folder of its own. What Spark exchanged to make the
    table is of no more use then, so its shuffle files go at once instead of at some later garbage
    collection of the driver. ``made`` gets the folder's path.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    if made is not None:
        made.append(path)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``staged`` for tables that nothing reads after this block; their folders are removed then."""
    made: list[str] = []
    try:
        yield lambda df, name: staged(df, name, made)
    finally:
        for path in made:
            fs, folder = _fs_path(spark, path)
            fs.delete(folder, True)
