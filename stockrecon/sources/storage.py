"""Where jobs write, and how they write exactly once.

Jobs write into the shared folder that the cluster names in ``spark.checkpoint.dir``; on a
cluster every executor and a restarted driver can see it, unlike a machine-local folder.
Outputs are written once per run id: a folder that already holds a committed write
(``_SUCCESS``) is re-read instead of written again, so re-running a run adds no rows.
"""

from __future__ import annotations

import itertools
import tempfile
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARED_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that setting gets
    a fresh folder of its own, which is then recorded in the session.
    """
    value = spark.conf.get(SHARED_DIR_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
        if value:
            # getCheckpointDir names a per-application subfolder; keep its parent.
            value = value.rsplit("/", 1)[0]
    if not value:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF} to a folder shared by the cluster before running jobs"
            )
        value = tempfile.mkdtemp(prefix="stockrecon-")
        spark.conf.set(SHARED_DIR_CONF, value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value.rstrip("/") + "/checkpoints")
    return value.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str, out_dir: str | None = None) -> str:
    """Folder of one run of one job."""
    root = (out_dir or shared_dir(spark)).rstrip("/")
    return f"{root}/{job}/run={run_id}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def path_is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.isFile(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished and committed."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def _attempts(path: str) -> Iterator[str]:
    """The folders that one output may have: its own, then one for each repeated attempt."""
    path = path.rstrip("/")
    yield path
    for n in itertools.count(1):
        yield f"{path}-retry-{n}"


def committed_path(spark: SparkSession, path: str) -> str | None:
    """Where the output meant for ``path`` was committed, if it was."""
    for attempt in _attempts(path):
        if is_committed(spark, attempt):
            return attempt
        if not path_exists(spark, attempt):
            return None
    return None


def committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders in ``parent`` that hold a finished write."""
    fs, pattern = _fs_path(spark, f"{parent}/*/_SUCCESS")
    return [status.getPath().getParent().getName() for status in fs.globStatus(pattern) or []]


def free_path(spark: SparkSession, path: str) -> str:
    """The first folder for ``path`` that no earlier attempt has begun."""
    return next(attempt for attempt in _attempts(path) if not path_exists(spark, attempt))


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The finished output meant for ``path``, wherever an attempt has committed it."""
    written = committed_path(spark, path)
    if written is None:
        raise FileNotFoundError(f"no finished output for {path}")
    return spark.read.schema(schema).parquet(written)


def data_version(spark: SparkSession, tables_dir: str) -> str:
    """A fingerprint of the names, sizes and modification times of all files in a folder.

    It changes when a table is replaced or grows. The files themselves are not read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(tables_dir)
        .select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    )
    return str(files.agg(F.count("*"), F.bit_xor("file")).first())


def write_once(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` unless a committed write is already there; return the re-read.

    A folder that an aborted run left unfinished stays as it is: the next run writes beside it
    (see ``committed_path``), and nothing is ever deleted. Re-reading the written files also
    cuts the lineage, so later steps never recompute the inputs.
    """
    spark = df.sparkSession
    written = committed_path(spark, path)
    if written is None:
        path = written = free_path(spark, path)
        if partition_by:
            # Rebalance on the partition columns: each task then writes few partition folders
            # (few files), and adaptive execution splits a crowded folder's rows over several
            # tasks and merges small ones, so no single day or branch lands in one task.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(written).select(*df.columns)
