"""Versions of stored tables that share the data they have in common.

A table is stored in folders, one for each branch and month of issue. A version is one small
manifest that lists the folders of all its tables. A repair writes only the folders that hold a
changed row, beside the old ones, and then publishes a manifest that names them in place of these.
So readers see all tables from before a repair or all from after it, also when it is cut off, and
every earlier version stays readable.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.functions import rtrim
from stockrecon.sources.schemas import TABLE_SCHEMAS
from stockrecon.sources.storage import _fs_path, path_exists, write_once

FOLDER = "folder"


def folder_of_row() -> Column:
    """The folder that a posting or production order is stored in."""
    month = F.substring(F.coalesce("issue_date", F.lit("")), 1, 6)
    return F.concat_ws("-", F.coalesce(rtrim("branch"), F.lit("")), F.trim(month))


@dataclass(frozen=True)
class Version:
    """One published state: its number, the run that made it, and the folders of each table."""

    number: int
    run_id: str
    tables: dict[str, dict[str, str]]


class VersionedTables:
    """Tables below ``root``, read and changed version by version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _manifest(self, number: int) -> str:
        return f"{self.root}/versions/{number:08d}.json"

    def version(self, number: int) -> Version:
        rows = self.spark.read.text(self._manifest(number), wholetext=True).collect()
        return Version(**json.loads(rows[0][0]))

    def versions(self) -> list[int]:
        """Numbers of all published versions, ascending."""
        fs, pattern = _fs_path(self.spark, f"{self.root}/versions/*.json")
        return sorted(int(s.getPath().getName().removesuffix(".json")) for s in fs.globStatus(pattern) or [])

    def latest(self) -> Version | None:
        numbers = self.versions()
        return self.version(numbers[-1]) if numbers else None

    def made_by(self, run_id: str) -> Version | None:
        """The version that a run published, if it did."""
        return next((v for v in map(self.version, reversed(self.versions())) if v.run_id == run_id), None)

    def read(self, version: Version, table: str, folders: list[str] | None = None) -> DataFrame:
        """A table as it was in ``version``, or only some of its folders."""
        held = version.tables[table]
        paths = [path for name, path in held.items() if folders is None or name in folders]
        schema = TABLE_SCHEMAS[table]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, table: str, rows: DataFrame, run_id: str) -> dict[str, str]:
        """Write rows into new folders, which no version names yet; returns them by name."""
        path = f"{self.root}/data/{table}/{run_id}"
        written = write_once(rows.withColumn(FOLDER, folder_of_row()), path, partition_by=[FOLDER])
        files = written.select(F.input_file_name().alias("file"), FOLDER).distinct()
        # One row for each folder, whatever the number of rows.
        parents = files.groupBy(FOLDER).agg(F.min(F.regexp_replace("file", "/[^/]*$", "")).alias("path"))
        return {row[FOLDER] or "": _unescaped(row["path"]) for row in parents.collect()}

    def publish(self, before: Version | None, run_id: str, changed: dict[str, dict[str, str]]) -> Version:
        """Make a new version: ``before`` with the changed folders in place of its own.

        The manifest is written under another name and then renamed, so it is there as a whole or
        not at all. If another run has published since ``before``, this one fails and changes
        nothing.
        """
        tables = {name: dict(folders) for name, folders in (before.tables if before else {}).items()}
        for name, folders in changed.items():
            tables.setdefault(name, {}).update(folders)
        version = Version((before.number if before else 0) + 1, run_id, tables)
        fs, target = _fs_path(self.spark, self._manifest(version.number))
        _, draft = _fs_path(self.spark, f"{self.root}/versions/_draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(version.__dict__, sort_keys=True).encode()))
        out.close()
        if path_exists(self.spark, self._manifest(version.number)) or not fs.rename(draft, target):
            raise RuntimeError(f"version {version.number} of {self.root} was published by another run; run again")
        return version


def _unescaped(path: str) -> str:
    """A path as Spark's readers take it; ``input_file_name`` gives it as an encoded URI."""
    return unquote(path)
