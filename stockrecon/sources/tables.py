"""Access to the source ERP and target ERP tables of one snapshot folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.sources.schemas import CODE_COLUMNS, TABLE_SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table's Parquet data with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@dataclass
class Tables:
    """The tables of one snapshot, read lazily with declared schemas.

    ``root`` holds one ``<name>.parquet`` file or folder per table. ``overrides`` replaces a
    table by an already built DataFrame, which is how tests and repaired snapshots are fed in.
    With ``trim_codes`` the code columns (``CODE_COLUMNS``) lose their trailing blanks as
    they are read; every operator compares codes without trailing blanks either way.
    """

    spark: SparkSession
    root: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    max_broadcast_rows: int = 1_000_000
    max_broadcast_bytes: int = 256 * 1024 * 1024
    trim_codes: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _small: dict[str, bool] = field(default_factory=dict, repr=False)

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str, trim_codes: bool = False) -> Tables:
        return cls(spark=spark, root=root.rstrip("/"), trim_codes=trim_codes)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> Tables:
        return cls(spark=spark, overrides=dict(frames))

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name} was not given")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            df = read_table(self.spark, self.path(name), name)
            if self.trim_codes:
                df = df.withColumns({c: F.rtrim(c) for c in CODE_COLUMNS.get(name, ())})
            self._cache[name] = df
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> Tables:
        """A copy in which one table is replaced."""
        return Tables(
            spark=self.spark,
            root=self.root,
            overrides={**self.overrides, name: df},
            max_broadcast_rows=self.max_broadcast_rows,
            max_broadcast_bytes=self.max_broadcast_bytes,
            trim_codes=self.trim_codes,
        )

    def is_small(self, name: str) -> bool:
        """Whether a table is small enough to broadcast, checked once per table.

        Small means at most ``max_broadcast_rows`` rows (read no further than one past the
        bound) and at most ``max_broadcast_bytes`` of column data, summed over the rows.
        Only lookups proven small are broadcast; anything larger is joined by shuffle.
        """
        if name not in self._small:
            self._small[name] = self.fits_broadcast(self.table(name))
        return self._small[name]

    def fits_broadcast(self, df: DataFrame) -> bool:
        """Whether ``df`` is within the bounds of a broadcast, measured on its rows."""
        limit = self.max_broadcast_rows
        widths = [
            F.coalesce(F.octet_length(f.name), F.lit(0))
            if f.dataType.typeName() in ("string", "binary")
            else F.lit(8)
            for f in df.schema.fields
        ]
        measured = df.limit(limit + 1).select(sum(widths[1:], widths[0]).cast("long").alias("w"))
        rows, size = measured.agg(F.count(F.lit(1)), F.sum("w")).first()
        return rows <= limit and (size or 0) <= self.max_broadcast_bytes

    def lookup(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """``df`` (default: the table itself), marked for broadcast if the table is small."""
        df = self.table(name) if df is None else df
        return F.broadcast(df) if self.is_small(name) else df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
