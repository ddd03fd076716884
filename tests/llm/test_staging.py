"""Intermediate tables leave nothing behind that nobody reads."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from stockrecon.llm.staging import passing_tables, staged
from stockrecon.sources.storage import shared_dir


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(k).getName() for k in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = staged(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    assert table.count() == 10
    staged(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "more-counts")
    added = shuffle_files(spark) - before
    assert len({name.split("_")[1] for name in added}) <= 1  # that of table.count()


def test_passing_tables_are_removed_and_others_stay(spark):
    folder = Path(shared_dir(spark).removeprefix("file:")) / "corpus"
    with passing_tables(spark) as passing:
        kept = staged(passing(spark.range(5), "passing-numbers"), "kept-numbers")
        assert list(folder.glob("passing-numbers-*"))
    assert not list(folder.glob("passing-numbers-*"))
    assert kept.count() == 5
