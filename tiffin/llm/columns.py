"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.session import run_folder


def computed(df: DataFrame, *keep: str, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` evaluated once per row, and of its own columns only ``keep``.

    The one-element array keeps Catalyst from copying a costly expression into every later
    use of its column, filters included.
    """
    fields = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*keep, F.inline(F.array(fields)))


def numbered(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """``docs`` with its columns renamed by number, so that no name clashes with a helper column."""
    names = [f"column_{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), names


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: it is computed once and outlives executors."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh shared folder for the tables that one run of ``job`` needs on its way; it goes when the run ends."""
    folder = run_folder(spark, job)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
