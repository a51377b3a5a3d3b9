"""Loading the loyalty tables into one catalog namespace with sound keys.

``load_loyalty_tables`` writes the five loyalty tables as Parquet tables of one
namespace, located under a folder the caller chooses (on shared storage in a cluster).
The four keyed tables are split by their key: a row whose key is NULL or occurs more
than once goes, with all its copies, to ``<table>_quarantine``; the others are written.
Nothing is trimmed, recased or converted. Writes replace earlier contents, so a rerun on
the same input gives the same tables and counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.tables import KEYS, LoyaltyTables

LOADED_TABLES = ["app_users", "gold_members", "menu_products", "point_rules", "purchases"]


def split_by_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(sound rows, quarantined rows): quarantined rows have a NULL or repeated key.

    Repeated keys are found with an aggregate and removed with an anti-join, so a key
    held by many rows is never gathered into one task.
    """
    repeated = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col(key).isNotNull() & (F.col("_n") >= 2))
        .select(key)
    )
    known = df.where(F.col(key).isNotNull())
    sound = known.join(repeated, key, "left_anti")
    bad = df.where(F.col(key).isNull()).unionByName(known.join(repeated, key, "left_semi"))
    return sound, bad


def _save(df: DataFrame, table: str, location: str) -> None:
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(table)


def load_loyalty_tables(
    spark: SparkSession, tables: LoyaltyTables, location: str, namespace: str = "loyalty"
) -> DataFrame:
    """Write the five loyalty tables (and quarantines) into ``namespace`` under ``location``.

    Returns ``table_name, rows_read, rows_written, rows_quarantined`` per source table,
    each counted where it lies, so that rows_read differs from the other two together if a row is lost.
    """
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{os.path.join(location, namespace)}'"
    )
    counts = []
    for name in LOADED_TABLES:
        df = tables.table(name)
        target = f"{namespace}.{name}"
        if name in KEYS:
            sound, bad = split_by_key(df, KEYS[name])
            quarantine = f"{namespace}.{name}_quarantine"
            _save(sound, target, os.path.join(location, namespace, name))
            _save(bad, quarantine, os.path.join(location, namespace, f"{name}_quarantine"))
            quarantined = spark.table(quarantine).select(F.count(F.lit(1))).scalar()
        else:
            _save(df, target, os.path.join(location, namespace, name))
            quarantined = F.lit(0).cast("long")
        read = df.select(F.count(F.lit(1))).scalar()
        written = spark.table(target).select(F.count(F.lit(1))).scalar()
        counts.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                read.cast("long").alias("rows_read"),
                written.cast("long").alias("rows_written"),
                quarantined.cast("long").alias("rows_quarantined"),
            )
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
