"""Keeping the per-customer spend table current as raw purchase batches arrive.

The spend table is stored as numbered versions under a state folder. Each version holds,
in one Parquet write, both the spend rows (``kind = 'spend'``) and the keys of every raw
line applied so far (``kind = 'applied'``), so the table and its ledger can never
disagree. A version counts once it is named in ``commits``: a stop before that, even with
the version half written, leaves the previous one current, and the next run applies the
pending lines again exactly once.

A merge is an upsert: accepted lines are priced against every menu listing, summed per
customer, and combined with the current totals in a full outer join on ``user_id``
(NULL forming one group), creating customers not yet present.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.plans.customers import spend_per_customer
from tiffin.sources.ingest import LINE_KEY, accepted_purchase_lines
from tiffin.sources.store import read_or_empty

STATE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("total_amount", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
    ]
)
COMMITS = T.StructType([T.StructField("version", T.LongType())])


def merge_spend(spend: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert per-customer ``delta`` totals into ``spend`` (``user_id, total_amount`` each).

    A total stays NULL only when both sides are NULL, i.e. every joined price was NULL.
    """
    a = spend.select(F.col("user_id").alias("_ua"), F.col("total_amount").alias("_ta"))
    b = delta.select(F.col("user_id").alias("_ub"), F.col("total_amount").alias("_tb"))
    joined = a.join(b, a["_ua"].eqNullSafe(b["_ub"]), "full_outer")
    in_spend = F.col("_ua").isNotNull() | (F.col("_ub").isNull())
    total = F.when(
        F.col("_ta").isNull() & F.col("_tb").isNull(), F.lit(None).cast("long")
    ).otherwise(F.coalesce("_ta", F.lit(0)) + F.coalesce("_tb", F.lit(0)))
    return joined.select(
        F.when(in_spend, F.col("_ua")).otherwise(F.col("_ub")).alias("user_id"),
        total.cast("long").alias("total_amount"),
    )


def _current(spark: SparkSession, state_dir: str) -> tuple[int | None, DataFrame]:
    commits = read_or_empty(spark, os.path.join(state_dir, "commits"), COMMITS)
    latest = commits.select(F.max("version")).first()[0]
    if latest is None:
        return None, spark.createDataFrame([], STATE)
    return latest, spark.read.schema(STATE).parquet(_version_path(state_dir, latest))


def _version_path(state_dir: str, version: int) -> str:
    return os.path.join(state_dir, "versions", str(version))


def _write_version(state: DataFrame, state_dir: str, version: int) -> None:
    """Write a version, then name it in ``commits``: one row in one file, so all or nothing."""
    state.write.mode("overwrite").parquet(_version_path(state_dir, version))
    committed = state.sparkSession.range(version, version + 1, 1, 1).toDF("version")
    committed.write.mode("append").parquet(os.path.join(state_dir, "commits"))


def _as_state(spend: DataFrame, applied: DataFrame) -> DataFrame:
    spend_rows = spend.select(
        F.lit("spend").alias("kind"),
        "user_id",
        "total_amount",
        F.lit(None).cast("long").alias("batch_id"),
        F.lit(None).cast("int").alias("row_no"),
    )
    applied_rows = applied.select(
        F.lit("applied").alias("kind"),
        F.lit(None).cast("long").alias("user_id"),
        F.lit(None).cast("long").alias("total_amount"),
        "batch_id",
        "row_no",
    )
    return spend_rows.unionByName(applied_rows)


def customer_spend_incremental(
    spark: SparkSession,
    purchases: DataFrame,
    menu_products: DataFrame,
    purchase_inserts: DataFrame,
    state_dir: str,
) -> DataFrame:
    """Bring the spend table under ``state_dir`` up to date; return ``user_id, total_amount``.

    The first run starts from the spend over ``purchases``. Every run then merges the
    accepted raw lines not yet applied; lines already in the ledger are skipped, so
    re-delivered batches and reruns change nothing.
    """
    version, state = _current(spark, state_dir)
    if version is None:
        empty = spark.createDataFrame([], T.StructType(STATE.fields[3:5]))
        _write_version(_as_state(spend_per_customer(purchases, menu_products), empty), state_dir, 0)
        version, state = _current(spark, state_dir)
    spend = state.where(F.col("kind") == "spend").select("user_id", "total_amount")
    applied = state.where(F.col("kind") == "applied").select(*LINE_KEY)
    pending = accepted_purchase_lines(purchase_inserts).join(applied, LINE_KEY, "left_anti")
    if pending.limit(1).count() == 0:
        return spend
    delta = spend_per_customer(pending.select("user_id", "product_id"), menu_products)
    merged = merge_spend(spend, delta)
    new_applied = applied.unionByName(pending.select(*LINE_KEY))
    _write_version(_as_state(merged, new_applied), state_dir, version + 1)
    _, state = _current(spark, state_dir)
    return state.where(F.col("kind") == "spend").select("user_id", "total_amount")
