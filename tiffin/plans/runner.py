"""Running the fourteen customer analyses together and writing each result.

``run_customer_analysis`` evaluates every analysis with its default parameters on the
tables it is given and writes each result as its own Parquet folder under an output
folder (replacing earlier contents, so a rerun replaces the outputs). It returns one row
per analysis with the number of rows written, counted from the written outputs.

``refresh_customer_analysis`` first appends delivered batches to the stored tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.plans import customers, membership, products, rewards
from tiffin.sources.ingest import apply_member_lines, apply_purchase_lines
from tiffin.sources.store import TableStore, use_namespace
from tiffin.sources.tables import SCHEMAS

ANALYSES = [
    "customer_spend",
    "visit_days",
    "first_purchase",
    "top_products",
    "product_buyers",
    "favorite_products",
    "first_member_purchase",
    "last_pre_member_purchase",
    "pre_member_spend",
    "customer_points",
    "top_points_products",
    "first_year_points",
    "purchase_ranks",
    "member_purchase_ranks",
]


def customer_analyses(
    purchases: DataFrame,
    menu_products: DataFrame,
    gold_members: DataFrame,
    point_rules: DataFrame,
) -> dict[str, DataFrame]:
    """The fourteen analyses with default parameters, by name."""
    return {
        "customer_spend": customers.customer_spend(purchases, menu_products),
        "visit_days": customers.visit_days(purchases),
        "first_purchase": customers.first_purchase(purchases, menu_products),
        "top_products": products.top_products(purchases, menu_products),
        "product_buyers": products.product_buyers(purchases),
        "favorite_products": customers.favorite_products(purchases),
        "first_member_purchase": membership.first_member_purchase(purchases, gold_members),
        "last_pre_member_purchase": membership.last_pre_member_purchase(purchases, gold_members),
        "pre_member_spend": membership.pre_member_spend(purchases, gold_members, menu_products),
        "customer_points": rewards.customer_points(purchases, menu_products, point_rules),
        "top_points_products": rewards.top_points_products(purchases, menu_products, point_rules),
        "first_year_points": rewards.first_year_points(purchases, menu_products, gold_members),
        "purchase_ranks": customers.purchase_ranks(purchases),
        "member_purchase_ranks": membership.member_purchase_ranks(purchases, gold_members),
    }


def run_customer_analysis(
    spark: SparkSession,
    purchases: DataFrame,
    menu_products: DataFrame,
    gold_members: DataFrame,
    point_rules: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write all fourteen analyses under ``output_dir/<analysis>``; return ``analysis, row_count``.

    Empty inputs still write every result, empty but with its schema.
    """
    results = customer_analyses(purchases, menu_products, gold_members, point_rules)
    paths = {}
    for name in ANALYSES:
        paths[name] = os.path.join(output_dir, name)
        results[name].write.mode("overwrite").parquet(paths[name])
    return _row_counts(spark, paths)


def _row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``analysis, row_count`` of written results."""
    counts = []
    for name, path in paths.items():
        written = spark.read.parquet(path).select(F.count(F.lit(1))).scalar()
        counts.append(
            spark.range(1).select(
                F.lit(name).alias("analysis"), written.cast("long").alias("row_count")
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# The tables that the analyses take, in the order of their arguments.
ANALYSED = ["purchases", "menu_products", "gold_members", "point_rules"]


def refresh_customer_analysis(
    store: TableStore,
    purchase_inserts: DataFrame,
    member_inserts: DataFrame,
    namespace: str = "loyalty_current",
) -> DataFrame:
    """Bring the store's tables and the fourteen analyses of them up to date; return ``analysis, row_count``.

    Accepted lines are appended to ``purchases`` and ``gold_members``, the others to their
    quarantines. The analyses then run on the tables of ``namespace``, and their results replace
    the earlier ones in one commit, so that readers never see results of different days. Each step
    is a commit of its own that a rerun finds done: after a stop the job goes on from there, and
    without new batches it changes no table and returns the same rows.
    """
    apply_purchase_lines(store, purchase_inserts)
    apply_member_lines(store, member_inserts)
    store.publish(namespace, {name: SCHEMAS[name] for name in ANALYSED})
    with use_namespace(store.spark, namespace):
        results = customer_analyses(*(store.spark.table(name) for name in ANALYSED))
    store.commit(results, replaces=True)
    return _row_counts(store.spark, {name: store.paths(name)[0] for name in ANALYSES})
