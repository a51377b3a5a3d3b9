"""Data-quality reports over the loyalty tables.

The tables carry no enforced keys and dangling references are legal, so these reports
surface what the analyses silently tolerate: orphans, duplicates, late loads, broken
keys and membership dates that make no sense. They only report; nothing is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.sources.tables import KEYS


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphan_purchases(
    purchases: DataFrame, app_users: DataFrame, menu_products: DataFrame
) -> DataFrame:
    """``user_id, order_date, product_id, loaded_at, reason``: purchases naming an unknown
    customer ('unknown_user') or dish ('unknown_product').

    One row per purchase row and reason, repeats included; NULL ids are not orphans. Both
    checks are anti-joins against the key columns only.
    """
    cols = ["user_id", "order_date", "product_id", "loaded_at"]
    unknown_user = (
        purchases.where(F.col("user_id").isNotNull())
        .join(app_users.select("user_id"), "user_id", "left_anti")
        .select(*cols, F.lit("unknown_user").alias("reason"))
    )
    unknown_product = (
        purchases.where(F.col("product_id").isNotNull())
        .join(menu_products.select("product_id"), "product_id", "left_anti")
        .select(*cols, F.lit("unknown_product").alias("reason"))
    )
    return unknown_user.unionByName(unknown_product)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """``table_name, column_name, row_count, null_count, distinct_count`` for one table.

    One aggregation pass per table: all counts are computed together and the single
    result row is unpivoted into one row per column. Values are compared exactly.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"_filled_{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_distinct_{i}"))
    wide = df.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("_rows").cast("long").alias("row_count"),
            (F.col("_rows") - F.col(f"_filled_{i}")).cast("long").alias("null_count"),
            F.col(f"_distinct_{i}").cast("long").alias("distinct_count"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.inline(F.array(*per_column)))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, NULL and distinct-value counts of every column of every given table."""
    return _union_all([profile_table(name, df) for name, df in tables.items()])


def duplicate_purchase_rows(purchases: DataFrame) -> DataFrame:
    """``user_id, order_date, product_id, loaded_at, copies``: groups of two or more identical rows.

    NULL equals NULL for grouping. Identical rows are legal purchases; this only reports
    them (the surplus is the sum of ``copies`` minus the number of groups).
    """
    cols = ["user_id", "order_date", "product_id", "loaded_at"]
    return (
        purchases.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_loaded_purchases(purchases: DataFrame, days: int = 2) -> DataFrame:
    """``user_id, order_date, product_id, loaded_at, lag_days``: rows that landed at least
    ``days`` days (UTC calendar days) after their order date."""
    lag = F.datediff(utc_date(F.col("loaded_at")), F.col("order_date"))
    return (
        purchases.where(F.col("order_date").isNotNull())
        .withColumn("lag_days", lag)
        .where(F.col("lag_days") >= days)
        .select("user_id", "order_date", "product_id", "loaded_at", "lag_days")
    )


def member_date_anomalies(gold_members: DataFrame, app_users: DataFrame) -> DataFrame:
    """``user_id, member_since, issue``: one row per membership row and issue that applies.

    Issues: 'no_user' (no app_users row), 'null_date' (member_since NULL), 'before_signup'
    (joined before the user's earliest signup date) and 'repeated' (the user has two or
    more membership rows). Repeated rows are reported once each.
    """
    users = app_users.groupBy("user_id").agg(
        F.min("signup_date").alias("_first_signup"), F.lit(True).alias("_known")
    )
    rows_per_user = gold_members.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
    rows_per_user = rows_per_user.withColumnRenamed("user_id", "_rows_user")
    joined = gold_members.join(users, "user_id", "left").join(
        rows_per_user, gold_members["user_id"].eqNullSafe(rows_per_user["_rows_user"]), "left"
    )
    issues = F.array(
        F.when(F.col("_known").isNull(), F.lit("no_user")),
        F.when(F.col("member_since").isNull(), F.lit("null_date")),
        F.when(F.col("member_since") < F.col("_first_signup"), F.lit("before_signup")),
        F.when(F.col("_rows") >= 2, F.lit("repeated")),
    )
    return joined.select(
        "user_id",
        "member_since",
        F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
    )


def point_rule_coverage(menu_products: DataFrame, point_rules: DataFrame) -> DataFrame:
    """``product_id, issue``: listed dishes without a rule ('no_rule') and rules for dishes not
    on the menu ('unlisted_rule')."""
    listed = menu_products.select("product_id").distinct()
    rules = point_rules.select("product_id")
    no_rule = listed.join(rules, "product_id", "left_anti").select(
        "product_id", F.lit("no_rule").alias("issue")
    )
    unlisted = rules.join(listed, "product_id", "left_anti").select(
        "product_id", F.lit("unlisted_rule").alias("issue")
    )
    return no_rule.unionByName(unlisted)


def key_violations_of(name: str, df: DataFrame, key: str) -> DataFrame:
    """``table_name, key_value, occurrences`` for one table's NULL or repeated keys."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col(key).isNull() | (F.col("occurrences") >= 2))
        .select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("long").alias("key_value"),
            "occurrences",
        )
    )


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every NULL or repeated primary key of the keyed tables; empty when all keys are sound."""
    return _union_all(
        [key_violations_of(name, df, KEYS[name]) for name, df in tables.items() if name in KEYS]
    )
