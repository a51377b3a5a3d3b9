"""Declared schemas of the loyalty tables and a lazy reader for them.

Eleven tables describe the app:

* ``app_users``        registered customers (user_id, signup_date, city)
* ``gold_members``     loyalty sign-ups (user_id, member_since); membership never ends
* ``menu_products``    dishes and their current list price in whole rupees
* ``point_rules``      rupees of list price per loyalty point, per dish
* ``purchases``        the order log: one row is one unit of one dish; identical rows are
                       separate purchases and are never de-duplicated
* ``purchase_inserts`` raw delivered batches of new purchases (dates as text)
* ``member_inserts``   raw delivered batches of new loyalty sign-ups (dates as text)
* ``price_history``    first day of each list price of a dish; NULL while it had none
* ``redemptions``      loyalty points spent on cashback; rows of one redemption_id are copies
* ``app_orders``       orders in the order system, which began later than the purchase log
* ``order_lines``      dishes and quantities of those orders

No foreign key is enforced: any id may dangle, and keys may repeat. The analyses state
what they do with each case rather than assuming clean data.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

APP_USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("city", T.StringType()),
    ]
)

GOLD_MEMBERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("member_since", T.DateType()),
    ]
)

MENU_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.LongType()),
    ]
)

POINT_RULES = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("spend_per_point", T.DecimalType(9, 4)),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PURCHASE_INSERTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("product_id", T.LongType()),
    ]
)

MEMBER_INSERTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("member_since", T.StringType()),
    ]
)

PRICE_HISTORY = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("price", T.LongType()),
    ]
)

REDEMPTIONS = T.StructType(
    [
        T.StructField("redemption_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("redeemed_at", T.TimestampType()),
        T.StructField("points", T.LongType()),
    ]
)

APP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "app_users": APP_USERS,
    "gold_members": GOLD_MEMBERS,
    "menu_products": MENU_PRODUCTS,
    "point_rules": POINT_RULES,
    "purchases": PURCHASES,
    "purchase_inserts": PURCHASE_INSERTS,
    "member_inserts": MEMBER_INSERTS,
    "price_history": PRICE_HISTORY,
    "redemptions": REDEMPTIONS,
    "app_orders": APP_ORDERS,
    "order_lines": ORDER_LINES,
}

# Primary key of each keyed table (the first column); purchases and the raw feeds have none.
KEYS: dict[str, str] = {
    "app_users": "user_id",
    "gold_members": "user_id",
    "menu_products": "product_id",
    "point_rules": "product_id",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of one table under a data folder: ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference; Parquet pushdown applies)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class LoyaltyTables:
    """The loyalty tables of one data folder, each read lazily on first use."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def app_users(self) -> DataFrame:
        return self.table("app_users")

    @property
    def gold_members(self) -> DataFrame:
        return self.table("gold_members")

    @property
    def menu_products(self) -> DataFrame:
        return self.table("menu_products")

    @property
    def point_rules(self) -> DataFrame:
        return self.table("point_rules")

    @property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @property
    def purchase_inserts(self) -> DataFrame:
        return self.table("purchase_inserts")

    @property
    def member_inserts(self) -> DataFrame:
        return self.table("member_inserts")

    @property
    def price_history(self) -> DataFrame:
        return self.table("price_history")

    @property
    def redemptions(self) -> DataFrame:
        return self.table("redemptions")

    @property
    def app_orders(self) -> DataFrame:
        return self.table("app_orders")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")


def read_tables(spark: SparkSession, base_dir: str) -> LoyaltyTables:
    """Handle on the loyalty tables stored under ``base_dir``."""
    return LoyaltyTables(spark, base_dir)
