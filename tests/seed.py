"""A tiny hand-checked loyalty data set: three customers, three dishes, sixteen purchases.

Small enough that every expected result in the tests can be worked out on paper. Builders
for one-off edge cases (a single member, a handful of purchases) live here too.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tiffin.sources.tables import SCHEMAS


def d(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[table])


# users: (user_id, signup_date, city)
USERS = [(1, d("2014-09-02"), "Amberfield"), (2, d("2015-01-15"), "Amberfield"), (3, d("2014-04-11"), None)]
# gold members: (user_id, member_since)
MEMBERS = [(1, d("2017-09-22")), (3, d("2017-04-21"))]
# dishes: (product_id, product_name, price)
PRODUCTS = [(1, "p1", 980), (2, "p2", 870), (3, "p3", 330)]
# rupees of list price per point
RULES = [(1, Decimal("5")), (2, Decimal("2")), (3, Decimal("5"))]
# purchases: (user_id, order_date, product_id)
PURCHASES = [
    (1, "2016-03-11", 1),
    (1, "2016-05-20", 3),
    (1, "2016-11-09", 1),
    (1, "2017-03-11", 2),
    (1, "2017-04-19", 2),
    (1, "2018-03-19", 3),
    (1, "2019-10-23", 2),
    (2, "2017-09-24", 1),
    (2, "2017-11-08", 2),
    (2, "2018-09-10", 3),
    (2, "2020-07-20", 3),
    (3, "2016-11-10", 1),
    (3, "2016-12-15", 2),
    (3, "2016-12-20", 2),
    (3, "2017-12-07", 2),
    (3, "2019-12-18", 1),
]
# newest-first rank of each purchase above, in the same order
PURCHASE_RANKS = [7, 6, 5, 4, 3, 2, 1, 4, 3, 2, 1, 5, 4, 3, 2, 1]
# member ranking of each purchase above ("na" before joining), in the same order
MEMBER_RANKINGS = ["na"] * 5 + ["2", "1"] + ["na"] * 4 + ["na"] * 3 + ["2", "1"]


def purchase_rows(rows: list[tuple]) -> list[tuple]:
    """(user, 'YYYY-MM-DD' or None, dish) triples as purchase rows loaded at midnight."""
    out = []
    for user, day, dish in rows:
        date = d(day)
        loaded = dt.datetime.combine(date or dt.date(2022, 1, 1), dt.time())
        out.append((user, date, dish, loaded))
    return out


class Seed:
    """The seed tables as DataFrames, optionally with other purchases, users or dishes."""

    def __init__(
        self,
        spark: SparkSession,
        purchases: list[tuple] | None = None,
        members: list[tuple] | None = None,
        products: list[tuple] | None = None,
        rules: list[tuple] | None = None,
        users: list[tuple] | None = None,
    ):
        self.purchases = frame(spark, "purchases", purchase_rows(PURCHASES if purchases is None else purchases))
        self.gold_members = frame(spark, "gold_members", MEMBERS if members is None else members)
        self.menu_products = frame(spark, "menu_products", PRODUCTS if products is None else products)
        self.point_rules = frame(spark, "point_rules", RULES if rules is None else rules)
        self.app_users = frame(spark, "app_users", USERS if users is None else users)


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def bag(df: DataFrame) -> list[tuple]:
    """Rows in a canonical order, for comparing results whose order is not promised."""
    return sorted(rows(df), key=lambda r: tuple((v is None, str(v)) for v in r))
