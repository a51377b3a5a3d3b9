"""Analyses of the order system, which counts units per order line, and its comparison with the purchase log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.plans.pricing import with_order_price

ORDER_SYSTEM_START = dt.date(2021, 1, 1)


def order_log_differences(
    purchases: DataFrame, app_orders: DataFrame, order_lines: DataFrame, from_date: dt.date = ORDER_SYSTEM_START
) -> DataFrame:
    """``user_id, order_date, product_id, logged_units, ordered_units`` where the two sources disagree.

    Both are added up per customer, day and dish in one aggregate, in which NULL ids are a value like
    any other, so nothing has to be matched by a join that NULLs would escape. Lines without a known
    order, undated rows and days before ``from_date`` are left out; a NULL quantity counts as 0.
    """
    keys = ["user_id", "order_date", "product_id"]
    none = F.lit(0).cast("long")
    counted = F.col("order_date") >= F.lit(from_date)
    logged = purchases.where(counted).select(*keys, F.lit(1).cast("long").alias("logged_units"), none.alias("ordered_units"))
    ordered = order_lines.join(app_orders.where(counted), "order_id").select(
        *keys, none.alias("logged_units"), F.coalesce("quantity", none).alias("ordered_units")
    )
    units = logged.unionByName(ordered).groupBy(*keys).agg(
        F.sum("logged_units").alias("logged_units"), F.sum("ordered_units").alias("ordered_units")
    )
    return units.where(F.col("logged_units") != F.col("ordered_units"))


def order_totals(app_orders: DataFrame, order_lines: DataFrame, price_history: DataFrame) -> DataFrame:
    """``order_id, user_id, order_date, units, order_value``: units of each order, and their value at the
    list prices of its day.

    Orders without lines stay, with 0. A line without a price adds its units alone, one without a
    quantity nothing.
    """
    order = ["order_id", "user_id", "order_date"]
    lines = app_orders.select(*order).join(order_lines.select("order_id", "product_id", "quantity"), "order_id", "left")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0).cast("long"))
    return with_order_price(lines, price_history).groupBy(*order).agg(
        total(F.col("quantity")).alias("units"), total(F.col("quantity") * F.col("price")).alias("order_value")
    )
