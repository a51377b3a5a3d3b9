"""Analyses of list prices over time.

``price_history`` holds, per dish, the first day of each list price; a price holds until the dish's
next one, and while it is NULL the dish had none. Repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def price_lists(price_history: DataFrame) -> DataFrame:
    """``product_id, prices``: one row per dish, its (valid_from, price) pairs in order of date.

    A list is as long as the days on which the dish changed its price, so its size has a bound.
    """
    steps = price_history.select("product_id", F.struct("valid_from", "price").alias("step"))
    return steps.groupBy("product_id").agg(F.array_sort(F.collect_set("step")).alias("prices"))


def price_on(prices: Column, day: Column) -> Column:
    """The price in force on ``day``; NULL before the first one, or while the dish had none."""
    begun = F.filter(prices, lambda step: step["valid_from"] <= day)
    return F.try_element_at(begun, F.lit(-1))["price"]


def with_order_price(lines: DataFrame, price_history: DataFrame) -> DataFrame:
    """``lines`` with the ``price`` of their ``product_id`` on their ``order_date``.

    Lines meet one row per dish, so none is lost or doubled. That side is broadcast while it is
    small; when it is not, the best sellers' lines are split over several tasks at run time.
    """
    # The second key adds nothing to the match. It makes the lists, which are grouped by the first, a
    # shuffle of their own, without which Spark does not split skewed partitions of a join.
    spread = F.xxhash64("product_id").alias("spread")
    lists = price_lists(price_history).select("*", spread)
    priced = lines.select("*", spread).join(lists, ["product_id", "spread"], "left")
    return priced.select(*lines.columns, price_on(F.col("prices"), F.col("order_date")).alias("price"))


def purchases_at_order_price(purchases: DataFrame, price_history: DataFrame) -> DataFrame:
    """``user_id, order_date, product_id, loaded_at, price``: every purchase at the price of its order day."""
    return with_order_price(purchases.select("user_id", "order_date", "product_id", "loaded_at"), price_history)


def price_changes(price_history: DataFrame) -> DataFrame:
    """``product_id, valid_from, old_price, new_price``: days on which a list price became another one."""
    steps = price_history.select("product_id", "valid_from", F.col("price").alias("new_price")).distinct()
    old = F.lag("new_price").over(W.partitionBy("product_id").orderBy("valid_from"))
    changes = steps.select("product_id", "valid_from", old.alias("old_price"), "new_price")
    return changes.where(F.col("old_price") != F.col("new_price"))


def price_change_response(purchases: DataFrame, price_history: DataFrame, days: int = 28) -> DataFrame:
    """``product_id, valid_from, old_price, new_price, purchases_before, purchases_after``: purchases
    of the dish in the ``days`` days before each change of its price and in the ``days`` days from it on.

    Each period is the difference of two running totals. The totals run over the days of a dish, of
    which there are few, so periods may overlap without a purchase being read or copied for each.
    """
    changes = price_changes(price_history)
    sold = purchases.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    daily = sold.groupBy("product_id", F.col("order_date").alias("day")).agg(F.count(F.lit(1)).alias("sold"))
    # Totals up to the day before the first period, before the change, and at the end of the second.
    ends = F.explode(F.array(*[F.struct(F.lit(i).alias("end"), F.date_add("valid_from", n).alias("day")) for i, n in enumerate((-days - 1, -1, days - 1))]))
    asked = changes.select("*", ends.alias("at")).select(*changes.columns, "at.end", "at.day", F.lit(0).cast("long").alias("sold"))
    timeline = asked.unionByName(daily, allowMissingColumns=True)
    until = W.partitionBy("product_id").orderBy("day").rangeBetween(W.unboundedPreceding, W.currentRow)
    totals = timeline.withColumn("total", F.sum("sold").over(until)).where(F.col("end").isNotNull())
    total = lambda end: F.max(F.when(F.col("end") == end, F.col("total")))
    return totals.groupBy(*changes.columns).agg(
        (total(1) - total(0)).alias("purchases_before"), (total(2) - total(1)).alias("purchases_after")
    )
