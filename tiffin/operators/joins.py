"""Joins between the purchase log and its dimensions.

The purchase log is the only large table, and it is skewed: a bulk catering account holds
a large share of all rows, and a few chain best sellers take a third of all purchases.
So every analysis first collapses purchases to the grain it needs (``purchase_units``):
the aggregation is partial on the map side, so a hot customer or dish crosses the
network as one row per map task rather than as millions of rows. Only then are the
dimensions joined. Where only the dish dimensions are joined and the result is summed to
a coarser key anyway, rows go straight into the joins (``purchase_lines``) and the final
aggregate's partial combine does the same collapsing without a shuffle of its own.
Joins state only keys and conditions; Spark picks broadcast joins for dimensions under
``spark.sql.autoBroadcastJoinThreshold`` (a size check it makes from statistics and, with
adaptive execution, from the actual shuffle size) and sort-merge joins with skew
splitting beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.dates import same_day_months_later

UNITS = "units"


def purchase_units(purchases: DataFrame, keys: list[str], units: str = UNITS) -> DataFrame:
    """Purchases collapsed to ``keys`` with ``units`` = number of rows (repeats included).

    NULL key values form their own groups, exactly as the rows would.
    """
    return purchases.groupBy(*keys).agg(F.count(F.lit(1)).alias(units))


def purchase_lines(purchases: DataFrame, keys: list[str], units: str = UNITS) -> DataFrame:
    """Purchase rows projected to ``keys`` with ``units`` = 1: the shape of ``purchase_units``
    without the collapse.

    For analyses whose next steps are joins to the dish dimensions (menu, earning rules)
    and then an aggregate to a coarser key than ``keys``. Collapsing first would spend a
    whole shuffle on a grain nobody keeps; here the final aggregate's map-side partial
    combine does the collapsing, so a hot customer still crosses the network as one row
    per map task and the plan has a single exchange.
    """
    return purchases.select(*keys, F.lit(1).cast("long").alias(units))


def dish_listings(menu_products: DataFrame, *columns: str) -> DataFrame:
    """The menu rows needed for a join: one row per listing, so a dish listed twice counts twice."""
    return menu_products.select("product_id", *columns)


def with_listings(lines: DataFrame, menu_products: DataFrame, *columns: str) -> DataFrame:
    """Inner-join lines to every menu listing of their dish.

    NULL or unlisted ``product_id`` drops out; a dish listed twice yields two rows.
    """
    return lines.join(dish_listings(menu_products, *columns), "product_id", "inner")


def listed_price_totals(menu_products: DataFrame) -> DataFrame:
    """``product_id, listed_price``: the sum of non-NULL prices over a dish's listings.

    Joining a purchase line to every listing and summing ``price * units`` equals a left
    join to this one-row-per-dish table and ``listed_price * units``, without multiplying
    rows. ``listed_price`` is NULL when every listing lacks a price.
    """
    return menu_products.groupBy("product_id").agg(F.sum("price").alias("listed_price"))


def with_listed_price(lines: DataFrame, menu_products: DataFrame) -> DataFrame:
    """Left-join lines to ``listed_price`` (NULL for unlisted dishes); no line is dropped."""
    return lines.join(listed_price_totals(menu_products), "product_id", "left")


def with_rules(lines: DataFrame, point_rules: DataFrame) -> DataFrame:
    """Left-join each line to its dish's earning rule (``spend_per_point`` NULL when absent)."""
    return lines.join(point_rules.select("product_id", "spend_per_point"), "product_id", "left")


def memberships(gold_members: DataFrame) -> DataFrame:
    """Membership rows able to match a purchase: user and join date both known.

    Repeated rows are kept; each membership row of a user gives its own match.
    """
    return gold_members.select("user_id", "member_since").where(
        F.col("user_id").isNotNull() & F.col("member_since").isNotNull()
    )


def first_join_dates(gold_members: DataFrame) -> DataFrame:
    """One row per member: ``user_id`` and the earliest non-NULL ``member_since``."""
    return (
        gold_members.where(F.col("member_since").isNotNull())
        .groupBy("user_id")
        .agg(F.min("member_since").alias("member_since"))
    )


def day_totals(purchases: DataFrame, menu_products: DataFrame) -> DataFrame:
    """``user_id, order_date, units, spend``: purchase rows and list-price spend per customer and day.

    Membership depends on the customer and the day alone. Joined at this grain, a customer
    has one row per day, so the catering account needs no skew handling. ``spend`` is NULL
    without a priced dish.
    """
    lines = purchase_lines(purchases, ["user_id", "order_date", "product_id"])
    return with_listed_price(lines, menu_products).groupBy("user_id", "order_date").agg(
        F.sum(UNITS).alias(UNITS), F.sum(F.col(UNITS) * F.col("listed_price")).alias("spend")
    )


def match_memberships(
    lines: DataFrame,
    gold_members: DataFrame,
    condition,
    how: str = "inner",
) -> DataFrame:
    """Join lines to membership rows of the same user that satisfy ``condition``.

    ``condition(order_date, member_since)`` returns the date predicate. The user equality
    is the hash key and the date predicate a residual condition, so the join never
    degenerates into a nested loop. NULL user, order date or join date never match.
    """
    m = memberships(gold_members).withColumnRenamed("user_id", "_member_user")
    cond = (F.col("user_id") == F.col("_member_user")) & condition(
        F.col("order_date"), F.col("member_since")
    )
    return lines.join(m, cond, how).drop("_member_user")


def on_or_after(order_date: Column, member_since: Column) -> Column:
    return order_date >= member_since


def on_or_before(order_date: Column, member_since: Column) -> Column:
    return order_date <= member_since


def before(order_date: Column, member_since: Column) -> Column:
    return order_date < member_since


def within_months(months: int):
    """Predicate: ``member_since <= order_date <= member_since + months`` (both ends included)."""

    def predicate(order_date: Column, member_since: Column) -> Column:
        return (order_date >= member_since) & (
            order_date <= same_day_months_later(member_since, months)
        )

    return predicate


def member_on_day(lines: DataFrame, gold_members: DataFrame) -> DataFrame:
    """Lines with ``status`` 'member' when the user had joined by the order day, else 'non_member'.

    A line counts once however many membership rows match: memberships are first reduced
    to each user's earliest join date, which decides membership on any later day.
    """
    joined = first_join_dates(gold_members).withColumnRenamed("user_id", "_member_user")
    cond = (F.col("user_id") == F.col("_member_user")) & (
        F.col("order_date") >= F.col("member_since")
    )
    return (
        lines.join(joined, cond, "left")
        .withColumn(
            "status",
            F.when(F.col("_member_user").isNotNull(), F.lit("member")).otherwise(
                F.lit("non_member")
            ),
        )
        .drop("_member_user", "member_since")
    )
