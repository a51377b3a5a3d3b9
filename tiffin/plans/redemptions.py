"""Analyses of loyalty points spent on cashback.

Rows of ``redemptions`` that agree in redemption_id are copies and count once. Points are summed as
whole numbers of 1/10000 point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tiffin.functions.dates import month_start, same_day_months_later, utc_day
from tiffin.functions.points import POINT_SCALE, cashback, flat_units, point_units, units_to_points
from tiffin.operators.joins import first_join_dates, purchase_lines, with_listings, with_rules
from tiffin.plans.rewards import FIRST_YEAR_MONTHS, FIRST_YEAR_POINTS_PER_RUPEE, earned_points

ONE_POINT = 10**POINT_SCALE


def earned_units(purchases: DataFrame, menu_products: DataFrame, point_rules: DataFrame, *keys: str) -> DataFrame:
    """``keys, earned``: units that purchases of listed dishes earned, 0 if none has a rule and a price."""
    lines = with_listings(purchase_lines(purchases, [*keys, "product_id"]), menu_products, "price")
    earned = point_units(F.col("price"), F.col("spend_per_point"))
    sums = with_rules(lines, point_rules).groupBy(*keys).agg(F.sum(earned).alias("earned"))
    return sums.withColumn("earned", F.coalesce("earned", F.lit(0)))


def net_points_balance(
    redemptions: DataFrame, purchases: DataFrame, menu_products: DataFrame, point_rules: DataFrame
) -> DataFrame:
    """``user_id, earned_points, redeemed_points, balance``: points each customer still holds.

    Undated purchases earn too. NULL points count as 0; a balance may be negative.
    """
    earned = earned_units(purchases.where(F.col("user_id").isNotNull()), menu_products, point_rules, "user_id")
    spent = redemptions.dropDuplicates(["redemption_id"]).where(F.col("user_id").isNotNull())
    both = earned.withColumn("redeemed", F.lit(0).cast("long")).unionByName(
        spent.select("user_id", F.lit(0).cast("long").alias("earned"), F.coalesce("points", F.lit(0)).alias("redeemed"))
    )
    sums = both.groupBy("user_id").agg(F.sum("earned").alias("earned"), F.sum("redeemed").alias("redeemed_points"))
    balance = units_to_points(F.col("earned") - F.col("redeemed_points") * ONE_POINT)
    return sums.select("user_id", units_to_points(F.col("earned")).alias("earned_points"), "redeemed_points", balance.alias("balance"))


def overdrawn_redemptions(
    redemptions: DataFrame, purchases: DataFrame, menu_products: DataFrame, point_rules: DataFrame
) -> DataFrame:
    """``redemption_id, user_id, redeemed_at, points, available``: redemptions of more points than the
    customer held at that moment.

    Purchases count from the start of their day, redemptions in the order of their time and id. What a
    customer held is a running sum in two steps, over the totals of their days and within each day, so
    even the catering account is at most a row per day, and then a day, in one task.
    """
    spent = (
        redemptions.where(F.col("user_id").isNotNull() & F.col("points").isNotNull())
        .dropDuplicates(["redemption_id"])
        .select("redemption_id", "user_id", "redeemed_at", "points", utc_day(F.col("redeemed_at")).alias("day"))
    )
    dated = purchases.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    earned = earned_units(dated, menu_products, point_rules, "user_id", "order_date").withColumnRenamed("order_date", "day")
    redeemed = spent.groupBy("user_id", "day").agg(F.sum("points").alias("redeemed"))
    days = (
        earned.unionByName(redeemed, allowMissingColumns=True)
        .groupBy("user_id", "day")
        .agg(F.sum("earned").alias("earned"), F.sum("redeemed").alias("redeemed"))
    )
    by_day = W.partitionBy("user_id").orderBy("day")
    earned_by_then = F.coalesce(F.sum("earned").over(by_day), F.lit(0))
    redeemed_before = F.coalesce(F.sum("redeemed").over(by_day.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    opening = days.select("user_id", "day", "redeemed", (earned_by_then - redeemed_before * ONE_POINT).alias("opening"))
    in_day = W.partitionBy("user_id", "day").orderBy("redeemed_at", "redemption_id").rowsBetween(W.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("points").over(in_day), F.lit(0))
    held = spent.withColumn("earlier", earlier).join(opening.where(F.col("redeemed").isNotNull()), ["user_id", "day"])
    available = F.col("opening") - F.col("earlier") * ONE_POINT
    return held.where(F.col("points") * ONE_POINT > available).select(
        "redemption_id", "user_id", "redeemed_at", "points", units_to_points(available).alias("available")
    )


def loyalty_statements(
    redemptions: DataFrame, purchases: DataFrame, menu_products: DataFrame, point_rules: DataFrame, gold_members: DataFrame
) -> DataFrame:
    """``user_id, month, spend, earned_points, redeemed_points, balance``: a statement for each customer and
    month with a purchase of a listed dish or a redemption.

    In the year from their earliest join date on, members earn the flat first-year rate on every dish.
    Which rate applies depends on the customer and the day alone, so it is chosen on daily sums. The
    balance runs over a customer's months.
    """
    zero = F.lit(0).cast("long")
    dated = purchases.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    lines = earned_points(purchase_lines(dated, ["user_id", "order_date", "product_id"]), menu_products, point_rules)
    days = lines.groupBy("user_id", "order_date").agg(
        F.coalesce(F.sum(F.col("price") * F.col("units")), zero).alias("spend"), F.coalesce(F.sum("point_units"), zero).alias("regular")
    )
    since = F.col("member_since")
    first_year = F.col("order_date").between(since, same_day_months_later(since, FIRST_YEAR_MONTHS))
    flat = F.col("spend") * flat_units(FIRST_YEAR_POINTS_PER_RUPEE)
    earned = days.join(first_join_dates(gold_members), "user_id", "left").select(
        "user_id", month_start(F.col("order_date")).alias("month"), "spend",
        F.when(first_year, flat).otherwise(F.col("regular")).alias("earned"), zero.alias("redeemed"),
    )
    spent = redemptions.dropDuplicates(["redemption_id"]).where(F.col("user_id").isNotNull()).select(
        "user_id", month_start(utc_day(F.col("redeemed_at"))).alias("month"), zero.alias("spend"),
        zero.alias("earned"), F.coalesce("points", zero).alias("redeemed"),
    )
    sums = ("spend", "earned", "redeemed")
    months = earned.unionByName(spent).groupBy("user_id", "month").agg(*[F.sum(name).alias(name) for name in sums])
    until = W.partitionBy("user_id").orderBy("month").rowsBetween(W.unboundedPreceding, W.currentRow)
    return months.select(
        "user_id", "month", "spend", units_to_points(F.col("earned")).alias("earned_points"), F.col("redeemed").alias("redeemed_points"),
        units_to_points(F.sum(F.col("earned") - F.col("redeemed") * ONE_POINT).over(until)).alias("balance"),
    )


def points_liability_by_age(
    redemptions: DataFrame, purchases: DataFrame, menu_products: DataFrame, point_rules: DataFrame
) -> DataFrame:
    """``month, earned_points, outstanding_points, holders, outstanding_cashback``: points not yet redeemed,
    by the month in which they were earned.

    Redemptions use up a customer's oldest points first, those of undated purchases before all others.
    What is left of a month is the part of the running total that exceeds all that the customer redeemed.
    """
    known = purchases.where(F.col("user_id").isNotNull()).withColumn("month", month_start(F.col("order_date")))
    priced = menu_products.select("product_id", F.greatest("price", F.lit(0)).alias("price"))
    earned = earned_units(known, priced, point_rules, "user_id", "month").where(F.col("earned") > 0)
    spent = redemptions.dropDuplicates(["redemption_id"]).groupBy("user_id").agg(
        (F.sum(F.greatest("points", F.lit(0))) * ONE_POINT).alias("redeemed")
    )
    until = W.partitionBy("user_id").orderBy(F.col("month").asc_nulls_first()).rowsBetween(W.unboundedPreceding, W.currentRow)
    unused = F.sum("earned").over(until) - F.coalesce("redeemed", F.lit(0))
    left = earned.join(spent, "user_id", "left").select(
        "user_id", "month", "earned", F.greatest(F.lit(0), F.least("earned", unused)).alias("left")
    )
    months = left.groupBy("month").agg(
        units_to_points(F.sum("earned")).alias("earned_points"),
        units_to_points(F.sum("left")).alias("outstanding_points"),
        F.count_if(F.col("left") > 0).alias("holders"),
    )
    return months.withColumn("outstanding_cashback", cashback(F.col("outstanding_points")))


def redemption_response(redemptions: DataFrame, purchases: DataFrame, days: int = 28) -> DataFrame:
    """``points, redemptions, visit_days_before, visit_days_after``: days on which customers bought anything in
    the ``days`` days before a redemption and in those after it, by size of the redemption.

    Redemptions too close to either end of the purchase log are left out. Visit days of a period are the
    difference of two running totals, taken once per customer and day however many redemptions share it.
    """
    first, last = (purchases.select(end("order_date")).scalar() for end in (F.min, F.max))
    spent = (
        redemptions.dropDuplicates(["redemption_id"]).where(F.col("user_id").isNotNull())
        .groupBy("user_id", utc_day(F.col("redeemed_at")).alias("spent_on"), "points").agg(F.count("*").alias("n"))
        .where((F.date_sub("spent_on", days) >= first) & (F.date_add("spent_on", days) <= last))
    )
    visits = purchases.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "user_id", F.col("order_date").alias("day")
    ).distinct().withColumn("visit", F.lit(1))
    # Totals up to the days before and at the end of each of the two periods.
    ends = [F.struct(F.lit(sign).alias("before"), F.lit(0).alias("after"), F.date_add("spent_on", n).alias("day")) for sign, n in ((-1, -days - 1), (1, -1))]
    ends += [F.struct(F.lit(0).alias("before"), F.lit(sign).alias("after"), F.date_add("spent_on", n).alias("day")) for sign, n in ((-1, 0), (1, days))]
    asked = spent.select("user_id", "spent_on").distinct().select("user_id", "spent_on", F.inline(F.array(*ends)))
    until = W.partitionBy("user_id").orderBy("day").rangeBetween(W.unboundedPreceding, W.currentRow)
    totals = asked.unionByName(visits, allowMissingColumns=True).withColumn("total", F.coalesce(F.sum("visit").over(until), F.lit(0)))
    periods = totals.where(F.col("spent_on").isNotNull()).groupBy("user_id", "spent_on").agg(
        *[F.sum(F.col(side) * F.col("total")).alias(side) for side in ("before", "after")]
    )
    return spent.join(periods, ["user_id", "spent_on"]).groupBy("points").agg(
        F.sum("n").alias("redemptions"),
        F.sum(F.col("n") * F.col("before")).alias("visit_days_before"),
        F.sum(F.col("n") * F.col("after")).alias("visit_days_after"),
    )
