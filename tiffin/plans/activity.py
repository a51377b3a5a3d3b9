"""Ordering activity over time: revenue, visits, gaps, streaks, recency, cities.

As elsewhere, purchases are collapsed to the grain an analysis needs before a join on
the customer, and windows only ever run over per-(customer, day) rows, whose number per
customer is bounded by the calendar rather than by how much the customer buys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.dates import month_start
from tiffin.functions.points import point_units, units_to_points
from tiffin.functions.text import normalise_city
from tiffin.operators.joins import (
    day_totals,
    member_on_day,
    purchase_units,
    with_listed_price,
    with_listings,
    with_rules,
)
from tiffin.operators.ranking import (
    rows_before_by_value,
    keep_extreme_day,
    keep_group_max,
    top_with_ties,
)
from tiffin.plans.customers import spend_per_customer

DEFAULT_AS_OF = dt.date(2021, 12, 31)

# Price bands for the revenue mix: label and inclusive lower bound in rupees, ascending.
PRICE_BANDS = [("0-99", 0), ("100-249", 100), ("250-499", 250), ("500-999", 500), ("1000+", 1000)]


def _dated(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("order_date").isNotNull())


def _known_visits(purchases: DataFrame) -> DataFrame:
    """Distinct (customer, day) pairs with both known: the visit days."""
    return (
        purchases.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .select("user_id", "order_date")
        .distinct()
    )


def daily_revenue(purchases: DataFrame, menu_products: DataFrame) -> DataFrame:
    """``order_date, purchase_rows, buyers, revenue`` per order day.

    Rows count every purchase of the day; buyers are distinct known customers; revenue
    sums list prices over every listing of each dish (0 when nothing is listed).
    """
    lines = purchase_units(_dated(purchases), ["order_date", "user_id", "product_id"])
    priced = with_listed_price(lines, menu_products)
    return priced.groupBy("order_date").agg(
        F.sum("units").cast("long").alias("purchase_rows"),
        F.count_distinct("user_id").cast("long").alias("buyers"),
        F.coalesce(F.sum(F.col("units") * F.col("listed_price")), F.lit(0))
        .cast("long")
        .alias("revenue"),
    )


def monthly_revenue_by_status(
    purchases: DataFrame, gold_members: DataFrame, menu_products: DataFrame
) -> DataFrame:
    """``month, status, purchase_rows, buyers, revenue``: monthly activity of members and others.

    A purchase is 'member' when its customer had joined gold by the order day.
    """
    status = member_on_day(day_totals(_dated(purchases), menu_products), gold_members)
    return status.groupBy(month_start(F.col("order_date")).alias("month"), "status").agg(
        F.sum("units").cast("long").alias("purchase_rows"),
        F.count_distinct("user_id").cast("long").alias("buyers"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("long").alias("revenue"),
    )


def monthly_top_products(purchases: DataFrame) -> DataFrame:
    """``month, product_id, purchase_count``: each month's most purchased dish or dishes."""
    known = purchases.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
    counts = known.groupBy(month_start(F.col("order_date")).alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("purchase_count")
    )
    return keep_group_max(counts, ["month"], "purchase_count").select(
        "month", "product_id", "purchase_count"
    )


def product_sales_summary(menu_products: DataFrame, purchases: DataFrame) -> DataFrame:
    """``product_id, purchase_rows, buyers, first_order_date, last_order_date`` per listed dish.

    Dishes never bought report zero counts and NULL dates; unlisted dishes are not reported.
    """
    stats = purchases.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.count_distinct("user_id").alias("buyers"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    listed = menu_products.select("product_id").distinct()
    return listed.join(stats, "product_id", "left").select(
        "product_id",
        F.coalesce("purchase_rows", F.lit(0)).cast("long").alias("purchase_rows"),
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        "first_order_date",
        "last_order_date",
    )


def price_band(price) -> F.Column:
    """The revenue-mix band of a list price ('unknown' when NULL); lower bounds included."""
    band = F.when(price.isNull(), F.lit("unknown"))
    for label, lower in reversed(PRICE_BANDS[1:]):
        band = band.when(price >= lower, F.lit(label))
    return band.otherwise(F.lit(PRICE_BANDS[0][0]))


def price_band_mix(purchases: DataFrame, menu_products: DataFrame) -> DataFrame:
    """``price_band, purchase_rows, revenue, revenue_share`` over listed purchases.

    The share's denominator is a scalar subquery over the handful of band rows.
    """
    lines = purchase_units(purchases, ["product_id"])
    listed = with_listings(lines, menu_products, "price")
    bands = listed.groupBy(price_band(F.col("price")).alias("price_band")).agg(
        F.sum("units").cast("long").alias("purchase_rows"),
        F.coalesce(F.sum(F.col("price") * F.col("units")), F.lit(0)).cast("long").alias("revenue"),
    )
    total = bands.select(F.sum("revenue")).scalar()
    share = F.when(total != 0, F.col("revenue") / total)
    return bands.select("price_band", "purchase_rows", "revenue", share.alias("revenue_share"))


def weekday_pattern(purchases: DataFrame, gold_members: DataFrame) -> DataFrame:
    """``weekday, status, purchase_rows, share``: weekday mix (1 = Monday) of members and others."""
    lines = purchase_units(_dated(purchases), ["order_date", "user_id"])
    status = member_on_day(lines, gold_members)
    iso_weekday = ((F.dayofweek("order_date") + 5) % 7 + 1).cast("int")
    counts = status.groupBy(iso_weekday.alias("weekday"), "status").agg(
        F.sum("units").cast("long").alias("purchase_rows")
    )
    # At most seven rows per status reach this window.
    per_status = Window.partitionBy("status")
    return counts.withColumn(
        "share", F.col("purchase_rows") / F.sum("purchase_rows").over(per_status)
    )


def items_per_visit(purchases: DataFrame) -> DataFrame:
    """``user_id, visits, purchase_rows, avg_items_per_visit, max_items_per_visit``."""
    known = purchases.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    per_day = known.groupBy("user_id", "order_date").agg(F.count(F.lit(1)).alias("items"))
    return per_day.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("items").cast("long").alias("purchase_rows"),
        (F.sum("items") / F.count(F.lit(1))).cast("double").alias("avg_items_per_visit"),
        F.max("items").cast("long").alias("max_items_per_visit"),
    )


def visit_gaps(purchases: DataFrame) -> DataFrame:
    """``user_id, visits, mean_gap_days, max_gap_days`` for customers with two or more visit days."""
    days = _known_visits(purchases)
    w = Window.partitionBy("user_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return (
        gaps.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.min("order_date").alias("_first"),
            F.max("order_date").alias("_last"),
            F.max("gap").cast("int").alias("max_gap_days"),
        )
        .where(F.col("visits") >= 2)
        .select(
            "user_id",
            "visits",
            (F.datediff("_last", "_first") / (F.col("visits") - 1)).alias("mean_gap_days"),
            "max_gap_days",
        )
    )


def visit_streaks(purchases: DataFrame) -> DataFrame:
    """``user_id, longest_streak, streak_start, streaks``: runs of consecutive visit days.

    Consecutive days share ``day_number - row_number``, so each run is one group.
    """
    days = _known_visits(purchases)
    w = Window.partitionBy("user_id").orderBy("order_date")
    islands = days.withColumn(
        "_island", F.date_sub("order_date", F.row_number().over(w))
    )
    runs = islands.groupBy("user_id", "_island").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.min("order_date").alias("start")
    )
    return runs.groupBy("user_id").agg(
        F.max("length").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("length"), F.col("start"))).alias("streak_start"),
        F.count(F.lit(1)).alias("streaks"),
    )


def repeat_buyers_by_product(purchases: DataFrame) -> DataFrame:
    """``product_id, buyers, repeat_buyers, repeat_rate``: buyers who came back for a dish."""
    known = purchases.where(
        F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("order_date").isNotNull()
    )
    per_buyer = known.groupBy("product_id", "user_id").agg(
        F.count_distinct("order_date").alias("days")
    )
    return per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("days") >= 2, True)).alias("repeat_buyers"),
        (F.count(F.when(F.col("days") >= 2, True)) / F.count(F.lit(1))).alias("repeat_rate"),
    )


def lapsed_customers(purchases: DataFrame, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    """``user_id, last_order_date, days_since``: customers silent for more than ``days`` days."""
    cutoff = F.lit(as_of).cast("date")
    known = purchases.where(
        F.col("user_id").isNotNull()
        & F.col("order_date").isNotNull()
        & (F.col("order_date") <= cutoff)
    )
    last = known.groupBy("user_id").agg(F.max("order_date").alias("last_order_date"))
    return last.select(
        "user_id", "last_order_date", F.datediff(cutoff, "last_order_date").alias("days_since")
    ).where(F.col("days_since") > days)


def _quintile_score(worse, total) -> F.Column:
    """``1 + floor(5 * worse / total)`` in exact integer arithmetic."""
    return (F.call_function("div", F.col(worse) * 5, total) + 1).cast("int")


def rfm_scores(purchases: DataFrame, menu_products: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``user_id, recency_days, frequency, monetary, r_score, f_score, m_score``.

    A score is ``1 + floor(5 * w / N)`` where ``w`` counts customers strictly worse on that
    metric, so equal values share a score and 5 is best. ``w`` comes from a distributed
    rank over distinct metric values, never from one global window over all customers.
    The per-customer metrics are read by the total and by each of the three ranks, so they
    are checkpointed once (to the session's checkpoint folder) instead of re-aggregating
    the purchase log for every read.
    """
    cutoff = F.lit(as_of).cast("date")
    known = purchases.where(
        F.col("user_id").isNotNull()
        & F.col("order_date").isNotNull()
        & (F.col("order_date") <= cutoff)
    )
    lines = purchase_units(known, ["user_id", "order_date", "product_id"])
    priced = with_listed_price(lines, menu_products)
    metrics = priced.groupBy("user_id").agg(
        F.datediff(cutoff, F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_date").cast("long").alias("frequency"),
        F.coalesce(F.sum(F.col("units") * F.col("listed_price")), F.lit(0))
        .cast("long")
        .alias("monetary"),
    ).checkpoint()
    total = metrics.select(F.count(F.lit(1))).scalar()
    scored = metrics
    for column, descending, out in [
        ("recency_days", True, "_r_worse"),
        ("frequency", False, "_f_worse"),
        ("monetary", False, "_m_worse"),
    ]:
        ranks = rows_before_by_value(metrics, column, descending, out)
        scored = scored.join(ranks, scored[column].eqNullSafe(ranks["_v"]), "inner").drop("_v")
    return scored.select(
        "user_id",
        "recency_days",
        "frequency",
        "monetary",
        _quintile_score("_r_worse", total).alias("r_score"),
        _quintile_score("_f_worse", total).alias("f_score"),
        _quintile_score("_m_worse", total).alias("m_score"),
    )


def new_customer_products(purchases: DataFrame, menu_products: DataFrame) -> DataFrame:
    """``product_id, first_buyers, first_rows``: listed dishes bought on customers' first day.

    Ordered by ``first_buyers`` descending, then ``product_id``.
    """
    lines = purchase_units(purchases, ["user_id", "order_date", "product_id"])
    listed = with_listings(lines, menu_products)
    first_day = keep_extreme_day(listed, ["user_id"], earliest=True, null_is_earliest=True)
    return (
        first_day.groupBy("product_id")
        .agg(
            F.count_distinct("user_id").cast("long").alias("first_buyers"),
            F.sum("units").cast("long").alias("first_rows"),
        )
        .orderBy(F.col("first_buyers").desc(), F.col("product_id").asc())
    )


def home_cities(app_users: DataFrame) -> DataFrame:
    """``user_id, city``: one normalised home city per customer (the smallest if several)."""
    return app_users.groupBy("user_id").agg(F.min(normalise_city(F.col("city"))).alias("city"))


def spend_by_city(
    purchases: DataFrame, menu_products: DataFrame, app_users: DataFrame
) -> DataFrame:
    """``city, buyers, total_amount``: spend per normalised home city, the NULL city included.

    Spend is first summed per customer, so the city aggregation sees one row per customer.
    """
    spend = spend_per_customer(purchases, menu_products)
    with_city = spend.join(home_cities(app_users), "user_id", "left")
    return with_city.groupBy("city").agg(
        F.count_distinct("user_id").cast("long").alias("buyers"),
        F.sum("total_amount").cast("long").alias("total_amount"),
    )


def top_customers_per_city(
    purchases: DataFrame, menu_products: DataFrame, app_users: DataFrame, k: int = 3
) -> DataFrame:
    """``city, user_id, total_amount, rnk``: the ``k`` biggest spenders of each city, ties kept."""
    spend = spend_per_customer(purchases, menu_products).where(F.col("user_id").isNotNull())
    with_city = spend.join(home_cities(app_users), "user_id", "left")
    return top_with_ties(
        with_city, ["city"], [F.col("total_amount").desc_nulls_last()], k
    ).select("city", "user_id", "total_amount", "rnk")


def customer_profile(
    app_users: DataFrame,
    gold_members: DataFrame,
    purchases: DataFrame,
    menu_products: DataFrame,
    point_rules: DataFrame,
) -> DataFrame:
    """One row per registered customer: signup, membership, visits, dates, spend and points.

    Each part is an aggregate keyed by customer, joined to the customer list. The purchase
    log is read and shuffled once: each dish's listings and earning rule are first folded
    into one row per dish (summed list price and summed exact point units over its
    listings), so a single left join and a single aggregate give the counts, dates, spend
    and points together. Unlisted dishes join NULLs, which the sums skip.
    """
    users = app_users.groupBy("user_id").agg(F.min("signup_date").alias("signup_date"))
    members = gold_members.groupBy("user_id").agg(
        F.lit(True).alias("_named"), F.min("member_since").alias("member_since")
    )
    dishes = (
        with_rules(menu_products.select("product_id", "price"), point_rules)
        .groupBy("product_id")
        .agg(
            F.sum("price").alias("_dish_price"),
            F.sum(point_units(F.col("price"), F.col("spend_per_point"))).alias("_dish_units"),
        )
    )
    activity = purchases.join(dishes, "product_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.count_distinct("order_date").alias("visit_days"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("_dish_price").cast("long").alias("total_amount"),
        units_to_points(F.sum("_dish_units")).alias("total_points"),
    )
    profile = users.join(members, "user_id", "left").join(activity, "user_id", "left")
    return profile.select(
        "user_id",
        "signup_date",
        F.coalesce("_named", F.lit(False)).alias("is_member"),
        "member_since",
        F.coalesce("purchase_rows", F.lit(0)).cast("long").alias("purchase_rows"),
        F.coalesce("visit_days", F.lit(0)).cast("long").alias("visit_days"),
        "first_order_date",
        "last_order_date",
        "total_amount",
        "total_points",
    )


def basket_size_by_status(purchases: DataFrame, gold_members: DataFrame) -> DataFrame:
    """``month, status, visits, purchase_rows, avg_items_per_visit, avg_dishes_per_visit``.

    A visit is a known customer's order day; its items are its purchase rows and its
    dishes the distinct known dishes among them. ``status`` is 'member' when the customer
    had joined gold by that day.
    """
    known = purchases.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    visits = known.groupBy("user_id", "order_date").agg(
        F.count(F.lit(1)).alias("_items"), F.count_distinct("product_id").alias("_dishes")
    )
    return member_on_day(visits, gold_members).groupBy(month_start(F.col("order_date")).alias("month"), "status").agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.sum("_items").cast("long").alias("purchase_rows"),
        F.avg("_items").cast("double").alias("avg_items_per_visit"),
        F.avg("_dishes").cast("double").alias("avg_dishes_per_visit"),
    )


def sales_cube(
    purchases: DataFrame, menu_products: DataFrame, app_users: DataFrame, gold_members: DataFrame
) -> DataFrame:
    """``level, month, city, status, purchase_rows, buyers, revenue``: dated purchases by month, home city and
    membership, with every subtotal.

    ``level`` names the columns a row is broken down by; the others are NULL. Purchases are first summed
    per customer, month and status. As a customer has one city and never leaves the gold tier, comparing
    each such sum with the customer's one before tells in which counts of buyers it is new; added up by
    month, city and status, they give the buyers of every level, and only these few rows are repeated.
    """
    days = day_totals(purchases.where(F.col("order_date").isNotNull()), menu_products)
    months = member_on_day(days, gold_members).groupBy("user_id", month_start(F.col("order_date")).alias("month"), "status").agg(
        F.sum("units").alias("units"), F.sum("spend").alias("spend")
    )
    # In the month of joining, the rows from before it come first.
    history = Window.partitionBy("user_id").orderBy("month", F.desc("status"))
    known = F.col("user_id").isNotNull()
    new = lambda name: known & ~F.lag(name).over(history).eqNullSafe(F.col(name))
    sums = (
        months.select("*", new("month").alias("_new_month"), new("status").alias("_new_status"), new("user_id").alias("_new_user"))
        .join(home_cities(app_users), "user_id", "left").groupBy("month", "city", "status").agg(
            F.sum("units").alias("units"), F.sum("spend").alias("spend"), F.count("user_id").alias("_rows"),
            *[F.count_if(name).alias(name) for name in ("_new_month", "_new_status", "_new_user")],
        )
    )
    kept = ("month", "city", "status")
    by = {name: F.grouping(name) == 0 for name in kept}
    buyers = (
        F.when(by["month"] & by["status"], F.sum("_rows")).when(by["month"], F.sum("_new_month"))
        .when(by["status"], F.sum("_new_status")).otherwise(F.sum("_new_user"))
    )
    cube = sums.cube(*kept).agg(
        F.concat_ws(",", *[F.when(by[name], F.lit(name)) for name in kept]).alias("level"),
        F.sum("units").alias("purchase_rows"),
        buyers.alias("buyers"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("long").alias("revenue"),
    )
    return cube.select("level", *kept, "purchase_rows", "buyers", "revenue")
