"""Cohorts and the membership life cycle: retention, conversion, behaviour around joining.

A customer's signup date is the earliest non-NULL ``signup_date`` of its ``app_users``
rows; a member's join date is the earliest non-NULL ``member_since``. Both tables are
reduced to one row per customer before they meet the purchase log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.dates import month_start, same_day_months_later
from tiffin.operators.joins import day_totals, first_join_dates, purchase_units, with_listed_price

# Month ends reported by the membership count: the whole order period.
PERIOD_START = dt.date(2014, 1, 1)
PERIOD_END = dt.date(2021, 12, 31)


def signup_dates(app_users: DataFrame) -> DataFrame:
    """``user_id, signup_date``: earliest non-NULL signup per customer (others left out)."""
    return (
        app_users.where(F.col("signup_date").isNotNull())
        .groupBy("user_id")
        .agg(F.min("signup_date").alias("signup_date"))
    )


def _months_between(later_month, earlier_month) -> F.Column:
    return F.months_between(later_month, earlier_month).cast("int")


def signup_cohort_retention(app_users: DataFrame, purchases: DataFrame) -> DataFrame:
    """``cohort_month, months_since, cohort_size, active_users, retention`` by signup month."""
    cohorts = signup_dates(app_users).select(
        "user_id", month_start(F.col("signup_date")).alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_months = (
        purchases.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .select("user_id", month_start(F.col("order_date")).alias("month"))
        .distinct()
    )
    active = (
        active_months.join(cohorts, "user_id")
        .withColumn("months_since", _months_between(F.col("month"), F.col("cohort_month")))
        .where(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.col("active_users").cast("long").alias("active_users"),
        (F.col("active_users") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def first_purchase_delay(app_users: DataFrame, purchases: DataFrame) -> DataFrame:
    """``user_id, signup_date, first_order_date, days_to_first_order`` (negative if before signup)."""
    first_orders = (
        purchases.where(F.col("order_date").isNotNull())
        .groupBy("user_id")
        .agg(F.min("order_date").alias("first_order_date"))
    )
    return signup_dates(app_users).join(first_orders, "user_id").select(
        "user_id",
        "signup_date",
        "first_order_date",
        F.datediff("first_order_date", "signup_date").alias("days_to_first_order"),
    )


def membership_cohort_spend(
    gold_members: DataFrame, purchases: DataFrame, menu_products: DataFrame, span: int = 12
) -> DataFrame:
    """``cohort_month, month_offset, members, active_members, spend`` for offsets -span..span.

    Members are grouped by join month; each purchase month is placed at its offset from
    the cohort month. Purchases are collapsed to (customer, month, dish) first.
    """
    joins = first_join_dates(gold_members).select(
        "user_id", month_start(F.col("member_since")).alias("cohort_month")
    )
    sizes = joins.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("members"))
    dated = purchases.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    lines = purchase_units(
        dated.withColumn("month", month_start(F.col("order_date"))),
        ["user_id", "month", "product_id"],
    )
    placed = (
        lines.join(joins, "user_id")
        .withColumn("month_offset", _months_between(F.col("month"), F.col("cohort_month")))
        .where(F.col("month_offset").between(-span, span))
    )
    priced = with_listed_price(placed, menu_products)
    activity = priced.groupBy("cohort_month", "month_offset").agg(
        F.count_distinct("user_id").cast("long").alias("active_members"),
        F.coalesce(F.sum(F.col("units") * F.col("listed_price")), F.lit(0))
        .cast("long")
        .alias("spend"),
    )
    return activity.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        F.col("members").cast("long").alias("members"),
        "active_members",
        "spend",
    )


def days_to_first_member_purchase(gold_members: DataFrame, purchases: DataFrame) -> DataFrame:
    """``user_id, member_since, first_order_date, days_to_first_order`` per member (NULLs if none)."""
    joins = first_join_dates(gold_members).where(F.col("user_id").isNotNull())
    days = (
        purchases.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .select("user_id", "order_date")
        .distinct()
    )
    after = (
        days.join(joins, "user_id")
        .where(F.col("order_date") >= F.col("member_since"))
        .groupBy("user_id")
        .agg(F.min("order_date").alias("first_order_date"))
    )
    return joins.join(after, "user_id", "left").select(
        "user_id",
        "member_since",
        "first_order_date",
        F.datediff("first_order_date", "member_since").alias("days_to_first_order"),
    )


def members_as_of(gold_members: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """``month_end, members, new_members`` at every month end from 2014-01-31 to 2021-12-31.

    Join dates collapse to counts per month; the month-end calendar (96 rows) carries a
    running sum, with joins before the period folded into its first month's base.
    """
    spark = spark or gold_members.sparkSession
    joins = first_join_dates(gold_members)
    start = F.lit(PERIOD_START).cast("date")
    per_month = joins.groupBy(month_start(F.col("member_since")).alias("_m")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    folded = per_month.groupBy(F.greatest(F.col("_m"), start).alias("month")).agg(
        F.sum("_n").alias("_cumulative_add"),
        F.sum(F.when(F.col("_m") >= start, F.col("_n")).otherwise(0)).alias("new_members"),
    )
    months = (PERIOD_END.year - PERIOD_START.year) * 12 + PERIOD_END.month - PERIOD_START.month + 1
    calendar = spark.range(months).select(
        F.add_months(start, F.col("id").cast("int")).alias("month")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(folded, "month", "left").select(
        F.last_day("month").alias("month_end"),
        F.coalesce(F.sum("_cumulative_add").over(running), F.lit(0)).cast("long").alias("members"),
        F.coalesce("new_members", F.lit(0)).cast("long").alias("new_members"),
    )


def membership_conversion(app_users: DataFrame, gold_members: DataFrame) -> DataFrame:
    """``signup_month, users, members, conversion_rate, avg_days_to_join`` by signup month."""
    users = signup_dates(app_users)
    joined = users.join(first_join_dates(gold_members), "user_id", "left")
    return joined.groupBy(month_start(F.col("signup_date")).alias("signup_month")).agg(
        F.count(F.lit(1)).cast("long").alias("users"),
        F.count("member_since").cast("long").alias("members"),
        (F.count("member_since") / F.count(F.lit(1))).cast("double").alias("conversion_rate"),
        F.avg(F.datediff("member_since", "signup_date")).cast("double").alias("avg_days_to_join"),
    )


def member_before_after(
    purchases: DataFrame, gold_members: DataFrame, menu_products: DataFrame
) -> DataFrame:
    """``user_id, member_since, orders_before, orders_after, spend_before, spend_after``."""
    joins = first_join_dates(gold_members).where(F.col("user_id").isNotNull())
    dated = purchases.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    placed = day_totals(dated, menu_products).join(joins, "user_id")
    is_before = F.col("order_date") < F.col("member_since")
    stats = placed.groupBy("user_id").agg(
        F.sum(F.when(is_before, F.col("units")).otherwise(0)).alias("orders_before"),
        F.sum(F.when(~is_before, F.col("units")).otherwise(0)).alias("orders_after"),
        F.sum(F.when(is_before, F.col("spend"))).alias("spend_before"),
        F.sum(F.when(~is_before, F.col("spend"))).alias("spend_after"),
    )
    return joins.join(stats, "user_id", "left").select(
        "user_id",
        "member_since",
        *[
            F.coalesce(c, F.lit(0)).cast("long").alias(c)
            for c in ["orders_before", "orders_after", "spend_before", "spend_after"]
        ],
    )


def member_spend_uplift(
    gold_members: DataFrame, purchases: DataFrame, menu_products: DataFrame, months: int = 12
) -> DataFrame:
    """``user_id, member_since, spend_before, spend_after, uplift``: the year before joining
    against the year after (same calendar day a year away, 29 February to 28 February)."""
    joins = first_join_dates(gold_members).where(F.col("user_id").isNotNull())
    dated = purchases.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    window_start = same_day_months_later(F.col("member_since"), -months)
    window_end = same_day_months_later(F.col("member_since"), months)
    placed = day_totals(dated, menu_products).join(joins, "user_id").where(
        (F.col("order_date") >= window_start) & (F.col("order_date") < window_end)
    )
    is_before = F.col("order_date") < F.col("member_since")
    stats = placed.groupBy("user_id").agg(
        F.sum(F.when(is_before, F.col("spend"))).alias("spend_before"),
        F.sum(F.when(~is_before, F.col("spend"))).alias("spend_after"),
    )
    result = joins.join(stats, "user_id", "left").select(
        "user_id",
        "member_since",
        F.coalesce("spend_before", F.lit(0)).cast("long").alias("spend_before"),
        F.coalesce("spend_after", F.lit(0)).cast("long").alias("spend_after"),
    )
    return result.withColumn("uplift", F.col("spend_after") - F.col("spend_before"))


RETENTION_MONTHS = [1, 3, 6, 12]


def member_retention_by_tenure(
    purchases: DataFrame, gold_members: DataFrame, months: list[int] = RETENTION_MONTHS
) -> DataFrame:
    """``join_month, members, retained_<k>m ...``: share of each join month's members still
    ordering ``k`` months after joining.

    A member (earliest non-NULL join date) is retained at ``k`` months when they have a
    dated purchase on or after the day ``k`` calendar months after joining (29 February
    maps to the month's last day). Members without purchases count as not retained. Each
    member's last order day is one partial aggregate, so the hot catering account costs
    one row per map task.
    """
    joins = first_join_dates(gold_members)
    last_order = (
        purchases.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("user_id")
        .agg(F.max("order_date").alias("_last"))
    )
    members = joins.join(last_order, "user_id", "left")
    retained = [
        F.avg(
            F.when(F.col("_last") >= F.add_months("member_since", k), 1.0).otherwise(0.0)
        ).alias(f"retained_{k}m")
        for k in months
    ]
    return members.groupBy(month_start(F.col("member_since")).alias("join_month")).agg(
        F.count(F.lit(1)).cast("long").alias("members"), *retained
    )


def membership_effect(purchases: DataFrame, menu_products: DataFrame, gold_members: DataFrame) -> DataFrame:
    """``join_month, members, others, member_change, other_change, effect``: how spend changed from the year before
    a month to the year after it, for customers who joined in it and for those who had not joined a year later.

    Only customers who bought something in the year before count. Each such customer and month is told from
    the customer's last month with a purchase before it, so sums over neighbouring months give the change.
    """
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    dated = purchases.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    first, last = (number(dated.select(end("order_date")).scalar()) for end in (F.min, F.max))
    spend = day_totals(dated, menu_products).groupBy("user_id", number(F.col("order_date")).alias("bought")).agg(
        F.coalesce(F.sum("spend"), F.lit(0)).alias("spend")
    )
    history = Window.partitionBy("user_id").orderBy("bought")
    total = lambda start, end: F.coalesce(F.sum("spend").over(history.rangeBetween(start, end)), F.lit(0))
    around = spend.select(
        "user_id", "bought", F.lead("bought").over(history).alias("next"),
        F.array(*[total(n + 1, n + 12) - total(n - 12, 0) for n in range(1, 13)]).alias("changes"),
    )
    # A customer whose sign-ups all lack a date is neither a member nor known not to be one.
    joined = gold_members.groupBy("user_id").agg(F.coalesce(number(F.min("member_since")), F.lit(0)).alias("joined"))
    member = F.col("joined") == F.col("month")
    other = F.col("joined").isNull() | (F.col("joined") > F.col("month") + 12)
    changes = (
        around.join(joined, "user_id", "left")
        .select("bought", "next", "joined", F.posexplode("changes").alias("position", "change"))
        .withColumn("month", F.col("bought") + F.col("position") + 1)
        .where(F.col("month").between(first + 12, last - 12) & (F.col("next").isNull() | (F.col("month") <= F.col("next"))))
    )
    means = changes.groupBy("month").agg(
        F.count_if(member).alias("members"), F.count_if(other).alias("others"),
        F.avg(F.when(member, F.col("change"))).alias("member_change"), F.avg(F.when(other, F.col("change"))).alias("other_change"),
    )
    return means.where((F.col("members") > 0) & (F.col("others") > 0)).select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("join_month"),
        "members", "others", "member_change", "other_change", (F.col("member_change") - F.col("other_change")).alias("effect"),
    )
