"""One entry point per analysis: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is a folder holding the loyalty tables as ``<table>.parquet``. Each job reads
only the tables and columns it needs (the scans prune columns and push filters down),
runs the analysis with its default parameters and returns the lazy result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans import (
    activity,
    approximate,
    baskets,
    cohorts,
    customers,
    incremental,
    membership,
    models,
    orders,
    pricing,
    products,
    quality,
    redemptions,
    rewards,
    runner,
)
from tiffin.session import run_folder
from tiffin.sources import catalog, ingest
from tiffin.sources.store import TableStore
from tiffin.sources.tables import read_tables, table_path
from tiffin.streaming import aggregates
from tiffin.streaming import ingest as streaming_ingest
from tiffin.streaming.sinks import stream_table


def customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total list-price spend of each customer over purchases of listed dishes."""
    t = read_tables(spark, base_dir)
    return customers.customer_spend(t.purchases, t.menu_products)


def visit_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct days on which each customer made a purchase."""
    return customers.visit_days(read_tables(spark, base_dir).purchases)


def first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listed dish each customer bought on their earliest purchase day."""
    t = read_tables(spark, base_dir)
    return customers.first_purchase(t.purchases, t.menu_products)


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most purchased listed dish and how often it was bought."""
    t = read_tables(spark, base_dir)
    return products.top_products(t.purchases, t.menu_products)


def product_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many times each customer bought the default chain best seller."""
    return products.product_buyers(read_tables(spark, base_dir).purchases)


def top_product_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer purchase counts of the computed best-selling listed dish."""
    t = read_tables(spark, base_dir)
    return products.top_product_buyers(t.purchases, t.menu_products)


def favorite_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's most often bought dish or dishes, ties kept."""
    return customers.favorite_products(read_tables(spark, base_dir).purchases)


def purchase_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase ranked newest first within its customer's history."""
    return customers.purchase_ranks(read_tables(spark, base_dir).purchases)


def top_spenders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest-spending customers, ties at the boundary kept."""
    t = read_tables(spark, base_dir)
    return customers.top_spenders(t.purchases, t.menu_products)


def first_member_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases each gold member made on their first purchase day on or after joining."""
    t = read_tables(spark, base_dir)
    return membership.first_member_purchase(t.purchases, t.gold_members)


def last_pre_member_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases each gold member made on their last purchase day up to joining."""
    t = read_tables(spark, base_dir)
    return membership.last_pre_member_purchase(t.purchases, t.gold_members)


def pre_member_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase count and spend of each gold member up to their join date."""
    t = read_tables(spark, base_dir)
    return membership.pre_member_spend(t.purchases, t.gold_members, t.menu_products)


def member_purchase_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase ranked newest first, labelled 'na' unless made as a gold member."""
    t = read_tables(spark, base_dir)
    return membership.member_purchase_ranks(t.purchases, t.gold_members)


def customer_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loyalty points and cashback of each customer, highest points first."""
    t = read_tables(spark, base_dir)
    return rewards.customer_points(t.purchases, t.menu_products, t.point_rules)


def top_points_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dish that has earned customers the most loyalty points."""
    t = read_tables(spark, base_dir)
    return rewards.top_points_products(t.purchases, t.menu_products, t.point_rules)


def first_year_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase in a member's first membership year with its flat points."""
    t = read_tables(spark, base_dir)
    return rewards.first_year_points(t.purchases, t.menu_products, t.gold_members)


# Table dumps --------------------------------------------------------------------------


def scan_gold_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loyalty sign-up row, typed by the declared schema."""
    return read_tables(spark, base_dir).gold_members


def scan_app_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registered-customer row, typed by the declared schema."""
    return read_tables(spark, base_dir).app_users


def scan_menu_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every menu row, typed by the declared schema."""
    return read_tables(spark, base_dir).menu_products


def scan_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase row, repeats included, typed by the declared schema."""
    return read_tables(spark, base_dir).purchases


# Data quality ---------------------------------------------------------------------------

KEYED_TABLES = ["app_users", "gold_members", "menu_products", "point_rules"]
ALL_TABLES = [
    "app_users",
    "gold_members",
    "menu_products",
    "point_rules",
    "purchases",
    "purchase_inserts",
    "member_inserts",
]


def orphan_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases whose customer or dish exists in no reference table."""
    t = read_tables(spark, base_dir)
    return quality.orphan_purchases(t.purchases, t.app_users, t.menu_products)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row, NULL and distinct-value counts for every column of every table."""
    t = read_tables(spark, base_dir)
    return quality.column_profile({name: t.table(name) for name in ALL_TABLES})


def duplicate_purchase_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical purchase rows and how many copies each has."""
    return quality.duplicate_purchase_rows(read_tables(spark, base_dir).purchases)


def late_loaded_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases that landed in the log two or more days after their order date."""
    return quality.late_loaded_purchases(read_tables(spark, base_dir).purchases)


def member_date_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Membership rows with a missing user or date, a repeated user or a join before signup."""
    t = read_tables(spark, base_dir)
    return quality.member_date_anomalies(t.gold_members, t.app_users)


def point_rule_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed dishes without an earning rule, and rules for dishes not on the menu."""
    t = read_tables(spark, base_dir)
    return quality.point_rule_coverage(t.menu_products, t.point_rules)


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every NULL or repeated primary key in the four keyed tables."""
    t = read_tables(spark, base_dir)
    return quality.key_violations({name: t.table(name) for name in KEYED_TABLES})


# Activity over time ---------------------------------------------------------------------


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, buyers and list-price revenue per order day."""
    t = read_tables(spark, base_dir)
    return activity.daily_revenue(t.purchases, t.menu_products)


def monthly_revenue_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly purchases, buyers and revenue of gold members and everyone else."""
    t = read_tables(spark, base_dir)
    return activity.monthly_revenue_by_status(t.purchases, t.gold_members, t.menu_products)


def monthly_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most purchased dish or dishes of each calendar month."""
    return activity.monthly_top_products(read_tables(spark, base_dir).purchases)


def product_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, buyers and first and last order dates of every listed dish."""
    t = read_tables(spark, base_dir)
    return activity.product_sales_summary(t.menu_products, t.purchases)


def price_band_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and revenue by list-price band with each band's revenue share."""
    t = read_tables(spark, base_dir)
    return activity.price_band_mix(t.purchases, t.menu_products)


def weekday_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of purchases on each weekday for members and non-members."""
    t = read_tables(spark, base_dir)
    return activity.weekday_pattern(t.purchases, t.gold_members)


def items_per_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average and largest number of items a customer buys per visit day."""
    return activity.items_per_visit(read_tables(spark, base_dir).purchases)


def visit_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and longest gap between a customer's consecutive visit days."""
    return activity.visit_gaps(read_tables(spark, base_dir).purchases)


def visit_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest run of consecutive visit days of each customer."""
    return activity.visit_streaks(read_tables(spark, base_dir).purchases)


def repeat_buyers_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each dish's buyers who bought it again on a later day."""
    return activity.repeat_buyers_by_product(read_tables(spark, base_dir).purchases)


def lapsed_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with no order in the 180 days before 2021-12-31."""
    return activity.lapsed_customers(read_tables(spark, base_dir).purchases)


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of each customer with 1-to-5 scores."""
    t = read_tables(spark, base_dir)
    return activity.rfm_scores(t.purchases, t.menu_products)


def new_customer_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed dishes customers buy on their first purchase day."""
    t = read_tables(spark, base_dir)
    return activity.new_customer_products(t.purchases, t.menu_products)


def spend_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers and list-price spend per normalised home city."""
    t = read_tables(spark, base_dir)
    return activity.spend_by_city(t.purchases, t.menu_products, t.app_users)


def top_customers_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three highest-spending customers of each home city, ties kept."""
    t = read_tables(spark, base_dir)
    return activity.top_customers_per_city(t.purchases, t.menu_products, t.app_users)


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per registered customer."""
    t = read_tables(spark, base_dir)
    return activity.customer_profile(
        t.app_users, t.gold_members, t.purchases, t.menu_products, t.point_rules
    )


# Cohorts and membership life cycle --------------------------------------------------------


def signup_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly retention of customers grouped by signup month."""
    t = read_tables(spark, base_dir)
    return cohorts.signup_cohort_retention(t.app_users, t.purchases)


def first_purchase_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from each customer's signup to their first order."""
    t = read_tables(spark, base_dir)
    return cohorts.first_purchase_delay(t.app_users, t.purchases)


def membership_cohort_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly activity and spend of gold members by join month, a year either side."""
    t = read_tables(spark, base_dir)
    return cohorts.membership_cohort_spend(t.gold_members, t.purchases, t.menu_products)


def days_to_first_member_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from each gold member's join date to their first order as a member."""
    t = read_tables(spark, base_dir)
    return cohorts.days_to_first_member_purchase(t.gold_members, t.purchases)


def members_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold members and new members at each month end of the order period."""
    return cohorts.members_as_of(read_tables(spark, base_dir).gold_members, spark)


def membership_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each signup month's customers who became gold members."""
    t = read_tables(spark, base_dir)
    return cohorts.membership_conversion(t.app_users, t.gold_members)


def member_before_after(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gold member's purchases and spend before and after joining."""
    t = read_tables(spark, base_dir)
    return cohorts.member_before_after(t.purchases, t.gold_members, t.menu_products)


def member_spend_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gold member's spend in the year before joining against the year after."""
    t = read_tables(spark, base_dir)
    return cohorts.member_spend_uplift(t.gold_members, t.purchases, t.menu_products)


# More rewards -----------------------------------------------------------------------------


def customer_points_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points and cashback each customer had earned by 2020-12-31."""
    t = read_tables(spark, base_dir)
    return rewards.customer_points_as_of(t.purchases, t.menu_products, t.point_rules)


def first_year_points_by_member(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total first-year points and purchase count of each gold member."""
    t = read_tables(spark, base_dir)
    return rewards.first_year_points_by_member(t.purchases, t.menu_products, t.gold_members)


def first_year_top_earner(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gold member who earned the most points in their first membership year."""
    t = read_tables(spark, base_dir)
    return rewards.first_year_top_earner(t.purchases, t.menu_products, t.gold_members)


def points_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily loyalty points and running point balance of each customer."""
    t = read_tables(spark, base_dir)
    return rewards.points_ledger(t.purchases, t.menu_products, t.point_rules)


def monthly_points_cashback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points and cashback each customer earned per calendar month."""
    t = read_tables(spark, base_dir)
    return rewards.monthly_points_cashback(t.purchases, t.menu_products, t.point_rules)


def points_by_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and points earned per earning rate, with each rate's share of all points."""
    t = read_tables(spark, base_dir)
    return rewards.points_by_rate(t.purchases, t.menu_products, t.point_rules)


def member_retention_by_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each join month's members still ordering 1, 3, 6 and 12 months in."""
    t = read_tables(spark, base_dir)
    return cohorts.member_retention_by_tenure(t.purchases, t.gold_members)


def basket_size_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits, items and distinct dishes per visit by month, for members and non-members."""
    t = read_tables(spark, base_dir)
    return activity.basket_size_by_status(t.purchases, t.gold_members)


# Prices, redemptions and the order system --------------------------------------------------


def purchases_at_order_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase with the list price of its order day."""
    t = read_tables(spark, base_dir)
    return pricing.purchases_at_order_price(t.purchases, t.price_history)


def price_change_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases of each dish in the four weeks before and after every change of its list price."""
    t = read_tables(spark, base_dir)
    return pricing.price_change_response(t.purchases, t.price_history)


def net_points_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loyalty points each customer earned, spent and still holds."""
    t = read_tables(spark, base_dir)
    return redemptions.net_points_balance(t.redemptions, t.purchases, t.menu_products, t.point_rules)


def overdrawn_redemptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redemptions of more points than the customer held at that moment."""
    t = read_tables(spark, base_dir)
    return redemptions.overdrawn_redemptions(t.redemptions, t.purchases, t.menu_products, t.point_rules)


def order_log_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the purchase log and the order system disagree on the units a customer bought."""
    t = read_tables(spark, base_dir)
    return orders.order_log_differences(t.purchases, t.app_orders, t.order_lines)


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and list-price value of every order in the order system."""
    t = read_tables(spark, base_dir)
    return orders.order_totals(t.app_orders, t.order_lines, t.price_history)


def gold_offer_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points each non-member earned in the last year and would have earned as a first-year gold member."""
    t = read_tables(spark, base_dir)
    return rewards.gold_offer_candidates(t.purchases, t.menu_products, t.point_rules, t.gold_members)


def loyalty_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly statement of every customer: spend, points earned and redeemed, closing balance."""
    t = read_tables(spark, base_dir)
    return redemptions.loyalty_statements(t.redemptions, t.purchases, t.menu_products, t.point_rules, t.gold_members)


def points_liability_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points not yet redeemed and the cashback they stand for, by the month they were earned."""
    t = read_tables(spark, base_dir)
    return redemptions.points_liability_by_age(t.redemptions, t.purchases, t.menu_products, t.point_rules)


def redemption_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit days in the four weeks before and after redemptions, by their size."""
    t = read_tables(spark, base_dir)
    return redemptions.redemption_response(t.redemptions, t.purchases)


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, buyers and revenue by month, home city and membership status, with every subtotal."""
    t = read_tables(spark, base_dir)
    return activity.sales_cube(t.purchases, t.menu_products, t.app_users, t.gold_members)


def membership_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """How members' spend changed around joining, against customers who had not joined."""
    t = read_tables(spark, base_dir)
    return cohorts.membership_effect(t.purchases, t.menu_products, t.gold_members)


# Raw batch ingestion ----------------------------------------------------------------------
#
# Jobs that write keep their tables, quarantines and stream checkpoints in ``folder``. Called
# again with the same folder, a job goes on where it stopped; without one it starts anew in a
# fresh folder under the cluster's shared folder (``spark.checkpoint.dir``).


def _store(spark: SparkSession, base_dir: str, job: str, folder: str | None, *tables: str) -> TableStore:
    """The job's store, which starts from ``tables`` as they are under ``base_dir``."""
    store = TableStore(spark, os.path.join(folder or run_folder(spark, job), "store"))
    store.adopt({name: table_path(base_dir, name) for name in tables})
    return store


def ingest_purchase_batches(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Validate raw purchase batches and append each accepted line to purchases once."""
    store = _store(spark, base_dir, "ingest_purchase_batches", folder, "purchases")
    ingest.apply_purchase_lines(store, read_tables(spark, base_dir).purchase_inserts)
    return ingest.appended_purchase_lines(store)


def rejected_purchase_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw purchase lines that ingestion rejects, with the raw text and the reason."""
    return ingest.rejected_purchase_rows(read_tables(spark, base_dir).purchase_inserts)


def ingest_member_batches(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Insert raw loyalty sign-ups with one membership per user; quarantine the rest."""
    store = _store(spark, base_dir, "ingest_member_batches", folder, "gold_members")
    ingest.apply_member_lines(store, read_tables(spark, base_dir).member_inserts)
    return ingest.appended_member_lines(store)


def rejected_member_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw loyalty sign-up lines that insertion rejects, with the reason."""
    t = read_tables(spark, base_dir)
    return ingest.rejected_member_rows(t.member_inserts, t.gold_members)


def customer_spend_incremental(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Per-customer spend kept current by merging accepted raw purchase batches."""
    t = read_tables(spark, base_dir)
    state = os.path.join(folder or run_folder(spark, "customer_spend_incremental"), "spend")
    return incremental.customer_spend_incremental(
        spark, t.purchases, t.menu_products, t.purchase_inserts, state
    )


def load_loyalty_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the five loyalty tables into the 'loyalty' namespace, quarantining bad keys."""
    return catalog.load_loyalty_tables(
        spark, read_tables(spark, base_dir), run_folder(spark, "load_loyalty_tables")
    )


def run_customer_analysis(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Run the fourteen customer analyses and write each result under its own name.

    Results that an earlier run left in ``folder`` are replaced.
    """
    t = read_tables(spark, base_dir)
    return runner.run_customer_analysis(
        spark,
        t.purchases,
        t.menu_products,
        t.gold_members,
        t.point_rules,
        folder or run_folder(spark, "run_customer_analysis"),
    )


def refresh_customer_analysis(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Append the delivered batches to the stored tables, then rerun the fourteen analyses on them."""
    store = _store(spark, base_dir, "refresh_customer_analysis", folder, *runner.ANALYSED)
    t = read_tables(spark, base_dir)
    return runner.refresh_customer_analysis(store, t.purchase_inserts, t.member_inserts)


# Streaming ------------------------------------------------------------------------------


def _stream_paths(spark: SparkSession, job: str, folder: str | None) -> tuple[str, str]:
    out = folder or run_folder(spark, job)
    return os.path.join(out, "result"), os.path.join(out, "checkpoint")


def stream_purchase_batches(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest raw purchase batches read as a stream, each accepted line appended once."""
    folder = folder or run_folder(spark, "stream_purchase_batches")
    store = _store(spark, base_dir, "stream_purchase_batches", folder, "purchases")
    lines = stream_table(spark, base_dir, "purchase_inserts")
    return streaming_ingest.stream_purchase_batches(store, lines, os.path.join(folder, "checkpoint"))


def stream_member_batches(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Insert loyalty sign-ups read as a stream, one membership per user."""
    folder = folder or run_folder(spark, "stream_member_batches")
    store = _store(spark, base_dir, "stream_member_batches", folder, "gold_members")
    lines = stream_table(spark, base_dir, "member_inserts")
    return streaming_ingest.stream_member_batches(store, lines, os.path.join(folder, "checkpoint"))


def stream_customer_spend(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Each customer's list-price spend maintained from the purchase log as a stream."""
    sink, checkpoint = _stream_paths(spark, "stream_customer_spend", folder)
    return aggregates.stream_customer_spend(
        spark,
        stream_table(spark, base_dir, "purchases"),
        read_tables(spark, base_dir).menu_products,
        sink,
        checkpoint,
    )


def stream_daily_revenue(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Daily purchases and revenue from the purchase log as a stream, late rows dropped."""
    sink, checkpoint = _stream_paths(spark, "stream_daily_revenue", folder)
    return aggregates.stream_daily_revenue(
        spark,
        stream_table(spark, base_dir, "purchases"),
        read_tables(spark, base_dir).menu_products,
        sink,
        checkpoint,
    )


def stream_first_member_purchase(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Each gold member's first purchase day on or after joining, from the purchase stream."""
    sink, checkpoint = _stream_paths(spark, "stream_first_member_purchase", folder)
    return aggregates.stream_first_member_purchase(
        spark,
        stream_table(spark, base_dir, "purchases"),
        read_tables(spark, base_dir).gold_members,
        sink,
        checkpoint,
    )


def stream_points_balance(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Each customer's loyalty point total maintained from the purchase stream."""
    t = read_tables(spark, base_dir)
    sink, checkpoint = _stream_paths(spark, "stream_points_balance", folder)
    return aggregates.stream_points_balance(
        spark,
        stream_table(spark, base_dir, "purchases"),
        t.menu_products,
        t.point_rules,
        sink,
        checkpoint,
    )


def stream_visit_days(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Each customer's count of distinct visit days maintained from the purchase stream."""
    sink, checkpoint = _stream_paths(spark, "stream_visit_days", folder)
    return aggregates.stream_visit_days(
        spark, stream_table(spark, base_dir, "purchases"), sink, checkpoint
    )


# Approximate ----------------------------------------------------------------------------


def approx_visit_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct visit days of each customer."""
    return approximate.approx_visit_days(read_tables(spark, base_dir).purchases)


def approx_product_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct buyers of each dish."""
    return approximate.approx_product_buyers(read_tables(spark, base_dir).purchases)


def approx_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct buyers on each order day."""
    return approximate.approx_daily_active_users(read_tables(spark, base_dir).purchases)


def approx_heavy_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dishes that each take at least one percent of all purchases."""
    return approximate.approx_heavy_products(read_tables(spark, base_dir).purchases)


def approx_spend_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer spend."""
    t = read_tables(spark, base_dir)
    return approximate.approx_spend_quantiles(t.purchases, t.menu_products)


# Baskets --------------------------------------------------------------------------------


def co_purchased_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of dishes bought on the same customer-day by at least five baskets."""
    return baskets.co_purchased_products(read_tables(spark, base_dir).purchases)


def product_association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Association rules between dishes bought on the same customer-day."""
    return baskets.product_association_rules(read_tables(spark, base_dir).purchases)


def product_co_purchase_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of dishes linked directly or indirectly by co-purchases."""
    return baskets.product_co_purchase_components(spark, read_tables(spark, base_dir).purchases)


# Models ---------------------------------------------------------------------------------


def churn_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score each customer active before 2021-07-01 by their likelihood to stop ordering."""
    t = read_tables(spark, base_dir)
    return models.churn_model(t.purchases, t.app_users, t.gold_members)


def member_conversion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score each non-member by their likelihood to join gold after 2020-01-01."""
    t = read_tables(spark, base_dir)
    return models.member_conversion_model(t.app_users, t.gold_members, t.purchases)


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """List-price spend expected of each customer in the year from 2021-01-01, highest ranked first."""
    t = read_tables(spark, base_dir)
    return models.customer_lifetime_value(t.purchases, t.menu_products)


def customer_segments_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behavioural customer segments from recency, frequency, spend and membership."""
    t = read_tables(spark, base_dir)
    return models.customer_segments_kmeans(
        t.purchases, t.menu_products, t.gold_members, t.app_users
    )


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten listed dishes per customer from implicit feedback in past purchases."""
    t = read_tables(spark, base_dir)
    return models.product_recommendations(t.purchases, t.menu_products)


def product_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily purchases of each listed dish forecast for the next four weeks."""
    t = read_tables(spark, base_dir)
    return models.product_demand_forecast(t.purchases, t.menu_products)
