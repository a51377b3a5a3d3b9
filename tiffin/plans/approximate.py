"""Approximate counts and quantiles for dashboards where a bounded error is acceptable.

Distinct counts use Spark's DataSketches HLL aggregate (``hll_sketch_agg``) with
2^14 registers. While a group holds few values the sketch keeps their hash coupons, so
small counts (a customer's handful of visit days, a dish's few buyers) come out exact;
large groups switch to the register array with about 0.8% relative standard error, far
inside the 5% promised. Quantiles use the Greenwald-Khanna based ``percentile_approx``
with accuracy 10000 (rank error at most 0.01% of the rows). Both are mergeable partial
aggregates, so they shuffle one bounded sketch per group and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.plans.customers import spend_per_customer

# log2 of the register count of the distinct-count sketches.
SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10000
SPEND_QUANTILES = [0.5, 0.9, 0.99]


def _distinct_estimate(purchases: DataFrame, group: str, counted: str, out: str) -> DataFrame:
    """Per ``group``, the sketch estimate of distinct non-NULL ``counted`` values.

    Dates are sketched as their day number, since the sketch takes integers and strings.
    """
    known = purchases.where(F.col(group).isNotNull() & F.col(counted).isNotNull())
    value = F.col(counted)
    if dict(known.dtypes)[counted] == "date":
        value = F.unix_date(value)
    sketch = F.hll_sketch_agg(value, SKETCH_LG_K)
    return known.groupBy(group).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))


def approx_visit_days(purchases: DataFrame) -> DataFrame:
    """``user_id, visit_days_estimate``: estimated distinct order days per customer."""
    return _distinct_estimate(purchases, "user_id", "order_date", "visit_days_estimate")


def approx_product_buyers(purchases: DataFrame) -> DataFrame:
    """``product_id, buyers_estimate``: estimated distinct buyers per dish."""
    return _distinct_estimate(purchases, "product_id", "user_id", "buyers_estimate")


def approx_daily_active_users(purchases: DataFrame) -> DataFrame:
    """``order_date, active_estimate``: estimated distinct buyers per order day."""
    return _distinct_estimate(purchases, "order_date", "user_id", "active_estimate")


def approx_heavy_products(purchases: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``product_id, share_estimate``: dishes taking at least ``min_share`` of all purchases.

    Counts per dish are a partial aggregate whose size is bounded by the menu, so they
    are taken exactly; the shares reported are therefore exact, which satisfies any
    error bound. The total is a scalar subquery.
    """
    known = purchases.where(F.col("product_id").isNotNull())
    counts = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return (
        counts.select("product_id", (F.col("_n") / total).alias("share_estimate"))
        .where(F.col("share_estimate") >= min_share)
    )


def approx_spend_quantiles(
    purchases: DataFrame, menu_products: DataFrame, quantiles: list[float] = SPEND_QUANTILES
) -> DataFrame:
    """``quantile, total_amount``: approximate quantiles of per-customer list-price spend."""
    totals = spend_per_customer(purchases, menu_products).where(
        F.col("user_id").isNotNull() & F.col("total_amount").isNotNull()
    )
    values = totals.agg(
        F.percentile_approx("total_amount", quantiles, QUANTILE_ACCURACY).alias("_values")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("_values").alias("total_amount")))).select(
        F.col("quantile").cast("double").alias("quantile"),
        F.col("total_amount").cast("long").alias("total_amount"),
    )
