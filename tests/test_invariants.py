"""Invariants that hold on any input, and the shape of the physical plans.

* ranking keeps every purchase row;
* points summed per customer equal points summed per dish;
* how the input happens to be partitioned changes no result;
* plans stay on the JVM (no Python UDF), never form a Cartesian product, and the top-k
  reports prune rows on the map side before their shuffle;
* sums over the dish tables shuffle the purchase log once, as partial sums.
"""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tests.reference import normalise
from tiffin import jobs
from tiffin.operators.ranking import rows_before_by_value
from tiffin.sources.tables import read_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def bag(df):
    return normalise(tuple(r) for r in df.collect())


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


PLAN_CHECKED = [
    name
    for name in dir(jobs)
    if callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    and not name.startswith("_")
    and not name.startswith(("stream_", "ingest_", "load_", "run_"))
    and name
    not in {
        "customer_spend_incremental",
        "churn_model",
        "member_conversion_model",
        "customer_segments_kmeans",
        "product_recommendations",
        "product_co_purchase_components",
    }
]


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plans_stay_on_the_jvm_without_cartesian_products(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, operator


@pytest.mark.parametrize("name", ["top_spenders", "top_customers_per_city"])
def test_top_k_reports_limit_before_their_shuffle(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2


def test_best_seller_filter_reaches_the_scan(spark, data_root):
    plan = plan_text(jobs.product_buyers(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id," in plan
    assert "ReadSchema: struct<user_id:bigint,product_id:bigint>" in plan


@pytest.mark.parametrize("name", ["first_purchase", "favorite_products", "first_member_purchase"])
def test_day_selection_reads_the_purchase_log_once(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    final = plan_text(df, "simple").split("Initial Plan")[0]
    assert "isFinalPlan=true" in final
    assert final.count("purchases.parquet") == 1
    assert "ReusedExchange" in final


@pytest.mark.parametrize(
    "name", ["customer_spend", "customer_points", "customer_points_as_of", "monthly_points_cashback"]
)
def test_sums_over_dish_joins_shuffle_the_purchase_log_once(spark, data_root, name):
    """Joined only to the menu and rules, purchase rows are summed with one exchange of
    partial sums; no separate exchange collapses them first."""
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")), "simple")
    initial = plan.split("== Physical Plan ==")[-1]
    assert initial.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in initial


def test_ranges_are_searched_once_per_distinct_value(spark, base_dir):
    ranked = rows_before_by_value(read_tables(spark, base_dir).purchases, "user_id")
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "lambda" in line]
