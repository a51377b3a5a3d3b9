"""Approximate analyses stay within their promised error of the exact answer.

The exact answers come from DuckDB over the same Parquet files, so they share no code
with the Spark plans.
"""

from __future__ import annotations

import os

import pytest

from tests.reference import duckdb_rows
from tiffin import jobs

FOLDERS = ["sf0.01", "odd"]


def folder_path(data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


def exact(base_dir, sql):
    return dict(duckdb_rows(base_dir, sql)[1])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job, group, counted",
    [
        ("approx_visit_days", "user_id", "order_date"),
        ("approx_product_buyers", "product_id", "user_id"),
        ("approx_daily_active_users", "order_date", "user_id"),
    ],
)
def test_distinct_estimates_within_five_percent(spark, data_root, folder, job, group, counted):
    base_dir = folder_path(data_root, folder)
    truth = exact(
        base_dir,
        f"SELECT {group}, COUNT(DISTINCT {counted}) FROM purchases "
        f"WHERE {group} IS NOT NULL AND {counted} IS NOT NULL GROUP BY {group}",
    )
    got = {r[0]: r[1] for r in getattr(jobs, job)(spark, base_dir).collect()}
    assert set(got) == set(truth)
    worst = max(abs(got[k] - v) / v for k, v in truth.items())
    assert worst <= 0.05


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_products_reported_with_accurate_shares(spark, data_root, folder):
    base_dir = folder_path(data_root, folder)
    share = exact(
        base_dir,
        "SELECT product_id, COUNT(*) / SUM(COUNT(*)) OVER () FROM purchases "
        "WHERE product_id IS NOT NULL GROUP BY product_id",
    )
    got = {r[0]: r[1] for r in jobs.approx_heavy_products(spark, base_dir).collect()}
    assert {p for p, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[p] >= 0.005 for p in got)
    assert all(abs(got[p] - share[p]) <= 0.1 * share[p] for p in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_spend_quantiles_within_rank_error(spark, data_root, folder):
    base_dir = folder_path(data_root, folder)
    totals = sorted(
        v
        for _, v in duckdb_rows(
            base_dir,
            "SELECT p.user_id, SUM(m.price) AS t FROM purchases p "
            "JOIN menu_products m ON p.product_id = m.product_id "
            "WHERE p.user_id IS NOT NULL GROUP BY p.user_id HAVING SUM(m.price) IS NOT NULL",
        )[1]
    )
    n = len(totals)
    got = {r[0]: r[1] for r in jobs.approx_spend_quantiles(spark, base_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, value in got.items():
        rank = sum(1 for t in totals if t <= value)
        assert value in totals
        assert abs(rank - q * n) <= 0.01 * n
