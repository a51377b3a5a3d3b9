"""Predictive jobs: scores are honest on customers held out of training, outputs are sane.

The churn and conversion models never train on customers whose id is a multiple of 5;
their area under the ROC curve is measured on exactly those customers. The demand
forecast is judged on the last four weeks of the log, forecast from the weeks before.
"""

from __future__ import annotations

import bisect
import os

import pandas as pd
import pytest

from tests.reference import duckdb_rows
from tiffin import jobs


def folder_path(data_root, folder="sf0.01"):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


def auc(scored: list[tuple[float, float]]) -> float:
    """Area under the ROC curve of (score, label) pairs, ties counting one half."""
    pos = [s for s, y in scored if y == 1]
    neg = [s for s, y in scored if y == 0]
    ordered = sorted(scored, key=lambda r: r[0])
    ranks: dict[float, float] = {}
    i = 0
    while i < len(ordered):
        j = i
        while j < len(ordered) and ordered[j][0] == ordered[i][0]:
            j += 1
        ranks[ordered[i][0]] = (i + j + 1) / 2
        i = j
    rank_sum = sum(ranks[s] for s in pos)
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_auc_helper():
    assert auc([(0.1, 0), (0.9, 1)]) == 1.0
    assert auc([(0.5, 0), (0.5, 1)]) == 0.5


def test_lifetime_value_on_the_held_out_year(spark, data_root):
    base_dir = folder_path(data_root)
    actual = {
        user: (later, before)
        for user, later, before in duckdb_rows(
            base_dir,
            """
            SELECT p.user_id,
                   COALESCE(SUM(m.price) FILTER (WHERE order_date >= DATE '2021-01-01'
                                                   AND order_date < DATE '2022-01-01'), 0),
                   COALESCE(SUM(m.price) FILTER (WHERE order_date >= DATE '2020-01-01'
                                                   AND order_date < DATE '2021-01-01'), 0)
            FROM purchases p LEFT JOIN menu_products m USING (product_id)
            WHERE p.user_id IS NOT NULL
            GROUP BY p.user_id
            HAVING MIN(order_date) < DATE '2021-01-01'
            """,
        )[1]
    }
    rows = jobs.customer_lifetime_value(spark, base_dir).collect()
    assert sorted(r.user_id for r in rows) == sorted(actual)
    assert min(r.expected_spend for r in rows) >= 0
    ordered = sorted((-r.expected_spend for r in rows))
    assert all(r.value_rank == bisect.bisect_left(ordered, -r.expected_spend) + 1 for r in rows)
    spent = pd.Series([float(actual[r.user_id][0]) for r in rows])
    last = pd.Series([float(actual[r.user_id][1]) for r in rows])
    expected = pd.Series([r.expected_spend for r in rows])
    assert expected.rank().corr(spent.rank()) >= 0.6
    assert (expected - spent).abs().mean() < (last - spent).abs().mean()
    assert abs(expected.sum() / spent.sum() - 1) < 0.3


def test_churn_scores_separate_held_out_customers(spark, data_root):
    base_dir = folder_path(data_root)
    labels = dict(
        duckdb_rows(
            base_dir,
            """
            SELECT user_id,
                   CASE WHEN MAX(CASE WHEN order_date BETWEEN DATE '2021-07-01' AND DATE '2021-12-31'
                                      THEN 1 ELSE 0 END) = 1 THEN 0 ELSE 1 END
            FROM purchases WHERE user_id IS NOT NULL
            GROUP BY user_id
            HAVING MIN(order_date) < DATE '2021-07-01'
            """,
        )[1]
    )
    scores = dict((r[0], r[1]) for r in jobs.churn_model(spark, base_dir).collect())
    assert set(scores) == set(labels)
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    held_out = [(scores[u], labels[u]) for u in labels if u % 5 == 0]
    assert auc(held_out) >= 0.70


def test_conversion_scores_separate_held_out_customers(spark, data_root):
    base_dir = folder_path(data_root)
    labels = dict(
        duckdb_rows(
            base_dir,
            """
            WITH population AS (
                SELECT DISTINCT user_id FROM app_users
                WHERE user_id NOT IN (
                    SELECT user_id FROM gold_members WHERE member_since < DATE '2020-01-01')
            )
            SELECT p.user_id,
                   CASE WHEN EXISTS (
                       SELECT 1 FROM gold_members g WHERE g.user_id = p.user_id
                       AND g.member_since BETWEEN DATE '2020-01-01' AND DATE '2021-12-31')
                   THEN 1 ELSE 0 END
            FROM population p
            """,
        )[1]
    )
    scores = dict((r[0], r[1]) for r in jobs.member_conversion_model(spark, base_dir).collect())
    assert set(scores) == set(labels)
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    held_out = [(scores[u], labels[u]) for u in labels if u % 5 == 0]
    assert auc(held_out) >= 0.60


def test_segments_cover_every_active_registered_customer(spark, data_root):
    base_dir = folder_path(data_root)
    expected = {
        r[0]
        for r in duckdb_rows(
            base_dir,
            "SELECT DISTINCT p.user_id FROM purchases p JOIN app_users u ON p.user_id = u.user_id "
            "WHERE p.order_date IS NOT NULL",
        )[1]
    }
    rows = jobs.customer_segments_kmeans(spark, base_dir).collect()
    assert sorted(r.user_id for r in rows) == sorted(expected)
    assert {r.segment for r in rows} <= set(range(5))
    assert len({r.segment for r in rows}) > 1
    assert all(r.frequency >= 1 and r.monetary >= 0 and r.recency_days >= 0 for r in rows)


def test_segments_describe_customers_once(spark, data_root):
    found = jobs.customer_segments_kmeans(spark, folder_path(data_root, "sf0.001"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Scan ExistingRDD" in plan


def test_recommendations_are_new_listed_dishes(spark, data_root):
    base_dir = folder_path(data_root)
    bought = set(
        duckdb_rows(
            base_dir,
            "SELECT DISTINCT user_id, product_id FROM purchases "
            "WHERE user_id IS NOT NULL AND product_id IS NOT NULL",
        )[1]
    )
    listed = {r[0] for r in duckdb_rows(base_dir, "SELECT product_id FROM menu_products")[1]}
    rows = jobs.product_recommendations(spark, base_dir).collect()
    assert rows
    per_user: dict[int, int] = {}
    for r in rows:
        assert (r.user_id, r.product_id) not in bought
        assert r.product_id in listed
        per_user[r.user_id] = per_user.get(r.user_id, 0) + 1
    assert max(per_user.values()) <= 10 + 5
    # Heavy buyers get a full list too, as far as there are dishes they have not bought.
    mine: dict[int, set[int]] = {}
    for user_id, product_id in bought:
        if product_id in listed:
            mine.setdefault(user_id, set()).add(product_id)
    sold = set().union(*mine.values())
    assert all(per_user.get(u, 0) >= min(10, len(sold - dishes)) for u, dishes in mine.items())
    assert all(r.rnk >= 1 for r in rows)


def test_demand_forecast_covers_every_listed_dish_for_four_weeks(spark, data_root):
    base_dir = folder_path(data_root)
    listed = {r[0] for r in duckdb_rows(base_dir, "SELECT product_id FROM menu_products")[1]}
    last_day = duckdb_rows(base_dir, "SELECT MAX(order_date) FROM purchases")[1][0][0]
    rows = jobs.product_demand_forecast(spark, base_dir).collect()
    assert {r.product_id for r in rows} == listed
    days = {r.forecast_date for r in rows}
    assert len(days) == 28 and min(days) > last_day
    assert all(r.forecast_purchases >= 0 for r in rows)
