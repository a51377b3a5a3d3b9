"""Prices over time and points spent: cases worked out by hand, and a row-by-row replay."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.seed import d, frame
from tiffin.plans import orders, pricing, redemptions

LANDED = dt.datetime(2021, 1, 1)


def bought(spark, *rows):
    """(user, day, dish) triples as purchases."""
    return frame(spark, "purchases", [(user, d(day), dish, LANDED) for user, day, dish in rows])


def test_price_of_the_order_day(spark):
    history = frame(
        spark, "price_history",
        [(1, d("2020-01-01"), 10), (1, d("2020-01-01"), 10), (1, d("2020-02-01"), None), (1, d("2020-03-01"), 30), (2, d("2020-01-01"), 5)],
    )
    expected = {
        (1, "2019-12-31", 1): None, (1, "2020-01-01", 1): 10, (1, "2020-01-31", 1): 10, (1, "2020-02-15", 1): None,
        (1, "2020-03-01", 1): 30, (1, "2021-03-01", 1): 30, (1, None, 1): None, (1, "2020-03-01", None): None,
        (1, "2020-03-01", 3): None, (None, "2020-03-01", 2): 5,
    }
    found = pricing.purchases_at_order_price(bought(spark, *expected, *expected), history).collect()
    day = lambda value: value and value.isoformat()
    assert Counter((r.user_id, day(r.order_date), r.product_id, r.price) for r in found) == Counter(
        {(*key, price): 2 for key, price in expected.items()}
    )


@pytest.fixture
def skew_settings(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_a_best_seller_is_split_over_tasks(spark, skew_settings):
    dish = "IF(id % 10 = 0, id % 97, 1L) AS product_id"
    log = spark.range(0, 40_000, 1, 8).selectExpr("id AS user_id", "DATE'2020-01-05' AS order_date", dish, "current_timestamp() AS loaded_at")
    history = spark.range(97).selectExpr("id AS product_id", "DATE'2020-01-01' AS valid_from", "id AS price")
    priced = pricing.purchases_at_order_price(log, history)
    assert [r.product_id for r in priced.collect() if r.price != r.product_id] == []
    assert "skew=true" in priced._jdf.queryExecution().executedPlan().toString()


def test_purchases_around_price_changes(spark):
    history = frame(
        spark, "price_history",
        [(1, d("2020-01-01"), 10), (1, d("2020-01-10"), 12), (1, d("2020-01-12"), 12), (1, d("2020-01-13"), 11), (1, d("2020-02-01"), None),
         (1, d("2020-02-02"), 9), (2, d("2020-01-01"), 5), (2, d("2020-01-02"), 6)],
    )
    days = ["2020-01-06", "2020-01-07", "2020-01-09", "2020-01-09", "2020-01-10", "2020-01-12", "2020-01-13", "2020-01-15", "2020-01-16", None]
    found = pricing.price_change_response(bought(spark, *[(1, day, 1) for day in days]), history, days=3)
    assert sorted(map(tuple, found.collect())) == [
        (1, d("2020-01-10"), 10, 12, 3, 2), (1, d("2020-01-13"), 12, 11, 2, 2), (2, d("2020-01-02"), 5, 6, 0, 0),
    ]


def test_overdrawn_redemptions_equal_a_replay(spark):
    chance = random.Random(3)
    day = lambda: d("2020-01-01") + dt.timedelta(days=chance.randrange(12))
    prices, rates = {1: 10, 2: 7, 3: None, 4: 9}, {1: Decimal(4), 2: Decimal("7.5"), 3: Decimal(2)}
    log = [(chance.choice([1, 1, 1, 2, None]), chance.choice([day(), None]), chance.choice([1, 2, 3, 4, 5, None]), LANDED) for _ in range(300)]
    spent = [
        (i, chance.choice([1, 1, 2, 3, None]), dt.datetime.combine(day(), dt.time(chance.choice([0, 12, 23]))), chance.choice([1, 2, 9, None]))
        for i in range(150)
    ]
    tables = (
        frame(spark, "redemptions", spent + spent[::7]),
        frame(spark, "purchases", log),
        frame(spark, "menu_products", [(dish, None, price) for dish, price in prices.items()]),
        frame(spark, "point_rules", list(rates.items())),
    )
    worth = lambda dish: (Decimal(prices[dish]) / rates[dish]).quantize(Decimal("0.0001"), ROUND_HALF_UP) if prices.get(dish) and dish in rates else 0
    used, expected = defaultdict(int), []
    for key, user, at, points in sorted(spent, key=lambda row: (row[2], row[0])):
        if user is None or points is None:
            continue
        earned = sum(worth(dish) for buyer, when, dish, _ in log if buyer == user and when and when <= at.date())
        if points > earned - used[user]:
            expected.append((key, user, at, points, earned - used[user]))
        used[user] += points
    assert sorted(map(tuple, redemptions.overdrawn_redemptions(*tables).collect())) == sorted(expected)
    balances = {r.user_id: (r.earned_points, r.redeemed_points, r.balance) for r in redemptions.net_points_balance(*tables).collect()}
    for user in (1, 2, 3):
        earned = sum(worth(dish) for buyer, _, dish, _ in log if buyer == user)
        assert balances.pop(user) == (earned, used[user], earned - used[user])
    assert balances == {}


def test_planted_differences_between_log_and_orders_are_found(spark):
    days = ["2020-12-31", "2021-01-01", "2021-01-02"]
    log = bought(spark, (1, days[0], 5), (1, days[1], 5), (1, days[1], 5), (1, days[2], None), (None, days[2], 6), (2, days[2], 7), (2, None, 7))
    placed = frame(spark, "app_orders", [(10, 1, d(days[1])), (11, 1, d(days[2])), (12, None, d(days[2])), (13, 3, d(days[2])), (14, 3, None)])
    lines = frame(
        spark, "order_lines",
        [(10, 5, 1), (10, 5, 1), (11, None, 1), (12, 6, 2), (13, 8, 1), (13, 9, None), (14, 8, 1), (99, 8, 4)],
    )
    found = orders.order_log_differences(log, placed, lines).collect()
    day = d(days[2])
    assert Counter(map(tuple, found)) == Counter([(None, day, 6, 1, 2), (2, day, 7, 1, 0), (3, day, 8, 0, 1)])
