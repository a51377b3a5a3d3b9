"""Statements, liabilities and responses: cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.seed import d, frame
from tiffin.plans import activity, cohorts, orders, redemptions

LANDED = dt.datetime(2021, 1, 1)


def bought(spark, *rows):
    """(user, day, dish) triples as purchases."""
    return frame(spark, "purchases", [(user, d(day), dish, LANDED) for user, day, dish in rows])


def menu(spark, **prices):
    """Dishes named d1, d2 ... with their prices."""
    return frame(spark, "menu_products", [(int(name[1:]), name, price) for name, price in prices.items()])


def rules(spark, **rates):
    return frame(spark, "point_rules", [(int(name[1:]), Decimal(rate)) for name, rate in rates.items()])


def spent(spark, *rows):
    """(redemption, user, day, points) as redemptions at the last second of the day."""
    at = lambda day: dt.datetime.combine(d(day), dt.time(23, 59, 59))
    return frame(spark, "redemptions", [(key, user, at(day), points) for key, user, day, points in rows])


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_order_totals_keep_orders_without_lines(spark):
    placed = frame(spark, "app_orders", [(1, 7, d("2021-01-05")), (2, None, d("2021-01-05")), (3, 7, None)])
    lines = frame(spark, "order_lines", [(1, 1, 2), (1, 1, 2), (1, None, 1), (1, 2, 3), (1, 1, None), (3, 1, 4), (9, 1, 1)])
    history = frame(spark, "price_history", [(1, d("2020-01-01"), 10), (1, d("2020-01-01"), 10), (1, d("2021-01-06"), 99), (2, d("2020-01-01"), None)])
    assert rows(orders.order_totals(placed, lines, history)) == [
        (1, 7, d("2021-01-05"), 8, 40), (2, None, d("2021-01-05"), 0, 0), (3, 7, None, 4, 0),
    ]


def test_oldest_points_are_used_first(spark):
    log = bought(spark, (1, None, 1), (1, "2020-01-31", 1), (1, "2020-02-01", 1), (1, "2020-02-02", 2), (2, "2020-02-01", 1), (None, "2020-02-01", 1))
    used = spent(spark, (1, 1, "2019-01-01", 4), (1, 1, "2019-01-01", 4), (2, 1, "2020-05-01", None), (3, 1, "2020-05-01", -9), (4, 2, "2020-05-01", 50))
    found = redemptions.points_liability_by_age(used, log, menu(spark, d1=10, d2=None), rules(spark, d1="4", d2="4"))
    # Each purchase earns 2.5 points; the first customer used 4, the second more than it had.
    assert {tuple(map(str, row)) for row in found.collect()} == {
        ("None", "2.5000", "0.0000", "0", "0.0000"), ("2020-01-01", "2.5000", "1.0000", "1", "0.4000"),
        ("2020-02-01", "5.0000", "2.5000", "1", "1.0000"),
    }


def test_statement_uses_the_rate_of_the_day(spark):
    members = frame(spark, "gold_members", [(1, d("2020-02-29")), (1, None), (1, d("2020-06-01"))])
    log = bought(spark, (1, "2020-02-28", 1), (1, "2020-02-29", 1), (1, "2021-02-28", 2), (1, "2021-03-01", 1), (1, "2021-03-01", 2), (1, "2021-03-01", 3))
    used = spent(spark, (1, 1, "2020-02-29", 3), (2, 1, "2020-04-30", None), (3, 5, "2020-04-30", 2), (3, 5, "2020-04-30", 2))
    found = redemptions.loyalty_statements(used, log, menu(spark, d1=10, d2=20), rules(spark, d1="4"), members)
    assert [tuple(map(str, row)) for row in found.orderBy("user_id", "month").collect()] == [
        ("1", "2020-02-01", "20", "7.5000", "3", "4.5000"), ("1", "2020-04-01", "0", "0.0000", "0", "4.5000"),
        ("1", "2021-02-01", "20", "10.0000", "0", "14.5000"), ("1", "2021-03-01", "30", "2.5000", "0", "17.0000"),
        ("5", "2020-04-01", "0", "0.0000", "2", "-2.0000"),
    ]


def test_visits_around_redemptions_count_for_each_of_them(spark):
    log = bought(
        spark, (9, "2020-01-01", 1), (9, "2020-01-31", 1),
        *[(1, f"2020-01-{day:02}", 1) for day in (6, 7, 7, 9, 10, 11, 13, 14)],
    )
    used = spent(
        spark, (1, 1, "2020-01-10", 5), (1, 1, "2020-01-10", 5), (2, 1, "2020-01-10", 5), (3, 1, "2020-01-12", 5), (4, 2, "2020-01-10", None),
        (5, 1, "2020-01-03", 5), (6, 1, "2020-01-29", 5), (7, None, "2020-01-10", 5), (8, 1, "2020-01-04", 8), (9, 1, "2020-01-28", 8),
    )
    assert rows(redemptions.redemption_response(used, log, days=3)) == [(5, 3, 7, 6), (8, 2, 0, 2), (None, 1, 0, 0)]


def test_sales_cube_levels_add_up(spark):
    users = frame(spark, "app_users", [(1, None, " Ä "), (1, None, "b"), (2, None, " ")])
    members = frame(spark, "gold_members", [(1, d("2020-01-15"))])
    log = bought(spark, (1, "2020-01-14", 1), (1, "2020-01-15", 1), (2, "2020-02-01", 5), (None, "2020-02-01", 1), (1, None, 1))
    found = activity.sales_cube(log, menu(spark, d1=10), users, members).collect()
    levels = {}
    for row in found:
        levels.setdefault(row.level, []).append((row.purchase_rows, row.revenue))
    assert len(levels) == 8 and {tuple(map(sum, zip(*part))) for part in levels.values()} == {(4, 30)}
    assert rows(activity.sales_cube(log, menu(spark, d1=10), users, members).where("level = 'city'")) == [
        ("city", None, "b", None, 2, 1, 20), ("city", None, None, None, 2, 1, 10),
    ]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_cube_counts_each_buyer_once_in_every_level(spark):
    users = frame(spark, "app_users", [(1, None, "a"), (2, None, "a"), (3, None, "b")])
    members = frame(spark, "gold_members", [(1, d("2020-01-15")), (3, d("2019-01-01"))])
    days = [(1, "2020-01-14"), (1, "2020-01-15"), (1, "2020-03-01"), (2, "2020-01-01"), (2, "2020-03-01"), (3, "2020-03-01"), (None, "2020-03-01")]
    log = bought(spark, *[(user, day, 1) for user, day in days])
    cube = activity.sales_cube(log, menu(spark, d1=10), users, members)
    buyers = {tuple(row)[:4]: row.buyers for row in cube.collect()}
    january, march = d("2020-01-01"), d("2020-03-01")
    assert buyers["", None, None, None] == 3
    assert (buyers["month", january, None, None], buyers["month", march, None, None]) == (2, 3)
    assert (buyers["status", None, None, "member"], buyers["status", None, None, "non_member"]) == (2, 2)
    assert (buyers["month,city", january, "a", None], buyers["city,status", None, "a", "non_member"]) == (2, 2)
    assert (buyers["month,status", january, None, "member"], buyers["month,city,status", march, "a", "member"]) == (1, 1)
    # Rows are repeated for the levels only when no customer is left in them.
    assert "Expand" in plan(cube) and not [line for line in plan(cube).splitlines() if "Expand" in line and "user_id" in line]


def test_effect_of_membership_is_the_difference_of_two_changes(spark):
    members = frame(spark, "gold_members", [(1, d("2019-06-20")), (3, None), (4, d("2020-06-30")), (5, d("2020-07-01"))])
    log = [(9, "2018-01-01", 1), (9, "2020-12-31", 1)]
    for user in (1, 2, 3, 4, 5):
        log += [(user, "2018-06-01", 1), (user, "2019-06-10", 3), (user, "2020-06-30", 2)]
    log += [(1, "2019-07-01", 3), (6, "2019-07-01", 3)]
    found = cohorts.membership_effect(bought(spark, *log), menu(spark, d1=10, d2=30, d3=100), members)
    # In June 2019 the first customer joined; the second never did and the fifth over a year later.
    assert rows(found) == [(d("2019-06-01"), 1, 2, 120.0, 20.0, 100.0)]


def test_effect_of_membership_keeps_no_row_for_each_customer_and_join_month(spark):
    members = frame(spark, "gold_members", [(1, d("2019-06-20"))])
    found = cohorts.membership_effect(bought(spark, (1, "2018-06-01", 1), (2, "2020-06-30", 1)), menu(spark, d1=10), members)
    lines = plan(found).splitlines()
    dealt = next(number for number, line in enumerate(lines) if "Generate" in line)
    assert not [line for line in lines[:dealt] if "Aggregate(" in line and "keys=[user_id" in line]
