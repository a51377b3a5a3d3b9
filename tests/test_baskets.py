"""Basket operators against brute force on small inputs built here.

The inputs include a basket far larger than one grid part (so it is split), repeated
rows, NULL ids, and a long chain of dishes that takes many propagation steps.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import types as T

from tests.seed import frame, purchase_rows
from tiffin.plans import baskets

DAY = "2021-03-01"


def brute_pairs(rows, min_user_days):
    by_basket: dict[tuple, set] = {}
    for user, day, dish in rows:
        if user is None or day is None or dish is None:
            continue
        by_basket.setdefault((user, day), set()).add(dish)
    support = Counter(d for dishes in by_basket.values() for d in dishes)
    pairs = Counter()
    for dishes in by_basket.values():
        for a, b in itertools.combinations(sorted(dishes), 2):
            pairs[(a, b)] += 1
    return {p: n for p, n in pairs.items() if n >= min_user_days and support[p[0]] >= min_user_days}


def test_pair_counts_match_brute_force_with_a_split_basket(spark):
    rng = random.Random(5)
    rows = []
    # one huge basket (a catering order of 300 dishes) on several days
    for day in ["2021-03-01", "2021-03-02", "2021-03-03"]:
        rows += [(7, day, dish) for dish in range(1, 301)]
    # many small baskets of a few dishes
    for user in range(100, 160):
        for day in ["2021-03-01", "2021-03-05"]:
            for dish in rng.sample(range(1, 40), 4):
                rows.append((user, day, dish))
    rows += [(100, "2021-03-01", 1)] * 3 + [(None, DAY, 1), (101, None, 2), (102, DAY, None)]
    purchases = frame(spark, "purchases", purchase_rows(rows))
    got = {(r[0], r[1]): r[2] for r in baskets.pair_counts(baskets.baskets(purchases), 3).collect()}
    assert got == brute_pairs(rows, 3)


def test_pairs_of_large_baskets_are_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 16)
    rng = random.Random(6)
    rows = [(7, f"2021-03-{day:02}", dish) for day in range(1, 13) for dish in rng.sample(range(1, 400), 150)]
    rows += [(user, DAY, dish) for user in range(100, 140) for dish in rng.sample(range(1, 9), 3)]
    rows += [(user, DAY, 500) for user in range(200, 210)]
    purchases = frame(spark, "purchases", purchase_rows(rows))
    got = {(r[0], r[1]): r[2] for r in baskets.co_purchased_products(purchases, 5).collect()}
    assert got == brute_pairs(rows, 5)


def test_counting_pairs_a_few_at_a_time_changes_nothing():
    rng = random.Random(7)
    a, b = ([rng.sample(range(20), rng.randint(1, 9)) for _ in range(50)] for _ in "ab")
    expected = Counter()
    for times, (x, y) in enumerate(zip(a, b), 1):
        # Blocks 0 and 1 of two: their dishes have even and odd numbers.
        expected.update({tuple(sorted((2 * i, 2 * j + 1))): times for i in x for j in y})
    batch = pa.RecordBatch.from_pydict({"places_a": a, "places_b": b, "times": list(range(1, 51))})
    for at_once in (1, 10, 10_000):
        count = baskets._counted(20, 2, 1, at_once)
        rows = [row for found in count((pa.scalar(0), pa.scalar(1)), iter([batch])) for row in found.to_pylist()]
        assert {(row["index_a"], row["index_b"]): row["user_days"] for row in rows} == expected


def union_find_components(edges):
    parent: dict[int, int] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_connected_components_match_union_find_on_a_long_chain(spark):
    rng = random.Random(11)
    chain = list(range(1000, 1300))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    edges += [(5, 6), (6, 7), (7, 5), (40, 41), (41, 40)]
    schema = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])
    got = {
        r.vertex: r.component
        for r in baskets.connected_components(spark, spark.createDataFrame(edges, schema)).collect()
    }
    assert got == union_find_components(edges)


def test_association_rules_confidence_and_lift(spark):
    # five baskets of {1, 2}, five of {1}, ten of {3}: 20 baskets in all
    rows = []
    day = dt.date(2021, 3, 1)
    for user in range(5):
        rows += [(user, day.isoformat(), 1), (user, day.isoformat(), 2)]
    for user in range(5, 10):
        rows.append((user, day.isoformat(), 1))
    for user in range(10, 20):
        rows.append((user, day.isoformat(), 3))
    purchases = frame(spark, "purchases", purchase_rows(rows))
    got = {
        (r.antecedent, r.consequent): (r.user_days, r.support, r.confidence, r.lift)
        for r in baskets.product_association_rules(purchases).collect()
    }
    assert got[(1, 2)] == (5, 0.25, 0.5, 0.5 / 0.25)
    assert got[(2, 1)] == (5, 0.25, 1.0, 1.0 / 0.5)


def test_association_rules_read_the_log_once(spark, tmp_path):
    rows = [(user, DAY, dish) for user in range(6) for dish in (1, 2)]
    frame(spark, "purchases", purchase_rows(rows)).write.parquet(str(tmp_path / "purchases"))
    rules = baskets.product_association_rules(spark.read.parquet(str(tmp_path / "purchases")))
    assert not [path for path in rules.inputFiles() if str(tmp_path) in path]
    assert rules.count() == 2


def test_tasks_pass_on_no_more_links_than_dishes():
    rng = random.Random(12)
    pairs = sorted({tuple(sorted(rng.sample(range(60), 2))) for _ in range(50)})
    a, b = zip(*pairs)
    found = pa.RecordBatch.from_pydict({"index_a": a, "index_b": b, "user_days": [5] * len(pairs)})
    (links,) = baskets._joining(lambda key, batches: batches)((), iter([found]))
    links = [(row["src"], row["dst"]) for row in links.to_pylist()]
    assert union_find_components(links) == union_find_components(pairs)
    assert len(links) < len({dish for pair in pairs for dish in pair})


def test_components_match_union_find_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 4)
    rng = random.Random(13)
    rows = []
    for _ in range(40):
        pair = rng.sample(range(1000, 1060), 2)
        rows += [(user, f"2021-03-{len(rows) % 28 + 1:02}", dish) for user in rng.sample(range(10**6), 5) for dish in pair]
    purchases = frame(spark, "purchases", purchase_rows(rows))
    got = {r.product_id: r.component_id for r in baskets.product_co_purchase_components(spark, purchases).collect()}
    assert got == union_find_components(brute_pairs(rows, 5))
