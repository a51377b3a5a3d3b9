"""Jobs that keep state: reruns change nothing, a stopped job resumes, streams restart.

Each test works in its own fresh folder. Feeds that arrive over time are simulated by
splitting a table's rows into several Parquet files and handing them over in steps.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.reference import normalise
from tiffin.plans import incremental, runner
from tiffin.sources import catalog
from tiffin.sources.tables import SCHEMAS, read_tables, table_path
from tiffin.streaming import aggregates


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="tiffin-state-")


@pytest.fixture(scope="module")
def base_dir(data_root):
    path = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("no sf0.01 tables")
    return path


def bag(df):
    return normalise(tuple(r) for r in df.collect())


def split_table(base_dir: str, name: str, parts: int) -> list[str]:
    """Write a table's rows, in file order, as ``parts`` Parquet files; return their paths."""
    table = pq.read_table(table_path(base_dir, name))
    out = fresh_dir()
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def feed() -> str:
    """A folder that a file stream watches, to which ``deliver`` adds files."""
    return fresh_dir()


def deliver(folder: str, paths: list[str]) -> None:
    for path in paths:
        os.link(path, os.path.join(folder, os.path.basename(path)))


def test_incremental_spend_applies_each_batch_once_and_resumes(spark, base_dir):
    t = read_tables(spark, base_dir)
    state = os.path.join(fresh_dir(), "spend")
    first = bag(
        incremental.customer_spend_incremental(
            spark, t.purchases, t.menu_products, t.purchase_inserts, state
        )
    )
    again = bag(
        incremental.customer_spend_incremental(
            spark, t.purchases, t.menu_products, t.purchase_inserts, state
        )
    )
    assert again == first

    batches = sorted(r[0] for r in t.purchase_inserts.select("batch_id").distinct().collect())
    cut = batches[len(batches) // 2]
    resumed = os.path.join(fresh_dir(), "spend")
    early = t.purchase_inserts.where(F.col("batch_id") <= cut)
    incremental.customer_spend_incremental(spark, t.purchases, t.menu_products, early, resumed)
    late = bag(
        incremental.customer_spend_incremental(
            spark, t.purchases, t.menu_products, t.purchase_inserts, resumed
        )
    )
    assert late == first


def test_incremental_spend_ignores_a_half_written_version(spark, base_dir):
    t = read_tables(spark, base_dir)
    run = lambda lines, state: bag(
        incremental.customer_spend_incremental(spark, t.purchases, t.menu_products, lines, state)
    )
    expected = run(t.purchase_inserts, os.path.join(fresh_dir(), "spend"))
    state = os.path.join(fresh_dir(), "spend")
    run(t.purchase_inserts.limit(0), state)
    # What a stop leaves behind while the files of version 1 are moved into place.
    stored = spark.read.parquet(os.path.join(state, "versions", "0"))
    stored.limit(5).write.parquet(os.path.join(state, "versions", "1"))
    assert run(t.purchase_inserts, state) == expected


def test_catalog_load_counts_and_rerun(spark, base_dir):
    t = read_tables(spark, base_dir)
    location = fresh_dir()
    first = {r.table_name: tuple(r)[1:] for r in catalog.load_loyalty_tables(spark, t, location).collect()}
    assert sorted(first) == ["app_users", "gold_members", "menu_products", "point_rules", "purchases"]
    for name, (read, written, quarantined) in first.items():
        assert read == written + quarantined
        assert read == t.table(name).count()
        assert spark.table(f"loyalty.{name}").count() == written
    assert first["purchases"][2] == 0
    assert spark.table("loyalty.app_users").schema == SCHEMAS["app_users"]
    stored_cities = bag(spark.table("loyalty.app_users").select("city"))
    raw_cities = bag(t.app_users.select("city"))
    assert not stored_cities - raw_cities

    keys = spark.table("loyalty.menu_products").groupBy("product_id").count()
    assert keys.where("count > 1").count() == 0

    second = {r.table_name: tuple(r)[1:] for r in catalog.load_loyalty_tables(spark, t, location).collect()}
    assert second == first
    assert spark.table("loyalty.purchases").count() == first["purchases"][1]


def test_runner_writes_fourteen_results_and_rerun_replaces(spark, base_dir):
    t = read_tables(spark, base_dir)
    out = fresh_dir()
    args = (spark, t.purchases, t.menu_products, t.gold_members, t.point_rules, out)
    first = {r.analysis: r.row_count for r in runner.run_customer_analysis(*args).collect()}
    assert sorted(first) == sorted(runner.ANALYSES)
    analyses = runner.customer_analyses(t.purchases, t.menu_products, t.gold_members, t.point_rules)
    for name in ("customer_spend", "purchase_ranks", "first_year_points"):
        assert first[name] == analyses[name].count()
    second = {r.analysis: r.row_count for r in runner.run_customer_analysis(*args).collect()}
    assert second == first
    assert spark.read.parquet(os.path.join(out, "purchase_ranks")).count() == first["purchase_ranks"]


def test_runner_on_empty_purchases_writes_empty_results(spark, base_dir):
    t = read_tables(spark, base_dir)
    out = fresh_dir()
    counts = runner.run_customer_analysis(
        spark, t.purchases.limit(0), t.menu_products, t.gold_members, t.point_rules, out
    ).collect()
    assert len(counts) == 14 and all(r.row_count == 0 for r in counts)
    for name in runner.ANALYSES:
        assert os.path.isdir(os.path.join(out, name))


def stream_of(spark, folder, name):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_first_member_purchase_keeps_one_day_of_each_member(spark, monkeypatch):
    """A member's purchases arrive newest first, then later ones, over ten micro-batches."""
    monkeypatch.setattr(aggregates, "SNAPSHOT_EVERY", 3)
    days = [dt.date(2020, 3, 31) - dt.timedelta(days=i) for i in range(30)] + [dt.date(2021, 1, 1 + i) for i in range(20)]
    rows = [(7, day, dish, dt.datetime(2021, 2, 1)) for day in days for dish in (1, 1, None)]
    members = spark.createDataFrame([(7, dt.date(2020, 3, 4))], SCHEMAS["gold_members"])
    folder, sink, checkpoint = feed(), fresh_dir(), fresh_dir()
    run = lambda: aggregates.stream_first_member_purchase(spark, stream_of(spark, folder, "purchases"), members, sink, checkpoint)
    for step in range(0, len(rows), 15):
        spark.createDataFrame(rows[step : step + 15], SCHEMAS["purchases"]).coalesce(1).write.mode("append").parquet(folder)
        if step in (45, 90):
            run()  # stopped and started again
    first = dt.date(2020, 3, 4)
    assert bag(run()) == normalise([(7, first, dish, first, 1) for dish in (1, 1, None)])
    stored = {r.epoch: r["count"] for r in spark.read.parquet(sink).groupBy("epoch").count().collect()}
    # The last snapshot holds one day, and later purchases added nothing.
    assert stored.pop(9) == 2 and 7 not in stored and 8 not in stored
