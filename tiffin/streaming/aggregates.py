"""Running results over the purchase log read as a stream.

The dimensions (menu, rules, memberships) are fixed tables joined to the stream. State
is one row per key of the result (customer or day), kept by Spark's state store and
checkpointed; results reach the upsert sink
of ``tiffin.streaming.sinks`` and are read back as the latest value per key. Late rows
count whenever they arrive unless a function says otherwise, and a restart from the
checkpoint neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.points import point_units, units_to_points
from tiffin.operators.joins import (
    dish_listings,
    listed_price_totals,
    match_memberships,
    on_or_after,
    with_rules,
)
from tiffin.operators.ranking import expand_units, keep_extreme_day
from tiffin.sources.store import read_or_empty
from tiffin.streaming.sinks import latest_values, run_available, upsert_stream, write_epoch


def stream_customer_spend(
    spark: SparkSession, purchases: DataFrame, menu_products: DataFrame, sink: str, checkpoint: str
) -> DataFrame:
    """``user_id, total_amount`` kept current while ``purchases`` streams in."""
    joined = purchases.join(dish_listings(menu_products, "price"), "product_id", "inner")
    totals = joined.groupBy("user_id").agg(F.sum("price").cast("long").alias("total_amount"))
    upsert_stream(totals, sink, checkpoint)
    schema = T.StructType(
        [T.StructField("user_id", T.LongType()), T.StructField("total_amount", T.LongType())]
    )
    return latest_values(spark, sink, schema, ["user_id"])


def stream_points_balance(
    spark: SparkSession,
    purchases: DataFrame,
    menu_products: DataFrame,
    point_rules: DataFrame,
    sink: str,
    checkpoint: str,
) -> DataFrame:
    """``user_id, total_points`` kept current while ``purchases`` streams in.

    The state holds exact integer 1/10000-point totals; points are formed on read.
    """
    joined = with_rules(
        purchases.join(dish_listings(menu_products, "price"), "product_id", "inner"), point_rules
    )
    units = joined.groupBy("user_id").agg(
        F.sum(point_units(F.col("price"), F.col("spend_per_point"))).alias("point_units")
    )
    upsert_stream(units, sink, checkpoint)
    schema = T.StructType(
        [T.StructField("user_id", T.LongType()), T.StructField("point_units", T.LongType())]
    )
    return latest_values(spark, sink, schema, ["user_id"]).select(
        "user_id", units_to_points(F.col("point_units")).alias("total_points")
    )


def on_time(order_date, loaded_at, allowed_days: int):
    """True when a row landed before midnight UTC starting day ``order_date + allowed_days``."""
    deadline = (F.unix_date(order_date) + allowed_days).cast("long") * 86400
    return F.unix_seconds(loaded_at) < deadline


def stream_daily_revenue(
    spark: SparkSession,
    purchases: DataFrame,
    menu_products: DataFrame,
    sink: str,
    checkpoint: str,
    allowed_days: int = 3,
) -> DataFrame:
    """``order_date, purchase_rows, revenue`` per day, discarding rows that landed too late.

    Lateness is judged per row from its own timestamps, so the result does not depend on
    arrival order; state is one row per order day, bounded by the calendar.
    """
    counted = purchases.where(
        F.col("order_date").isNotNull()
        & on_time(F.col("order_date"), F.col("loaded_at"), allowed_days)
    )
    priced = counted.join(listed_price_totals(menu_products), "product_id", "left")
    days = priced.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.coalesce(F.sum("listed_price"), F.lit(0)).cast("long").alias("revenue"),
    )
    upsert_stream(days, sink, checkpoint)
    schema = T.StructType(
        [
            T.StructField("order_date", T.DateType()),
            T.StructField("purchase_rows", T.LongType()),
            T.StructField("revenue", T.LongType()),
        ]
    )
    return latest_values(spark, sink, schema, ["order_date"])


def stream_visit_days(
    spark: SparkSession, purchases: DataFrame, sink: str, checkpoint: str
) -> DataFrame:
    """``user_id, visit_days`` from the stream: a day seen again is not counted again.

    The state is the set of (customer, day) pairs seen; the count per customer is taken
    from the sink on read.
    """
    pairs = purchases.groupBy("user_id", "order_date").agg(F.count(F.lit(1)).alias("rows"))
    upsert_stream(pairs, sink, checkpoint)
    schema = T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("order_date", T.DateType()),
            T.StructField("rows", T.LongType()),
        ]
    )
    seen = latest_values(spark, sink, schema, ["user_id", "order_date"])
    return seen.groupBy("user_id").agg(F.count("order_date").alias("visit_days"))


# Every so many micro-batches the sink gets the rows of all members, and what came before is no longer read.
SNAPSHOT_EVERY = 16
_MATCH = ["user_id", "order_date", "product_id", "member_since"]
_FIRST_DAYS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("member_since", T.DateType()),
        T.StructField("units", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def _earliest(counts: DataFrame) -> DataFrame:
    """Units per match, of each member's earliest day only."""
    summed = counts.groupBy(*_MATCH).agg(F.sum("units").alias("units"))
    return keep_extreme_day(summed, ["user_id"], earliest=True, null_is_earliest=False)


def _first_days(spark: SparkSession, sink: str, epochs: int) -> DataFrame:
    """Each member's first member day after the first ``epochs`` micro-batches."""
    snapshot = max(epochs - 1, 0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    stored = read_or_empty(spark, sink, _FIRST_DAYS)
    return _earliest(stored.where((F.col("epoch") >= snapshot) & (F.col("epoch") < epochs)))


def _keep_first_days(matched: DataFrame, epoch_id: int, sink: str) -> None:
    """Store what a micro-batch changes: matches on a member's earliest day so far, or before it."""
    found = _earliest(matched.withColumn("units", F.lit(1).cast("long")))
    known = _first_days(matched.sparkSession, sink, epoch_id)
    if epoch_id % SNAPSHOT_EVERY == 0:
        changed = _earliest(known.unionByName(found))
    else:
        days = known.groupBy("user_id").agg(F.min("order_date").alias("known_day"))
        still_first = F.col("known_day").isNull() | (F.col("order_date") <= F.col("known_day"))
        changed = found.join(days, "user_id", "left").where(still_first).drop("known_day")
    write_epoch(changed, epoch_id, sink)


def stream_first_member_purchase(
    spark: SparkSession,
    purchases: DataFrame,
    gold_members: DataFrame,
    sink: str,
    checkpoint: str,
) -> DataFrame:
    """``user_id, order_date, product_id, member_since, rnk``: each member's first purchase day
    on or after joining, as the stream stands.

    The state is the sink itself. Purchases later than a member's earliest day are not stored, and
    regular snapshots leave out days that an earlier one has replaced, so it holds about a day of each
    member however long the stream runs. A late row with an earlier date replaces what was shown.
    """
    matched = match_memberships(purchases, gold_members, on_or_after).select(*_MATCH)
    query = (
        matched.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch_id: _keep_first_days(batch, epoch_id, sink))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    last = read_or_empty(spark, sink, _FIRST_DAYS).select(F.max("epoch")).first()[0]
    first = _first_days(spark, sink, 0 if last is None else last + 1)
    return expand_units(first).select(*_MATCH, F.lit(1).cast("long").alias("rnk"))
