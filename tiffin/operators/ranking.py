"""Ranking, "earliest day" selection and top-k, written to survive hot keys.

A window partitioned by customer over raw purchases would put the catering account's
whole history in one task. These operators never do that:

* the extreme day of a group is a plain aggregate (partial on the map side), joined back
  on (group, day) so the join spreads a hot customer across its days;
* ranks that depend only on the day are computed over per-(group, day) totals, whose size
  per group is bounded by the calendar, then joined back;
* rows are re-expanded from ``units`` only at the end, in bounded chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.joins import UNITS

# Largest array materialised when re-expanding a collapsed row into its units.
EXPAND_CHUNK = 1024


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol])
        cond = c if cond is None else cond & c
    return cond


def _whole_row_digest(df: DataFrame) -> Column:
    """The largest hash of a whole row of ``df``: NULL only for an empty group.

    Selecting rows by a per-group aggregate reads ``df`` twice: once to aggregate, once to
    join back. Referencing every column keeps column pruning from trimming the first read
    into a different plan, so both reads are the same subtree and Spark computes it once
    and reuses its shuffle output instead of scanning and aggregating the input twice.
    The caller keeps the digest alive with a NOT NULL filter, which every group passes.
    """
    return F.max(F.xxhash64(*[F.col(c) for c in df.columns]))


def spread_by_day(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` partitioned by ``keys`` (group and day), and their distinct ``keys``.

    Both come from one shuffle, so joining rows back to some of their days costs no second
    read, and a hot group's rows spread over its days.
    """
    spread = rows.repartition(*keys)
    days = spread.groupBy(*keys).agg(_whole_row_digest(spread).alias("_digest"))
    return spread, days.where(F.col("_digest").isNotNull()).select(*keys)


def keep_extreme_day(
    df: DataFrame,
    group: list[str],
    day: str = "order_date",
    earliest: bool = True,
    null_is_earliest: bool = True,
) -> DataFrame:
    """Rows of ``df`` on their group's earliest (or latest) ``day``, ties and repeats kept.

    NULL group values form one group. With ``null_is_earliest`` an undated row is earlier
    than any date, so a group holding one has the NULL day as its earliest.
    """
    aggs = [F.min(day) if earliest else F.max(day)]
    if earliest and null_is_earliest:
        aggs.append(F.max(F.col(day).isNull().cast("int")))
    target = (
        df.groupBy(*group)
        .agg(*[a.alias(f"_a{i}") for i, a in enumerate(aggs)], _whole_row_digest(df).alias("_digest"))
        .where(F.col("_digest").isNotNull())
    )
    if len(aggs) == 2:
        target = target.withColumn("_day", F.when(F.col("_a1") == 0, F.col("_a0")))
    else:
        target = target.withColumn("_day", F.col("_a0"))
    renamed = [f"_g_{g}" for g in group]
    target = target.select(*[F.col(g).alias(r) for g, r in zip(group, renamed)], "_day")
    cond = _null_safe_on(df, target, list(zip(group, renamed)) + [(day, "_day")])
    return df.join(target, cond, "inner").drop(*renamed, "_day")


def keep_group_max(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows of ``df`` whose ``value`` equals the largest ``value`` of their group, ties kept."""
    return keep_extreme_day(df, group, day=value, earliest=False, null_is_earliest=False)


def rank_days_newest_first(
    days: DataFrame,
    group: list[str],
    day: str = "order_date",
    weight: str = UNITS,
    rank: str = "rnk",
) -> DataFrame:
    """``days`` with ``rank`` = 1 + total ``weight`` of the group's later days.

    This is SQL ``RANK() OVER (PARTITION BY group ORDER BY day DESC)`` over the rows the
    weights stand for: equal days share a rank, the next rank skips, and an undated row
    counts as earlier than every date. ``days`` holds a row or a few per (group, day), so a
    group's window is bounded by the calendar however many purchases it has.
    """
    up_to_day = (
        Window.partitionBy(*group)
        .orderBy(F.col(day).desc_nulls_last())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same_day = Window.partitionBy(*group, day)
    later = F.sum(weight).over(up_to_day) - F.sum(weight).over(same_day)
    return days.withColumn(rank, (later + 1).cast("long"))


def join_days(rows: DataFrame, days: DataFrame, group: list[str], day: str = "order_date") -> DataFrame:
    """``rows`` with the other columns of ``days`` for their (group, day); NULLs match NULLs.

    The join is on group and day together, so a hot group's rows spread over its days.
    """
    keys = [*group, day]
    renamed = days.select(
        *[F.col(c).alias(f"_r_{c}") for c in keys], *[c for c in days.columns if c not in keys]
    )
    cond = _null_safe_on(rows, renamed, [(c, f"_r_{c}") for c in keys])
    return rows.join(renamed, cond, "inner").drop(*[f"_r_{c}" for c in keys])


def expand_units(df: DataFrame, units: str = UNITS) -> DataFrame:
    """One output row per unit of a collapsed row, then drop the ``units`` column.

    Expansion happens in chunks of at most ``EXPAND_CHUNK`` so no task materialises a
    huge array for a heavily repeated row.
    """
    blocks = F.sequence(
        F.lit(0).cast("long"), F.floor((F.col(units) - 1) / EXPAND_CHUNK).cast("long")
    )
    with_block = df.withColumn("_block", F.explode(blocks))
    size = F.least(
        F.lit(EXPAND_CHUNK).cast("long"), F.col(units) - F.col("_block") * EXPAND_CHUNK
    )
    return (
        with_block.withColumn("_unit", F.explode(F.sequence(F.lit(1).cast("long"), size)))
        .drop("_block", "_unit", units)
    )


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (planned as a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def top_with_ties(
    df: DataFrame, partition: list[str], order: list[Column], k: int, rank: str = "rnk"
) -> DataFrame:
    """Rows whose SQL ``RANK()`` within ``partition`` by ``order`` is at most ``k``, ties kept.

    The ``rank <= k`` filter lets the optimizer insert a partial ``WindowGroupLimit``
    before the shuffle, so each map task forwards at most its own top k (plus ties) per
    partition value: a city holding a third of all customers, or an unpartitioned global
    top-k, never sends all its rows to one task.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(rank, F.rank().over(w)).where(F.col(rank) <= k).withColumn(
        rank, F.col(rank).cast("long")
    )


def rows_before_by_value(
    df: DataFrame, value: str, descending: bool = False, out: str = "_before", buckets: int = 256
) -> DataFrame:
    """``_v, out``: for each distinct numeric ``value`` of ``df``, the number of rows of ``df``
    whose value sorts strictly first.

    Ascending, that is the number of rows with a smaller value; descending, a larger one.
    Equivalent to ``RANK() - 1`` over the whole table, computed without a global window:

    1. rows collapse to distinct values with their multiplicity (a partial aggregate);
    2. approximate quantiles of the distinct values (a scalar subquery) cut them into at
       most ``buckets`` ordered ranges; equal values always fall in the same range;
    3. an exact running count within each range, plus the exact totals of all earlier
       ranges (a table of at most ``buckets`` rows, broadcast), gives each value's count.
    """
    key = -F.col("_v") if descending else F.col("_v")
    counts = df.groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_k", key)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.select(F.percentile_approx("_k", probs, 10000)).scalar()
    # Never NULL: else the join on the range would have every row of ``df`` searched for its range first.
    counts = counts.withColumn("_bounds", bounds).withColumn(
        "_b", F.coalesce(F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("_k"))), F.lit(0))
    ).drop("_bounds")
    totals = counts.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    offsets = totals.select(
        "_b",
        F.coalesce(
            F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    within = Window.partitionBy("_b").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_loc", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    return local.join(F.broadcast(offsets), "_b").select(
        "_v", (F.col("_off") + F.col("_loc")).cast("long").alias(out)
    )


def count_rows_before(
    df: DataFrame, value: str, descending: bool = False, out: str = "_before", buckets: int = 256
) -> DataFrame:
    """``df`` plus ``out``: the number of its rows whose numeric ``value`` sorts strictly first
    (see ``rows_before_by_value``), joined back to the rows on the value."""
    ranked = rows_before_by_value(df, value, descending, out, buckets)
    return df.join(ranked, df[value].eqNullSafe(ranked["_v"]), "inner").drop("_v")
