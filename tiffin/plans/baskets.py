"""Market-basket analyses: co-purchased dishes, association rules, dish communities.

A basket is the set of distinct known dishes one known customer bought on one day.
Counting pairs needs, for every basket, its pairs of dishes. The catering account's days hold
so many dishes that their pairs would outnumber the log by far, and nearly all of them are
too rare to be reported. So pairs are counted where they arise and never leave a task
one by one:

* baskets of a single dish have no pairs, and dishes held by fewer than ``min_user_days`` of
  the others cannot be in a reported pair, so both are removed first (exact pruning, not
  sampling);
* the dishes left are dealt into blocks, and a basket sends each two of its blocks, as two
  short lists of dishes, to the task that counts this pair of blocks in a table of at most
  ``BLOCK_SIZE`` x ``BLOCK_SIZE`` numbers.

Equal lists are combined before they are sent, so a popular pair crosses the network once per
map task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.operators.ranking import count_rows_before
from tiffin.session import run_folder

# Most dishes of one block, and the fewest blocks, so that a short menu is counted in many tasks too.
BLOCK_SIZE = 4096
MIN_BLOCKS = 8
# About how many pairs a task holds at once.
PAIRS_AT_ONCE = 1 << 18
DEFAULT_MIN_USER_DAYS = 5
DEFAULT_MIN_CONFIDENCE = 0.1


def baskets(purchases: DataFrame) -> DataFrame:
    """``user_id, order_date, product_id``: one row per dish in each customer-day basket.

    Few rows repeat, so they are dealt out by basket first: combining them where they are read
    would hold nearly the whole log in hash tables. Jobs over whole baskets need no other shuffle.
    """
    return (
        purchases.where(
            F.col("user_id").isNotNull()
            & F.col("order_date").isNotNull()
            & F.col("product_id").isNotNull()
        )
        .select("user_id", "order_date", "product_id")
        .repartition("user_id", "order_date")
        .distinct()
    )


def _written(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and read back from the shared folder.

    Spark knows the size of what it reads there: a short table is sent to the rows it is joined
    to, where these would otherwise be shuffled.
    """
    path = run_folder(rows.sparkSession, "baskets")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sized_baskets(basket_rows: DataFrame) -> DataFrame:
    """``basket_rows`` with ``size``, the number of dishes in the row's basket."""
    size = F.count(F.lit(1)).over(Window.partitionBy("user_id", "order_date"))
    return _written(basket_rows.withColumn("size", size))


def dish_support(basket_rows: DataFrame) -> DataFrame:
    """``product_id, n``: number of baskets holding each dish."""
    return basket_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))


def _counted(side: int, blocks: int, least: int, at_once: int = PAIRS_AT_ONCE) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Counts the pairs of two blocks of ``side`` dishes; those in ``least`` baskets or more are returned."""

    def add(counts: np.ndarray, a: pa.ListArray, b: pa.ListArray, times: np.ndarray) -> None:
        # Goes through counts row by row: in the order of the baskets, most steps would wait for memory.
        places_a, places_b = a.flatten().to_numpy(), b.flatten().to_numpy()
        sizes = b.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(places_a, kind="stable")
        basket = np.repeat(np.arange(len(a)), a.value_lengths().to_numpy())[order]
        rows = places_a[order].astype(np.int64) * side
        ends = np.cumsum(sizes[basket])
        cuts = np.searchsorted(ends, np.arange(at_once, ends[-1], at_once))
        for some in np.split(np.arange(len(basket)), cuts):
            n = sizes[basket[some]]
            at = np.arange(n.sum()) + np.repeat(starts[basket[some]] - np.cumsum(n) + n, n)
            np.add.at(counts.reshape(-1), np.repeat(rows[some], n) + places_b[at], np.repeat(times[basket[some]], n))

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_a, block_b = (block.as_py() for block in key)
        counts = np.zeros((side, side), np.uint32)
        for batch in batches:
            if batch.num_rows:
                add(counts, batch["places_a"], batch["places_b"], batch["times"].to_numpy().astype(np.uint32))
        if block_a == block_b:
            counts = np.triu(counts, 1)
        a, b = np.nonzero(counts >= least)
        found = counts[a, b].astype(np.int64)
        a, b = a * blocks + block_a, b * blocks + block_b
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(found)], ["index_a", "index_b", "user_days"]
        )

    return count


def _joining(count: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Of the pairs that ``count`` finds, a few that link the same dishes, directly or through others."""

    def links(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in count(key, batches):
            a, b = found["index_a"].to_numpy(), found["index_b"].to_numpy()
            smallest, before = np.arange(b.max(initial=-1) + 1), None
            while not np.array_equal(smallest, before):
                before = smallest.copy()
                offered = np.minimum(before[a], before[b])
                np.minimum.at(smallest, a, offered)
                np.minimum.at(smallest, b, offered)
                smallest = smallest[smallest]
            linked = np.flatnonzero(smallest != np.arange(len(smallest)))
            yield pa.RecordBatch.from_arrays([pa.array(smallest[linked]), pa.array(linked)], ["src", "dst"])

    return links


def pair_counts(basket_rows: DataFrame, min_user_days: int) -> DataFrame:
    """``product_a, product_b, user_days`` for a < b held together by >= ``min_user_days`` baskets."""
    return _pair_counts(sized_baskets(basket_rows), min_user_days)


def _pair_counts(sized: DataFrame, min_user_days: int) -> DataFrame:
    dishes, cells, count = _cells(sized, min_user_days)
    counted = cells.applyInArrow(count, "index_a long, index_b long, user_days long")
    first, second = (
        dishes.select(F.col("index").alias(f"index_{side}"), F.col("product_id").alias(f"product_{side}")) for side in "ab"
    )
    return counted.join(first, "index_a").join(second, "index_b").select("product_a", "product_b", "user_days")


def _cells(sized: DataFrame, min_user_days: int) -> tuple[DataFrame, GroupedData, Callable[..., Iterator[pa.RecordBatch]]]:
    """The numbered dishes, the lists of dishes grouped by pair of blocks, and what counts a group's pairs."""
    basket = ["user_id", "order_date"]
    lines = sized.where(F.col("size") > 1).drop("size")
    frequent = dish_support(lines).where(F.col("n") >= min_user_days).select("product_id").checkpoint()
    # Numbered in the order of their ids; neighbours go to different blocks.
    dishes = _written(count_rows_before(frequent, "product_id", out="index"))
    n = dishes.count()
    blocks = max(MIN_BLOCKS, -(-n // BLOCK_SIZE))
    placed = lines.join(dishes, "product_id").select(
        *basket,
        (F.col("index") % blocks).cast("int").alias("block"),
        F.floor(F.col("index") / blocks).cast("int").alias("place"),
    )
    parts = (
        placed.repartition(*basket)
        .groupBy(*basket, "block")
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
        .groupBy(*basket)
        .agg(F.sort_array(F.collect_list(F.struct("block", "places"))).alias("parts"))
    )
    cells = parts.select("parts", F.posexplode("parts").alias("i", "a")).select(
        "a", F.explode(F.slice("parts", F.col("i") + 1, F.size("parts"))).alias("b")
    )
    cells = (
        cells.where((F.col("a.block") != F.col("b.block")) | (F.size("a.places") > 1))
        .groupBy(
            F.col("a.block").alias("block_a"),
            F.col("b.block").alias("block_b"),
            F.col("a.places").alias("places_a"),
            F.col("b.places").alias("places_b"),
        )
        .agg(F.count(F.lit(1)).alias("times"))
    )
    count = _counted(-(-n // blocks), blocks, max(min_user_days, 1))
    return dishes, cells.groupBy("block_a", "block_b"), count


def co_purchased_products(
    purchases: DataFrame, min_user_days: int = DEFAULT_MIN_USER_DAYS
) -> DataFrame:
    """``product_a, product_b, user_days``: dish pairs bought together on enough customer-days."""
    return pair_counts(baskets(purchases), min_user_days)


def product_association_rules(
    purchases: DataFrame,
    min_user_days: int = DEFAULT_MIN_USER_DAYS,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """``antecedent, consequent, user_days, support, confidence, lift`` for X -> Y rules."""
    rows = sized_baskets(baskets(purchases))
    pairs = _pair_counts(rows, min_user_days)
    rule = lambda x, y: F.struct(F.col(x).alias("antecedent"), F.col(y).alias("consequent"), "user_days")
    both = pairs.select(F.inline(F.array(rule("product_a", "product_b"), rule("product_b", "product_a"))))
    support = _written(dish_support(rows))
    # Baskets of n dishes have n rows each.
    sizes = rows.groupBy("size").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.select(F.sum(F.call_function("div", F.col("n"), F.col("size")))).scalar()
    ante = support.select(F.col("product_id").alias("antecedent"), F.col("n").alias("_nx"))
    cons = support.select(F.col("product_id").alias("consequent"), F.col("n").alias("_ny"))
    rules = both.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("user_days") / F.col("_nx")
    return (
        rules.select(
            "antecedent",
            "consequent",
            "user_days",
            (F.col("user_days") / total).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("_ny") / total)).alias("lift"),
        )
        .where(F.col("confidence") >= min_confidence)
    )


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``vertex, component``: the smallest vertex reachable from each vertex of ``edges(src, dst)``.

    Min-label propagation with pointer jumping, run to a fixpoint: each round every vertex
    takes the smallest label among itself and its neighbours, then the label of its
    label's vertex (that vertex is in the same component and its label is never larger),
    which halves long chains. The loop ends only when no label changes, so the answer is
    exact for any graph. The edges are checkpointed first, so whatever job makes them runs
    once. Each round is joins and aggregates over them; labels are
    checkpointed to the session's checkpoint folder every round so the lineage stays one
    round deep, and the driver only reads whether any label changed.
    """
    edges = edges.select("src", "dst").distinct().checkpoint()
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = both.select(F.col("src").alias("vertex")).distinct().withColumn(
        "component", F.col("vertex")
    )
    labels = labels.checkpoint()
    # An edge from a vertex to itself names the vertex but offers it nothing.
    both = both.where("src != dst")
    while True:
        offered = both.join(labels.withColumnRenamed("vertex", "src"), "src").select(
            F.col("dst").alias("vertex"), "component"
        )
        spread = labels.unionByName(offered).groupBy("vertex").agg(
            F.min("component").alias("component")
        )
        parents = spread.select(
            F.col("vertex").alias("component"), F.col("component").alias("_parent")
        )
        updated = (
            spread.join(parents, "component", "left")
            .select("vertex", F.least("component", F.coalesce("_parent", "component")).alias("component"))
            .checkpoint()
        )
        changed = (
            updated.join(labels.withColumnRenamed("component", "_old"), "vertex")
            .where(F.col("component") < F.col("_old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels


def product_co_purchase_components(
    spark: SparkSession, purchases: DataFrame, min_user_days: int = DEFAULT_MIN_USER_DAYS
) -> DataFrame:
    """``product_id, component_id``: dishes linked through co-purchase pairs, by smallest member.

    Each task that counts pairs passes on only as many as keep its dishes linked, at most one per dish.
    """
    dishes, cells, count = _cells(sized_baskets(baskets(purchases)), min_user_days)
    linked = connected_components(spark, cells.applyInArrow(_joining(count), "src long, dst long"))
    # Dishes are numbered in the order of their ids, so the smallest number is the smallest id.
    smallest = dishes.select(F.col("index").alias("component"), F.col("product_id").alias("component_id"))
    return (
        linked.join(dishes.withColumnRenamed("index", "vertex"), "vertex")
        .join(smallest, "component")
        .select("product_id", "component_id")
    )
