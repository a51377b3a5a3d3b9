"""Best-fit packing of documents into training sequences, keeping conflicting documents apart.

A bin is one training sequence of ``capacity`` units. No bin holds two documents of one source
or two of one duplicate cluster. Documents are dealt at random into shards of a few thousand,
each packed on its own, so a source with a third of all rows is spread over all shards.

In a shard, documents go largest first. The open bins are ordered by the space left in them;
the search starts at the tightest bin with room and moves on to its successor until one has
neither the document's source nor its cluster, which bitmaps tell. If none has, a bin is opened.

Defined cases: a document longer than a bin is cut into pieces, of which all but the last fill
a bin each; an empty document takes no room; a null size counts as 0; a null source or cluster
conflicts with nothing; repeated rows are separate documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD = 4_096


def fit_bins(sizes: list[int], conflicts: list[int], capacity: int) -> list[int]:
    """Bin of each document, given largest first; ``conflicts`` are bitmaps that may not meet."""
    order: list[tuple[int, int]] = []  # (room left, bin), ascending
    held: list[int] = []  # bitmap of each bin
    chosen = []
    for size, bits in zip(sizes, conflicts):
        at = bisect_left(order, (size, -1))
        while at < len(order) and held[order[at][1]] & bits:
            at += 1
        if at < len(order):
            room, found = order.pop(at)
        else:
            room, found = capacity, len(held)
            held.append(0)
        held[found] |= bits
        insort(order, (room - size, found))
        chosen.append(found)
    return chosen


def _bits(values: pd.Series, first: int) -> tuple[list[int], int]:
    """A bit for each value that occurs twice or more, from bit ``first`` on."""
    codes = pd.factorize(values.where(values.duplicated(keep=False)))[0]
    return [1 << first + c if c >= 0 else 0 for c in codes.tolist()], first + codes.max(initial=-1) + 1


def pack_documents(
    docs: DataFrame, capacity: int, key: str, size: Column, source: Column, cluster: Column
) -> DataFrame:
    """One row per document piece: shard and bin it goes to, where it starts in the document
    and its length, both in units of ``size``.
    """
    shards = -(-docs.count() // SHARD) or 1
    # A key can be null or repeated on many rows, which the other columns spread.
    row = F.xxhash64(*[F.col(f"`{name}`") for name in docs.columns])
    units = F.coalesce(size.cast("long"), F.lit(0))
    pieces = docs.select(
        F.col(key).alias("key"), units.alias("size"), source.cast("string").alias("source"), cluster.alias("cluster"), row.alias("row")
    ).select(
        "key", "size", "source", "cluster", "row",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity))).alias("start"),
    ).select(
        "key", "source", "cluster", "start",
        F.least(F.col("size") - F.col("start"), F.lit(capacity)).alias("length"),
        F.pmod(F.xxhash64("row", "start"), F.lit(shards)).alias("shard"),
    )

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "key", "start"], ascending=[False, True, True], ignore_index=True)
        sources, end = _bits(shard["source"], 0)
        clusters, _ = _bits(shard["cluster"], end)
        bits = [a | b for a, b in zip(sources, clusters)]
        shard["bin"] = np.array(fit_bins(shard["length"].tolist(), bits, capacity), dtype=np.int64)
        return shard[["shard", "bin", "key", "start", "length"]]

    kind = pieces.schema["key"].dataType.simpleString()
    packed = pieces.groupBy("shard").applyInPandas(
        pack, f"shard long, bin long, key {kind}, start long, length long"
    )
    return packed.withColumnRenamed("key", key)
