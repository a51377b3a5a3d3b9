"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

The trees are grown on a bounded sample and sent to all tasks; every vector is then filed under
its leaf in each tree. A query walks all trees at once through one priority queue: the side of a
split it lies on is free, the other side adds its squared distance from the split, and the cheapest
branch of any tree comes next until enough leaves are reached. Vectors in those leaves are
ranked by their exact cosine in double precision.

Equal vectors are equally near, and ties go to the smaller key, so beyond the query itself no
more than k copies of a vector can be among its k nearest: only the first k + 1 are filed.

Defined cases: vectors that are null, zero, of another length than most of the sample, or hold
null or non-finite components take no part; repeated keys count as separate vectors, but a
query's own key is never among its neighbours; an empty table has no results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 50_000  # vectors the trees are grown on, at most about this many
# With many dimensions the nearest vectors spread over many leaves: a tenth of all leaves must be
# reached for a recall of 0.9 or more. As the trees have a bounded size, so has that number.
TREES = 6
LEAF = 400  # sampled vectors in a leaf, at most, unless they are equal
VISITED = 160  # leaves a query reaches
SEED = 23


class Tree:
    """Splits as arrays: normal, offset and both children; a negative child -1-i is leaf i."""

    def __init__(self, vectors: np.ndarray, rng: np.random.Generator) -> None:
        normals, offsets, children = [], [], []
        self.leaves = 0
        waiting = [(np.arange(len(vectors)), -1, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            normal = rng.standard_normal(vectors.shape[1]).astype(np.float32)
            if len(rows) > LEAF:
                # The difference of two members follows the spread of the data.
                a, b = vectors[rng.choice(rows, 2, replace=False)]
                normal = a - b if (a != b).any() else normal
            normal /= np.linalg.norm(normal)
            heights = vectors[rows] @ normal
            middle = np.float32(np.median(heights)) if len(rows) else np.float32(0)
            right = heights > middle
            if len(rows) <= LEAF or not right.any():
                node, self.leaves = -1 - self.leaves, self.leaves + 1
            else:
                node = len(normals)
                normals.append(normal)
                offsets.append(middle)
                children.append([0, 0])
                waiting += [(rows[~right], node, 0), (rows[right], node, 1)]
            if parent >= 0:
                children[parent][side] = node
        self.normals = np.array(normals, np.float32).reshape(-1, vectors.shape[1])
        self.offsets = np.array(offsets, np.float32)
        self.children = np.array(children, np.int64).reshape(-1, 2)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        at = np.full(len(vectors), 0 if len(self.offsets) else -1)
        while (open_ := np.flatnonzero(at >= 0)).size:
            node = at[open_]
            height = np.einsum("ij,ij->i", vectors[open_], self.normals[node])
            at[open_] = self.children[node, (height > self.offsets[node]).astype(int)]
        return -1 - at


def search(forest: list[Tree], vector: np.ndarray) -> list[tuple[int, int]]:
    """The ``VISITED`` cheapest (tree, leaf) pairs of all trees."""
    heights = [tree.normals @ vector - tree.offsets for tree in forest]
    queue = [(0.0, t, 0 if len(tree.offsets) else -1) for t, tree in enumerate(forest)]
    found = []
    while queue and len(found) < VISITED:
        cost, t, node = heappop(queue)
        while node >= 0:
            height = float(heights[t][node])
            near, far = (1, 0) if height > 0 else (0, 1)
            heappush(queue, (cost + height * height, t, int(forest[t].children[node, far])))
            node = int(forest[t].children[node, near])
        found.append((t, -1 - node))
    return found


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, <key>, score``: the k nearest rows found for every row where ``queries`` holds."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), queries.alias("query")
    )
    total = usable.count()
    sample = usable.sample(min(1.0, SAMPLE / max(total, 1)), SEED).select("v").toPandas()["v"]
    length = Counter(map(len, sample)).most_common(1)[0][0] if len(sample) else 0
    points = np.array([v for v in sample if len(v) == length], np.float32).reshape(-1, max(length, 1))
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-30)
    rng = np.random.default_rng(SEED)
    forest = vectors.sparkSession.sparkContext.broadcast([Tree(points, rng) for _ in range(TREES)])

    def units(batch: pd.DataFrame) -> np.ndarray:
        rows = np.stack(batch["v"].to_numpy())
        return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                for t, tree in enumerate(forest.value):
                    yield batch.assign(tree=t, leaf=tree.leaf_of(units(batch)))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                paths = [search(forest.value, v) for v in units(batch)]
                rows = np.repeat(np.arange(len(batch)), [len(p) for p in paths])
                ends = np.array([end for path in paths for end in path])
                yield batch.iloc[rows].assign(tree=ends[:, 0], leaf=ends[:, 1])

    same = usable.where(F.size("v") == length)
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    filed = same.select("id", "v", first.alias("copy")).where(F.col("copy") <= k + 1).select("id", "v")
    schema = f"id long, v {same.schema['v'].dataType.simpleString()}, tree long, leaf long"
    index = filed.mapInPandas(file, schema)
    asked = same.where("query").select("id", "v").mapInPandas(route, schema)

    def rank(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})
        ids, rows = held["id"].to_numpy(), np.stack(held["v"].to_numpy()).astype(np.float64)
        norms = np.linalg.norm(rows, axis=1)
        found = []
        for query, v in zip(asking["id"], np.stack(asking["v"].to_numpy()).astype(np.float64)):
            # Summed vector by vector, so that equal vectors get equal scores in every leaf.
            scores = (rows * v).sum(axis=1) / (norms * np.linalg.norm(v))
            scores[ids == query] = -np.inf
            best = np.lexsort((ids, -scores))[:k]
            best = best[scores[best] > -np.inf]
            found.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": scores[best]}))
        return pd.concat(found, ignore_index=True)

    near = asked.groupBy("tree", "leaf").cogroup(index.groupBy("tree", "leaf")).applyInPandas(rank, "query_id long, id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = near.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", place).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")
