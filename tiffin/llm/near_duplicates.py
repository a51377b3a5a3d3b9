"""Near-duplicate documents by an exact Jaccard join of their word shingles on prefix trees.

A document's set holds its distinct five-word shingles; with fewer words, the whole sequence.
Two documents link when their sets' Jaccard similarity is 0.8 or more. The answer is the
smallest key reachable from each document by links.

1. Documents with equal sets are folded into one.
2. All shingles get one global order, rare ones first. Two sets that link hold common shingles
   among the first fifth (and a few more) of both, at least as many as those few, so only these
   prefixes are matched. Pairs with fewer in common, or whose sizes or parity bitmaps rule out a
   link, are dropped; what stays connected is a cluster. Texts that share a template but hold more
   than a fifth of their own do not meet.
3. Each cluster is joined in blocks of bounded size. A block stores its sets, in one global
   token order, in a prefix tree. All sets walk the tree together: a common beginning is compared
   once for all sets that have it, and a set leaves a branch as soon as the tokens that remain
   there cannot reach the needed overlap.
   A cluster too large for a block is cut into chunks, and only sets that are not yet in the
   cluster's main component have to meet every chunk.

Defined cases: a null or blank text has an empty set and links with nothing; its component is
its own key. Repeated rows stay; rows with a null key keep their counts and join the component
of their set, without naming it. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.columns import scratch_folder, written
from tiffin.plans.baskets import connected_components
from tiffin.session import run_folder

WORDS = 5  # words in a shingle
PERCENT = 80  # least similarity
SHARED_EACH = 64  # one more common first shingle is asked for with each so many shingles of a set
COUNTER_BITS = 18  # shingles are counted by this many bits of their hash
PAIRED = 256  # sets with a common first shingle up to which pairs are looked at; more form a star
BLOCK = 1_000
CELLS = 1 << 26  # of the table of sets and tokens that walk a tree together

TOGETHER = 1 << 20  # bytes of texts that are shingled at once; a longer text goes alone

_rng = np.random.default_rng(11)
WORD_FACTORS = _rng.integers(1 << 62, size=WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES = _rng.integers(1 << 63, size=256, dtype=np.uint64)
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
BLANK = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@lru_cache(maxsize=2)
def _powers(factor: int, length: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(length - 1, factor, np.uint64)]))


def _words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in an array of bytes.

    A word's hash is the polynomial of its bytes in STEP: a difference of running sums, moved to the word's start.
    """
    edges = np.flatnonzero(np.diff(BLANK[text], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    length = max(TOGETHER, 1 << len(text).bit_length())
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[text] * _powers(STEP, length)[: len(text)], out=sums[1:])
    return starts, _mixed((sums[ends] - sums[starts]) * _powers(pow(STEP, -1, 1 << 64), length)[starts])


def _shingled(texts: list[bytes]) -> list[np.ndarray]:
    starts, words = _words(np.frombuffer(b"\n".join(texts), np.uint8))
    firsts = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    # Blank words at the end stand for those that a short text lacks.
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    hashes = _mixed(sum(padded[i : len(words) + i] * WORD_FACTORS[i] for i in range(WORDS)))
    sets = []
    for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if 0 < end - first < WORDS:
            whole = (words[first:end] * WORD_FACTORS[: end - first]).sum(keepdims=True)
            sets.append(_mixed(whole))
            continue
        tokens = np.sort(hashes[first : max(first, end - WORDS + 1)])
        sets.append(tokens[np.diff(tokens, prepend=~tokens[:1]) != 0])
    return sets


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    waiting: list[bytes] = []
    size = 0
    for text in texts:
        encoded = (text or "").encode()
        if waiting and size + len(encoded) > TOGETHER:
            yield from _shingled(waiting)
            waiting, size = [], 0
        waiting.append(encoded)
        size += len(encoded) + 1
    if waiting:
        yield from _shingled(waiting)


def _counters(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many shingles of the task's texts fall to each counter."""
    total = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        for tokens in shingle_sets(batch["text"]):
            np.add.at(total, _counters(tokens), 1)
    used = np.flatnonzero(total)
    yield pd.DataFrame({"counter": used, "n": total[used]})


def frequency_levels(docs: DataFrame, text: str = "text") -> np.ndarray:
    """For each counter, 0 if its shingles are as rare as most, else a level that grows with their number.

    Counters are shared, so a shingle stands out once it is in more texts than the counters differ by chance.
    """
    counted = docs.select(F.col(text).alias("text")).mapInPandas(_counts, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    counts = np.zeros(1 << COUNTER_BITS)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    usual = np.median(counts)
    chance = 4 * np.sqrt(usual) + 4
    return np.ceil(8 * np.log2(np.maximum(counts - usual, chance) / chance)).clip(0, 255).astype(np.uint8)


def prefix(tokens: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The first shingles of a set in the global order.

    Sets that link have as many of these in common as the smaller set has beyond a fifth of its own.
    """
    ordered = levels[_counters(tokens)].astype(np.uint64) << np.uint64(56) | _mixed(tokens) >> np.uint64(8)
    length = len(tokens) - -(-PERCENT * len(tokens) // 100) + 1 + len(tokens) // SHARED_EACH
    return np.partition(ordered, length - 1)[:length]


def _parities(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls to each bit, of which there are two to four for each shingle.

    Sets differ in at least as many shingles as bits. Halves combined by XOR give the bitmap of half the length.
    """
    bits = max(64, 2 << (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(levels: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tokens in shingle_sets(batch["text"]):
                first, bits = (prefix(tokens, levels).view(np.int64), _parities(tokens)) if len(tokens) else (None, None)
                rows.append((len(tokens), xxhash.xxh3_128_digest(tokens.tobytes()), first, bits))
            found = pd.DataFrame(rows, columns=["n", "digest", "prefix", "bits"])
            yield pd.concat([batch[["key"]].reset_index(drop=True), found], axis=1)

    return signatures


def _tree(sets: list[np.ndarray]) -> list[tuple[int, int, int, int, list[int]]]:
    """Nodes (first set, end, depth before, depth after, children) over lexicographically sorted sets."""
    nodes: list[tuple[int, int, int, int, list[int]]] = []
    waiting = [(0, len(sets), 0, -1)]
    while waiting:
        low, high, depth, parent = waiting.pop()
        first, last = sets[low], sets[high - 1]
        shared = min(len(first), len(last))
        differ = np.flatnonzero(first[depth:shared] != last[depth:shared])
        after = depth + int(differ[0]) if len(differ) else shared
        at = len(nodes)
        nodes.append((low, high, depth, after, []))
        if parent >= 0:
            nodes[parent][4].append(at)
        if high - low > 1:
            heads = [int(s[after]) if len(s) > after else -1 for s in sets[low:high]]
            starts = [low + i for i in range(len(heads)) if i == 0 or heads[i] != heads[i - 1] or heads[i] < 0]
            waiting += [(a, b, after, at) for a, b in zip(starts, [*starts[1:], high])]
    return nodes


def link_sets(sets: list[np.ndarray], known: np.ndarray | None = None) -> np.ndarray:
    """Component of each of the distinct ``sets``, as the smallest position in it.

    ``known`` gives components found before.
    """
    # Tokens that most sets hold come first, so that beginnings are shared.
    tokens, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(tokens), np.int64)
    rank[np.lexsort((tokens, -counts))] = np.arange(len(tokens))
    ends = np.cumsum([len(s) for s in sets])
    ordered = [np.sort(part) for part in np.split(rank[inverse], ends[:-1])]
    places = sorted(range(len(sets)), key=lambda i: ordered[i].astype(">u4").tobytes())
    ordered = [ordered[i] for i in places]
    sizes = np.array([len(s) for s in ordered])
    nodes = _tree(ordered)
    least = [int(sizes[low:high].min()) for low, high, *_ in nodes]
    most = [int(sizes[low:high].max()) for low, high, *_ in nodes]
    component = np.arange(len(sets)) if known is None else np.unique(known[places], return_inverse=True)[1]
    together = max(1, CELLS // len(tokens))
    for start in range(0, len(sets), together):
        walkers = ordered[start : start + together]
        held = np.zeros((len(tokens), len(walkers)), np.uint8)
        for column, own in enumerate(walkers):
            held[own, column] = 1
        waiting = [(0, np.arange(len(walkers)), np.zeros(len(walkers), np.int64))]
        while waiting:
            at, here, overlap = waiting.pop()
            low, high, before, after, children = nodes[at]
            run = ordered[low][before:after]
            overlap = overlap + held[np.ix_(run, here)].sum(axis=0, dtype=np.int64)
            size = sizes[start + here]
            reach = overlap + np.minimum(most[at] - after, size - overlap)
            # Similarity of 80% needs an overlap of 80/180 of both sizes together.
            stay = (100 + PERCENT) * reach >= PERCENT * (size + least[at])
            here, overlap = here[stay], overlap[stay]
            if high - low > 1 and len(here):
                waiting += [(child, here, overlap) for child in children]
            elif len(here):
                joined = np.unique(component[[low, *(start + here)]])
                if len(joined) > 1:
                    component[np.isin(component, joined)] = joined[0]
    out = np.empty(len(sets), np.int64)
    out[places] = component
    first = np.unique(out, return_index=True, return_inverse=True)
    return first[1][first[2]]


def _join_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links (key, smallest key of its component) within one block."""
    block = block.drop_duplicates("key").sort_values("key", ignore_index=True)
    known = pd.factorize(block["component"])[0]
    component = link_sets(list(shingle_sets(block["text"])), known)
    return pd.DataFrame({"src": block["key"], "dst": block["key"].to_numpy()[component]})


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (src, dst) among ``pairs`` whose sizes and parity bitmaps allow a link."""
    facts = lambda end: sets.select(F.col("key").alias(end), F.col("n").alias(f"{end}_n"), F.col("bits").alias(f"{end}_bits"))
    xor = lambda a, b: a.bitwiseXOR(b)
    # Sizes that allow a link give bitmaps of equal lengths, or one twice as long as the other.
    short = F.least(F.size("src_bits"), F.size("dst_bits"))
    folded = lambda bits: F.when(F.size(bits) == short, F.col(bits)).otherwise(
        F.zip_with(F.slice(bits, 1, short), F.slice(bits, short + 1, short), xor)
    )
    unequal = F.zip_with(folded("src_bits"), folded("dst_bits"), xor)
    differ = F.aggregate(unequal, F.lit(0), lambda total, word: total + F.bit_count(word))
    return (
        pairs.join(facts("src"), "src")
        .join(facts("dst"), "dst")
        .where(100 * F.least("src_n", "dst_n") >= PERCENT * F.greatest("src_n", "dst_n"))
        .where((100 + PERCENT) * differ <= (100 - PERCENT) * (F.col("src_n") + F.col("dst_n")))
        .select("src", "dst")
    )


def _candidates(sets: DataFrame, folder: str) -> DataFrame:
    """Edges (src, dst) that connect all sets which may link."""
    first = sets.select("key", F.explode("prefix").alias("token"))
    shared = first.groupBy("token").agg(F.count("*").alias("n"), F.min("key").alias("first")).where("n > 1")
    members = written(first.join(shared, "token"), folder, "members")
    few = members.where(F.col("n") <= PAIRED)
    # A set of a large star is tied to its hub alone, and so are the centres of its other shingles.
    stars = (
        members.where(F.col("n") > PAIRED).groupBy("key").agg(F.min("first").alias("hub"), F.collect_set("first").alias("firsts"))
    )
    star = stars.select(F.col("hub").alias("src"), F.explode(F.array_union("firsts", F.array("key"))).alias("dst"))
    firsts = few.where("n > 2 and first != key").select(F.col("first").alias("src"), F.col("key").alias("dst")).distinct()
    near = written(_possible(firsts, sets), folder, "near")
    # Sets that have the same hub are connected by it, and need no pair of their own.
    hubs = (
        near.groupBy(F.col("dst").alias("key")).agg(F.min("src").alias("near"))
        .join(stars.select("key", "hub"), "key", "full")
        .select("key", F.coalesce("hub", "near").alias("hub"))
    )
    sizes = sets.select("key", F.col("n").alias("size")).distinct()
    few = few.join(sizes.join(hubs, "key", "left"), "key").withColumn("hub", F.coalesce("hub", "key"))
    end = lambda name: few.select(
        "token", F.col("key").alias(name), F.col("hub").alias(f"{name}_hub"), F.col("size").alias(f"{name}_n")
    )
    smaller, larger = F.least("src_n", "dst_n"), F.greatest("src_n", "dst_n")
    # Rare shingles in common are counted before any bitmap is moved, as most pairs have but one or two.
    pairs = (
        end("src").join(end("dst"), "token")
        .where("src < dst and src_hub != dst_hub").where(100 * smaller >= PERCENT * larger)
        .groupBy("src", "dst").agg(F.count("*").alias("common"), F.min(smaller).alias("smaller"))
        .where(F.col("common") > F.floor(F.col("smaller") / SHARED_EACH))
        .select("src", "dst")
    )
    return near.union(_possible(pairs, sets)).union(star.where("src != dst").distinct())


def near_duplicate_components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id``: one row per row of ``docs``."""
    spark = docs.sparkSession
    with scratch_folder(spark, "near_duplicates") as folder:
        found = _components(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), folder)
        kept = written(found, run_folder(spark, "near_duplicates"), "components")
    return kept.select(F.col("key").alias(key), "n_shingles", "component_id")


def _components(whole: DataFrame, folder: str) -> DataFrame:
    spark = whole.sparkSession
    kind = whole.schema["key"].dataType.simpleString()
    signed = written(
        whole.mapInPandas(_signatures(frequency_levels(whole)), f"key {kind}, n long, digest binary, prefix array<long>, bits array<long>"),
        folder, "signatures",
    )
    filled = signed.where("n > 0")
    folded = filled.groupBy("digest").agg(F.min("key").alias("first"))
    # Copies are listed by eight bytes each, so that finding the others rarely moves their wide columns.
    row = F.xxhash64("digest", "key").alias("row")
    copies = written(filled.select("digest", "key").join(folded, "digest").where("key != first").select(row), folder, "copies")
    sets = written(
        filled.where("key is not null").select("key", "n", "prefix", "bits", row).join(copies, "row", "left_anti").drop("row"), folder, "sets"
    )
    edges = written(_candidates(sets, folder), folder, "edges")
    links = written(_links(spark, whole, edges, kind, folder), folder, "links")
    moved = links.where("src != dst").select(F.col("src").alias("first"), F.col("dst").alias("component"))
    named = folded.join(moved, "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    return signed.join(named, "digest", "left").select(
        "key", F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")
    )


def _links(spark: SparkSession, whole: DataFrame, edges: DataFrame, kind: str, folder: str) -> DataFrame:
    """``src, dst``: each clustered set and the smallest key of its component."""
    found = connected_components(spark, edges).select(F.col("vertex").alias("key"), F.col("component").alias("cluster"))
    chunks = F.ceil(F.count("*") / BLOCK).alias("chunks")
    clustered = found.join(found.groupBy("cluster").agg(chunks), "cluster")
    clustered = clustered.withColumn("chunk", F.pmod(F.xxhash64("key"), F.col("chunks")))
    # Once written, clusters are known to be small if they are, and then no text is moved to find its own.
    texts = written(whole.join(written(clustered, folder, "clustered"), "key"), folder, "texts")
    # The cluster's smallest key goes to all its chunks, and so ties their components together.
    everywhere = F.when(F.col("key") == F.col("cluster"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array("chunk"))
    schema = f"src {kind}, dst {kind}"
    first = written(
        texts.select("key", "text", "cluster", F.explode(everywhere).alias("chunk"), F.col("key").alias("component"))
        .groupBy("cluster", "chunk").applyInPandas(_join_block, schema),
        folder, "first_links",
    )
    large = texts.where("chunks > 1")
    if large.isEmpty():
        return first
    known = connected_components(spark, first).withColumnRenamed("vertex", "key")
    parts = large.join(known, "key")
    sizes = parts.groupBy("cluster", "component").count()
    main = sizes.groupBy("cluster").agg(F.max(F.struct("count", "component"))["component"].alias("main"))
    parts = parts.join(main, "cluster")
    # Sets outside the main component meet every chunk, in blocks of one group of them and one chunk.
    loose = parts.where("component != main")
    groups = loose.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("groups"))
    parts, loose = parts.join(groups, "cluster"), loose.join(groups, "cluster")
    group = F.pmod(F.xxhash64("key", F.lit(1)), F.col("groups"))
    columns = ["key", "text", "component", "cluster"]
    left = loose.select(*columns, group.alias("group"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    right = parts.select(*columns, F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), "chunk")
    second = left.union(right).groupBy("cluster", "group", "chunk").applyInPandas(_join_block, schema)
    every = written(first.union(second), folder, "all_links")
    return connected_components(spark, every).select(F.col("vertex").alias("src"), F.col("component").alias("dst"))
