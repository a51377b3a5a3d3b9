"""Near-duplicate documents by SimHash, joined over the codewords of a covering code.

Every document gets a 64-bit fingerprint in which similar texts differ in few bits. Fingerprints
link when at most ``BITS_APART`` bits differ, and a document's component is the smallest key that
links reach from it.

To find the links without comparing all pairs, a fingerprint is cut into blocks of 23, 23 and 18
bits. In each block the codewords of the binary Golay code serve as anchors: every 23-bit word lies
within ``RADIUS`` bits of exactly one. Two fingerprints four bits apart have a point halfway, two
bits from either, and both come to the anchor of that point if each goes to all anchors that lie, over
the blocks together, at most two bits beyond the covering radius. Those are about 120 of 2^36 anchors
for each fingerprint, whatever the corpus, so the work grows with the number of fingerprints, and
unlike fingerprints hardly ever meet.

Fingerprints at one anchor are compared outwards from the middle one, and each that is reached needs
no more comparing, so a crowd of near copies gets one link per fingerprint and not one per pair.

Defined cases: a text without words, null included, has fingerprint zero, which links like any
other; a text of fewer words than a shingle is one shingle; repeated rows stay; rows with a null key
join a component without naming it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import written
from tiffin.plans.baskets import connected_components
from tiffin.session import run_folder

WORDS = 4  # words in a shingle
SEED = 42
BITS_APART = 4
CONTRACTIONS = 2  # before the components are searched for
BLOCK_STARTS = (0, 23, 46)
LENGTH, CHECK_BITS, RADIUS = 23, 11, 3  # of the Golay code
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def fingerprint(text: str | None) -> int:
    """Bits that more than half of the text's word shingles have in their hash."""
    # Bytes lower-case A-Z only and split at ASCII white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-WORDS].tolist()]
    stops = (ends[WORDS - 1 :] - 1).tolist() or [len(whole)]
    hashes = np.array([xxhash.xxh64_intdigest(whole[a:b], SEED) for a, b in zip(starts, stops)], "<u8")
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8), bitorder="little").reshape(-1, 64)
        total += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series(np.array([fingerprint(text) for text in texts], np.uint64).view(np.int64))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word on division by the generator; zero for codewords."""
    rest = words.copy()
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return rest


@cache
def _error_patterns() -> list[np.ndarray]:
    """For 0, 1 and 2 bits beyond the covering radius, the patterns that lead from a word to an anchor.

    Row s holds those of the words with syndrome s, filled up with -1.
    """
    weights = [range(RADIUS + 1), [RADIUS + 1], [RADIUS + 2]]
    tables = []
    for lengths in weights:
        patterns = np.array([sum(1 << bit for bit in bits) for n in lengths for bits in combinations(range(LENGTH), n)])
        syndromes = _syndromes(patterns)
        order = np.argsort(syndromes, kind="stable")
        patterns, syndromes = patterns[order], syndromes[order]
        place = np.arange(len(patterns)) - np.searchsorted(syndromes, syndromes)
        table = np.full((1 << CHECK_BITS, place.max() + 1), -1)
        table[syndromes, place] = patterns
        tables.append(table)
    return tables


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position in ``prints`` and number of each anchor that a fingerprint goes to."""
    blocks = [(prints >> np.uint64(start)).astype(np.int64) & (1 << LENGTH) - 1 for start in BLOCK_STARTS]
    # A codeword is known by its upper bits; -1 marks an empty place.
    reached = []
    for words in blocks:
        found = [table[_syndromes(words)] for table in _error_patterns()]
        reached.append([np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS) for errors in found])
    rows, numbers = [], []
    beyond = range(BITS_APART // 2 + 1)
    for a, b, c in [(a, b, c) for a in beyond for b in beyond for c in beyond if a + b + c <= BITS_APART // 2]:
        first, second, third = reached[0][a][:, :, None, None], reached[1][b][:, None, :, None], reached[2][c][:, None, None, :]
        number = first << 2 * (LENGTH - CHECK_BITS) | second << LENGTH - CHECK_BITS | third
        row, *_ = np.nonzero((first >= 0) & (second >= 0) & (third >= 0))
        rows.append(row)
        numbers.append(number[(first >= 0) & (second >= 0) & (third >= 0)])
    return np.concatenate(rows), np.concatenate(numbers)


def _to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(np.int64)
        for at in range(0, len(prints), 1_000):
            part = prints[at : at + 1_000]
            rows, numbers = anchors(part.view(np.uint64))
            yield pd.DataFrame({"anchor": numbers, "fingerprint": part[rows]})


def crowd_links(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of the distinct ``prints`` at one anchor which links can connect.

    They lead outwards from the middle of the crowd. It has the same middle at all its anchors, so
    most of a fingerprint's links are the same one.
    """
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8)).reshape(-1, 64)
    middle = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(prints)).view("<u8")[0]
    apart = prints[np.lexsort((prints, np.bitwise_count(prints ^ middle)))]
    sources, targets, waiting = [], [], prints[:0]
    while len(apart):
        if len(waiting) == 0:
            waiting, apart = apart[:1], apart[1:]
        near = np.bitwise_count(apart ^ waiting[0]) <= BITS_APART
        found = apart[near]
        sources.append(found)
        targets.append(np.full(len(found), waiting[0]))
        waiting, apart = np.concatenate([waiting[1:], found]), apart[~near]
    return np.concatenate(sources), np.concatenate(targets)


def _meeting(anchor: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
    """Links among fingerprints sorted by anchor."""
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    sizes = np.diff(starts, append=len(prints))
    first = starts[sizes == 2]
    near = np.bitwise_count(prints[first] ^ prints[first + 1]) <= BITS_APART
    sources, targets = [prints[first + 1][near]], [prints[first][near]]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        more = crowd_links(prints[start : start + size])
        sources.append(more[0])
        targets.append(more[1])
    links = pd.DataFrame({"src": np.concatenate(sources).view(np.int64), "dst": np.concatenate(targets).view(np.int64)})
    return links.drop_duplicates()


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of a partition sorted by anchor; an anchor's rows may run over several batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch) == 0:
            continue
        last = batch["anchor"].iloc[-1]
        if held and last == held[0]["anchor"].iloc[-1]:
            held.append(batch)
            continue
        cut = int(np.searchsorted(batch["anchor"], last))
        whole = pd.concat([*held, batch.iloc[:cut]])
        held = [batch.iloc[cut:]]
        if len(whole):
            yield _meeting(whole["anchor"].to_numpy(), whole["fingerprint"].to_numpy(np.int64).view(np.uint64))
    if held:
        whole = pd.concat(held)
        yield _meeting(whole["anchor"].to_numpy(), whole["fingerprint"].to_numpy(np.int64).view(np.uint64))


def contracted(links: DataFrame) -> DataFrame:
    """Fewer ``links`` (src, dst) with the same components.

    Each fingerprint keeps its smallest partner, and its other partners are linked with that one in
    its place. In a crowd most of these are the same links.
    """
    down = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where("src != dst").distinct()
    smallest = down.groupBy("src").agg(F.min("dst").alias("smallest"))
    moved = down.join(smallest, "src").select(F.col("dst").alias("src"), F.col("smallest").alias("dst"))
    return smallest.withColumnRenamed("smallest", "dst").union(moved.where("src != dst")).distinct()


def simhash_components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fingerprint, component_id``: one row per row of ``docs``, the fingerprint as a long."""
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    of_text = F.pandas_udf(_fingerprints, "long")
    signed = written(docs.select(F.col(key).alias("key"), of_text(F.col(text)).alias("fingerprint")), folder, "fingerprints")
    folded = written(signed.groupBy("fingerprint").agg(F.min("key").alias("first")), folder, "distinct")
    at_anchors = folded.select("fingerprint").mapInPandas(_to_anchors, "anchor long, fingerprint long")
    together = at_anchors.repartition("anchor").sortWithinPartitions("anchor", "fingerprint")
    links = written(together.mapInPandas(_links, "src long, dst long"), folder, "links")
    for number in range(CONTRACTIONS):
        links = written(contracted(links), folder, f"links_{number}")
    found = connected_components(spark, links).withColumnRenamed("vertex", "fingerprint")
    # The component is named by its smallest key, not by its smallest fingerprint.
    named = found.join(folded, "fingerprint")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = found.join(smallest, "component").select("fingerprint", "component_id")
    every = folded.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return signed.join(every, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
