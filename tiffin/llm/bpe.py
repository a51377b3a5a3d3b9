"""Byte-level BPE encoding and decoding with a given vocabulary of merge ranks.

A text is split into pre-tokens by a pattern and each is encoded on its own. Merging picks the
lowest-ranked adjacent pair, leftmost first. The pairs wait in one bucket per rank, holding the
positions where they start; a hierarchical bitmap of the buckets in use gives the lowest rank by
find-first-set. Merges leave stale entries behind, which are skipped when they come up, so a
pre-token of n bytes takes on the order of n log n steps however long it is.

Pre-tokens do not touch, so the new ones of several texts are laid end to end and merged through
one queue: each bucket is then found once for all of them.

Defined cases: a null text is encoded as an empty one, to no ids; repeated rows are each
encoded; special tokens' names in a text are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = 64  # ranks per word of the lower bitmap
KEPT = 1 << 19  # encoded pre-tokens a worker remembers
TOGETHER = 1 << 20  # characters of the texts whose new pre-tokens are merged together


class Codec:
    """Turns texts into ids (little-endian 32-bit integers) and ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.double = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN).findall

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= TOGETHER:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def decode(self, ids: bytes) -> bytes:
        return b"".join([self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > KEPT:
            self.known.clear()
        known, split = self.known, [self.split(text) for text in texts]
        new = list(set().union(*split).difference(known))
        if new:
            known.update(zip(new, self._merge([piece.encode() for piece in new])))
        return [b"".join([known[piece] for piece in pieces]) for pieces in split]

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each of the non-empty ``pieces``."""
        ranks, text = self.ranks, b"".join(pieces)
        size, codes = len(text), np.frombuffer(text, np.uint8).astype(np.int64)
        ends = np.cumsum([len(piece) for piece in pieces])
        starts = np.concatenate([[0], ends[:-1]])
        opens = bytearray(size + 1)  # 1 where a piece starts
        np.frombuffer(opens, np.uint8)[np.append(starts, size)] = 1
        after = list(range(1, size + 1))  # start of the next part
        before = list(range(-1, size))
        ids = self.single[codes].tolist()  # of the part that starts here; -1: none
        pairs = np.append(self.double[codes[:-1] * 256 + codes[1:]], -1)
        pairs[ends - 1] = -1
        for start, piece in zip(starts.tolist(), pieces):
            if piece in ranks:  # a piece that is a token needs no merges
                pairs[start : start + len(piece)] = -1
                ids[start : start + len(piece)] = [ranks[piece]] + [-1] * (len(piece) - 1)
        waiting = pairs.tolist()  # rank under which the pair that starts here waits; -1: none
        # Starts of the waiting pairs by rank, as heaps; bitmaps of the ranks, and of the bitmaps in use.
        places = np.argsort(pairs, kind="stable")[np.count_nonzero(pairs < 0) :]
        found, firsts = np.unique(pairs[places], return_index=True)
        buckets = {rank: part.tolist() for rank, part in zip(found.tolist(), np.split(places, firsts[1:]))}
        words: dict[int, int] = {}
        for rank in buckets:
            words[rank // WORD] = words.get(rank // WORD, 0) | 1 << rank % WORD
        summary = sum(1 << word for word in words)
        while summary:
            word = (summary & -summary).bit_length() - 1
            bits = words[word]
            lowest = word * WORD + (bits & -bits).bit_length() - 1
            bucket, lower = buckets[lowest], False
            while bucket and not lower:
                start = heappop(bucket)
                if waiting[start] != lowest:
                    continue  # stale: one of the pair's parts has been merged since
                gone = after[start]
                end = after[start] = after[gone]
                before[end] = start
                ids[start], ids[gone], waiting[gone] = lowest, -1, -1
                for left in (start,) if opens[start] else (start, before[start]):
                    middle = after[left]
                    rank = waiting[left] = -1 if opens[middle] else ranks.get(text[left : after[middle]], -1)
                    if rank in buckets:
                        heappush(buckets[rank], left)
                    elif rank >= 0:
                        buckets[rank] = [left]
                        words[rank // WORD] = words.get(rank // WORD, 0) | 1 << rank % WORD
                        summary |= 1 << rank // WORD
                    lower |= 0 <= rank < lowest
            if not bucket:
                del buckets[lowest]
                words[word] ^= 1 << lowest % WORD
                if not words[word]:
                    summary ^= 1 << word
        merged = np.array(ids)
        stops = np.cumsum(merged >= 0)[ends - 1].tolist()
        packed = merged[merged >= 0].astype("<u4").tobytes()
        return [packed[4 * a : 4 * b] for a, b in zip([0, *stops], stops)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _worker_codec(shared: Broadcast) -> Codec:
    """The codec of a broadcast vocabulary; a worker keeps it, and the pre-tokens it knows, from task to task."""
    return Codec(shared.value)


def token_digests(text: Column, ranks: dict[bytes, int]) -> Column:
    """Struct column: number of ids, SHA-256 of the ids, and of the bytes they decode to."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _worker_codec(shared)
        for texts in batches:
            rows = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest())
                for ids in codec.encode(texts)
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def encoded(text: Column, ranks: dict[bytes, int]) -> Column:
    """Array column of the token ids of ``text``."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.pandas_udf("array<int>")
    def encode_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _worker_codec(shared)
        for texts in batches:
            yield pd.Series([np.frombuffer(ids, "<u4").astype(np.int32) for ids in codec.encode(texts)], dtype=object)

    return encode_all(text)
