"""SimHash components against brute force, on texts and fingerprints made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tiffin.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(keys: list[int | None], prints: list[int]) -> list[int | None]:
    component = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and component[i] != component[j]:
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    named = lambda c: min((k for k, own in zip(keys, component) if own == c and k is not None), default=None)
    return [named(c) for c in component]


def test_fingerprints_equal_a_plain_version():
    texts = [None, "", " \n", "One", "one TWO three", "a b c d", "É é a b c\x0bd e", "the cat sat on the mat " * 40, "x " * 70_000]
    assert [simhash.fingerprint(text) for text in texts] == [plain_fingerprint(text) for text in texts]


def test_fingerprints_up_to_four_bits_apart_share_an_anchor():
    chance = np.random.default_rng(3)
    prints = chance.integers(1 << 64, size=400, dtype=np.uint64)
    for apart in range(5):
        flips = [sum(1 << int(bit) for bit in chance.choice(64, apart, replace=False)) for _ in prints]
        others = prints ^ np.array(flips, np.uint64)
        held = [set(zip(*map(np.ndarray.tolist, simhash.anchors(side)))) for side in (prints, others)]
        assert {row for row, _ in held[0] & held[1]} == set(range(len(prints)))


def test_components_equal_brute_force(spark):
    chance = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", "alone", "alone", "a b c"]
    for _ in range(12):
        first = chance.choices(words, k=200)
        texts.append(" ".join(first))
        for _ in range(12):
            copy = list(first)
            for _ in range(chance.randrange(6)):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            texts.append(" ".join(copy))
    keys = [None if i % 23 == 0 else 1_000 - i for i in range(len(texts))]
    docs = spark.createDataFrame([(k, t, "x") for k, t in zip(keys, texts)], "doc_id long, text string, anchor string")
    found = simhash.simhash_components(docs).collect()
    prints = [plain_fingerprint(text) for text in texts]
    expected = plain_components(keys, prints)
    assert len(set(expected)) < len(set(prints)) - 20
    order = lambda row: tuple((value is None, value) for value in row)
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found), key=order) == sorted(
        zip(keys, prints, expected), key=order
    )
    assert simhash.simhash_components(docs.where("false")).count() == 0


def test_a_crowd_at_one_anchor_is_connected_like_brute_force():
    chance = random.Random(5)
    for size in (1, 2, 3, 40):
        prints = sorted({sum(1 << chance.randrange(20) for _ in range(chance.randrange(7))) for _ in range(size)})
        sources, targets = simhash.crowd_links(np.array(prints, np.uint64))
        component = {p: p for p in prints}
        for a, b in zip(sources.tolist(), targets.tolist()):
            assert (a ^ b).bit_count() <= 4
            old, new = component[a], component[b]
            component = {p: new if c == old else c for p, c in component.items()}
        groups = lambda labels: sorted([p for p, own in zip(prints, labels) if own == label] for label in set(labels))
        assert groups(list(component.values())) == groups(plain_components(list(range(len(prints))), prints))


def test_batches_may_split_an_anchor():
    import pandas as pd

    rows = pd.DataFrame({"anchor": [1, 1, 1, 1, 2, 3, 3], "fingerprint": [0, 1, 1 << 40, 3 << 40, 9, 0xFFFF, 0xFFF7]})
    whole = pd.concat(simhash._links(iter([rows])))
    for cut in range(1, len(rows)):
        parts = pd.concat(simhash._links(iter([rows[:cut], rows[cut:]])))
        assert set(map(tuple, parts.to_numpy().tolist())) == set(map(tuple, whole.to_numpy().tolist()))
