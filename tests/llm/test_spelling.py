"""Spelling variants against brute force, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from tiffin.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None]) -> list[tuple]:
    runs = (run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    lowered = Counter(re.sub("[A-Z]", lambda match: match[0].lower(), run) for run in runs)
    n = {word: count for word, count in lowered.items() if len(word) >= 6 and count >= 5}
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-n[other], other), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None
    root = lambda word: root(form[word]) if form[word] else word
    return sorted((word, form[word], root(word), n[word], len(near[word]), n.get(form[word])) for word in n)


def texts_of(words: dict[str, int]) -> list[str | None]:
    """The words, shuffled, over a few texts with odd separators."""
    chance = random.Random(1)
    every = [word for word, count in words.items() for _ in range(count)]
    chance.shuffle(every)
    return [None, "", "—", *("".join(w + chance.choice(" ,\n1€") for w in every[i::7]) for i in range(7))]


def test_variants_equal_brute_force(spark):
    chance = random.Random(2)
    words = {"received": 700, "recieved": 5, "receivd": 130, "receved": 25, "Émotion": 30, "émotion": 5, "emotion": 6, "aaaaaa": 5, "aaaaaaa": 40}
    for _ in range(600):
        stem = "".join(chance.choices("abé", k=chance.randrange(4, 10)))
        words[stem] = chance.choice([4, 5, 6, 30, 200])
    texts = texts_of(words)
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, n long")
    found = spelling.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = sorted(map(tuple, found.collect()))
    assert rows == plain_variants(texts)
    assert ("receved", "received", "received", 25, 2, 700) in rows
    assert spelling.spelling_variants(docs.where("false")).count() == 0


def test_each_pair_belongs_to_one_part():
    chance = random.Random(4)
    words = sorted({"".join(chance.choices("ab", k=chance.randrange(6, 10))) for _ in range(300)})
    parts: dict[tuple, list[str]] = {}
    for word in words:
        for length in {len(word), len(word) - 1} - {5}:
            half = length // 2
            parts.setdefault((word[:half], True, length), []).append(word)
            parts.setdefault((word[-half:], False, length), []).append(word)
    found = Counter(frozenset(pair) for part, held in parts.items() for pair in spelling.near_pairs(*part, held))
    assert set(found.values()) == {1}
    assert set(found) == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}
