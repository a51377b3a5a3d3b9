"""Spelling variants: words one edit apart, and for each rare one the common word it stands for.

Words are the letter runs of all texts, A-Z in lower case, with their number of occurrences. Two
words are near when one inserted, deleted or replaced letter makes one of the other. A word's form is
its most frequent near word, if that is ``TIMES`` as frequent as the word itself; its root is where
the forms lead in the end.

Near words come from composing finite automata: the minimised acceptor of the vocabulary, a transducer
that makes one edit, and the acceptor again. Of two near words, the first or the last halves agree.
So the composition is dealt out by the state from which it starts: all words with one half in common
are in one part, whose acceptors read the other halves. Half a word leaves few candidates, however
large the vocabulary, and each pair belongs to exactly one part.

Defined cases: null and empty texts have no words; repeated rows count again; of near words that are
equally frequent the first in code-point order is the form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import written
from tiffin.session import run_folder

SHORTEST = 6  # letters
LEAST_COUNT = 5
TIMES = 5
HELD_WORDS = 500_000  # that a task counts before it passes them on
# In Latin-1, where each letter is a byte and lower-casing bytes changes A-Z only.
RUNS = re.compile(rb"[a-z\xc0-\xff]{%d,}" % SHORTEST)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in held], pa.string())
        return pa.record_batch({"word": words, "n": pa.array(held.values(), pa.int64())})

    for batch in batches:
        for text in batch["text"].to_pylist():
            held.update(RUNS.findall((text or "").encode("latin-1", "replace").lower()))
            if len(held) >= HELD_WORDS:
                yield counted()
                held.clear()
    yield counted()


def vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: words of at least ``SHORTEST`` letters that occur ``LEAST_COUNT`` times or more."""
    partial = docs.select(F.col(text).alias("text")).mapInArrow(_counts, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


class Acceptors:
    """Minimised acceptors that share their states, and what two states accept alike."""

    def __init__(self) -> None:
        self.ids: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.known: dict[tuple[int, int], list[str]] = {}

    def start(self, words: list[str], depth: int = 0) -> int:
        """State from which exactly the endings of the sorted, distinct ``words`` are accepted."""
        final = bool(words) and len(words[0]) == depth
        arcs, at = {}, int(final)
        while at < len(words):
            letter, first = words[at][depth], at
            while at < len(words) and words[at][depth] == letter:
                at += 1
            arcs[letter] = self.start(words[first:at], depth + 1)
        known = self.ids.setdefault((final, *arcs.items()), len(self.arcs))
        if known == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final)
        return known

    def common(self, p: int, q: int) -> list[str]:
        """Endings that both states accept: no edit is left."""
        found = self.known.get((p, q))
        if found is None:
            found = [""] if self.final[p] and self.final[q] else []
            other = self.arcs[q]
            for letter, state in self.arcs[p].items():
                if letter in other:
                    found += [letter + rest for rest in self.common(state, other[letter])]
            self.known[p, q] = found
        return found

    def replaced(self, p: int, before: str = "") -> Iterator[tuple[str, str]]:
        """Pairs accepted from ``p`` that differ by one replaced letter."""
        arcs = list(self.arcs[p].items())
        for i, (a, after_a) in enumerate(arcs):
            for b, after_b in arcs[:i]:
                for rest in self.common(after_a, after_b):
                    yield before + a + rest, before + b + rest
            yield from self.replaced(after_a, before + a)

    def inserted(self, p: int, q: int, before: str = "") -> Iterator[tuple[str, str]]:
        """Pairs of a word from ``p`` and one from ``q`` that has one letter more."""
        for letter, state in self.arcs[q].items():
            # Of a run of equal letters, the first counts as the inserted one.
            if letter != before[-1:]:
                for rest in self.common(p, state):
                    yield before + rest, before + letter + rest
            if letter in self.arcs[p]:
                yield from self.inserted(self.arcs[p][letter], state, before + letter)


def near_pairs(half: str, leads: bool, length: int, words: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart among ``words`` that begin (``leads``) or end with ``half``.

    The shorter word of each pair has ``length`` letters. Pairs that also agree in their first half
    are left to the part that leads with it.
    """
    size = len(half)
    rests = sorted(word[size:] if leads else word[:-size] for word in words)
    machine = Acceptors()
    short = machine.start([rest for rest in rests if len(rest) + size == length])
    long = machine.start([rest for rest in rests if len(rest) + size > length])
    for pairs in (machine.replaced(short), machine.inserted(short, long)):
        for a, b in pairs:
            if leads:
                yield half + a, half + b
            elif a[:size] != b[:size]:
                yield a + half, b + half


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of a partition sorted by part, both ways; a part may run over several batches."""
    key, held = None, {}
    rows: list[tuple[str, str, int]] = []

    def compose() -> None:
        if len(held) > 1:
            for a, b in near_pairs(key[2], key[1], key[0], list(held)):
                rows.append((a, b, held[b]))
                rows.append((b, a, held[a]))

    def found() -> pa.RecordBatch:
        columns = {"word": pa.string(), "near": pa.string(), "near_n": pa.int64()}
        out = pa.record_batch({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(columns.items())})
        rows.clear()
        return out

    for batch in batches:
        for length, leads, half, word, n in zip(*(column.to_pylist() for column in batch.columns)):
            if (length, leads, half) != key:
                compose()
                key, held = (length, leads, half), {}
            held[word] = n
        yield found()
    compose()
    yield found()


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of ``words`` (``word, n``) one edit apart, both ways."""
    # A word is the shorter of a pair, or as long, or one letter longer.
    lengths = F.array(F.length("word"), F.length("word") - 1)
    parts = words.select("word", "n", F.explode(lengths).alias("length")).where(F.col("length") >= SHORTEST)
    parts = parts.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("leads"))
    size = F.floor(F.col("length") / 2).cast("int")
    half = F.when(F.col("leads"), F.substring("word", F.lit(1), size)).otherwise(F.substring("word", -size, size))
    parts = parts.select("length", "leads", half.alias("half"), "word", "n")
    dealt = parts.repartition("length", "leads", "half").sortWithinPartitions("length", "leads", "half")
    return dealt.mapInArrow(_near, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n``: one row per word of the vocabulary of ``docs``."""
    folder = run_folder(docs.sparkSession, "spelling")
    words = written(vocabulary(docs, text), folder, "words")
    # The smallest of (-n, word) is the most frequent near word, and among equals the first.
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.minus") >= TIMES * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus")).alias("form_n"),
    )
    formed = written(formed, folder, "forms")
    # Forms grow more frequent at every step, so they end; each round doubles the steps taken.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for number in range(64):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        stepped = written(
            roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.isnotnull("onward").alias("moved")),
            folder, f"roots_{number}",
        )
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
