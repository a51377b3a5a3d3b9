"""License notices found by matching templates with optional and replaceable wording.

A template is plain wording with markup: ``[[...]]`` may be missing, and ``<<n>>`` stands for up
to n words of any kind. Templates are compiled to automata over words; a notice is found where
all mandatory wording follows in order, exactly. Beside them, three fixed phrases are located.

Words are runs of ASCII letters and digits and of non-ASCII characters, in lower case (A-Z).
Defined cases: a null text counts as empty; a text without a match has no labels, null places
and score 0; repeated rows are each scanned.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label and wording of each notice.
TEMPLATES = [
    ("mit", "[[released]] [[licensed]] [[distributed]] under the [[terms of the]] MIT license"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the Software), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this "
        "permission notice [[(including the next paragraph)]] shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies.",
    ),
    ("apache-2.0", "licensed under the Apache license [[(the License)]] version 2.0"),
    ("gpl", "under the [[terms of the]] GNU general public license [[as published by <<6>>]] [[either]] version <<1>>"),
    ("cc-by", "licensed under [[a]] [[the]] [[creative commons]] CC BY [[NC]] [[SA]] [[ND]] <<1>> 0"),
    ("cc-by", "licensed under [[a]] [[the]] creative commons attribution [[noncommercial]] [[sharealike]] <<1>> 0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
]

# Maps A-Z to lower case and everything that is not part of a word to a space.
_TABLE = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TABLE).split()


class Automaton:
    """States are places in the wording; ``step`` reads one word from a set of states."""

    def __init__(self, template: str) -> None:
        marked = template.replace("[[", " \0 ").replace("]]", " \1 ").replace("<<", " \2").replace(">>", " ")
        self.word: list[bytes | None] = []  # None: any word
        self.skip: dict[int, int] = {}  # first place of an optional part: the place after it
        opened: list[int] = []
        for part in marked.split(" "):
            if part == "\0":
                opened.append(len(self.word))
            elif part == "\1":
                self.skip[opened.pop()] = len(self.word)
            elif part.startswith("\2"):
                for _ in range(int(part[1:])):
                    self.skip[len(self.word)] = len(self.word) + 1
                    self.word.append(None)
            else:
                self.word += words_of(part)
        self.start = self.closure({0})
        self.first = {self.word[s] for s in self.start if s < len(self.word)}

    def closure(self, states: set[int]) -> set[int]:
        """``states`` and all places reached by leaving out optional parts."""
        waiting, seen = [*states], {*states}
        while waiting:
            after = self.skip.get(waiting.pop())
            if after is not None and after not in seen:
                seen.add(after)
                waiting.append(after)
        return seen

    def step(self, states: set[int], word: bytes) -> set[int]:
        return self.closure({s + 1 for s in states if s < len(self.word) and self.word[s] in (word, None)})

    def match(self, words: list[bytes], at: int) -> int:
        """End of the longest match starting at word ``at``, or -1."""
        states, end = self.start, -1
        for i in range(at, len(words)):
            states = self.step(states, words[i])
            if len(self.word) in states:
                end = i + 1
            if not states:
                break
        return end


AUTOMATA = [(label, Automaton(template)) for label, template in TEMPLATES]
STARTS = {word for _, automaton in AUTOMATA for word in automaton.first}
# Every template holds one of these words: texts without them are not walked.
TELLING = (b"license", b"licensed", b"permission", b"redistribution")


def scan(text: str | None) -> tuple:
    """Word count, phrase places, their first and last word, base labels, all labels, score."""
    words = words_of(text)
    line = b" " + b" ".join(words) + b" "
    places, base = [], set()
    covered: set[int] = set()
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at = line.find(wanted)
        while at >= 0:
            place = line.count(b" ", 0, at)
            places.append(place)
            covered.update(range(place, place + phrase.count(" ") + 1))
            base.add(label)
            at = line.find(wanted, at + 1)
    labels = set(base)
    if any(b" " + word + b" " in line for word in TELLING):
        for at, word in enumerate(words):
            if word in STARTS:
                for label, automaton in AUTOMATA:
                    if word in automaton.first and (end := automaton.match(words, at)) >= 0:
                        labels.add(label)
                        covered.update(range(at, end))
    return (
        len(words), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), len(covered) / max(len(words), 1),
    )


def license_notices(text: Column) -> Column:
    """Struct column of ``scan``; ``score`` is the share of words inside license wording."""
    schema = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    @F.pandas_udf(schema)
    def scan_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in schema.split(", ")]
        for texts in batches:
            found = pd.DataFrame([scan(text) for text in texts], columns=names)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan_all(text)
