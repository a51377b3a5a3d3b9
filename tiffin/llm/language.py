"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. A trigram's vector binds its letters:
each is permuted by its place and they are multiplied. A text's vector bundles (sums) its
trigrams, and a language's prototype bundles its training texts. The language whose prototype
has the largest cosine with a text is predicted.

Defined cases: a null text, or one without a letter, is ``und`` with score 0; without any
labelled text every document is ``und``; repeated rows are each predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
SEED = 20_240_601
# Prototypes settle after a few thousand texts: at most about this many are used per language.
TRAINING_TEXTS = 2_000
# A prototype is 4 KB and all of them go to every task, so the labels must be language codes.
MAX_LANGUAGES = 10_000
CHUNK = 1 << 21  # trigrams bundled at once


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Symbol of each code point (0: not a letter), and the symbols' vectors by place."""
    symbols = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            symbols[code] = ord(letter.lower()[0]) % 255 + 1
    vectors = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (256, DIMENSIONS))
    return symbols, np.stack([np.roll(vectors, place, axis=1) for place in range(3)])


def _trigrams(text: str) -> np.ndarray:
    """Codes of the trigrams of ``text``, runs of non-letters counting as one space."""
    symbols = _letters()[0][np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    symbols = symbols[(symbols > 0) | np.r_[True, symbols[:-1] > 0]].astype(np.int32)
    return symbols[:-2] << 16 | symbols[1:-1] << 8 | symbols[2:]


def _bundle(codes: list[np.ndarray]) -> np.ndarray:
    """Sum of the trigram vectors of each array of ``codes``."""
    places = _letters()[1]
    found, column = np.unique(np.concatenate(codes), return_inverse=True)
    row = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    counts = np.bincount(row * len(found) + column, minlength=len(codes) * len(found))
    bound = places[0][found >> 16] * places[1][found >> 8 & 255] * places[2][found & 255]
    return counts.reshape(len(codes), -1).astype(np.float32) @ bound.astype(np.float32)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit-length vectors of ``texts``; zero for those without a letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    rows: list[int] = []
    codes: list[np.ndarray] = []

    def flush() -> None:
        if rows:
            np.add.at(out, rows, _bundle(codes))
            rows.clear()
            codes.clear()

    waiting = 0
    for i, text in enumerate(texts):
        grams = _trigrams(text) if text else np.empty(0, np.int32)
        for start in range(0, len(grams), CHUNK):
            part = grams[start : start + CHUNK]
            # The matrix of counts has a cell for each text and distinct trigram.
            if waiting + len(part) > CHUNK or len(rows) >= 256:
                flush()
                waiting = 0
            rows.append(i)
            codes.append(part)
            waiting += len(part)
    flush()
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(length > 0, length, 1)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Prototype of each language, from a sample of about ``TRAINING_TEXTS`` texts of each."""
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "lang is not null and text is not null"
    )
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has over {MAX_LANGUAGES} values; it should hold language codes")

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = text_vectors(batch["text"].tolist())
            for name, rows in batch.groupby("lang").indices.items():
                yield pd.DataFrame({"lang": [name], "vector": [vectors[rows].sum(axis=0)]})

    sample = labelled.sampleBy("lang", {name: min(1.0, TRAINING_TEXTS / n) for name, n in counts.items()}, SEED)
    parts = (
        sample.repartition(8).mapInPandas(bundle, "lang string, vector array<float>")
        .select("lang", F.posexplode("vector").alias("place", "x"))
        .groupBy("lang", "place").agg(F.sum("x").alias("x"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "x")))["x"].alias("vector"))
        .collect()
    )
    prototypes = {row["lang"]: np.array(row["vector"], np.float32) for row in parts}
    return {name: v / np.linalg.norm(v) for name, v in sorted(prototypes.items()) if np.any(v)}


def predicted_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct column ``(lang, score)``: the nearest language and its cosine, 0 to 1."""
    names = np.array([*prototypes, UNKNOWN], dtype=object)
    matrix = np.stack([*prototypes.values(), np.zeros(DIMENSIONS, np.float32)]).T

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            vectors = text_vectors(texts.tolist())
            cosines = vectors @ matrix
            # A text with a letter gets a real language even where every cosine is negative.
            best = cosines[:, :-1].argmax(axis=1) if len(names) > 1 else np.zeros(len(texts), int)
            best = np.where(vectors.any(axis=1), best, len(names) - 1)
            scores = np.clip(cosines[np.arange(len(texts)), best], 0, 1)
            yield pd.DataFrame({"lang": names[best], "score": scores.astype(float)})

    return predict(text)
