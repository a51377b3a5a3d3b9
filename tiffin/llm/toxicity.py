"""Severity of abusive language by cumulative-link ordinal regression on words.

One set of word weights is shared by all grades; ordered thresholds cut the weighted sum into
grades: P(grade > k) = sigmoid(sum of weights - threshold k). The expected severity is the sum of
these chances. Only words whose share of graded texts differs beyond chance are features.

Defined cases: a null or empty text has no words and the severity of the thresholds alone;
without graded texts of two grades the severity is 0; repeated rows are each scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.licenses import words_of

# At most about this many graded texts are used to fit the model, on the driver.
TRAINING_TEXTS = 4_000
LEAST_TEXTS = 5  # that hold a feature word
DEVIATIONS = 6.0  # by which its count in abusive texts exceeds or misses the expected one
STEPS, RATE, PENALTY = 600, 0.5, 1e-4


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[bytes, float]
    thresholds: tuple[float, ...]

    def expected(self, words: set[bytes]) -> float:
        total = sum(self.weights[w] for w in words if w in self.weights)
        return float(sum(1 / (1 + np.exp(np.clip(t - total, -50, 50))) for t in self.thresholds))


def telling_words(texts: list[set[bytes]], abusive: np.ndarray) -> list[bytes]:
    """Words whose texts are abusive more or less often than chance allows."""
    held = Counter(word for words in texts for word in words)
    bad = Counter(word for words, is_bad in zip(texts, abusive) if is_bad for word in words)
    share = abusive.mean()
    spread = lambda n: np.sqrt(n * share * (1 - share))
    return sorted(w for w, n in held.items() if n >= LEAST_TEXTS and abs(bad[w] - n * share) > DEVIATIONS * spread(n))


def fit_model(texts: list[set[bytes]], grades: np.ndarray) -> SeverityModel:
    """Weights and thresholds of greatest likelihood, by full-batch gradient steps."""
    if len(grades) == 0 or grades.min() == grades.max():
        return SeverityModel({}, ())
    vocabulary = telling_words(texts, grades > 0)
    column = {word: i for i, word in enumerate(vocabulary)}
    x = np.zeros((len(texts), len(vocabulary)), np.float32)
    for row, words in enumerate(texts):
        x[row, [column[w] for w in words if w in column]] = 1
    levels = np.arange(grades.max())
    above = (grades[:, None] > levels).astype(np.float32)
    start = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    thresholds, weights = np.log((1 - start) / start), np.zeros(len(vocabulary))
    squares_w, squares_t = np.full(len(weights), 1e-8), np.full(len(thresholds), 1e-8)
    lower, upper = np.maximum(grades - 1, 0), np.minimum(grades, len(levels) - 1)
    rows = np.arange(len(grades))
    for _ in range(STEPS):
        # Chance of a grade above each threshold, and of exactly the text's own grade.
        chance = 1 / (1 + np.exp(np.clip(thresholds - (x @ weights)[:, None], -50, 50)))
        over = np.where(grades > 0, chance[rows, lower], 1.0)
        under = np.where(grades <= levels[-1], chance[rows, upper], 0.0)
        own = np.maximum(over - under, 1e-9)
        pull_over = np.where(grades > 0, over * (1 - over) / own, 0)
        pull_under = np.where(grades <= levels[-1], under * (1 - under) / own, 0)
        to_weights = x.T @ (pull_over - pull_under) / len(rows) - PENALTY * weights
        to_thresholds = (np.bincount(upper, pull_under, len(levels)) - np.bincount(lower, pull_over, len(levels))) / len(rows)
        squares_w += to_weights**2
        squares_t += to_thresholds**2
        weights += RATE * to_weights / np.sqrt(squares_w)
        thresholds = np.sort(thresholds + RATE * to_thresholds / np.sqrt(squares_t))
    return SeverityModel(dict(zip(vocabulary, weights.tolist())), tuple(thresholds.tolist()))


def chosen(rows: DataFrame, key: str) -> DataFrame:
    """About ``TRAINING_TEXTS`` of ``rows``, told by a hash of ``key`` and so the same in every run."""
    share = min(1.0, TRAINING_TEXTS / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)))


def fit_severity(graded: DataFrame, text: str = "text", grade: str = "grade") -> SeverityModel:
    """Model of the texts in ``graded``, whose grades count up from 0 (harmless)."""
    known = graded.where(F.col(text).isNotNull() & F.col(grade).isNotNull()).select(text, grade)
    rows = chosen(known, text).toPandas().sort_values([text, grade])
    return fit_model([set(words_of(t)) for t in rows[text]], rows[grade].to_numpy(np.int64))


def grades_from_labels(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> DataFrame:
    """``text, grade``: 0 without abuse, 1 with one line of it, 2 where it runs over more.

    Plain labels tell only whether a text is abusive. How far it goes is read from how many of
    its words are telling, which a bounded sample of the labelled texts gives.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(toxic).isNotNull()).select(
        F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")
    )
    rows = chosen(known, "text").toPandas().sort_values(["text", "toxic"])
    texts = [set(words_of(t)) for t in rows["text"]]
    abusive = rows["toxic"].to_numpy() > 0
    if not abusive.any() or abusive.all():
        return known.select("text", F.col("toxic").alias("grade"))
    share = abusive.mean()
    held = Counter(w for words in texts for w in words)
    bad = Counter(w for words, is_bad in zip(texts, abusive) if is_bad for w in words)
    signs = [w.decode() for w in telling_words(texts, abusive) if bad[w] > max(share, 0.5) * held[w]]
    words = F.split(F.col("text"), r"[^\p{L}0-9]+")
    found = F.size(F.array_intersect(words, F.lit(signs))) if signs else F.lit(0)
    return known.select("text", F.when(F.col("toxic") == 0, 0).when(found > 1, 2).otherwise(1).alias("grade"))


def expected_severity(text: Column, model: SeverityModel) -> Column:
    """Expected grade of ``text``, from 0 to the highest grade."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.expected(set(words_of(t))) for t in texts], dtype=float)

    return score(text)
