"""Fill-in-the-middle examples: a text cut in three at random units and put in a new order.

A unit is a run of ASCII letters or any other single character, so words are never torn. To find
where a unit begins, a text is cut into fixed blocks of code points; a Fenwick tree holds how many
units begin in each block and how many code points it has. Binary lifting walks down the tree to
the block with the wanted unit, and only that block is searched for the boundary.

Where to cut and in which form to write a document follow from a hash of its key and a seed alone,
so a rerun gives the same examples.

Defined cases: a null text counts as empty; an empty text, or one that contains a marker, stays as
it is (form ``plain``); a null key counts as an empty one; repeated rows give equal examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import computed

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARKER = "<[PSM]>"
BLOCK = 4_096  # code points


class UnitTree:
    """Fenwick tree over the blocks of a text: units that begin there, and code points."""

    def __init__(self, text: str, block: int = BLOCK):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        # Small letters follow capitals at a distance of 32; anything below "a" wraps to a large number.
        other = ((codes | 32) - np.uint32(97)) >= 26
        self.begins = other.copy()
        self.begins[1:] |= other[:-1]
        self.begins[:1] = True
        firsts = np.arange(0, len(codes), block)
        units = np.add.reduceat(self.begins, firsts, dtype=np.int64).tolist() if len(codes) else []
        self.block, self.n, self.length = block, sum(units), len(codes)
        self.units = [0, *units]
        self.chars = [0, *np.diff(firsts, append=len(codes)).tolist()]
        for at in range(1, len(self.units)):
            above = at + (at & -at)
            if above < len(self.units):
                self.units[above] += self.units[at]
                self.chars[above] += self.chars[at]

    def offset(self, unit: int) -> int:
        """Code points before unit number ``unit``, counted from 0; the text's length from ``n`` on."""
        if unit >= self.n:
            return self.length
        at, before, left = 0, 0, unit
        step = 1 << (len(self.units) - 1).bit_length()
        while step:
            below = at + step
            if below < len(self.units) and self.units[below] <= left:
                at, before, left = below, before + self.chars[below], left - self.units[below]
            step >>= 1
        return before + int(np.flatnonzero(self.begins[before : before + self.block])[left])


def _cuts(text: str | None, first: int, second: int) -> tuple[int, int, int]:
    """Units of ``text``, code points of its prefix and of its middle."""
    tree = UnitTree(text or "")
    low, high = sorted((first % (tree.n + 1), second % (tree.n + 1)))
    start = tree.offset(low)
    return tree.n, start, tree.offset(high) - start


def _cut_points(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, first, second in batches:
        cuts = [_cuts(*row) for row in zip(texts, first.tolist(), second.tolist())]
        yield pd.DataFrame(cuts, columns=["n", "prefix_chars", "middle_chars"], dtype="int64")


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, percent: int = 90, suffix_first_percent: int = 20
) -> DataFrame:
    """``key, n, form, prefix_chars, middle_chars, output``: one example per row of ``docs``.

    ``percent`` of the texts are rearranged, of which ``suffix_first_percent`` begin with the
    suffix (form ``spm``) and the others with the prefix (``psm``).
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = computed(docs, key=F.col(key), text=whole, first=draw(0), second=draw(1), keeps=draw(2) % 100, order=draw(3) % 100)
    cuts = F.pandas_udf(_cut_points, "n long, prefix_chars long, middle_chars long")
    cut = rows.select("key", "text", "keeps", "order", cuts("text", "first", "second").alias("cut"))
    plain = (F.col("text") == "") | F.col("text").rlike(ANY_MARKER) | (F.col("keeps") >= percent)
    form = F.when(plain, "plain").when(F.col("order") < suffix_first_percent, "spm").otherwise("psm")
    start, length = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    before, middle = F.substring("text", F.lit(1), start), F.substring("text", start + 1, length)
    after = F.substring("text", start + length + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), before, F.lit(SUFFIX), after, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), after, F.lit(PREFIX), before, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    moved = F.col("form") != "plain"
    return computed(cut, "key", "text", "cut", form=form).select(
        F.col("key").alias(key), F.col("cut.n").alias("n"), "form",
        F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"),
        output.alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, ANY_MARKER)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
