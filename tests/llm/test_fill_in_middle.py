"""Fill-in-the-middle examples against a plain version on odd texts, all made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from tiffin.llm import fill_in_middle

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)
TEXTS = [
    None, "", "a", " ", "one two three", "no <M> marker may be cut", "naïve café 😀😀 x\n\ny\u0000z", "<P", "S><", "@[`{ AZaz",
    "word " * 4_000, "x" * 20_000, "é" * 9_000, "one two three",
]


def plain_example(key: int, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    before, middle, after = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(units), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_examples_equal_a_plain_version_and_can_be_undone(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(20 * len(TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = fill_in_middle.fill_in_middle(docs)
    found = made.withColumn("restored", fill_in_middle.restored_text(made["output"], made["form"])).collect()
    assert len(found) == len(rows)
    for row in found:
        text = rows[row.doc_id][1] or ""
        assert tuple(row)[1:-1] == plain_example(row.doc_id, text)
        assert row.restored == text
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_null_and_repeated_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    first, second = fill_in_middle.fill_in_middle(docs).collect()
    assert first == second
    assert fill_in_middle.fill_in_middle(docs.where("false")).count() == 0


@pytest.mark.parametrize("block", [1, 2, 3, 7, 4_096])
def test_every_unit_is_found_with_any_block_size(block):
    text = "ab, cd-é 12 😀xyz \n q" * 3
    tree = fill_in_middle.UnitTree(text, block)
    begins = [match.start() for match in UNIT.finditer(text)]
    assert tree.n == len(begins)
    assert [tree.offset(i) for i in range(tree.n + 1)] == [*begins, len(text)]
