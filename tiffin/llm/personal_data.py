"""Detection and redaction of personal data with column functions and boosted trees.

Two layers find spans. Fixed patterns with checks (address ranges, card checksums, digit counts)
find email and IP addresses, card numbers and international phone numbers. Beside them,
generators propose every digit run, account number and spelled-out address that might be
personal data; boosted trees score each proposal by its format and the words before it, and
those above a threshold calibrated for precision are added.

The trees are trained on examples that ``training_examples`` writes from formats, as real
labelled personal data cannot be shipped. They are compiled to a column expression, so all rows
are handled where they are read: no shuffle and no Python.

Offsets count characters, ends exclusive. Defined cases: a null text counts as empty; an empty
text has no spans; repeated rows are each searched; other columns are left alone.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.columns import computed, numbered

# Each pattern starts only where a run of its first class starts or the last match ended (\G),
# and its repeats are possessive: the leftmost matches are the same, but a long run without a
# match costs linear instead of quadratic time, and no stack.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A text without a match of the hint has none of the kind, and is told apart faster.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}

# High-recall generators of further proposals. Each proposal stands free of letters and digits.
PROPOSALS = {
    "number": r"(?<![\p{L}0-9_.+-])[(]?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\p{L}0-9_]|[.-][0-9])",
    "account": r"(?<![\p{L}0-9_])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}0-9_])",
    "address": r"(?i)(?<![a-z0-9])[a-z0-9._-]{2,40} ?[(\[]at[)\]] ?[a-z0-9-]{2,40} ?[(\[]dot[)\]] ?[a-z]{2,10}",
}
PROPOSAL_HINT = r"[0-9](?:[ ().-]{0,2}[0-9]){6}|[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}|[(\[](?:at|AT)[)\]]"
CONTEXT = 24  # characters before a proposal that the trees look at
PERSONAL_WORDS = r"(?i)\b(?:phone|tel|call|mobile|fax|cell|contact|ssn|social|iban|account|mail|reach)\b"
OTHER_WORDS = r"(?i)\b(?:version|order|invoice|isbn|page|date|since|ticket|item|part|build|serial|no)\b"
PRECISION = 0.99
SPANS = "array<struct<start:int,order:int,end:int,kind:string,match:string>>"
EXAMPLES = 6_000


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        double = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike(r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _matches(text: str, kind: str, order: int, pattern: str) -> Column:
    """Every match as (start, order, end, kind, match): the texts between matches give the places."""
    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["match"])
        span = F.struct(
            start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
            F.lit(kind).alias("kind"), pair["match"].alias("match"),
        )
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(F.split(text, pattern), 1, F.size(found)).alias("gap"), found.alias("match"))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(pairs, first, step, lambda done: done["spans"])


def _features(before: Column, match: Column) -> list[Column]:
    """What the trees see of a proposal: its format and the words before it."""
    count = lambda pattern: F.length(match) - F.length(F.regexp_replace(match, pattern, ""))
    digits = F.regexp_replace(match, "[^0-9]", "")
    flag = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    return [
        F.length(match).cast("double"),
        F.length(digits).cast("double"),
        count("[A-Za-z]").cast("double"),
        count(" ").cast("double"),
        count("-").cast("double"),
        count(r"\.").cast("double"),
        flag(match.startswith("(")),
        flag(match.rlike(r"^\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$")),
        flag(match.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$")),
        flag(match.rlike(r"^(?:19|20)[0-9]{2}[ .-]")),
        flag(match.startswith("0")),
        flag(match.rlike(r"(?i)[(\[]at[)\]]")),
        flag(before.rlike(PERSONAL_WORDS)),
        flag(before.rlike(OTHER_WORDS)),
    ]


def training_examples(spark: SparkSession) -> DataFrame:
    """Labelled proposals written from formats: invented numbers, no one's data.

    ``0`` in a format stands for any digit. Half of the examples have a telling word before
    them, mostly the right one.
    """
    personal = [
        "(000) 000-0000", "000-000-0000", "000.000.0000", "000 000 0000", "000-00-0000", "0000 0000000",
        "DE00 0000 0000 0000 0000 00", "FR0000000000000000000000000", "ab000 [at] site [dot] org", "jo.doe (at) mail (dot) com",
    ]
    other = [
        "2000-00-00", "1900-2000", "0000000", "00000000", "0000000000", "000000000000", "0000000000000000",
        "978-0-00-000000-0", "0.0000000", "000.000.000", "0000-0000-00", "00 000 000", "AB00 0000 0000",
        "00.00.2000", "2000.00.00 00", "0000 0000 0000 0000", "0 0 0 0 0 0 0 0 0 0 0 0", "00 00 00 00 00 00 00 00",
    ]
    formats = F.array(*[F.struct(F.lit(f).alias("format"), F.lit(label).alias("label")) for label, fs in ((1.0, personal), (0.0, other)) for f in fs])
    telling = F.when((F.rand(3) < 0.9) == (F.col("label") == 1.0), "phone").otherwise("order")
    rows = spark.range(0, EXAMPLES, 1, 2).select("id", F.explode(F.slice(formats, (F.col("id") % (len(personal) + len(other)) + 1).cast("int"), 1)).alias("f")).select("id", "f.*")
    # Digits come from a hash of the row and place: inside a lambda, rand() would repeat.
    filled = F.array_join(
        F.transform(F.split("format", ""), lambda c, i: F.when(c == "0", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string")).otherwise(c)), ""
    )
    return rows.select("id", "label", filled.alias("match"), F.when(F.rand(4) < 0.5, telling).otherwise("the").alias("before"))


def _tree(lines: list[str]) -> tuple:
    """Nested (feature, threshold, left, right) or a leaf's value, from a tree's printed form."""
    line = lines.pop(0).strip()
    if leaf := re.match(r"Predict: (\S+)", line):
        return (float(leaf[1]),)
    feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree(lines)
    lines.pop(0)  # Else
    return int(feature), float(threshold), left, _tree(lines)


@cache
def trained_trees() -> tuple[tuple[tuple[float, tuple], ...], float]:
    """Weighted trees, and the lowest margin at which held-out examples reach ``PRECISION``."""
    spark = SparkSession.active()
    examples = training_examples(spark).select(
        "id", "label", array_to_vector(F.array(*_features(F.col("before"), F.col("match")))).alias("features")
    )
    held_out = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=7).fit(examples.where(~held_out))
    scored = model.transform(examples.where(held_out)).select("label", vector_to_array("rawPrediction")[1].alias("margin"))
    rows = sorted(scored.collect(), key=lambda row: -row["margin"])
    threshold, good = float("inf"), 0
    for n, row in enumerate(rows, 1):
        good += row["label"] == 1.0
        if good >= PRECISION * n and row["margin"] > 0:
            threshold = row["margin"]
    trees = [t.splitlines() for t in re.split(r"\n  Tree \d+ \(weight [^)]*\):\n", model.toDebugString)[1:]]
    return tuple((w, _tree(t)) for w, t in zip(model.treeWeights, trees)), threshold


def _margin(features: Column, trees: tuple[tuple[float, tuple], ...]) -> Column:
    def value(tree: tuple) -> Column:
        if len(tree) == 1:
            return F.lit(tree[0])
        feature, threshold, left, right = tree
        return F.when(features[feature] <= threshold, value(left)).otherwise(value(right))

    return sum((weight * value(tree) for weight, tree in trees[1:]), trees[0][0] * value(trees[0][1]))


def _found(docs: DataFrame, text: str) -> DataFrame:
    """The numbered columns, the text, its base spans and all spans, both in order."""
    trees, threshold = trained_trees()
    at = docs.columns.index(text)
    docs, own = numbered(docs)
    whole = docs.select(*own, F.coalesce(own[at], F.lit("")).alias("text"))
    valid = lambda kind: lambda span: _valid(kind, span["match"])
    base = {
        kind: F.when(F.col("text").rlike(HINTS[kind]), F.filter(_matches("text", kind, i, pattern), valid(kind)))
        for i, (kind, pattern) in enumerate(KINDS.items())
    }
    proposed = [_matches("text", kind, len(KINDS) + i, pattern) for i, (kind, pattern) in enumerate(PROPOSALS.items())]
    spans = computed(whole, *own, "text", **base, proposed=F.when(F.col("text").rlike(PROPOSAL_HINT), F.concat(*proposed)))
    nothing = F.array().cast(SPANS)
    known = computed(
        spans, *own, "text", base=F.sort_array(F.concat(*[F.coalesce(kind, nothing) for kind in KINDS])), proposed=F.coalesce("proposed", nothing)
    )
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    described = lambda s: F.struct(
        s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), s["kind"].alias("kind"), s["match"].alias("match"),
        F.array(*_features(F.substr("text", F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))), s["match"])).alias("features"),
    )
    fresh = computed(
        known, *own, "text", "base",
        proposed=F.transform(F.filter("proposed", lambda s: ~F.exists("base", lambda b: overlap(s, b))), described),
    )
    accepted = computed(
        fresh, *own, "text", "base", added=F.filter("proposed", lambda s: _margin(s["features"], trees) >= threshold)
    )
    # Where two proposals overlap, the one that starts first (then the earlier generator) stays.
    first = F.filter("added", lambda s: ~F.exists("added", lambda o: overlap(s, o) & (F.struct(o["start"], o["order"]) < F.struct(s["start"], s["order"]))))
    plain = F.transform(first, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "order", "end", "kind", "match")]))
    return computed(accepted, *own, "text", "base", spans=F.sort_array(F.concat("base", plain)))


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many spans of each base kind, and the spans as ``kind:start:end``.

    ``base`` lists those found by the fixed patterns, ``spans`` also the accepted proposals.
    """
    return _found(docs, text).select(
        F.col(numbered(docs)[1][docs.columns.index(key)]).alias(key),
        *[F.size(F.filter("base", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS],
        _listed("base").alias("base"),
        _listed("spans").alias("spans"),
    )


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets, as in ``[EMAIL]``."""
    def step(done: Column, s: Column) -> Column:
        gap = F.substr("text", done["end"] + 1, F.greatest(s["start"] - done["end"], F.lit(0)))
        return F.when(s["end"] <= done["end"], done).otherwise(
            F.struct(s["end"].alias("end"), F.concat(done["out"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out"))
        )

    rest = lambda done: F.concat(done["out"], F.substr("text", done["end"] + 1, F.char_length("text")))
    clean = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit("").alias("out")), step, rest)
    own = numbered(docs)[1]
    at = docs.columns.index(text)
    redacted = F.when(F.size("spans") > 0, clean).otherwise(F.col(own[at]))
    found = _found(docs, text).select(*own, redacted.alias("redacted"))
    return found.select(*own[:at], "redacted", *own[at + 1 :]).toDF(*docs.columns)
