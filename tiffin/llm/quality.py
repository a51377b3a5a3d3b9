"""Document quality rules from counts of words, lines and repeats, and from how far a text's
character classes and common words diverge from those of ordinary prose.

Ordinary prose of each language is described by two histograms: the share of each character
class, and the share of each common word. Every document is compared with them by
Jensen-Shannon distance (0: same shares, 1: nothing in common), and documents far from every
language are rejected. Short texts have histograms too coarse to judge,
so each comparison applies from a minimum length on.

Each text is read once: its counts are written to the shared folder, and both the histograms of
the languages and the verdicts come from them. Everything is built-in column functions; the only data that reach the driver are the
median shares of each language in ``COMMON_WORDS``.

Defined cases: a null text counts as empty; an empty text has zero words and fails the
base rule on length; repeated rows are each reported; an empty table gives an empty report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import computed, numbered, written
from tiffin.session import run_folder

# White space between words: space and the ASCII controls from tab to carriage return.
SPACE = r"[ \t-\r]+"
WINDOW = 8  # words in a repeated passage
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The most frequent function words of each language that have no accents.
COMMON_WORDS = {
    "en": "the of and to in is that for it with as was".split(),
    "de": "der die und in den von zu das mit sich des ist".split(),
    "fr": "de la le et les des en un une que est pour".split(),
    "es": "de la que el en y a los del se las por".split(),
}
VOCABULARY = sorted({word for words in COMMON_WORDS.values() for word in words})

# Character classes told apart after white space, lower-case letters and the rest.
PUNCTUATION = r"""[.,;:!?'"()\-]"""
SYMBOLS = r"[#*$%&|<>]"
CLASSES = 6  # lower case, upper case, digits, white space, punctuation, everything else

# Jensen-Shannon distances beyond which a text does not read as prose, and the characters or
# words a text needs before its histogram is judged.
MAX_CHARACTER_DISTANCE = 0.30
MAX_SUM_OF_DISTANCES = 0.45
MIN_CHARACTERS = 200
MIN_HISTOGRAM_WORDS = 50


def _removed(text: str, pattern: str) -> Column:
    """How many characters of ``text`` the matches of ``pattern`` hold."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def _counted(docs: DataFrame, text: str) -> DataFrame:
    """Each document's numbered columns, its words and the counts of both histograms.

    The last count of each histogram is that of everything else.
    """
    at = docs.columns.index(text)
    docs, own = numbered(docs)
    whole = docs.select(*own, F.coalesce(own[at], F.lit("")).alias("text"))
    split = computed(
        whole,
        *own,
        "text",
        # Lower-case letters are most of any prose: the other classes are counted without them.
        rest=F.regexp_replace("text", r"\p{Ll}+", ""),
        words=F.array_remove(F.split("text", SPACE), ""),
    )
    # Words with a capital or a comma do not count as common: their share is small and steady.
    split = split.withColumn("common", F.filter("words", lambda word: word.isin(VOCABULARY)))
    classes = [r"\p{Lu}+", r"\p{Nd}+", SPACE, PUNCTUATION + "+"]
    counts = computed(
        split,
        *own,
        "text",
        "rest",
        "words",
        n_chars=F.char_length("text"),
        n_rest=F.char_length("rest"),
        n_words=F.size("words"),
        classes=F.array(*[_removed("rest", c) for c in classes]),
        hits=F.transform(F.lit(VOCABULARY), lambda word: F.size("common") - F.size(F.array_remove("common", word))),
        n_common=F.size("common"),
    )
    other = F.col("n_rest") - sum((F.col("classes")[i] for i in range(1, len(classes))), F.col("classes")[0])
    return computed(
        counts,
        *own,
        "text",
        "rest",
        "words",
        "n_chars",
        "n_words",
        characters=F.concat(F.array(F.col("n_chars") - F.col("n_rest")), "classes", F.array(other)),
        common=F.concat("hits", F.array(F.greatest(F.col("n_words") - F.col("n_common"), F.lit(0)))),
    )


def fit_references(measured: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Median character-class and common-word shares of each language, over all documents.

    A document counts towards the language whose common words it uses most. Medians keep
    the reference on ordinary prose while less than half of a language's texts are junk.
    Languages no document is in are left out.
    """
    long_enough = (F.col("n_chars") >= MIN_CHARACTERS) & (F.col("n_words") >= MIN_HISTOGRAM_WORDS)
    used = lambda words: sum((F.col("common")[VOCABULARY.index(w)] for w in words), F.lit(0))
    language = F.greatest(
        *[F.struct(used(words).alias("used"), F.lit(name).alias("name")) for name, words in COMMON_WORDS.items()]
    )
    share = lambda counts, size: F.transform(counts, lambda n: n / F.col(size))
    rows = (
        computed(
            measured,
            language=F.when(long_enough, language),
            shares=F.when(long_enough, F.concat(share("characters", "n_chars"), share("common", "n_words"))),
        )
        .select("language", F.posexplode("shares").alias("part", "share"))
        .groupBy(F.when(F.col("language.used") > 0, F.col("language.name")).alias("language"), "part")
        .agg(F.percentile_approx("share", 0.5, 1000).alias("share"))
        .collect()
    )
    # Texts without any common word form the null group.
    rows = [row for row in rows if row["language"] is not None]
    medians = {name: [0.0] * (CLASSES + len(VOCABULARY) + 1) for name in sorted({row["language"] for row in rows})}
    for row in rows:
        medians[row["language"]][row["part"]] = row["share"]
    scaled = lambda shares: [x / sum(shares) for x in shares]
    return {name: (scaled(m[:CLASSES]), scaled(m[CLASSES:])) for name, m in medians.items()}


def _distance(counts: str, size: str, reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance (base 2) between ``counts`` out of ``size`` and ``reference``."""
    term = lambda x, middle: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
    both = lambda p, q: term(p, (p + q) / 2) + term(q, (p + q) / 2)
    terms = F.zip_with(counts, F.lit([float(q) for q in reference]), lambda n, q: both(n / F.col(size), q))
    total = F.aggregate(terms, F.lit(0.0), lambda done, x: done + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _nearest(counts: str, size: str, references: Sequence[Sequence[float]]) -> Column:
    """Distance to the nearest reference; 0 where there is nothing to compare."""
    return F.least(*[_distance(counts, size, r) for r in references], F.lit(1.0)) if references else F.lit(0.0)


def _repeated_words(windows: str, ordered: str) -> tuple[Column, Column]:
    """Columns giving the sorted windows, and the words that repeated windows cover."""
    position = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    in_order = F.when(repeats, F.sort_array(position))
    same = lambda x, i: F.try_element_at(ordered, i)["hash"] == x["hash"]
    found = F.filter(
        ordered,
        # try_element_at counts from 1: i is the window before, i + 2 the one after.
        lambda x, i: (F.when(i > 0, same(x, i)).otherwise(False)) | F.coalesce(same(x, i + 2), F.lit(False)),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(found, lambda x: x["at"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered")),
        lambda done, at: F.struct(
            (at + WINDOW).alias("end"),
            (done["covered"] + WINDOW - F.greatest(done["end"] - at, F.lit(0))).alias("covered"),
        ),
        lambda done: done["covered"],
    )
    return in_order, F.coalesce(covered, F.lit(0))


def _window_hashes(hashes: str) -> Column:
    """A hash of each ``WINDOW`` hashes in a row: of two, then of two such pairs, and so on."""
    windows, width = F.col(hashes), 1
    while width < WINDOW:
        count = F.size(hashes) - 2 * width + 1
        pairs = lambda array: F.zip_with(
            F.slice(array, 1, count), F.slice(array, 1 + width, count), lambda a, b: F.xxhash64(a, b)
        )
        # The inner array is bound once as a lambda's argument, as it is used twice.
        windows = F.transform(F.array(windows), pairs)[0]
        width *= 2
    return F.when(F.size(hashes) >= WINDOW, windows)


def measure(docs: DataFrame, columns: Sequence[str], text: str = "text") -> DataFrame:
    """Counts of every document, with those of its own ``columns`` (numbered) that are asked for."""
    own = [name for name, column in zip(numbered(docs)[1], docs.columns) if column in columns]
    known = (*own, "n_chars", "n_words", "characters", "common")
    measured = computed(
        _counted(docs, text),
        *known,
        word_chars=F.char_length(F.array_join("words", "")).cast("long"),
        n_symbols=_removed("rest", SYMBOLS + "+").cast("long"),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
        hashes=F.transform("words", lambda word: F.xxhash64(word)),
    )
    known = (*known, "word_chars", "n_symbols", "lines")
    measured = computed(measured, *known, windows=_window_hashes("hashes"))
    in_order, covered = _repeated_words("windows", "ordered")
    return computed(
        computed(measured, *known, ordered=in_order),
        *known[:-1],
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        n_repeat_words=covered.cast("long"),
    )


def _judged(docs: DataFrame, columns: Sequence[str], text: str) -> DataFrame:
    """``measure``, with distances and verdict."""
    measured = written(measure(docs, columns, text), run_folder(docs.sparkSession, "quality"), "measured")
    references = fit_references(measured).values()
    compared = measured.withColumns({
        "character_distance": F.when(
            F.col("n_chars") >= MIN_CHARACTERS, _nearest("characters", "n_chars", [c for c, _ in references])
        ),
        "word_distance": F.when(
            F.col("n_words") >= MIN_HISTOGRAM_WORDS, _nearest("common", "n_words", [w for _, w in references])
        ),
    })
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    characters = F.coalesce("character_distance", F.lit(0.0))
    both = F.coalesce(F.col("character_distance") + F.col("word_distance"), F.lit(0.0))
    diverges = (characters > MAX_CHARACTER_DISTANCE) | (both > MAX_SUM_OF_DISTANCES)
    return computed(compared, *compared.columns, base_failed=failed, kept=~failed & ~diverges)


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its counts, distances and verdict.

    ``n_dup_lines`` counts lines holding a word that equal an earlier line;
    ``n_repeat_words`` the words inside 8-word passages that occur twice or more in the text
    (passages are compared by 64-bit hash). ``kept`` is false where the base rule fails
    (under 20 words, or over 30% repeated words) or the text diverges from every language.
    Distances are null below their minimum length.
    """
    return _judged(docs, [key], text).select(
        F.col(numbered(docs)[1][docs.columns.index(key)]).alias(key),
        F.col("n_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents whose verdict is ``kept``, with their own columns."""
    return _judged(docs, docs.columns, text).where("kept").select(*numbered(docs)[1]).toDF(*docs.columns)
