"""Text operators against plain brute-force versions on small and odd rows, all made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tiffin.llm import bpe, jobs, language, licenses, main_text, near_duplicates, neighbours, packing, personal_data, quality, toxicity

PROSE = "the cat and the dog of this town went to the old mill and it was as quiet as a stone in the rain "


def table(spark, texts, **more):
    """Documents with null, empty and repeated rows, and an extra column named like a helper's."""
    rows = [(i, text, "keep") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string")


def test_quality_counts_match_brute_force(spark):
    texts = [None, "", " \n\t", PROSE * 4, PROSE, "a b c d e f g h x a b c d e f g h\nq\r\nq\r\nq", "#$ | <b>" * 9, "x " * 5000]
    docs = table(spark, texts)
    for row in quality.quality_report(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [row.doc_id for row in kept.collect()] == [4]
    assert quality.quality_report(docs.where("false")).count() == 0


def test_personal_data_spans(spark):
    texts = [
        "mail a@b.c_x@d.e now", "1.2.3.4.5.6.7.8 and 999.1.1.1", "é😀 4111 1111 1111 1111", "4111 1111 1111 1112",
        "ring +1 (168) 555-5254.", None, "", "1 " * 20_000, "a" * 200_000,
    ]
    docs = table(spark, texts)
    found = {row.doc_id: row for row in personal_data.find_personal_data(docs).collect()}
    assert [found[i].base for i in range(9)] == [
        "email:5:10,email:10:16", "ip:0:7,ip:8:15", "card:3:22", "", "phone:5:22", "", "", "", "",
    ]
    assert all(set(filter(None, row.base.split(","))) <= set(row.spans.split(",")) for row in found.values())
    clean = {row.doc_id: row.text for row in personal_data.redact(docs).collect()}
    assert clean[0] == "mail [EMAIL][EMAIL] now"
    assert clean[4] == "ring [PHONE]."
    assert clean[5] is None and clean[6] == ""


def test_bpe_equals_library(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(0)
    odd = "".join(chr(c) for c in rng.integers(9, 0x2FFF, 5_000))
    letters = ["".join(rng.choice(list("abcdeth"), 12)) for _ in range(500)]
    texts = ["", None, PROSE, "a" * 4_000, " \x85\n\n  x'll", "<|endoftext|>", "日本語😀" * 40, odd, *letters, " ".join(letters), "".join(letters)]
    codec = bpe.Codec(ranks)
    monkeypatch.setattr(bpe, "TOGETHER", 3_000)
    found = list(codec.encode(texts))
    assert len(found) == len(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert codec.decode(ids) == (text or "").encode()


def test_bpe_merges_lower_ranks_that_appear_later():
    # A made-up vocabulary in which a merge forms a pair of lower rank than its own.
    ranks = {bytes([b]): b + 10 for b in range(256)} | {b"abc": 0, b"cd": 1, b"ab": 2, b"bcd": 3, b"aa": 4}
    library = tiktoken.Encoding("made up", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["abcab", "ababcdab", "aaaaa", "abcdabcabab", "cdabcd"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in bpe.Codec(ranks).encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_token_digests_of_null_and_text(spark):
    ranks = {bytes([b]): b for b in range(256)} | {b"th": 256, b"the": 257}
    rows = table(spark, [None, "the"]).select("doc_id", bpe.token_digests(F.col("text"), ranks).alias("t")).collect()
    assert [row.t.n_tokens for row in sorted(rows)] == [0, 1]
    assert sorted(rows)[1].t.decoded_sha256 == hashlib.sha256(b"the").hexdigest()


def test_language_accuracy_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prototypes = language.fit_languages(docs.where(~held_out))
    predicted = language.predicted_language(F.col("text"), prototypes)["lang"]
    rows = docs.where(held_out).select("lang", predicted.alias("predicted")).collect()
    assert np.mean([row.lang == row.predicted for row in rows]) > 0.97
    odd = table(spark, [None, "", "123 !?"]).select(language.predicted_language(F.col("text"), prototypes).alias("p"))
    assert {(row.p.lang, row.p.score) for row in odd.collect()} == {("und", 0.0)}
    assert language.fit_languages(docs.where("false")) == {}


def test_license_phrases_and_templates():
    words, places, first, last, base, labels, score = licenses.scan("Terms: CC-BY, all rights   reserved; cc by")
    assert (words, places, first, last, base) == (8, 3, 1, 6, "cc-by,reserved")
    assert licenses.scan("Licensed under the Apache License, Version 2.0.")[5] == "apache-2.0"
    assert licenses.scan("Licensed under the Apache License (the License), Version 2.0.")[5] == "apache-2.0"
    assert licenses.scan("Licensed under the Apache License, Version 3.0.")[5] == ""
    assert licenses.scan(None) == (0, 0, None, None, "", "", 0.0)


def test_severity_grows_with_abuse():
    rng = np.random.default_rng(1)
    texts = [{b"w%d" % i for i in rng.integers(0, 200, 20)} for _ in range(600)]
    grades = rng.choice(3, 600, p=[0.8, 0.1, 0.1])
    for words, grade in zip(texts, grades):
        words |= {b"bad", b"worse"} if grade == 2 else {b"bad"} if grade else set()
    model = toxicity.fit_model(texts, grades)
    harmless, mild, severe = (model.expected(words) for words in (set(), {b"bad"}, {b"bad", b"worse"}))
    assert harmless < 0.3 < mild < 1.5 < severe
    assert list(model.thresholds) == sorted(model.thresholds)
    assert toxicity.fit_model([], np.array([], int)).expected({b"bad"}) == 0


def shingle_texts(text):
    """Distinct shingles as tuples of words, by plain Python."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingle_hashes_are_equal_where_shingles_are(monkeypatch):
    texts = [None, "", " \n", "a", "A", "a b", "b a", "a b c d", "a b c d e", "A\tb\x0bc  d e\n", "É é a\u00a0b c d", "\x1fa b c d e f"]
    texts += ["x " * 5_000, "y" * 70_000, "ab ba " * 9, "abba " * 9, "t " + "long words stand here " * 9_000]
    for together in (1, 40, 1 << 20):
        monkeypatch.setattr(near_duplicates, "TOGETHER", together)
        named = {}
        for text, tokens in zip(texts, near_duplicates.shingle_sets(texts), strict=True):
            assert len(tokens) == len(shingle_texts(text)) and (np.diff(tokens.astype(object)) > 0).all()
            assert named.setdefault(frozenset(tokens.tolist()), shingle_texts(text)) == shingle_texts(text)
        assert len(named) == len({frozenset(shingle_texts(text)) for text in texts})


@pytest.mark.parametrize("paired", [4, 256])
def test_near_duplicates_match_brute_force(spark, monkeypatch, paired):
    # Small blocks make clusters span several of them.
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    texts = [None, "", "one two", "One  TWO", "one three"]
    for _ in range(60):
        words = list(base)
        for at in rng.integers(0, 120, rng.integers(0, 4)):
            words[at] = f"x{rng.integers(1_000_000)}"
        texts.append(" ".join(words))
    sets = [shingle_texts(text) for text in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "PAIRED", paired)
    rows = near_duplicates.near_duplicate_components(table(spark, texts)).collect()
    assert {row.doc_id: row.component_id for row in rows} == dict(enumerate(component))
    assert all(row.n_shingles == len(sets[row.doc_id]) for row in rows)


def test_bitmaps_keep_every_possible_link_and_drop_unlike_sets(spark):
    rng = np.random.default_rng(4)
    sets, linked = [], set()
    for size in (1, 9, 30, 32, 33, 500, 1_024, 9_000):
        tokens = rng.integers(1 << 63, size=size, dtype=np.uint64)
        # The second set is the least part that still links, the third has no token in common with them.
        sets += [tokens, tokens[: -(-80 * size // 100)], rng.integers(1 << 63, size=size, dtype=np.uint64)]
        linked.add((len(sets) - 3, len(sets) - 2))
    rows = [(i, len(tokens), near_duplicates._parities(tokens).tolist()) for i, tokens in enumerate(sets)]
    facts = spark.createDataFrame(rows, "key long, n long, bits array<long>")
    pairs = spark.createDataFrame([(i, j) for j in range(len(sets)) for i in range(j)], "src long, dst long")
    found = {(row.src, row.dst) for row in near_duplicates._possible(pairs, facts).collect()}
    assert linked <= found
    assert all(len(sets[i]) < 100 for pair in found - linked for i in pair)


def test_texts_of_one_template_that_do_not_link_never_meet(spark, monkeypatch):
    # Texts made up for the test: 45 shared words in a row and 25 of their own, a similarity of about 0.4.
    template = " ".join(f"t{i}" for i in range(45))
    texts = [template + "".join(f" own{i}x{k}" for k in range(25)) for i in range(600)]
    docs = table(spark, [*texts, texts[0] + " more"])
    compared = []
    links = near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda *args: compared.append(args[2].count()) or links(*args))
    monkeypatch.setattr(near_duplicates, "PAIRED", 50)
    rows = near_duplicates.near_duplicate_components(docs).collect()
    assert {row.doc_id: row.component_id for row in rows} == dict(enumerate([*range(600), 0]))
    assert compared == [1]


def test_few_common_shingles_do_not_make_a_pair(spark, monkeypatch):
    # Texts made up for the test: five shared phrases of two shingles each among 400 words of their own.
    phrases = [" ".join(f"p{k}{letter}" for letter in "abcdef") for k in range(5)]
    texts = [" ".join(f"{phrase} " + " ".join(f"own{i}x{k}x{n}" for n in range(80)) for k, phrase in enumerate(phrases)) for i in range(40)]
    # In a large table, counters shared by many shingles do not tell that a few of them are common.
    monkeypatch.setattr(near_duplicates, "frequency_levels", lambda docs: np.zeros(1 << near_duplicates.COUNTER_BITS, np.uint8))
    paired = []
    possible = near_duplicates._possible
    monkeypatch.setattr(near_duplicates, "_possible", lambda pairs, sets: paired.append(pairs.distinct().count()) or possible(pairs, sets))
    rows = near_duplicates.near_duplicate_components(table(spark, [*texts, texts[7] + " more"])).collect()
    assert {row.doc_id: row.component_id for row in rows} == dict(enumerate([*range(40), 7]))
    assert sum(paired) < 2 * len(texts)


def test_packing_keeps_conflicts_apart_and_texts_whole(spark):
    rng = np.random.default_rng(5)
    sizes = [0, 250, *map(int, rng.integers(1, 100, 300))]
    rows = [(i, size, None if i % 7 == 0 else f"s{i % 40}", i % 90) for i, size in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string, copy long")
    packed = packing.pack_documents(docs, 100, "doc_id", F.col("size"), F.col("source"), F.col("copy")).toPandas()
    assert packed.groupby("doc_id").length.sum().to_dict() == dict(enumerate(sizes))
    for _, bin_ in packed.groupby(["shard", "bin"]):
        sources = [rows[i][2] for i in bin_.doc_id if rows[i][2]]
        copies = [rows[i][3] for i in bin_.doc_id]
        assert bin_.length.sum() <= 100 and len(set(sources)) == len(sources) and len(set(copies)) == len(copies)
    # The tightest compatible bin is taken, not the tightest one.
    assert packing.fit_bins([60, 50, 40], [1, 2, 1], 100) == [0, 1, 1]


def test_near_duplicates_never_share_a_sequence(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words[:-1], f"end{i}"]) for i in range(6)] + [" ".join(f"x{i}{word}" for word in words) for i in range(6)]
    # The keys are null, repeated and unique ones.
    rows = [(None if i % 3 == 0 else i // 2, text, f"s{i}") for i, text in enumerate(texts)]
    packed = jobs.packed_sequences(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(packed) == 12 and packed.length.sum() == sum(map(len, texts))
    copies = packed[packed.length == len(texts[0])]
    assert len(copies) == 6 and not copies.duplicated(["shard", "bin"]).any()
    assert packed.duplicated(["shard", "bin"]).any()


def test_packing_spreads_rows_of_one_key(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 50)
    docs = spark.createDataFrame([(None, i, f"text {i}") for i in range(400)], "doc_id long, size long, text string")
    packed = packing.pack_documents(docs, 1_000, "doc_id", F.col("size"), F.lit(None), F.lit(None)).toPandas()
    assert packed.length.sum() == sum(range(400))
    assert packed.groupby("shard").size().max() < 100


def test_neighbour_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(7)
    points = rng.standard_normal((3_000, 16)).astype(float)
    points[100:140] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9_000, None), (9_050, [0.0] * 16), (9_100, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, 5).toPandas()
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3_000, 50):
        scores = np.round(units @ units[query], 12)
        scores[query] = -2
        hits += len(set(np.lexsort((np.arange(3_000), -scores))[:5]) & set(found[found.query_id == query].vec_id))
    assert hits >= 0.9 * 5 * 60
    assert set(found.query_id) == set(range(0, 3_000, 50))
    assert found[found.query_id == 100].sort_values("rank").vec_id.tolist() == [101, 102, 103, 104, 105]


@pytest.mark.parametrize("copies", [1, 4])
def test_main_text_without_surroundings(spark, copies):
    page = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a href=x>Home</a></nav>"
        "<div class='ad'>Buy</div><article><h1>News &amp; more</h1><p>First <b>bold</b>\n text {}<p>Second"
        "<div class='comments'>me too</div></article><footer>(c)</footer>"
    )
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(copies)] + [(90, None, None), (91, "http://b.example", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {row.page_id: row.text for row in main_text.extract_main_text(pages).collect()}
    assert texts == {i: f"News & more\n\nFirst bold text {i}\n\nSecond" for i in range(copies)} | {90: "", 91: ""}


def main_texts(spark, pages):
    """Main texts of ``pages`` of one host, in their order."""
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [row.text for row in found.orderBy("page_id").collect()]


def test_main_text_of_a_host_with_a_listing_page(spark):
    page = "<html><head><title>t</title></head><body>{}</body></html>"
    pages = [page.format(f"<article><p>{word} story</article>") for word in ("First", "Second", "Third")]
    pages.append(page.format("<article><p>One</article><article><p>Two</article>"))
    assert main_texts(spark, pages) == ["First story", "Second story", "Third story", "One\n\nTwo"]


@pytest.mark.parametrize("pages", [1, 3])
def test_main_text_with_its_parts_in_containers_of_their_own(spark, pages):
    body = "<p>Body {}, which is by far the longest part of the story" + " and goes on" * 40
    article = f"<h1>Headline</h1><div class=lead>Lead</div><div class=body>{body}</div>"
    text = f"Headline\n\nLead\n\n{body[3:]}"
    for tag in ("article", "div"):
        found = main_texts(spark, [f"<html><body><{tag}>{article.format(i)}</{tag}></body></html>" for i in range(pages)])
        assert found == [text.format(i) for i in range(pages)]
    sections = "<html><body><article><section><p>One {0}</section><section><p>Two {0}</section></article></body></html>"
    assert main_texts(spark, [sections.format(i) for i in range(pages)]) == [f"One {i}\n\nTwo {i}" for i in range(pages)]


@pytest.mark.parametrize("pages", [1, 3])
def test_main_text_in_containers_named_like_surroundings(spark, pages):
    story = "<header class=entry-header><h1>Headline</h1></header><p>Story {} of some length</p>"
    comments = "<div class=comments>" + "me too " * 20 + "</div>"
    for page in (
        f"<html><body class='no-sidebar'><div class=menu>Menu</div><article>{story}</article></body></html>",
        f"<html><body><article class='post share-enabled'>{story}{comments}</article></body></html>",
        f"<html><body><form id=page><div class=ad>Buy</div><article>{story}</article></form></body></html>",
    ):
        assert main_texts(spark, [page.format(i) for i in range(pages)]) == [f"Headline\n\nStory {i} of some length" for i in range(pages)]


def test_main_text_without_text_repeated_on_most_pages(spark):
    page = "<html><body><article><h1>{0}</h1><p>Our shop is closed on Monday</p><p>{0} is what this story is about</p></article></body></html>"
    names = ["Apples", "Bread", "Cheese", "Dates"]
    assert main_texts(spark, [page.format(name) for name in names]) == [f"{name}\n\n{name} is what this story is about" for name in names]


def test_pages_are_not_dealt_out_by_host(spark):
    rows = [(i, f"https://{i % 3}.example/{i}", f"<body><p>Story {i}</p></body>") for i in range(9)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_main_text_without_scripts_between_its_words():
    page = main_text.Page("<html><head><title>t</title><style>p{}</style></head><body><p>One <script>var a</script>two")
    assert [text for _, text, _ in page.blocks] == ["One two"]


def test_toxicity_job_is_repeatable_and_takes_clashing_columns(spark, tmp_path):
    """Texts and labels are made up for the test."""
    texts = [(i, PROSE + ("you vile rotten fool" if i % 4 == 0 else f"word{i % 7}"), "clash") for i in range(200)]
    spark.createDataFrame([*texts, (None, None, "x"), (900, "", "x")], "doc_id long, text string, toxic string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 4 == 0)) for i in range(0, 200, 2)] + [(1, None), (901, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    first, second = (sorted(jobs.document_toxicity(spark, str(tmp_path)).na.fill(-1).collect()) for _ in range(2))
    assert first == second and len(first) == 202
    assert [row.doc_id for row in first if row.toxic] == list(range(0, 200, 4))
