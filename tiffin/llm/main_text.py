"""Main text of web pages from the template that pages of one host share.

A page's main text stands in its slot: the deepest container that holds nearly all text outside
links and the headline, or an article that holds most of it. Containers are named by their path of
tags and classes. Pages of a host are written by one template, so the deepest path that fits on
most of them is the host's slot. Menus, footers and the like inside it are left out, told by their tag
or by a word in their class, id or role; such a word says nothing of a container with most text.
A block of text that stands at the same path on most pages of a host, such as a notice, belongs to
the template too and is left out.

Each page is parsed once; what the hosts' pages have in common is found by hash aggregates, without
gathering a host's pages.

Defined cases: a null page counts as empty and has no text; a page that has less than half of its
text in its host's slot, or is alone on its host, takes its own slot; repeated rows are each
extracted. Pages that differ only in digits count as one when blocks are counted, fewer than three
pages tell no template text, and a page whose text is mostly found on most pages is a version of
another and keeps it.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import computed, written
from tiffin.session import run_folder

CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "nav", "header", "footer", "aside", "form"}
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd table tr th caption blockquote pre figure figcaption hr address".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head script style noscript template title nav header footer aside button select textarea iframe svg".split())
# Parts of class names and ids of what surrounds the main text.
SURROUNDINGS = set(
    "ad ads advert banner breadcrumb comment comments cookie footer header menu nav newsletter notice popup promo related share sidebar social sponsor subscribe widget".split()
)
# Containers that mark the main text by their tag.
WHOLE = {"main", "article"}
# Least share of a page's text in its slot: of these containers, and of others.
MOST, NEARLY_ALL = 0.5, 0.9
# Fewest different pages of a host that tell its template's text.
TELLING = 3


class Page(HTMLParser):
    """Blocks of text with the path of containers each stands in."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, path, hidden
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.block = ""  # tag of the block last opened
        self.headline: str | None = None  # path of the first h1 with text outside links
        self.blocks: list[tuple[str, str, int]] = []  # path, text, characters outside links
        self.paths: Counter[str] = Counter()
        self.parents: dict[str, str] = {}  # of containers that are not hidden, outer ones first
        self.marked: set[str] = set()  # containers named like surroundings
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            path = next((path for _, path, hidden in reversed(self.open) if not hidden), "")
            weight = max(len(text) - self.linked, 0)
            self.blocks.append((path, text, weight))
            if self.block == "h1" and weight and self.headline is None:
                self.headline = path
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            self.block = tag
        if tag == "br":
            self.parts.append(" ")
        self.links += tag == "a"
        if tag in CONTAINERS or tag in UNSEEN:
            _, path, hidden = self.open[-1] if self.open else ("", "", False)
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower().replace("/", "|")
            words = set(names.replace("-", " ").replace("_", " ").split())
            name = f"{path}/{tag}" + (f".{'.'.join(sorted(names.split()))}" if names else "")
            if any(outer == "article" for outer, _, _ in self.open):
                # An article's own header holds its headline.
                hidden = hidden or tag in UNSEEN - {"header"}
                words.discard("header")
            else:
                hidden = hidden or tag in UNSEEN
            self.paths[name] += 1
            if not hidden:
                self.parents.setdefault(name, path)
                if tag == "form" or words & SURROUNDINGS and tag not in ("html", "body", "main"):
                    self.marked.add(name)
            self.open.append((tag, name, hidden))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
            self.block = ""
        self.links -= tag == "a" and self.links > 0
        if any(tag == name for name, _, _ in self.open):
            # A closing tag also closes the containers left open inside.
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][2]:
            return
        self.parts.append(data)
        if self.links:
            self.linked += len(data)

    def weights(self, hidden: dict[str, str]) -> Counter[str]:
        """Characters of text outside links in each container, with all that stands inside it."""
        found: Counter[str] = Counter()
        for path, _, weight in self.blocks:
            if not hidden.get(path):
                found[path] += weight
        for path, parent in reversed(self.parents.items()):
            found[parent] += found[path]
        return found

    def surroundings(self) -> dict[str, str]:
        """The innermost container of surroundings around each container, or an empty text."""
        weights = self.weights({})
        found = {"": ""}
        for path, parent in self.parents.items():
            found[path] = found[parent]
            if path in self.marked:
                headed = self.headline is not None and _inside(self.headline, path)
                # Long comments can outweigh a story, but its headline stands outside of them.
                least = MOST if headed or self.headline is None else NEARLY_ALL
                story = headed and _tag(path) == "article"
                if not story and (not weights[path] or weights[path] < least * weights[""]):
                    found[path] = path
        return found

    def slots(self, hidden: dict[str, str]) -> list[str]:
        """Paths that occur once and can be the slot, the deepest last."""
        weights = self.weights(hidden)
        fitting = []
        for path in self.parents:
            whole = _tag(path) in WHOLE
            least = MOST if whole else NEARLY_ALL
            headline = self.headline if self.headline and not hidden[self.headline] else None
            if (
                self.paths[path] == 1
                and 0 < weights[path] >= least * weights[""]
                and (whole or headline is None or _inside(headline, path))
                and "article" not in (part.partition(".")[0] for part in path.split("/")[:-1])
            ):
                fitting.append(path)
        return sorted(fitting, key=lambda path: (path.count("/"), weights[path]))


def _tag(path: str) -> str:
    return path.rpartition("/")[2].partition(".")[0]


def _inside(path: str, slot: str) -> bool:
    return path == slot or path.startswith(f"{slot}/")


def _block_id(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path} {text}") - (1 << 63)


def _parsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for htmls in batches:
        rows = []
        for html in htmls:
            page = Page(html or "")
            hidden = page.surroundings()
            slots = page.slots(hidden)
            blocks = [(path, hidden[path], text, weight) for path, text, weight in page.blocks]
            # Packed, as all pages are written and then dealt out by host.
            packed = json.dumps([slots[-1] if slots else "", blocks], ensure_ascii=False).encode("utf-8", "replace")
            version = _block_id("", re.sub(r"\d+", "", "\n".join(text for _, text, _ in page.blocks)))
            ids = list({_block_id(path, text) for path, text, _ in page.blocks})
            rows.append((slots, version, ids, zlib.compress(packed, 3)))
        yield pd.DataFrame(rows, columns=["slots", "version", "ids", "page"])


def _text(page: bytes, host_slot: str | None, template: set[int]) -> str:
    """Blocks inside the host's slot, or inside the page's own, without those of the template."""
    own, blocks = json.loads(zlib.decompress(page))

    def seen(slot: str) -> list[tuple[str, str, int]]:
        # Only surroundings inside the slot hide text, not the slot itself or what is around it.
        return [(path, text, weight) for path, hidden, text, weight in blocks if _inside(path, slot) and not hidden.startswith(f"{slot}/")]

    found = seen(own)
    if host_slot:
        held = seen(host_slot)
        if 0 < sum(weight for *_, weight in held) >= MOST * sum(weight for *_, weight in found):
            found = held
    if template:
        rest = [block for block in found if _block_id(*block[:2]) not in template]
        if sum(weight for *_, weight in rest) > (1 - MOST) * sum(weight for *_, weight in found):
            found = rest
    return "\n\n".join(text for _, text, _ in found)


def host_slots(pages: DataFrame) -> DataFrame:
    """``host, slot``: the path of the main text on most pages of each host."""
    hosts = pages.groupBy("host").agg(F.count_if(F.size("slots") > 0).alias("all_pages"))
    found = pages.select("host", F.explode("slots").alias("slot")).groupBy("host", "slot").count()
    depth = F.size(F.split("slot", "/"))
    return (
        found.join(hosts, "host")
        # That a page's text stands in its body tells nothing about the template.
        .where((2 * F.col("count") > F.col("all_pages")) & ~F.col("slot").rlike(r"/(html|body)(\.[^/]*)?$"))
        .groupBy("host")
        .agg(F.max(F.struct(depth, "count", "slot"))["slot"].alias("slot"))
    )


def template_blocks(pages: DataFrame) -> DataFrame:
    """``host, template``: ids of the blocks of text that stand on most different pages of each host."""
    versions = pages.select("host", "version").distinct().groupBy("host").agg(F.count("*").alias("all_pages"))
    blocks = pages.select("host", "version", F.explode("ids").alias("id")).distinct().groupBy("host", "id").count()
    return (
        # Most blocks stand on one page alone, which is never most of TELLING pages or more.
        blocks.where(2 * F.col("count") > TELLING).join(versions.where(F.col("all_pages") >= TELLING), "host")
        .where(2 * F.col("count") > F.col("all_pages"))
        # At most twice as many as a page of the host has on average.
        .groupBy("host")
        .agg(F.collect_list("id").alias("template"))
    )


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key, url, text, n_chars`` of every page."""
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    whole = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    parsed = computed(whole, "key", "url", "host", parsed=F.pandas_udf(_parsed, "slots array<string>, version long, ids array<long>, page binary")("html")).select("key", "url", "host", "parsed.*")
    folder = run_folder(pages.sparkSession, "main_text")
    parsed = written(parsed, folder, "parsed")

    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([_text(page, slot, set() if ids is None else set(ids)) for page, slot, ids in zip(*columns)], dtype=object)

    # Written, so that Spark knows how small they are and sends them to the pages instead of moving every page.
    hosts = written(host_slots(parsed).join(template_blocks(parsed), "host", "full"), folder, "hosts")
    extracted = parsed.join(hosts, "host", "left").select("key", "url", text_of("page", "slot", "template").alias("text"))
    return extracted.select(F.col("key").alias(key), F.col("url").alias(url), "text", F.char_length("text").cast("long").alias("n_chars"))
