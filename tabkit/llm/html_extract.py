"""Extract the main text of web pages with wrappers learned for each host.

Every page of a host is aligned with one of them, the host's reference. Blocks
that say the same at the matching place on most pages are the host's template;
all others are content. A page's text is taken from its article, or from the
body if it has none, without the template and without parts whose tag or name
marks them as something else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.dom import BLOCKS, RAW, Node, match_trees, measure, parse
from tabkit.llm.storage import store
from tabkit.llm.url_filter import url_host
from tabkit.session import table

#: Different pages that must share a block before it counts as template.
MIN_PAGES = 4
#: A host is large if it has more than one in so many pages; its pages are then dealt over SPREAD groups.
LARGE_HOSTS, SPREAD = 1000, 64
#: Words of the phrases by which copies of a page are told from pages that only share its template.
PHRASE_WORDS = 5

#: Elements that never hold article text.
DROPPED_TAGS = RAW | frozenset("head nav footer aside form menu button select option input label svg canvas object video audio noscript template dialog".split())
#: Words in a class, id or role that mark a part as something other than the article.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "newsletter subscribe subscription signup login sidebar widget menu nav navbar navigation breadcrumb breadcrumbs toolbar masthead footer "
    "contentinfo complementary search share sharing social recommended popup modal overlay".split()
)
COMMENT_NAMES = frozenset("comment comments reply replies respond disqus".split())
#: What a list of related pages is called; "related" beside other words, as in related work, marks nothing.
_RELATED_LISTS = frozenset("articles content items links news pages posts products reading stories topics".split())
_MAIN_NAMES = frozenset("main articlebody".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WORD = re.compile(r"[a-z0-9]+")


def _is_dropped(node: Node, in_article: bool) -> bool:
    if node.hidden or node.tag in DROPPED_TAGS or (node.tag == "header" and not in_article):
        return True
    if not node.names or node.tag in ("html", "body", "main"):
        return False
    words = set(_WORD.findall(node.names))
    if node.tag == "article":
        return not COMMENT_NAMES.isdisjoint(words)
    if "related" in words and (len(words) == 1 or not _RELATED_LISTS.isdisjoint(words)):
        return True
    return not (DROPPED_NAMES | COMMENT_NAMES).isdisjoint(words)


def _articles(root: Node) -> list[Node]:
    """The outermost articles of a page, else its main parts, else the page."""
    found: dict[bool, list[Node]] = {True: [], False: []}
    todo = [root]
    while todo:
        node = todo.pop()
        if node.tag == "article":
            found[True].append(node)
            continue
        if node.tag == "main" or (node.names and not _MAIN_NAMES.isdisjoint(_WORD.findall(node.names))):
            found[False].append(node)
        todo.extend(c for c in reversed(node.children) if isinstance(c, Node) and not _is_dropped(c, False))
    return found[True] or found[False][:1] or [root]


def page_blocks(root: Node) -> list[tuple[str, Node]]:
    """The text blocks of a page's main part in page order, each with the element that it stands in.

    White space within a block becomes one space; blocks without text are left out.
    """
    blocks: list[tuple[str, Node]] = []
    current: list[str] = []
    for article in _articles(root):
        owners: list[Node] = []
        todo: list[Node | str | None] = [article]

        def end_block() -> None:
            if text := " ".join("".join(current).split()):
                blocks.append((text, owners[-1]))
            current.clear()

        while todo:
            part = todo.pop()
            if part is None:
                end_block()
                owners.pop()
            elif isinstance(part, str):
                current.append(part)
            elif part.tag == "br":
                current.append(" ")
            elif part is article or not _is_dropped(part, article.tag == "article"):
                children = part.children
                if part.tag == "header":  # an article's own header holds its title, beside dates and names
                    children = [c for c in children if isinstance(c, Node) and c.tag in _HEADINGS] or children
                if part.tag in BLOCKS or part is article:
                    end_block()
                    owners.append(part)
                    todo.append(None)
                todo.extend(reversed(children))
    return blocks


def extract_text(html: str | None) -> str:
    """The main text of a single page: its blocks with an empty line between them. Without any text, and for null, it is empty."""
    return "\n\n".join(text for text, _ in page_blocks(parse(html or "")))


def _phrases(texts: list[str]) -> set[tuple[str, ...]]:
    """All runs of PHRASE_WORDS words."""
    words = " ".join(texts).split()
    return set(zip(*(words[i:] for i in range(PHRASE_WORDS))))


@lru_cache(maxsize=64)
def _reference(html: str) -> tuple[Node, dict[tuple[int | None, str], int], frozenset[str], set[tuple[str, ...]]]:
    """A reference page's tree, the numbers of its blocks by element and text, their texts and their phrases."""
    root = measure(parse(html))
    blocks = page_blocks(root)
    texts = [text for text, _ in blocks]
    return root, {(id(owner), text): number for number, (text, owner) in enumerate(blocks)}, frozenset(texts), _phrases(texts)


def align_blocks(html: str | None, reference: str | None) -> tuple[list[str], list[int], bool]:
    """The blocks of a page, and for each the number of the reference's block that says the same at the matching place, or -1.

    The last value tells whether the page shares half its phrases with the
    reference, as a copy or a new version of it does.
    """
    root = parse(html or "")
    blocks = page_blocks(root)
    texts = [text for text, _ in blocks]
    if reference is None:
        return texts, [-1] * len(texts), False
    other, numbers, known, phrases = _reference(reference)
    if known.isdisjoint(texts):
        return texts, [-1] * len(texts), False
    own = _phrases(texts)
    alike = 2 * len(own & phrases) >= max(len(own), 1)
    partner = {id(a): id(b) for a, b in match_trees(measure(root), other)}
    return texts, [numbers.get((partner.get(id(owner)), text), -1) for text, owner in blocks], alike


def _join_hosts(pages: DataFrame, facts: DataFrame, large: list[str]) -> DataFrame:
    """``pages`` with the ``facts`` of their host, if there are any; the pages of large hosts are spread over several tasks."""
    is_large = F.col("host").isin(large)
    part = F.when(is_large, F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD))).otherwise(0)
    facts = facts.withColumn("part", F.explode(F.sequence(F.lit(0), F.when(is_large, SPREAD - 1).otherwise(0)).cast("array<long>")))
    return pages.withColumn("part", part.cast("long")).join(facts, ["host", "part"], "left").drop("part")


def host_templates(blocks: DataFrame) -> DataFrame:
    """Which blocks of its reference page are the template of each host.

    ``blocks`` needs ``host`` and the ``texts``, ``places`` and ``alike`` of
    `align_blocks`. A block is template if it stands on most of the host's
    different pages, and on at least MIN_PAGES. Pages that are like the reference
    as a whole show nothing and are not counted. Returns ``host`` and ``template``.
    """
    seen = blocks.where("host != '' and not alike")
    # Place -1 stands for the page as a whole.
    places = seen.select("host", F.xxhash64("texts").alias("page"), F.explode(F.array_union(F.array(F.lit(-1)), "places")).alias("place"))
    counts = places.groupBy("host", "place").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= MIN_PAGES)
    listed = counts.groupBy("host").agg(F.max("n").alias("pages"), F.collect_list(F.when(F.col("place") >= 0, F.struct("place", "n"))).alias("found"))
    template = F.transform(F.filter("found", lambda x: 2 * x["n"] > F.col("pages")), lambda x: x["place"])
    return listed.select("host", template.alias("template")).where(F.size("template") > 0)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are not read.
    Returns one row per page: ``page_id``, ``url``, ``text``, which is empty for
    null or empty pages, and ``n_template``, the number of blocks left out as
    template. Pages without a host, and those of hosts with fewer than
    MIN_PAGES pages, are read without a template.
    """
    pages = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    known = pages.where("host != '' and html is not null")
    hosts = known.groupBy("host").agg(F.count("*").alias("n"), F.min_by("page_id", F.xxhash64("page_id")).alias("page_id"))
    hosts = store(hosts, "hosts")
    total = hosts.agg(F.sum("n")).first()[0] or 0
    large = [r["host"] for r in hosts.where(F.col("n") > total / LARGE_HOSTS).select("host").collect()]  # fewer than LARGE_HOSTS
    chosen = known.join(hosts.where(F.col("n") >= MIN_PAGES).select("host", "page_id"), ["host", "page_id"])
    references = store(chosen.groupBy("host").agg(F.min("html").alias("reference")), "reference_pages")

    @F.pandas_udf("texts array<string>, places array<int>, alike boolean")
    def aligned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for htmls, others in batches:
            yield pd.DataFrame([align_blocks(h, r) for h, r in zip(htmls, others)], columns=["texts", "places", "alike"])

    blocks = _join_hosts(pages, references, large).select("page_id", "url", "host", aligned("html", "reference").alias("found"))
    blocks = store(blocks.select("page_id", "url", "host", "found.*"), "page_blocks")
    templates = store(host_templates(blocks), "host_templates")

    template = F.coalesce("template", F.array().cast("array<int>"))
    content = F.filter(F.arrays_zip("texts", "places"), lambda b: ~F.array_contains(template, b["places"]))
    return _join_hosts(blocks, templates, large).select(
        "page_id", "url", F.array_join(content["texts"], "\n\n").alias("text"), (F.size("texts") - F.size(content)).alias("n_template")
    )


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main text of every crawled page and its length."""
    texts = extract_pages(table(spark, table_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_template")
