"""The main text of web pages.

Every page is compared with the other pages of its host: runs of words that repeat there are boilerplate
and go, unique runs stay, and so does what copies of one page share.  For that, the suffixes of a host's
pages are brought together by their first words, as in a suffix array that is sorted no deeper than the
shortest run that counts.

Markup says what is compared and how often a run has to repeat.  Menus, headers, footers, sidebars, adverts,
forms and the like are no text.  An article loses the runs that most pages of its host have, since articles
also quote each other.  Where no article is marked, a run goes as soon as another page has it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField

from tessera.llm.frames import add_columns, parts, row_key, stored, utf8
from tessera.llm.passages import PACK_WORDS, from_planes, hashed_slices, near, planes
from tessera.llm.urls import with_host_and_path

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>|<[!?/][^>]*>", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is never text of the page, read up to their own end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements around the text, by tag and by the words of their class, id or role.
AROUND_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
AROUND_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "header", "login", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "search", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
ARTICLE_TAGS = {"article", "main"}
#: Words for containers whose articles are not the page's own, if it has others.
ASIDE_WORDS = {"comment", "comments", "disqus", "promo", "related", "sponsor", "sponsored"}
#: Elements that end an open element of their own kind, unless one of these stands between.
SIBLINGS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "option": {"select"}}
SHARED_WORDS = 6
#: Different pages that have to share a run before it can count as the site's own inside articles.
SITE_PAGES = 5
BREAK = "\u0001"


def page_blocks(page: str) -> tuple[list[str], list[str]]:
    """(blocks of the page's articles, other blocks that are not known to stand around the text).

    A form, or a container whose name sounds like surroundings, is none if it holds an article.
    """
    blocks: list[tuple[str, bool, int]] = []  # text, in an article, innermost container that may be around it
    # Containers by number, 0 for the page: the next one outside, and whether articles inside come second.
    outside, aside = [0], [False]
    holding = {0}  # containers that hold an article, with all those outside them
    run: list[str] = []
    # Tag, (surely around the text, innermost container), in an article.
    open_tags: list[tuple[str, tuple[bool, int], bool]] = [("", (False, 0), False)]
    opened: Counter[str] = Counter()  # open tags by name, so that stray end tags cost nothing

    def end_block() -> None:
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        _, (around, container), within = open_tags[-1]
        if text and not around:
            blocks.append((text, within, container))

    def close(tag: str, within: set[str] = frozenset()) -> None:
        for depth in range(len(open_tags) - 1 if opened[tag] else 0, 0, -1):
            if open_tags[depth][0] == tag:
                if open_tags[-1][1] != open_tags[depth - 1][1]:
                    end_block()
                opened.subtract(name for name, _, _ in open_tags[depth:])
                del open_tags[depth:]
                return
            if open_tags[depth][0] in within:
                return

    # No tag ends behind the last ">", so nothing is searched there; a comment that opens there has no end.
    at, last = 0, page.rfind(">") + 1
    page = page[: page.find("<!--", last)] if page.find("<!--", last) >= 0 else page
    while tag := TAG.search(page, at, last):
        run.append(page[at : tag.start()])
        at = tag.end()
        if at == last and tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            at = len(page)
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            end_block()
        if tag[1]:
            close(name)
        elif name in RAW:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*+>", re.I).search(page, at, last)
                at = end.end() if end else len(page)
        elif name not in VOID:
            if name not in INLINE:
                close("p", {"article", "section", "div", "td", "li", "body", "main", "blockquote"})
            if name in SIBLINGS:
                close(name, SIBLINGS[name])
            words = {w for m in NAMES.findall(tag[3]) for w in re.split(r"[^a-z]+", "".join(m).lower())}
            named = name not in ARTICLE_TAGS | {"html", "body"} or "comment" in words
            around, container = open_tags[-1][1]
            starts = name in ARTICLE_TAGS or "articlebody" in words
            if starts and not around:
                holder = container
                while holder not in holding:
                    holding.add(holder)
                    holder = outside[holder]
            if name in AROUND_TAGS - {"form"}:
                around = True
            elif name == "form" or (named and not words.isdisjoint(AROUND_WORDS)):
                outside.append(container)
                aside.append(aside[container] or not words.isdisjoint(ASIDE_WORDS))
                container = len(aside) - 1
            if (around, container) != open_tags[-1][1]:
                end_block()
            open_tags.append((name, (around, container), open_tags[-1][2] or starts))
            opened[name] += 1
    run.append(page[at:])
    end_block()
    kept = [(text, within, aside[container]) for text, within, container in blocks if container in holding]
    article = [text for text, within, second in kept if within and not second] or [text for text, within, _ in kept if within]
    return article, [text for text, within, _ in kept if not within]


def run_hashes(text: bytes, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words, in the order of their first words."""
    return np.concatenate([np.empty(0, np.uint64), *(hashes for _, hashes in hashed_slices(text.split(), width))])


def run_tags(hashes: np.ndarray) -> np.ndarray:
    """24 bits of each hash, sorted: enough to find candidates, which are then counted by their whole hashes."""
    return np.unique((hashes >> np.uint64(40)).astype(np.uint32))


def frequent_runs(found: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    """For each host, the tags that more than half of these pages have, as steps from one to the next, and how many have them."""
    rows = []
    for host, pages in found.items():
        tags, counts = np.unique(np.concatenate(pages), return_counts=True)
        most = 2 * counts > len(pages)
        steps = np.diff(tags[most], prepend=np.uint32(0))
        rows.append((host, len(pages), planes(steps), planes(counts[most].astype(np.uint32))))
    kinds = {"_host": pa.string(), "pages": pa.int64(), "tags": pa.binary(), "counts": pa.binary()}
    return pa.RecordBatch.from_pydict({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})


def likely_runs(table: pa.Table) -> pa.Table:
    """The tags that more than half of a host's pages may have, from what is frequent in parts of them."""
    rows = table.to_pydict()
    pages, halves = sum(rows["pages"]), [n // 2 for n in rows["pages"]]
    tags = np.concatenate([np.cumsum(from_planes(x, np.uint32), dtype=np.uint32) for x in rows["tags"]])
    # Where a run isn't frequent, half of the pages may have it all the same.
    above = np.concatenate([from_planes(x, np.uint32).astype(np.int64) - half for x, half in zip(rows["counts"], halves)])
    tags, back = np.unique(tags, return_inverse=True)
    tags = tags[2 * (np.bincount(back, above, len(tags)) + sum(halves)) > pages]
    hosts = rows["_host"][:1] if len(tags) and pages >= SITE_PAGES else []
    return pa.table({
        "_host": pa.array(hosts, pa.string()), "pages": pa.array([pages] * len(hosts), pa.int64()),
        "tags": pa.array([tags.tobytes()] * len(hosts), pa.binary()),
    })


def site_runs(articles: DataFrame, width: int) -> DataFrame:
    """(_host, _runs): the runs that more than half of a host's ``articles`` have, at least ``SITE_PAGES`` different ones.

    What more than half of all pages have, more than half have in some part of them.  So each task first looks
    for frequent runs among its own pages, and only these are then counted over all pages.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = defaultdict(list), 0
        for batch in parts(batches):
            for host, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                found[host].append(run_tags(run_hashes(text, width)))
                size += len(found[host][-1]) + 1
            if size >= PACK_WORDS:
                yield frequent_runs(found)
                found, size = defaultdict(list), 0
        yield frequent_runs(found)

    def matches(batch: pa.RecordBatch) -> list[pa.Array]:
        runs = []
        for text, tags in zip(utf8(batch.column("text")), batch.column("tags")):
            hashes = np.unique(run_hashes(text, width))
            runs.append(hashes[np.isin(hashes >> np.uint64(40), np.frombuffer(tags.as_py(), np.uint32))].view(np.int64))
        return [pa.array(runs, pa.list_(pa.int64()))]

    frequent = articles.select("_host", "text").mapInArrow(search, "_host string, pages long, tags binary, counts binary")
    likely = stored(frequent.groupBy("_host").applyInArrow(likely_runs, "_host string, pages long, tags binary"), "site-runs")
    joined = articles.select("_host", "text", F.xxhash64("text").alias("page")).join(likely, "_host")
    held = add_columns(joined, [StructField("runs", ArrayType(LongType()))], matches, drop=("text", "tags"))
    return (
        held.select("_host", "pages", "page", F.explode("runs").alias("run"))
        .groupBy("_host", "pages", "run").agg(F.count("*").alias("n"), F.count_distinct("page").alias("different"))
        .where((2 * F.col("n") > F.col("pages")) & (F.col("different") >= SITE_PAGES))
        .groupBy("_host").agg(F.collect_list("run").alias("_runs"))
    )


def without_site_runs(articles: DataFrame, width: int) -> DataFrame:
    """``articles`` without the runs that most pages of their host have, unless these are more than half of the article."""
    joined = articles.join(stored(site_runs(articles, width), "site-texts"), "_host", "left")

    def own(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = []
        for text, runs in zip(utf8(batch.column("text")), batch.column("_runs")):
            if runs.is_valid:
                words = text.split()
                shared = np.isin(run_hashes(text, width).view(np.int64), runs.values.to_numpy())
                kept = np.flatnonzero(~near(np.flatnonzero(shared).astype(np.uint32).tobytes(), len(words), 0, width - 1))
                text = b" ".join([words[i] for i in kept.tolist()]) if 2 * len(kept) >= len(words) else text
            texts.append(text)
        return [pa.array(texts, pa.binary()).cast(pa.string())]

    return add_columns(joined, [StructField("text", StringType())], own, drop=("_runs",))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", shared_words: int = SHARED_WORDS) -> DataFrame:
    """``pages`` with the main ``text`` of each page in place of its ``html``.

    Character references are decoded, white space inside a block becomes one space, and the blocks are
    joined in page order by one space.  A page with an article outside its surroundings gives that text, without runs of
    ``shared_words`` or more words that more than half of the host's articles have, ``SITE_PAGES`` different ones at least;
    an article that would lose more than half of its words stays whole.  On any other page, runs of ``shared_words`` or
    more words that another such page of the host also has are left out.
    A null or empty page gives an empty text.  Pages with a null url are compared with each other.
    Pages of equal content count as one.  Runs that the same pages share are kept if they make up half
    of each of these pages and four fifths of one: such pages are versions of one page.  An input column named ``text`` is replaced.
    """
    pages = pages.drop("text") if html != "text" else pages
    columns = [c for c in pages.columns if c != html]
    named = with_host_and_path(pages.select(F.struct("*").alias("row"), F.col(url).alias("url")), "url")
    keyed = named.select("row.*", F.col("host").alias("_host")).withColumn("_key", row_key(F.col(url), F.col(html)))
    column = keyed.columns.index(html)
    fields = [StructField("text", StringType()), StructField("_open", BooleanType())]

    def parse(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, undecided = [], []
        for data in utf8(batch.column(column)):
            article, other = page_blocks(data.decode())
            undecided.append(not article)
            texts.append(" ".join(article) if article else "".join(f"{block} {BREAK} " for block in other))
        return [pa.array(texts, pa.string()), pa.array(undecided, pa.bool_())]

    # Written once, since the pages are compared in several steps.
    parsed = stored(add_columns(keyed, fields, parse, drop=(html,)), "pages")
    settled, open_pages = without_site_runs(parsed.where("NOT _open"), shared_words), parsed.where("_open")

    streams = open_pages.select("_key", F.col("_host").alias("host"), "text").distinct()
    streams = streams.withColumn("page", F.xxhash64("host", "text"))
    words = streams.select("host", "page", "text").distinct().select("host", "page", F.split(F.trim("text"), " ").alias("words"))
    places = F.sequence(F.lit(1), F.size("words") - shared_words + 1)
    suffixes = words.where(F.size("words") >= shared_words).select("host", "page", "words", F.explode(places).alias("place")).select(
        "host", "page", "place", F.size("words").alias("size"),
        F.xxhash64(F.array_join(F.slice("words", F.col("place"), shared_words), " ")).alias("start"),
    )
    # Runs with the same holders are shared by the same pages.
    repeated = (
        suffixes.select("host", "start", "page").distinct()
        .groupBy("host", "start").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("page")).alias("holders")).where("n > 1")
    )
    versions = (
        suffixes.join(repeated, ["host", "start"])
        .groupBy("host", "holders", "page").agg((F.count("*") / (F.first("size") - shared_words + 1)).alias("share"))
        .groupBy("host", "holders").agg(F.min("share").alias("least"), F.max("share").alias("most"))
        .where("least >= 0.5 AND most >= 0.8")
    )
    shared = repeated.join(versions, ["host", "holders"], "left_anti")
    covered = (
        suffixes.join(shared, ["host", "start"], "left_semi")
        .select("page", F.explode(F.sequence(F.col("place"), F.col("place") + shared_words - 1)).alias("place"))
        .distinct()
    )
    unique = (
        words.select("page", F.posexplode("words").alias("at", "word")).withColumn("place", F.col("at") + 1)
        .join(covered, ["page", "place"], "left_anti")
        .where(F.col("word") != BREAK)
        .groupBy("page").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("kept"))
        .select("page", F.array_join("kept.word", " ").alias("text"))
    )
    unique = streams.select("_key", "page").join(unique, "page").select("_key", "text")
    compared = open_pages.drop("text").join(unique, "_key", "left").select(*columns, F.coalesce("text", F.lit("")).alias("text"))
    return settled.select(*columns, "text").union(compared)
