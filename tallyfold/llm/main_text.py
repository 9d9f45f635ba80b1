"""Main text of web pages, found by comparing the pages of a site.

The element trees of a site's pages are merged into one style tree, whose nodes
are told apart by their tags, classes and ids from the root down.  A node that
looks and reads the same on most pages that have it carries little information
(entropy), and its branch is removed from every page.  Elements that name
themselves as menus, adverts, forms and the like are left out on any site.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyfold.session import new_path, save_table, table_path

#: Nodes below this share of the highest possible entropy are of low importance.
LOW_IMPORTANCE = 0.3
#: Distinct pages of a site that must have a node before it is judged; two may be versions of one page.
MIN_PAGES = 3

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table
    tbody td tfoot th thead title tr ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup.
RAW = frozenset("script style textarea title noscript template iframe svg xmp".split())
#: Elements whose end tag may be missing, with the elements that keep an earlier one open.
UNCLOSED = {"p": (), "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "option": ("select",),
            "tr": ("table",), "td": ("table", "tr"), "th": ("table", "tr")}
NOISE_TAGS = frozenset("nav aside footer form button select menu dialog".split())
#: Words in class, id or role by which elements name themselves as something else than content.
NOISE_WORDS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disclaimer disqus footer login menu modal nav navbar navigation newsletter notice notices popup promo promotion
    recommended related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())

TAG = re.compile(r"""<!--.*?(?:-->|\Z) | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+(?=>)|[^>]*)> | <[!?/][^>]*>""",
                 re.DOTALL | re.VERBOSE)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


@dataclass(frozen=True)
class Block:
    """A block of text with its place in the tree, and what the elements around it say about it."""

    path: tuple[str, ...]
    text: str
    noise: bool
    article: bool


@dataclass(frozen=True)
class Surroundings:
    """What an element and those around it say about its text."""

    #: Whether a tag marks it as noise, and the numbers of the elements whose names do.
    noise: bool = False
    named: tuple[int, ...] = ()
    #: Whether it is in an article or main element, and what ``named`` was at the innermost article.
    article: bool = False
    around_article: tuple[int, ...] | None = None


def _named_noise(names: str, in_article: bool) -> bool:
    words = set(re.split(r"[^a-z]+", names.lower()))
    return bool(words & NOISE_WORDS) or not in_article and "header" in words


def _containers(found: list[tuple[tuple[str, ...], str, Surroundings]], around_main: set[int], n_articles: int) -> set[int]:
    """Elements that hold the page's content, whatever their names say, such as a column beside a sidebar.

    These are the elements around main and around the page's only article.  Of
    several articles, some of which may be teasers, those in the place with most
    text count, if that is more than all text that no name marks as noise.
    """
    sizes: Counter = Counter()
    unmarked = 0
    for _, text, about in found:
        if not about.noise:
            if about.around_article is not None:
                sizes[about.around_article] += len(text)
            if around_main.issuperset(about.named):
                unmarked += len(text)
    if sizes:
        place, size = max(sizes.items(), key=lambda item: item[1])
        if n_articles == 1 or size > unmarked:
            return around_main.union(place)
    return around_main


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with white space collapsed and character references decoded."""
    open_: list[tuple[str, str, Surroundings]] = [("", "", Surroundings())]
    found_blocks: list[tuple[tuple[str, ...], str, Surroundings]] = []
    around_main: set[int] = set()
    n_articles = 0
    text: list[str] = []

    def end_block() -> None:
        if not text:
            return
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            found_blocks.append((tuple(name for _, name, _ in open_[1:]), words, open_[-1][2]))

    def close(tag: str, kept_by: tuple[str, ...] = ()) -> None:
        for i in range(len(open_) - 1, 0, -1):
            if open_[i][0] == tag:
                if tag in BLOCKS or any(t in BLOCKS for t, *_ in open_[i + 1:]):
                    end_block()
                del open_[i:]
                return
            if open_[i][0] in kept_by:
                return

    at = 0
    while found := TAG.search(html, at):
        if (start := found.start()) > at:
            text.append(unescape(html[at:start]))
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in RAW and not found[1]:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif found[1]:
            close(tag)
        elif tag in EMPTY:
            text.append(" ")
            if tag in BLOCKS:
                end_block()
        else:
            if tag in BLOCKS:
                end_block()
                if tag != "p":
                    close("p")
            if tag in UNCLOSED:
                close(tag, UNCLOSED[tag])
            names = " ".join(value.strip("\"'") for _, value in NAMES.findall(found[3])) if "=" in found[3] else ""
            about = open_[-1][2]
            # An article's own header holds its title; a page's header holds its menus.
            noise = about.noise or bool(tag in BLOCKS or names) and (tag in NOISE_TAGS or tag == "header" and not about.article)
            own = (at,) if names and tag not in ("html", "body") and _named_noise(names, about.article) else ()
            if tag == "main" and not own:
                around_main.update(about.named)
            n_articles += tag == "article" and not own
            if noise != about.noise or own or tag in ("article", "main"):
                about = Surroundings(noise, about.named + own, about.article or tag in ("article", "main"),
                                     about.named if tag == "article" and not own else about.around_article)
            open_.append((tag, f"{tag} {names}".rstrip(), about))
    text.append(unescape(html[at:]))
    end_block()
    named = any(about.named for _, _, about in found_blocks)
    containers = _containers(found_blocks, around_main, n_articles) if named else around_main
    return [Block(path, words, about.noise or not containers.issuperset(about.named), about.article)
            for path, words, about in found_blocks]


def _node(path: tuple[str, ...]) -> int:
    return xxh64_intdigest("/".join(path)) >> 1


def _page_nodes(html: str) -> Iterator[tuple[int, int, int]]:
    """What each node of a page looks like (the order of its children) and what it says, as hashes."""
    children, contents = defaultdict(list), defaultdict(list)
    for block in page_blocks(html):
        for depth in range(1, len(block.path) + 1):
            node = block.path[:depth]
            children[node].append(block.path[depth] if depth < len(block.path) else "")
            contents[node].append(block.text)
    for node in children:
        yield _node(node), xxh64_intdigest("\0".join(children[node])) >> 1, xxh64_intdigest("\0".join(contents[node])) >> 1


def low_importance_nodes(pages: DataFrame, threshold: float = LOW_IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Nodes of each site's style tree that carry little information: host, nodes (hashes of their paths).

    A node's importance is the greater of the entropies of its presentation and
    its content over the pages that have it, each from 0 (always the same) to 1
    (never the same).  Copies of a page count once, so what a page says isn't
    taken for the site's because the page was crawled often.
    """

    @F.arrow_udf("array<struct<node: long, looks: long, says: long>>")
    def page_nodes(htmls: pa.Array) -> pa.Array:
        nodes, ends = [], [0]
        for html in htmls:
            nodes.extend(_page_nodes(html.as_py() or ""))
            ends.append(len(nodes))
        columns = [pa.array(column, pa.int64()) for column in list(zip(*nodes)) or [()] * 3]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["node", "looks", "says"]))

    distinct = (pages.select("host", F.xxhash64("html").alias("copy"), page_nodes("html").alias("nodes"))
                .groupBy("host", "copy").agg(F.first("nodes").alias("nodes")))
    seen = distinct.select("host", F.explode("nodes").alias("at")).select(
        "host", "at.node", F.explode(F.create_map(F.lit(False), "at.looks", F.lit(True), "at.says")).alias("content", "value"))
    values = seen.groupBy("host", "node", "content", "value").agg(F.count("*").alias("n"))
    pages_with = F.sum("n")
    entropy = (F.log(pages_with) - F.sum(F.col("n") * F.log("n")) / pages_with) / F.log(pages_with)
    return (values.groupBy("host", "node", "content").agg(pages_with.alias("pages"), entropy.alias("entropy"))
            .where(F.col("pages") >= min_pages)
            .groupBy("host", "node").agg(F.max("entropy").alias("importance")).where(F.col("importance") < threshold)
            .groupBy("host").agg(F.collect_list("node").alias("nodes")))


def main_text(html: str, low: frozenset[int]) -> str:
    """Blocks of a page that are content, one on each line.

    Keeps to the article where a page marks one.  A branch of low importance
    stays if it holds most of the text, as on sites that repeat whole pages.
    """
    blocks = [b for b in page_blocks(html) if not b.noise]
    if any(b.article for b in blocks):
        blocks = [b for b in blocks if b.article]
    if low:
        sizes: Counter = Counter()
        for block in blocks:
            for depth in range(1, len(block.path) + 1):
                sizes[block.path[:depth]] += len(block.text)
        most = sum(len(b.text) for b in blocks) / 2
        removed = {node for node, size in sizes.items() if size <= most and _node(node) in low}
        blocks = [b for b in blocks if not any(b.path[:d] in removed for d in range(1, len(b.path) + 1))]
    return "\n".join(b.text for b in blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to pages with a ``url``; an earlier column ``text`` is replaced.

    Null and empty pages have an empty text.  Pages whose url is null or has no
    host are compared with each other.  Repeated rows are treated alike.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))
    found = save_table(low_importance_nodes(pages.select(host.alias("host"), "html")), new_path(pages.sparkSession, "nodes"))

    @F.arrow_udf("string")
    def extract(htmls: pa.Array, nodes: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py() or "", frozenset(low.as_py() or ())) for html, low in zip(htmls, nodes)],
                        pa.string())

    # As a written table its size is known, so it is only sent to all executors where it is small.
    rows = pages.select(F.struct("*").alias("page"), host.alias("site"))
    joined = rows.join(found, F.col("site") == F.col("host"), "left")
    return joined.select(*[F.col(f"page.`{c}`") for c in pages.columns if c != "text"],
                         extract("page.html", "nodes").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return (extract_main_text(pages).select("page_id", "url", "text")
            .withColumn("n_chars", F.char_length("text").cast("long")))
