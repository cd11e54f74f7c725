"""Main text of web pages with a site style tree.

The pages of one host are merged into one tree of their elements. A node's
importance there is the larger of two entropies over the host's distinct
pages: of its presentation (the kinds of children it has) and of its content
(its text), less what of the text is links. Navigation, notices and other
furniture look and read the same on every page and get a low importance; those
branches are removed from each page. A site with few pages tells little, and
adverts change from page to page, so what an element is for (its tag, class, id
and role) is heeded as well. A name or a form never condemns the branch that holds
the article or most of the text: pages are often wrapped in a "has-sidebar".
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoflow.llm.columns import stored

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't parsed for tags.
RAW = frozenset("script style textarea title iframe noscript noembed template xmp".split())
#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that a paragraph can't hold, so they end an open one.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: Elements that never hold main text.
FURNITURE_TAGS = frozenset("head nav aside footer menu dialog button select option svg canvas object audio video".split()) | RAW
#: Words in a class, id or role that name furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer discussion footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promoted promotion related reply replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "complementary contentinfo hidden".split()
)

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Piece(NamedTuple):
    """A run of text: its element's place in the site's tree, and its role."""

    node: int
    furniture: bool
    article: bool
    link: bool
    text: str


class _Element(NamedTuple):
    tag: str
    node: int
    furniture: bool
    article: bool
    link: bool
    branch: int


class _Branch(NamedTuple):
    """An element whose name or tag may make it furniture, or an article."""

    above: int
    tag: str
    named: bool


def _condemned(branches: list[_Branch], sizes: list[int]) -> list[bool]:
    """Which branches are furniture by name and hold neither an article nor most text.

    On a page with an article, only branches within it are spared for their size.

    ``sizes`` are the characters directly in each branch. Comments may be
    articles too, so one counts if it has half as much text as the longest.
    """
    for i in range(len(branches) - 1, 0, -1):
        sizes[branches[i].above] += sizes[i]
    longest = max((size for branch, size in zip(branches, sizes) if branch.tag == "article"), default=0)
    holds = [size > 0 and (branch.tag == "main" or (branch.tag == "article" and 2 * size >= longest)) for branch, size in zip(branches, sizes)]
    for i in range(len(branches) - 1, 0, -1):
        holds[branches[i].above] |= holds[i]
    gone, main = [False], [not holds[0]]
    for i, branch in enumerate(branches[1:], 1):
        main.append(main[branch.above] or branch.tag in ("article", "main"))
        gone.append(gone[branch.above] or (branch.named and not holds[i] and not (main[i] and 2 * sizes[i] > sizes[0])))
    return gone


def parse(page: str) -> tuple[list[Piece], dict[int, list[str]]]:
    """The page's runs of text in order, and the tags of each node's children.

    Broken markup is read leniently: missing end tags are supplied, unknown
    ones ignored, and an unfinished comment or tag ends with the page. A block
    boundary or line break is a run of one space.
    """
    root = _Element("", 0, False, False, False, 0)
    stack, runs, children = [root], [], defaultdict(list)
    branches, sizes = [_Branch(0, "", False)], [0]
    at, end = 0, len(page)

    def say(text: str, of: _Element) -> None:
        runs.append((of, text))
        if text != " " and not of.furniture:
            sizes[of.branch] += len(text)

    while at < end:
        tag = _TAG.search(page, at)
        if tag is None:
            say(html.unescape(page[at:]), stack[-1])
            break
        if tag.start() > at:
            say(html.unescape(page[at : tag.start()]), stack[-1])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            say(" ", stack[-1])
        if tag[1]:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            if place:
                del stack[place:]
            continue
        if name in ENDS_PARAGRAPH or name == "li":
            ended = "p" if name != "li" else "li"
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == ended:
                    del stack[i:]
                    break
                if stack[i].tag not in INLINE and stack[i].tag != "p":
                    break
        above, attributes = stack[-1], tag[3] or ""
        named = " ".join("".join(found) for found in _NAMED.findall(attributes)) if "=" in attributes else ""
        words = {word.lower() for word in _WORD.findall(named)}
        article = above.article or name in ("article", "main")
        furniture = (
            above.furniture
            or name in FURNITURE_TAGS
            or (name == "header" and not above.article)
            or (bool(attributes) and _HIDDEN.search(attributes) is not None)
        )
        # Words within a line of an article are judged with their line.
        within = above.article and name in INLINE
        node = above.node if within else zlib.crc32(f"{name} {named}".encode("utf-8", "replace"), above.node) or 1
        children[above.node].append(name)
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = close.end() if close else end
        elif name not in VOID and not attributes.endswith("/"):
            branch, by_name = above.branch, name == "form" or (bool(words & FURNITURE_WORDS) and name not in ("html", "body", "main"))
            if by_name or name in ("article", "main"):
                branch = len(branches)
                branches.append(_Branch(above.branch, name, by_name))
                sizes.append(0)
            stack.append(_Element(name, node, furniture, article, above.link or name == "a", branch))
    gone = _condemned(branches, sizes)
    return [Piece(of.node, of.furniture or gone[of.branch], of.article, of.link, text) for of, text in runs], children


def main_text(page: str, unimportant: frozenset[int]) -> str:
    """The article of a page; ``unimportant`` nodes of its site's tree are left out.

    Where they hold most of an article, it is one that the site shows on many
    pages, and stays whole.
    """
    pieces, _ = parse(page)
    solid = [piece for piece in pieces if not piece.furniture]
    kept = [piece for piece in solid if piece.node not in unimportant]
    told, left = (sum(len(piece.text) for piece in of if piece.article) for of in (solid, kept))
    if 2 * left < told:
        kept = [piece for piece in solid if piece.article or piece.node not in unimportant]
    article = " ".join("".join(piece.text for piece in kept if piece.article).split())
    everything = " ".join("".join(piece.text for piece in kept).split())
    return article if 2 * len(article) >= len(everything) else everything


def _node_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Presentation and content of every undecided node of every page, as hashes."""
    for batch in batches:
        rows = {name: [] for name in ("host", "page", "node", "style", "content", "chars", "link_chars")}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            pieces, children = parse(page or "")
            texts, linked = defaultdict(list), Counter()
            for piece in pieces:
                if not piece.furniture and piece.text.strip():
                    texts[piece.node].append(piece.text.strip())
                    # Links within an article belong to its sentences.
                    linked[piece.node] += len(piece.text) * (piece.link and not piece.article)
            whole = zlib.crc32((page or "").encode("utf-8", "replace"))
            for node, parts in texts.items():
                text = " ".join(parts)
                found = (host, whole, node, zlib.crc32(" ".join(children[node]).encode()), zlib.crc32(text.encode("utf-8", "replace")), len(text), linked[node])
                for name, value in zip(rows, found):
                    rows[name].append(value)
        yield pa.RecordBatch.from_arrays([pa.array(rows["host"], pa.string())] + [pa.array(rows[n], pa.int64()) for n in list(rows)[1:]], list(rows))


def unimportant_nodes(pages: DataFrame, least_importance: float = 0.3, least_pages: int = 5) -> DataFrame:
    """``host, nodes``: the nodes of each host's merged tree to leave out.

    ``pages`` has columns ``host`` and ``html``. Equal pages count once. Only
    nodes on ``least_pages`` distinct pages are judged.
    """
    features = pages.mapInArrow(_node_features, "host string, page long, node long, style long, content long, chars long, link_chars long")
    # Stored, so that pages are parsed once for all three aggregations.
    once = stored(
        features.groupBy("host", "node", "page").agg(
            F.max("style").alias("style"), F.max("content").alias("content"), F.max("chars").alias("chars"), F.max("link_chars").alias("link_chars")
        )
    )
    seen = once.groupBy("host", "node").agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"), F.sum("link_chars").alias("link_chars"))
    seen = seen.where(F.col("pages") >= least_pages)

    def entropy(feature: str) -> DataFrame:
        """Entropy of a node's feature over pages, 0 if always the same, 1 if always new."""
        counted = once.groupBy("host", "node", feature).agg(F.count("*").alias("n"))
        return counted.groupBy("host", "node").agg(F.sum("n").alias("_all"), F.sum(F.col("n") * F.log("n")).alias("_known")).select(
            "host", "node", F.when(F.col("_all") > 1, 1 - F.col("_known") / (F.col("_all") * F.log("_all"))).otherwise(1.0).alias(f"{feature}_entropy")
        )

    importance = F.greatest("style_entropy", "content_entropy") * (1 - F.col("link_chars") / F.col("chars"))
    judged = seen.join(entropy("style"), ["host", "node"]).join(entropy("content"), ["host", "node"])
    return judged.where(importance < least_importance).groupBy("host").agg(F.collect_list("node").alias("nodes"))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    Character references are decoded and white space runs become one space.
    Null or empty pages, and pages without an article, give an empty text.
    A page without a usable url belongs to one nameless site. Ids may repeat;
    other columns are ignored; no rows give no rows.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    own = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).cast("string").alias("html"), host.alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(page or "", frozenset(nodes or ())) for page, nodes in zip(batch.column("html").to_pylist(), batch.column("nodes").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    with_nodes = own.join(stored(unimportant_nodes(own.select("host", "html"))), "host", "left").select("page_id", "url", "html", "nodes")
    id_type = own.schema["page_id"].dataType.simpleString()
    return with_nodes.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
