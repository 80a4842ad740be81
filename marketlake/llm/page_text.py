"""The main text of web pages, through the template that the pages of one host share.

Tokens of a page are its boxes (an element with its class and id) and the text that each box holds. Over all pages of a
host the numbers of a token's occurrences form a vector, and tokens with equal vectors form a class. Classes that occur
once on most pages are the template, nested by the text they hold:

* The innermost box that still holds most of the text is the slot with the article, unless a box says that it is one.
* Inside the slot, a box in one class with its own text says the same on every page, and a box of links is a menu. Both
  belong to the template and go. Headings, paragraphs, lists and tables are never boxes, so they stay even if they recur.

Each page is parsed once, in Python. Vectors, classes and templates are aggregations over all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s>/]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-zA-Z][^>]*>"
    r"|[^<]+|<", re.DOTALL | re.IGNORECASE)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements within a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# Elements, and words in classes and ids, of what stands around an article.
AROUND = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
AROUND_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                "comments", "consent", "cookie", "cookies", "footer", "header", "masthead", "menu", "modal", "nav",
                "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar",
                "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
MAIN_WORDS = {"article", "content", "entry", "main", "post", "story"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that are text of an article, not boxes of a template.
TEXTUAL = HEADINGS | {"address", "blockquote", "caption", "center", "dd", "dl", "dt", "figcaption", "figure", "hgroup", "hr", "li", "ol",
                      "p", "pre", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}

BLOCKS_TYPE = pa.list_(pa.struct([("text", pa.string()), ("within", pa.list_(pa.string()))]))
BOXES_TYPE = pa.list_(pa.struct([("tag", pa.string()), ("said", pa.int64()), ("holds", pa.int64()), ("n", pa.int64()),
                                 ("plain", pa.int64()), ("linked", pa.int64()), ("links", pa.int64())]))
PARTS_DDL = """page_id bigint, url string, host string, version bigint, blocks array<struct<text: string, within: array<string>>>,
    boxes array<struct<tag: string, said: bigint, holds: bigint, n: bigint, plain: bigint, linked: bigint, links: bigint>>"""


class Piece:
    """A tag or a stretch of text; ``name`` is an element's name and marks, the same for its start and end, and
    ``around`` are the words that tell it from an article."""

    __slots__ = ("name", "element", "text", "opens", "around")

    def __init__(self, name: str, element: str, text: str, opens: bool, around: set[str]):
        self.name, self.element, self.text, self.opens, self.around = name, element, text, opens, around


def pieces(html: str) -> list[Piece]:
    """Splits a page into tags and texts. End tags without a start are dropped; elements left open stay open
    until one around them ends."""
    found: list[Piece] = []
    stack: list[Piece] = []
    for token in TOKEN.finditer(html):
        element = token[3]
        if element is None:
            if token[0][0] != "<" or token[0] == "<":
                found.append(Piece("", "", token[0], False, set()))
            continue
        element = element.lower()
        if token[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].element == element), None)
            if at is not None:
                found += [Piece(x.name, x.element, "", False, x.around) for x in reversed(stack[at:])]
                del stack[at:]
            continue
        marks = " ".join(a or b or c for a, b, c in MARKS.findall(token[4])).lower() if token[4] else ""
        words = set(re.split(r"[^a-z]+", marks)) if marks else set()
        around = set() if element in ("html", "body", "main") else words & AROUND_WORDS | {element} & AROUND
        name = element if element in ("article", "main") else f"{element} {marks}".strip()
        piece = Piece(name, element, "", True, around)
        if element in ("p", "li") and stack and stack[-1].element == element:  # these end where the next begins
            last = stack.pop()
            found.append(Piece(last.name, last.element, "", False, last.around))
        found.append(piece)
        if element not in VOID and not token[4].endswith("/"):
            stack.append(piece)
    found += [Piece(x.name, x.element, "", False, x.around) for x in reversed(stack)]
    return found


class Box:
    """What a page has of one kind of box: how often, what it holds, and its text outside and inside of links."""

    __slots__ = ("n", "holds", "plain", "linked", "links")

    def __init__(self) -> None:
        self.n = self.holds = self.plain = self.linked = self.links = 0


def read_page(html: str) -> tuple[list[tuple[str, list[str]]], dict[str, Box]]:
    """The blocks of text outside of an article's surroundings, each with the boxes it is in from the outermost on, and
    the page's boxes. The page itself is the box without a name.

    Of an article's own header, the headings stay.
    """
    blocks: list[tuple[str, list[str]]] = []
    boxes = {"": Box()}
    boxes[""].n = 1
    within = {"": 1}  # open boxes, outermost first
    line: list[str] = []
    around = headers = headings = articles = link = plain = linked = links = 0
    soft: list[bool] = []  # of each open header-like element: whether it is an article's own

    def end_block() -> None:
        nonlocal plain, linked, links
        if text := " ".join(unescape("".join(line)).split()):
            blocks.append((text, list(within)))
            says = crc32(re.sub(r"\d+", "0", text).encode("utf-8", "replace"))
            for tag in within:
                box = boxes[tag]
                box.holds = hash((box.holds, says))  # of numbers only, so alike in every process
                box.plain += plain
                box.linked += linked
                box.links += links
        line.clear()
        plain = linked = links = 0

    for piece in pieces(html):
        if not piece.element:
            if not around and (not headers or headings):
                line.append(piece.text)
                n = len(piece.text.strip())
                plain, linked = (plain, linked + n) if link else (plain + n, linked)
            continue
        if piece.element == "br":
            line.append(" ")
        elif piece.element not in INLINE:
            end_block()
        if piece.element in VOID:
            continue
        step = 1 if piece.opens else -1
        if piece.around == {"header"}:
            if piece.opens:
                soft.append(articles > 0)
            own = soft[-1] if piece.opens else soft.pop()
            headers, around = (headers + step, around) if own else (headers, around + step)
        elif piece.around:
            around += step
        headings += step * (piece.element in HEADINGS)
        articles += step * (piece.element in ("article", "main"))
        if piece.element == "a":
            link += step
            links += piece.opens
        elif not piece.around and piece.element not in INLINE and piece.element not in TEXTUAL:
            within[piece.name] = within.get(piece.name, 0) + step
            if piece.opens:
                boxes.setdefault(piece.name, Box()).n += 1
            elif not within[piece.name]:
                del within[piece.name]
    end_block()
    return blocks, boxes


def says_main(tag: str) -> int:
    """How clearly a box says that it holds the main text."""
    return 3 if tag == "article" else 2 if tag == "main" else int(bool(MAIN_WORDS.intersection(re.split(r"[^a-z]+", tag))))


def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks, boxes, versions = [], [], []
        for html in batch.column("html"):
            found, kinds = read_page(html.as_py() or "")
            blocks.append([{"text": text, "within": within} for text, within in found])
            boxes.append([{"tag": tag, "said": says_main(tag), "holds": b.holds, "n": b.n, "plain": b.plain, "linked": b.linked, "links": b.links}
                          for tag, b in kinds.items() if b.holds or not tag])
            versions.append(kinds[""].holds)
        yield pa.record_batch([*(batch.column(c) for c in ("page_id", "url", "host")), pa.array(versions, pa.int64()),
                               pa.array(blocks, BLOCKS_TYPE), pa.array(boxes, BOXES_TYPE)],
                              names=["page_id", "url", "host", "version", "blocks", "boxes"])


def deduce_templates(parts: DataFrame) -> DataFrame:
    """``host``, its ``slot`` and the boxes that go (``fixed``), from all pages of each host.

    Pages that differ in numbers only count as one. A template's classes occur once on three quarters of the pages or
    more, so a template is no longer than a page. Nothing can recur on a single page, so there nothing goes.
    """
    pages = parts.groupBy("host", "version").agg(F.min("boxes").alias("boxes"))
    box = pages.select("host", "version", F.inline("boxes"))
    tokens = box.select("*", F.explode(F.array(F.lit(None).cast("long"), F.col("holds"))).alias("text"))
    vectors = tokens.groupBy("host", "tag", "text").agg(
        F.sum(F.xxhash64("version", "n").cast("decimal(20,0)")).alias("vector"), F.count("*").alias("pages"), F.max("n").alias("most"),
        *(F.sum(c).alias(c) for c in ("plain", "linked", "links")), F.max("said").alias("said"))
    # A box and its text are in one class if the text is the same wherever the box is.
    classes = vectors.groupBy("host", "vector", "tag").agg(
        (F.count("*") > 1).alias("constant"), F.count_if(F.col("text").isNull()).alias("tags"),
        *(F.max(c).alias(c) for c in ("pages", "most", "plain", "linked", "links", "said"))).where("tags > 0")
    whole = vectors.where("tag = '' AND text IS NULL").select("host", F.col("pages").alias("all_pages"), F.col("plain").alias("all_plain"))
    frequent = classes.join(whole, "host").where("4 * pages >= 3 * all_pages AND (most = 1 OR said = 3)")
    slot = F.expr("tag = '' OR said = 3 OR 4 * plain > 3 * all_plain")
    menu = F.expr("links >= 2 * pages AND linked > 4 * plain")
    return frequent.groupBy("host").agg(
        F.min_by("tag", F.when(slot, F.struct(-F.col("said"), F.col("plain"), F.col("tag")))).alias("slot"),
        F.collect_set(F.when(F.expr("all_pages > 1 AND said < 2 AND tag != ''") & (F.col("constant") | menu), F.col("tag"))).alias("fixed"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every page.

    Blocks are joined by an empty line; white space inside a block is one space. A null or empty page gives an empty
    text. Repeated rows each get the same text. Pages without a host form one group. All articles of a page count. A page without
    an article or its host's slot gives its ``<main>``, or else all text outside of surroundings; a page of which
    nothing else would be left keeps what recurs. An empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    parts = stored(rows.mapInArrow(read_pages, PARTS_DDL), "page-parts")
    # Stored, so that Spark knows the size of the templates and only broadcasts them while they are few.
    templates = stored(deduce_templates(parts), "page-templates")

    tags = F.transform("boxes", lambda b: b["tag"])
    has = lambda tag: F.array_contains(tags, tag)
    slot = F.when(has(F.lit("article")), "article").when(has(F.col("slot")) & (F.col("slot") != ""), F.col("slot")) \
        .when(has(F.lit("main")), "main").otherwise("")
    inside = F.filter("blocks", lambda b: F.array_contains(b["within"], F.col("own_slot")))
    below = lambda b: F.slice(b["within"], F.array_position(b["within"], F.col("own_slot")).cast("int") + 1, F.size(b["within"]) + 1)
    varying = F.filter("inside", lambda b: ~F.arrays_overlap(below(b), F.col("fixed")))
    chosen = F.when(F.size("varying") > 0, F.col("varying")).otherwise(F.col("inside"))
    return parts.join(templates, "host", "left").withColumn("own_slot", slot).withColumn("inside", inside).withColumn("varying", varying) \
        .select("page_id", "url", F.array_join(F.transform(chosen, lambda b: b["text"]), "\n\n").alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))
