"""Main text of web pages by template deduction over the pages of a host.

A token is an element's place in the page: its tag and classes and those of all elements around it.
The occurrence vector of a token says how often it occurs on each page of its host, and tokens with
equal vectors form an equivalence class. The class of the page body is the host's template: elements
that stand on every page, exactly as often as the body does. Another class is valid, and nested into the template, if each of its
elements lies directly in an element of its own class or of the template; so do blocks that only most pages have.

Of the template's elements, the innermost that still holds most of the host's text and all headings is the slot for the article. Blocks
of the template whose text never changes are no part of it where they stand before its heading or after its last text that changes. What an
`article` element holds is never taken for template.

Vectors are compared by a hash that aggregation adds up over the pages, so a host of any size costs
one row per token and task. Elements that say what they are (menus, footers, adverts, forms, reader
comments and so on) count nowhere, unless the page's article or heading is in them: such names and
tags are often put on wrappers too.
"""

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.sources.workspace import new_workspace
from jobtide.udf import ship_by_value

#: Elements within one another, as browsers limit them; deeper ones count as part of the last.
MAX_DEPTH = 512

#: Comments, elements without markup inside, declarations, tags, and tags cut off at the end. A quote opens a value only after an equals sign.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|iframe|title)(?=[\s/>])(?:[^>\"'=]|=\s*\"[^\"]*\"|=\s*'[^']*'|[\"'=])*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"'=]|=\s*\"[^\"]*\"|=\s*'[^']*'|[\"'=])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
_CONTAINERS = frozenset("body div section article main table tbody tr td center".split())
_ARTICLES = frozenset(("article", "main"))
#: An opening tag ends the open elements on the right, up to the next container.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_NOT_TEXT = frozenset("head nav header footer aside form button select dialog menu noscript template svg object".split())
#: Names that mark an element as something other than the article, alone or with a part after or a place before them.
_ASIDE_WORDS = """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion
    related share sharing sidebar social sponsor sponsored subscribe""".split()
_PARTS = [*_ASIDE_WORDS, *"area articles bar block body box buttons form icons links list posts section signup slot thread unit widget".split()]
_PLACES = "bottom left main mobile page post primary right secondary site top".split()
_ASIDE = frozenset([*_ASIDE_WORDS, *(f"{w}-{x}" for w in _ASIDE_WORDS for x in _PARTS), *(f"{x}-{w}" for w in _ASIDE_WORDS for x in _PLACES)])


def _name(tag: str, attributes: str) -> tuple[str, bool]:
    """The element's part of a token, and whether its class, id or role names something other than the article."""
    if not attributes.strip() or tag in ("html", "body"):  # whose classes often name the single page
        return tag, False
    found = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)}
    names = re.sub(r"([a-z])([A-Z])", r"\1-\2", " ".join(found.values())).lower().replace("_", "-").split()
    return f"{tag}.{found['class']}" if "class" in found else tag, not _ASIDE.isdisjoint(names)


class Element:
    """An element. marked: its tag or names say that it isn't the article; apart: it is no part of the text; inside: it lies in an article.

    size, headings and text sum up what it holds.
    """

    __slots__ = ("apart", "around", "headings", "inside", "kept", "marked", "size", "tag", "text", "token")

    def __init__(self, tag: str, around: "Element | None", token: int, named: bool):
        self.tag, self.around, self.token = tag, around, token
        self.inside = around is not None and (around.inside or around.tag in _ARTICLES)
        # An article may have a header of its own.
        self.marked = named or tag in _NOT_TEXT and not (tag == "header" and self.inside)
        self.apart, self.kept = False, (False, False)
        self.size, self.headings, self.text = 0, 0, 0


def read(page: str) -> list[tuple[str, Element, str]]:
    """What a page holds, in order: ('text', element around it, text), ('break', element, '') and ('end', element, '').

    Never fails: unclosed elements end with the page, and stray end tags are skipped.
    """
    steps = list(_walk(page))
    elements = [element for what, element, _ in steps if what == "end"]  # inner ones first
    if any(e.marked for e in elements):
        _set_apart(steps, elements)
    return steps


def _around(element: Element | None) -> Iterator[Element]:
    """The element and all that it lies in."""
    while element is not None:
        yield element
        element = element.around


def _set_apart(steps: list[tuple[str, Element, str]], elements: list[Element]) -> None:
    """Sets marked elements apart, but none that holds the page's article or heading.

    On a page without either, a form around most of the text is the page's own, as some servers write it. Other marked
    elements stay there only if no text stands outside of them.
    """
    sizes: dict[Element, int] = dict.fromkeys(elements, 0)
    for what, element, text in steps:
        if what == "text":
            sizes[element] = sizes.get(element, 0) + len("".join(text.split()))
        elif what == "end":
            sizes[element.around] = sizes.get(element.around, 0) + sizes[element]
    root = next((e.around for e in reversed(elements)), None)
    total, under = sizes.get(root, 0), {root: False}
    for e in reversed(elements):  # outer ones first
        under[e] = e.marked or under[e.around]
    headings = [e for e in elements if e.tag == "h1" and sizes[e]]
    with_heading = {x for h in headings for x in _around(h)}
    articles = [e for e in elements if e.tag in _ARTICLES and sizes[e]]
    # The page's own article is the largest with a heading; others may be comments or teasers, which stand in marked elements.
    article = max(articles, key=lambda e: (not under[e], e in with_heading, sizes[e]), default=None)
    own = [h for h in headings if article is None or article in _around(h)]
    # Of several headings, the page's own is the one with the most text around it; others may stand in a banner.
    heading = max(own, key=lambda h: (not under[h], max((sizes[x] for x in _around(h) if x.marked), default=0)), default=None)
    saved = {*_around(article), *_around(heading)}
    outside = sum(len("".join(text.split())) for what, element, text in steps if what == "text" and not under.get(element))
    for e in reversed(elements):
        wraps = not saved and 2 * sizes[e] > total and (e.tag == "form" or not outside)
        e.apart = e.around.apart or e.marked and e not in saved and not wraps


def _walk(page: str) -> Iterator[tuple[str, Element, str]]:
    stack = [Element("", None, 0, False)]

    def close(depth: int) -> Iterator[tuple[str, Element, str]]:
        while len(stack) > depth:
            yield "end", stack.pop(), ""

    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            yield "text", stack[-1], page[at : m.start()]
        at = m.end()
        end, tag, attributes = (m[2], m[3], m[4]) if m[3] else (m[5], m[6], m[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            yield "break", stack[-1], ""
        if end:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                yield from close(depth)
        elif tag not in _VOID:
            ends = _ENDS.get(tag, {"p"} if tag not in _INLINE else ())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ends:
                    yield from close(i)
                    break
                if stack[i].tag in _CONTAINERS or stack[i].tag in ("ul", "ol", "dl"):
                    break
            around = stack[-1]
            if len(stack) > MAX_DEPTH:
                continue
            name, named = _name(tag, attributes)
            stack.append(Element(tag, around, xxhash.xxh64_intdigest(f"{around.token}/{name}") >> 1, named))
    if at < len(page):
        yield "text", stack[-1], page[at:]
    yield "break", stack[-1], ""
    yield from close(1)


_TOKENS = "array<struct<token: bigint, around: bigint, tag: string, inside: boolean, n: bigint, size: bigint, headings: bigint, text: bigint>>"
_TOKENS_TYPE = pa.list_(pa.struct([("token", pa.int64()), ("around", pa.int64()), ("tag", pa.string()), ("inside", pa.bool_()), ("n", pa.int64()),
                                   ("size", pa.int64()), ("headings", pa.int64()), ("text", pa.int64())]))


def tokens_of(page: str) -> list[dict]:
    """The tokens of a page outside of elements set apart: how often each occurs, and the size, headings and a hash of what it holds."""
    found: dict[int, dict] = {}
    for what, element, text in read(page):
        if element.apart or element.around is None:
            continue
        if what == "text":
            element.size += len(text) - text.count(" ")
            element.text = (element.text * 31 + xxhash.xxh32_intdigest(text.strip())) & (1 << 62) - 1
        elif what == "end":
            own = found.setdefault(element.token, {"token": element.token, "around": element.around.token, "tag": element.tag, "inside": element.inside, "n": 0, "size": 0, "headings": 0, "text": 0})
            element.headings += element.tag == "h1"
            own["n"] += 1
            own["text"] = element.text
            for k in ("size", "headings"):
                own[k] += getattr(element, k)
                setattr(element.around, k, getattr(element.around, k) + getattr(element, k))
            element.around.text = (element.around.text * 31 + element.text) & (1 << 62) - 1
    return list(found.values())


def main_text(page: str, slot: int | None, constant: frozenset[int] = frozenset()) -> str:
    """The text in the element whose token is `slot`, without that of `constant` tokens before its heading and after its last other text.

    A page without that element gives its articles' text, or all text if it has none. White space
    within a block becomes one space, and blocks are joined by one.
    """
    steps = read(page)
    for element in reversed([e for what, e, _ in steps if what == "end"]):  # outer ones first
        in_slot, unchanging = element.around.kept
        element.kept = in_slot or element.token == slot, unchanging or element.token in constant
    parts = [(what, element, text) for what, element, text in steps if what == "break" or what == "text" and not element.apart]
    texts = [element for what, element, _ in parts if what == "text"]
    if any(e.kept[0] for e in texts):
        wanted = lambda e: e.kept[0]
    elif any(e.inside or e.tag in _ARTICLES for e in texts):
        wanted = lambda e: e.inside or e.tag in _ARTICLES
    else:
        wanted = lambda e: True
    blocks: list[list[str]] = [[]]
    changing = [False]
    for what, element, text in parts:
        if what == "break":
            blocks.append([])
            changing.append(False)
        elif wanted(element):
            blocks[-1].append(text)
            changing[-1] = changing[-1] or not element.kept[1] and not text.isspace()
    if any(changing):
        first = changing.index(True)
        blocks = blocks[first : len(changing) - changing[::-1].index(True)]
    joined = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return " ".join(t for t in joined if t)


def host_of(url: Column) -> Column:
    """The host that a URL names, in lower case; empty if it names none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """The template of every host, from the columns page_id, host and html: host, slot, constant.

    `slot` is the token that holds the article and `constant` those inside the template whose text
    is the same wherever they stand, without headings. Hosts whose pages share no body have no row.
    """
    ship_by_value()

    @F.arrow_udf(_TOKENS)
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array([tokens_of(t.as_py() or "") for t in texts], _TOKENS_TYPE)

    found = pages.select("page_id", "host", F.explode(tokens("html")).alias("t")).select("page_id", "host", "t.*")
    stats = found.groupBy("host", "token").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page_id", "n")).alias("vector"), F.max("n").alias("most"), F.max("around").alias("around"),
        F.max("tag").alias("tag"), F.max("inside").alias("inside"), F.sum("size").alias("size"), F.sum("headings").alias("headings"),
        (F.min("text") == F.max("text")).alias("same"))
    path = f"{new_workspace(pages.sparkSession, 'tokens')}/tokens"
    stats.write.parquet(path)
    stats = pages.sparkSession.read.parquet(path)
    roots = stats.where("tag = 'body'").groupBy("host").agg(F.max(F.struct("pages", "token", "vector", "size", "headings")).alias("root"))
    around = stats.select("host", F.col("token").alias("around"), F.col("vector").alias("outer"))
    placed = stats.join(roots, "host").join(around, ["host", "around"], "left").withColumn("is_root", F.expr("vector = root.vector and pages = root.pages"))
    nested = F.coalesce(F.col("outer").isin(F.col("vector"), F.col("root.vector")), F.lit(False))
    classes = placed.where("not is_root and most = 1 and 2 * pages > root.pages").groupBy("host", "vector").agg(F.bool_and(nested).alias("valid"))
    template = placed.join(classes, ["host", "vector"], "left").where("is_root or valid")
    slots = F.col("is_root") & F.col("tag").isin(*_CONTAINERS) & ~F.col("inside") & (F.col("size") * 2 >= F.col("root.size")) & (F.col("headings") >= F.col("root.headings"))
    constant = (F.col("pages") > 1) & (F.col("most") == 1) & (F.col("size") > 0) & F.col("same") & ~F.col("inside") & ~F.col("tag").isin(*_ARTICLES) & (F.col("headings") == 0)
    found = template.groupBy("host").agg(F.min(F.when(slots, F.struct("size", "token"))).alias("article"), F.collect_set(F.when(constant, F.struct("token", "size"))).alias("fixed"))
    # What makes up most of the slot is an article that several addresses share.
    small = F.filter("fixed", lambda c: F.coalesce(c["size"] * 2 < F.col("article.size"), F.lit(True)))
    return found.select("host", F.col("article.token").alias("slot"), F.transform(small, lambda c: c["token"]).alias("constant"))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Adds `text`, the main text of each whole page; empty for a null page or one without text."""
    ship_by_value()

    @F.arrow_udf("string")
    def extract(texts: pa.Array, slots: pa.Array, constants: pa.Array) -> pa.Array:
        rows = zip(texts, slots, constants, strict=True)
        return pa.array([main_text(t.as_py() or "", s.as_py(), frozenset(c.as_py() or ())) for t, s, c in rows], pa.string())

    path = f"{new_workspace(pages.sparkSession, 'templates')}/templates"
    deduce_templates(pages.select(F.col(key).alias("page_id"), host_of(F.col(url)).alias("host"), F.col(page).alias("html"))).write.parquet(path)
    templates = pages.sparkSession.read.parquet(path).select(F.col("host").alias("_host"), F.col("slot").alias("_slot"), F.col("constant").alias("_constant"))
    joined = pages.join(templates, host_of(F.col(url)) == F.col("_host"), "left")
    return joined.withColumn("text", extract(F.col(page), F.col("_slot"), F.col("_constant"))).drop("_host", "_slot", "_constant")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages: page_id, url, text, n_chars."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
