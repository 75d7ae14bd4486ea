"""Main text of web pages by template deduction (after EXALG; Arasu and Garcia-Molina, 2003).

Pages of one host are made from templates. A token of a page is the page itself, an element,
known by its path and names, or a text, known by its path. Tokens with the same occurrence vector
over all pages of the host (how often on which page) form an equivalence class. A text in the
class of anything around it never varies there and is template: a menu or notice that every page
has once is in the class of the page. Classes of elements that are on some pages only, or several
times on one, nest in the slots of those around them, and their fixed texts are template too.
What remains is data. Element names and classes tell slots of the article from menus, adverts
and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.common import stored
from stayscope.session import ship_package

#: A host's text is template only if it is the same on at least so many different pages.
MIN_PAGES = 10
#: On smaller hosts, so many texts that all pages have alike are template from so many pages on.
CLEAR_TEXTS, CLEAR_PAGES = 3, 4
ROWS_AT_ONCE = 256

#: Elements whose content is no text of the page.
SILENT = frozenset("script style noscript template title textarea select svg iframe object".split())
#: Elements that hold boilerplate.
BOILERPLATE = frozenset("head nav header footer aside form button dialog menu".split())
#: A class, id or role made of these words alone marks boilerplate: ``cookie-banner``, not ``has-sidebar``.
BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice
    notices menu nav navbar navigation breadcrumb breadcrumbs sidebar header footer comment comments
    replies share sharing social related newsletter subscribe signup login popup modal widget
""".split())
#: Words that may stand beside them in such a name.
PLACE_WORDS = frozenset(("site", "main", "global"))
MAIN = frozenset(("article", "main"))
#: Elements that end the text before them; all others are inline.
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol
    option p pre section summary table tbody td tfoot th thead tr ul
""".split()) | SILENT
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Comments, declarations and tags. Only directly after "=" does a quote begin a value that can hold ">".
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""",
                  re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[^\W\d_]{2,}")
_DIGIT = re.compile(r"\d")
_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


class Block(NamedTuple):
    """A text between block boundaries and the innermost element around it.

    ``doubtful`` texts are in an article whose own name, or one around it, marks boilerplate.
    """

    text: str
    around: _Open
    main: bool
    doubtful: bool


class _Open(NamedTuple):
    """An open element; ``boilerplate`` by an element's kind, ``marked`` by a name.

    ``path`` stands for the kinds of elements down to this one, ``token`` for that and its names.
    Inline elements are only kept if they hold boilerplate; ``inline`` counts them since the last block.
    """

    name: str
    path: int
    token: int
    outer: _Open | None
    main: bool
    boilerplate: bool
    marked: bool
    doubtful: bool
    inline: int = 0


def _token(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\n".join(parts).encode("utf-8", "surrogatepass")) - (1 << 63)


def _marks_boilerplate(name: str, in_main: bool) -> bool:
    """Whether all words of a class, id or role say so; a header in the article holds its headline."""
    words = set(_WORDS.findall(name)) - PLACE_WORDS
    return bool(words) and words <= BOILERPLATE_WORDS and not (in_main and words == {"header"})


def _opened(name: str, attributes: str, parent: _Open) -> _Open:
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if attributes else ""
    inner_heading = name == "header" and parent.main
    marked = parent.marked or (name not in ("html", "body") and not inner_heading
                               and any(_marks_boilerplate(n, parent.main) for n in names.split()))
    doubtful = parent.doubtful
    if name in MAIN and not parent.main:
        marked, doubtful = False, marked
    elif name == "h1" and parent.main:
        marked = False
    path, token = parent.path, parent.token
    if name not in ("html", "body"):
        path = _token(str(parent.path), name)
        # Names with digits often number the page or the item.
        token = _token(str(path), "element", *(n for n in names.split() if not _DIGIT.search(n)))
    return _Open(name, path, token, parent, parent.main or name in MAIN,
                 parent.boilerplate or (name in BOILERPLATE and not inner_heading), marked, doubtful)


def page_blocks(source: str | None) -> list[Block]:
    """Non-empty texts of a page outside boilerplate, in order, white space made single spaces.

    End tags close what they can, start tags of blocks end an open paragraph, and a comment,
    tag or script that never ends reaches to the end of the page. An article that a name marks
    as boilerplate is left out only if the page has another one.
    """
    source = source or ""
    stack = [_Open("", 0, 0, None, False, False, False, False)]
    #: How many elements of each name are open, so that an end tag without one costs nothing.
    names: Counter[str] = Counter()
    blocks: list[Block] = []
    texts: list[str] = []

    def open_element(element: _Open) -> None:
        stack.append(element)
        names[element.name] += 1

    def close_from(depth: int) -> None:
        for element in stack[depth:]:
            names[element.name] -= 1
        del stack[depth:]

    def close_last(name: str, above: int) -> None:
        """Close the innermost element of that name, and all in it, if it is open above a depth."""
        if names[name]:
            depth = next((i for i in range(len(stack) - 1, above - 1, -1) if stack[i].name == name), 0)
            if depth:
                close_from(depth)

    def end_block() -> None:
        text = " ".join(html.unescape("".join(texts)).split())
        texts.clear()
        around = stack[-1 - stack[-1].inline]
        if text and not around.boilerplate and not around.marked:
            blocks.append(Block(text, around, around.main, around.doubtful))

    at = 0
    while at < len(source):
        tag = _TAG.search(source, at)
        top = stack[-1]
        if not top.inline:
            texts.append(source[at:tag.start() if tag else len(source)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            texts.append(" ")
        if name not in BLOCKS:
            if tag[1]:
                close_last(name, len(stack) - top.inline)
            elif name and name not in EMPTY and (top.inline or not (top.boilerplate or top.marked)) and (
                    top.inline or tag[3] or name in BOILERPLATE):
                inner = _opened(name, tag[3], top)
                if inner.boilerplate or inner.marked:
                    open_element(inner._replace(inline=top.inline + 1))
            continue
        end_block()
        if tag[1]:
            close_last(name, 1)
            continue
        first = len(stack) - top.inline
        if stack[first - 1].name == "p" and all(o.name != "button" for o in stack[first:]):
            close_from(first - 1)
        if name in SILENT:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
        elif name not in EMPTY:
            open_element(_opened(name, tag[3], stack[-1]))
    end_block()
    certain = any(b.main and not b.doubtful for b in blocks)
    return [b for b in blocks if not (certain and b.doubtful)]


def _text_token(block: Block) -> int:
    return _token(str(block.around.path), "text", block.text)


def _elements(blocks: list[Block]) -> Counter[int]:
    """How many elements of each token hold any of ``blocks``; the page itself is token 0."""
    seen, counts = set(), Counter({0: 1} if blocks else {})
    for block in blocks:
        at = block.around
        while at.outer and id(at) not in seen:
            seen.add(id(at))
            counts[at.token] += at.token != at.outer.token
            at = at.outer
    return counts


def _page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Element and text tokens of each page with their counts."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            chunk, rows = batch.slice(at, ROWS_AT_ONCE), []
            for page, host, source in zip(*(chunk.column(c).to_pylist() for c in ("page_id", "host", "html")), strict=True):
                blocks = page_blocks(source)
                content = _token(*(b.text for b in blocks))
                rows += [(page, host, content, t, False, n) for t, n in _elements(blocks).items() if n]
                rows += [(page, host, content, t, True, n) for t, n in Counter(map(_text_token, blocks)).items()]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                names=["page_id", "host", "content", "token", "is_text", "n"])


def template_classes(tokens: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, token, vector, clear) of all tokens in equivalence classes that hold texts and elements.

    ``clear`` is false for classes on fewer than ``min_pages`` pages. These count only if they are
    on all pages of the host and hold several texts.

    The occurrence vector of a token is summed up as one number, an XOR of hashes of (page,
    count), so hosts of any size are grouped by partial aggregation. Copies of one page count
    as one: they cannot show that a text is template.
    """
    often = stored(tokens.groupBy("host", "token", "is_text").agg(
        F.bit_xor(F.xxhash64("page_id", "n")).alias("vector"), F.count("*").alias("pages"),
        F.approx_count_distinct("content").alias("contents")).where(
        F.least("pages", "contents") >= min(min_pages, CLEAR_PAGES)), "page-classes")
    mixed = often.groupBy("host", "vector", "pages").agg(
        F.count_if("is_text").alias("texts"), F.bool_and("is_text").alias("only_texts"),
        F.bool_or(F.col("token") == 0).alias("everywhere"),
        (F.least("pages", F.min("contents")) >= min_pages).alias("clear")).where(
        (F.col("texts") > 0) & ~F.col("only_texts") & (F.col("clear") | (F.col("everywhere") & (F.col("texts") >= CLEAR_TEXTS))))
    return often.join(mixed, ["host", "vector", "pages"]).select("host", "token", "vector", "clear")


def _is_template(block: Block, classes: dict[int, int]) -> bool:
    """Whether the text is in the class of the page or of an element around it."""
    vector = classes.get(_text_token(block))
    if vector is None:
        return False
    at: _Open | None = block.around
    while at and classes.get(at.token) != vector:
        at = at.outer
    return at is not None


def _without_template(blocks: list[Block], template: list[dict]) -> list[Block]:
    """``blocks`` that are data.

    On few pages, edited copies of one article look like a template. There it is taken for one
    only where it is the smaller part of the page's text.
    """
    for clear in (True, False):
        classes = {t["token"]: t["vector"] for t in template if t["clear"] == clear}
        if classes:
            data = [b for b in blocks if not _is_template(b, classes)]
            if clear or 2 * sum(len(b.text) for b in data) > sum(len(b.text) for b in blocks):
                blocks = data
    return blocks


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            chunk, texts = batch.slice(at, ROWS_AT_ONCE), []
            for source, template in zip(chunk.column("html").to_pylist(), chunk.column("template").to_pylist(), strict=True):
                data = _without_template(page_blocks(source), template or [])
                article = [b for b in data if b.main]
                texts.append("\n".join(b.text for b in article or data))
            yield pa.RecordBatch.from_arrays(
                [chunk.column("page_id"), chunk.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"])


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    ``text`` is the article's blocks in page order, one per line, or all remaining blocks where no
    element says which part is the article. Null and empty pages have the empty text. Pages
    without a host or an id share no template. Repeated rows come back repeated; other columns
    are ignored.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST, 1))
    tokens = stored(rows.withColumn("host", host).where("host <> '' and page_id is not null").select(
        "page_id", "host", "html").mapInArrow(
        _page_tokens, "page_id long, host string, content long, token long, is_text boolean, n long"), "page-tokens")
    found = template_classes(tokens, min_pages)
    templates = stored(tokens.join(found, ["host", "token"]).groupBy("page_id").agg(
        F.collect_set(F.struct("token", "vector", "clear")).alias("template")), "page-templates")
    joined = rows.join(templates, "page_id", "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(_extract, "page_id long, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long"))
