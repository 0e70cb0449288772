"""Extract the main text of web pages, with boilerplate found per host.

Markup settles most blocks of a page: text inside ``article`` or ``main`` is
content, text inside menus, footers, forms and the like is not. For the rest,
the pages of a host are compared: their token streams are cut into suffixes,
suffixes that begin with the same run of tokens are brought together, and runs
that occur on several distinct pages are boilerplate. A block that such runs
cover is dropped; unique blocks stay. Runs of the settled boilerplate take part
too, so a notice that one page marks as such is recognized where another page
does not.

Content is compared as well, but by stricter rules, since a reprinted article, a
quotation or a title that other pages link to must stay. There the run has to be
a whole paragraph, and it has to recur in half of the host's articles, beside
different text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.llm.storage import light, stored
from martkit.llm.text_hashing import byte_classes, hash_runs, hash_words, text_blocks

CONTENT, UNSETTLED, NOISE = 1, 0, -1

CONTENT_TAGS = {"article", "main"}
NOISE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "noscript", "template", "iframe", "svg", "object", "head"}
SILENT_TAGS = {"script", "style", "textarea", "title"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Words in class, id or role that mark menus, notices, adverts and reader comments.
NOISE_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|nav\w*|newsletter|notice|popup|"
    r"promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|complementary|contentinfo|search)"
)
NOISE_NAMES = re.compile(rf"(?:^|[\s_-]){NOISE_WORD}(?=$|[\s_-])", re.I)
# Such words with others that only say what kind of box it is.
BOX_WORD = r"(?:area|bar|block|box|buttons?|container|form|items?|links?|list|section|slot|thread|unit|widget|wrapper)"
NOISE_BOX = re.compile(rf"(?:{BOX_WORD}[_-]+)*{NOISE_WORD}(?:[_-]+(?:{NOISE_WORD}|{BOX_WORD}))*", re.I)
COMMENTS_BOX = re.compile(rf"(?:comments?|disqus)(?:[_-]+{BOX_WORD})*", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Fewer articles than these can't show that a paragraph is boilerplate.
LEAST_ARTICLES = 3
_WORDS = byte_classes(b" \t\n\r\f\v")


def _named_noise(tag: str, attrs: list[tuple[str, str | None]], in_content: bool) -> bool:
    """Whether an element's names mark it as noise.

    Inside content a name must say nothing else, since names there often come
    from the headings of the text itself. Ids there only tell reader comments.
    """
    if not in_content:
        return bool(NOISE_NAMES.search(" ".join(v for k, v in attrs if v and k in ("class", "id", "role"))))
    named = any(NOISE_BOX.fullmatch(name) for k, v in attrs if v and k in ("class", "role") for name in v.split())
    return named or tag not in HEADINGS and any(COMMENTS_BOX.fullmatch(v.strip()) for k, v in attrs if v and k == "id")


class _Blocks(HTMLParser):
    """Collects (kind, text) of each block, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.headings: set[int] = set()  # blocks that stand in headings
        self.open: list[tuple[str, int]] = []  # tags with the kind that holds inside them
        self.headers: list[tuple[int, int, bool]] = []  # open headers in content: depth, first block, and if they hold a heading
        self.silent = 0
        self.parts: list[str] = []

    @property
    def kind(self) -> int:
        return self.open[-1][1] if self.open else UNSETTLED

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            if any(tag in HEADINGS for tag, _ in self.open):
                self.headings.add(len(self.blocks))
            self.blocks.append((self.kind, text))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        kind = self.kind
        # A header inside an article may hold its title; page headers stand outside.
        titled = kind == CONTENT and tag == "header"
        if kind != NOISE and tag not in ("html", "body") and (tag in NOISE_TAGS and not titled or _named_noise(tag, attrs, kind == CONTENT)) or tag in SILENT_TAGS:
            self.end_block()
            kind = NOISE
        elif kind == UNSETTLED and tag in CONTENT_TAGS:
            kind = CONTENT
        if titled and kind == CONTENT:
            self.headers.append((len(self.open), len(self.blocks), False))
        elif kind == CONTENT and tag in HEADINGS:
            self.headers = [(depth, first, True) for depth, first, _ in self.headers]
        self.silent += tag in SILENT_TAGS
        self.open.append((tag, kind))

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is None:
            if tag not in INLINE_TAGS:
                self.end_block()
            return
        same_kind = self.open[at][1] == (self.open[at - 1][1] if at else UNSETTLED)
        if not same_kind or any(name not in INLINE_TAGS for name, _ in self.open[at:]):
            if same_kind and tag in INLINE_TAGS:
                return  # badly nested formatting does not close a block
            self.end_block()
        while self.open:  # closes what was left open inside as well
            name, _ = self.open.pop()
            self.silent -= name in SILENT_TAGS
            if self.headers and self.headers[-1][0] == len(self.open):
                _, first, titled = self.headers.pop()
                if not titled:
                    self.blocks[first:] = [(NOISE, text) for _, text in self.blocks[first:]]
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)


def _read(html: str | None) -> _Blocks:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser


def page_blocks(html: str | None) -> list[tuple[int, str]]:
    """The text blocks of a page, each marked as content, noise or unsettled."""
    return _read(html).blocks


def _suffixes(blocks: list[str], run: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the first ``run`` tokens of each suffix of the blocks, and the block's index.

    Suffixes that are shorter are left out, but a short block counts as one.
    """
    texts = pa.array([text + " \x01" * (run - 1) for text in blocks], pa.string())
    heads, owners = [], []
    for block in text_blocks(pa.RecordBatch.from_arrays([texts], ["text"])):
        words = hash_words(block, _WORDS)
        runs = hash_runs(words.hashes, run)
        row = words.rows[: len(runs)]
        size = np.diff(words.bounds) - run + 1
        here = np.arange(len(runs)) - words.bounds[row] < np.maximum(size - run + 1, 1)[row]
        heads.append(runs[here])
        owners.append(row[here] + block.first)
    none = np.zeros(0, np.int64)
    return np.concatenate([none.view(np.uint64), *heads]).view(np.int64), np.concatenate([none, *owners])


def _parse(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    """(row, page, host, content, prose, open, suffixes): the content, or the unsettled blocks of pages that mark none.

    ``prose`` tells which blocks of the content are paragraphs of at least ``run`` tokens.
    """
    for batch in batches:
        contents, prose, unsettled, others, owners = [], [], [], [], []
        for i, html in enumerate(batch.column("html").to_pylist()):
            parser = _read(html)
            blocks = parser.blocks
            content = [text for kind, text in blocks if kind == CONTENT]
            contents.append(content)
            prose.append([k not in parser.headings and text.count(" ") >= run - 1 for k, (kind, text) in enumerate(blocks) if kind == CONTENT])
            unsettled.append([] if content else [text for kind, text in blocks if kind == UNSETTLED])
            rest = [(k, text) for k, text in enumerate(unsettled[-1])] + [(-1, text) for kind, text in blocks if kind == NOISE]
            others += [text for _, text in rest]
            owners += [(i, k) for k, _ in rest]
        heads, block = _suffixes(others, run)
        page, number = np.array(owners, np.int64).reshape(-1, 2)[block].T
        ends = np.searchsorted(page, np.arange(len(contents) + 1)).astype(np.int32)
        suffixes = pa.StructArray.from_arrays([pa.array(number.astype(np.int32)), pa.array(heads)], ["block", "head"])
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("row", "page", "host")),
                pa.array(contents, pa.list_(pa.string())),
                pa.array(prose, pa.list_(pa.bool_())),
                pa.array(unsettled, pa.list_(pa.string())),
                pa.ListArray.from_arrays(pa.array(ends), suffixes),
            ],
            ["row", "page", "host", "content", "prose", "open", "suffixes"],
        )


def _covered_blocks(parsed: DataFrame, share: float) -> DataFrame:
    """(page, covered): the unsettled blocks of which at least ``share`` of the suffixes recur on the host."""
    heads = parsed.select("host", "page", F.inline("suffixes"))
    asked = heads.where("block >= 0").distinct()
    pages = heads.join(asked.select("host", "head").distinct(), ["host", "head"], "left_semi").groupBy("host", "head")
    several = pages.agg(F.min("page").alias("one"), F.max("page").alias("other")).where("one <> other").select("host", "head", F.lit(1).alias("again"))
    found = asked.join(several, ["host", "head"], "left").groupBy("page", "block").agg(F.count("again").alias("hit"), F.count("*").alias("all"))
    return found.where(F.col("hit") >= share * F.col("all")).groupBy("page").agg(F.collect_set("block").alias("covered"))


def _notices(parsed: DataFrame, share: float) -> DataFrame:
    """(host, notices): hashes of the paragraphs that recur in at least ``share`` of the host's articles.

    Articles count once for all in which the longest other text is the same, so
    the paragraphs of a reprinted article don't recur.
    """
    articles = parsed.where(F.size("content") > 0)
    sized = F.array_distinct(F.transform("content", lambda text: F.struct(F.length(text).alias("size"), text.alias("text"))))
    longest = F.transform(F.slice(F.sort_array(sized, asc=False), 1, 2), lambda entry: F.xxhash64(entry["text"]))
    paragraphs = F.transform(F.filter("content", lambda _, i: F.get("prose", i)), lambda text: F.xxhash64(text))
    # Hashed before the rows are multiplied, so once per page.
    found = articles.select("host", longest.alias("longest"), F.array_distinct(paragraphs).alias("paragraphs"))
    found = found.select("host", "longest", F.explode("paragraphs").alias("paragraph"))
    beside = F.get("longest", F.when(F.col("paragraph") == F.get("longest", F.lit(0)), 1).otherwise(0))
    found = found.select("host", "paragraph", F.coalesce(beside, F.lit(0)).alias("beside"))
    found = found.groupBy("host", "paragraph").agg(F.count_distinct("beside").alias("n")).where(F.col("n") >= LEAST_ARTICLES)
    every = articles.groupBy("host").agg(F.count_distinct(F.xxhash64("content")).alias("all"))
    return found.join(every, "host").where(F.col("n") >= share * F.col("all")).groupBy("host").agg(F.collect_set("paragraph").alias("notices"))


def _without_notices() -> Column:
    """The content without the host's notices. If they make up most of its blocks, it is a version of other pages and stays whole."""
    kept = F.filter("content", lambda text, i: ~(F.get("prose", i) & F.array_contains("notices", F.xxhash64(text))))
    return F.when(F.col("notices").isNotNull() & (2 * F.size(kept) >= F.size("content")), kept).otherwise(F.col("content"))


def extract_text(df: DataFrame, url: str = "url", html: str = "html", run: int = 8, share: float = 0.5) -> DataFrame:
    """``df`` with ``html`` replaced by ``text``: the page's main text, one block per line.

    On pages that mark no content, a block is boilerplate when at least
    ``share`` of its runs of ``run`` tokens occur on another page of the host.
    On the others, paragraphs of at least ``run`` tokens are boilerplate when
    they stand in at least ``share`` of the host's articles, and in three.
    A NULL or empty page, or one without content, gets an empty text. Pages
    without a URL are compared with each other. Copies of a page count as one
    page, so they do not turn its text into boilerplate.
    """
    kept = [c for c in df.columns if c not in (html, "text")]
    host = F.lower(F.coalesce(F.regexp_extract(f"`{url}`", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    source = F.col(f"`{html}`")
    rows = df.select(F.struct(*[f"`{c}`" for c in kept]).alias("row"), F.md5(F.coalesce(source, F.lit(""))).alias("page"), host.alias("host"), source.alias("html"))
    types = [rows.schema["row"], *StructType.fromDDL("page string, host string, content array<string>, prose array<boolean>, open array<string>, suffixes array<struct<block: int, head: long>>")]
    parsed = stored(rows.mapInArrow(lambda batches: _parse(batches, run), StructType(types)), "pages")
    unsettled = parsed.where(F.size("open") > 0).join(_covered_blocks(parsed, share), "page", "left")
    unique = F.filter("open", lambda text, i: ~F.coalesce(F.array_contains("covered", i), F.lit(False)))
    notices = light(stored(_notices(parsed, share), "notices"))
    settled = parsed.where(F.size("open") == 0).join(notices, "host", "left").select("row.*", F.array_join(_without_notices(), "\n").alias("text"))
    return settled.unionByName(unsettled.select("row.*", F.array_join(unique, "\n").alias("text")))
