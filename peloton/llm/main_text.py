"""The main text of web pages: the best-scoring contiguous stretch of words and tags.

A page is read as a sequence in which words mostly score above zero and tags
below. One pass finds the stretch with the largest sum; its text is the article.
How much a word scores depends on the element it stands in. These weights are
learned from pages that mark their article themselves, with <article> or <main>.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.session import ship_with_tasks

ship_with_tasks(__name__)

#: A comment, a declaration or a tag; quoted values are looked at where they matter.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)>", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text for programs, not for readers, up to their end tag.
RAW = frozenset("script style textarea title noframes noembed iframe xmp".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that hold no part of an article, wherever they stand.
ASIDE = frozenset("""nav footer aside form menu dialog noscript template button select datalist svg math object video
    audio canvas map head fieldset applet""".split())
#: Words in an element's class, id or role that say the same; `header` does where no word of HEADLINES stands beside it.
ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment
    comments complementary contentinfo consent cookie cookies disqus footer gdpr menu menubar nav navbar navigation
    newsletter notice notices pagination pager popup promo promoted related reply replies respond search share sharing
    sidebar skip social sponsor sponsored subscribe toolbar widget""".split())
HEADLINES = frozenset("article content entry headline post story text".split())
MARKS = ("article", "main")
#: Imagined cases (inside an article, outside) that each weight starts from.
WORDS_BEFORE, LINKED_BEFORE, TAGS_BEFORE, INLINE_BEFORE = (8.0, 2.0), (2.0, 8.0), (4.0, 6.0), (4.9, 5.1)
#: What a word and a tag score at most and, in an article that the page marks itself, always.
SURE_WORD, SURE_TAG = 3.0, -0.01


@dataclass
class Piece:
    """A run of text or a tag, with the element that it counts for."""

    element: str
    text: str | None  # None for a tag
    aside: bool  # part of a menu, advert, comment or the like
    marked: bool  # inside the element that the page marks as its article

    @property
    def ends_block(self) -> bool:
        return self.text is None and self.element not in INLINE and self.element != "br"


def _is_aside(name: str, attributes: str, marked: bool) -> bool:
    if name in ASIDE or (name == "header" and not marked):
        return True
    for found in ATTRIBUTE.finditer(attributes) if "=" in attributes else ():
        names = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", found[2] or found[3] or found[4] or "").lower()))
        if names & ASIDE_NAMES or (not marked and names & {"header", "masthead"} and not names & HEADLINES):
            return name not in ("html", "body", *MARKS) or found[1].lower() == "role"
    return False


def read_page(page: str) -> Iterator[Piece]:
    """A page as text and tags in order; scripts, styles, comments and broken ends are left out.

    Elements may be left open or closed in the wrong order, as browsers allow: an
    end tag closes everything opened since its start tag, and one without a start
    tag closes nothing. A tag that the page's end cuts off is dropped.
    """
    end = page.rfind(">") + 1
    open_: list[tuple[str, str, bool, bool]] = []  # name, element that text counts for, aside, marked
    names: Counter = Counter()
    inner, aside, marked = "", False, False

    def leave(place: int) -> tuple[str, bool, bool]:
        """Close an open element with all that is open inside it; returns what holds around it."""
        names.subtract(name for name, *_ in open_[place:])
        del open_[place:]
        return open_[-1][1:] if open_ else ("", False, False)

    at = 0
    while at < len(page):
        tag = MARKUP.search(page, at, end)
        text = page[at : tag.start()] if tag else re.split(r"<[A-Za-z/!?]", page[at:], maxsplit=1)[0]
        if text:
            yield Piece(inner, text, aside, marked)
        if not tag:
            return
        at = tag.end()
        if tag[2] is None:
            continue
        name, attributes = tag[2].lower(), tag[3]
        for quote in "\"'":  # a > inside a quoted value does not end the tag
            if attributes.count(quote) % 2 and re.search(rf"=\s*{quote}[^{quote}]*\Z", attributes):
                close = page.find(quote, at, at + 10_000)
                stop = page.find(">", close, end) if close >= 0 else -1
                at = stop + 1 if stop >= 0 else at
        if tag[1]:
            yield Piece(name, None, aside, marked)
            if names[name] > 0:
                inner, aside, marked = leave(next(i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name))
            continue
        if name in RAW:
            close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
            at = close.start() if close else len(page)
            continue
        if name in VOID:
            yield Piece(name, None, aside, marked)
            continue
        if name in ("p", "li", "tr", "td", "th", "dt", "dd") and open_ and open_[-1][0] == name:
            inner, aside, marked = leave(len(open_) - 1)
        marked = marked or name in MARKS or "role=main" in attributes.replace('"', "").lower()
        aside = aside or _is_aside(name, attributes, marked)
        inner = name if name == "a" or name not in INLINE else inner
        open_.append((name, inner, aside, marked))
        names[name] += 1
        yield Piece(name, None, aside, marked)


@dataclass
class PageModel:
    """Scores of a word by the element around it, and of tags by their name: log-odds of being in an article."""

    words: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)

    def score(self, piece: Piece) -> float:
        if piece.aside:
            return 0.0  # dropped in any case, and no sign that the article ends
        if piece.text is None:
            before = INLINE_BEFORE if piece.element in INLINE else TAGS_BEFORE
            return SURE_TAG if piece.marked else self.tags.get(piece.element, math.log(before[0] / before[1]))
        before = LINKED_BEFORE if piece.element == "a" else WORDS_BEFORE
        weight = SURE_WORD if piece.marked else self.words.get(piece.element, math.log(before[0] / before[1]))
        return weight * len(piece.text.split())

    def text_of(self, page: str | None) -> str:
        """The main text: blocks joined by line feeds, white space inside a block as one space."""
        pieces = list(read_page(page or ""))
        inside = sum(len(p.text) for p in pieces if p.text and p.marked and not p.aside)
        if inside and inside >= 0.2 * sum(len(p.text) for p in pieces if p.text and not p.aside):
            pieces = [p for p in pieces if p.marked]
        best, start, total, stretch = 0.0, 0, 0.0, (0, 0)
        for i, piece in enumerate(pieces):
            if total <= 0:
                start, total = i, 0.0
            total += self.score(piece)
            if total > best:
                best, stretch = total, (start, i + 1)
        first, last = stretch
        while 0 < first < last and not pieces[first - 1].ends_block:  # whole blocks only
            first -= 1
        while first < last < len(pieces) and not pieces[last].ends_block:
            last += 1
        blocks: list[list[str]] = [[]]
        for piece in pieces[first:last]:
            if piece.text is not None:
                blocks[-1].append("" if piece.aside else piece.text)
            elif piece.element == "br":
                blocks[-1].append(" ")
            elif piece.ends_block:
                blocks.append([])
        lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
        return "\n".join(line for line in lines if line)


def _count(pages: Iterable[str]) -> Counter:
    """Words and tags by element, inside and outside the articles that pages mark."""
    counts: Counter = Counter()
    for page in pages:
        pieces = list(read_page(page))
        if any(p.marked and p.text for p in pieces):
            for p in (p for p in pieces if not p.aside):
                counts[p.text is not None, p.element, p.marked] += 1 if p.text is None else len(p.text.split())
    return counts


def fit(pages: DataFrame, sample: int = 2000) -> PageModel:
    """Learn the weights from at most `sample` pages, chosen by a hash of page_id; those without a marked article teach nothing.

    Only counts per element reach the driver. Tags always score below zero. Where
    no page marks its article, the weights are those of words and links in general.
    """
    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts += _count(p or "" for p in batch.column(0).to_pylist())
        keys = list(zip(*counts, strict=True)) or [(), (), ()]
        kinds = (pa.bool_(), pa.string(), pa.bool_())
        columns = [pa.array(k, kind) for k, kind in zip(keys, kinds, strict=True)] + [pa.array(counts.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["is_word", "element", "inside", "n"])

    counted = pages.join(chosen, "page_id", "left_semi").select("html").mapInArrow(count, "is_word boolean, element string, inside boolean, n long")
    totals: dict[tuple[bool, str], list[float]] = {}
    # Names that pages make up are endless; those seen most are all that matter.
    seen = counted.groupBy("is_word", "element").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum(F.when(~F.col("inside"), F.col("n")).otherwise(0)).alias("outside"),
    )
    for r in seen.orderBy(F.desc(F.col("inside") + F.col("outside")), "element").limit(500).collect():
        totals[r["is_word"], r["element"]] = [r["inside"], r["outside"]]
    model = PageModel()
    for (is_word, element), (inside, outside) in totals.items():
        before = (LINKED_BEFORE if element == "a" else WORDS_BEFORE) if is_word else INLINE_BEFORE if element in INLINE else TAGS_BEFORE
        odds = math.log((inside + before[0]) / (outside + before[1]))
        if is_word:
            model.words[element] = max(-SURE_WORD, min(SURE_WORD, odds))
        else:
            model.tags[element] = max(-SURE_WORD, min(SURE_TAG, odds))
    return model


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Add `text`, the main text of each page's whole html, to the pages; a column of that name is replaced.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out, also where they stand inside the article. A null or
    empty page, and one without an article, gives an empty text. Rows with one
    page_id are read one by one, and an empty table gives an empty result.
    """
    model = model or fit(pages)

    def text_of(page: pa.Array) -> pa.Array:
        return pa.array((model.text_of(p.as_py()) for p in page), pa.string())

    return pages.withColumn("text", F.arrow_udf(text_of, "string")("html"))
