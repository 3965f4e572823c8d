"""Main text of web pages, found as the maximum-scoring run of words and tags.

Words score positive and tags negative; words in navigation, adverts, forms or comments score negative
too. One linear scan finds the contiguous region with the best sum. The weights of containers (an element
name, class, id or role) come from pages that mark their article: how often such a container holds
article words. Names that are usual for page furniture start with a negative weight, so that containers
that no labelled page shows are known as well; the labelled pages override them. Names on elements that hold
the article, or most of the words, say nothing about it (``<body class="has-sidebar">``) and don't count.

Furniture inside the article is left out of its text, but doesn't end it: passing it costs nothing.

Within the region, white space inside a block becomes one space and blocks are joined by a line feed.
Null and empty pages, and pages without any scoring text, give an empty text. Nothing is cut off, and
unclosed or stray tags are tolerated.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements and name parts that are usual for what surrounds an article.
FURNITURE_TAGS = frozenset("head nav footer aside form menu dialog button label".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising adbox adsense banner breadcrumb breadcrumbs comment comments commentlist consent "
    "cookie cookies copyright disclaimer disqus footer form header login masthead menu modal nav navbar navigation newsletter "
    "notice notification pagination pager popup promo promotion related reply replies respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription teaser toolbar warning widget alert complementary contentinfo".split()
)
#: The heading of an article, whatever "header" means elsewhere.
OWN_HEADER = re.compile(r"\b(entry|post|article|story)[-_]*header\b", re.I)
#: Furniture names that are also things to write about, as in "search-engines", and words that make a layout name of them.
TOPICS = frozenset(("." + x for x in "search share sharing social navigation cookie cookies notice warning form copyright advertising alert".split()))
LAYOUT = frozenset(
    "area bar block body box btn button buttons container content footer group header icon icons inner input item items links list main "
    "message outer panel post posts results row section site text title top wrap wrapper".split()
)
LISTED = frozenset((*FURNITURE_TAGS, "header", "hidden", *("." + x for x in FURNITURE_NAMES)))
#: Names that count even on an element with most of the words. Forms may span a whole page.
CERTAIN = FURNITURE_TAGS - {"form"} | {"hidden"}
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
ARTICLE = "article"
TAG_COST, FURNITURE = -0.1, -2.0


class Element:
    """An element with its own names, and in ``around`` also those of the elements it stands in.

    ``words`` and ``prose`` count all its words and those outside links. ``place`` is 1 in the marked article, 2 in
    other elements with the same mark and 0 elsewhere. ``telling`` are the names that count for its text.
    """

    __slots__ = ("around", "attributes", "linked", "names", "parent", "place", "prose", "score", "tag", "telling", "words")

    def __init__(self, parent: Element | None, tag: str, names: tuple[str, ...] = (), attributes: str = ""):
        self.parent, self.tag, self.names, self.attributes = parent, tag, names, attributes
        self.around = parent.around + names if parent else names
        self.linked = tag in ("a", "button") or parent is not None and parent.linked
        self.words = self.prose = self.place = 0
        self.score, self.telling = 1.0, frozenset()


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """What identifies an element: its tag if that has a meaning, and parts of its class, id and role."""
    found = [tag] if tag in FURNITURE_TAGS or tag in ("header", "main", ARTICLE) else []
    if attributes:
        attributes, headings = OWN_HEADER.subn(r"\1", attributes)
        if headings and tag == "header":
            found = []
        for name, *values in ATTRIBUTE.findall(attributes):
            value = "".join(values)
            if name.lower() == "itemprop":
                found += ["main"] * (value.lower() == "articlebody")
            else:
                found += ["." + x.lower() for x in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value)]
        if HIDDEN.search(attributes):
            found.append("hidden")
    return tuple(found)


def _topics(attributes: str) -> set[str]:
    """Names that stand for a topic, as they are joined with a word that no layout uses."""
    found = set()
    for _, *values in ATTRIBUTE.findall(attributes):
        for token in "".join(values).split():
            parts = [x.lower() for x in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", token)]
            if any(x not in LAYOUT and "." + x not in LISTED for x in parts):
                found |= TOPICS.intersection("." + x for x in parts)
    return found


def page_events(html: str | None) -> Iterator[tuple[str | None, str, Element]]:
    """Text runs ``(text, "", element)`` and tags ``(None, tag, element)`` in page order."""
    open_tags: list[str] = []
    element = root = Element(None, "")
    at, html = 0, html or ""
    for m in TAG.finditer(html):
        if m.start() > at:
            yield html[at : m.start()], "", element
        at = m.end()
        tag = m[3] and m[3].lower()
        if not tag:
            continue
        if m[2]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i] == tag), None)
            if depth is not None:
                yield None, tag, element
                for _ in open_tags[depth:]:
                    element = element.parent
                del open_tags[depth:]
                continue
        elif tag not in VOID and not (m[4] or "").endswith("/"):
            if tag == "body":
                open_tags, element = [], root
            open_tags.append(tag)
            names = _names(tag, m[4])
            if tag == "header" and (ARTICLE in element.around or "main" in element.around):
                names = names[1:]  # the heading of the article, not of the page
            element = Element(element, tag, names, m[4])
        yield None, tag, element
    if at < len(html):
        yield html[at:], "", element


def _survey(events: list) -> tuple[dict[Element, int], Element | None, set[Element]]:
    """The elements with their first event, the marked article if there is one, and the elements that hold it.

    Of several marked elements the longest is the article; each kind of furniture around one halves its length.
    """
    elements: dict[Element, int] = {}
    for i, (text, _, element) in enumerate(events):
        elements.setdefault(element, i)
        if text:
            n = len(text.split())
            element.words += n
            element.prose += 0 if element.linked else n
    for e in reversed(elements):
        if e.parent:
            e.parent.words += e.words
            e.parent.prose += e.prose
    article, mark = None, ""
    for mark in (ARTICLE, "main"):
        if marked := [e for e in elements if mark in e.names]:
            article = max(marked, key=lambda e: e.prose / 2 ** len(LISTED.intersection(e.parent.around)))
            break
    holders, e = set(), article
    while e:
        holders.add(e)
        e = e.parent
    whole = article or next(iter(elements), None)
    while not article and whole and whole.parent:
        whole = whole.parent
    for e in elements:
        if not e.parent:
            continue
        e.place = e.parent.place
        if article and mark in e.names:
            e.place = 1 if e is article or mark != ARTICLE else 2
        names = e.names
        if e in holders or e.tag in ("html", "body"):
            names = ()
        elif names and e.place == (article is not None) and 2 * e.prose > whole.prose:
            names = CERTAIN.intersection(names)
        elif article and mark in names:
            names = set(names).difference(article.names)
        if e.prose >= 20 and 3 * e.prose > 2 * e.words and not TOPICS.isdisjoint(names):
            names = set(names) - _topics(e.attributes)
        e.telling = e.parent.telling.union(names) if names else e.parent.telling
    return elements, article, holders


def container_counts(htmls: list[str | None]) -> dict[str, list[int]]:
    """By container: words inside and outside the article, over pages with a marked article.

    The third number has the words inside that speak for an article: those outside links, in elements with at
    least a tenth of it. Share buttons and sign-up lines stand in articles too.
    """
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for html in htmls:
        elements, article, holders = _survey(list(page_events(html)))
        for e in elements if article else ():
            if e.words and e.place < 2 and e not in holders and e.tag not in ("html", "body"):
                for name in {*e.names}:
                    counts[name][1 - e.place] += e.words
                    counts[name][2] += e.prose if e.place and 10 * e.prose >= article.prose else 0
    return counts


def container_weights(counts: dict[str, list[int]]) -> dict[str, float]:
    """Negative for containers that hold words from outside the article; usual furniture starts low."""
    weights = dict.fromkeys(LISTED, FURNITURE)
    for name, (inside, outside, prose) in counts.items():
        if name in (ARTICLE, "main", "head", "hidden"):
            continue
        if outside > 20 * (inside + 1):
            weights[name] = FURNITURE
        elif prose > max(outside, inside / 2):
            weights.pop(name, None)
    return weights


def _interruptions(events: list, elements: dict[Element, int]) -> set[Element]:
    """Furniture between two pieces of content of one element, if one of them is a heading, paragraph or plain text."""
    spans: dict[Element, list[float]] = {}

    def widen(e: Element, span: list[float]) -> None:
        old = spans.setdefault(e, [float("inf"), -1, float("inf"), -1])
        old[:] = min(old[0], span[0]), max(old[1], span[1]), min(old[2], span[2]), max(old[3], span[3])

    for i, (text, _, e) in enumerate(events):
        if text and e.score > 0 and not text.isspace():
            widen(e, [i, i, float("inf"), -1] if e.linked else [i, i, i, i])
    for e in reversed(elements):
        if e.parent and e in spans:
            own = e.tag in PROSE or e.tag not in BLOCKS
            widen(e.parent, spans[e] if own else [*spans[e][:2], float("inf"), -1])
    found = set()
    for e, at in elements.items():
        if e.parent in found:
            found.add(e)
        elif e.score < 0 and e.parent in spans:
            first, last, own_first, own_last = spans[e.parent]
            if first < at < last and (own_first < at or own_last > at):
                found.add(e)
    return found


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The best contiguous region of a page as text, one line for each block."""
    events = list(page_events(html))
    elements, article, _ = _survey(events)
    for e in elements:
        lowest = min((weights.get(name, 0) for name in e.telling), default=0)
        e.score = lowest if lowest < 0 else FURNITURE if article and not e.place else 1.0
    free = {e for e in elements if e.place} if article else _interruptions(events, elements)

    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, (text, _, e) in enumerate(events):
        if text is not None and e.score > 0:
            value = max(len(text.split()), (not text.isspace()) * len(text) / 20)
        elif e in free:
            value = 0.0
        elif text is None:
            value = TAG_COST + min(e.score, 0) / 10
        else:
            value = e.score * (not text.isspace()) / 10
        if total <= 0:
            total, start = 0.0, i
        total += value
        if total > best:
            best, span = total, (start, i + 1)
    return _lines(x for x in events[slice(*span)] if x[0] is None or x[2].score > 0)


def page_text(html: str | None) -> str:
    """All visible text of a page, one line for each block."""
    return _lines(e for e in page_events(html) if "head" not in e[2].around)


def _lines(events: Iterator) -> str:
    lines, block = [], []
    for text, tag, _ in events:
        if text is not None:
            block.append(text)
        elif tag == "br":
            block.append(" ")
        elif tag in BLOCKS:
            lines.append("".join(block))
            block = []
    lines.append("".join(block))
    return "\n".join(filter(None, (" ".join(unescape(x).split()) for x in lines)))


def learn_weights(pages: DataFrame, sample_rows: int = 2_000) -> dict[str, float]:
    """Container weights from at most ``sample_rows`` different pages with a marked article, those with the smallest hashes.

    The hashes are chosen first, so only the pages of the sample are moved.
    """
    ship_package(pages.sparkSession)
    marked = pages.where(F.lower("html").rlike(r"<(article|main)\b|articlebody")).select("html", F.xxhash64("html").alias("hash"))
    last = marked.select("hash").distinct().orderBy("hash").limit(sample_rows).agg(F.max("hash")).first()[0]
    if last is None:
        return container_weights({})
    sample = marked.where(F.col("hash") <= last).groupBy("hash").agg(F.min("html").alias("html")).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = container_counts(batch.column(0).to_pylist())
            numbers = zip(*counts.values(), strict=True) if counts else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([*counts], pa.string()), *(pa.array(x, pa.int64()) for x in numbers)],
                names=["name", "inside", "outside", "prose"],
            )

    rows = (
        sample.mapInArrow(count, "name string, inside long, outside long, prose long")
        .groupBy("name").agg(*(F.sum(c).alias(c) for c in ("inside", "outside", "prose"))).collect()
    )
    return container_weights({r.name: [r.inside, r.outside, r.prose] for r in rows})


def extract_main_text(pages: DataFrame, weights: dict[str, float], html: str = "html") -> DataFrame:
    """Replaces the column ``html`` by ``text``, the main text of the page."""
    ship_package(pages.sparkSession)
    others = [c for c in pages.columns if c not in (html, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py(), weights) for x in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), texts], names=[*others, "text"])

    pages = pages.select(*others, html)
    return pages.mapInArrow(extract, pages.select(*others, F.col(html).cast("string").alias("text")).schema)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
