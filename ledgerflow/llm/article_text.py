"""Main text of web pages: differencing against the page with the nearest address, checked by the page's markup.

A page is cut into text blocks. Elements that are boilerplate by name or class (menus, forms, adverts,
comments) are left out. Pages are then sorted by host and path, and the blocks of adjacent pages of a host
are aligned by their longest common subsequence. Blocks that both share are taken for the site's template,
since an article belongs to one address and a template to many. Where a page marks its article, that mark
corrects the guess: passages of an article stay although a neighbour copied them, and the blocks around it go.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.hashing import word_hashes
from ledgerflow.llm.storage import saved

#: Elements whose content is never article text.
SKIPPED_TAGS = frozenset("""head script style noscript template iframe object svg canvas nav header footer aside form
    button select textarea dialog menu""".split())
#: Class, id and role words that mark boilerplate.
SKIPPED_NAMES = frozenset("""ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent
    notice notices popup modal newsletter subscribe signup sidebar menu nav navbar navigation breadcrumb breadcrumbs
    footer masthead comment comments respond disqus related share sharing social toolbar complementary
    contentinfo""".split())
#: Elements inside which a line of text goes on.
INLINE_TAGS = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that may lack an end tag: the start tags that end them, and the elements inside which those do not.
OPEN_ENDED = {
    "p": (frozenset("""address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
        h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section table tbody td tfoot th thead tr ul""".split()), frozenset()),
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), frozenset(["dl"]))),
    **dict.fromkeys(("td", "th"), (frozenset("td th tr tbody tfoot".split()), frozenset(["table"]))),
    "tr": (frozenset("tr tbody tfoot".split()), frozenset(["table"])),
}
#: Elements that a page's head may hold; any other start tag ends it.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
#: Names of reader comments, which are often marked as articles too.
COMMENT_NAMES = frozenset("comment comments respond disqus".split())
ARTICLE, MAIN = frozenset(["article", "main"]), frozenset(["main"])

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^'">]|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*+>|[^<]++|<""", re.S | re.I | re.X)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` (its article blocks joined by one space) and ``n_shared``.

    ``n_shared`` counts the blocks of the page, or of its marked article, that its neighbour on the host holds too.
    Character references are decoded and white space in a block becomes one space. A null or empty page,
    or one of boilerplate only, has an empty text. A page without a marked article whose blocks all occur
    in its neighbour is a copy, not a template, and keeps them; without a neighbour on its host nothing is
    deleted. Rows that repeat a page come back as often as they came; other columns are ignored.
    """
    source = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    # Pages are read twice, for the hashes and for the text: that is cheaper than to keep all text in between.
    blocks = source.withColumn("digest", F.xxhash64("page_id", "url", "html")).mapInArrow(_split_pages, _BLOCKS)
    texts, shared = blocks.select("page_id", "url", "digest", "blocks"), _shared_blocks(blocks)
    found = texts.join(shared, (texts["digest"] == shared["digest"]) & texts["page_id"].eqNullSafe(shared["page_id"]), "left")
    own = F.filter("blocks", lambda _, i: ~F.array_contains("template", i))
    return found.select(texts["page_id"], "url", F.array_join(F.when(F.size("template") > 0, own).otherwise(F.col("blocks")), " ").alias("text"),
                        F.coalesce("n_shared", F.lit(0)).cast("long").alias("n_shared"))


_BLOCKS = "page_id long, url string, digest long, marked boolean, blocks array<string>, in_article array<boolean>, hashes array<long>"


def _split_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every page the blocks that may be its text, and the hashes of all its blocks."""
    for batch in batches:
        marks, blocks, in_article, hashes = [], [], [], []
        for page in batch.column("html"):
            marked, lines = read_page(page.as_py() or "")
            marks.append(marked)
            blocks.append([text for text, inside in lines if inside or not marked])
            in_article.append([inside for _, inside in lines])
            hashes.append(word_hashes([text.encode() for text, _ in lines]).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("page_id", "url", "digest")), pa.array(marks, pa.bool_()), pa.array(blocks, pa.list_(pa.string())),
             pa.array(in_article, pa.list_(pa.bool_())), pa.array(hashes, pa.list_(pa.int64()))],
            names=["page_id", "url", "digest", "marked", "blocks", "in_article", "hashes"])


def page_blocks(page: str) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the blocks of the article or else of the whole page."""
    marked, lines = read_page(page)
    return marked, [text for text, in_article in lines if in_article or not marked]


def read_page(page: str) -> tuple[bool, list[tuple[str, bool]]]:
    """Whether the page marks its article, and all blocks in page order, each with whether it is in the article."""
    blocks: list[tuple[str, bool]] = []
    line: list[str] = []
    articles, marked, seen_article, place = 0, False, False, 0
    holding: dict[frozenset, set[int]] = {ARTICLE: set(), MAIN: set(), frozenset(): set()}

    def end_block() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            blocks.append((text, articles > 0))

    tokens = list(_TOKEN.finditer(page))
    while place < len(tokens):
        token = tokens[place]
        place += 1
        closing, tag = token[2], token[3]
        if tag is None:
            if token[1] is None and not token[0].startswith(("<!", "<?")):
                line.append(html.unescape(token[0]))
            continue
        tag = tag.lower()
        if tag not in INLINE_TAGS:
            end_block()
        if not closing and tag not in VOID_TAGS and tag not in ("html", "body"):
            names = _boilerplate_names(token[4], articles > 0)
            if tag in SKIPPED_TAGS or names:
                # A boilerplate name does not count on an element that is or holds the article.
                kept_for = frozenset() if tag in SKIPPED_TAGS else MAIN if seen_article and names & COMMENT_NAMES else ARTICLE
                if tag not in kept_for and place not in holding[kept_for]:
                    end = _element_end(tokens, place, tag, kept_for, holding[kept_for])
                    if end is not None:
                        place = end
                        continue
        if tag in ("article", "main"):
            articles = max(0, articles + (-1 if closing else 1))
            marked = True
            seen_article |= tag == "article"
    end_block()
    return marked, blocks


def _element_end(tokens: list[re.Match], place: int, tag: str, kept_for: frozenset, holding: set[int]) -> int | None:
    """Where reading goes on after the element whose start tag is before ``place``; None if it holds one of ``kept_for``.

    In that case all elements that are open there hold it too. They are added to ``holding``, so that each token
    is read once, however deep elements are nested.
    """
    ended_by, unless_in = OPEN_ENDED.get(tag, (frozenset(), frozenset()))
    inner: list[tuple[str, int]] = []
    open_tags: Counter = Counter()
    for i in range(place, len(tokens)):
        if tokens[i][3] is None:
            continue
        closing, other = tokens[i][2], tokens[i][3].lower()
        if not closing:
            if other in ended_by and not any(open_tags[name] for name in unless_in) or tag == "head" and not inner and other not in HEAD_TAGS:
                return i
            if other in kept_for:
                holding.update(start for _, start in inner)
                return None
            if other == tag or other not in INLINE_TAGS and other not in VOID_TAGS and other != "p":
                inner.append((other, i + 1))
                open_tags[other] += 1
        elif open_tags[other]:
            name = None
            while name != other:
                name, _ = inner.pop()
                open_tags[name] -= 1
        elif other == tag:
            return i + 1
        elif ended_by and other not in INLINE_TAGS and other != "p":
            return i
    return len(tokens)


def _boilerplate_names(attributes: str, in_article: bool) -> set[str]:
    """Boilerplate words of the class, id and role; ``no-sidebar`` or ``with-sidebar`` tells of the layout around a text.

    Inside an article ids are often made from headings (``related-work``), so only whole names of class and role count.
    """
    if "=" not in attributes:
        return set()
    found = ((kind.lower(), name) for kind, value in _NAMED.findall(attributes) for name in value.lower().strip("\"'").split())
    if in_article:
        return {name for kind, name in found if kind != "id"} & SKIPPED_NAMES
    return {word for _, name in found if not re.match(r"(?:no|with|without|has)[-_]", name) for word in re.split(r"[^a-z0-9]+", name)} & SKIPPED_NAMES


def _shared_blocks(pages: DataFrame) -> DataFrame:
    """Align each page with its neighbour in the order of host and path, by the hashes of their blocks.

    Returns, for pages that share any, ``n_shared`` and the places of the blocks to delete (``template``). Pages that
    mark their article and pages that do not come from different templates, so each kind has its own neighbours.
    Rows that repeat a page are one page here.
    Pages are dealt out by ranges of that order, so a host of any size is spread over many tasks. Each range also
    sees the last page of the range before it, so that no pair is lost between ranges.
    """
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://", "")
    keyed = pages.withColumn("host", F.lower(F.regexp_extract(address, r"^[^/?#]*", 0))).withColumn(
        "path", F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1))
    order = ["host", "marked", "path", "page_id", "digest"]
    columns = [*order, "in_article", "hashes"]
    ranged = saved(keyed.select(*columns).dropDuplicates(["page_id", "digest"]).repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), "page-ranges")
    last = ranged.groupBy("slice").agg(F.max(F.struct(*columns)).alias("page"))
    context = last.withColumn("slice", F.lead("slice").over(Window.orderBy("slice"))).where("slice is not null")
    rows = ranged.withColumn("context", F.lit(False)).unionByName(context.select("page.*", "slice", F.lit(True).alias("context")))
    return rows.repartition("slice").sortWithinPartitions("slice", *order).mapInArrow(_difference, _SHARED)


_SHARED = "page_id long, digest long, n_shared int, template array<int>"


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def answer(page: dict, other: dict) -> Iterator[pa.RecordBatch]:
        shared = shared_places(page["hashes"], other["hashes"])
        if page["marked"]:  # The mark tells what is template: passages that a neighbour copied stay.
            shared, template = [i for i in shared if page["in_article"][i]], []
        else:
            template = shared if len(shared) < len(page["hashes"]) else []
        if shared:
            yield pa.RecordBatch.from_pylist(
                [{"page_id": page["page_id"], "digest": page["digest"], "n_shared": len(shared), "template": template}], schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("digest", pa.int64()), ("n_shared", pa.int32()), ("template", pa.list_(pa.int32()))])
    before = first = None  # first: a host's first page, which waits for the second
    for page in rows():
        if before is not None and any(before[name] != page[name] for name in ("slice", "host", "marked")):
            before = first = None
        if first is not None:
            yield from answer(first, page)
            first = None
        if not page["context"]:
            if before is None:
                first = page
            else:
                yield from answer(page, before)
        before = page


def shared_places(blocks: list, other: list) -> list[int]:
    """The places in ``blocks`` of its longest common subsequence with ``other``.

    The n-th copy of a repeated block can match the n-th copy only, which turns the search into that of the
    longest rising run of positions.
    """
    def numbered(lines: list) -> Iterator[tuple]:
        seen: Counter = Counter()
        for line in lines:
            seen[line] += 1
            yield line, seen[line]

    places = {key: i for i, key in enumerate(numbered(other))}
    matches = [(i, places[key]) for i, key in enumerate(numbered(blocks)) if key in places]
    ends: list[int] = []
    tops: list[int] = []
    previous: list[int] = []
    for k, (_, place) in enumerate(matches):
        length = bisect_left(ends, place)
        previous.append(tops[length - 1] if length else -1)
        ends[length:length + 1] = [place]
        tops[length:length + 1] = [k]
    shared, k = [], tops[-1] if tops else -1
    while k >= 0:
        shared.append(matches[k][0])
        k = previous[k]
    return shared[::-1]


def unshared(blocks: list[str], other: list[str]) -> list[str]:
    """``blocks`` without their longest common subsequence with ``other``."""
    shared = set(shared_places(blocks, other))
    return [line for i, line in enumerate(blocks) if i not in shared]
