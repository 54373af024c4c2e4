"""Main text of web pages, by the layout that the pages of each host agree on.

Every page scores its containers by the prose they hold. A container's path is its chain of tags and
classes, with digits generalised, so that the pages of one template share it. Spark adds the scores
of each path per host, and the path with the highest sum is where all pages of that host are read.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

#: A comment, a tag or a declaration. A quote matters only after an equals sign; a tag with an open quote ends at the next ``>``.
#: Nothing is matched twice, and each tag ends at some ``>``, so that broken markup takes no longer than any other.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+(?=>)|[^>]*+)>|<[!?][^>]*+>""", re.S
)
_CUT_OFF = re.compile("<[a-zA-Z/!?]")
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup; it runs to their own end tag.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
#: Elements that hold no part of an article.
DROPPED = RAW | frozenset("head button select svg canvas object audio video".split())
#: Elements that surround an article, and hold a part of it only if it is in there as a whole.
SURROUNDING = frozenset("nav footer aside dialog menu".split())
#: Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that may be the container of an article.
CONTAINERS = frozenset("article main section div td body".split())
#: Containers that are nested deeper in others have no path of their own.
DEEPEST = 50
#: Elements with text of the article; they are left out only if a whole class, id or role is one of the words below.
TEXTUAL = frozenset("p blockquote pre h1 h2 h3 h4 h5 h6 table ul ol li dl figure".split())
#: Path of the page itself, which holds the text of pages without any other container.
ROOT = "/"
#: Start tags that end an open element of the given kinds.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Words in a class, id or role that mark what surrounds an article.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer disqus footer"
    " menu nav navbar navigation newsletter notice notices popup promo promoted related respond search share sharing sidebar social"
    " sponsor sponsored subscribe toolbar widget".split()
)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_boilerplate(tag: str, attributes: str) -> bool:
    if tag == "form" or (attributes and _HIDDEN.search(attributes)):
        return True
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    return _has_boilerplate_name(attributes, tag in TEXTUAL)


def _has_boilerplate_name(attributes: str, whole: bool = False) -> bool:
    names = " ".join(a or b or c for a, b, c in _CLASS.findall(attributes))
    if whole:
        return any(name.lower() in BOILERPLATE for name in names.split())
    return any(w.lower() in BOILERPLATE for w in _WORDS.findall(names))


def _step(tag: str, attributes: str) -> str:
    """One step of a path: the tag with its first class, runs of digits as one 0."""
    match = re.search(r"""\bclass\s*=\s*["']?\s*([^\s"'>]+)""", attributes, re.I) if attributes else None
    return f"{tag}.{re.sub(r'[0-9]+', '0', match[1])}" if match else tag


@dataclass
class _Suspect:
    """An element that looks like boilerplate, or the page itself, with the unlinked prose of which it is the innermost one."""

    above: int
    surrounding: bool = False
    own: int = 0
    spared: bool = False


def _spare(suspects: list[_Suspect]) -> None:
    """Mark the suspects that hold the article: what is spared in them, or most of the page's prose and more than is around them."""
    inside = [s.own for s in suspects]
    for i in range(len(suspects) - 1, 0, -1):
        if not suspects[i].surrounding:
            inside[suspects[i].above] += inside[i]
    for i in range(len(suspects) - 1, 0, -1):
        suspect, above = suspects[i], suspects[suspects[i].above]
        suspect.spared |= not suspect.surrounding and 2 * inside[i] > inside[0] and suspect.own > above.own
        above.spared |= suspect.spared
    suspects[0].spared = True


#: A text, the paths of the containers around it, its characters in links, and whether it is a main heading.
Block = tuple[str, tuple[str, ...], int, bool]


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order.

    The page itself is the outermost container, ``ROOT``. Blocks in surrounding matter are left out. An
    element that looks like it but holds the article, as a wrapper or a form around the whole page
    does, loses only the boilerplate inside it.
    """
    out: list[Block] = []
    suspects = [_Suspect(0)]
    within: list[int] = [0]  # the innermost suspect, of the page and each open element
    owners: list[int] = []  # of each block
    found_articles: list[list[int]] = []  # innermost suspect and prose of each outermost article
    open_tags: list[str] = []
    steps: list[str] = []
    paths: list[str] = [ROOT]  # of the open containers
    contained: list[bool] = []  # whether each open element has a path
    text: list[str] = []
    dropped = links = linked = articles = at = 0

    def close_block() -> None:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            out.append((words, tuple(paths), linked, "h1" in open_tags[-3:]))
            owners.append(within[-1])
            prose = max(0, len(words) - 2 * linked)
            suspects[within[-1]].own += prose
            if articles and found_articles and found_articles[-1][0] == within[-1]:
                found_articles[-1][1] += prose
        text.clear()
        linked = 0

    def close_element() -> None:
        nonlocal dropped, links, articles
        tag = open_tags[-1]
        if tag not in INLINE:
            close_block() if not dropped else None
        open_tags.pop()
        dropped -= bool(dropped) and len(open_tags) < dropped_at
        links -= tag == "a"
        articles -= tag in ("article", "main")
        steps.pop()
        paths.pop() if contained.pop() else None
        within.pop()

    dropped_at = 0
    closed = page.rfind(">") + 1  # no tag ends later; one that begins there is cut off with the page
    cut = _CUT_OFF.search(page, closed)
    page = page[: cut.start()] if cut else page
    while at < len(page):
        match = _TOKEN.search(page, at, closed)
        end = match.start() if match else len(page)
        if end > at and not dropped:
            text.append(page[at:end])
            linked += (end - at) * (links > 0)
        if not match:
            break
        at = len(page) if match[0].startswith("<!--") and not match[0].endswith("-->") else match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if closing:
            if tag in open_tags:
                while open_tags[-1] != tag:
                    close_element()
                close_element()
            elif tag == "p" and not dropped:
                close_block()
            continue
        if tag == "br" and not dropped:
            text.append(" ")
        if tag in VOID:
            if tag == "hr" and not dropped:
                close_block()
            continue
        if tag not in INLINE:
            if not dropped:
                close_block()
            while open_tags and (open_tags[-1] in INLINE or open_tags[-1] == "p") and ("p" in open_tags or open_tags[-1] in INLINE):
                close_element()  # a block ends the paragraph before it, and what is left open there
            if open_tags and open_tags[-1] in ENDS.get(tag, ()):
                close_element()
        inner = within[-1]
        if not dropped:
            surrounding = tag in SURROUNDING or (tag == "header" and not articles)
            if tag in DROPPED or (tag in INLINE and _is_boilerplate(tag, attributes)):
                dropped, dropped_at = 1, len(open_tags) + 1
            elif surrounding or _is_boilerplate(tag, attributes):
                suspects.append(_Suspect(inner, surrounding or suspects[inner].surrounding))
                inner = len(suspects) - 1
            elif tag in ("article", "main") and not articles and not _has_boilerplate_name(attributes):
                found_articles.append([inner, 0])
        within.append(inner)
        open_tags.append(tag)
        steps.append(_step(tag, attributes))
        contained.append(tag in CONTAINERS and not dropped and len(paths) <= DEEPEST and len(steps) <= 4 * DEEPEST)
        if contained[-1]:
            paths.append("/".join(steps))
        links += tag == "a"
        articles += tag in ("article", "main")
        if tag in RAW:
            after = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = after.end() if after else len(page)
            close_element()
    while open_tags:
        close_element()
    if not dropped:
        close_block()
    if found_articles:
        longest, prose = max(found_articles, key=lambda a: a[1])
        suspects[longest].spared |= prose > (suspects[0].own if suspects[longest].surrounding else 0)
    _spare(suspects)
    return [block for block, owner in zip(out, owners) if suspects[owner].spared]


def container_scores(found: list[Block]) -> dict[str, float]:
    """How much prose each container holds: its unlinked characters, discounted with every level in between.

    An article or main element counts half again as much, and so that the title isn't lost beside the box
    with the text, a container with a main heading a third more.
    """
    scores: dict[str, float] = {}
    for text, paths, linked, _ in found:
        for above, path in enumerate(reversed(paths)):
            named = path.rpartition("/")[2].startswith(("article", "main"))
            scores[path] = scores.get(path, 0.0) + max(0, len(text) - 2 * linked) * 0.8**above * (1.5 if named else 1.0)
    for path in {path for _, paths, _, title in found if title for path in paths}:
        scores[path] *= 1.35
    return scores


def host_paths(pages: DataFrame) -> DataFrame:
    """The container path that the pages of each host agree on: ``host``, ``path``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = {}
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                for path, score in container_scores(blocks(page)).items():
                    votes[host, path] = votes.get((host, path), 0.0) + score
            hosts, paths = zip(*votes) if votes else ((), ())
            yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(votes.values(), pa.float64())], ["host", "path", "score"])

    votes = pages.select("host", "html").mapInArrow(score, "host string, path string, score double")
    sums = votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
    return sums.groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path"))


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page, one block of text per line.

    Columns: ``page_id``, ``url``, ``text`` and ``n_chars``, one row for each row of ``pages``. A page
    that lacks its host's container is read at its own best one. Null or empty html gives an empty
    text; pages with a null url or one without a host vote together. An article keeps its own header,
    while that of the site goes.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    read = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    agreed = stored(host_paths(read), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist()):
                found = blocks(page)
                if not any(path in paths for _, paths, *_ in found):
                    scores = container_scores(found)
                    path = max(scores, key=lambda p: (scores[p], p), default=None)
                texts.append("\n".join(text for text, paths, *_ in found if path in paths))
            lengths = pa.array(map(len, texts), pa.int64())
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])

    id_type = read.schema["page_id"].dataType.simpleString()
    return read.join(agreed, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, f"page_id {id_type}, url string, text string, n_chars long"
    )
