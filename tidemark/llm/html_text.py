"""Main text of web pages, found by consensus among the pages of a host.

On every page the container that holds most of the running text votes with its generalised path, such as
``/div.content/article``.  Spark counts the votes per host.  Each page is then read again from the
container on its host's winning path, so that a page with little text or much clutter follows the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.url_filter import split_url
from tidemark.operators.history import reliable_checkpoint

#: Tasks that share the pages of one host where the hosts are too many to be sent to every task.
PARTS_PER_HOST = 64

_NAME = re.compile(r"<(/?)([a-z][a-z0-9-]*)", re.I)
#: The rest of a tag.  Quotes only count after an equals sign, as in title="a > b", not in title=it's.
_REST = re.compile(r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+>")
_CLASS = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements whose content is no text of the page.  Of those in the second set a missing end tag hides nothing.
SCRIPTS = frozenset("script style textarea title".split())
EMBEDDED = frozenset("template noscript iframe svg".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("main article section div td center".split())
BLOCKS = CONTAINERS | frozenset(
    "html body p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table tr th tbody thead tfoot figure figcaption address hr details summary caption".split()
)
#: Elements and class words of everything around the article.
CLUTTER_TAGS = frozenset("nav header footer aside form button select menu dialog label head object".split())
CLUTTER_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor promo banner nav navigation navbar menu breadcrumb breadcrumbs header footer masthead "
    "sidebar aside related recommended share sharing social notice notices cookie cookies consent popup modal newsletter subscribe signup login "
    "comment comments reply replies disqus pagination pager toolbar widget search form complementary contentinfo hidden".split()
)
#: Words that only say where or how the others stand: ``page-footer`` is clutter, ``share-price`` is not.
_LAYOUT_WORDS = frozenset(
    "site page main global top bottom left right upper lower inner outer first last wrapper wrap container holder region area section block box panel bar row col column "
    "grid unit slot group list items item link links button buttons btn icon icons count label title small large mobile desktop primary secondary sticky fixed "
    "overlay inline body content form field input text post posts article entry story blog news".split()
)
_ARTICLE_WORDS = frozenset("post article entry story".split())
#: Elements within a line of text: one of them never ends a paragraph.
INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
#: Their class says nothing about clutter.
_ROOTS = frozenset(("html", "body", "main"))
#: Class words that begin with one of these name texts beside the article, which may be longer than it and
#: have articles of their own; unless the word only says whether the page has them.
_OTHER_TEXTS = frozenset("comment comments reply replies disqus related recommended".split())
_STATES = frozenset("open closed enabled disabled on off".split())


@dataclass
class Container:
    path: str
    parent: int
    tag: str = ""
    #: 1 if a class word suggests clutter, 2 if it names other texts.
    doubt: int = 0


def tags(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Every tag from left to right: its start, the end of it and of what it hides, its name, whether it closes, its attributes.

    Comments and declarations have no name.  The scan never goes back, so broken markup takes no longer than other text.
    """
    at, last, quotes, missing = 0, html.rfind(">"), True, set()
    while (start := html.find("<", at)) >= 0:
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            yield start, at, "", False, ""
            continue
        if start > last:
            return
        name = _NAME.match(html, start)
        if not name:
            if html[start + 1] not in "!?/":
                at = start + 1  # a plain less-than sign
                continue
            at = html.index(">", start) + 1
            yield start, at, "", False, ""
            continue
        rest = _REST.match(html, name.end()) if quotes else None
        if not rest:
            quotes = False  # one is open to the end of the page, so from here on none counts
        at = rest.end() if rest else html.index(">", start) + 1
        tag, closes, attributes = name[2].lower(), bool(name[1]), html[name.end() : at - 1]
        if not closes and (tag in SCRIPTS or tag in EMBEDDED and not (tag == "svg" and attributes.endswith("/"))) and tag not in missing:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
            if end:
                at = html.find(">", end.start()) + 1 or len(html)
            elif tag in SCRIPTS:
                at = len(html)
            else:
                missing.add(tag)
            tag = ""
        yield start, at, tag, closes, attributes


def read_page(html: str) -> tuple[list[Container], list[tuple[int, str, int]]]:
    """The containers of a page and its text blocks outside clutter: (container, text, characters within links)."""
    containers = [Container("", -1)]
    blocks: list[tuple[int, str, int]] = []
    # Open elements: tag, container inside it, whether it is clutter by its tag.
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    linked, in_link, position = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append((stack[-1][1], text, linked))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][2]:
            pieces.append(text)
            linked += len(text) if in_link else 0

    def push(tag: str, inside: int, clutter: bool) -> None:
        stack.append((tag, inside, clutter))
        opened[tag] += 1

    def close(tag: str) -> None:
        """End the last element of this name and all inside it."""
        while opened[tag]:
            last = stack.pop()[0]
            opened[last] -= 1
            if last == tag:
                break

    for start, end, tag, closes, attributes in tags(html):
        add(html[position:start])
        position = end
        if not tag:
            continue
        if tag == "br":
            add(" ")
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if closes else 1
            # Only inline clutter and what stands inside it is on the stack.
            if closes:
                if stack[-1][0] in INLINE:
                    close(tag)
            elif stack[-1][0] in INLINE or (attributes and _doubt(tag, attributes)):
                push(tag, stack[-1][1], True)
            continue
        while stack[-1][0] in INLINE:
            close(stack[-1][0])
        if tag not in BLOCKS and tag not in CLUTTER_TAGS:
            if closes:
                close(tag)
                continue
            if tag in VOID or not attributes or not _doubt(tag, attributes):
                continue
        end_block()
        if closes:
            close(tag)
        elif tag not in VOID:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th"):
                # Their end tags may be missing: a new one ends the last.
                same = {"td": ("td", "th"), "th": ("td", "th"), "dt": ("dt", "dd"), "dd": ("dt", "dd")}.get(tag, (tag,))
                if stack[-1][0] in same:
                    close(stack[-1][0])
            _, inside, clutter = stack[-1]
            # The header of an article has its title; that of a page has not.
            clutter = clutter or (tag in CLUTTER_TAGS and not (tag == "header" and opened["article"]))
            doubt = 0 if clutter else _doubt(tag, attributes)
            if (tag in CONTAINERS or doubt) and not clutter:
                containers.append(Container(_below(containers[inside].path, _step(tag, attributes)), inside, tag, doubt))
                inside = len(containers) - 1
            push(tag, inside, clutter)
    add(html[position:])
    end_block()
    return without_clutter(containers, blocks) if any(c.doubt for c in containers) else (containers, blocks)


def _words(attributes: str, names: tuple[str, ...]) -> list[str]:
    if "=" not in attributes:
        return []
    return [w for name, *values in _CLASS.findall(attributes) if name.lower() in names for w in "".join(values).lower().split()]


def _doubt(tag: str, attributes: str) -> int:
    if tag in _ROOTS:
        return 0
    words = [[p for p in re.split(r"[-_\d]+", w) if p] for w in _words(attributes, ("class", "id", "role"))]
    if any(parts and parts[0] in _OTHER_TEXTS and _STATES.isdisjoint(parts) for parts in words):
        return 2
    return int(tag != "article" and any(map(_is_clutter, words)))


def _is_clutter(parts: list[str]) -> bool:
    """Whether a class word such as ``page-footer``, in its parts, names something beside the article."""
    named = CLUTTER_WORDS.intersection(parts)
    if not named or not named.union(_LAYOUT_WORDS).issuperset(parts):
        return False
    return named != {"header"} or _ARTICLE_WORDS.isdisjoint(parts)


def _below(path: str, step: str) -> str:
    """The path of an element inside another one.  Very long beginnings are stood for by their digest."""
    return f"{path if len(path) < 1000 else md5(path.encode()).hexdigest()}/{step}"


def _line(containers: list[Container], i: int) -> list[int]:
    """The container and all around it, from the inside out."""
    line = [i]
    while containers[line[-1]].parent >= 0:
        line.append(containers[line[-1]].parent)
    return line


def without_clutter(containers: list[Container], blocks: list[tuple[int, str, int]]) -> tuple[list[Container], list[tuple[int, str, int]]]:
    """Leave out doubtful containers, but none around the page's ``main``, its longest article or, without one, most of its text.

    Layouts name what stands beside the article in the class of what holds both, such as ``content sidebar-right``.
    """
    kept: set[int] = set()

    def keep(i: int) -> None:
        """Also all containers around it."""
        while i >= 0 and i not in kept:
            kept.add(i)
            i = containers[i].parent

    for i, c in enumerate(containers):
        if c.tag == "main":
            keep(i)
    other = [False] * len(containers)
    for i, c in enumerate(containers[1:], 1):
        other[i] = other[c.parent] or (c.doubt == 2 and i not in kept)
    weight = running_text(containers, [b for b in blocks if not other[b[0]]])
    longest = max((i for i, c in enumerate(containers) if c.tag == "article" and weight[i]), key=weight.__getitem__, default=None)
    if longest is None:
        keep(innermost(weight))
    else:  # and those like it, as on a page with many articles
        for i, c in enumerate(containers):
            if c.path == containers[longest].path and not other[i]:
                keep(i)
    place, left = {-1: -1}, []
    for i, c in enumerate(containers):
        if c.parent in place and not other[i] and (not c.doubt or i in kept):
            place[i] = len(left)
            left.append(Container(c.path, place[c.parent], c.tag))
    return left, [(place[at], text, linked) for at, text, linked in blocks if at in place]


def _step(tag: str, attributes: str) -> str:
    """The tag with its classes; numbers become 0, so that generated names agree."""
    return ".".join([tag, *sorted(re.sub(r"\d+", "0", w) for w in _words(attributes, ("class",)))])


def running_text(containers: list[Container], blocks: list[tuple[int, str, int]]) -> list[int]:
    """How much text each container has that is not in links."""
    weight = [0] * len(containers)
    for inside, text, linked in blocks:
        weight[inside] += max(0, len(text) - 2 * linked)
    for i in range(len(containers) - 1, 0, -1):
        weight[containers[i].parent] += weight[i]
    return weight


def innermost(weight: list[int]) -> int:
    """The innermost container with over three quarters of the running text."""
    return max((i for i in range(len(weight)) if 4 * weight[i] > 3 * weight[0]), default=0)


def main_container(containers: list[Container], blocks: list[tuple[int, str, int]]) -> int:
    """The container of the whole article, with its title and lead.

    From the innermost one with most of the running text, up to the article or ``main`` around it, and on as
    long as only running text is added; lists of links end the way.
    """
    line = _line(containers, innermost(running_text(containers, blocks)))
    level = {at: n for n, at in enumerate(line)}
    added: list[list[bool]] = [[] for _ in line]
    for at, text, linked in blocks:
        while at not in level:
            at = containers[at].parent
        added[level[at]].append(2 * linked <= len(text))
    best = next((n for n, i in enumerate(line) if containers[i].tag in ("article", "main")), 0)
    for n in range(best + 1, len(line)):
        if not all(added[n]):
            break
        if added[n]:
            best = n
    return line[best]


def text_of(containers: list[Container], blocks: list[tuple[int, str, int]], path: str | None) -> str:
    """The blocks in all containers on ``path``, in page order, or in the page's own best one if there are none."""
    inside = [c.path == path for c in containers]
    if not any(inside):
        inside[main_container(containers, blocks)] = True
    for i, container in enumerate(containers):
        inside[i] |= container.parent >= 0 and inside[container.parent]
    return "\n".join(text for at, text, _ in blocks if inside[at])


def extract_main_text(pages: DataFrame, hosts_to_broadcast: int = 100_000) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page: its article without menus, adverts, comments and the like.

    Blocks are joined by a line break; white space within one becomes a single space.  A null or empty
    page has an empty text.  Pages without a host vote together.  Of paths with equal votes the first in
    the alphabet wins.  Repeated rows vote as often as they occur and each get the text.  Other columns are ignored.
    """
    rows = pages.select("page_id", "url", "html", split_url(F.col("url"))[0].alias("host"))

    @F.pandas_udf("string")
    def vote(html):
        def path(page):
            containers, blocks = read_page(page or "")
            return containers[main_container(containers, blocks)].path if blocks else None

        return html.map(path, na_action="ignore")

    votes = rows.select("host", vote("html").alias("path")).where("path IS NOT NULL").groupBy("host", "path").count()
    # A host has one row here for each of its paths.
    first = Window.partitionBy("host").orderBy(F.desc("count"), "path")
    winners = votes.withColumn("n", F.row_number().over(first)).where("n = 1").select("host", F.col("path").alias("winner"))
    winners = reliable_checkpoint(winners)
    if winners.count() <= hosts_to_broadcast:
        voted = rows.join(F.broadcast(winners), "host", "left")
    else:  # the pages of a large host are spread over several tasks
        spread = F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS_PER_HOST))
        several = winners.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS_PER_HOST - 1))).cast("long"))
        voted = rows.withColumn("part", spread).join(several, ["host", "part"], "left")
    voted = voted.select("page_id", "url", "html", "winner")

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            texts = [text_of(*read_page(html.as_py() or ""), path.as_py()) for html, path in zip(part["html"], part["winner"])]
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return voted.mapInArrow(batch, pages.select("page_id", "url").schema.add("text", "string"))
