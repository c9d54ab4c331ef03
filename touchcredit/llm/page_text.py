"""Main text of web pages by two passes over their blocks.

The first pass decides blocks on their own: a block is boilerplate if it is mostly links or lies in a
part of the page that never holds the article, and text if it is long or rich in stop words.  Where a
class, id or role speaks against the article, a block has to be both.  Short blocks without such
evidence stay open.  In the second pass they take the label of the nearest decided block of their
section; if it has none, the section decides.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchcredit.llm.tables import read_table

MARKUP = re.compile(r"<(?:!--|!\[CDATA\[|[!?]|(/?)([a-zA-Z][\w:-]*))")
HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content is no text of the page
OPAQUE = frozenset("script style noscript template head title iframe svg canvas object textarea math".split())
# Elements that never hold the article.  A form may: some sites put the whole page into one.
OUTSIDE = frozenset("nav footer aside button select dialog menu fieldset".split())
# Words of class, id and role that speak for page furniture
FURNITURE = frozenset("""
banner notice notices alert sidebar side menu nav navbar navigation breadcrumb breadcrumbs footer header masthead
share sharing social popup modal login search widget complementary contentinfo
""".split())
# and for other texts, which are as long and rich in stop words as an article
OTHER_TEXTS = frozenset("""
ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent
comment comments respond disqus related newsletter subscribe
""".split())
# A name that begins so tells what an element holds or lacks, not what it is: has-sidebar, no-comments
HOLDS = frozenset("has with without no".split())
ARTICLE = frozenset("article main".split())
INLINE = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span
strike strong sub sup time tt u var wbr input
""".split())
# Elements whose end tag may be missing: what starts ends an open one of these
ENDED_BY_START = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",),
                  **dict.fromkeys(("tbody", "thead", "tfoot"), ("tbody", "thead", "tfoot"))}
ENDS_P = frozenset("""
address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul
""".split())
# Elements that tags inside them don't reach beyond
REACH = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "table": (),
         **dict.fromkeys(("td", "th", "tr", "tbody", "thead", "tfoot", "caption"), ("table",))}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
STOP_WORDS = frozenset("""
the of and to in a is that it for was on are as with be by this from or an at not
der die das und ist in den von zu mit sich des auf für nicht ein eine als auch dem im
de la le les et des en du un une que est pour dans qui sur au pas par avec plus
el los las y del se por con una su para es lo como más al
""".split())
LINKS, STOPS, LONG = 0.5, 0.25, 120
NEARLY_ALL = 0.9


class Section(NamedTuple):
    """Where a block lies: in the article, the page or outside, and which words mark that part of it."""

    kind: str = "page"
    mark: str = ""  # "", "furniture" or "other"
    number: int = 0  # tells marked parts from one another
    form: int = 0  # the outermost form around it, if any


class Tag(NamedTuple):
    """A piece of markup from ``start`` to ``end``; comments and the like have no name."""

    start: int
    end: int
    name: str = ""
    closes: bool = False
    attributes: str = ""


def markup(page: str) -> Iterator[Tag]:
    """All tags, comments and declarations of a page, in time that grows with its length alone.

    What a tag or comment is closed by is looked for once: if a sign doesn't come any more, no later tag looks for it
    again.  A ``<`` that no ``>`` follows is text.  Quotes hide a ``>`` unless they are never closed.
    """
    absent: set[str] = set()
    quotes = True

    def find(sign: str, at: int) -> int:
        if sign in absent:
            return -1
        place = page.find(sign, at)
        if place < 0:
            absent.add(sign)
        return place

    found = MARKUP.search(page)
    while found:
        start, at, name = found.start(), found.end(), found[2]
        if found[0] == "<!--":
            end = find("-->", at)
            end = len(page) if end < 0 else end + 3
        else:
            end = find("]]>", at) if found[0] == "<![CDATA[" else -1
            end = end + 3 if end >= 0 else find(">", at) + 1
            if not end:
                return
            if name and quotes:
                closed = after_quotes(page, at, end, find)
                quotes = closed > 0
                end = closed or end
        yield Tag(start, end, (name or "").lower(), bool(found[1]), page[at:end - 1] if name else "")
        found = MARKUP.search(page, end)


def after_quotes(page: str, at: int, end: int, find: Callable[[str, int], int]) -> int:
    """Where a tag ends whose first ``>`` is at ``end`` - 1, if that may lie in quotes; 0 if it never ends then."""
    while True:
        opened = min((q for q in (page.find('"', at, end), page.find("'", at, end)) if q >= 0), default=-1)
        if opened < 0:
            return end
        closed = find(page[opened], opened + 1)
        at = closed + 1 if closed >= 0 else opened + 1
        if at >= end:
            end = find(">", at) + 1
            if not end:
                return 0


class OpenElements:
    """The elements around a place of a page, innermost last, and the sections they make."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.sections = [Section()]
        self.places: dict[str, list[int]] = {}
        self.marked = 0
        self.forms = 0

    def _last(self, names) -> int:
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=-1)

    def end(self, *names: str) -> None:
        """End the innermost of the named elements and all in it, unless it lies beyond the reach of its tags."""
        at = self._last(names)
        bounds = () if names[0] in ARTICLE else (*ARTICLE, *REACH.get(names[0], ("td", "th")))
        if at < 0 or at < self._last(bounds):
            return
        while len(self.names) > at:
            self.places[self.names.pop()].pop()
            self.sections.pop()

    def start(self, name: str, attributes: str) -> None:
        if name in ENDS_P:
            self.end("p")
        if name in ENDED_BY_START:
            self.end(*ENDED_BY_START[name])
        if name in VOID or name in ("body", "html"):
            return
        around, mark = self.sections[-1], _mark(attributes)
        if name in ARTICLE:
            # Its own class never speaks against an article, but a comment may be one among comments.
            section = around if mark and (around.mark or around.kind == "outside") else Section("article", form=around.form)
        elif around.kind == "outside" or name in OUTSIDE or name == "header" and around.kind != "article":
            section = Section("outside")
        elif mark and around.mark != "other":
            self.marked += 1
            section = Section(around.kind, mark, self.marked, around.form)
        else:
            section = around
        if name == "form" and not section.form and section.kind != "outside":
            self.forms += 1
            section = section._replace(form=self.forms)
        self.places.setdefault(name, []).append(len(self.names))
        self.names.append(name)
        self.sections.append(section)


def page_blocks(page: str) -> list[tuple[str, int, Section]]:
    """(text, characters of it in links, section) of each block."""
    blocks, parts, links, anchors = [], [], 0, 0
    around, opaque, at = OpenElements(), "", 0

    def close() -> None:
        nonlocal parts, links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, links, around.sections[-1]))
        parts, links = [], 0

    for found in markup(page):
        if not opaque and found.start > at:
            parts.append(page[at:found.start])
            links += len(parts[-1].strip()) if anchors else 0
        at = found.end
        if not found.name:
            continue
        name, ends = found.name, found.closes
        if opaque:
            opaque = "" if ends and name == opaque else opaque
            continue
        if name in INLINE:
            anchors = (not ends) if name == "a" else anchors
            if name == "br":
                parts.append(" ")
            continue
        close()
        anchors = 0
        if name in OPAQUE:
            opaque = "" if ends or found.attributes.endswith("/") else name
        elif ends:
            around.end(name)
        else:
            around.start(name, found.attributes)
    if not opaque:
        parts.append(page[at:])
    close()
    return blocks


def _mark(attributes: str) -> str:
    """What the words of class, id and role speak for, if not for the article."""
    names = (re.split(r"[\W_]+", name.lower()) for hint in HINT.findall(attributes) for name in "".join(hint).split())
    words = {word for name in names if name[0] not in HOLDS for word in name}
    return "other" if words & OTHER_TEXTS else "furniture" if words & FURNITURE else ""


def first_pass(text: str, links: int, section: Section) -> bool | None:
    """Whether a block is text; None if it is short and shows neither."""
    if section.kind == "outside" or links > LINKS * len(text):
        return False
    words = text.lower().split()
    long, rich = len(text) >= LONG, len(words) >= 8 and sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOPS * len(words)
    return True if (long and rich if section.mark else long or rich) else None


def main_text(page: str | None) -> str:
    """The article of a page, one block a line; empty if there is none or the page is null."""
    blocks = page_blocks(page or "")
    first = [first_pass(*b) for b in blocks]
    # Nearest decided block of the same section on either side, found in one sweep each way.
    before, after = [None] * len(blocks), [None] * len(blocks)
    for near, order in ((before, range(len(blocks))), (after, range(len(blocks) - 1, -1, -1))):
        last: dict[Section, int] = {}
        for i in order:
            near[i] = last.get(blocks[i][2])
            if first[i] is not None:
                last[blocks[i][2]] = i
    good, by_section = [], set()
    for i, (text, _, section) in enumerate(blocks):
        label = first[i]
        if label is None:
            sides = sorted((abs(i - j), not first[j]) for j in (before[i], after[i]) if j is not None)
            label = not sides[0][1] if sides else section == Section("article", form=section.form)
            if label and not sides:
                by_section.add(i)
        if label:
            good.append(i)
    size = lambda chosen: sum(len(blocks[i][0]) for i in chosen)
    # A form that holds most of the text is the page; any other is a form.
    forms = Counter()
    for i in good:
        forms[blocks[i][2].form] += len(blocks[i][0])
    page_form = {0} | {form for form, held in forms.items() if 2 * held > forms.total()}
    good = [i for i in good if blocks[i][2].form in page_form]
    # Comments are often longer than the article, so such parts count only if they hold nearly all text.
    own = [i for i in good if blocks[i][2].mark != "other"]
    if size(good) - size(own) < NEARLY_ALL * size(good):
        good = own
    article = [i for i in good if blocks[i][2].kind == "article"]
    # An article element that holds little of the text is a teaser; its short lines had only the element to speak for them.
    good = article if 2 * size(article) >= size(good) else [i for i in good if i not in by_section]
    return "\n".join(blocks[i][0] for i in good)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A null page has an empty text.  Repeated rows are read each for itself, and other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, data_dir, "pages"))
