"""Main text of web pages, by two passes of rules over their blocks of text.

Elements that never hold an article (menus, headers, footers, sidebars, forms,
notices, adverts, comments, scripts) are left out with all they contain. What
remains is cut into blocks at block-level tags. An element whose class only
hints at such a part ("related-work" in an article) has to show that it holds
prose. The first pass decides a block
by the share of its text inside links, its length, and the share of stop words
among its words; short blocks that say little either way stay open. The second
pass gives each open block the label of its nearest decided neighbour.
"""

from __future__ import annotations

import html as html_text
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have he her his i if in is it its not of on or she so that the their
    them they this to was we were what when which who will with you
    aber als am auch auf aus bei bin das dass dem den der des die ein eine einen einer es für hat ich ihr im ist
    mit nach nicht noch nur oder sich sie sind über um und uns von vor war wie wir zu zum zur
    au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou où par pas plus pour
    que qui sa se ses son sont sur un une vous
    al como con del el ella ellos era esta este lo los las más muy no o para pero por se sin su sus también una unos y ya
""".split())

#: Elements whose text is never part of an article.
_LEFT_OUT = frozenset("""nav aside footer form select button dialog menu iframe object svg canvas map""".split())
#: Elements whose content is not markup.
_RAW = "script|style|noscript|template|textarea|title|xmp"
#: Elements that stand in a line of text; every other tag ends a block.
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt s
    samp small span strike strong sub sup time tt u var wbr input""".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Words in a class, id or role that mark a part beside the article.
_BESIDE = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner popup modal overlay
    cookie cookies consent gdpr notice notices alert disclaimer newsletter subscribe subscription signup login
    sidebar aside widget widgets menu nav navbar navigation breadcrumb breadcrumbs footer masthead topbar toolbar
    social share sharing related recommended pagination pager copyright complementary contentinfo search""".split())
#: Words that say where a part stands or what shape it has, not what it holds.
_LAYOUT = frozenset("""area articles bar block body bottom box button buttons center column container content form group header icon
    icons inner item items left link links list middle outer panel posts right row section slot small large text title top
    unit wrap wrapper""".split())
_COMMENTS = frozenset("comment comments commentlist disqus respond replies reply".split())

#: Elements that a start tag ends if they are open within the last of the named containers.
_ENDED_BY = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr",), ("table",)),
    "tbody": (("tbody", "thead"), ("table",)), "tfoot": (("tbody", "thead"), ("table",)),
}
#: Elements whose start tag ends a paragraph.
_ENDS_PARAGRAPH = frozenset("""address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul""".split())
#: Elements of a table; end tags of others don't reach out of its cells.
_TABLE = frozenset("table caption thead tbody tfoot tr td th".split())
_CELLS = ("td", "th", "caption")

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*+>|"
    r"""<(?P<end>/?)(?P<name>[a-zA-Z][\w:-]*+)(?P<rest>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z][^<>]*+>""",
    re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_EDGES = re.compile(r"^\W+|\W+$")


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    linked: int
    in_article: bool
    doubtful: bool = False  # in a part of an article that may stand beside it


@dataclass(frozen=True)
class Rules:
    """Limits of the first pass; lengths are in words, but for ``long_characters``."""

    most_linked: float = 0.5
    long: int = 12
    fewest_stop_words: float = 0.15
    long_characters: int = 60


class _Open:
    """The open elements of a page, closed as browsers do it: end tags may be missing or stray."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []

    def last(self, *names: str) -> int:
        """The place of the innermost open element with one of the names; -1 if there is none."""
        return max((self.places[name][-1] for name in names if self.places[name]), default=-1)

    def close(self, place: int) -> None:
        """Close the element at a place and all within it."""
        while len(self.names) > place:
            name = self.names.pop()
            self.places[name].pop()
            if name not in _INLINE:
                self.blocks.pop()

    def make_way(self, name: str) -> None:
        """Close what a start tag ends: an open paragraph, or the item or cell before this one."""
        if name in _ENDS_PARAGRAPH and self.places["p"] and self.last("p") > self.last(*_CELLS, "table"):
            self.close(self.last("p"))
        if name in _ENDED_BY:
            ended, within = _ENDED_BY[name]
            if (place := self.last(*ended)) > self.last(*within):
                self.close(place)

    def start(self, name: str) -> None:
        self.places[name].append(len(self.names))
        if name not in _INLINE:
            self.blocks.append(len(self.names))
        self.names.append(name)

    def end(self, name: str) -> None:
        if name in _INLINE:
            limit = self.blocks[-1] if self.blocks else -1
        else:
            limit = -1 if name in _TABLE else self.last(*_CELLS)
        if (place := self.last(name)) > limit:
            self.close(place)


def _role(name: str, rest: str, in_article: bool) -> str:
    """Whether an element is "beside" the article, "doubtful", or neither (empty)."""
    if name in _LEFT_OUT or (name == "header" and not in_article):
        return "beside"
    if name in ("html", "body", "main") or "=" not in rest:
        return ""
    found = ""
    for value in " ".join("".join(groups) for groups in _NAMED.findall(rest)).split():
        marks = {part.lower() for part in _PART.findall(value)}
        if marks & _COMMENTS:
            return "beside"
        if name != "article" and (marks & _BESIDE or ("header" in marks and not in_article)):
            if not in_article or marks <= _BESIDE | _LAYOUT:
                return "beside"
            found = "doubtful"
    return found


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without the elements that are left out."""
    found: list[Block] = []
    pieces: list[str] = []
    links: list[str] = []
    opened = _Open()
    link = False
    skipped = doubtful = None  # places of the open elements that are left out, or may have to be

    def close() -> None:
        nonlocal pieces, links
        if pieces:
            # character references are decoded once, after the markup is gone
            if text := " ".join(html_text.unescape("".join(pieces)).split()):
                linked = len(" ".join(html_text.unescape("".join(links)).split()))
                found.append(Block(text, linked, opened.last("article", "main") >= 0, doubtful is not None))
            pieces, links = [], []

    end = 0
    for tag in _TAG.finditer(page):
        if skipped is None and tag.start() > end:
            piece = page[end:tag.start()]
            pieces.append(piece)
            if link:
                links.append(piece)
        end = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        closing = tag["end"] == "/"
        if skipped is None:
            if name not in _INLINE:
                close()
                link = False
            elif name == "a":
                link = not closing
            elif name == "br":
                pieces.append(" ")
        if closing:
            opened.end(name)
        else:
            opened.make_way(name)
        place = len(opened.names)
        skipped = None if skipped is not None and place <= skipped else skipped
        doubtful = None if doubtful is not None and place <= doubtful else doubtful
        if closing or name in _EMPTY:
            continue
        if skipped is None and (role := _role(name, tag["rest"], opened.last("article", "main") >= 0)):
            if role == "beside":
                close()
                skipped, link = place, False
            elif doubtful is None and name not in _INLINE:
                doubtful = place
        opened.start(name)
    if skipped is None:
        pieces.append(page[end:])
    close()
    return found


def _stop_words(words: list[str]) -> int:
    return sum(_EDGES.sub("", word) in STOP_WORDS for word in words)


def _is_listed(parts: list[Block], rules: Rules) -> bool:
    """Whether the page's language is one that ``STOP_WORDS`` covers: if not, it has few of them."""
    words = [word for part in parts if part.linked <= rules.most_linked * len(part.text) for word in part.text.lower().split()]
    return _stop_words(words) >= rules.fewest_stop_words * len(words)


def _decide(block: Block, rules: Rules, listed: bool = True) -> bool | None:
    """Whether the block belongs to the main text; None if it is too short to tell.

    In a language that isn't ``listed``, length and links alone decide; length
    is in characters then, as not all languages put spaces between words.
    """
    if block.linked > rules.most_linked * len(block.text):
        return False
    if block.doubtful:
        words = block.text.lower().split()
        return len(words) >= rules.long and (not listed or _stop_words(words) >= rules.fewest_stop_words * len(words))
    if not listed and len(block.text) >= rules.long_characters:
        return True
    words = block.text.lower().split()
    if len(words) < rules.long:
        # a short sentence within an article is text; a short line may be anything
        return True if block.in_article and block.text[-1] in ".!?…" else None
    known = _stop_words(words)
    if known >= rules.fewest_stop_words * len(words):
        return True
    return None if block.in_article else False


def main_text(page: str | None, rules: Rules = Rules()) -> str:
    """The main text: its blocks in order, joined by one space; empty if there is none."""
    parts = blocks(page or "")
    if any(part.in_article for part in parts):
        parts = [part for part in parts if part.in_article]
    listed = any(part.in_article for part in parts) or _is_listed(parts, rules)
    labels = [_decide(part, rules, listed) for part in parts]
    before: list[tuple[int, bool] | None] = []
    last = None
    for place, label in enumerate(labels):
        last = (place, label) if label is not None else last
        before.append(last)
    after, kept = None, []
    for place in range(len(parts) - 1, -1, -1):
        label = labels[place]
        if label is not None:
            after = (place, label)
        else:
            near = [(abs(at - place), not value) for at, value in filter(None, (before[place], after))]
            # the nearer neighbour; of two as near, one that is text; without any, the article itself
            label = not min(near)[1] if near else parts[place].in_article
        if label:
            kept.append(parts[place].text)
    return " ".join(reversed(kept))


def extract(pages: DataFrame, *, html: str = "html", keep: list[str], rules: Rules = Rules()) -> DataFrame:
    """The ``keep`` columns with the main ``text`` of each page and ``n_chars``, its code points.

    Whole pages are read, however long or broken. A null page, and one without
    an article, has an empty text. Repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), rules) for page in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*keep, "text", "n_chars"])

    rows = pages.select(*keep, F.col(html).alias("page to read"))
    schema = pages.select(*keep).withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema
    return rows.mapInArrow(run, schema)
