"""Cut an HTML page into its blocks of text, in page order.

A small tolerant reader: it knows which elements hold no text, which begin a new block,
which end tags may be missing, and which elements by their name, role, class or id hold
page furniture instead of content.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?>[^\"'>]+|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>",
    re.S,
)
_HEADING = re.compile("h[1-6]")
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")

#: Elements whose content is never text of the page.
SILENT = frozenset("audio canvas datalist embed iframe math noembed noframes noscript object script style svg template title video".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup td th time tt u var wbr".split()
)
#: Elements of page furniture.
FURNITURE = frozenset("aside button dialog fieldset footer head menu nav select textarea".split())
#: Roles of page furniture.
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in a class or id that mark page furniture.
FURNITURE_WORDS = frozenset(
    "ad adbox ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice overlay pager pagination "
    "popup promo promoted promotion recommended related replies respond share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription toolbar widget".split()
)
#: Words that only say which part of the furniture an element is.
FURNITURE_PARTS = frozenset("area bar block bottom box btn button buttons container form icons inline item items link links list section slot top unit wrap wrapper".split())
#: Words that may as well name a part of an article.
ARTICLE_WORDS = frozenset("discussion notice related social".split())
#: Elements that hold the content, whatever their class says.
CONTENT = frozenset(("article", "body", "html", "main"))
#: An opening tag ends an open element of its group, up to one of the containers.
_ENDS = {t: g for g in (("p",), ("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for t in g}
_HOLDERS = frozenset("article aside blockquote body div dl footer form header main nav ol section table td th ul".split())


@dataclass
class Block:
    """One block: its text, the characters inside links, and whether it stands in an article or a form."""

    text: str
    linked: int = 0
    inside: bool = False
    form: bool = False


@dataclass
class _Open:
    name: str
    silent: bool = False
    furniture: bool = False
    inside: bool = False
    link: bool = False
    form: bool = False


@dataclass
class _Reader:
    furniture: bool = True
    blocks: list[Block] = field(default_factory=list)
    stack: list[_Open] = field(default_factory=lambda: [_Open("")])
    text: list[str] = field(default_factory=list)
    linked: int = 0
    of: _Open | None = None
    gap: bool = False

    def flush(self) -> None:
        if self.text:
            if words := " ".join("".join(self.text).split()):
                self.blocks.append(Block(words, self.linked, self.of.inside, self.of.form))
            self.text, self.linked = [], 0
        self.gap = False

    def add(self, raw: str) -> None:
        top = self.stack[-1]
        if top.furniture and not self.furniture:
            self.gap = self.gap or bool(raw)
        elif raw and not top.silent:
            if not self.text:
                self.of = top
            plain = html.unescape(raw) if "&" in raw else raw
            if self.gap and self.text and self.text[-1][-1:].isalnum() and plain[:1].isalnum():
                self.text.append(" ")  # words on both sides of what was left out stay apart
            self.gap = False
            self.text.append(plain)
            if top.link:
                self.linked += len(" ".join(plain.split()))

    def close(self, at: int) -> None:
        if any(o.name not in INLINE for o in self.stack[at:]):
            self.flush()
        del self.stack[at:]

    def begin(self, name: str, attributes: str) -> None:
        if name not in INLINE:
            self.flush()
            if name not in VOID:  # a block ends an open paragraph
                self.end_open(("p",))
        if name in _ENDS:
            self.end_open(_ENDS[name])
        if name in ("br", "td", "th", "img"):
            self.text and self.text.append(" ")
        if name in VOID:
            return
        up = self.stack[-1]
        self.stack.append(_Open(
            name, up.silent or name in SILENT, up.furniture or _is_furniture(name, attributes, up.inside),
            up.inside or name in ("article", "main"), up.link or name == "a",
            (up.form or name == "form") and name not in ("article", "main"),
        ))

    def end_open(self, names: tuple[str, ...]) -> None:
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at].name in names:
                return self.close(at)
            if self.stack[at].name in _HOLDERS:
                return None
        return None

    def end(self, name: str) -> None:
        if name not in INLINE:
            self.flush()
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at].name == name:
                return self.close(at)
            if name in INLINE and self.stack[at].name in _HOLDERS:
                return None
        return None


def _is_furniture(name: str, attributes: str, inside: bool) -> bool:
    if name in FURNITURE or name == "header" and not inside:
        return True
    if name in CONTENT or not attributes or "=" not in attributes and "hidden" not in attributes:
        return False
    found = {k.lower(): html.unescape(v.strip("\"'")).lower() for k, v in _ATTRIBUTE.findall(attributes)}
    marks = f"{found.get('class', '')} {found.get('id', '')}".split()
    return (
        found.get("role") in FURNITURE_ROLES and found["role"] != name
        or found.get("aria-hidden") == "true"
        or re.search(r"(?:^|\s)hidden(?:\s|=|/|$)", attributes) is not None
        or "display:none" in found.get("style", "").replace(" ", "")
        or (not _HEADING.fullmatch(name) and any(map(_marks_furniture, found.get("class", "").split())) if inside else
            any(w in FURNITURE_WORDS for mark in marks if not mark.startswith(("no-", "has-", "with-")) for w in re.findall("[a-z]+", mark)))
    )


def _marks_furniture(mark: str) -> bool:
    """Whether a class inside an article names page furniture and nothing else.

    Ids there often come from the words of a heading, so they say nothing."""
    words = set(re.findall("[a-z]+", mark)) - FURNITURE_PARTS
    return bool(words) and words <= FURNITURE_WORDS and not words <= ARTICLE_WORDS


def read_blocks(page: str | None, furniture: bool = True) -> list[Block]:
    """All visible blocks of a page, character references decoded, white space single.

    Without ``furniture``, text in elements of page furniture is left out, also where such an
    element is a part of a block.

    Null and empty pages have no blocks. Missing, stray and crossed end tags are tolerated.
    """
    reader, at, page = _Reader(furniture), 0, page or ""
    while True:
        tag = _TAG.search(page, at)
        reader.add(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if tag[1] or tag[4]:
            reader.end(name)
            continue
        attributes = tag[3] or tag[6] or ""
        reader.begin(name, attributes)
        if name in ("script", "style", "title", "textarea", "noscript", "iframe", "template") and not attributes.endswith("/"):
            ends = re.compile(rf"</{name}\b", re.I).search(page, at)  # their content is no markup
            at = ends.start() if ends else len(page)
    reader.flush()
    return reader.blocks
