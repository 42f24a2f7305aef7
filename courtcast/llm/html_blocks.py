"""Segmentation of HTML pages into text blocks, annotated with metadata from the markup."""

from collections import Counter
from dataclasses import dataclass, replace
from enum import Enum
from html.parser import HTMLParser

from courtcast.llm import html_hints as hints
from courtcast.llm.html_hints import Hint

# Tags grouped by how they affect text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr li ol p pre summary "
    "ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Region(Enum):
    """The type of a page region, as declared by its markup."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    UNSEEN = 3


@dataclass(frozen=True)
class Block:
    """A run of text between block-level tags. Blocks with the same `container` are siblings."""

    text: str
    link_density: float
    region: Region
    hint: Hint | None
    container: int
    is_heading: bool


@dataclass
class _Element:
    tag: str
    region: Region
    hint: Hint | None
    container: int
    # Tag of the heading that started a comment section in this element, if any.
    comments_under: str = ""


def split_blocks(html: str) -> list[Block]:
    """Return all visible, non-empty blocks in document order. Tolerates malformed HTML."""
    return _BlockParser().read(html)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._blocks: list[Block] = []
        self._open = [_Element("", Region.UNMARKED, None, 0)]
        self._open_tags = Counter()
        self._elements = self._linked = 0
        self._pieces: list[str] = []
        self._hints: set[Hint | None] = set()
        self._heading = ""
        self._in_link = self._after_break = False

    def read(self, html: str) -> list[Block]:
        """Parse a complete page and return its blocks."""
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
        self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS:
            # Implicitly close elements whose end tags are optional in HTML.
            self._close("p")
            if self._open[-1].tag == tag and tag in ("li", "dd", "dt", "td", "th"):
                self._close(tag)
            self._heading = tag if tag in _HEADING_TAGS else ""
        elif tag == "a":
            self._close("a")
            self._in_link = any(name == "href" for name, _ in attrs)
        parent, attributes = self._open[-1], dict(attrs)
        if tag in _HEADING_TAGS and tag <= parent.comments_under:
            parent.hint, parent.comments_under = parent.hint.outer, ""
        self._elements += 1
        container = self._elements if tag in _CONTAINER_TAGS else parent.container
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        hint = (
            parent.hint
            if in_code and tag not in _BLOCK_TAGS
            else _resolve_hint(tag, attributes, parent)
        )
        self._open.append(
            _Element(
                tag, _resolve_region(tag, attributes, parent.region), hint, container
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        text = ""
        if tag in _BLOCK_TAGS:
            text, self._heading = self._end_block(), ""
        self._close(tag)
        if tag in _HEADING_TAGS - {"h1"} and hints.COMMENTS_HEADING_PATTERN.fullmatch(
            text
        ):
            parent = self._open[-2 if self._open[-1].tag == "header" else -1]
            parent.hint, parent.comments_under = Hint(hints.INSERT, parent.hint), tag
            self._blocks[-1] = replace(self._blocks[-1], hint=parent.hint)

    def handle_data(self, data: str) -> None:
        if self._open[-1].region is not Region.UNSEEN:
            self._pieces.append(data)
            if not data.isspace():
                self._hints.add(self._open[-1].hint)
                self._after_break = False
            if self._in_link:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat `<![...]>` as a comment, as browsers do; the base class rejects unknown ones."""
        return self.parse_bogus_comment(i, report)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its descendants."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1
        self._in_link = self._in_link and self._open_tags["a"] > 0

    def _end_block(self) -> str:
        """Flush the block and return its text. It gets a hint only if all of its text has one."""
        if text := " ".join("".join(self._pieces).split()):
            hint = (
                None
                if None in self._hints
                else min(self._hints, key=lambda h: h.weight)
            )
            metadata = (
                self._open[-1].region,
                hint,
                self._open[-1].container,
                bool(self._heading),
            )
            self._blocks.append(Block(text, self._linked / len(text), *metadata))
        self._pieces, self._hints, self._linked = [], set(), 0
        return text


def _resolve_region(
    tag: str, attributes: dict[str, str | None], parent: Region
) -> Region:
    """Determine an element's region. Inline adverts are excluded from the surrounding text."""
    is_inline_advert = tag not in _BLOCK_TAGS and hints.has_advert_name(attributes)
    if (
        parent is Region.UNSEEN
        or tag in _INVISIBLE_TAGS
        or is_inline_advert
        or hints.is_hidden(attributes)
    ):
        return Region.UNSEEN
    if "main" in (tag, attributes.get("role")):
        return Region.MAIN
    return Region.ARTICLE if tag == "article" else parent


def _resolve_hint(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> Hint | None:
    """Determine an element's boilerplate hint from its markup, falling back to its context."""
    if tag in ("html", "body") or "main" in (tag, attributes.get("role")):
        return None
    if tag in _HEADING_TAGS:
        return parent.hint
    if (
        hint := hints.get_boilerplate_hint(tag, attributes, parent.hint)
    ) is not parent.hint:
        return hint
    if parent.region is Region.ARTICLE:
        # HTML represents comments as nested articles, and content sections have headings.
        weight = {"article": hints.SURROUND, "section": hints.FAINT}.get(tag)
    else:
        has_header_name = (
            parent.region is Region.UNMARKED and hints.has_page_header_name(attributes)
        )
        weight = hints.SURROUND if tag == "header" or has_header_name else None
    return Hint(weight, parent.hint, may_wrap_article=True) if weight else parent.hint
