"""Markup heuristics for telling article content from boilerplate such as navigation menus."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

# Hint weights: the number of levels by which a block's label is downgraded. INSERT is the highest
# because such elements are embedded in articles and can read like article text.
FAINT, SURROUND, INSERT = 1, 2, 3

# Boilerplate tags and ARIA roles, and the subset that may wrap the article on a badly structured page.
_PAGE_CHROME_TAGS_AND_ROLES = frozenset(
    "banner contentinfo footer menu nav navigation".split()
)
_SECONDARY_TAGS_AND_ROLES = frozenset(
    "alert alertdialog aside complementary dialog form search".split()
)
_WRAPPER_TAGS = frozenset("form menu nav".split())

# Keywords in class names and ids: adverts, other boilerplate, ambiguous words that may also be the
# article's topic, generic layout words, and modifiers that describe the page, as in "has-sidebar".
_ADVERT_WORDS = frozenset("ad ads advert advertisement adverts promo sponsored".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "breadcrumb breadcrumbs comment comments cookie cookies footer masthead modal nav navbar "
    "newsletter pagination popup replies sidebar subscribe".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "banner consent menu navigation notice related share sharing social sponsor".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container icons inline item items left links list "
    "main page posts primary right section site slot stories tools top widget wrap wrapper".split()
)
_MODIFIER_WORDS = frozenset("category has layout no tag with without".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Matches headings that start a reader comments section.
COMMENTS_HEADING_PATTERN = re.compile(
    r"((readers?'? |user )?(comments|kommentare|commentaires|comentarios)[ :()\d]*"
    r"|(\d+|leave a|add a|post a) ([ck]omm?ent\w*|responses?|reply|replies)( (on|to) .*|:)?)",
    re.IGNORECASE,
)


@dataclass(eq=False)
class Hint:
    """A boilerplate signal for one element, linked to the hint of its nearest hinted ancestor."""

    weight: int
    outer: "Hint | None"
    may_wrap_article: bool = False
    anchor: str = ""

    def is_anchor_of(self, heading: str) -> bool:
        """Return whether the element's id is just a slug of its heading, e.g. "ad-hoc-networks"."""
        token_lists = (
            re.findall("[a-z]+", text.lower()) for text in (self.anchor, heading)
        )
        return (
            self.may_wrap_article
            and bool(self.anchor)
            and next(token_lists) == next(token_lists)
        )


def get_boilerplate_hint(
    tag: str, attributes: Mapping[str, str | None], outer: Hint | None
) -> Hint | None:
    """Return the strongest hint from the tag, role, id and classes, or `outer` if there is none."""
    tag_and_role = {tag, attributes.get("role")}
    weight = (
        INSERT
        if tag_and_role & _SECONDARY_TAGS_AND_ROLES
        else SURROUND if tag_and_role & _PAGE_CHROME_TAGS_AND_ROLES else 0
    )
    signals = [(weight, not tag_and_role & _WRAPPER_TAGS)]
    for words in _tokenize_id_and_classes(attributes):
        has_only_keywords = words <= _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS
        if words & _BOILERPLATE_WORDS:
            signals.append((INSERT, has_only_keywords))
        elif words & _AMBIGUOUS_WORDS:
            signals.append(
                (SURROUND if has_only_keywords else FAINT, has_only_keywords)
            )
    anchor = "" if weight else attributes.get("id") or ""
    weight, is_unambiguous = max(signals)
    return Hint(weight, outer, not is_unambiguous, anchor) if weight else outer


def has_page_header_name(attributes: Mapping[str, str | None]) -> bool:
    """Return whether the id or a class denotes a page header, e.g. "site-header"."""
    return {"header"} in _tokenize_id_and_classes(attributes)


def has_advert_name(attributes: Mapping[str, str | None]) -> bool:
    """Return whether the id or a class consists only of advert keywords, ignoring layout words."""
    return any(
        words and words <= _ADVERT_WORDS
        for words in _tokenize_id_and_classes(attributes)
    )


def is_hidden(attributes: Mapping[str, str | None]) -> bool:
    """Return whether the element is hidden by its `hidden` attribute or inline style."""
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _tokenize_id_and_classes(attributes: Mapping[str, str | None]) -> list[set[str]]:
    """Tokenize the id and each class, dropping layout words and names that start with a modifier."""
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    token_lists = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return [
        set(tokens) - _LAYOUT_WORDS
        for tokens in token_lists
        if _MODIFIER_WORDS.isdisjoint(tokens[:1])
    ]
