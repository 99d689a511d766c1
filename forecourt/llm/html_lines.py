"""Extract the visible lines of an HTML page and classify each by its markup."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog footer gdpr masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>]) {_ATTRIBUTES}
              .*? (?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
            | (?P<closes>/?) (?P<tag>[a-z][^\s/>]*+) (?P<attributes>{_ATTRIBUTES}) >?
            | [!?/][^>]*+>?
         )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's own role.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")

# Context bit flags that an element inherits from its ancestors.
_FURNITURE, _FORM, _HEADER, _MAIN, _ARTICLE, _PROSE, _HEADING, _LINK = (
    2**n for n in range(8)
)

_MENU_LINK_DENSITY = 0.8


class Zone(IntEnum):
    """Markup-based classification of a line. ``FURNITURE`` denotes boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    ARTICLE = 2


class Line(NamedTuple):
    """Text between two block boundaries, with entities decoded and whitespace collapsed."""

    text: str
    zone: Zone


def extract_visible_lines(html: str) -> list[Line]:
    """Return a page's visible lines in order. Accepts any string and runs in linear time.

    Paragraphs, headings, lists and tables inside ``article`` (falling back to ``main``) are labeled
    ``ARTICLE``. If the page has such an element, everything outside it is boilerplate.
    """
    blocks = _parse_blocks(html)
    content_flags = 0
    for _, context, _ in blocks:
        if not _is_boilerplate(context):
            content_flags |= context & (_MAIN | _ARTICLE)
    preferred_flag = content_flags & _ARTICLE or content_flags

    def classify(context: int, link_density: float) -> Zone:
        if _is_boilerplate(context) or (content_flags and not context & content_flags):
            return Zone.FURNITURE
        if context & preferred_flag and context & _PROSE:
            return Zone.ARTICLE
        is_menu = link_density >= _MENU_LINK_DENSITY and not context & _HEADING
        return Zone.FURNITURE if is_menu else Zone.UNMARKED

    return [
        Line(text, classify(context, link_density))
        for text, context, link_density in blocks
    ]


def _parse_blocks(html: str) -> list[tuple[str, int, float]]:
    """Return each line's text, context flags and link density (fraction of characters in links)."""
    blocks, fragments, n_link_chars = [], [], 0
    stack = _OpenElementStack()
    parts = _MARKUP.split(html) + [None, "/", "body", ""]
    for text, _, closing_slash, tag, attributes in zip(*[iter(parts)] * 5, strict=True):
        context = stack.context
        if text:
            fragments.append(text := unescape(text))
            n_link_chars += len(text.strip()) if context & _LINK else 0
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            stack.close(tag)
        else:
            stack.open(tag, attributes)
        if fragments and (tag in BLOCK_TAGS or (context ^ stack.context) & ~_LINK):
            if line := " ".join("".join(fragments).split()):
                blocks.append((line, context, n_link_chars / len(line)))
            fragments, n_link_chars = [], 0
    return blocks


class _OpenElementStack:
    """Stack of currently open elements that infers commonly omitted end tags."""

    def __init__(self) -> None:
        self.context = 0
        self._stack: list[tuple[str, int]] = []
        self._n_open: Counter[str] = Counter()

    def open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or (
            attributes.endswith("/") and _SELF_CLOSING.search(attributes)
        ):
            return
        if tag in BLOCK_TAGS:
            self.close("p")
        if (
            tag in ("a", "dd", "dt", "li", "td", "th")
            and self._stack
            and self._stack[-1][0] == tag
        ):
            self.close(tag)
        self._stack.append((tag, self.context))
        self._n_open[tag] += 1
        flags_to_set, flags_to_clear = _get_context_changes(tag, attributes)
        self.context = self.context & ~flags_to_clear | flags_to_set

    def close(self, tag: str) -> None:
        closed_tag = None if self._n_open.get(tag) else tag
        while closed_tag != tag:
            closed_tag, self.context = self._stack.pop()
            self._n_open[closed_tag] -= 1


def _get_context_changes(tag: str, attributes: str) -> tuple[int, int]:
    """Return the context flags to set and to clear when entering an element."""
    flags = _get_tag_flags(tag)
    if attributes and tag not in ("html", "body", "main"):
        flags |= _get_attribute_flags(attributes.lower())
    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    if flags & _MAIN:
        return flags, _FURNITURE | _FORM | _HEADER | _PROSE
    return flags, _FORM | _PROSE if flags & _ARTICLE else 0


@lru_cache(maxsize=256)
def _get_tag_flags(tag: str) -> int:
    tag_flags = {
        "a": _LINK,
        "article": _ARTICLE,
        "form": _FORM,
        "header": _HEADER,
        "main": _MAIN,
    }
    group_flags = (
        (BOILERPLATE_TAGS, _FURNITURE),
        (PROSE_TAGS, _PROSE),
        (HEADING_TAGS, _HEADING),
    )
    return tag_flags.get(tag, 0) | sum(
        flag for tags, flag in group_flags if tag in tags
    )


def _get_attribute_flags(attributes: str) -> int:
    flags = 0
    for name, raw_value in _ATTRIBUTE.findall(attributes):
        value = raw_value.strip("\"'")
        if name == "hidden" or (name == "style" and _DISPLAY_NONE.search(value)):
            flags |= _FURNITURE
        elif (name, value) == ("role", "main"):
            flags |= _MAIN
        elif (name, value) in (("role", "article"), ("itemprop", "articlebody")):
            flags |= _ARTICLE
        elif name in ("class", "id", "role"):
            words = re.findall("[a-z]+", _MODIFIER_CLASS.sub("", value))
            flags |= 0 if BOILERPLATE_NAMES.isdisjoint(words) else _FURNITURE
            flags |= _HEADER if "header" in words else 0
    return flags


def _is_boilerplate(context: int) -> bool:
    """Return whether a context is boilerplate. Headers are, except for the article headline."""
    is_headline = context & _HEADING and context & (_MAIN | _ARTICLE)
    return bool(
        context & (_FURNITURE | _FORM) or (context & _HEADER and not is_headline)
    )
