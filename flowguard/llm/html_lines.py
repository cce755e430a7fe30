"""Extract lines of text from HTML with the standard library parser, recording tag and link counts for each line."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML elements grouped by how they are rendered.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
_NAMING_ATTRIBUTES = ("class", "id", "itemprop", "aria-label")
# Classes and ids on these tags describe the page topic or layout, as do modifiers like "tag-cookies" or "with-sidebar".
_NAME_CHECK_EXEMPT_TAGS = frozenset("body h1 h2 h3 h4 h5 h6 html main".split())
_MODIFIER_CLASS_PATTERN = re.compile(
    r"((?<!\S)(category|tag|topic)|(?<![^\s_-])(has|no|with|without))[-_]\S*"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. In a page's element list, parents always precede their children."""

    tag: str
    parent: "Element | None"
    classes: str = ""
    is_furniture: bool = False


@dataclass(frozen=True, slots=True)
class Line:
    """Text between two block boundaries, with the tag count since the previous line and its link statistics."""

    text: str
    element: Element
    tags: int
    links: int
    link_chars: int


def parse_lines(html: str) -> tuple[list[Element], list[Line]]:
    """Return a page's block elements and visible lines. Malformed HTML is parsed on a best-effort basis."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.elements, parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", None)]
        self.lines: list[Line] = []
        # Stack of open tags: (tag name, its own or enclosing block element, whether its text is hidden).
        self._open = [("", self.elements[0], False)]
        self._open_counts = Counter()
        self._parts: list[str] = []
        self._tags = self._links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while (
            tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][1].tag, ())
            and not self._is_inside_non_prose()
        ):
            self._close(self._open[-1][1].tag)
        _, block, is_parent_hidden = self._open[-1]
        if not is_parent_hidden and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            self.end_line()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            is_parent_hidden or tag in _NON_TEXT_TAGS or _is_invisible(attributes)
        )
        # Inside code, classes such as "comment" are for syntax highlighting and do not indicate boilerplate.
        is_boilerplate = not (
            self._open_counts["pre"] or self._open_counts["code"]
        ) and _is_boilerplate(tag, attributes)
        if tag in _BLOCK_TAGS:
            block = Element(tag, block, attributes.get("class", ""), is_boilerplate)
            self.elements.append(block)
        self._links += tag == "a"
        self._open.append(
            (tag, block, is_hidden or is_boilerplate and tag not in _BLOCK_TAGS)
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        can_contain_blocks = tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or tag == "a"
        if self._open_counts[tag] and (
            can_contain_blocks or self._open[-1][2] or self._is_in_this_block(tag)
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            self._link_chars += (
                len(" ".join(data.split())) if self._open_counts["a"] else 0
            )

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_line(self) -> None:
        """Flush the current line. If it has no text, its tag count carries over to the next line."""
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(
                    text,
                    self._open[-1][1],
                    self._tags,
                    self._links,
                    min(self._link_chars, len(text)),
                )
            )
            self._tags = 0
        self._parts, self._links, self._link_chars = [], 0, 0

    def _is_inside_non_prose(self) -> bool:
        return self._open[-1][2] and any(
            self._open_counts[tag] for tag in _NON_TEXT_TAGS
        )

    def _is_in_this_block(self, tag: str) -> bool:
        """Return whether ``tag`` was opened in the current block. An inline tag opened outside must not close it."""
        return (
            next(
                name
                for name, _, _ in reversed(self._open)
                if name == tag or name in _BLOCK_TAGS
            )
            == tag
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        name = None
        while name != tag:
            name, _, is_hidden = self._open[-1]
            if name in _BLOCK_TAGS and not is_hidden:
                self.end_line()
            self._open_counts[self._open.pop()[0]] -= 1


def _is_invisible(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether the element's tag or attributes mark it as boilerplate."""
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role", "").lower() in _BOILERPLATE_ROLES
    ):
        return True
    if tag in _NAME_CHECK_EXEMPT_TAGS or not attributes:
        return False
    # An inline link's label describes its destination rather than the element, so check only class and id.
    attribute_names = _NAMING_ATTRIBUTES if tag in _BLOCK_TAGS else ("class", "id")
    attribute_text = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(name, "") for name in attribute_names)
    )
    return not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _NAME_WORD.findall(attribute_text))
    )
