"""Split a stream of HTML parser events into lines at block boundaries, regardless of source formatting."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags that start a new line, have no end tag, render no text, and contain boilerplate, respectively.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Tags that can contain a whole article, and tags that are implicitly closed by their next sibling's start tag.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
_IDENTIFIER_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# The parser raises on numeric references with thousands of digits; eight digits already exceed the Unicode range.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element and the range of lines it spans.

    ``outer`` is the enclosing container. Elements share a ``path`` if they and all their ancestors have the
    same tags, classes and ids (ignoring trailing digits in ids). ``named`` is true if it has a class or an id.
    ``furniture``, ``article`` and ``main`` are the nearest boilerplate, article and main ancestor-or-self.
    """

    tag: str = ""
    first: int = 0
    outer: "Element | None" = None
    path: int = 0
    furniture: "Element | None" = None
    unseen: bool = False
    named: bool = False
    article: "Element | None" = None
    main: "Element | None" = None
    end: int = 0

    @property
    def container(self) -> "Element":
        return self if self.tag in _CONTAINER_TAGS or self.outer is None else self.outer


@dataclass(frozen=True)
class Line:
    """A block's text, its link density, and the number of tags opened since the previous line."""

    text: str
    link_share: float
    tags: int
    furniture: Element | None
    block: str
    container: Element


class _LineParser(HTMLParser):
    """Collects lines from parser events, retaining only elements that are open or contain a line."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open = [Element()]
        self.open_blocks = [""]
        self.open_counts = Counter()
        self.pieces: list[str] = []
        self.link_chars = self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.open_blocks[-1], ()):
                self._close(self.open_blocks[-1])
        self.tags += 1
        if tag in _VOID_TAGS:
            return
        parent = self.open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        hidden = (
            "hidden" in attr_map
            or attr_map.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attr_map.get("style", ""))
        )
        is_invisible = parent.unseen or tag in _NON_CONTENT_TAGS or bool(hidden)
        path = hash(
            (
                parent.path,
                tag,
                attr_map.get("class"),
                attr_map.get("id", "").rstrip("0123456789"),
            )
        )
        element = Element(
            tag, len(self.lines), parent.container, path, parent.furniture, is_invisible
        )
        element.named = bool(attr_map.get("class") or attr_map.get("id"))
        element.article = element if tag == "article" else parent.article
        element.main = element if tag == "main" else parent.main
        if tag == "main":
            element.furniture = None
        elif self._is_furniture(tag, attr_map):
            element.furniture = element
        self.open.append(element)
        self.open_counts[tag] += 1
        if tag in _BLOCK_TAGS:
            self.open_blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self.open_counts[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.open_counts["a"] else 0

    def close(self) -> None:
        super().close()
        self._end_line()
        while len(self.open) > 1:
            self._close(self.open[-1].tag)
        self.open[0].end = len(self.lines)

    def _is_furniture(self, tag: str, attr_map: dict[str, str]) -> bool:
        """Check for boilerplate. A nested article is a comment, but a header inside an article holds its title."""
        if tag not in _BLOCK_TAGS or tag in ("html", "body"):
            return False
        if tag in _BOILERPLATE_TAGS or (
            tag == "article" and self.open_counts["article"]
        ):
            return True
        identifiers = " ".join(
            attr_map.get(name, "") for name in ("class", "id", "role")
        )
        tokens = {token.lower() for token in _IDENTIFIER_TOKEN.findall(identifiers)}
        if (
            tag == "header" or tokens - {"site", "page"} == {"header"}
        ) and not self._in_content():
            return True
        return not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)

    def _in_content(self) -> bool:
        return bool(self.open_counts["article"] or self.open_counts["main"])

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag. Closing an inline element never closes a block."""
        while (
            tag in _BLOCK_TAGS
            or tag in _NON_CONTENT_TAGS
            or self.open[-1].tag not in _BLOCK_TAGS
        ):
            element = self.open.pop()
            element.end = len(self.lines)
            self.open_counts[element.tag] -= 1
            if element.tag in _BLOCK_TAGS:
                self.open_blocks.pop()
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            current = self.open[-1]
            tag_count = max(self.tags, 1)
            link_density = min(self.link_chars / len(text), 1.0)
            block = self.open_blocks[-1]
            boilerplate = (
                current
                if self.open_counts["header"] and block not in HEADING_TAGS
                else current.furniture
            )
            self.lines.append(
                Line(
                    text, link_density, tag_count, boilerplate, block, current.container
                )
            )
            self.tags = 0
        self.pieces, self.link_chars = [], 0


def parse_visible_lines(html: str) -> list[Line]:
    """Return the visible lines of a page, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    # Browsers treat a marked section as a comment, whereas the parser may reject it.
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<!-["))
    parser.close()
    return parser.lines
