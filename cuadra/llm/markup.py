"""Parse HTML into lines of text, each with the path of its enclosing block elements."""

import html
import re
from dataclasses import dataclass

# Elements that never contain body text. Their content is skipped without parsing nested tags.
_SKIPPED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|svg|select"
)
_ATTRIBUTES_PATTERN = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<opaque>{_SKIPPED_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=opaque)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>
    | <[!?][^<>]*+>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMING_ATTRIBUTE_RE = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE_RE = re.compile(
    r"""\shidden(?:\s*$|=|\s+[\w-]+=)|aria-hidden=["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)
# Ignore names such as "has-sidebar", which describe an element's context rather than the element itself.
_NAME_WORDS_RE = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+)"
)

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Container tags define the page layout. The remaining block tags only start a new line.
CONTAINER_TAGS = set(
    "article aside body center dialog div footer form header html main menu nav td".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        """address blockquote br caption dd details dl dt fieldset figcaption figure head hgroup hr legend li ol p pre
    section summary table tbody tfoot th thead tr ul""".split()
    )
)
# Boilerplate is identified by tag, or by a keyword in the element's class, id or role.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer header menu nav object video".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads adbox adsbygoogle adslot advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments commentlist complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus foot footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice
    notices overlay pager pagination popup promo promoted recommended related replies reply respond search share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget widgets""".split()
)
# Deeper elements are merged into their ancestor at this depth, which keeps parsing linear in the page size.
MAX_NESTING_DEPTH = 256


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its class, id and role values, their words, and statistics about its content."""

    tag: str
    names: str
    words: frozenset[str]
    is_hidden: bool
    lines: int = 0
    weight: int = 0
    holds_title: bool = False
    holds_main: bool = False

    @property
    def is_main(self) -> bool:
        """Whether the tag explicitly marks this element as main content."""
        return self.tag in ("article", "main")

    @property
    def is_furniture(self) -> bool:
        """Whether the element is hidden or has a boilerplate tag, regardless of its class, id or role."""
        return self.is_hidden or self.tag in BOILERPLATE_TAGS


@dataclass(frozen=True, slots=True)
class Line:
    """A block's text, link count (`links`), non-link character count (`weight`) and enclosing blocks (`path`)."""

    text: str
    links: int
    weight: int
    path: tuple[Element, ...]

    @property
    def tag(self) -> str:
        """The tag of the innermost enclosing block element."""
        return self.path[-1].tag if self.path else ""


def parse_page_lines(page: str) -> list[Line]:
    """Return the page's non-empty text blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_RE.finditer(page):
        parser.text(page[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.text(page[position:])
    parser.end_line()
    return parser.lines


class _PageParser:
    """Tracks tag nesting and collects lines, tolerating unclosed and unmatched tags."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open: list[Element] = []
        self._pieces: list[str] = []
        self._links = self._weight = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            parent_tag = next(
                (
                    element.tag
                    for element in reversed(self._open)
                    if element.tag in BLOCK_TAGS
                ),
                "",
            )
            if (parent_tag == "p" and tag != "br") or (
                parent_tag == tag and tag in ("li", "dd", "dt", "td", "th")
            ):
                self.close(parent_tag)
        self._links += tag == "a"
        if tag not in VOID_TAGS and len(self._open) < MAX_NESTING_DEPTH:
            names = " ".join(_NAMING_ATTRIBUTE_RE.findall(attributes))
            words = frozenset(map(str.lower, _NAME_WORDS_RE.findall(names)))
            self._open.append(
                Element(
                    tag, names, words, bool(_HIDDEN_ATTRIBUTE_RE.search(attributes))
                )
            )

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        for depth in reversed(range(len(self._open))):
            if self._open[depth].tag == tag:
                del self._open[depth : None if tag in BLOCK_TAGS else depth + 1]
                return

    def text(self, raw_text: str) -> None:
        if not raw_text:
            return
        inline_elements = [
            element for element in self._open if element.tag not in BLOCK_TAGS
        ]
        # Inside code blocks, a class such as "comment" is syntax highlighting, not boilerplate.
        blocklist = (
            set()
            if any(element.tag in ("code", "pre") for element in self._open)
            else BOILERPLATE_KEYWORDS
        )
        if not any(
            element.is_furniture or element.words & blocklist
            for element in inline_elements
        ):
            self._pieces.append(fragment := _unescape_html(raw_text))
            if not any(element.tag == "a" for element in inline_elements):
                self._weight += len(fragment.strip())

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            path = tuple(element for element in self._open if element.tag in BLOCK_TAGS)
            self.lines.append(line := Line(text, self._links, self._weight, path))
            contains_main = False
            for element in reversed(line.path):
                element.lines += 1
                element.weight += line.weight
                element.holds_title |= line.tag == "h1"
                element.holds_main |= (
                    contains_main := contains_main or element.tag == "main"
                )
        self._pieces, self._links, self._weight = [], 0, 0


def _unescape_html(raw_text: str) -> str:
    """Decode HTML entities, replacing overlong numeric ones with U+FFFD.

    Python refuses to parse integers with thousands of digits, which are not valid code points anyway.
    """
    return (
        html.unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", raw_text))
        if "&" in raw_text
        else raw_text
    )
