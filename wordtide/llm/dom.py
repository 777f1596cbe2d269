"""Parse a web page into a tree of block elements and the text blocks they contain."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# An element's purpose, as indicated by its markup. FURNITURE means boilerplate.
PLAIN = ""
ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"

# Identifies a node by its tag, its first class name or id, and its purpose.
Label = tuple[str, str, str]
# A tree of labels in which repeated siblings, such as the paragraphs of an article, are collapsed into one node.
Layout = tuple[Label, tuple["Layout", ...]]
# The child indices from the root of a layout to a node.
Path = tuple[int, ...]
# A text block: the path of its node, the text, and the number of characters inside links.
Block = tuple[Path, str, int]

# HTML tags, grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TABLE_TAGS = frozenset("table caption thead tbody tfoot tr th td".split())
_TEXT_TAGS = frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption summary".split()
)
PROSE_TAGS = HEADINGS | _TABLE_TAGS | _TEXT_TAGS
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog search".split())
_CONTAINER_TAGS = frozenset(
    "div section article main header hgroup form fieldset legend details center".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "script style title template noscript svg canvas iframe object audio video select textarea button".split()
)
# Maps a start tag to the open tags it implicitly closes, and the scope boundary tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# ARIA roles, and keywords in class names and ids, that commonly mark boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu dialog alertdialog alert".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs consent cookie
    cookies foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Like a browser, the parser flattens elements nested deeper than this; no text is lost.
_MAX_DEPTH = 120
# Maximum number of nodes for identical non-adjacent containers. Any others share the last node, so no text is lost.
# The cost of matching two trees is the product of their widths, so long runs of alternating containers need a cap.
_NODES_PER_CONTAINER = 8

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-ads" do not describe the element's purpose.
_MODIFIER = re.compile(r"(?:has|is|no|with|without|tag|category)[-_]")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


def outline(html: str) -> tuple[Layout, list[Block]]:
    """Return a page's layout and its text blocks in document order, with entities decoded and whitespace collapsed."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    builder.close()
    layout = _build_layout(builder.root, builder.root.characters, in_page_grid=False)
    return layout, [
        (element.path(), text, link_chars)
        for element, text, link_chars in builder.blocks
    ]


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    name: str = ""
    purpose: str = PLAIN
    # A heuristically assigned purpose is discarded if the element turns out to wrap the main content.
    is_guess: bool = False
    is_silent: bool = False
    has_title: bool = False
    has_main: bool = False
    characters: int = 0
    place: int = 0
    children: list["_Element"] = field(default_factory=list)

    def path(self) -> Path:
        return (*self.parent.path(), self.place) if self.parent else ()


class _TreeBuilder(HTMLParser):
    """HTML parser that tracks block elements and elements without visible text on a stack, skipping inline markup."""

    def __init__(self):
        super().__init__()
        self.root = _Element("body")
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open = [self.root]
        self._pieces: list[str] = []
        self._linked = 0
        self._link_depth = 0
        self._after_line_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or bool(
            attrs and _INVISIBLE.search(attributes.get("style", ""))
        )
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
        if tag in _VOID_TAGS:
            self._break_at(tag)
        elif tag in _NON_TEXT_TAGS or (
            tag not in ("html", "body") and (is_hidden or self._open[-1].is_silent)
        ):
            if len(self._open) <= _MAX_DEPTH:
                self._open.append(_Element(tag, is_silent=True))
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if tag in _BLOCK_TAGS and not self._open[-1].is_silent:
            self._end_block()
        self._close(HEADINGS if tag in HEADINGS else {tag})

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_silent:
            self._pieces.append(data)
            self._after_line_break &= data.isspace()
            self._linked += len(data.strip()) if self._link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._close_down_to(1)
        self._end_block()

    def _break_at(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace, and end the block at a second consecutive ``<br>`` or an ``<hr>``."""
        if self._open[-1].is_silent:
            return
        if tag == "hr" or (tag == "br" and self._after_line_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_line_break = True

    def _open_block(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_block()
        if len(self._open) < _MAX_DEPTH:
            names = [
                name
                for name in attributes.get("class", "").split()
                if not _MODIFIER.match(name)
            ]
            # The id of a heading or paragraph describes its subject, not its purpose.
            names += [] if tag in PROSE_TAGS else attributes.get("id", "").split()
            ancestor_purposes = {element.purpose for element in self._open}
            name = "".join(_NAME_WORD.findall(names[0])) if names else ""
            element = _Element(
                tag,
                self._open[-1],
                name,
                *_classify_element(tag, attributes, names, ancestor_purposes),
            )
            element.has_title, element.has_main = tag == "h1", element.purpose == MAIN
            element.parent.children.append(element)
            self._open.append(element)

    def _close_implied(self, tag: str) -> None:
        if self._open[-1].tag == "p" or (
            self._open[-1].tag in HEADINGS and tag in PROSE_TAGS
        ):
            self._close_down_to(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])

    def _close(self, tags: set[str], boundary_tags: set[str] = frozenset()) -> None:
        """Close the innermost open element matching ``tags`` and its descendants, searching up to a boundary tag."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in boundary_tags:
                return
            if self._open[depth].tag in tags:
                self._close_down_to(depth)
                return

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if not element.is_silent:
                self._end_block()
                element.parent.characters += element.characters
                element.parent.has_title |= element.has_title
                element.parent.has_main |= element.has_main or (
                    element.purpose == ARTICLE and element.has_title
                )
            self._open.pop()
        if depth < self._link_depth:
            self._link_depth = 0

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append((self._open[-1], text, self._linked))
            self._open[-1].characters += len(text)
        self._pieces, self._linked = [], 0


def _classify_element(
    tag: str, attributes: dict[str, str], names: list[str], ancestor_purposes: set[str]
) -> tuple[str, bool]:
    """Return an element's purpose based on its markup, and whether the classification is heuristic."""
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    role = attributes.get("role")
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return FURNITURE, False
    if "main" in (tag, role):
        return MAIN, False
    if "article" in (tag, role) and not _COMMENT_WORDS.intersection(names):
        return ARTICLE, False
    is_page_header = (tag == "header" or "header" in words) and not (
        ancestor_purposes & {ARTICLE, MAIN} or words & _ARTICLE_WORDS
    )
    if is_page_header or tag == "form" or words & _BOILERPLATE_WORDS:
        return FURNITURE, True
    return PLAIN, False


def _build_layout(
    element: _Element, page_characters: int, in_page_grid: bool
) -> Layout:
    """Build an element's layout, collapsing repeated siblings and recording each child's index.

    Identical prose siblings are always collapsed; containers only when adjacent or over the node limit. A table that
    contains the title is treated as a layout table, so its elements count as plain containers.
    """
    in_page_grid = element.has_title if element.tag == "table" else in_page_grid
    layouts = [
        _build_layout(child, page_characters, in_page_grid)
        for child in element.children
    ]
    layout_counts = Counter(layouts) if len(layouts) > _NODES_PER_CONTAINER else {}
    children, indices_by_layout = [], {}
    for child, layout in zip(element.children, layouts, strict=True):
        (child_tag, _, child_purpose), _ = layout
        # Only one node is selected as the article, so a long series of articles with the same layout must not be split.
        is_series = (
            child_purpose == ARTICLE
            and layout_counts.get(layout, 0) > _NODES_PER_CONTAINER
        )
        max_nodes = 1 if child_tag in PROSE_TAGS or is_series else _NODES_PER_CONTAINER
        indices = indices_by_layout.setdefault(layout, [])
        if len(indices) < max_nodes and len(children) - 1 not in indices:
            indices.append(len(children))
            children.append(layout)
        child.place = indices[-1]
    tag = "div" if in_page_grid and element.tag in _TABLE_TAGS else element.tag
    wraps_main_content = element.has_main or (
        element.has_title and 2 * element.characters > page_characters
    )
    purpose = PLAIN if element.is_guess and wraps_main_content else element.purpose
    return (tag, element.name, purpose), tuple(children)
