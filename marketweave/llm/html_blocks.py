"""Parse an HTML page into leaf blocks: the runs of text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Element categories from the HTML standard.
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that contain paragraphs, as opposed to paragraph-level or inline elements.
_CONTAINER_TAGS = set(
    "article aside body dialog div footer form header main nav section td".split()
)
# Maps a start tag to (open tags it implicitly closes, boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Keywords for inferring an element's role from its tag, class, id and role. The first match wins.
ROLE_KEYWORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads advert advertisement advertising adverts banner promo sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog gdpr modal notice overlay popup",
    "form": "form login newsletter search signup subscribe",
    "links": "pager pagination popular recommended related share sharing social tags trending",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation toolbar",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "head header logo masthead top topbar",
    "content": "article content entry main post prose story",
}
_ROLE_KEYWORD_SETS = {role: set(words.split()) for role, words in ROLE_KEYWORDS.items()}
_NAME_TOKEN_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# A class such as has-sidebar or tag-social describes the page, not the element it is set on.
_QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
# Python rejects integers with thousands of digits; far shorter ones already exceed Unicode's range.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element that stores its inherited state to avoid walking up a deep tree.

    ``ancestry`` holds the block tags and roles of the element and its ancestors. ``role`` is the
    innermost of those roles, and ``marked_by`` is the element that set it. ``holder`` is the block
    element that owns the text, and ``container`` is the nearest paragraph container above that.
    """

    tag: str
    ancestry: frozenset[str] = frozenset()
    role: str = "none"
    hidden: bool = False
    linked: bool = False
    holder: Element | None = None
    container: Element | None = None
    marked_by: Element | None = None


@dataclass(frozen=True, slots=True)
class Block:
    """A leaf block's text, its link character count, and the element holding the most text."""

    text: str
    link_chars: int
    element: Element


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    Malformed HTML is accepted: missing end tags are implied and unmatched ones are ignored.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(maxsize=4096)
def _infer_role(tag: str, names: str) -> str | None:
    words = {
        tag,
        *map(str.lower, _NAME_TOKEN_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names))),
    }
    return next(
        (role for role, keywords in _ROLE_KEYWORD_SETS.items() if words & keywords),
        None,
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("root")
        root.holder = root.container = root
        self.blocks: list[Block] = []
        self._open, self._depths = [root], {}
        self._pieces: list[str] = []
        self._chars_in: Counter[Element] = Counter()

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is only needed for error messages."""
        return end

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _BLOCK_TAGS:
            self._close(
                {"p", *(HEADING_TAGS if tag in HEADING_TAGS or tag == "p" else ())},
                _NON_TEXT_TAGS,
            )
            if not self._open[-1].hidden:
                self.end_block()
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.handle_data(" ")
        # Skip <head>: its end tag is optional, and its children are hidden by their own tags.
        if tag not in _VOID_TAGS and tag != "head":
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(
                _create_child_element(self._open[-1], tag, dict(attributes))
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].hidden:
            self.end_block()
        if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or tag == "a":
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, set())
        else:
            self._close({tag}, _CONTAINER_TAGS)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            self._pieces.append(data)
            self._chars_in[element] += len(data.strip())

    def end_block(self) -> None:
        """Flush the buffered text into a block."""
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = sum(
                chars for element, chars in self._chars_in.items() if element.linked
            )
            self.blocks.append(
                Block(text, link_chars, max(self._chars_in, key=self._chars_in.get))
            )
        self._pieces, self._chars_in = [], Counter()

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _close(self, tags: set[str], boundary_tags: set[str]) -> None:
        """Close the innermost match and its descendants, unless a boundary tag is open in it."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            for element in self._open[depth:]:
                self._depths[element.tag].pop()
                if not self._depths[element.tag]:
                    del self._depths[element.tag]
            del self._open[depth:]


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> Element:
    use_attrs = attributes and tag not in ("html", "body")
    names = (
        " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        if use_attrs
        else ""
    )
    role = _infer_role(tag, names)
    own_entries = {f"role:{role}"} if role else set()
    if tag in _BLOCK_TAGS:
        own_entries.add(tag)
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    parent_block = parent.holder
    child = Element(
        tag,
        (
            parent.ancestry
            if own_entries <= parent.ancestry
            else parent.ancestry | own_entries
        ),
        role or parent.role,
        parent.hidden or tag in _NON_TEXT_TAGS or bool(is_hidden and use_attrs),
        parent.linked or tag == "a" and "href" in attributes,
        parent_block,
        (
            parent_block
            if tag in _BLOCK_TAGS and parent_block.tag in _CONTAINER_TAGS
            else parent_block.container
        ),
    )
    if tag in _BLOCK_TAGS:
        child.holder = child
    child.marked_by = child if role else parent.marked_by
    return child
