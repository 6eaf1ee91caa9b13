"""Streaming HTML parser that splits a page into text lines and counts the tags for each line."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that group blocks, and all elements that start a new line.
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary "
    "table th tr ul".split(),
)
# Elements without an end tag, and elements whose content is not prose.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and attribute keywords (e.g. in class or id) that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment "
    "comments consent cookie cookies foot footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo replies reply respond sidebar signup sponsor "
    "sponsored subscribe toolbar topbar".split()
)
# These keywords also label article content, so only an exact class name match means boilerplate.
AMBIGUOUS_KEYWORDS = frozenset(
    "copyright disclaimer discussion recommended related share sharing social widget".split()
)

# Modifier classes such as "has-sidebar" describe an element's features or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|no|with|without|tag|category|layout)[-_]\S*"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_AD_SLOT_PATTERN = re.compile(r"data-ad(?:-?(?:client|slot|unit))?$")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Block:
    """A block element spanning the lines from `first` (inclusive) to `stop` (exclusive).

    `furniture` flags boilerplate identified by tag, role or hidden state. `named` flags forms and
    boilerplate keyword matches, and `doubtful` flags ambiguous keyword matches.
    """

    tag: str
    parent: "Block | None"
    first: int
    stop: int = 0
    classes: str = ""
    furniture: bool = False
    named: bool = False
    doubtful: bool = False
    is_header: bool = False
    is_main: bool = False
    children: list["Block"] = field(default_factory=list)


@dataclass(eq=False, slots=True)
class Line:
    """A line of text within a block.

    `plain` counts the characters outside links, and `tags` counts the tags since the previous line.
    `worded` is false if all words are link text. `named` is true if all text is inside inline
    elements that match a boilerplate keyword.
    """

    number: int
    text: str
    plain: int
    tags: int
    block: Block
    worded: bool
    named: bool


@dataclass(slots=True)
class _InlineElement:
    """Tracks an open inline element until its end tag or the end of its enclosing block."""

    tag: str = ""
    depth: int = 0
    nesting: int = 0

    def start(self, tag: str, depth: int, should_open: bool) -> None:
        if self.depth:
            self.nesting += tag == self.tag
        elif should_open:
            self.tag, self.depth, self.nesting = tag, depth, 1

    def end(self, tag: str) -> None:
        self.nesting -= tag == self.tag
        self.depth *= self.nesting > 0


class LineParser(HTMLParser):
    """Collects a page's `lines` and `blocks` in document order in a single pass."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("body", None, 0)]
        self._open = self.blocks[:]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = self._tags = 0
        self._has_own_words = self._has_unnamed_text = False
        self._link = _InlineElement()
        self._unread = _InlineElement()
        self._named = _InlineElement()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in BLOCK_TAGS and tag != "body":
            self._start_block(tag, attributes)
        elif tag in ("br", "hr"):
            self._end_line()
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            depth = len(self._open)
            check_attributes = bool(attributes) and not self._open_tags["pre"]
            self._unread.start(
                tag,
                depth,
                tag in SKIPPED_TAGS or check_attributes and _is_boilerplate(attributes),
            )
            self._named.start(
                tag,
                depth,
                check_attributes and bool(_names(attributes) & BOILERPLATE_KEYWORDS),
            )
            if tag == "a":
                self._link = _InlineElement(tag, depth * ("href" in attributes), 1)
        self._tags += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            while self._end_block() != tag:
                pass
        else:
            for element in (self._link, self._unread, self._named):
                element.end(tag)

    def handle_data(self, data: str) -> None:
        if self._unread.depth:
            return
        self._pieces.append(data)
        if self._link.depth:
            self._linked += len(" ".join(data.split()))
        elif not self._has_own_words:
            self._has_own_words = any(map(str.isalpha, data))
        self._has_unnamed_text |= not (self._named.depth or data.isspace())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do; the base class rejects unknown types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._end_block()

    def _start_block(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_line()
        while self._open[-1].tag == "p" or self._open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._end_block()
        if tag in HEADING_TAGS:
            attributes.pop("id", None)
        block = Block(
            tag, self._open[-1], len(self.lines), classes=attributes.get("class", "")
        )
        names = (
            _names(attributes) | _get_semantic_names(attributes)
            if tag in CONTAINER_TAGS
            else _names(attributes)
        )
        block.furniture = tag in BOILERPLATE_TAGS or _is_boilerplate(attributes)
        matched_keywords = (
            names & BOILERPLATE_KEYWORDS
            or AMBIGUOUS_KEYWORDS.intersection(block.classes.split())
        )
        block.named = tag == "form" or bool(matched_keywords)
        block.doubtful = bool(names & AMBIGUOUS_KEYWORDS)
        block.is_header = tag == "header" or "header" in names
        block.is_main = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        block.parent.children.append(block)
        self.blocks.append(block)
        self._open.append(block)
        self._open_tags[tag] += 1

    def _end_block(self) -> str:
        for element in (self._link, self._unread, self._named):
            element.depth *= element.depth < len(self._open)
        self._end_line()
        block = self._open.pop()
        block.stop = len(self.lines)
        self._open_tags[block.tag] -= 1
        return block.tag

    def _end_line(self) -> None:
        if self._unread.depth or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            has_plain_text = self._has_own_words or not self._linked
            block = self._open[-1]
            plain_chars = max(0, len(text) - self._linked) * has_plain_text
            is_boilerplate = not self._has_unnamed_text
            self.lines.append(
                Line(
                    len(self.lines),
                    text,
                    plain_chars,
                    self._tags,
                    block,
                    has_plain_text,
                    is_boilerplate,
                )
            )
            self._tags = 0
        self._pieces, self._linked = [], 0
        self._has_own_words = self._has_unnamed_text = False


def _names(attributes: dict[str, str]) -> set[str]:
    class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    return {
        word.lower()
        for word in _WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", class_and_id))
    }


def _get_semantic_names(attributes: dict[str, str]) -> set[str]:
    """Extract a container's keywords from microdata, a one-word ARIA label or ad slot attributes."""
    microdata = f"{attributes.get('itemprop', '')} {attributes.get('itemtype', '').rpartition('/')[2]}"
    names = {
        word.lower()
        for word in (
            *_WORD_PATTERN.findall(microdata),
            attributes.get("aria-label", "").strip(),
        )
    }
    return names | {"ad"} if any(map(_AD_SLOT_PATTERN.match, attributes)) else names


def _is_boilerplate(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
