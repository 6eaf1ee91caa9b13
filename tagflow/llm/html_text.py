"""Main-text extraction from web pages by tag ratios (Weninger, Hsu and Han, 2010).

A text-to-tag ratio is computed for each line. The ratios are smoothed with a Gaussian kernel and
thresholded into two clusters. The high-density cluster determines which element is the article,
and which of its nested blocks, links, and leading and trailing lines are kept.
"""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import compress
from math import prod

import numpy as np
from pyspark.sql import DataFrame

from tagflow.llm.batches import with_arrow_columns, lengths_to_offsets, to_valid_utf8
from tagflow.llm.html_lines import CONTAINER_TAGS, HEADING_TAGS, Block, Line, LineParser

SIGMA = 1.0

# Density multipliers for lines in a block with an ambiguous keyword, in a bare div among
# paragraphs, and in a div peripheral to the paragraphs of an article without semantic markup.
_DOUBTFUL, _BARE, _APART = 0.7, 0.55, 0.1
# Score multipliers for explicit article/main markup, and for each weaker article signal.
_MARKED_WEIGHT, _HINT_WEIGHT = 500, 8

# Overlong decimal character references, which are invalid and can exceed Python's int parsing limit.
_ENDLESS_NUMBER = re.compile(r"&#\d{100,};?")


def extract_main_text(
    pages: DataFrame, sigma: float = SIGMA, html_column: str = "html"
) -> DataFrame:
    """Add or replace the `text` column with each full page's article text, without boilerplate.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines in document order. `<br>` ends a block. `sigma` is the standard
    deviation of the smoothing kernel, in lines.

    Null or empty HTML and pages without prose yield an empty string. Malformed markup is parsed on
    a best-effort basis, and ties between equally dense regions go to the first. All rows, including
    duplicates, and all other columns are preserved. Empty input yields no rows. Does not shuffle.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    return with_arrow_columns(
        pages,
        [to_valid_utf8(html_column)],
        lambda html_batch: [
            [extract_page_text(html, sigma) for html in html_batch.to_pylist()]
        ],
        "text string",
    )


def extract_page_text(html: str, sigma: float = SIGMA) -> str:
    """Extract the article text from a single HTML page."""
    parser = LineParser()
    html_without_bom = html.removeprefix("\N{BYTE ORDER MARK}")
    parser.feed(_ENDLESS_NUMBER.sub("\N{REPLACEMENT CHARACTER}", html_without_bom))
    parser.close()
    contexts = _build_block_contexts(parser.blocks, parser.lines)
    lines = [line for line in parser.lines if contexts[line.block].allows(line)]
    if not any(line.plain for line in lines):
        return ""
    sections = _find_article_elements(parser.blocks, contexts, lines, sigma)
    section_lines = [
        line for line in lines if sections[0].first <= line.number < sections[-1].stop
    ]
    return "\n".join(
        line.text
        for line in _select_article_lines(sections, contexts, section_lines, sigma)
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a Gaussian kernel."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def upper_cluster(values: np.ndarray, eligible: np.ndarray) -> np.ndarray:
    """Return a mask of the eligible values in the upper cluster.

    Uses one-dimensional k-means with k=2 and the lower centroid fixed at 0.
    """
    is_high = eligible & (values >= values[eligible].max() / 2)
    while (
        expanded := eligible & (values >= values[is_high].mean() / 2)
    ).sum() > is_high.sum():
        is_high = expanded
    return is_high


def _compute_text_densities(lines: list[Line], weights: list[float]) -> np.ndarray:
    """Return weighted text-to-tag ratios, log-scaled so that one long paragraph cannot dominate."""
    return np.log1p([line.plain / max(line.tags, 1) for line in lines]) * weights


@dataclass(slots=True)
class _BlockContext:
    """Context that a block inherits from its ancestors.

    `holder` is the block's container, and `box` is the nearest block with an ambiguous keyword.
    """

    holder: Block
    article: Block | None = None
    box: Block | None = None
    furniture: bool = False
    in_main: bool = False
    in_header: bool = False

    def allows(self, line: Line) -> bool:
        """Return whether the line can be article text. In article headers, only headings can."""
        is_title = self.in_main and line.block.tag in HEADING_TAGS
        return not (self.furniture or line.named or self.in_header and not is_title)


def _build_block_contexts(
    blocks: list[Block], lines: list[Line]
) -> dict[Block, _BlockContext]:
    char_offsets = lengths_to_offsets([line.plain for line in lines])
    h1_offsets = lengths_to_offsets([line.block.tag == "h1" for line in lines])
    main_blocks = [
        block for block in blocks if block.is_main and block.first < block.stop
    ]
    main_element = next((block for block in main_blocks if block.tag == "main"), None)

    def contains(block: Block, inner: Block | None) -> bool:
        return (
            inner is not None
            and block.first <= inner.first
            and inner.stop <= block.stop
        )

    def has_most_text(block: Block, outer: Block) -> bool:
        return (
            2 * (char_offsets[block.stop] - char_offsets[block.first])
            > char_offsets[outer.stop] - char_offsets[outer.first]
        )

    def wraps_article(block: Block) -> bool:
        """Return whether a block that looks like boilerplate actually contains the article."""
        if h1_offsets[block.stop] > h1_offsets[block.first]:
            return (
                block.is_main
                or contains(block, main_element)
                or has_most_text(block, blocks[0])
            )
        # Some frameworks wrap the whole page in a single form.
        if block.tag == "form":
            return (
                contains(block, main_blocks[0])
                if main_blocks
                else has_most_text(block, blocks[0])
            )
        follows_title = block.first and lines[block.first - 1].block.tag == "h1"
        is_body = (
            follows_title
            and block.stop > block.first + 1
            and has_most_text(block, block.parent)
        )
        return is_body or contains(block, main_element)

    contexts = {blocks[0]: _BlockContext(blocks[0])}
    for block in blocks[1:]:
        parent_ctx = contexts[block.parent]
        is_wrapper = (block.named or block.is_header) and wraps_article(block)
        is_paragraph = (
            block.stop == block.first + 1 and lines[block.first].block is block
        )
        is_container = block.is_main or block.tag in CONTAINER_TAGS and not is_paragraph
        # Treat an article nested in another article as a user comment.
        is_comment = (
            block.tag == "article"
            and parent_ctx.article is not None
            and not wraps_article(block)
        )
        contexts[block] = _BlockContext(
            block if is_container else parent_ctx.holder,
            block if block.tag == "article" else parent_ctx.article,
            None if block.is_main else block if block.doubtful else parent_ctx.box,
            parent_ctx.furniture
            or block.furniture
            or is_comment
            or block.named
            and not is_wrapper,
            parent_ctx.in_main or block.is_main,
            parent_ctx.in_header or block.is_header and not is_wrapper,
        )
    return contexts


def _find_article_elements(
    blocks: list[Block],
    contexts: dict[Block, _BlockContext],
    lines: list[Line],
    sigma: float,
) -> list[Block]:
    """Return the element with the top content score, its sibling sections and leading headings."""
    line_contexts = [contexts[line.block] for line in lines]
    containers = [ctx.article or ctx.holder for ctx in line_contexts]
    densities = _compute_text_densities(
        lines, [_DOUBTFUL if ctx.box else 1 for ctx in line_contexts]
    )
    smoothed = smooth(densities, sigma)
    main_mask = (densities > 0) & [ctx.in_main for ctx in line_contexts]
    content_mask = upper_cluster(smoothed, densities > 0)
    if main_mask.any():
        content_mask |= upper_cluster(smoothed, main_mask)

    # The title is the first top-ranked heading. Each heading belongs to the content following it.
    headings = [line for line in lines if line.block.tag in HEADING_TAGS]
    title = min(headings, key=lambda line: line.block.tag, default=None)
    char_counts, line_counts, blocks_with_heading, title_container, pending_headings = (
        Counter(),
        Counter(),
        set(),
        None,
        [],
    )
    for line, container, is_content in zip(lines, containers, content_mask):
        if is_content:
            char_counts[container] += line.plain
            line_counts[container] += 1
        if line.block.tag in HEADING_TAGS:
            pending_headings.append(line)
        elif pending_headings and is_content:
            blocks_with_heading.add(container)
            title_container, pending_headings = (
                container if title in pending_headings else title_container
            ), []

    def score_block(block: Block) -> int:
        num_hints = (block is title_container) + (
            block in blocks_with_heading or bool(block.classes)
        )
        return (
            char_counts[block]
            * _MARKED_WEIGHT ** contexts[block].in_main
            * _HINT_WEIGHT**num_hints
        )

    best = max(char_counts, key=score_block)
    while not best.is_main and best.parent and best.parent.parent:
        outer = contexts[best.parent].holder
        if line_counts[outer] < 2 or outer.parent is None:
            break
        best = outer

    def is_sibling_section(block: Block) -> bool:
        is_similar = (block.parent, block.tag, block.classes) == (
            best.parent,
            best.tag,
            best.classes,
        )
        if not is_similar or best.is_main:
            return False
        is_continuation = (
            bool(block.classes)
            or block in blocks_with_heading
            or best is not title_container
            and line_counts[block] > 1
        )
        return block.tag == "section" or line_counts[block] > 0 and is_continuation

    sections = [block for block in blocks if block is best or is_sibling_section(block)]
    # Include the headings directly before the element, skipping any link-only lines in between.
    for line in reversed([line for line in lines if line.number < sections[0].first]):
        is_heading = line.block.tag in HEADING_TAGS
        if (
            contexts[line.block].article is not contexts[best].article
            or line.worded
            and not is_heading
        ):
            break
        if is_heading and (line.worded or contexts[line.block].in_main):
            sections.insert(0, line.block)
    return sections


def _select_article_lines(
    sections: list[Block],
    contexts: dict[Block, _BlockContext],
    lines: list[Line],
    sigma: float,
) -> list[Line]:
    """Return the article's content lines and the low-density lines that continue them.

    A penalized block is kept or dropped as a unit, depending on whether it has a content line. The
    same applies to a div before the first content line or after the last. A link-only line must
    itself be classified as content, unless it is a heading or in a list with non-link text.
    """
    peripheral_lines = _find_peripheral_div_lines(sections[-1], contexts, lines)
    line_contexts = [contexts[line.block] for line in lines]
    net_div_chars = Counter()
    for line, ctx in zip(lines, line_contexts):
        net_div_chars[ctx.holder] += (
            line.plain if line.block.tag == "div" else -line.plain
        )
    weights, penalized_blocks = [], []
    for line, ctx in zip(lines, line_contexts):
        is_bare_div = line.block.tag == "div" and line.block is not ctx.holder
        penalties = {
            _APART: line.number in peripheral_lines and line.block,
            _BARE: is_bare_div and net_div_chars[ctx.holder] < 0 and line.block,
            _DOUBTFUL: ctx.box is not contexts[sections[-1]].box and ctx.box,
        }
        weights.append(prod(weight for weight, block in penalties.items() if block))
        penalized_blocks.append(next(filter(None, penalties.values()), None))
    # Smoothing lets dense neighbours boost a low-density line, unless that line is penalized.
    densities = _compute_text_densities(lines, weights)
    boosted = np.maximum(densities, smooth(densities, sigma) * np.equal(weights, 1))
    content_mask = upper_cluster(boosted, np.ones(len(lines), bool))

    first, last = np.flatnonzero(content_mask)[[0, -1]]
    content_blocks = {
        *sections,
        *compress(penalized_blocks, content_mask),
        *(ctx.holder for ctx in compress(line_contexts, content_mask)),
    }
    text_lists = {
        line.block.parent for line in lines if line.worded and line.block.tag == "li"
    }

    def is_continuation(index: int, line: Line) -> bool:
        container = line_contexts[index].holder
        tag = line.block.tag
        if not (line.worded or tag in HEADING_TAGS or line.block.parent in text_lists):
            return False
        if penalized_blocks[index]:
            return penalized_blocks[index] in content_blocks or tag == "h1"
        in_sparse_div = (
            container.tag == "div"
            and container not in content_blocks
            and tag in ("p", "div")
        )
        return first < index < last or not in_sparse_div

    return [
        line
        for index, line in enumerate(lines)
        if content_mask[index] or is_continuation(index, line)
    ]


def _find_peripheral_div_lines(
    root: Block, contexts: dict[Block, _BlockContext], lines: list[Line]
) -> set[int]:
    """Return the line numbers of divs surrounding an article that has no dedicated element.

    If the paragraphs are directly in the body, all sibling divs count. Otherwise only classless
    divs after the last paragraph count, provided there are at least two and none has a heading.
    """
    paragraph_lines = [
        line.number
        for line in lines
        if line.block.tag == "p" and contexts[line.block].holder is root
    ]
    if root.is_main or not paragraph_lines:
        return set()
    divs = [
        child
        for child in root.children
        if child.tag == "div" and child.first < child.stop
    ]
    if root.parent:
        divs = [
            div for div in divs if div.first > paragraph_lines[-1] and not div.classes
        ]
    div_lines = {number for div in divs for number in range(div.first, div.stop)}
    has_heading = any(
        line.block.tag in HEADING_TAGS and line.number in div_lines for line in lines
    )
    return set() if root.parent and (len(divs) < 2 or has_heading) else div_lines
