"""Main text extraction from web pages using wrapper induction.

Each host's pages are hashed into groups ("panels") of a few dozen, so every page contributes to the
wrapper used to extract it, and large hosts are spread across many tasks. Text that is constant in
its slot across a group is treated as template. Among the variable slots, the one with the most
prose holds the article; markup distinguishes it from other variable content, such as reader
comments and ads.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    xxhash64,
)

from tabscore.llm.batches import slice_batches, iter_sorted_groups
from tabscore.llm.dom import HEADING_TAGS, TEXT_TAG, Node, parse
from tabscore.llm.wrappers import Slot, Wrapper
from tabscore.operators.joins import join_lookup
from tabscore.sources.workspace import stage

PAGES_PER_GROUP = 48

# Minimum (fraction, count) of a group's distinct pages that must contain a text for it to be
# template. Articles can share a title or a quotation, so their slots use stricter thresholds.
_TEMPLATE_THRESHOLDS = (0.6, 2)
_PROSE_TEMPLATE_THRESHOLDS = (0.9, 4)
# Minimum (repeat rate above the baseline, text count) for a slot to be classified as rotating.
_ROTATING_TEXT_THRESHOLDS = (0.6, 6)

_TEMPLATE_WEIGHT = 0.05
_HEADLINE_WEIGHT = 3
_MENU_LINK_DENSITY = 0.7
_MIN_VARYING_RATIO = 0.2

_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody thead tr ul".split()
)
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


@dataclass(eq=False)
class _TextBlock:
    """A text node with its ancestor path and nearest paragraph container."""

    text: str
    n_linked: int
    slot: Slot
    path: tuple[Node, ...]
    container: Node
    container_slot: Slot
    is_constant: bool = False

    @property
    def is_headline(self) -> bool:
        return self.path[-1].tag == "h1" and not self.is_constant


def _descendants(root: Node) -> list[Node]:
    nodes = [root]
    for node in nodes:
        nodes += node.children
    return nodes


def _prose_length(nodes: list[Node]) -> int:
    return sum(len(node.text) - node.n_linked for node in nodes)


def _is_article_wrapper(node: Node, page: Node) -> bool:
    """Check if a boilerplate node wraps the article, e.g. a page-wide form or ``with-sidebar``."""
    if node.tag in ("aside", "footer", "header", "nav"):
        return False
    subtree = _descendants(node)
    tags = {descendant.tag for descendant in subtree}
    if "h1" not in tags or "main" in tags:
        return "main" in tags
    return "article" in tags or 2 * _prose_length(subtree) > _prose_length(
        _descendants(page)
    )


def _is_paragraph_container(node: Node) -> bool:
    if node.tag in _PROSE_TAGS:
        return False
    has_blocks = any(child.tag != TEXT_TAG for child in node.children)
    return has_blocks or node.has_line_breaks or node.tag in ("article", "main")


def _extract_blocks(page: Node, slots: dict[Node, Slot]) -> list[_TextBlock]:
    """Return the text blocks outside boilerplate elements, in document order."""
    blocks = []

    def visit(path: tuple[Node, ...], container: Node) -> None:
        for node in path[-1].children:
            if node.tag == TEXT_TAG:
                blocks.append(
                    _TextBlock(
                        node.text,
                        node.n_linked,
                        slots[node],
                        path,
                        container,
                        slots[container],
                    )
                )
            elif not node.is_furniture or _is_article_wrapper(node, page):
                visit(
                    (*path, node), node if _is_paragraph_container(node) else container
                )

    visit((page,), page)
    return blocks


def _mark_template_blocks(pages: list[list[_TextBlock]]) -> None:
    distinct_pages = {
        frozenset((block.slot, block.text) for block in page) for page in pages if page
    }
    page_counts = Counter(slot_text for page in distinct_pages for slot_text in page)
    distinct_chars = Counter()
    n_texts = Counter()
    n_repeated = Counter()
    for (slot, text), count in page_counts.items():
        distinct_chars[slot] += len(text)
        n_texts[slot] += count
        n_repeated[slot] += count * (count > 1)
    max_chars = max(distinct_chars.values(), default=0)
    repeat_rates = {slot: n_repeated[slot] / n_texts[slot] for slot in n_texts}
    baseline = max(
        (
            repeat_rates[slot]
            for slot in distinct_chars
            if distinct_chars[slot] == max_chars
        ),
        default=0,
    )
    # A slot that rotates through a few texts is also template, unless the articles repeat too.
    rotating_slots = {
        slot
        for slot, rate in repeat_rates.items()
        if rate - baseline >= _ROTATING_TEXT_THRESHOLDS[0]
        and n_texts[slot] >= _ROTATING_TEXT_THRESHOLDS[1]
    }
    for block in chain.from_iterable(pages):
        in_prose = distinct_chars[block.slot] == max_chars or _find_article_element(
            block
        )
        min_fraction, min_pages = (
            _PROSE_TEMPLATE_THRESHOLDS if in_prose else _TEMPLATE_THRESHOLDS
        )
        is_static = page_counts[block.slot, block.text] >= max(
            min_pages, min_fraction * len(distinct_pages)
        )
        is_rotating = (
            block.slot in rotating_slots and block.path[-1].tag not in HEADING_TAGS
        )
        block.is_constant = is_static or is_rotating


def _container_weights(page: list[_TextBlock]) -> dict[Node, tuple[float, _TextBlock]]:
    """Map each container to the weighted length of the prose directly in it and its first block."""
    weights, first_blocks = Counter(), {}
    for block in page:
        weight = _TEMPLATE_WEIGHT if block.is_constant else 1
        weights[block.container] += weight * (len(block.text) - block.n_linked)
        first_blocks.setdefault(block.container, block)
    # An article starts at the first paragraph after a headline.
    content_blocks = [
        b
        for b in page
        if b.is_headline or (b.path[-1].tag == "p" and not b.is_constant)
    ]
    lead_blocks = [
        block for previous, block in pairwise(content_blocks) if previous.is_headline
    ]
    for container in {
        b.container for b in lead_blocks + [b for b in content_blocks if b.is_headline]
    }:
        weights[container] *= _HEADLINE_WEIGHT
    return {
        container: (weight, first_blocks[container])
        for container, weight in weights.items()
    }


def _find_article_element(block: _TextBlock) -> Node | None:
    return next((node for node in block.path if node.tag == "article"), None)


def _expand_container(block: _TextBlock) -> Node:
    """Return the block's container, or the ancestor that also spans its similar sibling sections."""
    depth = block.path.index(block.container)
    while depth:
        parent, node = block.path[depth - 1 : depth + 1]
        similar_nodes = [
            c for c in parent.children if (c.tag, c.names) == (node.tag, node.names)
        ]
        if len(similar_nodes) < 2 or not (node.names or node.tag == "section"):
            break
        depth -= 1
    return block.path[depth]


def _are_duplicate_pages(blocks: list[_TextBlock]) -> bool:
    """Check if so little text varies that the pages are duplicates of one article, not template."""
    n_varying_chars = sum(len(block.text) for block in blocks if not block.is_constant)
    return n_varying_chars < _MIN_VARYING_RATIO * sum(
        len(block.text) for block in blocks
    )


def _is_record_list(element: Node) -> bool:
    """Check if the element holds several similar sibling containers, as in a comment thread."""
    sibling_counts = Counter(
        (node, child.tag, child.names)
        for node in _descendants(element)
        for child in node.children
        if child.tag != "section" and _is_paragraph_container(child)
    )
    return max(sibling_counts.values(), default=0) > 1


def _trim_trailing_boilerplate(
    page: list[_TextBlock], indices: list[int], root: Node
) -> list[int]:
    """Truncate at the first child after the root's prose that has a template title or record list."""
    direct_indices = [
        i for i in indices if page[i].container is root and not page[i].is_constant
    ]
    if all(page[i].path[-1].tag in HEADING_TAGS for i in direct_indices):
        return indices
    depth = page[direct_indices[-1]].path.index(root)
    trailing_indices = [
        i for i in indices if i > direct_indices[-1] and page[i].container is not root
    ]
    for child, (start, *_) in groupby(
        trailing_indices, lambda i: page[i].path[depth + 1]
    ):
        if page[start].is_constant or _is_record_list(child):
            return [i for i in indices if i < start]
    return indices


def _select_article_blocks(
    page: list[_TextBlock], slot_weights: Counter
) -> list[_TextBlock]:
    """Return the blocks from the headline to the end of the main content element."""
    if not page:
        return []
    candidates = list(_container_weights(page).values())
    titled_articles = {
        _find_article_element(block) for block in page if block.is_headline
    } - {None}
    candidates = [
        c for c in candidates if _find_article_element(c[1]) in titled_articles
    ] or candidates
    _, best_block = max(
        candidates, key=lambda c: c[0] + slot_weights[c[1].container_slot]
    )
    root = _find_article_element(best_block) or _expand_container(best_block)
    indices = [i for i, block in enumerate(page) if root in block.path]
    if root is best_block.container and root.tag != "article":
        indices = _trim_trailing_boilerplate(page, indices, root)
    is_duplicate = _are_duplicate_pages([page[i] for i in indices])
    headline_indices = [
        i
        for i, block in enumerate(page[: indices[-1] + 1])
        if block.is_headline or (is_duplicate and block.path[-1].tag == "h1")
    ]
    return page[min([indices[0], *headline_indices[-1:]]) : indices[-1] + 1]


def extract_site_texts(html_pages: Sequence[str]) -> list[str]:
    """Extract the main text of pages from one site. A single page relies on markup alone."""
    wrapper = Wrapper()
    pages = [
        _extract_blocks(tree, wrapper.align(tree)) for tree in map(parse, html_pages)
    ]
    _mark_template_blocks(pages)

    slot_weights, link_excess = Counter(), Counter()
    for page in pages:
        max_weights = Counter()
        for weight, block in _container_weights(page).values():
            slot = block.container_slot
            max_weights[slot] = max(max_weights[slot], weight / len(pages))
        slot_weights.update(max_weights)
        for block in page:
            if block.path[-1].tag not in HEADING_TAGS:
                link_excess[block.slot] += block.n_linked - _MENU_LINK_DENSITY * len(
                    block.text
                )
    articles = [
        [
            block
            for block in _select_article_blocks(page, slot_weights)
            if link_excess[block.slot] <= 0
        ]
        for page in pages
    ]
    are_duplicates = _are_duplicate_pages(
        [block for article in articles for block in article]
    )
    return [
        " ".join(
            block.text for block in article if are_duplicates or not block.is_constant
        )
        for article in articles
    ]


def extract_main_text(
    pages: DataFrame, panel_pages: int = PAGES_PER_GROUP
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row, ignoring other columns.

    Blocks are joined with a single space in document order. Pages with no article, including null
    or empty ``html``, get an empty text. Pages whose ``url`` has no host are treated as one site.
    Duplicate pages each produce a row and do not cause their article to be classified as template.
    """
    pages_with_host = pages.select(
        col("page_id").cast("bigint"),
        "url",
        make_valid_utf8(coalesce("html", lit(""))).alias("html"),
        xxhash64(regexp_extract(lower("url"), _HOST_PATTERN, 1)).alias("host"),
    )
    large_hosts = stage(
        pages_with_host.groupBy("host")
        .agg(ceil(F.count("*") / panel_pages).alias("n_panels"))
        .where("n_panels > 1")
    )
    salt = pmod(xxhash64("page_id", "url"), coalesce("n_panels", lit(1)))
    salted_pages = join_lookup(pages_with_host, large_hosts, ["host"]).select(
        "page_id", "url", "html", xxhash64("host", salt).alias("panel")
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group_batches in iter_sorted_groups(
            slice_batches(batches, "html"), "panel"
        ):
            rows = (
                row
                for batch in group_batches
                for row in zip(*batch.to_pydict().values())
            )
            while chunk := list(islice(rows, 2 * panel_pages)):
                page_ids, urls, html_pages, _ = zip(*chunk)
                yield pa.record_batch(
                    {
                        "page_id": pa.array(page_ids, pa.int64()),
                        "url": pa.array(urls, pa.string()),
                        "text": pa.array(extract_site_texts(html_pages), pa.string()),
                    }
                )

    sorted_pages = salted_pages.repartition("panel").sortWithinPartitions(
        "panel", "page_id", "url", "html"
    )
    return sorted_pages.mapInArrow(
        extract_partition, "page_id bigint, url string, text string"
    )
