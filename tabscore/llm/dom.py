"""A lenient HTML parser that builds a tree of block elements and text nodes."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Element categories, following the HTML standard.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTAINER_TAGS = _VOID_TAGS | {"", "html", "head", "body"}
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Tags and class, id or role keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_AD_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sidebar social sponsor subscribe
    widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry main post story".split())

_MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING_PATTERN = re.compile(r"""(?<![^\s"'])/\Z""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """A block element, or a text node whose ``text`` has ``n_linked`` characters inside links.

    ``names`` holds the words in the class, id, role and itemprop attributes. ``is_furniture`` is
    true when the tag or names mark the element as boilerplate.
    """

    tag: str
    names: frozenset[str] = frozenset()
    is_furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    n_linked: int = 0
    has_line_breaks: bool = False


def _parse_names_and_visibility(attributes: str) -> tuple[frozenset[str], bool]:
    if not attributes:
        return frozenset(), True
    attrs = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    raw_names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    return (
        frozenset(map(str.lower, _NAME_WORD_PATTERN.findall(raw_names))),
        not is_hidden,
    )


class _TreeBuilder:
    def __init__(self):
        self.root = Node("body")
        # Stack of open elements as (tag, block that receives its text, or None to discard it).
        self._open: list[tuple[str, Node | None]] = [("", self.root)]
        self._open_blocks = [0]
        self._n_open = Counter()
        self._run, self._n_linked = [], 0

    def add_text(self, text: str) -> None:
        if self._open[-1][1] is not None:
            self._run.append(text)
            if self._n_open["a"]:
                self._n_linked += len(text)

    def break_line(self) -> None:
        self.add_text(" ")
        if (block := self._open[-1][1]) is not None:
            block.has_line_breaks = True

    def end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                block = next(
                    node for _, node in reversed(self._open) if node is not None
                )
                n_linked = min(self._n_linked, len(text))
                block.children.append(Node(TEXT_TAG, text=text, n_linked=n_linked))
            self._run, self._n_linked = [], 0

    def _pop(self) -> str:
        tag, node = self._open[-1]
        if tag in _BLOCK_TAGS:
            if node is not None:
                self.end_run()
            self._open_blocks.pop()
        self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def close(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.add_text(" ")

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        while is_block and len(self._open_blocks) > 1:
            parent_tag, block = self._open[self._open_blocks[-1]]
            in_skipped_subtree = block is not self._open[-1][1]
            if in_skipped_subtree or (
                parent_tag != "p" and parent_tag not in _IMPLIED_END_TAGS.get(tag, ())
            ):
                break
            self.close(parent_tag)

        names, is_visible = _parse_names_and_visibility(attributes)
        is_boilerplate = tag in _BOILERPLATE_TAGS or not names.isdisjoint(
            _BOILERPLATE_KEYWORDS
        )
        if tag == "article" and self._n_open["article"]:
            is_boilerplate = True
        elif tag == "header" or "header" in names:
            in_article = (
                self._n_open["article"]
                or self._n_open["main"]
                or names & _ARTICLE_KEYWORDS
            )
            is_boilerplate = is_boilerplate or not in_article
        node = self._open[-1][1]
        if (
            not is_visible
            or tag in _NON_PROSE_TAGS
            or (not is_block and names & _AD_KEYWORDS)
        ):
            node = None
        elif is_block and node is not None:
            self.end_run()
            if len(self._open_blocks) < _MAX_DEPTH:
                node.children.append(Node(tag, names, is_boilerplate))
                node = node.children[-1]
        if is_block:
            self._open_blocks.append(len(self._open))
        self._open.append((tag, node))
        self._n_open[tag] += 1


def parse(html: str) -> Node:
    """Parse HTML into a body node, skipping scripts, styles, comments, controls and hidden elements.

    Inline markup is flattened to text, character references are decoded, and whitespace within a
    text node is collapsed. Missing end tags are inferred and unmatched ones are ignored. Text in
    elements nested beyond the depth limit is attached to an ancestor.
    """
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.add_text(unescape(html[pos : match.start()]))
        (is_end_tag, tag, attributes), pos = match.groups(""), match.end()
        tag = tag.lower()
        if tag in ("br", "hr"):
            builder.break_line()
        elif is_end_tag:
            builder.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        elif tag in _BLOCK_TAGS or not (
            tag in _NON_CONTAINER_TAGS or _SELF_CLOSING_PATTERN.search(attributes)
        ):
            builder.open(tag, attributes)
    builder.add_text(unescape(html[pos:]))
    builder.end_run()
    return builder.root
