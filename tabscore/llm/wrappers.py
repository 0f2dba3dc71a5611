"""Wrapper induction: merge a site's DOM trees using simple tree matching (Yang, 1991)."""

from collections import Counter
from dataclasses import dataclass, field

from tabscore.llm.dom import Node

# Maximum distinct children per element, to bound matching cost. The rest use the parent's slot.
_MAX_KINDS = 48
# These tags define page layout, so the first few same-shape siblings are distinguished by position.
_LAYOUT_TAGS = frozenset(["div", "section", "td"])
_LAYOUT_POSITIONS = 4


@dataclass(eq=False)
class Slot:
    """A node in the wrapper tree, shared by the matching elements of all pages."""

    tag: str
    names: frozenset[str]
    children: list["Slot"] = field(default_factory=list)


@dataclass(eq=False)
class _Shape:
    """An element's structure, with text removed and children deduplicated."""

    tag: str
    names: frozenset[str]
    children: tuple["_Shape", ...]


# The slot assigned to a shape, and the placements of the shape's children.
_Placement = tuple[Slot, list["_Placement"]]


class Wrapper:
    """A site template, extended incrementally as pages are aligned to it."""

    def __init__(self):
        self._root = Slot("body", frozenset())
        self._shapes: dict[tuple, _Shape] = {}
        self._placements: dict[_Shape, _Placement] = {}

    def align(self, page: Node) -> dict[Node, Slot]:
        """Map each node of a page to its slot. Alignments are cached by page shape."""
        child_indices: dict[Node, int] = {}
        shape = self._shape(page, child_indices)
        if shape not in self._placements:
            self._placements[shape] = _merge_shape(self._root, shape, {})
        slots = {}
        stack = [(page, self._placements[shape])]
        while stack:
            node, (slot, child_placements) = stack.pop()
            slots[node] = slot
            for child in node.children:
                index = child_indices[child]
                stack.append(
                    (
                        child,
                        (
                            child_placements[index]
                            if index < len(child_placements)
                            else (slot, [])
                        ),
                    )
                )
        return slots

    def _shape(self, node: Node, child_indices: dict[Node, int]) -> _Shape:
        """Return the node's shape, recording each child's index within it in ``child_indices``."""
        distinct: dict[tuple[_Shape, int], int] = {}
        if node.children:
            shape_counts = Counter()
            for child in node.children:
                shape = self._shape(child, child_indices)
                if (
                    child.tag in _LAYOUT_TAGS
                    and shape_counts[shape] < _LAYOUT_POSITIONS
                ):
                    shape_counts[shape] += 1
                child_indices[child] = distinct.setdefault(
                    (shape, shape_counts.get(shape, 0)), len(distinct)
                )
        key = (
            node.tag,
            node.names,
            tuple([shape for shape, _ in distinct][:_MAX_KINDS]),
        )
        if key not in self._shapes:
            self._shapes[key] = _Shape(*key)
        return self._shapes[key]


def _tree_similarity(slot: Slot, shape: _Shape, memo: dict) -> int:
    """Score the best matching that preserves ancestry and order, weighting equal names higher."""
    if slot.tag != shape.tag:
        return 0
    return (3 if slot.names == shape.names else 1) + _match_children(slot, shape, memo)[
        0
    ][0]


def _match_children(slot: Slot, shape: _Shape, memo: dict) -> list[list[int]]:
    """Return the memoized dynamic programming table for matching children.

    Entry ``[i][j]`` is the best score for ``slot.children[i:]`` against ``shape.children[j:]``.
    """
    if (slot, shape) not in memo:
        scores = [
            [0] * (len(shape.children) + 1) for _ in range(len(slot.children) + 1)
        ]
        for i in reversed(range(len(slot.children))):
            for j in reversed(range(len(shape.children))):
                similarity = _tree_similarity(slot.children[i], shape.children[j], memo)
                scores[i][j] = max(
                    scores[i + 1][j + 1] + similarity,
                    scores[i + 1][j],
                    scores[i][j + 1],
                )
        memo[slot, shape] = scores
    return memo[slot, shape]


def _merge_shape(slot: Slot, shape: _Shape, memo: dict) -> _Placement:
    """Merge a shape into a slot along the best matching, inserting slots for unmatched children."""
    scores = _match_children(slot, shape, memo)
    existing = slot.children
    merged, placements, i = [], [], 0
    for j, child in enumerate(shape.children):
        matched_slot = None
        while matched_slot is None and i < len(existing):
            similarity = _tree_similarity(existing[i], child, memo)
            if similarity and scores[i][j] == similarity + scores[i + 1][j + 1]:
                matched_slot = existing[i]
            elif scores[i][j] == scores[i][j + 1]:
                break
            else:
                merged.append(existing[i])
            i += 1
        merged.append(matched_slot or Slot(child.tag, child.names))
        placements.append(_merge_shape(merged[-1], child, memo))
    slot.children = merged + existing[i:]
    return slot, placements
