"""Wrapper induction with union-free regular expressions over page tokens (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is initialized from one page and generalized by aligning it with more pages or wrappers. On a tag mismatch,
a run of nodes that repeats the adjacent run becomes a repeated group, and any other run becomes optional. On a text
mismatch, a literal becomes a slot. Slots also accumulate text statistics, which are later used to locate the article.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from math import inf
from zlib import crc32

from reelrank.llm.html_tokens import TextBlock

TEXT, PAGE = "#text", "#page"
_MAX_GROUP_LENGTH = 4


@dataclass(eq=False)
class WrapperNode:
    """A node in a wrapper tree: a text node, an element with its children, or a group of consecutive siblings."""

    label: str
    children: list[WrapperNode] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 0
    chars: int = 0
    link_chars: int = 0
    literal: int | None = (
        None  # Checksum of the text, or None once it differs between pages.
    )
    blocks: list[int] = field(
        default_factory=list
    )  # Indices of this node's text blocks on the current page.

    @property
    def tag(self) -> str:
        return "" if self.is_group else self.label.partition(".")[0]

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")

    def walk(self) -> Iterator[WrapperNode]:
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


def build_page_pattern(
    tokens: Iterable[str | TextBlock | None],
) -> tuple[WrapperNode, list[TextBlock]]:
    """Build the wrapper for a single page and return it with the page's text blocks."""
    stack, blocks = [WrapperNode(PAGE)], []
    for token in tokens:
        if token is None:
            closed_node = stack.pop()
            closed_node.children = _merge_repeats(closed_node.children)
        elif isinstance(token, str):
            stack.append(WrapperNode(token))
            stack[-2].children.append(stack[-1])
        else:
            stack[-1].children.append(WrapperNode(TEXT, blocks=[len(blocks)]))
            blocks.append(token)
    root = stack[0]
    root.children = _merge_repeats(root.children)
    for node in root.walk():
        node.pages = 1
        if node.blocks:
            text = "\n".join([blocks[index].text for index in node.blocks])
            node.chars, node.literal = len(text), crc32(text.encode())
            node.link_chars = sum([blocks[index].link_chars for index in node.blocks])
    return root, blocks


def align(target: WrapperNode, sample: WrapperNode, *, grow: bool = True) -> None:
    """Generalize ``target`` in place to also match everything ``sample`` matches, and sum their statistics.

    This consumes ``sample``, so do not reuse it. With ``grow=False``, nodes missing from ``target`` are skipped and
    ``sample`` is left unchanged.
    """
    target.optional |= sample.optional
    target.repeated |= sample.repeated
    target.pages += sample.pages
    target.chars += sample.chars
    target.link_chars += sample.link_chars
    target.blocks += sample.blocks
    if target.literal != sample.literal:
        target.literal = None
    if not target.children and not sample.children:
        return

    merged = []
    for target_child, sample_child in _align_siblings(target.children, sample.children):
        if target_child and sample_child:
            align(target_child, sample_child, grow=grow)
            merged.append(target_child)
        elif target_child or grow:
            merged.append(target_child or sample_child)
            merged[-1].optional = True
    target.children = merged


def prune(wrapper: WrapperNode, size_threshold: int = 0) -> None:
    """Remove the nodes of a finished wrapper that occur on only one page and share their label with no sibling.

    Such nodes hold nothing beyond that page's own statistics. All other nodes are kept, with no limit on their number.
    Wrappers built from a single page or with at most ``size_threshold`` nodes are left unchanged.
    """
    if wrapper.pages > 1 and sum(1 for _ in wrapper.walk()) > size_threshold:
        for node in wrapper.walk():
            label_counts = Counter(child.label for child in node.children)
            node.children = [
                child
                for child in node.children
                if child.pages > 1 or label_counts[child.label] > 1
            ]


def format_wrapper(node: WrapperNode, literals: bool = True) -> str:
    """Format a wrapper as a readable expression. With ``literals=False``, literals are rendered as slots."""
    content = "".join([format_wrapper(child, literals) for child in node.children])
    if node.label == TEXT:
        content = "#literal" if literals and node.literal is not None else "#slot"
    elif node.label != PAGE and not node.is_group:
        content = f"<{node.label}>{content}</{node.tag}>"
    if node.repeated:
        return f"({content})*" if node.optional else f"({content})+"
    return f"({content})?" if node.optional else content


def to_json(wrapper: WrapperNode) -> str:
    def encode_node(node: WrapperNode) -> list:
        stats = [node.pages, node.chars, node.link_chars, node.literal]
        return [
            node.label,
            [encode_node(child) for child in node.children],
            node.optional,
            node.repeated,
            *stats,
        ]

    return json.dumps(encode_node(wrapper), separators=(",", ":"))


def from_json(text: str) -> WrapperNode:
    def decode_node(label: str, children: list, *other_fields) -> WrapperNode:
        return WrapperNode(
            label, [decode_node(*child) for child in children], *other_fields
        )

    return decode_node(*json.loads(text))


def _merge_repeats(nodes: list[WrapperNode]) -> list[WrapperNode]:
    """Merge consecutive repeats of a run of siblings into one repeated node, shortest runs first."""
    for length in range(1, min(_MAX_GROUP_LENGTH, len(nodes) // 2) + 1):
        merged, index = [], 0
        while index < len(nodes):
            end = index + length
            while _is_repeat(nodes[index : index + length], nodes[end : end + length]):
                end += length
            if end == index + length:
                merged.append(nodes[index])
                index += 1
                continue
            merged.append(_as_single_node(nodes[index : index + length]))
            for start in range(index + length, end, length):
                align(merged[-1], _as_single_node(nodes[start : start + length]))
            merged[-1].repeated, index = True, end
        nodes = merged
    return nodes


def _is_repeat(run: list[WrapperNode], next_run: list[WrapperNode]) -> bool:
    """Check whether two runs have the same labels. Bare layout elements must also have matching first children."""
    return len(run) == len(next_run) and all(
        a.label == b.label
        and (
            a.label not in ("div", "td", "tr")
            or _is_repeat(a.children[:1], b.children[:1])
        )
        for a, b in zip(run, next_run)
    )


def _as_single_node(run: list[WrapperNode]) -> WrapperNode:
    if len(run) == 1:
        return run[0]
    return WrapperNode(_group_label(run), run, pages=max(node.pages for node in run))


def _group_label(run: list[WrapperNode]) -> str:
    return f"({' '.join([node.label for node in run])})"


def _align_siblings(
    left: list[WrapperNode], right: list[WrapperNode]
) -> Iterator[tuple[WrapperNode | None, WrapperNode | None]]:
    """Yield aligned pairs from two sibling lists, pairing each unmatched node with None."""
    if [node.label for node in left] == [node.label for node in right]:
        yield from zip(left, right)
        return
    i = j = 0
    for left_anchor, right_anchor in _find_anchors(left, right):
        yield from _align_by_label(left[i:left_anchor], right[j:right_anchor])
        yield left[left_anchor], right[right_anchor]
        i, j = left_anchor + 1, right_anchor + 1
    yield from _align_by_label(left[i:], right[j:])


def _find_anchors(
    left: list[WrapperNode], right: list[WrapperNode]
) -> list[tuple[int, int]]:
    """Return the sorted index pairs of siblings that share a label and a literal.

    When anchors cross, the one with more shared text is kept. Aligning by label alone would skip a literal among
    irregular blocks in favor of closer matches.
    """
    left_index = _index_unique_literals(left)
    right_index = _index_unique_literals(right)
    shared_chars = Counter()
    for key in left_index.keys() & right_index.keys():
        shared_chars[left_index[key], right_index[key]] += key[-1]
    anchors = [(-1, -1), (len(left), len(right))]
    for i, j in sorted(shared_chars, key=lambda pair: (-shared_chars[pair], pair)):
        pos = bisect_left(anchors, (i, j))
        if (
            anchors[pos - 1][0] < i < anchors[pos][0]
            and anchors[pos - 1][1] < j < anchors[pos][1]
        ):
            anchors.insert(pos, (i, j))
    return anchors[1:-1]


def _index_unique_literals(nodes: list[WrapperNode]) -> dict[tuple[str, int, int], int]:
    """Map each (label, literal, text length) that occurs in exactly one sibling to that sibling's index."""
    indices_by_key = {}
    for index, node in enumerate(nodes):
        for descendant in node.walk():
            if descendant.literal is not None:
                indices_by_key.setdefault(
                    (
                        node.label,
                        descendant.literal,
                        descendant.chars // descendant.pages,
                    ),
                    set(),
                ).add(index)
    return {
        key: indices.pop()
        for key, indices in indices_by_key.items()
        if len(indices) == 1
    }


def _align_by_label(
    left: list[WrapperNode], right: list[WrapperNode]
) -> Iterator[tuple[WrapperNode | None, WrapperNode | None]]:
    left, right = _apply_repeat_groups(left, right), _apply_repeat_groups(right, left)
    left_distance = _build_distance_lookup(left, right)
    right_distance = _build_distance_lookup(right, left)
    i = j = 0
    while i < len(left) and j < len(right):
        labels_match = left[i].label == right[j].label
        advance_left = labels_match or left_distance(
            i, right[j].label
        ) <= right_distance(j, left[i].label)
        advance_right = labels_match or not advance_left
        yield left[i] if advance_left else None, right[j] if advance_right else None
        i, j = i + advance_left, j + advance_right
    yield from ((node, None) for node in left[i:])
    yield from ((None, node) for node in right[j:])


def _apply_repeat_groups(
    nodes: list[WrapperNode], reference: list[WrapperNode]
) -> list[WrapperNode]:
    """Wrap each run of siblings that matches a repeated group in ``reference`` in a group, even if it occurs once."""
    group_labels = {node.label for node in reference if node.is_group}
    if not group_labels:
        return nodes
    grouped, index = [], 0
    while index < len(nodes):
        runs = (
            nodes[index : index + length] for length in range(_MAX_GROUP_LENGTH, 1, -1)
        )
        run = next(
            (run for run in runs if _group_label(run) in group_labels), [nodes[index]]
        )
        grouped.append(_as_single_node(run))
        index += len(run)
    return grouped


def _build_distance_lookup(
    nodes: list[WrapperNode], other_nodes: list[WrapperNode]
) -> Callable[[int, str], float]:
    """Return a function giving the distance from an index to the next sibling with a label, or infinity if none exists.

    Nodes whose label is absent from ``other_nodes`` are not counted, since skipping them cannot lose a match.
    """
    indices_by_label = {node.label: [] for node in other_nodes}
    for index, node in enumerate(nodes):
        if node.label in indices_by_label:
            indices_by_label[node.label].append(index)
    prefix_counts = list(
        accumulate((node.label in indices_by_label for node in nodes), initial=0)
    )

    def distance(start: int, label: str) -> float:
        indices = indices_by_label[label]
        nearest = bisect_left(indices, start)
        return (
            prefix_counts[indices[nearest]] - prefix_counts[start]
            if nearest < len(indices)
            else inf
        )

    return distance
