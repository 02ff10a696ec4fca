"""Main-content detection: find the wrapper slots that contain the article, using statistics from the host's pages."""

from __future__ import annotations

from collections.abc import Iterator

from reelrank.llm.html_tokens import BOILERPLATE_NAMES, HEADINGS
from reelrank.llm.wrappers import TEXT, WrapperNode

# Minimum number of distinct pages, and fraction of same-layout pages, on which text must appear to count as template.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.5
# Text on this fraction of same-layout pages is kept in the article, but is too common to help locate it.
_MIN_TEMPLATE_SHARE = 0.1
_LANDMARKS = ("article", "main")
# An article element's CSS classes often name its topics, so only these names mark it as boilerplate.
_NON_ARTICLE_NAMES = frozenset(
    "ad advert comment comments promo related reply sponsored".split()
)
_PROSE_TAGS = HEADINGS | {"blockquote", "p", "pre"}
_CONTENT_LABELS = _PROSE_TAGS | {"dl", "figure", "ol", "ul", TEXT}
# Content weight multipliers for template text and for text in repeated records, such as comments and teasers.
_TEMPLATE_WEIGHT, _RECORD_WEIGHT = 0.01, 0.2
# Descend into a child that has _DOMINANT_SHARE of the weight, unless the node's direct content has _LOOSE_SHARE.
_DOMINANT_SHARE, _LOOSE_SHARE = 0.5, 0.15


def find_article_blocks(page: WrapperNode) -> list[int]:
    """Return the sorted indices of the article's blocks in a page that has been aligned with its host's wrapper."""
    _remove_boilerplate(page, _mean_chars(page), in_landmark=False)
    n_layout_pages = _count_same_layout_pages(page)
    path = _find_article_path(page, n_layout_pages)
    slots = list(_iter_text_slots(path[-1]))
    variable_slots = [
        slot
        for slot in slots
        if not _is_template_text(slot, TEMPLATE_SHARE * n_layout_pages)
    ]
    # If little text varies, the host's pages are duplicates and the wrapper's literals are the article itself.
    if 2 * sum(map(_mean_chars, variable_slots)) > sum(map(_mean_chars, slots)):
        slots = variable_slots
    return sorted(
        {
            index
            for slot in [*slots, *_find_headline_slots(path, n_layout_pages)]
            for index in slot.blocks
        }
    )


def extract_content_key(page: WrapperNode) -> str:
    """Strip boilerplate from a single page in place and return a deduplication key from its structure and text."""
    _remove_boilerplate(page, _mean_chars(page), in_landmark=False)
    return repr(
        [
            (node.label, len(node.children), node.chars, node.literal)
            for node in page.walk()
        ]
    )


def _remove_boilerplate(
    part: WrapperNode, page_chars: float, in_landmark: bool
) -> None:
    """Remove elements with boilerplate names, and slots outside prose elements that consist mostly of link text."""
    in_landmark = in_landmark or part.tag in _LANDMARKS
    content_children = []
    for child in part.children:
        if child.label == TEXT:
            if part.tag in _PROSE_TAGS or 2 * child.link_chars <= child.chars:
                content_children.append(child)
        elif not _is_boilerplate(child, page_chars, in_landmark):
            _remove_boilerplate(child, page_chars, in_landmark)
            content_children.append(child)
    part.children = content_children


def _is_boilerplate(part: WrapperNode, page_chars: float, in_landmark: bool) -> bool:
    names = (
        _NON_ARTICLE_NAMES if part.tag in _LANDMARKS else BOILERPLATE_NAMES
    ).intersection(part.label.split("."))
    if not names or part.is_group:
        return False
    # The article's container may be named after boilerplate it also contains, and an article may have its own header.
    tags = {node.tag for node in part.walk()}
    if "main" in tags or ("h1" in tags and in_landmark and names == {"header"}):
        return False
    may_contain_article = "h1" in tags or (
        names.isdisjoint(_NON_ARTICLE_NAMES) and _has_landmark(part)
    )
    return not (may_contain_article and 2 * _mean_chars(part) > page_chars)


def _find_article_path(page: WrapperNode, n_layout_pages: int) -> list[WrapperNode]:
    """Return the path from the page root to the deepest node that contains the article."""
    weights, path = {}, [page]
    _compute_content_weight(page, weights, n_layout_pages)
    while path[-1].tag != "article" and path[-1].children:
        children = path[-1].children
        landmark_children = [child for child in children if _has_landmark(child)]
        best = max(landmark_children or children, key=weights.get)
        direct_weight = sum(
            weights[child]
            for child in children
            if child.tag in _CONTENT_LABELS or child.is_group
        )
        total = sum(weights[child] for child in children)
        dominates = (
            weights[best] >= _DOMINANT_SHARE * total
            and direct_weight < _LOOSE_SHARE * total
            and not best.repeated
        )
        if not landmark_children and not dominates:
            break
        path.append(best)
    return path


def _has_landmark(part: WrapperNode) -> bool:
    """Check whether a node is or contains an article landmark. Repeated ones are teasers or comments and are ignored."""
    return not part.repeated and (
        part.tag in _LANDMARKS or any(map(_has_landmark, part.children))
    )


def _compute_content_weight(
    part: WrapperNode, weights: dict[WrapperNode, float], n_layout_pages: int
) -> float:
    if part.label == TEXT:
        is_common = _is_template_text(part, _MIN_TEMPLATE_SHARE * n_layout_pages)
        weight = (
            (part.chars - part.link_chars)
            / part.pages
            * (_TEMPLATE_WEIGHT if is_common else 1)
        )
    else:
        is_record = (
            part.repeated
            and not part.is_group
            and part.tag not in _CONTENT_LABELS
            and len(part.children) > 1
        )
        weight = sum(
            [
                _compute_content_weight(child, weights, n_layout_pages)
                for child in part.children
            ]
        ) * (_RECORD_WEIGHT if is_record else 1)
    weights[part] = weight
    return weight


def _find_headline_slots(
    path: list[WrapperNode], n_layout_pages: int
) -> list[WrapperNode]:
    """Return the text slots of the article's ``h1``, falling back to the nearest ``h1`` that is not the site name."""
    min_pages = _MIN_TEMPLATE_SHARE * n_layout_pages
    for subtree in reversed(path):
        for heading in (node for node in subtree.walk() if node.tag == "h1"):
            if slots := [
                slot
                for slot in _iter_text_slots(heading)
                if subtree is path[-1] or not _is_template_text(slot, min_pages)
            ]:
                return slots
    return []


def _iter_text_slots(part: WrapperNode) -> Iterator[WrapperNode]:
    return (node for node in part.walk() if node.label == TEXT)


def _mean_chars(part: WrapperNode) -> float:
    return sum(slot.chars / slot.pages for slot in _iter_text_slots(part))


def _count_same_layout_pages(page: WrapperNode) -> int:
    """Count the host's pages that populate this page's longest variable slot, since a host may have several layouts."""
    return _count_host_pages(
        max(
            (slot for slot in _iter_text_slots(page) if slot.literal is None),
            key=_mean_chars,
            default=page,
        )
    )


def _is_template_text(slot: WrapperNode, min_pages: float) -> bool:
    return slot.literal is not None and _count_host_pages(slot) >= max(
        TEMPLATE_PAGES, min_pages
    )


def _count_host_pages(part: WrapperNode) -> int:
    """Return the wrapper's page count for a node of an aligned page, excluding the count added by the page itself."""
    return part.pages - 1
