"""Wrapper induction from a site's pages, either in a single pass or in stages with Spark aggregating the statistics.

Each page's DOM tree is aligned with the wrapper using simple tree matching (Yang, 1991), and unmatched nodes are
inserted (Zhai and Liu, 2005). Text repeated in the same slot across pages is template text. Slots with variable text
are content, unless they are menus, are marked up as boilerplate, or fall outside the main region.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import xxhash

from wordtide.llm.dom import (
    ARTICLE,
    FURNITURE,
    HEADINGS,
    MAIN,
    PROSE_TAGS,
    Block,
    Label,
    Layout,
    Path,
)

# Text is constant if it appears in at least this fraction of the pages that have its container.
CONSTANT_TEXT_RATIO = 0.8
# Two pages are enough to mark a container as constant. A paragraph surrounded by variable text needs more, because
# articles may share a paragraph by chance.
MIN_PAGES, MIN_PAGES_AMONG_CONTENT = 2, 4
# A slot is a menu if its link density (fraction of characters inside links) exceeds this threshold.
MENU_LINK_RATIO = 0.7
# Minimum fraction of the main region's variable text that a container needs to become the new main region. The
# threshold is lower for the title's container and for one marked up as an article.
DOMINANT_SHARE = 0.6
TITLED_SHARE = 0.3
ARTICLE_SHARE = 0.2

# Maps each content node of a layout to the hashes of the template texts to exclude from it.
Rule = dict[Path, set[int]]


@dataclass(eq=False)
class Slot:
    """A wrapper node with text statistics for the page nodes aligned to it."""

    label: Label
    parent: "Slot | None" = None
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    texts: Counter = field(default_factory=Counter)
    characters: int = 0
    linked: int = 0
    template: set[int] = field(default_factory=set)
    template_characters: int = 0

    def __post_init__(self):
        self.tag, self.name, self.purpose = self.label
        self.is_furniture = self.purpose == FURNITURE or bool(
            self.parent and self.parent.is_furniture
        )
        self.container = self.parent.container if self.tag in PROSE_TAGS else self

    def may_be_content(self) -> bool:
        is_menu = (
            self.tag not in HEADINGS and self.linked > MENU_LINK_RATIO * self.characters
        )
        return not self.is_furniture and not is_menu

    def varying_characters(self) -> float:
        """Return the average number of non-template characters per page in this slot."""
        return (self.characters - self.template_characters) / max(self.pages, 1)

    def constants(self, min_pages: int) -> set[str]:
        threshold = max(min_pages, CONSTANT_TEXT_RATIO * self.container.pages)
        return {
            text for text, page_count in self.texts.items() if page_count >= threshold
        }


class MergedTree:
    """The union of all layouts aligned so far."""

    def __init__(self):
        self._root: Slot | None = None

    def align(self, layout: Layout) -> dict[Path, Slot]:
        """Merge a layout into the tree and map each node path to its slot, in document order."""
        self._root, slots = self._root or Slot(layout[0]), {}
        _merge_layout(self._root, layout, (), slots)
        return slots


class Wrapper:
    """Extracts the main text from a set of pages of one site, using their merged tree."""

    def __init__(self, pages: Iterable[tuple[Layout, list[Block]]]):
        self._tree = MergedTree()
        self._slots: dict[Layout, dict[Path, Slot]] = {}
        seen_articles = set()
        for layout, blocks in pages:
            slots = self._align(layout)
            # Deduplicate articles so that one served under multiple URLs is counted only once.
            if (article := extract_text_by_markup(slots, blocks)) not in seen_articles:
                seen_articles.add(article)
                _update_slot_stats(slots, blocks)
        _mark_template(
            {slot for slots in self._slots.values() for slot in slots.values()}
        )
        self._rules = {
            layout: build_content_rule(slots) for layout, slots in self._slots.items()
        }

    def main_text(self, layout: Layout, blocks: list[Block]) -> str:
        return apply_rule(self._rules[layout], blocks)

    def _align(self, layout: Layout) -> dict[Path, Slot]:
        """Map each node path to its slot, caching the result per layout."""
        if layout not in self._slots:
            self._slots[layout] = self._tree.align(layout)
        return self._slots[layout]


def text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def build_content_rule(slots: dict[Path, Slot]) -> Rule:
    return {path: slot.template for path, slot in _select_content_slots(slots).items()}


def apply_rule(rule: Rule, blocks: list[Block]) -> str:
    return "\n".join(
        text
        for path, text, _ in blocks
        if path in rule and text_hash(text) not in rule[path]
    )


def count_matching_nodes(slot: Slot, layout: Layout) -> int:
    """Count the node pairs in the maximum tree matching that preserves labels, parents and sibling order."""
    return (
        1 + _build_matching_table(slot.children, layout[1])[0][0]
        if slot.label == layout[0]
        else 0
    )


def _build_matching_table(
    slots: list[Slot], layouts: tuple[Layout, ...]
) -> list[list[int]]:
    """Build the dynamic programming table of maximum matching sizes for ``slots[i:]`` and ``layouts[j:]``."""
    table = [[0] * (len(layouts) + 1)] * (len(slots) + 1)
    labels = {label for label, _ in layouts}
    for i in reversed(range(len(slots))):
        # Skip slots that cannot match. On a large site, most slots come from other layouts.
        if slots[i].label not in labels:
            table[i] = table[i + 1]
            continue
        table[i] = [0] * (len(layouts) + 1)
        for j in reversed(range(len(layouts))):
            size_if_paired = table[i + 1][j + 1] + count_matching_nodes(
                slots[i], layouts[j]
            )
            table[i][j] = max(size_if_paired, table[i + 1][j], table[i][j + 1])
    return table


def _merge_layout(
    slot: Slot, layout: Layout, path: Path, slots_by_path: dict[Path, Slot]
) -> None:
    """Recursively merge a layout along the maximum matching, inserting a new slot for each unmatched node."""
    slots_by_path[path] = slot
    existing = slot.children
    table = _build_matching_table(slot.children, layout[1])
    merged, i = [], 0
    for j, child in enumerate(layout[1]):
        child_slot = None
        while child_slot is None:
            match_size = (
                count_matching_nodes(existing[i], child) if i < len(existing) else 0
            )
            if match_size and table[i][j] == table[i + 1][j + 1] + match_size:
                child_slot, i = existing[i], i + 1
            elif table[i][j] == table[i][j + 1]:
                child_slot = Slot(child[0], slot)
            else:
                merged.append(existing[i])
                i += 1
        merged.append(child_slot)
        _merge_layout(child_slot, child, (*path, j), slots_by_path)
    slot.children = merged + existing[i:]


def extract_text_by_markup(
    slots: dict[Path, Slot], blocks: list[Block]
) -> tuple[str, ...]:
    """Return the text of the candidate article blocks, based only on a single page's markup."""
    articles = [
        path
        for path, slot in slots.items()
        if slot.purpose == ARTICLE and not slot.is_furniture
    ] or [()]
    candidates = {
        path
        for path, slot in slots.items()
        if not slot.is_furniture and _is_within(path, *articles)
    }
    return tuple(
        text
        for path, text, link_chars in blocks
        if path in candidates and link_chars <= MENU_LINK_RATIO * len(text)
    )


def _update_slot_stats(slots: dict[Path, Slot], blocks: list[Block]) -> None:
    for slot in slots.values():
        slot.pages += 1
    for path, text, link_chars in set(blocks):
        slot = slots[path]
        slot.texts[text] += 1
        slot.characters += len(text)
        slot.linked += link_chars


def _mark_template(slots: set[Slot]) -> None:
    variable_containers = {
        slot.container
        for slot in slots
        if len(slot.constants(MIN_PAGES)) < len(slot.texts)
    }
    for slot in slots:
        template_texts = slot.constants(
            MIN_PAGES_AMONG_CONTENT
            if slot.container in variable_containers
            else MIN_PAGES
        )
        slot.template = set(map(text_hash, template_texts))
        slot.template_characters = sum(
            len(text) * slot.texts[text] for text in template_texts
        )


def _select_content_slots(slots: dict[Path, Slot]) -> dict[Path, Slot]:
    """Select a layout's content slots: the main region, plus the nearest preceding title if the region has none."""
    candidates = {path: slot for path, slot in slots.items() if slot.may_be_content()}
    weights = Counter({(): 0})
    for path, slot in candidates.items():
        weights.update(
            dict.fromkeys(
                (path[:depth] for depth in range(len(path) + 1)),
                slot.varying_characters(),
            )
        )
    titles = [
        path for path, slot in candidates.items() if slot.tag == "h1" and weights[path]
    ]
    region = _find_region_by_markup(slots, weights, titles)
    while slots[region].purpose != ARTICLE and (
        subregion := _find_dominant_container(region, slots, weights, titles)
    ):
        region = subregion
    has_title = any(_is_within(title, region) for title in titles)
    content_roots = (
        [region]
        if has_title
        else [region, *[title for title in titles if title < region][-1:]]
    )
    return {
        path: slot
        for path, slot in candidates.items()
        if _is_within(path, *content_roots)
    }


def _find_region_by_markup(
    slots: dict[Path, Slot], weights: Counter, titles: list[Path]
) -> Path:
    """Narrow the page to its main element, then to the largest article in it unless that is only a teaser."""
    region = ()
    for purpose in (MAIN, ARTICLE):
        candidates = [
            path
            for path in weights
            if slots[path].purpose == purpose and _is_within(path, region)
        ]
        with_title = [
            path
            for path in candidates
            if any(_is_within(title, path) for title in titles)
        ]
        best = max(with_title or candidates, key=weights.get, default=region)
        if (
            with_title
            or purpose == MAIN
            or not 0 < weights[best] < ARTICLE_SHARE * weights[region]
        ):
            region = best
    return region


def _find_dominant_container(
    region: Path, slots: dict[Path, Slot], weights: Counter, titles: list[Path]
) -> Path | None:
    """Return the child containing a region's main text, unless it has sibling prose or siblings with the same label."""
    children = [
        path
        for path in weights
        if path and path[:-1] == region and weights[path] and slots[path].tag != "h1"
    ]
    if slots[region].varying_characters() or any(
        slots[path].tag in PROSE_TAGS for path in children
    ):
        return None

    def get_titled_body_weight(path: Path) -> float:
        title_weight = sum(
            weights[title] for title in titles if _is_within(title, path)
        )
        return weights[path] - title_weight if title_weight else 0

    def has_same_label_sibling(path: Path) -> bool:
        label = slots[path].label
        return (
            label[:2] != ("div", "")
            and sum(slots[child].label == label for child in children) > 1
        )

    with_title = [
        path
        for path in children
        if get_titled_body_weight(path) >= TITLED_SHARE * weights[region]
    ]
    dominant = [
        path for path in children if weights[path] >= DOMINANT_SHARE * weights[region]
    ]
    return next(
        (path for path in with_title or dominant if not has_same_label_sibling(path)),
        None,
    )


def _is_within(path: Path, *regions: Path) -> bool:
    return any(path[: len(region)] == region for region in regions)
