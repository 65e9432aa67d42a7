"""Identify the wrapper slots that contain the article text.

The article is the first container after a headline whose paragraphs hold a large amount of non-link
text that varies across pages. The labels of a slot's ancestors are an additional signal, and the
main one for hosts with a single page. A container that starts with the same short text on every
page is a box (such as a comments section) and is excluded from the enclosing article.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence, Set
from typing import NamedTuple
from zlib import crc32

from postfeed.llm.page_tokens import (
    CAPTION,
    BOILERPLATE,
    HEADINGS,
    PROSE,
    TEXT,
    Block,
    tag_of,
)
from postfeed.llm.wrappers import Element, Matcher

# Score multipliers for a container's text, based on its context in the page.
_IN_ARTICLE = 20.0
_IN_MAIN = 10.0
_UNDER_HEADLINE = 10.0
_IN_RECORD = 0.1
_IN_BOX = 0.1
# Weight of text that is not wrapped in a paragraph, which is typical of notices.
_UNMARKED_WEIGHT = 0.3
_MAX_CAPTION_CHARS = 40
# Shorter text under a headline is treated as a byline or caption.
_MIN_BODY_CHARS = 80
_MIN_DISTINCT_RATIO = 0.1
_MAX_LINK_DENSITY = 0.6
# Text is part of the template if the article changes at least this many times as often.
TEMPLATE_EVIDENCE = 3
_ARTICLE_NAME = re.compile(r"\b(?:main|article|post|entry|story)\b")
# Containers that can repeat within body text. Other repeated containers are records, e.g. comments.
_TEXT_STRUCTURE_TAGS = frozenset("section table thead tbody tr td th details".split())
# A list can be unique content even if its individual items also appear on other pages.
_LIST_ITEM_TAGS = frozenset("li dt dd".split())


class SlotStats(NamedTuple):
    """Text statistics for one slot across one or more pages."""

    pages: int
    chars: int
    link_chars: int
    distinct: int
    """Number of pages on which the combined text of the slot's blocks was new."""
    wins: int
    """Number of pages on which the slot's container was the top article candidate."""
    distinct_blocks: int = 1
    variety: float = 1.0
    """Fraction of the slot's blocks that were distinct and not the host's template text."""


class Region(NamedTuple):
    """The slots to extract (``kept``) when a page fills any of the ``leading`` slots."""

    leading: list[int]
    kept: list[int]
    cells: list[int]
    """Data table slots, whose text is kept even if it appears on every page."""


class _SlotLocation(NamedTuple):
    """A slot's position and context in the wrapper tree."""

    container: Matcher
    region: Matcher
    parent: Matcher | None = None
    block_tag: str = ""
    article: Matcher | None = None
    record: Matcher | None = None
    table: Matcher | None = None
    furniture: tuple[str, ...] = ()
    factor: float = 1.0


class Wrapper:
    """A compiled expression for extracting content from pages."""

    def __init__(self, expression: Element):
        self.matcher = Matcher(expression)
        self._places: list[_SlotLocation] = []
        # Containers labelled as boilerplate that have a headline and may still be the article.
        self._doubted: list[Matcher] = []
        self._locate(self.matcher, _SlotLocation(self.matcher, self.matcher))

    def uses_on(
        self, slots: list[int], block_sizes: list[tuple[int, int]]
    ) -> dict[int, SlotStats]:
        """Compute slot statistics for one page from each block's slot and (chars, link chars)."""
        totals: dict[int, tuple[int, int]] = {}
        for slot, (chars, link_chars) in zip(slots, block_sizes):
            previous = totals.get(slot, (0, 0))
            totals[slot] = previous[0] + chars, previous[1] + link_chars
        slot_stats = {
            slot: SlotStats(1, *total, 1, 0) for slot, total in totals.items()
        }
        top_slots = next(iter(self._ranked(slot_stats)), ())
        return slot_stats | {
            slot: slot_stats[slot]._replace(wins=1) for slot in top_slots
        }

    def regions(self, slot_stats: Mapping[int, SlotStats]) -> list[Region]:
        """Return the candidate article regions, most likely first.

        A host with several templates can have several regions. Containers that are usually
        outranked are excluded, so a page without an article does not fall back to its sidebar.
        """
        ranked = self._ranked(slot_stats)

        def is_candidate(slots: list[int]) -> bool:
            most_common = max(slot_stats[slot] for slot in slots)
            return slots is ranked[0] or 2 * most_common.wins >= most_common.pages

        return [
            self._region(slots, slot_stats) for slots in filter(is_candidate, ranked)
        ]

    def _ranked(self, slot_stats: Mapping[int, SlotStats]) -> list[list[int]]:
        """Return the slots of each container that has its own text, highest score first."""
        container_slots = defaultdict(list)
        for slot in sorted(slot_stats):
            if not self._places[slot].furniture:
                container_slots[self._places[slot].container].append(slot)
        scored, expects_body = [], False
        headlines = self._headlines(container_slots.values(), slot_stats)
        boxes = self._captioned(slot_stats)
        for container, slots in container_slots.items():
            pages = max(slot_stats[slot].pages for slot in slots)
            chars = (
                sum(_weighted_content_chars(slot_stats[slot]) for slot in slots) / pages
            )
            has_headline = not headlines.isdisjoint(slots)
            is_multi_block = len(slots) > 1 or any(
                child.repeated for child in container.children
            )
            is_body = is_multi_block and (
                has_headline or (expects_body and chars >= _MIN_BODY_CHARS)
            )
            expects_body = (expects_body or has_headline) and not is_body
            weight = (
                _UNDER_HEADLINE if is_body else _IN_BOX if container in boxes else 1
            )
            if (
                not any(self._places[slot].block_tag in PROSE for slot in slots)
                and not is_multi_block
            ):
                weight *= 1 if expects_body else _UNMARKED_WEIGHT
            scored.append((-self._places[slots[0]].factor * weight * chars, slots))
        return [slots for neg_score, slots in sorted(scored) if neg_score < 0]

    def _headlines(
        self, containers: Iterable[list[int]], slot_stats: Mapping[int, SlotStats]
    ) -> set[int]:
        """Return varying h1 slots, or else varying h2 slots always present in their container."""
        h1_slots = set()
        h2_slots = set()
        distinct_pages = _count_distinct_pages(slot_stats)
        for slots in containers:
            pages = max(slot_stats[slot].pages for slot in slots)
            for slot in slots:
                tag = self._places[slot].block_tag
                stats = slot_stats[slot]
                if tag == "h1" and stats.distinct >= min(
                    stats.pages, distinct_pages, 2
                ):
                    h1_slots.add(slot)
                elif (
                    tag == "h2" and stats.pages == pages and _varies_across_pages(stats)
                ):
                    h2_slots.add(slot)
        return h1_slots or h2_slots

    def _captioned(self, slot_stats: Mapping[int, SlotStats]) -> list[Matcher]:
        """Return the containers that start with a known caption or a short constant text."""
        distinct_pages = _count_distinct_pages(slot_stats)

        def is_caption(slot: int) -> bool:
            location = self._places[slot]
            stats = slot_stats[slot]
            is_constant = (
                stats.distinct == 1
                and min(stats.pages, distinct_pages) >= TEMPLATE_EVIDENCE
            )
            is_label = (
                stats.chars <= _MAX_CAPTION_CHARS * stats.pages
                and not location.furniture
            )
            return location.furniture == (CAPTION,) or (is_constant and is_label)

        first_slots = (
            slot
            for slot in slot_stats
            if slot == self._places[slot].container.slots.start
        )
        return [
            self._places[slot].container for slot in filter(is_caption, first_slots)
        ]

    def _cells(
        self, leading: list[int], slot_stats: Mapping[int, SlotStats]
    ) -> set[int]:
        """Return the slots of varying multi-cell tables, except those that lay out the article."""
        tables = defaultdict(list)
        for slot in slot_stats:
            if (table := self._places[slot].table) and leading[0] not in table.slots:
                tables[table].append(slot)
        varying = [
            table
            for table, slots in tables.items()
            if any(slot_stats[s].distinct > 1 for s in slots)
        ]
        return {
            slot
            for table in filter(_has_several_blocks, varying)
            for slot in tables[table]
        }

    def _region(
        self, leading: list[int], slot_stats: Mapping[int, SlotStats]
    ) -> Region:
        lead = self._places[leading[0]]
        body_stats = max(slot_stats[slot] for slot in leading)
        cells = self._cells(leading, slot_stats)
        content = [
            slot
            for slot, stats in slot_stats.items()
            if not _is_aside(self._places[slot], stats, lead)
            and (
                slot in cells
                or not _is_template(self._places[slot], stats, lead, body_stats)
            )
        ]
        selected = {
            slot
            for slot in content
            if slot in lead.region.slots or self._continues(slot, lead)
        }
        # If the article's own text has a caption, it consists of fixed sections, as in a recipe.
        captioned = self._captioned(slot_stats)
        for box in self._doubted + ([] if lead.container in captioned else captioned):
            is_data_table = box not in self._doubted and cells.issuperset(box.slots)
            if leading[0] not in box.slots and not is_data_table:
                selected.difference_update(box.slots)
        title = self._title(leading, content, slot_stats)
        # Text in a separate container above both the headline and the body is a notice, so drop it.
        start = min(*title, leading[0]) if title else 0
        selected = {slot for slot in selected if slot >= start}.union(title)
        return Region(leading, sorted(selected), sorted(selected & cells))

    def _title(
        self,
        leading: list[int],
        content: list[int],
        slot_stats: Mapping[int, SlotStats],
    ) -> list[int]:
        """Find the nearest headline, if any. It may precede the container or be in its header."""
        slot_tags = {
            slot: self._places[slot].block_tag
            for slot in content
            if slot <= leading[-1]
        }
        headlines = [slot for slot, tag in slot_tags.items() if tag == "h1"]
        if not headlines and slot_tags.get(leading[0] - 1) in HEADINGS:
            return [leading[0] - 1]
        header_slots = (
            slot
            for slot in slot_stats
            if self._heads(slot, slot_stats[slot], leading[0])
        )
        return sorted(headlines or header_slots)[-1:]

    def _heads(self, slot: int, stats: SlotStats, body_slot: int) -> bool:
        """Check if a slot is an h1 in the header for ``body_slot``, rather than the site header."""
        location = self._places[slot]
        is_above = slot < body_slot and body_slot in location.container.slots
        name_match = _ARTICLE_NAME.search(location.container.label)
        is_page_specific = _varies_across_pages(stats) or (
            stats.pages == 1 and bool(name_match)
        )
        is_nested = (
            location.container is not self.matcher
            and _has_no_boilerplate_except_header(location)
        )
        return (
            location.block_tag == "h1" and is_above and is_page_specific and is_nested
        )

    def _continues(self, slot: int, lead: _SlotLocation) -> bool:
        """Check if a slot's container shares the lead container's label, parent and headline."""
        location = self._places[slot]
        is_matching_sibling = (
            location.parent is lead.parent
            and location.container.label == lead.container.label
        )
        return (
            is_matching_sibling
            and lead.parent not in (None, self.matcher)
            and _has(lead.parent, "h1")
        )

    def _locate(self, node: Matcher, location: _SlotLocation) -> None:
        for child in node.children:
            if child.label == TEXT:
                self._places.append(location)
            else:
                self._locate(child, self._entered(child, location))

    def _entered(self, node: Matcher, outer: _SlotLocation) -> _SlotLocation:
        tag = tag_of(node.label)
        location = outer._replace(
            block_tag=tag, table=node if tag == "table" else outer.table
        )
        if node.label.startswith(BOILERPLATE) and not _is_page_container(node):
            if not (
                _may_contain_article(node)
                and len(node.slots) > 1
                and _has_below(node, "h1")
            ):
                return location._replace(furniture=(*outer.furniture, node.label))
            self._doubted.append(node)
            location = location._replace(factor=location.factor * _IN_BOX)
        if (
            tag in HEADINGS
            and outer.article
            and _has_no_boilerplate_except_header(outer)
        ):
            return location._replace(furniture=())
        is_text_only = all(child.label in (TEXT, CAPTION) for child in node.children)
        if tag in PROSE or (node.repeated and is_text_only):
            return location

        location = location._replace(
            container=node, region=outer.article or node, parent=outer.container
        )
        if tag == "main":
            return location._replace(furniture=(), factor=location.factor * _IN_MAIN)
        if not _has(node, "h1"):
            is_section = tag in _TEXT_STRUCTURE_TAGS or _wraps_paragraphs(
                node, outer.container
            )
            if node.repeated and not is_section:
                return location._replace(
                    record=outer.record or node, factor=location.factor * _IN_RECORD
                )
            continues_region = is_section and (
                node.repeated or _has(outer.region, "h1")
            )
            if continues_region and outer.region is not self.matcher:
                return location._replace(region=outer.region)
        if tag == "article" and not outer.article:
            return location._replace(article=node, factor=location.factor * _IN_ARTICLE)
        return location


def _weighted_content_chars(stats: SlotStats) -> float:
    """Return a slot's non-link character count, discounted for repetition across pages."""
    return (stats.chars - stats.link_chars) * min(
        max(stats.variety, _MIN_DISTINCT_RATIO), 1
    )


def _count_distinct_pages(slot_stats: Mapping[int, SlotStats]) -> int:
    """Count distinct pages. Duplicates give no evidence of which text is part of the template."""
    return max((stats.distinct for stats in slot_stats.values()), default=0)


def _varies_across_pages(stats: SlotStats) -> bool:
    """Check if a slot had distinct text on most pages."""
    return stats.distinct >= 2 and 2 * stats.distinct > stats.pages


def _has_no_boilerplate_except_header(location: _SlotLocation) -> bool:
    return all("header" in label for label in location.furniture)


def _is_prose_in_lead_container(location: _SlotLocation, lead: _SlotLocation) -> bool:
    return location.container is lead.container and location.block_tag in PROSE


def _is_aside(location: _SlotLocation, stats: SlotStats, lead: _SlotLocation) -> bool:
    """Check if a slot is boilerplate, link-heavy, or in a different record than ``lead``."""
    is_article_text = _is_prose_in_lead_container(
        location, lead
    ) and location.block_tag in HEADINGS | {"p"}
    is_link_heavy = (
        stats.link_chars > _MAX_LINK_DENSITY * stats.chars and not is_article_text
    )
    return (
        bool(location.furniture)
        or is_link_heavy
        or location.record not in (None, lead.record)
    )


def _is_template(
    location: _SlotLocation,
    stats: SlotStats,
    lead: _SlotLocation,
    body_stats: SlotStats,
) -> bool:
    """Check if a slot rarely changes compared with ``body_stats``, the most common article slot."""
    num_articles = body_stats.distinct * min(stats.pages / body_stats.pages, 1)
    num_texts = (
        stats.distinct
        if location.block_tag in _LIST_ITEM_TAGS
        else min(stats.distinct, stats.distinct_blocks)
    )
    # Subheadings can repeat, so the article's own blocks only count as template text if constant.
    is_constant = stats.distinct == 1 and 2 * stats.pages >= body_stats.pages
    return num_articles >= TEMPLATE_EVIDENCE * num_texts and (
        is_constant or not _is_prose_in_lead_container(location, lead)
    )


def _has_several_blocks(node: Matcher) -> bool:
    return len(node.slots) > 1 or any(
        child.repeated or _has_several_blocks(child) for child in node.children
    )


def _has(node: Matcher, tag: str) -> bool:
    return any(tag_of(child.label) == tag for child in node.children)


def _has_below(node: Matcher, tag: str) -> bool:
    return _has(node, tag) or any(_has_below(child, tag) for child in node.children)


def _may_contain_article(node: Matcher) -> bool:
    is_layout = tag_of(node.label) in ("form", "div", "section", "article", "main")
    return is_layout and "head" not in node.label


def _wraps_paragraphs(node: Matcher, parent: Matcher) -> bool:
    """Check for a repeated prose-only container whose parent has a headline but no paragraphs."""
    is_prose_only = all(tag_of(child.label) in PROSE for child in node.children)
    return (
        node.repeated and is_prose_only and _has(parent, "h1") and not _has(parent, "p")
    )


def _is_page_container(node: Matcher) -> bool:
    """Check if a form, or a layout named after its sidebar, wraps an article with a headline."""
    if tag_of(node.label) not in ("form", "div") or not _may_contain_article(node):
        return False
    article_flags = (
        _has(child, "h1") and len(child.slots) > 1 for child in node.children
    )
    return any(article_flags) or any(map(_is_page_container, node.children))


def measure(block: Block) -> tuple[int, int, int]:
    """Return a block's character count, link character count and text checksum."""
    return len(block.text), block.link_chars, crc32(block.text.encode())


def main_text(
    regions: Sequence[Region],
    slots: Sequence[int],
    blocks: Sequence[Block],
    template_checksums: Set[int],
) -> str:
    """Join the blocks of the page's first matching region in order, excluding template text."""
    filled_slots = set(slots)
    matches = (
        region[1:] for region in regions if not filled_slots.isdisjoint(region[0])
    )
    selected, cells = map(set, next(matches, ((), ())))
    return " ".join(
        block.text
        for slot, block in zip(slots, blocks)
        if slot in selected
        and (slot in cells or measure(block)[2] not in template_checksums)
    )
