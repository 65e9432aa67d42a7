"""Wrapper induction using union-free regular expressions over web page tokens.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large
Web Sites", 2001. Each page starts as an expression that matches only its own shape, with a slot for
each text block. Two expressions are aligned and merged into one that matches the pages of both.
Unmatched elements become a repeated group if they resemble their neighbours, and an optional group
otherwise.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from postfeed.llm.page_tokens import PROSE, TEXT, Shape, tag_of

# Templates never have this many fixed siblings, so similar ones among them are treated as repeats.
_MAX_FIXED_SIBLINGS = 48


class Element(NamedTuple):
    """A text slot, or a sequence of groups enclosed by a start tag and an end tag."""

    label: str
    body: tuple["Group", ...] = ()

    def __str__(self) -> str:
        content = "".join(map(str, self.body))
        return TEXT if self.label == TEXT else f"<{self.label}>{content}</>"


class Group(NamedTuple):
    """A single element or, if ``repeated``, any sequence of its members: ``(a? b? c?)+``."""

    members: tuple[Element, ...]
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        has_multiple = len(self.members) > 1
        content = "".join(
            f"({member})?" if has_multiple else str(member) for member in self.members
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({content}){quantifier}" if quantifier else content


def build_expression(shape: Shape) -> Element:
    """Build one page's expression, collapsing runs of paragraphs and list items into repeats."""
    label, children = shape
    groups = [Group((build_expression(child),)) for child in children]
    return Element(label, _collapse_repeats(groups, len(groups) > _MAX_FIXED_SIBLINGS))


def generalize(first: Element, second: Element) -> Element:
    """Merge two expressions into one that matches every page matched by either."""
    if first == second:
        return first
    groups = [
        (
            _merge(
                (left, right),
                left.optional or right.optional,
                left.repeated or right.repeated,
            )
            if left and right
            else (left or right)._replace(optional=True)
        )
        for left, right in _align(first.body, second.body)
    ]
    return Element(first.label, _collapse_repeats(groups))


def to_text(tree: Element | Shape) -> str:
    """Serialize an expression or shape as compact JSON."""
    return json.dumps(tree, separators=(",", ":"))


def from_text(text: str) -> Element:
    """Deserialize an expression written by ``to_text``."""

    def parse_element(label: str, body: list) -> Element:
        groups = (
            Group(tuple(parse_element(*m) for m in members), *flags)
            for members, *flags in body
        )
        return Element(label, tuple(groups))

    return parse_element(*json.loads(text))


def _element_similarity(first: Element, second: Element) -> float:
    """Score how likely two elements are to be the same template node, or 0 if they cannot be."""
    if first.label != second.label:
        return 0.0
    labels_a, labels_b = (
        {member.label for group in element.body for member in group.members}
        for element in (first, second)
    )
    jaccard = (
        len(labels_a & labels_b) / len(labels_a | labels_b)
        if labels_a or labels_b
        else 1.0
    )
    # A generic container can only be identified by its children.
    is_distinctive = "." in first.label or tag_of(first.label) not in (
        "div",
        "table",
        "tr",
        "td",
    )
    return 1 + jaccard if is_distinctive or jaccard > 0.5 else 0.0


def _group_similarity(first: Group, second: Group) -> float:
    return max(_element_similarity(a, b) for a in first.members for b in second.members)


def _align(
    left: Sequence[Group], right: Sequence[Group]
) -> Iterator[tuple[Group | None, ...]]:
    """Align two sequences to maximize total similarity. Unmatched groups are paired with None."""
    similarity = [[_group_similarity(a, b) for b in right] for a in left]
    best = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            best[i][j] = max(
                best[i + 1][j], best[i][j + 1], best[i + 1][j + 1] + similarity[i][j]
            )
    i = j = 0
    while i < len(left) and j < len(right):
        is_match = (
            similarity[i][j] > 0 and best[i][j] == best[i + 1][j + 1] + similarity[i][j]
        )
        advance_left = is_match or best[i][j] == best[i + 1][j]
        advance_right = is_match or not advance_left
        yield left[i] if advance_left else None, right[j] if advance_right else None
        i, j = i + advance_left, j + advance_right
    yield from ((unmatched, None) for unmatched in (*left[i:], *right[j:]))


def _merge(groups: Iterable[Group], optional: bool, repeated: bool) -> Group:
    by_label: dict[str, list[Element]] = {}
    for member in (member for group in groups for member in group.members):
        variants = by_label.setdefault(member.label, [])
        index = next(
            (
                i
                for i, other in enumerate(variants)
                if _element_similarity(other, member)
            ),
            None,
        )
        if index is None:
            variants.append(member)
        else:
            variants[index] = generalize(variants[index], member)
    return Group(
        tuple(v for variants in by_label.values() for v in variants), optional, repeated
    )


def _are_near_duplicates(first: Group, second: Group) -> bool:
    """Check if two groups are equal, with a label or structure too specific to match by chance."""
    element = first.members[0]
    return first == second and ("." in element.label or len(element.body) > 1)


def _collapse_repeats(
    groups: Iterable[Group], all_flexible: bool = False
) -> tuple[Group, ...]:
    """Collapse each run with similar endpoints and no fixed group between them into one repeat."""

    def is_flexible(group: Group) -> bool:
        has_quantifier = group.optional or group.repeated
        return all_flexible or has_quantifier or tag_of(group.members[0].label) in PROSE

    collapsed: list[Group] = []
    for group in groups:
        index = len(collapsed) - 1
        while index >= max(len(collapsed) - _MAX_FIXED_SIBLINGS, 0):
            earlier = collapsed[index]
            may_repeat = (
                is_flexible(group)
                or is_flexible(earlier)
                or _are_near_duplicates(earlier, group)
            )
            if may_repeat and _group_similarity(earlier, group):
                run = [*collapsed[index:], group]
                del collapsed[index:]
                group = _merge(run, all(part.optional for part in run), repeated=True)
            elif not is_flexible(earlier):
                break
            index -= 1
        collapsed.append(group)
    return tuple(collapsed)


class Matcher:
    """A compiled expression element, with its text ``slots`` numbered in token order."""

    def __init__(self, element: Element, first_slot: int = 0, repeated: bool = False):
        self.label = element.label
        self.repeated = repeated
        self.children: list[Matcher] = []
        self._groups = element.body
        self._by_label: dict[str, list[tuple[int, Matcher]]] = {}
        slot = first_slot + (self.label == TEXT)
        for index, group in enumerate(element.body):
            for member in group.members:
                self.children.append(child := Matcher(member, slot, group.repeated))
                self._by_label.setdefault(child.label, []).append((index, child))
                slot = child.slots.stop
        self.slots = range(first_slot, slot)
        # Index of the first required group at or after each position.
        self._next_required = [len(element.body)] * (len(element.body) + 1)
        for index, group in reversed(list(enumerate(element.body))):
            self._next_required[index] = (
                self._next_required[index + 1] if group.optional else index
            )

    def slots_of(self, shape: Shape) -> list[int] | None:
        """Return the slot of each text block, or None if the page does not match the expression."""
        result = self._parse(shape[1])
        return None if result is None else result[1]

    def _parse(self, children: Sequence[Shape]) -> tuple[int, list[int]] | None:
        """Return (skip count, slots) for the parse skipping the fewest optional groups, or None."""
        if self.label == TEXT:
            return 0, [self.slots.start]
        # Map the index of the last matched group to (skip count, linked list of slots).
        states = {-1: (0, None)}
        for label, grandchildren in children:
            next_states = {}
            for index, member in self._by_label.get(label, ()):
                predecessors = [
                    prev for prev in states if self._may_follow(prev, index)
                ]
                if predecessors and (child_parse := member._parse(grandchildren)):
                    for prev in predecessors:
                        skips = (
                            states[prev][0] + child_parse[0] + max(index - prev - 1, 0)
                        )
                        if index not in next_states or skips < next_states[index][0]:
                            next_states[index] = skips, (
                                child_parse[1],
                                states[prev][1],
                            )
            states = next_states
        end = len(self._groups)
        final_states = [
            (skips + end - prev - 1, linked_slots)
            for prev, (skips, linked_slots) in states.items()
            if self._may_follow(prev, end)
        ]
        if not final_states:
            return None
        (skips, linked_slots), slot_lists = (
            min(final_states, key=lambda state: state[0]),
            [],
        )
        while linked_slots:
            slots, linked_slots = linked_slots
            slot_lists.append(slots)
        return skips, [slot for slots in reversed(slot_lists) for slot in slots]

    def _may_follow(self, prev: int, index: int) -> bool:
        if index == prev:
            return self._groups[index].repeated
        return prev < index <= self._next_required[prev + 1]
