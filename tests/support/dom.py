"""A minimal DOM built on the standard library's HTML parser, independent of postfeed's parser."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict[str, str]
    parent: "Node | None"
    content: list["Node | str"] = field(default_factory=list)

    def below(
        self, tag: str, attribute: str = "", value: str | None = None
    ) -> list["Node"]:
        """Return all descendants with the given tag, optionally filtered by attribute value."""
        nodes = (node for node in self._descendants() if node.tag == tag)
        return [node for node in nodes if node.attributes.get(attribute) == value]

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.content
        )

    def _descendants(self) -> Iterator["Node"]:
        for child in self.content:
            if isinstance(child, Node):
                yield child
                yield from child._descendants()


class _DomBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = self.current = Node("", {}, None)

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs}, self.current)
        self.current.content.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node.parent and node.tag != tag:
            node = node.parent
        self.current = node.parent or self.current

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.content.append(data)


def parse(html: str) -> Node:
    builder = _DomBuilder()
    builder.feed(html)
    builder.close()
    return builder.root
