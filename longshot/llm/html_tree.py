"""Parse HTML into an element tree, inferring omitted optional tags.

The parser implements the HTML standard's tree construction rules where they affect visibility
or which block contains a piece of text. Like a browser, it accepts any input.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

# Limit nesting depth, as browsers do. Deeper elements become siblings of their parent.
MAX_DEPTH = 160

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "script style title textarea xmp iframe noembed noframes noscript".split()
)
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
CELL_TAGS = frozenset("td th".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li main menu nav ol p pre section summary table ul xmp""".split()
)

_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr", "colgroup"}
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"tr", "caption", "colgroup", "col"}
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELL_TAGS | {"caption", "object", "button"}
_ITEM_SCOPE = _SCOPE | BLOCK_TAGS - {"address", "div", "p"}
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS
_LIST_SCOPE = _SCOPE | {"ul", "ol"}
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE),
    "option": ({"option"}, _INLINE_SCOPE),
    "a": ({"a"}, _INLINE_SCOPE),
    "table": ({"table"}, _SCOPE),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _INLINE_SCOPE)),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def _tokenize(html: str) -> Iterator[str | tuple[str, str, str]]:
    """Yield strings for text and (slash, tag, attribute text) tuples for tags. Skip comments and declarations."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield _decode_entities(html[pos : match.start()])
        pos = match.end()
        if match[2]:
            tag = match[2].lower()
            yield match[1], tag, match[3]
            if tag in RAW_TEXT_TAGS and not match[1]:
                start = pos
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
                yield (
                    _decode_entities(html[start:pos])
                    if tag in ("title", "textarea")
                    else html[start:pos]
                )
    yield _decode_entities(html[pos:])


def _decode_entities(text: str) -> str:
    """Decode character references. Overlong numeric ones become U+FFFD, as they can exceed Python's integer digit limit."""
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("html")]
        self.interrupted: list[Element] = []

    def _find(self, tags: set[str] | frozenset[str], scope: frozenset[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none within `scope`."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope:
                break
        return 0

    def _close(self, depth: int) -> None:
        """Close the element at `depth`. Unclosed formatting is reopened later, except across a boundary such as a cell."""
        if depth:
            unclosed_formatting = [
                element
                for element in self.open[depth + 1 :]
                if element.tag in FORMATTING_TAGS
            ]
            is_scope_boundary = (
                self.open[depth].tag in _SCOPE
                or self.open[depth].tag in _TABLE_PART_TAGS
            )
            self.interrupted = (
                []
                if is_scope_boundary
                else (unclosed_formatting + self.interrupted)[:3]
            )
            del self.open[depth:]

    def _attach(self, node: Element | str) -> None:
        """Append a node to the current element. Misplaced table content is inserted before the table (foster parenting)."""
        if self.open[-1].tag in _TABLE_STRUCTURE_TAGS and (
            isinstance(node, str) or node.tag not in _TABLE_PART_TAGS
        ):
            self.open[self._find({"table"}, frozenset()) - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)

    def _push(self, element: Element) -> None:
        if len(self.open) >= MAX_DEPTH and element.tag not in _TABLE_PART_TAGS:
            del self.open[MAX_DEPTH - 1 :]
        self._attach(element)
        self.open.append(element)

    def _resume_formatting(self) -> None:
        pending_formatting, self.interrupted = self.interrupted, []
        for element in pending_formatting:
            self._push(Element(element.tag, element.attributes))

    def _enter_table(self, tag: str) -> bool:
        """Unwind the stack to a table part's parent, closing siblings and inserting any missing row group or row."""
        depth = self._find({"table"}, _TABLE_SCOPE)
        if not depth:
            return False
        required_ancestors = [(ROW_GROUP_TAGS, "tbody"), ({"tr"}, "tr")][
            : 2 if tag in CELL_TAGS else int(tag == "tr")
        ]
        for allowed_tags, implied_tag in required_ancestors:
            depth += 1
            if depth == len(self.open) or self.open[depth].tag not in allowed_tags:
                del self.open[depth:]
                self._push(Element(implied_tag))
        del self.open[depth + 1 :]
        self.interrupted = []
        return True

    def text(self, text: str) -> None:
        if text and not (text.isspace() and self.open[-1].tag in _TABLE_STRUCTURE_TAGS):
            self._resume_formatting()
            self._attach(text)

    def start(self, tag: str, attribute_text: str) -> None:
        attribute_matches = reversed(_ATTRIBUTE.findall(attribute_text))
        element = Element(
            tag,
            {
                name.lower(): _decode_entities("".join(value))
                for name, *value in attribute_matches
            },
        )
        if tag in ("html", "head", "body"):
            if tag != "head":
                self.open[0].attributes |= element.attributes
            return
        if tag in _TABLE_PART_TAGS and not self._enter_table(tag):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(self._find(*_IMPLIED_END_TAGS[tag]))
        if tag in BLOCK_TAGS:
            self._close(self._find({"p"}, _SCOPE))
        elif tag not in HEAD_TAGS:
            self._resume_formatting()
        foreign_tags = {"svg", "math"}
        if (
            tag in VOID_TAGS
            or attribute_text.endswith("/")
            and (tag in foreign_tags or self._find(foreign_tags, _SCOPE))
        ):
            self._attach(element)
        else:
            self._push(element)

    def end(self, tag: str) -> None:
        pending_formatting = [
            element for element in self.interrupted if element.tag == tag
        ]
        if pending_formatting:
            self.interrupted.remove(pending_formatting[-1])
        elif tag == "br" or tag == "p" and not self._find({"p"}, _SCOPE):
            self._attach(Element(tag))
        elif tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE:
            self._close(
                self._find({tag}, frozenset() if tag == "template" else _TABLE_SCOPE)
            )
        elif tag in BLOCK_TAGS or tag in _SCOPE:
            self._close(
                self._find(
                    HEADING_TAGS if tag in HEADING_TAGS else {tag},
                    _LIST_SCOPE if tag == "li" else _SCOPE,
                )
            )
        elif tag in FORMATTING_TAGS:
            self._end_formatting(self._find({tag}, _SCOPE))
        else:
            self._close(self._find({tag}, _INLINE_SCOPE))

    def _end_formatting(self, depth: int) -> None:
        """Close a formatting element and reparent any blocks open inside it, keeping their existing content formatted."""
        block_depths = [
            index
            for index in range(depth + 1, len(self.open))
            if self.open[index].tag in BLOCK_TAGS
        ]
        if not depth or not block_depths:
            return self._close(depth)
        formatting = self.open[depth]
        open_blocks = [self.open[index] for index in block_depths]
        for index in block_depths:
            self.open[index - 1].children.pop()
        del self.open[depth:]
        for block in open_blocks:
            block.children = [
                Element(formatting.tag, formatting.attributes, block.children)
            ]
            self._push(block)


def build_tree(html: str) -> Element:
    """Parse a page into a single `html` element. Head and body are merged, since head elements are never displayed."""
    builder = _TreeBuilder()
    for token in _tokenize(
        html.replace("\r\n", "\n").replace("\0", "").removeprefix("\ufeff")
    ):
        if isinstance(token, str):
            builder.text(token)
        elif token[0]:
            builder.end(token[1])
        else:
            builder.start(token[1], token[2])
    return builder.open[0]
