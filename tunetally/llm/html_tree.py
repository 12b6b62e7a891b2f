"""A lenient, single-pass HTML parser that extracts a page's text and element subtrees."""

import re
from collections import Counter, defaultdict
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

import xxhash

# HTML tags grouped by layout, and tags that never contain article text.
_PROSE_TAGS = set(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside body br caption center details dialog div dl fieldset figure footer "
    "form head header hgroup hr html main menu nav ol section summary table tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_AUTO_CLOSE_TAGS = set("dd dt li td th tr".split())
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_NAME_WORD_PATTERN = re.compile(
    r"(?<![a-z])(?:(?:has|no|with|tag|category)-[\w-]+|([a-z]+))"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning `pieces[first:stop]` of its page."""

    tag: str
    first: int
    parent: "Element | None" = None
    stop: int = 0
    has_attributes: bool = False
    is_furniture: bool = False
    in_content: bool = False
    holds_content: bool = False
    holds_lead: bool = False
    chars: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)


class Page:
    """A page parsed into `elements` and text `pieces`, where None marks a block boundary."""

    def __init__(self, html: str) -> None:
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        tokens = _MARKUP_PATTERN.split(html.removeprefix("\N{BOM}"))
        self._add_text(tokens[0])
        for closing, tag, attributes, text in zip(*(tokens[i::5] for i in range(2, 6))):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_from(1)

    def removable(self) -> list[Element]:
        """Return the candidate template subtrees, excluding the article's own paragraphs."""
        prose_chars = Counter()
        for element in self.elements:
            if element.tag in _PROSE_TAGS:
                prose_chars[element.parent] += element.chars
        article_body = max(prose_chars, key=prose_chars.get, default=None)
        content_chars = max(
            (element.chars for element in self.elements if element.in_content),
            default=0,
        )

        def is_removable(element: Element) -> bool:
            if element.tag in _PROSE_TAGS and not element.has_attributes:
                return not element.in_content and element.parent is not article_body
            is_main_content = element.in_content and 2 * element.chars > content_chars
            return (
                element.tag in _BLOCK_TAGS
                and not element.holds_content
                and not is_main_content
            )

        return list(filter(is_removable, self.elements))

    def main_text(self, template: Container[int] = ()) -> str:
        """Return the page text, excluding boilerplate and subtrees whose digest is in `template`.

        If any remaining text is inside `<article>` or `<main>`, only that part is returned.
        Otherwise all of it is returned, except for link-only blocks.
        """
        removed = [element for element in self.elements if element.is_furniture]
        if template:
            removed += [
                element for element in self.removable() if element.digest in template
            ]
        removed_mask = self._covered(removed)
        for tag in ("article", "main"):
            tag_mask = self._covered(
                [element for element in self.elements if element.tag == tag]
            )
            if any(tag_mask) and (
                text := self._join(list(map(int.__gt__, tag_mask, removed_mask)))
            ):
                return text
        link_mask = self._covered(
            [element for element in self.elements if element.tag == "a"]
        )
        return self._join([not is_removed for is_removed in removed_mask], link_mask)

    def _covered(self, elements: list[Element]) -> bytearray:
        mask, max_stop = bytearray(len(self.pieces)), 0
        for start, stop in sorted(
            (element.first, element.stop) for element in elements
        ):
            start = max(start, max_stop)
            max_stop = max(stop, max_stop)
            mask[start:max_stop] = b"\1" * (max_stop - start)
        return mask

    def _join(self, keep_mask: list[bool], link_mask: bytearray | None = None) -> str:
        blocks, block = [], []
        for index, piece in enumerate([*self.pieces, None]):
            if piece is not None and keep_mask[index]:
                block.append(index)
            elif piece is None and block:
                if not (link_mask and self._is_all_links(block, link_mask)):
                    blocks.append(
                        " ".join("".join(self.pieces[i] for i in block).split())
                    )
                block = []
        return "\n".join(filter(None, blocks))

    def _is_all_links(self, block: list[int], link_mask: bytearray) -> bool:
        unlinked = [self.pieces[index] for index in block if not link_mask[index]]
        return len(unlinked) < len(block) and not any(
            map(str.isalnum, "".join(unlinked))
        )

    def _add_text(self, raw: str) -> None:
        self.pieces.append(text := unescape(raw))
        if text := text.strip():
            self._open[-1].parts.append(text)
            self._open[-1].chars += len(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            enclosing = self._open[self._block_depths[-1]].tag
            if tag != "br" and (
                enclosing == "p" or enclosing == tag and tag in _AUTO_CLOSE_TAGS
            ):
                self._close_from(self._block_depths[-1])
            self.pieces.append(None)
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        parent = self._open[-1]
        is_content = tag in ("article", "main")
        element = Element(
            tag, len(self.pieces), parent, has_attributes=bool(attributes)
        )
        element.in_content, element.holds_content = (
            is_content or parent.in_content,
            is_content,
        )
        element.holds_lead = tag in ("main", "h1")
        if tag in _BOILERPLATE_TAGS:
            element.is_furniture = not (tag == "header" and parent.in_content)
        elif attributes and tag not in ("html", "body", "main"):
            element.is_furniture = _has_boilerplate_attributes(attributes.lower())
        self._depths[tag].append(len(self._open))
        if tag in _BLOCK_TAGS:
            self._block_depths.append(len(self._open))
        self._open.append(element)

    def _end(self, tag: str) -> None:
        """Close an element and its unclosed descendants. An inline end tag never closes a block."""
        depths = self._depths[tag]
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or depths[-1] > self._block_depths[-1]
        ):
            self._close_from(depths[-1])
        if tag in _BLOCK_TAGS:
            self.pieces.append(None)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element, parent = self._open.pop(), self._open[-1]
            self._depths[element.tag].pop()
            if element.tag in _BLOCK_TAGS:
                self._block_depths.pop()
            if not element.chars:
                continue
            element.stop = len(self.pieces)
            element.digest = digest("\0".join([element.tag, *element.parts]))
            # Some sites wrap the article in a form or a layout container named after its sidebar.
            if element.is_furniture and element.holds_content:
                is_layout = element.holds_lead and element.tag not in _BOILERPLATE_TAGS
                element.is_furniture = not (is_layout or element.tag == "form")
            parent.parts.append(str(element.digest))
            parent.chars += element.chars
            parent.holds_content |= element.holds_content
            parent.holds_lead |= element.holds_lead
            self.elements.append(element)


def digest(text: str) -> int:
    """Return a hash of `text` that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _has_boilerplate_attributes(attributes: str) -> bool:
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        if name in ("class", "id", "role"):
            if not _BOILERPLATE_NAMES.isdisjoint(_NAME_WORD_PATTERN.findall(value)):
                return True
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            return True
    return False
