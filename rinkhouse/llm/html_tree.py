"""Parse real-world HTML into a tree of visible elements.

End tags that the HTML standard makes optional are implied, and unmatched end tags are ignored. Any
input produces a tree, in linear time.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

MAX_DEPTH = 128
"""As in browsers, elements nested beyond this depth become siblings instead. No text is lost."""


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories of the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | tag_set(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp"""
)
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_NON_RENDERED_TAGS = tag_set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video"""
)
_FORMATTING_TAGS = tag_set("a b big code em font i nobr s small strike strong tt u")
_FOREIGN_TAGS = tag_set("math svg")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption colgroup tr")
_TABLE_SCOPE = tag_set("table template")
_DEFAULT_SCOPE = _TABLE_SCOPE | CELL_TAGS | tag_set("applet caption marquee object")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _DEFAULT_SCOPE | BLOCK_TAGS),
    "li": (tag_set("li"), _DEFAULT_SCOPE | LIST_TAGS),
    "option": (tag_set("option"), _DEFAULT_SCOPE | {"select"}),
    "optgroup": (tag_set("option optgroup"), _DEFAULT_SCOPE | {"select"}),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _DEFAULT_SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), _DEFAULT_SCOPE | {"ruby"})),
    **dict.fromkeys(
        HEADING_TAGS, (HEADING_TAGS, _DEFAULT_SCOPE | (BLOCK_TAGS - HEADING_TAGS))
    ),
    **dict.fromkeys(
        CELL_TAGS, (_TABLE_PART_TAGS - ROW_GROUP_TAGS - {"tr"}, _TABLE_SCOPE)
    ),
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, (_TABLE_PART_TAGS, _TABLE_SCOPE)),
}

# End tag -> scope boundaries that stop the search for its element. Other tags stop at any block.
_END_TAG_SCOPES = {
    **dict.fromkeys(
        BLOCK_TAGS
        | _FORMATTING_TAGS
        | _FOREIGN_TAGS
        | _DEFAULT_SCOPE
        | {"button", "select"},
        _DEFAULT_SCOPE,
    ),
    **dict.fromkeys(_TABLE_PART_TAGS | {"table"}, _TABLE_SCOPE),
    "li": _DEFAULT_SCOPE | LIST_TAGS,
    "template": frozenset(),
}
_INLINE_SCOPE = _DEFAULT_SCOPE | BLOCK_TAGS

# Matches a tag, comment or declaration, any of which may be truncated at the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
_VISIBILITY_HINT_PATTERN = re.compile("hidden|display|visibility", re.IGNORECASE)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    depth: int = 0
    invisible: bool = False
    """Whether ``visibility`` hides the element's own text. Children can override it."""
    display: str = ""
    """The ``display`` value from the element's inline style, if set."""
    children: list["Element | str"] = field(default_factory=list)


def parse_html(html: str) -> Element:
    """Parse a page and return its body, omitting content that a browser would not show.

    This omits comments, metadata, scripts, fallback content, closed dialogs, the content of closed
    details, and elements hidden by the ``hidden`` attribute or by ``display`` or ``visibility`` in
    their inline ``style``. Style sheets are not applied.
    """
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _tokenize_html(html):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    return builder.open[0]


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, tag, attributes)`` for each text run and the tag after it."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .lstrip("\ufeff")
    )
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield _decode_entities(html[position : match.start()]), bool(
            slash
        ), tag, attributes
        position = match.end()
        if (
            tag in _RAW_TEXT_TAGS
            and not slash
            and not (tag == "title" and attributes.endswith("/"))
        ):
            raw_text = html[
                position : _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            ]
            yield (
                _decode_entities(raw_text) if tag == "textarea" else raw_text
            ), False, "", ""
            position += len(raw_text)
    yield _decode_entities(html[position:]), False, "", ""


def _decode_entities(text: str) -> str:
    # Truncate numeric entities: int() rejects thousands of digits, and eight already exceed the
    # Unicode range.
    return unescape(
        _NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    pairs = reversed(_ATTRIBUTE_PATTERN.findall(source))
    return {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in pairs
    }


def _parse_style(source: str) -> dict[str, str]:
    declarations = (item.partition(":") for item in source.lower().split(";"))
    return {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }


class _TreeBuilder:
    """Builds the element tree. Hidden elements are opened and closed but never attached."""

    def __init__(self):
        self.open = [Element("body")]
        self._open_tags: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        parent = self.open[-1]
        if not parent.invisible and not _is_collapsed(parent, "details"):
            parent.children.append(text)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        # <head> needs no element, since all of its valid children are void or never rendered.
        if (
            tag in ("html", "head", "body")
            or tag in _TABLE_PART_TAGS
            and not self._open_tags["table"]
        ):
            return
        if tag in BLOCK_TAGS and self._open_tags["p"]:
            self._close({"p"}, _DEFAULT_SCOPE)
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in CELL_TAGS and self._find({"tr"}, _TABLE_SCOPE) is None:
            self.start("tr")
        # Unclosed formatting tags accumulate on legacy pages without affecting the text.
        if (
            tag in _FORMATTING_TAGS
            and self._open_tags[tag] > 2
            and not _VISIBILITY_HINT_PATTERN.search(raw_attributes)
        ):
            return
        if self.open[-1].depth >= MAX_DEPTH and tag not in _VOID_TAGS:
            self._open_tags[self.open.pop().tag] -= 1
        element = self._attach(
            Element(tag, _parse_attributes(raw_attributes) if raw_attributes else {})
        )
        if tag not in _VOID_TAGS and not (
            raw_attributes.endswith("/") and self._is_foreign(tag)
        ):
            self.open.append(element)
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        scope = _END_TAG_SCOPES.get(tag, _INLINE_SCOPE)
        if tag == "br":
            self.start(tag)
        elif (
            not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope)
            and tag == "p"
        ):
            self._attach(Element("p"))

    def _attach(self, element: Element) -> Element:
        parent = self.open[-1]
        attributes = element.attributes
        style = _parse_style(attributes["style"]) if "style" in attributes else {}
        element.depth, visibility = parent.depth + 1, style.get("visibility")
        element.invisible = visibility in ("hidden", "collapse") or (
            parent.invisible and visibility != "visible"
        )
        element.display = style.get("display", "none" if "hidden" in attributes else "")
        is_hidden = (
            element.tag in _NON_RENDERED_TAGS
            or element.display == "none"
            or _is_collapsed(element, "dialog")
            or (_is_collapsed(parent, "details") and element.tag != "summary")
        )
        if not is_hidden:
            parent.children.append(element)
        return element

    def _is_foreign(self, tag: str) -> bool:
        return tag in _FOREIGN_TAGS or any(
            self._open_tags[root] for root in _FOREIGN_TAGS
        )

    def _find(self, tags: set | frozenset, scope: frozenset) -> int | None:
        """Return the depth of the innermost in-scope open element matching ``tags``, or None."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope:
                break
        return None

    def _close(self, tags: set | frozenset, scope: frozenset) -> bool:
        if (depth := self._find(tags, scope)) is None:
            return False
        # Misnested formatting, as in <b><p>x</b>y, leaves the blocks inside it open.
        is_formatting = self.open[depth].tag in _FORMATTING_TAGS
        closed, self.open[depth:] = self.open[depth:], []
        for element in closed:
            if is_formatting and element.tag in BLOCK_TAGS:
                self.open.append(element)
            else:
                self._open_tags[element.tag] -= 1
        return True


def _is_collapsed(element: Element, tag: str) -> bool:
    return element.tag == tag and "open" not in element.attributes
