"""Reading the blocks of an HTML page, and how they nest. Runs inside tasks, one page at a time.

Any text is accepted, in time linear in its length. Only elements that lay out blocks become part of the outline.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Elements whose content is not markup, and not shown.
RAW_TEXT_TAGS = "script|style|title|textarea|iframe|noembed|noframes"
MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | ({RAW_TEXT_TAGS})(?=[\s/>])(?:[^>]*/>|.*?(?:</\1[^>]*>?|\Z))
            | (/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
            | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
LONG_CHAR_REF_PATTERN = re.compile("&#([0-9]{9,})")
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# What authors call an advert, in the words of classes and ids.
ADVERT_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner".split()
)

# The elements of HTML by the part they play in an outline. All others are inline.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p li dt dd pre blockquote figcaption caption summary address ul ol dl hgroup center".split()
)
TABLE_PART_TAGS = set("thead tbody tfoot tr td th".split())
CONTAINER_TAGS = set(
    "div section article main header footer nav aside form fieldset figure details dialog menu table".split()
)
NON_CONTENT_TAGS = set(
    "noscript template svg select button label object canvas audio video datalist map".split()
)
# Inline elements that have an end tag, so that they can be left out with all they hold.
INLINE_TAGS = set(
    "a abbr b cite code del em font i ins mark q s small span strong sub sup time u".split()
)
# For elements whose end tag is optional: the open ones that a start tag ends.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    ("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}
)
BLOCK_TAGS = PROSE_TAGS | TABLE_PART_TAGS | CONTAINER_TAGS


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }


def _is_hidden(given: dict[str, str]) -> bool:
    by_style = HIDDEN_STYLE_PATTERN.search(given.get("style", "").lower())
    return "hidden" in given or given.get("aria-hidden") == "true" or bool(by_style)


def _get_class_and_id(given: dict[str, str]) -> str:
    return f"{given.get('class', '')} {given.get('id', '')}".strip()


def split_name_words(names: str) -> set[str]:
    """The lower-cased words of classes and ids, whether signs or capitals part them."""
    return {word.lower() for word in NAME_WORD_PATTERN.findall(names)}


def _is_excluded_inline(phrase: dict[str, str]) -> bool:
    """Hidden phrases and adverts. Other names prove nothing inline: a ``comment`` may be part of a code listing."""
    return _is_hidden(phrase) or not ADVERT_WORDS.isdisjoint(
        split_name_words(_get_class_and_id(phrase))
    )


def _decode_char_refs(text: str) -> str:
    """Decode character references. Python refuses very long numbers, and eight digits are past Unicode already."""
    return unescape(
        LONG_CHAR_REF_PATTERN.sub(
            lambda number: f"&#0{number[1].lstrip('0')[:8]}", text
        )
    )


@dataclass(slots=True)
class Element:
    """A block element. ``names`` are its class and id, and ``parent`` and ``children`` are positions in the outline."""

    tag: str
    parent: int
    names: str = ""
    role: str = ""
    hidden: bool = False
    children: list[int] = field(default_factory=list)


class Outline:
    """A page's ``elements`` in page order, below a root, and its ``blocks``: element, text and linked characters."""

    def __init__(self, html: str):
        self.elements = [Element("body", -1)]
        self.blocks: list[tuple[int, str, int]] = []
        self._open = [0]
        self._open_tags = Counter()
        self._unshown = None
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        position = int(html.startswith("\ufeff"))
        for markup in MARKUP_PATTERN.finditer(html):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            if tag := markup[3]:
                self._tag(tag.lower(), bool(markup[2]), markup[4])
        self._text(html[position:])
        self._end_block()

    def _text(self, text: str) -> None:
        if self._unshown:
            return
        self._pieces.append(_decode_char_refs(text))
        self._after_break = self._after_break and text.isspace()
        if self._in_link:
            self._linked += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append((self._open[-1], text, min(self._linked, len(text))))
        self._pieces, self._linked = [], 0

    def _tag(self, tag: str, closes: bool, attributes: str) -> None:
        if self._unshown and self._is_skipped(tag, closes):
            return
        is_unshown = (
            tag in NON_CONTENT_TAGS
            or tag in INLINE_TAGS
            and attributes
            and _is_excluded_inline(_parse_attributes(attributes))
        )
        if is_unshown and not closes and not SELF_CLOSING_PATTERN.search(attributes):
            self._unshown = tag, Counter([tag])
        elif tag == "a":
            self._in_link = not closes and "href" in attributes.lower()
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS and closes:
            self._close(tag)
        elif tag in BLOCK_TAGS:
            self._start(tag, attributes)

    def _is_skipped(self, tag: str, closes: bool) -> bool:
        """Follow the tags inside an unshown element. It ends with its end tag, or with the block around it."""
        outermost, depths = self._unshown
        ends_block = closes and depths[tag] <= 0 and self._open_tags[tag] > 0
        depths[tag] += -1 if closes else 1
        if ends_block or not depths[outermost]:
            self._unshown = None
        return not ends_block

    def _pop(self) -> str:
        tag = self.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def _close(self, tag: str) -> None:
        if self._open_tags[tag] or tag == "p":
            self._end_block()
            self._in_link = False
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        while (
            top := self.elements[self._open[-1]].tag
        ) == "p" or top in IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        element = Element(tag, self._open[-1])
        if attributes:
            given = _parse_attributes(attributes)
            element.names = _get_class_and_id(given)
            element.role, element.hidden = given.get("role", "").lower(), _is_hidden(
                given
            )
        self.elements[element.parent].children.append(len(self.elements))
        self._open.append(len(self.elements))
        self._open_tags[tag] += 1
        self.elements.append(element)
