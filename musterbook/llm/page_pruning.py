"""A page's place in its site's style tree, and cutting it down to its main text. Runs inside tasks."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from musterbook.llm.html_outline import (
    ADVERT_WORDS,
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_PART_TAGS,
    Element,
    Outline,
    split_name_words,
)

ATTENUATION = 0.9
MIN_SHARE, NEARLY_ALL = 0.25, 0.9
ARTICLE_CHARACTERS = 600
MAX_LINK_DENSITY = 0.7
USUAL_SHARE, MANY_PAGES = 0.7, 4
DIGITS_PATTERN = re.compile(r"\d+")
LANDMARKS = ("article", "main")

# What authors call the furniture around an article: in tags, in ARIA roles, and in the words of classes and ids.
BOILERPLATE_TAGS = set("nav aside footer dialog menu".split())
BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search menu menubar dialog alert".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    "nav navbar navigation menu breadcrumb breadcrumbs pager pagination toolbar topbar masthead footer copyright "
    "sidebar widget related recommended share sharing social "
    "cookie cookies consent gdpr notice popup modal newsletter subscribe signup login "
    "comment comments reply replies".split()
)


class Importance(NamedTuple):
    """From 0 to 1, how much a node's ``presentation`` and ``content`` vary over its ``pages``; None if it has none."""

    pages: int
    styles: int
    presentation: float | None
    content: float | None


DEFAULT_IMPORTANCE = Importance(1, 1, 1.0, 1.0)


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _sum_by_key(amounts: Iterator[tuple[int, float]]) -> Counter:
    tally = Counter()
    for at, amount in amounts:
        tally[at] += amount
    return tally


def _is_landmark(element: Element) -> bool:
    return element.tag in LANDMARKS or element.role in LANDMARKS


def _is_declared_boilerplate(element: Element, in_landmark: bool) -> bool:
    heads_page = element.tag == "header" and not in_landmark
    return (
        element.hidden
        or heads_page
        or element.tag in BOILERPLATE_TAGS
        or element.role in BOILERPLATE_ROLES
    )


class Page:
    """An outline whose elements are mapped to the ``nodes`` of the host's tree. Lists run parallel to the elements.

    Elements of different pages are one node if the tags and names on their way from the root are alike, digits
    aside. Boxes without a name are also told apart by their place among their like; paragraphs are not.
    """

    def __init__(self, host: str, html: str):
        outline = Outline(html)
        self.elements = outline.elements
        self.blocks = outline.blocks
        self.labels = [
            f"{e.tag} {DIGITS_PATTERN.sub('', e.names)}" if e.names else e.tag
            for e in self.elements
        ]
        self.nodes = [_hash(host)] * len(self.elements)
        for parent, element in enumerate(self.elements):
            seen = {}
            for child in element.children:
                label = self.labels[child]
                if label not in PROSE_TAGS and not self.elements[child].names:
                    seen[label] = seen.get(label, 0) + 1
                    label = f"{label} {seen[label]}"
                self.nodes[child] = _hash(label, self.nodes[parent])

    def observations(self) -> Iterator[tuple[int, bool, int, int]]:
        """What the page adds to the tree, as node, is_style, feature and weight: its layouts and its blocks of text."""
        styles = {}
        for node, element in zip(self.nodes, self.elements):
            if element.children:
                styles.setdefault(
                    node,
                    _hash("/".join(self.labels[child] for child in element.children)),
                )
        yield from ((node, True, style, 1) for node, style in styles.items())
        yield from dict.fromkeys(
            (self.nodes[at], False, _hash(text), len(text))
            for at, text, _ in self.blocks
        )

    def _totals(self, own: Mapping[int, float]) -> list[float]:
        """For each element, the sum over its whole branch."""
        totals = [own.get(at, 0) for at in range(len(self.elements))]
        for at in range(len(totals) - 1, 0, -1):
            totals[self.elements[at].parent] += totals[at]
        return totals

    def _within(self, marked: list[bool]) -> list[bool]:
        """For each element, whether it or one around it is marked."""
        within = list(marked)
        for at in range(1, len(within)):
            within[at] = within[at] or within[self.elements[at].parent]
        return within

    def _furniture(self) -> list[bool]:
        """The elements that the markup itself marks as no part of an article, with all they hold.

        Tags and roles are believed. A name or a form is only a hint, since a ``<div class="has-sidebar">`` may well
        wrap the whole page. Two of these signs overrule it: it holds the first landmark, the headline, or most text.
        """
        landmarks = [_is_landmark(element) for element in self.elements]
        in_landmark = self._within(landmarks)
        declared = self._within(
            [
                _is_declared_boilerplate(*pair)
                for pair in zip(self.elements, in_landmark)
            ]
        )
        plain = self._totals(
            _sum_by_key(
                (at, len(text) - linked)
                for at, text, linked in self.blocks
                if not declared[at]
            )
        )
        holds_first = self._totals({landmarks.index(True): 1} if any(landmarks) else {})
        headlines = self._totals(
            {
                at: 1
                for at, e in enumerate(self.elements)
                if e.tag == "h1" and not declared[at]
            }
        )

        def is_hinted(at: int, element: Element) -> bool:
            words = split_name_words(element.names)
            if "header" in words and not (
                in_landmark[at] or headlines[at] or holds_first[at]
            ):
                return True
            if element.tag != "form" and BOILERPLATE_WORDS.isdisjoint(words):
                return False
            if headlines[0] and not headlines[at]:
                return not (
                    landmarks[at]
                    and holds_first[at]
                    and plain[at] > NEARLY_ALL * plain[0]
                )
            size = (2 * plain[at] > plain[0]) + (
                plain[at] > NEARLY_ALL * plain[0] and len(element.children) > 1
            )
            return bool(holds_first[at]) + bool(headlines[at]) + size < 2

        return self._within(
            [
                declared[at] or is_hinted(at, element)
                for at, element in enumerate(self.elements)
            ]
        )

    def _evidence(self, tree: Mapping[int, Importance]) -> list[Importance]:
        """What the tree knows of each element.

        A node on just a few of its parent's pages is no template, however alike they are: they may share an article.
        """
        known = [tree.get(node, DEFAULT_IMPORTANCE) for node in self.nodes]
        above = [known[max(element.parent, 0)].pages for element in self.elements]
        rare = self._within(
            [
                node.pages < min(USUAL_SHARE * pages, MANY_PAGES)
                for node, pages in zip(known, above)
            ]
        )
        return [
            DEFAULT_IMPORTANCE if is_rare else node
            for node, is_rare in zip(known, rare)
        ]

    def _composite(
        self, known: list[Importance], own: Counter, sizes: list[float]
    ) -> list[float]:
        """The importance of each branch: that of its node's presentation, blended with the mean of what it holds."""
        held = [
            own[at] * (1.0 if node.content is None else node.content)
            for at, node in enumerate(known)
        ]
        composite = [0.0] * len(known)
        for at in range(len(known) - 1, -1, -1):
            if sizes[at]:
                inherited = (
                    ATTENUATION ** known[at].styles if self.elements[at].children else 1
                )
                composite[at] = (1 - inherited) * (
                    known[at].presentation or 0
                ) + inherited * held[at] / sizes[at]
                held[self.elements[at].parent] += composite[at] * sizes[at]
        return composite

    def _main_branch(self, worth: list[float], headlines: list[int]) -> int:
        """The declared article that has a headline or alone holds much of the page's worth; else the headline's box."""
        enough = [value > 0 and value >= MIN_SHARE * worth[0] for value in worth]
        headed = self._totals(dict.fromkeys(headlines, 1))
        articles = [
            at
            for at, element in enumerate(self.elements)
            if "article" in (element.tag, element.role)
        ]
        if titled := [at for at in articles if headed[at]]:
            return max(titled, key=worth.__getitem__)
        if len(weighty := [at for at in articles if enough[at]]) == 1:
            return weighty[0]
        at = headlines[0] if headlines else 0
        while at and (
            self.elements[at].tag in PROSE_TAGS
            or not (enough[at] or worth[at] >= ARTICLE_CHARACTERS)
        ):
            at = self.elements[at].parent
        return at or next(
            (
                at
                for at, element in enumerate(self.elements)
                if enough[at] and _is_landmark(element)
            ),
            0,
        )

    def main_text(self, tree: Mapping[int, Importance], threshold: float) -> str:
        """The blocks of the main branch, without its branches of less than ``threshold`` times its importance.

        Plain paragraphs and headings within an article are never cut, however often the site repeats them.
        """
        furniture = self._furniture()
        known = self._evidence(tree)
        blocks = [block for block in self.blocks if not furniture[block[0]]]
        own = _sum_by_key((at, len(text)) for at, text, _ in blocks)
        sizes = self._totals(own)
        links = self._totals(_sum_by_key((at, linked) for at, _, linked in blocks))
        composite = self._composite(known, own, sizes)
        prose = (
            (at, len(text) - linked)
            for at, text, linked in blocks
            if self.elements[at].tag not in HEADING_TAGS
        )
        # A site's name may be an h1 as well, but it is the same on every page.
        titles = sorted(
            (at for at in own if self.elements[at].tag == "h1"),
            key=lambda at: -composite[at],
        )
        main = self._main_branch(
            self._totals(_sum_by_key((at, size * composite[at]) for at, size in prose)),
            titles,
        )
        inside = self._within([at == main for at in range(len(self.elements))])
        has_title = self._totals(dict.fromkeys(titles[:1], 1))

        def is_noise(at: int, element: Element) -> bool:
            if at == main or not inside[at] or main and has_title[at]:
                return False
            is_links = links[at] > MAX_LINK_DENSITY * sizes[at]
            if main and (
                element.tag in HEADING_TAGS
                or element.tag in TABLE_PART_TAGS
                or self.labels[at] in PROSE_TAGS
            ):
                return is_links and element.tag in ("ul", "ol")
            return is_links or composite[at] < threshold * composite[main]

        noisy = self._within(
            [is_noise(at, element) for at, element in enumerate(self.elements)]
        )
        return "\n".join(text for at, text, _ in blocks if inside[at] and not noisy[at])
