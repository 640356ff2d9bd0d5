"""Feature extraction for the block classifiers: a block's text, ancestor markup and surrounding text density.

Features are binary and identified by name. No meaning is hard-coded for any tag or class token; all weights
are learned.
"""

import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache
from math import log

from doseledger.llm.html_blocks import HEADINGS, Block, Element, Page

Features = list[str]

# Phrase patterns are only informative in blocks of up to this many characters.
SHORT_BLOCK_LENGTH = 200
PHRASE_PATTERNS = {
    "copyright": re.compile(r"©|(?:copyright|\(c\)) ?\d{4}"),
    "notice": re.compile(
        r"cookies|privacy policy|terms of (?:use|service)|sign (?:in|up)|subscribe"
    ),
    "year": re.compile(r"\b(?:19|20)\d\d\b"),
}

# Modifier classes such as "has-sidebar", "tag-social" or "comments-open" do not identify an element's role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![^\s_-])(?:(?:has|with|no|tag|category)[-_]\S*|[a-z]+[-_](?:open|closed|enabled|disabled|free)(?!\S))"
)
_THREAD_HEADING = re.compile(
    r"\d+ (?:comments?|replies|reply)|comments \(\d+\)|reader comments|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SENTENCE_ENDS = tuple('.!?…。！？"”»')


class PageFeatures:
    """Extracts features for a page's blocks, either standalone or relative to the anchor (likeliest content block).

    An element's marks are its markup tokens: its tag and the words in ``Element.names``. Out-of-vocabulary marks
    map to a single unknown token per tag.
    """

    def __init__(self, page: Page, vocabulary: frozenset[str] | None = None):
        self._page = page
        self._marks: dict[Element, frozenset[str]] = {}
        for element in page.elements:
            marks = _marks(element.tag, element.names)
            if vocabulary is not None and not marks <= vocabulary:
                marks = marks & vocabulary | {f"<{element.tag}>?"}
            self._marks[element] = marks
        self._wordings = list(_wordings(page.blocks))

    def marks(self) -> frozenset[str]:
        return frozenset().union(*self._marks.values())

    def alone(self) -> Iterator[Features]:
        """Yield each block's standalone features, including the marks of all its ancestors.

        An element holding most of the page's text may be just a wrapper, so its marks also get ``wide`` features.
        """
        root = self._page.elements[0]
        inherited = {None: frozenset()}
        # A block's group is its nearest ancestor that also contains another block, skipping any wrappers in between.
        groups = {None: root}
        for element in self._page.elements:
            groups[element] = element if element.blocks > 1 else groups[element.parent]
            marks = _prefix_features("in", self._marks[element])
            if 2 * element.length > root.length:
                marks |= _prefix_features("wide", self._marks[element])
            inherited[element] = inherited[element.parent] | marks
        paragraph_count = 0
        for block, text_features in zip(self._page.blocks, self._wordings):
            density = self._density("container", block.container) + self._density(
                "group", groups[block.holder]
            )
            yield [
                *text_features,
                *inherited[block.inner],
                *density,
                f"paragraphs_before={min(paragraph_count, 4)}",
            ]
            paragraph_count += block.holder.tag == "p" and not block.link_length

    def around(self, log_odds: list[float]) -> Iterator[Features]:
        """Yield each block's features relative to the anchor, given the blocks' standalone ``log_odds``.

        Marks of wrappers that enclose both the block and the anchor are ignored.
        """
        anchor = self._anchor(log_odds)
        confidence = bisect((-7, -5, -3, -1, 1), max(log_odds))
        blocks = self._page.blocks
        anchor_container = self._page.blocks[anchor].container
        anchor_path, in_article = self._spine(anchor_container)
        # A low-confidence anchor may just be the best block on a page with no article, so keep all its ancestor marks.
        low_confidence_marks = {
            name
            for element in anchor_path
            if max(log_odds) < 0
            for name in _prefix_features("doubt", self._marks[element])
        }
        # Per element: its lowest common ancestor (LCA) with the anchor, the root of its branch, and the branch's marks.
        branches = {element: (element, None, frozenset()) for element in anchor_path}
        for element in self._page.elements:
            if element not in anchor_path:
                lca, branch_root, marks = branches[element.parent]
                branches[element] = (
                    lca,
                    branch_root or element,
                    marks | _prefix_features("in", self._marks[element]),
                )
        for index, (block, text_features) in enumerate(zip(blocks, self._wordings)):
            lca, branch_root, marks = branches[block.inner]
            steps_up, exited_marks, sibling = anchor_path[lca]
            steps_down = min(max(block.holder.depth - lca.depth, 0), 3)
            side = "before" if index < anchor else "after" if index > anchor else "at"
            kind = text_features[0]
            position = f"{steps_up},{steps_down},{in_article[lca]}"
            features = [
                *text_features,
                *marks,
                *exited_marks,
                *low_confidence_marks,
                f"certainty={confidence}",
                position,
                f"{kind},{position}",
            ]
            features += (
                f"{side},{steps_up}",
                f"{kind},{side},{steps_up}",
                f"{text_features[1]},{position}",
            )
            features.append(
                f"behind={bisect((2, 4, 6, 8, 11), log_odds[anchor] - log_odds[index])}"
            )
            if branch_root and branch_root.depth < block.holder.depth:
                shape = f"branch={branch_root.tag},{min(len(_marks(branch_root.tag, branch_root.names)), 3)}"
                matches_sibling = sibling is not None and _marks(
                    branch_root.tag, branch_root.names
                ) == _marks(sibling.tag, sibling.names)
                is_last = (
                    branch_root.first_block + branch_root.blocks
                    == lca.first_block + lca.blocks
                )
                first_block_kind = self._wordings[branch_root.first_block][0]
                features += (
                    shape,
                    f"{shape},{steps_up},{is_last}",
                    f"{shape},{steps_up},{self._wordings[anchor][0]}",
                )
                features += (
                    f"opens,{first_block_kind},{side}",
                    f"twin={matches_sibling},{position}",
                )
                features.append(
                    f"branch={branch_root.tag},{side},{sibling and sibling.tag}"
                )
                features += self._density("branch", branch_root)
            yield features

    def _anchor(self, log_odds: list[float]) -> int:
        """Return the index of the block maximising odds times length, since short blocks locate the article poorly."""
        blocks = self._page.blocks
        return max(
            range(len(blocks)),
            key=lambda index: log_odds[index] + log(len(blocks[index].text)),
        )

    def _spine(
        self, anchor_container: Element
    ) -> tuple[dict[Element, tuple], dict[Element, bool]]:
        """Return the path from the anchor's container to the root, and whether each element on it is in an article.

        Each path entry holds the number of upward steps that add text, the marks of the elements exited so far,
        and the element's child on the path.
        """
        path = {}
        steps = 0
        exited_marks = frozenset()
        child = None
        element = anchor_container
        while element:
            if child:
                steps = min(steps + (element.blocks > child.blocks), 3)
                exited_marks = exited_marks | _prefix_features(
                    "left", self._marks[child]
                )
            path[element] = steps, exited_marks, child
            child, element = element, element.parent
        in_article = {None: False}
        for element in reversed(path):
            in_article[element] = in_article[element.parent] or element.tag == "article"
        return path, in_article

    def _density(self, name: str, element: Element) -> tuple[str, ...]:
        root = self._page.elements[0]
        non_link_length = element.length - element.link_length
        return _density_features(
            name,
            _length_bucket(non_link_length // element.tags),
            _length_bucket(non_link_length // element.blocks),
            -(-4 * element.link_blocks // element.blocks),
            4 * non_link_length // (root.length - root.link_length + 1),
            min(element.blocks, 4),
        )


def mark_of(feature: str) -> str:
    """Return the markup token that a feature refers to, or an empty string if there is none."""
    return feature.partition(":")[2]


def _wordings(blocks: list[Block]) -> Iterator[Features]:
    """Yield each block's text features. The first is its kind; the second combines link density and sentence ending."""
    thread_end = 0
    for index, block in enumerate(blocks):
        text, element = block.text, block.holder
        kind = f"kind={element.tag if element.blocks == 1 else 'loose'}"
        link_density = f"links={round(3 * block.link_length / len(text))}"
        is_sentence = text.endswith(_SENTENCE_ENDS)
        features = [
            kind,
            f"{link_density},{is_sentence}",
            link_density,
            f"{kind},{link_density}",
            f"length={_length_bucket(len(text))}",
        ]
        features.append(f"page_blocks={min(len(blocks), 3)}")
        if len(text) <= SHORT_BLOCK_LENGTH:
            lowercase_text = text.lower()
            for name in (
                name
                for name, pattern in PHRASE_PATTERNS.items()
                if pattern.search(lowercase_text)
            ):
                features += name, f"{name},{is_sentence}", f"{name},{kind}"
        if element.tag in HEADINGS and _THREAD_HEADING.fullmatch(text):
            thread_end = block.container.first_block + block.container.blocks
        if index < thread_end:
            features.append("thread")
        if element.names and element.blocks == 1:
            features.append(f"{kind},named")
        yield features


def _length_bucket(length: int) -> int:
    return min((length // 12).bit_length(), 6)


@lru_cache(maxsize=4096)
def _marks(tag: str, names: str) -> frozenset[str]:
    """Return an element's markup tokens. Headings use only their tag, since a heading's id just repeats its text."""
    words = (
        () if tag in HEADINGS else _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
    )
    return frozenset((f"<{tag}>", *map(str.lower, words)))


@lru_cache(maxsize=4096)
def _prefix_features(relation: str, marks: frozenset[str]) -> frozenset[str]:
    return frozenset(f"{relation}:{mark}" for mark in marks)


@lru_cache(maxsize=4096)
def _density_features(name: str, *values: int) -> tuple[str, ...]:
    metrics = ("per_tag", "per_block", "link_blocks", "page_share", "blocks")
    return tuple(f"{name}_{metric}={value}" for metric, value in zip(metrics, values))
