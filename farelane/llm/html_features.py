"""Feature extraction for a page's blocks, based on their ancestors, text and position in the page.

A feature set is encoded as an integer bitmask with one bit per feature.
"""

import re
from bisect import bisect_right
from collections import Counter
from functools import lru_cache

import numpy as np

from farelane.llm.html_blocks import Block, Page

# Keywords in class names, ids and roles, grouped by the page section they suggest.
NAME_HINTS = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination toc toolbar topnav",
    "header": "banner branding hd hdr head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ft ftr imprint legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "advert": "ad adbox ads adsense adslot advert advertisement advertising promo promoted promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "comments": "cmt comment comments discussion disqus feedback replies reply respond responses reviews thread",
    "action": "form login newsletter search share sharing signup social subscribe",
    "byline": "author bio byline date meta tags",
}
# Hints that also match as substrings, as in "pagefooter".
BOILERPLATE_STEMS = (
    "advert comments cookie footer menu newsletter related sidebar sponsor".split()
)
# Words that are far more frequent in boilerplate than in articles.
BOILERPLATE_WORDS = frozenset(
    "© advertisement comment comments consent cookie cookies copyright login newsletter posted privacy related "
    "replies reply reserved responses says: share sponsored subscribe terms wrote:".split()
)
ANCESTOR_TAGS = "article main aside dialog footer form header nav blockquote dl figure ol table ul".split()
OWN_TAGS = "blockquote dd div dt figcaption h1 h2 h3 h4 li p pre td th".split()

# Boundaries for bucketing numeric metrics, with one feature per bucket.
_BUCKET_BOUNDARIES = {
    "words": (2, 4, 8, 16, 40),
    "links": (0.01, 0.35, 0.8),
    "container links": (0.1, 0.35, 0.7),
    "container prose": (0.03, 0.1, 0.3, 0.6),
}
_FLAGS = (
    "always",
    "boilerplate ancestor",
    "boilerplate word",
    "sentence end",
    "separators",
    "copyright line",
    "like the title",
    "headline",
    "before headline",
    "beside headline",
    "in body",
    "directly in body",
    "before body",
    "after body",
    "outside marked content",
    "outside marked article",
    "marked up like the body",
    "under boilerplate heading",
    "in repeated item",
    "unstructured page",
)
BLOCK_FEATURES = (
    *(f"named {hint}" for hint in NAME_HINTS),
    *(f"within {tag}" for tag in ANCESTOR_TAGS),
    *(f"is {tag}" for tag in OWN_TAGS),
    *(
        f"{metric} {bucket}"
        for metric, bounds in _BUCKET_BOUNDARIES.items()
        for bucket in range(len(bounds) + 1)
    ),
    *_FLAGS,
)
# Features that relate a block to the previous block.
EDGE_FEATURES = (
    "always",
    "same container",
    "same container and markup",
    "same ancestor hints",
    "nearby container",
)

_FEATURE_BITS = {name: 1 << index for index, name in enumerate(BLOCK_FEATURES)}
_HINT_BITS = {
    word: _FEATURE_BITS[f"named {hint}"]
    for hint, words in NAME_HINTS.items()
    for word in words.split()
}
_OWN_BITS = {tag: _FEATURE_BITS[f"is {tag}"] for tag in OWN_TAGS}
_FIRST_BUCKET_BITS = {
    metric: _FEATURE_BITS[f"{metric} 0"] for metric in _BUCKET_BOUNDARIES
}
_ARTICLE_MASK = _FEATURE_BITS["within article"]
_CONTENT_MASK = (
    _FEATURE_BITS["named content"] | _ARTICLE_MASK | _FEATURE_BITS["within main"]
)
_HEADER_MASK = _FEATURE_BITS["named header"] | _FEATURE_BITS["within header"]
_BOILERPLATE_MASK = sum(
    _FEATURE_BITS[f"named {hint}"] for hint in NAME_HINTS if hint != "content"
) | sum(
    _FEATURE_BITS[f"within {tag}"]
    for tag in ("aside", "dialog", "footer", "form", "header", "nav")
)
# Elements that group paragraphs, as opposed to paragraphs themselves or parts of a list or table.
_CONTAINERS = frozenset(
    "article aside body center dialog div footer form header html main nav section td".split()
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SHORT_TEXT_WORDS, _SHORT_HEADING = 40, 30


class Layout:
    """A parsed page with per-element statistics and hints. Parents are ordered before their children."""

    def __init__(self, page: Page):
        self.page = page
        self.parents = [element.parent for element in page.elements]
        self.blocks = self._totals([1] * len(page.blocks))
        self.length = self._totals([len(block.text) for block in page.blocks])
        self.prose = self._totals(
            [len(block.text) * (1 - block.link_share) for block in page.blocks]
        )
        self.containers = self._containers()
        self.hints = self._hints()
        self.headline = self._headline()

    def block_features(self) -> list[int]:
        blocks = self.page.blocks
        body = self._body()
        in_body = self._inside(body)
        in_headline_scope = self._inside(self._headline_scope())
        in_repeated_item = self._in_repeated_item(body)
        has_content_markup = any(
            hints & _CONTENT_MASK and not hints & _BOILERPLATE_MASK
            for hints in self.hints
        )
        has_article = self.hints[body] & _ARTICLE_MASK
        under_boilerplate_heading = self._announced(body)
        matches_body_path = self._like_body(body)
        is_unstructured = self.blocks[body] == len(blocks)
        features, body_seen = [], False
        for index, block in enumerate(blocks):
            element = block.element
            hints, container = self.hints[element], self.containers[element]
            body_seen |= in_body[element]
            flags = {
                "always": True,
                "boilerplate ancestor": hints & _BOILERPLATE_MASK,
                "headline": index == self.headline,
                "before headline": index < self.headline,
                "beside headline": in_headline_scope[element],
                "in body": in_body[element],
                "directly in body": container == body,
                "before body": not body_seen,
                "after body": body_seen and not in_body[element],
                "outside marked content": has_content_markup
                and not hints & _CONTENT_MASK,
                "outside marked article": has_article and not hints & _ARTICLE_MASK,
                "marked up like the body": matches_body_path[element],
                "under boilerplate heading": under_boilerplate_heading[element],
                "in repeated item": in_repeated_item[element],
                "unstructured page": is_unstructured,
            }
            features.append(
                hints
                | _flags_to_bitmask(flags)
                | _text_features(block, self.page.title)
                | _OWN_BITS.get(self.page.elements[element].tag, 0)
                | _bucket_bit(
                    "container links",
                    1 - self.prose[container] / self.length[container],
                )
                | _bucket_bit(
                    "container prose", self.prose[container] / max(self.prose[0], 1)
                )
            )
        return features

    def edge_features(self) -> list[int]:
        elements = [block.element for block in self.page.blocks]
        features = [0] * bool(elements)
        for prev, curr in zip(elements, elements[1:]):
            prev_container = self.containers[prev]
            container = self.containers[curr]
            same_markup = (
                prev_container == container
                and self.page.elements[prev][:2] == self.page.elements[curr][:2]
            )
            nearby = not {prev_container, self.parents[prev_container]}.isdisjoint(
                (container, self.parents[container])
            )
            same_hints = not (self.hints[prev] ^ self.hints[curr]) & _BOILERPLATE_MASK
            features.append(
                1
                | (prev_container == container) << 1
                | same_markup << 2
                | same_hints << 3
                | nearby << 4
            )
        return features

    def marked_article(self) -> list[bool] | None:
        """Return a mask of the blocks marked up as the article, or None unless the page has exactly one article."""
        elements = enumerate(self.page.elements)
        if (
            sum(
                element.tag == "article" and not self.hints[i] & _BOILERPLATE_MASK
                for i, element in elements
            )
            != 1
        ):
            return None
        hints = [self.hints[block.element] for block in self.page.blocks]
        return [
            bool(bits & _ARTICLE_MASK)
            and (i == self.headline or not bits & _BOILERPLATE_MASK)
            for i, bits in enumerate(hints)
        ]

    def _totals(self, block_values: list[float]) -> list[float]:
        totals = [0] * len(self.parents)
        for block, value in zip(self.page.blocks, block_values):
            totals[block.element] += value
        for element in range(len(totals) - 1, 0, -1):
            totals[self.parents[element]] += totals[element]
        return totals

    def _inherited(self, flags: list) -> list:
        for element, parent in enumerate(self.parents):
            flags[element] |= flags[parent]
        return flags

    def _inside(self, ancestor: int) -> list[bool]:
        return self._inherited(
            [element == ancestor for element in range(len(self.parents))]
        )

    def _containers(self) -> list[int]:
        """Map each element to the nearest container with multiple blocks, which may be the element itself."""
        containers = [0] * len(self.parents)
        for index, element in enumerate(self.page.elements):
            is_container = element.tag in _CONTAINERS and self.blocks[index] > 1
            containers[index] = index if is_container else containers[element.parent]
        return containers

    def _hints(self) -> list[int]:
        """Return each element's tag and name hint bits, including those inherited from its ancestors.

        An element that wraps an ``<h1>`` and most of the page contributes no boilerplate hints.
        """
        h1_counts = self._totals(
            [
                self.page.elements[block.element].tag == "h1"
                for block in self.page.blocks
            ]
        )
        element_hints = []
        for index, (tag, names, _) in enumerate(self.page.elements):
            has_most_content = (
                self.prose[index] > 0.6 * self.prose[0]
                and self.blocks[index] > 0.5 * self.blocks[0]
            )
            wraps_page = h1_counts[index] and has_most_content
            element_hints.append(
                _element_hint_bits(tag, names[:200])
                & ~(_BOILERPLATE_MASK if wraps_page else 0)
            )
        return self._inherited(element_hints)

    def _headline(self) -> int:
        """Return the index of the block most likely to be the article's headline, or -1 if there is none."""
        best_score, headline = 0, -1
        for index, block in enumerate(self.page.blocks):
            tag = self.page.elements[block.element].tag
            hints = self.hints[block.element]
            if tag in ("h1", "h2") and not hints & _BOILERPLATE_MASK & ~(
                _HEADER_MASK if hints & _CONTENT_MASK else 0
            ):
                score = (
                    2 * (tag == "h1")
                    + 3 * _resembles_title(block.text, self.page.title)
                    - 2 * (block.link_share > 0.5)
                )
                if score > best_score:
                    best_score, headline = score, index
        return headline

    def _headline_scope(self) -> int:
        """Return the headline's nearest ancestor with other non-boilerplate text, or -1 if there is no headline."""
        if self.headline < 0:
            return -1
        content_counts = self._totals(
            [
                not self.hints[block.element] & _BOILERPLATE_MASK
                for block in self.page.blocks
            ]
        )
        scope = self.page.blocks[self.headline].element
        initial_count = content_counts[scope]
        while scope and content_counts[scope] == initial_count:
            scope = self.parents[scope]
        return scope

    def _body(self) -> int:
        """Return the container directly holding the most non-boilerplate text, heavily weighting the headline scope."""
        in_headline_scope = self._inside(self._headline_scope())
        scores = Counter({0: 0})
        for text, element, link_density in self.page.blocks:
            weight = (20 if in_headline_scope[element] else 1) / (
                500 if self.hints[element] & _BOILERPLATE_MASK else 1
            )
            scores[self.containers[element]] += weight * len(text) * (1 - link_density)
        return max(scores, key=scores.get)

    def _like_body(self, body: int) -> list[bool]:
        """Flag elements with the same DOM path (tags and names) as a body block, which indicates a split article."""
        path_ids, paths = {}, [0] * len(self.parents)
        for index, (tag, names, parent) in enumerate(self.page.elements):
            paths[index] = path_ids.setdefault(
                (paths[parent], tag, names), len(path_ids) + 1
            )
        body_paths = {
            paths[block.element]
            for block in self.page.blocks
            if self.containers[block.element] == body
        }
        # Matching paths carry no signal when the body container has no names (class, id, etc.).
        return [
            bool(self.page.elements[body].names) and path in body_paths
            for path in paths
        ]

    def _announced(self, body: int) -> list[bool]:
        """Flag elements inside a non-body container that starts with a boilerplate heading such as "Comments"."""
        flags = [False] * len(self.parents)
        visited = set(self._lineage(body))
        for block in self.page.blocks:
            if (container := self.containers[block.element]) not in visited:
                visited.add(container)
                flags[container] = len(
                    block.text
                ) <= _SHORT_HEADING and _has_boilerplate_word(block.text)
        return self._inherited(flags)

    def _lineage(self, element: int) -> list[int]:
        path_to_root = [element]
        while path_to_root[-1]:
            path_to_root.append(self.parents[path_to_root[-1]])
        return path_to_root

    def _in_repeated_item(self, body: int) -> list[bool]:
        """Flag elements inside one of several siblings with the same structure, such as comments or teasers."""
        signatures = [
            (
                (parent, tag, names.partition(" ")[0], self.blocks[i])
                if self.blocks[i] > 1 and tag != "tr"
                else None
            )
            for i, (tag, names, parent) in enumerate(self.page.elements)
        ]
        for element in self._lineage(body):
            signatures[element] = None
        counts = Counter(signatures)
        return self._inherited(
            [
                signature is not None and counts[signature] > 1
                for signature in signatures
            ]
        )


def to_feature_matrix(bitmasks: list[int], num_features: int) -> np.ndarray:
    """Unpack feature bitmasks into a binary matrix with one row per bitmask."""
    num_bytes = (num_features + 7) // 8
    packed = np.frombuffer(
        b"".join(bitmask.to_bytes(num_bytes, "little") for bitmask in bitmasks),
        np.uint8,
    )
    return np.unpackbits(
        packed.reshape(-1, num_bytes), axis=1, count=num_features, bitorder="little"
    )


@lru_cache(1 << 14)
def _element_hint_bits(tag: str, names: str) -> int:
    if tag in ("html", "body"):
        return 0
    words = [
        *map(str.lower, _NAME_WORDS.findall(names)),
        *(stem for stem in BOILERPLATE_STEMS if stem in names),
    ]
    return sum({_HINT_BITS.get(word, 0) for word in words}) | _FEATURE_BITS.get(
        f"within {tag}", 0
    )


def _text_features(block: Block, title: str) -> int:
    text = block.text
    word_count = max(text.count(" ") + 1, len(text) // 12)
    flags = {
        "boilerplate word": word_count <= _SHORT_TEXT_WORDS
        and _has_boilerplate_word(text),
        "sentence end": text.rstrip("\"')”»").endswith((".", "!", "?", "。")),
        "separators": " | " in text or "·" in text or "»" in text,
        "copyright line": text.startswith(("©", "Copyright ")),
        "like the title": _resembles_title(text, title),
    }
    return (
        _flags_to_bitmask(flags)
        | _bucket_bit("words", word_count)
        | _bucket_bit("links", block.link_share)
    )


def _has_boilerplate_word(text: str) -> bool:
    return not BOILERPLATE_WORDS.isdisjoint(
        text.lower().replace(".", " ").replace(",", " ").split()
    )


def _resembles_title(text: str, title: str) -> bool:
    return 3 * len(text) >= len(title) and text in title


def _flags_to_bitmask(flags: dict[str, object]) -> int:
    return sum([_FEATURE_BITS[name] for name, is_set in flags.items() if is_set])


def _bucket_bit(metric: str, value: float) -> int:
    return _FIRST_BUCKET_BITS[metric] << bisect_right(_BUCKET_BOUNDARIES[metric], value)
