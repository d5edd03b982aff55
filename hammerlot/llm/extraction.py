"""Main-text extraction from web pages using maximum subsequence segmentation.

A page is a sequence of tokens. Words get positive scores and tags negative ones, and a linear scan
finds the contiguous span with the highest sum (Pasternack and Roth, "Extracting article text from
the web with maximum subsequence segmentation", 2009). A token's weight is based on how often tokens
of the same kind and page zone fall inside the main text of labelled pages.

A contiguous span cannot skip an advert in the middle of an article, so elements marked as
boilerplate are treated as markup, like scripts, and their text is never returned.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.functions import arrow_udf

from hammerlot.llm.arrays import lengths_to_offsets, slice_batches
from hammerlot.llm.markup import (
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    INLINE_TAGS,
    LANDMARK,
    PARAGRAPH_TAGS,
    Element,
    parse_html,
)
from hammerlot.llm.steps import Batches, count_slots
from hammerlot.session import apply_runtime_defaults

_PROSE, _HEADING, _LOOSE, _LINKED, _INLINE_TAG, _LINK_TAG, _TEXT_TAG, _BLOCK_TAG = (
    range(8)
)
_N_KINDS = 8
_TAG_KINDS = (
    dict.fromkeys(INLINE_TAGS, _INLINE_TAG)
    | dict.fromkeys([*PARAGRAPH_TAGS, "br"], _TEXT_TAG)
    | {"a": _LINK_TAG}
)

# Prior probability that a token is in the main text, by zone (rows) and kind (columns).
_PRIOR = np.array(
    [
        [
            0.300,
            0.500,
            0.100,
            0.020,
            0.600,
            0.200,
            0.400,
            0.100,
        ],  # outside the densest container
        [
            0.990,
            0.990,
            0.900,
            0.500,
            0.999,
            0.900,
            0.999,
            0.950,
        ],  # inside the densest container
        [
            0.010,
            0.010,
            0.010,
            0.010,
            0.010,
            0.010,
            0.010,
            0.010,
        ],  # outside the marked article
        [
            0.999,
            0.999,
            0.999,
            0.999,
            0.999,
            0.999,
            0.999,
            0.999,
        ],  # inside the marked article
    ]
)
# Minimum weight of the prior, since labelled pages may all come from a few templates.
_PRIOR_SHARE = 0.2
_PRIOR_TOKENS = 10
# Penalty for a tag that is never in the main text, relative to the score of a word that always is.
_TAG_COST = 3.25
# Characters counted as one word in writing systems that do not use spaces.
_MAX_WORD_LENGTH = 16


def _count_words(text: str) -> int:
    n_words = len(text.split())
    return n_words and max(n_words, len(text.strip()) // _MAX_WORD_LENGTH)


def _unescape_html(text: str) -> str:
    """Decode HTML character references, with a fast path for the common case of only ``&amp;``."""
    return (
        text.replace("&amp;", "&")
        if text.count("&") == text.count("&amp;")
        else unescape(text)
    )


def _subtree_sums(elements: list[Element], counts: Counter) -> Counter:
    sums = counts.copy()
    for element in reversed(elements):
        if element in sums:
            sums[element.parent] += sums[element]
    return sums


class _TokenizedPage:
    """A page's non-boilerplate tokens, with their kinds and word counts."""

    def __init__(self, html: str):
        elements, tokens = parse_html(html)
        sizes = [1 if text is None else _count_words(text) for _, text in tokens]
        word_counts = Counter()
        for (element, text), size in zip(tokens, sizes, strict=True):
            if text and not element.in_link:
                word_counts[element.block] += size

        boilerplate = self._furniture(elements, word_counts)
        self.elements = [element for element in elements if element not in boilerplate]
        self.words = Counter(
            {b: n for b, n in word_counts.items() if b not in boilerplate}
        )
        headlines = Counter(element for element in self.elements if element.tag == "h1")
        self.titled = _subtree_sums(self.elements, headlines)
        self.tokens, self.sizes, self.kinds = [], [], []
        for (element, text), size in zip(tokens, sizes, strict=True):
            if element not in boilerplate:
                self.tokens.append((element, text))
            elif (
                text is None
                and element.parent not in boilerplate
                and element.tag not in INLINE_TAGS
            ):
                self.tokens.append((element.parent.block, None))
            else:
                continue
            self.sizes.append(size)
            self.kinds.append(self._kind(element, text))

    @staticmethod
    def _kind(element: Element, text: str | None) -> int:
        if text is None:
            return _TAG_KINDS.get(element.tag, _BLOCK_TAG)
        if element.block.tag in HEADING_TAGS:
            return _HEADING
        return (
            _LINKED
            if element.in_link
            else _PROSE if element.block.tag in PARAGRAPH_TAGS else _LOOSE
        )

    @staticmethod
    def _furniture(elements: list[Element], word_counts: Counter) -> set[Element]:
        """Find boilerplate elements, excluding wrappers around the headline and most prose."""
        prose = _subtree_sums(
            elements, Counter({b: n for b, n in word_counts.items() if b.tag == "p"})
        )
        titled = _subtree_sums(
            elements, Counter(e for e in elements if e.tag in ("h1", "main"))
        )
        boilerplate, landmark_elements = set(), set()
        for element in elements:
            if element.role == LANDMARK or element.parent in landmark_elements:
                landmark_elements.add(element)
            if element.parent in boilerplate:
                boilerplate.add(element)
            elif element.role == FURNITURE:
                has_main_text = (
                    element.tag == "article" or 2 * prose[element] > prose[elements[0]]
                )
                if not (has_main_text and element in titled):
                    boilerplate.add(element)
            elif element.role == HEADER and element not in landmark_elements:
                boilerplate.add(element)
        return boilerplate

    def marked_article(self) -> Element | None:
        """Find the innermost landmark containing the headline or enough of the page's words."""
        counts = _subtree_sums(self.elements, self.words)
        landmarks = [element for element in self.elements if element.role == LANDMARK]
        max_count = max((counts[e] for e in landmarks), default=0)
        candidates = [
            e
            for e in landmarks
            if (
                4 * counts[e] >= max_count
                if e in self.titled
                else 2 * counts[e] > max_count
            )
            and (e in self.titled or 4 * counts[e] >= counts[self.elements[0]])
        ]
        return max(reversed(candidates), key=lambda e: e in self.titled, default=None)

    def densest_container(self) -> Element:
        """Find the element with most words in its own paragraphs, expanded to a nearby headline."""
        scores = Counter()
        for block, n_words in self.words.items():
            scores[block.parent or block] += (
                n_words if block.tag in PARAGRAPH_TAGS else n_words * 0.75
            )
            scores[block] += 0 if block.tag in PARAGRAPH_TAGS else n_words

        def find_headline_container(element: Element) -> Element | None:
            candidates = (
                node
                for node in (element, element.parent)
                if node and node.tag != "body"
            )
            return next((node for node in candidates if node in self.titled), None)

        def score_container(element: Element) -> float:
            return scores[element] * (4 if find_headline_container(element) else 1)

        best = max(scores, key=score_container, default=self.elements[0])
        return find_headline_container(best) or best

    def inside(self, container: Element) -> list[bool]:
        """Return a mask of the tokens inside ``container``."""
        subtree = {container}
        for element in self.elements:
            if element.parent in subtree:
                subtree.add(element)
        return [element in subtree for element, _ in self.tokens]

    def features(self, article: Element | None) -> np.ndarray:
        """Encode each token's zone and kind as one index, using the marked ``article`` if given."""
        in_container = np.array(self.inside(article or self.densest_container()), int)
        return (2 * bool(article) + in_container) * _N_KINDS + np.array(self.kinds, int)

    def locate(self, main_text: str) -> np.ndarray | None:
        """Label tokens 1 inside ``main_text`` and 0 outside, or return None if it is not found.

        Tags exactly on either boundary are ambiguous and are labelled -1.
        """
        stripped_tokens = [
            "".join(_unescape_html(text or "").split()) for _, text in self.tokens
        ]
        target = "".join(main_text.split())
        if (start := "".join(stripped_tokens).find(target)) < 0:
            return None
        offsets = lengths_to_offsets([*map(len, stripped_tokens)])
        starts = offsets[:-1]
        ends = offsets[1:]
        end = start + len(target)
        on_boundary = (starts == ends) & ((starts == start) | (starts == end))
        return np.where(on_boundary, -1, (ends > start) & (starts < end))

    def text(self, start: int, end: int) -> str:
        """Return the text of a token range, expanded to block boundaries."""

        def is_break(index: int) -> bool:
            element, text = self.tokens[index]
            return text is None and element.tag not in INLINE_TAGS

        while 0 < start < end and not is_break(start - 1):
            start -= 1
        while start < end < len(self.tokens) and not is_break(end):
            end += 1
        parts = (
            " " if is_break(i) else _unescape_html(self.tokens[i][1] or "")
            for i in range(start, end)
        )
        return " ".join("".join(parts).split())


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the bounds of the first subarray with the largest positive sum (Kadane's algorithm)."""
    max_sum = 0.0
    bounds = (0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > max_sum:
            max_sum, bounds = running_sum, (start, end)
    return bounds


def fit_weights(pages: DataFrame, main_text: Column | None = None) -> np.ndarray:
    """Fit a weight for each zone and token kind from all labelled pages.

    Labels come from ``main_text`` if it is given and found in the page's ``html``, and otherwise
    from the article marked by ``<article>`` or ``<main>``. A marked page is also counted with its
    landmark ignored, to train the weights for unmarked pages. Unlabelled pages are skipped and
    duplicates count each time. If there are no labels, the weights come from the prior alone.
    """

    def extract_labelled_features(
        html: str, label_text: str | None
    ) -> Iterator[np.ndarray]:
        page = _TokenizedPage(html)
        article = page.marked_article()
        labels = None if label_text is None else page.locate(label_text)
        if labels is None and article:
            labels = np.array(page.inside(article), int)
        if labels is not None:
            for landmark in {article, None}:
                yield (2 * page.features(landmark) + labels)[labels >= 0]

    def iter_slots(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, column="html"):
            for html, label_text in zip(*batch.to_pydict().values(), strict=True):
                yield from extract_labelled_features(html or "", label_text)

    label = (
        (lit(None) if main_text is None else main_text)
        .cast("string")
        .alias("main_text")
    )
    counts = count_slots(pages.select("html", label), 2 * _PRIOR.size, iter_slots)
    n_outside, n_inside = np.moveaxis(counts.reshape(*_PRIOR.shape, 2), 2, 0)
    posterior = (n_inside + _PRIOR_TOKENS * _PRIOR) / (
        n_inside + n_outside + _PRIOR_TOKENS
    )
    probability = (1 - _PRIOR_SHARE) * posterior + _PRIOR_SHARE * _PRIOR
    return np.where(
        np.arange(_N_KINDS) < _INLINE_TAG, probability, -_TAG_COST * (1 - probability)
    )


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace a ``text`` column with the main text extracted from the full ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    document order. Null pages and pages without main text yield an empty string. Malformed markup
    is parsed on a best-effort basis. Rows are processed independently, without a shuffle.
    """
    apply_runtime_defaults(pages.sparkSession)

    def extract(html: str) -> str:
        page = _TokenizedPage(html)
        scores = weights.ravel()[page.features(page.marked_article())] * page.sizes
        return page.text(*find_max_subarray(scores.tolist()))

    @arrow_udf("string")
    def main_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract(html.as_py() or "") for html in html_batch], pa.string()
        )

    return pages.withColumn("text", main_text("html"))
