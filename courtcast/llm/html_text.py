"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by link density, length and stop-word density.
The second resolves undecided blocks from their nearest decided neighbours. See Pomikálek,
"Removing Boilerplate and Duplicate Content from Web Corpora" (2011).

Adverts and comments can read just like an article, so the first pass also downgrades labels based
on markup hints. Every visible block goes through both passes, and the text can override a hint: a
form or a "content-sidebar" that contains the page's main text is not treated as boilerplate.
"""

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import IntEnum

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.columns import to_utf8_bytes
from courtcast.llm.html_blocks import Block, Region, split_blocks
from courtcast.llm.html_hints import FAINT, SURROUND, Hint
from courtcast.llm.stop_words import STOP_WORDS
from courtcast.llm.words import PUNCTUATION_TRANSLATION

# One part of a page dominates another if it has this many times as much non-link text.
_DOMINANCE_RATIO = 4


class BlockLabel(IntEnum):
    """First-pass classification of a block. Only `GOOD` and `BAD` are final."""

    BAD = 0
    DOUBTFUL = 1
    NEARLY_GOOD = 2
    GOOD = 3


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass thresholds. Lengths are in code points and densities are fractions."""

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16

    def label(self, block: Block) -> BlockLabel:
        """Classify a block by its text, ignoring markup hints and neighbouring blocks."""
        if block.link_density > self.max_link_density:
            return BlockLabel.DOUBTFUL if block.is_heading else BlockLabel.BAD
        if len(block.text) < self.short_length:
            return BlockLabel.DOUBTFUL
        words = block.text.encode().translate(PUNCTUATION_TRANSLATION).split()
        stop_density = sum(map(STOP_WORDS.__contains__, words)) / max(len(words), 1)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return BlockLabel.GOOD
        return (
            BlockLabel.NEARLY_GOOD
            if stop_density >= self.low_stop_density
            else BlockLabel.DOUBTFUL
        )


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add the main `text` of each row's `html`, and its length `n_chars`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. Null or empty HTML and boilerplate-only pages produce an empty string.
    Each row is processed independently, with no truncation or deduplication.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(html.as_py().decode(), thresholds)
                for html in html_batch
            ],
            pa.string(),
        )

    extracted = pages.withColumn("text", extract_text_udf(to_utf8_bytes("html")))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Extract the main text of a single page."""
    blocks = split_blocks(html)
    text_labels = [thresholds.label(block) for block in blocks]
    penalties = _compute_hint_penalties(
        blocks, _find_overridden_hints(blocks, text_labels, thresholds)
    )
    article_mask = _in_declared_article(blocks, penalties)
    if any(article_mask):
        penalties = [
            penalty + SURROUND * (not in_article)
            for penalty, in_article in zip(penalties, article_mask, strict=True)
        ]
    labels = list(map(_downgrade_label, text_labels, penalties))

    unpenalized = [idx for idx, penalty in enumerate(penalties) if not penalty]
    candidates = [idx for idx in unpenalized if labels[idx] is not BlockLabel.BAD]
    if candidates and BlockLabel.GOOD not in labels:
        # Seed from the longest block for short articles and languages with no known stop words.
        longest_idx = max(candidates, key=lambda idx: len(blocks[idx].text))
        if (
            len(blocks[longest_idx].text) >= thresholds.short_length
            or candidates == unpenalized
        ):
            labels[longest_idx] = BlockLabel.GOOD
    content_blocks = itertools.compress(
        blocks, _classify_by_context(blocks, labels, penalties, article_mask)
    )
    return "\n\n".join(block.text for block in content_blocks)


def _downgrade_label(label: BlockLabel, doubt: int) -> BlockLabel:
    """Lower `label` by the hint penalty `doubt`. A `FAINT` hint alone never makes a block `BAD`."""
    min_label = min(label, BlockLabel.DOUBTFUL) if doubt == FAINT else BlockLabel.BAD
    return BlockLabel(max(label - doubt, min_label))


def _non_link_text_length(blocks: Iterable[Block]) -> float:
    return sum(len(block.text) * (1 - block.link_density) for block in blocks)


def _find_overridden_hints(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], thresholds: BlockThresholds
) -> set[Hint]:
    """Return the hints to ignore because the text they cover looks like main content.

    A `FAINT` hint is overridden if it covers a good block or starts with a heading, or if the page
    has no good unhinted text. A potential wrapper is overridden if it contains an article and the
    rest of the page does not. It needs at least as much non-link text as the rest, or
    `_DOMINANCE_RATIO` times as much if the rest also looks like an article, e.g. has a heading.
    """
    blocks_by_hint = defaultdict(list)
    good_counts = Counter()
    for block, label in zip(blocks, labels, strict=True):
        blocks_by_hint[block.hint].append(block)
        good_counts[block.hint] += label is BlockLabel.GOOD

    def looks_like_article(hint: Hint | None) -> bool:
        signals = (
            block.is_heading or block.region is Region.ARTICLE
            for block in blocks_by_hint[hint]
        )
        return good_counts[hint] > 1 or any(signals)

    def is_false_positive(hint: Hint) -> bool:
        first_block = blocks_by_hint[hint][0]
        if hint.weight == FAINT:
            return (
                good_counts[hint] > 0 or first_block.is_heading or not good_counts[None]
            )
        return first_block.is_heading and hint.is_anchor_of(first_block.text)

    hints = [hint for hint in blocks_by_hint if hint]
    overridden = set()
    for hint in filter(is_false_positive, hints):
        overridden.add(hint)
        while (hint := hint.outer) and hint.weight == FAINT and hint not in overridden:
            overridden.add(hint)
    unhinted_blocks = [
        block for hint in (None, *overridden) for block in blocks_by_hint[hint]
    ]
    wrappers = (
        hint for hint in hints if hint.may_wrap_article and looks_like_article(hint)
    )
    wrapper = max(
        wrappers,
        key=lambda hint: _non_link_text_length(blocks_by_hint[hint]),
        default=None,
    )
    min_length = max(
        _non_link_text_length(unhinted_blocks)
        * (_DOMINANCE_RATIO if looks_like_article(None) else 1),
        thresholds.short_length,
    )
    has_unhinted_article = looks_like_article(None) and good_counts[None] > 0
    while (
        wrapper
        and not has_unhinted_article
        and _non_link_text_length(blocks_by_hint[wrapper]) >= min_length
    ):
        overridden.add(wrapper)
        wrapper, min_length = wrapper.outer, 0
    return overridden


def _compute_hint_penalties(
    blocks: Sequence[Block], overridden: set[Hint]
) -> list[int]:
    """Sum the weights of each block's enclosing hints, excluding overridden ones."""
    penalty_by_hint: dict[Hint | None, int] = {None: 0}
    for block in blocks:
        hint, uncached = block.hint, []
        while hint not in penalty_by_hint:
            uncached.append(hint)
            hint = hint.outer
        for hint in reversed(uncached):
            penalty_by_hint[hint] = penalty_by_hint[hint.outer] + hint.weight * (
                hint not in overridden
            )
    return [penalty_by_hint[block.hint] for block in blocks]


def _in_declared_article(
    blocks: Sequence[Block], penalties: Sequence[int]
) -> list[bool]:
    """Flag the blocks in article regions, plus the main region if the articles are only teasers."""
    unpenalized = [
        block for block, penalty in zip(blocks, penalties, strict=True) if not penalty
    ]
    article_length, main_length = (
        _non_link_text_length(block for block in unpenalized if block.region in regions)
        for regions in ([Region.ARTICLE], [Region.ARTICLE, Region.MAIN])
    )
    regions = (
        [Region.ARTICLE]
        if _DOMINANCE_RATIO * article_length >= main_length
        else [Region.ARTICLE, Region.MAIN]
    )
    return [main_length > 0 and block.region in regions for block in blocks]


def _classify_by_context(
    blocks: Sequence[Block],
    labels: Sequence[BlockLabel],
    penalties: Sequence[int],
    article_mask: list[bool],
) -> list[bool]:
    """Return whether to keep each block, based on its nearest decided neighbour on each side.

    A `DOUBTFUL` block needs good neighbours on both sides. If it has no penalty, a good sibling
    or, for a heading, a good next neighbour is enough. A `NEARLY_GOOD` block needs only one good
    neighbour. In a declared article, an unpenalized block is dropped only between two of the
    article's own link lists, and a block with a `FAINT` hint only if no good neighbour follows.
    """
    indices = range(len(blocks))
    prev_decided = _find_nearest_decided(labels, indices)
    next_decided = _find_nearest_decided(labels, indices[::-1])[::-1]

    def should_keep(idx: int) -> bool:
        block, label = blocks[idx], labels[idx]
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            return label is BlockLabel.GOOD
        neighbours = [
            i for i in (prev_decided[idx], next_decided[idx]) if i is not None
        ]
        good_neighbours = [i for i in neighbours if labels[i] is BlockLabel.GOOD]
        if len(good_neighbours) >= (1 if label is BlockLabel.NEARLY_GOOD else 2):
            return True
        if penalties[idx]:
            return (
                penalties[idx] == FAINT
                and article_mask[idx]
                and next_decided[idx] in good_neighbours
            )
        if article_mask[idx]:
            return (
                sum(i not in good_neighbours and not penalties[i] for i in neighbours)
                < 2
            )
        has_good_sibling = any(
            blocks[i].container == block.container for i in good_neighbours
        )
        return has_good_sibling or (
            block.is_heading and next_decided[idx] in good_neighbours
        )

    return list(map(should_keep, indices))


def _find_nearest_decided(
    labels: Sequence[BlockLabel], indices: Iterable[int]
) -> list[int | None]:
    """For each index, return the previous `GOOD` or `BAD` index in iteration order, or None."""
    nearest, last_decided = [], None
    for idx in indices:
        nearest.append(last_decided)
        if labels[idx] in (BlockLabel.GOOD, BlockLabel.BAD):
            last_decided = idx
    return nearest
