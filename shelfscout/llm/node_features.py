"""DOM node features for the main-text model: tokens, subtree text density, position and siblings.

Tags and the words in class, id, role and itemprop are hashed to tokens. Tokens have no hard-coded meaning. Each is
target-encoded as a polarity learned in training, from -1 (boilerplate only) through 0 (unknown) to 1 (main text only).
"""

import re
from collections.abc import Mapping

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

from shelfscout.llm.html_tree import HEADING, LIST, PARAGRAPH, TEXT, TITLE, Forest

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Polarity magnitude at which a token counts as a strong signal in the subtree and ancestor features.
_STRONG_POLARITY = 0.4
# A form may be a sign-up box or wrap the whole page, and a header may belong to the site or the article. Their polarity
# averages both uses, making them indistinguishable from other tags, so they get explicit indicator features.
_AMBIGUOUS_TAGS = ("form", "header")


def hash_element_tokens(names: tuple[str, ...]) -> list[list[int]]:
    """Return an element's hashed tokens in five groups: tag, words, first words, last words and full names."""
    words = [
        [word.lower() for word in _WORD.findall(name.partition("=")[2])]
        for name in names[1:]
    ]
    token_groups = [
        [f"<{tag}>" for tag in names[:1]],
        [word for name in words for word in name],
        [f"^{name[0]}" for name in words if len(name) > 1],
        [f"{name[-1]}$" for name in words if name],
        [name.lower() for name in names[1:]],
    ]
    return [
        [xxh3_64_intdigest(token.encode()) >> 1 for token in group]
        for group in token_groups
    ]


def count_subtree_chars(forest: Forest) -> np.ndarray:
    """Return the number of characters in each node's subtree."""
    return forest.subtree_sums(_count_own_chars(forest))


def build_node_features(forest: Forest, polarities: Mapping[int, float]) -> np.ndarray:
    """Return the feature matrix, with one row per node."""
    codes, unique_names = pd.factorize(pd.Series(forest.names, dtype=object))
    token_features = np.array(
        [_token_features(names, polarities) for names in unique_names], np.float32
    )[codes].T
    tags = np.array([names[0] if names else "" for names in unique_names], object)
    landmark_masks = [
        (tags == "article")[codes],
        (tags == "main")[codes],
        forest.kind == TITLE,
    ]
    is_container = forest.kind >= LIST
    min_polarity = np.minimum(token_features[0], token_features[1])
    max_polarity = token_features[2]
    landmark_masks.append(
        is_container
        & (max_polarity > _STRONG_POLARITY)
        & (min_polarity > -_STRONG_POLARITY)
    )
    columns = [
        *token_features,
        *token_features[:3, forest.parent],
        *_density_features(forest),
        *_sibling_features(forest),
        *_clean_text_features(forest, min_polarity),
    ]
    columns += [
        column
        for mask in landmark_masks
        for column in _relative_position_features(forest, mask)
    ]
    columns += [(tags == tag)[codes] for tag in _AMBIGUOUS_TAGS]
    return np.array(columns, np.float32).T


def _count_own_chars(forest: Forest) -> np.ndarray:
    return np.fromiter(map(len, forest.texts), np.int64, len(forest.texts))


def _token_features(
    names: tuple[str, ...], polarities: Mapping[int, float]
) -> list[float]:
    tag_scores, word_scores, *other_scores = (
        [polarities.get(token, 0.0) for token in group]
        for group in hash_element_tokens(names)
    )
    extremes = [
        agg(group, default=0)
        for group in (word_scores, *other_scores)
        for agg in (min, max)
    ]
    has_only_id = len(names) == 2 and names[1].startswith("id=")
    return [
        sum(tag_scores),
        *extremes,
        sum(word_scores),
        len(word_scores),
        word_scores.count(0),
        has_only_id,
    ]


def _density_features(forest: Forest) -> list[np.ndarray]:
    own_chars = _count_own_chars(forest)
    nodes = np.arange(len(forest.kind))
    chars = np.maximum(forest.subtree_sums(own_chars), 1)
    link_chars = forest.subtree_sums(forest.link_chars)
    n_blocks = np.maximum(forest.subtree_sums(forest.kind == TEXT), 1)
    paragraph_chars = forest.subtree_sums(
        own_chars * (forest.kind[forest.parent] == PARAGRAPH)
    )
    char_offsets = np.cumsum(own_chars) - own_chars
    roots = forest.roots()
    first_child_kind = np.where(forest.end > nodes + 1, np.roll(forest.kind, -1), -1)
    size_features = [
        chars,
        chars - link_chars,
        n_blocks,
        forest.subtree_sums(forest.controls),
    ]
    size_features += [
        forest.subtree_sums(forest.kind == HEADING),
        chars / n_blocks,
        chars / (forest.end - nodes),
    ]
    ratio_features = [
        link_chars / chars,
        (link_chars / chars)[forest.parent],
        paragraph_chars / chars,
        chars / chars[roots],
    ]
    relative_offset = (char_offsets - char_offsets[roots]) / chars[roots]
    position_features = [
        forest.depth,
        forest.kind,
        forest.kind[forest.parent],
        first_child_kind,
        relative_offset,
    ]
    return [*size_features, *ratio_features, *position_features]


def _sibling_features(forest: Forest) -> list[np.ndarray]:
    chars = count_subtree_chars(forest)
    parent = forest.parent
    is_child = forest.depth > 0
    next_sibling = np.minimum(forest.end, len(chars) - 1)
    has_next = (forest.end < forest.end[parent]) & is_child
    prev_sibling = np.full(len(chars), -1)
    max_child_chars = np.ones(len(chars), np.int64)
    prev_sibling[next_sibling[has_next]] = np.flatnonzero(has_next)
    np.maximum.at(max_child_chars, parent, chars * is_child)
    masks = [is_child, forest.kind == PARAGRAPH, forest.kind == TITLE]
    counts = [np.bincount(parent, mask, len(chars))[parent] for mask in masks]
    neighbours = ((prev_sibling >= 0, prev_sibling), (has_next, next_sibling))
    neighbour_features = [
        np.where(exists, values[sibling], -1)
        for exists, sibling in neighbours
        for values in (chars, forest.kind)
    ]
    return [
        *counts,
        *neighbour_features,
        chars / np.maximum(chars[parent], 1),
        chars / max_child_chars[parent],
    ]


def _clean_text_features(forest: Forest, min_polarity: np.ndarray) -> list[np.ndarray]:
    """Measure the non-link text in each node and its siblings, excluding subtrees with strongly negative polarity."""
    propagates = ((min_polarity > -_STRONG_POLARITY) & (forest.depth > 0)).tolist()
    totals = (_count_own_chars(forest) - forest.link_chars).tolist()
    parents = forest.parent.tolist()
    for node in reversed(range(len(totals))):
        if propagates[node]:
            totals[parents[node]] += totals[node]
    clean_chars = np.array(totals)
    sibling_chars = clean_chars[forest.parent] - clean_chars * np.array(propagates)
    return [
        clean_chars,
        sibling_chars,
        clean_chars / np.maximum(clean_chars + sibling_chars, 1),
        clean_chars / np.maximum(count_subtree_chars(forest), 1),
    ]


def _relative_position_features(forest: Forest, mask: np.ndarray) -> list[np.ndarray]:
    """Flag whether a node in ``mask`` is an ancestor of each node, in its subtree, or before or after it in its parent."""
    n_in_subtree = forest.subtree_sums(mask)
    prefix_counts = np.cumsum(mask) - mask
    n_before = prefix_counts - prefix_counts[forest.parent] - mask[forest.parent]
    n_after = (
        n_in_subtree[forest.parent] - mask[forest.parent] - n_before - n_in_subtree
    )
    return [
        forest.within(mask)[forest.parent],
        n_in_subtree > 0,
        n_before > 0,
        n_after > 0,
    ]
