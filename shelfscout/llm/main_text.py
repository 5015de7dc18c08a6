"""Extract the main text of web pages using gradient-boosted trees over DOM nodes and hierarchical decoding.

The trees predict the log-odds that a node contains main text, given that its parent does. Applied independently, these
predictions could keep a paragraph inside a dropped sidebar, or keep a wrapper but none of its children. Decoding
selects the consistent labelling that disagrees least with the predictions.

Labels come from pages with known main text rather than from heuristics: any labelled pages the caller provides, plus
synthetic pages that :mod:`shelfscout.llm.page_layouts` generates from the corpus's own words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfscout.llm.batches import (
    as_text,
    flat_map,
    list_array,
    map_to_struct,
    to_numpy,
)
from shelfscout.llm.boosting import BoostedTrees, fit_trees
from shelfscout.llm.html_tree import TEXT, Forest, parse_pages
from shelfscout.llm.node_features import (
    build_node_features,
    count_subtree_chars,
    hash_element_tokens,
)
from shelfscout.llm.page_layouts import generate_synthetic_page
from shelfscout.llm.rows import append_struct_fields, deterministic_sample
from shelfscout.llm.words import mix_hash64
from shelfscout.sources.scratch import checkpoint, checkpoint_with_metrics

MAX_SAMPLED_PAGES = 300
SYNTHETIC_PAGES = 3_000
MAX_NODES_PER_PAGE = 40

_FOLDS = 5
_TREES = 90


@dataclass(frozen=True)
class Extractor:
    """A fitted main-text model: the polarity learned for each hashed token, and the boosted trees."""

    leanings: dict[int, float]
    trees: BoostedTrees

    def main_texts(self, pages: pa.Array) -> tuple:
        forest = parse_pages(to_numpy(pages))
        margins = np.where(count_subtree_chars(forest) > 0, np.inf, -np.inf)
        is_candidate = _find_candidate_nodes(forest)
        margins[is_candidate] = self.trees.margins(
            build_node_features(forest, self.leanings)[is_candidate]
        )
        # Keep root margins positive, so the root's prediction alone can never empty a page.
        margins[forest.depth == 0] = np.maximum(margins[forest.depth == 0], 1e-3)
        blocks: list[list[str]] = [[] for _ in range(len(pages))]
        for node in np.flatnonzero(
            decode_tree(forest, margins) & (forest.kind == TEXT)
        ).tolist():
            blocks[forest.page[node]].append(forest.texts[node])
        return (["\n".join(page_blocks) for page_blocks in blocks],)


def fit_extractor(
    pages: DataFrame,
    html_column: str = "html",
    truth_column: str | None = None,
    max_pages: int = MAX_SAMPLED_PAGES,
    composed_pages: int = SYNTHETIC_PAGES,
    max_nodes_per_page: int = MAX_NODES_PER_PAGE,
) -> Extractor:
    """Fit the node classifier on at most ``max_nodes_per_page`` nodes from each training page.

    About ``composed_pages`` synthetic pages are generated from the words in a deterministic sample of at most
    ``max_pages`` distinct pages. Sampled pages with ground truth in ``truth_column`` (one block per line) are also used
    directly, so the model learns site-specific names. Token polarities are computed out-of-fold to avoid label leakage.
    """
    truth = F.col(truth_column) if truth_column else F.lit(None).cast("string")
    input_df = pages.select(as_text(html_column).alias("html"), truth.alias("truth"))
    sample, (sample_size,) = checkpoint_with_metrics(
        deterministic_sample(input_df, "html", max_pages), F.count("*")
    )
    sample = sample.repartition(
        pages.sparkSession.sparkContext.defaultParallelism, "html"
    )
    generate_pages = partial(
        _generate_synthetic_pages, -(-composed_pages // max(sample_size, 1))
    )
    synthetic_df = flat_map(
        sample.select("html"), generate_pages, "html string, truth string"
    )
    labelled_df = checkpoint(
        synthetic_df.union(sample.where("truth IS NOT NULL"))
        if truth_column
        else synthetic_df
    )

    occurrences = flat_map(
        labelled_df,
        partial(_count_token_occurrences, max_nodes_per_page),
        "token long, fold int, is_main boolean",
    )
    counts = (
        occurrences.groupBy("token", "fold", "is_main").count().toArrow().to_pandas()
    )
    polarities_by_fold = [
        _compute_token_polarities(counts[counts["fold"] != fold])
        for fold in range(_FOLDS)
    ]
    build_examples = partial(
        _build_training_examples, max_nodes_per_page, polarities_by_fold
    )
    examples = (
        flat_map(
            labelled_df,
            build_examples,
            "draw long, features array<float>, is_main boolean",
        )
        .toArrow()
        .sort_by("draw")
    )
    features = np.array(examples["features"].to_numpy().tolist())
    trees = fit_trees(
        features, examples["is_main"].to_numpy(), trees=_TREES, depth=6, rate=0.3
    )
    return Extractor(_compute_token_polarities(counts), trees)


def extract_main_text(
    pages: DataFrame, model: Extractor, html_column: str = "html"
) -> DataFrame:
    """Add or replace a ``text`` column holding each page's main text blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed to one space; ``<br>`` ends a block.
    Null pages, empty pages and pages without main text yield ``''``. Pages are parsed in full regardless of length,
    depth or malformed markup. Rows are processed independently: duplicates are kept and empty input yields empty output.
    """
    return append_struct_fields(
        pages, map_to_struct(model.main_texts, "text string", as_text(html_column))
    )


def decode_tree(forest: Forest, margins: np.ndarray) -> np.ndarray:
    """Return a mask of nodes to keep, where each kept node has a kept parent and, unless it is text, a kept child.

    Labelling a root or a kept node's child against the sign of its margin costs the margin's magnitude, and the total
    cost is minimized. Ties drop the node. If a child must be kept and several cost the same, the first is chosen.
    """
    clipped_margins = np.clip(margins, -1e6, 1e6)
    parents = forest.parent.tolist()
    keep_costs = np.maximum(-clipped_margins, 0).tolist()
    drop_costs = np.maximum(clipped_margins, 0).tolist()
    # For each node, track the child that is cheapest to keep and the extra cost of keeping rather than dropping it.
    best_children = list(range(len(parents)))
    extra_costs = np.where(forest.kind == TEXT, 0, np.inf).tolist()
    for node in reversed(range(len(parents))):
        keep_cost = keep_costs[node] + max(extra_costs[node], 0)
        drop_cost = drop_costs[node]
        parent = parents[node]
        keep_costs[node] = keep_cost
        if parent != node:
            keep_costs[parent] += min(keep_cost, drop_cost)
            if keep_cost - drop_cost <= extra_costs[parent]:
                best_children[parent], extra_costs[parent] = node, keep_cost - drop_cost
    is_best_child = (
        np.array(best_children)[forest.parent] == np.arange(len(parents))
    ) & (forest.depth > 0)
    return ~forest.within((np.array(keep_costs) >= drop_costs) & ~is_best_child)


def _find_candidate_nodes(forest: Forest) -> np.ndarray:
    """Return a mask of nodes to classify: those holding only part of their parent's text, or all of the page's."""
    chars = count_subtree_chars(forest)
    return (chars > 0) & (
        (chars < chars[forest.parent]) | (chars == chars[forest.roots()])
    )


def _generate_synthetic_pages(
    layouts_per_page: int, pages: pa.Array
) -> Iterator[tuple]:
    synthetic_pages = []
    for page in to_numpy(pages):
        words, seed = " ".join(parse_pages([page]).texts).split() or [
            "text"
        ], xxh3_64_intdigest(page.encode())
        synthetic_pages += [
            generate_synthetic_page(words, seed + i) for i in range(layouts_per_page)
        ]
    return ([row[column] for row in synthetic_pages] for column in range(2))


def _sample_labelled_nodes(
    limit: int, pages: pa.Array, truths: pa.Array
) -> Iterator[tuple]:
    """Yield (fold, forest, sampled nodes, sampling hashes, main-text labels) for each fold."""
    pages, truths = to_numpy(pages), to_numpy(truths)
    hashes = np.array([xxh3_64_intdigest(page.encode()) for page in pages], np.uint64)
    for fold in np.unique(hashes % _FOLDS).tolist():
        in_fold = hashes % _FOLDS == fold
        forest, truth_lines = parse_pages(pages[in_fold]), [
            set(truth.split("\n")) - {""} for truth in truths[in_fold]
        ]
        in_truth = [
            text in truth_lines[page]
            for text, page in zip(forest.texts, forest.page, strict=True)
        ]
        is_main = forest.subtree_sums(in_truth) > 0
        nodes = np.flatnonzero(
            _find_candidate_nodes(forest)
            & (is_main | (forest.depth == 0))[forest.parent]
        )
        node_hashes = mix_hash64(
            hashes[in_fold][forest.page[nodes]]
            + (nodes - forest.roots()[nodes]).astype(np.uint64)
        )
        is_sampled = (
            pd.Series(node_hashes).groupby(forest.page[nodes]).rank().to_numpy()
            <= limit
        )
        yield fold, forest, nodes[is_sampled], node_hashes[is_sampled].view(
            np.int64
        ), is_main[nodes[is_sampled]]


def _count_token_occurrences(
    limit: int, pages: pa.Array, truths: pa.Array
) -> Iterator[list]:
    occurrences = [
        (token, fold, label)
        for fold, forest, nodes, _, labels in _sample_labelled_nodes(
            limit, pages, truths
        )
        for node, label in zip(nodes.tolist(), labels.tolist(), strict=True)
        for token_group in hash_element_tokens(forest.names[node])
        for token in token_group
    ]
    return ([row[column] for row in occurrences] for column in range(3))


def _compute_token_polarities(counts: pd.DataFrame) -> dict[int, float]:
    """Return ``(main - other) / (total + 2)`` per token seen more than once. Smoothing keeps rare tokens near 0."""
    signed_counts = counts["count"].where(counts["is_main"], -counts["count"])
    totals = (
        pd.DataFrame({"signed": signed_counts, "all": counts["count"]})
        .groupby(counts["token"])
        .sum()
        .query("all > 1")
    )
    return (totals["signed"] / (totals["all"] + 2)).to_dict()


def _build_training_examples(
    limit: int,
    leanings_by_fold: list[dict[int, float]],
    pages: pa.Array,
    truths: pa.Array,
) -> tuple:
    parts = [
        (
            node_hashes,
            build_node_features(forest, leanings_by_fold[fold])[nodes],
            labels,
        )
        for fold, forest, nodes, node_hashes, labels in _sample_labelled_nodes(
            limit, pages, truths
        )
    ]
    node_hashes, features, labels = map(np.concatenate, zip(*parts, strict=True))
    return (
        node_hashes,
        list_array(features.ravel(), np.arange(len(labels) + 1) * features.shape[1]),
        labels,
    )
