import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfscout.llm import quality, queries
from shelfscout.llm.sketches import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from shelfscout.sources.tables import small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import by_key


def brute_force(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    covered = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def exact_quantile_limits(
    group: pd.DataFrame, signal: quality.Signal, parent_limits: np.ndarray | None
) -> np.ndarray:
    """Return the lower threshold, median and upper threshold, computed from exact quantiles."""
    values = group[signal.numerator] / group[signal.denominator]
    lower, upper, median = np.quantile(
        values, [*signal.quantiles, 0.5], method="inverted_cdf"
    )
    margin = 4 * (upper - lower) + 1 / np.quantile(
        group[signal.denominator], 0.5, method="inverted_cdf"
    )
    group_limits = np.array(
        [(lower - margin) * signal.two_sided, median, upper + margin]
    )
    if parent_limits is None:
        return group_limits
    weight = len(group) / (len(group) + 100)
    uncertainty = 4 * weight * (1 - weight) * (median - parent_limits[1])
    return (
        weight * group_limits
        + (1 - weight) * parent_limits
        + [min(uncertainty, 0), 0, max(uncertainty, 0)]
    )


def make_document_metrics(spark, sizes_and_factors: dict[str, tuple[int, int]]):
    """Build metrics for 1,000-word documents, with counts varying around a per-source multiple of the baseline."""
    rng, rows = random.Random(8), []
    for source, (size, factor) in sizes_and_factors.items():
        for _ in range(size):
            counts = [
                round(factor * baseline * rng.uniform(0.9, 1.1))
                for baseline in (4_000, 20, 10, 40, 200)
            ]
            rows.append(("en", source, 1_000, *counts[:4], 100, factor * counts[4]))
    return small_table(
        spark,
        rows,
        f"lang string, source string, {' long, '.join(quality.METRIC_COLUMNS)} long",
    )


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        "x\n \n \nx\nx \nx\r\n<#>",
        " ".join(random_prose(1, 80_000, 60)),
    ]
    metrics = by_key(
        quality.compute_quality_metrics(
            with_conflicting_columns(make_documents(spark, texts), "n_words")
        ),
        "doc_id",
    )
    assert [
        tuple(metrics[index][name] for name in quality.METRIC_COLUMNS[:5])
        for index in range(len(texts))
    ] == [*map(brute_force, texts)]


def test_merged_sketches_stay_within_error_bound(spark):
    rng = random.Random(5)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1_700)]
    df = small_table(
        spark,
        [(index % 7, value) for index, value in enumerate([*values, None])],
        "part int, value double",
    )
    merged = merge_sketches(build_sketches(df, ["part"], F.col("value")), [])
    estimates = estimate_quantiles(
        merged, [], {"low": 0.125, "median": 0.5, "high": 0.875}
    ).first()
    assert (estimates.n, estimates.low) == (2_000, 0)
    assert math.isclose(
        estimates.median, sorted(values)[999], rel_tol=RELATIVE_ERROR * 1.01
    )
    assert math.isclose(
        estimates.high, sorted(values)[1_749], rel_tol=RELATIVE_ERROR * 1.01
    )


def test_filter_applies_per_group_thresholds(spark):
    def make_texts(first_id: int, count: int, suffix: str = "") -> dict:
        return {
            doc_id: " ".join(word + suffix for word in random_prose(doc_id, 60))
            for doc_id in range(first_id, first_id + count)
        }

    parts = [
        make_documents(
            spark, make_texts(0, 600) | make_texts(1_000, 2, "#"), source="news"
        ),
        make_documents(spark, make_texts(2_000, 110, "#"), source="code"),
        make_documents(
            spark, make_texts(3_000, 3, "#"), source="too small to set its own limits"
        ),
        make_documents(
            spark,
            make_texts(4_000, 110, "schaftlich") | make_texts(5_000, 1),
            lang=None,
            source=None,
        ),
        make_documents(
            spark,
            {
                6_000: None,
                6_001: "",
                6_002: "short",
                6_003: "again and again " * 30,
                None: make_texts(7, 1)[7],
            },
        ),
    ]
    docs = with_conflicting_columns(
        parts[0].union(parts[1]).union(parts[2]).union(parts[3]).union(parts[4]),
        "n_words",
    )
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert {(row.doc_id, row.n_words) for row in filtered_df.collect()} == {
        (doc_id, "mine")
        for doc_id in [*range(600), *range(2_000, 2_110), *range(4_000, 4_110), None]
    }


def test_each_signal_rejects_its_outlier_and_keeps_clean_documents(spark):
    def make_repetitive_text(seed: int, count: int) -> str:
        """Return a 100-word text whose first ``count`` words are repeated at the end."""
        words = random_prose(seed, 100 - count)
        return " ".join(words + words[:count])

    # Synthetic test data: each text violates exactly one signal.
    words = random_prose(1_000, 100)
    outlier_texts = {
        "word_length": " ".join(word + "schaftlich" for word in words),
        "symbols_per_word": " ".join([word + "#" for word in words[:20]] + words[20:]),
        "non_letter_share": " ".join(map(str, range(10_000, 10_100))),
        "repeated_line_share": "\n".join(
            line for word in words[:40] for line in (word, "more")
        ),
        "repeated_word_share": make_repetitive_text(1_000, 22),
    }
    footer = " ".join(words[:9])
    # Like real texts, the clean ones have some punctuation, and a few of them repeat a phrase.
    clean_texts = [
        "\n".join(random_prose(seed, 150)).replace("\n", ".\n", seed % 20)
        for seed in range(900)
    ]
    clean_texts += [
        " ".join(random_prose(seed, 147) + random_prose(seed, 3))
        for seed in range(900, 940)
    ]
    clean_texts += [
        make_repetitive_text(200, 3),
        "\n".join([footer, " ".join(random_prose(201, 42)), footer]),
    ]
    docs = make_documents(spark, [*outlier_texts.values(), *clean_texts]).union(
        make_documents(
            spark,
            {seed: make_repetitive_text(seed, 22) for seed in range(2_000, 2_110)},
            "fr",
            "songs",
        )
    )
    metrics_df = quality.compute_quality_metrics(docs)
    verdicts = quality.apply_quality_thresholds(
        metrics_df, quality.fit_thresholds(metrics_df)
    ).collect()
    assert [*outlier_texts] == [signal.name for signal in quality.SIGNALS]
    assert not any(row.base_failed for row in verdicts)
    assert {row.doc_id: row.outliers for row in verdicts if not row.kept} == {
        doc_id: [name] for doc_id, name in enumerate(outlier_texts)
    }


def test_thresholds_scale_with_group_baseline(spark):
    thresholds = by_key(
        quality.fit_thresholds(
            make_document_metrics(spark, {"plain": (2_000, 1), "heavy": (2_000, 3)})
        ),
        "source",
    )
    for signal in quality.SIGNALS:
        assert (
            thresholds["heavy"][f"{signal.name}_high"]
            > 2 * thresholds["plain"][f"{signal.name}_high"]
        ), signal.name


def test_thresholds_change_smoothly_with_group_size(spark):
    sizes = (9, 10, 99, 100)
    metrics_df = make_document_metrics(
        spark, {"plain": (9_000, 1)} | {str(size): (size, 3) for size in sizes}
    )
    thresholds = quality.fit_thresholds(metrics_df)
    limits = {row.source: row.symbols_per_word_high for row in thresholds.collect()}
    assert limits["plain"] < limits["10"] < limits["100"]
    assert (limits["9"], limits["99"]) == pytest.approx(
        (limits["10"], limits["100"]), rel=0.08
    )
    assert (
        quality.apply_quality_thresholds(metrics_df, thresholds)
        .where("source IN ('99', '100') AND kept")
        .count()
        == 199
    )


def test_threshold_is_inclusive(spark):
    rows = [("en", "web", 64, 320, n_symbols, 0, 0, 1, 0) for n_symbols in (16, 17)]
    metrics_df = small_table(
        spark,
        rows,
        f"lang string, source string, {' long, '.join(quality.METRIC_COLUMNS)} long",
    )
    # With 16 symbols the noise allowance is 2 * sqrt(16) = 8, and the remaining 8 are exactly 1/8 of the word count.
    thresholds = quality.fit_thresholds(metrics_df).withColumn(
        "symbols_per_word_high", F.lit(0.125)
    )
    verdicts_df = quality.apply_quality_thresholds(metrics_df, thresholds)
    assert sorted(verdicts_df.select("n_symbols", "kept").collect()) == [
        (16, True),
        (17, False),
    ]


def test_verdicts_match_exact_quantiles_and_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    verdicts = (
        queries.quality_verdicts(spark, data_dir)
        .where("NOT base_failed")
        .select("doc_id", "kept")
    )
    docs = (
        quality.compute_quality_metrics(
            queries.read_table(spark, data_dir, "documents")
        )
        .drop("text")
        .join(verdicts, "doc_id")
    )
    docs = docs.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id", "left"
    ).toPandas()
    threshold_ratios = pd.DataFrame(
        0.0, docs.index, [signal.name for signal in quality.SIGNALS]
    )
    for signal in quality.SIGNALS:
        for (lang, _), group in docs.groupby(["lang", "source"]):
            lang_limits = exact_quantile_limits(
                docs[docs.lang == lang],
                signal,
                exact_quantile_limits(docs, signal, None),
            )
            low, _, high = np.outer(
                exact_quantile_limits(group, signal, lang_limits),
                group[signal.denominator],
            )
            count = group[signal.numerator]
            noise = 2 * np.sqrt(group[signal.numerator])
            threshold_ratios.loc[group.index, signal.name] = np.fmax(
                (count - noise) / high, low / (count + noise)
            )
    max_ratio = threshold_ratios.max(axis=1)
    # A threshold sums nine quantiles, each off by at most the sketch's relative error.
    is_unambiguous = abs(max_ratio - 1) > 10 * RELATIVE_ERROR
    assert (docs.kept == (max_ratio <= 1))[is_unambiguous].all() and (
        docs.kept == (max_ratio <= 1)
    ).mean() > 0.998

    # This table's documents with odd ids were held out when the signals' quantiles were tuned.
    held_out_keep_rate = docs[docs.doc_id % 2 == 1].groupby("quality").kept.mean()
    assert held_out_keep_rate[0] <= 0.01 and held_out_keep_rate[1] >= 0.99


def test_empty_or_fully_rejected_input_returns_no_rows(spark):
    assert quality.filter_by_quality(make_documents(spark, [])).collect() == []
    assert (
        quality.filter_by_quality(make_documents(spark, EDGE_CASE_TEXTS)).collect()
        == []
    )


def test_query_matches_brute_force_and_labels(spark, sample_dir):
    verdicts = by_key(queries.quality_verdicts(spark, sample_dir), "doc_id")
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        expected = brute_force(doc.text)
        assert tuple(verdicts[doc.doc_id])[1:7] == (
            *expected,
            expected[0] < 50 or 100 * expected[4] > 50 * expected[0],
        )
    labels = [
        row
        for row in spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
        if not verdicts[row.doc_id].base_failed
    ]
    assert sum(
        verdicts[row.doc_id].kept == bool(row.quality) for row in labels
    ) >= 0.99 * len(labels)
