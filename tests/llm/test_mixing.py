import random
from collections import defaultdict

import pytest

from shelfscout.llm import mixing, queries
from shelfscout.sources.tables import small_table
from tests.llm.support import with_conflicting_columns, words_of
from tests.support import by_key, physical_plan

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_water_filling(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped: dict = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def assert_matches_water_filling(rows: list[tuple]) -> None:
    """Assert that (source, size, source_size, target, taken) rows match the reference water-filling allocation."""
    by_source = defaultdict(list)
    for source, *values in rows:
        by_source[source].append(values)
    sorted_sources = sorted(by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row[0] for row in by_source[source]) for source in sorted_sources
    }
    targets = reference_water_filling(
        sizes,
        {source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)},
        1.5 * sum(sizes.values()),
        2,
    )
    for source, source_rows in by_source.items():
        assert all(
            row[1] == sizes[source]
            and row[2] == pytest.approx(targets[source])
            and row[3] <= 2 * row[0]
            for row in source_rows
        )
        assert (
            abs(sum(row[3] for row in source_rows) - targets[source])
            <= max(row[0] for row in source_rows) / 2 + 1e-6
        )


def test_targets_and_sampled_sizes_match_reference_for_skewed_and_edge_case_sources(
    spark,
):
    rng = random.Random(6)
    sources = ["hot"] * 20 + ["Zed", "a", "a", "é", "", None, "\U0001f600", "\uffff"]
    rows = [
        (doc_id, rng.choice(sources), rng.randrange(500)) for doc_id in range(20_000)
    ] + [(-1, "blank", 0), (-2, "lone", 7)]
    sizes_df = small_table(spark, rows, DOC_SIZE_SCHEMA)
    results = []
    for df in (sizes_df.repartition(1), sizes_df.repartition(5)):
        copy_counts_df = mixing.count_copies(
            df, mixing.plan_mix(df, mixing.assign_cyclic_weights(df, (3, 1, 2)), 1.5, 2)
        )
        results.append(by_key(copy_counts_df, "doc_id"))
    assert results[0] == results[1]
    assert_matches_water_filling(
        [
            (row.source, row.size, row.source_size, row.target, row.size * row.copies)
            for row in results[0].values()
        ]
    )


def test_resampling_respects_epoch_cap_and_preserves_columns(spark):
    sizes_df = small_table(
        spark,
        [(1, "a", 10), (1, "a", 10), (None, "a", None), (2, "unweighted", 50)],
        DOC_SIZE_SCHEMA,
    )
    plan = mixing.plan_mix(
        sizes_df,
        small_table(
            spark, [("a", 1.0), ("absent", 9.0)], "source string, weight double"
        ),
        10,
        3,
    )
    docs = with_conflicting_columns(sizes_df)
    resampled_df = mixing.resample_documents(docs, plan)
    assert resampled_df.columns == docs.columns
    assert (
        sorted((row.doc_id or 0, row.copies) for row in resampled_df.collect())
        == [(0, "mine")] * 3 + [(1, "mine")] * 6
    )


def test_handles_empty_input(spark):
    sizes_df = small_table(spark, [], DOC_SIZE_SCHEMA)
    assert (
        mixing.count_copies(
            sizes_df,
            mixing.plan_mix(
                sizes_df, mixing.assign_cyclic_weights(sizes_df, (1,)), 1.5, 2
            ),
        ).collect()
        == []
    )


def test_query_matches_reference_without_python_udfs(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir)
    assert not any(
        keyword in physical_plan(mix_df) for keyword in ("Python", "Arrow", "Pandas")
    )
    result = by_key(mix_df, "doc_id")
    assert all(
        result[doc.doc_id].size == len(words_of(doc.text))
        for doc in queries.read_table(spark, sample_dir, "documents").collect()
    )
    assert_matches_water_filling(
        [
            (row.source, row.size, row.source_size, row.target, row.taken)
            for row in result.values()
        ]
    )
