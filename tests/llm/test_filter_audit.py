import random
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfscout.llm import filter_audit, queries
from shelfscout.llm.filter_audit import (
    audit_filters,
    count_failure_combinations,
    count_words_and_capitals,
    find_exact_duplicates,
)
from shelfscout.sources.tables import small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    expected_result,
    random_prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, limits_shrunk, physical_plan


def ids(spark, doc_ids):
    return with_conflicting_columns(
        small_table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint"),
        "bit",
        "part",
    )


def test_counts_words_and_capitals_in_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a A a\nÄ", "a b " * 100_000]
    for row in count_words_and_capitals(
        with_conflicting_columns(make_documents(spark, texts), "n_words")
    ).collect():
        words = words_of(row.text)
        n_capitals = sum("A" <= character <= "Z" for character in row.text or "")
        assert (row.n_words, row.n_distinct_words, row.n_capitals) == (
            len(words),
            len(set(words)),
            n_capitals,
        )


@pytest.mark.parametrize("colliding", [False, True])
def test_exact_duplicates_are_unaffected_by_hash_collisions(
    spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(filter_audit, "text_hash", lambda text: F.length(text) % 2)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "x" * 199_999 + "y",
                "One",
                *["flood"] * 500,
                *EDGE_CASE_TEXTS,
            ],
            -3,
        )
    )
    docs = with_conflicting_columns(
        make_documents(spark, texts | {None: "One"}), "hash", "later"
    )
    duplicates_df = find_exact_duplicates(
        docs.union(docs.filter("doc_id = 0")).repartition(5)
    )
    first_id_by_text = {text or "": doc_id for doc_id, text in reversed(texts.items())}
    expected = [
        doc_id
        for doc_id, text in texts.items()
        if doc_id > first_id_by_text[text or ""]
    ]
    assert sorted(row.doc_id for row in duplicates_df.collect()) == expected
    assert "LeftSemi" in physical_plan(duplicates_df)


def test_finds_exact_duplicates_without_broadcast_joins(spark):
    with limits_shrunk(spark):
        assert (
            find_exact_duplicates(
                make_documents(spark, ["flood", "other"] * 200 + ["alone"]).repartition(
                    4
                )
            ).count()
            == 398
        )


def test_audit_matches_sequential_filtering_for_every_permutation(spark):
    rng = random.Random(2)
    lang_by_id = {
        doc_id: rng.choice(["en", "fr", "", None]) for doc_id in range(120)
    } | {500: "clean"}
    failed_ids = {
        name: set(rng.sample(range(130), size))
        for name, size in [("spam", 60), ("short", 40), ("idle", 0)]
    }
    good_ids = set(rng.sample(range(130), 50))
    docs = small_table(
        spark,
        [*lang_by_id.items(), (3, lang_by_id[3]), (None, "nobody")],
        "doc_id bigint, lang string",
    )
    failure_dfs = {
        name: ids(spark, [*doc_ids, *doc_ids, None])
        for name, doc_ids in failed_ids.items()
    }
    audit_df = audit_filters(
        with_conflicting_columns(docs, "failed", "step"),
        failure_dfs,
        F.col("lang"),
        {"good": ids(spark, good_ids)},
        joiner=">",
    )

    expected, total_removed = [], {}
    for group in ("en", "fr", "", "clean"):
        group_ids = {
            doc_id for doc_id, lang in lang_by_id.items() if (lang or "") == group
        }
        for order in permutations(failed_ids):
            remaining = group_ids
            for step, name in enumerate(order, 1):
                failed = group_ids & failed_ids[name]
                exclusive_failures = failed.difference(
                    *[failed_ids[other] for other in order if other != name]
                )
                removed = remaining & failed
                remaining = remaining - failed
                counts = map(
                    len,
                    (
                        remaining,
                        removed,
                        failed - removed,
                        exclusive_failures,
                        removed & good_ids,
                    ),
                )
                expected.append((name, (group, ">".join(order), step, *counts)))
                total_removed[group, name] = total_removed.get((group, name), 0) + len(
                    removed
                )
    assert sorted(map(tuple, audit_df.collect())) == sorted(
        (*row, total_removed[row[0], name]) for name, row in expected
    )


def test_counts_combinations_but_rejects_audit_with_too_many_filters(spark):
    docs = make_documents(spark, ["a", "b", "c"])
    failure_dfs = [ids(spark, [0, index % 2]) for index in range(8)]
    counts_df = count_failure_combinations(docs, failure_dfs, F.col("source"))
    assert sorted(map(tuple, counts_df.collect())) == [
        ("web", 0, 1),
        ("web", 0b10101010, 1),
        ("web", 0b11111111, 1),
    ]
    with pytest.raises(ValueError, match="orders"):
        audit_filters(
            docs, dict(zip("ABCDEFGH", failure_dfs, strict=True)), F.col("source")
        )


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        audit_filters(
            docs,
            {"E": find_exact_duplicates(docs)},
            F.col("lang"),
            {"good": ids(spark, [1])},
        ).collect()
        == []
    )


def test_query_matches_reference_sql_at_filter_thresholds(spark, tmp_path):
    words = [f"w{index}" for index in range(100)]
    texts = [
        " ".join(doc_words)
        for doc_words in (
            words,
            words[:99],
            words[:80] + words[:20],
            words[:79] + words[:21],
        )
    ]
    texts += [
        "Aééééééééé",
        "Aéééééééé",
        " ".join([*random_prose(1, 120), "5%"]),
        *EDGE_CASE_TEXTS,
        texts[0],
    ]
    docs = make_documents(spark, texts).union(
        make_documents(spark, {50: texts[0], 51: None}, lang=None)
    )
    labels = small_table(
        spark,
        [(0, 1, 0), (1, 1, None), (3, None, 1), (99, 1, 1)],
        queries.SCHEMAS["labels"],
    )
    for name, df in (("documents", docs), ("labels", labels)):
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    audit_df = queries.filter_interactions(spark, str(tmp_path))
    assert_same_rows(audit_df, expected_result("filter_interactions", tmp_path))


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.filter_interactions(spark, sample_dir),
        expected_result("filter_interactions", sample_dir),
    )
