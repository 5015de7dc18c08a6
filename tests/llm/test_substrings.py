import random

import pytest

from shelfscout.llm import queries, rows
from shelfscout.llm.substrings import WinnowingConfig, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    expected_result,
    random_prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, by_key


def brute_force_substring_dedup(
    texts: list[str | None], window_size: int
) -> list[tuple]:
    results, seen_windows = [], set()
    for doc_id, words in enumerate(map(words_of, texts)):
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(window_size)
        }
        seen_windows.update(windows)
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for index, word in enumerate(words) if index not in removed],
            )
        )
    return results


def run_substring_dedup(spark, texts, config: WinnowingConfig) -> list[tuple]:
    deduplicated = remove_repeated_passages(
        make_documents(spark, texts).repartition(3), winnowing=config
    ).collect()
    return sorted(
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in deduplicated
    )


def test_shared_passage_dedup_matches_brute_force(spark):
    rng = random.Random(2)
    shared_words = random_prose(1, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        "echo " * 300,
        "echo " * 49,
        "tick tock " * 90,
        "echo " * 50,
        "tock tick " * 40,
    ]
    for index in range(80):
        slices = [
            (rng.randrange(500), rng.choice([25, 49, 50, 51, 90])) for _ in range(3)
        ]
        texts.append(
            "\n".join(
                " ".join(
                    shared_words[start : start + length]
                    + random_prose(100 + index, rng.randrange(3))
                )
                for start, length in slices
            )
        )
    texts += [
        " ".join(random_prose(5, 60_000)),
        " ".join(random_prose(5, 30_000) + random_prose(6, 10)),
    ]
    assert run_substring_dedup(
        spark, texts, WinnowingConfig()
    ) == brute_force_substring_dedup(texts, 50)


def test_tiny_vocabulary_matches_brute_force_when_all_keys_are_salted(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(rows, "ROWS_PER_SALT", 50)
    texts = [" ".join(random_prose(seed, 80, vocabulary=3)) for seed in range(60)]
    assert run_substring_dedup(
        spark, texts, WinnowingConfig(min_words=8, anchor_words=3)
    ) == brute_force_substring_dedup(texts, 8)


def test_preserves_whitespace_and_other_columns(spark):
    passage = " ".join(random_prose(3, 50))
    docs = make_documents(
        spark,
        {
            1: f" {passage}\n\n{passage} ",
            2: f"Before\n\n{passage}\nafter\tall",
            3: None,
            None: passage,
            4: passage,
        },
    )
    result = by_key(
        remove_repeated_passages(with_conflicting_columns(docs.union(docs), "n_words")),
        "doc_id",
    )
    assert {doc_id: row.text for doc_id, row in result.items()} == {
        1: f" {passage}\n\n{passage} ",
        2: "Before\n\nafter\tall",
        3: None,
        4: "",
    }
    assert (
        result[2].n_words,
        [tuple(span) for span in result[2].removed_spans],
        result[2].spans,
    ) == (53, [(1, 51)], "mine")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_rejects_anchor_longer_than_window():
    with pytest.raises(ValueError, match="anchor_words"):
        WinnowingConfig(min_words=10, anchor_words=11)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.repeated_passages(spark, sample_dir),
        expected_result("repeated_passages", sample_dir),
    )
