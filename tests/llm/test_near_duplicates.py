import itertools
import random

import numpy as np
import pyarrow as pa

from shelfscout.llm import near_duplicates, queries, rows
from shelfscout.llm.minhash import CirculantMinHash
from shelfscout.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    expected_result,
    random_prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def brute_force_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    tokenized = [[word.encode().lower() for word in words_of(text)] for text in texts]
    shingles = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized
    ]
    group_ids = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (index, len(shingles[index]), group_ids[index], group_ids[index] == index)
        for index in range(len(texts))
    ]


def make_edge_case_texts() -> list[str | None]:
    """Build texts that exercise the similarity threshold.

    Includes edited copies above and below the threshold, a transitive chain of overlapping windows,
    and a shared passage with suffixes of increasing length.
    """
    rng = random.Random(1)
    base = random_prose(1, 120)
    passage = random_prose(2, 100)
    chain_words = random_prose(3, 400)
    edited = [list(base) for _ in range(60)]
    for index, words in enumerate(edited):
        for edit in range(1 + index % 5):
            words[rng.randrange(len(words))] = f"edit{index}x{edit}"
    chain = [chain_words[start : start + 100] for start in range(0, 300, 12)]
    shared_prefix = [
        passage + random_prose(100 + suffix_length, suffix_length)
        for suffix_length in range(4, 70)
    ]
    # A Jaccard similarity of 6/8 shingles is exactly at the threshold; 5/7 is just below it.
    at_threshold = [
        random_prose(4, 12),
        random_prose(4, 12)[:10],
        random_prose(5, 11),
        random_prose(5, 11)[:9],
    ]
    texts = [" ".join(words) for words in edited + chain + shared_prefix + at_threshold]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        texts[0].upper(),
        " ".join(random_prose(6, 50_000)),
        " ".join(random_prose(6, 49_000)),
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = make_edge_case_texts()
    assert sorted(
        map(tuple, find_near_duplicates(make_documents(spark, texts)).collect())
    ) == brute_force_duplicate_groups(texts)


def test_groups_match_brute_force_with_salted_keys_and_no_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(rows, "ROWS_PER_SALT", 8)
    texts = make_edge_case_texts()
    groups_df = find_near_duplicates(make_documents(spark, texts).repartition(3))
    assert sorted(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        texts
    )


def test_verified_pairs_scale_roughly_linearly_with_templated_pages(spark, monkeypatch):
    template = random_prose(9, 200)
    original_link = near_duplicates._ConnectedComponents.link
    pair_counts = []

    def make_variant(seed: int) -> str:
        """Pick one of two words at each of 16 template positions, so that about 10% of all pairs are similar."""
        rng = random.Random(seed)
        return " ".join(
            word + rng.choice("ab") * (position % 12 == 8)
            for position, word in enumerate(template)
        )

    def link_spy(components, pairs):
        pair_counts[-1] += pairs.count()
        original_link(components, pairs)

    monkeypatch.setattr(near_duplicates._ConnectedComponents, "link", link_spy)
    for n_docs in (300, 600):
        pair_counts.append(0)
        texts = [make_variant(seed) for seed in range(n_docs)]
        assert sorted(
            map(tuple, find_near_duplicates(make_documents(spark, texts)).collect())
        ) == brute_force_duplicate_groups(texts)
    assert (
        pair_counts[0] < 20 * 300 and pair_counts[1] < 2.5 * pair_counts[0]
    ), pair_counts


def test_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash(bands=250)
    words = random_prose(7, 604)
    shingles = minhash.shingle_sets(
        pa.array([" ".join(words[:454]).encode(), " ".join(words[150:]).encode()])
    )
    first, second = minhash.signatures(shingles)
    assert abs(np.mean(first == second) - 0.5) < 0.05


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_prose(8, 60))
    docs = make_documents(
        spark, {5: text, 3: text + " more", 9: None, None: "no id", 7: "alone"}
    )
    input_df = with_conflicting_columns(docs.union(docs), "component", "digest")
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    actual = sorted(
        (row.doc_id, row.kept, row.component) for row in deduplicated_df.collect()
    )
    assert actual == [(doc_id, "mine", "mine") for doc_id in (3, 7, 9)]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        expected_result("near_duplicate_groups", sample_dir),
    )
