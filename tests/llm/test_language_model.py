import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfscout.llm import gru, language_model, queries
from shelfscout.llm.batches import lengths_to_offsets
from shelfscout.llm.gru import END, Gru
from shelfscout.llm.language_model import Lexicon, score_documents, train_language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import by_key

TINY_GRU = Gru(classes=3, members=4, hidden=5)


def random_weights() -> np.ndarray:
    return np.random.default_rng(0).normal(
        0, 0.5, len(TINY_GRU.initial_weights(np.ones(TINY_GRU.symbols)))
    )


def reference_gru_score(
    flat_weights: np.ndarray, symbols: list[int], network: Gru = TINY_GRU
) -> float:
    """Compute a sequence's log-likelihood with the standard GRU equations, one symbol at a time."""
    weights, state, total = network.unpack(flat_weights), np.zeros(network.hidden), 0.0
    for previous, symbol in zip([END, *symbols], symbols, strict=False):
        gate_inputs = [
            weights.embedding[previous] @ weights.from_input[gate]
            + weights.gate_bias[gate, 0]
            for gate in range(3)
        ]
        update, reset = (
            1 / (1 + np.exp(-gate_inputs[gate] - state @ weights.from_state[gate]))
            for gate in range(2)
        )
        state = update * state + (1 - update) * np.tanh(
            gate_inputs[2] + reset * (state @ weights.from_state[2])
        )
        class_id, member_id = divmod(symbol, network.members)
        for matrix, target in (
            (weights.to_class, class_id),
            (weights.to_member[class_id], member_id),
        ):
            exp_logits = np.exp(np.append(state, 1) @ matrix)
            total += math.log(exp_logits[target] / exp_logits.sum())
    return total


def tokenize(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in words_of(text)] + [b""]


def assert_base_model_scores(
    result: dict, texts: dict, train_texts: list[str | None]
) -> None:
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    assert result.keys() == texts.keys()
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in texts.items()):
        row = result[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 1) / total) for token in tokens), abs=1e-9
        )
        assert -math.inf < row.score < 0


def test_hidden_state_carries_across_scoring_windows(monkeypatch):
    monkeypatch.setattr(gru, "_SCORING_WINDOW", 7)
    flat_weights = random_weights()
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, TINY_GRU.symbols, length), END]
        for length in (3, 0, 90, 17, 17)
    ]
    scores = TINY_GRU.log_likelihoods(
        flat_weights,
        np.concatenate(sequences),
        lengths_to_offsets([len(seq) for seq in sequences]),
    )
    assert scores == pytest.approx(
        [reference_gru_score(flat_weights, seq) for seq in sequences]
    )


def test_probabilities_sum_to_one():
    scores = TINY_GRU.log_likelihoods(
        random_weights(), np.arange(TINY_GRU.symbols), np.arange(TINY_GRU.symbols + 1)
    )
    assert np.exp(scores).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    flat_weights = random_weights()
    batch = [[[3, 7, END], [11, 3, END]], [[5, 5, 2, 9, 1, END]]]
    targets = np.array([sum(stream, []) for stream in batch]).T

    def loss(weights: np.ndarray) -> float:
        return (
            -sum(
                reference_gru_score(weights, seq) for stream in batch for seq in stream
            )
            / targets.size
        )

    gradient, _ = TINY_GRU.gradient(
        flat_weights,
        np.roll(targets, 1, axis=0),
        targets,
        np.ones((2, TINY_GRU.hidden)),
    )
    assert gradient == pytest.approx(
        [
            (loss(flat_weights + step) - loss(flat_weights - step)) / 2e-6
            for step in np.eye(len(flat_weights)) * 1e-6
        ],
        abs=1e-7,
    )


def test_counts_are_exact_for_frequent_rare_and_unseen_words(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_prose(seed, 200, 3_000) + ["The"] * 9) for seed in range(40)),
    ]
    model = train_language_model(
        make_documents(spark, train_texts), frequent_share=1e-3
    )
    assert model.rare_counts.count() > 1_000
    texts = dict(
        enumerate(
            [
                *train_texts,
                "THE unseen unseen É",
                " ".join(random_prose(99, 30_000, 5_000)),
            ]
        )
    )
    docs = make_documents(spark, texts | {None: "no id"})
    assert_base_model_scores(
        by_key(
            score_documents(with_conflicting_columns(docs.union(docs), "score"), model),
            "doc_id",
        ),
        texts,
        train_texts,
    )


def test_score_is_gru_score_plus_word_given_symbol_log_probability(spark):
    train_texts = [" ".join(random_prose(seed, 200, 4_000)) for seed in range(40)]
    model = train_language_model(
        make_documents(spark, train_texts), frequent_share=3e-4
    )
    lexicon = Lexicon(*model.lexicon.value)
    counts = Counter(token for text in train_texts for token in tokenize(text))

    def get_symbol(word: bytes) -> int:
        hashes, suffixes, codes, _ = language_model._tokenize(pa.array([word]))
        return language_model._look_up_words(hashes, suffixes, lexicon)[0][codes[0]]

    symbol_totals = Counter(dict.fromkeys(lexicon.ending_symbols, 1))
    for word, count in counts.items():
        symbol_totals[get_symbol(word)] += count + 1
    texts = [train_texts[0], f"{train_texts[1]} never seen {train_texts[1]}", None]
    for row in score_documents(make_documents(spark, texts), model).collect():
        words = tokenize(texts[row.doc_id])
        gru_score = reference_gru_score(
            model.weights, [*map(get_symbol, words)], model.network
        ) / math.log(10)
        emission_score = sum(
            math.log10((counts[word] + 1) / symbol_totals[get_symbol(word)])
            for word in words
        )
        assert row.score == pytest.approx(gru_score + emission_score, rel=1e-6)


def test_model_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 10_000)
    docs = make_documents(
        spark, [" ".join(random_prose(seed, 150, 500)) for seed in range(400)]
    )
    partitioned_dfs = docs.orderBy("text").coalesce(1), docs.repartition(32)
    models = [train_language_model(df) for df in partitioned_dfs]
    assert np.array_equal(models[0].weights, models[1].weights)
    first, second = (
        [row.score for row in sorted(score_documents(*pair).collect())]
        for pair in zip(partitioned_dfs, models)
    )
    assert first == pytest.approx(second, rel=1e-6)


def test_model_learns_word_order(spark):
    phrase = random_prose(1, 30)
    model = train_language_model(
        make_documents(spark, [" ".join(phrase * 3)] * 400).coalesce(2)
    )
    scores = by_key(
        score_documents(
            make_documents(spark, [" ".join(phrase), " ".join(reversed(phrase))]), model
        ),
        "doc_id",
    )
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[0].score > scores[0].base_score / 2 > scores[1].score


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(make_documents(spark, []))
    assert_base_model_scores(
        by_key(score_documents(make_documents(spark, ["a b", None]), model), "doc_id"),
        {0: "a b", 1: None},
        [],
    )
    assert score_documents(make_documents(spark, []), model).collect() == []


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = {
        doc.doc_id: doc.text
        for doc in queries.read_table(spark, sample_dir, "documents").collect()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    result = by_key(queries.language_model_scores(spark, sample_dir), "doc_id")
    assert_base_model_scores(
        result,
        texts,
        [text for doc_id, text in texts.items() if doc_id not in held_out],
    )
    assert {doc_id for doc_id, row in result.items() if row.held_out} == held_out
    assert sum(result[doc_id].score for doc_id in held_out) > 0.98 * sum(
        result[doc_id].base_score for doc_id in held_out
    )
