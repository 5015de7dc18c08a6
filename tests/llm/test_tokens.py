import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscout.llm import queries, token_counts
from shelfscout.llm.bpe import (
    BpeVocabulary,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from shelfscout.llm.token_counts import (
    TokenCounter,
    count_tokens_by_fields,
    count_tokens_by_separator,
    count_tokens_by_spans,
)
from shelfscout.sources.tables import small_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import by_key

TRICKY = [
    "It's THEY'RE we'll 'tis ''s 3.14159 ½ ²",
    "ΟΔΟΣ İstanbul e\u0301 \u0301x ǅ ß ﬁ \u2003wide\u2028line\x85next\x1fsep\x00nul",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w> <|endoftext|",
    "aaaaaaaaaaaaaaaaa hahahahaha !!!!!!!!!!!!! ......... 👩‍👩‍👧 \U0010ffff",
    "therhean" * 5_000,
]


def random_texts(count: int) -> list[str]:
    rng = random.Random(3)
    alphabets = [
        "ab",
        "etaoin shr",
        "éèß'sl.1 \n",
        "".join(map(chr, range(0x20, 0x500))),
        "".join(map(chr, range(0x1F300, 0x1F320))),
    ]
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(120)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return queries.get_tokenizer_path("byte_bpe_50k.tiktoken")


def test_encode_and_decode_match_tokenizers_library(spark, library):
    texts = [*EDGE_CASE_TEXTS, *TRICKY, *TRICKY, *random_texts(600)]
    vocabulary = queries.load_word_vocabulary()
    docs = with_conflicting_columns(
        make_documents(spark, texts), "token_ids", "decoded_text"
    )
    result = by_key(decode_tokens(encode_texts(docs, vocabulary), vocabulary), "doc_id")
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert result[doc_id].token_ids == ids, repr(text)
        assert result[doc_id].decoded_text == library.decode(
            ids, skip_special_tokens=False
        )


def test_duplicate_texts_are_each_tokenized_correctly(spark, library):
    texts = random.Random(4).choices(
        [*EDGE_CASE_TEXTS, *TRICKY[:4], *random_texts(10)], k=100
    )
    result = by_key(
        encode_and_decode(
            make_documents(spark, texts).coalesce(1), queries.load_word_vocabulary()
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert result[doc_id].token_ids == ids, repr(text)
        assert result[doc_id].decoded_text == library.decode(
            ids, skip_special_tokens=False
        )


@pytest.mark.parametrize("texts", [[""], ["<|endoftext|>"], [" ", "\u00a0"]])
def test_encodes_batches_without_regular_words(library, texts):
    (ids,) = queries.load_word_vocabulary().encode(
        pa.array([text.encode() for text in texts])
    )
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pair_is_joinable_only_when_a_token_contains_it(library):
    tokens = [
        token.removesuffix("</w>")
        for token, index in library.get_vocab().items()
        if index < 49_406
    ]
    adjacent_pairs = {
        (ord(a), ord(b))
        for token in tokens
        for a, b in zip(token, token[1:], strict=False)
    }
    assert (
        set(zip(*queries.load_word_vocabulary().joinable.nonzero(), strict=True))
        == adjacent_pairs
    )


def test_decode_skips_invalid_token_ids(spark):
    df = small_table(
        spark, [(None,), ([],), ([320, None, -1, 10**6, 321],)], "token_ids array<int>"
    )
    assert [
        row.decoded_text
        for row in decode_tokens(df, queries.load_word_vocabulary()).collect()
    ] == ["", "", "a</w> b</w>"]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="drops white space"):
        BpeVocabulary(queries.get_tokenizer_path("byte_bpe_50k.json"))


def test_round_trip_query(spark, sample_dir, library):
    result = by_key(queries.bpe_round_trip(spark, sample_dir), "doc_id")
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        texts = (
            " ".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        assert tuple(result[doc.doc_id])[1:] == (
            len(ids),
            *[hashlib.sha256(text.encode()).hexdigest() for text in texts],
        )


@pytest.mark.parametrize(
    "rule",
    [
        token_counts.FIRST_CHARACTER,
        token_counts.LAST_CHARACTER,
        token_counts.LARGEST_OVERLAP,
    ],
)
def test_attribution_matches_brute_force_on_reference_offsets(ranks_file, rule):
    reference = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    rng = random.Random(4)
    reference.encode_special_tokens, reference.post_processor = True, None
    texts = [*TRICKY[:4], "", *random_texts(200)]
    boundaries = [sorted(rng.choices(range(len(text) + 1), k=12)) for text in texts]
    sections = [
        [
            (None, a, b)
            for a, b in zip(bounds, bounds[1:], strict=False)
            if rng.random() < 0.8
        ]
        for bounds in boundaries
    ]
    totals, unassigned, section_counts = TokenCounter(ranks_file, rule).attribute(
        texts, sections
    )
    for index, text in enumerate(texts):
        offsets = reference.encode(text, add_special_tokens=False).offsets
        expected = [0] * len(sections[index])
        for start, end in offsets:
            overlaps = {
                i: min(b, end) - max(a, start)
                for i, (_, a, b) in enumerate(sections[index])
            }
            if overlapping := [i for i, overlap in overlaps.items() if overlap > 0]:
                section_by_rule = {
                    "first_character": overlapping[0],
                    "last_character": overlapping[-1],
                }
                expected[
                    section_by_rule.get(rule, max(overlapping, key=overlaps.get))
                ] += 1
        assert [
            section["n_tokens"] for section in section_counts[index].as_py()
        ] == expected, repr(text)
        assert (totals[index], unassigned[index]) == (
            len(offsets),
            len(offsets) - sum(expected),
        )


def test_tokens_of_concatenated_text_are_attributed_to_fields(spark, ranks_file):
    # "international" is one token, and most of it lies in the body.
    df = small_table(
        spark, [("inter", "national news"), (None, "news")], "title string, body string"
    )
    result = count_tokens_by_fields(
        df, TokenCounter(ranks_file), ["title", "body"], joiner=""
    ).collect()
    assert [
        [
            (section.name, section.n_tokens, section.n_crossing)
            for section in row.sections
        ]
        for row in result
    ] == [
        [("title", 0, 0), ("body", 2, 1)],
        [("title", 0, 0), ("body", 1, 0)],
    ]


def test_invalid_spans_are_clipped_or_skipped(spark, ranks_file):
    spans = [("late", 4, 99), ("early", -3, 7), None, ("unplaced", None, 2)]
    df = small_table(
        spark,
        [("one two three", spans), ("one", None)],
        "text string, spans array<struct<a:string,b:int,c:int>>",
    )
    first, second = count_tokens_by_spans(
        df, TokenCounter(ranks_file), F.col("spans")
    ).collect()
    assert [tuple(section)[:4] for section in first.sections] == [
        ("early", 0, 7, 2),
        ("late", 7, 13, 1),
    ]
    assert (second.n_tokens, second.n_unassigned, second.sections) == (1, 1, [])


def test_paragraph_counts_sum_to_total_for_edge_cases_and_duplicates(spark, ranks_file):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a\n\nb\n", " " * 1_500_000 + "x"]
    docs = with_conflicting_columns(make_documents(spark, texts), "sections")
    result = count_tokens_by_separator(docs, TokenCounter(ranks_file)).collect()
    assert len(result) == len(texts)
    assert all(
        row.n_unassigned == 0
        and sum(section.n_tokens for section in row.sections) == row.n_tokens
        for row in result
    )


@pytest.mark.parametrize(
    "run",
    [" " + "\n" * 70_001, "\u00a0\u00a0 \n\n\n" * 3_000, "\n" * 10_000, "\n" * 10_001],
    ids=len,
)
def test_long_whitespace_runs_match_reference_tokenizer(ranks_file, run):
    reference = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    counter = TokenCounter(ranks_file)
    for text in (f"a{run}b", f"{run} b{run}\x1c{run}", f"it{run}'s"):
        assert (
            counter.encode(text).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_paragraph_query_matches_brute_force(spark, sample_dir):
    reference = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    expected = []
    reference.encode_special_tokens, reference.post_processor = True, None
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        offsets = reference.encode(doc.text, add_special_tokens=False).offsets
        spans = [match.span() for match in re.finditer(r"[^\n]*\n+|[^\n]+", doc.text)]
        char_to_paragraph = [
            index for index, (start, end) in enumerate(spans) for _ in range(start, end)
        ]
        n_tokens, n_crossing = [0] * len(spans), [0] * len(spans)
        for paragraph_ids in (char_to_paragraph[start:end] for start, end in offsets):
            assigned_id = max(paragraph_ids, key=paragraph_ids.count)
            n_tokens[assigned_id] += 1
            n_crossing[assigned_id] += paragraph_ids[0] != paragraph_ids[-1]
        expected += [
            (doc.doc_id, n, *span, n_tokens[n], n_crossing[n], len(offsets))
            for n, span in enumerate(spans)
        ]
    assert sorted(
        map(tuple, queries.paragraph_token_counts(spark, sample_dir).collect())
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark, ranks_file):
    assert (
        count_tokens_by_separator(
            make_documents(spark, []), TokenCounter(ranks_file)
        ).collect()
        == []
    )
    assert (
        encode_texts(
            make_documents(spark, []), queries.load_word_vocabulary()
        ).collect()
        == []
    )
