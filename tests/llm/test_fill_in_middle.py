import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscout.llm import queries
from shelfscout.llm.byte_marks import ByteMask, pack_into_words, token_ends
from shelfscout.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    expected_result,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan

UNIT_PATTERNS = {
    "token": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}
# ASCII whitespace, adjacent code points, and characters with a UTF-8 byte that is whitespace except for the high bit.
ALPHABET = " \t\n\x0b\r\x08\x0e\x1f!\x00a\x7f\u0089 é漢🙂<>"


def reference_infill(doc_id, text, config):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    random_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    has_sentinel = any(sentinel in text for sentinel in config.marks)
    if (
        doc_id is None
        or not text
        or has_sentinel
        or random_values[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(value % (len(units) + 1) for value in random_values[:2])
    parts = ["".join(part) for part in (units[:low], units[high:], units[low:high])]
    prefix, suffix, middle = (
        sentinel + part for sentinel, part in zip(config.marks, parts, strict=True)
    )
    if random_values[3] % 100 < config.suffix_first_percent:
        return len(units), "spm", len(parts[0]), len(parts[2]), suffix + prefix + middle
    return len(units), "psm", len(parts[0]), len(parts[2]), prefix + suffix + middle


def test_rank_and_select_match_naive_byte_counts():
    flags = np.concatenate(
        [
            np.random.default_rng(0).random(400) < density
            for density in (0.5, 0, 1, 0.02)
        ]
    )
    mask = ByteMask((flags.astype(np.uint8) << 7).view("<u8"))
    assert (
        mask.select(np.arange(flags.sum())).tolist() == np.flatnonzero(flags).tolist()
    )
    assert (
        mask.rank(np.arange(len(flags))).tolist() == (np.cumsum(flags) - flags).tolist()
    )


def test_only_ascii_whitespace_delimits_tokens():
    words, offsets = pack_into_words(
        pa.array([b"a" + bytes([byte]) + b"b" for byte in range(256)])
    )
    counts = np.diff(ByteMask(token_ends(words, offsets)).rank(offsets))
    assert bytes(np.flatnonzero(counts == 2).tolist()) == b"\t\n\x0b\x0c\r "


@given(
    st.lists(st.text(ALPHABET, max_size=30), min_size=2, max_size=6),
    st.sampled_from(list(UNIT_PATTERNS)),
)
def test_split_points_match_regex_for_texts_not_aligned_to_machine_words(texts, unit):
    sliced = pa.array([text.encode() for text in texts])[1:]
    for position in range(31):
        actual = InfillingConfig(unit=unit).find_cuts(
            sliced, pa.array([position] * len(sliced)), pa.array([3] * len(sliced))
        )
        for text, row in zip(texts[1:], zip(*actual, strict=True), strict=True):
            units = re.findall(UNIT_PATTERNS[unit], text)
            low, high = sorted(value % (len(units) + 1) for value in (position, 3))
            assert row == (
                len(units),
                len("".join(units[:low])),
                len("".join(units[low:high])),
            )


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig(100, 50, "line", 7, "[pre]", "[suf]", "[mid]"),
        InfillingConfig(100, 0, "character"),
    ],
    ids=lambda config: config.unit,
)
def test_edge_case_texts_match_reference_and_round_trip(spark, infilling):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*ALPHABET, "<P", "S>", "<M"], k=rng.randrange(40)))
        for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, "holds <M> and [mid]", "wört \n" * 300_000] * 4
    docs = make_documents(spark, dict(enumerate(texts, -5)) | {None: "has no id"})
    docs = with_conflicting_columns(
        docs.union(docs.filter("doc_id < 0")), "cuts", "FORM", "output"
    )
    infilled_df = fill_in_middle(docs, infilling)
    rows = infilled_df.withColumn(
        "restored", restore_original_text(F.col("output"), F.col("form"), infilling)
    ).collect()
    assert len(rows) == len(texts) + 6
    for row in rows:
        actual = (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.output)
        assert actual == reference_infill(row.doc_id, row.text, infilling)
        assert (row.restored, row.cuts, row.id) == (row.text or "", "mine", "mine")
    assert "Exchange" not in physical_plan(infilled_df)


def test_handles_invalid_utf8_and_empty_input(spark):
    # The invalid UTF-8 sequence is synthetic test data.
    malformed_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61FF2062")).cast("string").alias("text"),
    )
    infilled_df = fill_in_middle(malformed_df, InfillingConfig(percent=100))
    assert infilled_df.select(
        "n_units", restore_original_text(F.col("output"), F.col("form"))
    ).collect() == [(2, "a� b")]
    assert fill_in_middle(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("mark", ["", "<S>", "S>", "<P><", "||"])
def test_rejects_ambiguous_sentinels(mark):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(prefix_mark=mark)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.infilled_texts(spark, sample_dir),
        expected_result("infilled_texts", sample_dir),
    )
