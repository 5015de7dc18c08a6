from collections import Counter

import corpus_pipeline
from shelfscout.llm import queries
from shelfscout.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    with_conflicting_columns,
)


def run_pipeline_stages(spark, docs) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.columns == input_df.columns or stage is corpus_pipeline.tokenize
        results.append(docs.collect())
    return results


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    clean_texts = {
        doc_id: " ".join(random_prose(doc_id, 120)) + "\n" for doc_id in range(20)
    }
    unique_passage = " ".join(random_prose(50, 100))
    dirty_texts = {
        20: clean_texts[0],
        21: clean_texts[1] + " postscript",
        22: f"{unique_passage}\n{' '.join(random_prose(2, 60))}",
        23: clean_texts[3].replace(" ", "### "),
    }
    docs = make_documents(
        spark, clean_texts | dirty_texts | dict(enumerate(EDGE_CASE_TEXTS, 30))
    )
    filtered, deduplicated, trimmed, resampled, tokenized = run_pipeline_stages(
        spark,
        with_conflicting_columns(docs.union(docs.filter("doc_id = 4")), "n_words"),
    )

    assert sorted(row.doc_id for row in filtered) == sorted([*range(23), 4])
    assert sorted(row.doc_id for row in deduplicated) == [*range(20), 22]
    assert {row.doc_id: row.text for row in trimmed} == clean_texts | {
        22: unique_passage
    }
    assert all(
        row.n_chars == len(row.text) and row.n_words == "mine" for row in trimmed
    )
    assert set(Counter(row.doc_id for row in resampled).values()) == {1, 2}
    assert abs(sum(len(row.text.split()) for row in resampled) - 1.5 * 2_500) <= 60
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in resampled
    )
    assert all(row.n_tokens == len(row.token_ids) >= 100 for row in tokenized)


def test_stages_handle_nulls_and_empty_input(spark):
    edge_case_df = make_documents(
        spark, dict(enumerate(EDGE_CASE_TEXTS)) | {None: None}, lang=None, source=None
    )
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert {row.doc_id for row in stage(spark, edge_case_df, "").collect()} >= set(
            range(len(EDGE_CASE_TEXTS))
        )
    assert run_pipeline_stages(spark, make_documents(spark, [])) == [[]] * 5


def test_arrow_batch_limit_applies_to_result_without_changing_caller_session(
    spark, as_if_large
):
    original_conf = spark.conf.getAll
    result_df = corpus_pipeline.with_arrow_batch_limit(
        make_documents(spark, ["a", "b"])
    )
    assert result_df.sparkSession.conf.getAll == original_conf | {
        corpus_pipeline.ARROW_BATCH_SETTING: str(8 * 2**20)
    }
    assert (spark.conf.getAll, result_df.count()) == (original_conf, 2)


def test_run_outputs_only_documents_that_pass_quality_filters(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    output_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir).select("doc_id").collect()
    }
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING, None) is None
    assert output_ids and output_ids <= {
        row.doc_id
        for row in queries.quality_verdicts(spark, data_dir).filter("kept").collect()
    }
