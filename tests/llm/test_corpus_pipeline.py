"""Tests for the corpus pipeline stages on typical and edge-case input."""

from collections import Counter

import pytest

import corpus_pipeline
from riskloom.llm import jobs
from riskloom.llm.frames import store
from riskloom.llm.mixing import cycling_weights, mix_report
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    row_multiset,
    make_corpus,
    lower,
    edge_case_rows,
    with_clashing_columns,
)
from tests.llm.test_simhash import reference_simhash_dedup

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, tiny_dir):
    stage_dfs = [spark.read.parquet(f"{tiny_dir}/documents.parquet")]
    for stage in STAGES.values():
        stage_dfs.append(store(stage(spark, stage_dfs[-1], tiny_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, exact_deduped, near_deduped, mixed, tokenized = (
        df.collect() for df in stage_dfs
    )

    selected_ids = {row.doc_id for row in filtered}
    quality_rows = jobs.document_quality(spark, tiny_dir).collect()
    assert selected_ids == {row.doc_id for row in quality_rows if row.selected}
    labels = spark.read.parquet(f"{tiny_dir}/labels.parquet").collect()
    assert selected_ids >= {
        row.doc_id for row in labels if row.quality and not row.toxic
    }
    assert selected_ids.isdisjoint(row.doc_id for row in labels if not row.quality)
    assert sorted(exact_deduped) == sorted(
        {lower(row.text): row for row in sorted(filtered)}.values()
    )
    component_ids = {
        component_id for *_, component_id in reference_simhash_dedup(exact_deduped)
    }
    assert sorted(row.doc_id for row in near_deduped) == sorted(component_ids)
    mix_plan = mix_report(stage_dfs[3], cycling_weights(jobs.SOURCE_WEIGHTS)).select(
        "doc_id", "copies"
    )
    assert Counter(row.doc_id for row in mixed) == Counter(dict(mix_plan.collect()))
    assert (
        set(mixed) < set(near_deduped)
        and 1 < max(Counter(mixed).values()) <= jobs.MAX_EPOCHS
    )
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.round_trip and row.token_ids for row in tokenized)

    pipeline_df = corpus_pipeline.run_pipeline(spark, tiny_dir)
    assert row_multiset(pipeline_df, "doc_id", "n_tokens") == row_multiset(
        stage_dfs[-1], "doc_id", "n_tokens"
    )


@pytest.mark.parametrize("name", STAGES)
def test_edge_case_rows_and_clashing_columns(spark, tiny_dir, name):
    documents = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    result = store(STAGES[name](spark, documents, tiny_dir))
    assert set(row_multiset(result, "doc_id", "source")) <= set(
        row_multiset(documents, "doc_id", "source")
    )
    assert_clashing_columns_intact(result)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input(spark, tiny_dir, name):
    assert STAGES[name](spark, make_corpus(spark, []), tiny_dir).collect() == []
