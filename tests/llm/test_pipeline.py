from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from caredesk.llm.corpus import read_corpus_table
from caredesk.storage.scratch import materialize
from tests.llm.support import CONFLICTING_COLUMNS, make_docs_df, edge_case_rows

ORIGINAL, COPY, NEAR_COPY, LEAK, JUNK = range(5000, 5005)


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    """Sample corpus with edge cases, synthetic rows for each filter, and conflicting column names."""
    sample_df = read_corpus_table(spark, sample_dir, "documents")
    labelled_df = sample_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    high_quality_df = labelled_df.where("quality = 1 AND n_chars > 2000")
    first_words, second_words = (
        row.text.split() for row in high_quality_df.sort("doc_id").take(2)
    )
    original_text = " ".join(first_words[::2])
    benchmark_text = read_corpus_table(spark, sample_dir, "benchmark").first().text
    synthetic_rows = [
        (ORIGINAL, original_text),
        (COPY, original_text),
        (NEAR_COPY, original_text + " And the end."),
        (LEAK, " ".join([*second_words[::2], benchmark_text])),
        (JUNK, "!! ".join(second_words[1::2]).upper()),
    ]
    conflicting_df = sample_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )
    return conflicting_df.unionByName(
        make_docs_df(spark, synthetic_rows + edge_case_rows()), allowMissingColumns=True
    )


def run_stages(spark, docs_df, sample_dir) -> dict[str, Counter]:
    ids_by_stage, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
    assert {"shard", "slot"} <= set(docs_df.columns)
    return ids_by_stage


def test_each_stage_transforms_previous_stage_output(spark, docs, sample_dir):
    ids_by_stage = run_stages(spark, docs, sample_dir)
    synthetic_ids = {
        name: set(doc_ids) & set(range(5000, 5005))
        for name, doc_ids in ids_by_stage.items()
    }
    assert synthetic_ids["quality"] == {ORIGINAL, COPY, NEAR_COPY, LEAK}
    assert synthetic_ids["near_duplicates"] == {ORIGINAL, LEAK}
    assert synthetic_ids["decontamination"] == {ORIGINAL}
    assert len(ids_by_stage["decontamination"]) > 600
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
    assert set(ids_by_stage["mixing"].values()) == {1, 2, 3}
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        empty_df = read_corpus_table(spark, sample_dir, table).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
