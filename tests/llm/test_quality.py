import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from caredesk.llm.corpus import read_corpus_table
from caredesk.llm.quality import (
    SparseExample,
    TrainingConfig,
    fit_hinge_loss,
    fit_quality_model,
)
from caredesk.llm.queries import quality_scores, read_training_labels
from caredesk.session import create_local_df
from tests.llm.support import (
    make_docs_df,
    edge_case_rows,
    get_executed_plan,
    random_words,
)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 3))
    labels = np.where(features @ [1, -2, 0] + 0.5 + rng.normal(size=80) > 0, 1, -1)
    examples = [
        SparseExample(label, np.arange(3), row) for label, row in zip(labels, features)
    ]
    config = TrainingConfig(max_epochs=5000, tolerance=1e-9, cost=1.0)
    weights, bias = fit_hinge_loss(examples, 3, config)

    def objective(params):
        return (
            params @ params / 2
            + np.maximum(1 - labels * (features @ params[:3] + params[3]), 0).sum()
        )

    fitted_params = np.append(weights, bias)
    perturbed_params = fitted_params + 0.01 * rng.normal(size=(500, 4))
    assert objective(fitted_params) <= min(map(objective, perturbed_params)) + 1e-6


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark):
    rng = random.Random(8)
    # Exclamation marks simulate low-quality text.
    rows = [
        (n, (" " if n % 3 else "!! ").join(random_words(rng, 40, 50)))
        for n in range(300)
    ]
    label_rows = [(n, int(n % 3 > 0)) for n in range(200)] + [
        (0, 1),
        (-5, 1),
        (-9, 0),
        (-3, 1),
    ]
    label_rows += [(None, 1), (-8, None), (-7, 5), (12345, 0)]
    docs_df = make_docs_df(spark, rows + edge_case_rows())
    model = fit_quality_model(
        docs_df, make_labels_df(spark, label_rows), TrainingConfig(max_examples=150)
    )
    scored_df = docs_df.select("doc_id", model.score(col("text")).alias("score"))
    assert "Exchange" not in get_executed_plan(scored_df)
    result = scored_df.collect()
    assert len(result) == docs_df.count() and all(0 <= row.score <= 1 for row in result)
    scores = dict(result)
    assert all((scores[n] >= 0.5) == (n % 3 > 0) for n in range(200, 300))
    assert scores[-9] == scores[-8] == scores[-7]
    single_doc_score = (
        make_docs_df(spark, rows[-1:]).select(model.score(col("text"))).first()[0]
    )
    assert single_doc_score == pytest.approx(scores[299])


@pytest.mark.parametrize("marked", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_insufficient_labels_produce_neutral_scores(spark, marked):
    docs_df = make_docs_df(spark, [(1, "some text"), (2, None)])
    score = fit_quality_model(docs_df, make_labels_df(spark, marked)).score(col("text"))
    assert [row[0] for row in docs_df.select(score).collect()] == [0.5, 0.5]
    assert docs_df.limit(0).select(score).collect() == []


def test_empty_corpus_produces_neutral_model(spark):
    assert (
        fit_quality_model(
            make_docs_df(spark, []), make_labels_df(spark, [(1, 1), (2, 0)])
        ).bias
        == 0
    )


def test_held_out_accuracy(spark, large_dir):
    training_ids = {
        row.doc_id for row in read_training_labels(spark, large_dir).collect()
    }
    scores_df = quality_scores(spark, large_dir)
    labelled_rows = scores_df.join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    ).collect()
    for row in labelled_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.held_out != (row.doc_id in training_ids)
    for label, min_recall in ((0, 0.8), (1, 0.98)):
        held_out = [
            row for row in labelled_rows if row.held_out and row.quality == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall
