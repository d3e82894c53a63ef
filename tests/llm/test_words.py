import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from caredesk.llm.ordering import with_range_index, with_running_totals
from caredesk.llm.words import tokenize_normalized, tokenize_whitespace
from tests.llm.support import get_executed_plan, split_words

TEXTS = st.lists(st.none() | st.text("ab \n\t\x00\x1cé😀", max_size=40), max_size=8)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_words_and_ngrams_map_one_to_one_to_hashes(texts):
    tokenized = tokenize_whitespace(pa.array(["sliced off", *texts], pa.string())[1:])
    words_per_doc = [split_words(text) for text in texts]
    assert tokenized.counts.tolist() == [len(words) for words in words_per_doc]
    for n, hashes in ((1, tokenized.hashes), (3, tokenized.grams(range(3)))):
        ngrams = [
            tuple(words[i : i + n])
            for words in words_per_doc
            for i in range(len(words))
        ]
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )


def test_normalization_ignores_case_and_punctuation():
    tokenized = tokenize_normalized(
        pa.array(["“Été”, don’t—STOP 4.0!", "été don t stop 4 0"])
    )
    assert np.array_equal(*np.split(tokenized.hashes, 2))


def test_range_index_counts_boundaries_at_or_below_key(spark):
    boundaries = [-3, 0, 1, 5, 9]
    indexed_rows = with_range_index(
        spark.range(-5, 12), "id", boundaries, "index"
    ).collect()
    assert all(
        row["index"] == sum(boundary <= row.id for boundary in boundaries)
        for row in indexed_rows
    )


def test_running_totals_are_global_without_single_partition_shuffle(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals_df = with_running_totals(
        spark.range(500), [desc("id")], rank=lit(1), sum=col("id")
    )
    assert "SinglePartition" not in get_executed_plan(totals_df)
    assert sorted(totals_df.collect()) == [
        (n, 499 - n, sum(range(n + 1, 500))) for n in range(500)
    ]
