import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from caredesk.llm.queries import document_shards
from caredesk.llm.sharding import RANGES_PER_SHARD, assign_shards, write_shards
from tests.llm.support import assert_native_plan, make_docs_df, edge_case_rows


def assert_balanced_and_contiguous(assignments, num_shards: int) -> None:
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert set(shard_sizes) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean_size = shard_sizes.total() / num_shards
    tolerance = max(mean_size / RANGES_PER_SHARD, *(row.size for row in assignments))
    assert all(
        abs(shard_sizes[shard] - mean_size) <= tolerance for shard in range(num_shards)
    )


def variable_length_rows(count: int) -> list[tuple]:
    rng = random.Random(11)
    return [(n, f"{n} " + "é" * int(rng.expovariate(1 / 40))) for n in range(count)]


@pytest.mark.parametrize(
    "hot",
    [
        [(10_000 + n, "one text " * 9) for n in range(2000)],
        [(7, "one whole row " * 6)] * 2000,
        [(None, None)] * 9000,
        edge_case_rows(),
    ],
    ids=["equal texts", "repeated rows", "null rows", "odd rows"],
)
def test_shards_are_balanced_under_data_skew(spark, hot):
    rows = variable_length_rows(4000) + hot
    sharded_df = assign_shards(make_docs_df(spark, rows), 8)
    assert_native_plan(sharded_df)
    assignments = sharded_df.collect()
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 16 for row in assignments)
    assert {row.key for row in assignments} == {"extra"}
    assert_balanced_and_contiguous(assignments, 8)


@pytest.mark.parametrize("count, shards", [(1, 40), (3, 40), (50, 1)])
def test_handles_few_records_or_single_shard(spark, count, shards):
    assignments = assign_shards(
        make_docs_df(spark, variable_length_rows(count)), shards
    ).collect()
    assert len(assignments) == count
    assert_balanced_and_contiguous(assignments, shards)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_docs_df(spark, []), 4).collect() == []


def test_written_shards_match_assignments_regardless_of_input_partitioning(
    spark, tmp_path
):
    docs_df = make_docs_df(spark, variable_length_rows(600))
    write_shards(docs_df.repartition(5), 3, str(tmp_path / "shards"))
    assignments = assign_shards(docs_df, 3).sort("slot").collect()
    for shard in range(3):
        (shard_file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        expected = [row.doc_id for row in assignments if row.shard == shard]
        assert pq.read_table(shard_file)["doc_id"].to_pylist() == expected


def test_sample_corpus_shards_are_complete_and_balanced(spark, sample_dir):
    assignments = document_shards(spark, sample_dir).collect()
    assert len({row.doc_id for row in assignments}) == len(assignments) == 1000
    assert_balanced_and_contiguous(assignments, 40)
