"""Tests for atomic table writes and catalog synchronization."""

import tempfile
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from caredesk.models.gold import dim_agents
from caredesk.session import run_concurrently, create_local_df
from caredesk.storage.retention import find_expired_folders
from caredesk.storage.scratch import SHARED_FOLDER_SETTING, materialize, shared_folder
from caredesk.storage.table import ConcurrentWriteError, KeyedTable
from caredesk.storage.warehouse import Warehouse
from tests.support import assert_rows_equal


def test_failed_write_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("gold", "numbers")
    table.replace(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_drafts_and_replaced_writes_are_hidden_but_retained(spark, warehouse):
    table = warehouse.table("gold", "numbers")
    table.replace(spark.range(1))
    previous_df = table.read()
    table.replace(spark.range(5, 6))
    table.draft(spark.range(9))
    assert_rows_equal(table.read(), [(5,)])
    assert_rows_equal(previous_df, [(0,)])
    assert len(table.unused_folders()) == 2


def test_labelled_append_is_idempotent(spark, warehouse):
    table = warehouse.table("raw", "numbers", "id bigint")
    assert table.read().isEmpty()
    for label in ("a/b.c: 1", "a/b.c: 1", "other"):
        table.append(spark.range(1), label)
    assert_rows_equal(table.read(), [(0,), (0,)])


def test_keyed_table_applies_changes_in_order_across_compactions(spark, warehouse):
    table = KeyedTable(spark, warehouse.path("live", "pairs"), ["key"], max_changes=3)
    changes = [
        [("a", 9), (None, 1)],
        [("a", 2), ("b", 1)],
        [("b", 0)],
        [(None, 5)],
        [("c", 0)],
    ]
    for rows in changes:
        table.upsert(
            create_local_df(spark, rows, "key string, n int"), remove=expr("n = 0")
        )
    assert_rows_equal(table.read(), [("a", 2), (None, 5)])
    assert len(table.log.live_commits()) < 3


def test_catalog_table_reflects_overwrites_and_schema_changes(spark, warehouse):
    for df in (
        spark.range(1),
        spark.range(3),
        spark.range(2).selectExpr("id", "'x' AS text"),
    ):
        warehouse.replace("gold", "numbers", df)
        assert_rows_equal(spark.table("gold.numbers"), df.collect())


def test_catalog_table_can_be_repointed_after_warehouse_is_deleted(spark, warehouse):
    with tempfile.TemporaryDirectory() as root:
        Warehouse(spark, root, "gone_").replace("gold", "numbers", spark.range(1))
    Warehouse(spark, warehouse.root, "gone_").replace("gold", "numbers", spark.range(2))
    assert spark.table("gone_gold.numbers").count() == 2


def test_new_catalog_can_attach_stored_tables(spark, warehouse):
    warehouse.replace("gold", "numbers", spark.range(3))
    assert Warehouse(spark, warehouse.root, "other_").attach("gold") == ["numbers"]
    assert spark.table("other_gold.numbers").count() == 3


def test_replace_fails_if_catalog_entry_is_not_an_external_table(spark, warehouse):
    warehouse.replace("gold", "numbers", spark.range(1))
    spark.sql("CREATE OR REPLACE VIEW gold.taken AS SELECT 1 AS id")
    with pytest.raises(ValueError, match="is taken"):
        warehouse.replace("gold", "taken", spark.range(1))


def test_other_warehouse_cannot_overwrite_active_catalog_entry(
    spark, warehouse, tmp_path, empty_dir
):
    warehouse.replace("gold", "dim_agents", spark.range(3))
    dim_agents(spark, empty_dir)
    with pytest.raises(ValueError, match="is taken"):
        dim_agents(spark, empty_dir, str(tmp_path / "other"))
    assert spark.table("gold.dim_agents").count() == 3


def test_second_concurrent_writer_fails(spark, warehouse, monkeypatch):
    first_writer, second_writer = (
        warehouse.table("raw", "numbers", "id bigint") for _ in range(2)
    )
    first_draft = first_writer.draft(spark.range(2))
    second_draft = second_writer.draft(spark.range(2))
    first_writer.publish(first_draft, "append")
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish(second_draft, "append")
    # Simulate the second writer checking the version just before the first writes its commit marker.
    monkeypatch.setattr(second_writer, "version", lambda: 0)
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish(second_draft, "append")
    assert first_writer.read().count() == 2


def test_patch_overwrites_its_partitions_and_only_replaced_folders_expire(
    spark, warehouse
):
    table = warehouse.table("gold", "numbers")
    parity = expr("STRING(id % 2)")
    warehouse.replace("gold", "numbers", spark.range(0), parity)
    assert Warehouse(spark, warehouse.root).table("gold", "numbers").read().columns == [
        "id"
    ]
    warehouse.replace("gold", "numbers", spark.range(4), parity)
    warehouse.publish(
        "gold", "numbers", table.draft(spark.range(9, 10), partition=parity), "patch"
    )
    assert_rows_equal(spark.table("gold.numbers"), [(0,), (2,), (9,)])
    assert_rows_equal(table.read(["1"]), [(9,)])
    assert table.read(["7"]).isEmpty()

    now, (empty_commit, full_commit, _) = datetime.now(timezone.utc), table.commits()
    assert not list(find_expired_folders(warehouse, now - timedelta(hours=1)))
    assert set(find_expired_folders(warehouse, now + timedelta(hours=1))) == {
        f"{table.path}/{empty_commit.folder}",
        f"{table.path}/{full_commit.folder}/partition=1",
    }


def test_stream_prunes_only_its_own_old_snapshots(spark, warehouse):
    table = warehouse.table("live", "numbers")
    initial_write = table.replace(spark.range(1))
    for count in range(2, 7):
        table.replace_snapshot(spark.range(count), keep=2)
    assert table.read().count() == 6
    assert (
        len(table.unused_folders()) == 2
        and table.read_writes([initial_write]).count() == 1
    )


def test_keyed_table_is_read_without_shuffling_its_base(spark, warehouse):
    table = warehouse.keyed_table("current", "numbers", ["id"])
    table.upsert(spark.range(1000).selectExpr("id", "0 AS n"))
    table.upsert(spark.range(2).selectExpr("id", "1 AS n"))
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    base_branch = plan[: plan.index("FileScan")]
    assert "LeftAnti" in base_branch and "Exchange" not in base_branch
    assert_rows_equal(table.read(among=spark.range(1, 3)), [(1, 1), (2, 0)])


def test_materialize_writes_to_shared_folder(spark):
    folder = Path(shared_folder(spark).removeprefix("file:"))
    assert all(str(folder) in file for file in materialize(spark.range(1)).inputFiles())


def test_shared_folder_is_required_for_non_local_sessions():
    def make_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(shared_folder(make_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_session("yarn"))


def test_concurrent_steps_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(6 // n), range(4))
    assert sorted(results) == [2, 3, 6]
