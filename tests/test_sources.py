"""Tests for the file and database readers. All test data, valid or malformed, is synthetic."""

import csv
import gzip
import io
import json
import random
import uuid

import pytest

from caredesk.sources import bucket as bucket_module
from caredesk.sources.bucket import FolderBucket
from caredesk.sources.csv_files import (
    MISSING_VALUE_TOKENS,
    SPLIT_ABOVE_BYTES,
    WORKSHEET_DIALECT,
    read_csv,
)
from caredesk.sources.database import JdbcDatabase
from caredesk.sources.json_files import read_json
from tests.support import write_objects

CSV_CASES = {
    "plain.csv": ("a,b\n1,2\n1,2", [{"a": "1", "b": "2"}] * 2),
    "a b/plain.csv": (
        "b,a,more\r\n007, x ,\\\r\n",
        [{"a": " x ", "b": "007", "more": "\\"}],
    ),
    "day+night 100%25 [1].txt": (
        "\ufeff\n,a\n\n\r\n0,é\n",
        [{"Unnamed: 0": "0", "a": "é"}],
    ),
    "quoted.csv": (
        '"a","b"\n"x,\r\n\n""y""","\\"\n"""",z\n',
        [{"a": 'x,\r\n\n"y"', "b": "\\"}, {"a": '"', "b": "z"}],
    ),
    "short.csv": (
        'a,b\n1\n,\n""\n',
        [{"a": "1", "b": None}, *[{"a": None, "b": None}] * 2],
    ),
    "cased.csv": ('a,A,c\nNA,"null",na\n', [{"a": None, "A": None, "c": "na"}]),
    "zero bytes.csv": ("", "empty"),
    "blank lines.csv": ("\n\r\n", "empty"),
    "header only.csv": ("a,b\n", "empty"),
    "long.csv": ("a,b\n1,2\n1,2,3\n", "rejected"),
    "long by nothing.csv": ("a,b\n1,2,\n", "rejected"),
    "unclosed.csv": ('a,b\n1,2\n3,"four\n5,6\n', "rejected"),
    "repeated header.csv": ("a,a\n1,2\n", "rejected"),
    "not text.csv": (b"a,b\n\xff\xfe,2\n", "rejected"),
    "packed.csv.gz": (gzip.compress(b"a,b\n1,2\n", mtime=0), "rejected"),
    **dict.fromkeys(
        [
            "_late.csv",
            ".b.csv",
            "_2025/c.csv",
            "2025-11-20T10:00.csv",
            "plain.gz",
            "é\\{x}*.csv",
        ],
        ("a,b\n1,2\n3,4\n5,6\n", [{"a": a, "b": b} for a, b in ("12", "34", "56")]),
    ),
}

EXPECTED_JSON_RECORDS = [{"a": "x", "n": "1.0"}, {"a": "", "n": None}]
JSON_CASES = {
    "records.json": (
        '[{"a": "x", "n": 1.0},\n {"n": null, "a": ""}]',
        EXPECTED_JSON_RECORDS,
    ),
    "columns.json": (
        '{"a": {"0": "x", "r": ""}, "n": {"r": null, "0": 1.0}}',
        EXPECTED_JSON_RECORDS,
    ),
    "ragged.csv": (
        '\ufeff {"a": {"0": "NA"}, "b": {"1": [1]}}',
        [{"a": "NA"}, {"b": "[1]"}],
    ),
    "escaped.json": (r'[{"a": "\ud83d\ude21\n\""}, {}]', [{"a": '😡\n"'}, {}]),
    "zero bytes.json": ("", "empty"),
    "no records.json": ("[ ]", "empty"),
    "no columns.json": ("{}", "empty"),
    "no labels.json": ('{"a": {}}', "empty"),
    "cut off.json": ('[{"a": "x"}, {"a"', "rejected"),
    "lines.json": ('{"a": {"0": 1}}\n{"a": {"1": 2}}', "rejected"),
    "two arrays.json": ('[{"a": 1}]\n[{"a": 2}]', "rejected"),
    "one record.json": ('{"a": "x"}', "rejected"),
    "not records.json": ('[{"a": 1}, 2]', "rejected"),
    "null record.json": ('[{"a": 1}, null]', "rejected"),
    "null column.json": ('{"a": {"0": 1}, "b": null}', "rejected"),
    "repeated key.json": ('[{"a": 1, "a": 2}]', "rejected"),
    "repeated column.json": ('{"a": {"0": 1}, "a": {"0": 2}}', "rejected"),
    "scalar.json": ("7", "rejected"),
    "goes on.json": ('[{"complaint_id":"S1"}], "next": null', "rejected"),
    "closes and goes on.json": ('[{"a": 1}]], "next": [[]', "rejected"),
    "nested.json": (
        '[{"a": {"score": 0.5, "n": 1.50}}]',
        [{"a": '{"score":0.5,"n":1.50}'}],
    ),
    "cell.json": (
        '{"a": {"0": {"n": 0.5}, "1": 0.50}}',
        [{"a": '{"n":0.5}'}, {"a": "0.50"}],
    ),
}


@pytest.fixture
def objects_of(spark, tmp_path):
    def create_objects(bodies: dict):
        write_objects(tmp_path / "a b+c" / "in", bodies)
        return FolderBucket(spark, str(tmp_path / "a b+c")).under("in/")

    return create_objects


def collect_results_by_object(entries_df) -> dict:
    """Map each source object to its sorted records if it landed, or to its outcome otherwise."""
    results = {}
    for entry in entries_df.collect():
        assert (entry.outcome == "rejected") == bool(entry.reason)
        key = entry.source_object.removeprefix("in/")
        if entry.outcome != "landed":
            assert key not in results
            results[key] = entry.outcome
        else:
            results.setdefault(key, []).extend(
                [] if entry.record is None else [entry.record]
            )
    return {key: in_order(content) for key, content in results.items()}


def in_order(content: list | str) -> list | str:
    if isinstance(content, str):
        return content
    return sorted(content, key=lambda record: json.dumps(record, sort_keys=True))


@pytest.mark.parametrize(
    "split_above", [SPLIT_ABOVE_BYTES, 12, 0], ids=["whole", "both", "blocks"]
)
def test_csv_files_are_loaded_or_rejected_atomically(
    objects_of, configure, split_above
):
    configure("spark.sql.files.maxPartitionBytes", 9)
    objects = objects_of({key: body for key, (body, _) in CSV_CASES.items()})
    expected = {key: in_order(content) for key, (_, content) in CSV_CASES.items()}
    assert (
        collect_results_by_object(read_csv(objects, split_above=split_above))
        == expected
    )


@pytest.mark.parametrize("split_above", [SPLIT_ABOVE_BYTES, 0], ids=["whole", "blocks"])
def test_csv_round_trip_preserves_records(objects_of, configure, split_above):
    configure("spark.sql.files.maxPartitionBytes", 1500)
    rng = random.Random(4)

    def generate_field(size: int) -> str:
        return "".join(
            rng.choices(["a", "é", "😀", '"', ",", "\n", "\r\n", " ", "\\"], k=size)
        )

    records = [
        {name: generate_field(rng.randrange(8)) for name in "xyz"} for _ in range(500)
    ]
    records[250]["y"] = generate_field(20_000)
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list("xyz"))
    writer.writeheader()
    writer.writerows(records)
    entries_df = read_csv(
        objects_of({"all.csv": buffer.getvalue()}), WORKSHEET_DIALECT, split_above
    )
    assert collect_results_by_object(entries_df) == {"all.csv": in_order(records)}


def test_blocks_are_read_only_from_selected_objects(spark, objects_of, no_broadcasts):
    objects = objects_of({key: body for key, (body, _) in CSV_CASES.items()})
    selected_objects = objects.among(spark.sql("SELECT 'in/quoted.csv' AS object_key"))
    expected = {"quoted.csv": in_order(CSV_CASES["quoted.csv"][1])}
    assert (
        collect_results_by_object(read_csv(selected_objects, split_above=0)) == expected
    )


def test_missing_value_tokens_become_null_in_exports_but_not_in_worksheets(objects_of):
    objects = objects_of(
        {"t.csv": "a,b\n" + "".join(f'"{token}"\n' for token in MISSING_VALUE_TOKENS)}
    )
    verbatim_records = in_order(
        [{"a": token, "b": ""} for token in MISSING_VALUE_TOKENS]
    )
    assert collect_results_by_object(read_csv(objects)) == {
        "t.csv": [{"a": None, "b": None}] * 19
    }
    assert collect_results_by_object(read_csv(objects, WORKSHEET_DIALECT)) == {
        "t.csv": verbatim_records
    }


def test_json_files_are_loaded_or_rejected_atomically(objects_of):
    objects = objects_of({key: body for key, (body, _) in JSON_CASES.items()})
    expected = {key: in_order(content) for key, (_, content) in JSON_CASES.items()}
    assert collect_results_by_object(read_json(objects)) == expected


@pytest.mark.parametrize("split_above", [SPLIT_ABOVE_BYTES, 0], ids=["whole", "blocks"])
def test_unreadable_file_is_rejected_without_affecting_others(
    spark, tmp_path, configure, split_above
):
    def open_file(filesystem, path):
        return filesystem.open_input_file(path.replace("locked", "missing"))

    configure("spark.sql.files.maxPartitionBytes", 3)
    root = write_objects(
        tmp_path, {"in/locked.csv": "a\n1\n2\n", "in/open.csv": "a\n1\n"}
    )
    entries_df = read_csv(
        FolderBucket(spark, root, open_file).under("in/"), split_above=split_above
    )
    assert collect_results_by_object(entries_df) == {
        "locked.csv": "rejected",
        "open.csv": [{"a": "1"}],
    }


def test_oversized_json_is_rejected_without_affecting_others(objects_of, monkeypatch):
    monkeypatch.setattr(bucket_module, "MAX_BODY_BYTES", 20)
    objects = objects_of(
        {"large.json": json.dumps([{"a": 1}] * 9), "small.json": '[{"a": 1}]'}
    )
    assert collect_results_by_object(read_json(objects)) == {
        "large.json": "rejected",
        "small.json": [{"a": "1"}],
    }


@pytest.mark.parametrize("read", [read_csv, read_json])
def test_missing_and_empty_folders_have_no_entries(spark, tmp_path, read):
    (tmp_path / "empty" / "marker").mkdir(parents=True)
    bucket = FolderBucket(spark, str(tmp_path))
    assert read(bucket.under("missing/")).isEmpty()
    assert read(bucket.under("empty/")).isEmpty()


@pytest.fixture
def database_url(spark, tmp_path):
    """Create an embedded in-memory Derby database in Spark's JVM and return its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "database.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    columns = '("request_id" VARCHAR(9), "agent ID" INT, "request_date" TIMESTAMP)'
    daily_table = '"support"."web_form_request_1"'
    statements = [
        f"CREATE TABLE {daily_table} {columns}",
        f"INSERT INTO {daily_table} VALUES ('W1', 1, '2025-11-20 10:00:00'), ('', 50, NULL)",
        f"INSERT INTO {daily_table} VALUES ('W3', NULL, NULL)",
        f'CREATE TABLE "support"."web_form_request_empty" {columns}',
        f'CREATE VIEW "support"."other" AS SELECT * FROM {daily_table}',
        f'CREATE VIEW "old"."web_form_request_2" AS SELECT * FROM {daily_table}',
        f"""CREATE VIEW "support"."web_form_request_failing"
            AS SELECT "agent ID", 1 / ("agent ID" - 50) AS "ratio" FROM {daily_table}""",
    ]
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for statement in statements:
        connection.createStatement().execute(statement)
    connection.close()
    return url


@pytest.mark.parametrize("split_column", [None, "agent ID"])
def test_database_tables_are_discovered_and_failing_table_is_rejected(
    spark, database_url, split_column
):
    catalog_query = (
        "SELECT schemaname, tablename FROM sys.systables NATURAL JOIN sys.sysschemas"
    )
    database = JdbcDatabase(
        spark, database_url, catalog_query=catalog_query, split_column=split_column
    )
    expected_forms = [
        {"request_id": "W1", "agent ID": "1", "request_date": "2025-11-20 10:00:00"},
        {"request_id": "", "agent ID": "50", "request_date": None},
        {"request_id": "W3", "agent ID": None, "request_date": None},
    ]
    assert collect_results_by_object(database.read_web_forms("support")) == {
        "web_form_request_1": in_order(expected_forms),
        "web_form_request_empty": [],
        "web_form_request_failing": "rejected",
    }
    assert database.read_web_forms("absent").isEmpty()
