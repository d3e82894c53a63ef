"""Build input tables and files for tests, and compare results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from caredesk.definitions import build_sql_definition
from caredesk.sources.tables import SCHEMAS

LOAD_TIME = datetime(2025, 11, 22, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_METADATA_DEFAULTS = {
    "source_file": "export.csv",
    "source_table": "web_form_request_1",
    "ingestion_timestamp": LOAD_TIME,
    "load_timestamp": LOAD_TIME,
}


def add_parquet_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to a table. Omitted metadata columns get defaults; others are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    metadata_defaults = {
        field.name: (
            str(_METADATA_DEFAULTS[field.name])
            if field.type == pa.string()
            else _METADATA_DEFAULTS[field.name]
        )
        for field in schema
        if field.name in _METADATA_DEFAULTS
    }
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [{**metadata_defaults, **row} for row in rows], schema
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to `data_dir`, leaving unspecified tables empty."""
    for name in SCHEMAS:
        add_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_objects(bucket_dir: Path, objects: Mapping[str, str | bytes]) -> str:
    for key, body in objects.items():
        (bucket_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (bucket_dir / key).write_bytes(body.encode() if isinstance(body, str) else body)
    return str(bucket_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
                name
            )
        return conn.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL definition against `data_dir` and return its rows."""
    return run_sql(data_dir, build_sql_definition(name)).to_pylist()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    collected = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (collected, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    for actual_field, expected_field in zip(
        to_arrow_schema(actual.schema), expected.schema
    ):
        assert _normalize_type(actual_field.type) == _normalize_type(
            expected_field.type
        ), f"{actual_field} is stated as {expected_field.type}"
    assert_rows_equal(actual, (tuple(row.values()) for row in expected.to_pylist()))


def _normalize_type(column_type: pa.DataType) -> str:
    """Return a type name, treating all integral types as one because DuckDB widens sums and ranks."""
    is_integral_decimal = pa.types.is_decimal(column_type) and column_type.scale == 0
    return (
        "whole number"
        if is_integral_decimal or pa.types.is_integer(column_type)
        else str(column_type)
    )


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
