"""Read single-document JSON files, accepting or rejecting each as a whole.

A document is either record-oriented, `[{key: value}]`, or column-oriented,
`{key: {row label: value}}`. Spark's JSON reader treats the latter as a single row and silently
keeps only the first of several documents, so objects are read as text and parsed with `from_json`.
Documents are not splittable: each is parsed by one task, and oversized documents are rejected.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, is_valid_utf8, regexp_extract, when

from caredesk.functions.documents import parse_columns, parse_records
from caredesk.sources.bucket import Objects
from caredesk.sources.entries import NOT_UTF8_REASON, as_entries, decode_objects


def read_json(objects: Objects) -> DataFrame:
    """Read record-oriented or column-oriented JSON documents into entries."""
    texts = decode_objects(objects.bodies()).withColumn(
        "opener", regexp_extract("text", r"\S", 0)
    )
    parsed = texts.select(
        "object_key",
        "failure",
        "opener",
        is_valid_utf8("text").alias("is_text"),
        when(expr("opener = '['"), parse_records("text")).alias("rows"),
        when(expr("opener = '{'"), parse_columns("text")).alias("columns"),
    )
    members = "coalesce(rows, map_values(columns))"
    validated = parsed.withColumn(
        "reason",
        expr(f"""
            CASE
                WHEN failure IS NOT NULL THEN failure
                WHEN NOT is_text THEN '{NOT_UTF8_REASON}'
                WHEN opener = '' THEN NULL
                WHEN {members} IS NULL OR exists({members}, member -> member IS NULL)
                    THEN 'the content is not one JSON document of records or columns'
                WHEN {_has_duplicate_keys_sql("columns")}
                    OR exists({members}, member -> {_has_duplicate_keys_sql("member")})
                    THEN 'an object repeats a key'
            END"""),
    )
    return as_entries(_explode_records(validated))


def _has_duplicate_keys_sql(map_expr: str) -> str:
    return f"size(array_distinct(map_keys({map_expr}))) < size({map_expr})"


def _explode_records(documents: DataFrame) -> DataFrame:
    """Return one row per `record`, or a single null record for a rejected or empty document.

    Each document is exploded into fragments (whole records or individual cells) keyed by row
    label. Grouping by label then reassembles the records and distributes them across tasks.
    """
    rows_sql = "transform(rows, (row, at) -> struct(STRING(at) AS label, map_entries(row) AS fields))"
    cells_sql = """
        flatten(transform(map_entries(columns), named -> transform(
            map_entries(named.value),
            cell -> struct(cell.key AS label, array(struct(named.key, cell.value)) AS fields))))"""
    fragments_sql = (
        f"inline_outer(IF(reason IS NULL, coalesce({rows_sql}, {cells_sql}), NULL))"
    )
    record_sql = "IF(label IS NULL, NULL, map_from_entries(sort_array(flatten(collect_list(fields)))))"
    return (
        documents.selectExpr("object_key", "reason", fragments_sql)
        .groupBy("object_key", "label", "reason")
        .agg(expr(f"{record_sql} AS record"))
    )
