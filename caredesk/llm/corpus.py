"""Read corpus tables and deduplicate their documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from caredesk.storage.files import escape_glob


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `conversations` from a Parquet file or folder."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def deduplicate_by_doc_id(df: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that reference documents by ID.

    Among duplicates, the maximum row is kept, comparing column by column with nulls lowest. Rows
    with a null ID cannot be referenced and are dropped.
    """
    values = struct(*(name for name in df.columns if name != "doc_id"))
    valid_df = df.where("doc_id IS NOT NULL")
    return (
        valid_df.groupBy("doc_id")
        .agg(F.max(values).alias("row"))
        .select("doc_id", "row.*")
    )


def join_selected_rows(
    docs: DataFrame, selections: DataFrame, hash_cols: Sequence[str]
) -> DataFrame:
    """Join each selection to a single source row from `docs`, added as the struct column `row`.

    The join keys are `doc_id` and `row_hash`, the `xxhash64` of `hash_cols`. Duplicate rows are
    reduced map-side before the only shuffle.
    """
    join_keys = ["doc_id", "row_hash"]
    hashed_docs = docs.select(
        col("doc_id").cast("bigint"), xxhash64(*hash_cols), struct("*")
    )
    return (
        hashed_docs.toDF(*join_keys, "row")
        .dropDuplicates(join_keys)
        .join(selections, join_keys)
    )
