"""Read input tables from a data directory. Each is a file or directory named `<name>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from caredesk.feeds import ALL_FEEDS, Feed
from caredesk.sources import raw
from caredesk.storage.files import Location, escape_glob
from caredesk.storage.warehouse import Warehouse

FeedRows = dict[Feed, DataFrame]

SCHEMAS = {
    "call_logs_raw": """
        call_id string, record_id bigint, customer_id string, complaint_category string,
        agent_id bigint, call_start_time string, call_end_time string, resolution_status string,
        generation_date string, source_file string,
        ingestion_timestamp timestamp_ntz, load_timestamp timestamp_ntz""",
    "social_media_raw": """
        complaint_id string, customer_id string, complaint_category string, agent_id bigint,
        request_date string, resolution_date string, resolution_status string,
        media_channel string, generation_date string, post_text string, source_file string,
        ingestion_timestamp string, load_timestamp string""",
    "web_forms_raw": """
        request_id string, customer_id string, complaint_category string, agent_id bigint,
        request_date string, resolution_date string, resolution_status string,
        generation_date string, source_table string,
        ingestion_timestamp string, load_timestamp string""",
    "customers_raw": """
        customer_id string, name string, email string, gender string, date_of_birth string,
        signup_date string, address string, source_file string,
        ingestion_timestamp timestamp_ntz, load_timestamp timestamp_ntz""",
    "agents_raw": """
        id bigint, name string, experience string, state string,
        ingestion_timestamp timestamp_ntz, load_timestamp timestamp_ntz""",
    "stage_rows": "stage_path string, row_no bigint, data string",
    "source_objects": "object_key string, modified_at timestamp_ntz, body string",
    "web_db_tables": "table_name string, table_schema string",
    "web_db_rows": """
        table_name string, table_schema string, request_id string, customer_id string,
        complaint_category string, agent_id string, request_date string, resolution_date string,
        resolution_status string, generation_date string""",
    "churn_labels": "customer_id string, churned int, holdout boolean",
    "sentiment_labels": "complaint_id string, sentiment string, holdout boolean",
    "themed_posts_raw": """
        post_id bigint, complaint_category string, request_date string, post_text string,
        load_timestamp timestamp_ntz""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all rows loaded for a feed.

    If `data_dir` is a warehouse root, read the feed's raw table from that warehouse.
    """
    if Location(spark, f"{data_dir}/{raw.LAYER}/{feed.raw_table}").exists():
        return raw.read_raw(Warehouse(spark, data_dir), feed)
    return read_table(spark, data_dir, feed.raw_table)


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = ALL_FEEDS
) -> FeedRows:
    return {feed: read_feed(spark, data_dir, feed) for feed in feeds}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that processes each file once.

    `data_dir` cannot be a warehouse root: warehouse tables are defined by their commit logs,
    which the file stream source does not read.
    """
    if not Location(spark, f"{data_dir}/{name}.parquet").exists():
        raise FileNotFoundError(
            f"Streams read a data folder; {data_dir} has no {name}.parquet."
        )
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a plain path to be a directory; a glob can also match a file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def stream_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Feed],
    files_per_batch: int | None = None,
) -> FeedRows:
    """Return a streaming DataFrame for each feed."""
    return {
        feed: stream_table(spark, data_dir, feed.raw_table, files_per_batch)
        for feed in feeds
    }
