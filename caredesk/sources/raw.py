"""The raw layer: append-only storage of every loaded record as a schemaless document.

Each row stores the document in the variant column `data`, along with its lineage: the staged file
and row number, and that file's `source_object` and `landing`. Text that is not a JSON object is
treated as a document with no keys and preserved in `unparsed`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from caredesk.feeds import Feed
from caredesk.functions.documents import variant_text
from caredesk.operators.lookup import lookup_join
from caredesk.storage.scratch import materialize_with_metrics
from caredesk.storage.table import Table
from caredesk.storage.warehouse import Warehouse

LAYER = "raw"
RAW_SCHEMA = """
    stage_path string, row_no bigint, landing string, source_object string,
    data variant, unparsed string"""


def raw_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table(LAYER, feed.raw_table, RAW_SCHEMA)


def landing_receipts_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the receipts table for objects that can land with no rows, such as database tables."""
    return warehouse.table(
        "control", f"landed_{feed.name}", "source_object string, landing string"
    )


def read_raw(warehouse: Warehouse, feed: Feed, latest_only: bool = False) -> DataFrame:
    """Read a raw table with one string column per source key and metadata field.

    With `latest_only`, return only the latest landing of each source object. A database table's
    latest landing may have no rows; an empty or rejected file does not count as a landing.
    """
    documents = raw_table(warehouse, feed).read()
    if not latest_only:
        return extract_source_columns(documents, feed)
    df = extract_source_columns(documents, feed, "source_object", "landing", "row_no")
    latest_df = _filter_latest_landings(
        df, landing_receipts_table(warehouse, feed).read()
    )
    return latest_df.select(*feed.document_keys)


def extract_source_columns(
    documents: DataFrame, feed: Feed, *extra_columns: str
) -> DataFrame:
    """Extract source keys and metadata fields as string columns, keeping any `extra_columns`."""
    keys = feed.document_keys
    values = (variant_text("data", key) for key in keys.values())
    return documents.select(*values, *extra_columns).toDF(*keys, *extra_columns)


def _filter_latest_landings(df: DataFrame, receipts: DataFrame) -> DataFrame:
    """Keep each object's latest landing. Predicate pushdown skips landings older than all those."""
    landings = df.select(receipts.columns).union(receipts)
    latest, metrics = materialize_with_metrics(
        landings.groupBy("source_object").agg(expr("max(landing) AS newest")),
        oldest=F.min("newest"),
    )
    recent = df.where(col("landing") >= metrics["oldest"])
    return lookup_join(recent, latest, "source_object", ["row_no"], "inner").where(
        "landing = newest"
    )
