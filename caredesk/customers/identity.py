"""Identity resolution: find accounts that belong to the same person."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode, expr

from caredesk.feeds import CUSTOMERS
from caredesk.functions.parsing import read_date
from caredesk.functions.text import normalize_text
from caredesk.models.current import get_current_rows, read_customer_rows
from caredesk.operators.components import connected_components
from caredesk.operators.lookup import lookup_join
from caredesk.operators.similarity import near_texts
from caredesk.session import get_shuffle_partitions
from caredesk.storage.scratch import materialize

TILE_SIZE = 128

_PARTITION_KEYS = ("customer_id",)


def get_identity_attributes(customer_rows: DataFrame) -> DataFrame:
    """Return each current customer's normalized `name` and `email` and parsed `date_of_birth`."""
    return get_current_rows(customer_rows, CUSTOMERS, through="date_of_birth").select(
        "customer_id",
        normalize_text("name").alias("name"),
        normalize_text("email").alias("email"),
        read_date("date_of_birth").alias("date_of_birth"),
    )


def find_similar_pairs(customers: DataFrame) -> DataFrame:
    """Return all customer pairs with the same birth date and a name edit distance of at most 2.

    Fuzzy matching runs on distinct names, which are then joined back to their accounts. To avoid
    skew from placeholder names shared by thousands of accounts, hot keys are salted into groups.
    Each pair of groups forms a tile, and tiles are spread across tasks before generating pairs.
    """
    candidates = customers.selectExpr(
        "customer_id", "date_of_birth AS block", "name AS text"
    ).dropna()
    accounts = materialize(
        candidates.withColumn("spelling", _birth_date_name_key("text"))
    )
    name_counts = materialize(accounts.groupBy("block", "text", "spelling").count())
    exact_matches = name_counts.where("count > 1").selectExpr(
        "block", "text AS text_a", "text AS text_b", "0 AS distance"
    )
    hot_keys = materialize(
        name_counts.where(col("count") > TILE_SIZE).select("spelling", "count")
    )
    salt = expr(f"pmod(xxhash64(customer_id), coalesce(ceil(count / {TILE_SIZE}), 1))")
    groups = materialize(
        lookup_join(accounts, hot_keys, "spelling", _PARTITION_KEYS)
        .groupBy("spelling", salt.alias("group_no"))
        .agg(collect_list("customer_id").alias("ids"))
    )
    tiles = near_texts(name_counts.select("block", "text")).unionByName(exact_matches)
    for side in "ab":
        side_groups = groups.toDF(f"spelling_{side}", f"group_{side}", f"ids_{side}")
        tiles = tiles.join(
            side_groups, _birth_date_name_key(f"text_{side}") == col(f"spelling_{side}")
        )
    repartitioned = tiles.where("distance > 0 OR group_a <= group_b").repartition(
        get_shuffle_partitions(customers.sparkSession),
        "spelling_a",
        "group_a",
        "spelling_b",
        "group_b",
    )
    pairs = repartitioned.withColumn("id_a", explode("ids_a")).withColumn(
        "id_b", explode("ids_b")
    )
    return pairs.where("distance > 0 OR group_a < group_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS customer_id_a",
        "greatest(id_a, id_b) AS customer_id_b",
        "block AS date_of_birth",
        "distance AS name_distance",
    )


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customers that are transitively linked by email or by name and birth date.

    Customers sharing a match key are represented by a hub, their minimum customer id, so a
    placeholder value shared by millions collapses to one node. Only customers that link two hubs
    add edges to the graph.
    """
    match_keys = materialize(
        customers.selectExpr(
            "customer_id",
            "email",
            "concat(unix_date(date_of_birth), ' ', name) AS person",
        )
    )
    with_hubs = match_keys
    for key in ("email", "person"):
        hubs = (
            match_keys.where(f"{key} IS NOT NULL")
            .groupBy(key)
            .agg(expr(f"min(customer_id) AS {key}_hub"), expr("count(1) AS holders"))
        )
        with_hubs = lookup_join(
            with_hubs, hubs.where("holders > 1").drop("holders"), key, _PARTITION_KEYS
        )
    with_hubs = materialize(with_hubs.drop("email", "person"))

    components = connected_components(
        with_hubs.selectExpr("email_hub AS a", "person_hub AS b")
    )
    nodes = with_hubs.selectExpr(
        "customer_id", "least(customer_id, email_hub, person_hub) AS node"
    )
    members = materialize(
        lookup_join(nodes, components, "node", _PARTITION_KEYS).selectExpr(
            "customer_id", "coalesce(component, node) AS cluster_id"
        )
    )
    cluster_sizes = members.groupBy("cluster_id").count().where("count > 1")
    return lookup_join(
        members, cluster_sizes, "cluster_id", _PARTITION_KEYS
    ).selectExpr("customer_id", "cluster_id", "coalesce(count, 1) AS cluster_size")


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with the same birth date and an exact or fuzzy name match."""
    return find_similar_pairs(
        get_identity_attributes(read_customer_rows(spark, data_dir))
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by email or by name and birth date."""
    return build_identity_clusters(
        get_identity_attributes(read_customer_rows(spark, data_dir))
    )


def _birth_date_name_key(text: str) -> Column:
    """Build a composite join key from the birth date (`block`) and a name."""
    return expr(f"concat(unix_date(block), ' ', {text})")
