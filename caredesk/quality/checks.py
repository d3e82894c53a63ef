"""Declarative not-null and uniqueness checks for the curated and gold layers."""

import functools
import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caredesk.defaults import AS_OF
from caredesk.feeds import AGENTS, CUSTOMERS
from caredesk.models import gold
from caredesk.models.curated import MODEL_BY_FEED, curate_all
from caredesk.session import create_local_df
from caredesk.sources.tables import FeedRows, read_feeds

log = logging.getLogger(__name__)

NOT_NULL, UNIQUE = "not_null", "unique"
RESULT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Checks:
    """The not-null and unique column constraints of one table."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()

    def kinds(self) -> list[tuple[Sequence[str], str]]:
        """Return `(columns, check_type)` for each check type that has at least one column."""
        return [
            group
            for group in ((self.not_null, NOT_NULL), (self.unique, UNIQUE))
            if group[0]
        ]

    def names(self) -> list[tuple[str, str]]:
        """Return `(column, check_type)` for each check."""
        return [
            (column, check_type)
            for columns, check_type in self.kinds()
            for column in columns
        ]


CURATED_CHECKS = {
    "agents": Checks(
        not_null=("id", "name", "ingestion_timestamp", "load_timestamp"),
        unique=("id",),
    ),
    "call_center_logs": Checks(
        not_null=(
            "record_id",
            "agent_id",
            "customer_id",
            "call_id",
            "ingestion_timestamp",
            "load_timestamp",
        ),
        unique=("record_id", "call_id"),
    ),
    "customers": Checks(
        not_null=("customer_id", "name", "email", "signup_date"),
        unique=("customer_id", "email"),
    ),
    "social_media": Checks(
        not_null=("complaint_id", "customer_id", "agent_id", "media_channel"),
        unique=("complaint_id",),
    ),
    "website_complaint_forms": Checks(
        not_null=("request_id", "customer_id", "agent_id", "complaint_category"),
        unique=("request_id",),
    ),
}

GOLD_CHECKS = {
    gold.FACT_TABLE: Checks(
        not_null=("complaint_id", "channel", "customer_id", "agent_id")
    ),
    "dim_customers": Checks(not_null=("customer_id",), unique=("customer_id",)),
    "dim_agents": Checks(not_null=("agent_id",), unique=("agent_id",)),
}


class Result(NamedTuple):
    table_name: str
    column_name: str
    check_name: str
    failures: int
    passed: bool


@dataclass(frozen=True)
class CheckReport:
    """One result per declared check."""

    results: list[Result]

    @property
    def passed(self) -> bool:
        return all(result.passed for result in self.results)

    def failed_checks(self, table: str) -> int:
        return sum(
            result.table_name == table and not result.passed for result in self.results
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.results, RESULT_SCHEMA)


def run_checks(
    tables: Mapping[str, DataFrame],
    checks_by_table: Mapping[str, Checks],
    weights: Mapping[str, str] | None = None,
) -> CheckReport:
    """Run all declared checks in a single Spark query, so that one failure cannot mask another.

    A not-null check counts the rows with a null value. A uniqueness check counts the distinct
    non-null values that occur more than once. `weights` maps a table to a column holding the
    number of rows that each of its rows represents.
    """
    check_keys = [
        (table, *name)
        for table, checks in checks_by_table.items()
        for name in checks.names()
    ]

    def select_candidates(
        table: str, columns: Sequence[str], check_type: str
    ) -> DataFrame:
        """Return `(check_no, number, text, weight)` for each value that may fail this check type.

        Numbers and strings use separate columns, so that numeric keys are shuffled as numbers.
        """
        predicate = "IS NULL" if check_type == NOT_NULL else "IS NOT NULL"
        numeric_columns = {
            name for name, dtype in tables[table].dtypes if dtype == "bigint"
        }
        stack_args = ", ".join(
            f"{check_keys.index((table, c, check_type))}, "
            + (
                f"{c}, STRING(NULL)"
                if c in numeric_columns
                else f"BIGINT(NULL), STRING({c})"
            )
            for c in columns
        )
        # This filter is pushed down to a stored table's scan, which skips row groups without nulls.
        rows = tables[table].where(
            " OR ".join(f"{column} {predicate}" for column in columns)
        )
        return rows.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (check_no, number, text)",
            f"{(weights or {}).get(table, '1L')} AS weight",
        ).where(is_null if check_type == NOT_NULL else f"NOT {is_null}")

    is_null = "(number IS NULL AND text IS NULL)"
    check_groups = [
        (table, *group)
        for table, checks in checks_by_table.items()
        for group in checks.kinds()
    ]
    failure_counts = (
        functools.reduce(
            DataFrame.unionByName, starmap(select_candidates, check_groups)
        )
        .groupBy("check_no", "number", "text")
        .agg(expr("sum(weight) AS uses"))
        .where(f"{is_null} OR uses > 1")
        .groupBy("check_no")
        .agg(expr(f"sum(IF({is_null}, uses, 1))"))
    )
    failures = Counter(dict(failure_counts.collect()))
    report = CheckReport(
        [
            Result(*key, failures[i], failures[i] == 0)
            for i, key in enumerate(check_keys)
        ]
    )
    if not report.passed:
        failed_tables = [
            table for table in checks_by_table if report.failed_checks(table)
        ]
        log.warning("Checks failed on %s", ", ".join(failed_tables))
    return report


def check_curated(curated: FeedRows) -> CheckReport:
    """Check the curated tables. Gold may be built only if all checks pass."""
    tables = {MODEL_BY_FEED[feed].table: rows for feed, rows in curated.items()}
    return run_checks(tables, CURATED_CHECKS)


def check_gold(tables: Mapping[str, DataFrame], fact_weight: str = "1") -> CheckReport:
    """Check the fact table and both dimensions. A run succeeds only if all checks pass."""
    return run_checks(tables, GOLD_CHECKS, {gold.FACT_TABLE: fact_weight})


def curated_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the curated checks on the loaded feeds. Gold may be built if all checks pass."""
    return check_curated(curate_all(read_feeds(spark, data_dir))).to_frame(spark)


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the gold checks from the loaded feeds, without building the fact table."""
    curated = curate_all(read_feeds(spark, data_dir))
    has_null = " OR ".join(
        f"{column} IS NULL" for column in GOLD_CHECKS[gold.FACT_TABLE].not_null
    )
    tables = {
        gold.FACT_TABLE: gold.with_fact_row_count(
            gold.union_curated_complaints(curated).where(has_null), curated
        ),
        "dim_customers": gold.build_customer_dimension(curated[CUSTOMERS], AS_OF),
        "dim_agents": gold.build_agent_dimension(curated[AGENTS]),
    }
    return check_gold(tables, fact_weight="fact_rows").to_frame(spark)
