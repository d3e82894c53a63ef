"""Check that the deduplication queries match their SQL definitions on the sample corpus."""

import pytest

from caredesk.definitions import build_sql_definition
from caredesk.llm.queries import near_duplicates, repeated_passages
from tests.support import assert_matches_sql


@pytest.mark.parametrize("query", [near_duplicates, repeated_passages])
def test_query_matches_sql_definition(spark, sample_dir, query):
    documents_cte = (
        f"documents AS (FROM read_parquet('{sample_dir}/documents.parquet'))"
    )
    sql = f"WITH {documents_cte} FROM ({build_sql_definition(query.__name__)})"
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)
