import pytest

from tests.helpers import assert_rows, run_sql
from tidewell.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.exact_duplicates,
            queries_sql.EXACT_DUPLICATES,
            id="exact_duplicates",
        ),
        pytest.param(
            queries.near_duplicates, queries_sql.NEAR_DUPLICATES, id="near_duplicates"
        ),
        pytest.param(
            queries.repeated_passages,
            queries_sql.REPEATED_PASSAGES,
            id="repeated_passages",
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_rows(query(spark, sample_dir), run_sql(statement, sample_dir))
