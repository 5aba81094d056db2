"""Check each corpus query that can be expressed in SQL against its reference SQL query."""

import pytest

from shelfpulse.llm import queries, queries_sql
from tests.support import assert_matches_sql, data_dir

CASES = {
    queries.minhash_near_dedup: queries_sql.MINHASH_NEAR_DEDUP,
    queries.embedding_near_dedup: queries_sql.EMBEDDING_NEAR_DEDUP,
    queries.bm25_top_k: queries_sql.BM25_TOP_K,
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP,
    queries.secret_findings: queries_sql.SECRET_FINDINGS,
}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_sql_on_sample_corpus(spark, small_slices, no_broadcasts, query):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(query(spark, input_dir), CASES[query], input_dir)
