"""Collector jobs against their DuckDB formulations."""

from __future__ import annotations

import pytest

from mediaseam.plans import collector as M
from mediaseam.plans import duckdb_sql as Q
from tests.compare import assert_same, duck_rows, spark_rows

CASES = {
    "resume_cursor": Q.RESUME_CURSOR,
    "scrape_frontier": Q.SCRAPE_FRONTIER,
    "retry_frontier": Q.RETRY_FRONTIER,
    "route_responses": Q.ROUTE_RESPONSES,
    "scrape_round": Q.SCRAPE_ROUND,
    "validate_round": Q.VALIDATE_ROUND,
    "ingest_summary": Q.INGEST_SUMMARY,
    "id_gap_ranges": Q.ID_GAP_RANGES,
    "notfound_list": Q.NOTFOUND_LIST,
    "fetch_outcome_by_day": Q.FETCH_OUTCOME_BY_DAY,
    "fetch_retry_backlog": Q.FETCH_RETRY_BACKLOG,
    "parse_fetched_documents": Q.PARSE_FETCHED_DOCUMENTS,
    "clean_merge": Q.CLEAN_MERGE,
    "export_documents": Q.EXPORT_DOCUMENTS,
    "duplicate_titles_across_ids": Q.DUPLICATE_TITLES_ACROSS_IDS,
    "domain_violations": Q.DOMAIN_VIOLATIONS,
    "key_violations": Q.KEY_VIOLATIONS,
    "catalog_build": Q.CATALOG_BUILD,
    "store_recovery_conflicts": Q.STORE_RECOVERY_CONFLICTS,
    "document_profile": Q.DOCUMENT_PROFILE,
    "genre_name_variants": Q.GENRE_NAME_VARIANTS,
    "studio_name_conflicts": Q.STUDIO_NAME_CONFLICTS,
    "cascade_delete": Q.CASCADE_DELETE,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, base, duck, name):
    got = spark_rows(getattr(M, name)(spark, base))
    want = duck_rows(duck, CASES[name])
    assert_same(got, want, label=name)
