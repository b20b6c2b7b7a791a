"""Analytics and listing jobs against DuckDB; approximate jobs against exact bounds."""

from __future__ import annotations

import math

import pytest

from mediaseam.plans import collector as M
from mediaseam.plans import duckdb_sql as Q
from mediaseam.plans import jobs
from tests.compare import assert_same, duck_rows, spark_rows

CASES = {
    "genre_cooccurrence": (jobs, Q.GENRE_COOCCURRENCE),
    "studio_genre_profile": (jobs, Q.STUDIO_GENRE_PROFILE),
    "yearly_title_trend": (jobs, Q.YEARLY_TITLE_TREND),
    "most_listed_per_season": (jobs, Q.MOST_LISTED_PER_SEASON),
    "similar_titles_by_genre": (jobs, Q.SIMILAR_TITLES_BY_GENRE),
    "studio_coproduction_components": (jobs, Q.STUDIO_COPRODUCTION_COMPONENTS),
    "genre_synopsis_terms": (jobs, Q.GENRE_SYNOPSIS_TERMS),
    "season_listing_flatten": (M, Q.SEASON_LISTING_FLATTEN),
    "season_listing_latest": (M, Q.SEASON_LISTING_LATEST),
    "season_listing_unfetched": (M, Q.SEASON_LISTING_UNFETCHED),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, base, duck, name):
    module, sql = CASES[name]
    assert_same(spark_rows(getattr(module, name)(spark, base)), duck_rows(duck, sql), label=name)


def test_daily_distinct_ids_within_bound(spark, base, duck):
    got = {(r["day"], r["kind"]): (r["responses"], r["approx_ids"])
           for r in M.approx_daily_distinct_ids(spark, base).collect()}
    exact = duck.execute("""
        WITH log AS (SELECT DISTINCT seq, kind, id, fetched_at FROM fetch_log)
        SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), kind, count(*), count(DISTINCT id)
        FROM log GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for day, kind, responses, ids in exact:
        r, approx = got[(day, kind)]
        assert r == responses
        assert abs(approx - ids) <= 0.05 * ids


def test_score_quantiles_within_rank_bound(spark, base, duck):
    got = {r["genre_name"]: r for r in jobs.approx_score_quantiles_by_genre(spark, base).collect()}
    groups = duck.execute(f"""
        WITH {Q._GENRES}
        SELECT n.name, list_sort(list(a.mean)) FROM anime_names n JOIN cat_anime a ON a.id = n.id
        WHERE a.mean IS NOT NULL GROUP BY n.name""").fetchall()
    assert len(got) == len(groups)
    for name, values in groups:
        n = len(values)
        row = got[name]
        assert row["n_scored"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_heavy_fetch_ids_bounds(spark, base, duck):
    got = {(r["kind"], r["id"]): r["approx_rows"] for r in M.heavy_fetch_ids(spark, base).collect()}
    n = duck.execute("SELECT count(DISTINCT seq) FROM fetch_log").fetchone()[0]
    exact = duck.execute("""WITH log AS (SELECT DISTINCT seq, kind, id FROM fetch_log)
                            SELECT kind, id, count(*) FROM log GROUP BY ALL""").fetchall()
    for kind, id_, rows in exact:
        share = rows / n
        if share >= 0.01:
            assert (kind, id_) in got
        if share < 0.005:
            assert (kind, id_) not in got
        if (kind, id_) in got:
            assert abs(got[(kind, id_)] - rows) <= 0.005 * n
