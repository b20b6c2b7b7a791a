"""Catalog, dimension and report jobs against their DuckDB formulations."""

from __future__ import annotations

import pytest

from mediaseam.plans import duckdb_sql as Q
from mediaseam.plans import jobs
from tests.compare import assert_same, duck_rows, spark_rows

CASES = {
    "genre_dim": Q.GENRE_DIM,
    "studio_dim": Q.STUDIO_DIM,
    "media_type_domain": Q.MEDIA_TYPE_DOMAIN,
    "rating_domain": Q.RATING_DOMAIN,
    "status_domain": Q.STATUS_DOMAIN,
    "source_domain": Q.SOURCE_DOMAIN,
    "pack_titles": Q.PACK_TITLES,
    "normalize_dates": Q.NORMALIZE_DATES,
    "anime_table": Q.ANIME_TABLE,
    "manga_table": Q.MANGA_TABLE,
    "anime_genre_bridge": Q.ANIME_GENRE_BRIDGE,
    "manga_genre_bridge": Q.MANGA_GENRE_BRIDGE,
    "anime_studio_bridge": Q.ANIME_STUDIO_BRIDGE,
    "statistics_table": Q.STATISTICS_TABLE,
    "anime_statistics_bridge": Q.ANIME_STATISTICS_BRIDGE,
    "manga_statistics_bridge": Q.MANGA_STATISTICS_BRIDGE,
    "anime_per_genre": Q.ANIME_PER_GENRE,
    "manga_per_genre": Q.MANGA_PER_GENRE,
    "anime_per_studio": Q.ANIME_PER_STUDIO,
    "most_listed_anime": Q.MOST_LISTED_ANIME,
    "most_listed_manga": Q.MOST_LISTED_MANGA,
    "highest_rated_anime": Q.HIGHEST_RATED_ANIME,
    "highest_rated_manga": Q.HIGHEST_RATED_MANGA,
    "top_mean_anime": Q.TOP_MEAN_ANIME,
    "top_mean_manga": Q.TOP_MEAN_MANGA,
    "most_completed_anime": Q.MOST_COMPLETED_ANIME,
    "longest_running_anime": Q.LONGEST_RUNNING_ANIME,
    "longest_running_manga": Q.LONGEST_RUNNING_MANGA,
    "longest_title_anime": Q.LONGEST_TITLE_ANIME,
    "longest_title_manga": Q.LONGEST_TITLE_MANGA,
    "top_studios": Q.TOP_STUDIOS,
    "genre_share": Q.GENRE_SHARE,
    "genre_share_manga": Q.GENRE_SHARE_MANGA,
    "season_distribution": Q.SEASON_DISTRIBUTION,
    "completion_rate_anime": Q.COMPLETION_RATE_ANIME,
}

ORDERED = {"anime_per_genre", "manga_per_genre", "anime_per_studio", "most_listed_anime",
           "most_listed_manga", "highest_rated_anime", "highest_rated_manga", "top_mean_anime",
           "top_mean_manga", "most_completed_anime", "longest_running_anime", "longest_running_manga",
           "longest_title_anime", "longest_title_manga", "top_studios", "season_distribution",
           "completion_rate_anime"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, base, duck, name):
    got = spark_rows(getattr(jobs, name)(spark, base))
    want = duck_rows(duck, CASES[name])
    assert_same(got, want, ordered=name in ORDERED, label=name)
