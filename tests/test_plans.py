"""Physical-plan properties the jobs are meant to keep."""

from __future__ import annotations

import pytest

from mediaseam.plans import collector as M
from mediaseam.plans import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


TOP_K = ["most_listed_anime", "highest_rated_manga", "most_completed_anime", "longest_running_anime",
         "top_mean_anime", "longest_title_manga", "top_studios", "completion_rate_anime"]


@pytest.mark.parametrize("name", TOP_K)
def test_top_k_is_take_ordered(spark, base, name):
    p = plan(getattr(jobs, name)(spark, base))
    assert "TakeOrderedAndProject" in p


ALL_BATCH = ["genre_dim", "anime_table", "statistics_table", "anime_per_genre", "top_studios", "genre_share",
             "genre_cooccurrence", "similar_titles_by_genre", "most_listed_per_season", "yearly_title_trend"]


@pytest.mark.parametrize("name", ALL_BATCH)
def test_no_python_udfs(spark, base, name):
    p = plan(getattr(jobs, name)(spark, base))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


@pytest.mark.parametrize("name", ["route_responses", "fetch_retry_backlog", "id_gap_ranges", "season_listing_flatten"])
def test_collector_plans_have_no_python_udfs(spark, base, name):
    p = plan(getattr(M, name)(spark, base))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scans_read_only_needed_columns(spark, base):
    p = plan(jobs.anime_per_genre(spark, base))
    assert "synopsis" not in p and "broadcast" not in p.split("ReadSchema")[-1][:400]
    p = plan(jobs.season_distribution(spark, base))
    read = [line for line in p.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("synopsis" not in line for line in read)


def test_log_routing_never_shuffles_bodies(spark, base):
    p = plan(M.route_responses(spark, base))
    exchanges = [line for line in p.splitlines() if "Exchange" in line]
    assert exchanges and all("body" not in line for line in exchanges)


@pytest.mark.parametrize("job", [jobs.statistics_table, jobs.genre_dim, jobs.anime_statistics_bridge,
                                 jobs.most_listed_per_season])
def test_no_single_partition_window_over_titles(spark, base, job):
    df = job(spark, base)
    df.collect()
    lines = [line.strip(" :+-") for line in plan(df).splitlines()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = next(x for x in lines[i + 1:] if x and not x.startswith("AQEShuffleRead"))
            assert "HashAggregate(keys=[_bucket" in child, child
