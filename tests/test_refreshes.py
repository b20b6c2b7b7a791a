"""Comparing and updating refreshes: DuckDB results and laws."""

from __future__ import annotations

import pytest

from mediaseam.plans import duckdb_sql as Q
from mediaseam.plans import refreshes as R
from mediaseam.plans.catalog import current_version
from mediaseam.sources import tables as S
from tests.compare import assert_same, duck_rows, spark_rows


@pytest.mark.parametrize("job, sql", [(R.chart_movement, Q.CHART_MOVEMENT), (R.author_credits, Q.AUTHOR_CREDITS),
                                      (R.title_history, Q.TITLE_HISTORY), (R.season_listing_as_of, Q.SEASON_LISTING_AS_OF)])
def test_matches_duckdb(spark, base, duck, job, sql):
    assert_same(spark_rows(job(spark, base)), duck_rows(duck, sql))


def test_swapped_versions_swap_added_and_removed(spark, base, duck):
    there = {(r.table_name, r.key_id, r.key_text): r for r in R.catalog_version_diff(spark, base).collect()}
    back = {(r.table_name, r.key_id, r.key_text): r for r in R.catalog_version_diff(spark, base, S.STORE, R.EARLIER).collect()}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert there.keys() == back.keys()
    assert all(swap[r.change] == back[k].change and r.changed_columns == back[k].changed_columns for k, r in there.items())
    new = {i for i, in duck.execute("SELECT id FROM anime_docs EXCEPT SELECT id FROM anime_earlier").fetchall()}
    assert new == {k[1] for k, r in there.items() if k[0] == "anime" and r.change == "added"}


def test_refused_versions_leave_the_last_good_one(spark, base):
    current = None
    loads = {}
    for r in R.strict_catalog_load(spark, base).collect():
        loads.setdefault(r["load"], []).append(r)
    for load in (1, 2):
        rows = {r.table_name: r for r in loads[load]}
        good = all(r.key_problems == 0 for r in rows.values())
        current = {n: r.new_rows for n, r in rows.items()} if good else current
        assert len(rows) == 10 and all(r.published == good for r in rows.values())
        assert all(r.current_rows == (current and current[n]) for n, r in rows.items())


def test_second_update_replaces_nothing(spark, base, tmp_dir):
    first = R.stored_document_update(spark, base, tmp_dir).collect()
    assert all(r.old_updated_at is None or r.new_updated_at > r.old_updated_at for r in first)
    S.fetch_log(spark, base).write.parquet(S.table_path(tmp_dir, "fetch_log"))
    assert R.stored_document_update(spark, tmp_dir).count() == 0
    for kind in ("anime", "manga"):
        written = S.store(spark, tmp_dir, kind)
        assert written.schema.names == S.store(spark, base, kind).schema.names
        assert written.count() == S.store(spark, base, kind).select("id").distinct().count()


def test_collection_cycle_takes_documents_in_order_and_repeats(spark, base, duck, tmp_dir):
    first = R.collection_refresh(spark, base, tmp_dir)
    rows = spark_rows(first)
    want = {}
    for kind in ("anime", "manga"):
        want |= {(kind, i): "recovered" for i, in duck.execute(f"SELECT id FROM {kind}_recovered").fetchall()}
    want |= {(r[0], r[1]): "response" for r in duck_rows(duck, Q.SCRAPE_ROUND) if r[2] == "document"}
    for kind in ("anime", "manga"):
        want |= {(kind, i): "store" for i, in duck.execute(f"SELECT id FROM {kind}_docs").fetchall()}
    assert {(r[0], r[1]): r[2] for r in rows} == want and len(rows) == len(want)
    assert_same(spark_rows(R.collection_refresh(spark, base, tmp_dir)), rows)


def test_updated_counts_equal_a_recount(spark, base, duck, tmp_dir):
    rows = R.report_counts_update(spark, base, tmp_dir).collect()
    assert_same([(r.report, r.entry, r.old_count, r.new_count) for r in rows], duck_rows(duck, Q.REPORT_COUNTS))
    assert all(r.new_count == r.old_count + r.gained - r.lost for r in rows) and any(r.gained for r in rows)
    current = current_version(spark, tmp_dir)
    assert sorted(R.report_counts_update(spark, base, tmp_dir).collect()) == sorted(rows)
    assert current_version(spark, tmp_dir) == current          # a rerun leaves the stored counts alone
    back = {(r.report, r.entry): r for r in R.report_counts_update(spark, base, tmp_dir, S.STORE, R.EARLIER).collect()}
    assert len(back) == len(rows)
    assert all((back[r.report, r.entry].gained, back[r.report, r.entry].lost) == (r.lost, r.gained) for r in rows)
