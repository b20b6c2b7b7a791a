"""Invariants of the collector and catalog jobs over the test tables."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from mediaseam.plans import collector as M
from mediaseam.plans import jobs
from mediaseam.plans.catalog import TABLE_NAMES, current_version
from mediaseam.schemas import document_schema
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sf():
    return data_dir("sf0.01")


def test_frontier_and_known_ids_partition_the_range(spark, sf):
    out = M.scrape_frontier(spark, sf, start=1, limit=900)
    for kind in ("anime", "manga"):
        frontier = {r["id"] for r in out.where(F.col("kind") == kind).collect()}
        store = {r["id"] for r in spark.read.parquet(f"{sf}/{kind}_docs.parquet").collect()}
        nf = {r["id"] for r in spark.read.parquet(f"{sf}/notfound_ids.parquet").where(F.col("kind") == kind).collect()}
        known = (store | nf) & set(range(1, 901))
        assert not frontier & known
        assert frontier | known == set(range(1, 901))
    with pytest.raises(ValueError):
        M.scrape_frontier(spark, sf, start=903, limit=901)
    assert M.scrape_frontier(spark, sf, start=902, limit=901).count() == 0
    assert M.retry_frontier(spark, sf, limit=0).count() == 0


def test_gap_runs_count_the_retry_frontier(spark, sf):
    runs = M.id_gap_ranges(spark, sf).groupBy("kind").agg(F.sum("n_ids").alias("n"))
    limits = {r["kind"]: r["m"] for r in M.id_gap_ranges(spark, sf).groupBy("kind").agg(F.max("last_id").alias("m")).collect()}
    got = {r["kind"]: r["n"] for r in runs.collect()}
    for kind, n in got.items():
        frontier = M.retry_frontier(spark, sf, limit=limits[kind]).where(F.col("kind") == kind).count()
        assert n == frontier


def test_merge_is_idempotent(spark, sf, tmp_dir):
    first = os.path.join(tmp_dir, "merge1")
    report = M.clean_merge(spark, sf, out=first)
    union_ids = set()
    for name in ("anime_docs", "anime_recovered"):
        union_ids |= {r["id"] for r in spark.read.parquet(f"{sf}/{name}.parquet").select("id").collect()}
    assert {r["id"] for r in report.where(F.col("kind") == "anime").collect()} == union_ids
    assert spark.read.parquet(f"{first}/anime_recovered.parquet").count() == 0
    for name in ("fetch_log", "season_pages", "notfound_ids"):
        shutil.copytree(f"{sf}/{name}.parquet", f"{first}/{name}.parquet") if os.path.isdir(
            f"{sf}/{name}.parquet") else shutil.copy(f"{sf}/{name}.parquet", f"{first}/{name}.parquet")
    second = os.path.join(tmp_dir, "merge2")
    M.clean_merge(spark, first, out=second)
    for kind in ("anime", "manga"):
        a = spark.read.parquet(f"{first}/{kind}_docs.parquet")
        b = spark.read.parquet(f"{second}/{kind}_docs.parquet")
        assert_same(spark_rows(b), spark_rows(a), label=kind)


def test_scrape_round_rerun_appends_nothing(spark, sf, tmp_dir):
    work = os.path.join(tmp_dir, "state")
    first = M.scrape_round(spark, sf, work=work)
    n_docs = first.where(F.col("outcome") == "document").count()
    assert n_docs > 0
    appended = spark.read.parquet(f"{work}/anime_docs").count() + spark.read.parquet(f"{work}/manga_docs").count()
    assert appended == n_docs
    again = M.scrape_round(spark, sf, work=work)
    assert again.count() == 0


def test_validate_round_leaves_main_stores(spark, sf, tmp_dir):
    work = os.path.join(tmp_dir, "state")
    out = M.validate_round(spark, sf, work=work)
    assert out.count() > 0
    assert not os.path.exists(f"{work}/anime_docs") and not os.path.exists(f"{work}/manga_docs")
    assert M.validate_round(spark, sf, work=work).count() == 0


def test_export_round_trip(spark, sf, tmp_dir):
    out = os.path.join(tmp_dir, "export")
    listed = M.export_documents(spark, sf, out=out)
    for kind in ("anime", "manga"):
        back = spark.read.schema(document_schema(kind)).json(f"{out}/{kind}")
        src = spark.read.parquet(f"{sf}/{kind}_docs.parquet")
        assert_same(spark_rows(back), spark_rows(src.select(*back.columns)), label=kind)
        raw = "".join(open(os.path.join(f"{out}/{kind}", f), encoding="utf-8").read()
                      for f in os.listdir(f"{out}/{kind}") if f.endswith(".json"))
        assert "\\u30" not in raw and any(ord(ch) > 127 for ch in raw)
    assert listed.count() == sum(spark.read.parquet(f"{sf}/{k}_docs.parquet").count() for k in ("anime", "manga"))


def test_catalog_build_is_repeatable_and_atomic(spark, sf, tmp_dir):
    target = os.path.join(tmp_dir, "catalog")
    counts1 = {r["table_name"]: r["row_count"] for r in M.catalog_build(spark, sf, target).collect()}
    v1 = M.current_catalog(spark, target)
    counts2 = {r["table_name"]: r["row_count"] for r in M.catalog_build(spark, sf, target).collect()}
    v2 = M.current_catalog(spark, target)
    assert counts1 == counts2 and set(counts1) == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        assert_same(spark_rows(getattr(v2, name)), spark_rows(getattr(v1, name)), label=name)
    broken = os.path.join(tmp_dir, "broken")
    os.makedirs(broken)
    shutil.copy(f"{sf}/anime_docs.parquet", f"{broken}/anime_docs.parquet")
    with pytest.raises(FileNotFoundError):
        M.catalog_build(spark, broken, target)
    # A store file that is not Parquet at all (made up for the test).
    with open(f"{broken}/manga_docs.parquet", "wb") as fh:
        fh.write(b"not a parquet file")
    with pytest.raises(Exception):
        M.catalog_build(spark, broken, target)
    assert_same(spark_rows(M.current_catalog(spark, target).anime), spark_rows(v2.anime), label="kept")


def test_cascade_delete_keeps_statistics(spark, sf, tmp_dir):
    victims = spark.read.parquet(f"{sf}/anime_docs.parquet").select("id").distinct().limit(5)
    ids = {r["id"] for r in victims.collect()}
    out = M.cascade_delete(spark, sf, "anime", spark.createDataFrame([(i,) for i in ids] + [(10**9,)], "id bigint"),
                           out=os.path.join(tmp_dir, "cascade"))
    rows = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in out.collect()}
    assert rows["anime"][0] - rows["anime"][1] == len(ids)
    for same in ("manga", "genre", "studio", "statistics", "manga_genre", "manga_statistics"):
        assert rows[same][0] == rows[same][1]
    assert rows["anime_statistics"][0] - rows["anime_statistics"][1] == len(ids)


def test_rated_reports_agree(spark, base):
    for kind in ("anime", "manga"):
        a = spark_rows(getattr(jobs, f"highest_rated_{kind}")(spark, base))
        b = spark_rows(getattr(jobs, f"top_mean_{kind}")(spark, base))
        assert a == b


def test_top_studio_scores_in_range(spark, base):
    scores = [r["normalized_weighted_score"] for r in jobs.top_studios(spark, base, k=10**6).collect()]
    assert scores and all(1.0 <= s <= 10.0 for s in scores)
    assert max(scores) == 10.0 and min(scores) == 1.0


def test_report_pack_stores_each_report(spark, sf, tmp_dir):
    from mediaseam.plans.reports import REPORTS
    target = os.path.join(tmp_dir, "pack")
    counts = {r["report_name"]: r["row_count"] for r in M.report_pack(spark, sf, target).collect()}
    assert set(counts) == set(REPORTS)
    version = current_version(spark, target)
    cat = M.current_catalog(spark, target)
    for name, report in REPORTS.items():
        stored = spark.read.parquet(f"{version}/reports/{name}")
        assert stored.count() == counts[name]
        assert_same(spark_rows(stored), spark_rows(report(cat)), label=name)
        direct = getattr(jobs, name)(spark, sf)
        assert_same(spark_rows(stored), spark_rows(direct), label=name)


def test_strict_refresh_keeps_the_current_catalog(spark, tmp_dir):
    from tests.fixtures import docs
    base, target = os.path.join(tmp_dir, "stores"), os.path.join(tmp_dir, "strict")
    studio = lambda name: [{"id": 7, "name": name}]
    store = lambda *rows: docs(spark, "anime", list(rows)).write.mode("overwrite").parquet(f"{base}/anime_docs.parquet")
    docs(spark, "manga", []).write.parquet(f"{base}/manga_docs.parquet")
    store({"id": 1, "studios": studio("One")})
    M.catalog_build(spark, base, target, strict=True)
    before = current_version(spark, target)
    store({"id": 1, "studios": studio("One")}, {"id": 2, "studios": studio("Other")})
    with pytest.raises(M.KeyConflicts):
        M.catalog_build(spark, base, target, strict=True)
    assert current_version(spark, target) == before
    M.catalog_build(spark, base, target)
    assert current_version(spark, target) != before


def test_new_genre_moves_no_other_row(spark):
    from mediaseam.operators import quality as Qy
    from mediaseam.plans.catalog import CatalogDocs, build_catalog
    from tests.fixtures import docs
    old = {"id": 5, "genres": [{"id": 2, "name": "Mystery"}]}
    new = {"id": 3, "genres": [{"id": 1, "name": "Action"}]}
    tables = [build_catalog(CatalogDocs(docs(spark, "anime", rows), docs(spark, "manga", []))).tables()
              for rows in ([old], [old, new])]
    for r in Qy.catalog_diff(*tables).collect():
        assert r["changed"] == r["removed"] == 0
        assert r["added"] == int(r["table_name"] in ("anime", "genre", "statistics", "anime_genre", "anime_statistics"))


def test_merge_catalog_diff(spark, sf):
    from mediaseam.operators import quality as Qy
    from mediaseam.operators import reconcile as C
    from mediaseam.plans.catalog import CatalogDocs, build_catalog
    rows = {r["table_name"]: r for r in M.merge_catalog_diff(spark, sf).collect()}
    assert set(rows) == set(TABLE_NAMES)
    store = spark.read.parquet(f"{sf}/anime_docs.parquet")
    rec = spark.read.parquet(f"{sf}/anime_recovered.parquet")
    only_recovered = rec.select("id").distinct().join(store.select("id"), "id", "left_anti").count()
    assert rows["anime"]["added"] == only_recovered and rows["anime"]["removed"] == 0
    assert all(r["changed"] == r["removed"] == 0 for r in rows.values())
    assert rows["anime"]["unchanged"] == store.select("id").distinct().count()
    same = CatalogDocs.from_stores(store, spark.read.parquet(f"{sf}/manga_docs.parquet"))
    tables = build_catalog(same).tables()
    for r in Qy.catalog_diff(tables, tables).collect():
        assert r["added"] == r["removed"] == r["changed"] == 0
    merged = C.merge_first_copies(store, rec).drop("origin")
    got = {r["id"] for r in merged.collect()}
    want = {r["id"] for r in store.select("id").union(rec.select("id")).collect()}
    assert got == want


def test_scrape_round_appends_chosen_documents(spark, sf, tmp_dir):
    from mediaseam.schemas import body_schema
    work = os.path.join(tmp_dir, "state")
    outcomes = M.scrape_round(spark, sf, work=work).where(F.col("outcome") == "document")
    for kind in ("anime", "manga"):
        chosen = outcomes.where(F.col("kind") == kind)
        appended = spark.read.parquet(f"{work}/{kind}_docs")
        assert sorted(r["id"] for r in appended.collect()) == sorted(r["id"] for r in chosen.collect())
        start = spark.read.parquet(f"{sf}/{kind}_docs.parquet").agg(F.max("file_pos")).first()[0] + 1
        positions = sorted(r["file_pos"] for r in appended.collect())
        assert positions == list(range(start, start + len(positions)))
        by_seq = {r["id"]: r["seq"] for r in chosen.collect()}
        log = spark.read.parquet(f"{sf}/fetch_log.parquet").dropDuplicates(["seq"])
        bodies = {r["seq"]: r["doc"] for r in log.where(F.col("seq").isin(list(by_seq.values())))
                  .select("seq", F.from_json("body", body_schema(kind)).alias("doc")).collect()}
        for row in appended.collect():
            doc = bodies[by_seq[row["id"]]]
            assert row["title"] == doc["title"] and row["genres"] == doc["genres"]


def test_utc_calendar_parts_ignore_session_zone(spark, sf):
    from mediaseam.plans import streams
    before = spark_rows(M.fetch_outcome_by_day(spark, sf))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = spark_rows(M.fetch_outcome_by_day(spark, sf))
        windows = streams.stream_fetch_status_windows(spark, sf).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert_same(other, before, label="days")
    assert all(r["window_start"].minute == 0 and r["window_start"].second == 0 for r in windows)
