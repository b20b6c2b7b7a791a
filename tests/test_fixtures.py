"""Hand-written rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mediaseam.operators import normalize as N
from mediaseam.operators import quality as Qy
from mediaseam.operators import reconcile as C
from mediaseam.plans import reports as R
from mediaseam.plans.catalog import CatalogDocs, build_catalog
from tests.fixtures import docs, five_titles


@pytest.fixture()
def cat(spark):
    anime = five_titles(spark)
    c = build_catalog(CatalogDocs(anime, docs(spark, "manga", [])))
    # A studio with no titles, added to the dimension directly.
    c.studio = c.studio.union(spark.createDataFrame([(50, "Studio 50")], "id bigint, name string"))
    return c


def ids(df, col):
    return [r[col] for r in df.collect()]


def test_genre_dimension_and_counts(cat):
    assert [(r["id"], r["name"]) for r in cat.genre.orderBy("id").collect()] == [
        (1, "Action"), (2, "Comedy"), (3, "Drama")]
    assert [(r["genre_name"], r["anime_count"]) for r in R.titles_per_genre(cat, "anime").collect()] == [
        ("Action", 2), ("Drama", 2), ("Comedy", 1)]


def test_studio_counts_keep_empty_studios(cat):
    got = {r["studio_id"]: r["anime_count"] for r in R.anime_per_studio(cat).collect()}
    assert got == {10: 2, 20: 1, 30: 1, 40: 1, 50: 0}


def test_null_order_and_ties(cat):
    assert ids(R.most_listed(cat, "anime"), "anime_id") == [2, 1, 3, 5, 4]
    assert ids(R.highest_rated(cat, "anime"), "anime_id") == [3, 1, 5, 2]
    assert ids(R.top_mean(cat, "anime"), "anime_id") == [3, 1, 5, 2]
    assert ids(R.most_completed_anime(cat), "anime_id") == [3, 1, 5, 4, 2]


def test_running_time_keeps_negative_spans(cat):
    got = {r["anime_id"]: round(r["duration_years"], 6) for r in R.longest_running(cat, "anime").collect()}
    assert got == {1: 4.0, 2: 0.495551, 5: -0.084873}


def test_longest_title_variants(spark, cat):
    got = [(r["anime_id"], r["title_version"], r["max_length"]) for r in R.longest_title(cat, "anime").collect()]
    assert got == [(3, "en", 11), (5, "en", 6), (1, "original", 5), (4, "jp", 5), (2, "original", 2)]
    with_none = build_catalog(CatalogDocs(five_titles(spark), docs(spark, "manga", [])), missing="None")
    last = R.longest_title(with_none, "anime").collect()[-1]
    assert (last["anime_id"], last["title_version"], last["max_length"]) == (2, "en", 4)


def test_top_studios_scaling(spark, cat):
    got = {r["studio_id"]: r["normalized_weighted_score"] for r in R.top_studios(cat).collect()}
    assert got == {10: 10.0, 30: 4.375, 20: 1.0}
    one = five_titles(spark).where("id = 3")
    single = build_catalog(CatalogDocs(one, docs(spark, "manga", [])))
    assert [r["normalized_weighted_score"] for r in R.top_studios(single).collect()] == [1.0]


def test_genre_share_and_seasons(spark, cat):
    share = R.genre_share(cat, "anime", ("Action", "Drama"), "pct").first()["pct"]
    assert str(share) == "60.00"
    assert [(r["season"], r["anime_count"]) for r in R.season_distribution(cat).collect()] == [
        ("winter", 2), ("fall", 1), ("spring", 1)]
    empty = build_catalog(CatalogDocs(docs(spark, "anime", []), docs(spark, "manga", [])))
    assert R.genre_share(empty, "anime").first()[0] is None
    assert R.most_listed(empty, "anime").count() == 0


def test_statistics_ids_anime_first(spark):
    anime = docs(spark, "anime", [dict(id=9), dict(id=3), dict(id=70000)])
    manga = docs(spark, "manga", [dict(id=1), dict(id=3)])
    stats = N.statistics_table(anime, manga)
    got = [(r["id"], r["endpoint"], r["title_id"]) for r in stats.orderBy("id").collect()]
    assert got == [(1, "anime", 3), (2, "anime", 9), (3, "anime", 70000), (4, "manga", 1), (5, "manga", 3)]


def test_status_counts_from_text(spark):
    anime = docs(spark, "anime", [dict(id=1, statistics={"status": {
        "watching": " 12", "completed": "n/a", "on_hold": "", "dropped": "99999999999", "plan_to_watch": "7"},
        "num_list_users": 1})])
    r = N.statistics_table(anime, docs(spark, "manga", [])).first()
    assert (r["watching"], r["completed"], r["on_hold"], r["dropped"], r["plan_to_watch"]) == (12, None, None, None, 7)


DATES = [
    ("2004-4-5", dt.date(2004, 4, 5), "day"),
    ("2004-02", dt.date(2004, 2, 1), "month"),
    ("2004", dt.date(2004, 1, 1), "year"),
    ("03/04/2004", dt.date(2004, 4, 3), "day"),
    ("04/13/2004", dt.date(2004, 4, 13), "day"),
    (" 2026-02-27", dt.date(2026, 2, 27), "day"),
    ("2004-13-05", None, "invalid"),
    ("2004-02-30", None, "invalid"),
    ("", None, "invalid"),
    ("13/13/2004", None, "invalid"),
]


def test_date_forms(spark):
    rows = [dict(id=i, start_date=raw) for i, (raw, _, _) in enumerate(DATES)]
    got = {r["id"]: (r["value"], r["precision"]) for r in N.normalize_dates(docs(spark, "anime", rows), "anime").collect()
           if r["field"] == "start_date"}
    assert got == {i: (v, p) for i, (_, v, p) in enumerate(DATES)}


def _stores(spark):
    store = docs(spark, "anime", [dict(id=5), dict(id=1), dict(id=2, title="first"), dict(id=2, title="second")])
    rec = docs(spark, "anime", [dict(id=2, title="recovered"), dict(id=3)])
    nf = spark.createDataFrame([(4, "anime"), (7, "anime")], "id bigint, kind string")
    return store, rec, nf


def test_reconciliation_fixture(spark):
    store, rec, nf = _stores(spark)
    assert C.resume_cursor({"anime": store}).first()["next_id"] == 6
    assert C.resume_cursor({"anime": docs(spark, "anime", [])}).first()["next_id"] == 1

    def frontier(**kw):
        return sorted(r["id"] for r in C.scrape_frontier(spark, {"anime": store}, nf, limit={"anime": 8}, **kw).collect())

    assert frontier() == [6, 8]
    assert frontier(start={"anime": 1}) == [3, 6, 8]
    assert frontier(start={"anime": 9}) == []
    with pytest.raises(ValueError):
        frontier(start={"anime": 10})
    retry = C.retry_frontier(spark, {"anime": store}, {"anime": rec}, nf, {"anime": 8})
    assert sorted(r["id"] for r in retry.collect()) == [6, 8]
    merged = {r["id"]: (r["origin"], r["title"]) for r in C.merge_first_copies(store, rec).collect()}
    assert merged == {1: ("store", None), 2: ("store", "first"), 3: ("recovered", None), 5: ("store", None)}


def test_gap_ranges_fixture(spark):
    store, rec, nf = _stores(spark)
    runs = C.id_gap_ranges(spark, {"anime": store}, {"anime": rec}, nf, bucket_width=2)
    assert sorted((r["first_id"], r["last_id"], r["n_ids"]) for r in runs.collect()) == [(6, 6, 1)]
    runs = C.id_gap_ranges(spark, {"anime": store}, {"anime": rec}, nf, limit={"anime": 12}, bucket_width=2)
    assert sorted((r["first_id"], r["last_id"]) for r in runs.collect()) == [(6, 6), (8, 12)]


def test_bad_data(spark):
    anime = docs(spark, "anime", [
        dict(id=1, nsfw="purple", genres=_genres_repeat(), studios=[{"id": 10, "name": "A"}],
             start_season={"year": 2001, "season": "autumn"}),
        dict(id=2, studios=[{"id": 10, "name": "B"}]),
        dict(id=3),
    ])
    cat = build_catalog(CatalogDocs(anime, docs(spark, "manga", [])))
    assert cat.anime_genre.count() == 1
    problems = {(r["table_name"], r["key_value"], r["problem"]) for r in Qy.key_violations(cat.tables()).collect()}
    assert ("studio", 10, "duplicate") in problems
    tables = cat.tables()
    tables["anime_studio"] = tables["anime_studio"].union(spark.createDataFrame([(99, 10)], "anime_id bigint, studio_id bigint"))
    problems = {(r["table_name"], r["key_value"], r["problem"]) for r in Qy.key_violations(tables).collect()}
    assert ("anime_studio", 99, "orphan") in problems
    bad = {(r["column_name"], r["value"]) for r in Qy.domain_violations(cat.anime, cat.manga, anime,
                                                                           docs(spark, "manga", [])).collect()}
    assert bad == {("nsfw", "purple"), ("season", "autumn")}
    only_id = cat.anime.where(F.col("id") == 3).first()
    assert only_id["title"] == (None, None, None) and only_id["start_date"] is None


def _genres_repeat():
    return [{"id": 1, "name": "Action"}, {"id": 1, "name": "Action"}, {"id": 2, "name": None}]
