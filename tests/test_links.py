"""Anime and manga of one name: against DuckDB, and crowded names against single pairs."""

from __future__ import annotations

import json

import pytest

from mediaseam.operators.links import name_links
from mediaseam.plans import duckdb_sql as Q
from mediaseam.plans import refreshes as R
from tests.compare import assert_same, duck_rows, spark_rows

NAMED = "id bigint, title string, alternative_titles struct<synonyms: array<string>, en: string, ja: string>"


def test_links_and_filled_tables(spark, base, duck, tmp_dir):
    links = R.anime_manga_links(spark, base, f"{tmp_dir}/links")
    assert_same(spark_rows(links), duck_rows(duck, Q.ANIME_MANGA_LINKS))
    linked = {(r.anime_id, r.manga_id) for r in links.collect() if r.manga_id is not None}
    anime, manga = [spark.read.parquet(f"{tmp_dir}/links/{kind}") for kind in ("anime", "manga")]
    assert linked == {(r.id, m) for r in anime.collect() for m in json.loads(r.related_manga or "[]")}
    assert linked == {(a, r.id) for r in manga.collect() for a in json.loads(r.related_anime or "[]")}
    assert anime.count() == duck.execute("SELECT count(DISTINCT id) FROM anime_docs").fetchone()[0]


@pytest.mark.parametrize("pairs", [0, 3, 40, 10_000])
def test_crowded_names_change_nothing(spark, pairs):
    # Made-up titles: few names in many combinations, so that they meet in several names.
    title = lambda i, step: (i, f" Name{i % 3}", ([f"name{i * step % 7}", None, ""], f"NAME{i * step % 11} ", f"own {i}"))
    anime, manga = [title(i, 5) for i in range(40)], [title(i, 3) for i in range(0, 90, 2)] + [(99, None, None)]
    names = lambda row: {n.strip().lower() for n in [row[1], *(row[2][0] + [row[2][1], row[2][2]] if row[2] else [])] if n and n.strip()}
    expected = set()
    for a in anime:
        shared = {m[0]: len(names(a) & names(m)) for m in manga}
        best = max(shared.values())
        ids = [i for i, n in shared.items() if n == best]
        if best:
            expected.add((a[0], ids[0] if len(ids) == 1 else None, best, len(ids)))
    found = name_links(spark.createDataFrame(anime, NAMED), spark.createDataFrame(manga, NAMED), pairs)
    assert {tuple(r) for r in found.collect()} == expected
    assert any(e[1] is not None for e in expected)
