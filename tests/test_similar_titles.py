"""Titles with the most similar genre sets, against a comparison of all pairs."""

from __future__ import annotations

import random
import time

import pytest

from mediaseam.operators.analytics import similar_titles_by_genre

SCHEMA = "id bigint, genres array<struct<id: bigint, name: string>>"


def anime(spark, sets):
    return spark.createDataFrame([(i, [(0, name) for name in names]) for i, names in sets.items()], SCHEMA)


@pytest.mark.parametrize("max_genres", [0, 3, 12])
def test_equals_all_pairs(spark, max_genres):
    rng = random.Random(4)
    sets = {i: rng.choices("abcdefghij", k=rng.choice([0, 1, 2, 3, 3, 4, 7])) + [None] for i in range(1, 151)}
    want = set()
    for i, a in sets.items():
        a = set(a) - {None}
        near = []
        for j, b in sets.items():
            b = set(b) - {None}
            if i != j and a & b:
                near.append((-len(a & b) / len(a | b), j))
        want |= {(i, n, j, -score) for n, (score, j) in enumerate(sorted(near)[:4], 1)}
    got = similar_titles_by_genre(anime(spark, sets), k=4, max_genres=max_genres).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert similar_titles_by_genre(anime(spark, sets), k=0).count() == 0


def test_many_sets_that_share_a_genre(spark):
    titles = anime(spark, {i: ["Action", f"a{i}", f"b{i}"] for i in range(1, 30_001)})
    start = time.perf_counter()
    got = similar_titles_by_genre(titles).where("anime_id in (2, 30000)").collect()
    assert time.perf_counter() - start < 60                 # 900 million pairs of sets would take many minutes
    assert {(r.anime_id, r.position, r.other_id, r.jaccard) for r in got} == {
        (i, n, j, 0.2) for i, others in ((2, (1, 3, 4, 5, 6)), (30000, (1, 2, 3, 4, 5))) for n, j in enumerate(others, 1)}
