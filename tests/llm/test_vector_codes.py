"""Codes and codebooks against plain k-means with whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from mediaseam.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, row string"


def plain(rows: list[tuple[int, list[int]]], parts: int, entries: int, rounds: int):
    rows = sorted(rows)
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for r in range(rounds + 1):
        codes = [[min(range(len(books[p])), key=lambda k: (apart(c[p], books[p][k]), k)) for p in range(parts)] for c in cut]
        if r < rounds:
            for p in range(parts):
                for k in range(len(books[p])):
                    if mine := [c[p] for c, code in zip(cut, codes) if code[p] == k]:
                        books[p][k] = [sum(x) // len(mine) for x in zip(*mine)]
    return [(i, bytes(code), sum(apart(c[p], books[p][code[p]]) for p in range(parts)))
            for (i, _), c, code in zip(rows, cut, codes)], books


@pytest.mark.parametrize("n, grid, entries", [(400, 0.02, 16), (300, 1.0, 16), (5, 0.1, 16), (200, 0.3, 3)],
                         ids=["smooth", "many ties", "fewer rows than entries", "few entries"])
def test_codes_and_codebooks(spark, n, grid, entries):
    rng = random.Random(n)
    given = [(i * 3, [round(rng.gauss(0, 1) / grid) * grid for _ in range(16)], i % 3 or None, "kept") for i in range(n)]
    given += [(10_000 + i, given[0][1], 1, "copy") for i in range(n // 3)]
    odd = [(-9, None, 1, ""), (-8, [None] * 16, 1, ""), (-7, [math.nan] * 16, 1, ""), (-6, [math.inf] + [0.0] * 15, 1, ""), (-5, [], 1, "")]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(given + odd, SCHEMA), n_entries=entries)
    want, want_books = plain([(i, [math.floor(4096 * float(np.float32(x))) for x in v]) for i, v, _, _ in given], 8, entries, 6)
    assert coded.columns == ["vec_id", "label", "row", "compressed"]
    assert sorted((r.vec_id, bytes(r.compressed.code), r.compressed.error) for r in coded.collect()) == want
    assert books.tolist() == want_books


def test_no_vectors(spark):
    coded, _ = vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0
