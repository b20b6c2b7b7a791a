"""Words one edit apart against a comparison of all pairs."""

from __future__ import annotations

import collections
import random
import re
import zlib

import pytest

from mediaseam.llm import spelling_variants as variants
from tests.llm.rows import docs, empty


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_edit(w, v))
        if near and -near[0][0] >= 10 * n:
            forms[w] = near[0][1]
        rows[w] = (n, len(near), -near[0][0] if w in forms else None)
    for w in rows:
        root = w
        while root in forms:
            root = forms[root]
        rows[w] = (w, forms.get(w), root, *rows[w])
    return set(rows.values())


@pytest.mark.parametrize("options", [{}, {"parts": 1, "tile": 40}, {"parts": 2, "tile": 3}], ids=["usual", "all pairs in tiles", "small tiles"])
def test_near_words_and_roots(spark, options):
    rng = random.Random(5)
    counts = {"a" * 900: 3, "a" * 899: 40, "a" * 450 + "b" + "a" * 449: 1, "x": 5, "y": 70, "xy": 5, "文字化け": 9, "文字化": 100}
    for _ in range(25):
        word, n = "".join(rng.choices("abcé", k=rng.randint(1, 9))), 10 ** rng.randint(1, 5)
        counts[word] = n
        while n > 5:                              # made-up misspellings, each rarer than the last
            k, n = rng.randrange(len(word) + 1), n // rng.choice([8, 10, 12])
            word = word[:k] + rng.choice(["", "a", "b"]) + word[k + rng.randint(0, 1):]
            counts.setdefault(word or "a", max(n, 1))
    got = variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"), **options).collect()
    assert len(got) == len(counts) and {tuple(r) for r in got} == expected(counts)


def test_words_of_documents(spark):
    given = docs(spark, ["Ärger ÄRGERLICH ärgerlich reported REPORTED x_reported", None, "", "reported " * 60, "abcdefg1abcdefgh"])
    counts = collections.Counter()
    for r in given.collect():
        for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
            h = zlib.crc32(f"{r.doc_id}:{w}".encode())
            counts[w if h % 3 else w[:h % len(w)] + w[h % len(w) + 1:]] += 1
    got = {r.word: r.n for r in variants.count_words(given, drop_every=3).collect()}
    assert got == {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2} and got


def test_no_words(spark):
    assert variants.spelling_variants(variants.count_words(empty(spark))).count() == 0
