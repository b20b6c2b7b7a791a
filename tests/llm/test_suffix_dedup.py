"""Repeated byte strings against a search of all of them."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from mediaseam.llm import suffix_dedup
from tests.llm.rows import docs, empty, sentence


def edited_copies() -> list[str]:
    rng = random.Random(1)
    words, copies = sentence(rng, 500).split(), []
    for k in range(40):
        copy = list(words)
        for at in rng.sample(range(500), 3):
            copy[at] = f"new{k}é{at}"
        copies.append(" ".join(copy))
    return copies


@pytest.mark.parametrize("given, options", [
    (None, {}), (None, {"window": 40, "seed": 6, "band": 9}), (edited_copies(), {}),
    (["ab" * 3000, "x" * 5000, "x" * 401, "x" * 400, "y" * 400, "y" * 399], {}),
], ids=["odd rows", "short windows", "edited copies", "periodic"])
def test_repeated_bytes(spark, given, options):
    window = options.get("window", suffix_dedup.WINDOW)
    got = suffix_dedup.remove_repeated_bytes(docs(spark, given), **options).collect()
    places = collections.defaultdict(set)
    for r in got:
        data = (r.text or "").encode()
        for p in range(len(data) - window + 1):
            places[data[p:p + window]].add((r.doc_id, r.text, p))
    for r in got:
        data = (r.text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - window + 1):
            gone[p:p + window] |= len(places[data[p:p + window]]) > 1
        assert (r.repeated.n_bytes, r.repeated.n_removed) == (len(data), gone.sum())
        assert len(r.repeated.spans) == np.sum(np.diff(np.append(0, gone.astype(int))) == 1)
        assert bytes(r.repeated.kept) == bytes(np.frombuffer(data, np.uint8)[~gone])
    assert sum(r.repeated.n_removed for r in got) > 400


def test_long_texts_come_in_parts(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 500)
    data, text_at = np.arange(5000) % 251, np.array([0, 10, 10, 4000, 4300, 5000])
    whole = set()
    for low, start, part, part_at in suffix_dedup.byte_parts(data, text_at, 399):
        assert len(part) <= 1000 and np.array_equal(part, data[start:start + len(part)])
        for k, (a, b) in enumerate(zip(part_at, part_at[1:])):
            whole |= {(low + k, start + p) for p in range(a, b - 399)}
    assert whole == {(k, p) for k, (a, b) in enumerate(zip(text_at, text_at[1:])) for p in range(a, b - 399)}


def test_no_rows(spark):
    assert suffix_dedup.remove_repeated_bytes(empty(spark)).count() == 0
