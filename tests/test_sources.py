"""Reading and writing document stores as JSON."""

from __future__ import annotations

import json
import os

import pytest

from mediaseam.sources.jdbc import jdbc_ready
from mediaseam.sources.json_store import read_documents, read_id_list, write_documents
from tests.fixtures import five_titles


def test_json_array_and_lines_round_trip(spark, tmp_dir):
    src = five_titles(spark)
    lines = os.path.join(tmp_dir, "lines")
    write_documents(src, lines)
    back = read_documents(spark, lines, "anime")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))
    array_file = os.path.join(tmp_dir, "db_anime.json")
    docs = [json.loads(line) for f in sorted(os.listdir(lines)) if f.endswith(".json")
            for line in open(os.path.join(lines, f), encoding="utf-8")]
    with open(array_file, "w", encoding="utf-8") as fh:
        json.dump(docs, fh, ensure_ascii=False)
    arr = read_documents(spark, array_file, "anime", json_array=True)
    assert sorted(r["id"] for r in arr.collect()) == [1, 2, 3, 4, 5]


def test_missing_store_is_empty_and_malformed_fails(spark, tmp_dir):
    assert read_documents(spark, os.path.join(tmp_dir, "nope.json"), "manga").count() == 0
    bad = os.path.join(tmp_dir, "bad.json")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write('[{"id": 1, "title": "ok"}, {"id": 2, "title": ')
    with pytest.raises(Exception):
        read_documents(spark, bad, "anime", json_array=True).collect()


def test_id_list(spark, tmp_dir):
    path = os.path.join(tmp_dir, "404_anime.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("[4, 7, 7]")
    assert sorted(r["id"] for r in read_id_list(spark, path).collect()) == [4, 7, 7]
    assert read_id_list(spark, os.path.join(tmp_dir, "missing.json")).count() == 0


def test_nested_columns_become_json_text(spark):
    from mediaseam.plans.catalog import CatalogDocs, build_catalog
    from tests.fixtures import docs
    cat = build_catalog(CatalogDocs(five_titles(spark), docs(spark, "manga", [])))
    ready = jdbc_ready(cat.anime)
    kinds = {f.name: f.dataType.simpleString() for f in ready.schema.fields}
    assert kinds["title"] == "string" and kinds["alternative_titles"] == "string"
    first = ready.where("id = 1").first()
    assert json.loads(first["title"]) == {"original": "Alpha", "en": "Alpha", "jp": "あ"}
