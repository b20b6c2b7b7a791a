"""Every stage of the corpus pipeline on odd rows, clashing column names and an empty table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import docs, empty

CLASHING = ["near", "mix", "toxicity", "personal", "_class", "_copy", "_row", "_others"]


def with_clashes(rows):
    for k, name in enumerate(CLASHING[:-1]):
        rows = rows.withColumn(name, F.concat(F.lit(f"{k} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))))
    return rows


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_keeps_columns_of_odd_rows(spark, name, stage):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    given = with_clashes(docs(spark))
    result = stage(spark, given, base)
    assert result.columns == given.columns
    rows, before = result.collect(), given.collect()
    own = lambda r: [r[c] for c in given.columns if c not in ("text", "n_chars")]
    assert rows and all(own(r) in [own(b) for b in before] for r in rows)
    assert all(r.near == f"0 {'none' if r.doc_id is None else r.doc_id}" for r in rows)
    if name == "near_duplicates":
        assert len(rows) < len(before)
    if name == "personal_data":
        assert len(rows) == len(before)
    none = stage(spark, with_clashes(empty(spark)), base)
    assert none.columns == given.columns and none.count() == 0


def test_packing_takes_what_the_stages_leave(spark):
    stage = corpus_pipeline.STAGES[-1][1]
    given = with_clashes(docs(spark))
    packed = stage(spark, given, "")
    assert packed.select("doc_id").distinct().count() == given.select("doc_id").distinct().count()
    assert stage(spark, with_clashes(empty(spark)), "").count() == 0
