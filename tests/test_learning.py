"""Held-out quality of the learned predictions."""

from __future__ import annotations

import math

import duckdb

from mediaseam.plans import jobs
from tests.conftest import data_dir


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_score_prediction_beats_mean_baseline(spark):
    # Checked at the scale whose held-out set (about 700 anime) is large enough
    # for the error ratio to be meaningful.
    base = data_dir("sf0.1")
    pred = {r["anime_id"]: r["predicted_mean"] for r in jobs.score_prediction(spark, base).collect()}
    rows = duckdb.sql(f"""SELECT id, mean FROM read_parquet('{base}/anime_docs.parquet')
                           QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_pos) = 1""").fetchall()
    train = [m for i, m in rows if m is not None and i % 5 != 0]
    test = [(i, m) for i, m in rows if m is not None and i % 5 == 0]
    unscored = [i for i, m in rows if m is None]
    assert set(pred) == {i for i, _ in test} | set(unscored)
    assert all(p is not None and 1 <= p <= 10 for p in pred.values())
    avg = sum(train) / len(train)
    rmse = math.sqrt(sum((pred[i] - m) ** 2 for i, m in test) / len(test))
    base_rmse = math.sqrt(sum((avg - m) ** 2 for _, m in test) / len(test))
    assert rmse <= 0.95 * base_rmse, (rmse, base_rmse)


def test_nsfw_prediction_auc(spark, base, duck):
    pred = {(r["kind"], r["id"]): r["p_unsafe"] for r in jobs.nsfw_prediction(spark, base).collect()}
    rows = duck.execute("""
        SELECT 'anime', id, nsfw FROM anime_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_pos) = 1
        UNION ALL
        SELECT 'manga', id, nsfw FROM manga_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_pos) = 1
    """).fetchall()
    labelled = {(k, i): n != "white" for k, i, n in rows if n in ("white", "gray", "black")}
    expected = {(k, i) for k, i, n in rows if (k, i) not in labelled or i % 5 == 0}
    assert set(pred) == expected
    assert all(p is not None and 0 <= p <= 1 for p in pred.values())
    test = [(pred[key], int(y)) for key, y in labelled.items() if key[1] % 5 == 0]
    assert _auc(test) >= 0.6
