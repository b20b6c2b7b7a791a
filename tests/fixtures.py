"""Small hand-built document stores for edge-case tests."""

from __future__ import annotations

from mediaseam.schemas import document_schema


def docs(spark, kind, rows):
    """A store DataFrame from dicts; absent fields are NULL, file_pos defaults to row order."""
    schema = document_schema(kind)
    full = []
    for pos, r in enumerate(rows):
        r = dict(r)
        r.setdefault("file_pos", pos)
        full.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def _genres(*names):
    return [{"id": i, "name": n} for i, n in enumerate(names)]


def _studios(*ids):
    return [{"id": i, "name": f"Studio {i}"} for i in ids]


def _status(completed):
    if completed is None:
        return None
    return {"status": {"watching": "1", "completed": str(completed), "on_hold": "0", "dropped": "0",
                       "plan_to_watch": "0"}, "num_list_users": None}


def five_titles(spark):
    """Five anime covering NULL order, ties, partial dates and missing variants."""
    rows = [
        dict(id=1, title="Alpha", alternative_titles={"synonyms": [], "en": "Alpha", "ja": "あ"},
             start_date="2000-01-01", end_date="2004-01-01", mean=8.0, num_list_users=100,
             statistics=_status(50), genres=_genres("Action", "Drama"), studios=_studios(10),
             start_season={"year": 2000, "season": "winter"}),
        dict(id=2, title="Bo", alternative_titles={"synonyms": [], "en": None, "ja": "ぼ"},
             start_date="2010", end_date="2010-07", mean=6.0, num_list_users=None,
             statistics=_status(None), genres=_genres("Action"), studios=_studios(10, 20),
             start_season={"year": 2010, "season": "winter"}),
        dict(id=3, title="Cat", alternative_titles={"synonyms": [], "en": "Caterpillar", "ja": "ねこ"},
             start_date="2015-04-01", end_date=None, mean=9.0, num_list_users=100,
             statistics=_status(70), genres=_genres("Drama"), studios=_studios(30),
             start_season={"year": 2015, "season": "spring"}),
        dict(id=4, title="Do", alternative_titles={"synonyms": [], "en": "", "ja": "どれみふぁ"},
             start_date=None, end_date=None, mean=None, num_list_users=5,
             statistics=_status(0), genres=[], studios=_studios(40),
             start_season={"year": None, "season": None}),
        dict(id=5, title="Echo", alternative_titles={"synonyms": [], "en": "Echoes", "ja": "えこーえこー"},
             start_date="2020-02-01", end_date="2020-01-01", mean=7.0, num_list_users=20,
             statistics=_status(10), genres=_genres("Comedy"), studios=[],
             start_season={"year": 2020, "season": "fall"}),
    ]
    return docs(spark, "anime", rows)
