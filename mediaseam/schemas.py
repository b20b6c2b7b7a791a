"""Explicit schemas of the collector's inputs.

Documents are read with these schemas whatever their storage format (Parquet,
JSON Lines, a JSON array file or a JSON response body), so that missing fields
become NULL instead of changing the inferred shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

KINDS = ("anime", "manga")

_NAMED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

COMMON_FIELDS = [
    T.StructField("id", T.LongType(), False),
    T.StructField("file_pos", T.LongType(), False),
    T.StructField("title", T.StringType()),
    T.StructField("main_picture", T.StructType([
        T.StructField("medium", T.StringType()),
        T.StructField("large", T.StringType()),
    ])),
    T.StructField("alternative_titles", T.StructType([
        T.StructField("synonyms", T.ArrayType(T.StringType())),
        T.StructField("en", T.StringType()),
        T.StructField("ja", T.StringType()),
    ])),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("synopsis", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("num_list_users", T.IntegerType()),
    T.StructField("num_scoring_users", T.IntegerType()),
    T.StructField("nsfw", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("genres", T.ArrayType(_NAMED)),
]

ANIME_FIELDS = [
    T.StructField("num_episodes", T.IntegerType()),
    T.StructField("start_season", T.StructType([
        T.StructField("year", T.IntegerType()),
        T.StructField("season", T.StringType()),
    ])),
    T.StructField("rating", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("average_episode_duration", T.IntegerType()),
    T.StructField("broadcast", T.StructType([
        T.StructField("day_of_the_week", T.StringType()),
        T.StructField("start_time", T.StringType()),
    ])),
    T.StructField("studios", T.ArrayType(_NAMED)),
    T.StructField("statistics", T.StructType([
        T.StructField("status", T.StructType([
            T.StructField("watching", T.StringType()),
            T.StructField("completed", T.StringType()),
            T.StructField("on_hold", T.StringType()),
            T.StructField("dropped", T.StringType()),
            T.StructField("plan_to_watch", T.StringType()),
        ])),
        T.StructField("num_list_users", T.IntegerType()),
    ])),
]

MANGA_FIELDS = [
    T.StructField("num_volumes", T.IntegerType()),
    T.StructField("num_chapters", T.IntegerType()),
    T.StructField("authors", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("role", T.StringType()),
    ]))),
]

ANIME_DOC = T.StructType(COMMON_FIELDS + ANIME_FIELDS)
MANGA_DOC = T.StructType(COMMON_FIELDS + MANGA_FIELDS)


def document_schema(kind: str) -> T.StructType:
    """Store schema (with ``file_pos``) for ``kind``."""
    if kind == "anime":
        return ANIME_DOC
    if kind == "manga":
        return MANGA_DOC
    raise ValueError(f"unknown kind {kind!r}; expected one of {KINDS}")


def body_schema(kind: str) -> T.StructType:
    """Schema of one API response body: the document without ``file_pos``."""
    fields = [f for f in document_schema(kind).fields if f.name != "file_pos"]
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in fields])


NOTFOUND = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("kind", T.StringType(), False),
])

FETCH_LOG = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("id", T.LongType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType()),
])

SEASON_PAGES = T.StructType([
    T.StructField("crawl_id", T.LongType(), False),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("season", T.StringType(), False),
    T.StructField("page_no", T.IntegerType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType()),
])

# Body of a stored seasonal listing page; entries keep only what is listed.
SEASON_BODY = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("node", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("title", T.StringType()),
        ])),
    ]))),
    T.StructField("paging", T.StructType([
        T.StructField("next", T.StringType()),
        T.StructField("previous", T.StringType()),
    ])),
])
