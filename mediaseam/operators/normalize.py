"""Normalization of catalog documents into the relational catalog.

Inputs are catalog documents (see ``documents.first_copies``); outputs are
the dimension, entity, statistics and bridge tables and the inferred value
domains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaseam.functions.counts import STATUS_COUNTS, digit_text_to_int
from mediaseam.functions.dates import parse_date
from mediaseam.functions.numbering import dense_number, id_bucket
from mediaseam.functions.titles import title_struct
from mediaseam.operators.documents import genre_names, studio_ids

# Fixed value domains of the catalog.
NSFW_DOMAIN = ("white", "gray", "black")
SEASON_DOMAIN = ("winter", "spring", "summer", "fall")


def genre_dim(anime: DataFrame, manga: DataFrame) -> DataFrame:
    """``(id, name)``: distinct genre names of both kinds, numbered by name.

    Names compare exactly (case, blanks, Unicode); ids are the 1-based
    position of the name in binary (code point) order.
    """
    names = genre_names(anime).select("name").union(genre_names(manga).select("name")).distinct()
    numbered = dense_number(names, [F.col("name")], [F.substring("name", 1, 2)], out="id")
    return numbered.select("id", "name")


def studio_dim(anime: DataFrame) -> DataFrame:
    """``(id, name)``: distinct studio pairs listed on anime, non-null id.

    One id under two names gives two rows; ``key_violations`` reports it.
    """
    studios = anime.select(F.inline(F.filter("studios", lambda s: s.isNotNull())))
    return studios.where(F.col("id").isNotNull()).select("id", "name").distinct()


def value_domain(column: str, *docs: DataFrame) -> DataFrame:
    """``value``: distinct non-empty values of ``column`` over the given documents."""
    values = None
    for d in docs:
        v = d.select(F.col(column).alias("value"))
        values = v if values is None else values.union(v)
    return values.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()


def pack_titles(docs: DataFrame, kind: str, missing: str | None = None) -> DataFrame:
    """``kind, id, original_title, en_title, jp_title`` exactly as stored."""
    t = title_struct(missing)
    return docs.select(F.lit(kind).alias("kind"), "id",
                       t.getField("original").alias("original_title"),
                       t.getField("en").alias("en_title"),
                       t.getField("jp").alias("jp_title"))


def normalize_dates(docs: DataFrame, kind: str) -> DataFrame:
    """``kind, id, field, raw, value, precision`` for every non-null date text."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw"))
                       for f in ("start_date", "end_date")])
    rows = docs.select("id", F.inline(fields)).where(F.col("raw").isNotNull())
    parsed = parse_date(F.col("raw"))
    return rows.select(F.lit(kind).alias("kind"), "id", "field", "raw",
                       parsed.getField("value").alias("value"),
                       parsed.getField("precision").alias("precision"))


def _common_columns(missing: str | None) -> list:
    return [
        F.col("id"),
        title_struct(missing).alias("title"),
        F.col("main_picture.large").alias("cover"),
        F.col("alternative_titles.synonyms").alias("alternative_titles"),
        parse_date(F.col("start_date")).getField("value").alias("start_date"),
        parse_date(F.col("end_date")).getField("value").alias("end_date"),
        F.col("synopsis"),
        F.col("nsfw"),
        F.col("created_at").try_cast("timestamp").alias("created_at"),
        F.col("updated_at").try_cast("timestamp").alias("updated_at"),
        F.col("media_type"),
    ]


def anime_table(anime: DataFrame, missing: str | None = None) -> DataFrame:
    """The 17-column anime table."""
    null_text = F.lit(None).cast("string")
    return anime.select(
        *_common_columns(missing),
        F.col("rating"),
        null_text.alias("related_anime"),
        null_text.alias("related_manga"),
        F.col("status"),
        F.col("num_episodes").alias("episodes"),
        F.col("start_season.season").alias("season"),
    )


def manga_table(manga: DataFrame, missing: str | None = None) -> DataFrame:
    """The 18-column manga table; season is never requested for manga."""
    null_text = F.lit(None).cast("string")
    return manga.select(
        *_common_columns(missing),
        F.col("status"),
        null_text.alias("authors"),
        null_text.alias("related_anime"),
        null_text.alias("related_manga"),
        F.col("num_volumes").alias("volumes"),
        F.col("num_chapters").alias("chapters"),
        null_text.alias("season"),
    )


def genre_bridge(docs: DataFrame, genre: DataFrame, title_col: str) -> DataFrame:
    """``(<title_col>, genre_id)``: links by exact genre name, distinct.

    The genre dimension is small; AQE turns this into a broadcast join once
    its real size is known to be under the broadcast threshold.
    """
    names = genre_names(docs)
    return (names.join(genre.withColumnRenamed("id", "genre_id"), "name")
            .select(F.col("id").alias(title_col), "genre_id"))


def anime_studio_bridge(anime: DataFrame) -> DataFrame:
    """``(anime_id, studio_id)``: distinct non-null studio ids per anime."""
    return studio_ids(anime).select(F.col("id").alias("anime_id"), "studio_id")


def _statistics_fields(docs: DataFrame, kind: str) -> DataFrame:
    cols = [
        F.lit(kind).alias("endpoint"),
        F.col("id").alias("title_id"),
        F.col("mean").cast("decimal(10,4)").alias("mean"),
        F.col("rank"),
        F.col("popularity"),
        F.col("num_list_users").alias("users_listed"),
        F.col("num_scoring_users").alias("users_scored"),
    ]
    if kind == "anime":
        cols += [digit_text_to_int(F.col(f"statistics.status.{c}")).alias(c) for c in STATUS_COUNTS]
    else:
        cols += [F.lit(None).cast("int").alias(c) for c in STATUS_COUNTS]
    return docs.select(*cols)


def title_statistics(docs: DataFrame, kind: str) -> DataFrame:
    """Statistics fields of one kind keyed by title id, without generated ids.

    The statistics bridge links each title to exactly one statistics row built
    from the title's own document, so joining through it equals reading these
    fields directly; this path avoids numbering both kinds to read one.
    """
    return _statistics_fields(docs, kind).drop("endpoint").withColumnRenamed("title_id", f"{kind}_id")


def statistics_table(anime: DataFrame, manga: DataFrame) -> DataFrame:
    """One statistics row per catalog title, anime first, each kind by id.

    ``id`` is dense: anime take 1..A in ascending id, manga A+1.. . Numbering
    uses per-bucket offsets, never a window over all titles.
    """
    rows = _statistics_fields(anime, "anime").union(_statistics_fields(manga, "manga"))
    kind_order = F.when(F.col("endpoint") == "anime", 0).otherwise(1)
    numbered = dense_number(rows, [kind_order, F.col("title_id")],
                            [kind_order, id_bucket(F.col("title_id"))], out="id")
    return numbered.select("id", "endpoint", "title_id", "mean", "rank", "popularity",
                           "users_listed", "users_scored", *STATUS_COUNTS)


def statistics_bridge(statistics: DataFrame, kind: str) -> DataFrame:
    """``(<kind>_id, statistics_id)`` for one kind."""
    return (statistics.where(F.col("endpoint") == kind)
            .select(F.col("title_id").alias(f"{kind}_id"), F.col("id").alias("statistics_id")))
