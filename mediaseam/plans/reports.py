"""Catalog reports over a built ``Catalog``.

Each report is one DataFrame plan. Sorts spell out their NULL order and break
ties by id so results are deterministic; top-k reports end in
``orderBy().limit(k)``, which Spark runs as a per-partition top-k
(``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaseam.functions.titles import VARIANTS
from mediaseam.plans.catalog import Catalog

# Genres counted by the adult-content share report, by default.
ADULT_GENRES = ("Hentai", "Ecchi", "Harem", "Erotica", "Magical Sex Shift", "Reverse Harem")


def _titles(table: DataFrame, kind: str) -> DataFrame:
    return table.select(F.col("id").alias(f"{kind}_id"),
                        *[F.col("title").getField(v).alias(f"{v}_title") for v in VARIANTS])


def titles_per_genre(cat: Catalog, kind: str) -> DataFrame:
    """Titles per genre, largest first; genres without titles are omitted."""
    bridge = cat.genre_bridge(kind)
    counts = bridge.groupBy("genre_id").agg(F.count_distinct(f"{kind}_id").alias(f"{kind}_count"))
    return (counts.join(cat.genre.select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name")),
                        "genre_id")
            .select("genre_id", "genre_name", f"{kind}_count")
            .orderBy(F.desc(f"{kind}_count"), F.asc("genre_id")))


def anime_per_studio(cat: Catalog) -> DataFrame:
    """Distinct anime per studio row; studios without anime are kept with 0."""
    linked = cat.anime_studio.join(cat.anime.select(F.col("id").alias("anime_id")), "anime_id", "left_semi")
    counts = linked.groupBy("studio_id").agg(F.count_distinct("anime_id").alias("anime_count"))
    studios = cat.studio.select(F.col("id").alias("studio_id"), F.col("name").alias("studio_name"))
    return (studios.join(counts, "studio_id", "left")
            .select("studio_id", "studio_name", F.coalesce("anime_count", F.lit(0)).cast("bigint").alias("anime_count"))
            .orderBy(F.desc("anime_count"), F.asc("studio_id"), F.asc_nulls_first("studio_name")))


def _with_statistics(cat: Catalog, kind: str) -> DataFrame:
    """Titles joined to their statistics row."""
    return _titles(cat.title_table(kind), kind).join(cat.title_statistics(kind), f"{kind}_id")


def most_listed(cat: Catalog, kind: str, k: int = 10) -> DataFrame:
    """Top k titles by users listing them, unknown counts first."""
    return (_with_statistics(cat, kind)
            .select(f"{kind}_id", "original_title", "en_title", "jp_title", "users_listed")
            .orderBy(F.desc_nulls_first("users_listed"), F.asc(f"{kind}_id")).limit(k))


def highest_rated(cat: Catalog, kind: str, k: int = 10) -> DataFrame:
    """Top k titles by mean, statistics matched by endpoint and title id."""
    if cat.docs is not None:
        stats = cat.title_statistics(kind).select(f"{kind}_id", "mean")
    else:
        stats = (cat.statistics.where(F.col("endpoint") == kind)
                 .select(F.col("title_id").alias(f"{kind}_id"), "mean"))
    return (_titles(cat.title_table(kind), kind)
            .join(stats.where(F.col("mean").isNotNull()), f"{kind}_id")
            .select(f"{kind}_id", "original_title", "en_title", "jp_title", "mean")
            .orderBy(F.desc("mean"), F.asc(f"{kind}_id")).limit(k))


def top_mean(cat: Catalog, kind: str, k: int = 10) -> DataFrame:
    """Top k titles by mean through the statistics bridge."""
    return (_with_statistics(cat, kind).where(F.col("mean").isNotNull())
            .select(f"{kind}_id", "original_title", "en_title", "jp_title", "mean")
            .orderBy(F.desc("mean"), F.asc(f"{kind}_id")).limit(k))


def most_completed_anime(cat: Catalog, k: int = 10) -> DataFrame:
    """Top k anime by users who completed them, unknown counts last."""
    return (_with_statistics(cat, "anime")
            .select("anime_id", "original_title", "en_title", "jp_title", "completed",
                    "watching", "on_hold", "dropped", "plan_to_watch")
            .orderBy(F.desc_nulls_last("completed"), F.asc("anime_id")).limit(k))


def longest_running(cat: Catalog, kind: str, k: int = 10) -> DataFrame:
    """Top k titles by years between start and end date (negative spans kept)."""
    table = cat.title_table(kind).where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    return (table.select(F.col("id").alias(f"{kind}_id"),
                         *[F.col("title").getField(v).alias(f"{v}_title") for v in VARIANTS],
                         "start_date", "end_date",
                         (F.datediff("end_date", "start_date") / F.lit(365.25)).alias("duration_years"))
            .orderBy(F.desc("duration_years"), F.asc(f"{kind}_id")).limit(k))


def longest_title(cat: Catalog, kind: str, k: int = 10) -> DataFrame:
    """Top k titles by the character length of their longest variant.

    Ties between variants go to original, then en, then jp; when every
    variant is NULL the length is NULL (sorted first) and the variant 'jp'.
    """
    t = F.col("title")
    lens = {v: F.length(t.getField(v)) for v in VARIANTS}
    longest = F.greatest(*lens.values())
    version = (F.when(lens["original"] == longest, "original")
               .when(lens["en"] == longest, "en").otherwise("jp"))
    chosen = (F.when(version == "original", t.getField("original"))
              .when(version == "en", t.getField("en")).otherwise(t.getField("jp")))
    return (cat.title_table(kind)
            .select(F.col("id").alias(f"{kind}_id"), chosen.alias("title"),
                    version.alias("title_version"), longest.alias("max_length"))
            .orderBy(F.desc_nulls_first("max_length"), F.asc(f"{kind}_id")).limit(k))


def top_studios(cat: Catalog, k: int = 10) -> DataFrame:
    """Top k studios by average mean x scored anime, scaled to 1..10.

    The weight avg(mean) x count equals the exact decimal sum of the means of
    a studio's distinct scored anime, so it is summed exactly and only the
    final scaling is done in double. Names are joined once there is one row per
    studio id; an id under two names gives two rows.
    """
    scored = cat.title_statistics("anime").where(F.col("mean").isNotNull()).select("anime_id", "mean")
    links = cat.anime_studio.join(cat.anime.select(F.col("id").alias("anime_id")), "anime_id", "left_semi")
    per_studio = (links.join(scored, "anime_id").groupBy("studio_id")
                  .agg(F.count_distinct("anime_id").alias("anime_count"),
                       F.sum("mean").alias("_sum"), F.count("mean").alias("_n"))
                  .join(cat.studio.select(F.col("id").alias("studio_id"), F.col("name").alias("studio_name")), "studio_id"))
    per_studio = per_studio.withColumn("_w", F.col("_sum") * F.col("anime_count") / F.col("_n"))
    bounds = per_studio.agg(F.min("_w").alias("_lo"), F.max("_w").alias("_hi"))
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(1.0)).otherwise(
        (F.col("_w") - F.col("_lo")).cast("double") / (F.col("_hi") - F.col("_lo")).cast("double") * 9.0 + 1.0)
    # bounds is one row by construction, so broadcasting it is size-safe.
    return (per_studio.crossJoin(F.broadcast(bounds))
            .select("studio_id", "studio_name", "anime_count",
                    (F.col("_sum").cast("double") / F.col("_n")).alias("average_mean"),
                    scaled.alias("normalized_weighted_score"))
            .orderBy(F.desc("normalized_weighted_score"), F.asc("studio_id"), F.asc_nulls_first("studio_name"))
            .limit(k))


def genre_share(cat: Catalog, kind: str, genres=ADULT_GENRES, alias: str = "hentai_ecchi_percentage") -> DataFrame:
    """Percentage of all titles of ``kind`` carrying at least one of ``genres``.

    Rounded half up to 2 places with integer arithmetic (exact); NULL when
    there are no titles.
    """
    listed = cat.genre.where(F.col("name").isin(list(genres))).select(F.col("id").alias("genre_id"))
    carrying = cat.genre_bridge(kind).join(listed, "genre_id", "left_semi")
    num = carrying.agg(F.count_distinct(f"{kind}_id").alias("num"))
    den = cat.title_table(kind).agg(F.count(F.lit(1)).alias("den"))
    q = F.floor((F.col("num") * 20000 + F.col("den")) / (F.col("den") * 2))
    pct = F.when(F.col("den") > 0, (q.cast("decimal(20,0)") / 100).cast("decimal(5,2)"))
    return num.crossJoin(den).select(pct.alias(alias))


def season_distribution(cat: Catalog) -> DataFrame:
    """Anime per non-null start season, largest first."""
    return (cat.anime.where(F.col("season").isNotNull()).groupBy("season")
            .agg(F.count(F.lit(1)).alias("anime_count"))
            .orderBy(F.desc("anime_count"), F.asc("season")))


def completion_rate_anime(cat: Catalog, min_users: int = 1000, k: int = 10) -> DataFrame:
    """Anime most often finished by the users who list them."""
    s = _with_statistics(cat, "anime").where(
        (F.col("users_listed") >= min_users) & F.col("completed").isNotNull())
    return (s.select("anime_id", "original_title", "users_listed", "completed",
                     (F.col("completed") / F.col("users_listed")).alias("completion_rate"))
            .orderBy(F.desc("completion_rate"), F.asc("anime_id")).limit(k))


REPORTS = {
    "anime_per_genre": lambda c: titles_per_genre(c, "anime"),
    "manga_per_genre": lambda c: titles_per_genre(c, "manga"),
    "anime_per_studio": anime_per_studio,
    "most_listed_anime": lambda c: most_listed(c, "anime"),
    "most_listed_manga": lambda c: most_listed(c, "manga"),
    "highest_rated_anime": lambda c: highest_rated(c, "anime"),
    "highest_rated_manga": lambda c: highest_rated(c, "manga"),
    "most_completed_anime": most_completed_anime,
    "longest_running_anime": lambda c: longest_running(c, "anime"),
    "longest_running_manga": lambda c: longest_running(c, "manga"),
    "top_mean_anime": lambda c: top_mean(c, "anime"),
    "top_mean_manga": lambda c: top_mean(c, "manga"),
    "longest_title_anime": lambda c: longest_title(c, "anime"),
    "longest_title_manga": lambda c: longest_title(c, "manga"),
    "top_studios": top_studios,
    "genre_share": lambda c: genre_share(c, "anime"),
    "season_distribution": season_distribution,
}
