"""Jobs over a folder of collector tables: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the input tables it needs from ``tables_dir`` (see
``mediaseam.sources.tables``), builds the plan from the operators and
returns it unevaluated; the caller decides whether to collect, show or
write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mediaseam.operators import analytics as A
from mediaseam.operators import graph as G
from mediaseam.operators import learn as Learn
from mediaseam.operators import normalize as N
from mediaseam.operators import sketches as K
from mediaseam.plans import reports as R
from mediaseam.plans.catalog import Catalog, CatalogDocs, build_catalog
from mediaseam.sources import tables as S


def catalog_docs(spark: SparkSession, base: str) -> CatalogDocs:
    return CatalogDocs.from_stores(S.store(spark, base, "anime"), S.store(spark, base, "manga"))


def catalog(spark: SparkSession, base: str, missing: str | None = None) -> Catalog:
    return build_catalog(catalog_docs(spark, base), missing)


# ---- normalization --------------------------------------------------------

def genre_dim(spark: SparkSession, base: str) -> DataFrame:
    """Genre dimension: distinct names of both kinds, numbered by name."""
    return catalog(spark, base).genre


def studio_dim(spark: SparkSession, base: str) -> DataFrame:
    """Studio dimension: distinct (id, name) pairs listed on anime."""
    return catalog(spark, base).studio


def media_type_domain(spark: SparkSession, base: str) -> DataFrame:
    """Media types seen over both kinds."""
    d = catalog_docs(spark, base)
    return N.value_domain("media_type", d.anime, d.manga)


def rating_domain(spark: SparkSession, base: str) -> DataFrame:
    """Audience ratings seen on anime."""
    return N.value_domain("rating", catalog_docs(spark, base).anime)


def status_domain(spark: SparkSession, base: str) -> DataFrame:
    """Publication statuses seen over both kinds."""
    d = catalog_docs(spark, base)
    return N.value_domain("status", d.anime, d.manga)


def source_domain(spark: SparkSession, base: str) -> DataFrame:
    """Source material types seen on anime."""
    return N.value_domain("source", catalog_docs(spark, base).anime)


def pack_titles(spark: SparkSession, base: str, missing: str | None = None) -> DataFrame:
    """Original, English and Japanese title of every catalog title of both kinds."""
    d = catalog_docs(spark, base)
    return N.pack_titles(d.anime, "anime", missing).union(N.pack_titles(d.manga, "manga", missing))


def normalize_dates(spark: SparkSession, base: str) -> DataFrame:
    """Parsed start and end dates with their precision, both kinds."""
    d = catalog_docs(spark, base)
    return N.normalize_dates(d.anime, "anime").union(N.normalize_dates(d.manga, "manga"))


def anime_table(spark: SparkSession, base: str) -> DataFrame:
    """The anime catalog table."""
    return catalog(spark, base).anime


def manga_table(spark: SparkSession, base: str) -> DataFrame:
    """The manga catalog table."""
    return catalog(spark, base).manga


def anime_genre_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Links of each anime to its genres, matched by exact name."""
    return catalog(spark, base).anime_genre


def manga_genre_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Links of each manga to its genres, matched by exact name."""
    return catalog(spark, base).manga_genre


def anime_studio_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Links of each anime to the studio ids it lists."""
    return catalog(spark, base).anime_studio


def statistics_table(spark: SparkSession, base: str) -> DataFrame:
    """One statistics row per title of both kinds, anime numbered first."""
    return catalog(spark, base).statistics


def anime_statistics_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Links of each anime to its statistics row."""
    return catalog(spark, base).anime_statistics


def manga_statistics_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Links of each manga to its statistics row."""
    return catalog(spark, base).manga_statistics


# ---- reports ----------------------------------------------------------------

def anime_per_genre(spark: SparkSession, base: str) -> DataFrame:
    """Number of anime per genre, largest first."""
    return R.titles_per_genre(catalog(spark, base), "anime")


def manga_per_genre(spark: SparkSession, base: str) -> DataFrame:
    """Number of manga per genre, largest first."""
    return R.titles_per_genre(catalog(spark, base), "manga")


def anime_per_studio(spark: SparkSession, base: str) -> DataFrame:
    """Number of anime per studio, keeping studios without anime."""
    return R.anime_per_studio(catalog(spark, base))


def most_listed_anime(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top k anime by users listing them, unknown counts first."""
    return R.most_listed(catalog(spark, base), "anime", k)


def most_listed_manga(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top k manga by users listing them, unknown counts first."""
    return R.most_listed(catalog(spark, base), "manga", k)


def highest_rated_anime(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top k anime by mean score, statistics matched by endpoint and id."""
    return R.highest_rated(catalog(spark, base), "anime", k)


def highest_rated_manga(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top k manga by mean score, statistics matched by endpoint and id."""
    return R.highest_rated(catalog(spark, base), "manga", k)


def most_completed_anime(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top k anime by users who completed them, unknown counts last."""
    return R.most_completed_anime(catalog(spark, base), k)


def longest_running_anime(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top k anime by years between start and end date."""
    return R.longest_running(catalog(spark, base), "anime", k)


def longest_running_manga(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top k manga by years between start and end date."""
    return R.longest_running(catalog(spark, base), "manga", k)


def top_mean_anime(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top k anime by mean score through the statistics bridge."""
    return R.top_mean(catalog(spark, base), "anime", k)


def top_mean_manga(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top k manga by mean score through the statistics bridge."""
    return R.top_mean(catalog(spark, base), "manga", k)


def longest_title_anime(spark: SparkSession, base: str, k: int = 10, missing: str | None = None) -> DataFrame:
    """Top k anime by the length of their longest title variant."""
    return R.longest_title(catalog(spark, base, missing), "anime", k)


def longest_title_manga(spark: SparkSession, base: str, k: int = 10, missing: str | None = None) -> DataFrame:
    """Top k manga by the length of their longest title variant."""
    return R.longest_title(catalog(spark, base, missing), "manga", k)


def top_studios(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top k studios by weighted mean score, scaled to 1..10."""
    return R.top_studios(catalog(spark, base), k)


def genre_share(spark: SparkSession, base: str, genres=R.ADULT_GENRES,
                alias: str = "hentai_ecchi_percentage") -> DataFrame:
    """Percentage of anime carrying at least one of the given genres."""
    return R.genre_share(catalog(spark, base), "anime", genres, alias)


def genre_share_manga(spark: SparkSession, base: str, genres=R.ADULT_GENRES,
                      alias: str = "genre_percentage") -> DataFrame:
    """Percentage of manga carrying at least one of the given genres."""
    return R.genre_share(catalog(spark, base), "manga", genres, alias)


def season_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Number of anime per start season, largest first."""
    return R.season_distribution(catalog(spark, base))


def completion_rate_anime(spark: SparkSession, base: str, min_users: int = 1000, k: int = 10) -> DataFrame:
    """Anime most often completed by the users listing them."""
    return R.completion_rate_anime(catalog(spark, base), min_users, k)


# ---- analytics --------------------------------------------------------------------

def genre_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Titles carrying both genres of each pair, per kind."""
    d = catalog_docs(spark, base)
    return A.genre_cooccurrence(d.anime, "anime").union(A.genre_cooccurrence(d.manga, "manga"))


def studio_genre_profile(spark: SparkSession, base: str) -> DataFrame:
    """How each studio's anime spread over genres."""
    return A.studio_genre_profile(catalog_docs(spark, base).anime)


def yearly_title_trend(spark: SparkSession, base: str) -> DataFrame:
    """Titles and average score per start year and media type, per kind."""
    d = catalog_docs(spark, base)
    return A.yearly_title_trend(d.anime, "anime").union(A.yearly_title_trend(d.manga, "manga"))


def most_listed_per_season(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k most listed anime of each start season and year."""
    return A.most_listed_per_season(catalog_docs(spark, base).anime, k)


def similar_titles_by_genre(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For each anime, the k anime with the most similar genre sets (Jaccard)."""
    return A.similar_titles_by_genre(catalog_docs(spark, base).anime, k)


def genre_synopsis_terms(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k words that set each genre's synopses apart from the rest of the catalog."""
    docs = catalog_docs(spark, base)
    return A.genre_synopsis_terms(docs.anime, docs.manga, k)


def studio_coproduction_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of studios connected through jointly produced anime."""
    return G.studio_components(catalog_docs(spark, base).anime)


def approx_score_quantiles_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of anime mean score per genre."""
    return K.approx_score_quantiles_by_genre(catalog_docs(spark, base).anime)


# ---- learned predictions ------------------------------------------------------------

def score_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Predicted mean score of held-out and unscored anime."""
    return Learn.predict_score(catalog_docs(spark, base).anime)


def nsfw_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Probability that a title is unsafe for work, for held-out and unlabelled titles."""
    d = catalog_docs(spark, base)
    return Learn.predict_unsafe(d.anime, d.manga)
