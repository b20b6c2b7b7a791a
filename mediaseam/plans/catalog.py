"""The relational catalog: ten tables built from both document stores.

``build_catalog`` is lazy: each table is a DataFrame plan over the catalog
documents. ``write_tables`` writes them, ``set_current`` makes a written version
the one that readers find, and ``read_catalog`` opens one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.operators import normalize as N
from mediaseam.operators.documents import first_copies
from mediaseam.sources.tables import path_exists

# Catalog table names in load order: dimensions, entities, statistics, bridges.
TABLE_NAMES = ("anime", "manga", "genre", "studio", "statistics", "anime_genre",
               "manga_genre", "anime_studio", "anime_statistics", "manga_statistics")


@dataclass
class Catalog:
    anime: DataFrame
    manga: DataFrame
    genre: DataFrame
    studio: DataFrame
    statistics: DataFrame
    anime_genre: DataFrame
    manga_genre: DataFrame
    anime_studio: DataFrame
    anime_statistics: DataFrame
    manga_statistics: DataFrame
    # The documents a lazily built catalog comes from; None when read from storage.
    docs: "CatalogDocs | None" = None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}

    def title_statistics(self, kind: str) -> DataFrame:
        """``<kind>_id`` with that title's statistics fields.

        From the documents when available (the bridge is one-to-one by
        construction), otherwise through the statistics bridge.
        """
        if self.docs is not None:
            return N.title_statistics(self.docs.of(kind), kind)
        stats = self.statistics.withColumnRenamed("id", "statistics_id").drop("endpoint", "title_id")
        return self.statistics_bridge(kind).join(stats, "statistics_id").drop("statistics_id")

    def title_table(self, kind: str) -> DataFrame:
        return self.anime if kind == "anime" else self.manga

    def genre_bridge(self, kind: str) -> DataFrame:
        return self.anime_genre if kind == "anime" else self.manga_genre

    def statistics_bridge(self, kind: str) -> DataFrame:
        return self.anime_statistics if kind == "anime" else self.manga_statistics

    def register_views(self, prefix: str = "") -> None:
        """Expose every table to ``spark.sql`` as a temporary view."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


@dataclass
class CatalogDocs:
    """Catalog documents of both kinds: the first stored copy of each id."""
    anime: DataFrame
    manga: DataFrame

    @classmethod
    def from_stores(cls, anime_store: DataFrame, manga_store: DataFrame) -> "CatalogDocs":
        return cls(first_copies(anime_store), first_copies(manga_store))

    def of(self, kind: str) -> DataFrame:
        return self.anime if kind == "anime" else self.manga


def build_catalog(docs: CatalogDocs, missing: str | None = None,
                  numbered: Callable[[str, DataFrame], DataFrame] = lambda name, table: table) -> Catalog:
    """All ten catalog tables as lazy plans over the catalog documents.

    ``numbered`` is applied to the two tables with generated ids, which the
    bridges are derived from; writing them there numbers their rows only once.
    """
    genre = numbered("genre", N.genre_dim(docs.anime, docs.manga))
    statistics = numbered("statistics", N.statistics_table(docs.anime, docs.manga))
    return Catalog(
        anime=N.anime_table(docs.anime, missing),
        manga=N.manga_table(docs.manga, missing),
        genre=genre,
        studio=N.studio_dim(docs.anime),
        statistics=statistics,
        anime_genre=N.genre_bridge(docs.anime, genre, "anime_id"),
        manga_genre=N.genre_bridge(docs.manga, genre, "manga_id"),
        anime_studio=N.anime_studio_bridge(docs.anime),
        anime_statistics=N.statistics_bridge(statistics, "anime"),
        manga_statistics=N.statistics_bridge(statistics, "manga"),
        docs=docs,
    )


def write_tables(docs: CatalogDocs, location: str) -> Catalog:
    """Write all ten tables to ``<location>/<table>`` and open them."""
    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{location}/{name}")
        return table.sparkSession.read.parquet(f"{location}/{name}")

    catalog = build_catalog(docs, numbered=written)
    for name, table in catalog.tables().items():
        if name not in ("genre", "statistics"):
            written(name, table)
    return read_catalog(docs.anime.sparkSession, location)


POINTER = "number bigint, version string"


def _pointers(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(POINTER).json(f"{target.rstrip('/')}/_CURRENT").orderBy(F.desc("number"), F.desc("version"))


def set_current(spark: SparkSession, target: str, version: str) -> None:
    """Make ``version`` the current one by adding a pointer with the next number.

    Earlier pointers stay, so a catalog that has a current version keeps one
    if this is interrupted.
    """
    path = f"{target.rstrip('/')}/_CURRENT"
    last = _pointers(spark, target).first() if path_exists(spark, path) else None
    spark.createDataFrame([(last["number"] + 1 if last else 1, version)], POINTER).coalesce(1).write.mode("append").json(path)


def current_version(spark: SparkSession, target: str) -> str:
    """The version folder that the latest pointer in ``_CURRENT`` names."""
    return _pointers(spark, target).first()["version"]


def read_catalog(spark: SparkSession, location: str) -> Catalog:
    """Open the catalog written at ``location`` (one Parquet folder per table)."""
    return Catalog(**{n: spark.read.parquet(f"{location}/{n}") for n in TABLE_NAMES})
