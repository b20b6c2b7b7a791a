"""Data-quality checks of the raw stores and of the built catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediaseam.operators.documents import genre_names
from mediaseam.operators.normalize import NSFW_DOMAIN, SEASON_DOMAIN


def document_profile(table: DataFrame, table_name: str) -> DataFrame:
    """``table_name, field, n_rows, n_null, n_empty`` per top-level field.

    One aggregation pass per table computes every count; the result is then
    unpivoted. Empty means an empty string or an empty array.
    """
    fields = [f for f in table.schema.fields if f.name not in ("id", "file_pos")]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__null"))
        if isinstance(f.dataType, T.StringType):
            empty = F.count_if(c == "")
        elif isinstance(f.dataType, T.ArrayType):
            empty = F.count_if(F.size(c) == 0)
        else:
            empty = F.lit(0).cast("bigint")
        aggs.append(empty.alias(f"{f.name}__empty"))
    counts = table.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("field"),
                              F.col(f"{f.name}__null").alias("n_null"),
                              F.col(f"{f.name}__empty").alias("n_empty")) for f in fields])
    return counts.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("n_rows"),
                         F.inline(rows)).select("table_name", "field", "n_rows", "n_null", "n_empty")


def domain_violations(anime: DataFrame, manga: DataFrame, anime_docs: DataFrame,
                      manga_docs: DataFrame) -> DataFrame:
    """``table_name, column_name, id, value`` for values outside their domains.

    ``anime``/``manga`` are catalog tables; the inferred domains come from the
    catalog documents and exclude the empty string. NULL is always allowed.
    All columns of a table are read in one pass and checked by one anti join
    against the values of all domains.
    """
    def values(table: DataFrame, columns: tuple[str, ...], *more: Column) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        return table.select(*more, F.inline(pairs)).where(F.col("value").isNotNull())

    fixed = [(c, v) for c, domain in (("nsfw", NSFW_DOMAIN), ("season", SEASON_DOMAIN)) for v in domain]
    domains = (values(anime_docs, ("media_type", "status", "rating")).union(values(manga_docs, ("media_type", "status")))
               .where(F.col("value") != "").distinct()
               .union(anime.sparkSession.range(1).select(F.inline(F.array(*[F.struct(F.lit(c), F.lit(v)) for c, v in fixed])))))
    given = (values(anime, ("nsfw", "media_type", "status", "season", "rating"), F.lit("anime").alias("table_name"), F.col("id"))
             .union(values(manga, ("nsfw", "media_type", "status"), F.lit("manga").alias("table_name"), F.col("id"))))
    return given.join(domains, ["column_name", "value"], "left_anti").select("table_name", "column_name", "id", "value")


# Primary keys and the foreign keys of each bridge: (table, column, parent).
PRIMARY_KEYS = {"anime": "id", "manga": "id", "genre": "id", "studio": "id", "statistics": "id"}
FOREIGN_KEYS = (
    ("anime_genre", "anime_id", "anime"), ("anime_genre", "genre_id", "genre"),
    ("manga_genre", "manga_id", "manga"), ("manga_genre", "genre_id", "genre"),
    ("anime_studio", "anime_id", "anime"), ("anime_studio", "studio_id", "studio"),
    ("anime_statistics", "anime_id", "anime"), ("anime_statistics", "statistics_id", "statistics"),
    ("manga_statistics", "manga_id", "manga"), ("manga_statistics", "statistics_id", "statistics"),
)


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, key_value, problem, n``: duplicate/null primary keys, orphan references.

    All primary keys are checked by one aggregation over their union, and all
    references by one anti join of the union of references against the union
    of keys, so the check costs two shuffles whatever the number of tables.
    """
    keys = None
    for name, key in PRIMARY_KEYS.items():
        k = tables[name].select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("k"))
        keys = k if keys is None else keys.union(k)
    counted = keys.groupBy("table_name", "k").agg(F.count(F.lit(1)).alias("n"))
    pk_problems = (counted.where(F.col("k").isNull() | (F.col("n") > 1))
                   .select("table_name", F.col("k").alias("key_value"),
                           F.when(F.col("k").isNull(), "null").otherwise("duplicate").alias("problem"), "n"))
    refs = None
    for bridge, column, parent in FOREIGN_KEYS:
        r = tables[bridge].select(F.lit(bridge).alias("table_name"), F.lit(parent).alias("parent"),
                                  F.col(column).cast("bigint").alias("k"))
        refs = r if refs is None else refs.union(r)
    parents = keys.where(F.col("k").isNotNull()).select(F.col("table_name").alias("parent"), "k").distinct()
    orphans = (refs.join(parents, ["parent", "k"], "left_anti")
               .groupBy("table_name", "k").agg(F.count(F.lit(1)).alias("n"))
               .select("table_name", F.col("k").alias("key_value"), F.lit("orphan").alias("problem"), "n"))
    return pk_problems.union(orphans)


# The bridges that refer to a title of each kind, with their title column.
TITLE_BRIDGES = {
    "anime": (("anime_genre", "anime_id"), ("anime_studio", "anime_id"), ("anime_statistics", "anime_id")),
    "manga": (("manga_genre", "manga_id"), ("manga_statistics", "manga_id")),
}


def cascade_delete(tables: dict[str, DataFrame], kind: str, ids: DataFrame) -> dict[str, DataFrame]:
    """The catalog without the titles ``ids`` (column ``id``) of ``kind``.

    Title rows and the bridge rows that refer to them go; dimensions and
    statistics rows stay. Anti joins keep it one pass per affected table.
    """
    gone = ids.select(F.col("id").cast("bigint").alias("id")).distinct()
    out = dict(tables)
    out[kind] = tables[kind].join(gone, "id", "left_anti")
    for bridge, column in TITLE_BRIDGES[kind]:
        out[bridge] = tables[bridge].join(gone.withColumnRenamed("id", column), column, "left_anti")
    return out


def title_key(title: F.Column) -> F.Column:
    """Lower-cased title without surrounding white space (Unicode aware)."""
    return F.lower(F.regexp_replace(title, r"(?U)^\s+|\s+$", ""))


def duplicate_titles(docs: DataFrame, kind: str) -> DataFrame:
    """``kind, title_key, ids, n`` for title keys held by two or more ids.

    Keys are counted first (a map-side-combined aggregate), and ids are
    gathered only for the keys that repeat.
    """
    keyed = docs.select("id", title_key(F.col("title")).alias("title_key")).where(
        F.col("title_key").isNotNull() & (F.col("title_key") != ""))
    repeated = (keyed.groupBy("title_key").agg(F.count_distinct("id").alias("n"))
                .where(F.col("n") >= 2))
    gathered = (keyed.join(repeated.select("title_key"), "title_key", "left_semi")
                .groupBy("title_key").agg(F.array_sort(F.collect_set("id")).alias("ids")))
    return (gathered.join(repeated, "title_key")
            .select(F.lit(kind).alias("kind"), "title_key", "ids", "n"))


def genre_name_variants(anime: DataFrame, manga: DataFrame) -> DataFrame:
    """``name_key, variants, titles`` for genre names that differ only in case or blanks.

    ``name_key`` is the trimmed, lower-cased name; ``variants`` lists the
    exact spellings in binary order with the number of catalog titles (both
    kinds) carrying each. Such spellings become separate genres in the
    dimension, so they are candidates for cleaning at the source.
    """
    names = (genre_names(anime).select("name").union(genre_names(manga).select("name")))
    per_name = names.groupBy("name").agg(F.count(F.lit(1)).alias("titles"))
    keyed = per_name.withColumn("name_key", title_key(F.col("name")))
    return (keyed.groupBy("name_key")
            .agg(F.array_sort(F.collect_list(F.struct("name", "titles"))).alias("variants"),
                 F.sum("titles").alias("titles"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).drop("_n"))


def studio_name_conflicts(anime: DataFrame) -> DataFrame:
    """``studio_id, names, titles`` for studio ids listed under more than one name.

    ``names`` holds each spelling (NULL included) with the number of catalog
    anime listing the id under it, in binary order of the name.
    """
    listed = anime.select(F.col("id").alias("anime_id"), F.explode(F.array_distinct(
        F.filter("studios", lambda s: s.isNotNull() & s.id.isNotNull()))).alias("s"))
    per_name = (listed.groupBy(F.col("s.id").alias("studio_id"), F.col("s.name").alias("name"))
                .agg(F.count_distinct("anime_id").alias("titles")))
    return (per_name.groupBy("studio_id")
            .agg(F.array_sort(F.collect_list(F.struct("name", "titles"))).alias("names"),
                 F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).drop("_n"))


# What tells the rows of every catalog table apart once generated ids are replaced.
NATURAL_KEYS = {
    "anime": ["id"], "manga": ["id"], "genre": ["name"], "studio": ["id", "name"],
    "statistics": ["endpoint", "title_id"], "anime_genre": ["anime_id", "genre"], "manga_genre": ["manga_id", "genre"],
    "anime_studio": ["anime_id", "studio_id"], "anime_statistics": ["anime_id"], "manga_statistics": ["manga_id"],
}


def without_generated_ids(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Catalog tables with genres by name and statistics by title.

    Genre and statistics ids are positions: one new name or title moves all
    that follow, in these tables and in the bridges to them.
    """
    genre = tables["genre"].select(F.col("id").alias("genre_id"), F.col("name").alias("genre"))
    by_name = {b: tables[b].join(genre, "genre_id").drop("genre_id") for b in ("anime_genre", "manga_genre")}
    by_title = {b: tables[b].drop("statistics_id") for b in ("anime_statistics", "manga_statistics")}
    return {**tables, **by_name, **by_title, "genre": tables["genre"].drop("id"), "statistics": tables["statistics"].drop("id")}


def table_diff(old: DataFrame, new: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """``table_name, added, removed, changed, unchanged`` between two versions of a table.

    Rows are matched by ``keys`` with a full outer join (null-safe keys);
    a matched row is changed when any other column differs (nested values
    compared whole, NULLs equal).
    """
    rest = [c for c in old.columns if c not in keys]
    a = old.select(*keys, F.struct(*rest).alias("_old") if rest else F.lit(True).alias("_old"))
    b = new.select(*[F.col(k).alias(f"_n_{k}") for k in keys],
                   F.struct(*rest).alias("_new") if rest else F.lit(True).alias("_new"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_n_{k}"))
        cond = c if cond is None else cond & c
    j = a.join(b, cond, "full_outer")
    only_new = F.col("_old").isNull()
    only_old = F.col("_new").isNull()
    both = ~only_new & ~only_old
    return j.agg(
        F.count_if(only_new).alias("added"), F.count_if(only_old).alias("removed"),
        F.count_if(both & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed"),
        F.count_if(both & F.col("_old").eqNullSafe(F.col("_new"))).alias("unchanged"),
    ).select(F.lit(table_name).alias("table_name"), "added", "removed", "changed", "unchanged")


def catalog_diff(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Per catalog table: rows added, removed, changed and unchanged from ``old`` to ``new``."""
    old, new = without_generated_ids(old), without_generated_ids(new)
    parts = [table_diff(old[n], new[n], keys, n) for n, keys in NATURAL_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out
