"""What changed between two refreshes: chart places, catalog rows, stored documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediaseam.operators.documents import first_copies
from mediaseam.operators.quality import NATURAL_KEYS, without_generated_ids
from mediaseam.operators.reconcile import usable_documents

# User counts per bucket when chart places are summed up.
USERS_WIDTH = 1 << 16

# Columns that become ``key_id`` and ``key_text`` of each catalog table's rows.
REPORTED_KEYS = {
    "anime": ("id", None), "manga": ("id", None), "genre": (None, "name"), "studio": ("id", "name"),
    "statistics": ("title_id", "endpoint"), "anime_genre": ("anime_id", "genre"), "manga_genre": ("manga_id", "genre"),
    "anime_studio": ("anime_id", "studio_id"), "anime_statistics": ("anime_id", None), "manga_statistics": ("manga_id", None),
}


def chart_positions(docs: DataFrame) -> DataFrame:
    """``id, users, position`` of the titles with a user count; equal counts share a position.

    Titles are counted per user count first. The titles above a count are those
    above its bucket of counts and those above it inside the bucket, so no
    window holds more than a bucket or one row per bucket.
    """
    placed = docs.select("id", F.col("num_list_users").alias("users")).where(F.col("users").isNotNull())
    levels = placed.groupBy("users").agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", F.floor(F.col("users") / USERS_WIDTH))
    earlier = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    above = (levels.groupBy("bucket").agg(F.sum("n").alias("n"))
             .select("bucket", earlier(Window.orderBy(F.desc("bucket"))).alias("above")))
    positions = (levels.withColumn("inside", earlier(Window.partitionBy("bucket").orderBy(F.desc("users")))).join(above, "bucket")
                 .select("users", (F.col("above") + F.col("inside") + 1).alias("position")))
    return placed.join(positions, "users").select("id", "users", "position")


def chart_movement(old: DataFrame, new: DataFrame, kind: str) -> DataFrame:
    """Places and users that ``kind``'s titles gained from the ``old`` to the ``new`` documents."""
    before = chart_positions(old).select("id", F.col("users").alias("old_users"), F.col("position").alias("old_position"))
    after = chart_positions(new).select("id", F.col("users").alias("new_users"), F.col("position").alias("new_position"))
    return before.join(after, "id", "full_outer").select(
        F.lit(kind).alias("kind"), "id", "old_position", "new_position",
        (F.col("old_position") - F.col("new_position")).alias("places_gained"),
        (F.col("new_users").cast("bigint") - F.col("old_users")).alias("users_gained"))


def differing(columns: list[str], old: str, new: str) -> Column:
    """Names of the ``columns`` whose values in the structs ``old`` and ``new`` differ, ascending."""
    return F.array_compact(F.array(*[F.when(~F.col(old)[c].eqNullSafe(F.col(new)[c]), F.lit(c)) for c in sorted(columns)])
                           ).cast("array<string>")


def row_changes(old: DataFrame, new: DataFrame, table_name: str) -> DataFrame:
    """``table_name, key_id, key_text, change, changed_columns`` for the rows that differ."""
    key_id, key_text = [F.lit(None) if c is None else F.col(c) for c in REPORTED_KEYS[table_name]]
    rest = [c for c in old.columns if c not in NATURAL_KEYS[table_name]]

    def keyed(table: DataFrame, side: str) -> DataFrame:
        return table.select(key_id.cast("bigint").alias(f"{side}_id"), key_text.cast("string").alias(f"{side}_text"),
                            F.struct(F.lit(True).alias("_there"), *rest).alias(side))

    both = keyed(old, "old").join(keyed(new, "new"), F.col("old_id").eqNullSafe(F.col("new_id"))
                                  & F.col("old_text").eqNullSafe(F.col("new_text")), "full_outer")
    names = differing(rest, "old", "new")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(names) > 0, "changed"))
    return (both.select(F.lit(table_name).alias("table_name"), F.coalesce("old_id", "new_id").alias("key_id"),
                        F.coalesce("old_text", "new_text").alias("key_text"), change.alias("change"), names.alias("names"))
            .where(F.col("change").isNotNull())
            .select("table_name", "key_id", "key_text", "change",
                    F.when(F.col("change") == "changed", F.col("names")).alias("changed_columns")))


def catalog_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Every catalog row added, removed or changed from ``old`` to ``new``, matched by natural keys."""
    old, new = without_generated_ids(old), without_generated_ids(new)
    out = None
    for name in REPORTED_KEYS:
        part = row_changes(old[name], new[name], name)
        out = part if out is None else out.union(part)
    return out


def newer_documents(store: DataFrame, log: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    """``id, old, new, seq``: stored documents and the fetched ones that are to replace them.

    The latest update of each title is found from narrow columns; only the
    bodies that win are read whole. ``new`` is null where the stored document stays.
    """
    time = lambda text: text.try_cast("timestamp")
    mine = log.where(F.col("kind") == kind)
    stamped = (usable_documents(mine.withColumn("seq", F.struct("seq", time(F.get_json_object("body", "$.updated_at")).alias("at"))))
               .select("id", "seq.*").where(F.col("at").isNotNull()))
    latest = stamped.groupBy("id").agg(F.max(F.struct("at", "seq")).alias("last"))
    stored = first_copies(store)
    wins = (stored.select("id", time(F.col("updated_at")).alias("stored_at")).join(latest, "id")
            .where(F.col("stored_at").isNull() | (F.col("last.at") > F.col("stored_at"))).select("id", F.col("last.seq").alias("seq")))
    body = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields if f.name not in ("id", "file_pos")])
    fetched = (mine.select("seq", "body").join(wins, "seq").dropDuplicates(["seq"])
               .select("id", "seq", F.from_json("body", body).alias("new")))
    return stored.select("id", F.struct(*store.columns).alias("old")).join(fetched, "id", "left")


def updated_store(pairs: DataFrame, columns: list[str]) -> DataFrame:
    """The store after replacing; a new document keeps the id and place of the old one."""
    kept = ("id", "file_pos")
    return pairs.select(*[F.col("old")[c].alias(c) if c in kept else
                          F.when(F.col("seq").isNull(), F.col("old")[c]).otherwise(F.col("new")[c]).alias(c) for c in columns])


def replaced_documents(pairs: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    """``kind, id, seq, old_updated_at, new_updated_at, changed`` of the replaced documents."""
    time = lambda side: F.col(side)["updated_at"].try_cast("timestamp").alias(f"{side}_updated_at")
    return pairs.where(F.col("seq").isNotNull()).select(
        F.lit(kind).alias("kind"), "id", "seq", time("old"), time("new"),
        differing([c for c in columns if c not in ("id", "file_pos")], "old", "new").alias("changed"))


def author_tables(manga: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Authors (``id, first_name, last_name``) and their credits (``manga_id, author_id, role``)."""
    listed = (manga.select(F.col("id").alias("manga_id"), F.explode("authors").alias("a")).where(F.col("a.id").isNotNull()))
    return (listed.select("a.id", "a.first_name", "a.last_name").distinct(),
            listed.select("manga_id", F.col("a.id").alias("author_id"), "a.role").distinct())


def author_credits(authors: DataFrame, credits: DataFrame, manga: DataFrame) -> DataFrame:
    """Works and average score of every author, a manga counted once however often it credits them."""
    works = credits.select("manga_id", "author_id").distinct().join(manga.select(F.col("id").alias("manga_id"), "mean"), "manga_id")
    figures = works.groupBy("author_id").agg(F.count(F.lit(1)).alias("manga_count"), F.count("mean").alias("scored"),
                                             F.avg("mean").alias("average_mean"))
    return (authors.withColumnRenamed("id", "author_id").join(figures, "author_id")
            .select("author_id", "first_name", "last_name", "manga_count", "scored", "average_mean"))


def report_entries(anime: DataFrame, manga: DataFrame) -> DataFrame:
    """``kind, id, entries``: where each title is counted, as ``report`` and ``entry``.

    Entries are genre names of both kinds and an anime's studio ids and start
    season, each once per title; a title without any has an empty list.
    """
    def entries(report: str, values: Column) -> Column:
        values = F.array_distinct(F.filter(values, lambda v: v.isNotNull()))
        return F.coalesce(F.transform(values, lambda v: F.struct(F.lit(report).alias("report"), v.cast("string").alias("entry"))), F.array())

    counted = F.concat(entries("anime_per_genre", F.col("genres.name")), entries("anime_per_studio", F.col("studios.id")),
                       entries("season_distribution", F.array("start_season.season")))
    return (anime.select(F.lit("anime").alias("kind"), "id", F.array_sort(counted).alias("entries"))
            .union(manga.select(F.lit("manga"), "id", F.array_sort(entries("manga_per_genre", F.col("genres.name"))))))


def count_entries(titles: DataFrame) -> DataFrame:
    """``report, entry, count`` of titles."""
    return titles.select(F.inline("entries")).groupBy("report", "entry").agg(F.count(F.lit(1)).alias("count"))


def entry_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``report, entry, gained, lost`` from the titles whose entries differ between two states."""
    both = (old.select("kind", "id", F.col("entries").alias("_old")).join(new.select("kind", "id", F.col("entries").alias("_new")), ["kind", "id"], "full")
            .where(~F.col("_old").eqNullSafe(F.col("_new"))))
    none = F.array().cast("array<struct<report: string, entry: string>>")
    before, after = F.coalesce("_old", none), F.coalesce("_new", none)
    signed = lambda entries, sign: F.transform(entries, lambda e: F.struct(e["report"].alias("report"), e["entry"].alias("entry"), F.lit(sign).alias("sign")))
    return (both.select(F.inline(F.concat(signed(F.array_except(after, before), 1), signed(F.array_except(before, after), -1))))
            .groupBy("report", "entry").agg(F.count_if(F.col("sign") > 0).alias("gained"), F.count_if(F.col("sign") < 0).alias("lost")))


def state_name(titles: DataFrame) -> str:
    """A name that two states share only if all their titles have the same entries."""
    row = titles.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("kind", "id", "entries"))).first()
    return f"{row[0]}-{(row[1] or 0) & ((1 << 64) - 1):016x}"
