"""Catalog analytics beyond the fixed report pack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaseam.functions.dates import date_value
from mediaseam.operators.documents import genre_names, studio_ids
from mediaseam.operators.ranking import top_k_per_group


# Joins genre names into a set key; the NUL character does not occur in names.
SEP = "\u0000"
# Genres of a set up to which all its parts are listed: 2 ** MAX_GENRES at most.
MAX_GENRES = 12


def genre_set(col: str = "genres") -> F.Column:
    """Sorted distinct non-null genre names of a document (binary order)."""
    return F.array_sort(F.array_distinct(F.filter(F.col(f"{col}.name"), lambda n: n.isNotNull())))


def genre_cooccurrence(docs: DataFrame, kind: str) -> DataFrame:
    """``kind, genre_a, genre_b, titles``: titles carrying both genres of a pair.

    Pairs are formed inside each document's (small) genre array with higher-
    order array functions, so no join is needed; the count is map-side
    combined.
    """
    names = genre_set()
    pairs = F.flatten(F.transform(names, lambda x, i: F.transform(
        F.slice(names, i + 2, F.greatest(F.size(names) - i - 1, F.lit(0))),
        lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b")))))
    return (docs.select(F.inline(pairs))
            .groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("titles"))
            .select(F.lit(kind).alias("kind"), "genre_a", "genre_b", "titles"))


def studio_genre_profile(anime: DataFrame) -> DataFrame:
    """``studio_id, genre_name, anime_count, share`` of each studio's anime per genre."""
    links = studio_ids(anime)
    totals = links.groupBy("studio_id").agg(F.count_distinct("id").alias("studio_total"))
    per = (links.join(genre_names(anime), "id")
           .groupBy("studio_id", F.col("name").alias("genre_name"))
           .agg(F.count_distinct("id").alias("anime_count")))
    return (per.join(totals, "studio_id")
            .select("studio_id", "genre_name", "anime_count",
                    (F.col("anime_count") / F.col("studio_total")).alias("share")))


def yearly_title_trend(docs: DataFrame, kind: str) -> DataFrame:
    """``kind, year, media_type, titles, scored, avg_mean`` per start year."""
    year = F.year(date_value(F.col("start_date")))
    return (docs.select(year.alias("year"), "media_type", "mean").where(F.col("year").isNotNull())
            .groupBy("year", "media_type")
            .agg(F.count(F.lit(1)).alias("titles"), F.count("mean").alias("scored"),
                 F.avg("mean").alias("avg_mean"))
            .select(F.lit(kind).alias("kind"), "year", "media_type", "titles", "scored", "avg_mean"))


def most_listed_per_season(anime: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most listed anime of each (start year, season).

    Ranked with the salted top-k, so one season holding most titles still
    spreads over many tasks.
    """
    rows = anime.select(F.col("start_season.year").alias("year"), F.col("start_season.season").alias("season"),
                        F.col("id").alias("anime_id"), F.col("title").alias("original_title"),
                        F.col("num_list_users").alias("users_listed"))
    rows = rows.where(F.col("year").isNotNull() & F.col("season").isNotNull())
    ranked = top_k_per_group(rows, ["year", "season"],
                             [F.desc_nulls_last("users_listed"), F.asc("anime_id")], k, ["anime_id"])
    return ranked.select("year", "season", "position", "anime_id", "original_title", "users_listed")


def similar_titles_by_genre(anime: DataFrame, k: int = 5, max_genres: int = MAX_GENRES) -> DataFrame:
    """``anime_id, position, other_id, jaccard``: the k most similar other anime.

    ``anime`` has one row per id. Titles with the same genre set are
    interchangeable, so distinct sets are compared, each with its k+1 smallest
    ids. No two sets are paired: every part of a set (its subsets) keeps the
    k+1 titles that hold it with the fewest genres, then the smallest ids. A
    title among a set's most similar ones is always kept by the part that both
    have in common, as whatever comes before it there is at least as similar.
    Only sets of more than ``max_genres`` genres, which have too many parts,
    are compared with all sets that share a genre.
    """
    if k < 1:
        return anime.select(F.col("id").alias("anime_id"), F.lit(0).alias("position"), F.col("id").alias("other_id"),
                            F.lit(0.0).alias("jaccard")).limit(0)
    g = genre_set()
    titles = anime.select("id", g.alias("g")).where(F.size("g") > 0).withColumn("s", F.concat_ws(SEP, "g"))
    members = top_k_per_group(titles, ["s"], [F.asc("id")], k + 1, ["id"])
    # The smallest id of a set stands for it.
    sets = (members.groupBy("s").agg(F.first("g").alias("g"), F.array_sort(F.collect_list("id")).alias("ids"))
            .select("s", "g", "ids", F.col("ids")[0].alias("set"), F.size("g").alias("n")))

    none = F.array(F.array().cast("array<string>"))
    subsets = F.aggregate("g", none, lambda parts, x: F.concat(parts, F.transform(parts, lambda p: F.array_append(p, x))))
    parts = (sets.where(F.col("n") <= max_genres).select("set", "n", "ids", F.explode(subsets).alias("_p"))
             .select("set", "n", "ids", F.concat_ws(SEP, "_p").alias("part"), F.size("_p").alias("common")).where("common > 0"))
    # The first k+1 sets of a part hold its first k+1 titles.
    fewest = top_k_per_group(parts.select("part", "n", "ids", "set"), ["part"], [F.asc("n"), F.asc("set")], k + 1, ["set"])
    pairs = F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct(F.col("n").alias("m"), i.alias("other_id")))))
    holders = fewest.groupBy("part").agg(F.slice(F.array_sort(pairs), 1, k + 1).alias("holders"))
    jaccard = (F.col("common") / (F.col("n") + F.col("m") - F.col("common"))).alias("jaccard")
    near = parts.join(holders, "part").select("set", "n", "common", F.inline("holders")).select("set", "other_id", jaccard)

    carried = sets.select("set", "n", F.explode("g").alias("name"))
    large = carried.where(F.col("n") > max_genres)
    shared = (large.join(carried.select(F.col("set").alias("other"), F.col("n").alias("m"), "name"), "name")
              .groupBy("set", "n", "other", "m").agg(F.count(F.lit(1)).alias("common")))
    back = shared.where(F.col("m") <= max_genres).select(F.col("other").alias("set"), F.col("m").alias("n"),
                                                         F.col("set").alias("other"), F.col("n").alias("m"), "common")
    crossing = (shared.unionByName(back).select("set", "other", jaccard)
                .join(sets.select(F.col("set").alias("other"), "ids"), "other")
                .select("set", F.explode("ids").alias("other_id"), "jaccard"))

    # A title is found by several parts; the largest one is what both sets share.
    scored = near.unionByName(crossing).groupBy("set", "other_id").agg(F.max("jaccard").alias("jaccard"))
    best = (top_k_per_group(scored, ["set"], [F.desc("jaccard"), F.asc("other_id")], k + 1, ["other_id"], salts=1)
            .groupBy("set").agg(F.array_sort(F.collect_list(F.struct("position", "other_id", "jaccard"))).alias("best")))
    others = F.slice(F.filter("best", lambda b: b["other_id"] != F.col("id")), 1, k)
    return (titles.select("id", "s").join(sets.select("s", "set").join(best, "set"), "s")
            .select(F.col("id").alias("anime_id"), F.posexplode(others).alias("position", "_b"))
            .select("anime_id", (F.col("position") + 1).alias("position"), "_b.other_id", "_b.jaccard"))


def genre_synopsis_terms(anime: DataFrame, manga: DataFrame, k: int = 20) -> DataFrame:
    """``genre_name, position, term, titles, share_in, share_out``: words that set a genre's synopses apart.

    Terms are runs of letters, marks and digits in lower case, each once per
    title. They are ranked by how much larger their share of titles is inside
    the genre than outside. Within a genre both shares have fixed denominators,
    so whole numbers decide the order and nothing is rounded.
    """
    runs = F.regexp_extract_all("synopsis", F.lit(r"([\p{L}\p{M}\p{N}]+)"))
    docs = [d.select(F.array_distinct(F.transform(F.coalesce(runs, F.array()), lambda t: F.lower(t))).alias("terms"),
                     F.coalesce(F.array_distinct(F.filter("genres.name", lambda n: n.isNotNull())), F.array()).alias("genres")) for d in (anime, manga)]
    titles = docs[0].union(docs[1])
    overall = titles.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("everywhere"))
    in_genre = titles.select("terms", F.explode("genres").alias("genre_name"))
    sizes = in_genre.groupBy("genre_name").agg(F.count(F.lit(1)).alias("size"))
    counts = (in_genre.select("genre_name", F.explode("terms").alias("term")).groupBy("genre_name", "term")
              .agg(F.count(F.lit(1)).alias("titles")))
    total = titles.agg(F.count(F.lit(1)).alias("total"))        # one row
    rated = (counts.join(overall, "term").join(sizes, "genre_name").crossJoin(F.broadcast(total))
             .withColumn("others", F.col("total") - F.col("size")).withColumn("outside", F.col("everywhere") - F.col("titles")))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    rated = (rated.withColumn("lead", exact("titles") * F.greatest(exact("others"), F.lit(1)) - exact("outside") * exact("size"))
             .where("lead > 0"))
    ranked = top_k_per_group(rated, ["genre_name"], [F.desc("lead"), F.asc("term")], k, ["term"])
    return ranked.select("genre_name", "position", "term", "titles", (F.col("titles") / F.col("size")).alias("share_in"),
                         F.coalesce(F.try_divide("outside", "others"), F.lit(0.0)).alias("share_out"))
