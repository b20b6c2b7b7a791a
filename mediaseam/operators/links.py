"""Links between the anime and the manga of one name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaseam.operators.quality import title_key
from mediaseam.session import shared_dir

# Anime-manga pairs of one name that are looked at singly; titles of a name with more are counted in groups.
PAIRS = 10_000


def title_names(docs: DataFrame) -> DataFrame:
    """``id, name``: each title's distinct names, trimmed and in lower case, whichever field holds them."""
    other = F.col("alternative_titles")
    held = F.concat(F.array("title", other["en"], other["ja"]), F.coalesce(other["synonyms"], F.array().cast("array<string>")))
    names = F.array_distinct(F.transform(held, title_key))
    return docs.select("id", F.explode(F.filter(names, lambda n: n.isNotNull() & (n != ""))).alias("name")).distinct()


def name_links(anime: DataFrame, manga: DataFrame, pairs: int = PAIRS) -> DataFrame:
    """``anime_id, manga_id, shared_names, candidates``: the manga that shares most names with each anime.

    ``candidates`` counts the manga that share that many; ``manga_id`` is null if there are several.

    A name that very many titles bear would pair them all. Such crowded names
    are compared between the different sets of them that titles bear, with the
    number and the id sum of each set's manga. Pairs that also share another
    name are taken out of these sums again, so the result is exact, and the id
    sum of a single remaining manga is its id.
    """
    shared_dir(anime.sparkSession)
    names = [title_names(docs) for docs in (anime, manga)]
    held = [n.groupBy("name").agg(F.count(F.lit(1)).alias(c)) for n, c in zip(names, ("anime", "manga"))]
    common = held[0].join(held[1], "name").select("name", (F.col("anime") * F.col("manga") > pairs).alias("crowded"))
    a, m = [n.join(common, "name").withColumnRenamed("id", c).checkpoint() for n, c in zip(names, ("anime_id", "manga_id"))]
    crowds_a, crowds_m = [n.where("crowded").groupBy(c).agg(F.array_sort(F.collect_list("name")).alias(s))
                          for n, c, s in ((a, "anime_id", "mine"), (m, "manga_id", "theirs"))]
    overlap = F.coalesce(F.size(F.array_intersect("mine", "theirs")), F.lit(0))
    figures = [F.count(F.lit(1)).alias("n"), F.sum(F.col("manga_id").cast("decimal(20,0)")).alias("ids")]

    single = (a.where("not crowded").join(m.where("not crowded").select("name", "manga_id"), "name")
              .groupBy("anime_id", "manga_id").agg(F.count(F.lit(1)).alias("single"))
              .join(crowds_a, "anime_id", "left").join(crowds_m, "manga_id", "left")
              .select("anime_id", "manga_id", "single", F.when(F.col("mine").isNull() | F.col("theirs").isNull(), 0)
                      .otherwise(overlap).alias("crowded")))
    singly = single.groupBy("anime_id", (F.col("single") + F.col("crowded")).alias("shared")).agg(*figures)

    sets_a, sets_m = crowds_a.select("mine").distinct(), crowds_m.groupBy("theirs").agg(*figures)
    meeting = (sets_a.select("mine", F.explode("mine").alias("name")).join(
        sets_m.select("theirs", "n", "ids", F.explode("theirs").alias("name")), "name")
        .where(F.col("name") == F.array_intersect("mine", "theirs")[0]))        # every two sets once
    levels = meeting.groupBy("mine", overlap.alias("shared")).agg(F.sum("n").alias("n"), F.sum("ids").alias("ids"))
    known = single.where("crowded > 0").groupBy("anime_id", F.col("crowded").alias("shared")).agg(
        F.count(F.lit(1)).alias("known"), F.sum(F.col("manga_id").cast("decimal(20,0)")).alias("known_ids"))
    in_groups = (crowds_a.join(levels, "mine").join(known, ["anime_id", "shared"], "left")
                 .select("anime_id", F.col("shared").cast("bigint").alias("shared"), (F.col("n") - F.coalesce("known", F.lit(0))).alias("n"),
                         (F.col("ids") - F.coalesce("known_ids", F.lit(0))).alias("ids")).where("n > 0"))

    every = singly.unionByName(in_groups).groupBy("anime_id", "shared").agg(F.sum("n").alias("n"), F.sum("ids").alias("ids"))
    best = every.groupBy("anime_id").agg(F.max(F.struct("shared", "n", "ids")).alias("best"))
    return best.select("anime_id", F.when(F.col("best.n") == 1, F.col("best.ids").cast("bigint")).alias("manga_id"),
                       F.col("best.shared").cast("int").alias("shared_names"), F.col("best.n").alias("candidates"))


def with_related(anime: DataFrame, manga: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The anime and manga tables with the ids of linked titles, as JSON arrays, in the related-title columns.

    A manga's list names every anime linked to it and is as long as they are many.
    """
    found = links.where("manga_id is not null")
    to_manga = found.select(F.col("anime_id").alias("id"), F.to_json(F.array("manga_id")).alias("_related"))
    to_anime = found.groupBy(F.col("manga_id").alias("id")).agg(F.to_json(F.array_sort(F.collect_list("anime_id"))).alias("_related"))
    return tuple(table.join(related, "id", "left").withColumn(column, F.col("_related")).select(*table.columns)
                 for table, related, column in ((anime, to_manga, "related_manga"), (manga, to_anime, "related_anime")))
