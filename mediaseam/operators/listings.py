"""Stored seasonal listing pages: walking, completeness and fetch targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediaseam.schemas import SEASON_BODY


def walked_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``included`` and ``has_next`` flags, once per (crawl_id, page_no).

    A page is included when every page before it exists, succeeded and had a
    next link, and it exists and succeeded itself. The window sees the pages
    of one crawl (a listing's page count), never the entries.
    """
    body = F.from_json("body", SEASON_BODY)
    p = (pages.dropDuplicates(["crawl_id", "page_no"])
         .select("crawl_id", "year", "season", "page_no", "http_status", "fetched_at",
                 body.alias("b")))
    ok = (F.col("http_status") == 200) & F.col("b").isNotNull()
    has_next = F.col("b.paging.next").isNotNull()
    w = Window.partitionBy("crawl_id").orderBy("page_no")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    blocked = F.coalesce(F.sum(F.when(ok & has_next, 0).otherwise(1)).over(earlier), F.lit(0))
    contiguous = F.col("page_no") == F.row_number().over(w) - 1
    return p.select("*", (ok & contiguous & (blocked == 0)).alias("included"), has_next.alias("has_next"))


def listed_entries(pages: DataFrame) -> DataFrame:
    """The entries of included pages, with the time at which their page was fetched."""
    inc = walked_pages(pages).where("included")
    return inc.select("crawl_id", "year", "season", "page_no", "fetched_at",
                      F.posexplode("b.data").alias("position", "entry")).select(
        "crawl_id", "year", "season", "page_no", "fetched_at", "position",
        F.col("entry.node.id").alias("anime_id"), F.col("entry.node.title").alias("title"))


def season_listing_flatten(pages: DataFrame) -> DataFrame:
    """``crawl_id, year, season, page_no, position, anime_id, title`` of included pages."""
    return listed_entries(pages).drop("fetched_at")


def season_listing_latest(pages: DataFrame) -> DataFrame:
    """The latest complete crawl per (year, season) with its page and entry counts."""
    walked = walked_pages(pages)
    per_crawl = walked.groupBy("crawl_id").agg(
        F.first(F.when(F.col("page_no") == 0, F.col("year")), ignorenulls=True).alias("year"),
        F.first(F.when(F.col("page_no") == 0, F.col("season")), ignorenulls=True).alias("season"),
        F.max(F.when(F.col("page_no") == 0, F.col("fetched_at"))).alias("crawled_at"),
        F.count_if("included").cast("int").alias("n_pages"),
        F.sum(F.when(F.col("included") & F.col("b.data").isNotNull(), F.size("b.data")).otherwise(0))
        .cast("bigint").alias("n_entries"),
        F.max(F.col("included") & ~F.col("has_next")).alias("complete"))
    best = (per_crawl.where("complete")
            .groupBy("year", "season")
            .agg(F.max(F.struct("crawled_at", "crawl_id", "n_pages", "n_entries")).alias("_b")))
    return best.select("year", "season", F.col("_b.crawl_id").alias("crawl_id"),
                       F.col("_b.crawled_at").alias("crawled_at"), F.col("_b.n_pages").alias("n_pages"),
                       F.col("_b.n_entries").alias("n_entries"))


def season_listing_unfetched(pages: DataFrame, known_anime_ids: DataFrame) -> DataFrame:
    """``anime_id, n_crawls, first_listed_at`` for listed anime the collector does not know."""
    inc = walked_pages(pages).where("included")
    listed = inc.select("crawl_id", "fetched_at", F.explode("b.data.node.id").alias("anime_id"))
    return (listed.where(F.col("anime_id").isNotNull())
            .join(known_anime_ids.select(F.col("id").alias("anime_id")), "anime_id", "left_anti")
            .groupBy("anime_id").agg(F.count_distinct("crawl_id").alias("n_crawls"),
                                     F.min("fetched_at").alias("first_listed_at")))
