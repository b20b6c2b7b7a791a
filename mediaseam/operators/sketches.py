"""Approximate aggregates: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaseam.functions.instants import utc_day
from mediaseam.operators.documents import genre_names
from mediaseam.operators.reconcile import distinct_responses

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_daily_distinct_ids(log: DataFrame) -> DataFrame:
    """``day, kind, responses, approx_ids`` per UTC day of ``fetched_at``."""
    rows = distinct_responses(log, "kind", "id", "fetched_at")
    return (rows.groupBy(utc_day(F.col("fetched_at")).alias("day"), "kind")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.approx_count_distinct("id", DISTINCT_RSD).alias("approx_ids")))


def approx_score_quantiles_by_genre(anime: DataFrame) -> DataFrame:
    """``genre_name, n_scored, p50, p90`` of anime mean score per genre."""
    scored = anime.where(F.col("mean").isNotNull()).select("id", "mean")
    per = genre_names(anime).join(scored, "id")
    q = F.percentile_approx("mean", [0.5, 0.9], QUANTILE_ACCURACY)
    return (per.groupBy(F.col("name").alias("genre_name"))
            .agg(F.count(F.lit(1)).alias("n_scored"), q.alias("_q"))
            .select("genre_name", "n_scored", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def heavy_fetch_ids(log: DataFrame, share: float = 0.01) -> DataFrame:
    """``kind, id, approx_rows`` for titles taking at least ``share`` of all responses.

    Per-title counts are combined map-side in the same pass that yields the
    total; the total is a one-row frame, so joining it is a broadcast of one
    row. The counts are exact, which is within any approximation bound.
    """
    rows = distinct_responses(log, "kind", "id")
    per = rows.groupBy("kind", "id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = per.agg(F.sum("approx_rows").alias("_n"))
    return (per.crossJoin(F.broadcast(total)).where(F.col("approx_rows") >= F.col("_n") * share)
            .select("kind", "id", "approx_rows"))
