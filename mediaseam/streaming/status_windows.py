"""Hourly response counts per kind and status, kept current as the log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediaseam.functions.instants import utc_hour_start, utc_week
from mediaseam.session import scratch_path
from mediaseam.streaming.common import BatchTable, log_stream, run_available

LANDED = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("kind", T.StringType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("id", T.LongType()),
    T.StructField("seq", T.LongType()), T.StructField("week", T.IntegerType()),
])
COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("kind", T.StringType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("responses", T.LongType()),
    T.StructField("ids", T.LongType()),
])


def window_counts(rows: DataFrame) -> DataFrame:
    """``window_start, kind, http_status, responses, ids`` from landed rows."""
    return (rows.groupBy("window_start", "kind", "http_status")
            .agg(F.count_distinct("seq").alias("responses"), F.count_distinct("id").alias("ids")))


def stream_fetch_status_windows(spark: SparkSession, base: str, work: str | None = None,
                                source: str | None = None) -> DataFrame:
    """Tumbling one-hour windows of ``fetched_at``; late rows update their own window.

    Each micro-batch lands its rows, however late they are, and recomputes
    only the windows it touched, reading the landed rows of their weeks alone;
    distinct counts make a replayed or redelivered row harmless.
    """
    work = (work or scratch_path(spark, "stream-windows")).rstrip("/")
    landed = BatchTable(spark, f"{work}/landed", LANDED, part="week")
    counts = BatchTable(spark, f"{work}/counts", COUNTS, keys=["window_start", "kind", "http_status"])

    def fold(batch: DataFrame, batch_id: int) -> None:
        landed.write(batch, batch_id)
        touched = batch.select("window_start").distinct()
        rows = landed.touched_parts(batch_id).join(touched, "window_start", "left_semi")
        counts.write(window_counts(rows), batch_id)

    stream = (log_stream(spark, source or base)
              .select(utc_hour_start(F.col("fetched_at")).alias("window_start"), "kind", "http_status",
                      "id", "seq", utc_week(F.col("fetched_at")).alias("week")))
    run_available(stream, fold, f"{work}/_checkpoint")
    return counts.latest_per_key(["window_start", "kind", "http_status"])
