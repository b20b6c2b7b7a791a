"""Sessions of failed fetches per title, maintained as the log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediaseam.functions.instants import utc_day, utc_week
from mediaseam.session import scratch_path
from mediaseam.streaming.common import BatchTable, log_stream, run_available

# A session ends when the next failure comes more than this long after the previous one.
GAP_SECONDS = 3600
SESSIONS = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("session_start", T.TimestampType()), T.StructField("session_end", T.TimestampType()),
    T.StructField("failures", T.LongType()), T.StructField("statuses", T.ArrayType(T.IntegerType())),
])


def merge_intervals(items: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``[session_start, session_end]`` items of each key whose gap is at most the session gap.

    Items sorted by start open a new session when they start more than the
    gap after the latest end seen so far; counts add up and status sets unite.
    """
    w = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("session_start") > reach + F.expr(f"INTERVAL {GAP_SECONDS} SECONDS")), 1).otherwise(0)
    grouped = items.withColumn("_open", opens).withColumn(
        "_session", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (grouped.groupBy(*keys, "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("failures").alias("failures"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("statuses")))).alias("statuses"))
            .drop("_session"))


def sessionize(failures: DataFrame) -> DataFrame:
    """Sessions from failure rows ``kind, id, fetched_at, http_status``.

    Rows are first merged within (title, UTC day) so a title with a large
    share of all failures is split over many tasks; the day pieces are then
    merged per title, which sees only a few pieces per day.
    """
    points = failures.select("kind", "id", F.col("fetched_at").alias("session_start"),
                             F.col("fetched_at").alias("session_end"), F.lit(1).cast("bigint").alias("failures"),
                             F.array(F.col("http_status")).alias("statuses"),
                             utc_day(F.col("fetched_at")).alias("_day"))
    pieces = merge_intervals(points, ["kind", "id", "_day"]).drop("_day")
    return merge_intervals(pieces, ["kind", "id"])


def stream_rate_limit_streaks(spark: SparkSession, base: str, work: str | None = None,
                              source: str | None = None) -> DataFrame:
    """``kind, id, session_start, session_end, failures, statuses`` of failure bursts.

    Each micro-batch merges its new failures into the current sessions of the
    titles it touches; only those titles' sessions are rewritten.
    """
    work = (work or scratch_path(spark, "stream-streaks")).rstrip("/")
    sessions = BatchTable(spark, f"{work}/sessions", SESSIONS, keys=["kind", "id"])

    landed = BatchTable(spark, f"{work}/landed", T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("week", T.IntegerType())]), part="week")

    def fold(batch: DataFrame, batch_id: int) -> None:
        # A response delivered again counts once, however late its copy lands.
        landed.write(batch, batch_id)
        earlier = landed.touched_parts(batch_id).where(F.col("batch") < batch_id)
        batch = batch.dropDuplicates(["seq"]).join(earlier.select("seq"), "seq", "left_anti")
        fresh = sessionize(batch)
        touched = fresh.select("kind", "id").distinct()
        prior = sessions.before(batch_id)
        last = prior.groupBy("kind", "id").agg(F.max("batch").alias("batch"))
        current = prior.join(last, ["kind", "id", "batch"], "left_semi").drop("batch").join(
            touched, ["kind", "id"], "left_semi")
        sessions.write(merge_intervals(current.unionByName(fresh), ["kind", "id"]), batch_id)

    stream = (log_stream(spark, source or base)
              .where(~F.col("http_status").isin(200, 404))
              .select("kind", "id", "seq", "http_status", "fetched_at", utc_week(F.col("fetched_at")).alias("week")))
    run_available(stream, fold, f"{work}/_checkpoint")
    return sessions.latest_per_key(["kind", "id"])
