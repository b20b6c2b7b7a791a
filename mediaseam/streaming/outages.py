"""How long titles stay unreachable, kept current as the log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediaseam.functions.instants import utc_day, utc_week
from mediaseam.operators.reconcile import failure_flag
from mediaseam.session import scratch_path
from mediaseam.streaming.common import BatchTable, log_stream, run_available

LANDED = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("seq", T.LongType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("week", T.IntegerType()),
])
# Failures in a row and the answer that ends them, within one day of one title.
PIECES = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("first_seq", T.LongType()), T.StructField("failed_at", T.TimestampType()),
    T.StructField("failures", T.LongType()), T.StructField("answered_at", T.TimestampType()),
    T.StructField("answer_status", T.IntegerType()),
])


def join_pieces(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Join consecutive pieces of each key up to the answer that ends them.

    A piece that nothing answered goes on in the next one. An answer without a
    failure before it is a piece with 0 failures; of those only a key's first
    is kept, as it may end what came before.
    """
    order = Window.partitionBy(*keys).orderBy("failed_at", "first_seq")
    ended = F.lag(F.col("answered_at").isNotNull(), 1, False).over(order)
    numbered = pieces.withColumn("_ended", ended.cast("int")).withColumn("_no", F.sum("_ended").over(order))
    return (numbered.groupBy(*keys, "_no")
            .agg(F.min(F.struct("failed_at", "first_seq")).alias("_first"), F.sum("failures").alias("failures"),
                 F.max(F.struct("answered_at", "answer_status")).alias("_answer"))
            .where((F.col("failures") > 0) | (F.col("_no") == 0))
            .select(*keys, "_first.first_seq", "_first.failed_at", "failures", "_answer.answered_at", "_answer.answer_status"))


def day_pieces(rows: DataFrame) -> DataFrame:
    """Pieces per title and UTC day from landed rows; repeated rows count once."""
    failed = failure_flag()
    points = rows.dropDuplicates(["kind", "id", "day", "seq"]).select(
        "kind", "id", "day", F.col("seq").alias("first_seq"), F.col("fetched_at").alias("failed_at"),
        failed.cast("bigint").alias("failures"), F.when(~failed, F.col("fetched_at")).alias("answered_at"),
        F.when(~failed, F.col("http_status")).alias("answer_status"))
    return join_pieces(points, ["kind", "id", "day"])


def stream_fetch_outages(spark: SparkSession, base: str, work: str | None = None,
                         source: str | None = None) -> DataFrame:
    """``kind, id, first_seq, failed_at, failures, answered_at, answer_status`` per outage.

    An outage runs from a title's first failed fetch to its next answer. Each
    micro-batch recomputes the title days it touched, reading the landed rows of
    their weeks alone, so a late row can extend, split or end an outage. A title
    with a large share of the log is split by days; what is joined per title
    is only the pieces of its days.
    """
    work = (work or scratch_path(spark, "stream-outages")).rstrip("/")
    landed = BatchTable(spark, f"{work}/landed", LANDED, part="week")
    pieces = BatchTable(spark, f"{work}/pieces", PIECES, keys=["kind", "id", "day"])

    def fold(batch: DataFrame, batch_id: int) -> None:
        landed.write(batch, batch_id)
        touched = batch.select("kind", "id", "day").distinct()
        rows = landed.touched_parts(batch_id).join(touched, ["kind", "id", "day"], "left_semi")
        pieces.write(day_pieces(rows), batch_id)

    stream = log_stream(spark, source or base).select(
        "kind", "id", "seq", "http_status", "fetched_at", utc_day(F.col("fetched_at")).alias("day"),
        utc_week(F.col("fetched_at")).alias("week"))
    run_available(stream, fold, f"{work}/_checkpoint")
    current = pieces.latest_per_key(["kind", "id", "day"]).drop("day")
    return join_pieces(current, ["kind", "id"]).where("failures > 0")
