"""Shared pieces of the response-log streams.

The log lands as Parquet files in a folder. Each job reads it with
``readStream`` and folds every micro-batch with ``foreachBatch`` into tables
keyed by batch id: batch ``n`` reads only what batches ``< n`` wrote and
overwrites only its own ``batch=n`` folder. A batch replayed after a failure
therefore rewrites exactly the same output, and the checkpoint guarantees
that each landed file is folded by exactly one committed batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediaseam.schemas import FETCH_LOG

# Files of the response log inside its landing folder.
LOG_GLOB = "fetch_log*.parquet"
# Landed files folded per micro-batch; None folds everything available at once.
MAX_FILES_PER_TRIGGER = None


def log_stream(spark: SparkSession, source: str, glob: str = LOG_GLOB,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed log files under ``source``: single files and folders of part files alike."""
    reader = spark.readStream.schema(FETCH_LOG)
    max_files_per_trigger = max_files_per_trigger or MAX_FILES_PER_TRIGGER
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source.rstrip('/')}/{glob}")


def run_available(stream: DataFrame, process, checkpoint: str) -> None:
    """Fold everything that has landed, then stop (a restartable batch-like run)."""
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# Micro-batches between two snapshots of a batch-keyed table.
SNAPSHOT_EVERY = 16


class BatchTable:
    """A Parquet table partitioned by the micro-batch that wrote each part.

    ``keys`` names the columns whose latest batch holds the current row(s)
    (tables that are only appended to have no keys). Every ``snapshot_every``
    batches the current state is written once under ``snapshots/upto=<n>``,
    so later batches read that snapshot plus the newer batch folders instead
    of the whole history. A snapshot is used only by batches after it, so a
    replayed batch still sees exactly the state before itself.

    ``part`` names a column whose values get folders of their own, so that a
    filter on it leaves the other folders unread; such a table has no snapshots.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 keys: list[str] | None = None, snapshot_every: int | None = None, part: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.part = part
        self.snapshot_every = 0 if part else SNAPSHOT_EVERY if snapshot_every is None else snapshot_every
        self.full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.select(*self.schema.fieldNames()).write.mode("overwrite").partitionBy(*[self.part] if self.part else [])
         .parquet(f"{self.path}/batches/batch={batch_id}"))
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            self._snapshot(batch_id)

    def _batches(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.full).option("basePath", f"{self.path}/batches").parquet(
                f"{self.path}/batches")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.full)

    def _snapshot_id(self) -> int:
        try:
            return int(self.spark.read.text(f"{self.path}/_snapshot").first()["value"])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1
        except TypeError:
            return -1

    def _snapshot(self, upto: int) -> None:
        state = self._current(self.read(upto + 1))
        state.write.mode("overwrite").parquet(f"{self.path}/snapshots/upto={upto}")
        self.spark.createDataFrame([(str(upto),)], "value string").coalesce(1).write.mode(
            "overwrite").text(f"{self.path}/_snapshot")

    def _current(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return rows
        last = rows.groupBy(*self.keys).agg(F.max("batch").alias("batch"))
        return rows.join(last, self.keys + ["batch"], "left_semi")

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of all batches (or of batches ``< before``), with their ``batch``."""
        snap = self._snapshot_id()
        if snap >= 0 and (before is None or snap < before):
            base = self.spark.read.schema(self.full).parquet(f"{self.path}/snapshots/upto={snap}")
            newer = self._batches().where(F.col("batch") > snap)
            rows = base.unionByName(newer)
        else:
            rows = self._batches()
        return rows if before is None else rows.where(F.col("batch") < before)

    def touched_parts(self, batch_id: int) -> DataFrame:
        """Rows up to ``batch_id`` in the parts that this batch wrote to.

        The parts' values are few (periods of time in one batch) and known
        before the read is planned, so only their folders are listed and read.
        """
        written = self.read(batch_id + 1).where(F.col("batch") == batch_id).select(self.part).distinct()
        return self.read(batch_id + 1).where(F.col(self.part).isin([row[0] for row in written.collect()]))

    def before(self, batch_id: int) -> DataFrame:
        return self.read(batch_id)

    def latest_per_key(self, keys: list[str]) -> DataFrame:
        """Rows written by the latest batch that wrote each key."""
        rows = self.read()
        last = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
        return rows.join(last, keys + ["batch"], "left_semi").drop("batch")
