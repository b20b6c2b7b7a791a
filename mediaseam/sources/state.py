"""Collector state: a read-only base snapshot plus append-only deltas.

Rounds never rewrite a store. New documents and not-found ids are appended
as new Parquet files under ``work``; reading a store returns the base table
together with everything appended so far. An append is one Spark job whose
files become visible only when the job commits, so a round stopped half-way
leaves complete appends behind, and rerunning it appends only what is still
missing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.schemas import NOTFOUND, document_schema
from mediaseam.sources import tables as S


class CollectorState:
    def __init__(self, spark: SparkSession, base: str, work: str):
        self.spark = spark
        self.base = base
        self.work = work.rstrip("/")

    def _delta(self, name: str, schema) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.work}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _table(self, name: str, schema) -> DataFrame:
        base = S.read_table(self.spark, self.base, name)
        delta = self._delta(name, schema)
        if delta is None:
            return base
        return base.unionByName(delta.select(*base.columns), allowMissingColumns=True)

    def store(self, kind: str) -> DataFrame:
        return self._table(S.STORE.format(kind=kind), document_schema(kind))

    def recovered(self, kind: str) -> DataFrame:
        return self._table(S.RECOVERED.format(kind=kind), document_schema(kind))

    def notfound(self) -> DataFrame:
        return self._table("notfound_ids", NOTFOUND)

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.work}/{name}")

    def next_file_pos(self, name: str) -> DataFrame:
        """One row ``_start``: the next free ``file_pos`` of a store."""
        return self._store_by_name(name).agg((F.coalesce(F.max("file_pos"), F.lit(-1)) + 1).alias("_start"))

    def _store_by_name(self, name: str) -> DataFrame:
        kind, _, suffix = name.partition("_")
        return self.store(kind) if suffix == "docs" else self.recovered(kind)
