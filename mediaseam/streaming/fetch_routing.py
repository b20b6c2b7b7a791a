"""Fold the response log, as a stream in landing order, into stores and the not-found list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediaseam.operators import reconcile as C
from mediaseam.schemas import KINDS, document_schema
from mediaseam.session import scratch_path
from mediaseam.sources import tables as S
from mediaseam.streaming.common import BatchTable, log_stream, run_available

OUTCOMES = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("seq", T.LongType()),
])


def stream_fetch_routing(spark: SparkSession, base: str, work: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Append new documents and 404 ids as responses stream in; survive restarts.

    ``base`` holds the starting stores and not-found list; ``source`` is the
    log's landing folder (default ``base``). Appended documents go to
    ``<work>/<kind>_docs``, new not-found ids to ``<work>/notfound_ids``, and
    the decisions to ``<work>/outcomes``; all are batch-keyed. Returns every
    appended item: ``kind, id, outcome, seq``.
    """
    work = (work or scratch_path(spark, "stream-routing")).rstrip("/")
    outcomes = BatchTable(spark, f"{work}/outcomes", OUTCOMES)
    docs = {k: BatchTable(spark, f"{work}/{k}_docs", document_schema(k)) for k in KINDS}
    notfound = BatchTable(spark, f"{work}/notfound_ids", T.StructType([
        T.StructField("id", T.LongType()), T.StructField("kind", T.StringType())]))
    start_stores = {k: S.store(spark, base, k) for k in KINDS}
    start_notfound = S.notfound(spark, base)

    def fold(batch: DataFrame, batch_id: int) -> None:
        earlier = outcomes.before(batch_id)
        known_docs = earlier.where(F.col("outcome") == "document").select("kind", "id")
        for k, s in start_stores.items():
            known_docs = known_docs.union(C.tagged_ids(s, k))
        # Only ids listed at the start keep documents out, whatever has landed since.
        listed = earlier.where(F.col("outcome") == "not_found").select("id", "kind")
        decided = C.round_outcomes(batch, known_docs, start_notfound, listed)
        outcomes.write(decided, batch_id)
        written = outcomes.read(batch_id + 1).where(F.col("batch") == batch_id).drop("batch")
        for k in KINDS:
            prior = start_stores[k].select("file_pos").union(docs[k].before(batch_id).select("file_pos"))
            first_pos = prior.agg((F.coalesce(F.max("file_pos"), F.lit(-1)) + 1).alias("_start"))
            docs[k].write(C.appended_documents(batch, written, k, document_schema(k), first_pos), batch_id)
        notfound.write(written.where(F.col("outcome") == "not_found").select("id", "kind"), batch_id)

    run_available(log_stream(spark, source or base), fold, f"{work}/_checkpoint")
    return outcomes.read().drop("batch")
