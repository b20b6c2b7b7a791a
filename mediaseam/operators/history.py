"""Version histories of titles, rebuilt from every copy that was ever collected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediaseam.operators.listings import listed_entries
from mediaseam.operators.reconcile import usable_documents
from mediaseam.operators.refreshes import differing

# Where copies come from; of copies with the same update time the first source wins.
SOURCES = ("earlier", "store", "recovered", "response")

# Versions and look-ups meet per title and period of this length, so a title with many of both is split.
PERIOD_DAYS = 30

_KEPT = ("id", "file_pos")


def _instant(text: Column) -> Column:
    return text.try_cast("timestamp")


def version_times(copies: DataFrame) -> DataFrame:
    """``id, source_no, pos, valid_from, valid_to, previous`` of each version.

    ``copies`` holds ``id, source_no, pos, valid_from``. Copies of one moment
    are reduced to the first before the shuffle, and only these narrow rows
    are ordered, never documents.
    """
    first = (copies.where(F.col("valid_from").isNotNull()).groupBy("id", "valid_from")
             .agg(F.min(F.struct("source_no", "pos")).alias("first")))
    order = Window.partitionBy("id").orderBy("valid_from")
    return first.select("id", "first.*", "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
                        F.lag("valid_from").over(order).alias("previous"))


def title_versions(stores: list[DataFrame], log: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    """``id, valid_from, valid_to, previous, source, document``: every version of ``kind``'s titles.

    ``stores`` are the document stores in the order of ``SOURCES``; responses
    come last. Copies without a readable update time are left out. Repeated
    rows have no effect. Only the responses that became a version are parsed whole.
    """
    fields = [f for f in schema.fields if f.name not in _KEPT]
    names = [f.name for f in fields]
    response = len(stores)
    mine = log.where((F.col("kind") == kind) & (F.col("http_status") == 200))
    stamped = usable_documents(mine.withColumn("seq", F.struct(
        F.col("seq").alias("pos"), _instant(F.get_json_object("body", "$.updated_at")).alias("valid_from"))))
    copies = stamped.select("id", F.lit(response).alias("source_no"), "seq.*")
    documents = None
    for number, store in enumerate(stores):
        placed = store.select("id", F.lit(number).alias("source_no"), F.col("file_pos").alias("pos"), F.struct(*names).alias("document"))
        copies = copies.union(placed.select("id", "source_no", "pos", _instant(F.col("document.updated_at"))))
        documents = placed if documents is None else documents.union(placed)
    versions = version_times(copies)
    body = T.StructType([T.StructField(f.name, f.dataType, True) for f in fields])
    fetched = (mine.select("id", F.lit(response).alias("source_no"), F.col("seq").alias("pos"), "body")
               .join(versions.where(F.col("source_no") == response), ["id", "source_no", "pos"])
               .dropDuplicates(["id", "source_no", "pos"]).withColumn("document", F.from_json("body", body)))
    stored = documents.join(versions, ["id", "source_no", "pos"]).dropDuplicates(["id", "source_no", "pos"])
    source = F.element_at(F.array(*map(F.lit, SOURCES)), F.col("source_no") + 1).alias("source")
    columns = ["id", "valid_from", "valid_to", "previous", source, "document"]
    return stored.select(*columns).union(fetched.select(*columns))


def version_changes(versions: DataFrame, kind: str) -> DataFrame:
    """``kind, id, valid_from, valid_to, source, changed``: what each version changed.

    A version meets its predecessor by title and time, so the versions of one
    title needn't come together in a task.
    """
    names = [f.name for f in versions.schema["document"].dataType.fields if f.name != "updated_at"]
    before = versions.select("id", F.col("valid_from").alias("previous"), F.col("document").alias("old"))
    both = versions.withColumnRenamed("document", "new").join(before, ["id", "previous"], "left")
    return both.select(F.lit(kind).alias("kind"), "id", "valid_from", "valid_to", "source",
                       F.when(F.col("previous").isNotNull(), differing(names, "old", "new")).alias("changed"))


def _period(instant: Column) -> Column:
    return F.floor(F.unix_micros(instant) / (PERIOD_DAYS * 86_400_000_000))


def season_listing_as_of(pages: DataFrame, versions: DataFrame) -> DataFrame:
    """Listed anime with their state at the moment that their page was fetched.

    ``versions`` are those of anime. Entries without an id or without a version
    at that moment keep their row with nulls. Each version is offered once for
    every period between the first and the last page that it covers.
    """
    entries = listed_entries(pages).select("crawl_id", "page_no", "position", "anime_id", "fetched_at",
                                           _period(F.col("fetched_at")).alias("period"))
    # One row by construction, so broadcasting it is safe.
    span = pages.agg(_period(F.min("fetched_at")).alias("first"), _period(F.max("fetched_at")).alias("last"))
    begin = F.greatest(_period(F.col("valid_from")), F.col("first"))
    end = F.least(_period(F.col("valid_to")), F.col("last"))
    offered = (versions.select("id", "valid_from", "valid_to", "document.status", "document.mean", "document.num_list_users")
               .crossJoin(F.broadcast(span)).where(begin <= end)
               .select(F.col("id").alias("_id"), F.explode(F.sequence(begin, end)).alias("_period"),
                       "valid_from", "valid_to", "status", "mean", "num_list_users"))
    valid = (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    return (entries.join(offered, (F.col("anime_id") == F.col("_id")) & (F.col("period") == F.col("_period")) & valid, "left")
            .select("crawl_id", "page_no", "position", "anime_id", "valid_from", "status", "mean", "num_list_users"))
