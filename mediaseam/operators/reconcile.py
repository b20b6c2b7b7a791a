"""Reconciling collection state: frontiers, routing of API responses, rounds, merges.

State is, per kind, a document store, a recovery store and the shared
not-found list. The API response log is the stream of landed responses; a
row can be redelivered (same ``seq``), so every fold counts it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediaseam.functions.bodies import body_id, is_document
from mediaseam.functions.instants import utc_day
from mediaseam.functions.numbering import dense_number, id_bucket
from mediaseam.operators.documents import first_copies

# Default upper id of the collector's sweep per kind.
DEFAULT_LIMIT = 70000


def tagged_ids(df: DataFrame, kind: str) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), F.col("id").cast("bigint").alias("id"))


def notfound_ids(notfound: DataFrame) -> DataFrame:
    """Distinct ``(kind, id)`` of the not-found list."""
    return notfound.select("kind", F.col("id").cast("bigint").alias("id")).distinct()


def notfound_list(notfound: DataFrame) -> DataFrame:
    """``kind, id, times``: the not-found list as a set, with repeat counts."""
    return notfound.groupBy("kind", "id").agg(F.count(F.lit(1)).alias("times"))


# ---- cursors and frontiers -----------------------------------------------------

def resume_cursor(stores: dict[str, DataFrame]) -> DataFrame:
    """``kind, next_id``: one past the highest stored id, 1 for an empty store."""
    parts = [s.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("bigint").alias("next_id"))
             .select(F.lit(k).alias("kind"), "next_id") for k, s in stores.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def _range(spark: SparkSession, kind: str, first: int, last: int) -> DataFrame:
    return spark.range(first, last + 1).select(F.lit(kind).alias("kind"), F.col("id"))


def scrape_frontier(spark: SparkSession, stores: dict[str, DataFrame], notfound: DataFrame,
                    start: dict[str, int] | None = None,
                    limit: dict[str, int] | None = None) -> DataFrame:
    """``kind, id`` in ``[start, limit]`` neither stored nor known to be missing.

    ``start`` defaults to the resume cursor. ``start == limit + 1`` gives no
    rows; ``start > limit + 1`` is an error, as in the sweep it plans.
    """
    start = dict(start or {})
    limit = {k: DEFAULT_LIMIT for k in stores} | dict(limit or {})
    missing = [k for k in stores if k not in start]
    if missing:
        cursor = resume_cursor({k: stores[k] for k in missing}).collect()
        start.update({r["kind"]: r["next_id"] for r in cursor})
    ranges = []
    for k in stores:
        if start[k] > limit[k] + 1:
            raise ValueError(f"{k}: start {start[k]} is past limit {limit[k]} + 1")
        ranges.append(_range(spark, k, start[k], limit[k]))
    wanted = ranges[0]
    for r in ranges[1:]:
        wanted = wanted.union(r)
    known = notfound_ids(notfound)
    for k, s in stores.items():
        known = known.union(tagged_ids(s, k))
    return wanted.join(known, ["kind", "id"], "left_anti")


def retry_frontier(spark: SparkSession, stores: dict[str, DataFrame], recovered: dict[str, DataFrame],
                   notfound: DataFrame, limit: dict[str, int] | None = None) -> DataFrame:
    """``kind, id`` in ``[1, limit]`` in no store, recovery store or not-found list."""
    limit = {k: DEFAULT_LIMIT for k in stores} | dict(limit or {})
    wanted = None
    for k in stores:
        r = _range(spark, k, 1, max(limit[k], 0))
        wanted = r if wanted is None else wanted.union(r)
    known = notfound_ids(notfound)
    for k in stores:
        known = known.union(tagged_ids(stores[k], k)).union(tagged_ids(recovered[k], k))
    return wanted.join(known, ["kind", "id"], "left_anti")


# ---- the response log -------------------------------------------------------

def route_column() -> F.Column:
    status = F.col("http_status")
    doc = is_document(F.col("body"), body_id(F.col("body")))
    return (F.when((status == 200) & doc, "document")
            .when(status == 200, "empty")
            .when(status == 404, "not_found")
            .otherwise("retry"))


def route_responses(log: DataFrame) -> DataFrame:
    """``seq, kind, id, route`` once per landed response.

    The route is computed before the de-duplication, so only four narrow
    columns are shuffled by ``seq``, never the bodies.
    """
    return log.select("seq", "kind", "id", route_column().alias("route")).dropDuplicates(["seq"])


def usable_documents(log: DataFrame) -> DataFrame:
    """``kind, id, seq`` of responses that carry a document."""
    status_ok = F.col("http_status") == 200
    return (log.where(status_ok)
            .where(is_document(F.col("body"), body_id(F.col("body"))))
            .select("kind", "id", "seq"))


def round_outcomes(log: DataFrame, known_docs: DataFrame, notfound: DataFrame,
                   listed_since: DataFrame | None = None) -> DataFrame:
    """``kind, id, outcome, seq`` a collection round appends.

    ``known_docs``: ``(kind, id)`` already held where new documents would go.
    A document is appended for an unknown id with a usable response (its
    smallest seq); a not-found for a 404 id not yet on the list (smallest seq).
    ``listed_since`` holds not-found ids added earlier in the same round: they
    aren't added again, but a document that arrives for one still counts.
    Each id's smallest seq is taken first, map-side combined, so that a hot id
    reaches the joins as one row.
    """
    nf = notfound_ids(notfound)
    listed = nf if listed_since is None else nf.union(notfound_ids(listed_since)).distinct()
    first = lambda rows: rows.groupBy("kind", "id").agg(F.min("seq").alias("seq"))
    docs = (first(usable_documents(log))
            .join(known_docs.union(nf).distinct(), ["kind", "id"], "left_anti")
            .select("kind", "id", F.lit("document").alias("outcome"), "seq"))
    gone = (first(log.where(F.col("http_status") == 404))
            .join(listed, ["kind", "id"], "left_anti")
            .select("kind", "id", F.lit("not_found").alias("outcome"), "seq"))
    return docs.union(gone)


def scrape_outcomes(log: DataFrame, stores: dict[str, DataFrame], notfound: DataFrame) -> DataFrame:
    """Outcomes of a scrape round: new ids go to the document stores."""
    known = None
    for k, s in stores.items():
        t = tagged_ids(s, k)
        known = t if known is None else known.union(t)
    return round_outcomes(log, known, notfound)


def validate_outcomes(log: DataFrame, stores: dict[str, DataFrame], recovered: dict[str, DataFrame],
                      notfound: DataFrame) -> DataFrame:
    """Outcomes of a retry pass: ids missing everywhere go to the recovery stores."""
    known = None
    for k in stores:
        t = tagged_ids(stores[k], k).union(tagged_ids(recovered[k], k))
        known = t if known is None else known.union(t)
    return round_outcomes(log, known, notfound)


def appended_documents(log: DataFrame, outcomes: DataFrame, kind: str, schema,
                       first_pos: DataFrame) -> DataFrame:
    """Full documents chosen by ``outcomes`` for ``kind``, in the store's schema.

    ``first_pos`` is a one-row frame with the store's next free ``file_pos``;
    new documents take consecutive positions in seq order.
    """
    chosen = outcomes.where((F.col("kind") == kind) & (F.col("outcome") == "document")).select("seq")
    body_fields = [f for f in schema.fields if f.name != "file_pos"]
    body_schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in body_fields])
    rows = (log.where(F.col("kind") == kind).join(chosen, "seq", "left_semi")
            .dropDuplicates(["seq"])
            .select("seq", F.from_json("body", body_schema).alias("doc")))
    numbered = dense_number(rows, [F.col("seq")], [id_bucket(F.col("seq"))], out="_n", first=0)
    # first_pos is one row by construction, so broadcasting it is size-safe.
    numbered = numbered.crossJoin(F.broadcast(first_pos))
    cols = [F.col("doc.id").alias("id"), (F.col("_start") + F.col("_n")).cast("bigint").alias("file_pos")]
    cols += [F.col(f"doc.{f.name}").alias(f.name) for f in body_fields if f.name != "id"]
    return numbered.select(*cols).select(*[f.name for f in schema.fields])


# ---- merge -------------------------------------------------------------------

def merge_first_copies(store: DataFrame, recovered: DataFrame) -> DataFrame:
    """One document per id: store rows before recovery rows, each in file order.

    Adds ``origin`` ('store' or 'recovered'). The winner per id is found with
    a map-side-combined minimum over ``(priority, file_pos)`` and joined back
    on that unique key, so no id's copies meet in one task.
    """
    both = (store.withColumn("_prio", F.lit(0))
            .unionByName(recovered.withColumn("_prio", F.lit(1)), allowMissingColumns=True))
    winner = (both.groupBy("id").agg(F.min(F.struct("_prio", "file_pos")).alias("_w"))
              .select("id", F.col("_w._prio").alias("_prio"), F.col("_w.file_pos").alias("file_pos")))
    kept = both.join(winner, ["id", "_prio", "file_pos"], "left_semi")
    return (kept.withColumn("origin", F.when(F.col("_prio") == 0, "store").otherwise("recovered"))
            .drop("_prio"))


def ingest_summary(log: DataFrame, stores: dict[str, DataFrame], notfound: DataFrame) -> DataFrame:
    """``kind, existing, added, total`` for a scrape round over ``log``."""
    outcomes = scrape_outcomes(log, stores, notfound)
    added = outcomes.where(F.col("outcome") == "document").groupBy("kind").agg(F.count(F.lit(1)).alias("added"))
    existing = None
    for k, s in stores.items():
        e = s.agg(F.count_distinct("id").alias("existing")).select(F.lit(k).alias("kind"), "existing")
        existing = e if existing is None else existing.union(e)
    return (existing.join(added, "kind", "left")
            .select("kind", "existing", F.coalesce("added", F.lit(0)).alias("added"))
            .withColumn("total", F.col("existing") + F.col("added")))


# ---- gaps ----------------------------------------------------------------------

def id_gap_ranges(spark: SparkSession, stores: dict[str, DataFrame], recovered: dict[str, DataFrame],
                  notfound: DataFrame, limit: dict[str, int] | None = None,
                  bucket_width: int = 1 << 16) -> DataFrame:
    """``kind, first_id, last_id, n_ids``: maximal runs of missing ids in ``[1, limit]``.

    For every known id the next known id is found inside its id bucket with
    a window, and across buckets from a per-bucket minimum table that has one
    row per non-empty bucket. The gap after a known id is the run up to the
    next one. No id range is materialized and no window spans all ids.
    """
    known = notfound_ids(notfound)
    for k in stores:
        known = known.union(tagged_ids(stores[k], k)).union(tagged_ids(recovered[k], k))
    known = known.where(F.col("kind").isin(list(stores))).distinct()
    if limit is None:
        limits = known.groupBy("kind").agg(F.max("id").alias("limit"))
    else:
        limits = spark.createDataFrame([(k, int(v)) for k, v in limit.items()], "kind string, limit bigint")
    # One row per kind: broadcasting it is size-safe.
    limits = F.broadcast(limits)
    inside = known.join(limits, "kind").where((F.col("id") >= 1) & (F.col("id") <= F.col("limit")))
    sentinels = (limits.select("kind", F.lit(0).cast("bigint").alias("id"), "limit")
                 .union(limits.select("kind", (F.col("limit") + 1).alias("id"), "limit")))
    points = inside.union(sentinels).withColumn("_b", id_bucket(F.col("id"), bucket_width))
    within = Window.partitionBy("kind", "_b").orderBy("id")
    points = points.withColumn("_next", F.lead("id").over(within))
    bucket_min = points.groupBy("kind", "_b").agg(F.min("id").alias("_min"))
    following = bucket_min.withColumn(
        "_next_bucket_min", F.lead("_min").over(Window.partitionBy("kind").orderBy("_b"))).drop("_min")
    linked = points.join(following, ["kind", "_b"])
    nxt = F.coalesce(F.col("_next"), F.col("_next_bucket_min"))
    return (linked.where(nxt > F.col("id") + 1)
            .select("kind", (F.col("id") + 1).alias("first_id"), (nxt - 1).alias("last_id"))
            .withColumn("n_ids", F.col("last_id") - F.col("first_id") + 1))


# ---- conflicts ----------------------------------------------------------------

def store_recovery_conflicts(store: DataFrame, recovered: DataFrame, kind: str) -> DataFrame:
    """``kind, id, store_updated_at, recovered_updated_at, changed`` for ids in both."""
    a = first_copies(store)
    b = first_copies(recovered)
    fields = sorted(c for c in store.columns if c not in ("id", "file_pos") and c in recovered.columns)
    a = a.select("id", *[F.col(c).alias(f"s_{c}") for c in fields])
    b = b.select("id", *[F.col(c).alias(f"r_{c}") for c in fields])
    j = a.join(b, "id")
    diffs = [F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in fields]
    return j.select(F.lit(kind).alias("kind"), "id",
                    F.col("s_updated_at").alias("store_updated_at"),
                    F.col("r_updated_at").alias("recovered_updated_at"),
                    F.array_compact(F.array(*diffs)).alias("changed"))


# ---- fetch health ---------------------------------------------------------------

def distinct_responses(log: DataFrame, *cols: str) -> DataFrame:
    """The log's narrow columns ``cols`` once per ``seq`` (bodies never shuffled)."""
    return log.select("seq", *cols).dropDuplicates(["seq"])


def fetch_outcome_by_day(log: DataFrame) -> DataFrame:
    """``day, kind, http_status, responses, ids`` per UTC day of ``fetched_at``."""
    rows = distinct_responses(log, "kind", "id", "http_status", "fetched_at")
    return (rows.groupBy(utc_day(F.col("fetched_at")).alias("day"), "kind", "http_status")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_distinct("id").alias("ids")))


def failure_flag() -> F.Column:
    return ~F.col("http_status").isin(200, 404)


def fetch_retry_backlog(log: DataFrame, stores: dict[str, DataFrame], notfound: DataFrame) -> DataFrame:
    """``kind, id, failures, last_status, last_fetched_at`` for ids whose latest fetch failed.

    Latest = largest ``(fetched_at, seq)``; ids already stored or known
    missing are excluded. One map-side-combined aggregate per id.
    """
    rows = distinct_responses(log, "kind", "id", "http_status", "fetched_at")
    latest = F.max(F.struct("fetched_at", "seq", "http_status"))
    per_id = rows.groupBy("kind", "id").agg(
        F.count_if(failure_flag()).alias("failures"), latest.alias("_last"))
    known = notfound_ids(notfound)
    for k, s in stores.items():
        known = known.union(tagged_ids(s, k))
    return (per_id.where(~F.col("_last.http_status").isin(200, 404))
            .join(known, ["kind", "id"], "left_anti")
            .select("kind", "id", "failures", F.col("_last.http_status").alias("last_status"),
                    F.col("_last.fetched_at").alias("last_fetched_at")))


def parse_fetched_documents(log: DataFrame, schemas: dict[str, object]) -> DataFrame:
    """``seq, kind, id, parsed, body_id, title, n_genres, body`` per successful response.

    Bodies are parsed where they are read and only those that aren't documents
    are kept, so whole bodies aren't shuffled to remove repeated responses.
    """
    ok = log.where(F.col("http_status") == 200)
    parts = []
    for kind, schema in schemas.items():
        fields = [f for f in schema.fields if f.name in ("id", "title", "genres")]
        doc = F.from_json("body", T.StructType([T.StructField(f.name, f.dataType, True) for f in fields]))
        read = ok.where(F.col("kind") == kind).select("seq", "kind", "id", "body", doc.alias("doc"))
        parsed = is_document(F.col("body"), F.col("doc.id"))
        parts.append(read.withColumn("parsed", parsed).select(
            "seq", "kind", "id", "parsed",
            F.when(F.col("parsed"), F.col("doc.id")).alias("body_id"),
            F.when(F.col("parsed"), F.col("doc.title")).alias("title"),
            F.when(F.col("parsed") & F.col("doc.genres").isNotNull(), F.size("doc.genres")).alias("n_genres"),
            F.when(~F.col("parsed"), F.col("body")).alias("body")))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.dropDuplicates(["seq"])
