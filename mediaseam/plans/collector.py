"""Collector jobs over a folder of input tables: ``job(spark, tables_dir, ...)``.

Jobs that change state (rounds, merges, exports, catalog refreshes) never
write into ``tables_dir``: they take an output folder, defaulting to a fresh
folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.functions.numbering import dense_number, id_bucket
from mediaseam.operators import listings as L
from mediaseam.operators import normalize as N
from mediaseam.operators import quality as Qy
from mediaseam.operators import sketches as K
from mediaseam.operators import reconcile as C
from mediaseam.operators.documents import first_copies
from mediaseam.plans.catalog import (TABLE_NAMES, CatalogDocs, build_catalog, current_version, read_catalog,
                                     set_current, write_tables)
from mediaseam.schemas import KINDS, document_schema
from mediaseam.session import scratch_path
from mediaseam.sources import tables as S
from mediaseam.sources.json_store import write_documents
from mediaseam.sources.state import CollectorState


def _stores(spark, base):
    return {k: S.store(spark, base, k) for k in KINDS}


def _recovered(spark, base):
    return {k: S.recovered(spark, base, k) for k in KINDS}


def _limits(limit):
    if limit is None or isinstance(limit, dict):
        return limit
    return {k: int(limit) for k in KINDS}


# ---- read-only jobs --------------------------------------------------------------

def resume_cursor(spark: SparkSession, base: str) -> DataFrame:
    """Next id to fetch per kind: one past the highest stored id."""
    return C.resume_cursor(_stores(spark, base))


def scrape_frontier(spark: SparkSession, base: str, start=None, limit=None) -> DataFrame:
    """Ids per kind in [start, limit] neither stored nor known to be missing."""
    start = start if start is None or isinstance(start, dict) else {k: int(start) for k in KINDS}
    return C.scrape_frontier(spark, _stores(spark, base), S.notfound(spark, base), start, _limits(limit))


def retry_frontier(spark: SparkSession, base: str, limit=None) -> DataFrame:
    """Ids per kind in [1, limit] in no store, recovery store or not-found list."""
    return C.retry_frontier(spark, _stores(spark, base), _recovered(spark, base),
                            S.notfound(spark, base), _limits(limit))


def route_responses(spark: SparkSession, base: str) -> DataFrame:
    """Route of every landed API response: document, not_found, empty or retry."""
    return C.route_responses(S.fetch_log(spark, base))


def ingest_summary(spark: SparkSession, base: str) -> DataFrame:
    """Documents already stored, newly added by a scrape round, and total, per kind."""
    return C.ingest_summary(S.fetch_log(spark, base), _stores(spark, base), S.notfound(spark, base))


def id_gap_ranges(spark: SparkSession, base: str, limit=None) -> DataFrame:
    """Missing ids per kind as maximal runs of consecutive ids."""
    return C.id_gap_ranges(spark, _stores(spark, base), _recovered(spark, base),
                           S.notfound(spark, base), _limits(limit))


def store_recovery_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Ids held by both a store and its recovery store, with the fields that differ."""
    parts = [C.store_recovery_conflicts(S.store(spark, base, k), S.recovered(spark, base, k), k)
             for k in KINDS]
    return parts[0].union(parts[1])


def notfound_list(spark: SparkSession, base: str) -> DataFrame:
    """The not-found list as a set of (kind, id) with repeat counts."""
    return C.notfound_list(S.notfound(spark, base))


def fetch_retry_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Unknown ids whose latest fetch failed, with their failure history."""
    return C.fetch_retry_backlog(S.fetch_log(spark, base), _stores(spark, base), S.notfound(spark, base))


def fetch_outcome_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Responses and distinct ids per UTC day, kind and HTTP status."""
    return C.fetch_outcome_by_day(S.fetch_log(spark, base))


def document_profile(spark: SparkSession, base: str) -> DataFrame:
    """Nulls and empties per top-level field of every store and recovery store."""
    parts = []
    for k in KINDS:
        for name in (S.STORE.format(kind=k), S.RECOVERED.format(kind=k)):
            parts.append(Qy.document_profile(S.read_table(spark, base, name), name))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def duplicate_titles_across_ids(spark: SparkSession, base: str) -> DataFrame:
    """Title keys (case and surrounding blanks ignored) shared by several ids of a kind."""
    docs = CatalogDocs.from_stores(S.store(spark, base, "anime"), S.store(spark, base, "manga"))
    return Qy.duplicate_titles(docs.anime, "anime").union(Qy.duplicate_titles(docs.manga, "manga"))


def genre_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Genre names that differ only in case or surrounding blanks, with title counts."""
    docs = CatalogDocs.from_stores(S.store(spark, base, "anime"), S.store(spark, base, "manga"))
    return Qy.genre_name_variants(docs.anime, docs.manga)


def studio_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Studio ids listed under more than one name, with title counts per name."""
    return Qy.studio_name_conflicts(CatalogDocs.from_stores(S.store(spark, base, "anime"),
                                                            S.store(spark, base, "manga")).anime)


def merge_catalog_diff(spark: SparkSession, base: str) -> DataFrame:
    """What merging the recovery stores would change in the catalog, per table.

    Compares the catalog built from the stores with the catalog built from
    the merged stores (store first, then recovery, first copy per id), before
    any merge is written: rows added, removed, changed and unchanged. Rows are
    matched by what they describe, not by generated ids.
    """
    scratch = scratch_path(spark, "merge-diff")
    current = CatalogDocs.from_stores(S.store(spark, base, "anime"), S.store(spark, base, "manga"))
    merged = CatalogDocs(*[C.merge_first_copies(S.store(spark, base, k), S.recovered(spark, base, k))
                           .drop("origin") for k in KINDS])
    old, new = (write_tables(_written_docs(docs, f"{scratch}/{name}-docs"), f"{scratch}/{name}").tables()
                for name, docs in (("current", current), ("merged", merged)))
    return Qy.catalog_diff(old, new)


def domain_violations(spark: SparkSession, base: str) -> DataFrame:
    """Catalog values outside their fixed or inferred domains."""
    docs = CatalogDocs.from_stores(S.store(spark, base, "anime"), S.store(spark, base, "manga"))
    cat = build_catalog(docs)
    return Qy.domain_violations(cat.anime, cat.manga, docs.anime, docs.manga)


def key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate or null primary keys and orphan references in the built catalog.

    Only what keys are made of is written and read again: ids, genres and studios
    of the titles, genre names, and which title each statistics row belongs to.
    """
    work = scratch_path(spark, "catalog-keys")

    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    docs = CatalogDocs.from_stores(S.store(spark, base, "anime"), S.store(spark, base, "manga"))
    statistics = written("statistics", N.statistics_table(docs.anime, docs.manga).select("id", "endpoint", "title_id"))
    anime = written("anime", docs.anime.select("id", "genres", "studios"))
    manga = written("manga", docs.manga.select("id", "genres"))
    genre = written("genre", N.genre_dim(anime, manga))
    return Qy.key_violations({
        "anime": anime, "manga": manga, "genre": genre, "studio": N.studio_dim(anime), "statistics": statistics,
        "anime_genre": N.genre_bridge(anime, genre, "anime_id"), "manga_genre": N.genre_bridge(manga, genre, "manga_id"),
        "anime_studio": N.anime_studio_bridge(anime), "anime_statistics": N.statistics_bridge(statistics, "anime"),
        "manga_statistics": N.statistics_bridge(statistics, "manga")})


# ---- jobs that write -------------------------------------------------------------

def _fold_round(spark, state: CollectorState, outcomes: DataFrame, target: str) -> DataFrame:
    """Materialize ``outcomes`` once, then append what it selects to ``state``."""
    path = f"{state.work}/_rounds/{uuid.uuid4().hex}"
    outcomes.write.parquet(path)
    decided = spark.read.parquet(path)
    log = S.fetch_log(spark, state.base)
    for kind in KINDS:
        name = f"{kind}_{target}"
        docs = C.appended_documents(log, decided, kind, document_schema(kind), state.next_file_pos(name))
        state.append(name, docs)
    state.append("notfound_ids", decided.where(F.col("outcome") == "not_found").select("id", "kind"))
    return decided


def scrape_round(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Fold landed responses into the stores and the not-found list.

    Appends (under ``work``) the chosen document of every new id and every
    new 404 id, and returns ``kind, id, outcome, seq``. Decisions are taken
    against the state including earlier appends, so a rerun after a stop
    appends nothing twice.
    """
    state = CollectorState(spark, base, work or scratch_path(spark, "scrape-round"))
    stores = {k: state.store(k) for k in KINDS}
    outcomes = C.scrape_outcomes(S.fetch_log(spark, base), stores, state.notfound())
    return _fold_round(spark, state, outcomes, "docs")


def validate_round(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Retry pass: documents of ids missing everywhere go to the recovery stores."""
    state = CollectorState(spark, base, work or scratch_path(spark, "validate-round"))
    stores = {k: state.store(k) for k in KINDS}
    recovered = {k: state.recovered(k) for k in KINDS}
    outcomes = C.validate_outcomes(S.fetch_log(spark, base), stores, recovered, state.notfound())
    return _fold_round(spark, state, outcomes, "recovered")


def clean_merge(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge each store with its recovery store, first copy winning.

    Writes ``<out>/<kind>_docs.parquet`` (one document per id, in id order,
    every field kept, ``file_pos`` renumbered to the new file order) and only
    then an empty ``<out>/<kind>_recovered.parquet``, so ``out`` is itself an
    input folder. Returns ``kind, id, origin, file_pos,
    title`` where ``file_pos`` is the kept row's position in its source.
    """
    names = [S.STORE.format(kind=k) for k in KINDS] + [S.RECOVERED.format(kind=k) for k in KINDS]
    S.require_readable(spark, base, names)
    return merge_stores(spark, {k: S.store(spark, base, k) for k in KINDS}, {k: S.recovered(spark, base, k) for k in KINDS},
                        out or scratch_path(spark, "clean-merge"))


def merge_stores(spark: SparkSession, stores: dict[str, DataFrame], recovered: dict[str, DataFrame], out: str) -> DataFrame:
    """``clean_merge`` of given stores into the folder ``out``."""
    reports = []
    for kind in KINDS:
        store, rec = stores[kind], recovered[kind]
        # The winners are computed once and staged; the report and the new
        # store are both read from the staged table.
        staged = f"{out}/_merged/{kind}"
        C.merge_first_copies(store, rec).write.mode("overwrite").parquet(staged)
        merged = spark.read.parquet(staged)
        renumbered = dense_number(merged.drop("origin", "file_pos"), [F.col("id")], [id_bucket(F.col("id"))],
                                  out="file_pos", first=0)
        (renumbered.select(*store.columns).repartitionByRange("id").sortWithinPartitions("id")
         .write.mode("overwrite").parquet(S.table_path(out, S.STORE.format(kind=kind))))
        spark.createDataFrame([], rec.schema).write.mode("overwrite").parquet(
            S.table_path(out, S.RECOVERED.format(kind=kind)))
        reports.append(merged.select(F.lit(kind).alias("kind"), "id", "origin", "file_pos", "title"))
    return reports[0].union(reports[1])


def export_documents(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write each store as UTF-8 JSON Lines under ``<out>/<kind>``; list what was written."""
    out = out or scratch_path(spark, "export")
    parts = []
    for kind in KINDS:
        path = f"{out}/{kind}"
        write_documents(S.store(spark, base, kind), path)
        back = spark.read.schema(document_schema(kind)).json(path)
        parts.append(back.select(F.lit(kind).alias("kind"), "id", "file_pos"))
    return parts[0].union(parts[1])


def parse_fetched_documents(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Parse successful response bodies; bodies that are not documents go to quarantine."""
    parsed = C.parse_fetched_documents(S.fetch_log(spark, base), {k: document_schema(k) for k in KINDS})
    path = quarantine or scratch_path(spark, "quarantine")
    staged = f"{path}/_parsed"
    parsed.write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    rows.where(~F.col("parsed")).select("seq", "kind", "id", "body").write.mode("overwrite").parquet(
        f"{path}/unparsed_bodies")
    return rows.drop("body")


def catalog_build(spark: SparkSession, base: str, target: str | None = None, strict: bool = False) -> DataFrame:
    """Full, repeatable refresh of the ten catalog tables.

    Missing or unreadable stores are rejected before anything is written.
    Catalog documents are written once and every table is built from them;
    domain and key findings are written next to the tables. Each refresh
    goes to a new version folder and ``_CURRENT`` is switched only after all
    ten tables are complete, so a failed refresh leaves the previous catalog
    intact. With ``strict``, duplicate, missing or orphaned keys count as a
    failure too: the findings are kept, the previous catalog stays current and
    ``KeyConflicts`` is raised. Returns ``table_name, row_count`` of the written
    tables.
    """
    version = _refresh_catalog(spark, base, target or scratch_path(spark, "catalog"), strict)
    counts = [spark.read.parquet(f"{version}/{n}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in TABLE_NAMES]
    out = counts[0]
    for c in counts[1:]:
        out = out.union(c)
    return out


class KeyConflicts(ValueError):
    """A catalog version whose keys are not sound."""


def _written_docs(docs: CatalogDocs, path: str) -> CatalogDocs:
    """``docs`` written under ``path``, so that every table built from them reads finished files."""
    for kind in KINDS:
        docs.of(kind).write.parquet(f"{path}/{kind}")
    return CatalogDocs(*[docs.anime.sparkSession.read.parquet(f"{path}/{kind}") for kind in KINDS])


def _refresh_catalog(spark: SparkSession, base: str, target: str, strict: bool = False) -> str:
    """Write a new checked catalog version under ``target`` and make it current; returns its path."""
    names = [S.STORE.format(kind=k) for k in KINDS]
    S.require_readable(spark, base, names)
    docs = CatalogDocs.from_stores(S.store(spark, base, "anime"), S.store(spark, base, "manga"))
    version = write_version(spark, docs, target)
    conflicts = f"{version}/_findings/key_violations"
    if strict and not spark.read.parquet(conflicts).isEmpty():
        raise KeyConflicts(f"keys of the new catalog conflict, see {conflicts}; the current version stays")
    set_current(spark, target, version)
    return version


def write_version(spark: SparkSession, docs: CatalogDocs, target: str) -> str:
    """Write the tables and findings of a new catalog version under ``target``; returns its path."""
    docs = _written_docs(docs, scratch_path(spark, "catalog-docs"))
    version = f"{target.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    written = write_tables(docs, version)
    Qy.domain_violations(written.anime, written.manga, docs.anime, docs.manga).write.parquet(
        f"{version}/_findings/domain_violations")
    Qy.key_violations(written.tables()).write.parquet(f"{version}/_findings/key_violations")
    return version


def current_catalog(spark: SparkSession, target: str):
    """The catalog version ``_CURRENT`` points to."""
    return read_catalog(spark, current_version(spark, target))


def cascade_delete(spark: SparkSession, base: str, kind: str = "anime", ids: DataFrame | None = None,
                   out: str | None = None) -> DataFrame:
    """Remove titles of ``kind`` and their bridge rows from the catalog; keep statistics.

    ``ids`` (column ``id``) defaults to the titles of ``kind`` that fail a
    domain check (values outside their allowed domains), the catalog-cleaning
    use of the operation. The whole catalog is written once and counted from
    there; the reduced title and bridge tables are written under ``out``.
    Returns ``table_name, rows_before, rows_after``.
    """
    docs = CatalogDocs.from_stores(S.store(spark, base, "anime"), S.store(spark, base, "manga"))
    docs = _written_docs(docs, scratch_path(spark, "catalog-docs"))
    cat = write_tables(docs, scratch_path(spark, "catalog-before"))
    tables = cat.tables()
    if ids is None:
        ids = (Qy.domain_violations(cat.anime, cat.manga, docs.anime, docs.manga)
               .where(F.col("table_name") == kind).select("id").distinct())
        ids.write.parquet(failing := scratch_path(spark, "failing-ids"))
        ids = spark.read.parquet(failing)
    reduced = Qy.cascade_delete(tables, kind, ids)
    out = out or scratch_path(spark, "cascade-delete")
    changed = [kind] + [b for b, _ in Qy.TITLE_BRIDGES[kind]]
    for name in changed:
        reduced[name].write.mode("overwrite").parquet(f"{out}/{name}")
        reduced[name] = spark.read.parquet(f"{out}/{name}")
    parts = []
    for name in TABLE_NAMES:
        before = tables[name].agg(F.count(F.lit(1)).alias("rows_before"))
        if name in changed:
            after = reduced[name].agg(F.count(F.lit(1)).alias("rows_after"))
            part = before.crossJoin(after)
        else:
            part = before.withColumn("rows_after", F.col("rows_before"))
        parts.append(part.select(F.lit(name).alias("table_name"), "rows_before", "rows_after"))
    result = parts[0]
    for p in parts[1:]:
        result = result.union(p)
    return result


# ---- fetch-log sketches and seasonal listings ------------------------------------

def approx_daily_distinct_ids(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct titles requested per UTC day and kind."""
    return K.approx_daily_distinct_ids(S.fetch_log(spark, base))


def heavy_fetch_ids(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Titles taking at least ``share`` of all fetch attempts."""
    return K.heavy_fetch_ids(S.fetch_log(spark, base), share)


def season_listing_flatten(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed title of the walked seasonal listing pages."""
    return L.season_listing_flatten(S.season_pages(spark, base))


def season_listing_latest(spark: SparkSession, base: str) -> DataFrame:
    """Latest complete crawl per season with its size."""
    return L.season_listing_latest(S.season_pages(spark, base))


def season_listing_unfetched(spark: SparkSession, base: str) -> DataFrame:
    """Listed anime unknown to the collector: fetch targets."""
    known = (S.store(spark, base, "anime").select("id")
             .union(S.recovered(spark, base, "anime").select("id"))
             .union(S.notfound(spark, base).where(F.col("kind") == "anime").select("id")))
    return L.season_listing_unfetched(S.season_pages(spark, base), known)


# ---- publication ------------------------------------------------------------------

def report_pack(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Build the catalog once, run the seventeen reports over it and store each result.

    Reports are written under ``<target>/reports/<name>`` next to the catalog
    version they were computed from; returns ``report_name, row_count``.
    """
    from mediaseam.plans.reports import REPORTS
    target = (target or scratch_path(spark, "report-pack")).rstrip("/")
    version = _refresh_catalog(spark, base, target)
    cat = read_catalog(spark, version)
    counts = []
    for name, report in REPORTS.items():
        path = f"{version}/reports/{name}"
        report(cat).write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("report_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.union(c)
    return out


def publish_catalog_jdbc(spark: SparkSession, base: str, url: str, properties: dict[str, str] | None = None,
                         **options) -> DataFrame:
    """Build the catalog and publish its ten tables to the database at ``url``."""
    from mediaseam.sources.jdbc import write_jdbc
    docs = CatalogDocs.from_stores(S.store(spark, base, "anime"), S.store(spark, base, "manga"))
    written = write_jdbc(build_catalog(docs).tables(), url, properties, **options)
    return spark.createDataFrame(sorted(written.items()), "table_name string, row_count bigint")
