"""Jobs that compare or update what earlier refreshes stored.

``{kind}_earlier`` tables hold the document stores as of the previous refresh.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.operators import history as H
from mediaseam.operators import refreshes as R
from mediaseam.functions.dates import date_value
from mediaseam.operators.documents import first_copies
from mediaseam.operators.links import name_links, with_related
from mediaseam.operators.normalize import anime_table, manga_table, pack_titles
from mediaseam.plans.catalog import TABLE_NAMES, CatalogDocs, current_version, read_catalog, set_current, write_tables
from mediaseam.plans.collector import merge_stores, scrape_round, write_version
from mediaseam.schemas import KINDS, document_schema
from mediaseam.session import scratch_path
from mediaseam.sources import tables as S
from mediaseam.sources.load_files import write_load_files
from mediaseam.sources.state import CollectorState

EARLIER = "{kind}_earlier"


def _docs(spark: SparkSession, base: str, table: str) -> CatalogDocs:
    return CatalogDocs.from_stores(*[S.read_table(spark, base, table.format(kind=kind)) for kind in KINDS])


def chart_movement(spark: SparkSession, base: str) -> DataFrame:
    """How titles moved in the most-listed chart since the previous refresh."""
    old, new = _docs(spark, base, EARLIER), _docs(spark, base, S.STORE)
    anime, manga = [R.chart_movement(old.of(kind), new.of(kind), kind) for kind in KINDS]
    return anime.union(manga)


def catalog_version_diff(spark: SparkSession, base: str, old: str = EARLIER, new: str = S.STORE) -> DataFrame:
    """Rows that differ between the catalogs of two document stores, to review a refresh.

    Both versions are written to scratch folders and compared as written; a
    published catalog isn't touched.
    """
    versions = [write_tables(_docs(spark, base, table), scratch_path(spark, "catalog-version")).tables() for table in (old, new)]
    return R.catalog_changes(*versions)


def strict_catalog_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the earlier and the present catalog in turn; one with key problems is refused.

    A version is published whole, by one pointer, after its keys were checked.
    Returns per load and table the rows offered, the key problems, whether the
    version was published and the rows readers find afterwards.
    """
    target = target or scratch_path(spark, "strict-catalog")
    out = None
    for load, table in enumerate((EARLIER, S.STORE), 1):
        version = write_version(spark, _docs(spark, base, table), target)
        problems = spark.read.parquet(f"{version}/_findings/key_violations")
        published = problems.isEmpty()
        if published:
            set_current(spark, target, version)
        current = current_version(spark, target) if S.path_exists(spark, f"{target}/_CURRENT") else None
        found = problems.groupBy("table_name").agg(F.count(F.lit(1)).alias("key_problems"))
        rows = _row_counts(spark, version, "new_rows").join(found, "table_name", "left")
        rows = (rows.join(_row_counts(spark, current, "current_rows"), "table_name") if current
                else rows.withColumn("current_rows", F.lit(None).cast("bigint")))
        rows = rows.select(F.lit(load).alias("load"), "table_name", "new_rows", F.coalesce("key_problems", F.lit(0)).alias("key_problems"),
                           F.lit(published).alias("published"), "current_rows")
        out = rows if out is None else out.union(rows)
    return out


def _row_counts(spark: SparkSession, version: str, name: str) -> DataFrame:
    out = None
    for table in TABLE_NAMES:
        part = spark.read.parquet(f"{version}/{table}").agg(F.count(F.lit(1)).alias(name)).select(F.lit(table).alias("table_name"), name)
        out = part if out is None else out.union(part)
    return out


def stored_document_update(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replace stored documents by newer fetched copies; list what was replaced.

    Writes ``<out>/<kind>_docs.parquet`` with one document per id.
    """
    out = out or scratch_path(spark, "document-update")
    reports = []
    for kind in KINDS:
        store = S.store(spark, base, kind)
        staged = scratch_path(spark, f"document-pairs-{kind}")
        R.newer_documents(store, S.fetch_log(spark, base), kind, document_schema(kind)).write.parquet(staged)
        pairs = spark.read.parquet(staged)
        R.updated_store(pairs, store.columns).write.parquet(S.table_path(out, S.STORE.format(kind=kind)))
        reports.append(R.replaced_documents(pairs, kind, store.columns))
    return reports[0].union(reports[1])


def collection_refresh(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """One collection cycle: fold responses in, merge recovered documents, rebuild the catalog.

    Each step reads what the one before wrote under ``work``; run again with
    the same folder, the cycle appends nothing twice and gives the same
    catalog. Returns every title of the catalog with where its document is from.
    """
    work = work or scratch_path(spark, "collection")
    scrape_round(spark, base, work)
    state = CollectorState(spark, base, work)
    # The merge gets a folder of its own each time: a stopped one is never read.
    merged = scratch_path(spark, "collection-merged")
    winners = merge_stores(spark, {k: state.store(k) for k in KINDS}, {k: state.recovered(k) for k in KINDS}, merged)
    docs = _docs(spark, merged, S.STORE)
    version = write_version(spark, docs, f"{work}/catalog")
    set_current(spark, f"{work}/catalog", version)
    catalog = read_catalog(spark, version)
    parts = []
    for kind in KINDS:
        held = S.store(spark, base, kind).select("id", F.lit(True).alias("held")).distinct()
        origin = winners.where(F.col("kind") == kind).select("id", "origin").join(held, "id", "left").select(
            "id", F.when((F.col("origin") == "store") & F.col("held").isNull(), "response").otherwise(F.col("origin")).alias("origin"))
        genres = catalog.tables()[f"{kind}_genre"].groupBy(F.col(f"{kind}_id").alias("id")).agg(F.count(F.lit(1)).alias("genre_count"))
        means = catalog.statistics.where(F.col("endpoint") == kind).select(F.col("title_id").alias("id"), "mean")
        dates = docs.of(kind).select("id", date_value(F.col("start_date")).alias("start_date"))
        parts.append(pack_titles(docs.of(kind), kind).join(origin, "id").join(dates, "id").join(means, "id").join(genres, "id", "left")
                     .select("kind", "id", "origin", "original_title", "start_date", "mean",
                             F.coalesce("genre_count", F.lit(0)).alias("genre_count")))
    return parts[0].union(parts[1])


def author_credits(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Manga authors with their works and average score.

    Writes the tables ``<out>/author`` and ``<out>/manga_author``.
    """
    out = out or scratch_path(spark, "authors")
    manga = first_copies(S.store(spark, base, "manga"))
    written = []
    for name, table in zip(("author", "manga_author"), R.author_tables(manga)):
        table.write.parquet(f"{out}/{name}")
        written.append(spark.read.parquet(f"{out}/{name}"))
    return R.author_credits(*written, manga)


def report_counts_update(spark: SparkSession, base: str, target: str | None = None, old: str = EARLIER, new: str = S.STORE) -> DataFrame:
    """Bring the stored title counts per genre, studio and season up to date from changed titles only.

    Counts are kept under ``target`` together with the state of the stores that
    they belong to. Those of the earlier stores are counted in full only if
    they aren't there; a rerun finds the new ones and leaves them alone. Returns
    ``report, entry, old_count, gained, lost, new_count``.
    """
    target = target or scratch_path(spark, "report-counts")
    states = [R.report_entries(docs.anime, docs.manga) for docs in (_docs(spark, base, old), _docs(spark, base, new))]
    before, after = map(R.state_name, states)
    changes = R.entry_changes(*states)
    changes.write.parquet(path := scratch_path(spark, "report-changes"))
    changes = spark.read.parquet(path)

    def publish(counts: DataFrame, state: str) -> str:
        version = f"{target.rstrip('/')}/{state}-{uuid.uuid4().hex[:12]}"
        counts.write.parquet(version)
        set_current(spark, target, version)
        return version

    current = current_version(spark, target) if S.path_exists(spark, f"{target.rstrip('/')}/_CURRENT") else ""
    holds = lambda state: current.rsplit("/", 1)[-1].startswith(f"{state}-")
    change = F.coalesce("gained", F.lit(0)) - F.coalesce("lost", F.lit(0))
    if not holds(after):
        if not holds(before):
            current = publish(R.count_entries(states[0]), before)
        updated = (spark.read.parquet(current).join(changes, ["report", "entry"], "full")
                   .select("report", "entry", (F.coalesce("count", F.lit(0)) + change).alias("count")))
        current = publish(updated, after)
    return (spark.read.parquet(current).join(changes, ["report", "entry"], "left")
            .select("report", "entry", (F.col("count") - change).alias("old_count"), F.coalesce("gained", F.lit(0)).alias("gained"),
                    F.coalesce("lost", F.lit(0)).alias("lost"), F.col("count").alias("new_count"))
            .where("old_count > 0 or new_count > 0"))


def _written_versions(spark: SparkSession, base: str, kind: str, out: str) -> DataFrame:
    """``kind``'s title versions, written to ``<out>/<kind>_history`` and read back."""
    stores = [S.read_table(spark, base, table.format(kind=kind)) for table in (EARLIER, S.STORE, S.RECOVERED)]
    path = f"{out.rstrip('/')}/{kind}_history"
    H.title_versions(stores, S.fetch_log(spark, base), kind, document_schema(kind)).write.parquet(path)
    return spark.read.parquet(path)


def title_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every version of every title, when it was valid and what it changed.

    Writes ``<out>/<kind>_history`` with all document fields, in which a
    title's state at any past moment can be looked up.
    """
    out = out or scratch_path(spark, "title-history")
    anime, manga = [H.version_changes(_written_versions(spark, base, kind, out), kind) for kind in KINDS]
    return anime.union(manga)


def season_listing_as_of(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Seasonal listings with each anime's status, score and users as of the crawl."""
    versions = _written_versions(spark, base, "anime", out or scratch_path(spark, "listing-history"))
    return H.season_listing_as_of(S.season_pages(spark, base), versions)


def catalog_load_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The ten catalog tables as files for a PostgreSQL database that can't be reached from here.

    Writes ``<out>/<table>`` in ``COPY`` text format and ``<out>/definitions``
    with the tables to load them into. Rows that break a key or domain are written too.
    """
    catalog = write_tables(_docs(spark, base, S.STORE), scratch_path(spark, "catalog-for-load"))
    return write_load_files(catalog.tables(), out or scratch_path(spark, "catalog-load-files"))


def anime_manga_links(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The manga of the same name for each anime, by the number of names they share.

    Writes ``<out>/links`` and the tables ``<out>/anime`` and ``<out>/manga``
    with their related-title columns filled.
    """
    out = (out or scratch_path(spark, "title-links")).rstrip("/")
    docs = _docs(spark, base, S.STORE)
    name_links(docs.anime, docs.manga).write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    for kind, table in zip(KINDS, with_related(anime_table(docs.anime), manga_table(docs.manga), links)):
        table.write.parquet(f"{out}/{kind}")
    return links
