"""The collector's inputs stored as Parquet tables in one folder.

A folder holds ``anime_docs``, ``manga_docs`` (document stores),
``anime_recovered``, ``manga_recovered`` (recovery stores), ``notfound_ids``,
``fetch_log`` and ``season_pages``, one ``<name>.parquet`` each. Reads are lazy:
Catalyst prunes nested columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mediaseam.schemas import KINDS

STORE = "{kind}_docs"
RECOVERED = "{kind}_recovered"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table by name."""
    return spark.read.parquet(table_path(base, name))


def store(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """``kind``'s document store."""
    _check_kind(kind)
    return read_table(spark, base, STORE.format(kind=kind))


def recovered(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """``kind``'s recovery store."""
    _check_kind(kind)
    return read_table(spark, base, RECOVERED.format(kind=kind))


def notfound(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "notfound_ids")


def fetch_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fetch_log")


def season_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "season_pages")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that Spark itself would read it from."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def require_stores(spark: SparkSession, base: str, names: list[str]) -> None:
    """Fail before any write when an input table is missing."""
    missing = [n for n in names if not path_exists(spark, table_path(base, n))]
    if missing:
        raise FileNotFoundError(f"missing input tables under {base}: {missing}")


def require_readable(spark: SparkSession, base: str, names: list[str]) -> None:
    """Fail before any write when an input table is missing or its footer is unreadable.

    Resolving a Parquet table's schema reads its footers, which is where a
    truncated or foreign file fails; nothing else is read.
    """
    require_stores(spark, base, names)
    for name in names:
        read_table(spark, base, name).schema.fieldNames()


def _check_kind(kind: str) -> None:
    if kind not in KINDS:
        raise ValueError(f"unknown kind {kind!r}; expected one of {KINDS}")
