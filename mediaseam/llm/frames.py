"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.session import scratch_path, shared_dir
from mediaseam.sources.tables import read_table


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later reads start from the files, also after an executor was lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Successive:
    """Tables of which each replaces the one before: its files go once the next is written."""

    def __init__(self, purpose: str):
        self.purpose, self.path = purpose, None

    def put(self, df: DataFrame) -> DataFrame:
        spark, before = df.sparkSession, self.path
        self.path = scratch_path(spark, self.purpose)
        df.write.parquet(self.path)
        if before:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        return spark.read.schema(df.schema).parquet(self.path)


def checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint()


def beside(docs: DataFrame, used: list[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change`` applied to the ``used`` columns of ``docs``, which it keeps; the result has the columns of ``docs``.

    The other columns travel in one struct, so that none can clash with a
    column that ``change`` adds on its way.
    """
    others = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in used]).alias("_others")
    return change(docs.select(*used, others)).select(
        *[F.col(c) if c in used else F.col("_others")[c].alias(c) for c in docs.columns])


def fold(key: Column, folds: int) -> Column:
    """Stable fold of a key: crc32 of its text modulo ``folds``; a null key reads as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hashed_share(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, those whose ``key`` has a small hash: the same in every run.

    Each task lets its own share pass, so that no more than that leaves the
    tasks, however many there are.
    """
    share = min(1.0, rows / max(1, df.count()))
    return df if share == 1 else df.where(F.pmod(F.xxhash64(key, F.lit(11)), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                  max_docs: int, max_chars: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``max_docs`` labelled documents, for fitting a classifier.

    Documents are taken by a hash of their id, so the sample is the same in
    every run; texts over ``max_chars`` are left to others, which bounds what
    the fitting has to hold. A document labelled twice counts by its larger
    label; null labels, ids and texts are left out.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).where(usable)
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    # A few more ids than texts wanted: some texts are missing or too long.
    ids = hashed_share(known, F.col("doc_id"), max_docs + max_docs // 10)
    return (docs.select("doc_id", "text").where(F.length("text").between(1, max_chars))
            .join(F.broadcast(ids), "doc_id"))


def in_order(rows: pd.DataFrame, max_docs: int) -> pd.DataFrame:
    """``text`` and ``label`` of the first ``max_docs`` rows, whatever order they came in."""
    return rows.sort_values(["doc_id", "text"], ignore_index=True).head(max_docs)[["text", "label"]]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    max_docs: int, max_chars: int) -> pd.DataFrame:
    """The ``labelled_rows`` on the driver, at most ``max_docs`` of them."""
    return in_order(labelled_rows(docs, labels, label, usable, max_docs, max_chars).toPandas(), max_docs)


Model = TypeVar("Model")


def fitted(sample: DataFrame, fit: Callable[[pd.DataFrame], Model]) -> Model:
    """What ``fit`` makes of a bounded ``sample``, worked out in one task: only the model reaches the driver."""
    names = sample.columns

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        rows = pa.Table.from_batches(held).to_pandas() if held else pd.DataFrame(columns=names)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(rows))], pa.binary())], ["model"])

    found = sample.repartition(1).mapInArrow(learn, "model binary").collect()
    # No task runs over a sample that is known to be empty.
    return pickle.loads(found[0]["model"]) if found else fit(pd.DataFrame(columns=names))


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Chance that a positive scores above a negative; ties count half."""
    ranks = pd.Series(scores).rank().to_numpy()
    positive = labels == 1
    n, m = positive.sum(), (~positive).sum()
    return float((ranks[positive].sum() - n * (n + 1) / 2) / max(1, n * m))


Query = Callable[[SparkSession, str], DataFrame]
