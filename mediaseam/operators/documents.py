"""Catalog documents: one document per title id, the first copy in the store.

A store can hold an id several times (re-appends and later fetches); the
catalog keeps, for each id, the row with the smallest ``file_pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_copies(docs: DataFrame) -> DataFrame:
    """The row with the smallest ``file_pos`` for each ``id``.

    The per-id minimum is a small hash aggregate that combines map-side, so a
    hot id is reduced before the shuffle. The documents are then joined back
    on ``(id, file_pos)`` -- a unique key, so even an id holding a large share
    of the rows is spread over many join partitions. Whole documents are
    shuffled once and never sorted.
    """
    first = docs.groupBy("id").agg(F.min("file_pos").alias("file_pos"))
    return docs.join(first, ["id", "file_pos"], "left_semi")


def genre_names(docs: DataFrame) -> DataFrame:
    """``(id, name)``: the distinct non-null genre names of each document."""
    names = F.array_distinct(F.filter(F.col("genres.name"), lambda n: n.isNotNull()))
    return docs.select("id", F.explode(names).alias("name"))


def studio_ids(docs: DataFrame) -> DataFrame:
    """``(id, studio_id)``: the distinct non-null studio ids of each anime."""
    ids = F.array_distinct(F.filter(F.col("studios.id"), lambda s: s.isNotNull()))
    return docs.select("id", F.explode(ids).alias("studio_id"))
