"""Dense 1..n numbering in key order without a global window over the rows.

A global ``row_number()`` moves every row into one task. Here rows are cut
into buckets by an expression that never decreases along the order (for
integer ids ``floor(id / width)``, so a bucket holds at most ``width`` rows).
Rows are numbered inside their bucket, and each bucket's offset is a running
sum over the per-bucket counts: that window sees one row per bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ids per bucket when numbering by integer id; bounds the rows of one window task.
ID_BUCKET_WIDTH = 1 << 16


def id_bucket(id_col: Column, width: int = ID_BUCKET_WIDTH) -> Column:
    """Monotone bucket of a non-negative integer id."""
    return F.floor(id_col / F.lit(width))


def dense_number(df: DataFrame, order: list[Column], buckets: list[Column],
                 out: str = "row_no", first: int = 1) -> DataFrame:
    """Add ``out`` = first, first+1, ... following ``order`` (unique per row).

    ``buckets`` must be monotone along ``order``: if row a sorts before row b,
    a's bucket tuple sorts before or equals b's.
    """
    names = [f"_bucket{i}" for i in range(len(buckets))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(buckets, names)])
    within = keyed.withColumn(
        "_within", F.row_number().over(Window.partitionBy(*names).orderBy(*order)))
    # The window output is already clustered by bucket, so the per-bucket
    # sizes need no further shuffle and the input is evaluated once.
    counts = within.groupBy(*names).agg(F.max("_within").alias("_n"))
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*names, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (within.join(offsets, names)
            .withColumn(out, (F.col("_offset") + F.col("_within") + F.lit(first - 1)).cast("bigint"))
            .drop(*names, "_within", "_offset"))
