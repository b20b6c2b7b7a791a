"""Top-k per group that stays balanced when one group is huge.

A plain ``row_number()`` over ``partitionBy(group)`` sorts a whole group in
one task. Here each group is first split into salted sub-groups (by a hash of
a row key), the top ``k`` of every sub-group are kept, and only those
``salts * k`` candidates per group meet in the final ranking window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 32


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    salt_key: list[str], position: str = "position",
                    salts: int = DEFAULT_SALTS) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be total).

    ``salt_key`` names columns that identify a row (used only to spread a
    group's rows over ``salts`` sub-groups).
    """
    if k < 1:
        return df.withColumn(position, F.lit(None).cast("int")).limit(0)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_key), F.lit(salts)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = (salted.withColumn("_local", F.row_number().over(local))
                  .where(F.col("_local") <= k).drop("_local", "_salt"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(position, F.row_number().over(final))
            .where(F.col(position) <= k))
