"""Publishing the catalog to a relational database over JDBC.

Nested columns (the title struct, the synonyms array) become JSON text, the
portable form for databases without struct types. Each table is written in
batches by the executors in parallel; the number of concurrent connections
is bounded by ``num_partitions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def jdbc_ready(df: DataFrame) -> DataFrame:
    """The table with struct, array and map columns serialized to JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite", batch_size: int = 10000, num_partitions: int = 8,
               schema_prefix: str = "") -> dict[str, int]:
    """Write every table to ``url``; returns the row count written per table."""
    props = dict(properties or {})
    written = {}
    for name, df in tables.items():
        ready = jdbc_ready(df).coalesce(num_partitions)
        (ready.write.mode(mode).option("batchsize", batch_size).option("truncate", "true")
         .jdbc(url, schema_prefix + name, properties=props))
        written[name] = ready.count()
    return written
