"""Document stores as JSON: the collector's JSON-array files and JSON Lines.

Reading always applies the kind's explicit schema. A JSON-array file is a
single unsplittable record, so large stores should be converted once to JSON
Lines (``write_documents``) or Parquet and read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediaseam.schemas import document_schema
from mediaseam.sources.tables import path_exists


def read_documents(spark: SparkSession, path: str, kind: str, json_array: bool = False) -> DataFrame:
    """A store written as JSON Lines (default) or as one JSON array.

    A missing store reads as empty; a malformed one fails the read instead of
    silently losing documents.
    """
    schema = document_schema(kind)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if json_array:
        reader = reader.option("multiLine", True)
    return reader.json(path)


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """``id``: a JSON array of bare integers, one file; missing reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "id bigint")
    text = spark.read.text(path, wholetext=True)
    ids = F.from_json(F.col("value"), T.ArrayType(T.LongType()), {"mode": "FAILFAST"})
    return text.select(F.explode(ids).alias("id"))


def write_documents(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the documents as UTF-8 JSON Lines.

    Non-ASCII text is written as-is (not escaped) and every field is kept;
    absent values are omitted and read back as NULL under the schema.
    """
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)
