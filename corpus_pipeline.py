"""From raw documents to packed training sequences, one stage after another.

Every stage takes ``(spark, docs, base)``: the session, what the stage before
kept, and the folder of input tables. All but the last return the columns of
``documents``, whatever further columns there are and however they are called.
Null texts count as empty, texts of any length are read whole, repeated rows are
documents of their own unless a stage says otherwise, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.llm import mixing, ngram_join, packing, personal_data, toxicity
from mediaseam.llm.frames import beside, documents, stored
from mediaseam.sources.tables import read_table

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose toxicity score stays under ``TOXIC``; equal texts share their fate."""
    field = toxicity.toxic_field(docs, read_table(spark, base, "labels"), F.lit(True))
    return beside(docs, ["doc_id", "text"], lambda rows: toxicity.score_toxicity(rows, field, spans=False)
                  .where(F.col("toxicity.score") < TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of every class of near duplicates the document of smallest id; a repeated row stays once."""
    return beside(docs, ["doc_id", "text"], ngram_join.one_per_class)


def redact_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with each piece of personal data replaced by its kind."""
    tagger = personal_data.personal_data_tagger(docs)
    clean = beside(docs, ["doc_id", "text"], lambda rows: personal_data.find_personal_data(rows, tagger, redact=True))
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document as often as the mix of sources takes it; null sources form one."""
    return beside(docs, ["doc_id", "text", "source"], mixing.mixed_documents)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token pieces with their ids and their places in training sequences; a null text is one closing token."""
    return packing.packed_sequences(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` in ``base``, each written and read again."""
    docs = documents(spark, base)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus-{name}")
    return docs
