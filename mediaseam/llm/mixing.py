"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Its documents are taken as many
whole times as the target surely allows; what is missing then comes from a
sample of fixed size, drawn in the order of random odds divided by inclusion
odds. Long documents have smaller inclusion odds, so that the extra copies are
spread over more documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediaseam.llm.frames import checkpointed, documents
from mediaseam.llm.quality_rules import words

# Sources in the order of their names get these weights in turn.
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_COPIES = 2.0
# Groups into which a source's ranking is cut, so that no task ranks a whole source.
CUTS = 4096
# A document's inclusion odds fall with this power of its length, measured in mean lengths of its source.
LENGTH_POWER = 0.5


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_copies: float) -> DataFrame:
    """``sizes``, one row of ``source``, ``source_size`` and any more per source, with the ``target`` of each.

    Targets share ``share`` of all words by weight and stop at ``max_copies``
    times the source; what a stopped source leaves is shared again. Filling all
    sources at an even pace, a source is full once the level reaches its limit
    per weight, so one pass in that order finds every target. The windows here
    see one row per source, not per document.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    table = (sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * F.lit(float(max_copies)))
             .withColumn("_level", F.col("_limit") / F.col("_weight")))
    everywhere = Window.partitionBy()
    by_level = Window.orderBy("_level", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = by_level.rowsBetween(1, Window.unboundedFollowing)
    table = (table.withColumn("_total", F.sum("source_size").over(everywhere) * F.lit(float(share)))
             .withColumn("_full", F.sum("_limit").over(before) + F.col("_level") * F.coalesce(F.sum("_weight").over(after), F.lit(0.0))
                         <= F.col("_total")))
    spare = F.col("_total") - F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0.0)).over(everywhere)
    pace = spare / F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everywhere)
    return table.select(*sizes.columns, F.when(F.col("_full"), F.col("_limit"))
                        .otherwise(F.least("_limit", pace * F.col("_weight"))).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                max_copies: float = MAX_COPIES, seed: int = 17) -> DataFrame:
    """``docs`` with a struct ``mix``: ``size``, ``source_size``, ``target``, ``copies``.

    ``copies`` says how often the mix takes the document, at most
    ``max_copies`` rounded up; the words that a source contributes differ from
    its target by at most half of its largest document. The draw depends only
    on ``seed``, ``doc_id`` and size: reruns agree, and repeated rows are drawn
    next to each other. Null sources form one source; documents without words
    are never drawn beyond their certain copies. Columns of ``docs`` stay; one
    named ``mix`` is replaced.
    """
    columns = [c for c in docs.columns if c != "mix"]
    rows = docs.select(F.struct(*columns).alias("_row"), F.col("source").alias("source"),
                       size.cast("long").alias("_size"), F.col("doc_id").alias("_id"))
    targets = checkpointed(source_targets(rows.groupBy("source").agg(F.sum("_size").alias("source_size"), F.avg(F.greatest("_size", F.lit(1))).alias("_mean")),
                                          weights, share, max_copies))
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = (targets.withColumn("_certain", F.floor(copies)).withColumn("_chance", copies - F.floor(copies))
               .withColumn("_missing", F.col("target") - F.col("_certain") * F.col("source_size"))
               .withColumnRenamed("source", "_source"))
    random = (F.pmod(F.xxhash64("_id", "_size", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    # The odds that all documents of a source have in common don't change their order.
    rank = random / (1 - random) * F.pow(F.greatest("_size", F.lit(1)) / F.col("_mean"), F.lit(LENGTH_POWER))
    ranked = (rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_rank", rank)
              .withColumn("_cut", F.floor(F.lit(CUTS) * F.col("_rank") / (1 + F.col("_rank")))))
    within = Window.partitionBy("_source", "_cut").orderBy("_rank", "_id", "_size")
    placed = ranked.withColumn("_before", F.sum("_size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                               - F.col("_size") / 2)
    cuts = ranked.groupBy(F.col("_source").alias("_s"), F.col("_cut").alias("_c")).agg(F.sum("_size").alias("_n"))
    earlier = Window.partitionBy("_s").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    cuts = cuts.select("_s", "_c", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    drawn = (F.col("_chance") > 0) & (F.col("_size") > 0) & (F.col("_offset") + F.col("_before") <= F.col("_missing"))
    return (placed.join(cuts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_cut") == F.col("_c")))
            .select("_row.*", F.struct(F.col("_size").alias("size"), "source_size", "target",
                                       (F.col("_certain") + drawn.cast("int")).cast("int").alias("copies")).alias("mix")))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as it is taken."""
    mixed = mix_sources(docs, word_count(F.col("text")))
    return (mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies"))))
            .select(*docs.columns))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the standard mix takes."""
    sized = documents(spark, base).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sized, F.col("size")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
