"""Connected components of the studio co-production graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaseam.session import shared_dir

MAX_ROUNDS = 64


def studio_edges(anime: DataFrame) -> DataFrame:
    """``src, dst`` both directions: consecutive studios of each anime's sorted id list.

    Linking each studio to the next one of the same anime keeps every
    co-producing group connected while emitting only n-1 edges per anime
    instead of all pairs.
    """
    ids = F.array_sort(F.array_distinct(F.filter(F.col("studios.id"), lambda s: s.isNotNull())))
    chain = F.transform(F.slice(ids, 1, F.greatest(F.size(ids) - 1, F.lit(0))),
                        lambda x, i: F.struct(x.alias("src"), F.element_at(ids, i + 2).alias("dst")))
    one_way = anime.select(F.inline(chain))
    return one_way.union(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``vertex, component``: the smallest vertex id of each connected group.

    Min-label propagation with pointer jumping (a vertex also adopts the label
    of its label), checkpointed every round so lineage stays short; stops when
    no label changes, and fails rather than return a partial answer.
    """
    shared_dir(vertices.sparkSession)
    labels = vertices.select(F.col("vertex"), F.col("vertex").alias("label")).distinct()
    for _ in range(max_rounds):
        offered = (edges.join(labels.withColumnRenamed("vertex", "src"), "src")
                   .groupBy(F.col("dst").alias("vertex")).agg(F.min("label").alias("offer")))
        stepped = (labels.join(offered, "vertex", "left")
                   .select("vertex", F.least("label", F.coalesce("offer", "label")).alias("label")))
        jumped = (stepped.alias("a").join(stepped.alias("b"), F.col("a.label") == F.col("b.vertex"), "left")
                  .select(F.col("a.vertex").alias("vertex"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "vertex").where(
            F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def studio_components(anime: DataFrame) -> DataFrame:
    """``studio_id, component_id, component_size`` over catalog anime."""
    vertices = anime.select(F.explode(F.filter(F.col("studios.id"), lambda s: s.isNotNull())).alias("vertex")).distinct()
    shared_dir(anime.sparkSession)
    comps = connected_components(vertices, studio_edges(anime).checkpoint())
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comps.join(sizes, "component")
            .select(F.col("vertex").alias("studio_id"), F.col("component").alias("component_id"), "component_size"))
