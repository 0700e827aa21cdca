"""Connected components of a large undirected graph as DataFrame rounds.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turns every component into a
star around its smallest vertex in O(log^2 n) rounds. Each round is a
``groupBy`` and a join, fully distributed; the edge set is checkpointed to the
shared checkpoint folder after every round, so lineage stays short and a lost
executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlog.sources.files import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u"))
            .join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return moved.union(own).where(F.col("u") != F.col("v")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "id",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)``: component is the smallest vertex of each vertex's component.

    ``vertices`` holds every vertex once; ``edges`` may repeat and may hold
    loops. A vertex without edges is its own component. Vertex values must be
    orderable (strings compare in binary order).
    """
    current = checkpointed(
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct())
    while True:
        after = checkpointed(_small_star(_large_star(current)))
        # Both edge sets are distinct, so they are equal exactly when no edge
        # is on one side only: one full outer join decides it.
        differs = (after.withColumn("_a", F.lit(True))
                   .join(current.withColumn("_c", F.lit(True)), ["u", "v"], "full_outer")
                   .where(F.col("_a").isNull() | F.col("_c").isNull())
                   .limit(1).count())
        current = after
        if differs == 0:
            break
    labels = current.groupBy("u").agg(F.min("v").alias("_c"))
    return (vertices.select(F.col(vertex))
            .join(labels, vertices[vertex] == labels["u"], "left")
            .select(F.col(vertex), F.least(F.coalesce(F.col("_c"), F.col(vertex)), F.col(vertex)).alias("component")))
