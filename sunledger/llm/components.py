"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.session import cut_lineage


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours at the smallest node around them: the larger ones of every node, or the smaller ones."""
    if large:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("least")).select(
        "centre", F.least("centre", "least").alias("least"))
    joined = edges.join(least, F.col("a") == F.col("centre"))
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select(F.col("centre").alias("a"), F.col("least").alias("b")))
    return out.where("a != b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether each node points to one other only, and none that is pointed at points on."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("met")).unionAll(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("met")))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("met").alias("met")).where(
        "out > 1 or (out = 1 and met = 1)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(a, b) for each node a with an edge, with b the smallest node of its component; b itself has no row.

    `edges` has columns a and b of any orderable type. Work is spread over all
    edges, and the number of passes grows with the logarithm of the largest distance.
    """
    edges = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
                                                     ).distinct())
    while not _settled(edges):
        edges = cut_lineage(_stars(_stars(edges, large=True), large=False))
    return edges
