"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.sources.workspace import new_workspace


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours on one side of it to the smallest node around it."""
    both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    joined = both.join(smallest, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = smallest.select("a", F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).where("a != b").distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Maps every node that links (a, b) name to the smallest node of its component: node, root.

    Rounds of two star steps (tie each node's larger, then smaller neighbours to the smallest node
    around it) shrink every component to a star; the number of rounds grows with the logarithm of
    its size. Each round is written to the shared checkpoint folder, so a lost executor costs one
    round at most. A node linked only with itself is left out.
    """
    folder = new_workspace(spark, "components")

    def written(step: int, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    step, now = 0, written(0, links.where("a != b").select("a", "b").distinct())
    before, is_now = None, state(now)
    while is_now != before and is_now[0]:
        step, before = step + 1, is_now
        now = written(step, _star(_star(now, larger=True), larger=False))
        is_now = state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
