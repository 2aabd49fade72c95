"""Sharding by rendezvous hashing: every record goes to the shard that scores highest for its key.

A shard's score for a key is -weight / ln(u), with u a uniform hash of (key, shard). Shards win
keys in proportion to their weights, no table of assignments is kept, and a new shard takes only
the keys for which it scores highest: about its share, all of them moving into it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.sources.workspace import new_workspace

#: Rows that one task numbers at a time, on average.
ROWS_PER_BLOCK = 200_000


def _score(key: Column, shard: int, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.lit(-float(weight)) / F.log(uniform)


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) that holds `key`. A null key is a key like any other.

    A shard of weight 0 or less gets nothing.
    """
    scores = [F.struct(_score(key, k, w).alias("score"), F.lit(k).alias("shard"))
              for k, w in enumerate(weights) if w > 0]
    if not scores:
        raise ValueError("at least one shard needs a positive weight")
    return (scores[0] if len(scores) == 1 else F.greatest(*scores))["shard"]


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """Adds `shard` and `grown_shard`, the shard after one more of `new_weight` has joined."""
    grown = [*weights, new_weight]
    return rows.withColumns({"shard": shard_of(F.col(key), weights), "grown_shard": shard_of(F.col(key), grown)})


def number_slots(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Adds `slot`, numbering the rows of each `shard` from 0 without gaps, in no meaningful order.

    A shard is numbered in blocks of about ROWS_PER_BLOCK rows, so its size never lands in one
    task: rows are numbered within their block, and the sizes of the earlier blocks are added.
    Rows that share a key share a block; equal keys beyond a block's size make that block larger.
    """
    n_blocks = max(1, n_rows // ROWS_PER_BLOCK)
    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(n_blocks)).cast("int"))
    sizes = blocked.groupBy("shard", "_block").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("shard", "_block", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(key))
    return (blocked.withColumn("_place", place).join(starts, ["shard", "_block"])
            .withColumn("slot", F.col("_start") + F.col("_place") - 1)
            .drop("_block", "_place", "_start"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Writes each `shard` to a folder of its own, in files of the size that Spark's rebalancing aims at."""
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str, n_shards: int = 16) -> DataFrame:
    """Places all documents in equally weighted shards by doc_id.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law ('key': only doc_id and
    the number of shards decide), shard, slot and grown_shard. A null text counts as an empty one.
    Equal doc_ids land in the same shard, each row with its own slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                            F.lit("key").alias("law"))
    # The numbering reads the rows twice: written once, the texts are read once.
    path = f"{new_workspace(spark, 'shards')}/rows"
    assign_shards(rows, "doc_id", [1.0] * n_shards).write.parquet(path)
    placed = spark.read.parquet(path)
    return number_slots(placed, "doc_id", placed.count()).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
