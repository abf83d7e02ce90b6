"""Stable shards by jump consistent hashing, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered within this many blocks, so that no task sorts a whole shard.
BLOCKS = 4096


def jump_shards(key: Column, shards: int) -> tuple[Column, Column]:
    """Shard of a key among `shards`, and among one shard more.

    A key sits in shard b until the count of shards passes its next jump target,
    floor((b + 1) / u), with u drawn uniformly from (0, 1] by hashing key and b.
    So one more shard takes 1 / (shards + 1) of the keys and moves no others.
    """
    def jump(at: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(2**53))
        return F.least(F.floor((at + 1) / draw), F.lit(2**62)).cast("long")

    start = F.struct(F.lit(0).cast("long").alias("at"), jump(F.lit(0).cast("long")).alias("next"))
    last = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, lambda state, _: F.when(
        state["next"] < shards, F.struct(state["next"].alias("at"), jump(state["next"]).alias("next"))).otherwise(state))
    return last["at"].cast("int"), F.when(last["next"] == shards, shards).otherwise(last["at"]).cast("int")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Put every document into a shard that only doc_id and the shard count decide.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard, slot
    (0, 1, 2 ... within the shard) and grown_shard (the shard with one shard more).
    A null text has no bytes and a null checksum's place is taken by that of the empty
    text.  Rows with equal or null ids share a shard but keep slots of their own.
    Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    shard, grown = jump_shards(F.col("doc_id"), shards)
    block = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(BLOCKS)).cast("int")
    placed = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.struct(shard.alias("shard"), grown.alias("grown"), block.alias("block")).alias("p"))
    placed = placed.select("doc_id", "size", "text_crc32", "p.shard", F.col("p.grown").alias("grown_shard"), "p.block")
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "block").agg(F.count("*").alias("rows"))
              .select("shard", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first")))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("n", F.row_number().over(within)).join(starts, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("n") - 1).alias("slot"), "grown_shard"))
