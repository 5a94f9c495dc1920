"""Stable shards by jump consistent hashing, in DataFrame functions alone."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.staging import stage
from cartwise.sources.tables import read_table

#: Multiplier of the 64-bit linear congruential generator that jump hashing draws from.
MULTIPLIER = Decimal(2862933555777941757)
#: Its state wraps at 64 bits.
WRAP = Decimal(2**64)


def jump_shards(key: Column, shards: int) -> Column:
    """The shard of an integer key among ``shards`` and among one more.

    A struct with ``shard`` and ``grown_shard``. Each step of the fold is one jump to a
    higher shard number, until a jump leaves the range. A key keeps its shard when one is
    appended unless it moves to the new one. A null key counts as 0.
    """
    k = F.coalesce(key.cast("long"), F.lit(0)).cast("decimal(20,0)")
    unsigned = F.when(k < 0, k + F.lit(WRAP)).otherwise(k).cast("decimal(20,0)")
    start = F.struct(unsigned.alias("state"), F.lit(0).cast("long").alias("next"), F.lit(0).alias("shard"), F.lit(0).alias("grown_shard"))

    def jump(s: Column, _: Column) -> Column:
        state = ((s["state"] * F.lit(MULTIPLIER) + F.lit(Decimal(1))) % F.lit(WRAP)).cast("decimal(20,0)")
        draw = F.floor(state / F.lit(Decimal(2**33))).cast("double") + 1.0
        moved = F.struct(
            state.alias("state"),
            F.floor((s["next"] + 1).cast("double") * (F.lit(float(2**31)) / draw)).cast("long").alias("next"),
            F.when(s["next"] < shards, s["next"].cast("int")).otherwise(s["shard"]).alias("shard"),
            s["next"].cast("int").alias("grown_shard"),
        )
        return F.when(s["next"] <= shards, moved).otherwise(s)

    folded = F.aggregate(F.sequence(F.lit(0), F.lit(shards)), start, jump)
    return F.struct(folded["shard"].alias("shard"), folded["grown_shard"].alias("grown_shard"))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Give every document a shard from its id alone, and a place in that shard.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``size`` (UTF-8 bytes of the text plus 16; a null text has none), ``text_crc32`` (0 for
    a null or empty text), ``law``, ``shard``, ``slot`` (0, 1, 2, ... in each shard without
    gaps) and ``grown_shard`` (the shard if there were one more). Repeated rows get slots of
    their own.

    Slots are counted per input partition and shard, then moved on by what earlier
    partitions hold, so no task sees more of a shard than one partition's part of it.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    placed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        jump_shards(F.col("doc_id"), shards).alias("to"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row"),
    )
    placed = stage(placed.select("doc_id", "size", "text_crc32", "to.*", "part", "row"), "shards")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").count()
    starts = counts.select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    numbered = placed.withColumn("within", within).join(starts, ["shard", "part"])
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("start") + F.col("within")).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents over 40 shards."""
    return assign_shards(read_table(spark, root, "documents"), 40)
