"""Sharding by fixed virtual slots: records hash into slots, and a versioned map puts slots on shards."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.functions.frames import materialize

#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
#: Rows that are numbered together; bounds the group that one task sorts.
RUN_ROWS = 1 << 16
#: A slot is cut into parts only if it has so many records, as parts of fewer would be uneven.
DIVISIBLE_RECORDS = 64


@dataclass(frozen=True)
class SlotMap:
    """One version of the map: ``shard_of[slot][part]``. A slot has several parts only while it is too heavy for one shard."""

    version: int
    shards: int
    shard_of: tuple[tuple[int, ...], ...]

    def frame(self, spark: SparkSession) -> DataFrame:
        """The map as a table, to store or to join; its size is bounded by the number of slots."""
        rows = [(self.version, s, len(p), k, shard) for s, p in enumerate(self.shard_of) for k, shard in enumerate(p)]
        return spark.createDataFrame(rows, "version int, v_slot int, parts int, part int, shard int")


def new_map(slots: int, shards: int) -> SlotMap:
    """Version 1 deals the slots out in turn, before any record is known."""
    return SlotMap(1, shards, tuple((s % shards,) for s in range(slots)))


def rebalanced(old: SlotMap, slot_bytes: Sequence[int], slot_records: Sequence[int], shards: int | None = None) -> SlotMap:
    """The next version of ``old``, edited so that ``shards`` shards hold nearly equal bytes.

    Heaviest first, slots stay where they are until their shard is nine tenths full. The rest, and
    slots of shards that no longer exist, go to the shard that is lightest then. A slot of many records
    that is heavier than an eighth of a shard is cut into parts, which spreads a key that many records share.
    """
    shards = shards or old.shards
    mean = sum(slot_bytes) / shards
    units = []
    for slot, size in enumerate(slot_bytes):
        now = old.shard_of[slot]
        parts = max(len(now), math.ceil(8 * size / mean) if size > mean / 8 and slot_records[slot] >= DIVISIBLE_RECORDS else 1)
        units += [(size / parts, slot, k, now[k] if parts == len(now) else shards) for k in range(parts)]
    units.sort(reverse=True)
    loads, placed = [0.0] * shards, {}
    for size, slot, k, shard in units:
        if shard >= shards or loads[shard] + size > 0.9 * mean:
            shard = loads.index(min(loads))
        loads[shard] += size
        placed[slot, k] = shard
    shard_of: list[list[int]] = [[] for _ in slot_bytes]
    for slot, k in sorted(placed):
        shard_of[slot].append(placed[slot, k])
    return SlotMap(old.version + 1, shards, tuple(map(tuple, shard_of)))


def shard_records(docs: DataFrame, shards: int = 40, slots: int = 8192) -> DataFrame:
    """Every row of ``docs`` with its shard and its place there: doc_id, size, text_crc32, shard, slot.

    Shards hold nearly equal bytes, whatever the keys: ``doc_id`` (null is a key too) picks the
    virtual slot, and slots too heavy for one shard are cut into parts by row. ``slot`` numbers
    the rows of a shard without gaps from 0. Null and empty texts take ``RECORD_BYTES``; repeated
    rows are records of their own; an empty table gives no rows. The map in force is stored as a
    table beside the records, in the cluster's shared folder.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = materialize(docs.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("v_slot"),
        F.monotonically_increasing_id().alias("row")), "sized-records")
    slot_bytes, slot_records = [0] * slots, [0] * slots
    for slot, size, n in records.groupBy("v_slot").agg(F.sum("size"), F.count("*")).collect():  # one row per slot at most
        slot_bytes[slot], slot_records[slot] = size, n
    current = materialize(rebalanced(new_map(slots, shards), slot_bytes, slot_records).frame(spark), "slot-map")

    parts = current.groupBy("v_slot").agg(F.map_from_entries(F.collect_list(F.struct("part", "shard"))).alias("shard_of"))
    run = F.floor(F.col("row") / RUN_ROWS)
    dealt = (records.join(F.broadcast(parts), "v_slot")
             .withColumn("shard", F.col("shard_of")[F.pmod(F.xxhash64("row"), F.size("shard_of")).cast("int")])
             .select("doc_id", "size", "text_crc32", "shard", "row", run.alias("run")))
    return numbered(dealt, "shard", "run", "row", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")


def numbered(rows: DataFrame, group: str, run: str, order: str, name: str) -> DataFrame:
    """``rows`` numbered from 0 within ``group``, by way of numbers within each short run of it."""
    before = F.sum("n").over(Window.partitionBy(group).orderBy(run)) - F.col("n")
    starts = rows.groupBy(group, run).agg(F.count("*").alias("n")).select(group, run, before.alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, run).orderBy(order)) - 1
    return rows.withColumn("_inside", inside).join(starts, [group, run]).withColumn(
        name, (F.col("_before") + F.col("_inside")).cast("long")).drop("_before", "_inside")
