"""Shards of near equal bytes that never part equal texts.

Texts are ordered by their hash.  Equal texts form one group, and groups are
never split.  Among all ways to cut the ordered groups into ``n`` contiguous
shards, the one with the smallest largest shard is taken: a binary search over
the capacity, where each try fills shards greedily.

The search runs on a bounded summary.  Hash ranges start coarse, and only the
ranges in which a cut can still fall are read again at a finer grain, until
every candidate cut lies between single groups.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.session import stage_table

GRAIN_BITS = 12  # each refinement splits a hash range into 4,096
SPREAD = 1024  # parts of a shard that are numbered side by side


class Range(NamedTuple):
    """Groups whose hash, read as unsigned, starts with ``prefix`` (``bits`` long)."""

    prefix: int
    bits: int
    size: int
    single: bool  # one group only, which no cut may part


def _fill(ends: list[int], single: list[bool], shards: int, capacity: int, fluid: bool) -> list[int]:
    """Where greedy filling ends each shard; ``fluid`` lets it cut inside ranges of several groups."""
    at, cuts = 0, []
    for _ in range(shards):
        place = bisect_right(ends, at + capacity)
        if place == len(ends):
            at = ends[-1]
        elif fluid and not single[place]:
            at = at + capacity
        else:
            at = max(at, ends[place - 1] if place else 0)
        cuts.append(at)
    return cuts


def _least_capacity(ends: list[int], single: list[bool], shards: int, least: int, fluid: bool) -> int:
    low, high = max(least, -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, single, shards, middle, fluid)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def _ranges(groups: DataFrame, bits: int) -> list[Range]:
    prefix = F.shiftrightunsigned("key", 64 - bits).alias("prefix")
    rows = groups.groupBy(prefix).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("groups")).collect()
    return [Range(r["prefix"] & ((1 << bits) - 1), bits, r["bytes"], r["groups"] == 1) for r in rows]


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """First hash (unsigned) of shards 1 to ``shards - 1``.

    ``groups`` has a row for each ``key`` (a 64-bit hash) with its ``bytes``.
    """
    ranges = sorted(_ranges(groups, GRAIN_BITS))
    if not ranges:
        return []
    largest = groups.agg(F.max("bytes")).first()[0]
    while True:
        ends, single = list(accumulate(r.size for r in ranges)), [r.single for r in ranges]
        low = _least_capacity(ends, single, shards, largest, fluid=True)
        high = _least_capacity(ends, single, shards, largest, fluid=False)
        early, late = _fill(ends, single, shards, low, fluid=False), _fill(ends, single, shards, high, fluid=True)
        open_ = [i for i, r in enumerate(ranges) if not r.single and r.bits < 60 and any(
            a < ends[i] and b > ends[i] - r.size for a, b in zip(early[:-1], late[:-1]))]
        if low == high or not open_:
            break
        finer = []
        for bits in {ranges[i].bits for i in open_}:
            of = [ranges[i].prefix for i in open_ if ranges[i].bits == bits]
            part = F.shiftrightunsigned("key", 64 - bits).isin(of)
            finer += _ranges(groups.where(part), bits + GRAIN_BITS)
        kept = set(range(len(ranges))) - set(open_)
        ranges = sorted([*(ranges[i] for i in kept), *finer], key=lambda r: r.prefix << (64 - r.bits))
    cuts = _fill(ends, single, shards, high, fluid=False)[:-1]
    return [ranges[i].prefix << (64 - ranges[i].bits) if i < len(ranges) else 1 << 64
            for i in (bisect_right(ends, cut) for cut in cuts)]


def shard_of(key: Column, cuts: list[int]) -> Column:
    """The shard a hash falls into: the number of cuts at or below it, compared as unsigned."""
    flipped = key.bitwiseXOR(F.lit(-(1 << 63)))
    shard = F.lit(0)
    for cut in cuts:
        if cut < 1 << 64:
            shard = shard + (flipped >= F.lit(cut - (1 << 63))).cast("int")
    return shard


def number_within(rows: DataFrame, shard: str, order: list[Column]) -> Column | DataFrame:
    """Add ``slot``, gapless from 0 in each shard.

    Shards are numbered in parts, dealt by the hash of the whole row, so no
    task holds a whole shard and a group of equal texts is spread.
    """
    parted = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int"))
    before = Window.partitionBy(shard).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy(shard, "part").agg(F.count("*").alias("rows")).select(
        shard, "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot"))
    within = F.row_number().over(Window.partitionBy(shard, "part").orderBy(*order)) - 1
    return parted.withColumn("slot", within).join(F.broadcast(starts), [shard, "part"]).withColumn(
        "slot", F.col("first_slot") + F.col("slot")).drop("part", "first_slot")


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row.

    The size is the text's UTF-8 bytes plus 1.  A null text counts as empty and
    shares the group of the empty texts.  Repeated rows each get a slot.  With
    fewer groups than shards, some shards stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stage_table(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "shards")
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"))
    placed = rows.withColumn("shard", shard_of(F.col("key"), minimax_cuts(groups, shards)))
    return number_within(placed, "shard", [F.col("doc_id"), F.col("key")]).drop("key")


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{tables}/documents.parquet"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
