"""Mix sources to target weights.

Every source is dealt into blocks by hash, and its blocks are put in a random
but repeatable order, once for each time the source may be used.  The target of
a source fixes how many of these blocks the mix takes.  A splitting tree then
hands the blocks to output shards: each node draws how many blocks of every
source go left from a multivariate hypergeometric distribution, so each shard
holds a fair random mix and the quotas still add up exactly.  Shards take
disjoint runs of each source's ordered blocks and are shuffled locally.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.session import stage_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 512  # blocks of a source
MOST_COPIES = 2  # times that a document may be taken
SHARDS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: list[str | None], cycle: tuple[float, ...] = (3, 1, 2)) -> dict[str | None, float]:
    """Weights by the code-point order of the names, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def fill_targets(sizes: dict, weights: dict, total: float, most: float = MOST_COPIES) -> dict:
    """Share ``total`` by weight; no source gets over ``most`` times its size, and the rest share the excess."""
    targets, left = {}, {s for s in sizes if sizes[s] > 0 and weights.get(s, 0) > 0}
    while left:
        level = (total - sum(targets.values())) / sum(weights[s] for s in left)
        full = {s for s in left if level * weights[s] > most * sizes[s]}
        if not full:
            targets |= {s: level * weights[s] for s in left}
            break
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deal each source's number of blocks among shards; rows are shards, and columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    draw = np.random.default_rng([seed, shards, *quotas]).multivariate_hypergeometric(
        quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(draw, left, 2 * seed + 1),
                           split_quotas(quotas - draw, shards - left, 2 * seed + 2)])


def _place(key: Column) -> list[Column]:
    """Block of a row within its source, and its order within the block."""
    return [F.pmod(key, F.lit(BLOCKS)).cast("int").alias("block"), F.xxhash64(key, F.lit(1)).alias("turn")]


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def plan_mix(rows: DataFrame, weights=cycling_weights, share: float = 1.5, shards: int = SHARDS,
             seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Decide what the mix takes of each block.

    ``rows`` has ``source, size, key`` for each document.  Returns a row for
    each source (``source_size, target``) and one for each block that is taken
    (``copies``: the shard of each copy, and the last ``turn`` taken of it).
    One row for each source comes to the driver, as its weight does.
    """
    spark = rows.sparkSession
    blocks = rows.groupBy("source", _place(F.col("key"))[0]).agg(F.sum("size").alias("words"))
    blocks = stage_table(blocks, "mix-blocks")
    sizes = {r["source"]: r["words"] for r in blocks.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    targets = fill_targets(sizes, weights(list(sizes)), share * sum(sizes.values()))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    sources = spark.createDataFrame([(s, sizes[s], targets[s]) for s in names],
                                    "source string, source_size long, target double")

    # A ticket is one use of one block; earlier copies of all blocks come first.
    by_turn = Window.partitionBy("source").orderBy("copy", F.xxhash64("block", F.lit(seed)), "block")
    tickets = blocks.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(MOST_COPIES - 1)))).withColumn(
        "ticket", F.row_number().over(by_turn) - 1).withColumn(
        "before", F.sum("words").over(by_turn) - F.col("words"))
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    tickets = stage_table(tickets.alias("t").join(sources.alias("s"), same).select(
        "t.*", "target").where("before < target"), "mix-tickets")

    quotas = {r["source"]: r["n"] for r in tickets.groupBy("source").agg(F.count("*").alias("n")).collect()}
    dealt = split_quotas(np.array([quotas.get(s, 0) for s in names], np.int64), shards, seed)
    ends = spark.createDataFrame([(s, np.cumsum(dealt[:, i]).tolist()) for i, s in enumerate(names)],
                                 "source string, ends array<long>")

    # The last ticket of a source is taken in part: rows by turn, while their middle lies within the target.
    cut = tickets.where("before + words > target").select("source", "block", "copy", (F.col("target") - F.col("before")).alias("room"))
    upto = Window.partitionBy("c.source", "c.block").orderBy("turn")
    placed = rows.select("source", "size", *_place(F.col("key")))
    last = placed.alias("r").join(cut.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")) & (
        F.col("r.block") == F.col("c.block"))).select(
        "c.source", "c.block", "copy", "turn", (F.sum("size").over(upto) - F.col("size") / 2 <= F.col("room")).alias("in")
    ).where("in").groupBy("source", "block", "copy").agg(F.max("turn").alias("turn"))
    whole = tickets.where("before + words <= target").select("source", "block", "copy", F.lit((1 << 63) - 1).alias("turn"))
    taken = whole.unionByName(last).alias("k").join(
        tickets.alias("t"), F.col("k.source").eqNullSafe(F.col("t.source")) & (F.col("k.block") == F.col("t.block")) & (
            F.col("k.copy") == F.col("t.copy"))).select("k.*", "ticket")
    taken = taken.alias("k").join(ends.alias("e"), F.col("k.source").eqNullSafe(F.col("e.source"))).select(
        "k.source", "block", F.struct(
            F.size(F.filter("ends", lambda end: end <= F.col("ticket"))).alias("shard"), "turn").alias("use"))
    return sources, taken.groupBy("source", "block").agg(F.collect_list("use").alias("uses"))


def _uses(source: Column, key: Column, rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row with the shards that take it (none, one or more)."""
    block, turn = _place(key)
    same = source.eqNullSafe(F.col("p.source")) & (block == F.col("p.block"))
    return rows.join(plan.alias("p"), same, "left").withColumn(
        "taken_by", F.coalesce(F.filter("p.uses", lambda use: turn <= use["turn"]), F.array()))


def mix_documents(spark: SparkSession, documents: DataFrame, **options) -> DataFrame:
    """The mixed rows, with the columns of ``documents``, in shard order and shuffled within each shard.

    Documents are repeated or left out as the targets ask.  Size is the number
    of words; documents without any follow their source's first copies.
    """
    rows = documents.select("source", word_count(F.col("text")).alias("size"), row_key().alias("key"))
    _, plan = plan_mix(stage_table(rows, "mix-rows"), **options)
    whole = documents.select(F.struct("*").alias("d"), F.col("source").alias("of"), row_key().alias("key"))
    used = _uses(F.col("of"), F.col("key"), whole, plan).select("d", "key", F.posexplode("taken_by"))
    return used.repartitionByRange(F.col("col.shard"), F.xxhash64("key", "pos")).sortWithinPartitions(
        F.col("col.shard"), F.xxhash64("key", "pos")).select("d.*")


def mixed_words(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's target and the shards that hold it."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    rows = stage_table(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                        row_key().alias("key")), "mix-rows")
    sources, plan = plan_mix(rows)
    used = _uses(F.col("r.source"), F.col("key"), rows.alias("r"), plan)
    return used.join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source"))).select(
        "doc_id", "size", "source_size", "target", (F.size("taken_by") * F.col("size")).alias("taken"),
        F.sort_array(F.transform("taken_by", lambda use: use["shard"])).alias("shards"))
