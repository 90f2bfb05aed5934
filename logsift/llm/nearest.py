"""Approximate nearest neighbours by shifted Hilbert curves.

Vectors are projected and put in order on several Hilbert curves.  Near vectors
are mostly near on at least one of them, so a query is compared with a window of
keys on each curve, and the best of all windows are kept.

How wide the windows must be depends on the data.  It is read off an audit: the
true neighbours of some queries are found by brute force, and the window is made
just wide enough to hold nearly all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.groups import sorted_groups
from logsift.llm.hilbert import Curves
from logsift.llm.vectors import cosine, equally_long, matrix, unit, usable
from logsift.session import ship_package, stage_table

CURVES = 16
FIT_ROWS = 5000  # vectors that scale the curves
AUDIT_QUERIES = 200  # queries whose true neighbours fix the window
RECALL = 0.97  # share of audited neighbours that the window must hold
BLOCK = 2048  # neighbouring vectors of a curve that are compared in one go
_COARSE_BITS = 44  # lower bits of a key; vectors that share the others are ranked together


def _best(queries: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the ``count`` nearest rows of each query, and the query of each."""
    near = unit(queries) @ unit(rows).T
    count = min(count, len(rows))
    top = np.argpartition(-near, count - 1, axis=1)[:, :count]
    return np.repeat(np.arange(len(queries)), count), top.ravel()


def _pairs(query_ids, queries, row_ids, rows, count) -> pa.RecordBatch:
    q, r = _best(queries, rows, count)
    return pa.record_batch({"query": pa.array(query_ids[q]), "near": pa.array(row_ids[r]),
                            "score": pa.array(cosine(queries[q], rows[r]))})


_PAIR = "query long, near long, score double"


def _top(pairs: DataFrame, count: int) -> DataFrame:
    best = pairs.groupBy("query", "near").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "near")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _ranked(points: DataFrame, curves: Curves) -> DataFrame:
    """``(curve, rank, id)``: the place of every vector on every curve.

    Keys are counted by their upper bits first, so that ranks are found within
    small ranges side by side.
    """
    @F.arrow_udf("array<long>")
    def keys(vectors: pa.Array) -> pa.Array:
        found = curves.keys(unit(matrix(vectors))) if len(vectors) else np.zeros((0, CURVES), np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()),
                                        pa.array(found.ravel()))

    rows = stage_table(points.select("id", F.posexplode(keys("vector")).alias("curve", "key")).withColumn(
        "range", F.shiftright("key", _COARSE_BITS)), "curve-keys")
    before = Window.partitionBy("curve").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("curve", "range").agg(F.count("*").alias("n")).select(
        "curve", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("curve", "range").orderBy("key", "id")) - 1
    return rows.withColumn("within", within).join(ranges, ["curve", "range"]).select(
        "curve", (F.col("first") + F.col("within")).alias("rank"), "id")


def _window(points: DataFrame, queries: DataFrame, ranks: DataFrame, count: int) -> int:
    """How far apart on its best curve a query and a true neighbour may be."""
    audit = queries.orderBy(F.xxhash64("id"), "id").limit(AUDIT_QUERIES).toArrow()
    if not len(audit):
        return 0
    ids, vectors = audit["id"].to_numpy(), matrix(audit["vector"])

    def brute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield _pairs(ids, vectors, batch["id"].to_numpy(), matrix(batch["vector"]), count + 1)

    true = _top(points.mapInArrow(brute, _PAIR), count + 1).where("query <> near").select("query", "near")
    at = lambda name: ranks.select(F.col("id").alias(name), "curve", F.col("rank").alias(f"{name}_rank"))
    apart = true.join(at("near"), "near").join(at("query"), ["query", "curve"]).groupBy("query", "near").agg(
        F.min(F.abs(F.col("near_rank") - F.col("query_rank"))).alias("apart"))
    return apart.agg(F.percentile("apart", F.lit(RECALL))).first()[0] or 0


def nearest(spark: SparkSession, vectors: DataFrame, is_query, count: int = 5, curves: int = CURVES) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``count`` nearest rows found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  Equally near rows are ranked by the smaller id.  Vectors without a
    direction or an id take no part; shorter ones count as if zeros followed.  Repeated rows count once.  Equal vectors are placed
    on the curves once, by the smallest ids among them.
    """
    ship_package(spark)
    rows = vectors.select("vec_id", F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = stage_table(equally_long(rows, "vector").distinct(), "vectors")
    # A query needs no more than the first few of many equal vectors: its own id and ``count`` others.
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = stage_table(rows.withColumn("n", order).where(F.col("n") <= count + 1).groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.collect_list("vec_id").alias("ids")), "points")
    asked = rows.where(is_query).join(points.select("vector", "id"), "vector").select("vec_id", "id")
    queries = stage_table(points.join(asked.select("id").distinct(), "id").select("id", "vector"), "queries")
    sample = points.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("vector").toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ranks = stage_table(_ranked(points, Curves(unit(matrix(sample["vector"])), curves)), "ranks")
    reach = int(_window(points, queries, ranks, count))

    block = F.floor(F.col("rank") / BLOCK)
    placed = ranks.withColumn("block", block).join(points.select("id", "vector"), "id").select(
        "curve", "block", F.lit(False).alias("asks"), "id", "vector")
    asking = ranks.join(queries, "id").withColumn("block", F.explode(F.sequence(
        F.floor(F.greatest(F.col("rank") - reach, F.lit(0)) / BLOCK), F.floor((F.col("rank") + reach) / BLOCK)))).select(
        "curve", "block", F.lit(True).alias("asks"), "id", "vector")
    keys = ["curve", "block"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            asks = group["asks"].to_numpy()
            ids, block_vectors = group["id"].to_numpy(), matrix(group["vector"])
            if asks.any() and not asks.all():
                for part in np.array_split(np.flatnonzero(asks), 1 + asks.sum() // BLOCK):
                    yield _pairs(ids[part], block_vectors[part], ids[~asks], block_vectors[~asks], count + 1)

    found = placed.unionByName(asking).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compared, _PAIR)
    near = _top(found, count + 1).join(points.select(F.col("id").alias("near"), "ids"), "near")
    answers = asked.withColumnRenamed("id", "query").join(near, "query").select(
        F.col("vec_id").alias("query_id"), "score", F.explode("ids").alias("vec_id")).where("query_id <> vec_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return nearest(spark, spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
