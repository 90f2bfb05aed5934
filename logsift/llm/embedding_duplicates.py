"""Near duplicates among embedding vectors with the same label.

Vectors of a label are dealt into shards of bounded size, each with a navigable
small-world graph.  Every two shards of a label meet once: the vectors of one query the
graph of the other, and what they find counts for both sides.  In each shard the
beam is widened until an audit against brute force finds nothing missing.  Linked
vectors are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.llm.groups import sorted_groups
from logsift.llm.hnsw import Graph
from logsift.llm.vectors import equally_long, matrix, unit, usable
from logsift.session import ship_package, stage_table

SIMILARITY = 0.93
SHARD = 2048  # vectors of a graph, and queries that meet it in one task
AUDIT = 64  # queries of a task that are checked against every vector of the shard
FIRST_BEAM = 32


def audited_pairs(graph: Graph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with a cosine of at least ``least``.

    The beam doubles until the audited queries miss none, and once more for the others.
    """
    sample = np.unique(np.linspace(0, len(queries) - 1, AUDIT).astype(int))
    true = sum(int((np.einsum("ij,j->i", graph.vectors, queries[i]) >= least).sum()) for i in sample)
    width = FIRST_BEAM
    while width < len(graph.vectors):
        found, _ = graph.within(queries[sample], least, width)
        if len(found) >= true:
            break
        width *= 2
    return graph.within(queries, least, min(2 * width, len(graph.vectors)))


def _joined(query_ids: np.ndarray, point_ids: np.ndarray, q: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as join what the pairs join: each id with the smallest id of its group."""
    query, point = query_ids.copy(), point_ids.copy()
    while True:
        before = query.sum(dtype=object), point.sum(dtype=object)
        np.minimum.at(query, q, point[p])
        np.minimum.at(point, p, query[q])
        if before == (query.sum(dtype=object), point.sum(dtype=object)):
            break
    a, b = np.concatenate([query_ids, point_ids]), np.concatenate([query, point])
    return a[a != b], b[a != b]


def embedding_duplicates(spark: SparkSession, vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors(vec_id, embedding, label)``.

    Rows without a label or an id and vectors without a direction link with nothing.
    Shorter vectors count as if zeros followed.  Repeated rows count once as a
    neighbour.  Equal vectors are searched once.
    """
    ship_package(spark)
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    rows = stage_table(equally_long(rows, "vector"), "vectors")
    good = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable(F.col("vector")))
    points = good.distinct().groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    sizes = points.groupBy("label").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    points = stage_table(points.join(sizes, "label").withColumn(
        "shard", F.pmod(F.xxhash64("id", "label"), F.col("shards")).cast("int")), "points")

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["label", "shard"]):
            graph = Graph.build(unit(matrix(group["vector"])))
            yield pa.record_batch({
                "label": pa.array([group["label"][0].as_py()], pa.int32()),
                "shard": pa.array([group["shard"][0].as_py()], pa.int32()),
                "ids": pa.array([group["id"].to_pylist()], pa.list_(pa.int64())),
                "copies": pa.array([group["copies"].to_pylist()], pa.list_(pa.int64())),
                "graph": pa.array([graph.to_bytes()], pa.binary())})

    # A stated number of partitions: small tables need many tasks too, as the work is in the searches.
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shape = points.select(F.col("label").cast("int"), "shard", "id", "copies", "vector")
    graphs = stage_table(shape.repartition(spread, "label", "shard").sortWithinPartitions("label", "shard", "id").mapInArrow(
        built, "label int, shard int, ids array<long>, copies array<long>, graph binary"), "graphs")

    # Queries are dealt like the shards themselves; each share of them meets the graphs from its own one on.
    none = {"ids": "array<long>", "copies": "array<long>", "graph": "binary"}
    later = F.explode(F.sequence("shard", F.col("shards") - 1))
    asks = points.select(F.col("label").cast("int"), F.col("shard").alias("share"), later.alias("shard"), "id", "vector",
                         F.col("copies").alias("own"), *[F.lit(None).cast(kind).alias(name) for name, kind in none.items()])
    meets = graphs.select("label", F.explode(F.sequence(F.lit(0), "shard")).alias("share"), "shard",
                          F.lit(None).cast("long").alias("id"), F.lit(None).cast("array<float>").alias("vector"),
                          F.lit(None).cast("long").alias("own"), *none)
    keys = ["label", "shard", "share"]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            here = group.filter(group["graph"].is_valid())
            asking = group.filter(group["graph"].is_null())
            if not len(here) or not len(asking):
                continue
            graph = Graph.from_bytes(here["graph"][0].as_py())
            ids, copies = (np.array(here[name][0].as_py()) for name in ("ids", "copies"))
            queries = asking["id"].to_numpy()
            q, p = audited_pairs(graph, unit(matrix(asking["vector"])), similarity)
            own = asking["own"].to_numpy()
            if group["shard"][0] == group["share"][0]:
                # Both ends search here, and either may find the other: each pair counts once.
                place = {vector: i for i, vector in enumerate(ids.tolist())}
                q_place = np.array([place[vector] for vector in queries.tolist()])
                pairs = np.unique(np.sort(np.stack([q_place[q], p], axis=1), axis=1), axis=0)
                one, other = pairs[pairs[:, 0] != pairs[:, 1]].T
                queries, own, q, p = ids, copies, one, other
                itself = copies - 1
            else:
                itself = np.zeros(len(ids), np.int64)
            a, b = _joined(queries, ids, q, p)
            counts = [np.bincount(q, copies[p], len(queries)), np.bincount(p, own[q], len(ids)) + itself]
            yield pa.record_batch({
                "a": pa.array(np.concatenate([queries, ids, a])), "b": pa.array(np.concatenate([queries, ids, b])),
                "links": pa.array(np.concatenate([*counts, np.zeros(len(a))]).astype(np.int64))})

    found = stage_table(asks.unionByName(meets).repartition(spread, *keys).sortWithinPartitions(*keys).mapInArrow(
        searched, "a long, b long, links long"), "links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b"))
    known = points.select("label", "vector", "id").join(counts, "id").join(components, "id", "left").select(
        "label", "vector", F.col("links").alias("n_links"), F.coalesce("component", "id").alias("component"))
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.col("n_links")).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id")).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        (F.col("vec_id") == F.col("component_id")).alias("kept"))


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and components of all vectors at a cosine of 0.93 or more within their label."""
    return embedding_duplicates(spark, spark.read.parquet(f"{tables}/embeddings.parquet"))
