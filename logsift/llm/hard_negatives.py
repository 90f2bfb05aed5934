"""Mine hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products of whole numbers, so they are exact and ties are real.
Every tile of anchors meets every slice of the rows in a task of bounded size.
The task multiplies the two by Strassen's method and keeps the first few rows for
each anchor; what several tasks kept is merged in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.groups import sorted_groups
from logsift.session import ship_package, stage_table

SCALE = 256
ANCHORS = 1024  # anchors that a task looks at together
ROWS = 8192  # rows that meet them there
STEP = 2048  # rows that are multiplied at a time
LEAF = 32  # shorter sides are multiplied directly

_LONG = np.iinfo(np.int64)


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two matrices of 64-bit whole numbers with seven products of their quarters, not eight.

    Odd sides get a row or column of zeros.  Sums that leave 64 bits on the way
    come back, as all steps wrap around alike.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, h = a.shape[0] // 2, b.shape[1] // 2, a.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :h], a[:i, h:], a[i:, :h], a[i:, h:]
    b11, b12, b21, b22 = b[:h, :j], b[:h, j:], b[h:, :j], b[h:, j:]
    diagonal = multiply(a11 + a22, b11 + b22)
    lower = multiply(a21 + a22, b11)
    right = multiply(a11, b12 - b22)
    left = multiply(a22, b21 - b11)
    upper = multiply(a11 + a12, b22)
    product = np.empty((2 * i, 2 * j), np.int64)
    product[:i, :j] = diagonal + left - upper + multiply(a12 - a22, b21 + b22)
    product[:i, j:] = right + upper
    product[i:, :j] = lower + left
    product[i:, j:] = diagonal - lower + right + multiply(a21 - a11, b11 + b12)
    return product[:m, :n]


def _first(owner: np.ndarray, score: np.ndarray, row: np.ndarray, keep: int) -> np.ndarray:
    """Places of the ``keep`` best of each owner: highest score, then smallest row."""
    order = np.lexsort((row, ~score, owner))
    owner = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(owner, owner) < keep]


def best_rows(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    """Line, score and id of the ``keep`` best allowed columns of each line."""
    if scores.shape[1] > keep:
        least = np.partition(np.where(allowed, scores, _LONG.min), -keep, axis=1)[:, -keep]
        allowed = allowed & (scores >= least[:, None])
    line, column = np.nonzero(allowed)
    found = line, scores[line, column], ids[column]
    kept = _first(*found, keep)
    return tuple(part[kept] for part in found)


def _meetings(anchors: DataFrame, rows: DataFrame, by: list[str]) -> DataFrame:
    """Each tile of anchors beside each slice of the rows with the same ``by``."""
    def parts(table: DataFrame, size: int, name: str) -> DataFrame:
        return table.groupBy(*by).agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    def share(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    counts = parts(anchors, ANCHORS, "tiles").join(parts(rows, ROWS, "slices"), by)
    columns = ["vec_id", "label", "vector", "ranges"]
    asking = anchors.join(counts, by).select(*by, share("tiles").alias("tile"), every("slices").alias("slice"),
                                             *[F.col(c).alias(f"_{c}") for c in columns])
    asked = rows.withColumn("ranges", F.lit(None).cast(anchors.schema["ranges"].dataType)).join(counts, by).select(
        *by, every("tiles").alias("tile"), share("slices").alias("slice"), *[F.col(c).alias(f"_{c}") for c in columns])
    return asking.unionByName(asked)


def best_in_ranges(anchors: DataFrame, rows: DataFrame, by: list[str], same_label: bool, keep: int) -> DataFrame:
    """``anchor_id, of, rank, vec_id, score``: the best rows for each range of scores of each anchor.

    Both tables have ``vec_id, label, size, vector``.  ``ranges`` of an anchor lists
    what to look for: a name ``of`` and the lowest and highest score.
    """
    spark = rows.sparkSession
    keys = [*by, "tile", "slice"]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            size = group["size"][0].as_py()

            def numbers(table: pa.Table) -> np.ndarray:
                return table["_vector"].combine_chunks().flatten().to_numpy().reshape(len(table), size)

            asking = group.filter(group["_ranges"].is_valid())
            asked = group.filter(group["_ranges"].is_null())
            if not len(asking) or not len(asked):
                continue
            ranges = asking["_ranges"].to_pylist()
            anchor, label, left = asking["_vec_id"].to_numpy(), asking["_label"].to_numpy(), numbers(asking)
            held = [np.zeros(0, np.int64)] * 3
            for at in range(0, len(asked), STEP):
                part = asked.slice(at, STEP)
                ids = part["_vec_id"].to_numpy()
                scores = multiply(left, numbers(part).T)
                fits = (label[:, None] == part["_label"].to_numpy()) == same_label
                fits &= anchor[:, None] != ids
                found = [held]
                for i in range(max(map(len, ranges))):
                    low, high = np.array([(r[i]["low"], r[i]["high"]) if i < len(r) else (1, 0) for r in ranges]).T
                    line, score, row = best_rows(
                        scores, fits & (scores >= low[:, None]) & (scores <= high[:, None]), ids, keep)
                    found.append([line + i * len(anchor), score, row])
                held = [np.concatenate(x) for x in zip(*found)]
                kept = _first(*held, keep)
                held = [x[kept] for x in held]
            which, line = np.divmod(held[0], len(anchor))
            yield pa.record_batch({
                "anchor_id": pa.array(anchor[line]),
                "of": pa.array([ranges[a][i]["of"] for a, i in zip(line, which)], pa.int64()),
                "vec_id": pa.array(held[2]), "score": pa.array(held[1])})

    # A stated number of partitions: small tables need many tasks too, as the work is in the products.
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = _meetings(anchors, rows, by).repartition(spread, *keys).sortWithinPartitions(*keys).mapInArrow(
        searched, "anchor_id long, of long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(spark: SparkSession, vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100, scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` says which rows are
    anchors.  A component x counts as ``floor(scale * x)``.  The positives of an
    anchor are the rows of its label with the highest scores; a negative of a
    positive is a row of another label with ``least`` to ``most`` per cent of its
    score.  Equal scores go by the smaller ``vec_id``.

    Rows without an id or a label and vectors that are null or hold anything but
    finite numbers take no part.  Only vectors of one length are compared.  Of rows
    that repeat a ``vec_id`` the one with the smallest label, then vector, counts.
    Scores have to stay within 2^56.
    """
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.struct("label", whole.alias("vector"), anchors.alias("anchor")).alias("row"))
    rows = stage_table(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select(
        "vec_id", "row.*", F.size("row.vector").alias("size")), "whole-vectors")
    asking = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")
    anything = F.array(F.struct(F.lit(None).cast("long").alias("of"), F.lit(_LONG.min).alias("low"),
                                F.lit(_LONG.max).alias("high")))
    near = stage_table(best_in_ranges(asking.withColumn("ranges", anything), rows, ["size", "label"], True, positives),
                       "positives")
    exact = F.col("score").cast("decimal(20,0)")
    ranges = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("vec_id").alias("of"), F.ceil(exact * least / 100).cast("long").alias("low"),
        F.floor(exact * most / 100).cast("long").alias("high"))).alias("ranges"))
    found = best_in_ranges(asking.join(ranges, "vec_id"), rows, ["size"], False, negatives)
    scores = near.select("anchor_id", F.col("vec_id").alias("of"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "of"]).select(
        "anchor_id", F.col("of").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
