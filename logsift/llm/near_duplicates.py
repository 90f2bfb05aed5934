"""Near duplicates by weighted Jaccard similarity of word shingles.

BagMinHash signatures are cut into bands; documents that share a band are
candidates.  Candidates are compared by their exact bags, and documents that
are similar enough, directly or through others, form one class.

A group of candidates may be very large.  Each is first compared with one other,
which joins most copies of an original; then only texts that are still apart
meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.bag_minhash import MAX_TEXTS, overlap, shingle_bags, signatures
from logsift.llm.components import connected_components
from logsift.llm.groups import join_in_shares, sorted_groups
from logsift.llm.words import mix, text_bytes, texts_in_chunks
from logsift.session import ship_package, stage_table

WIDTH = 5  # words of a shingle
SIMILARITY = 0.8
BANDS, ROWS = 24, 5  # a pair at 0.8 shares no band in 1 of 14,000 cases
SLACK = 0.16  # the signatures of a pair at 0.8 differ by more in 1 of 58,000 cases
BLOCK = 500  # documents of a candidate group that are loaded together


def _bags(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(texts)
    for a, b in texts_in_chunks(offsets):
        for c in range(a, b, MAX_TEXTS):
            d = min(b, c + MAX_TEXTS)
            yield shingle_bags(data[offsets[c]:offsets[d]], offsets[c:d + 1] - offsets[c], width)


def sketch_batch(texts: pa.Array, width: int) -> pa.StructArray:
    """For each text: a hash of its words (0: none) and the hash of each band."""
    sequences, bands = [np.zeros(0, np.uint64)], [np.zeros((0, BANDS), np.uint64)]
    for text, element, count, sequence in _bags(texts, width):
        found = signatures(text, element, count, len(sequence), BANDS * ROWS).view(np.uint64)
        keys = np.zeros((len(sequence), BANDS), np.uint64)
        for row in range(ROWS):
            keys = mix(keys + found.reshape(-1, BANDS, ROWS)[:, :, row])
        sequences.append(sequence)
        bands.append(mix(keys + np.arange(BANDS, dtype=np.uint64)))
    flat = np.concatenate(bands)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * BANDS, pa.int32()),
                                     pa.array(flat.ravel().view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(sequences).view(np.int64)), lists],
                                      ["sequence", "bands"])


def _split(text: np.ndarray, element: np.ndarray, count: np.ndarray, texts: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The bag of each text as (sorted shingles, counts)."""
    at = np.searchsorted(text, np.arange(texts + 1))
    return [(element[a:b], count[a:b]) for a, b in zip(at[:-1], at[1:])]


def like_first(texts: pa.Array, similarity: float, width: int) -> np.ndarray:
    """Numbers of the texts that are similar to the first one."""
    bags = [bag for text, element, count, sequence in _bags(texts, width)
            for bag in _split(text, element, count, len(sequence))]
    return np.array([i for i in range(1, len(bags)) if overlap(bags[0], bags[i]) >= similarity], np.int64)


def similar_pairs(texts: pa.Array, similarity: float, width: int, side: np.ndarray,
                  part: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all texts which are similar, directly or through others.

    Pairs are tried from the most alike signatures down, and a pair that is
    already joined is skipped; texts of the same ``part`` are joined from the
    start.  ``side`` holds 0 or 1 for texts of two different blocks; then only
    pairs across the blocks are tried.
    """
    bags, found = [], []
    for text, element, count, sequence in _bags(texts, width):
        bags += _split(text, element, count, len(sequence))
        found.append(signatures(text, element, count, len(sequence), BANDS * ROWS))
    sketches = (mix(np.concatenate(found).view(np.uint64)) & np.uint64(0xFFFF)).astype(np.uint16)
    part = np.arange(len(bags)) if part is None else np.unique(part, return_inverse=True)[1]
    across = side.max() > side.min()
    pairs = []
    for i in range(len(bags) - 1):
        others = np.flatnonzero((part[i + 1:] != part[i]) & ((side[i + 1:] != side[i]) | (not across))) + i + 1
        alike = (sketches[others] == sketches[i]).mean(axis=1)
        pairs += [(near, i, int(j)) for near, j in zip(alike, others) if near >= similarity - SLACK]
    root = list(range(len(bags)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for _, i, j in sorted(pairs, reverse=True):
        a, b = top(part[i]), top(part[j])
        if a != b and overlap(bags[i], bags[j]) >= similarity:
            root[a] = b
            links.append((i, j))
    return links


def _candidates(nodes: DataFrame) -> DataFrame:
    """``id, component, first, block`` of the texts that share bands, directly or through others.

    ``first`` is the smallest id with which a text shares a band.  The texts with
    the same ``first`` are dealt into blocks of about ``BLOCK``.
    """
    bands = nodes.select("sequence", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("sequence").alias("least"), F.max("sequence").alias("most")).where(
        "least < most")
    near = stage_table(bands.join(shared, "band").groupBy(F.col("sequence").alias("id")).agg(
        F.min("least").alias("first"), F.collect_set("least").alias("others")), "shared-bands")
    groups = connected_components(near.select(F.col("id").alias("a"), F.explode("others").alias("b")))
    sizes = near.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = join_in_shares(near.select("id", "first"), sizes, "first", ["id"])
    return groups.join(dealt, "id").select(
        "id", "component", "first", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"))


def _links_to_first(members: DataFrame, similarity: float, width: int) -> DataFrame:
    """Links ``(a, b)`` between the texts of ``members`` and their ``first``.

    This takes one comparison for each text and joins most copies of one original.
    """
    keys = ["first", "block"]
    others = members.where("id <> first").select(*keys, F.lit(1).alias("place"), "id", "text")
    leading = others.select(*keys).distinct().join(
        members.select(F.col("id").alias("first"), "id", "text"), "first").select(*keys, F.lit(0).alias("place"), "id", "text")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            ids = group["id"].to_numpy()
            like = like_first(group["text"], similarity, width)
            yield pa.record_batch({"a": pa.array(ids[like], pa.int64()),
                                   "b": pa.array(np.full(len(like), ids[0]), pa.int64())})

    return leading.unionByName(others).repartition(*keys).sortWithinPartitions(*keys, "place").mapInArrow(
        compared, "a long, b long")


def _links_between_parts(members: DataFrame, placed: DataFrame, similarity: float, width: int) -> DataFrame:
    """Links ``(a, b)`` between parts of one component, for ``placed(id, component, part)``.

    Every part of ``BLOCK`` texts or more is dealt into blocks of its own, and the
    smaller parts of a component share blocks.  Two blocks meet in a task of their
    own unless both belong to the same part, so no task loads a large group, and
    the texts of a large part meet only those outside it.
    """
    several = placed.groupBy("component").agg(F.min("part").alias("least"), F.max("part").alias("most")).where(
        "least < most").select("component")
    texts = stage_table(join_in_shares(placed, several, "component", ["id"]), "texts-apart")
    parts = texts.groupBy("component", "part").agg(F.count("*").alias("n")).withColumn(
        "of", F.when(F.col("n") >= BLOCK, F.col("part")).otherwise(0))
    parts = stage_table(parts, "parts")
    blocks = parts.groupBy("component", "of").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks")).groupBy("component").agg(
        F.collect_list(F.struct("of", "blocks")).alias("all"))
    own = F.filter("all", lambda x: x["of"] == F.col("of"))[0]["blocks"]
    parts = join_in_shares(parts, blocks, "component", ["part"]).select(
        "part", "of", own.alias("blocks"),
        F.filter("all", lambda x: (x["of"] != F.col("of")) | (F.col("of") == 0)).alias("others"))
    block = F.struct("of", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("n"))
    met = join_in_shares(texts, parts, "part", ["id"]).select(
        "id", "component", "part", block.alias("block"), F.explode("others").alias("other")).select(
        "id", "component", "part", "block", F.col("other.of").alias("of"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("other.blocks") - 1)).alias("n")).withColumn(
        "other", F.struct("of", "n"))
    dealt = met.select("id", "part", (F.col("block") > F.col("other")).cast("int").alias("side"), F.xxhash64(
        "component", F.least("block", "other"), F.greatest("block", "other")).alias("pair")).join(
        members.select("id", "text"), "id")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["pair"]):
            part = group["part"].to_numpy()
            pairs = similar_pairs(group["text"], similarity, width, group["side"].to_numpy(), part)
            yield pa.record_batch({"a": pa.array([part[i] for i, _ in pairs], pa.int64()),
                                   "b": pa.array([part[j] for _, j in pairs], pa.int64())})

    return dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(compared, "a long, b long")


def _classes(members: DataFrame, similarity: float, width: int) -> DataFrame:
    """``(id, class)`` of ``members(id, component, first, block, text)``."""
    parts = connected_components(_links_to_first(members, similarity, width)).withColumnRenamed("component", "part")
    placed = stage_table(members.select("id", "component").join(parts, "id", "left").withColumn(
        "part", F.coalesce("part", "id")), "parts-of-components")
    merged = connected_components(_links_between_parts(members, placed, similarity, width)).select(
        F.col("id").alias("part"), F.col("component").alias("class"))
    return join_in_shares(placed.select("id", "part"), merged, "part", ["id"], "left").select(
        "id", F.coalesce("class", "part").alias("class"))


def near_duplicate_classes(spark: SparkSession, documents: DataFrame, similarity: float = SIMILARITY,
                           width: int = WIDTH) -> DataFrame:
    """``doc_id, text_key, class_id, component`` of every row; the class is named by its smallest ``doc_id``.

    Documents with the same words in the same order are one class from the
    start and are compared once.  Null texts and texts without words are like
    nothing: each row keeps its own ``doc_id`` as class.  Repeated rows share a
    class.  ``text_key`` tells rows apart that repeat a ``doc_id`` with another
    text, and ``component`` tells classes apart whatever their ids; it is null
    for rows without words.
    """
    ship_package(spark)

    @F.arrow_udf("sequence long, bands array<long>")
    def sketched(texts: pa.Array) -> pa.Array:
        return sketch_batch(texts, width)

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), sketched("text").alias("s"))
    rows = stage_table(rows.select("doc_id", "text_key", "s.sequence", "s.bands"), "sketches")
    nodes = stage_table(rows.where("sequence <> 0").groupBy("sequence").agg(
        F.min(F.struct("doc_id", "text_key")).alias("source"), F.min("doc_id").alias("least_id"),
        F.min("bands").alias("bands")), "distinct-texts")
    wanted = nodes.select(F.col("sequence").alias("id"), "source.*").join(_candidates(nodes), "id")
    texts = documents.select(F.col("doc_id").alias("of"), F.xxhash64("text").alias("key"), "text")
    members = wanted.join(texts, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key")))
    members = stage_table(members.select("id", "component", "first", "block", "text").dropDuplicates(["id"]), "candidates")
    classes = _classes(members, similarity, width).withColumnRenamed("id", "sequence")
    placed = stage_table(nodes.select("sequence", "least_id").join(classes, "sequence", "left").select(
        "sequence", "least_id", F.coalesce("class", "sequence").alias("component")), "classes")
    names = placed.groupBy("component").agg(F.min("least_id").alias("class_id"))
    named = join_in_shares(placed.select("sequence", "component"), names, "component", ["sequence"])
    rows = rows.select("doc_id", "text_key", "sequence")
    found = join_in_shares(rows.where("sequence <> 0"), named, "sequence", ["doc_id", "text_key"])
    return found.select("doc_id", "text_key", "class_id", "component").unionByName(rows.where("sequence = 0").select(
        "doc_id", "text_key", F.col("doc_id").alias("class_id"), F.lit(None).cast("long").alias("component")))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` without near duplicates: of each class, one with the smallest ``doc_id`` stays.

    Every row without words stays.  Of rows with the same id and text, one stays at most.
    Ids may be null or repeated.
    """
    classes = near_duplicate_classes(spark, documents, **options).where("component is not null")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "rows")
    kept = stage_table(classes.groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("rows")).groupBy(
        "component").agg(F.min(row).alias("row")).select("row.doc_id", "row.text_key", "row.rows"), "kept")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = documents.where(has_words).select(
        F.struct("*").alias("d"), F.col("doc_id").alias("of"), F.xxhash64("text").alias("key"))
    chosen = rows.join(kept, F.col("of").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    single = chosen.where("rows = 1").select("d")
    repeated = chosen.where("rows > 1").groupBy("of", "key").agg(F.min("d").alias("d")).select("d")
    return single.unionByName(repeated).select("d.*").unionByName(documents.where(~has_words))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document; one document of each class is kept."""
    found = near_duplicate_classes(spark, spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
