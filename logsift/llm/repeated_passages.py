"""Remove passages that an earlier document holds already.

Every window of words gets a landmark by recompression.  Landmarks that occur in
one text only rule out most windows at little cost.  The other windows are
compared by their full names across all documents, and words covered by a window
that an earlier document holds too are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.recompression import Windows
from logsift.llm.words import text_bytes, texts_in_chunks
from logsift.session import ship_package, stage_table

WIDTH = 13


def _lists(counts: list[np.ndarray], values: pa.Array) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def landmarks(texts: pa.Array, width: int) -> pa.ListArray:
    """The distinct landmarks of each text."""
    data, offsets = text_bytes(texts)
    counts, found = [], [np.zeros(0, np.int64)]
    for a, b in texts_in_chunks(offsets):
        windows = Windows(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], width)
        order = np.lexsort((windows.landmark, windows.text))
        text, mark = windows.text[order], windows.landmark[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (mark[1:] != mark[:-1])
        counts.append(np.bincount(text[new], minlength=b - a))
        found.append(mark[new].view(np.int64))
    return _lists(counts, pa.array(np.concatenate(found)))


def windows_at(texts: pa.Array, wanted: pa.ListArray, width: int) -> pa.ListArray:
    """The distinct windows of each text whose landmark is among those ``wanted`` of it.

    A window has a name (two hashes) and the numbers of the words it starts at, so
    a text that says one thing over and over gives one window.
    """
    data, offsets = text_bytes(texts)
    none = np.zeros(0, np.int64)
    counts, places, found = [], [none], [(none,) * 3]
    for a, b in texts_in_chunks(offsets):
        windows = Windows(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], width)
        part = wanted.slice(a, b - a)
        marks = np.unique(part.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
        keep = np.flatnonzero(np.isin(windows.landmark.view(np.int64), marks))
        name, check = (names[keep].view(np.int64) for names in windows.names)
        order = np.lexsort((check, name, windows.text[keep]))
        name, check, text = name[order], check[order], windows.text[keep][order]
        new = np.ones(len(order), bool)
        new[1:] = (text[1:] != text[:-1]) | (name[1:] != name[:-1]) | (check[1:] != check[:-1])
        first = np.flatnonzero(new)
        counts.append(np.bincount(text[first], minlength=b - a))
        places.append(np.diff(np.append(first, len(order))))
        found.append((name[first], check[first], windows.start[keep][order] - windows.first[text]))
    name, check, start = (np.concatenate(x) for x in zip(*found))
    return _lists(counts, pa.StructArray.from_arrays(
        [pa.array(name), pa.array(check), _lists(places, pa.array(start, pa.int32()))], ["name", "check", "starts"]))


def keep_words(text: str | None, starts: list[int], width: int) -> tuple[bytes, int, int]:
    """The words outside the windows at ``starts``, joined by one space; all words; and those removed."""
    words = (text or "").encode().split()
    if not len(starts):
        return b" ".join(words), len(words), 0
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, np.asarray(starts), 1)
    np.add.at(cover, np.asarray(starts) + width, -1)
    left = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
    return b" ".join([words[i] for i in left]), len(words), len(words) - len(left)


def repeated_windows(spark: SparkSession, documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, text_key, starts``: windows of distinct texts that a smaller ``doc_id`` holds too.

    Of equal texts only the one with the smallest ``doc_id`` is looked at.  A null
    ``doc_id`` comes after all others.
    """
    ship_package(spark)

    @F.arrow_udf("array<long>")
    def marked(texts: pa.Array) -> pa.Array:
        return landmarks(texts, width)

    @F.arrow_udf("array<struct<name: long, check: long, starts: array<int>>>")
    def named(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        return windows_at(texts, wanted, width)

    last = F.lit((1 << 63) - 1)
    rows = documents.select(F.coalesce("doc_id", last).alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    by_mark = Window.partitionBy("mark")
    shared = rows.select("text_key", F.explode(marked("text")).alias("mark")).select(
        "mark", "text_key", F.min("text_key").over(by_mark).alias("a"), F.max("text_key").over(by_mark).alias("b")
    ).where("a < b").groupBy("text_key").agg(F.collect_set("mark").alias("marks"))
    first = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    wanted = stage_table(shared.join(first, "text_key"), "shared-landmarks")
    texts = rows.join(wanted, ["doc_id", "text_key"])
    windows = stage_table(texts.select("doc_id", "text_key", F.explode(named("text", "marks")).alias("w")).select(
        "doc_id", "text_key", "w.*"), "shared-windows")
    # An aggregate and a join, as a passage may stand in a third of all texts: a window
    # function would take all of them into one task.
    earliest = windows.groupBy("name", "check").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("last")).where("earliest < last").drop("last")
    return stage_table(windows.join(earliest, ["name", "check"]).where("earliest < doc_id").groupBy(
        "doc_id", "text_key").agg(F.flatten(F.collect_list("starts")).alias("starts")), "repeated-windows")


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of every row.

    A later copy of a whole text loses all its words, if they fill a window at
    all.  Null texts have no words.  Rows that repeat a ``doc_id`` do not count
    as earlier than each other.
    """
    ship_package(spark)
    digest = "n_words long, n_removed long, kept_sha256 string"

    def digested(texts: pa.Array, starts: list) -> pa.Array:
        kept = [keep_words(text, at, width) for text, at in zip(texts.to_pylist(), starts)]
        return pa.StructArray.from_arrays([
            pa.array([k[1] for k in kept], pa.int64()), pa.array([k[2] for k in kept], pa.int64()),
            pa.array([hashlib.sha256(k[0]).hexdigest() for k in kept], pa.string())],
            ["n_words", "n_removed", "kept_sha256"])

    @F.arrow_udf(digest)
    def whole(texts: pa.Array) -> pa.Array:
        return digested(texts, [()] * len(texts))

    @F.arrow_udf(digest)
    def trimmed(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return digested(texts, [at.values.to_numpy() for at in starts])

    last = F.lit((1 << 63) - 1)
    rows = documents.select("doc_id", F.coalesce("doc_id", last).alias("at"), F.xxhash64("text").alias("text_key"), "text")
    all_rows = stage_table(rows.select("doc_id", "at", "text_key", whole("text").alias("w")), "word-digests")
    first = all_rows.groupBy("text_key").agg(F.min("at").alias("first"))
    windows = repeated_windows(spark, documents, width)
    cut = rows.join(windows.withColumnRenamed("doc_id", "at"), ["at", "text_key"]).select(
        "at", "text_key", trimmed("text", "starts").alias("c")).dropDuplicates(["at", "text_key"])
    copy = (F.col("at") > F.col("first")) & (F.col("w.n_words") >= width)
    return all_rows.join(first, "text_key").join(cut, ["at", "text_key"], "left").select(
        "doc_id", "w.n_words",
        F.when(copy, F.col("w.n_words")).otherwise(F.coalesce("c.n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("c.kept_sha256", "w.kept_sha256")).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document when passages of 13 words that came earlier are gone."""
    return remove_repeated_passages(spark, spark.read.parquet(f"{tables}/documents.parquet"))
