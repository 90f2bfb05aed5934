"""Remove lines that many documents hold, such as menus, notices and licence texts.

The last document that holds such a line keeps it.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.line_runs import LineRuns
from logsift.session import new_work_dir, ship_package, stage_table

DOCUMENTS = 3
LENGTH = 20
BATCHES = 4
COMMON = 4096  # at most so many lines hold one of so many places of all lines
WHITE = b" \t\n\v\f\r"


def line_hashes(text: str, length: int) -> list[bytes | None]:
    """A hash for each line, without outer white space and with ASCII letters in lower case; none for short lines."""
    out = []
    for line in text.encode().lower().split(b"\n"):
        line = line.strip(WHITE)
        long = len(line) >= length and (line.isascii() or len(line.decode()) >= length)
        out.append(hashlib.md5(line, usedforsecurity=False).digest() if long else None)
    return out


def lines_to_drop(spark: SparkSession, documents: DataFrame, least: int, length: int, batches: int) -> DataFrame:
    """``doc_id, lines``: hashes of the lines that a document loses."""
    ship_package(spark)

    @F.arrow_udf("array<binary>")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([list({h for h in line_hashes(text.as_py() or "", length) if h}) for text in texts],
                        pa.list_(pa.binary()))

    lines = documents.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch"),
                             F.explode(hashed("text")).alias("line"))
    path = f"{new_work_dir(spark, 'line-hashes')}/table"
    lines.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)
    runs = LineRuns(spark, f"lines_{uuid.uuid4().hex}", least)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch), batch)
    repeated = stage_table(runs.repeated(), "repeated-lines")
    runs.drop()
    # Lines found nearly everywhere would all meet in one task.  There are at most COMMON of them.
    common = F.col("docs") * COMMON >= lines.count()
    often = F.broadcast(repeated.where(common))
    found = lines.join(often, "line").unionByName(
        lines.join(often, "line", "left_anti").join(repeated.where(~common), "line"))
    return stage_table(found.where("doc_id < last").groupBy("doc_id").agg(F.collect_set("line").alias("lines")),
                       "lines-to-drop")


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, least: int = DOCUMENTS, length: int = LENGTH,
                        batches: int = BATCHES) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` of every row, without lines that ``least`` documents hold.

    Lines are equal if they agree but for outer white space and the case of ASCII
    letters; those of fewer than ``length`` characters always stay.  The largest
    ``doc_id`` keeps its lines, each as often as it stands there.  A null or empty text
    is one empty line.  Rows that share a ``doc_id`` count as one document, and so do
    rows without one, as a document before all others.
    """
    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def kept(texts: pa.Array, drop: pa.Array) -> pa.Array:
        rows = []
        for text, gone in zip(texts, drop):
            text, gone = text.as_py() or "", set(gone.as_py() or ())
            lines = text.split("\n")
            left = [line for line, h in zip(lines, line_hashes(text, length)) if h not in gone] if gone else lines
            rows.append(("\n".join(left), len(lines), len(lines) - len(left)))
        text, lines, dropped = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(lines, pa.int64()),
                                           pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    first = F.lit(-1 << 63)
    rows = documents.select("doc_id", F.coalesce("doc_id", first).alias("at"), "text")
    drop = lines_to_drop(spark, rows.select(F.col("at").alias("doc_id"), "text"), least, length, batches)
    return rows.join(drop.withColumnRenamed("doc_id", "at"), "at", "left").select(
        "doc_id", kept("text", "lines").alias("k")).select("doc_id", "k.*")


def without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document when lines found in three or more documents are gone."""
    rows = drop_repeated_lines(spark, spark.read.parquet(f"{tables}/documents.parquet"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
