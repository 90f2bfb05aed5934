"""A table that is kept up to date by batches, each of which rewrites only what it touches.

Rows are dealt into buckets by a hash of their key.  A batch writes the whole new
content of its buckets as version ``v=<batch>`` together with a list of where the
latest files of every bucket are; the files of all other buckets stay as they are.
The list is written last and completes the version.  A batch that runs again builds on the version
before it, so it writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.session import list_names, path_exists

BUCKETS = 64


def bucket_of(*key: str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BUCKETS)).cast("int")


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def versions(spark: SparkSession, root: str, before: int | None = None) -> Iterator[int]:
    """Complete versions, newest first (optionally only those older than ``before``)."""
    found = [int(name[2:]) for name in list_names(spark, root.rstrip("/")) if name.startswith("v=")]
    older = sorted((v for v in found if before is None or v < before), reverse=True)
    return (v for v in older if is_complete(spark, root, v))


def is_complete(spark: SparkSession, root: str, version: int) -> bool:
    return path_exists(spark, f"{version_path(root, version)}/buckets/_SUCCESS")


def _bucket_versions(spark: SparkSession, root: str, before: int | None) -> dict[int, int]:
    """The version that holds the latest rows of each bucket; at most BUCKETS entries."""
    newest = next(versions(spark, root, before), None)
    if newest is None:
        return {}
    rows = spark.read.schema("bucket int, version long").parquet(f"{version_path(root, newest)}/buckets")
    return {r["bucket"]: r["version"] for r in rows.collect()}


def read_table(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None,
               touched: DataFrame | None = None) -> DataFrame:
    """The newest complete version, or only those of its buckets that stand in ``touched`` too."""
    places = _bucket_versions(spark, root, before)
    if touched is not None:
        wanted = {r["bucket"] for r in touched.select("bucket").distinct().collect()}
        places = {bucket: version for bucket, version in places.items() if bucket in wanted}
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(
        *[f"{version_path(root, version)}/table/bucket={bucket}" for bucket, version in places.items()])


def write_version(rows: DataFrame, root: str, version: int) -> None:
    """Write all rows of the buckets that ``rows``, with a column ``bucket``, touches."""
    spark = rows.sparkSession
    target = version_path(root, version)
    rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/table")
    written = [int(name[7:]) for name in list_names(spark, f"{target}/table") if name.startswith("bucket=")]
    places = {**_bucket_versions(spark, root, version), **dict.fromkeys(written, version)}
    spark.createDataFrame(sorted(places.items()), "bucket int, version long").coalesce(1).write.mode(
        "overwrite").parquet(f"{target}/buckets")
