"""An index of the lines that documents hold, kept as sorted runs in levels.

A run is a table of line hashes, bucketed and sorted by hash, with one row for
each line.  A new batch of documents is merged against the runs: lines that they
settle already are left out, and the rest becomes a run of its own.  As soon as a
level holds ``fan_in`` runs they are merged into one run of the next level, so no
line is written more often than there are levels.

Runs are tables of the session's catalog, named for the batches that they hold.  An
index that is opened again under its name goes on where it stood, if the catalog
outlives the session.  A merged run takes the place of its parts once it is
complete, so a job that stops half-way leaves the index as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import new_work_dir


class LineRuns:
    """Lines of all batches so far: in how many documents each stands, and the last of them."""

    def __init__(self, spark: SparkSession, name: str, least: int, fan_in: int = 2):
        self.spark, self.name, self.least, self.fan_in = spark, name, least, fan_in

    def _tables(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(pattern=f"{self.name}_*")]

    def _runs(self) -> list[tuple[int, int]]:
        """First and last batch of each run, without those that a wider run replaces."""
        spans = sorted((tuple(map(int, t.rsplit("_", 2)[1:])) for t in self._tables()), key=lambda s: (s[0], -s[1]))
        return [s for i, s in enumerate(spans) if not i or s[1] > max(e for _, e in spans[:i])]

    def _table(self, span: tuple[int, int]) -> str:
        return f"{self.name}_{span[0]}_{span[1]}"

    def _write(self, lines: DataFrame, span: tuple[int, int]) -> None:
        # As many buckets as shuffle partitions: each task of the aggregate below holds whole buckets.
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (lines.write.bucketBy(buckets, "line").sortBy("line").option("path", f"{new_work_dir(self.spark, 'lines')}/run")
         .format("parquet").saveAsTable(self._table(span)))

    def _merged(self, spans: list[tuple[int, int]]) -> DataFrame:
        """One row for each line of several runs; equal buckets are merged in order, without a shuffle."""
        def merge(a: DataFrame, b: DataFrame) -> DataFrame:
            b = b.select("line", F.col("docs").alias("more_docs"), F.col("last").alias("other_last"))
            docs = F.coalesce("docs", F.lit(0)) + F.coalesce("more_docs", F.lit(0))
            return a.join(b.hint("merge"), "line", "full").select(
                "line", docs.alias("docs"), F.greatest("last", "other_last").alias("last"))

        return reduce(merge, [self.spark.table(self._table(s)) for s in spans])

    def _compact(self) -> None:
        """Merge the newest runs while ``fan_in`` of them hold equally many batches."""
        while True:
            newest = self._runs()[-self.fan_in:]
            if len(newest) < self.fan_in or len({last - first for first, last in newest}) > 1:
                return
            self._write(self._merged(newest), (newest[0][0], newest[-1][1]))
            for span in newest:
                self.spark.sql(f"DROP TABLE {self._table(span)}")

    def add(self, lines: DataFrame, batch: int) -> None:
        """Add the ``line, doc_id`` rows of a batch; all rows of a document belong to one batch.

        Batches count from 0.  A batch that the index holds already is not added again.
        """
        runs = self._runs()
        if any(first <= batch <= last for first, last in runs):
            return
        new = lines.groupBy("line").agg(F.countDistinct("doc_id").alias("docs"), F.max("doc_id").alias("last"))
        for span in runs:
            old = self.spark.table(self._table(span)).select(
                F.col("line").alias("old"), F.col("docs").alias("old_docs"), F.col("last").alias("old_last"))
            # Counts stay right to within the number of batches, which is enough to tell very common lines.
            settled = (F.col("old_docs") >= F.greatest(F.lit(self.least), "docs")) & (F.col("old_last") >= F.col("last"))
            new = new.join(old.hint("merge"), (F.col("line") == F.col("old")) & settled, "left_anti")
        self._write(new, (batch, batch))
        self._compact()

    def repeated(self) -> DataFrame:
        """``line, docs, last`` of the lines that at least ``least`` documents hold."""
        return self._merged(self._runs()).where(F.col("docs") >= self.least)

    def drop(self) -> None:
        """Take the runs of this index out of the catalog."""
        for table in self._tables():
            self.spark.sql(f"DROP TABLE {table}")
