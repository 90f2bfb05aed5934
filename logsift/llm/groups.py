"""Large groups of rows: joined in shares, and read one group at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 64  # tasks that the rows of one key are dealt to


def join_in_shares(rows: DataFrame, found: DataFrame, key: str, spread: list[str], how: str = "inner") -> DataFrame:
    """Join ``found``, which has one row for each ``key``, to rows of which very many may have the same key.

    The values of ``spread`` deal the rows of a key into shares, and each share is
    joined by itself.  ``rows`` is read twice, so it should be a stored table.
    """
    rows = rows.withColumn("share", F.pmod(F.xxhash64(*spread), F.lit(SHARES)))
    shares = rows.select(key, "share").distinct().join(found, key, how)
    return rows.join(shares, [key, "share"]).drop("share")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Each run of rows with equal keys, also where it spans several batches."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        values = [table[key].to_numpy() for key in keys]
        changed = np.zeros(len(table), bool)
        for column in values:
            changed[1:] |= column[1:] != column[:-1]
        edges = [0, *np.flatnonzero(changed), len(table)]
        if held and tuple(column[0] for column in values) != last:
            yield pa.concat_tables(held)
            held = []
        for a, b in zip(edges[:-1], edges[1:]):
            if a:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
        last = tuple(column[-1] for column in values)
    if held:
        yield pa.concat_tables(held)
