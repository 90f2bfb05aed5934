"""Queries against the DuckDB SQL kept beside them, on the odd-row tables."""

from __future__ import annotations

import collections
import os
from datetime import date, datetime, timezone

import duckdb
import pytest

from logsift.operators import failed, landing, summaries
from logsift.plans import reports

CASES = [
    (reports.landed_day_inventory, landing.LANDED_DAY_INVENTORY_SQL),
    (reports.landed_object_inventory, landing.LANDED_OBJECT_INVENTORY_SQL),
    (reports.redelivered_records, landing.REDELIVERED_RECORDS_SQL),
    (reports.dedup_log_records, landing.DEDUP_LOG_RECORDS_SQL),
    (reports.failed_record_summary, failed.FAILED_RECORD_SUMMARY_SQL),
    (reports.producer_volume, landing.PRODUCER_VOLUME_SQL),
    (reports.summary_run_inventory, summaries.SUMMARY_RUN_INVENTORY_SQL),
]


def _norm(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return round(v, 6)
    return v


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, odd_dir, query, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("log_records", "error_records", "summary_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(odd_dir, name + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    want = collections.Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    df = query(spark, odd_dir)
    assert df.columns == cols
    got = collections.Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    assert got == want
