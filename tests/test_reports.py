"""Spark reports against plain-Python versions on the odd-row tables."""

from __future__ import annotations

import collections
import math

import pytest

import bruteforce as B
from conftest import table_rows
from logsift.plans import jobs, reports


@pytest.fixture(scope="module")
def logs(odd_dir):
    return table_rows(odd_dir, "log_records")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return B.naive_utc(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def collect(df, cols):
    return collections.Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def test_parse_log_fields(spark, odd_dir, logs):
    cols = ["object_key", "line_no", "ts", "service", "level", "event", "request_id", "user_id",
            "error_type", "error_message", "message"]
    got = collect(reports.parse_log_fields(spark, odd_dir), cols)
    want = collections.Counter()
    for r in logs:
        f = B.fields(r["raw"])
        want[(r["object_key"], r["line_no"], *[f[c] for c in cols[2:-1]], r["raw"])] += 1
    assert got == want


def test_mask_and_tokens(spark, odd_dir, logs):
    got = collect(reports.tokenize_log_lines(spark, odd_dir), ["object_key", "line_no", "tokens", "signature"])
    want = collections.Counter((r["object_key"], r["line_no"], tuple(B.tokens(r["raw"])), B.signature(r["raw"]))
                               for r in logs)
    assert got == want
    got = collect(reports.mask_log_lines(spark, odd_dir), ["object_key", "line_no", "masked"])
    assert got == collections.Counter((r["object_key"], r["line_no"], B.mask(r["raw"])) for r in logs)


def test_masked_processed_rows(spark, odd_dir, logs):
    got = collect(jobs.masked_processed_rows(spark, odd_dir),
                  ["template_id", "template_text", "ts", "service", "level", "message", "year", "month", "day"])
    want = collections.Counter()
    for r in logs:
        f, signature = B.fields(r["raw"]), B.signature(r["raw"])
        date = f"{f['ts']:%Y %m %d}".split() if f["ts"] else [None] * 3
        want[(B.md5(signature), signature, f["ts"], f["service"], f["level"], r["raw"], *date)] += 1
    assert got == want


def test_masked_template_counts(spark, odd_dir, logs):
    got = {r["template"]: (r["count"], r["rank"]) for r in reports.masked_template_counts(spark, odd_dir).collect()}
    assert got == B.masked_template_counts(logs)
    assert sum(c for c, _ in got.values()) == len(logs)


def test_top_masked_templates(spark, odd_dir, logs):
    got = {r["template"]: (r["count"], r["rank"]) for r in reports.top_masked_templates(spark, odd_dir).collect()}
    want = {k: v for k, v in B.masked_template_counts(logs).items() if v[1] <= 20}
    assert got == want


def test_landed_day_inventory(spark, odd_dir, logs):
    got = collect(reports.landed_day_inventory(spark, odd_dir),
                  ["landing_date", "lines", "objects", "records", "blank_lines", "bytes"])
    by = collections.defaultdict(list)
    for r in logs:
        by[B.naive_utc(r["arrival_ts"]).date()].append(r)
    want = collections.Counter()
    for d, rows in by.items():
        want[(d, len(rows), len({r["object_key"] for r in rows}), len({r["record_id"] for r in rows}),
              sum(1 for r in rows if B.ustrip(r["raw"]) == ""), sum(len(r["raw"].encode()) for r in rows))] += 1
    assert got == want


def test_dedup_log_records(spark, odd_dir, logs):
    got = collect(reports.dedup_log_records(spark, odd_dir),
                  ["record_id", "producer", "arrival_ts", "object_key", "line_no", "raw"])
    best = {}
    for r in logs:
        key = (B.naive_utc(r["arrival_ts"]), r["object_key"], r["line_no"], r["raw"], r["producer"])
        if r["record_id"] not in best or key < best[r["record_id"]][0]:
            best[r["record_id"]] = (key, r)
    want = collections.Counter((r["record_id"], r["producer"], B.naive_utc(r["arrival_ts"]), r["object_key"],
                                r["line_no"], r["raw"]) for _, r in best.values())
    assert got == want


def test_redelivered_records(spark, odd_dir, logs):
    got = collect(reports.redelivered_records(spark, odd_dir),
                  ["record_id", "places", "rows", "first_arrival", "last_arrival", "same_raw"])
    by = collections.defaultdict(list)
    for r in logs:
        by[r["record_id"]].append(r)
    want = collections.Counter()
    for rid, rows in by.items():
        places = {(r["object_key"], r["line_no"]) for r in rows}
        if len(places) >= 2:
            ts = [B.naive_utc(r["arrival_ts"]) for r in rows]
            want[(rid, len(places), len(rows), min(ts), max(ts), len({r["raw"] for r in rows}) == 1)] += 1
    assert got == want


def test_quarantine_bad_lines(spark, odd_dir, logs):
    got = collect(jobs.quarantine_bad_lines(spark, odd_dir), ["record_id", "object_key", "line_no", "chars"])
    want = collections.Counter()
    for r in logs:
        t = B.ustrip(r["raw"])
        if t.startswith("{") and B.json_object(r["raw"]) is None:
            want[(r["record_id"], r["object_key"], r["line_no"], len(r["raw"]))] += 1
    assert got == want


def test_json_key_profile(spark, odd_dir, logs):
    got = collect(reports.json_key_profile(spark, odd_dir), ["json_key", "value_type", "lines"])
    c = collections.Counter()
    for r in logs:
        o = B.json_object(r["raw"])
        if o is None:
            continue
        for k, v in o.items():
            t = ("null" if v is None else "boolean" if isinstance(v, bool) else "number"
                 if isinstance(v, (int, float)) else "string" if isinstance(v, str) else
                 "object" if isinstance(v, dict) else "array")
            c[(k, t)] += 1
    assert got == collections.Counter((k, t, n) for (k, t), n in c.items())


def test_late_line_dates(spark, odd_dir, logs):
    got = {(r["landing_date"], r["event_date"]): (r["lines"], r["max_lag_seconds"])
           for r in reports.late_line_dates(spark, odd_dir).collect()}
    acc = {}
    for r in logs:
        ts = B.fields(r["raw"])["ts"]
        if ts is None:
            continue
        arr = B.naive_utc(r["arrival_ts"])
        if arr.date() != ts.date():
            key = (arr.date(), ts.date())
            lag = (arr - ts).total_seconds()
            n, m = acc.get(key, (0, -math.inf))
            acc[key] = (n + 1, max(m, lag))
    assert got.keys() == acc.keys()
    for k in acc:
        assert got[k][0] == acc[k][0] and abs(got[k][1] - acc[k][1]) < 1e-6


def test_decode_failed_records(spark, odd_dir):
    errors = table_rows(odd_dir, "error_records")
    landed = {r["record_id"] for r in table_rows(odd_dir, "log_records")}
    got = collect(reports.decode_failed_records(spark, odd_dir),
                  ["record_id", "error_type", "error_code", "raw", "decoded", "landed_later"])
    want = collections.Counter()
    for r in errors:
        raw = B.decode_b64(r["raw_data"])
        want[(r["record_id"], r["error_type"], r["error_code"], raw, raw is not None, r["record_id"] in landed)] += 1
    assert got == want


def test_model_call_outcomes(spark, odd_dir):
    calls = table_rows(odd_dir, "model_calls")
    got = collect(reports.model_call_outcomes(spark, odd_dir), ["call_id", "kind", "status", "attempts", "text"])
    want = collections.Counter((r["call_id"], r["kind"], *B.reply_outcome(r)) for r in calls)
    assert got == want


def test_parse_analysis_replies(spark, odd_dir):
    calls = {r["call_id"]: r for r in table_rows(odd_dir, "model_calls")}
    cols = ["call_id", "position", "patternName", "level", "count", "template", "possibleRootCause", "impact",
            "relationships", "level_valid", "template_known"]
    got = collect(reports.parse_analysis_replies(spark, odd_dir), cols)
    want = collections.Counter()
    for cid, r in calls.items():
        if r["kind"] != "analysis":
            continue
        status, _, text = B.reply_outcome(r)
        if status != "ok":
            continue
        for i, e in enumerate(B.json_any(text)[0]):
            if not isinstance(e, dict):
                continue
            s = {k: B.as_str(e.get(k)) for k in ("patternName", "level", "template", "possibleRootCause",
                                                  "impact", "relationships")}
            want[(cid, i + 1, s["patternName"], s["level"], B.as_long(e.get("count")), s["template"],
                  s["possibleRootCause"], s["impact"], s["relationships"],
                  s["level"] in ("INFO", "WARNING", "ERROR", "CRITICAL"), s["template"] in r["templates"])] += 1
    assert got == want


def test_latest_template_counts_and_batches(spark, odd_dir):
    latest = reports.latest_template_counts(spark, odd_dir).collect()
    batches = reports.batch_summary_templates(spark, odd_dir).collect()
    n = len(latest)
    assert sorted(r["template"] for r in batches) == sorted(r["template"] for r in latest)
    sizes = collections.Counter(r["batch_id"] for r in batches)
    assert set(sizes) == set(range(math.ceil(n / 5)))
    assert all(v == 5 for k, v in sizes.items() if k != max(sizes))
    for b in sizes:
        assert sorted(r["position"] for r in batches if r["batch_id"] == b) == list(range(1, sizes[b] + 1))


def test_repeated_json_key_keeps_last_value(spark):
    from logsift.operators import profiling

    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    # Lines made up for the test: a repeated key, trailing text, a bracket after the object.
    rows = [("k", 1, '{"lvl": "INFO", "lvl": "ERROR", "ts": "2025-06-03T09:00:01.310Z"}'),
            ("k", 2, '{"lvl": "WARN"} trailing'), ("k", 3, '{"lvl": "WARN"}]'), ("k", 4, ' {"lvl": 5} ')]
    df = spark.createDataFrame(rows, "object_key string, line_no long, raw string")
    got = {r["line_no"]: (r["level"], r["ts"] is not None) for r in profiling.parse_log_fields(df).collect()}
    assert got == {1: ("ERROR", True), 2: (None, False), 3: (None, False), 4: (None, False)}
