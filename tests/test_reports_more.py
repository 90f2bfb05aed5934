"""More Spark reports against plain-Python versions on the odd-row tables."""

from __future__ import annotations

import collections
import re
from datetime import datetime, timedelta

import pytest

import bruteforce as B
from conftest import table_rows
from logsift.plans import jobs, reports

STAMP = re.compile(r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}-[0-9]{2}-[0-9]{2})-(template-summary|logs|log-analysis)/"
                   r"|(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}-[0-9]{2}-[0-9]{2})-(template-summary)\.json$")


@pytest.fixture(scope="module")
def logs(odd_dir):
    return table_rows(odd_dir, "log_records")


@pytest.fixture(scope="module")
def lines(odd_dir):
    return table_rows(odd_dir, "summary_lines")


@pytest.fixture(scope="module")
def calls(odd_dir):
    return table_rows(odd_dir, "model_calls")


def run_of(path):
    m = STAMP.search(path)
    if not m:
        return None, None
    stamp, kind = (m.group(1), m.group(2)) if m.group(1) else (m.group(3), m.group(4))
    return datetime.strptime(stamp, "%Y-%m-%dT%H-%M-%S"), kind


def rows_of(df, cols):
    out = collections.Counter()
    for r in df.collect():
        vals = []
        for c in cols:
            v = r[c]
            if isinstance(v, float):
                v = round(v, 9)
            elif isinstance(v, list):
                v = tuple(v)
            vals.append(v)
        out[tuple(vals)] += 1
    return out


def test_summary_run_inventory(spark, odd_dir, lines):
    got = rows_of(reports.summary_run_inventory(spark, odd_dir), ["run_ts", "kind", "files", "lines", "blank_lines"])
    acc = collections.defaultdict(list)
    for r in lines:
        ts, kind = run_of(r["path"])
        if kind:
            acc[(ts, kind)].append(r)
    want = collections.Counter((ts, k, len({r["path"] for r in rs}), len(rs),
                                sum(1 for r in rs if B.ustrip(r["raw"]) == "")) for (ts, k), rs in acc.items())
    assert got == want


def parsed_summaries(lines):
    out = []
    for r in lines:
        ts, kind = run_of(r["path"])
        if kind != "template-summary":
            continue
        o = B.json_object(r["raw"])
        t = B.as_str(o.get("template")) if o is not None else None
        c = B.as_long(o.get("count")) if o is not None else None
        out.append((r["line_id"], ts, t, c))
    return out


def test_parse_template_summaries(spark, odd_dir, lines):
    got = rows_of(reports.parse_template_summaries(spark, odd_dir), ["line_id", "run_ts", "template", "count"])
    assert got == collections.Counter(parsed_summaries(lines))


def test_latest_template_counts(spark, odd_dir, lines):
    got = rows_of(reports.latest_template_counts(spark, odd_dir),
                  ["template", "count", "runs", "first_run_ts", "last_run_ts"])
    by = collections.defaultdict(list)
    for _, ts, t, c in parsed_summaries(lines):
        if t is not None:
            by[t].append((ts, c))
    want = collections.Counter()
    for t, rs in by.items():
        last = max(ts for ts, _ in rs)
        counts = [c for ts, c in rs if ts == last and c is not None]
        want[(t, max(counts) if counts else None, len({ts for ts, _ in rs}), min(ts for ts, _ in rs), last)] += 1
    assert got == want


def test_findings_history(spark, odd_dir, lines):
    cols = ["line_id", "run_ts", "patternName", "level", "count", "template", "possibleRootCause", "impact",
            "relationships"]
    got = rows_of(reports.findings_history(spark, odd_dir), cols)
    want = collections.Counter()
    for r in lines:
        ts, kind = run_of(r["path"])
        if kind != "log-analysis":
            continue
        o = B.json_object(r["raw"])
        if o is None:
            continue
        s = {k: B.as_str(o.get(k)) for k in cols[2:] if k != "count"}
        want[(r["line_id"], ts, s["patternName"], s["level"], B.as_long(o.get("count")), s["template"],
              s["possibleRootCause"], s["impact"], s["relationships"])] += 1
    assert got == want


def _ok_texts(calls, kind):
    for r in calls:
        if r["kind"] != kind:
            continue
        status, _, text = B.reply_outcome(r)
        if status == "ok":
            yield r, B.json_any(text)[0]


def test_triage_classifications(spark, odd_dir, calls):
    cols = ["call_id", "run_ts", "position", "template", "classification", "label_valid", "template_known"]
    got = rows_of(reports.triage_classifications(spark, odd_dir), cols)
    want = collections.Counter()
    for r, arr in _ok_texts(calls, "triage"):
        for i, e in enumerate(arr):
            if isinstance(e, dict):
                t, c = B.as_str(e.get("template")), B.as_str(e.get("classification"))
                want[(r["call_id"], B.naive_utc(r["run_ts"]), i + 1, t, c,
                      c in ("IMPORTANT", "SUSPICIOUS", "NOISE"), t in r["templates"])] += 1
    assert got == want


def _str_elements(v):
    if not isinstance(v, list):
        return None
    return tuple(x for x in v if isinstance(x, str))


def test_parse_pattern_replies(spark, odd_dir, calls):
    cols = ["call_id", "position", "name", "description", "examples", "questions"]
    got = rows_of(reports.parse_pattern_replies(spark, odd_dir), cols)
    want = collections.Counter()
    for r, obj in _ok_texts(calls, "patterns"):
        for i, e in enumerate(obj["patterns"]):
            if isinstance(e, dict):
                want[(r["call_id"], i + 1, B.as_str(e.get("name")), B.as_str(e.get("description")),
                      _str_elements(e.get("examples")), _str_elements(e.get("questions")))] += 1
    assert got == want


def test_parse_action_replies(spark, odd_dir, calls):
    cols = ["call_id", "position", "patternName", "template", "priority", "immediateActions", "longTermFixes",
            "resources", "successCriteria"]
    got = rows_of(reports.parse_action_replies(spark, odd_dir), cols)
    want = collections.Counter()
    for r, obj in _ok_texts(calls, "actions"):
        for i, e in enumerate(obj["actions"]):
            if not isinstance(e, dict):
                continue
            p = e.get("priority")
            pri = p if isinstance(p, str) else str(p) if B.as_long(p) is not None else None
            imm = e.get("immediateActions")
            imm = (imm,) if isinstance(imm, str) else _str_elements(imm)
            want[(r["call_id"], i + 1, B.as_str(e.get("patternName")), B.as_str(e.get("template")), pri, imm,
                  B.as_str(e.get("longTermFixes")), B.as_str(e.get("resources")),
                  B.as_str(e.get("successCriteria")))] += 1
    assert got == want


def test_failed_batch_report(spark, odd_dir, calls):
    cols = ["call_id", "kind", "run_ts", "status", "attempts", "last_error", "template_count"]
    got = rows_of(reports.failed_batch_report(spark, odd_dir), cols)
    want = collections.Counter()
    for r in calls:
        status, attempts, _ = B.reply_outcome(r)
        if status != "ok":
            errs = r["attempt_errors"]
            want[(r["call_id"], r["kind"], B.naive_utc(r["run_ts"]), status, attempts, errs[-1] if errs else None,
                  len(r["templates"]))] += 1
    assert got == want


def test_failed_record_summary_and_recovery(spark, odd_dir, logs):
    errors = table_rows(odd_dir, "error_records")
    landed = {r["record_id"] for r in logs}
    got = rows_of(reports.failed_record_summary(spark, odd_dir),
                  ["error_type", "error_code", "arrival_date", "rows", "records", "landed_later", "max_attempts"])
    by = collections.defaultdict(list)
    for r in errors:
        by[(r["error_type"], r["error_code"], B.naive_utc(r["arrival_ts"]).date())].append(r)
    want = collections.Counter()
    for k, rs in by.items():
        ids = {r["record_id"] for r in rs}
        att = [r["attempts"] for r in rs if r["attempts"] is not None]
        want[(*k, len(rs), len(ids), len(ids & landed), max(att) if att else None)] += 1
    assert got == want

    rec = rows_of(jobs.recover_failed_lines(spark, odd_dir), ["record_id", "arrival_ts", "landing_date", "raw"])
    best = {}
    for r in errors:
        raw = B.decode_b64(r["raw_data"])
        if raw is None or r["record_id"] in landed:
            continue
        key = (B.naive_utc(r["arrival_ts"]), r["object_key"], raw)
        if r["record_id"] not in best or key < best[r["record_id"]]:
            best[r["record_id"]] = key
    assert rec == collections.Counter((rid, k[0], k[0].date(), k[2]) for rid, k in best.items())


def test_service_views(spark, odd_dir, logs):
    rows = [(B.fields(r["raw"]), B.signature(r["raw"])) for r in logs]
    per = collections.Counter((f["service"], s) for f, s in rows)
    tot = collections.Counter(f["service"] for f, _ in rows)
    got = rows_of(reports.masked_templates_per_service(spark, odd_dir), ["service", "template", "lines", "share"])
    assert got == collections.Counter((sv, t, n, round(n / tot[sv], 9)) for (sv, t), n in per.items())

    err = collections.Counter((f["service"], s) for f, s in rows if f["level"] == "ERROR")
    etot = collections.Counter(sv for (sv, _), n in err.items() for _ in range(n))
    ranks = {}
    for sv in etot:
        ranks.update({(sv, t): r for t, r in B.rank_desc({t: n for (s2, t), n in err.items() if s2 == sv}).items()})
    got = rows_of(reports.error_templates_by_service(spark, odd_dir), ["service", "template", "lines", "rank", "share"])
    assert got == collections.Counter((sv, t, n, ranks[(sv, t)], round(n / etot[sv], 9)) for (sv, t), n in err.items())

    lvl = collections.Counter(f["level"] for f, _ in rows)
    got = rows_of(reports.log_level_profile(spark, odd_dir), ["level", "lines", "known"])
    assert got == collections.Counter((k, n, k in B.KNOWN_LEVELS) for k, n in lvl.items())

    psl = collections.Counter((f["ts"].date() if f["ts"] else None, f["service"], f["level"]) for f, _ in rows)
    got = rows_of(reports.lines_per_service_level(spark, odd_dir), ["event_date", "service", "level", "lines"])
    assert got == collections.Counter((*k, n) for k, n in psl.items())


def test_catalog_and_new_templates(spark, odd_dir, logs):
    by = collections.defaultdict(list)
    for r in logs:
        by[B.signature(r["raw"])].append(B.naive_utc(r["arrival_ts"]))
    got = rows_of(reports.masked_template_catalog(spark, odd_dir),
                  ["template_id", "template_text", "lines", "first_arrival", "last_arrival", "first_date"])
    assert got == collections.Counter((B.md5(s), s, len(ts), min(ts), max(ts), min(ts).date()) for s, ts in by.items())
    got = rows_of(reports.new_templates_by_day(spark, odd_dir),
                  ["first_date", "template_id", "template_text", "first_arrival", "lines_first_day"])
    assert got == collections.Counter((min(ts).date(), B.md5(s), s, min(ts), sum(1 for t in ts if t.date() == min(ts).date()))
                                      for s, ts in by.items())


def test_mask_rule_hits(spark, odd_dir, logs):
    masked = [B.mask(r["raw"]) for r in logs]
    got = rows_of(reports.mask_rule_hits(spark, odd_dir), ["mask", "lines", "occurrences"])
    want = collections.Counter()
    for name in ("ID", "IP", "SEQ", "HEX", "NUM", "CMD"):
        tok = f"<:{name}:>"
        want[(name, sum(1 for m in masked if tok in m), sum(m.count(tok) for m in masked))] += 1
    assert got == want


def test_extract_mask_parameters_laws(spark, odd_dir, logs):
    got = {(r["object_key"], r["line_no"], r["signature"], tuple(r["parameters"]))
           for r in jobs.extract_mask_parameters(spark, odd_dir).collect()}
    by_key = collections.defaultdict(list)
    for k in got:
        by_key[(k[0], k[1])].append(k)
    for r in logs:
        masked = B.mask(r["raw"])
        options = by_key[(r["object_key"], r["line_no"])]
        ok = False
        for _, _, sig, params in options:
            if sig != B.signature(r["raw"]):
                continue
            pieces = re.split(r"<:(?:ID|IP|SEQ|HEX|NUM|CMD):>", masked)
            if len(pieces) - 1 != len(params):
                continue
            rebuilt = pieces[0] + "".join(p + rest for p, rest in zip(params, pieces[1:]))
            ok = ok or rebuilt == r["raw"]
        assert ok, r["raw"]


def test_block_summary(spark, odd_dir, logs):
    lists = collections.Counter(tuple(B.tokens(r["raw"])) for r in logs)
    stats = collections.defaultdict(lambda: [0, 0])
    for toks, n in lists.items():
        if not toks:
            continue
        lead = "<*>" if re.search("[0-9]", toks[0]) else toks[0]
        stats[(len(toks), lead)][0] += n
        stats[(len(toks), lead)][1] += 1
    kept = {}
    for tc in {k[0] for k in stats}:
        leads = {k[1]: v for k, v in stats.items() if k[0] == tc}
        if len(leads) <= 100:
            kept.update({(tc, l): l for l in leads})
        else:
            order = sorted((l for l in leads if l != "<*>"), key=lambda l: (-leads[l][0], l))
            top = set(order[:99])
            kept.update({(tc, l): (l if l in top else "<*>") for l in leads})
    want = collections.defaultdict(lambda: [0, 0])
    for k, (n, d) in stats.items():
        want[(k[0], kept[k])][0] += n
        want[(k[0], kept[k])][1] += d
    got = rows_of(reports.block_summary(spark, odd_dir), ["token_count", "lead", "lines", "distinct_token_lists"])
    assert got == collections.Counter((tc, l, n, d) for (tc, l), (n, d) in want.items())


def test_masked_template_stats(spark, odd_dir, logs):
    daily = collections.defaultdict(list)
    svc_day = collections.Counter()
    for r in logs:
        f = B.fields(r["raw"])
        if f["ts"] is None:
            continue
        key = (B.md5(B.signature(r["raw"])), f["service"])
        daily[(key, f["ts"].date())].append(f["ts"])
        svc_day[(f["service"], f["ts"].date())] += 1
    want = collections.Counter()
    for (key, d), tss in daily.items():
        c7 = sum(len(v) for (k2, d2), v in daily.items() if k2 == key and d - timedelta(days=6) <= d2 <= d)
        tot = sum(n for (s2, d2), n in svc_day.items() if s2 == key[1] and d - timedelta(days=6) <= d2 <= d)
        first = min(t for (k2, d2), v in daily.items() if k2 == key and d2 <= d for t in v)
        want[(key[0], key[1], d, len(tss), c7, round(1 - c7 / tot, 9), first, max(tss))] += 1
    got = rows_of(jobs.masked_template_stats(spark, odd_dir),
                  ["template_id", "service", "date", "cnt_24h", "cnt_7d", "rarity", "first_seen", "last_seen"])
    assert got == want
    texts = {B.md5(B.signature(r["raw"])): B.signature(r["raw"]) for r in logs}
    day = max(svc_day, key=svc_day.get)[1]
    got = rows_of(jobs.stats_for_date(spark, odd_dir, day), ["template_id", "template_text", "cnt_24h", "cnt_7d", "rarity"])
    assert got == collections.Counter((w[0], texts[w[0]], *w[3:6]) for w in want.elements() if w[2] == day)


def test_top_parameter_values(spark, odd_dir):
    lines, values = collections.Counter(), collections.defaultdict(collections.Counter)
    for r in jobs.extract_mask_parameters(spark, odd_dir).collect():
        lines[r["signature"]] += 1
        for i, value in enumerate(r["parameters"]):
            values[r["signature"], i + 1][value] += 1
    want = collections.Counter()
    for (signature, position), counts in values.items():
        least = sorted(counts.values(), reverse=True)[:5][-1]
        want.update((signature, position, v, n, round(n / lines[signature], 9)) for v, n in counts.items() if n >= least)
    assert rows_of(jobs.top_parameter_values(spark, odd_dir), ["signature", "position", "value", "lines", "share"]) == want


def test_jvm_parameters_match_the_exact_helper(spark, odd_dir, logs):
    from pyspark.sql import functions as F

    from logsift.functions.masking import mask_with_spans_py, with_masks_and_parameters

    df = spark.createDataFrame([(r["raw"],) for r in logs], "raw string")
    rows = with_masks_and_parameters(df).select("raw", "_masked", "_params", "_exact").collect()
    checked = 0
    for r in rows:
        if not r["_exact"]:
            assert "executed cmd " in r["raw"] or "<:" in r["raw"]
            continue
        checked += 1
        assert (r["_masked"], list(r["_params"])) == mask_with_spans_py(r["raw"]), r["raw"]
    assert checked > len(rows) * 0.9
