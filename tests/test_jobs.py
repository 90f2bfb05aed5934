"""Whole jobs over small made-up tables, checked by value.  The model's replies are scripted."""

from __future__ import annotations

import json
import sys
from datetime import date, datetime, timedelta

import pytest
from pyspark import cloudpickle

from logsift.operators import enrich
from logsift.plans import enrichment, jobs, reports

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOGS = "record_id long, producer string, arrival_ts timestamp, object_key string, line_no long, raw string"
CALLS = "call_id long, run_ts timestamp, kind string, templates array<string>, attempt_errors array<string>, body string"
DAY = date(2025, 6, 10)


def envelope(text):
    return json.dumps({"content": [{"type": "text", "text": text}], "stop_reason": "end_turn"})


def scripted_model():
    """Answers by the templates it is asked about, and once with prose."""
    def items(prompt):
        return [json.loads(line) for line in prompt.split("\n") if line.startswith("{")]

    def answer(prompt, max_tokens):
        asked = items(prompt)
        if prompt.startswith(enrich.PROMPT_HEADERS["analysis"]):
            if any(item["template"] == "f" for item in asked):
                return envelope("I would rather not say.")
            return envelope(json.dumps([
                {"patternName": f"about {item['template']}", "level": "WARNING", "count": 1, "template": item["template"],
                 "possibleRootCause": "cause", "impact": "impact", "relationships": "none"} for item in asked]))
        if prompt.startswith(enrich.PROMPT_HEADERS["patterns"]):
            return envelope(json.dumps({"patterns": [{"name": "all", "description": "d", "questions": ["why"],
                                                      "examples": [item["template"] for item in asked]}]}))
        if prompt.startswith(enrich.PROMPT_HEADERS["actions"]):
            return envelope(json.dumps({"actions": [
                {"patternName": item["patternName"], "template": item["template"], "priority": item["count"],
                 "immediateActions": ["look"], "longTermFixes": "fix", "resources": "team", "successCriteria": "quiet"}
                for item in asked]}))
        return envelope(json.dumps([{"template": item["template_text"], "reason": "r",
                                     "classification": "important" if item["cnt_24h"] > 1 else "NOISE"} for item in asked]))

    return answer


def line(service, event, at):
    return json.dumps({"ts": f"{at:%Y-%m-%dT%H:%M:%S}Z", "lvl": "INFO", "service": service, "event": event})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    noon = datetime(2025, 6, 10, 12)
    raw = [f"session {i} clicked {word} from 10.0.0.{i}" for i, word in enumerate(["alpha", "beta", "gamma", "alpha"])]
    raw += ["alpha beta gamma", "gamma beta alpha", "", line("shop", "paid", noon), line("shop", "paid", noon),
            line("shop", "left", noon - timedelta(days=2)), line("ads", "shown", noon - timedelta(days=9))]
    logs = [(i, "host", noon + timedelta(minutes=i), f"2025/06/10/{i % 2}.gz", i, text) for i, text in enumerate(raw)]
    spark.createDataFrame(logs, LOGS).write.parquet(f"{root}/log_records.parquet")
    run = "2025/06/{0:02}/2025-06-{0:02}T00-00-00-template-summary/part-00000-x-c000.json"
    summaries = [(run.format(1), {"template": "a", "count": 1}), (run.format(2), {"template": "a", "count": 70})]
    summaries += [(run.format(2), {"template": t, "count": 10 * i}) for i, t in enumerate("bcdef", 1)]
    spark.createDataFrame([(i, path, json.dumps(row)) for i, (path, row) in enumerate(summaries)],
                          "line_id long, path string, raw string").write.parquet(f"{root}/summary_lines.parquet")
    finding = {"patternName": "p", "level": "ERROR", "count": 5, "template": "a", "possibleRootCause": "r", "impact": "i",
               "relationships": "none"}
    calls = [(7, noon, "analysis", ["a", "b"], [], envelope(json.dumps([finding, dict(finding, template="b")]))),
             (8, noon, "triage", ["a"], [], envelope(json.dumps([{"template": "a", "classification": "NOISE", "reason": ""}])))]
    spark.createDataFrame(calls, CALLS).write.parquet(f"{root}/model_calls.parquet")
    return root


def counts(rows):
    return {r["template"]: (r["count"], r["rank"]) for r in rows.collect()}


def test_mined_templates_are_counted_and_ranked(spark, folder):
    json_line = '{"ts": <*> "lvl": "INFO", "service": <*> "event": <*>'
    expected = {"session <:NUM:> clicked <*> from <:IP:>": (4, 1), json_line: (4, 1), "alpha beta gamma": (1, 3),
                "gamma beta alpha": (1, 3), "": (1, 3)}
    assert counts(jobs.mine_templates_job(spark, folder)) == expected


def test_token_sets_need_a_common_block(spark, folder):
    """The two orders of one token set begin differently, so they stay apart as they do for places."""
    found = counts(jobs.mine_templates_jaccard(spark, folder))
    assert found["session <:NUM:> clicked <*> from <:IP:>"] == (4, 1)
    assert {"alpha beta gamma", "gamma beta alpha", ""} < set(found)
    assert sum(n for n, _ in found.values()) == 11


def test_statistics_of_mined_templates(spark, folder):
    rows = {(r["service"], str(r["date"])): (r["cnt_24h"], r["cnt_7d"], r["rarity"], r["first_seen"].day, r["last_seen"].day)
            for r in jobs.template_stats_job(spark, folder).collect()}
    assert rows == {("shop", "2025-06-10"): (2, 3, 0.0, 8, 10), ("shop", "2025-06-08"): (1, 1, 0.0, 8, 8),
                    ("ads", "2025-06-01"): (1, 1, 0.0, 1, 1)}


def test_processed_rows_of_mined_templates(spark, folder):
    rows = jobs.processed_rows_job(spark, folder).collect()
    assert len(rows) == 11
    clicks = sorted((r["message"], tuple(r["parameters"])) for r in rows if r["template_text"].startswith("session"))
    assert clicks[1] == ("session 1 clicked beta from 10.0.0.1", ("1", "beta", "10.0.0.1"))
    assert {(r["service"], r["year"], r["month"], r["day"]) for r in rows if r["service"]} == {
        ("shop", "2025", "06", "10"), ("shop", "2025", "06", "08"), ("ads", "2025", "06", "01")}


def test_analysis_gives_true_counts_and_survives_prose(spark, folder):
    rows = enrichment.analyze_templates_job(spark, folder, scripted_model).collect()
    assert sorted((r["template"], r["count"], r["reported_count"], r["patternName"], r["level"]) for r in rows) == [
        (t, n, 1, f"about {t}", "WARNING") for t, n in [("a", 70), ("b", 10), ("c", 20), ("d", 30), ("e", 40)]]
    assert all(r["level_valid"] and r["template_known"] for r in rows)


def test_patterns_of_each_batch(spark, folder):
    rows = enrichment.identify_patterns_job(spark, folder, scripted_model).collect()
    assert sorted(tuple(r["examples"]) for r in rows) == [("a", "b", "c", "d", "e"), ("f",)]
    assert {(r["name"], r["description"], tuple(r["questions"])) for r in rows} == {("all", "d", ("why",))}


def test_actions_are_planned_from_findings_with_true_counts(spark, folder):
    rows = enrichment.plan_actions_job(spark, folder, scripted_model).collect()
    assert sorted((r["call_id"], r["template"], str(r["priority"]), r["patternName"]) for r in rows) == [
        (7, "a", "70", "p"), (7, "b", "10", "p")]


def test_triage_labels_the_statistics_of_one_day(spark, folder):
    rows = enrichment.daily_triage_job(spark, folder, scripted_model, DAY).collect()
    paid, = rows
    assert paid["date"] == "2025-06-10" and paid["classification"].upper() == "IMPORTANT" and '"event":' in paid["template"]


def test_recorded_findings_and_labels(spark, folder):
    rows = reports.findings_with_counts(spark, folder).collect()
    assert sorted((r["template"], r["true_count"]) for r in rows) == [("a", 70), ("b", 10)]
    rows = jobs.write_classifications_by_date(spark, folder).collect()
    assert [tuple(r) for r in rows] == [("2025-06-10", 8, 1, "a", "NOISE")]


def test_counts_over_runs(spark, folder):
    rows = {(r["template"], r["count"]) for r in reports.template_count_trend(spark, folder).collect()}
    assert {("a", 1), ("a", 70), ("f", 50)} <= rows and len(rows) == 7
