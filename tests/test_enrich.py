"""Model calls: retry policy, failure isolation and reply parsing with scripted replies."""

from __future__ import annotations

import json
import sys
import time

import pytest
from pyspark import cloudpickle

from logsift.operators import enrich

# Ship this module's scripted client to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _env(text):
    return json.dumps({"content": [{"type": "text", "text": text}], "stop_reason": "end_turn"})


FINDING = {"patternName": "p", "level": "ERROR", "count": 3, "template": "case complete", "possibleRootCause": "r",
           "impact": "i", "relationships": "none"}


class ScriptedModel:
    """Replies chosen by the case name in the prompt; made up for the test."""

    def __init__(self):
        self.seen = {}

    def __call__(self, prompt, max_tokens):
        case = json.loads(prompt.rsplit("\n", 1)[-1])["template"].split(" ", 1)[1]
        self.seen[case] = self.seen.get(case, 0) + 1
        if case == "complete":
            return _env(json.dumps([FINDING, dict(FINDING, patternName="q")]))
        if case == "partial":
            return _env(json.dumps([{"patternName": "p", "level": "ERROR", "template": "case partial", "extra": 1}]))
        if case == "mixed":
            return _env(json.dumps([1, "x", dict(FINDING, template="case mixed"), None]))
        if case == "empty":
            return _env("[]")
        if case == "unknown":
            return _env(json.dumps([dict(FINDING, level="SEVERE", template="made up", count="7")]))
        if case == "bare":
            return _env(json.dumps(FINDING))
        if case == "prose":
            return _env("Here is my analysis: " + json.dumps([FINDING]))
        if case == "truncated":
            return _env(json.dumps([FINDING])[:25])
        if case == "throttled-twice":
            if self.seen[case] <= 2:
                raise RuntimeError("ThrottlingException: Rate exceeded")
            return _env(json.dumps([dict(FINDING, template="case throttled-twice")]))
        if case == "always-throttled":
            raise RuntimeError("ThrottlingException: Rate exceeded")
        raise ValueError("model endpoint rejected the request")


def scripted_client():
    return ScriptedModel()


CASES = ["complete", "partial", "mixed", "empty", "unknown", "bare", "prose", "truncated", "throttled-twice",
         "always-throttled", "boom"]


@pytest.fixture(scope="module")
def calls(spark):
    rows = []
    for i, case in enumerate(CASES):
        t = f"case {case}"
        rows.append((i, "analysis", [t], enrich.PROMPT_HEADERS["analysis"] + json.dumps({"template": t, "count": 3})))
    prompts = spark.createDataFrame(rows, "call_id long, kind string, templates array<string>, prompt string")
    slept = []
    return enrich.call_model(prompts, scripted_client, concurrency=3, sleep=slept.append).cache()


def test_backoff_policy_without_spark():
    sleeps = []

    def client(_, max_tokens):
        raise RuntimeError("ThrottlingException: slow down")

    errors, body = enrich.invoke_with_backoff(client, "p", sleep=sleeps.append)
    assert body is None and len(errors) == 5
    assert sleeps == [2.0, 4.0, 8.0, 16.0], "no sleep after the last attempt"


class CountingModel:
    """Counts calls in a file so the test can see how many prompts were sent; made up for the test."""

    def __init__(self, log_path):
        self.log_path = log_path

    def __call__(self, prompt, max_tokens):
        with open(self.log_path, "a") as fh:
            fh.write("x\n")
        return _env("[]")


def test_stored_replies_are_not_requested_again(spark, tmp_path):
    log = str(tmp_path / "calls.log")
    rows = [(i, "analysis", [f"t{i}"], enrich.PROMPT_HEADERS["analysis"] + json.dumps({"template": f"t{i}"}))
            for i in range(6)]
    prompts = spark.createDataFrame(rows, "call_id long, kind string, templates array<string>, prompt string")
    store = str(tmp_path / "replies")
    factory = CountingModel(log)
    first = enrich.call_model_once(prompts.where("call_id < 4"), lambda: factory, store, concurrency=2)
    assert sorted(r["call_id"] for r in first.collect()) == [0, 1, 2, 3]
    second = enrich.call_model_once(prompts, lambda: factory, store, concurrency=2)
    assert sorted(r["call_id"] for r in second.collect()) == [0, 1, 2, 3, 4, 5]
    with open(log) as fh:
        assert len(fh.readlines()) == 6


class TimedModel:
    """Writes down when it is called; made up for the test."""

    def __init__(self, log_path):
        self.log_path = log_path

    def __call__(self, prompt, max_tokens):
        with open(self.log_path, "a") as log:
            log.write(f"{time.monotonic()}\n")
        return _env("[]")


def test_all_tasks_keep_to_a_joint_rate(spark, tmp_path):
    model, rate, tasks = TimedModel(str(tmp_path / "log")), 10, 4
    prompts = spark.createDataFrame([(i, "analysis", ["t"], "p") for i in range(30)],
                                    "call_id long, kind string, templates array<string>, prompt string")
    assert len(enrich.call_model(prompts, lambda: model, tasks, calls_per_second=rate).collect()) == 30
    with open(model.log_path) as log:
        calls = sorted(map(float, log))
    for i, start in enumerate(calls):
        for j, end in enumerate(calls[i:], 1):
            assert j <= (end - start) * rate + tasks + 1e-6


def test_a_paced_client_waits_for_its_turn():
    now, called = [0.0], []
    client = enrich.paced(lambda prompt, tokens: called.append(now[0]), 2.0, 0.5, lambda: now[0],
                          lambda seconds: now.__setitem__(0, now[0] + seconds))
    for pause in (0, 0, 7, 0):
        now[0] += pause
        client("p", 1)
    assert called == [0.5, 2.5, 9.5, 11.5]
