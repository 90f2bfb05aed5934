"""Template mining: hand-derived cases, properties, and independence from partitioning."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from logsift.config import MiningConfig
from logsift.functions.drain import cluster_token_lists
from logsift.functions.masking import mask_with_spans_py
from logsift.operators import mining


def test_clusterer_hand_cases():
    lines = ["open file alpha ok", "open file beta ok", "open socket gamma failed"]
    assigned, templates = cluster_token_lists([s.split() for s in lines])
    assert assigned == [0, 0, 1]
    assert templates == ["open file <*> ok", "open socket gamma failed"]
    # Exactly 0.4 of positions equal still joins the cluster.
    assigned, templates = cluster_token_lists([s.split() for s in ["job one ran very fast", "job one was quite slow"]])
    assert assigned == [0, 0] and templates == ["job one <*> <*> <*>"]


def test_online_cap_covers_all_blocks(spark):
    """The third cluster pushes out the first, whose next line starts afresh; made-up lines."""
    rows = [("a", 1, "open one"), ("a", 2, "start it now"), ("a", 3, "close x y z"), ("a", 4, "open two")]
    df = spark.createDataFrame(rows, "object_key string, line_no long, raw string")
    last = lambda cap: {r["line_no"]: r["template"] for r in mining.tag_lines_online(
        df, MiningConfig(max_clusters=cap), shards=1).collect()}[4]
    assert last(2) == "open two" and last(3) == "open <*>"


def test_jaccard_similarity_counts_token_sets():
    a = "alpha beta gamma delta".split()
    b = "delta gamma beta alpha".split()
    assigned, _ = cluster_token_lists([a, b], sim_th=0.9, similarity="jaccard")
    assert assigned == [0, 0]
    assigned, _ = cluster_token_lists([a, b], sim_th=0.9)
    assert assigned == [0, 1]


def _lines():
    rng = random.Random(7)
    out = []
    for i in range(400):
        k = rng.randrange(100)
        kind = rng.choice(["click", "view", "pay", "dev", "cmd"])
        if kind == "click":
            out.append(f"session {rng.randrange(9999)} clicked {['alpha', 'beta', 'gamma'][k % 3]} from 10.0.1.{k}")
        elif kind == "view":
            out.append(f"session {rng.randrange(9999)} timed out after {k}")
        elif kind == "pay":
            out.append(f"payment_accepted order {i} via {['alpha', 'beta'][k % 2]} ref 0x{i:x}")
        elif kind == "dev":
            out.append(f"device aa:bb:cc:{10 + k % 90} registered key ABCD 12EF 34AB 56CD done")
        else:
            out.append(f'worker {k} executed cmd "retry {k}" trace deadbeef cafebabe 00c0ffee')
    # Odd rows, made up for the test: blank, white space only, null, and a repeat.
    out += ["", "  \t", None, out[0]]
    return out


@pytest.fixture(scope="module")
def lines_df(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(_lines())], "id long, raw string")


def _template_matches(template: str, raw: str) -> bool:
    masked, _ = mask_with_spans_py(raw)
    toks = [t for t in re.split(r"[\s_]+", masked) if t]
    parts = template.split(" ")
    return len(parts) == len(toks) and all(p == "<*>" or p == t for p, t in zip(parts, toks))


def test_mining_properties(spark, lines_df):
    tagged, summary = mining.mine_and_tag(lines_df)
    rows = tagged.collect()
    assert len(rows) == lines_df.count()
    by_raw = {}
    for r in rows:
        if r["raw"] is None:
            assert r["template"] is None
        elif not r["raw"].strip():
            assert r["template"] == ""
        else:
            assert _template_matches(r["template"], r["raw"]), (r["template"], r["raw"])
            by_raw.setdefault(r["raw"], r["template"])
            assert by_raw[r["raw"]] == r["template"]
    counts = {r["template"]: r["count"] for r in summary.collect()}
    assert sum(counts.values()) == len(rows)
    assert counts == dict(collections.Counter(r["template"] for r in rows))
    expected = {"session <:NUM:> clicked <*> from <:IP:>", "session <:NUM:> timed out after <:NUM:>",
                "payment accepted order <:NUM:> via <*> ref <:HEX:>", "device <:ID:> registered key <:SEQ:> done",
                "worker <:NUM:> executed cmd <:CMD:> trace <:SEQ:>"}
    assert expected <= set(counts)


def test_parameters_fill_the_mined_template(spark, lines_df):
    """Values put back for masks and wildcards give the tokens of the line again."""
    from logsift.plans import jobs

    rows = jobs.mined_processed_rows(spark, lines_df.where("trim(raw) <> ''")).collect()
    assert any("<*>" in r["template_text"] for r in rows)
    for r in rows:
        gaps = re.split(r"<\*>|<:[A-Z]+:>", r["template_text"])
        assert len(gaps) == len(r["parameters"]) + 1, r
        filled = gaps[0] + "".join(value + gap for value, gap in zip(r["parameters"], gaps[1:]))
        assert re.split(r"[\s_]+", filled.strip()) == re.split(r"[\s_]+", r["message"].strip())


def test_mining_ignores_partitioning_and_order(spark, lines_df):
    base = sorted((r["template"] or "~", r["count"]) for r in mining.mine_and_tag(lines_df)[1].collect())
    shuffled = lines_df.orderBy(F.rand(3)).repartition(7)
    again = sorted((r["template"] or "~", r["count"]) for r in mining.mine_and_tag(shuffled)[1].collect())
    assert base == again


def test_salted_blocks_merge_back(spark, lines_df):
    """Tiny salted groups whose templates are merged still find the same templates."""
    config = MiningConfig(groups=16)
    counts = {r["template"]: r["count"] for r in mining.mine_and_tag(lines_df, config)[1].collect()}
    assert sum(counts.values()) == lines_df.count()
    for t in ["session <:NUM:> clicked <*> from <:IP:>", "worker <:NUM:> executed cmd <:CMD:> trace <:SEQ:>",
              "device <:ID:> registered key <:SEQ:> done"]:
        assert t in counts


def test_online_tagging_uses_templates_as_of_arrival(spark):
    rows = [("a", 1, "open file alpha ok"), ("a", 2, "open file beta ok"), ("a", 3, "open file gamma ok"),
            ("b", 1, "open file"), ("b", 2, ""), ("b", 3, None)]
    df = spark.createDataFrame(rows, "object_key string, line_no long, raw string")
    got = {(r["object_key"], r["line_no"]): r["template"] for r in mining.tag_lines_online(df, shards=3).collect()}
    assert got[("a", 1)] == "open file alpha ok"
    assert got[("a", 2)] == "open file <*> ok"
    assert got[("a", 3)] == "open file <*> ok"
    assert got[("b", 1)] == "open file"
    assert got[("b", 2)] == ""
    assert got[("b", 3)] is None


def test_mining_job_outputs_read_back(spark, lines_df, tmp_path):
    from datetime import datetime, timezone

    from logsift.operators import summaries
    from logsift.plans import jobs
    from logsift.sources.landed import read_job_outputs, read_template_summaries

    out = str(tmp_path / "out")
    dirs = jobs.run_mining_job(lines_df, out, datetime(2025, 6, 20, 5, 35, 37, tzinfo=timezone.utc))
    assert dirs["lines"] == lines_df.count()
    assert dirs["template-summary"].endswith("2025/06/20/2025-06-20T05-35-37-template-summary")
    parsed = summaries.parse_template_summaries(read_template_summaries(spark, out).withColumn("line_id", F.lit(0)))
    counts = {r["template"]: r["count"] for r in parsed.collect()}
    assert sum(counts.values()) == lines_df.count()
    assert counts[None] == 1, "the null line's group is written with an explicit null template"
    runs = {(r["kind"], r["lines"]) for r in summaries.summary_run_inventory(read_job_outputs(spark, out)).collect()}
    assert ("logs", lines_df.count()) in runs


def test_fan_out_cap_keeps_top_leads(spark):
    """Token count 3 gets 150 leads; only the 99 busiest (ties by text) keep a branch."""
    from logsift.operators import signatures

    rows = []
    for i in range(150):
        lead = f"w{chr(97 + i % 26)}{chr(97 + i // 26)}"
        rows += [(f"{lead} x y",)] * (1 + i % 7)
    # Leads holding a digit always share the wildcard branch; made up for the test.
    rows += [("9lives x y",)] * 3
    df = spark.createDataFrame(rows, "raw string")
    got = {(r["token_count"], r["lead"]): r["lines"] for r in signatures.block_summary(df).collect()}
    per_lead = collections.Counter(r[0].split(" ")[0] for r in rows)
    ranked = sorted((lead for lead in per_lead if not lead[0].isdigit()), key=lambda l: (-per_lead[l], l))
    kept = set(ranked[:99])
    want = collections.Counter()
    for lead, n in per_lead.items():
        want[(3, lead if lead in kept else "<*>")] += n
    assert got == dict(want)


def test_groups_do_not_depend_on_other_lines(spark):
    """A token list stays in its group however many lines are added, and a hot block is shared out."""
    few = [(f"user u{i} did thing t{i % 13}",) for i in range(300)]
    more = few + [(f"user v{i} did thing t{i % 7}",) for i in range(5000)] + [("other line here",)] * 50
    groups = []
    for rows in (few, more):
        df = spark.createDataFrame(rows, "raw string")
        blocked = mining.assign_blocks(mining.token_lists(df, MiningConfig()), MiningConfig())
        groups.append({r["signature"]: (r["token_count"], r["lead"], r["salt"]) for r in blocked.collect()})
    assert all(groups[1][signature] == group for signature, group in groups[0].items())
    assert max(collections.Counter(groups[1].values()).values()) < 5300 / 32 * 2
    counts = {r["template"]: r["count"] for r in mining.mine_and_tag(df)[1].collect()}
    assert counts == {"user <*> did thing <*>": 5300, "other line here": 50}


def test_similar_templates_merge_through_shared_tokens(spark):
    """Close pairs merge, the threshold holds, and blocks stay apart; made-up templates."""
    from logsift.operators.merging import merge_templates

    rows = [(5, "job", "job one ran very fast", 50), (5, "job", "job one ran <*> slow", 3), (5, "job", "job two ran quite fast", 9),
            (5, "job", "job x <*> <*> <*>", 2), (5, "task", "job one ran very fast", 1), (2, "a", "a b", 1), (2, "a", "a c", 1),
            (1, "<*>", "<*>", 4)]
    table = spark.createDataFrame([(*row, False) for row in rows],
                                  "token_count int, lead string, template string, lines long, saved boolean")
    got = {(r["lead"], r["template"]): r["merged"] for r in merge_templates(table).collect()}
    assert got == {
        ("job", "job one ran very fast"): "job <*> ran <*> <*>", ("job", "job one ran <*> slow"): "job <*> ran <*> <*>",
        ("job", "job two ran quite fast"): "job <*> ran <*> <*>", ("job", "job x <*> <*> <*>"): "job x <*> <*> <*>",
        ("task", "job one ran very fast"): "job one ran very fast", ("a", "a b"): "a <*>", ("a", "a c"): "a <*>",
        ("<*>", "<*>"): "<*>"}


def test_batches_do_not_change_the_clusters():
    """Lists that come in batches of any size give the clusters of one batch, also for token sets."""
    from logsift.functions.drain import Clusterer

    draw = random.Random(5)
    lists = [[draw.choice("abcdef<") + str(draw.randrange(3)) for _ in range(6)] for _ in range(300)]
    lists = [["<*>" if t[0] == "<" else t for t in tokens] for tokens in lists]
    for kind in ("positional", "jaccard"):
        assigned, templates = cluster_token_lists(lists, similarity=kind)
        clusterer = Clusterer(6, similarity=kind)
        again = [clusterer.add(ids) for at in range(0, 300, 7) for ids in clusterer.encode(lists[at:at + 7])]
        assert again == assigned and [clusterer.template(i) for i in range(clusterer.n)] == templates


def test_jaccard_clusters_match_plain_sets():
    draw = random.Random(6)
    lists = [[draw.choice("abcdefgh") for _ in range(5)] for _ in range(200)]
    clusters, expected = [], []
    for tokens in lists:
        def like(template):
            a, b = set(template) - {"<*>"}, set(tokens)
            return len(a & b) / len(a | b)

        best = max(range(len(clusters)), key=lambda i: (like(clusters[i]), clusters[i].count("<*>"), -i), default=None)
        if best is None or like(clusters[best]) < 0.4:
            best = len(clusters)
            clusters.append(tokens)
        clusters[best] = [a if a == b else "<*>" for a, b in zip(clusters[best], tokens)]
        expected.append(best)
    assigned, templates = cluster_token_lists(lists, similarity="jaccard")
    assert assigned == expected and templates == [" ".join(c) for c in clusters]


def test_restarted_stream_tags_like_one_run(spark, tmp_path):
    """A stream that stops after every part goes on with its saved miners."""
    from logsift.streaming.tagging import start_tagging

    rows = [(f"{i // 40:03}", i % 40, line) for i, line in enumerate(_lines() * 2)]
    schema = "object_key string, line_no long, raw string"
    config = MiningConfig(max_clusters=6)
    for part in range(3):
        size = 40 * 7
        spark.createDataFrame(rows[part * size:(part + 1) * size], schema).coalesce(1).write.parquet(f"{tmp_path}/in/part={part}")
        lines = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        start_tagging(lines, f"{tmp_path}/out", f"{tmp_path}/checkpoint", config, 3, available_now=True).awaitTermination()
    got = spark.read.schema("object_key string, line_no long, raw string, template string").json(f"{tmp_path}/out").collect()
    whole = mining.tag_lines_online(spark.createDataFrame(rows, schema), config, 3).drop("shard").collect()
    assert len(got) == len(rows)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, whole), key=str)
