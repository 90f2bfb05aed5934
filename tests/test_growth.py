"""Steps that are cheap on a few lines must stay so on many."""

from __future__ import annotations

import collections
import dataclasses
import glob
import os

from pyspark.sql import functions as F

from logsift.config import DEFAULT_MASK_RULES, MiningConfig
from logsift.functions.drain import Clusterer
from logsift.functions.masking import line_signature, mask_column, signature_of
from logsift.functions.online import OnlineMiner
from logsift.operators import mining, signatures
from logsift.streaming import catalog, counts, daily_stats

# Made up for the test.
LINE = '{"ts": "2025-06-02T00:00:01Z", "service": "orders", "lvl": "INFO", "event": "made_up_%d"}'


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_signatures_from_arrow_batches_are_those_of_the_whole_chain(spark):
    # Made up for the test: signs, joints, addresses, white space of all kinds, and lines that need every rule.
    lines = ["a--5 -5 5-5", "_5_x_-5", "1.2.3.4.5.6.7.8 1.2.3.4a", " \u3000x\t\ty\u00a0", "", "\x1fa_5", "a0x1f _0xFF_ 0x1g", "\u0663 5\u00e9",
             "12:34:56:78 7", "abcdef abcdef abcdef 5", "1234567890123456", 'executed cmd "a_5" 6', "x" * 20_000 + " 5", None]
    logs = spark.createDataFrame([(line,) for line in lines], "raw string")
    found = logs.select(line_signature(F.col("raw")).alias("s"), signature_of(mask_column(F.col("raw"))).alias("whole"))
    assert all(r["s"] == r["whole"] for r in found.collect())
    assert "ArrowEvalPython" in _plan(signatures.with_signature(logs))


def _files_per_bucket(spark, folder, start) -> list[int]:
    """Runs a stream of made-up lines, and counts the files of each bucket that it wrote."""
    source, table = str(folder / "source"), str(folder / "table")
    text = F.concat(F.lit('{"ts": "2025-06-'), F.lpad((F.col("id") % 28 + 1).cast("string"), 2, "0"),
                    F.lit('T00:00:01Z", "event": "made'), F.repeat(F.lit(" up"), (F.col("id") % 40).cast("int")),
                    F.lit(" w"), F.col("id"), F.lit('"}'))
    spark.range(600).select(text.alias("raw"), F.timestamp_seconds("id").alias("arrival_ts")).write.parquet(source)
    stream = spark.readStream.schema("raw string, arrival_ts timestamp").parquet(source)
    start(stream, table, str(folder / "checkpoint"), available_now=True).awaitTermination()
    files = glob.glob(f"{table}/v=*/table/bucket=*/*.parquet")
    return list(collections.Counter(map(os.path.dirname, files)).values())


def test_a_stream_writes_each_bucket_of_its_table_once(spark, tmp_path):
    for name, start in (("counts", counts.start_incremental_counts), ("days", daily_stats.start_daily_stats),
                        ("catalog", catalog.start_catalog_updates)):
        (tmp_path / name).mkdir()
        files = _files_per_bucket(spark, tmp_path / name, start)
        assert len(files) > 10 and set(files) == {1}, name


def test_running_counts_hold_no_state_between_batches(spark, tmp_path):
    _files_per_bucket(spark, tmp_path, counts.start_incremental_counts)
    assert not (tmp_path / "checkpoint" / "state").exists()
    assert counts.read_counts(spark, str(tmp_path / "table")).agg(F.sum("count")).first()[0] == 600


def test_lists_of_a_settled_template_are_compared_together(monkeypatch):
    single = []
    add = Clusterer.add
    monkeypatch.setattr(Clusterer, "add", lambda self, x: single.append(1) or add(self, x))
    for similarity in ("positional", "jaccard"):
        clusterer = Clusterer(4, similarity=similarity)
        lists = [["job", f"w{i}", "is", "done"] for i in range(2000)] + [["quite", "another", "made-up", "line"]]
        assert clusterer.add_all(clusterer.encode(lists)) == [0] * 2000 + [1]
        assert [clusterer.template(i) for i in range(2)] == ["job <*> is done", "quite another made-up line"]
    assert len(single) < 100


def test_an_online_miner_writes_out_a_template_only_when_it_changes(monkeypatch):
    written = []
    template = Clusterer.template
    monkeypatch.setattr(Clusterer, "template", lambda self, c: written.append(c) or template(self, c))
    miner = OnlineMiner(MiningConfig())
    assert miner.tag(["made up line a"] + [f"made up line {i}" for i in "bcdefgh"]) == ["made up line a"] + ["made up line <*>"] * 7
    assert OnlineMiner.load(miner.save()).tag(["made up line z", None, ""]) == ["made up line <*>", None, ""]
    assert len(written) == 2


def test_mining_stores_the_text_of_a_list_once(spark, monkeypatch):
    stored = []
    stage = mining.stage_table
    monkeypatch.setattr(mining, "stage_table", lambda df, *args: stored.append(df.columns) or stage(df, *args))
    lines = spark.createDataFrame([("made up line",), ("",), (None,)], "raw string")
    assert {r["template"] for r in mining.mine_signatures(lines).collect()} == {"made up line", "", None}
    assert stored[0] == ["signature", "count"]


def test_one_look_tells_which_lines_hold_long_hex_values(spark):
    # Made-up lines, with and without values of the rules that change few lines.
    pieces = ["ab:cd:ef:01", "12:34:56", "abcdef 012345 abcdef", "abcdef012345abcdef", "abcdef 012345", "0123 4567 89AB CDEF",
              "0123456789ABCDEF", "0123 4567", "10.0.0.1", "abcdef", "x", "-7", "é", "ab:cd:ef:01:", "abcdef012345 abcdef"]
    joints = ["", " ", "_", ":", "\n", "z", "<"]
    lines = spark.createDataFrame([(f"{j}{a}{i}{b}{j}",) for a in pieces for b in pieces for i in joints for j in joints], "raw string")
    every = tuple(dataclasses.replace(rule, clue=None) for rule in DEFAULT_MASK_RULES)
    got = lines.select(mask_column(F.col("raw")).alias("got"), mask_column(F.col("raw"), every).alias("want"))
    assert got.where("NOT got <=> want").count() == 0
    rare = [rule for rule in DEFAULT_MASK_RULES if rule.clue]
    usual = spark.createDataFrame([(LINE % 1,)], "raw string").where(F.col("raw").rlike(rare[0].clue))
    assert len(rare) == 3 and usual.isEmpty()
