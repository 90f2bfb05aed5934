"""Streaming sinks: exactly-once across restarts and replayed batches."""

from __future__ import annotations

import collections
import json
import os
import sys
from datetime import datetime, timedelta

from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.streaming import counts, landing

# Ship the scripted client to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOG_SCHEMA = T.StructType([T.StructField("raw", T.StringType()), T.StructField("arrival_ts", T.TimestampType())])


def echo_client():
    """A scripted model that returns each template as a finding; made up for the test."""
    def answer(prompt, max_tokens):
        items = [json.loads(line) for line in prompt.splitlines() if line.startswith('{"template"')]
        return json.dumps({"content": [{"type": "text", "text": json.dumps(items)}]})

    return answer


def _log_rows(day_offset: int, n: int):
    base = datetime(2025, 6, 1, 23, 58) + timedelta(days=day_offset)
    rows = [(f"session {i} timed out after {i % 7}", base + timedelta(minutes=i)) for i in range(n)]
    # Odd rows, made up for the test: a blank line, white space, and an exact repeat.
    rows += [("", base), ("  \t", base), rows[0]]
    return rows


def _drop_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run(spark, source, start):
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    q = start(stream)
    q.awaitTermination()


def test_land_stream_exactly_once(spark, tmp_path):
    source, landed, ckpt = str(tmp_path / "src"), str(tmp_path / "landed"), str(tmp_path / "ckpt")
    parts = [_log_rows(0, 5), _log_rows(1, 4), _log_rows(2, 3)]
    expected = collections.Counter()

    def start(stream):
        return landing.land_stream(stream, landed, ckpt, available_now=True)

    for i, part in enumerate(parts):
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.parquet(f"{source}/part={i}")
        for raw, ts in part:
            expected[(f"{ts:%Y}", f"{ts:%m}", f"{ts:%d}", raw)] += 1
        _run(spark, source, start)
    # A crash after writing but before committing makes the last batch run again.
    _drop_last_commit(ckpt)
    _run(spark, source, start)
    got = collections.Counter(tuple(r) for r in landing.read_landed(spark, landed).collect())
    assert got == expected
    gz = [f for _, _, files in os.walk(landed) for f in files if f.endswith(".gz")]
    assert gz, "landed files are gzip text"


def test_incremental_counts_exactly_once(spark, tmp_path):
    source, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    parts = [_log_rows(0, 6), _log_rows(3, 6)]

    def start(stream):
        return counts.start_incremental_counts(stream, table, ckpt, available_now=True)

    every = []
    for i, part in enumerate(parts):
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.parquet(f"{source}/part={i}")
        every += part
        _run(spark, source, start)
    _drop_last_commit(ckpt)
    _run(spark, source, start)
    got = {r["template"]: (r["count"], r["last_arrival"]) for r in counts.read_counts(spark, table).collect()}
    df = spark.createDataFrame(every, LOG_SCHEMA)
    want = {r["template"]: (r["count"], r["last_arrival"])
            for r in counts.running_signature_counts(df).collect()}
    assert got == want
    assert sum(c for c, _ in got.values()) == len(every)


ERROR_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("error_type", T.StringType()),
    T.StructField("object_key", T.StringType()), T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("attempt_end_ts", T.TimestampType()), T.StructField("attempts", T.IntegerType()),
    T.StructField("error_code", T.StringType()), T.StructField("error_message", T.StringType()),
    T.StructField("raw_data", T.StringType())])


def test_route_failed_records(spark, tmp_path):
    source, root, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    t = datetime(2025, 6, 3, 12)
    rows = [(1, "processing-failed", "k1", t, None, None, None, "denied", None),
            (2, "delivery-failed", "k2", t + timedelta(days=1), t, 2, "E1", "timeout", "aGVsbG8K"),
            (2, "delivery-failed", "k2", t + timedelta(days=1), t, 2, "E1", "timeout", "aGVsbG8K")]
    spark.createDataFrame(rows, ERROR_SCHEMA).write.parquet(f"{source}/part=0")
    stream = spark.readStream.schema(ERROR_SCHEMA).parquet(source)
    landing.route_stream(stream.select(*ERROR_SCHEMA.fieldNames()), f"{root}/errors", ckpt,
                         available_now=True).awaitTermination()
    back = landing.read_routed(spark, f"{root}/errors", ERROR_SCHEMA)
    got = collections.Counter((r["folder_type"], r["year"], r["month"], r["day"], r["record_id"], r["attempts"],
                               r["error_code"], r["raw_data"]) for r in back.collect())
    assert got == collections.Counter({("processing-failed", "2025", "06", "03", 1, None, None, None): 1,
                                       ("delivery-failed", "2025", "06", "04", 2, 2, "E1", "aGVsbG8K"): 2})
    assert not os.path.exists(os.path.join(root, "2025")), "nothing lands outside errors/"


def test_rewriting_a_date_replaces_only_that_date(spark, tmp_path):
    from logsift.plans import jobs

    schema = "call_id long, run_ts timestamp, position int, template string, classification string"
    d1, d2 = datetime(2025, 6, 1, 9), datetime(2025, 6, 2, 9)
    first = spark.createDataFrame([(1, d1, 1, "a", "NOISE"), (2, d2, 1, "b", "IMPORTANT")], schema)
    jobs.write_classifications(first, str(tmp_path))
    jobs.write_classifications(first, str(tmp_path))
    again = spark.createDataFrame([(3, d2, 1, "c", "SUSPICIOUS")], schema)
    jobs.write_classifications(again, str(tmp_path))
    back = spark.read.schema(jobs.CLASSIFICATION_SCHEMA).json(f"{tmp_path}/interesting")
    got = sorted((r["date"], r["call_id"]) for r in back.collect())
    assert got == [("2025-06-01", 1), ("2025-06-02", 3)]


def test_quarantine_keeps_clean_rows_unchanged(spark, tmp_path):
    from logsift.plans import jobs

    # Lines made up for the test: valid JSON, truncated JSON, trailing junk, plain text, blank.
    rows = [(1, '{"a": 1}'), (2, '{"a": 1'), (3, '{"a": 1} x'), (4, "plain text"), (5, "  "), (6, '{"a": [1]}]')]
    df = spark.createDataFrame(rows, "record_id long, raw string")
    jobs.run_quarantine(df, str(tmp_path / "clean"), str(tmp_path / "bad"))
    clean = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "clean")).collect())
    bad = sorted(r["record_id"] for r in spark.read.parquet(str(tmp_path / "bad")).collect())
    assert clean == [(1, '{"a": 1}'), (4, "plain text"), (5, "  ")]
    assert bad == [2, 3, 6]


def test_landed_store_reads_back_line_for_line(spark, tmp_path):
    from logsift.sources.landed import read_logs

    source, landed, ckpt = str(tmp_path / "src"), str(tmp_path / "landed"), str(tmp_path / "ckpt")
    rows = _log_rows(0, 7)
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{source}/part=0")
    _run(spark, source, lambda s: landing.land_stream(s, landed, ckpt, available_now=True))
    got = collections.Counter(r["raw"] for r in read_logs(spark, landed).collect())
    assert got == collections.Counter(raw for raw, _ in rows)


def test_catalog_updates_generalise_and_map_ids(spark, tmp_path):
    import hashlib

    from logsift.streaming import catalog

    root, source, ckpt = str(tmp_path / "catalog"), str(tmp_path / "src"), str(tmp_path / "ckpt")
    t = datetime(2025, 6, 1)
    first = [("open file alpha ok", t)] * 3 + [("", t), ("job done", t)]
    second = [("open file beta ok", t), ("open file gamma ok", t), ("job done", t)]
    for i, part in enumerate([first, second]):
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.parquet(f"{source}/part={i}")
        _run(spark, source, lambda s: catalog.start_catalog_updates(s, root, ckpt, available_now=True))
    _drop_last_commit(ckpt)
    _run(spark, source, lambda s: catalog.start_catalog_updates(s, root, ckpt, available_now=True))
    got = {r["template"]: r["count"] for r in catalog.read_catalog(spark, root).collect()}
    assert got == {"open file <*> ok": 5, "job done": 2, "": 1}
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    maps = {(r["old_id"], r["new_id"], r["changed"]) for r in catalog.read_id_maps(spark, root).collect()}
    assert (md5("open file alpha ok"), md5("open file <*> ok"), True) in maps
    assert (md5("job done"), md5("job done"), False) in maps


def test_command_line_jobs_run_end_to_end(spark, tmp_path):
    """Land lines, mine them from the landed files, then analyse the written summary."""
    from logsift.plans import cli

    source, landed, ckpt, out = (str(tmp_path / n) for n in ("src", "landed", "ckpt", "out"))
    rows = _log_rows(0, 8) + [("worker 7 executed cmd \"retry 1\" trace deadbeef cafebabe 00c0ffee", datetime(2025, 6, 2))]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{source}/part=0")
    _run(spark, source, lambda s: landing.land_stream(s, landed, ckpt, available_now=True))
    assert cli.main(["mine"]) == 1, "missing arguments end with status 1"
    assert cli.main(["mine", landed, out, "--run-ts", "2025-06-20T05:35:37Z"]) == 0
    assert cli.main(["analyze", out, "--run-ts", "2025-06-20T06:00:00Z"]) == 1, "no findings without a model"
    assert cli.main(["analyze", out, "--run-ts", "2025-06-20T06:00:00Z", "--client", f"{__name__}:echo_client"]) == 0
    findings = spark.read.json(f"{out}/2025/06/20/2025-06-20T06-00-00-log-analysis")
    templates = {r["template"] for r in findings.collect()}
    assert "session <:NUM:> timed out after <:NUM:>" in templates
    assert "worker <:NUM:> executed cmd <:CMD:> trace <:SEQ:>" in templates


def test_command_line_online_mining(spark, tmp_path):
    from logsift.plans import cli

    source, landed, ckpt, out = (str(tmp_path / n) for n in ("src", "landed", "ckpt", "out"))
    rows = [("open file alpha ok", datetime(2025, 6, 1, 9)), ("open file beta ok", datetime(2025, 6, 1, 9, 1))]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{source}/part=0")
    _run(spark, source, lambda s: landing.land_stream(s, landed, ckpt, available_now=True))
    assert cli.main(["mine", landed, out, "--online", "--run-ts", "2025-06-20T05:35:37Z"]) == 0
    tagged = spark.read.json(f"{out}/2025/06/20/2025-06-20T05-35-37-logs")
    got = {r["raw"]: r["template"] for r in tagged.collect()}
    assert got == {"open file alpha ok": "open file alpha ok", "open file beta ok": "open file <*> ok"}


def test_earlier_ids_lead_to_the_current_template(spark):
    from logsift.streaming import catalog

    history = spark.createDataFrame([], "earlier_id string, template_id string")
    for steps in ([("a", "b"), ("x", "x")], [("b", "c"), ("x", "x")], [("c", "c"), ("x", "c")]):
        history = catalog.follow_ids(history, spark.createDataFrame(steps, "old_id string, new_id string"))
    assert {tuple(r) for r in history.collect()} == {("a", "c"), ("b", "c"), ("x", "c")}


def test_landing_closes_full_files_and_finishes_a_batch_that_broke_off(spark, tmp_path):
    """The list of a batch counts: files it names are moved, those of a second attempt are not."""
    from logsift.streaming.folder_sink import StreamWriter

    import pyarrow as pa

    root = str(tmp_path / "landed")
    writer = StreamWriter({"path": root, "maxfilebytes": "20"})
    rows = pa.record_batch({"folder": ["a", "b", "a", "a"], "line": ["x" * 12, None, "y" * 12, "ö"]})
    first = writer.write(iter([rows.slice(0, 2), rows.slice(2, 1), rows.slice(3)]))
    assert [folder for _, folder in first.files] == ["a", "b", "a"]
    move, moved = type(writer._open()[0]).move, []

    class Breaks(Exception):
        """Stands for a machine that is lost half-way; made up for the test."""

    class Failing:
        def __init__(self, system):
            self.system = system

        def __getattr__(self, name):
            return getattr(self.system, name)

        def move(self, source, target):
            if len(moved) == 2:
                raise Breaks
            moved.append(target)
            move(self.system, source, target)

    whole = writer._open
    writer._open = lambda: (Failing(whole()[0]), whole()[1])
    try:
        writer.commit([first, None], 5)
    except Breaks:
        pass
    writer._open = whole
    assert spark.read.text(f"{root}/*/batch-*").count() < 4
    second = writer.write(iter([rows]))
    writer.commit([second], 5)
    writer.commit([writer.write(iter([rows]))], 5)
    got = spark.read.option("recursiveFileLookup", "true").text(root).collect()
    assert sorted(r["value"] for r in got) == ["", "x" * 12, "y" * 12, "ö"]
    assert not [f for _, _, files in os.walk(f"{root}/_staged") for f in files]


def test_failed_lines_land_in_one_write(spark, tmp_path):
    rows = _log_rows(0, 5) + [(None, None)]
    table = spark.createDataFrame(rows, LOG_SCHEMA)
    for _ in range(2):
        landing.land_records(table, str(tmp_path), batch=3)
    got = collections.Counter(tuple(r) for r in landing.read_landed(spark, str(tmp_path)).collect())
    assert got == collections.Counter((f"{t:%Y}", f"{t:%m}", f"{t:%d}", raw) if t else ("0000", "00", "00", "") for raw, t in rows)


def test_updates_leave_the_files_of_other_blocks_alone(spark, tmp_path):
    from logsift.streaming import bucket_table, catalog

    def state(root):
        return {(os.path.join(folder, f), os.stat(os.path.join(folder, f)).st_mtime_ns)
                for folder, _, files in os.walk(root) for f in files if "/table/bucket=" in folder}

    t = datetime(2025, 6, 1)
    lines = [(" ".join(["word"] * n), t) for n in range(1, 30)]
    root = str(tmp_path / "catalog")
    catalog.update_batch(spark.createDataFrame(lines, LOG_SCHEMA), 0, root)
    before = state(root)
    catalog.update_batch(spark.createDataFrame([("word other word", t)], LOG_SCHEMA), 1, root)
    after = state(root)
    assert before < after
    new = {path.split("/table/bucket=")[1].split("/")[0] for path, _ in after - before}
    assert len(new) == 1, "one bucket is written"
    got = {r["template"]: (r["count"], len(r["previous_ids"])) for r in catalog.read_catalog(spark, root).collect()}
    expected = {line: (1, 0) for line, _ in lines if line != "word word word"}
    assert got == expected | {"word <*> word": (2, 1)}

    table = str(tmp_path / "counts")
    schema = "template string, count long, last_arrival timestamp"
    counts.upsert_batch(spark.createDataFrame([(str(i), 1, t) for i in range(200)] + [(None, 1, t)], schema), 0, table)
    before = state(table)
    counts.upsert_batch(spark.createDataFrame([("7", 5, t), (None, 2, t)], schema), 1, table)
    assert before < state(table) and len({p.split("/table/")[1].split("/")[0] for p, _ in state(table) - before}) <= 2
    got = {r["template"]: r["count"] for r in counts.read_counts(spark, table).collect()}
    assert got == {str(i): 1 for i in range(200)} | {"7": 5, None: 2}
    assert list(bucket_table.versions(spark, table)) == [1, 0]
