"""Language-model enrichment as a distributed job over a table of prompts.

A prompt table has one row per batch of templates: ``call_id``, ``kind``
(analysis, triage, patterns or actions), ``templates`` and ``prompt``.
``call_model`` sends every prompt through an injected client inside
``mapInPandas`` (one client per task; the number of partitions bounds how many
calls run at once) and returns a table shaped like the recorded model calls:
``call_id, run_ts, kind, templates, attempt_errors, body``.  The reply parsers
in ``operators.replies`` then work on live and recorded calls alike.

Retry policy: up to ``max_attempts`` attempts; only errors whose text
contains ``ThrottlingException`` are retried, after ``base_delay * 2**n``
seconds.  Any other error ends the call; it shows as status ``error`` and
leaves the other batches untouched.

A client is any callable ``client(prompt, max_tokens) -> response body`` (a JSON
envelope whose ``content[0].text`` holds the model's reply), created on the
executors by a picklable ``client_factory``.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.operators.replies import (FINDING_LEVELS, MAX_ATTEMPTS, REPLY_ARRAY_KEY, REPLY_FIELDS, THROTTLE_MARK,
                                       TRIAGE_LABELS)
from logsift.operators.summaries import dense_index
from logsift.session import ensure_checkpoint_dir, path_exists, ship_package

CALLS_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()), T.StructField("run_ts", T.TimestampType()),
    T.StructField("kind", T.StringType()), T.StructField("templates", T.ArrayType(T.StringType())),
    T.StructField("attempt_errors", T.ArrayType(T.StringType())), T.StructField("body", T.StringType())])

MAX_REPLY_TOKENS = 50_000


def _header(purpose: str, kind: str, notes: str = "") -> str:
    """What the reader of the reply needs, then the reply's form as the parser reads it."""
    key, fields = REPLY_ARRAY_KEY[kind], ", ".join(REPLY_FIELDS[kind])
    form = f'a JSON object {{"{key}": [...]}}' if key else "a JSON array"
    return f"{purpose}\nReply with {form} and no other text. Keys of each element: {fields}.{notes}\n\n"


# One purpose per prompt kind; the items follow, one JSON object a line.
PROMPT_HEADERS = {
    "analysis": _header("An engineer on call has the log templates below, with the number of lines behind each. "
                        "Which of them need attention, and why?", "analysis",
                        f" Levels: {', '.join(FINDING_LEVELS)}. Quote each template unchanged."),
    "patterns": _header("A team wants an overview of what its systems log. Group the templates below.", "patterns"),
    "actions": _header("A team plans its work for the coming weeks from the findings below. What should it do?",
                       "actions", " Quote each template unchanged."),
    "triage": _header("Each line below is one log template's traffic on one day. Sort them for a daily review.", "triage",
                      f" Classifications: {', '.join(TRIAGE_LABELS)}. Quote each template unchanged."),
}


def batch_items(items: DataFrame, order_col: str, batch_size: int = 5) -> DataFrame:
    """Add batch_id and position (1-based) to rows, ``batch_size`` rows per batch."""
    indexed = dense_index(items, order_col)
    return (indexed.withColumn("batch_id", F.floor(F.col("idx") / batch_size).cast("long"))
            .withColumn("position", (F.col("idx") % batch_size + 1).cast("int")).drop("idx"))


def build_prompts(batched: DataFrame, kind: str, line_col: str, template_col: str = "template") -> DataFrame:
    """One prompt per batch: the kind's instructions, then one input line per item in position order."""
    grouped = (batched.groupBy("batch_id")
               .agg(F.sort_array(F.collect_list(F.struct("position", F.col(line_col).alias("line"),
                                                         F.col(template_col).alias("t")))).alias("items")))
    return grouped.select(F.col("batch_id").alias("call_id"), F.lit(kind).alias("kind"),
                          F.transform("items", lambda x: x["t"]).alias("templates"),
                          F.concat(F.lit(PROMPT_HEADERS[kind]),
                                   F.array_join(F.transform("items", lambda x: x["line"]), "\n")).alias("prompt"))


def invoke_with_backoff(client: Callable[[str, int], str], prompt: str, max_attempts: int = MAX_ATTEMPTS,
                        base_delay: float = 2.0, sleep: Callable[[float], None] = time.sleep,
                        max_tokens: int = MAX_REPLY_TOKENS):
    """(attempt_errors, body) of one call; body is None when no attempt answered."""
    errors: list[str] = []
    for attempt in range(max_attempts):
        try:
            return errors, client(prompt, max_tokens)
        except Exception as exc:  # the client's own failure types are unknown here
            text = f"{type(exc).__name__}: {exc}"
            errors.append(text)
            if THROTTLE_MARK not in text:
                return errors, None
            if attempt + 1 < max_attempts:
                sleep(base_delay * (2 ** attempt))
    return errors, None


def paced(client: Callable[[str, int], str], seconds: float, first: float = 0.0,
          clock: Callable[[], float] = time.monotonic, sleep: Callable[[float], None] = time.sleep):
    """A client that waits ``first`` seconds, and then begins no two calls within ``seconds`` of each other."""
    due = clock() + first

    def call(prompt: str, max_tokens: int) -> str:
        nonlocal due
        wait = due - clock()
        if wait > 0:
            sleep(wait)
        due = max(due, clock()) + seconds
        return client(prompt, max_tokens)

    return call


def call_model(prompts: DataFrame, client_factory: Callable[[], Callable[[str, int], str]], concurrency: int = 8,
               base_delay: float = 2.0, sleep: Callable[[float], None] = time.sleep,
               run_ts: datetime | None = None, max_tokens: int = MAX_REPLY_TOKENS,
               calls_per_second: float | None = None) -> DataFrame:
    """Call the model once per prompt row; returns a model-calls table.

    ``calls_per_second`` bounds the calls of all tasks together, retries included.
    At most ``concurrency`` tasks run at a time, so each keeps to its share and they
    begin one after the other; no task has to know of the others.
    """
    ship_package(prompts.sparkSession)
    # Callers checkpoint the replies before parsing them.
    ensure_checkpoint_dir(prompts.sparkSession)
    stamp = (run_ts or datetime.now(timezone.utc)).astimezone(timezone.utc)

    def run(batches):
        client = client_factory()
        if calls_per_second:
            turn = TaskContext.get().partitionId() / calls_per_second
            client = paced(client, concurrency / calls_per_second, turn)
        for pdf in batches:
            rows = []
            for cid, kind, templates, prompt in zip(pdf["call_id"], pdf["kind"], pdf["templates"], pdf["prompt"]):
                errors, body = invoke_with_backoff(client, prompt, base_delay=base_delay, sleep=sleep,
                                                   max_tokens=max_tokens)
                rows.append({"call_id": int(cid), "run_ts": stamp, "kind": kind,
                             "templates": list(templates) if templates is not None else [],
                             "attempt_errors": errors, "body": body})
            yield pd.DataFrame(rows, columns=CALLS_SCHEMA.fieldNames())

    return (prompts.select("call_id", "kind", "templates", "prompt")
            .repartition(concurrency, "call_id")
            .mapInPandas(run, CALLS_SCHEMA))


def call_model_once(prompts: DataFrame, client_factory: Callable[[], Callable[[str, int], str]], reply_store: str,
                    concurrency: int = 8, **call_args) -> DataFrame:
    """Like ``call_model``, but answered prompts are kept in ``reply_store`` and not sent again.

    Each reply is appended to the store (Parquet) with the SHA-256 of its
    prompt before anything parses it; a rerun, or a retried task, sends only
    prompts without a stored reply that has a body.  Calls are still
    at-least-once: a task lost after calling but before its write calls again.
    """
    spark = prompts.sparkSession
    keyed = prompts.withColumn("prompt_hash", F.sha2(F.col("prompt"), 256))
    if path_exists(spark, reply_store):
        stored = spark.read.parquet(reply_store)
        answered = stored.where(F.col("body").isNotNull()).select("prompt_hash").distinct()
        todo = keyed.join(answered, "prompt_hash", "left_anti")
    else:
        todo = keyed
    hashes = todo.select("call_id", "prompt_hash")
    fresh = call_model(todo, client_factory, concurrency, **call_args).join(hashes, "call_id")
    fresh.write.mode("append").parquet(reply_store)
    stored = spark.read.parquet(reply_store)
    latest = (stored.groupBy("prompt_hash")
              .agg(F.max_by(F.struct(*CALLS_SCHEMA.fieldNames()), F.col("body").isNotNull()).alias("r")))
    return (keyed.select("call_id", "prompt_hash").join(latest, "prompt_hash")
            .select("call_id", "r.run_ts", "r.kind", "r.templates", "r.attempt_errors", "r.body"))
