"""Lines that used to be lost, misread or too long; all made up for the tests."""

from __future__ import annotations

import random
import re
from datetime import datetime

from pyspark.sql import functions as F

from logsift.config import DEFAULT_MASK_RULES
from logsift.functions.fields import decode_base64_line, parse_iso_ts
from logsift.functions.masking import mask_column, mask_with_spans_py
from logsift.sources.landed import read_logs
from logsift.streaming import landing

RULES = ["(?:[0-9a-f]{2,}:){3,}[0-9a-f]{2,}", r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}", "(?:[0-9a-f]{6,} ?){3,}",
         "(?:[0-9A-F]{4} ?){4,}"]


def test_masks_match_their_plain_patterns(spark):
    draw = random.Random(5)
    parts = ["ab", "0F3A", "12AB", "abcdef", "0a1b2c3", "abcdefabcdef", " ", " ", ":", "x", "-", "1.2.3.4", "  ", "ff:", "a"]
    lines = ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 14))) for _ in range(20_000)]
    for rule, plain in zip(DEFAULT_MASK_RULES, RULES):
        wanted = [re.sub(f"(?<![A-Za-z0-9])(?:{plain})(?![A-Za-z0-9])", "#", line) for line in lines]
        assert [re.sub(rule.py_pattern, "#", line) for line in lines] == wanted
        df = spark.createDataFrame(list(enumerate(lines)), "i int, raw string").orderBy("i")
        found = df.select(F.regexp_replace("raw", rule.pattern, "#").alias("m")).collect()
        assert [r["m"] for r in found] == wanted


def test_long_dumps_are_masked(spark):
    lines = ["0F3A " * 20_000, "abcdef " * 15_000, "ab:" * 30_000 + "ab", 'executed cmd "' + "a1" * 100 + 'g" ' + "ab" * 50_000 + "g"]
    df = spark.createDataFrame([(line,) for line in lines], "raw string")
    masked = [r["m"] for r in df.select(mask_column(F.col("raw")).alias("m")).collect()]
    assert masked[:3] == ["<:SEQ:>", "<:SEQ:>", "<:ID:>"]
    assert [mask_with_spans_py(line)[0] for line in lines] == masked


def test_values_followed_by_a_line_feed_are_refused(spark):
    df = spark.createDataFrame([("2025-06-03T09:00:01Z", "YWJj"), ("2025-06-03T09:00:01Z\n", "YWJj\n")], "t string, b string")
    rows = df.select(parse_iso_ts(F.col("t")).isNull(), decode_base64_line(F.col("b"))).collect()
    assert [tuple(r) for r in rows] == [(False, "abc"), (True, None)]


def test_landed_lines_read_back_unchanged(spark, tmp_path):
    root = str(tmp_path / "errors" / "landed")
    stamp = datetime(2025, 6, 3, 12)
    batch = spark.createDataFrame([("a\rb", stamp), ("c\r", stamp), ("no date", None)], "raw string, arrival_ts timestamp")
    landing.land_records(batch, root)
    assert sorted(r["raw"] for r in landing.read_landed(spark, root).collect()) == ["a\rb", "c\r", "no date"]
    assert sorted(r["raw"] for r in read_logs(spark, root).collect()) == ["a\rb", "c\r", "no date"]
    spark.createDataFrame([("failed",)], "value string").write.text(f"{root}/errors/x")
    assert read_logs(spark, root).count() == 3 and read_logs(spark, root, include_errors=True).count() == 4
