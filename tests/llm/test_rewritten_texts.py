"""Operators that rewrite texts line by line, against plain Python over small invented texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logsift.llm import fill_in_middle, repeated_lines
from logsift.llm.line_runs import LineRuns
from tests.llm.conftest import DOCUMENTS, document

ODD = [None, "", "\n", "\n\n a", "no end", "end\n", "<P> marked", "a<M>", "<", "\r\n\x0b", "ä" * 3000, "日本語🙂\nß\n🙂",
       "x\n" * 5000 + "é"]


def folder_of(folder, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return folder(documents=([document(i, t) for i, t in zip(ids, texts)], DOCUMENTS))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_middles_are_cut_as_drawn_and_texts_come_back(spark, folder):
    draw = random.Random(0)
    texts = [*ODD, *["".join(draw.choice("ab\nß日🙂<>PS ") for _ in range(draw.randrange(60))) for _ in range(300)]]
    expected = {}
    for i, text in enumerate(texts):
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        name = hashlib.sha256(f"7:{i}".encode()).hexdigest()
        h = [int(name[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        if not text or re.search("<[PSM]>", text):
            expected[i] = (len(lines), "plain", None, None, digest(text), digest(text))
            continue
        form = "spm" if h[3] % 100 < 50 else "psm"
        out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        expected[i] = (len(lines), form, len(prefix), len(middle), digest(out), digest(text))
    found = fill_in_middle.middle_filling(spark, folder_of(folder, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected
    assert {form for _, form, *_ in expected.values()} == {"plain", "psm", "spm"}


def test_middles_between_characters(spark):
    texts = [t for t in ODD if t] * 3
    rows = spark.createDataFrame([document(i, t) for i, t in enumerate(texts)], DOCUMENTS)
    found = fill_in_middle.fill_in_middle(spark, rows, rate=70, suffix_first=0, unit="character").withColumn(
        "back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert all(r["back"] == r["text"] and r["n"] == len(r["text"]) for r in found)
    for r in found:
        if r["form"] == "psm":
            end = r["prefix_chars"] + r["middle_chars"]
            assert r["output"] == f"<P>{r['text'][:r['prefix_chars']]}<S>{r['text'][end:]}<M>{r['text'][r['prefix_chars']:end]}"
    assert {r["form"] for r in found} == {"plain", "psm"}


def test_middles_of_an_empty_table_and_other_columns(spark):
    rows = spark.createDataFrame([document(None, "a\nb")], DOCUMENTS).withColumn("r", F.lit(1)).withColumn("a.b", F.lit(1))
    assert fill_in_middle.fill_in_middle(spark, rows).count() == 1
    assert fill_in_middle.fill_in_middle(spark, rows.limit(0)).collect() == []


def direct(rows):
    """What each row keeps, by the rule itself; rows without an id stand before all others."""
    def key(line):
        key = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\t\n\x0b\x0c\r"))
        return key if len(key) >= 20 else None

    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(-1 if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if key(x) is None or len(held[key(x)]) < 3 or max(held[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(left), digest("\n".join(left))))
    return sorted(out, key=str)


def test_repeated_lines_go_from_all_but_the_last_document(spark, folder):
    draw = random.Random(1)
    pool = [f"{'LINE' if k % 3 else 'Line'} number {k} of the Ärger {'x' * (k % 9)}" for k in range(60)]
    texts = ["\n".join(draw.choice(["", " ", "\t"]) + draw.choice([str.lower, str.upper, str])(draw.choice(pool)) + "\r" * (k % 2)
                       for k in range(draw.randrange(12))) for _ in range(80)]
    texts += [f"a notice that every document holds\n{k}" for k in range(200)] + ODD + ["日本語" * 7] * 4 + ["日本語" * 6] * 4
    ids = list(range(len(texts)))
    ids[5:8] = [4, 4, None]
    ids[20] = None
    found = repeated_lines.without_repeated_lines(spark, folder_of(folder, texts, ids)).collect()
    assert sorted(map(tuple, found), key=str) == direct(list(zip(ids, texts)))


def test_repeated_lines_of_an_empty_table_and_other_columns(spark):
    rows = spark.createDataFrame([document(i, "the same line in all documents") for i in range(4)], DOCUMENTS)
    rows = rows.withColumn("at", F.lit(1)).withColumn("lines", F.lit(1)).withColumn("a.b", F.lit(1))
    assert [r["n_dropped"] for r in repeated_lines.drop_repeated_lines(spark, rows).orderBy("doc_id").collect()] == [1, 1, 1, 0]
    assert repeated_lines.drop_repeated_lines(spark, rows.limit(0)).collect() == []


def test_runs_are_merged_by_levels_and_a_batch_counts_once(spark):
    runs = LineRuns(spark, "lines_of_test", least=3)
    held = defaultdict(set)
    draw = random.Random(2)
    try:
        for batch, levels in enumerate([[(0, 0)], [(0, 1)], [(0, 1), (2, 2)], [(0, 3)], [(0, 3), (4, 4)]]):
            rows = [(bytes([draw.randrange(40)]), 100 * batch + draw.randrange(9)) for _ in range(60)]
            for line, document_id in rows:
                held[line].add(document_id)
            lines = spark.createDataFrame(rows, "line binary, doc_id long")
            runs.add(lines, batch)
            runs.add(lines, batch)
            assert runs._runs() == levels
            assert LineRuns(spark, "lines_of_test", least=3)._runs() == levels
        found = {bytes(r["line"]): r["last"] for r in runs.repeated().collect()}
        assert found == {line: max(ids) for line, ids in held.items() if len(ids) >= 3}
    finally:
        runs.drop()
    assert runs._runs() == []
