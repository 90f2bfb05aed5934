"""Operators on documents, each against a direct computation over small invented texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logsift.llm import (mixing, near_duplicates, packing, personal_data, repeated_passages, sharding, toxicity)
from logsift.llm.bag_minhash import shingle_bags, signatures
from logsift.llm.words import find_words, hash_words, text_bytes
from tests.llm.conftest import DOCUMENTS, document

ODD = [None, "", " \n", "one", "ä" * 3000, "a " * 40, "a " * 40]


def invented(seed: int, words: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join("w" + "".join(chr(97 + int(d)) for d in f"{draw.randrange(vocabulary):03}") for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame([document(i, t, "abc"[i % 3]) for i, t in enumerate(texts)], DOCUMENTS)


def test_words_are_split_and_hashed_alike_wherever_they_stand():
    texts = ["one two\tone", "", None, "two", "x y one"]
    data, offsets = text_bytes(pa.array(texts))
    starts, ends, first = find_words(data, offsets)
    assert [bytes(data[a:b]).decode() for a, b in zip(starts, ends)] == ["one", "two", "one", "two", "x y", "one"]
    assert first.tolist() == [0, 3, 3, 3, 4, 6]
    h = hash_words(data, starts, ends)
    assert h[0] == h[2] == h[5] and h[1] == h[3] and len(set(h)) == 3


def test_repeated_passages_match_a_direct_search(spark):
    shared, short = invented(1, 60), invented(2, 13)
    texts = [invented(i, 80) for i in range(10, 16)] + [
        f"{invented(3, 20)} {shared} {invented(4, 20)}", f"{shared} {invented(5, 9)}", f"z {short} y", f"{short} {short}",
        invented(10, 80), "the " * 30, "the " * 20, *ODD]
    seen = {}
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    for i, words in enumerate(split):
        for at in range(len(words) - 12):
            seen.setdefault(tuple(words[at:at + 13]), i)
    expected = {}
    for i, words in enumerate(split):
        gone = {at + k for at in range(len(words) - 12) if seen[tuple(words[at:at + 13])] < i for k in range(13)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = repeated_passages.remove_repeated_passages(spark, documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found} == expected


def test_signatures_estimate_weighted_similarity():
    a, b = "x y " * 30 + invented(1, 200), "x y " * 10 + invented(1, 150)
    data, offsets = text_bytes(pa.array([a, b]))
    text, element, count, _ = shingle_bags(data, offsets, 1)
    found = signatures(text, element, count, 2, 4096)
    bags = [Counter(a.split()), Counter(b.split())]
    exact = sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())
    assert np.mean(found[0] == found[1]) == pytest.approx(exact, abs=0.04)


def classes_by_all_pairs(texts):
    def bag(text):
        words = (text or "").split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    bags, classes = [bag(text) for text in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            a, b = bags[i], bags[j]
            if a and b and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                old, new = max(classes[i], classes[j]), min(classes[i], classes[j])
                classes = [new if c == old else c for c in classes]
    return classes


def test_near_duplicates_match_all_pairs(spark):
    base = invented(7, 300).split()
    near = [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in (20, 150, 280)]
    texts = [" ".join(base), *near, "  ".join(base), " ".join(base[:150]), invented(8, 300), *ODD]
    classes = classes_by_all_pairs(texts)
    rows = documents(spark, texts)
    found = near_duplicates.near_duplicate_classes(spark, rows)
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == dict(enumerate(classes))
    kept = near_duplicates.keep_one_of_each(spark, rows.union(rows.where("doc_id = 6")))
    assert kept.columns == rows.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(classes))


def test_large_groups_of_candidates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    words = invented(9, 400).split()
    drifting = [" ".join(words[k:k + 200]) for k in range(0, 200, 15)]  # each is like its neighbours only
    copies = [" ".join(words[:k] + ["new"] + words[k + 1:200]) for k in range(5, 195, 12)]
    apart = [" ".join(words[:60] + invented(20 + k, 8).split() + words[68:140]) for k in range(5)]
    loose = [" ".join(words[:150] + invented(30 + k, 50).split()) for k in range(9)]  # share bands, not alike
    texts = [t for group in (loose, apart, drifting, copies) for t in group]
    found = near_duplicates.near_duplicate_classes(spark, documents(spark, texts))
    classes = classes_by_all_pairs(texts)
    assert 5 < len(set(classes)) < len(texts) - 20
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == dict(enumerate(classes))


def test_comparing_signatures_loses_fewer_pairs_than_the_bands():
    size, alike = near_duplicates.BANDS * near_duplicates.ROWS, near_duplicates.SIMILARITY
    lost = sum(math.comb(size, k) * alike ** k * (1 - alike) ** (size - k) for k in range(size)
               if k / size < alike - near_duplicates.SLACK)
    assert lost < (1 - alike ** near_duplicates.ROWS) ** near_duplicates.BANDS


def test_one_of_each_class_stays_whatever_the_ids(spark):
    texts = [invented(i, 60) for i in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1] + " more"), (7, texts[2]), (7, texts[3]), (8, texts[3]),
            (7, texts[3]), (None, texts[2]), (None, None), (None, " "), (7, ""), (7, "")]
    kept = near_duplicates.keep_one_of_each(spark, spark.createDataFrame([document(i, t) for i, t in rows], DOCUMENTS))
    found = Counter((r["doc_id"], r["text"]) for r in kept.collect())
    second = next(t for t in (texts[1], texts[1] + " more") if (None, t) in found)
    assert found == Counter([(None, texts[0]), (None, second), (7, texts[2]), (7, texts[3]), *rows[8:]])


def test_personal_data_and_redaction(spark):
    # Invented values: the card number is a well-known test number.
    texts = ["mail a.b@x.org, c@y.co.uk_d@z.org!", "at 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111",
             "card 4111 1111 1111 1112 call +49 (30) 123-456-78.", "é x@y.zz", *ODD]
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    values = [[(personal_data.KINDS[s["kind"]], (texts[i] or "")[s["start"]:s["end"]]) for s in found[i]] for i in range(4)]
    assert values == [[("email", "a.b@x.org"), ("email", "c@y.co.uk"), ("email", "_d@z.org")],
                      [("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")],
                      [("phone", "+49 (30) 123-456-78")], [("email", "x@y.zz")]]
    assert not any(found[i] for i in range(4, len(texts)))
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact_documents(documents(spark, texts)).collect()}
    assert clean[1] == "at [IP] not 10.0.0.256; card [CARD]" and clean[3] == "é [EMAIL]"
    assert [clean[i] for i in range(4, len(texts))] == ODD


def test_terms_that_give_a_value_away(spark):
    # Invented person and address.
    texts = [f"{invented(i, 12)} zorbanak writes from zor@ban.org {invented(i + 50, 12)}" for i in range(6)]
    texts += [f"writes from here {invented(i, 30)}" for i in range(200, 280)]
    found = personal_data.find_personal_data(documents(spark, texts)).where("doc_id = 0").first()["spans"]
    terms = {texts[0][s["start"]:s["end"]] for s in found if s["kind"] == 4}
    assert terms == {"zorbanak"}


def test_terms_that_give_a_value_away_stand_anywhere_in_its_documents(spark):
    # Invented person and address.
    texts = [f"Zorbanak came. {invented(i, 40)} mail zor@ban.org {invented(i + 50, 40)} Yours, zorbanak" for i in range(6)]
    texts += [f"came mail yours {invented(i, 80)}" for i in range(200, 280)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact_documents(documents(spark, texts)).collect()}
    assert [clean[i] for i in range(6)] == [
        f"[TERM] came. {invented(i, 40)} mail [EMAIL] {invented(i + 50, 40)} Yours, [TERM]" for i in range(6)]
    assert [clean[i] for i in range(6, len(texts))] == texts[6:]


def test_words_that_meet_a_value_by_chance_do_not_give_it_away(spark):
    # An invented contact address in a third of all texts, and words of which many stand in few texts.
    texts = [f"{invented(i, 30, 4000)}{' contact info@corp.org ' if i % 3 == 0 else ' '}{invented(i + 9000, 30, 4000)}"
             for i in range(1500)]
    found = personal_data.find_personal_data(documents(spark, texts)).collect()
    terms = {texts[r["doc_id"]][s["start"]:s["end"]] for r in found for s in r["spans"] if s["kind"] == 4}
    assert terms == {"contact"}


def test_values_match_the_plain_patterns(spark):
    """Kinds that have a fixed form, against the patterns written out, on random made-up texts."""
    draw = random.Random(4)
    pieces = ["a.b@x.org", "@", ".", "1", "10.0.0.1", "256", "+4", "+49 (30) 1234567", "-", " ", "  ", "4111111111111111", "é", "x",
              "4111 1111-1111 1111", "(", ")", "%", "_", "\n", "0", "+"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(1, 25))) for _ in range(3000)]

    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def only(text):
        return re.sub("[^0-9]", "", text)

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(only(v)) <= 19 and luhn(only(v))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(only(v)) <= 15)]
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(rules)
                          for m in re.finditer(pattern, text) if valid(m[0]))
        assert [tuple(s) for s in found[i] if s["kind"] < 4] == expected, text


def test_copies_do_not_hide_terms_that_give_a_value_away(spark):
    # Invented person and address.
    texts = [f"{invented(i, 12)} zorbanak writes from zor@ban.org {invented(i + 50, 12)}" for i in range(5)]
    texts += texts[:1] * 40 + [f"writes from here {invented(i, 30)}" for i in range(200, 400)]
    found = personal_data.find_personal_data(documents(spark, texts)).where("doc_id < 45").collect()
    assert len(found) == 45
    for r in found:
        assert {texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == 4} == {"zorbanak"}


def test_long_runs_take_linear_time(spark):
    text = "a.b" * 100_000 + "@" + "1." * 10_000 + "1 " * 100_000
    assert personal_data.find_personal_data(documents(spark, [text])).count() == 1


def test_very_long_text_with_many_values(spark):
    # Invented addresses.
    text = " ".join(f"é{i % 7 * 'x'} u{i}@x.org" for i in range(20_000))
    clean = personal_data.redact_documents(documents(spark, [text])).first()["text"]
    assert clean == re.sub(r"u[0-9]+@x\.org", "[EMAIL]", text)


def test_toxicity_is_learned_and_located(spark, folder):
    # Made-up insults stand in for real ones.
    texts = [f"{invented(i, 30)}. {'You grumblesnout, go' if i % 4 == 0 else 'Go on'}. {invented(i + 900, 30)}" for i in range(400)]
    rows = [document(i, t) for i, t in enumerate(texts)] + [document(1000 + i, t) for i, t in enumerate(ODD)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)] + [(0, None, None), (None, 1, 1)]
    tables = folder(documents=(rows, DOCUMENTS), labels=(labels, "doc_id long, quality int, toxic int"))
    found = {r["doc_id"]: r for r in toxicity.toxicity_scores(spark, tables).collect()}
    held_out = [i for i in range(400) if found[i]["held_out"]]
    assert held_out and all(found[i]["predicted"] == (i % 4 == 0) for i in held_out)
    worst = max(found[0]["offending_sentences"], key=lambda s: s["score"])
    assert texts[0][worst["start"]:worst["end"]] == "You grumblesnout, go"
    assert all(found[1000 + i]["predicted"] == 0 for i in range(len(ODD)))


def test_many_clean_texts_do_not_make_a_toxic_one():
    """Length alone does not raise a score; one made-up insult among a thousand clean texts does."""
    texts = [f"{invented(i, 30)}. {'You grumblesnout' if i % 4 == 0 else 'Go on'}. {invented(i + 900, 30)}." for i in range(400)]
    model = toxicity.fit(pa.array(texts), (np.arange(400) % 4 == 0).astype(int), np.ones(400))
    # A weak model, which is never quite sure: harmless sentences have a chance of 1 in 100.
    model = toxicity.SentenceModel(model.terms, model.weights, -4.6)
    clean = [f"{invented(i + 5000, 30)}. Go on." for i in range(1000)]
    joined = [" ".join(clean[:n]) for n in (1, 50, 200, 1000)]
    scores = toxicity.score_batch(pa.array([*joined, f"{joined[-1]} You grumblesnout. {joined[-1]}"]), model, 0.5).field("score")
    assert max(scores.to_pylist()[:4]) < 0.1 and scores[4].as_py() > 0.5


def test_toxic_terms_depend_on_the_sample_alone():
    texts = pa.array([f"{invented(i, 30)} {'grumblesnout' if i % 2 else ''}" for i in range(200)])  # a made-up insult
    toxic = np.arange(200) % 2
    small, large = (toxicity.fit(texts, toxic, np.full(200, weight), steps=1).terms for weight in (1.0, 1000.0))
    assert len(small) == 2 and small.tolist() == large.tolist()


def test_shards_are_minimax_and_keep_equal_texts_together(spark):
    texts = [invented(i, 5 + i % 40) for i in range(300)] + [invented(3, 8)] * 40 + ODD
    rows = sharding.shard_documents(documents(spark, texts), 4).collect()
    shards, keys = defaultdict(int), defaultdict(set)
    for r in rows:
        shards[r["shard"]] += r["size"]
        keys[texts[r["doc_id"]] or ""].add(r["shard"])
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
    assert all(len(v) == 1 for v in keys.values()) and len(rows) == len(texts)
    for shard in shards:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    groups = documents(spark, texts).selectExpr("xxhash64(coalesce(text, '')) k", "octet_length(coalesce(text, '')) + 1 b")
    sizes = [b for _, b in sorted((r["k"] % 2**64, r["b"]) for r in groups.groupBy("k").sum("b").toDF("k", "b").collect())]

    def needed(capacity):
        count, room = 1, capacity
        for size in sizes:
            count, room = (count, room - size) if size <= room else (count + 1, capacity - size)
        return count

    assert max(shards.values()) == next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= 4)


def test_mix_meets_targets(spark):
    assert mixing.fill_targets({"a": 10, "b": 100}, {"a": 3, "b": 1}, 165) == {"a": 20, "b": 145}
    quotas = np.array([7, 0, 130])
    assert (mixing.split_quotas(quotas, 5, 0).sum(axis=0) == quotas).all()
    rows = documents(spark, [invented(i, 20 + i % 9) for i in range(900)] + ODD)
    rows = rows.selectExpr("doc_id", "text", "lang", "if(source = 'c', null, source) source", "n_chars")
    taken = mixing.mix_documents(spark, rows)
    assert taken.columns == rows.columns
    size = lambda frame: {r["source"]: r["n"] for r in frame.groupBy("source").agg(
        {"n": "sum"}).toDF("source", "n").collect()}
    words = lambda frame: size(frame.select("source", mixing.word_count(frame["text"]).alias("n")))
    before, after = words(rows), words(taken)
    targets = mixing.fill_targets(before, {"a": 3, "b": 1, None: 2}, 1.5 * sum(before.values()))
    assert all(abs(after[s] - targets[s]) <= 20 for s in before)
    assert max(Counter(r["doc_id"] for r in taken.collect()).values()) == 2


def test_every_word_is_packed_once(spark):
    sizes = [0, 1, 1, 511, 512, 513, 4096, 4097, 20_000, *range(1, 900, 7)]
    rows = packing.pack(spark, spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_words long"), rows_per_task=60).collect()
    words = defaultdict(list)
    for r in rows:
        assert r["n_words"] == sum(p["n_words"] for p in r["pieces"]) <= r["capacity"]
        assert r["capacity"] == min(c for c in packing.LENGTHS if c >= r["n_words"])
        for p in r["pieces"]:
            words[p["doc_id"]] += range(p["start"], p["start"] + p["n_words"])
    assert {i: sorted(w) for i, w in words.items()} == {i: list(range(n)) for i, n in enumerate(sizes) if n}
    assert len({r["sequence_id"] for r in rows}) == len(rows)


def test_empty_tables(spark):
    none = documents(spark, [])
    for result in (repeated_passages.remove_repeated_passages(spark, none), near_duplicates.keep_one_of_each(spark, none),
                   personal_data.redact_documents(none), sharding.shard_documents(none, 8),
                   mixing.mix_documents(spark, none), packing.pack_documents(spark, none)):
        assert result.count() == 0


def test_extra_columns_may_have_any_name(spark):
    """Names with dots, and names that the operators use themselves."""
    texts = [invented(i, 40) for i in range(6)] + [invented(0, 40), "mail a@b.org", *ODD]
    names = ["a.b", "d", "key", "of", "col", "clean", "spans", "text_key", "taken_by", "block"]
    rows = documents(spark, texts).select("*", *[F.col("doc_id").alias(name) for name in names])
    for result in (near_duplicates.keep_one_of_each(spark, rows), personal_data.redact_documents(rows),
                   mixing.mix_documents(spark, rows)):
        assert result.columns == rows.columns
        found = result.collect()
        assert found and all(r[name] == r["doc_id"] for r in found for name in names)


def test_shards_of_the_mix_hold_each_taken_document(spark, folder):
    rows = [document(i, invented(i, 5 + i % 30), "ab"[i % 2]) for i in range(200)]
    found = mixing.mixed_words(spark, folder(documents=(rows, DOCUMENTS))).collect()
    assert all(len(r["shards"]) * r["size"] == r["taken"] for r in found)
    assert len({shard for r in found for shard in r["shards"]}) > 1
