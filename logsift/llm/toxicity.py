"""Toxicity by multiple-instance learning.

Only whole documents carry labels, but what offends is a sentence.  Every
sentence gets a probability from its words, and a document is toxic when at
least one of its sentences is: ``1 - prod(1 - p(sentence))`` (noisy-or).
Very many harmless sentences would add up to a toxic document, so of all sentences
that are unlikely to offend only the likeliest counts in a score.
Training maximises the likelihood of the document labels through that formula,
so the sentence scores are learned without sentence labels and then point at
the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.words import find_words, hash_words, text_bytes, texts_in_chunks
from logsift.session import ship_package

#: Words are runs of letters and digits; every byte beyond ASCII counts as a letter.
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 0x20
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?\n")] = True

STEM_BYTES = 5  # a word also counts by its first bytes, so that inflected forms share evidence
MAX_PER_CLASS = 4000  # labelled documents of either class that training takes at most
MIN_SUPPORT = 3  # toxic training documents a term must occur in
SURPRISE = 4.0  # standard deviations by which a term must be more frequent in them than by chance

EVIDENCE = 0.1  # probability from which every sentence counts

SCORE_TYPE = "score double, sentences array<struct<start: int, end: int, score: double>>"


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weight of each known term in it."""

    terms: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


def _sentence_terms(data, offsets):
    """Terms (two per word), the sentence of each, and each sentence's text and byte range."""
    starts, ends, first = find_words(data, offsets, _SEPARATORS)
    terms = np.concatenate([hash_words(data, starts, ends, _LOWER),
                            ~hash_words(data, starts, np.minimum(ends, starts + STEM_BYTES), _LOWER)])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    stops = np.searchsorted(np.flatnonzero(_SENTENCE_END[data]), starts)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(text) > 0) | (np.diff(stops) > 0)
    sentence = np.cumsum(new) - 1
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(starts)) - 1 if len(heads) else heads
    return terms, np.concatenate([sentence, sentence]), text[heads], starts[heads], ends[tails]


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray, steps: int = 300) -> SentenceModel:
    """Learn sentence weights from document labels.

    Terms that are not clearly more frequent in toxic documents are left out
    before training.  ``weight`` undoes unequal sampling of the classes; terms are
    tested without it, because weights add no evidence.
    Without documents of both classes the model answers with the known class.
    """
    nothing = np.zeros(0, np.uint64)
    if not len(toxic) or toxic.min() == toxic.max():
        return SentenceModel(nothing, np.zeros(0), 20.0 if len(toxic) and toxic[0] else -20.0)
    data, offsets = text_bytes(texts)

    def chunks():
        """Terms are cut anew for each pass, so that memory holds one chunk at a time."""
        for a, b in texts_in_chunks(offsets):
            yield (a, *_sentence_terms(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))

    # Terms by documents of either class, counted once a document.
    seen, labels = [], []
    for a, terms, sentence, text, _, _ in chunks():
        document = text[sentence] + a
        order = np.lexsort((terms, document))
        terms, document = terms[order], document[order]
        once = np.ones(len(terms), bool)
        once[1:] = (np.diff(document) > 0) | (terms[1:] != terms[:-1])
        counted, where = np.unique(terms[once], return_inverse=True)
        seen.append(counted)
        labels.append(np.stack([np.bincount(where, toxic[document[once]] == k, len(counted)) for k in (0, 1)]))
    vocabulary, where = np.unique(np.concatenate(seen), return_inverse=True)
    clean, dirty = (np.bincount(where, np.concatenate([x[k] for x in labels]), len(vocabulary)) for k in (0, 1))
    chance = np.mean(toxic)
    surprise = (dirty - chance * (clean + dirty)) / np.sqrt(chance * (1 - chance) * (clean + dirty))
    vocabulary = vocabulary[(dirty >= MIN_SUPPORT) & (surprise > SURPRISE)]
    base = np.sum(weight * toxic) / np.sum(weight)

    # The features that are left: (sentence, term) pairs; sentences without any matter through the bias alone.
    rows, columns, of_text, total = [], [], [], 0
    for a, terms, sentence, text, _, _ in chunks():
        at = np.minimum(np.searchsorted(vocabulary, terms), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == terms if len(vocabulary) else np.zeros(len(terms), bool)
        rows.append(sentence[known] + total)
        columns.append(at[known])
        of_text.append(text + a)
        total += len(text)
    rows, columns, of_text = map(np.concatenate, (rows, columns, of_text))
    weights, bias = np.zeros(len(vocabulary)), float(np.log(base / (1 - base)) - 3)
    moments = np.zeros((2, len(vocabulary) + 1))
    for step in range(1, steps + 1):
        z = bias + np.bincount(rows, weights[columns], total)
        p = _sigmoid(z)
        doubt = np.bincount(of_text, np.logaddexp(0, z), len(toxic))  # -log of the chance that no sentence offends
        slope = np.where(toxic == 1, -1 / np.expm1(np.clip(doubt, 1e-6, 500)), 1.0) * weight
        by_sentence = slope[of_text] * p / np.sum(weight)
        gradient = np.append(np.bincount(columns, by_sentence[rows], len(vocabulary)) + 1e-5 * weights,
                             np.sum(by_sentence))
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient ** 2
        move = 0.1 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return SentenceModel(vocabulary, weights, bias)


def score_batch(texts: pa.Array, model: SentenceModel, threshold: float) -> pa.StructArray:
    """Score and offending sentences (ranges in characters) of every text of a batch."""
    data, offsets = text_bytes(texts)
    scores, counts, spans = [], [], []
    for a, b in texts_in_chunks(offsets):
        part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        terms, sentence, text, begins, ends = _sentence_terms(part, at)
        z = np.full(len(text), model.bias)
        if len(model.terms):
            place = np.minimum(np.searchsorted(model.terms, terms), len(model.terms) - 1)
            known = model.terms[place] == terms
            z += np.bincount(sentence[known], model.weights[place[known]], len(text))
        p = _sigmoid(z)
        doubt, weak = np.logaddexp(0, z), p < EVIDENCE
        likeliest = np.zeros(b - a)
        np.maximum.at(likeliest, text[weak], doubt[weak])
        scores.append(-np.expm1(-np.bincount(text, np.where(weak, 0, doubt), b - a) - likeliest))
        bad = p >= threshold
        characters = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        zero = characters[at[text[bad]]]
        counts.append(np.bincount(text[bad], minlength=b - a))
        spans.append((characters[begins[bad]] - zero, characters[ends[bad]] - zero, p[bad]))
    if not scores:
        scores, counts, spans = [np.zeros(0)], [np.zeros(0, int)], [(np.zeros(0, int),) * 2 + (np.zeros(0),)]
    start, end, p = (np.concatenate(x) for x in zip(*spans))
    lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(np.concatenate(counts))]), pa.int32()),
        pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(p)],
                                   ["start", "end", "score"]))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), lists], ["score", "sentences"])


def train(documents: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS) -> SentenceModel:
    """Fit the model on at most ``max_per_class`` labelled documents of either class.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` one ``toxic`` for each
    ``doc_id``.  The documents with the smallest hashes of their ids are taken, so
    reruns agree.  They are chosen by id; no other text leaves its place.  One
    task trains on them, and only the model comes back to the driver.
    """
    usable = documents.where("doc_id is not null and text is not null").select("doc_id")
    rows = labels.select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic")).join(usable, "doc_id", "left_semi")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not sizes:
        return fit(pa.array([], pa.string()), np.zeros(0, int), np.zeros(0))
    picked = [rows.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class) for k in sizes]
    chosen = reduce(DataFrame.unionByName, picked)
    sample = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").groupBy(
        "doc_id", "toxic").agg(F.min("text").alias("text"))
    share = {k: n / min(n, max_per_class) for k, n in sizes.items()}
    ship_package(documents.sparkSession)

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("doc_id")
        labels_of = table["toxic"].to_numpy()
        model = fit(table["text"], labels_of, np.array([share[k] for k in labels_of]))
        yield pa.record_batch({"terms": pa.array([model.terms.view(np.int64)], pa.list_(pa.int64())),
                               "weights": pa.array([model.weights], pa.list_(pa.float64())),
                               "bias": pa.array([model.bias], pa.float64())})

    found = sample.repartition(1).mapInArrow(fitted, "terms array<long>, weights array<double>, bias double").first()
    return SentenceModel(np.array(found["terms"], np.int64).view(np.uint64), np.array(found["weights"], np.float64),
                         found["bias"])


def toxicity(spark: SparkSession, text: Column, model: SentenceModel, threshold: float = 0.5) -> Column:
    """A column of ``score`` (0 to 1) and of the ``sentences`` that reach ``threshold``.

    A null or empty text has no sentence that could offend and scores 0.
    """
    ship_package(spark)

    @F.arrow_udf(SCORE_TYPE)
    def scored(texts: pa.Array) -> pa.Array:
        return score_batch(texts, model, threshold)

    return scored(text)


def labels_by_document(labels: DataFrame) -> DataFrame:
    """One label per document: toxic when any of its label rows says so."""
    return labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; a fifth of the documents, by checksum of the id, is held out from training."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = labels_by_document(spark.read.parquet(f"{tables}/labels.parquet")).where(~held_out)
    model = train(documents, labels)
    found = documents.select("doc_id", toxicity(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", held_out.alias("held_out"), "found.score",
                        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                        F.col("found.sentences").alias("offending_sentences"))
