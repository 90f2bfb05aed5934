"""Pack documents into training sequences of several permitted lengths.

Best fit, longest piece first: a piece goes into the open sequence that it
fills best.  When none has room, a sequence is opened whose length costs least
for each word that it can still hold.  At the end every sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.mixing import word_count
from logsift.session import ship_package, stage_table

LENGTHS = (512, 1024, 2048, 4096)
ROWS_PER_TASK = 50_000  # rows packed together; more rows make more tasks

PACKED = ("sequence_id string, capacity int, n_words int, "
          "pieces array<struct<doc_id: long, start: long, n_words: int>>")


def cost(length: int, full: int = 8192) -> float:
    """Relative cost of training on a sequence: linear in its length, plus attention."""
    return length * (1 + length / full)


def cut(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces of at most ``longest`` words: owner, first word and length of each piece."""
    pieces = -(-sizes // longest)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
    return owner, start, np.minimum(longest, sizes[owner] - start)


def best_fit(lengths: np.ndarray, permitted: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Sequence of each piece, and the final length of each sequence."""
    permitted = sorted(permitted)
    words_left = np.bincount(lengths, minlength=permitted[-1] + 1) * np.arange(permitted[-1] + 1)
    words_upto = np.cumsum(words_left)  # of pieces that are yet to come, by their longest
    open_: dict[int, list[int]] = {}  # by the room that is left
    rooms = 0  # bit r is set when a sequence with room r is open
    used: list[int] = []
    of = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    done = 0
    for at in order:
        size = int(lengths[at])
        done += size
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = open_[room].pop()
            if not open_[room]:
                rooms ^= 1 << room
        else:
            # All longer pieces are placed, so the rest is what remains of the total.
            rest = int(words_upto[-1]) - done
            room = min((c for c in permitted if c >= size), key=lambda c: cost(c) / (
                size + min(c - size, rest, int(words_upto[c - size]))))
            number = len(used)
            used.append(0)
        of[at] = number
        used[number] += size
        if room > size:
            open_.setdefault(room - size, []).append(number)
            rooms |= 1 << (room - size)
    return of, np.array(permitted)[np.searchsorted(permitted, used)] if used else np.zeros(0, np.int64)


def pack(spark: SparkSession, sizes: DataFrame, permitted: Sequence[int] = LENGTHS,
         rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row for each sequence, with the pieces of documents in it.

    ``sizes`` has ``doc_id`` and ``n_words``.  Documents longer than the longest
    sequence are cut; each word lands in exactly one sequence.  Documents
    without words take no room and appear in none.  Repeated rows are packed
    each.  Rows are dealt out evenly, whatever their keys, and every task packs
    its own share.
    """
    ship_package(spark)
    permitted = tuple(permitted)
    full = sizes.where("n_words > 0").select("doc_id", "n_words")
    tasks = max(1, -(-full.count() // rows_per_task))

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames) or [pd.DataFrame({"doc_id": [], "n_words": []})])
        ids = rows["doc_id"].astype("Int64").to_numpy(object, na_value=None)
        owner, start, length = cut(rows["n_words"].to_numpy(np.int64), max(permitted))
        of, capacity = best_fit(length, permitted)
        order = np.argsort(of, kind="stable")
        ends = np.cumsum(np.bincount(of, minlength=len(capacity)))
        share = TaskContext.get().partitionId()
        for first in range(0, len(capacity), 10_000):
            numbers = range(first, min(first + 10_000, len(capacity)))
            inside = [order[ends[n - 1] if n else 0:ends[n]] for n in numbers]
            yield pd.DataFrame({
                "sequence_id": [f"{share}-{n}" for n in numbers],
                "capacity": capacity[numbers.start:numbers.stop],
                "n_words": [int(length[i].sum()) for i in inside],
                "pieces": [[{"doc_id": ids[owner[j]], "start": int(start[j]), "n_words": int(length[j])} for j in i]
                           for i in inside]})

    return full.repartition(tasks).mapInPandas(packed, PACKED)


def pack_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Training sequences over all words of ``documents``; a null text has none."""
    sizes = stage_table(documents.select("doc_id", word_count(F.col("text")).alias("n_words")), "pack-sizes")
    return pack(spark, sizes)


def training_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 512 to 4,096 words."""
    return pack_documents(spark, spark.read.parquet(f"{tables}/documents.parquet"))
