"""Rearrange texts so that a model learns to fill in the middle.

Texts are cut between lines, or between any characters.  Cuts are found in the bytes of a whole batch at once,
while lengths are stated in characters.  The two differ only behind characters of
several bytes, so an index holds just these: their places and the bytes they add.
Where a text is plain ASCII, a cut costs no more than a subtraction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.words import text_bytes, texts_in_chunks
from logsift.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7


class WideCharacters:
    """Where bytes and characters part in UTF-8 text: one entry for each character of several bytes."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        lead = data[self.starts]
        added = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(added)])
        # Where each of them stands when characters are counted.
        self.characters = self.starts - self.excess[:-1]

    def to_characters(self, at: np.ndarray) -> np.ndarray:
        """Characters before each place between characters, given in bytes."""
        return at - self.excess[np.searchsorted(self.starts, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        """Bytes before each place given in characters."""
        return at + self.excess[np.searchsorted(self.characters, at)]


def line_cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the lines of all texts in a row, and how many lines come before each text.

    A line ends behind its line feed, the last one also at the end of its text.
    """
    ends = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets[1:][np.diff(offsets) > 0])
    return ends, np.searchsorted(ends, offsets, side="right")


def cut_texts(texts: pa.Array, draws: np.ndarray, unit: str) -> dict[str, np.ndarray]:
    """Units of each text, and where two cuts drawn from them fall, in bytes and in characters."""
    data, offsets = text_bytes(texts)
    out = {name: np.zeros(len(texts), np.int64) for name in ("n", "first_byte", "second_byte", "first", "second")}
    for a, b in texts_in_chunks(offsets):
        part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        wide = WideCharacters(part)
        start = wide.to_characters(at)
        ends, before = line_cuts(part, at) if unit == "line" else (None, start)
        out["n"][a:b] = count = np.diff(before)
        drawn = np.sort(draws[a:b] % (count + 1)[:, None], axis=1)
        for name, units in zip(("first", "second"), drawn.T):
            if unit == "line":
                cut = np.where(units > 0, np.concatenate([[0], ends])[before[:-1] + units], at[:-1])
                characters = wide.to_characters(cut)
            else:
                characters = start[:-1] + units
                cut = wide.to_bytes(characters)
            out[f"{name}_byte"][a:b] = cut - at[:-1]
            out[name][a:b] = characters - start[:-1]
    return out


def _draw(name: Column, group: int) -> Column:
    """One of the numbers that a row draws: 32 bits of a hash of its id."""
    return F.conv(F.substring(name, 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(spark: SparkSession, documents: DataFrame, rate: int = 100, suffix_first: int = 50,
                   seed: int = SEED, unit: str = "line") -> DataFrame:
    """``doc_id, text, n, form, prefix_chars, middle_chars, output`` of every row.

    ``rate`` per cent of the texts are rearranged, ``suffix_first`` per cent of these
    with the suffix in front (form ``spm``, else ``psm``).  The others keep their
    text (form ``plain``), as do empty texts and texts that hold one of the marks,
    because they could not be put together again.  Texts are cut behind any ``unit``,
    a line or a character, and ``n`` counts these.

    What a row draws depends on ``seed`` and its id alone: reruns agree, and rows
    that share an id draw alike.  A null text counts as empty, a null id as an empty one.
    """
    ship_package(spark)

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, kept: pa.Array, ahead: pa.Array) -> pa.Array:
        cuts = cut_texts(texts, np.stack([first.to_numpy(), second.to_numpy()], axis=1), unit)
        plain, ahead = kept.to_numpy(zero_copy_only=False), ahead.to_numpy(zero_copy_only=False)
        output = []
        for i, text in enumerate(texts):
            if plain[i]:
                output.append(text.as_py())
                continue
            body = text.as_buffer().to_pybytes()
            a, b = cuts["first_byte"][i], cuts["second_byte"][i]
            parts = [(PREFIX, body[:a]), (SUFFIX, body[b:])]
            parts = [*(parts[::-1] if ahead[i] else parts), (MIDDLE, body[a:b])]
            output.append(b"".join(mark.encode() + piece for mark, piece in parts).decode())
        form = np.where(plain, "plain", np.where(ahead, "spm", "psm"))
        return pa.StructArray.from_arrays(
            [pa.array(cuts["n"]), pa.array(form, pa.string()), pa.array(cuts["first"], mask=plain),
             pa.array(cuts["second"] - cuts["first"], mask=plain), pa.array(output, pa.string())],
            ["n", "form", "prefix_chars", "middle_chars", "output"])

    text = F.coalesce("text", F.lit(""))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    marked = (text == "") | F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(
        text, F.lit(MIDDLE))
    return documents.select("doc_id", text.alias("text"), name.alias("name")).select(
        "doc_id", "text", rearranged("text", _draw(F.col("name"), 0), _draw(F.col("name"), 1),
                                     marked | (_draw(F.col("name"), 2) % 100 >= rate),
                                     _draw(F.col("name"), 3) % 100 < suffix_first).alias("r")).select(
        "doc_id", "text", "r.*")


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(
        form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def middle_filling(spark: SparkSession, tables: str) -> DataFrame:
    """How each document is cut and rearranged, with digests of the result and of the text put together again."""
    rows = fill_in_middle(spark, spark.read.parquet(f"{tables}/documents.parquet"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
