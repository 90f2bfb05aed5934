"""Find and remove personal data, and the terms that give it away.

Some values are personal by their form: e-mail addresses, IP addresses, payment
cards and telephone numbers.  Other terms only reveal such a value by the
company they keep, like a surname whose documents nearly all hold one address.
After Sanchez and Batet, *C-sanitized: a privacy model for document redaction
and sanitization* (JASIST 2016), a term discloses a value by their pointwise
mutual information, as a share of the information that the value itself holds:

    log(p(value | term) / p(value)) / log(1 / p(value))

Terms beyond a threshold are treated like the value, unless chance explains that
they meet: among very many terms, some stand only in documents that hold a frequent
value without having to do with it.  All counts are numbers of
documents in the whole corpus, and everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import stage_table

# Possessive quantifiers and the guards in front keep the patterns linear on any text:
# a match begins where a run of its characters begins, or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]{3,}"  # letters of any script

KINDS = ("email", "ip", "card", "phone", "term")
NEAR = 48  # characters on either side of a value that make up its surrounding
DISCLOSURE = 0.8  # share of a value's information that a term may give away
_RUN = 256
_BLOCK = 4096
CHANCE = 0.01  # probability of taking any term for telling that met its value by chance
SUPPORT = 3  # different surroundings in which a term and a value must meet


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often and deep in loops it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def find_spans(text: Column, pattern: str) -> Column:
    """All matches from left to right: ``array<struct<start, end, value>>`` in characters, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    matches = F.zip_with(F.transform(F.split(text, pattern, -1), F.length), found,
                         lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.length(part["value"])
        return F.when(part["value"].isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(
            state["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value")))
        ).alias("spans")))

    # Places are added up in runs of matches, then the runs are moved into place: appending
    # to one long array would take quadratic time in a text with very many matches.
    def in_runs(parts: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / _RUN).cast("int"))
        return F.transform(numbers, lambda run: F.aggregate(F.slice(parts, run * _RUN + 1, F.lit(_RUN)), start, add))

    def in_place(runs: Column) -> Column:
        begins = F.aggregate(
            runs, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("begins")),
            lambda state, run: F.struct((state["at"] + run["at"]).alias("at"), F.concat(
                state["begins"], F.array(state["at"])).alias("begins")), lambda state: state["begins"])
        return F.flatten(F.zip_with(runs, begins, lambda run, begin: F.transform(run["spans"], lambda s: F.struct(
            (s["start"] + begin).alias("start"), (s["end"] + begin).alias("end"), s["value"].alias("value")))))

    # One part more than there are matches: what follows the last one.
    return _once(matches, lambda parts: F.when(F.size(parts) > 1, _once(in_runs(parts), in_place)).otherwise(empty))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a card number have a valid check digit."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    double = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(double, F.lit(0), lambda total, d: total + d) % 10 == 0


def personal_spans(text: Column) -> Column:
    """Values that are personal by their form, by place: ``array<struct<start, kind, end, value>>``."""
    valid = {
        "email": lambda v: F.lit(True),
        "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")),
        "card": lambda v: F.length(_digits(v)).between(14, 19) & passes_luhn(v),
        "phone": lambda v: F.length(_digits(v)).between(10, 15),
    }
    def of_kind(number: int, pattern: str) -> Column:
        good = F.filter(find_spans(text, pattern), lambda s: valid[KINDS[number]](s["value"]))
        return F.transform(good, lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))

    found = [of_kind(number, pattern) for number, pattern in enumerate((EMAIL, IP, CARD, PHONE))]
    return F.array_sort(F.concat(*found))


def _with_blocks(text: Column, use) -> Column:
    """``use(blocks)`` with the text cut once into blocks.

    Cutting a piece out of a text takes time up to its end, so a very long text
    with very many values would take quadratic time without blocks.
    """
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
    return _once(blocks, use)


def _cut(blocks: Column, begin: Column, end: Column) -> Column:
    """The characters from ``begin`` up to ``end`` of a text in blocks."""
    first = F.floor(begin / _BLOCK).cast("int")
    count = F.floor(end / _BLOCK).cast("int") - first + 1
    return F.substring(F.array_join(F.slice(blocks, first + 1, count), ""), begin - first * _BLOCK + 1, end - begin)


def _nearby_terms(blocks: Column, span: Column) -> Column:
    """Hashes of the whole terms within ``NEAR`` characters of a value."""
    first = F.greatest(span["start"] - NEAR, F.lit(0))
    before = _cut(blocks, first, span["start"])
    after = _cut(blocks, span["end"], span["end"] + NEAR)
    # A term that touches the outer edge may be cut off there.
    left = F.filter(find_spans(before, TERM), lambda s: (s["start"] > 0) | (first == 0))
    right = F.filter(find_spans(after, TERM), lambda s: s["end"] < NEAR)
    return F.transform(F.concat(left, right), lambda s: F.xxhash64(F.lower(s["value"])))


def _terms(text: Column) -> Column:
    """Hashes of the different terms of a text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)), lambda w: F.xxhash64(w)))


def _telling_terms(texts: DataFrame, documents: DataFrame, total: DataFrame) -> DataFrame:
    """``text_key, term`` of the terms that give away a value of the same text.

    ``texts(text_key, copies, text, near)`` are the different texts that hold values,
    ``total(n, different)`` counts all documents and all different texts.
    """
    near = texts.select("text_key", "copies", F.explode("near").alias("n")).select(
        "text_key", "copies", "n.value", "n.terms", F.xxhash64("n.terms").alias("surrounding"))
    # Copies of a passage are one surrounding, however often it is repeated.
    varied = near.select("value", "surrounding").distinct().groupBy("value").agg(F.count("*").alias("surroundings")).where(
        F.col("surroundings") >= SUPPORT).select("value")
    near = near.join(varied, "value")
    holds = near.groupBy("value", "text_key").agg(F.first("copies").alias("copies"), F.min("surrounding").alias("surrounding"))
    holds = holds.join(holds.groupBy("value").agg(
        F.sum("copies").alias("of_value"), F.count("*").alias("texts_of_value")), "value")
    terms = documents.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("of_term"))
    words = texts.join(holds.select("text_key"), "text_key", "left_semi").select(
        "text_key", F.explode(_terms(F.col("text"))).alias("term")).join(terms, "term").crossJoin(F.broadcast(total))
    # A term in too many documents could not disclose the value even if it stood in all that hold it.
    information = F.log(F.col("n") / F.col("of_value"))
    rare = F.log(F.col("n") / F.col("of_term")) >= DISCLOSURE * information - 1e-9
    unlikely = F.log(F.col("different") / F.col("texts_of_value"))
    pairs = stage_table(words.join(holds, "text_key").where((F.col("n") > F.col("of_value")) & rare).withColumn(
        "unlikely", unlikely), "value-terms")
    columns = ["value", "term", "surrounding", "copies", "of_value", "of_term", "n", "unlikely"]
    beside = near.select("value", F.explode("terms").alias("term"), "surrounding", F.lit(0).cast("long").alias("copies"),
                         *[F.lit(None).cast("long").alias(c) for c in columns[4:]])
    counts = [F.sum("copies").alias("copies"), *[F.max(c).alias(c) for c in columns[4:]]]
    met = stage_table(pairs.select(columns).unionByName(beside).groupBy("value", "term", "surrounding").agg(*counts).groupBy(
        "value", "term").agg(F.count("*").alias("surroundings"), *counts), "term-meetings")
    # By chance, a surrounding of the term holds the value as often as any text does.
    tests = F.broadcast(met.agg(F.log(F.count("*") / CHANCE).alias("tests")))
    share = F.log(F.col("copies") * F.col("n") / (F.col("of_term") * F.col("of_value"))) / information
    disclosing = met.where((F.col("surroundings") >= SUPPORT) & (F.col("copies") > 0)).where(
        share >= DISCLOSURE).crossJoin(tests).where(F.col("surroundings") * F.col("unlikely") >= F.col("tests"))
    return pairs.join(disclosing.select("value", "term"), ["value", "term"], "left_semi").select("text_key", "term").distinct()


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, spans`` of every row; spans are ordered by start, then kind.

    A span is ``struct<start, kind, end>`` with ``kind`` a number in ``KINDS``.
    A term that gives a value away is found wherever it stands in a text that
    holds the value.  A null text has no spans.  Repeated rows get the same
    spans each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"),
                             personal_spans(text).alias("found"))
    near = F.when(F.size("found") > 0, _with_blocks(F.col("text"), lambda blocks: F.transform("found", lambda s: F.struct(
        F.xxhash64(s["kind"], s["value"]).alias("value"), _nearby_terms(blocks, s).alias("terms")))))
    rows = stage_table(found.select("doc_id", "text_key", F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))).alias("spans"),
        near.alias("near"), F.when(F.size("found") > 0, F.col("text")).alias("text")), "personal")
    holding = rows.where("near is not null")
    texts = stage_table(holding.groupBy("text_key").agg(F.count("*").alias("copies"), *[
        F.first(c).alias(c) for c in ("text", "spans", "near")]), "personal-texts")
    total = rows.agg(F.count("*").alias("n"), F.countDistinct("text_key").alias("different"))
    telling = stage_table(_telling_terms(texts, documents, total), "telling-terms")
    places = texts.join(telling, "text_key", "left_semi").select(
        "text_key", F.explode(find_spans(blank(F.col("text"), F.col("spans")), TERM)).alias("s")).select(
        "text_key", "s.start", "s.end", F.xxhash64(F.lower("s.value")).alias("term"))
    more = places.join(telling, ["text_key", "term"]).groupBy("text_key").agg(
        F.collect_list(F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")).alias("more"))
    whole = holding.join(more, "text_key", "left").select(
        "doc_id", "text_key", F.array_sort(F.concat("spans", F.coalesce("more", F.array()))).alias("spans"))
    return rows.where("near is null").select("doc_id", "text_key", "spans").unionByName(whole)


def _rebuild(text: Column, spans: Column, join) -> Column:
    """``join(blocks, kept, end)`` of a text with spans, else the text.

    ``kept`` holds what stands in front of each span, ``struct<from, to, kind>``
    with the kind of the span, and ``end`` is where the last span ends.  Spans
    that overlap count as one.
    """
    empty = F.array().cast("array<struct<from:int,to:int,kind:int>>")

    def add(state: Column, span: Column) -> Column:
        # A span that begins inside an earlier one only moves the end of what is left out.
        gap = F.struct(state["at"].alias("from"), span["start"].alias("to"), span["kind"].alias("kind"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] < state["at"], state["gaps"]).otherwise(F.concat(state["gaps"], F.array(gap))).alias("gaps"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("gaps"))
    return F.when(F.size(spans) > 0, _with_blocks(text, lambda blocks: F.aggregate(
        spans, start, add, lambda s: join(blocks, s["gaps"], s["at"])))).otherwise(text)


def blank(text: Column, spans: Column) -> Column:
    """The text with spaces in place of each span, so that all else keeps its place."""
    def join(blocks: Column, kept: Column, end: Column) -> Column:
        last = lambda i: F.coalesce(F.get(kept, i - 1)["to"], F.lit(0))
        return F.concat(F.array_join(F.transform(kept, lambda g, i: F.concat(
            F.repeat(F.lit(" "), g["from"] - last(i)), _cut(blocks, g["from"], g["to"]))), ""),
            F.repeat(F.lit(" "), end - last(F.size(kept))), _cut(blocks, end, F.length(text)))

    return _rebuild(text, spans, join)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by the name of its kind; spans that overlap are joined."""
    labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    return _rebuild(text, spans, lambda blocks, kept, end: F.concat(
        F.array_join(F.transform(kept, lambda g: F.concat(
            _cut(blocks, g["from"], g["to"]), F.get(labels, g["kind"]))), ""),
        _cut(blocks, end, F.length(text))))


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data replaced in ``text``; all else, null texts too, stays as it is."""
    found = find_personal_data(documents).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    rows = documents.select(F.struct("*").alias("d"), F.xxhash64("text").alias("key"))
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("key") == F.col("f.text_key"))
    text = F.when(F.col("f.spans").isNull(), F.col("d.text")).otherwise(redact(F.col("d.text"), F.col("f.spans")))
    return rows.join(found.alias("f"), same, "left").withColumn("clean", text).select(
        *[F.col("clean").alias("text") if c == "text" else F.col("d")[c].alias(c) for c in documents.columns])


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where personal data stands in every document, and how much of each kind."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    by_form = F.filter("spans", lambda s: s["kind"] < len(KINDS) - 1)

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long").alias(f"n_{KINDS[number]}")

    counts = [count(number) for number in range(len(KINDS) - 1)]
    return found.select("doc_id", *counts, F.sha2(_written(by_form), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
