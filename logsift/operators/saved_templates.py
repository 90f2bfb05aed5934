"""Tag lines with templates that earlier runs saved, without mining again.

A template can only match a line that holds each of its fixed tokens at the
same place.  So every template is filed under one fixed token, the one that
fewest other templates have there, and lines look up their own tokens.  Only the
templates found that way are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.config import WILDCARD, MiningConfig
from logsift.functions.fields import with_log_fields
from logsift.functions.masking import signature_column, tokens_column
from logsift.operators.landing import dedup_log_records
from logsift.operators.signatures import with_signature
from logsift.session import materialize, stage_table


def template_pattern(template: Column) -> Column:
    """A regular expression for the signatures that a template stands for.

    Each wildcard takes one or more characters other than spaces.  All but the last
    of a token take as few as they can, for good, so matching never backtracks far.
    """
    quote = lambda text: F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))

    def token_pattern(token: Column) -> Column:
        pieces = F.split(token, r"<\*>", -1)
        return F.array_join(F.transform(pieces, lambda piece, i: F.when(i == 0, quote(piece)).when(
            i == F.size(pieces) - 1, F.concat(F.lit("[^ ]+"), quote(piece))).otherwise(
            F.concat(F.lit("(?>[^ ]+?"), quote(piece), F.lit(")")))), "")

    return F.concat(F.lit("^"), F.array_join(F.transform(F.split(template, " "), token_pattern), " "), F.lit(r"\z"))


def _filed(templates: DataFrame) -> DataFrame:
    """``n, place, token, template``: each template under its rarest fixed token, or place -1 if it has none."""
    tokens = templates.select("template", F.split("template", " ").alias("tokens"))
    fixed = tokens.select("template", F.size("tokens").alias("n"), F.posexplode("tokens").alias("place", "token")).where(
        ~F.col("token").contains(WILDCARD))
    common = fixed.groupBy("n", "place", "token").agg(F.count(F.lit(1)).alias("templates"))
    best = fixed.join(common, ["n", "place", "token"]).groupBy("template").agg(
        F.min(F.struct("templates", "place", "token")).alias("b"))
    return tokens.join(best, "template", "left").select(
        F.size("tokens").alias("n"), F.coalesce("b.place", F.lit(-1)).alias("place"),
        F.coalesce("b.token", F.lit("")).alias("token"), "template", template_pattern(F.col("template")).alias("pattern"))


def as_signature(template: str, config: MiningConfig = MiningConfig()) -> Column:
    """A template cut into tokens like the lines it stands for."""
    return signature_column(tokens_column(F.col(template), config.extra_delimiters))


def matching_templates(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """``signature, template``: every template that stands for a signature of the lines."""
    filed = materialize(_filed(templates.where("template IS NOT NULL").select("template").distinct()))
    signatures = lines.where("signature IS NOT NULL").select("signature").distinct().withColumn(
        "id", F.xxhash64("signature"))
    tokens = F.split("signature", " ")
    places = F.concat(F.array(F.struct(F.lit(-1).alias("place"), F.lit("").alias("token"))), F.transform(
        tokens, lambda token, i: F.struct(i.alias("place"), token.alias("token"))))
    looked_up = signatures.select("id", F.size(tokens).alias("n"), F.explode(places).alias("p")).select("id", "n", "p.*")
    candidates = looked_up.join(filed, ["n", "place", "token"]).select("id", "template", "pattern")
    return candidates.join(signatures, "id").where(F.expr("signature RLIKE pattern")).select("signature", "template")


def match_saved_templates(logs: DataFrame, saved: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """``object_key, line_no, template`` of every line; null where no saved template matches.

    Of several the one with most fixed characters counts, then the smaller text.
    """
    lines = stage_table(with_signature(logs.select("object_key", "line_no", "raw"), config).drop("raw"), "signed-lines")
    fixed_length = F.length(F.replace("template", F.lit(WILDCARD), F.lit("")))
    best = matching_templates(lines, saved.select(as_signature("template", config).alias("template"))).groupBy(
        "signature").agg(F.min(F.struct((-fixed_length).alias("rank"), "template")).alias("best"))
    return lines.join(best, "signature", "left").select("object_key", "line_no", F.col("best.template").alias("template"))


def check_findings(findings: DataFrame, logs: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """What the landed lines say about each finding: how many there are, whom they concern and since when.

    Redelivered records count once.  Templates are first reduced to the different
    ones, so findings about the same template share their evidence.
    """
    records = with_log_fields(dedup_log_records(logs).select("raw", "arrival_ts"), "level", "service", "user_id")
    lines = stage_table(with_signature(records, config).drop("raw"), "records-with-signature")
    findings = findings.select("call_id", "position", "template", "level", as_signature("template", config).alias("asked"))
    matches = matching_templates(lines, findings.select(F.col("asked").alias("template")))
    evidence = lines.join(matches, "signature").groupBy(F.col("template").alias("asked")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("level") == "ERROR").alias("error_lines"),
        F.sort_array(F.collect_set("service")).alias("services"), F.countDistinct("user_id").alias("users"),
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))
    none = {"lines": F.lit(0), "error_lines": F.lit(0), "users": F.lit(0), "services": F.array().cast("array<string>")}
    return findings.join(evidence, "asked", "left").select(
        "call_id", "position", "template", "level", *[F.coalesce(n, none[n]).alias(n) if n in none else F.col(n) for n in (
            "lines", "error_lines", "services", "users", "first_arrival", "last_arrival")])
