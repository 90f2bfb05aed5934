"""Masked signatures of log lines: counts, ranks, catalog and per-service views.

A line's signature is its masked text cut into tokens and joined by single
spaces.  Signatures are computed by JVM expressions; every report here is a
hash aggregate over them.

Ranks ("1 + the number of keys with a larger count") never use a window over
all keys, which would pull every key into one task.  Instead the counts are
turned into a histogram (count -> keys with that count), which has at most
about sqrt(2 * lines) rows, ranks are computed on the histogram, and joined back
by count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.config import MASK_NAMES, WILDCARD, MiningConfig
from logsift.functions.fields import utc_date, with_log_fields
from logsift.functions.masking import (count_occurrences, line_signature, mask_column, mask_token, signature_column,
                                       token_pattern, tokens_column)
from logsift.session import materialize


def with_signature(logs: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    return logs.withColumn("signature", line_signature(F.col("raw"), config.mask_rules, config.extra_delimiters))


def mask_log_lines(logs: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    return logs.select("object_key", "line_no", mask_column(F.col("raw"), config.mask_rules).alias("masked"))


def tokenize_log_lines(logs: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    masked = mask_column(F.col("raw"), config.mask_rules)
    return (logs.select("object_key", "line_no", tokens_column(masked, config.extra_delimiters).alias("tokens"))
            .withColumn("signature", signature_column(F.col("tokens"))))


def mask_rule_hits(logs: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Lines and occurrences per mask name; names that never fire get zeros."""
    names = list(dict.fromkeys([r.name for r in config.mask_rules] or list(MASK_NAMES)))
    masked = logs.select(mask_column(F.col("raw"), config.mask_rules).alias("masked"))
    counts = masked.select(*[count_occurrences(F.col("masked"), mask_token(n)).alias(n) for n in names])
    aggs = []
    for n in names:
        aggs.append(F.coalesce(F.sum(F.col(n)), F.lit(0)).cast("long").alias(f"o_{n}"))
        aggs.append(F.coalesce(F.sum((F.col(n) > 0).cast("long")), F.lit(0)).cast("long").alias(f"l_{n}"))
    totals = counts.agg(*aggs)
    stack = ", ".join(f"'{n}', l_{n}, o_{n}" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stack}) AS (mask, lines, occurrences)")


def rank_by_count(counts: DataFrame, count_col: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Add ``rank`` = 1 + the number of rows (in the same partition) with a larger count.

    Works on a histogram of counts, so no task ever holds all rows of a partition.
    Partition columns are matched null-safely, so a null group is its own group.
    """
    parts = partition_cols or []
    hist = counts.groupBy(*parts, count_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*parts).orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(*parts, count_col,
                        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    cond = [counts[c].eqNullSafe(ranks[c]) for c in parts + [count_col]]
    return counts.join(ranks, cond, "inner").select(counts["*"], ranks["rank"])


def masked_template_counts(logs: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    counts = materialize(with_signature(logs.select("raw"), config)
                         .groupBy(F.col("signature").alias("template"))
                         .agg(F.count(F.lit(1)).alias("count")))
    return rank_by_count(counts, "count")


def top_masked_templates(logs: DataFrame, n: int = 20, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Signatures ranked at most ``n``; ties with the n-th are kept.

    The filter on ``rank`` lets Spark keep only a local top-n per task before
    the single-partition ranking step.
    """
    counts = (with_signature(logs.select("raw"), config)
              .groupBy(F.col("signature").alias("template"))
              .agg(F.count(F.lit(1)).alias("count")))
    w = Window.orderBy(F.col("count").desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)


def masked_template_catalog(logs: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """One row per signature with a text-derived id, line count and arrival span."""
    return (with_signature(logs.select("raw", "arrival_ts"), config)
            .groupBy(F.col("signature").alias("template_text"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("arrival_ts").alias("first_arrival"),
                 F.max("arrival_ts").alias("last_arrival"))
            .select(F.md5(F.col("template_text")).alias("template_id"), "template_text", "lines",
                    "first_arrival", "last_arrival", utc_date(F.col("first_arrival")).alias("first_date")))


def new_templates_by_day(logs: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Each signature under the UTC date it first arrived, with its lines that day."""
    daily = (with_signature(logs.select("raw", "arrival_ts"), config)
             .groupBy("signature", utc_date(F.col("arrival_ts")).alias("d"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("arrival_ts").alias("first")))
    first = daily.groupBy("signature").agg(F.min(F.struct("d", "first", "n")).alias("s"))
    return first.select(F.col("s.d").alias("first_date"), F.md5("signature").alias("template_id"),
                        F.col("signature").alias("template_text"), F.col("s.first").alias("first_arrival"),
                        F.col("s.n").alias("lines_first_day"))


def _service_and_signature(logs: DataFrame, config: MiningConfig) -> DataFrame:
    return with_signature(with_log_fields(logs.select("raw"), "service", "level"), config)


def _share_of_group(counts: DataFrame, group_col: str, lines_col: str = "lines") -> DataFrame:
    totals = counts.groupBy(group_col).agg(F.sum(lines_col).alias("_total"))
    joined = counts.join(totals, counts[group_col].eqNullSafe(totals[group_col]), "inner")
    return joined.select(counts["*"], (F.col(lines_col) / F.col("_total")).alias("share"))


def masked_templates_per_service(logs: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    counts = materialize(_service_and_signature(logs, config)
                         .groupBy("service", F.col("signature").alias("template"))
                         .agg(F.count(F.lit(1)).alias("lines")))
    return _share_of_group(counts, "service")


def error_templates_by_service(logs: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Signatures of ERROR lines ranked within their service (ties share a rank)."""
    counts = materialize(_service_and_signature(logs, config)
                         .where(F.col("level") == "ERROR")
                         .groupBy("service", F.col("signature").alias("template"))
                         .agg(F.count(F.lit(1)).alias("lines")))
    ranked = rank_by_count(counts, "lines", ["service"])
    return _share_of_group(ranked, "service").select("service", "template", "lines", "rank", "share")


def lead_token(tokens: Column) -> Column:
    first = F.element_at(tokens, 1)
    return F.when(first.rlike("[0-9]"), F.lit(WILDCARD)).otherwise(first)


def capped_leads(lead_stats: DataFrame, max_children: int) -> DataFrame:
    """Add ``kept_lead`` to (token_count, lead, lines, ...) rows under the fan-out cap.

    When a token count has more than ``max_children`` distinct leads, the
    ``max_children - 1`` non-wildcard leads with the most lines keep their value
    (ties: smaller lead first) and all others share the wildcard.  Only the top
    leads are ranked (a row-number filter that Spark evaluates as a per-task
    top-k before the shuffle), and the number of leads per token count is a
    plain aggregate, so no task ever sorts all leads of a token count.
    """
    n_leads = lead_stats.groupBy("token_count").agg(F.count(F.lit(1)).alias("_n_leads"))
    order = Window.partitionBy("token_count").orderBy(F.col("lines").desc(), F.col("lead"))
    top = (lead_stats.where(F.col("lead") != WILDCARD)
           .withColumn("_pos", F.row_number().over(order))
           .where(F.col("_pos") <= max_children - 1)
           .select("token_count", "lead", F.lit(True).alias("_top")))
    joined = (lead_stats.join(n_leads, "token_count")
              .join(top, ["token_count", "lead"], "left"))
    keep = (F.col("_n_leads") <= max_children) | F.coalesce(F.col("_top"), F.lit(False))
    return (joined.withColumn("kept_lead", F.when(keep, F.col("lead")).otherwise(F.lit(WILDCARD)))
            .drop("_n_leads", "_top"))


def has_tokens(raw: Column, extra_delimiters: tuple[str, ...] = ("_",)) -> Column:
    """True when the line yields at least one token (masks never add or remove delimiters)."""
    return raw.rlike(token_pattern(extra_delimiters))


def block_summary(logs: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Lines and distinct token lists per mining block (token count, lead)."""
    sig = line_signature(F.col("raw"), config.mask_rules, config.extra_delimiters)
    per_list = (logs.where(has_tokens(F.col("raw"), config.extra_delimiters))
                .select(sig.alias("signature"))
                .groupBy("signature").agg(F.count(F.lit(1)).alias("lines")))
    first = F.split(F.col("signature"), " ", 2)
    keyed = per_list.select((F.size(F.split(F.col("signature"), " ")).cast("int")).alias("token_count"),
                            lead_token(first).alias("lead"), "lines")
    lead_stats = materialize(keyed.groupBy("token_count", "lead").agg(F.sum("lines").alias("lines"),
                                                                      F.count(F.lit(1)).alias("lists")))
    return (capped_leads(lead_stats, config.max_children)
            .groupBy("token_count", F.col("kept_lead").alias("lead"))
            .agg(F.sum("lines").cast("long").alias("lines"),
                 F.sum("lists").cast("long").alias("distinct_token_lists")))
