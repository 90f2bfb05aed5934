"""Masking and tokenising of log lines as column expressions.

Masking is a chain of ``regexp_replace`` calls, one per rule, so it runs inside
whole-stage code generation.  Signatures of most lines need only the simple rules,
which Arrow applies to many lines at once in a fraction of the time.  Tokens are the masked text cut at runs of Unicode
white space and the extra delimiters; the signature is the tokens joined by
single spaces, which is also the template text of a line before clustering.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.config import BEFORE, DEFAULT_MASK_RULES, MASK_PREFIX, MASK_SUFFIX, MaskRule


def mask_token(name: str) -> str:
    return f"{MASK_PREFIX}{name}{MASK_SUFFIX}"


def _clues(rules: tuple[MaskRule, ...]) -> tuple[int, str | None]:
    """How many leading rules one look for clues in the raw line decides about, and what to look for.

    A clue in the raw line tells about a later rule only if no rule before it can
    cut a run of letters and digits in two.
    """
    end = max((i + 1 for i, rule in enumerate(rules) if rule.clue), default=0)
    if not end or any(BEFORE not in rule.pattern for rule in rules[:end]):
        return 0, None
    return end, "|".join(dict.fromkeys(rule.clue for rule in rules if rule.clue))


def mask_column(raw: Column, rules: tuple[MaskRule, ...] = DEFAULT_MASK_RULES) -> Column:
    """Apply the rules in order, each to the previous rule's output."""
    end, clue = _clues(rules)
    if clue:
        usual = tuple(rule for rule in rules[:end] if not rule.clue)
        raw = F.when(raw.rlike(clue), _masked_by(raw, rules[:end])).otherwise(_masked_by(raw, usual))
    return _masked_by(raw, rules[end:])


def _masked_by(raw: Column, rules: tuple[MaskRule, ...]) -> Column:
    out = raw
    for rule in rules:
        replaced = F.regexp_replace(out, rule.pattern, mask_token(rule.name).replace("$", "\\$"))
        # Rules whose matches need a rare literal skip the regex on other lines.
        out = F.when(out.contains(rule.required), replaced).otherwise(out) if rule.required else replaced
    return out


def _delimiter_class(extra_delimiters: tuple[str, ...]) -> str:
    extra = "".join(re.escape(d) if d not in "_" else d for d in extra_delimiters)
    return f"[\\p{{IsWhite_Space}}{extra}]"


def token_pattern(extra_delimiters: tuple[str, ...] = ("_",)) -> str:
    """Java regex matching one token: a run of non-delimiter characters."""
    cls = _delimiter_class(extra_delimiters)
    return cls[0] + "^" + cls[1:] + "+"


def tokens_column(masked: Column, extra_delimiters: tuple[str, ...] = ("_",)) -> Column:
    """Tokens of a masked line; an empty array for a blank line."""
    return F.regexp_extract_all(masked, F.lit(token_pattern(extra_delimiters)), 0)


def signature_column(tokens: Column) -> Column:
    return F.array_join(tokens, " ")


def signature_of(masked: Column, extra_delimiters: tuple[str, ...] = ("_",)) -> Column:
    """The signature of a masked line, for callers that do not need its tokens."""
    return F.trim(F.regexp_replace(masked, f"{_delimiter_class(extra_delimiters)}+", " "))


# White space other than a single blank, in RE2 syntax.
_OTHER_SPACE = r"\t-\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_RE2_SPACES = f"[ {_OTHER_SPACE}]{{2,}}|[{_OTHER_SPACE}]"
_JOINT = "\x1f"  # stands for "_", which RE2 takes for a letter
_LONG_LINE = 10_000  # bytes; longer lines stay out of the Arrow batches, whose size then is bounded


def quick_rules(rules: tuple[MaskRule, ...]) -> tuple[str | None, list[tuple[str, str]]]:
    """What to look for in lines that need all rules, and (pattern, mask) of those that do for the others.

    Both are in RE2 syntax.  The first is null where no look can tell.
    """
    if not all(rule.quick or rule.rare for rule in rules):
        return None, []
    others = "|".join(dict.fromkeys([_JOINT, *(rule.rare for rule in rules if not rule.quick)]))
    return others, [(rule.quick, mask_token(rule.name)) for rule in rules if rule.quick]


def line_signature(raw: Column, rules: tuple[MaskRule, ...] = DEFAULT_MASK_RULES,
                   extra_delimiters: tuple[str, ...] = ("_",)) -> Column:
    """The signature of a raw line, as ``signature_of`` gives it for the masked line.

    Lines that only rules with a ``quick`` form can change are masked in Arrow batches.
    The helper gives null for all others, and these go through the whole chain.
    """
    others, steps = quick_rules(rules)
    if not others:
        return signature_of(mask_column(raw, rules), extra_delimiters)

    @F.arrow_udf("string")
    def quick(lines: pa.Array) -> pa.Array:
        text = pc.if_else(pc.match_substring_regex(lines, others), None, lines)
        text = pc.replace_substring(text, "_", _JOINT)
        for pattern, mask in steps:
            text = pc.replace_substring_regex(text, pattern, mask)
        text = pc.replace_substring(text, _JOINT, "_")
        for delimiter in extra_delimiters:
            text = pc.replace_substring(text, delimiter, " ")
        return pc.utf8_trim(pc.replace_substring_regex(text, _RE2_SPACES, " "), " ")

    usual = F.is_valid_utf8(raw) & (F.octet_length(raw) <= _LONG_LINE)
    found = quick(F.when(usual, raw))
    rest = signature_of(mask_column(F.when(found.isNull(), raw), rules), extra_delimiters)
    # One of the two is null.  Spark evaluates both sides here, each step once; those of a condition it would repeat.
    return F.greatest(found, rest)


def with_mask_columns(df, raw_col: str = "raw", rules: tuple[MaskRule, ...] = DEFAULT_MASK_RULES,
                      extra_delimiters: tuple[str, ...] = ("_",)):
    """Add ``masked``, ``tokens`` and ``signature`` computed from ``raw_col``."""
    return (df.withColumn("masked", mask_column(F.col(raw_col), rules))
              .withColumn("tokens", tokens_column(F.col("masked"), extra_delimiters))
              .withColumn("signature", signature_column(F.col("tokens"))))


def count_occurrences(text: Column, literal: str) -> Column:
    """Non-overlapping occurrences of a literal in the text."""
    return F.size(F.split(text, re.escape(literal).replace("\\:", ":"), -1)) - 1


def mask_with_spans_py(raw: str | None, rules: tuple[MaskRule, ...] = DEFAULT_MASK_RULES):
    """Mask one line in Python and return ``(masked, parameters)``.

    ``parameters`` lists the raw stretches behind the masks of the masked text,
    in order.  Rules 1-6 never match across an earlier mask (their characters
    exclude ``<``), so only the command rule can cover masks; its match then
    stands for the whole raw stretch beneath it.  Used inside Arrow batches
    where positions of matches are needed; ``mask_column`` is the JVM form of
    the same masking.
    """
    if raw is None:
        return None, None
    text = raw
    masks: list[tuple[int, int, str]] = []  # (start, end, raw value) in text coordinates
    for rule in rules:
        matches = [m.span() for m in re.finditer(rule.py_pattern, text)]
        if not matches:
            continue
        token = mask_token(rule.name)
        parts: list[str] = []
        new_masks: list[tuple[int, int, str]] = []
        out_len = 0
        prev = 0
        mi = 0

        def keep_mask(ms: int, me: int, mv: str) -> None:
            nonlocal out_len, prev
            seg = text[prev:ms]
            parts.append(seg)
            out_len += len(seg)
            parts.append(text[ms:me])
            new_masks.append((out_len, out_len + me - ms, mv))
            out_len += me - ms
            prev = me

        for s, e in matches:
            while mi < len(masks) and masks[mi][0] < s:
                keep_mask(*masks[mi])
                mi += 1
            seg = text[prev:s]
            parts.append(seg)
            out_len += len(seg)
            covered: list[str] = []
            cur = s
            while mi < len(masks) and masks[mi][0] < e:
                ms, me, mv = masks[mi]
                covered.append(text[cur:ms])
                covered.append(mv)
                cur = me
                mi += 1
            covered.append(text[cur:e])
            new_masks.append((out_len, out_len + len(token), "".join(covered)))
            parts.append(token)
            out_len += len(token)
            prev = e
        while mi < len(masks):
            keep_mask(*masks[mi])
            mi += 1
        parts.append(text[prev:])
        text = "".join(parts)
        masks = new_masks
    return text, [m[2] for m in masks]


def with_masks_and_parameters(df, raw_col: str = "raw", rules: tuple[MaskRule, ...] = DEFAULT_MASK_RULES):
    """Add ``_masked``, ``_params`` and ``_exact`` computed by JVM expressions.

    Each rule's matches are collected from the text it is applied to; rules
    sharing a mask name get internal names in the chain, so the k-th
    occurrence of a rule's mask in the final text is that rule's k-th match.
    Intermediate texts and match lists are separate columns, so every regex
    runs once per line.  ``_exact`` is false for lines where a rule without a
    boundary guard (the command rule) could match across earlier masks, or
    that already hold mask-like text; those need ``mask_with_spans_py``.
    """
    internal = []
    seen: dict[str, int] = {}
    for rule in rules:
        seen[rule.name] = seen.get(rule.name, 0) + 1
        internal.append(f"{rule.name}{seen[rule.name]}" if seen[rule.name] > 1 else rule.name)
    end, clue = _clues(rules)
    out = df.withColumn("_t", F.col(raw_col)).withColumn("_clue", F.col(raw_col).rlike(clue) if clue else F.lit(True))
    for k, (rule, name) in enumerate(zip(rules, internal)):
        replaced = F.regexp_replace(F.col("_t"), rule.pattern, mask_token(name).replace("$", "\\$"))
        if rule.required:
            replaced = F.when(F.col("_t").contains(rule.required), replaced).otherwise(F.col("_t"))
        if rule.clue and k < end:
            replaced = F.when(F.col("_clue"), replaced).otherwise(F.col("_t"))
        # Matches are collected only where the rule changed the line.
        hits = F.when(F.col("_r") != F.col("_t"), F.regexp_extract_all(F.col("_t"), F.lit(rule.pattern), 0)
                      ).otherwise(F.array().cast("array<string>"))
        out = (out.withColumn("_r", replaced)
                  .withColumn(f"_hits{k}", hits)
                  .withColumn("_t", F.col("_r")).drop("_r"))
    names_re = "|".join(re.escape(n) for n in internal)
    out = out.withColumn("_order", F.regexp_extract_all(F.col("_t"), F.lit(f"<:({names_re}):>"), 1))
    order = F.col("_order")

    def value_at(name_col, i):
        occurrence = F.size(F.filter(F.slice(order, 1, i + 1), lambda y: y == name_col))
        expr = F.lit(None).cast("string")
        for k, name in enumerate(internal):
            expr = F.when(name_col == name, F.element_at(F.col(f"_hits{k}"), occurrence)).otherwise(expr)
        return expr

    masked = F.col("_t")
    for rule, name in zip(rules, internal):
        if name != rule.name:
            masked = F.replace(masked, F.lit(mask_token(name)), F.lit(mask_token(rule.name)))
    risky = F.col(raw_col).contains(MASK_PREFIX)
    for r in rules:
        if BEFORE in r.pattern:
            continue
        if "executed cmd" in r.pattern:
            risky = risky | F.col(raw_col).contains("executed cmd ")
        else:
            risky = F.lit(True)
    hits = [f"_hits{k}" for k in range(len(rules))]
    return (out.withColumn("_params", F.transform(order, value_at))
               .withColumn("_masked", masked)
               .withColumn("_exact", F.coalesce(~risky, F.lit(True)))
               .drop("_t", "_order", "_clue", *hits))
