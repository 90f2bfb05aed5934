"""Plain-Python versions of the reports, row by row, used to check the Spark jobs.

They are deliberately naive: one Python loop over all rows, the standard
``json`` module and ``re``.  They share nothing with the library.
"""

from __future__ import annotations

import base64
import binascii
import collections
import hashlib
import json
import re
from datetime import datetime, timezone

# Masking rules in their plain form; the first six may not touch ASCII letters or digits.
MASKS = [("ID", "([0-9a-f]{2,}:){3,}[0-9a-f]{2,}"), ("IP", r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"),
         ("SEQ", "([0-9a-f]{6,} ?){3,}"), ("SEQ", "([0-9A-F]{4} ?){4,}"), ("HEX", "0x[0-9a-fA-F]+"), ("NUM", "[-+]?[0-9]+")]
COMMAND = '(?<=executed cmd )".+?"'

KNOWN_LEVELS = {"INFO", "WARN", "ERROR", "DEBUG"}
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$")
# Characters with the Unicode White_Space property (str.isspace also counts \x1c-\x1f).
UNICODE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F)


def ustrip(s: str) -> str:
    return s.strip(UNICODE_SPACE)


def _reject_constant(_):
    raise ValueError("not JSON")


def loads_strict(text):
    return json.loads(text, parse_constant=_reject_constant)


def json_object(raw):
    if raw is None:
        return None
    t = ustrip(raw)
    if not t.startswith("{"):
        return None
    try:
        v = loads_strict(t)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def json_any(text):
    if text is None:
        return None, False
    try:
        return loads_strict(ustrip(text)), True
    except (ValueError, RecursionError):
        return None, False


def as_str(v):
    return v if isinstance(v, str) else None


def as_long(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def parse_ts(s):
    if not isinstance(s, str) or not ISO.match(s):
        return None
    t = s.replace("Z", "+00:00")
    m = re.match(r"^(.*T[0-9:]{8})(\.[0-9]+)?([+-].*)$", t)
    frac = (m.group(2) or ".0")[1:7].ljust(6, "0")
    try:
        dt = datetime.fromisoformat(f"{m.group(1)}.{frac}{m.group(3)}")
    except ValueError:
        return None
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def fields(raw):
    o = json_object(raw)
    if o is None:
        return dict(ts=None, service=None, level=None, event=None, request_id=None, user_id=None,
                    error_type=None, error_message=None)
    err = o.get("error")
    if isinstance(err, dict):
        et, em = as_str(err.get("type")), as_str(err.get("message"))
    else:
        et, em = None, as_str(err)
    return dict(ts=parse_ts(o.get("ts")), service=as_str(o.get("service")), level=as_str(o.get("lvl")),
                event=as_str(o.get("event")), request_id=as_str(o.get("request_id")),
                user_id=as_str(o.get("user_id")), error_type=et, error_message=em)


def mask(raw):
    text = raw
    for name, pattern in MASKS:
        text = re.sub(f"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])", f"<:{name}:>", text)
    return re.sub(COMMAND, "<:CMD:>", text)


_TOKEN_SPLIT = re.compile("[" + re.escape(UNICODE_SPACE) + "_]+")


def tokens(raw):
    return [t for t in _TOKEN_SPLIT.split(mask(raw)) if t]


def signature(raw):
    return " ".join(tokens(raw))


def utc_date(ts):
    return ts.date()


def naive_utc(ts):
    if ts.tzinfo is not None:
        return ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def rank_desc(counts: dict) -> dict:
    values = sorted(counts.values(), reverse=True)
    first = {}
    for i, v in enumerate(values):
        first.setdefault(v, i + 1)
    return {k: first[v] for k, v in counts.items()}


def masked_template_counts(rows):
    c = collections.Counter(signature(r["raw"]) for r in rows)
    ranks = rank_desc(c)
    return {k: (v, ranks[k]) for k, v in c.items()}


def decode_b64(s):
    if s is None or not re.fullmatch(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", s):
        return None
    try:
        text = base64.b64decode(s, validate=True).decode("utf-8")
    except (binascii.Error, UnicodeDecodeError):
        return None
    return text[:-1] if text.endswith("\n") else text


def md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def reply_outcome(row):
    errs = row["attempt_errors"]
    for i, e in enumerate(errs):
        if e is None or "ThrottlingException" not in e:
            return "error", i + 1, None
    if len(errs) >= 5:
        return "throttled", 5, None
    attempts = len(errs) + 1
    body, ok = json_any(row["body"])
    text = None
    if ok and isinstance(body, dict):
        content = body.get("content")
        if isinstance(content, list) and content and isinstance(content[0], dict):
            text = as_str(content[0].get("text"))
    if text is None:
        return "error", attempts, None
    v, ok = json_any(text)
    t = ustrip(text)
    kind = row["kind"]
    good = False
    if ok:
        if kind in ("analysis", "triage"):
            good = isinstance(v, list) and t.startswith("[")
        elif kind in ("patterns", "actions"):
            good = isinstance(v, dict) and isinstance(v.get(kind), list)
    return ("ok" if good else "bad_reply"), attempts, text
