"""Configuration values shared by the masking, mining and enrichment steps.

Configuration is passed around as frozen values, never loaded from a file
beside the code, so executors always see exactly what the caller chose.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Characters that may not touch a masked value on either side (rules 1-6).
ALNUM_CLASS = "[A-Za-z0-9]"
BEFORE = f"(?<!{ALNUM_CLASS})"
AFTER = f"(?!{ALNUM_CLASS})"


@dataclass(frozen=True)
class MaskRule:
    """One masking rule: every match of ``pattern`` becomes ``<:name:>``.

    ``pattern`` is a Java regular expression (Spark ``regexp_replace``);
    ``py_pattern`` is the same rule in Python ``re`` syntax, used where the
    positions of matches are needed.
    """

    name: str
    pattern: str
    py_pattern: str
    # A literal every match contains; lines without it skip the rule's regex.
    required: str | None = None
    # A pattern found in every line that the rule changes, for rules that change few lines:
    # one look for it spares the others all these rules.
    clue: str | None = None
    # The rule in RE2 syntax, where letters and digits are the only word characters of the text.
    quick: str | None = None
    # For rules without ``quick``: an RE2 pattern found in every line that the rule changes.
    rare: str | None = None


def _bounded(core: str, start: str) -> str:
    """``core`` between boundaries; ``start``, of fixed length, rules most places out before the costlier look back."""
    return f"(?={start}){BEFORE}(?:{core}){AFTER}"


# The seven masking rules, applied in this order; each rule sees the output of
# the previous one.  Rules 1-6 only match between non-alphanumeric characters or
# line edges.  Digits are ASCII 0-9 only.
#   1 ID   four or more colon-separated groups of 2+ lowercase hex digits
#   2 IP   four dot-separated groups of 1-3 digits
#   3 SEQ  three or more runs of 6+ lowercase hex digits, each optionally followed by a space
#   4 SEQ  four or more runs of 4 uppercase hex digits, each optionally followed by a space
#   5 HEX  0x followed by hex digits of either case
#   6 NUM  digits with an optional sign
#   7 CMD  the shortest double-quoted text right after "executed cmd "
#
# The repeated groups are possessive: they never step back, so a long dump costs
# linear time and no stack.  In exchange each group states where it may end.
_ENDS = f"(?!{ALNUM_CLASS})"
_LOW = "[0-9a-f]{6,}+"
_UP = "(?:[0-9A-F]{4})++"
_ID = f"[0-9a-f]{{2,}}+(?::[0-9a-f]{{2,}}+{_ENDS}){{3,}}+"
_IP = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
# Three runs of six may also stand together without a space.
_SEQ_LOWER = (f"(?=[0-9a-f]{{18,}}+{_ENDS}|[0-9a-f]{{12,}}+ {_LOW}{_ENDS}|{_LOW} [0-9a-f]{{12,}}+{_ENDS}"
              f"|{_LOW} {_LOW} {_LOW}{_ENDS}){_LOW}(?: {_LOW}{_ENDS})*+(?: {_ENDS})?")
_SEQ_UPPER = (f"(?=(?:[0-9A-F]{{4}} ?){{3}}{_UP}{_ENDS}){_UP}{_ENDS}(?: {_UP}{_ENDS})*+(?: {_ENDS})?")
_HEX = "0x[0-9a-fA-F]+"
_NUM = "[-+]?[0-9]+"
# Java's "." stops at \n, \r, \u0085, \u2028 and \u2029; the Python twin says so explicitly.
_CMD_JAVA = '(?<=executed cmd )".+?"'
_CMD_PY = '(?<=executed cmd )"[^\n\r\u0085\u2028\u2029]+?"'

# What a line with an ID or SEQ holds: three colons between hex digits, two runs of six (or one
# of 18), or twelve uppercase digits in fours.  It starts with the digit, which finds places faster than a look ahead.
_LONG_HEX = (f"[0-9a-fA-F](?<!{ALNUM_CLASS}[0-9a-fA-F])(?:[0-9a-f]++:[0-9a-f]++:[0-9a-f]++:"
             "|[0-9a-f]{5,}+(?: [0-9a-f]{6}|(?<=[0-9a-f]{18}))|[0-9A-F]{3} ?[0-9A-F]{4} ?[0-9A-F]{4})")

# The same without looks around, so it finds a few lines more.
_MAYBE_LONG_HEX = ("[0-9a-f]:[0-9a-f]+:[0-9a-f]+:[0-9a-f]|[0-9a-f]{6} [0-9a-f]{6}|[0-9a-f]{18}"
                   "|(?:[0-9A-F]{4} ?){3}[0-9A-F]{4}")

DEFAULT_MASK_RULES: tuple[MaskRule, ...] = (
    MaskRule("ID", *[_bounded(_ID, "[0-9a-f]{2}")] * 2, clue=_LONG_HEX, rare=_MAYBE_LONG_HEX),
    MaskRule("IP", *[_bounded(_IP, "[0-9]")] * 2, quick=rf"\b{_IP}\b"),
    MaskRule("SEQ", *[_bounded(_SEQ_LOWER, "[0-9a-f]{6}")] * 2, clue=_LONG_HEX, rare=_MAYBE_LONG_HEX),
    MaskRule("SEQ", *[_bounded(_SEQ_UPPER, "[0-9A-F]{4}")] * 2, clue=_LONG_HEX, rare=_MAYBE_LONG_HEX),
    MaskRule("HEX", *[_bounded(_HEX, "0x")] * 2, "0x", quick=rf"\b{_HEX}\b"),
    MaskRule("NUM", *[_bounded(_NUM, "[-+0-9]")] * 2, quick=r"(?:\B[-+])?\b[0-9]+\b"),
    MaskRule("CMD", _CMD_JAVA, _CMD_PY, "executed cmd ", rare="executed cmd "),
)

MASK_PREFIX = "<:"
MASK_SUFFIX = ":>"
WILDCARD = "<*>"

# The mask names, each once, in rule order.
MASK_NAMES: tuple[str, ...] = ("ID", "IP", "SEQ", "HEX", "NUM", "CMD")


@dataclass(frozen=True)
class MiningConfig:
    """Settings of the template miner.

    sim_th: share of equal positions needed to join a cluster.
    depth, prefix_tokens: the block key is the token count plus the first
        ``prefix_tokens`` tokens (``depth`` - 3 by default, one for depth 4).
    max_children: distinct leading tokens kept per token count before the rest
        share the wildcard branch.
    max_clusters: clusters that one online miner holds, over all its blocks; the
        least recently matched is forgotten.  Batch mining keeps every cluster.
    extra_delimiters: characters that split tokens besides white space.
    similarity: "positional" (equal positions / length) or "jaccard"
        (token-set intersection / union).
    groups: parts into which every block is dealt by a hash of the token list.
        The number is the same for all blocks, so the part of a list, and with
        it the result, does not depend on how many other lines there are.
    """

    sim_th: float = 0.4
    depth: int = 4
    max_children: int = 100
    max_clusters: int = 1024
    extra_delimiters: tuple[str, ...] = ("_",)
    mask_rules: tuple[MaskRule, ...] = field(default=DEFAULT_MASK_RULES)
    similarity: str = "positional"
    prefix_tokens: int | None = None
    groups: int = 32

    @property
    def lead_tokens(self) -> int:
        if self.prefix_tokens is not None:
            return self.prefix_tokens
        return max(self.depth - 3, 1)
