"""Column functions over JSON text, built on Spark's VARIANT type.

``json_object(text)`` yields a VARIANT only when the text, trimmed of outer
white space, is exactly one JSON object; anything else gives null.  Spark's
JSON parser reads the first value and ignores what follows it, so the text is
parsed twice inside two different wrappers: ``[text]`` must be a one-element
array holding an object, and ``{"k": text}`` must parse.  Trailing content
after the object then breaks one of the two (a ``]`` breaks the object
wrapper, anything else breaks the array wrapper or adds an element).

Field getters return a value only when its JSON type is the one asked for: a
number is never read as a string, and a count written as text is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property (str.isspace also
# accepts the separators U+001C..U+001F, which are not White_Space).
UNICODE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F)


def strip_outer_space(col: Column) -> Column:
    """The text without Unicode white space at either end."""
    return F.btrim(col, F.lit(UNICODE_SPACE))


def is_blank(col: Column) -> Column:
    """True when the text is empty or only Unicode white space."""
    return strip_outer_space(col) == ""


def _parse(text: Column) -> Column:
    # A repeated key keeps its last value only with this setting; make sure the
    # session that will run the expression has it.
    spark = SparkSession.getActiveSession()
    if spark is not None:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def json_value(text: Column) -> Column:
    """VARIANT of the text when it is exactly one JSON value, else null."""
    t = strip_outer_space(text)
    arr = _parse(F.concat(F.lit("["), t, F.lit("]")))
    one = F.try_variant_get(arr, "$[1]", "variant").isNull() & F.try_variant_get(arr, "$[0]", "variant").isNotNull()
    first = F.try_variant_get(arr, "$[0]", "variant")
    # Only a ']' can end the array wrapper early, so text without one needs no second parse.
    closes_early = F.when(t.contains("]"), _parse(F.concat(F.lit('{"k":'), t, F.lit("}"))).isNull()).otherwise(False)
    return F.when(one & ~closes_early, first)


def json_object(text: Column) -> Column:
    """VARIANT of the text when it is exactly one JSON object, else null."""
    # Other text is blanked out beforehand: within a condition, Spark would parse again for each mention of the value.
    return json_value(F.when(strip_outer_space(text).startswith("{"), text))


def json_array(text: Column) -> Column:
    """VARIANT of the text when it is exactly one JSON array, else null."""
    t = strip_outer_space(text)
    v = json_value(text)
    return F.when(t.startswith("["), v)


def variant_type(v: Column) -> Column:
    """Spark's type name of a VARIANT value: STRING, BIGINT, OBJECT<...>, ..."""
    return F.schema_of_variant(v)


def json_kind(v: Column) -> Column:
    """JSON type of a VARIANT value: string, number, boolean, null, object or array."""
    t = variant_type(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .when(t.startswith("DECIMAL") | t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"), "number")
            .otherwise("other"))


def field(v: Column, key: str) -> Column:
    """The VARIANT value under a top-level key (null when missing)."""
    return F.try_variant_get(v, _path(key), "variant")


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def as_string(value: Column) -> Column:
    """The string when the VARIANT holds a JSON string, else null."""
    return F.when(variant_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def as_long(value: Column) -> Column:
    """The number when the VARIANT holds a JSON integer within 64 bits, else null."""
    return F.when(variant_type(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def string_field(v: Column, key: str) -> Column:
    return as_string(field(v, key))


def long_field(v: Column, key: str) -> Column:
    return as_long(field(v, key))


def string_elements(value: Column) -> Column:
    """The string elements of a JSON array, in order; null when not an array."""
    arr = F.try_variant_get(value, "$", "array<variant>")
    return F.when(variant_type(value).startswith("ARRAY"),
                  F.transform(F.filter(arr, lambda e: variant_type(e) == "STRING"),
                              lambda e: F.try_variant_get(e, "$", "string")))
