"""Strict JSON handling of request lines, service replies and response bodies.

Spark's ``try_parse_json`` already refuses single quotes, ``NaN``, leading
zeros and keys repeated within one object, but it stops after the first value
and ignores what follows.  The text is therefore parsed as the content of ``[text]``
and of ``[text,0]``, which must have exactly one and two elements: whatever
follows the value would have to close the array in one case and continue it in
the other, so a line is JSON only when it holds one value and nothing else.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space stripped from both ends of a line: every character that
# Python's str.isspace() accepts (ASCII controls, separators, Unicode spaces).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(text: Column | str) -> Column:
    """``text`` without Unicode white space at either end."""
    return F.btrim(_c(text), F.lit(WHITE_SPACE))


def parse_strict(text: Column | str) -> Column:
    """The variant of ``text`` when it is exactly one strict JSON value, else null.

    Surrounding white space must already be stripped.
    """
    t = _c(text)
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))), "$", "array<variant>")
    followed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), t, F.lit(",0]"))), "$", "array<variant>")
    return F.when((F.size(alone) == 1) & (F.size(followed) == 2), F.try_parse_json(t))


def variant_type(v: Column) -> Column:
    """The JSON kind of a variant: ``OBJECT``, ``ARRAY``, ``STRING``, ``VOID``, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)


def member(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant; null when the path does not exist."""
    return F.try_variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(variant_type(v) == F.lit("OBJECT"), F.lit(False))


def is_object_text(stripped: Column, parsed: Column) -> Column:
    """Whether stripped text that parsed as strict JSON is an object.

    Valid JSON is an object exactly when its text starts with ``{``, which
    spares computing the schema of the whole document.
    """
    return F.coalesce(parsed.isNotNull() & stripped.startswith("{"), F.lit(False))


def string_at(v: Column, path: str) -> Column:
    """The string at ``path``; null when absent or not a JSON string."""
    m = member(v, path)
    return F.when(variant_type(m) == F.lit("STRING"), F.try_variant_get(m, "$", "string"))


_NUMBER_KINDS = ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def number_at(v: Column, path: str) -> Column:
    """The number at ``path`` as a double; null when absent or not a number."""
    m = member(v, path)
    return F.when(variant_type(m).isin(*_NUMBER_KINDS), F.try_variant_get(m, "$", "double"))


def line_status(text: Column | str, stripped: Column | None = None, parsed: Column | None = None) -> Column:
    """Classify a request line as ``blank``, ``malformed``, ``bad_shape`` or ``valid``.

    A valid line is one JSON object whose ``headerInfo``, when present, is an
    object too.  ``stripped`` and ``parsed`` may be passed when the caller has
    already computed them as columns, so the line is parsed only once.
    """
    stripped = strip_ws(text) if stripped is None else stripped
    v = parse_strict(stripped) if parsed is None else parsed
    header = member(v, "$.headerInfo")
    shape_ok = is_object_text(stripped, v) & (header.isNull() | is_object(header))
    return (
        F.when(_c(text).isNull() | (F.length(stripped) == 0), F.lit("blank"))
        .when(v.isNull(), F.lit("malformed"))
        .when(~shape_ok, F.lit("bad_shape"))
        .otherwise(F.lit("valid"))
    )


def request_id_of(v: Column, text: Column | str) -> Column:
    """``headerInfo.requestId`` of the valid request ``text`` parsed as ``v``, else ``unknown``.

    A string is taken as it is and a number as it is written in the text (``1.50``
    stays ``1.50``); anything else, a null included, gives ``unknown``.
    """
    path = "$.headerInfo.requestId"
    kind = variant_type(member(v, path))
    # Parsing drops trailing zeros, so numbers are quoted and read again as strings.
    quoted = F.regexp_replace(strip_ws(text), r'("requestId"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    return (
        F.when(kind == F.lit("STRING"), F.try_variant_get(v, path, "string"))
        .when(kind.isin(*_NUMBER_KINDS), F.try_variant_get(F.try_parse_json(quoted), path, "string"))
        .otherwise(F.lit("unknown"))
    )


def is_json(text: Column | str) -> Column:
    """Whether ``text``, apart from surrounding white space, is one JSON value."""
    return F.coalesce(parse_strict(strip_ws(text)).isNotNull(), F.lit(False))


def fingerprint(text: Column | str) -> Column:
    """A SHA-256 fingerprint, used as a compact join and dedupe key for long text."""
    return F.sha2(_c(text), 256)


@F.udf(returnType=T.StringType(), useArrow=False)
def pretty_json(text: str | None, text_is_json: bool) -> str:
    """Indent JSON text by two spaces; other text becomes one JSON string.

    Used only for the human-readable audit report.  Rows go to Python in small
    batches, not Arrow's 10,000 at a time, so long texts do not fill its memory.
    """
    if text is None:
        return "null"
    if text_is_json:
        try:
            return json.dumps(json.loads(text.strip()), indent=2, ensure_ascii=False)
        except (ValueError, RecursionError):
            pass  # Python reads fewer texts than Spark, such as very deep ones
    return json.dumps(text, ensure_ascii=False)
