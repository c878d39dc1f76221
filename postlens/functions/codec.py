"""JSON and binary encodings of post records and message values."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.text import _col

# The four string fields a post carries on the wire.
WIRE_FIELDS = ("url", "author", "timestamp", "content")

_LONGEST = str((1 << 31) - 1)


def value_text(value: Column | str) -> Column:
    """Message bytes read as UTF-8 text (bytes are not validated)."""
    return _col(value).cast("string")


def parse_wire(value: Column | str) -> Column:
    """Parse message bytes as a JSON post object into a struct of the four wire fields.

    NULL unless the whole text is exactly one JSON object in standard notation.
    Fields match case-sensitively, unknown keys are ignored, and a non-string
    field value gives its JSON text, numbers as Spark writes them.

    The text is read as the first element of an array with an end mark behind
    it, so anything after the object spoils the array or adds an element.  The
    mark is new each time, so that no message can hold it.
    """
    text, end = value_text(value), uuid.uuid4().hex
    fields = [T.StructField(f, T.StringType()) for f in (*WIRE_FIELDS, end)]
    framed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{end}":"1"}}]')),
        T.ArrayType(T.StructType(fields)),
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": _LONGEST},
    )
    whole = (F.size(framed) == 2) & (F.get(framed, F.lit(1)).getField(end) == "1") & text.rlike(r"\A[ \t\r\n]*\{")
    first = F.get(framed, F.lit(0))
    return F.when(whole & first.isNotNull(), F.struct(*(first.getField(f).alias(f) for f in WIRE_FIELDS)))


def is_json_object(value: Column | str, parsed: Column) -> Column:
    """True when ``value`` is valid UTF-8 and ``parsed``, its parsed form, is an object."""
    return F.coalesce(F.is_valid_utf8(value_text(value)), F.lit(False)) & parsed.isNotNull()


def to_json_bytes(*cols: Column) -> Column:
    """Encode columns, in order, as a UTF-8 JSON object; NULLs are written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")


def base64_text(value: Column | str) -> Column:
    """Standard base64 with '=' padding and no line breaks; NULL stays NULL."""
    return F.regexp_replace(F.base64(_col(value)), r"[\r\n]", "")


def json_safe_text(value: Column | str) -> Column:
    """Valid UTF-8 bytes become their text; other bytes become base64."""
    text = value_text(value)
    return F.when(F.is_valid_utf8(text), text).otherwise(base64_text(value))
