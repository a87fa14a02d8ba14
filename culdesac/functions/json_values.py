"""JSON and time expressions for the log and the request tables.

Lines are parsed into Spark's VARIANT type with ``try_parse_json``, which is strict JSON.
Objects that it refuses for a NaN, an infinity or a repeated key are read a second way.  Type checks read the variant's own
type with ``schema_of_variant``, so a JSON number and a JSON string stay distinguishable.
All of it runs on the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date, optional time and optional offset, as entry times are written.
ISO_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d{1,9})?)?(?:[Zz]|[+-]\d{2}(?::?\d{2})?)?)?$"
)
_HAS_OFFSET_PATTERN = r"[T ]\d{2}:\d{2}.*(?:[Zz]|[+-]\d{2}(?::?\d{2})?)$"

# Output format of times: ISO-8601 with microseconds and a numeric offset.
ISO_OUTPUT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse text that must be exactly one JSON object; anything else gives NULL.

    ``try_parse_json`` stops after the first complete value, so the text is parsed
    inside an array, ``[text]``: text after the object then fails the parse, unless it
    starts with ',' (the array gets a second element) or ']' (caught by a second
    parse inside an object, run only for such lines).  The object is element 0.
    An object with repeated keys or with NaN, Infinity or -Infinity as numbers has at least ``keys``.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = in_array.isNotNull() & F.try_variant_get(in_array, "$[1]", "variant").isNull()
    closes_then_bracket = text.rlike(r"\}\s*\]")
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    whole = single & F.when(closes_then_bracket, in_object.isNotNull()).otherwise(F.lit(True))
    strict = F.when(whole, F.try_variant_get(in_array, "$[0]", "variant"))
    return F.when(F.startswith(text, F.lit("{")), F.coalesce(strict, _lenient_object(text, keys)))


def _lenient_object(text: Column, keys: Sequence[str]) -> Column:
    """The values of ``keys`` in an object that may hold repeated keys, whose last value counts, and NaN or infinities.

    ``from_json`` accepts both but doesn't mind what follows a value, so the text is read inside two kinds of brackets: nothing
    but white space can follow the object and close both.
    """
    names = {"columnNameOfCorruptRecord": "bad", "allowSingleQuotes": "false"}
    fields = "struct<" + ", ".join(f"`{k}`: variant" for k in keys) + ">"
    in_array = F.from_json(F.concat(F.lit('{"x":['), text, F.lit("]}")), f"x array<{fields}>, bad string", names)
    in_object = F.from_json(F.concat(F.lit('{"x":{"y":'), text, F.lit("}}")), f"x struct<y: {fields}>, bad string", names)
    whole = in_array["bad"].isNull() & in_object["bad"].isNull() & (F.size(in_array["x"]) == 1)
    return F.when(whole, F.call_function("to_variant_object", in_array["x"][0]))


def field(obj: Column, key: str) -> Column:
    """The value under ``key`` as a variant; SQL NULL when the key is absent."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    """The JSON type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID for null, ARRAY<..> or OBJECT<..>; NULL when the value is absent."""
    return F.when(value.isNotNull(), F.schema_of_variant(value))


def is_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == "STRING", F.lit(False))


def is_absent_or_null(value: Column) -> Column:
    return value.isNull() | (json_type(value) == "VOID")


def as_string(value: Column) -> Column:
    """The text of a JSON string value, NULL for anything else."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def is_truthy(value: Column) -> Column:
    """Truthiness of a JSON value: true, a non-zero number, a non-empty string, array
    or object.  Absent keys, null, false, 0, '' , [] and {} are false."""
    t = json_type(value)
    number = t.startswith("BIGINT") | t.startswith("DECIMAL") | t.startswith("DOUBLE") | t.startswith("FLOAT")
    return (
        F.when(value.isNull(), F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        .when(number, F.try_variant_get(value, "$", "double") != 0)
        .when(t == "STRING", F.length(F.try_variant_get(value, "$", "string")) > 0)
        .when(t.startswith("ARRAY"), F.try_variant_get(value, "$[0]", "variant").isNotNull())
        .when(t.startswith("OBJECT"), t != "OBJECT<>")
        .otherwise(F.lit(False))
    )


def whole_number(value: Column) -> Column:
    """A JSON integer as bigint: an integral number or a string of digits.

    NULL for anything else, and for values outside the bigint range.
    """
    t = json_type(value)
    numeric = t.startswith("BIGINT") | t.startswith("DECIMAL") | t.startswith("DOUBLE") | t.startswith("FLOAT")
    as_double = F.try_variant_get(value, "$", "double")
    text = F.try_variant_get(value, "$", "string")
    from_number = F.when(numeric & (as_double == F.floor(as_double)), F.try_variant_get(value, "$", "bigint"))
    from_text = F.when((t == "STRING") & text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
    return F.coalesce(from_number, from_text)


def parse_iso_time(text: Column) -> Column:
    """ISO-8601 text to a timestamp instant; text without an offset is UTC.

    Anything that is not ISO-8601 (such as 'yesterday') gives NULL.
    """
    t = F.regexp_replace(text, ",", ".")
    has_time = t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]")
    with_offset = (
        F.when(~has_time, F.concat(t, F.lit("T00:00:00+00:00")))
        .when(t.rlike(_HAS_OFFSET_PATTERN), t)
        .otherwise(F.concat(t, F.lit("+00:00")))
    )
    return F.when(text.rlike(ISO_TIME_PATTERN), with_offset.try_cast("timestamp"))


def iso_text(ts: Column) -> Column:
    """Timestamp to ISO-8601 text with microseconds and an offset."""
    return F.date_format(ts, ISO_OUTPUT_FORMAT)
