"""Typed access to JSON values held as Spark variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_body(body: Column) -> Column:
    """Parse a JSON text into a variant; null for malformed text.

    Bare ``NaN`` and duplicate object keys count as malformed.
    """
    return F.try_parse_json(body)


# Everything up to the next number outside strings, then the number.  The
# possessive quantifiers (``++``, ``*+``) keep long texts from using up the stack.
_NUMBER = r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def with_quoted_numbers(text: Column) -> Column:
    """A JSON text with its numbers as strings, so that a reader leaves them as written."""
    return F.regexp_replace(text, _NUMBER, '$1"$2"')


def element_texts(text: Column) -> Column:
    """The JSON text of each element of an array; null for any other root."""
    return F.from_json(text, "array<string>", {"allowNonNumericNumbers": "false"})


def object_texts(text: Column) -> Column:
    """For each element of an array of objects, the text of its values by key."""
    return F.from_json(text, "array<map<string,string>>", {"allowNonNumericNumbers": "false"})


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; null for any other root."""
    return F.try_variant_get(v, "$", "array<variant>")


def json_type(v: Column) -> Column:
    """JSON type name of a variant: object, array, string, number, boolean, null.

    SQL null (an absent value) stays null.
    """
    return type_of_schema(F.schema_of_variant(v), v.isNull())


def type_of_schema(schema: Column, is_null: Column) -> Column:
    """JSON type name from a variant's ``schema_of_variant`` text.

    ``is_null`` marks SQL null (an absent value), which has no type.
    """
    return (
        F.when(is_null, F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == F.lit("STRING"), F.lit("string"))
        .when(schema == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(schema == F.lit("VOID"), F.lit("null"))
        .otherwise(F.lit("number"))
    )


def field(v: Column, name: str) -> Column:
    """The value under a top-level key as a variant; SQL null when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def text_of(value: Column, vtype: Column, literal: Column | None = None) -> Column:
    """Text of a JSON value: strings unquoted, numbers as written, others as JSON.

    ``literal`` is the value's source text when known (numbers keep the form
    they were written in, e.g. ``47.0``); JSON null and absent give null.
    """
    as_string = F.try_variant_get(value, "$", "string")
    number = F.coalesce(literal, as_string) if literal is not None else as_string
    return (
        F.when(vtype == F.lit("string"), as_string)
        .when(vtype == F.lit("number"), number)
        .when(vtype == F.lit("boolean"), as_string)
        .when(vtype.isin("object", "array"), F.to_json(value))
    )


def python_text(value: Column, vtype: Column, literal: Column | None = None) -> Column:
    """The text the catalog job's ``str(x)`` gives for a decoded JSON value.

    Booleans read ``True``/``False`` and JSON null ``None``; strings and
    numbers as in ``text_of``.
    """
    base = text_of(value, vtype, literal)
    return (
        F.when(vtype == F.lit("boolean"), F.when(base == F.lit("true"), F.lit("True")).otherwise(F.lit("False")))
        .when(vtype == F.lit("null"), F.lit("None"))
        .otherwise(base)
    )


def is_truthy(value: Column, vtype: Column, text: Column) -> Column:
    """Python truthiness of a decoded JSON value (absent counts as falsy)."""
    return (
        F.when(vtype.isNull() | (vtype == F.lit("null")), F.lit(False))
        .when(vtype == F.lit("string"), text != F.lit(""))
        .when(vtype == F.lit("number"), F.coalesce(text.try_cast("double") != F.lit(0.0), F.lit(True)))
        .when(vtype == F.lit("boolean"), text == F.lit("true"))
        .otherwise(~F.to_json(value).isin("[]", "{}"))
    )
