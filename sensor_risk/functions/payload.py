"""Decoding stream payloads: base64, then UTF-8, then JSON, as column expressions.

Objects are parsed into ``map<string,string>``: each value keeps its JSON
text (strings unquoted; a non-finite number token such as NaN comes back as
the quoted text '"NaN"'), which tells absent, null, numeric and other
values apart without a per-row Python parser. Other JSON values are
classified with ``try_parse_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Standard base64: groups of four from A-Z a-z 0-9 + /, with '=' padding only at the end.
BASE64_PATTERN = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
# A decimal number written as text.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false",
                "allowNumericLeadingZeros": "false"}
# Non-finite number tokens and the text they come back as from a map value.
NON_FINITE = {'"NaN"': float("nan"), '"Infinity"': float("inf"), '"-Infinity"': float("-inf")}
NON_FINITE_TOKENS = ("NaN", "Infinity", "-Infinity")


def base64_ok(data: Column) -> Column:
    return F.coalesce(data.rlike(BASE64_PATTERN), F.lit(False))


def decoded_text(data: Column) -> Column:
    """UTF-8 text of the payload, or null when it is not valid base64 or UTF-8."""
    raw = F.when(base64_ok(data), F.try_to_binary(data, F.lit("base64")))
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def one_json_value(text: Column) -> Column:
    """The text when it is exactly one JSON value, else null.

    The parser stops after the first value; what follows shows only when the
    text is put inside a list and inside an object.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", JSON_OPTIONS)
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", JSON_OPTIONS)
    alone = (F.size(listed) == 1) & (F.size(held) == 1) & F.map_contains_key(held, F.lit("v"))
    return F.when(F.coalesce(alone, F.lit(False)), text)


def trimmed(text: Column) -> Column:
    """Without the white space that JSON allows around a value."""
    return F.btrim(text, F.lit(" \t\r\n"))


def object_map(text: Column) -> Column:
    """The payload as map<string,string> when it is a JSON object, else null."""
    return F.when(trimmed(text).startswith("{"), F.from_json(trimmed(text), "map<string,string>", JSON_OPTIONS))


def parsed_variant(text: Column, obj: Column) -> Column:
    """Non-object payloads as a variant (null when not valid JSON)."""
    return F.when(obj.isNull(), F.try_parse_json(text))


def json_kind(text: Column, obj: Column, variant: Column) -> Column:
    """object, array, string, number, boolean or null; null when not JSON."""
    schema = F.schema_of_variant(variant)
    array_text = F.when(trimmed(text).startswith("["), F.from_json(text, "array<string>", JSON_OPTIONS))
    return (F.when(obj.isNotNull(), F.lit("object"))
            .when(variant.isNotNull(),
                  F.when(schema.startswith("OBJECT"), F.lit("object"))
                  .when(schema.startswith("ARRAY"), F.lit("array"))
                  .when(schema == "STRING", F.lit("string"))
                  .when(schema == "BOOLEAN", F.lit("boolean"))
                  .when(schema == "VOID", F.lit("null"))
                  .otherwise(F.lit("number")))
            .when(array_text.isNotNull(), F.lit("array"))
            .when(trimmed(text).isin(*NON_FINITE_TOKENS), F.lit("number")))


def is_empty_value(text: Column, kind: Column, obj: Column, variant: Column) -> Column:
    """null, false, 0, '', {} or []."""
    return F.coalesce(
        (kind == "null")
        | ((kind == "boolean") & (F.try_variant_get(variant, "$", "boolean") == F.lit(False)))
        | ((kind == "number") & (F.try_variant_get(variant, "$", "double") == F.lit(0.0)))
        | ((kind == "string") & (F.try_variant_get(variant, "$", "string") == F.lit("")))
        | ((kind == "object") & (F.size(obj) == 0))
        | ((kind == "array") & (F.json_array_length(text) == 0)),
        F.lit(False))


def field_present(obj: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(obj, F.lit(key)), F.lit(False))


def field_number(obj: Column, key: str) -> Column:
    """The field as a double: numbers and numeric text; NaN and infinities kept;
    null for a JSON null or any other value (absence is handled by the caller)."""
    raw = obj.getItem(key)
    value = F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))
    for token, number in NON_FINITE.items():
        value = value.when(raw == token, F.lit(number))
    return value


def field_text(obj: Column, key: str) -> Column:
    """The field's JSON text (strings unquoted), null when absent or null."""
    return obj.getItem(key)
