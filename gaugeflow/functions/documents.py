"""Strict JSON parsing against a declared schema.

`from_json` is too permissive for untrusted feeds: it accepts trailing text and coerces numbers and
objects in string fields to strings. These functions use Spark's variant type instead, which
preserves each value's JSON type.

A schema is a scalar type name, a one-element list containing an array's element schema, or a dict
that maps each JSON key of an object to its column name and schema.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    schema_of_variant,
    struct,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

JsonSchema = str | list | dict

# A scalar that the service sends as either a number or a string. It is stored as a string.
NUMBER_OR_TEXT = "number or text"


def parse_json(text: Column, path: str = "", as_type: str = "variant") -> Column:
    """Return the value at `path` (e.g. `.items`), or null unless `text` is exactly one JSON value.

    Spark ignores anything after the first value, so the text is wrapped in an array with its own
    hash appended as a sentinel. The sentinel is the second element only if there is no trailing
    content.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))

    def extract_value(parsed: Column) -> Column:
        is_single_value = try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return when(is_single_value, try_variant_get(parsed, f"$[0]{path}", as_type))

    # Bind the parsed value to a lambda variable so it is evaluated once for both lookups.
    return get(transform(array(wrapped), extract_value), 0)


def is_valid_json(text: Column) -> Column:
    """Check whether `text` is valid UTF-8 containing exactly one complete JSON value."""
    return text.isNotNull() & is_valid_utf8(text) & parse_json(text).isNotNull()


def decode_payload(payload: Column) -> Column:
    """Decode a message payload as UTF-8, replacing invalid bytes with the SUB control character.

    JSON forbids that character, so a malformed payload still fails validation after decoding.
    """
    text = payload.cast("string")
    substituted_text = translate(
        make_valid_utf8(text), "\N{REPLACEMENT CHARACTER}", "\N{SUBSTITUTE}"
    )
    return when(is_valid_utf8(text), text).otherwise(substituted_text)


def columns_ddl(schema: dict) -> str:
    """Return the DDL string for the decoded columns of an object schema."""
    return ", ".join(
        f"{name} {_column_type(field_schema)}" for name, field_schema in schema.values()
    )


def intermediate_type(schema: JsonSchema) -> str:
    """Return the Spark type for the initial parse: arrays and structs with mostly variant leaves.

    Strings are read as binary. No other JSON type casts to binary, so they need no further check.
    """
    if isinstance(schema, dict):
        fields = (
            f"`{key}` {intermediate_type(field_schema)}"
            for key, (_, field_schema) in schema.items()
        )
        return f"struct<{', '.join(fields)}>"
    if isinstance(schema, list):
        return f"array<{intermediate_type(schema[0])}>"
    return "binary" if schema == "string" else "variant"


def decode_fields(parsed: Column, schema: dict) -> list[Column]:
    """Decode an object parsed with `intermediate_type` into typed columns."""
    return [
        decode(parsed[key], field_schema).alias(name)
        for key, (name, field_schema) in schema.items()
    ]


def decode(parsed: Column, schema: JsonSchema) -> Column:
    """Cast a value parsed with `intermediate_type` to its schema. Type mismatches become null."""
    if isinstance(schema, dict):
        return when(parsed.isNotNull(), struct(*decode_fields(parsed, schema)))
    if isinstance(schema, list):
        return transform(parsed, lambda element: decode(element, schema[0]))
    return _decode_scalar(parsed, schema)


def encode(value: Column, schema: JsonSchema) -> Column:
    """Map column names back to their JSON keys for `to_json`. This is the inverse of `decode`."""
    if isinstance(schema, dict):
        fields = [
            encode(value[name], field_schema).alias(key)
            for key, (name, field_schema) in schema.items()
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(schema, list):
        return transform(value, lambda element: encode(element, schema[0]))
    return value


def _column_type(schema: JsonSchema) -> str:
    if isinstance(schema, dict):
        return f"struct<{columns_ddl(schema)}>"
    if isinstance(schema, list):
        return f"array<{_column_type(schema[0])}>"
    return "string" if schema == NUMBER_OR_TEXT else schema


def _decode_scalar(value: Column, scalar_type: str) -> Column:
    if scalar_type == "string":
        return value.try_cast("binary").cast("string")
    json_type = schema_of_variant(value)
    if scalar_type == "boolean":
        return when(json_type == "BOOLEAN", value.try_cast(scalar_type))
    number = when(~json_type.isin("STRING", "BOOLEAN"), value.try_cast("double"))
    if scalar_type == "double":
        return number
    if scalar_type == "int":
        return when(number % 1 == 0, number.try_cast("int"))
    if scalar_type == NUMBER_OR_TEXT:
        return when(
            (json_type == "STRING") | number.isNotNull(), value.try_cast("string")
        )
    raise ValueError(f"unknown scalar type in a JSON shape: {scalar_type!r}")
