"""Strict JSON parsing and typed value extraction.

JSON is parsed as a variant, which distinguishes a missing key from an explicit null, and the number 5 from the
string "5". This module works around two behaviours of Spark's parser:

* It stops after the first value and ignores trailing content. The input is therefore wrapped in an array and
  followed by a marker, which is the second element only if the input was exactly one complete value. The marker
  contains a random token, so the input cannot spoof it.
* It rejects objects with duplicate keys, although they are valid JSON. Such input falls back to being parsed as a
  struct of the selected fields, which keeps the last value of each key. The field values are preserved unchanged.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

# The keys to extract from an object, each mapped to its nested fields if it is an object itself.
Fields = Mapping[str, "Fields | None"]

_MARKER = "end_of_document"
_TOKEN = secrets.token_hex(12)
_MARKER_OBJECT = f'{{"{_MARKER}":"{_TOKEN}"}}'
_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Path of the parsed value within the result of `extract_document`.
DOCUMENT_PATH = "$[0]"


def _struct_type(fields: Fields) -> str:
    field_ddls = (
        f"{name} {_struct_type(nested) if nested else 'VARIANT'}"
        for name, nested in fields.items()
    )
    return f"STRUCT<{', '.join(field_ddls)}>"


def _as_variant(struct: str, fields: Fields) -> str:
    """Convert a struct of type `_struct_type` to a variant object, omitting missing keys."""
    entries = (
        f"'{name}', {_as_variant(f'{struct}.{name}', nested) if nested else f'{struct}.{name}'}"
        for name, nested in fields.items()
    )
    non_null_entries = (
        f"map_filter(map({', '.join(entries)}), (key, value) -> value IS NOT NULL)"
    )
    return f"IF({struct} IS NULL, NULL, to_variant_object({non_null_entries}))"


def _parse_as_structs(wrapped_json: str, schema: str) -> str:
    return f"IF(json_array_length({wrapped_json}) = 2, from_json({wrapped_json}, '{schema}', {_STRICT}), NULL)"


def _is_marker(variant: str, path: str) -> str:
    return f"{text_at(variant, f'{path}.{_MARKER}')} = '{_TOKEN}'"


def parse_document(text: str, fields: Fields) -> str:
    """Parse text expected to be a single JSON value. Pass the resulting column to `extract_document`."""
    wrapped_json = f"concat('[', {text}, ',{_MARKER_OBJECT}]')"
    all_fields = {**fields, _MARKER: None}
    structs = _parse_as_structs(wrapped_json, f"ARRAY<{_struct_type(all_fields)}>")
    fallback = f"to_variant_object(transform({structs}, item -> {_as_variant('item', all_fields)}))"
    return f"coalesce(try_parse_json({wrapped_json}), {fallback})"


def extract_document(parsed: str) -> str:
    """Return a variant with the value at `DOCUMENT_PATH`, or null if the input was not exactly one JSON value."""
    return f"IF({_is_marker(parsed, '$[1]')}, {parsed}, NULL)"


def parse_array(text: str, fields: Fields) -> str:
    """Parse text expected to be a single JSON array of objects. Pass the resulting column to `extract_object_array`."""
    wrapped_json = f"concat('[', {text}, ',[{_MARKER_OBJECT}]]')"
    all_fields = {**fields, _MARKER: None}
    structs = _parse_as_structs(
        wrapped_json, f"ARRAY<ARRAY<{_struct_type(all_fields)}>>"
    )
    fallback = f"transform({structs}, items -> transform(items, item -> {_as_variant('item', all_fields)}))"
    return f"coalesce(from_json({wrapped_json}, 'ARRAY<ARRAY<VARIANT>>', {_STRICT}), {fallback})"


def extract_object_array(parsed: str) -> str:
    """Return the objects as an array of variants, or null if the input was not exactly one array of objects."""
    items = f"get({parsed}, 0)"
    is_complete = _is_marker(f"get(get({parsed}, 1), 0)", "$")
    return f"IF({is_complete} AND forall({items}, item -> {is_object('item', '$')}), {items}, NULL)"


def is_object(variant: str, path: str) -> str:
    """Check whether the value at ``path`` is a JSON object. Only objects can be cast to a struct."""
    return (
        f"try_variant_get({variant}, '{path}', 'STRUCT<{_MARKER} VARIANT>') IS NOT NULL"
    )


def value_at(variant: str, path: str) -> str:
    """Extract the variant at ``path``. The result is SQL null only if the path is missing."""
    return f"try_variant_get({variant}, '{path}')"


def text_at(variant: str, path: str) -> str:
    """Extract a string unchanged and any other value as JSON text. Return null for a JSON null or a missing path."""
    return f"try_variant_get({variant}, '{path}', 'STRING')"


def text_at_or_default(variant: str, path: str, default: str) -> str:
    """Like `text_at`, but return ``default`` if the path is missing."""
    return f"coalesce({text_at(variant, path)}, IF({value_at(variant, path)} IS NULL, '{default}', NULL))"


def strict_cast(sql_type: str, variant: str) -> str:
    """Cast a variant to ``STRING`` or ``BIGINT``, or return null on a type mismatch: 5.0 and "5" are not integers."""
    return f"IF(schema_of_variant({variant}) = '{sql_type}', try_cast({variant} AS {sql_type}), NULL)"
