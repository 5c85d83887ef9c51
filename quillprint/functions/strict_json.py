"""Strict JSON parsing that rejects trailing content and does not coerce between JSON types."""

import secrets

from quillprint.functions import let

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'damaged')"""
_END_SENTINEL = secrets.token_hex(16)


def is_single_json_object(text: str) -> str:
    """Check whether the text is exactly one complete JSON object.

    ``from_json`` stops reading after the first value, so the text is wrapped in an array and
    followed by a random sentinel. The input cannot forge the sentinel, which is the second element
    only if the text is a single complete value.
    """
    values = f"""from_json(concat('[', {text}, ',"{_END_SENTINEL}"]'), 'array<string>', {_STRICT_JSON_OPTIONS})"""
    return rf"({text} RLIKE r'^\s*\{{' AND slice({values}, 2, 2) = array('{_END_SENTINEL}')) IS TRUE"


def parse_strict(json_value: str, data_type: str) -> str:
    """Parse one complete JSON value, returning null if any part does not match ``data_type``."""
    envelope = f"""concat('{{"found":', {json_value}, '}}')"""
    return let(
        "parsed",
        f"from_json({envelope}, 'found {data_type}, damaged string', {_STRICT_JSON_OPTIONS})",
        "if(parsed.damaged IS NULL, parsed.found, NULL)",
    )


def parse_object(text: str, schema: str) -> str:
    """Parse the text if it is exactly one complete JSON object, otherwise return null.

    A field of the wrong JSON type becomes null without affecting the other fields. Spark coerces
    any value to ``string``, so declare text fields as ``variant`` and narrow with ``as_string``.
    """
    return f"if({is_single_json_object(text)}, from_json({text}, '{schema}'), NULL)"


def as_integer(variant: str) -> str:
    """Cast a variant to bigint if it is a JSON integer that fits 64 bits, otherwise return null."""
    return _as_scalar(variant, "BIGINT")


def as_string(variant: str) -> str:
    """Cast a variant to string if it is a JSON string, otherwise return null."""
    return _as_scalar(variant, "STRING")


def _as_scalar(variant: str, data_type: str) -> str:
    return f"if(schema_of_variant({variant}) = '{data_type}', try_cast({variant} AS {data_type}), NULL)"
