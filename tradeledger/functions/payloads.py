"""Strict parsing of raw JSON response payloads."""

from uuid import uuid4

# Randomized so that it cannot collide with a key in the payload.
_SENTINEL_KEY = f"end_{uuid4().hex}"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_strict_json(payload: str, schema: str) -> str:
    """Parse ``payload``, returning null unless it is a single complete JSON value matching ``schema``.

    On its own, ``from_json`` ignores trailing text and accepts a single object as an array. Wrapping
    the payload in an envelope prevents both, and a final sentinel key confirms that parsing reached the end.
    Checking the key count rejects trailing text that would parse as extra envelope fields.
    """
    envelope = f"""concat('{{"body":', {payload}, ',"{_SENTINEL_KEY}":true}}')"""
    parsed = f"from_json(text, 'body {schema}, {_SENTINEL_KEY} boolean', {_STRICT_JSON_OPTIONS})"
    validated = f"transform(array({envelope}), text -> if(array_size(json_object_keys(text)) = 2, {parsed}, NULL))"
    return f"transform({validated}, envelope -> if(envelope.{_SENTINEL_KEY}, envelope.body, NULL))[0]"


def json_string(field: str) -> str:
    """Cast a variant field to string if it holds a JSON string, otherwise return null."""
    return (
        f"""if(startswith(to_json({field}), '"'), try_cast({field} AS string), NULL)"""
    )


def json_number(payload: str, parent_key: str, key_expr: str) -> str:
    """Extract the JSON number at ``<parent_key>.<key_expr>`` from a complete payload as a double, or null.

    ``key_expr`` is a SQL expression. The fields of ``parent_key`` are read as raw strings, so sibling values
    cannot affect the result. Every JSON string, including keys, is first prefixed with a letter so that
    quoted numbers fail the cast.
    """
    prefixed_payload = f"""regexp_replace({payload}, r'{_STRING_PATTERN}', '"s$1"')"""
    parsed = parse_strict_json(
        prefixed_payload, f"struct<s{parent_key}: map<string, string>>"
    )
    return (
        f"try_cast(try_element_at({parsed}.s{parent_key}, 's' || {key_expr}) AS double)"
    )
