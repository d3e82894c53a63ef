"""Parse semi-structured documents stored as JSON strings or variants."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    size,
    transform,
    transform_values,
    when,
)

FIELD_MAP_TYPE = "map<string,string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark reformats some numbers when parsing them as strings: 1.50 becomes 1.5 and 1e3 becomes
# 1000.0, while integers and short decimals without trailing zeros are preserved. Group 2 captures
# a numeric field value that could be reformatted. Group 1 captures everything since the previous
# match, consuming string literals whole so that digits inside a string are never modified.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_VALUE_END = r"(?=\s*+[,}])"
_SHORT_FRACTION = r"-?[1-9]\d{0,6}\.(?:0|\d{0,6}[1-9])"
_NON_INTEGER = r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+|-0)"
_LOSSY_NUMBER = f"(?!{_SHORT_FRACTION}{_VALUE_END}){_NON_INTEGER}{_VALUE_END}"
_UP_TO_LOSSY_NUMBER = (
    rf'\G((?:{_STRING}|[^":]++|:(?!\s*+{_LOSSY_NUMBER}))*+:\s*+)({_LOSSY_NUMBER})'
)

# Random sentinel that will not collide with document content.
_NUMBER_MARKER = uuid.uuid4().hex


def parse_document(text: str) -> Column:
    """Parse exactly one JSON object into a map of strings. Return null for any other input.

    Strings are unquoted and numbers keep their original formatting. Other values are returned as
    JSON text, in which nested numbers stay unquoted.
    """
    return _strip_number_markers(_parse_strict_json(text, FIELD_MAP_TYPE))


def parse_records(text: str) -> Column:
    """Parse exactly one JSON array of objects, handling each as in `parse_document`."""
    return transform(
        _parse_strict_json(text, f"array<{FIELD_MAP_TYPE}>"), _strip_number_markers
    )


def parse_columns(text: str) -> Column:
    """Parse exactly one JSON object of nested objects, handling each as in `parse_document`."""
    columns = _parse_strict_json(text, f"map<string,{FIELD_MAP_TYPE}>")
    return transform_values(columns, lambda _, cells: _strip_number_markers(cells))


def parse_variant_object(text: str) -> Column:
    """Parse exactly one JSON object into a variant. Return null for any other input."""
    # The parser ignores trailing content. The sentinel is the second element only if there is none.
    envelope = f"""try_parse_json(concat('[', {text}, ',"{_NUMBER_MARKER}"]'))"""
    is_single_document = (
        f"try_variant_get(parsed, '$[1]', 'string') = '{_NUMBER_MARKER}'"
    )
    validated = f"filter(array({envelope}), parsed -> {is_single_document})"
    return expr(
        rf"IF({text} RLIKE r'^\s*\{{', variant_get(get({validated}, 0), '$[0]'), NULL)"
    )


def _parse_strict_json(text: str, schema: str) -> Column:
    """Parse exactly one document with the given schema, quoting lossy numbers as marked strings.

    `from_json` ignores content after the first document. To detect it, the input is wrapped in an
    envelope that must parse to exactly its two expected keys and a single document.
    """
    marked = regexp_replace(expr(text), _UP_TO_LOSSY_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    envelope = from_json(
        concat(lit('{"document":['), marked, lit(f'],"{_NUMBER_MARKER}":[]}}')),
        f"map<string,array<{schema}>>",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid_envelope(parsed: Column) -> Column:
        has_expected_keys = map_keys(parsed) == lit(["document", _NUMBER_MARKER])
        return has_expected_keys & (size(parsed["document"]) == 1)

    return get(F.filter(array(envelope), is_valid_envelope), 0)["document"][0]


def _strip_number_markers(fields: Column) -> Column:
    """Restore marked strings to their original numeric literals, including in nested JSON."""

    def strip_markers(_key: Column, value: Column) -> Column:
        unmarked = regexp_replace(
            value, f'"{_NUMBER_MARKER}([^"]*)"|^{_NUMBER_MARKER}', "$1"
        )
        return when(value.contains(_NUMBER_MARKER), unmarked).otherwise(value)

    return transform_values(fields, strip_markers)


def variant_text(document: str, key: str) -> Column:
    """Extract a top-level variant field by exact key, as a string. JSON null becomes SQL null."""
    return expr(f"""variant_get({document}, '$["{key}"]', 'string')""")


def json_type(value: str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    return expr(f"""
        CASE substring_index(schema_of_variant({value}), '<', 1)
            WHEN 'STRING' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VOID' THEN 'null'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
        END""")
