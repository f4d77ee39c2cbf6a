"""Strict JSON parsing and lossless serialization.

On its own `from_json` returns partial results for malformed input, ignores trailing content,
and converts fractional numbers to doubles. The input is therefore wrapped in an envelope with
a trailing sentinel, which is only parsed if the input is exactly one complete value. Fractional
numbers are quoted first to preserve their original digits.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from priceloom.schemas import TEXT, struct_of

KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# Random token, to avoid collisions with input data. It never appears in the output.
_SENTINEL = f"m{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Each match is anchored to the end of the previous one, so it never starts inside a string.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_VALUE_END_PATTERN = r"(?=\s*+[,\]}])"
_NEXT_FLOAT_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|-?\d++(?![.eE]))*+)({_NUMBER_PATTERN}){_VALUE_END_PATTERN}'
_NEXT_LITERAL_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\dtf-]++)*+)({_NUMBER_PATTERN}|true|false){_VALUE_END_PATTERN}'
# Matches the end of any float. Most inputs have none, and checking is cheaper than rewriting.
_FLOAT_END_PATTERN = rf"[.eE][+-]?\d++{_VALUE_END_PATTERN}"


def parse_envelope(text: Column, schema: StructType | ArrayType) -> Column:
    """Parse an object or array of objects inside an envelope. This is the expensive step."""
    sentinel_schema, sentinel_json = _with_sentinel(schema)
    if TEXT.simpleString() in schema.simpleString():
        quoted = F.regexp_replace(text, _NEXT_FLOAT_PATTERN, '$1"$2"')
        text = F.when(text.rlike(_FLOAT_END_PATTERN), quoted).otherwise(text)
    return F.from_json(
        F.concat(F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}")),
        struct_of(**{_SENTINEL: ArrayType(sentinel_schema)}, error=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def unwrap_object(envelope: Column) -> Column:
    """Extract the object from `parse_envelope`; null unless the input was one valid object."""
    return _unwrap_value(envelope).dropFields(_SENTINEL)


def parse_json_strict(
    text: Column, schema: StructType | ArrayType, select_fn: Callable[[Column], Column]
) -> Column:
    """Strictly parse JSON and apply `select_fn` in one expression; null if the JSON is invalid."""

    def unwrap_and_select(envelope: Column) -> Column:
        value = _unwrap_value(envelope)
        return F.when(value.isNotNull(), select_fn(value))

    # Bind the envelope through a one-element array, so it is parsed once for all references.
    return F.get(
        F.transform(F.array(parse_envelope(text, schema)), unwrap_and_select), 0
    )


def to_json_object(*cols: Column | str) -> Column:
    """Serialize the columns as a JSON object, keeping null fields."""
    return F.to_json(F.struct(*cols), KEEP_NULLS_OPTIONS)


def mark_literals(text: Column) -> Column:
    """Replace every JSON number and boolean with a sentinel-prefixed string.

    These survive parsing and serialization unchanged, until `restore_literals` converts them back.
    """
    return F.regexp_replace(text, _NEXT_LITERAL_PATTERN, f'$1"{_SENTINEL}$2"')


def marked_literal(literal: str) -> Column:
    """Return the marked string that `restore_literals` converts to this number or boolean."""
    return F.lit(_SENTINEL + literal)


def restore_literals(text: Column) -> Column:
    """Undo `mark_literals` in JSON text, or in a string field extracted from it."""
    return F.replace(
        F.regexp_replace(text, f'"{_SENTINEL}([^"]++)"', "$1"), F.lit(_SENTINEL)
    )


def _with_sentinel(schema: DataType) -> tuple[DataType, str]:
    """Return the schema with a sentinel field added, and a matching JSON value that sets it."""
    if isinstance(schema, ArrayType):
        element_type, sentinel_json = _with_sentinel(schema.elementType)
        return ArrayType(element_type), f"[{sentinel_json}]"
    return struct_of(schema, **{_SENTINEL: BooleanType()}), f'{{"{_SENTINEL}":true}}'


def _unwrap_value(envelope: Column) -> Column:
    values = envelope[_SENTINEL]
    has_sentinel = F.get(values, 1)[_SENTINEL].cast(TEXT).contains("true")
    return F.when(has_sentinel & envelope["error"].isNull(), F.get(values, 0))
