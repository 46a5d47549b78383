"""Strict parsing of JSON objects.

`from_json` stops after the first value, so it accepts trailing content such as `{} and more`.
Wrapping the input as the first element of a two-element array makes the parser reject trailing
content in the same pass. The array's field name and its second element use a random sentinel
generated on each run, so a payload cannot close the wrapper early and forge the remainder.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from footfall.schemas import struct_of

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = f"t{secrets.token_hex(8)}"

# Captures the text from the previous match up to the next unquoted number, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'

# Matches Spark's serialization of a nested value, float or negative zero in a string field.
_RESERIALIZED_VALUE_PATTERN = (
    r'\A(?:[\[{]|(?:-?\d++\.\d++(?:E-?\d++)?|0|"?-?Infinity"?)\z)'
)


def decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(F.col(column).cast("string"))


def _with_corrupt_record_field(schema: StructType | MapType) -> StructType | MapType:
    if isinstance(schema, MapType):
        return schema
    return StructType([*schema, StructField(_SENTINEL, StringType())])


def try_parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Try to parse `text` as one object. Select the result, then pass it to `object_if_valid`."""
    wrapper_schema = struct_of(
        **{_SENTINEL: ArrayType(_with_corrupt_record_field(schema))}, fault=StringType()
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    return F.from_json(
        wrapped,
        wrapper_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )


def object_if_valid(parsed: Column) -> Column:
    """Return the object from a `try_parse_object` result, or null on any syntax or type error."""
    items = parsed[_SENTINEL]
    return F.when(
        parsed["fault"].isNull() & F.get(items, 1)[_SENTINEL].isNotNull(),
        F.get(items, 0),
    )


def parse_object_permissive(text: Column, schema: StructType) -> Column:
    """Parse a well-formed JSON object, setting fields with mismatched types to null."""
    return F.from_json(text, _with_corrupt_record_field(schema), _STRICT_JSON_OPTIONS)


def may_be_reprinted(value: Column) -> Column:
    """Check whether Spark may have reformatted numbers in a string field, e.g. 1.50 as 1.5."""
    return value.rlike(_RESERIALIZED_VALUE_PATTERN)


def quote_numbers(text: Column) -> Column:
    """Quote numbers in well-formed JSON as sentinel-marked strings so parsing preserves them."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}"')


def unquote_numbers(value: Column) -> Column:
    """Restore the original numeric literals in a string field parsed after `quote_numbers`."""
    return F.regexp_replace(value, f'"?{_SENTINEL}"?', "")
