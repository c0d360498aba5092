"""Column expressions for splitting raw CSV lines, parsing fields and inferring their types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

# Field values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER = r"\A[+-]?[0-9]{1,18}\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_IDENTIFIER = r"\A([0-9]{1,18})(?:\.0)?\z"

# One bit flag per field type, so that ``bit_or`` can aggregate the types seen in a column.
_IS_MISSING = 1
_IS_INTEGER = 2
_IS_DECIMAL = 4
_IS_BOOLEAN = 8
_IS_TEXT = 16


def split_record(line: Column, n_fields: int) -> Column:
    """Split a line into unquoted fields; null unless it has exactly ``n_fields`` valid fields.

    A valid field is either double-quoted with inner quotes doubled, or has no quotes or commas.
    """
    is_valid = line.rlike(rf"\A(?:{_FIELD})(?:,(?:{_FIELD})){{{n_fields - 1}}}\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    n_commas = octet_length(line) - octet_length(replace(line, lit(",")))
    # Fast path: most lines contain no quotes and can skip the field regex.
    fast_split = when(n_commas == n_fields - 1, split(line, ","))
    return when(~line.contains('"'), fast_split).when(
        is_valid, transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def missing_to_null(field: Column) -> Column:
    """Replace exact matches of ``MISSING_TOKENS`` with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def parse_identifier(field: Column) -> Column:
    """Parse an id of 1 to 18 digits, accepting spreadsheet-style ``123.0``; null if invalid."""
    return regexp_extract(field, _IDENTIFIER, 1).try_cast("bigint")


def parse_number(field: Column) -> Column:
    """Trim and parse a decimal number, True (1) or False (0) as a double; null if invalid."""
    text = trim(field)
    return (
        when(text.rlike(_DECIMAL), text.try_cast("double"))
        .when(text == "True", 1.0)
        .when(text == "False", 0.0)
    )


def field_type_flag(field: Column) -> Column:
    """Return the bit flag for a field's inferred type. Null fields are flagged as missing."""
    text = trim(field)
    return (
        when(field.isNull(), _IS_MISSING)
        .when(text.rlike(_INTEGER), _IS_INTEGER)
        .when(text.rlike(_DECIMAL), _IS_DECIMAL)
        .when(text.isin("True", "False"), _IS_BOOLEAN)
        .otherwise(_IS_TEXT)
    )


def infer_type_from_flags(type_flags: Column) -> Column:
    """Infer the narrowest type for a column from the ``bit_or`` of its fields' type flags.

    Missing values widen integers to doubles and booleans to strings.
    """
    numeric_mask = _IS_MISSING | _IS_INTEGER | _IS_DECIMAL
    return (
        when(type_flags == _IS_INTEGER, "bigint")
        .when(type_flags.bitwiseAND(~numeric_mask) == 0, "double")
        .when(type_flags == _IS_BOOLEAN, "boolean")
        .otherwise("string")
    )
