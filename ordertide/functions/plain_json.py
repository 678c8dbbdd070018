"""Fast path for parsing JSON in the format producers normally emit.

``from_json`` creates a parser for every row, which dominates job runtime. Most messages are
*plain*: the schema's fields in order and with their declared types, optionally followed by other
scalar members, and no escapes. A single regex match validates such a message, and its values can
be extracted by quote position. All other messages fall back to the full parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, split, struct, substr, substring_index, when
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from ordertide.functions.json_text import NUMBER_PATTERN

_STRING_PATTERN = '"[#-~]*"'
_VALUE_PATTERNS = {
    StringType(): _STRING_PATTERN,
    DoubleType(): NUMBER_PATTERN,
    LongType(): r"-?(?:0|[1-9]\d{0,17})",
}


def is_plain_json(
    text: Column, schema: StructType, other_members: bool = True
) -> Column:
    """Check whether the text is exactly one plain object matching the schema; false for null."""
    members_pattern = ", ?".join(
        f'"{field.name}": ?{_VALUE_PATTERNS[field.dataType]}' for field in schema
    )
    if other_members:
        extra_key_pattern = f'(?!"(?:{"|".join(schema.names)})"){_STRING_PATTERN}'
        members_pattern += f"(?:, ?{extra_key_pattern}: ?(?:{_STRING_PATTERN}|{NUMBER_PATTERN}|true|false|null))*+"
    return (
        text.isNotNull()
        & text.rlike(rf"^\{{{members_pattern}\}}\r?\z")
        & ~text.contains("\\")
    )


def _get_quote_offsets(schema: StructType) -> dict[str, int]:
    """Return the number of quotes preceding each field's value in plain JSON."""
    offsets, quote_count = {}, 0
    for field in schema:
        is_quoted = field.dataType == StringType()
        offsets[field.name] = quote_count + (3 if is_quoted else 2)
        quote_count += 4 if is_quoted else 2
    return offsets


def extract_plain_string(text: Column, schema: StructType, name: str) -> Column:
    """Extract a string field from plain JSON, returning null for any other input."""
    prefix = substring_index(text, '"', _get_quote_offsets(schema)[name] + 1)
    return when(is_plain_json(text, schema), substring_index(prefix, '"', -1))


def with_plain_record(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Add a typed struct column parsed from plain JSON, with null for any other input."""
    segments = col(name)
    offsets = _get_quote_offsets(schema)
    values = []
    for field in schema:
        value = segments[offsets[field.name]]
        if field.dataType != StringType():
            colon_and_number = substring_index(substring_index(value, ",", 1), "}", 1)
            value = substr(colon_and_number, lit(2)).cast(field.dataType)
        values.append(value.alias(field.name))
    split_text = split(text, '"', max(offsets.values()) + 2)
    split_df = df.withColumn(name, when(is_plain_json(text, schema), split_text))
    return split_df.withColumn(name, when(segments.isNotNull(), struct(*values)))
