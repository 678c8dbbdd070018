"""Strict JSON parsing with ``from_json`` that preserves value types and original formatting.

Members are parsed as *tokens*: null for JSON null, the content for a string, and the raw text for
any other value. String content is prefixed with ``STRING_MARKER`` wherever it would be ambiguous.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    arrays_zip,
    btrim,
    concat,
    concat_ws,
    element_at,
    from_json,
    get,
    lit,
    ltrim,
    map_keys,
    map_values,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ordertide.functions.once import let

WHITESPACE_CHARS = " \t\r\n"
STRING_MARKER = ":"

# Regex fragments for JSON syntax. They avoid backtracking, so matching runs in linear time.
WHITESPACE_PATTERN = r"[ \t\r\n]*+"
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING_CONTENT_PATTERN = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_STRING_PATTERN = f'"{_STRING_CONTENT_PATTERN}"'

_CORRUPT_RECORD_COLUMN = "_corrupt"

# For each schema type, the strings that from_json may have coerced from another value: an object,
# an array, or a number that it reformats, such as -0, 1.50 or 1e999.
_AMBIGUOUS_TOKEN_PATTERNS = {
    StringType(): r'^(?:[{\[":]|0\z|-?\d++\.)',
    DoubleType(): r'^[":]',
    LongType(): r"^(?!-?\d++\z)",
}

# Disable Spark's lenient parsing defaults and lift its limits on valid input.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def strip(text: Column) -> Column:
    """Strip surrounding JSON whitespace. ``trim`` would leave tabs and line breaks."""
    return btrim(text, lit(WHITESPACE_CHARS))


def _mark_scalar_tokens(text: Column) -> Column:
    """Rewrite each string or numeric member value as a string containing its token.

    When parsed as strings, ``"true"`` and ``true`` would be identical, and 1.50 would become 1.5.
    The colon before a string becomes its marker. The rewrite does not affect JSON validity.
    """
    skip_pattern = rf'(?:[^"]*+{_STRING_PATTERN}(?!{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}["\d-]))*+'
    key_pattern = rf'\G({skip_pattern}[^"]*+{_STRING_PATTERN}){WHITESPACE_PATTERN}'
    value_pattern = f'(?::{WHITESPACE_PATTERN}({NUMBER_PATTERN})|(:){WHITESPACE_PATTERN}"({_STRING_CONTENT_PATTERN})")'
    return regexp_replace(text, key_pattern + value_pattern, '$1:"$2$3$4"')


def parse_schema_tokens(text: Column, schema: StructType) -> Column:
    """Parse the schema's fields into a struct of tokens; validate it with ``is_object``.

    Trailing content is ignored, and duplicate keys resolve to the last value. The text is reparsed
    with markers only if the first pass produces an ambiguous token.
    """
    token_schema = StructType(
        [
            StructField(name, StringType())
            for name in (*schema.names, _CORRUPT_RECORD_COLUMN)
        ]
    )

    def reparse_if_ambiguous(parsed: Column) -> Column:
        ambiguity_checks = (
            parsed[field.name].rlike(_AMBIGUOUS_TOKEN_PATTERNS[field.dataType])
            for field in schema
        )
        reparsed = from_json(
            _mark_scalar_tokens(text), token_schema, _STRICT_JSON_OPTIONS
        )
        return when(
            is_object(parsed) & reduce(operator.or_, ambiguity_checks), reparsed
        ).otherwise(parsed)

    # The parser would also reject truncated input, but by throwing an exception, which is slow.
    return when(
        text.contains("}"),
        let(from_json(text, token_schema, _STRICT_JSON_OPTIONS), reparse_if_ambiguous),
    )


def is_object(tokens: Column) -> Column:
    """Check whether ``parse_schema_tokens`` found a complete, strictly valid JSON object."""
    return tokens.isNotNull() & tokens[_CORRUPT_RECORD_COLUMN].isNull()


def parse_all_tokens(text: Column) -> Column:
    """Parse all members into a map, keeping duplicate keys and marking strings; null if invalid."""
    return from_json(
        _mark_scalar_tokens(text), "MAP<STRING, STRING>", _STRICT_JSON_OPTIONS
    )


def token_to_text(token: Column) -> Column:
    """Return the content of a string token, or the raw text of any other token."""
    return when(token.startswith(STRING_MARKER), substr(token, lit(2))).otherwise(token)


def is_nested(token: Column) -> Column:
    """Return true for an object or array, and false for any other value, including null."""
    return (token.startswith("{") | token.startswith("[")).eqNullSafe(True)


def get_json_type(token: Column) -> Column:
    """Return the JSON type name of a token from ``parse_all_tokens``."""
    first_char = substring(token, 1, 1)
    return (
        when(token.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def parse_single_object(text: Column) -> Column:
    """Parse exactly one JSON object, ignoring whitespace, into a string map; otherwise return null.

    The parser ignores content after an object. To detect it, the text is wrapped in an array and
    followed by a sentinel, which is derived from the text's hash so the input cannot forge it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"seal":"'), sentinel, lit('"}]'))
    return let(
        from_json(wrapped, "ARRAY<MAP<STRING, STRING>>", _STRICT_JSON_OPTIONS),
        lambda objects: when(get(objects, 1)["seal"] == sentinel, objects[0]),
    )


def extract_leading_object(text: Column) -> Column:
    """Extract the text from the leading brace to its matching close, or null if either is missing.

    This only balances braces outside strings. Use ``parse_single_object`` to validate the result.
    """
    trimmed = ltrim(text, lit(WHITESPACE_CHARS))
    segment_pattern = lit(rf'\G(?:[^"{{}}]++|{_STRING_PATTERN})*+[{{}}]')

    def track_depth(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + when(segment.endswith("{"), 1).otherwise(-1)
        next_state = struct(depth.alias("depth"), (acc["pieces"] + 1).alias("pieces"))
        return when((acc["depth"] > 0) | (acc["pieces"] == 0), next_state).otherwise(
            acc
        )

    def extract_balanced_prefix(segments: Column) -> Column:
        def join_segments(acc: Column) -> Column:
            return when(
                acc["depth"] == 0, array_join(F.slice(segments, 1, acc["pieces"]), "")
            )

        initial_state = struct(lit(0).alias("depth"), lit(0).alias("pieces"))
        return aggregate(segments, initial_state, track_depth, join_segments)

    segments = regexp_extract_all(trimmed, segment_pattern, 0)
    return when(trimmed.startswith("{"), let(segments, extract_balanced_prefix))


def get_last_member(members: Column, name: str) -> Column:
    """Return the last value for a key in a parsed map; a regular lookup returns the first."""
    reverse_index = array_position(reverse(map_keys(members)), name).cast("int")
    return when(reverse_index > 0, element_at(map_values(members), -reverse_index))


def get_last_string_member(members: Column, name: str, text: Column) -> Column:
    """Like ``get_last_member``, but return null if the value is a JSON number.

    ``members`` comes from ``parse_single_object(text)``, where numbers look like strings.
    """

    def null_if_number(value: Column) -> Column:
        is_number = (
            get_json_type(get_last_member(parse_all_tokens(text), name)) == "number"
        )
        return when(~(value.rlike(rf"^{NUMBER_PATTERN}\z") & is_number), value)

    return let(get_last_member(members, name), null_if_number)


def definitely_has_value(text: Column, name: str) -> Column:
    """Return true only if the text, assuming it is a JSON object, has a non-null member ``name``.

    Uses a few substring searches so callers can skip parsing. False negatives are possible.
    """
    top_level_prefix = substring_index(substring_index(text, "}", 1), "{", 2)
    escape_free_prefix = substring_index(top_level_prefix, "\\", 1)
    return (
        text.isNotNull()
        & ~text.contains("null")
        & escape_free_prefix.contains(f'"{name}":')
    )


def _brace_depth_delta(segment: Column) -> Column:
    """Return the net change in object nesting depth across a JSON segment."""
    without_strings = regexp_replace(segment, f'"{_STRING_CONTENT_PATTERN}"?', "")
    return regexp_count(without_strings, lit(r"\{")) - regexp_count(
        without_strings, lit(r"\}")
    )


def replace_string_member(text: Column, name: str, value: Column) -> Column:
    """Replace the value of the top-level string member ``name`` in a JSON object.

    All other text is preserved exactly, including nested members with the same name.
    The member must exist, and ``value`` must not contain quotes, backslashes or dollar signs.
    """
    key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    member_pattern = rf'(?<!\\)"{key_pattern}"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}{_STRING_PATTERN}'
    new_member = concat(lit(f'"{name}":"'), value, lit('"'))

    def append_segment(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + _brace_depth_delta(segment["before"])
        output_member = when(depth == 1, new_member).otherwise(segment["member"])
        rebuilt = concat_ws("", acc["text"], segment["before"], output_member)
        return struct(rebuilt.alias("text"), depth.alias("depth"))

    segments = arrays_zip(
        split(text, member_pattern).alias("before"),
        regexp_extract_all(text, lit(member_pattern), 0).alias("member"),
    )
    initial_state = struct(lit("").alias("text"), lit(0).alias("depth"))
    depth_aware_result = aggregate(segments, initial_state, append_segment)["text"]
    regex_result = regexp_replace(
        text,
        lit(f'"{name}"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}{_STRING_PATTERN}'),
        new_member,
    )
    is_unique_key = ~text.contains("\\u") & (
        substring_index(text, f'"{name}"', 2) == text
    )
    return when(is_unique_key, regex_result).otherwise(depth_aware_result)
