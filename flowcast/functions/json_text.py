"""Strict JSON parsing that preserves the raw text of each value.

``from_json`` ignores text after the first value, normalizes numbers and nested values, and cannot distinguish
``"12"`` from ``12``. This module uses it only to validate and unescape. Documents are parsed by splitting their
text, so every extracted value is itself JSON, exactly as the producer wrote it. Call :func:`document` first;
the other functions take its result or a value extracted from it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_repeat,
    btrim,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from flowcast.functions.binding import let
from flowcast.functions.text import parse_integer

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE = " \t\n\r"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Maximum nesting depth that is split with a single regex. Deeper containers fall back to bracket counting.
_PATTERN_DEPTH = 4


def document(text: Column) -> Column:
    """Return the trimmed text if it is exactly one valid JSON value, otherwise null."""
    # The parser only reaches the appended sentinel if the text is one complete value.
    sentinel = xxhash64(text).cast("string")
    parsed = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return when(F.slice(parsed, 2, 2) == array(sentinel), _trim_whitespace(text))


def json_type(value: Column) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    return (
        when(value.startswith('"'), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value == "null", "null")
        .when(value.isNotNull(), "number")
    )


def as_text(value: Column) -> Column:
    """Return the decoded content of a string, null for JSON null, or the raw text of any other value."""

    def decode(raw: Column) -> Column:
        return (
            when(raw == "null", None)
            .when(~raw.startswith('"'), raw)
            .when(~raw.contains("\\"), btrim(raw, lit('"')))
            .otherwise(
                get(from_json(concat(lit("["), raw, lit("]")), "array<string>"), 0)
            )
        )

    return let(value, decode)


def as_integer(value: Column) -> Column:
    """Parse a quoted or unquoted value as a 32-bit integer, or return null if it is not one."""
    return let(as_text(value), parse_integer)


def as_double(value: Column) -> Column:
    """Parse a JSON number as a double. Return null for any other type."""
    return let(
        value, lambda raw: when(json_type(raw) == "number", raw.try_cast("double"))
    )


def as_boolean(value: Column) -> Column:
    """Parse a JSON boolean. Return null for any other type."""
    return let(value, lambda raw: when(raw.isin("true", "false"), raw == "true"))


def parse_array(value: Column) -> Column:
    """Return the elements of a JSON array in order, or null if the value is not an array."""
    return let(
        value,
        lambda raw: when(
            raw.startswith("["), transform(_split_top_level(raw), _trim_whitespace)
        ),
    )


def members(value: Column) -> Column:
    """Parse a JSON object into a map of decoded keys to raw values. Return null for any other type.

    For duplicate keys, the last value is kept.
    """
    return let(
        value,
        lambda raw: when(
            raw.startswith("{"),
            coalesce(_parse_simple_object(raw), _parse_general_object(raw)),
        ),
    )


def _parse_simple_object(raw: Column) -> Column:
    """Parse the common case of an object with no escapes, deep nesting or duplicate keys; otherwise return null."""
    member_pattern = lit(
        rf'"([^"]*+)"\s*+:\s*+({_STRING_PATTERN}|{_container_pattern(_PATTERN_DEPTH - 1)}|[^,}}\s]++)'
    )
    keys, values = (regexp_extract_all(raw, member_pattern, group) for group in (1, 2))
    member_map = let(
        keys,
        lambda names: when(
            array_distinct(names) == names, map_from_arrays(names, values)
        ),
    )
    return when(~raw.contains("\\") & _is_shallow(raw), member_map)


def _parse_general_object(raw: Column) -> Column:
    def parse_member(member_text: Column, index: Column) -> Column:
        return struct(
            as_text(regexp_extract(member_text, _STRING_PATTERN, 0)).alias("name"),
            index.alias("index"),
            _trim_whitespace(
                regexp_replace(member_text, rf"\A\s*+{_STRING_PATTERN}\s*+:", "")
            ).alias("value"),
        )

    def build_deduplicated_map(sorted_members: Column) -> Column:
        deduplicated = F.filter(
            sorted_members,
            lambda member, i: ~member["name"].eqNullSafe(
                get(sorted_members, i + 1)["name"]
            ),
        )
        return map_from_entries(
            transform(
                deduplicated, lambda member: struct(member["name"], member["value"])
            )
        )

    return let(
        sort_array(transform(_split_top_level(raw), parse_member)),
        build_deduplicated_map,
    )


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(_WHITESPACE))


def _container_pattern(depth: int) -> str:
    nested = f"|{_container_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:{_STRING_PATTERN}|[^"\[\]{{}}]++{nested})*+[\]}}]'


def _is_shallow(container: Column) -> Column:
    return container.rlike(rf"\A{_container_pattern(_PATTERN_DEPTH)}")


def _split_top_level(container: Column) -> Column:
    """Split the contents of a valid array or object on its top-level commas."""
    contents = _trim_whitespace(container.substr(lit(2), length(container) - 2))
    fragments = regexp_extract_all(
        contents,
        lit(rf'(?:{_STRING_PATTERN}|{_container_pattern(_PATTERN_DEPTH - 1)}|[^",])++'),
        0,
    )
    return let(
        fragments,
        lambda parts: when(_is_shallow(container), parts).otherwise(
            _merge_nested_fragments(parts)
        ),
    )


def _merge_nested_fragments(fragments: Column) -> Column:
    """Merge fragments that were split on a comma inside a deeply nested value, in linear time.

    Each bracket that is unmatched within its fragment is recorded by that fragment's index. The nesting depth
    returns to zero after the n-th closing bracket if the (n+1)-th opening bracket is in a later fragment.
    """

    def get_depth_delta(fragment: Column) -> Column:
        brackets = regexp_replace(fragment, rf'{_STRING_PATTERN}|[^"\[\]{{}}]++', "")
        return let(
            brackets,
            lambda chars: when(chars == "", 0).otherwise(_bracket_depth_delta(chars)),
        )

    def find_top_level_bounds(depth_deltas: Column) -> Column:
        def get_fragment_indexes(sign: int) -> Column:
            return flatten(
                transform(
                    depth_deltas, lambda delta, index: array_repeat(index, delta * sign)
                )
            )

        close_indexes = array_prepend(get_fragment_indexes(-1), -1)
        open_indexes = array_append(get_fragment_indexes(1), size(fragments))
        top_level_ranges = zip_with(
            close_indexes,
            open_indexes,
            lambda end, start: when(end < start, sequence(end + 1, start)),
        )
        return flatten(array_compact(top_level_ranges))

    def join_fragments(start: Column, stop: Column) -> Column:
        return array_join(
            transform(sequence(start, stop - 1), lambda index: fragments[index]), ","
        )

    def build_elements(bounds: Column) -> Column:
        return array_compact(
            transform(
                bounds,
                lambda start, index: join_fragments(start, get(bounds, index + 1)),
            )
        )

    return let(
        let(transform(fragments, get_depth_delta), find_top_level_bounds),
        build_elements,
    )


def _bracket_depth_delta(brackets: Column) -> Column:
    return 2 * length(translate(brackets, "]}", "")) - length(brackets)
