"""Parse a line as exactly one standard JSON object, preserving the type of each value.

`from_json` alone does neither: it ignores trailing content after the first value, and a string
field accepts both `4.5` and `"4.5"`. To preserve types, a marker is inserted after the opening
quote of every string literal. Each field is then read as a *token*: a marked string, or the JSON
text of any other value. To detect trailing content, the line is wrapped in an array and followed by
a sentinel object with an unmarked key, which the input can't forge. The parser only reaches the
sentinel if the line is one complete value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    substr,
    substring,
    transform,
    when,
)

_MARKER = "~"
_STRING_BODY = r'((?:[^"\\]++|\\.)*+)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _parse_object(line: Column, sql_type: str) -> Column:
    """Parse the line as `sql_type`, which must expose the sentinel key `end`; null if invalid."""
    marked = regexp_replace(line, f'"{_STRING_BODY}("?)', f'"{_MARKER}$1$2')
    wrapped = concat(lit('{"items":['), marked, lit(',{"end":""}]}'))
    parsed = from_json(
        wrapped, f"items array<{sql_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )

    def unwrap_object(result: Column) -> Column:
        items = result["items"]
        is_complete = result["corrupt"].isNull() & get(items, 1)["end"].isNotNull()
        return when(is_complete, get(items, 0))

    # Bind `parsed` to a lambda argument so it is evaluated once despite multiple references.
    return get(transform(array(parsed), unwrap_object), 0)


def _token_struct_type(field_names: Sequence[str]) -> str:
    return f"struct<{', '.join(f'`{_MARKER}{name}`: string' for name in field_names)}, end: string>"


def parse_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields for use with `field_token`; null unless the line is one JSON object.

    Field names are case-sensitive. For duplicate keys, the last value is used.
    """
    return _parse_object(line, _token_struct_type(field_names))


def field_token(document: Column, name: str) -> Column:
    """Return a field's token from a `parse_fields` result; null if the field is missing or null."""
    return document[_MARKER + name]


def nested_token(token: Column, name: str) -> Column:
    """Return the token of a nested field, or null if `token` is not an object."""
    members = from_json(token, _token_struct_type([name]))
    return when(token.startswith("{"), field_token(members, name))


def parse_members(line: Column) -> Column:
    """Parse a map for `member_names` and `member_tokens`; null unless the line is one object."""
    return _parse_object(line, "map<string, string>")


def member_names(members: Column) -> Column:
    """Return the decoded field names in order, including duplicates."""
    return transform(map_keys(members), string_value)


def member_tokens(members: Column) -> Column:
    """Return the field tokens in the same order as `member_names`."""
    return map_values(members)


def token_kind(token: Column) -> Column:
    """Classify a token as 'null', 'string', 'number' or 'other' (object, array or boolean)."""
    first_char = substring(token, 1, 1)
    return (
        when(token.isNull(), "null")
        .when(first_char == _MARKER, "string")
        .when(first_char.isin("{", "[", "t", "f"), "other")
        .otherwise("number")
    )


def string_value(token: Column) -> Column:
    """Return the decoded string, or null if the token is not a string."""
    return when(token.startswith(_MARKER), substr(token, lit(2)))


def number_value(token: Column) -> Column:
    """Return the token as a double, or null if it is not a number. Overflow yields infinity."""
    return when(
        token_kind(token) == "number", btrim(token, lit('"')).try_cast("double")
    )


def text_value(token: Column) -> Column:
    """Return the decoded string, or the JSON text of any other value."""
    unmarked = regexp_replace(token, f'"{_MARKER}{_STRING_BODY}"', '"$1"')
    return coalesce(string_value(token), unmarked)
