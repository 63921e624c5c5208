"""Strict JSON parsing that accepts exactly one well-formed object and never fails the job."""

import re
import secrets
from functools import reduce
from operator import getitem
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_SENTINEL_FIELD = "_end"
# The sentinel is random so that input data cannot spoof it.
_SENTINEL_TOKEN = secrets.token_hex(8)
# JSON numbers that the parser would normalize: decimals, exponents and negative zero.
_NORMALIZED_NUMBER_PATTERN = (
    r"(?=-?\d++[.eE]|-0)-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
)


class JsonArraySpec(NamedTuple):
    """The element schema (`fields`) of the array at `path`, declared as `array<{item}>`."""

    path: str
    fields: str


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many filters and fields reference it.

    Predicate pushdown inlines a regular projection into every filter, which would parse the same
    text several times. Wrapping the expression in a generator blocks the pushdown.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def with_json_object(
    df: DataFrame,
    name: str,
    text: Column,
    fields: str,
    items: JsonArraySpec | None = None,
) -> DataFrame:
    """Parse `text` into the struct column `name` with `fields`; null unless it is one JSON object.

    On its own, `from_json` stops after the first value and returns partial results for malformed
    input. To detect this, a sentinel field is inserted before the closing brace. The parser only
    reaches it if the input is complete and has no trailing content.

    The few records that fail this check go through a fallback parse, since they may only have
    trailing whitespace or a type mismatch. Mismatched fields and array elements become null.
    Numbers in string fields keep their original representation.
    """
    string_fields = set(
        re.findall(r"(\w+) string", f"{fields}, {items.fields if items else ''}")
    )

    def parse(json_text: Column, item_type: str) -> Column:
        schema = (
            f"{fields.format(item=item_type)}, {_SENTINEL_FIELD} string, damaged string"
        )
        return F.from_json(
            _quote_numbers(json_text, sorted(string_fields)), schema, _JSON_OPTIONS
        )

    # Slice as binary to avoid counting characters.
    unclosed = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast(
        "string"
    )
    with_sentinel = F.when(
        text.endswith("}"),
        F.concat(unclosed, F.lit(f',"{_SENTINEL_FIELD}":"{_SENTINEL_TOKEN}"}}')),
    )
    valid_results = F.filter(
        F.array(parse(with_sentinel, f"struct<{items.fields}>" if items else "")),
        lambda value: value["damaged"].isNull()
        & (value[_SENTINEL_FIELD] == _SENTINEL_TOKEN),
    )

    fallback = parse(text, "string")
    if items:
        raw_items = reduce(getitem, items.path.split("."), fallback)
        parsed_items = F.transform(
            raw_items, lambda item: F.from_json(item, items.fields, _JSON_OPTIONS)
        )
        fallback = fallback.withField(items.path, parsed_items)
    parsed = F.coalesce(
        F.get(valid_results, 0), F.when(_is_single_json_object(text), fallback)
    )
    return with_column_evaluated_once(df, name, parsed)


def _quote_numbers(text: Column, field_names: list[str]) -> Column:
    """Quote numbers in the given fields. The key lookbehind only runs at colons before a number."""
    key_lookbehind = rf'(?<="(?:{"|".join(field_names)})"[ \t\n\r]{{0,16}}:)'
    pattern = (
        rf":(?=[ \t\n\r]*+({_NORMALIZED_NUMBER_PATTERN})){key_lookbehind}[ \t\n\r]*+\1"
    )
    return F.regexp_replace(text, pattern, ':"$1"')


def _is_single_json_object(text: Column) -> Column:
    """Return whether `text` parses as the first of exactly two objects when wrapped in an array."""
    wrapped = F.concat(
        F.lit('{"pair":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":"{_SENTINEL_TOKEN}"}}]}}'),
    )
    parsed = F.from_json(
        wrapped,
        f"pair array<struct<{_SENTINEL_FIELD} string>>, damaged string",
        _JSON_OPTIONS,
    )

    def is_well_formed(value: Column) -> Column:
        pair = value["pair"]
        both_parsed = F.get(pair, 0).isNotNull() & (
            F.get(pair, 1)[_SENTINEL_FIELD] == _SENTINEL_TOKEN
        )
        return value["damaged"].isNull() & (F.size(pair) == 2) & both_parsed

    return F.exists(F.array(parsed), is_well_formed)
