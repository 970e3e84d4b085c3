"""Strict JSON field parsing that preserves each field's JSON type.

Payloads in the expected compact layout take a fast path: a single regex match in generated code.
All others fall back to ``from_json``, which can't distinguish ``12`` from ``"12"`` or ``null``
from a missing field, and reformats numbers. To avoid this, each scalar is first rewritten as a
string with a type marker: ``"|content"`` for strings and ``"raw literal|"`` for other scalars.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

# Field value patterns for compact payloads. Text is any string that needs no escaping; common
# characters are also listed individually so the JVM matches them with a lookup table.
TEXT_PATTERN = rf'(?>[{string.ascii_letters}{string.digits}_.\-]*[^"\\\x00-\x1f]*)'
JSON_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*)"
JSON_NUMBER_PATTERN = rf"{JSON_INTEGER_PATTERN}(?:\.\d+)?(?:[eE][+-]?\d+)?"

_STRING_CONTENT_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
# Captures everything up to the next scalar field value, then that value as a string or a literal.
_NEXT_SCALAR_PATTERN = (
    rf'\G((?:[^":]++|"{_STRING_CONTENT_PATTERN}"|:(?=\s*+[\[{{]))*+:\s*+)'
    rf'(?:"({_STRING_CONTENT_PATTERN})"|({JSON_NUMBER_PATTERN}|true|false|null))'
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_bad",
}
# First character of a marked value -> JSON type. Any other character indicates a number.
_TYPE_BY_FIRST_CHAR = {
    "|": "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "object",
    "[": "array",
}


@dataclass(frozen=True)
class JsonField:
    """A message field, with one column for each kind of JSON value.

    ``string`` holds the content of a string. ``literal`` holds the raw text of a number, ``true``,
    ``false`` or ``null``. ``is_nested`` is true for an object or array. A missing field is none of these.
    """

    string: Column
    literal: Column
    is_nested: Column

    @property
    def text(self) -> Column:
        return coalesce(self.string, self.literal)

    @property
    def is_null(self) -> Column:
        return self.literal.eqNullSafe("null")


@dataclass(frozen=True)
class JsonMessage:
    """A parsed payload.

    ``starts_with_object`` ignores content after the leading object; if false, all fields are missing.
    ``is_one_value`` is true for a single JSON value of any type with no trailing content.
    """

    fields: Mapping[str, JsonField]
    starts_with_object: Column
    is_one_value: Column


@dataclass(frozen=True)
class JsonLayout:
    """A message's fields in serialization order, each mapped to a regex for its expected values.

    ``usual_tail`` is a regex for extra fields that producers commonly append.
    """

    fields: Mapping[str, str]
    usual_tail: str = ""

    @property
    def compact_start(self) -> str:
        """Regex for a compact payload up to its tail, with one capture group per value."""
        member_patterns = [
            (
                f'"{name}": ?"({pattern})"'
                if pattern == TEXT_PATTERN
                else f'"{name}": ?({pattern})'
            )
            for name, pattern in self.fields.items()
        ]
        return r"\{" + ", ?".join(member_patterns)


class PayloadReader:
    """Parses the ``payload`` column and appends the fields of the struct returned by ``interpret``.

    The column expressions are large, so they are built once and reused, for example across
    micro-batches.
    """

    def __init__(self, layout: JsonLayout, interpret: Callable[[JsonMessage], Column]):
        self.layout = layout
        self.interpret = interpret

    def __call__(self, records: DataFrame) -> DataFrame:
        is_compact = get("_parts", len(self.layout.fields)).eqNullSafe("}")
        routed_df = records.withColumn("_parts", self._parts).select(
            *records.columns,
            when(is_compact, self._from_parts).alias("_compact"),
            when(~is_compact, col("payload")).alias("_other"),
        )
        # With a plain projection, Catalyst would duplicate the parsing into every filter on the result.
        return routed_df.select(
            *records.columns, inline(coalesce("_compact", self._from_parser))
        )

    @cached_property
    def _parts(self) -> Column:
        """Array of a compact payload's values and closing brace. The brace is absent for other payloads."""
        compact_pattern = (
            rf"{self.layout.compact_start}(?:{self.layout.usual_tail})?(\}})\z"
        )
        replacement = '"'.join(
            f"${group}" for group in range(1, len(self.layout.fields) + 2)
        )
        return split(
            regexp_replace("payload", rf"\A(?:{compact_pattern}|(?s:.+))", replacement),
            '"',
        )

    @cached_property
    def _from_parts(self) -> Column:
        parts = col("_parts")
        null = lit(None).cast("string")
        false = lit(False)
        true = lit(True)
        fields = {
            name: (
                JsonField(parts[index], null, false)
                if pattern == TEXT_PATTERN
                else JsonField(null, parts[index], false)
            )
            for index, (name, pattern) in enumerate(self.layout.fields.items())
        }
        return array(
            self.interpret(
                JsonMessage(fields, starts_with_object=true, is_one_value=true)
            )
        )

    @cached_property
    def _from_parser(self) -> Column:
        def interpret_marked(marked: Column) -> Column:
            is_object = marked.isNotNull() & marked["_bad"].isNull()
            fields = {
                name: _parse_marked_field(when(is_object, marked[name]))
                for name in self.layout.fields
            }
            return self.interpret(
                JsonMessage(fields, is_object, _is_single_json_value(col("_other")))
            )

        schema = ", ".join(f"`{name}` string" for name in [*self.layout.fields, "_bad"])
        parsed = from_json(_mark_scalars(col("_other")), schema, _STRICT_JSON_OPTIONS)
        return transform(array(parsed), interpret_marked)


def payload_shape(payload: Column, layout: JsonLayout) -> Column:
    """Replace values with same-type placeholders so equal shapes match. Return null for non-compact payloads."""
    placeholders = [
        f'"{name}":""' if pattern == TEXT_PATTERN else f'"{name}":0'
        for name, pattern in layout.fields.items()
    ]
    compact_pattern = rf"\A{layout.compact_start}((?:{layout.usual_tail})?\}})\z"
    suffix = nullif(
        regexp_extract(payload, compact_pattern, len(placeholders) + 1), lit("")
    )
    return concat(lit("{" + ",".join(placeholders)), suffix)


def typed_field(name: Column, json_type: Column) -> Column:
    return struct(name.alias("field_name"), json_type.alias("json_type"))


def field_types(payload: Column) -> Column:
    """Return a ``typed_field`` per top-level key, sorted by name, or null if the payload isn't one JSON object.

    Types are inferred from syntax alone. For duplicate keys, the last occurrence wins.
    """

    def to_typed_entry(entry: Column, index: Column) -> Column:
        type_map = create_map(
            *[lit(item) for pair in _TYPE_BY_FIRST_CHAR.items() for item in pair]
        )
        json_type = coalesce(
            try_element_at(type_map, substring(entry["value"], 1, 1)), lit("number")
        )
        return struct(
            entry["key"].alias("name"), index.alias("place"), json_type.alias("type")
        )

    def deduplicate_keys(entries: Column) -> Column:
        deduplicated = F.filter(
            entries,
            lambda entry, index: ~entry["name"].eqNullSafe(
                get(entries, index + 1)["name"]
            ),
        )
        return transform(
            deduplicated, lambda entry: typed_field(entry["name"], entry["type"])
        )

    parsed = from_json(
        _mark_scalars(payload), "map<string, string>", _STRICT_JSON_OPTIONS
    )
    sorted_entries = sort_array(transform(map_entries(parsed), to_typed_entry))
    is_object = payload.rlike(r"\A\s*\{") & _is_single_json_value(payload)
    return when(is_object, transform(array(sorted_entries), deduplicate_keys)[0])


def _mark_scalars(text: Column) -> Column:
    return regexp_replace(text, _NEXT_SCALAR_PATTERN, '$1"$3|$2"')


def _parse_marked_field(text: Column) -> JsonField:
    is_string = text.startswith("|")
    is_literal = text.endswith("|")
    return JsonField(
        string=when(is_string, substr(text, lit(2))),
        literal=when(is_literal & ~is_string, substring_index(text, "|", 1)),
        is_nested=(is_string | is_literal).eqNullSafe(False),
    )


def _is_single_json_value(text: Column) -> Column:
    """Check that ``text`` parses both as a field value and as array content, which only a single value does."""

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(lit(prefix), text, lit(suffix))
        return from_json(wrapped, "unused string, _bad string", _STRICT_JSON_OPTIONS)[
            "_bad"
        ].isNull()

    return (
        text.isNotNull()
        & parses_when_wrapped('{"v":', "}")
        & parses_when_wrapped('{"v":[', "]}")
    )
