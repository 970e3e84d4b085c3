"""InfluxDB line protocol serialization and parsing: ``measurement,tag=value field=value epoch_ms``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    forall,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    timestamp_millis,
    unix_millis,
    when,
)

from fleetgauge.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    finite_or_null,
    is_finite,
    format_plain_decimal,
)

_CONTROL_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}

_NAME_PATTERN = r"(?:[^, =\\]+|\\[, =]?)++"
_MEASUREMENT_PATTERN = r"(?:[^, \\]+|\\[, =]?)++"
_TAG_PATTERN = (
    rf"host=({_NAME_PATTERN})|status=({_NAME_PATTERN})|{_NAME_PATTERN}={_NAME_PATTERN}"
)
_FIELD_PATTERN = rf"avg=({DECIMAL_PATTERN})|min=({DECIMAL_PATTERN})|max=({DECIMAL_PATTERN})|count=({INTEGER_PATTERN})i|(?!count=){_NAME_PATTERN}={DECIMAL_PATTERN}"
# A repeated capture group keeps its last match, so the last occurrence of a duplicate key wins.
_LINE_PATTERN = rf"({_MEASUREMENT_PATTERN})(?:,(?:{_TAG_PATTERN}))*+ (?:(?:{_FIELD_PATTERN})(?:,(?! )|(?= )))++ ([0-9]{{1,13}})"
_CAPTURE_GROUPS = (
    "measurement",
    "host",
    "status",
    "avg_value",
    "min_value",
    "max_value",
    "sample_count",
    "point_time",
)
# Safe as a delimiter because names can't contain an unescaped space.
_SEPARATOR = ", "


def format_line() -> Column:
    """Serialize a point row as line protocol, omitting empty tags and missing fields."""

    def format_tag(name: str) -> Column:
        return when(col(name) != "", concat(lit(f"{name}="), _escape(name, ", =")))

    def format_field(name: str) -> Column:
        return concat(
            lit(f"{name}="), format_plain_decimal(finite_or_null(col(f"{name}_value")))
        )

    count_field = concat(lit("count="), col("sample_count").cast("string"), lit("i"))
    return concat_ws(
        " ",
        concat_ws(
            ",", _escape("measurement", ", "), format_tag("host"), format_tag("status")
        ),
        concat_ws(
            ",",
            format_field("avg"),
            count_field,
            format_field("max"),
            format_field("min"),
        ),
        unix_millis("point_time").cast("string"),
    )


def split_line(line: Column) -> Column:
    """Extract a point's columns as strings in a single regex match. All are empty for a malformed line."""
    replacement = _SEPARATOR.join(
        f"${group}" for group in range(1, len(_CAPTURE_GROUPS) + 1)
    )
    return split(
        regexp_replace(line, rf"\A(?:{_LINE_PATTERN}\z|(?s:.*))", replacement),
        _SEPARATOR,
    )


def parse_point(line: Column, parts: Column) -> Column:
    """Build a point from a line and its ``split_line`` parts. Return null if malformed or a number is out of range."""
    raw_values = {name: parts[index] for index, name in enumerate(_CAPTURE_GROUPS)}

    def parse_number(name: str, data_type: str) -> Column:
        return nullif(raw_values[name], lit("")).try_cast(data_type).alias(name)

    point = struct(
        *[
            _unescape(raw_values[name]).alias(name)
            for name in ("measurement", "host", "status")
        ],
        timestamp_millis(parse_number("point_time", "long")).alias("point_time"),
        *[
            parse_number(name, "double")
            for name in ("avg_value", "min_value", "max_value")
        ],
        parse_number("sample_count", "long"),
    )
    # Every field must fit its type, including unknown and overridden ones. Few lines need the range check.
    may_overflow = line.rlike(r"=[+-]?(?:[0-9]{19}|[0-9.]+[eE])")
    field_values = regexp_extract_all(
        split(line, r"(?<!\\) ")[1], lit(r"(?<!\\)=([^,]+)")
    )
    return when(
        raw_values["point_time"] != "",
        when(~may_overflow | forall(field_values, _is_in_range), point),
    )


def _is_in_range(number: Column) -> Column:
    is_long = substring_index(number, "i", 1).try_cast("long").isNotNull()
    return when(number.endswith("i"), is_long).otherwise(
        is_finite(number.try_cast("double"))
    )


def _escape(col_name: str, separators: str) -> Column:
    escaped = regexp_replace(col_name, f"[{separators}]", r"\\$0")
    for char, escape_sequence in _CONTROL_ESCAPES.items():
        escaped = replace(escaped, lit(char), lit(escape_sequence))
    return when(
        col(col_name).rlike(f"[{separators}{''.join(_CONTROL_ESCAPES)}]"), escaped
    ).otherwise(col(col_name))


def _unescape(text: Column) -> Column:
    return when(
        text.contains("\\"), regexp_replace(text, r"\\([, =])", "$1")
    ).otherwise(text)
