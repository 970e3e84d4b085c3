"""Test payload field profiling against Python's built-in JSON parser."""

import json
from collections import defaultdict

from fleetgauge import schemas
from fleetgauge.functions.messages import SAMPLE_LAYOUT
from fleetgauge.operators.drift import profile_fields
from tests.support import assert_same_rows, at, make_df, make_log_df, collect_rows

# Synthetic payloads, many of them deliberately malformed.
PAYLOADS = [
    '{"host":"a","metric_name":"m","value":1,"timestamp":5}',
    '{"host": "b", "metric_name": "m", "value": 1e999, "timestamp": 5, "valid": true}',
    '{"host":"a","metric_name":"m","value":1,"timestamp":5}\n',
    '{"host":"a","metric_name":"m","value":1,"timestamp":5} and more',
    r'{"value":1,"x":null,"v\u0061lue":"12","Value":[{"host":1}],"":{},"_bad":false}',
    r'{"a:\"b":"{","c" : "null","d":"|","e":-0.5,"f":[":1"],"节点":"", "a.b":{"c":{"d":{"e":[[1]]}}}}',
    " \t{ }\r\n",
    "{"
    + ",".join(
        f'"field{index % 1500}":{index if index < 2000 else "true"}'
        for index in range(3000)
    )
    + "}",
    *[
        '{"a":1}{"a":1}',
        '{"a":1,}',
        '{"a":01}',
        '{"a":NaN}',
        "{'a':1}",
        '{"a":"\t"}',
        '{"a":truex}',
        '{"a":1},"b":2',
    ],
    *['[{"a":1}]', "7", "null", '"{}"', "\f{}", "", None],
]
JSON_TYPE_NAMES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def parse_strict_json_object(payload: str | None) -> dict | None:
    try:
        value = json.loads(payload or "", parse_int=float, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_field_profile_matches_reference_parser(spark):
    keyed_payloads = [
        (key, payload) for key in ("a", "A", None, "a") for payload in PAYLOADS
    ]
    records = [
        (0, offset, at(offset), *keyed_payload)
        for offset, keyed_payload in enumerate(keyed_payloads)
    ]
    parsed = [
        (time, key, fields)
        for _, _, time, key, payload in records
        if (fields := parse_strict_json_object(payload)) is not None
    ]
    occurrences = defaultdict(list)
    for time, key, fields in parsed:
        for name in {*fields, *SAMPLE_LAYOUT.fields}:
            occurrences[
                name,
                JSON_TYPE_NAMES[type(fields[name])] if name in fields else "missing",
            ].append((time, key))
    expected = []
    for (name, json_type), rows in occurrences.items():
        times, keys = zip(*rows)
        stats = (
            len(rows),
            len(set(keys) - {None}),
            min(times),
            max(times),
            len(rows) / len(parsed),
        )
        expected.append(("raw", name, json_type, name in SAMPLE_LAYOUT.fields, *stats))
    assert len(parsed) == 4 * 7
    assert_same_rows(
        collect_rows(
            profile_fields(
                {"raw": (make_df(spark, records, schemas.RECORD_SCHEMA), SAMPLE_LAYOUT)}
            )
        ),
        expected,
    )


def test_record_share_is_computed_per_log(spark):
    logs = {
        "one": ['{"value":1}', '{"value":"1"}', "{}", "{}", "{"],
        "other": ['{"value":1}'],
        "unused": ["[]"],
    }
    profile = profile_fields(
        {
            name: (make_log_df(spark, payloads), SAMPLE_LAYOUT)
            for name, payloads in logs.items()
        }
    )
    assert collect_rows(
        profile.filter("field_name = 'value'"), "log_name", "json_type", "record_share"
    ) == [
        ("one", "missing", 0.5),
        ("one", "number", 0.25),
        ("one", "string", 0.25),
        ("other", "number", 1.0),
    ]
