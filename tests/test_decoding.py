import json
import math
import random
import re
from decimal import Decimal

import pytest

from fleetgauge import schemas
from fleetgauge.operators import decoding
from fleetgauge.operators.samples import filter_valid_samples
from fleetgauge.plans.ingest import publish_metrics
from fleetgauge.sources.logs import FolderLog
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_log_df,
    make_payload,
    collect_rows,
)


def payload_with_fields(fields_json: str) -> str:
    return '{"host":"h","metric_name":"m",' + fields_json + "}"


# Synthetic payloads, most of them deliberately invalid.
ACCEPTED_PAYLOADS = {
    payload_with_fields('"value":1'): ("h", "m", 1.0, None),
    payload_with_fields('"value":-5,"timestamp":7,"valid":true'): ("h", "m", -5.0, 7),
    payload_with_fields('"value":" 42.5 ","timestamp":"12"'): ("h", "m", 42.5, 12),
    payload_with_fields('"value":1,"value":2,"timestamp":-1.9'): ("h", "m", 2.0, -1),
    payload_with_fields('"value":1,"timestamp":9223372036854775807.9'): (
        "h",
        "m",
        1.0,
        2**63 - 1,
    ),
    payload_with_fields('"value":1,"timestamp":1.5e3'): ("h", "m", 1.0, 1500),
    payload_with_fields('"value":1,"timestamp":1e-999999999'): ("h", "m", 1.0, 0),
    payload_with_fields('"value":1,"timestamp":""'): ("h", "m", 1.0, None),
    payload_with_fields('"value":1,"host":1.50,"metric_name":false'): (
        "1.50",
        "false",
        1.0,
        None,
    ),
    payload_with_fields('"value":1,"h\\u006fst":"{\\"a\\":1}","metric_name":"null"'): (
        '{"a":1}',
        "null",
        1.0,
        None,
    ),
    payload_with_fields('"value":1,"host":"\u00a0","_bad":"x"'): (
        "\u00a0",
        "m",
        1.0,
        None,
    ),
    payload_with_fields('"value":1,"inner":{"value":9,"deep":[[[[{"host":[]}]]]]}'): (
        "h",
        "m",
        1.0,
        None,
    ),
    payload_with_fields('"note":"' + 'long \\" text: ' * 20_000 + '","value":3'): (
        "h",
        "m",
        3.0,
        None,
    ),
    " \n" + payload_with_fields('"value" : 1') + ' and "more': ("h", "m", 1.0, None),
}
REJECTED_PAYLOADS = {
    "malformed": [
        *[
            None,
            "",
            " ",
            "42",
            "null",
            '{"host":',
            "[" + payload_with_fields('"value":1') + "]",
            "{'host':'h'}",
        ],
        *[
            payload_with_fields(f'"value":{text}')
            for text in (
                '"abc"',
                "true",
                "NaN",
                "1,",
                "01",
                "1.",
                '"1d"',
                '"inf"',
                "[1]",
            )
        ],
        *[
            payload_with_fields(f'"value":1,"timestamp":{text}')
            for text in ('"1.9"', "9223372036854775808", "1e30", "{}")
        ],
        *[
            payload_with_fields(f'"value":1,"host":{text}')
            for text in ('{"a":1}', '"\t"', '"\\w"')
        ],
    ],
    "blank_host": [
        '{"HOST":"h"}',
        *[make_payload(1, host) for host in (None, "", "\t\n", "\u2003")],
    ],
    "blank_metric": ['{"host":"h"}', make_payload(1, metric_name=" ")],
    "missing_value": [make_payload(None), make_payload(""), make_payload("  ")],
    "non_finite": [
        make_payload("NaN"),
        make_payload("-Infinity"),
        payload_with_fields('"value":1e999,"timestamp":1'),
    ],
}


def test_valid_payloads_decode_to_expected_samples(spark):
    decoded = decoding.decode_samples(make_log_df(spark, ACCEPTED_PAYLOADS))
    actual = collect_rows(
        decoded,
        "payload",
        "reason",
        "host",
        "metric_name",
        "metric_value",
        "payload_ts",
    )
    assert {row[0]: row[1:] for row in actual} == {
        payload: (None, *sample) for payload, sample in ACCEPTED_PAYLOADS.items()
    }


@pytest.mark.parametrize("ansi", [True, False])
def test_invalid_payloads_report_first_rejection_reason(spark, session_option, ansi):
    session_option("spark.sql.ansi.enabled", ansi)
    expected = {
        payload: reason
        for reason, payloads in REJECTED_PAYLOADS.items()
        for payload in payloads
    }
    rejected = decoding.rejected_records(
        decoding.decode_samples(make_log_df(spark, expected))
    )
    assert dict(collect_rows(rejected, "payload", "reason")) == expected


def test_rejects_null_key_or_timestamp_but_accepts_empty_key(spark):
    records = [
        (0, 0, at(0), None, make_payload(1)),
        (0, 1, None, "a", make_payload(1)),
        (0, 2, at(0), "", make_payload(1)),
    ]
    decoded = decoding.decode_samples(make_df(spark, records, schemas.RECORD_SCHEMA))
    assert collect_rows(decoded, "record_offset", "reason") == [
        (0, "null_key"),
        (1, "missing_time"),
        (2, None),
    ]


class RawJsonNumber(str):
    """The original text of a JSON number literal."""


def reference_decode(payload: str) -> tuple | None:
    def reject_constant(_):
        raise ValueError

    def parse_string(value):
        if isinstance(value, (dict, list)):
            raise ValueError
        return json.dumps(value) if isinstance(value, bool) else value

    def parse_number(value, pattern: str) -> Decimal | None:
        if value is None or (isinstance(value, str) and not value.strip()):
            return None
        if not isinstance(value, RawJsonNumber) and not (
            isinstance(value, str) and re.fullmatch(pattern, value.strip())
        ):
            raise ValueError
        return Decimal(value)

    try:
        parser = json.JSONDecoder(
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
        fields, _ = parser.raw_decode(payload.lstrip(" \t\r\n"))
        value = parse_number(
            fields.get("value"), r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity"
        )
        timestamp = parse_number(fields.get("timestamp"), r"[+-]?\d+")
        if timestamp is not None and not -(2**63) - 1 < timestamp < 2**63:
            return None
        numeric_fields = (
            None if value is None else float(value),
            None if timestamp is None else int(timestamp),
        )
        return (
            parse_string(fields.get("host")),
            parse_string(fields.get("metric_name")),
            *numeric_fields,
        )
    except (ValueError, AttributeError):
        return None


def test_fuzzed_payloads_match_reference_decoder(spark):
    rng = random.Random(3)
    seed_payloads = [
        '{"host":"a-1","metric_name":"cpu","value":12.5,"timestamp":1773,"valid":true}',
        '{"x": [1, {"value": 2}], "host": "a\\"b", "metric_name": 7, "value": "1e2", "timestamp": "15"}',
    ]
    payloads = []
    for _ in range(20_000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(payload))
            replacement = rng.choice([*'"\\{}[],:|. -+e019', "", "null", "\n"])
            payload = (
                payload[:position]
                + replacement
                + payload[position + rng.randint(0, 2) :]
            )
        payloads.append(payload)
    decoded = decoding.decode_samples(make_log_df(spark, payloads)).filter(
        "reason is distinct from 'malformed'"
    )
    expected = [
        (payload, *sample)
        for payload in payloads
        if (sample := reference_decode(payload))
    ]
    assert_same_rows(
        collect_rows(
            decoded, "payload", "host", "metric_name", "metric_value", "payload_ts"
        ),
        expected,
    )


def test_summaries_decode_to_points_permissively(spark):
    defaults = ("", "", 0.0, 0)
    expected = {
        '{"host":"h"}': ("h", "", 0.0, 0),
        '{"host":1.0,"status":null,"avg":"x","count":2.9} trailing': (
            "1.0",
            "null",
            0.0,
            2,
        ),
        '{"host":[1],"status":true,"avg":true,"count":"-7.5"}': ("", "true", 1.0, -7),
        '{"avg":1e999,"count":1e19}': ("", "", None, None),
        '[{"host":"h","host":"h"}]': defaults,
        "null": defaults,
        ' "text" ': defaults,
    }
    rejected = {
        None: "empty_payload",
        "": "empty_payload",
        '{"host":': "not_json",
        "1}": "not_json",
        "1,2": "not_json",
    }
    decoded = decoding.decode_points(make_log_df(spark, [*expected, *rejected]))
    points = collect_rows(
        decoding.valid_points(decoded),
        "record_offset",
        "host",
        "status",
        "avg_value",
        "sample_count",
    )
    assert [point[1:] for point in points] == list(expected.values())
    assert (
        dict(collect_rows(decoding.rejected_records(decoded), "payload", "reason"))
        == rejected
    )


def test_whitespace_is_blank_except_non_breaking_spaces_and_nel(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    samples = make_df(
        spark,
        [(ord(host), host, "m", 1.0, None) for host in characters],
        schemas.SAMPLE_SCHEMA,
    )
    dropped = set(characters) - {
        host for (host,) in collect_rows(filter_valid_samples(samples), "host")
    }
    assert dropped == {host for host in characters if host.isspace()} - set(
        "\x85\u00a0\u2007\u202f"
    )


def test_published_samples_round_trip_in_order(
    spark, awkward_dir, awkward_tables, tmp_path
):
    published = publish_metrics(spark, awkward_dir, output=str(tmp_path))
    expected = [
        (
            host,
            time,
            host,
            name,
            value,
            time and math.floor(time.timestamp()) * 1000 + time.microsecond // 1000,
        )
        for _, host, name, value, time in awkward_tables["metric_samples"]
    ]
    assert sorted(
        map(repr, collect_rows(published.drop("payload", "record_time")))
    ) == sorted(repr((key, *fields)) for key, _, *fields in expected)
    assert {
        tuple(json.loads(payload)) for (payload,) in collect_rows(published, "payload")
    } == {("host", "metric_name", "value", "timestamp")}

    records = FolderLog(spark, str(tmp_path)).read()
    sent = [
        (sample_id, host, time)
        for sample_id, host, _, _, time in awkward_tables["metric_samples"]
    ]
    assert_same_rows(
        collect_rows(records, "record_offset", "record_key", "record_time"), sent
    )
    assert records.select("record_key", "record_partition").distinct().count() == len(
        {host for _, host, _ in sent}
    )
