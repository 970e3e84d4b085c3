import random
import struct
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path

from pyspark.sql.functions import col, lit

from fleetgauge import schemas
from fleetgauge.functions import messages
from fleetgauge.functions.numbers import format_fixed_decimal, format_plain_decimal
from fleetgauge.operators import line_files, windows
from fleetgauge.operators.points import drop_empty_points
from fleetgauge.sources.tables import read_table
from tests.support import at, make_df, collect_rows, make_samples_df


def sample_doubles() -> list[float]:
    rng = random.Random(5)
    random_bit_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    return [
        *[
            0.0,
            2.675,
            -2.675,
            -0.001,
            0.005,
            85.004,
            1e7,
            1e15,
            2e23,
            1e-3,
            9.999e-4,
            999999999999999.9,
            2.82879384806159e17,
        ],
        *[value for value in random_bit_doubles if 1e-300 < abs(value) < 1e300],
        *[rng.uniform(-1, 1) * 10 ** rng.randint(-5, 20) for _ in range(20_000)],
        *[rng.randint(-99_999, 99_999) / 1000 for _ in range(3000)],
    ]


def test_plain_decimal_is_shortest_repr_without_exponent(spark):
    values = make_df(spark, [(value,) for value in sample_doubles()], "value double")
    for value, text in values.select(
        "value", format_plain_decimal(col("value"))
    ).collect():
        assert float(text) == value
        assert text.lstrip("-").replace(".", "", 1).isdigit() and text.partition(".")[2]
        assert len(Decimal(text).normalize().as_tuple().digits) == len(
            Decimal(repr(value)).normalize().as_tuple().digits
        )


def test_fixed_decimal_rounds_shortest_repr_half_away_from_zero(spark):
    values = make_df(spark, [(value,) for value in sample_doubles()], "value double")
    for value, text in values.select(
        "value", format_fixed_decimal(col("value"), 2)
    ).collect():
        rounded = Decimal(repr(value)).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=400)
        )
        assert text == (f"{rounded:f}" if rounded else "0.00")


def build_labelled_windows(spark, host, values):
    return windows.aggregate_labelled_sample_windows(
        make_samples_df(spark, [(host, 0, value) for value in values], "cpu"), 60
    )


def test_summary_json(spark):
    summary = (
        windows.with_status_and_severity(
            build_labelled_windows(spark, "host-1", [10, 20, 30])
        )
        .select(messages.summary_payload())
        .first()[0]
    )
    assert (
        summary
        == '{"host":"host-1","metric":"cpu","avg":20.00,"min":10.00,"max":30.00,"count":3,"status":"NORMAL"}'
    )


def test_alert_json_uses_minimal_escaping(spark):
    alert = (
        windows.select_alerts(build_labelled_windows(spark, '["é/\\\t\x1f🖥]', [85.004]))
        .select(messages.alert_payload())
        .first()[0]
    )
    assert alert == (
        '{"type":"THRESHOLD_BREACH","host":"[\\"é/\\\\\\t\\u001F🖥]","metric":"cpu",'
        '"avg":85.00,"threshold":85.00,"severity":"WARNING"}'
    )


def test_formats_human_readable_messages(spark):
    host, load = lit("h%d"), lit(91.25)
    message_columns = [
        messages.format_alarm(host, load),
        messages.format_sample_label(host, lit("cpu"), load),
        messages.format_percent(load),
    ]
    assert tuple(spark.range(1).select(*message_columns).first()) == (
        "ALARM: Host h%d breached threshold. Avg CPU: 91.25%",
        "[h%d] cpu: 91.25",
        "91.3%",
    )


def test_line_protocol_escapes_names_and_omits_missing_values(spark):
    points = [
        ("m", "a", "NORMAL", at(0.0019), 20.0, 9.25, 30.5, 3),
        ("m 1,=", "b, =\\\n", "", at(1), float("nan"), 1e-5, 1e10, None),
        ("m", "c", "", at(2), None, None, float("inf"), None),
    ]
    assert collect_rows(
        line_files.to_lines(make_df(spark, points, schemas.POINT_SCHEMA)), "line_text"
    ) == [
        ("m,host=a,status=NORMAL avg=20.0,count=3i,max=30.5,min=9.25 1773100800001",),
        (r"m\ 1\,=,host=b\,\ \=\\n max=10000000000.0,min=0.00001 1773100801000",),
    ]


def test_export_limits_batch_size_and_round_trips(spark, data_dir, tmp_path):
    points = read_table(spark, data_dir, "server_points")
    batches = line_files.export_lines(points.repartition(3), str(tmp_path / "export"))
    bodies = [
        body.split("\n")
        for (body,) in collect_rows(line_files.build_request_bodies(batches), "body")
    ]
    files = Path(tmp_path / "export/text").glob("part-*")
    lines = [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    ]
    assert max(map(len, bodies)) == 500 and all(map(all, bodies))
    assert sorted(line for body in bodies for line in body) == sorted(lines)

    # The last line is deliberately malformed.
    numbered_lines = make_df(
        spark,
        enumerate([*lines, "# comment", "", "m count=2.5 1"]),
        schemas.TEXT_LINE_SCHEMA,
    )
    imported = line_files.import_lines(
        numbered_lines, str(tmp_path / "points"), str(tmp_path / "quarantine")
    )
    assert collect_rows(
        imported.filter("is_valid"), *schemas.POINT_COLUMNS
    ) == collect_rows(drop_empty_points(points))
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "quarantine")), "line_text"
    ) == [("m count=2.5 1",)]
