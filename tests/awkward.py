"""Generate a small synthetic telemetry dataset covering the edge cases its schemas allow.

The data is skewed: one host and one partition hold a third of the rows. Timestamps include
microseconds, duplicates, window boundaries and dates before 1970. Payloads and lines are deliberately
corrupted. Values are multiples of 0.25, so floating-point sums don't depend on summation order.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fleetgauge.sources.tables import TABLE_SCHEMAS
from tests.support import make_arrow_table, at, make_sample_rows

HOSTS = ["a", "A", "a ", 'q"\\', "b,c=d e", "节点-🖥", "～", "tab\there"]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_SAMPLE_FIELDS = {
    "host": ["null", '" "', "1.50", "true", '{"a":1}', '"{\\"a\\":1}"', '"|"'],
    "metric_name": ["null", '""', "[]", '"mem_usage"'],
    "value": [
        "null",
        '""',
        '" 7.5 "',
        '"NaN"',
        "NaN",
        "1e999",
        "true",
        '"x"',
        "9e1",
        "01",
    ],
    "timestamp": [
        "null",
        '"12"',
        '"1.9"',
        "-1.9",
        "9223372036854775808",
        "-9223372036854775808",
        "false",
    ],
}
EDGE_CASE_SUMMARY_FIELDS = {
    "host": ["null", "7", "[1]"],
    "avg": ["null", '"8.25"', "true", "false", "1e999", '"x"'],
    "count": ["2.9", '"3"', "1e30", "{}"],
    "status": ["null", '"breach"'],
}
EDGE_CASE_ALERT_FIELDS = {
    "type": ['"TEST"'],
    "avg": ['"90"', "null", "1e999"],
    "severity": ['"critical"', "null"],
}


def write_data_dir(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in ``TABLE_SCHEMAS`` as Parquet, leaving those missing from ``tables`` empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_cpu_samples(folder: Path, readings, **other_tables: list[tuple]) -> str:
    """Write a data directory with (host, seconds, value) readings, plus invalid samples that must be ignored."""
    samples = make_sample_rows(readings)
    _, host, metric_name, _, event_time = samples[0]
    invalid_samples = [
        *[(host, metric_name, value, event_time) for value in EDGE_CASE_VALUES],
        *[
            (blank_host, metric_name, 999.0, event_time)
            for blank_host in (None, "", " \t")
        ],
        *[
            (host, invalid_name, 999.0, event_time)
            for invalid_name in (None, "CPU_Usage", "cpu_usage ")
        ],
        (host, metric_name, 999.0, None),
    ]
    samples += [
        (sample_id, *sample)
        for sample_id, sample in enumerate(invalid_samples, start=len(samples))
    ]
    return write_data_dir(folder, {"metric_samples": samples, **other_tables})


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[tuple]]:
        points = list(
            {point[:4]: point for point in (self.point() for _ in range(2500))}.values()
        )
        keys = [point[:4] for point in points[:60]] + [
            self.point()[:4] for _ in range(60)
        ]
        writes = [(i, *self.random.choice(keys), *self.point()[4:]) for i in range(300)]
        field_names = ["avg", "min", "max", "count", "AVG"]
        field_rows = [
            (
                i,
                *self.random.choice(keys),
                self.random.choice(field_names),
                self.field(),
            )
            for i in range(600)
        ]
        tables = {
            "raw_metrics": self.log(2500, self.sample_json, minutes=50),
            "analyzed_metrics": self.log(700, self.summary_json, minutes=50),
            "metric_alerts": self.log(500, self.alert_json, minutes=200),
            "metric_samples": [self.sample(i) for i in range(6000)],
            "server_points": points,
            "point_writes": writes + writes[:20],
            "series_values": field_rows + field_rows[:20],
            "point_lines": [(i, self.line()) for i in range(400)],
            "job_settings": [
                ("a", None, " "),
                ("b", "007", "+.7e2 "),
                ("c", " 60", "1"),
                ("d", "2147483648", "1"),
            ],
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def host(self) -> str:
        return "hot" if self.chance(1 / 3) else self.random.choice(HOSTS)

    def time(self, seconds: float) -> datetime:
        resolution = self.random.choice([60, 10, 10, 0.001, 0.000001])
        return at(seconds // resolution * resolution)

    def load(self) -> float:
        return self.random.choice(
            [
                75.0,
                85.0,
                90.0,
                self.random.randint(-40, 440) / 4,
                self.random.randint(340, 440) / 4,
            ]
        )

    def field(self) -> float | None:
        return (
            self.random.choice(EDGE_CASE_VALUES) if self.chance(0.15) else self.load()
        )

    def sample(self, sample_id: int) -> tuple:
        metric = self.random.choice(
            ["cpu_usage"] * 5
            + ["mem_usage"] * 3
            + ["disk_usage", "net_bytes_total", " ", None]
        )
        event_time = self.time(self.random.uniform(-3000, 1900))
        if self.chance(0.03):
            near_epoch = datetime.fromtimestamp(0, UTC) + timedelta(
                seconds=self.random.uniform(-400, 100)
            )
            event_time = self.random.choice(
                [None, near_epoch, event_time - timedelta(days=1)]
            )
        host = (
            self.random.choice([None, "", "\u2003", "\u00a0"])
            if self.chance(0.03)
            else self.host()
        )
        return sample_id, host, metric, self.field(), event_time

    def point(self) -> tuple:
        seconds = (
            self.random.uniform(800, 1900)
            if self.chance(0.4)
            else self.random.uniform(-7200, 3600)
        )
        days_back = self.random.choice([0, 0, 0, 1, 2, 3, 4])
        return (
            "other, one" if self.chance(0.05) else "server_metrics",
            "" if self.chance(0.05) else self.host(),
            self.random.choice(["NORMAL"] * 5 + ["BREACH"] * 4 + ["breach", ""]),
            self.time(seconds) - timedelta(days=days_back),
            *[self.field() for _ in range(3)],
            self.random.choice([None, 0, 1, 2, 3]),
        )

    def log(self, num_records: int, make_payload, minutes: int) -> list[tuple]:
        rows, offsets = [], {0: -50, 1: 0, 2: 2**40, 7: 5}
        for i in range(num_records):
            partition = self.random.choice([0, 0, 1, 2, 7])
            offsets[partition] += self.random.choice([1, 1, 1, 1, 2, 30])
            delay = self.random.choice([0, 0, 0, 5, 12, 70, 400, -3]) + (
                200 if partition == 7 else 0
            )
            host = self.host()
            time = self.time(1860 - 60 * minutes * (1 - i / num_records) - delay)
            content = (
                time,
                self.random.choice([None, ""]) if self.chance(0.03) else host,
                self.corrupted(make_payload(host, time)),
            )
            rows.append(
                (
                    partition,
                    offsets[partition],
                    *(rows[-1][2:] if rows and self.chance(0.1) else content),
                )
            )
        return rows

    def json_of(self, fields: dict, edge_case_fields: dict[str, list[str]]) -> str:
        members = [
            (name, json.dumps(value, ensure_ascii=self.chance(0.5)))
            for name, value in fields.items()
        ]
        if self.chance(0.2):
            name = self.random.choice(list(edge_case_fields))
            members = [
                member for member in members if member[0] != name or self.chance(0.3)
            ]
            members += (
                [(name, self.random.choice(edge_case_fields[name]))]
                if self.chance(0.9)
                else []
            )
        return "{" + ",".join(f'"{name}":{text}' for name, text in members) + "}"

    def sample_json(self, host: str, time: datetime) -> str:
        timestamp_ms = int(time.timestamp() * 1000) + self.random.randint(
            -70_000, 70_000
        )
        fields = {
            "host": host,
            "metric_name": "cpu_usage",
            "value": self.load(),
            "timestamp": timestamp_ms,
        }
        return self.json_of(fields, EDGE_CASE_SAMPLE_FIELDS)

    def summary_json(self, host: str, time: datetime) -> str:
        stats = {
            "avg": self.load(),
            "min": 1.5,
            "max": 99.0,
            "count": self.random.randint(1, 9),
        }
        status = self.random.choice(["NORMAL", "BREACH", "BREACH"])
        return self.json_of(
            {"host": host, "metric": "cpu_usage", **stats, "status": status},
            EDGE_CASE_SUMMARY_FIELDS,
        )

    def alert_json(self, host: str, time: datetime) -> str:
        fields = {
            "type": "THRESHOLD_BREACH",
            "host": host,
            "metric": "cpu_usage",
            "avg": self.load(),
            "threshold": 85.0,
        }
        return self.json_of(
            {**fields, "severity": self.random.choice(["CRITICAL", "WARNING"])},
            EDGE_CASE_ALERT_FIELDS,
        )

    def corrupted(self, text: str) -> str | None:
        if not self.chance(0.1):
            return text
        truncated = text[: self.random.randrange(len(text))]
        return self.random.choice(
            [
                None,
                "",
                " ",
                "null",
                "17",
                truncated,
                f"[{text}]",
                f"{text} ok",
                f" \n{text}\t",
                text[:-1] + ",}",
                text + text,
            ]
        )

    def line(self) -> str:
        series = r"m\ 1,host=a\,b\=\w,status=NORMAL,host=c"
        text = f"{series} avg={self.load()},count=3i,max=1e2,x=-.5,avg=2 1772407800400"
        for _ in range(self.random.randrange(3)):
            index = self.random.randrange(len(text))
            text = (
                text[:index]
                + self.random.choice(["", " ", ",", "=", "\\", "#", "e999", "i"])
                + text[index + 1 :]
            )
        return self.random.choice(["", "# note"]) if self.chance(0.05) else text
