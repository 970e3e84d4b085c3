"""Tests for the Kafka and InfluxDB connectors, using fakes. No network connections are opened."""

import pickle
import urllib.error
import urllib.request
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from fleetgauge.cli import main
from fleetgauge.operators.encoding import sample_messages
from fleetgauge.plans import ingest, streams
from fleetgauge.sources.logs import open_log
from fleetgauge.sources.remote import InfluxSender, dry_run
from fleetgauge.streaming.runner import Job
from fleetgauge.streaming.storing import PointDeliveryJob
from tests.awkward import write_data_dir
from tests.support import at, collect_rows, make_sample_rows, make_samples_df


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    """Register a fake data source with the Kafka connector's options and columns, storing each topic in a directory."""
    broker_time = at(999)

    class FakeTopic(DataSourceReader, DataSourceWriter):
        def __init__(self, options, topic_option):
            self.folder = Path(
                options["kafka.bootstrap.servers"], options[topic_option]
            )

        def write(self, rows):
            self.folder.mkdir(exist_ok=True)
            messages = [
                (
                    row.key.encode(),
                    row.value.encode(),
                    [tuple(header) for header in row.headers],
                )
                for row in rows
            ]
            (self.folder / uuid.uuid4().hex).write_bytes(pickle.dumps(messages))
            return WriterCommitMessage()

        def read(self, partition):
            messages = [
                message
                for file in sorted(self.folder.iterdir())
                for message in pickle.loads(file.read_bytes())
            ]
            return iter(
                [
                    (*message, 0, offset, broker_time)
                    for offset, message in enumerate(messages)
                ]
            )

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            assert (options["startingOffsets"], options["includeHeaders"]) == (
                "earliest",
                "true",
            )
            self.records = list(FakeTopic(options, "subscribe").read(None))

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            return iter(self.records[start["offset"] :]), {"offset": len(self.records)}

        def readBetweenOffsets(self, start, end):
            return iter(self.records[start["offset"] : end["offset"]])

    class FakeKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "broker_stand_in"

        def schema(self):
            message_fields = "key binary, value binary, headers array<struct<key: string, value: binary>>"
            return (
                f"{message_fields}, partition int, offset bigint, timestamp timestamp"
            )

        def reader(self, schema):
            return FakeTopic(self.options, "subscribe")

        def simpleStreamReader(self, schema):
            return FakeStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeTopic(self.options, "topic")

    spark.dataSource.register(FakeKafkaSource)
    monkeypatch.setattr("fleetgauge.sources.logs.KAFKA_FORMAT", FakeKafkaSource.name())
    # Run writes sequentially: unlike the real connector, a Python data source can't be resolved from other threads.
    monkeypatch.setattr(
        "fleetgauge.streaming.analysis.run_together",
        lambda _, *writes: [write() for write in writes],
    )
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", str(tmp_path))
    return str(tmp_path)


def test_record_times_are_preserved_through_default_topics(spark, broker, tmp_path):
    make_samples_df(spark, [("é", 1, 90), ("é", 2.5, 92), ("b", 3, 10)]).write.parquet(
        f"{tmp_path}/samples"
    )
    main(["publish", f"{tmp_path}/samples"])
    main(["analyze", "--state", f"{tmp_path}/state", "--catch-up"])
    main(["deliver", "--state", f"{tmp_path}/state", "--catch-up", "--dry-run"])

    assert collect_rows(
        open_log(spark, "kafka:metric-alerts", broker).read(),
        "record_key",
        "record_time",
    ) == [("é", at(2.5))]
    delivery = PointDeliveryJob(
        spark, Job(f"{tmp_path}/state/fleetgauge/dry-run"), dry_run
    )
    assert sorted(
        line
        for (body,) in collect_rows(delivery.receipts(), "body")
        for line in body.split("\n")
    ) == [
        "server_metrics,host=b,status=NORMAL avg=10.0,count=1i,max=10.0,min=10.0 1773100803000",
        "server_metrics,host=é,status=BREACH avg=91.0,count=2i,max=92.0,min=90.0 1773100802500",
    ]


def test_publishing_from_multiple_tasks_preserves_per_host_order(
    spark, broker, session_option
):
    session_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    samples = make_samples_df(
        spark, [("abc"[second % 3], second, 1) for second in range(90)]
    ).repartition(6)
    topic = open_log(spark, "kafka:raw", broker)
    topic.append(sample_messages(samples), "history", order="sample_id")
    records = collect_rows(topic.read(), "record_key", "record_offset", "record_time")
    assert len(records) == 90 and records == sorted(
        records, key=lambda record: record[::2]
    )


def test_republishing_to_folder_log_appends_new_offsets_in_file_order(
    spark, tmp_path, session_option
):
    session_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    data_dir = write_data_dir(
        tmp_path,
        {
            "metric_samples": make_sample_rows(
                [("a", second, 1) for second in range(50)]
            )
        },
    )
    log_dir = tmp_path / "log"
    assert [
        ingest.publish_metrics(spark, data_dir, str(log_dir)).count() for _ in range(2)
    ] == [50, 50]
    files = sorted(
        log_dir.glob("commit-*/part-*"), key=lambda file: file.stat().st_mtime
    )
    assert len(files) > 2
    offsets = [
        offset
        for file in files
        for (offset,) in collect_rows(pq.read_table(file), "record_offset")
    ]
    assert offsets == list(range(100))


def test_influx_sender_builds_write_request_and_propagates_http_errors(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        raise urllib.error.HTTPError(request.full_url, 503, "unavailable", None, None)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and token are dummy values.
    sender = InfluxSender("http://db.example/", "our org", "telemetry", "made-up-token")
    with pytest.raises(urllib.error.HTTPError):
        sender(b"m avg=1.0 5")
    (request,) = requests
    assert (
        request.full_url
        == "http://db.example/api/v2/write?org=our+org&bucket=telemetry&precision=ms"
    )
    assert (request.get_method(), request.data) == ("POST", b"m avg=1.0 5")
    assert request.get_header(
        "Authorization"
    ) == "Token made-up-token" and "made-up-token" not in repr(sender)


def test_sender_runs_in_tasks_and_retries_failed_request_after_restart(
    spark, awkward_dir, tmp_path
):
    # A file simulates the write endpoint, so requests fail until it exists. The token is a dummy value.
    sender = InfluxSender(tmp_path.as_uri(), "o", "b", "made-up-token")
    endpoint = tmp_path / "api/v2/write?org=o&bucket=b&precision=ms"

    def deliver():
        return streams.remote_store_delivery(
            spark, awkward_dir, sender, output=str(tmp_path / "job")
        )

    with pytest.raises(StreamingQueryException, match="URLError"):
        deliver()
    endpoint.parent.mkdir(parents=True)
    for file in (endpoint, endpoint.with_name("write")):
        file.touch()
    delivered_count = sum(count for (count,) in collect_rows(deliver(), "point_count"))
    assert delivered_count == streams.stream_store_points(spark, awkward_dir).count()
