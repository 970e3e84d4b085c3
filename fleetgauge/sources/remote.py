"""Send line protocol to a remote time-series database directly from the executors."""

from __future__ import annotations

import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame

from fleetgauge.config import FLUSH_POINTS

RECEIPT_SCHEMA = "point_count int, byte_count bigint, body string"

# Sends one request body and raises if the database does not accept it.
Sender = Callable[[bytes], None]


@dataclass(frozen=True)
class InfluxSender:
    """A sender that posts to the InfluxDB 2 write endpoint."""

    url: str
    org: str
    bucket: str
    token: str = field(repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, body: bytes) -> None:
        query = urllib.parse.urlencode(
            {"org": self.org, "bucket": self.bucket, "precision": "ms"}
        )
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/api/v2/write?{query}",
            data=body,
            headers={
                "Authorization": f"Token {self.token}",
                "Content-Type": "text/plain; charset=utf-8",
            },
        )
        urllib.request.urlopen(request, timeout=self.timeout_seconds).close()


def dry_run(body: bytes) -> None:
    """Skip sending. The receipts still record every request that would have been sent."""


def send_lines(
    lines: DataFrame, send: Sender, max_points: int = FLUSH_POINTS
) -> DataFrame:
    """Send ``line_text`` in requests of 1 to ``max_points`` lines and return one receipt row per request.

    Requests are sent lazily, when the result is evaluated. A retried task resends its lines, which
    is idempotent because the database keeps one value per series and timestamp.
    """

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        line_iter = (line for pdf in batches for line in pdf["line_text"])
        while chunk := list(islice(line_iter, max_points)):
            text = "\n".join(chunk)
            body = text.encode()
            send(body)
            yield pd.DataFrame(
                {"point_count": [len(chunk)], "byte_count": [len(body)], "body": [text]}
            )

    return lines.select("line_text").mapInPandas(send_partition, RECEIPT_SCHEMA)
