"""Results must be the same in one batch or several, even with lagging partitions and clock skew."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetgauge.plans.catalog import all_queries
from fleetgauge.sources.tables import BATCH_BYTES_SETTING, TABLE_SCHEMAS
from tests.awkward import write_data_dir
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    make_payload,
    run_selected_concurrently,
)

OFFSET_ORDERED_QUERIES = ["source_records", "stream_end_to_end", "stream_resume"]
ORDER_INDEPENDENT_QUERIES = [
    "stream_tumbling_stats",
    "stream_hopping_stats",
    "stream_sustained_alerts",
    "stream_silent_hosts",
    "stream_alert_incidents",
    "stream_alert_throttle",
    "stream_alert_recovery",
]
DAY_AHEAD = at(86_400)
FUTURE_DATED_ROWS = {
    "raw_metrics": (50, 0, DAY_AHEAD, "a", make_payload(1)),
    "analyzed_metrics": (50, 0, DAY_AHEAD, "a", '{"status":"NORMAL"}'),
    "metric_alerts": (50, 0, DAY_AHEAD, "a", '{"type":"THRESHOLD_BREACH","avg":99}'),
    "metric_samples": (-1, "a", "cpu_usage", 99.0, DAY_AHEAD),
}


def check_in_batches(
    request, spark, data_dir: Path, batches_by_table: dict[str, list[list[tuple]]]
):
    """Run the selected queries with one file per micro-batch and compare with their reference SQL over all rows."""
    for name, batches in batches_by_table.items():
        (data_dir / f"{name}.parquet").mkdir()
        for batch_index, rows in enumerate(batches):
            path = data_dir / f"{name}.parquet/{batch_index}.parquet"
            pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[name]), path)
            os.utime(path, (batch_index + 1, batch_index + 1))
    (data_dir / "whole").mkdir()
    combined_dir = write_data_dir(
        data_dir / "whole",
        {name: sum(batches, []) for name, batches in batches_by_table.items()},
    )

    def check_query(name: str) -> None:
        query = all_queries()[name]
        # Check idempotency: the second run has no new input and must not change the result.
        for _ in range(2):
            assert_matches_sql(
                query(spark, str(data_dir), output=str(data_dir / name)),
                query,
                combined_dir,
            )
        assert (data_dir / name / "position/commits/2").exists()

    spark.conf.set(BATCH_BYTES_SETTING, 1)
    try:
        return run_selected_concurrently(request, check_query)
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)


@pytest.fixture(scope="module")
def in_offset_order(request, spark, tmp_path_factory, awkward_tables):
    records = sorted(awkward_tables["raw_metrics"], key=lambda record: record[1])
    batches = [records[:700], records[700:1600], records[1600:]]
    return check_in_batches(
        request, spark, tmp_path_factory.mktemp("ordered"), {"raw_metrics": batches}
    )


@pytest.fixture(scope="module")
def partition_by_partition(request, spark, tmp_path_factory, awkward_tables):
    """Batch by partition (samples by ID). Each batch spans the full time range; the first has a row dated a day ahead."""
    batches_by_table = {
        name: [
            [future_row] * (batch == 0)
            + [row for row in awkward_tables[name] if row[0] % 3 == batch]
            for batch in range(3)
        ]
        for name, future_row in FUTURE_DATED_ROWS.items()
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr("fleetgauge.streaming.monitors.CARRY_SECONDS", 300)
        return check_in_batches(
            request, spark, tmp_path_factory.mktemp("lagging"), batches_by_table
        )


@pytest.mark.parametrize("name", OFFSET_ORDERED_QUERIES)
def test_backlog_in_bounded_batches_matches_sql(in_offset_order, name):
    in_offset_order[name].result()


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_QUERIES)
def test_no_data_loss_with_lagging_partitions_and_clock_skew(
    partition_by_partition, name
):
    partition_by_partition[name].result()
