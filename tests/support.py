"""Helpers for building small test inputs and comparing results."""

import json
import math
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge import schemas
from fleetgauge.operators import ordered, series, skew
from fleetgauge.plans.catalog import load_query_sql
from fleetgauge.sources.tables import TABLE_SCHEMAS, table_path

MIDNIGHT = datetime(2026, 3, 10, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def lower_limits(monkeypatch) -> None:
    """Lower the skew threshold and block sizes so that tiny inputs trigger salting and block splitting."""
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    monkeypatch.setattr(skew, "SALTS", 3)
    monkeypatch.setattr(ordered, "OFFSET_BLOCK_BITS", 3)
    monkeypatch.setattr(ordered, "SPAN_BITS", 2)
    monkeypatch.setattr(series, "METRICS_PER_BLOCK", 1)


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_payload(value, host="a", metric_name="cpu_usage", **extra_fields) -> str:
    return json.dumps(
        {"host": host, "metric_name": metric_name, "value": value, **extra_fields}
    )


def make_log_df(spark, payloads, key="a") -> DataFrame:
    """Build a DataFrame with one record per payload, one second apart in a single log partition."""
    return make_df(
        spark,
        [
            (0, offset, at(offset), key, payload)
            for offset, payload in enumerate(payloads)
        ],
        schemas.RECORD_SCHEMA,
    )


def make_raw_records(readings, key="a", partition=0, first_offset=0) -> list[tuple]:
    """Build raw records from (seconds, value) pairs, assigning offsets in input order."""
    indexed_readings = enumerate(readings, start=first_offset)
    return [
        (partition, offset, at(seconds), key, make_payload(value, key))
        for offset, (seconds, value) in indexed_readings
    ]


def make_sample_rows(readings, metric_name="cpu_usage") -> list[tuple]:
    """Build sample rows from (host, seconds, value) triples, assigning sample IDs in input order."""
    indexed_readings = enumerate(readings)
    return [
        (sample_id, host, metric_name, float(value), at(seconds))
        for sample_id, (host, seconds, value) in indexed_readings
    ]


def make_samples_df(spark, readings, metric_name="cpu_usage") -> DataFrame:
    return make_df(
        spark, make_sample_rows(readings, metric_name), schemas.SAMPLE_SCHEMA
    )


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    elif columns:
        result = result.select(columns)
    values = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in result.columns
    ]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, query, data_dir: str) -> None:
    expected = run_sql(load_query_sql(query), data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(collect_rows(result), collect_rows(expected))


def run_selected_concurrently(request, check) -> dict[str, Future]:
    """Run ``check`` concurrently on each selected test's ``name`` parameter, as small inputs leave most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so that rounding errors can't change the row order."""
    exact_key = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [
        value if isinstance(value, float) and not math.isnan(value) else 0.0
        for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
