"""Export and import points as line protocol text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from fleetgauge.config import FLUSH_POINTS
from fleetgauge.functions.clock import floor_div
from fleetgauge.functions.line_protocol import format_line, parse_point, split_line
from fleetgauge.operators.points import drop_empty_points
from fleetgauge.operators.shaping import compute_once
from fleetgauge.schemas import POINT_COLUMNS, POINT_KEY
from fleetgauge.sources.folders import save_parquet
from fleetgauge.sources.workspace import cached, run_together


def to_lines(points_df: DataFrame) -> DataFrame:
    """Return the key and ``line_text`` of each point that has at least one field to write."""
    return drop_empty_points(points_df).select(
        *POINT_KEY, format_line().alias("line_text")
    )


def export_lines(
    points_df: DataFrame, path: str, batch_size: int = FLUSH_POINTS
) -> DataFrame:
    """Write UTF-8 bulk load files to ``path/text`` and Parquet to ``path/batches``, returning the latter.

    In the Parquet output, ``batch_id`` groups at most ``batch_size`` lines, for databases that limit
    request size. Writing one file per batch would create too many small files.
    """
    numbered_df = to_lines(points_df).withColumn(
        "line_number", monotonically_increasing_id()
    )
    batches_df = numbered_df.withColumn(
        "batch_id", floor_div(col("line_number"), batch_size)
    ).drop("line_number")
    saved_df = save_parquet(batches_df, f"{path}/batches")
    saved_df.select("line_text").write.text(f"{path}/text")
    return saved_df


def build_request_bodies(batches_df: DataFrame) -> DataFrame:
    """Build the request ``body`` for each batch from ``export_lines``."""
    return batches_df.groupBy("batch_id").agg(
        array_join(sort_array(collect_list("line_text")), "\n").alias("body")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the parsed point columns to each line, dropping empty lines and comments."""
    line_text = col("line_text")
    split_df = lines_df.filter(
        (line_text != "") & ~line_text.startswith("#")
    ).withColumn("_parts", split_line(line_text))
    parsed_df = compute_once(
        split_df,
        lines_df.columns,
        [parse_point(line_text, col("_parts")).alias("point")],
    )
    return parsed_df.select(
        *lines_df.columns, col("point").isNotNull().alias("is_valid"), "point.*"
    )


def import_lines(
    lines_df: DataFrame, points_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid lines as points, quarantine invalid lines, and return each line's parse result."""
    with cached(parse_lines(lines_df)) as parsed_df:
        valid_df = parsed_df.filter("is_valid").select("line_id", *POINT_COLUMNS)
        invalid_df = parsed_df.filter(~col("is_valid")).select("line_id", "line_text")
        points_df, quarantined_df = run_together(
            lines_df.sparkSession,
            lambda: save_parquet(valid_df, points_path),
            lambda: save_parquet(invalid_df, quarantine_path),
        )
    return points_df.select(
        "line_id", lit(True).alias("is_valid"), *POINT_COLUMNS
    ).unionByName(
        quarantined_df.select("line_id", lit(False).alias("is_valid")),
        allowMissingColumns=True,
    )
