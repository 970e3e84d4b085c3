"""Late data handling: a window accepts records until stream time reaches its end plus the grace period.

A partition's *stream time* is the maximum event time of its valid records so far. It is updated on
every record, independently for each partition. A Spark watermark is shared by all partitions and
advances only between micro-batches, so it can't express this rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions.clock import bucket_start, add_seconds
from fleetgauge.operators.ordered import (
    MergeableAggregate,
    repartition_by_block,
    offset_block_id,
    with_running_totals,
)
from fleetgauge.operators.skew import find_hot_groups
from fleetgauge.operators.windows import WINDOW_KEY
from fleetgauge.schemas import POSITION_COLUMNS

AGGREGATED_COLUMNS = (
    *POSITION_COLUMNS,
    "record_time",
    "host",
    "metric_name",
    "metric_value",
)


def with_stream_time(
    records_df: DataFrame, rules: Rules, time: Column | str = "record_time"
) -> DataFrame:
    """Add each record's ``stream_time`` and ``window_start``, reading ``records_df`` only once.

    Records with a null ``time`` don't advance stream time.
    """
    blocks_df = repartition_by_block(
        records_df.withColumn("block", offset_block_id()), ["record_partition", "block"]
    )
    aggs = {"stream_time": MergeableAggregate.max(time)}
    with_stream_time_df = with_running_totals(
        blocks_df,
        ["record_partition"],
        ["block"],
        ["record_offset"],
        aggs,
        in_spans=True,
    )
    return with_stream_time_df.drop("block").withColumn(
        "window_start", bucket_start("record_time", rules.window_seconds)
    )


def is_closed(rules: Rules, grace_seconds: int | None = None) -> Column:
    """Return whether the window starting at ``window_start`` is closed as of ``stream_time``."""
    grace_period = rules.grace_seconds if grace_seconds is None else grace_seconds
    return col("stream_time") >= add_seconds(
        "window_start", rules.window_seconds + grace_period
    )


def filter_accepted_records(
    valid_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the valid records that arrived before their window closed, with their ``stream_time``."""
    return with_stream_time(valid_df.select(*AGGREGATED_COLUMNS), rules).filter(
        ~is_closed(rules)
    )


def compute_window_close_offsets(
    valid_df: DataFrame, rules: Rules, stream_times_df: DataFrame | None = None
) -> DataFrame:
    """Build a small lookup table with the closing offset of each non-empty window in each partition.

    Records at or after ``closing_offset`` are late. ``records`` is the record count and ``newest`` the
    maximum event time, both including late records. ``stream_times_df`` holds each partition's
    previous ``stream_time``.
    """

    def get_earliest_open_window(time_col: str) -> Column:
        return bucket_start(
            add_seconds(time_col, -rules.grace_seconds), rules.window_seconds
        ).alias("open_from")

    window_start = bucket_start("record_time", rules.window_seconds).alias(
        "window_start"
    )
    offsets_df = valid_df.groupBy(
        "record_partition", window_start, get_earliest_open_window("record_time")
    ).agg(
        F.min("record_offset").alias("offset"),
        count("*").alias("records"),
        F.max("record_time").alias("newest"),
    )
    if stream_times_df is not None:
        initial_state_df = stream_times_df.select(
            "record_partition",
            get_earliest_open_window("stream_time"),
            lit(-(2**63)).alias("offset"),
        )
        offsets_df = offsets_df.unionByName(initial_state_df, allowMissingColumns=True)

    # Each row emits a lookup event for its own window and a close event for all windows starting before
    # its ``open_from``. In descending time order, every event that closes a window precedes its lookup.
    events = array(
        struct(col("window_start").alias("time"), lit(False).alias("closes")),
        struct(col("open_from").alias("time"), lit(True).alias("closes")),
    )
    time_desc_window = Window.partitionBy("record_partition").orderBy(
        desc("time"), "closes"
    )
    closing_offset = F.min(when(col("closes"), col("offset"))).over(
        time_desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        offsets_df.select("*", inline(events))
        .withColumn("closing_offset", closing_offset)
        .filter(~col("closes") & col("window_start").isNotNull())
        .groupBy("record_partition", "window_start", "closing_offset")
        .agg(F.sum("records").alias("records"), F.max("newest").alias("newest"))
    )


def split_late_records(
    close_offsets_df: DataFrame, valid_df: DataFrame, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Split records into accepted and late DataFrames without sorting. Best for input that is cheap to read twice."""
    join_keys = ["record_partition", "window_start"]
    records_df = valid_df.withColumn(
        "window_start", bucket_start("record_time", rules.window_seconds)
    )
    lookup_df = close_offsets_df.select(*join_keys, "closing_offset")
    hot_groups = find_hot_groups(close_offsets_df, join_keys, weight="records")
    joined_df = (
        hot_groups.join(records_df, lookup_df)
        if hot_groups
        else records_df.join(lookup_df, join_keys)
    )
    is_accepted = col("closing_offset").isNull() | (
        col("record_offset") < col("closing_offset")
    )
    return joined_df.filter(is_accepted).drop("closing_offset"), joined_df.filter(
        ~is_accepted
    ).drop("closing_offset")


def advance_stream_times(
    close_offsets_df: DataFrame, stream_times_df: DataFrame | None = None
) -> DataFrame:
    """Return each partition's ``stream_time`` after processing the records summarized in ``close_offsets_df``."""
    candidate_times_df = close_offsets_df.select(
        "record_partition", col("newest").alias("stream_time")
    )
    if stream_times_df is not None:
        candidate_times_df = candidate_times_df.unionByName(stream_times_df)
    return candidate_times_df.groupBy("record_partition").agg(
        F.max("stream_time").alias("stream_time")
    )


def find_cutoff_offsets(records_df: DataFrame, cutoff_time: datetime) -> DataFrame:
    """Return each partition's first offset with a record time at or after ``cutoff_time``, as ``cut``."""
    from_cutoff_df = records_df.filter(col("record_time") >= lit(cutoff_time))
    return from_cutoff_df.groupBy("record_partition").agg(
        F.min("record_offset").alias("cut")
    )


def split_at_offsets(
    records_df: DataFrame, cutoffs_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split batch or streaming records into those before their partition's cutoff offset and the rest."""
    joined_df = records_df.join(cutoffs_df, "record_partition", "left")
    is_before_cutoff = col("cut").isNull() | (col("record_offset") < col("cut"))
    return joined_df.filter(is_before_cutoff).drop("cut"), joined_df.filter(
        ~is_before_cutoff
    ).drop("cut")


def classify_lateness(valid_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Classify each valid record as ``on_time``, ``in_grace`` or ``late``."""
    outcome = (
        when(is_closed(rules), "late")
        .when(is_closed(rules, grace_seconds=0), "in_grace")
        .otherwise("on_time")
    )
    return with_stream_time(
        valid_df.select(*POSITION_COLUMNS, "host", "record_time"), rules
    ).select(
        *POSITION_COLUMNS,
        "host",
        "record_time",
        add_seconds("window_start", rules.window_seconds).alias("window_end"),
        "stream_time",
        outcome.alias("outcome"),
    )


def compare_grace_periods(
    valid_df: DataFrame, graces: Sequence[int], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the dropped records, affected windows and status changes for each grace period in one pass."""
    value = col("metric_value")
    window_aggs = [count(value).alias("count"), avg(value).alias("mean")]
    reports = []
    for grace_period in graces:
        accepted_value = when(~is_closed(rules, grace_period), value)
        window_aggs += [
            count(accepted_value).alias(f"count_{grace_period}"),
            avg(accepted_value).alias(f"mean_{grace_period}"),
        ]
        accepted_count = col(f"count_{grace_period}")
        dropped_count = col("count") - col(f"count_{grace_period}")
        status_differs = (col(f"mean_{grace_period}") > rules.threshold) != (
            col("mean") > rules.threshold
        )
        reports.append(
            struct(
                lit(grace_period).alias("grace_seconds"),
                coalesce(F.sum(accepted_count), lit(0)).alias("kept_records"),
                coalesce(F.sum(dropped_count), lit(0)).alias("dropped_records"),
                count_if(dropped_count > 0).alias("windows_touched"),
                count_if(accepted_count == 0).alias("windows_lost"),
                count_if(status_differs).alias("verdicts_changed"),
            )
        )
    with_stream_time_df = with_stream_time(
        valid_df.select(*POSITION_COLUMNS, "host", "record_time", "metric_value"), rules
    )
    windows_df = with_stream_time_df.groupBy(*WINDOW_KEY).agg(*window_aggs)
    return windows_df.agg(array(*reports).alias("reports")).select(inline("reports"))
