"""Throttle alerts to at most one notification per host and cooldown period.

Whether an alert triggers a notification depends on the previous notification, so each host's alerts
must be scanned sequentially. A hot host's alerts are first pruned in parallel to the few candidates
that the scan could select.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, timestamp_micros, unix_micros

from fleetgauge.functions.clock import MICROS, MINUTE, floor_div
from fleetgauge.operators.folding import mark_group_starts, merge_in_order
from fleetgauge.operators.skew import find_hot_groups
from fleetgauge.schemas import POSITION_COLUMNS

COOLDOWN_SECONDS = 2 * MINUTE

# Number of time buckets per cooldown period. Buckets a whole number of cooldowns apart form a lane.
_LANES = 250


def throttle_alerts(
    alerts: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Return the alerts that trigger a notification, each with the ``held_count`` of alerts suppressed after it."""
    cooldown_micros = cooldown_seconds * MICROS
    time_micros = unix_micros("alert_time").alias("time")
    # Each candidate is a potential notification; the "alerts" column counts the alerts it represents.
    candidates = alerts.select(
        "host",
        time_micros,
        *POSITION_COLUMNS,
        "avg_value",
        lit(1).cast("long").alias("alerts"),
    )
    hot_hosts = find_hot_groups(alerts, ["host"])
    if hot_hosts is not None:
        hot_alerts, candidates = hot_hosts.split(candidates)
        candidates = candidates.unionByName(
            _prune_candidates(hot_alerts, cooldown_micros)
        )

    notifications = merge_in_order(
        candidates,
        ["host"],
        ["time", *POSITION_COLUMNS],
        partial(_select_notifications, wait=cooldown_micros),
    )
    suppressed_count = (col("alerts") - 1).alias("held_count")
    return notifications.select(
        *POSITION_COLUMNS,
        "host",
        timestamp_micros("time").alias("alert_time"),
        "avg_value",
        suppressed_count,
    )


def _prune_candidates(candidates: DataFrame, wait: int) -> DataFrame:
    """Drop candidates that cannot trigger a notification, regardless of the alerts in other lanes.

    When a cooldown expires within a bucket, the next notification is either later in that bucket, which
    is in the same lane as the previous notification, or the first alert of another bucket.
    """
    bucket_micros = wait // _LANES

    def prune_lane(lane_pdf: pd.DataFrame) -> pd.DataFrame:
        lane_pdf = lane_pdf.drop(columns="lane").sort_values("time")
        times = lane_pdf["time"].to_numpy()
        reachable = np.zeros(len(times), bool)
        _, frontier = np.unique(times // bucket_micros, return_index=True)
        while len(frontier):
            reachable[frontier] = True
            next_indices = np.unique(np.searchsorted(times, times[frontier] + wait))
            next_indices = next_indices[next_indices < len(times)]
            frontier = next_indices[~reachable[next_indices]]
        return _collapse_into_rows(lane_pdf, np.flatnonzero(reachable))

    deduplicated = candidates.groupBy("host", "time").agg(
        F.min(struct(*POSITION_COLUMNS, "avg_value")).alias("first"),
        F.sum("alerts").alias("alerts"),
    )
    lane_id = pmod(floor_div(col("time"), bucket_micros), lit(_LANES)).alias("lane")
    lane_candidates = deduplicated.select("host", "time", "first.*", "alerts", lane_id)
    return lane_candidates.groupBy("host", "lane").applyInPandas(
        prune_lane, candidates.schema
    )


def _select_notifications(candidates: pd.DataFrame, wait: int) -> pd.DataFrame:
    """Greedily select notifications along a single timeline that separates hosts by a full cooldown."""
    time_deltas = np.diff(candidates["time"].to_numpy(), prepend=0)
    timeline = np.where(
        mark_group_starts(candidates, ["host"]), wait, np.minimum(time_deltas, wait)
    ).cumsum()
    next_indices = np.searchsorted(timeline, timeline + wait)
    selected_indices = [0]
    while next_indices[selected_indices[-1]] < len(timeline):
        selected_indices.append(next_indices[selected_indices[-1]])
    return _collapse_into_rows(candidates, selected_indices)


def _collapse_into_rows(
    candidates: pd.DataFrame, row_indices: np.ndarray | list[int]
) -> pd.DataFrame:
    """Select the rows at ``row_indices``, adding each dropped row's alert count to the preceding selected row."""
    return candidates.iloc[row_indices].assign(
        alerts=np.add.reduceat(candidates["alerts"].to_numpy(), row_indices)
    )
