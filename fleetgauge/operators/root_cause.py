"""Rank the hosts most likely to be the root cause of each alert storm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

from fleetgauge.functions.clock import (
    MICROS,
    MINUTE,
    bucket_number,
    add_seconds,
    seconds_between,
)
from fleetgauge.functions.numbers import clamp
from fleetgauge.operators.alerts import group_into_incidents, detect_alert_storms
from fleetgauge.operators.ordered import (
    MergeableAggregate,
    repartition_by_block,
    with_running_totals,
)
from fleetgauge.operators.samples import compute_minute_means
from fleetgauge.operators.skew import skew_aware_join
from fleetgauge.operators.spans import merge_spans
from fleetgauge.sources.workspace import checkpoint_reliably

# A root-cause host may alert this long before the storm starts, and its load may rise this long before that.
LEAD_MINUTES = 3
# A host's baseline load is its mean over this many minutes before that rise.
BASELINE_MINUTES = 10
# A load increase of this many points gets the maximum load score.
FULL_SCORE_LOAD_RISE = 30.0
# The weight of each feature in the score.
SCORE_WEIGHTS = {"followed_share": 0.6, "early_rise": 0.25, "load_rise": 0.15}
# A storm's candidates are ranked within this many score bands, so that no single task sorts them all.
_SCORE_BANDS = 4096


def rank_root_causes(alerts_df: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Return each storm's candidate hosts and their features, ranked by a root-cause ``score`` from 0 to 1.

    A storm is a run of storm minutes, and its candidates are the hosts that start an incident during
    it or just before. A candidate scores for alerting before the others (``followed_share``), for
    load that rose before most of them alerted (``early_rise``), and for how far its load had risen
    at its own first alert (``load_rise``). A host without samples is scored on its alerts alone.
    ``alerts_df`` is read twice.
    """
    candidates_df = checkpoint_reliably(_find_candidate_hosts(alerts_df))
    storm_window = Window.partitionBy("storm_start").orderBy("second")
    total_hosts = F.sum("count").over(
        storm_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cumulative_hosts = F.sum("count").over(
        storm_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    has_reached_median = col("followed_share") <= 0.5
    # First alerts are counted per second, so the window functions don't scale with a storm's host count.
    timeline_df = (
        candidates_df.groupBy("storm_start", "second")
        .count()
        .select(
            "storm_start",
            "second",
            total_hosts.alias("storm_hosts"),
            (1 - cumulative_hosts / total_hosts).alias("followed_share"),
        )
        .withColumn(
            "half_second",
            F.min(when(has_reached_median, col("second"))).over(
                Window.partitionBy("storm_start")
            ),
        )
    )
    features_df = _with_load_rise(
        skew_aware_join(candidates_df, timeline_df, ["storm_start", "second"]),
        samples_df,
    )

    feature_scores = {
        name: clamp(col(name) / FULL_SCORE_LOAD_RISE, 0.0, 1.0)
        for name in ("early_rise", "load_rise")
    }
    feature_scores["followed_share"] = col("followed_share")
    score = sum(
        weight * coalesce(feature_scores[name], lit(0.0))
        for name, weight in SCORE_WEIGHTS.items()
    )
    scored_df = features_df.withColumn("score", F.round(score, 6)).withColumn(
        "band", floor(-col("score") * _SCORE_BANDS)
    )
    order_cols = [-col("score"), "first_alert", "host"]
    rank_agg = {"host_rank": MergeableAggregate.sum(lit(1))}
    ranked_df = with_running_totals(
        repartition_by_block(scored_df, ["storm_start", "band"]),
        ["storm_start"],
        ["band"],
        order_cols,
        rank_agg,
    )
    return ranked_df.select(
        "storm_start",
        "storm_end",
        "storm_hosts",
        col("host_rank").cast("int"),
        "host",
        "first_alert",
        seconds_between("first_alert", timestamp_seconds("half_second")).alias(
            "lead_seconds"
        ),
        *SCORE_WEIGHTS,
        "score",
    )


def _find_candidate_hosts(alerts_df: DataFrame) -> DataFrame:
    """Return each storm's hosts, with the timestamp and epoch ``second`` of their ``first_alert`` in it."""
    storm_minutes_df = detect_alert_storms(alerts_df).filter("is_storm")
    spans_df = storm_minutes_df.select(
        lit("fleet").alias("host"),
        col("minute_start").alias("first_time"),
        add_seconds("minute_start", MINUTE).alias("last_time"),
    )
    # Merge storms that overlap once lead time is included, so each minute belongs to at most one storm.
    storms_df = merge_spans(spans_df, LEAD_MINUTES * MINUTE * MICROS)
    covered_minutes = sequence(
        bucket_number("first_time", MINUTE) - LEAD_MINUTES,
        bucket_number("last_time", MINUTE) - 1,
    )
    storm_lookup_df = storms_df.select(
        col("first_time").alias("storm_start"),
        col("last_time").alias("storm_end"),
        explode(covered_minutes).alias("minute"),
    )
    incident_starts_df = group_into_incidents(alerts_df).select(
        "host", "first_time", bucket_number("first_time", MINUTE).alias("minute")
    )
    return (
        skew_aware_join(
            checkpoint_reliably(incident_starts_df), storm_lookup_df, ["minute"]
        )
        .groupBy("storm_start", "storm_end", "host")
        .agg(F.min("first_time").alias("first_alert"))
        .withColumn("second", bucket_number("first_alert", 1))
    )


def _with_load_rise(candidates_df: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Add the peak increase of each candidate's minute means over its baseline, as ``load_rise``.

    ``early_rise`` is the same measure, limited to minutes that end by the storm's median first alert.
    """
    minute = col("minute")
    load = col("avg_value")
    alert_minute = bucket_number("first_alert", MINUTE)
    lookback_df = candidates_df.withColumn(
        "minute",
        explode(sequence(alert_minute - LEAD_MINUTES - BASELINE_MINUTES, alert_minute)),
    )
    is_recent = minute >= alert_minute - LEAD_MINUTES
    is_early = (minute + 1) * MINUTE <= col("half_second")
    baseline = avg(when(~is_recent, load))
    return (
        lookback_df.join(compute_minute_means(samples_df), ["host", "minute"], "left")
        .groupBy(*candidates_df.columns)
        .agg(
            (F.max(when(is_recent & is_early, load)) - baseline).alias("early_rise"),
            (F.max(when(is_recent, load)) - baseline).alias("load_rise"),
        )
    )
