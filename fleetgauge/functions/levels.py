"""Classification of load values by status, severity and dashboard colour."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from fleetgauge.config import DEFAULT_RULES, Rules

BREACH, NORMAL = "BREACH", "NORMAL"
CRITICAL = "CRITICAL"
WARNING = "WARNING"
OK = "OK"

# Dashboard colour -> inclusive lower bound.
LOAD_THRESHOLDS = {"yellow": 75, "red": 85}
BREACH_COUNT_THRESHOLDS = {"red": 1}


def status(average: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return ``BREACH`` if strictly above the threshold, else ``NORMAL``. Pass the unrounded average."""
    return when(average > rules.threshold, BREACH).otherwise(NORMAL)


def severity(average: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify an average load by severity. The cutoffs are exclusive and independent of the alert threshold."""
    return (
        when(average > rules.critical_above, CRITICAL)
        .when(average > rules.warning_above, WARNING)
        .otherwise(OK)
    )


def threshold_level(
    value: Column,
    thresholds: Mapping[str, float] = LOAD_THRESHOLDS,
    default: str = "green",
) -> Column:
    """Return the highest level that ``value`` reaches. Unlike severity cutoffs, these thresholds are inclusive."""
    level = lit(default)
    for name in sorted(thresholds, key=thresholds.get):
        level = when(value >= thresholds[name], name).otherwise(level)
    return level
