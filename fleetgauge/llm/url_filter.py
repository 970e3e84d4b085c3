"""URL filtering with allow and block rules on host and path, without joining the pages to the rules."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from fleetgauge.llm.bloom_cascade import KEYS_PER_CASCADE, BloomCascade, hashed
from fleetgauge.sources.workspace import staged

VERDICTS = ("allow", "block")
_AUTHORITY_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_SCHEMA = "struct<length: int, host_length: int, verdict: string, rule: string>"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify each ``url`` against a table of rules with ``host``, ``path`` and ``verdict`` columns.

    A URL's host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and its
    path from there to ``?`` or ``#``. A rule matches its host and all subdomains by path prefix. The
    longest rule takes precedence, then the longer host, then ``block``. Unmatched URLs get ``default``.

    Every rule that could match a URL is a lookup key. A Bloom cascade is built over the keys of all
    pages, so membership tests are exact. Returns one row per input row with ``page_id``, ``host``,
    ``path``, ``rule`` (host and path concatenated, or null) and ``verdict``. Rule sets too large for one
    broadcast are partitioned across several cascades, with one pass over the URLs each and the same result.

    A URL that is null or lacks ``://`` has an empty host and path, and matches no rule. Null ids and
    duplicate rows are classified normally. Other columns are ignored, and empty input produces empty
    output. A null rule path is treated as empty. A rule with a missing host, an unknown verdict or a
    non-empty path that doesn't start with a slash raises ``ValueError``.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _AUTHORITY_PATH_PATTERN, group) for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    shapes = _collect_rule_shapes(rules)
    candidates = _candidate_rules(shapes)
    rule_keys = rules.select(
        hashed(_rule(col("host"), col("path"), col("verdict"))).alias("key")
    )
    max_keys = pages.count() * sum(len(shape.lengths) for shape in shapes)

    classified = urls.withColumn("best", lit(None).cast(_RULE_SCHEMA))
    num_cascades = 1 + rules.count() // KEYS_PER_CASCADE
    for cascade_index in range(num_cascades):
        previous = staged(classified, "judged-urls") if cascade_index else classified
        cascade_keys = rule_keys.filter(
            pmod("key.low", lit(num_cascades)) == cascade_index
        )
        classified = _update_best_rule(
            previous.withColumn("candidates", candidates), cascade_keys, max_keys
        )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return classified.select("page_id", "host", "path", "best.rule", verdict)


def _update_best_rule(
    urls: DataFrame, rule_keys: DataFrame, max_keys: int
) -> DataFrame:
    """Replace ``best`` where one of the ``candidates`` is in ``rule_keys`` and takes precedence."""
    keyed_urls = urls.withColumn("keys", transform("candidates", hashed))
    cascade = BloomCascade.build(
        rule_keys, keyed_urls.select(explode("keys").alias("key")), max_keys
    )
    matches = zip_with(
        "candidates",
        cascade.contains(col("keys")),
        lambda rule, is_match: when(is_match, rule),
    )
    return keyed_urls.withColumn("best", greatest("best", array_max(matches))).drop(
        "candidates", "keys"
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _rule(host: Column, path: Column, verdict: Column) -> Column:
    """Build a rule struct that sorts by precedence."""
    rule = concat(host, path)
    lengths = F.length(rule).alias("length"), F.length(host).alias("host_length")
    return struct(*lengths, verdict.alias("verdict"), rule.alias("rule"))


def _label_count() -> Column:
    return size(split("host", r"\."))


def _collect_rule_shapes(rules: DataFrame) -> list[Row]:
    """Validate the rules and collect their distinct path ``lengths`` per ``verdict`` and number of host ``labels``.

    The result size is bounded by the length of the longest rule, regardless of the number of rules.
    """
    is_valid = (
        (col("host") != "") & ~col("host").contains("/") & col("path").rlike(r"^(/|\z)")
    )
    verdict = when(is_valid & col("verdict").isin(*VERDICTS), col("verdict"))
    grouped_rules = rules.groupBy(
        verdict.alias("verdict"), _label_count().alias("labels")
    )
    shapes = grouped_rules.agg(collect_set(F.length("path")).alias("lengths")).collect()
    if any(shape.verdict is None for shape in shapes):
        raise ValueError(
            f"each rule needs a host, a path that is empty or starts with /, and a verdict in {VERDICTS}"
        )
    return shapes


def _candidate_rules(shapes: list[Row]) -> Column:
    """Generate the rules that would match ``host`` and ``path``, for each shape present in the rule set."""

    def build_candidates(shape: Row) -> Column:
        domain = substring_index("host", ".", -shape.labels)
        verdict = lit(shape.verdict)
        lengths = F.filter(
            lit(shape.lengths), lambda length: length <= F.length("path")
        )
        candidates = transform(
            lengths, lambda length: _rule(domain, left(col("path"), length), verdict)
        )
        return when(_label_count() >= shape.labels, candidates).otherwise(array())

    return concat(
        array().cast(f"array<{_RULE_SCHEMA}>"), *map(build_candidates, shapes)
    )
