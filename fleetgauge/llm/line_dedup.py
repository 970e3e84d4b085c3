"""Deduplicate runs of lines with a suffix array, using only built-in Spark functions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetgauge.llm.joins import join_salted, salted, aggregate_salted
from fleetgauge.llm.suffix_array import sequence_window, lcp_intervals, suffix_array
from fleetgauge.llm.words import text_or_empty
from fleetgauge.sources.workspace import staged


def remove_repeated_lines(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines that also starts earlier in the corpus.

    Occurrences are ordered by document ID, then by line number. Text is split on line feeds, and lines
    are compared exactly using a 128-bit hash. Blank lines are ignored during matching and always kept.
    By default, an isolated duplicate line, such as a greeting or a bracket, is also kept.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and
    ``removed_lines`` (the zero-based numbers of the removed lines).

    Null text is treated as empty and has one blank line. Duplicate rows count as one document and get
    the same result. Different texts with the same ID are ordered by hash, and null IDs sort last.
    Other columns are ignored, and empty input returns an empty result.
    """
    if min_lines < 1:
        raise ValueError("a run needs at least one line")
    doc_id = col("doc_id").cast("long")
    text = text_or_empty()
    doc_key = struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text).alias("version"),
    )
    keyed_df = docs.select(doc_key.alias("document"), text.alias("text"))
    repeated_df = _build_line_sequences(keyed_df)
    suffixes_df = suffix_array(repeated_df).join(
        repeated_df.drop("symbol"), ["sequence", "position"]
    )
    deletions_df = _find_duplicate_lines(
        staged(suffixes_df, "line-suffixes"), min_lines
    )

    lines = col("lines")
    removed_lines = col("removed_lines")
    joined_df = keyed_df.join(deletions_df.hint("shuffle_hash"), "document", "left")
    joined_df = joined_df.withColumns(
        {"lines": _lines(), "removed_lines": coalesce(removed_lines, array())}
    )
    retained_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), removed_lines),
        lambda i: lines[i],
    )
    return joined_df.select(
        "document.doc_id",
        when(size(removed_lines) > 0, array_join(retained_lines, "\n"))
        .otherwise(col("text"))
        .alias("text"),
        size(lines).cast("long").alias("n_lines"),
        size(removed_lines).cast("long").alias("n_removed"),
        removed_lines,
    )


def _lines() -> Column:
    return split("text", "\n")


def _build_line_sequences(keyed_df: DataFrame) -> DataFrame:
    """Encode each document as a sequence of line IDs. Unique lines cannot be in a repeat, so they become gaps.

    Sequences and lines use generated integer IDs because they sort fastest. Staging keeps the IDs stable.
    """
    numbered_lines = transform(
        _lines(), lambda text, i: struct(i.alias("line"), text.alias("text"))
    )
    non_blank = F.filter(
        numbered_lines, lambda entry: ltrim(entry["text"], lit(string.whitespace)) != ""
    )
    generate_id = monotonically_increasing_id
    lines_df = keyed_df.withColumn("sequence", generate_id()).select(
        "*", posexplode(non_blank).alias("position", "entry")
    )
    digest = xxhash64("entry.text").alias("high"), xxhash64(lit(1), "entry.text").alias(
        "low"
    )
    hashed_df = lines_df.select(
        "document",
        "sequence",
        "position",
        "entry.line",
        *digest,
        generate_id().alias("serial"),
    )
    hashed_df = salted(staged(hashed_df, "line-hashes"), "serial")
    line_ids_df = aggregate_salted(
        hashed_df,
        ["high", "low"],
        F.min("serial").alias("symbol"),
        count("*").alias("copies"),
    )
    repeated_df = join_salted(
        hashed_df, line_ids_df.filter("copies > 1"), ["high", "low"]
    )
    deduplicated_df = repeated_df.groupBy("document", "position", "line", "symbol").agg(
        F.min("sequence").alias("sequence")
    )
    return staged(deduplicated_df, "repeated-lines")


def _find_duplicate_lines(suffixes_df: DataFrame, min_lines: int) -> DataFrame:
    """Return the line numbers to remove from each document.

    All suffixes in a longest common prefix (LCP) interval start with the same run, whose length is the
    interval's minimum LCP. The earliest occurrence is the original, and the rest are duplicates.
    """
    intervals_df = salted(lcp_intervals(suffixes_df, min_lines), "slot")
    location = struct("document", "position")
    run_length = F.min(when(col("slot") > col("interval"), col("lcp")))
    runs_df = aggregate_salted(
        intervals_df,
        ["interval"],
        run_length.alias("run_length"),
        F.min(location).alias("original"),
    )
    occurrences_df = join_salted(
        intervals_df, runs_df.filter("run_length IS NOT NULL"), ["interval"], "left"
    )

    run_end = when(location != col("original"), col("position") + col("run_length"))
    max_run_end = F.max(run_end).over(sequence_window())
    duplicates_df = occurrences_df.withColumn("reach", max_run_end).filter(
        "position < reach"
    )
    removed_lines = sort_array(collect_list("line")).alias("removed_lines")
    return (
        duplicates_df.groupBy("sequence", "document")
        .agg(removed_lines)
        .drop("sequence")
    )
