import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import exact_dedup, joins
from fleetgauge.llm.quotient_filter import QuotientFilter
from tests.llm.corpus import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df


def make_quotient_filter(counts: dict[int, int], bits: int) -> QuotientFilter:
    return QuotientFilter.of(*np.array(sorted(counts.items())).T, bits)


@settings(deadline=None)
@given(st.sampled_from([1, 2, 7, 20, 60]), st.data())
def test_filter_merge_preserves_fingerprints_and_counts(bits, data):
    counts = st.sampled_from([1, 2, 3]) | st.integers(1, 2**40)
    multisets = st.dictionaries(st.integers(0, 2**bits - 1), counts, min_size=1)
    parts = data.draw(st.lists(multisets, min_size=1, max_size=4))
    merged = QuotientFilter.merged([make_quotient_filter(part, bits) for part in parts])
    assert list(zip(*merged.entries())) == sorted(
        sum(map(Counter, parts), Counter()).items()
    )


def test_filter_stores_only_remainders_and_large_count_uses_one_slot():
    singleton_counts = dict.fromkeys(range(0, 2**24, 2**9), 1)
    assert make_quotient_filter(singleton_counts, 24).remainder_bits == 8
    assert len(make_quotient_filter({5: 10**9}, 60).slots) == 2 * len(
        make_quotient_filter({5: 1}, 60).slots
    )


@pytest.mark.parametrize(
    "bits, broadcast_rows",
    [(60, 1_000), (5, 0)],
    ids=["real", "colliding and shuffled"],
)
def test_matches_brute_force(spark, small_limits, monkeypatch, bits, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(exact_dedup, "BATCHES_PER_FILTER", 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab",
        "a b",
        "a\tb",
        " a b",
        "A b",
        "a\u00a0b",
        "𝒳𝒳 ",
        "𝒳  𝒳",
    ]
    texts += [*["hot copy"] * 100, *(generate_text(seed % 40, 5) for seed in range(50))]
    docs = list(zip(random.Random(1).sample(range(-200, 200), len(texts)), texts))
    expected = []
    for doc_id, text in docs:
        normalized = "".join(split_words(text))
        group = [
            (-len(other or ""), other_id)
            for other_id, other in docs
            if "".join(split_words(other)) == normalized
        ]
        keep_id = min(group)[1]
        expected.append(
            (
                doc_id,
                keep_id,
                len(group),
                doc_id == keep_id,
                sha256(normalized.encode()).hexdigest(),
            )
        )
    result_df = exact_dedup.find_exact_duplicates(
        with_conflicting_columns(make_df(spark, docs, DOC_SCHEMA)), bits
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_keeps_one_row_per_group_with_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, "a"), (2, "b")]
    rows += [(None, "c"), (None, "c"), (3, None), (4, " "), (5, "d")]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOC_SCHEMA))
    deduplicated_rows = assert_columns_preserved(
        exact_dedup.drop_exact_duplicates(docs_df), docs_df
    )
    assert deduplicated_rows == [(1, "a"), (2, "b"), (4, " "), (5, "d"), (None, "c")]


def test_empty_input(spark):
    assert exact_dedup.find_exact_duplicates(make_corpus(spark, [])).count() == 0
