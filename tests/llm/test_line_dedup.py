import random
from os.path import commonprefix

import pytest
from pyspark.sql.functions import xxhash64

from fleetgauge.llm import suffix_array
from fleetgauge.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_rows


def brute_force_line_dedup(docs: list[tuple], min_lines: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        lines = (text or "").split("\n")
        nonblank_indices, removed_indices = [
            i for i, line in enumerate(lines) if split_words(line)
        ], set()
        for start in range(len(nonblank_indices) - min_lines + 1):
            window = tuple(
                lines[i] for i in nonblank_indices[start : start + min_lines]
            )
            removed_indices.update(
                nonblank_indices[start : start + min_lines] if window in seen else []
            )
            seen.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text,
            len(lines),
            len(removed_indices),
            sorted(removed_indices),
        )
    return sorted((results[doc] for doc in docs), key=repr)


def test_suffix_array_and_lcp_are_exact_with_many_ties(
    spark, small_limits, monkeypatch
):
    monkeypatch.setattr(suffix_array, "BLOCK_BITS", 2)
    rng = random.Random(3)
    sequences = ["a" * 14, "a" * 13 + "b", "abab_abab_ab", *["abc"] * 25]
    sequences += [
        "".join(rng.choices("aab_", k=rng.randrange(1, 15))) for _ in range(30)
    ]
    rows = [
        (seq_id, pos, symbol)
        for seq_id, text in enumerate(sequences)
        for pos, symbol in enumerate(text)
        if symbol != "_"
    ]
    symbols_df = make_df(spark, rows, "sequence long, position int, symbol string")
    symbol_hashes = dict(symbols_df.select("symbol", xxhash64("symbol")).collect())

    entries = collect_rows(
        suffix_array.suffix_array(symbols_df), "slot", "sequence", "position", "lcp"
    )
    suffixes = [
        [symbol_hashes[symbol] for symbol in sequences[seq_id][pos:].split("_")[0]]
        for _, seq_id, pos, _ in entries
    ]
    assert [slot for slot, *_ in entries] == list(range(len(rows)))
    assert suffixes == sorted(suffixes)
    assert [lcp for *_, lcp in entries] == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_matches_brute_force_on_repetitive_and_edge_case_texts(
    spark, monkeypatch, min_lines
):
    monkeypatch.setattr(suffix_array, "STRETCH", 4)
    monkeypatch.setattr(suffix_array, "BLOCK_BITS", 2)
    rng = random.Random(min_lines)
    common_lines = ["a", "a", "b", "c", "a\r", "", " \t"]
    texts = [
        "\n".join(rng.choices([*common_lines, f"only {i}"], k=rng.randrange(9)))
        for i in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "z\n" * 8,
        "\n".join(f"line {i}" for i in range(20_000)) + "\na\nb\na",
    ]
    docs = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    docs += [(None, "z\nz\n\nz\nlast"), (99, "p\nq\nr"), (99, "p\nq\nr")]
    result_df = remove_repeated_lines(
        with_conflicting_columns(make_df(spark, docs, DOC_SCHEMA)), min_lines
    )
    assert sorted(map(tuple, result_df.collect()), key=repr) == brute_force_line_dedup(
        docs, min_lines
    )


def test_keeps_single_repeated_line_by_default_and_uses_no_python_udfs(spark):
    result_df = remove_repeated_lines(
        make_corpus(spark, ["Hi\nmenu\nhome\nx", "Hi\ny\nmenu\n\nhome"])
    )
    assert collect_rows(result_df, "doc_id", "text") == [
        (0, "Hi\nmenu\nhome\nx"),
        (1, "Hi\ny\n"),
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_empty_input(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).count() == 0
