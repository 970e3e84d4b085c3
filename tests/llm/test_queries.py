"""Tests for the built-in queries on the smallest dataset, with edge-case rows added."""

import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetgauge.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tests.llm.test_simhash import simhash
from tests.support import assert_same_rows, collect_rows, run_selected_concurrently

LICENSE_NOTICE = (
    "(c) Made up. All rights reserved; CC-BY-SA or\nunder the MIT license, cc by"
)
ADDED_TEXTS = [LICENSE_NOTICE, *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    output_dir = tmp_path_factory.mktemp("corpus")
    extra_rows = {
        "documents": [
            {"doc_id": -1 - i, "text": text} for i, text in enumerate(ADDED_TEXTS)
        ],
        "pages": [
            {"page_id": -1},
            {"page_id": -2, "url": "HTTP://X.EXAMPLE.ORG/en/1?a"},
        ],
        "labels": [{"doc_id": -1}],
        "benchmark": [{"item_id": -1}],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str | None]:
    return dict(
        collect_rows(pq.read_table(f"{corpus_dir}/documents.parquet"), "doc_id", "text")
    )


@pytest.fixture(scope="module")
def results(request, spark, corpus_dir):
    return run_selected_concurrently(
        request, lambda name: getattr(queries, name)(spark, corpus_dir).toArrow()
    )


@pytest.mark.parametrize(
    "name", ["repeated_lines", "exact_copies", "repeated_passages", "url_verdicts"]
)
def test_matches_reference_sql(results, corpus_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(queries.sql_of(getattr(queries, name))).to_arrow_table()
    assert results[name].result().column_names == expected.column_names
    assert_same_rows(collect_rows(results[name].result()), collect_rows(expected))


def test_repeated_lines_keeps_only_first_occurrence_of_single_line(spark, tmp_path):
    # Synthetic test pages.
    texts = ["a\nShare this\nb", "c\nShare this\n\nd", "Share this", "e\n\nf\ne\n \n "]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    expected = [
        (0, texts[0], 3, 0),
        (1, "c\n\nd", 4, 1),
        (2, "", 1, 1),
        (3, "e\n\nf\n \n ", 6, 1),
    ]
    with duckdb.connect() as conn:
        conn.register("documents", documents)
        sql_result = conn.sql(queries.sql_of(queries.repeated_lines)).to_arrow_table()
    assert collect_rows(queries.repeated_lines(spark, str(tmp_path))) == expected
    assert collect_rows(sql_result) == expected


def test_fingerprints_are_sixteen_hex_digits(spark, corpus_dir, texts):
    fingerprints = collect_rows(
        queries.simhash_groups(spark, corpus_dir), "doc_id", "fingerprint"
    )
    assert fingerprints == [
        (doc_id, f"{simhash(text):016x}") for doc_id, text in texts.items()
    ]


def test_source_mix_targets_sum_to_150_percent_of_corpus_size(spark, corpus_dir, texts):
    rows = queries.source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert all(
        row.taken in (0, row.size, 2 * row.size) and row.target <= 2 * row.source_size
        for row in rows
    )
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )


def test_license_labels_distinguish_base_phrases_from_other_templates(
    spark, corpus_dir
):
    blank_row, notice_row = collect_rows(
        queries.license_labels(spark, corpus_dir).filter("doc_id IN (-1, -2)")
    )
    assert notice_row == (
        -1,
        16,
        3,
        3,
        14,
        "cc-by,reserved",
        "cc-by,cc-by-sa,mit,reserved",
        1.0,
    )
    assert blank_row == (-2, 0, 0, None, None, "", "", 0.0)


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, corpus_dir, texts
):
    items = (
        pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].drop_null().to_pylist()
    )
    match_counts = Counter(
        doc_id
        for doc_id, text in texts.items()
        for item in items
        if item in (text or "")
    )
    actual = collect_rows(
        queries.benchmark_leaks(spark, corpus_dir), "doc_id", "contaminated", "n_items"
    )
    assert match_counts and actual == [
        (doc_id, doc_id in match_counts, match_counts[doc_id]) for doc_id in texts
    ]
