import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, make_df

DOC_SCHEMA = "doc_id long, text string, source string"


def write_tables(folder, docs_df, labels=(), items=()) -> str:
    docs_df.write.parquet(str(folder / "documents.parquet"))
    pq.write_table(
        make_arrow_table(labels, "doc_id long, toxic int"), folder / "labels.parquet"
    )
    pq.write_table(
        make_arrow_table(items, "item_id long, text string"),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture
def stage_results(monkeypatch) -> list:
    """Capture the output of each pipeline stage."""
    results = []
    original_staged = corpus_pipeline.staged
    monkeypatch.setattr(
        corpus_pipeline,
        "staged",
        lambda *args: results.append(original_staged(*args)) or results[-1],
    )
    return results


def test_each_stage_removes_only_expected_rows(spark, tmp_path, stage_results):
    long_text = generate_text(500, 20_000)
    benchmark_item = generate_text(501, 20)
    clean_rows = [
        (doc_id, generate_text(doc_id, 60), "abc"[doc_id % 3]) for doc_id in range(60)
    ]
    clean_rows += [
        (60, long_text, None),
        (None, generate_text(502, 30), "a"),
        (61, " ", None),
    ]
    # "blorfy" is a made-up placeholder for a toxic term.
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 60)} blorfy blorfy", "a")
        for doc_id in range(100, 120)
    ]
    exact_duplicates = [
        clean_rows[0],
        (200, clean_rows[1][1].replace(" ", "\n"), "b"),
        (201, None, None),
    ]
    near_duplicates = [
        (300, f"{long_text.upper()} end", "a"),
        (None, f"start {long_text}", "a"),
    ]
    contaminated_rows = [
        (400, f"{generate_text(400, 40)} {benchmark_item} {generate_text(401, 5)}", "c")
    ]
    removed_by_stage = [
        toxic_rows,
        exact_duplicates,
        near_duplicates,
        contaminated_rows,
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, sum(removed_by_stage, clean_rows), DOC_SCHEMA)
    )
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in (*range(45), *range(100, 115))]

    mixed_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, docs_df, labels, [(1, benchmark_item)])
    )
    for stage, stage_df in enumerate(stage_results[:-1], start=1):
        assert assert_columns_preserved(stage_df, docs_df) == sorted(
            sum(removed_by_stage[stage:], clean_rows), key=repr
        )
    # The long document makes the null source so large that every other source is upsampled 2x.
    rows_with_source = [row for row in clean_rows if row[2] is not None]
    assert assert_columns_preserved(
        mixed_df.dropna(subset="source"), docs_df
    ) == sorted(rows_with_source * 2, key=repr)


def test_cli_handles_empty_tables(spark, tmp_path):
    docs_df = make_df(spark, [], DOC_SCHEMA)
    corpus_pipeline.main([write_tables(tmp_path, docs_df), str(tmp_path / "mix")])
    result_df = spark.read.parquet(str(tmp_path / "mix"))
    assert result_df.columns == docs_df.columns and result_df.count() == 0
