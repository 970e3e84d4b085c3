import random

import pytest

from fleetgauge.llm import substring_dedup
from fleetgauge.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_rows


def brute_force_substring_dedup(docs: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for ngram in get_ngrams(text):
            min_doc_ids.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in docs:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        remaining_words = [
            word for index, word in enumerate(split_words(text)) if index not in removed
        ]
        results.append(
            (
                doc_id,
                remaining_words,
                len(split_words(text)),
                len(removed),
                sorted(removed),
            )
        )
    return sorted(results, key=repr)


def collect_sorted_results(result) -> list[tuple]:
    rows = [
        (
            doc_id,
            split_words(text),
            n_words,
            n_removed,
            [index for span in spans for index in range(*span)],
        )
        for doc_id, text, n_words, n_removed, spans in result.collect()
    ]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("window, seed_words", [(50, 13), (11, 2), (1, 13)])
def test_matches_brute_force_on_spliced_and_edge_case_texts(
    spark, monkeypatch, window, seed_words
):
    monkeypatch.setattr(substring_dedup, "HOME_BYTES", 40_000)
    rng = random.Random(1)
    source = generate_text(0, 400).split()

    def make_spliced_text(seed):
        spans = [
            (rng.randrange(330), rng.choice([5, 26, 49, 50, 51, 70])) for _ in range(3)
        ]
        return "\n".join(
            f"{' '.join(source[start : start + size])}  {generate_text(seed, rng.randrange(3))}"
            for start, size in spans
        )

    texts = [
        *map(make_spliced_text, range(1, 40)),
        *(generate_text(seed, 150, vocabulary=2) for seed in range(6)),
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a " * 49, "a " * 50, "a " * 20_000]
    texts += [generate_text(99, 20_000), generate_text(99, 20_000) + " end"]
    docs = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    docs += [
        (None, texts[0]),
        (-99, generate_text(7, 60)),
        (-99, generate_text(7, 60)),
        (2**62, generate_text(7, 60)),
        docs[3],
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(make_df(spark, docs, DOC_SCHEMA)), window, seed_words
    )
    assert collect_sorted_results(result) == brute_force_substring_dedup(docs, window)


@pytest.mark.parametrize("doc_id", [500, None])
def test_heavily_duplicated_row_is_distributed_across_shards(
    spark, monkeypatch, doc_id
):
    monkeypatch.setattr(substring_dedup, "HOME_BYTES", 10_000)
    docs = [(seed, generate_text(seed, 60)) for seed in range(200)] + [
        (doc_id, generate_text(1, 60) + " end")
    ] * 200
    sharded_df, num_shards = substring_dedup._assign_shards(
        make_df(spark, docs, DOC_SCHEMA)
    )
    assert (
        max(collect_rows(sharded_df.groupBy("home").count(), "count"))[0]
        < 2 * len(docs) / num_shards
        < 100
    )
    assert collect_sorted_results(
        remove_repeated_passages(make_df(spark, docs, DOC_SCHEMA))
    ) == brute_force_substring_dedup(docs, 50)


def test_preserves_whitespace_outside_removed_spans(spark):
    docs = make_corpus(
        spark, ["b c d", " a\tb  c\nd \n e\r\nf ", "b c d\n", "x y x y x y x y"]
    )
    assert collect_rows(
        remove_repeated_passages(docs, window_words=3), "doc_id", "text"
    ) == [
        (0, "b c d"),
        (1, " a\te\r\nf "),
        (2, ""),
        (3, "x y x y x y x y"),
    ]


def test_texts_are_shuffled_once_for_all_levels(spark, tmp_path):
    make_corpus(spark, [generate_text(1, 60)] * 2).write.parquet(str(tmp_path / "docs"))
    result = remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
    assert sorted(row.n_removed for row in result.collect()) == [0, 60]
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_empty_input(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).count() == 0
