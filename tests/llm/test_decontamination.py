import random

from fleetgauge.llm import decontamination
from fleetgauge.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from tests.llm.corpus import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

ITEM_SCHEMA = "item_id long, text string"


def substring_edit_distance(item_words: list[str], doc_words: list[str]) -> int:
    """Return the minimum word-level edit distance between the item and any span of the document."""
    costs = [0] * (len(doc_words) + 1)
    for item_word in item_words:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, doc_word in enumerate(doc_words):
            costs.append(
                min(
                    prev_costs[i] + (item_word != doc_word),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + num_deleted] = [f"new{rng.randrange(999)}"] * num_inserted
    return words


def test_meets_target_recall_without_false_positives(spark):
    rng = random.Random(1)
    items = [generate_text(seed, rng.randrange(14, 65)).split() for seed in range(30)]
    docs = []
    for doc_id in range(600):
        item = items[doc_id % 30]
        max_edits = int(0.15 * len(item))
        edited_item = apply_random_edits(
            item, [0, max_edits, max_edits, max_edits + 3][doc_id // 150], rng
        )
        prefix = generate_text(-doc_id - 99, rng.randrange(9))
        suffix = generate_text(doc_id + 999, doc_id % 5)
        docs.append([*prefix.split(), *edited_item, *suffix.split()])
    benchmark_df = make_df(
        spark,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        ITEM_SCHEMA,
    )
    rows = find_leaks(make_corpus(spark, map(" ".join, docs)), benchmark_df).collect()

    actual = {
        (row.doc_id, leak.item_id, leak.edit_distance)
        for row in rows
        for leak in row.leaks
    }
    distances = [
        (doc_id, doc_id % 30, substring_edit_distance(items[doc_id % 30], words))
        for doc_id, words in enumerate(docs)
    ]
    expected = {
        match for match in distances if match[2] <= int(0.15 * len(items[match[1]]))
    }
    fuzzy_matches = {match for match in expected if match[2]}
    assert expected - fuzzy_matches <= actual <= expected
    assert (
        len(actual & fuzzy_matches)
        >= MatchConfig().target_recall * len(fuzzy_matches)
        > 250
    )


def test_handles_edge_case_documents_and_items_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    question = "Où est la gare, s'il vous plaît?"
    long_text = generate_text(1, 150)
    items = [
        (1, question),
        (1, question),
        (None, generate_text(2, 9)),
        (2, long_text),
        (3, None),
        (4, ""),
        (5, "x"),
    ]
    contaminated_rows = [
        (1, f"{generate_text(3, 30_000)} OÙ EST\nLA GARE - S'IL VOUS PLAÎT"),
        (None, " ".join(long_text.split()[45:105])),
        (2, generate_text(2, 9)),
        (2, generate_text(2, 9)),
    ]
    clean_rows = [
        (2, "Où est la gare,"),
        (None, "s'il vous plaît?"),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, contaminated_rows + clean_rows, DOC_SCHEMA)
    ).coalesce(1)
    clean_df = drop_contaminated(
        docs_df, with_conflicting_columns(make_df(spark, items, ITEM_SCHEMA))
    )
    assert assert_columns_preserved(clean_df, docs_df) == sorted(clean_rows, key=repr)


def test_empty_benchmark_or_corpus(spark):
    assert collect_rows(
        find_leaks(make_corpus(spark, ["some text"]), make_df(spark, [], ITEM_SCHEMA))
    ) == [(0, False, [])]
    assert (
        find_leaks(
            make_corpus(spark, []),
            make_df(spark, [(1, generate_text(1, 20))], ITEM_SCHEMA),
        ).count()
        == 0
    )
