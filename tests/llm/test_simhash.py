import random

import pytest
from xxhash import xxh64_intdigest

from fleetgauge.llm import hamming_trie, joins
from fleetgauge.llm.components import component_roots
from fleetgauge.llm.simhash import drop_near_duplicates, find_near_duplicates
from fleetgauge.operators import skew
from tests.llm.corpus import (
    ASCII_LOWER,
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    brute_force_components,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df


def simhash(text: str | None) -> int:
    words = split_words((text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_clustered_fingerprints(seed: int, varying_bits: range) -> list[int]:
    """Generate random walks with steps below and above the Hamming distance threshold, plus one dense cluster."""
    rng = random.Random(seed)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 5]))
            )
            fingerprints.add(value)
    return list(
        fingerprints
        | {
            value ^ sum(1 << bit for bit in rng.sample(varying_bits, 6))
            for _ in range(300)
        }
    )


@pytest.mark.parametrize(
    "budget, limits",
    [
        (4, {}),
        (0, {}),
        (4, {(hamming_trie, "NODE_ROWS"): -1, (hamming_trie, "FRONTIER_PAIRS"): 500}),
        (4, {(skew, "HOT_ROWS"): 100, (hamming_trie, "LEVELS_PER_PASS"): 9}),
    ],
    ids=["plain", "no budget", "three clean blocks", "hot nodes"],
)
def test_trie_components_match_brute_force(spark, monkeypatch, budget, limits):
    for (module, name), value in limits.items():
        monkeypatch.setattr(module, name, value)
    fingerprints = make_clustered_fingerprints(budget, range(4, 28))
    signed = [(value - (value >> 63 << 64),) for value in fingerprints]
    edges = hamming_trie.find_spanning_edges(
        make_df(spark, signed, "fingerprint long"), budget
    ).collect()
    edge_set = {frozenset(node % 2**64 for node in edge) for edge in edges}
    expected = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= budget
    )
    assert (
        brute_force_components(fingerprints, lambda *pair: frozenset(pair) in edge_set)
        == expected
    )


def test_component_roots_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(-20, 20), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    expected = (
        {node: min(chain) for node in chain}
        | dict.fromkeys([999, *range(100, 300)], 100)
        | {601: 600}
    )
    roots = component_roots(make_df(spark, edges, "node long, parent long")).collect()
    assert sorted(map(tuple, roots)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_fingerprints_and_groups_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  B\nC",
        "a b c d",
        "a b c d e",
        "go " * 900,
        generate_text(1, 20_000),
    ]
    texts += [
        f"{generate_text(seed % 3, 300)} {generate_text(seed, seed % 7)}"
        for seed in range(30)
    ]
    docs = [*enumerate(texts), (3, "x"), (None, "x"), (None, "no id at all")]
    fingerprints = [simhash(text) for _, text in docs]
    roots = brute_force_components(fingerprints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert len(set(roots.values())) < len(roots)

    expected = []
    for (doc_id, _), value in zip(docs, fingerprints):
        group = [
            other_id
            for (other_id, _), other_value in zip(docs, fingerprints)
            if roots[other_value] == roots[value]
        ]
        expected.append(
            (doc_id, value, min(set(group) - {None}, default=None), len(group))
        )
    rows = find_near_duplicates(
        with_conflicting_columns(make_df(spark, docs, DOC_SCHEMA))
    ).collect()
    unsigned = [(doc_id, value % 2**64, *rest) for doc_id, value, *rest in rows]
    assert sorted(unsigned, key=repr) == sorted(expected, key=repr)


def test_keeps_one_row_per_group_with_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rows = [(1, "a b"), (1, "a b"), (2, "A B"), (2, "other")]
    rows += [(None, "a  b"), (None, "alone"), (5, None), (4, ""), (6, "z")]
    docs = with_conflicting_columns(make_df(spark, rows, DOC_SCHEMA))
    deduplicated = assert_columns_preserved(drop_near_duplicates(docs), docs)
    assert deduplicated == [
        (1, "a b"),
        (2, "other"),
        (4, ""),
        (6, "z"),
        (None, "alone"),
    ]


def test_empty_input(spark):
    assert find_near_duplicates(make_corpus(spark, [])).count() == 0
