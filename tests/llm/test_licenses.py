import random
import re

import pytest

from fleetgauge.llm import words
from fleetgauge.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from fleetgauge.llm.licenses import scan_licenses
from tests.llm.corpus import (
    ASCII_LOWER,
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df


def test_finds_all_base_phrase_occurrences(spark, monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 500)
    rng = random.Random(1)
    fragments = "CC|by|cc-BY|ccby|general public|License|all rights|reserved|reservedé|_|\x7f".split(
        "|"
    )
    texts = [*EDGE_CASE_TEXTS, "cc", "by", generate_text(1, 30_000) + " cc by"]
    texts += [" ".join(rng.choices(fragments, k=25)) for _ in range(80)]
    docs = [*enumerate(texts), (None, "cc by cc by"), (None, "cc by cc by")]
    expected = []
    for doc_id, text in docs:
        tokens = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )
        occurrences = [
            (phrase.label, start)
            for phrase in BASE_PHRASES
            for start in range(len(tokens))
            if tokens[start : start + len(phrase.text.split())] == phrase.text.split()
        ]
        expected.append((doc_id, len(tokens), occurrences))
    rows = scan_licenses(
        with_conflicting_columns(make_df(spark, docs, DOC_SCHEMA)), BASE_PHRASES
    ).collect()
    actual = [
        (row.doc_id, row.n_words, [(match.label, match.word) for match in row.matches])
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_detects_each_notice_embedded_in_text(spark):
    docs_df = make_corpus(
        spark,
        [
            f"{generate_text(1, 30)}\n# {notice.text.upper()}.\n{generate_text(2, 9)}"
            for notice in NOTICES
        ],
    )
    for row in scan_licenses(docs_df, NOTICES).collect():
        assert [(match.template, match.score) for match in row.matches] == [
            (row.doc_id, 1.0)
        ]


def test_fuzzy_match_requires_key_phrases_and_word_order(spark):
    notice = LicenseTemplate(
        "made-up",
        "you may copy this zebra work for any quokka purpose under version 2",
        ["version 2"],
    )
    texts = [
        "you may freely copy the zebra work for any quokka purpose at all under version 2",
        "you may copy this zebra work for any quokka purpose under version 3",
        "version 2 under purpose quokka any for work zebra this copy may you",
        "you may copy this zebra work for any quokka purpose under",
        "version 2",
    ]
    matches = {
        row.doc_id: row.matches
        for row in scan_licenses(
            make_corpus(spark, texts).coalesce(1), [notice]
        ).collect()
    }
    [fuzzy_match] = matches.pop(0)
    assert fuzzy_match.word == 14 and 0.75 < fuzzy_match.score < 1
    assert not any(matches.values())


def test_key_phrase_missing_from_template_raises(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            make_corpus(spark, []),
            [LicenseTemplate("made-up", "some words", ["others"])],
        )


def test_empty_input(spark):
    assert scan_licenses(make_corpus(spark, [])).count() == 0
