import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import words
from fleetgauge.llm.words import ALPHANUMERIC, VERBATIM, Words
from tests.llm.corpus import ASCII_LOWER, split_words

TEXTS = st.lists(st.none() | st.text() | st.text("aAé\x00_ \n\x0b\x1c ", max_size=60))


def split(tokenized: Words) -> list[list[str]]:
    tokens = [
        tokenized.data[start:end].decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    return [
        tokens[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_reference_regexes(texts):
    batch = pa.array(["cut off", *texts], pa.string())[1:]
    assert split(Words(batch, VERBATIM)) == [split_words(text) for text in texts]
    token_pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert split(Words(batch, ALPHANUMERIC)) == [
        token_pattern.findall((text or "").translate(ASCII_LOWER)) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("a\x00", min_size=1, max_size=30)))
def test_hashes_are_equal_iff_words_are_equal(tokens):
    hashes = Words(pa.array([" ".join(tokens)]), VERBATIM).hashes().tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


def test_invalid_utf8_does_not_affect_other_words():
    # The first text is deliberately corrupted.
    batch = pa.array([b"\xff\xfe BAD \xe2", "ÉTÉ".encode()]).view(pa.string())
    first, second = split(Words.folded(batch))
    assert "bad" in first and second == ["été"]


def test_chunks_cover_batch_without_splitting_long_text(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 4)
    batch = pa.array(["ab", "", "cd", "a very long text", "e"])
    chunks = [
        batch[chunk_slice].to_pylist() for chunk_slice in words.chunk_slices(batch)
    ]
    assert chunks == [["ab", "", "cd"], ["a very long text"], ["e"]]
