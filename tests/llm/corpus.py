"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

DOC_SCHEMA = "doc_id long, text string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    row _salt fingerprint digest content serial root kept size copies rate target leaks grading toxic sequence
    position lines home host path verdict keys scanned matches block listed_id source_key col
""".split()

# Null and blank strings, every ASCII whitespace character, non-ASCII spaces, and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "A\x0bb\x0cC\rd e",
    "ÉCOLE école\u00a0x \u2003 𝒳 \x00",
    "y" * 70_001 + " z",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_corpus(spark, texts) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), DOC_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> list[tuple]:
    """Assert that the conflicting columns are unchanged, and return the sorted rows without them."""
    assert result_df.columns == input_df.columns
    rows = [tuple(row) for row in result_df.collect()]
    assert all(
        list(row[-len(CONFLICTING_COLUMNS) :]) == CONFLICTING_COLUMNS for row in rows
    )
    return sorted((row[: -len(CONFLICTING_COLUMNS)] for row in rows), key=repr)


def brute_force_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using pairwise comparison."""
    roots = {}
    for start in sorted(set(nodes)):
        stack = [start] if start not in roots else []
        while stack:
            node = stack.pop()
            roots[node] = start
            neighbors = {
                other for other in nodes if other not in roots and has_edge(node, other)
            }
            roots.update(dict.fromkeys(neighbors, start))
            stack += neighbors
    return roots
