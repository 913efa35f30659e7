"""Synthetic test documents and pure-Python reference implementations of logic shared by the operators."""

from __future__ import annotations

import random
import re
import string

SCHEMA = "doc_id bigint, text string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Null, empty and blank texts, unusual whitespace and Unicode characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "no\xa0break em space unit\x1fseparator next\x85line nul\x00byte",
    "İstanbul ΟΔΟΣ Straße é 😀 漢字 ǅ",
    "x" * 70_000,
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocab_size)}" for _ in range(n_words))


def mutate_words(text: str, n_changes: int, seed: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts, schema: str = SCHEMA):
    """Create a DataFrame from row tuples, or from texts that are assigned sequential IDs starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_conflicting_columns(docs, *names: str):
    """Add columns whose names collide with those an operator uses internally."""
    return docs.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))
