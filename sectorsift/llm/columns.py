"""Column expressions for text, made of built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, regexp_extract_all, transform

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """The column `text`, with nulls read as empty texts."""
    return coalesce("text", lit(""))


def split_words(text: Column | str) -> Column:
    """The runs of anything but ASCII white space."""
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once, even where the optimizer would copy it into a loop."""
    return transform(array(value), body)[0]
