"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    left,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sectorsift.llm.columns import WHITE_SPACE, WORD, let, text_or_empty, split_words

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de des du en est et il la le les ne par pas pour que qui sur un une
    al como con del el es las lo los no para por se su una y
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stop_words",
    "n_capitals",
    "dup_line_chars",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of `COUNT_COLUMNS`, or on its value as a percentage of the `per_100` column.

    Ratios are unreliable for short texts, so the rule applies only when the denominator is at least `given`.
    """

    name: str
    count: str
    per_100: str | None = None
    least: float | None = None
    most: float | None = None
    given: int = 0

    def __post_init__(self):
        if unknown := {self.count, self.per_100} - {None, *COUNT_COLUMNS}:
            raise ValueError(
                f"rule {self.name} uses {unknown.pop()}, which is none of {', '.join(COUNT_COLUMNS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether a struct of `COUNT_COLUMNS` is out of bounds. Cross-multiplies to avoid rounding errors."""
        value, denominator = counts[self.count], lit(1)
        if self.per_100:
            value = 100 * value
            denominator = counts[self.per_100]
        too_low = lit(False) if self.least is None else value < self.least * denominator
        too_high = lit(False) if self.most is None else value > self.most * denominator
        return (denominator >= self.given) & (too_low | too_high)


# Rules that any usable text passes, regardless of language or genre.
BASE_RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeated_phrases", "n_repeat_words", per_100="n_words", most=20),
)
PROSE_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per_100="n_words", least=200, most=1500),
    Rule("symbols", "n_symbols", per_100="n_words", most=15),
    Rule("stop_words", "n_stop_words", per_100="n_words", least=4, given=50),
    Rule("capitals", "n_capitals", per_100="word_chars", most=40),
    Rule("repeated_lines", "n_dup_lines", per_100="n_lines", most=50, given=5),
    Rule("repeated_line_text", "dup_line_chars", per_100="word_chars", most=30),
    Rule("bullet_lines", "n_bullet_lines", per_100="n_lines", most=90, given=5),
    Rule("ellipsis_lines", "n_ellipsis_lines", per_100="n_lines", most=30, given=5),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNT_COLUMNS` for `text`, the names of its `broken_rules`, and `kept` (true if all rules pass).

    Words are split on ASCII whitespace, and lines with no words are ignored. `n_dup_lines` counts lines equal
    to an earlier line. `n_repeat_words` counts words covered by a 5-gram that occurs more than once in the text.

    Rows are evaluated independently, without a shuffle, so duplicates are preserved. Null text is treated as empty.
    Other columns pass through, but any with the same name as an output column are overwritten.
    """
    output_columns = (*COUNT_COLUMNS, "broken_rules", "kept")
    # Store the intermediate struct under an output column name so it cannot collide with a pass-through column.
    evaluated = docs.withColumn(output_columns[0], verdict(rules, stop_words))
    return evaluated.withColumns(
        {name: col(output_columns[0])[name] for name in output_columns}
    )


def verdict(
    rules: Sequence[Rule] = PROSE_RULES, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Compile the rules into a struct expression over `text`, with one field per column that `apply_rules` adds."""

    def evaluate_rules(counts: Column) -> Column:
        names = array(*(when(rule.is_broken(counts), rule.name) for rule in rules))
        broken_rules = array_compact(names.cast("array<string>"))
        return counts.withField("broken_rules", broken_rules).withField(
            "kept", size(broken_rules) == 0
        )

    return let(_compute_text_stats(text_or_empty(), stop_words), evaluate_rules)


def _compute_text_stats(text: Column, stop_words: Collection[str]) -> Column:
    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": _count_chars(words),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_capitals": _count_chars(regexp_extract_all(text, lit(r"\p{Lu}+"), 0)),
            "dup_line_chars": _count_chars(lines) - _count_chars(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: left(ltrim(line), lit(1)).isin(*"-*•"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        struct(split_words(text).alias("words"), non_blank_lines.alias("lines")),
        compute_counts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, found by sorting. Most texts have no duplicate hashes and skip the sort."""
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))

    def hash_ngram(start: Column) -> Column:
        return xxhash64(F.slice(words, start, REPEAT_WINDOW))

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("phrase"),
            start.alias("start"),
        )

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["phrase"].isin(
                get(ngrams, index - 1)["phrase"], get(ngrams, index + 1)["phrase"]
            )

        def get_positions(ngram: Column) -> Column:
            return sequence(ngram["start"], ngram["start"] + (REPEAT_WINDOW - 1))

        return size(
            array_distinct(
                flatten(transform(F.filter(ngrams, is_duplicate), get_positions))
            )
        )

    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(
            size(array_distinct(transform(starts, hash_ngram)))
            == size(words) - (REPEAT_WINDOW - 1),
            0,
        )
        .otherwise(let(sort_array(transform(starts, build_ngram)), count_covered_words))
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(WHITE_SPACE))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_chars(strings: Column) -> Column:
    return length(concat_ws("", strings))
