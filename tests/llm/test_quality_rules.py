import random
import re
from collections import Counter

import pytest

from sectorsift.llm import plans
from sectorsift.llm.quality_rules import COUNT_COLUMNS, Rule, apply_rules
from tests.helpers import assert_same_rows, get_executed_plan, rows_of, table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def compute_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_sentence(seed, n_words=12):
    return f"The {generate_text(seed, n_words - 3)} of it"


def test_sample_counts_are_exact_and_results_agree_with_labels(spark, sample_tables):
    rows = {
        row.doc_id: row for row in rows_of(plans.rule_verdicts(spark, sample_tables))
    }
    for doc in table_rows(sample_tables, "documents"):
        row, counts = rows[doc.doc_id], compute_base_counts(doc.text)
        assert row[1:7] == (*counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.kept and row.base_failed)
    confusion_matrix = Counter(
        (label.quality, rows[label.doc_id].kept)
        for label in table_rows(sample_tables, "labels")
    )
    assert (
        confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )


def test_computes_counts_for_edge_case_rows_in_one_projection(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "|\r\n"], k=n)) for n in range(60)
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, "a " * 100_000, generate_text(1, 100_000)]
        ),
        (None, "no id"),
        (3, "one"),
    ]
    result = apply_rules(
        with_conflicting_columns(documents(spark, rows), "n_words", "kept", "words")
    )
    expected = [(doc_id, "extra", *compute_base_counts(text)) for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", "words", *COUNT_COLUMNS[:5]), expected)
    assert not re.search(
        "Exchange|Python|Arrow|Generate", get_executed_plan(result.filter("kept"))
    )
    assert apply_rules(documents(spark, [])).count() == 0


def test_each_violation_is_reported_by_rule_name(spark):
    lines = [generate_sentence(seed) for seed in range(8)]
    texts = {
        "": "\n".join(lines),
        "too_short": generate_sentence(0, 9),
        "repeated_phrases": " ".join(lines + lines[:1]),
        "word_length": f"{lines[0]} {'x' * 300}",
        "symbols": f"{lines[0]} ###",
        "stop_words": generate_text(0, 80),
        "capitals": "THE QUICK BROWN FOX JUMPS OVER THE LAZY DOG ONCE MORE",
        "repeated_lines": "".join(
            f"{line} {number}\nok\nok\n" for number, line in enumerate(lines)
        ),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    rows = sorted(rows_of(apply_rules(documents(spark, texts.values()))))
    assert [(",".join(row.broken_rules), row.kept) for row in rows] == [
        (name, not name) for name in texts
    ]


def test_bounds_are_inclusive_and_unknown_count_columns_are_rejected(spark):
    rules = [Rule("hashes", "n_symbols", per_100="n_words", least=25, most=50)]
    result = apply_rules(
        documents(spark, ["a b c d", "a b c #", "a b # #", "a # # #"]), rules
    )
    assert [row.kept for row in sorted(rows_of(result))] == [False, True, True, False]
    with pytest.raises(ValueError, match="n_vowels"):
        Rule("vowels", "n_vowels", most=1)
