import random

import pytest

from sectorsift.llm import plans, repeated_passages
from sectorsift.llm.repeated_passages import remove_repeated_passages
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    rows_of,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def assert_matches_brute_force(result, texts, window):
    seen, expected = set(), []
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        expected.append(
            (
                doc_id,
                len(words),
                len(removed),
                [w for i, w in enumerate(words) if i not in removed],
            )
        )
    assert (
        sorted(
            (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
            for row in rows_of(result)
        )
        == expected
    )


def test_sample_matches_sql_with_single_file_scan(spark, sample_tables):
    result = plans.passage_removal_digests(spark, sample_tables)
    assert_matches_sql(result, plans.PASSAGE_REMOVAL_DIGESTS_SQL, sample_tables)
    assert get_executed_plan(result).count("FileScan") == 1


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    passage = generate_text(1, 50)
    long_passage = generate_text(2, 120)
    variants = [
        f"a {passage} b",
        f"{passage} c {passage}",
        passage.rsplit(" ", 1)[0],
        passage.upper(),
    ]
    variants.append(f"{long_passage} {long_passage}")
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *variants,
                "z " * 3000,
                "z " * 70,
                generate_text(3, 60_000),
                generate_text(3, 30_000),
            ],
            -2,
        )
    )
    docs = documents(spark, [*texts.items(), (5, texts[5]), (None, long_passage)])
    result = remove_repeated_passages(
        with_conflicting_columns(docs, "block", "spans", "source_id")
    )
    assert_matches_brute_force(result, texts, 50)


@pytest.mark.parametrize("window", [1, 6, 9])
def test_overlapping_passages_across_automata_match_brute_force(
    spark, monkeypatch, window
):
    monkeypatch.setattr(repeated_passages, "WORDS_PER_AUTOMATON", 40)
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(rng.choices("abc", k=rng.randrange(60)))
        for doc_id in range(200)
    }
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, texts.items()), window), texts, window
    )


def test_preserves_whitespace_in_remaining_text(spark):
    result = remove_repeated_passages(
        documents(spark, ["a b c", " x\ta\nb  c y\n\nz a b c\n"]), window=3
    )
    second_doc = max(rows_of(result))
    assert (second_doc.text, second_doc.spans) == (
        " x\ty\n\nz ",
        [{"start": 1, "end": 4}, {"start": 6, "end": 9}],
    )


def test_empty_input_and_null_text(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    assert_same_rows(
        remove_repeated_passages(documents(spark, [None])).drop("spans"),
        [(0, "", 0, 0)],
    )
