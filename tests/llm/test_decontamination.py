import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sectorsift.llm import decontamination, plans
from sectorsift.llm.decontamination import (
    find_leaks,
    flag_contaminated,
    greedy_string_tiling,
)
from tests.helpers import assert_same_rows, rows_of, table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_words,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def bare_words(text):
    return split_words(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", text or ""), lower=True
    )


def brute_force_tiles(item, document, min_match):
    item, document, tiles = list(item), list(document), []

    def get_match_length(a, b):
        return next(
            n
            for n, (x, y) in enumerate(zip([*item[a:], "end"], [*document[b:], "END"]))
            if x != y
        )

    while item and document:
        neg_length, a, b = min(
            (-get_match_length(a, b), a, b)
            for a in range(len(item))
            for b in range(len(document))
        )
        if -neg_length < min_match:
            break
        item[a : a - neg_length], document[b : b - neg_length] = [None] * -neg_length, [
            ()
        ] * -neg_length
        tiles.append((a, b, -neg_length))
    return tiles


@given(*[st.lists(st.integers(2, 3), max_size=45)] * 2, st.integers(1, 5))
@settings(deadline=None, max_examples=300)
def test_tiles_match_brute_force(item, document, min_match):
    tiles = greedy_string_tiling(
        np.array(item, np.int64), np.array(document, np.int64), min_match
    )
    assert tiles == brute_force_tiles(item, document, min_match)


@pytest.mark.parametrize("max_items_per_seed", [1, 32])
def test_candidate_pruning_has_no_false_negatives(
    spark, monkeypatch, as_if_large, max_items_per_seed
):
    monkeypatch.setattr(decontamination, "MAX_ITEMS_PER_SEED", max_items_per_seed)
    items = [generate_text(seed, 6 + seed, 4) for seed in range(12)]
    texts = [generate_text(100 + seed, seed, 4) for seed in range(40)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(map(bare_words, items)):
            tiles = brute_force_tiles(item, bare_words(text), 3)
            if (n_covered := sum(length for *_, length in tiles)) >= max(
                0.6 * len(item), 6
            ):
                expected.append(
                    (doc_id, item_id, n_covered / len(item), *sorted(tiles))
                )
    leaks = rows_of(
        find_leaks(
            documents(spark, texts), documents(spark, items, ITEMS_SCHEMA), 0.6, 3
        )
    )
    assert len(expected) > 20
    assert_same_rows(
        [(*leak[:3], *(tuple(tile.values()) for tile in leak.tiles)) for leak in leaks],
        expected,
    )


def test_flags_obfuscated_leaks_among_edge_case_rows(spark):
    item = generate_text(1, 40)
    chunks = [" ".join(item.split()[start : start + 10]) for start in range(0, 40, 10)]
    contaminated = {
        10: f"{generate_text(2, 50_000)} {item}",
        11: f" {generate_text(3, 30)} ".join(reversed(chunks)),
        12: item.upper().replace(" ", ",\n"),
        13: mutate_words(item, 3, seed=4),
    }
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{chunks[0]} " * 9),
        (21, "too short"),
        (None, item),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*contaminated.items(), (12, contaminated[12]), *clean]),
        "item_id",
        "seed",
    )
    benchmark = documents(
        spark,
        [(7, item), (7, item), (8, None), (9, ""), (None, "too short")],
        ITEMS_SCHEMA,
    )
    flagged = flag_contaminated(
        docs, with_conflicting_columns(benchmark, "doc_id", "item")
    ).drop("coverage")
    expected = [(doc_id, True, 1, 7) for doc_id in [*contaminated, 12]] + [
        (doc_id, False, 0, None) for doc_id, _ in clean
    ]
    assert_same_rows(flagged, expected)


def test_empty_tables(spark):
    texts, no_texts = [generate_text(1, 30)], []
    assert (
        flag_contaminated(
            documents(spark, no_texts), documents(spark, texts, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    flagged = flag_contaminated(
        documents(spark, texts), documents(spark, no_texts, ITEMS_SCHEMA)
    )
    assert_same_rows(flagged, [(0, False, 0, None, None)])


def test_flags_sample_documents_containing_benchmark_items(spark, sample_tables):
    items = [
        " ".join(bare_words(item.text))
        for item in table_rows(sample_tables, "benchmark")
    ]
    texts = {
        doc.doc_id: " ".join(bare_words(doc.text))
        for doc in table_rows(sample_tables, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = rows_of(plans.benchmark_leaks(spark, sample_tables))
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert len(rows) == len(texts)
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
