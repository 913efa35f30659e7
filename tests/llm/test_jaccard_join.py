import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from sectorsift.llm import jaccard_join, plans
from sectorsift.llm.jaccard_join import find_duplicate_groups, find_similar_texts
from tests.helpers import assert_same_rows, rows_of, table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_words,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def get_shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, percent):
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - n
        for (a, b), n in overlaps.items()
    }
    return {
        pair: n / union_sizes[pair]
        for pair, n in overlaps.items()
        if 100 * n >= percent * union_sizes[pair]
    }


def compute_expected_clusters(texts, percent=75, width=5):
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in find_similar_pairs(shingle_sets, percent):
        if clusters[a] is not clusters[b]:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    ]


def generate_overlapping_texts():
    """Generate short texts from a small vocabulary so that many pairs fall at or near any similarity threshold."""
    rng = random.Random(3)
    return sorted(
        {
            " ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 14)))
            for _ in range(250)
        }
    )


def test_sample_clusters_match_brute_force(spark, sample_tables):
    texts = {doc.doc_id: doc.text for doc in table_rows(sample_tables, "documents")}
    assert_same_rows(
        plans.near_duplicates(spark, sample_tables), compute_expected_clusters(texts)
    )


def test_handles_edge_case_rows_transitive_matches_and_exact_threshold(spark):
    words = generate_text(1, 400).split()
    chain = [" ".join(words[start : start + 104]) for start in range(0, 200, 10)]
    at_threshold = [
        "a b c d e f g",
        "A B C D E F G h",
        "p q r s t u",
        "p q r s t u v",
        "É x",
        "é x",
        "ONE",
        " one\n",
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *reversed(chain),
                *at_threshold,
                generate_text(2, 60_000),
            ],
            -3,
        )
    )
    docs = documents(spark, [*texts.items(), (0, texts[0]), (None, "one")])
    docs = with_conflicting_columns(docs, "block", "digest", "text_id", "component_id")
    assert_same_rows(find_duplicate_groups(docs), compute_expected_clusters(texts))


def test_deduplicates_rows_by_doc_id(spark):
    # Document 1 resolves to "a" because its MD5 is less than that of "b".
    docs = documents(spark, [(1, "b"), (1, "a"), (2, "a"), (3, "b")])
    assert_same_rows(find_duplicate_groups(docs), [(1, 1, 1), (2, 1, 1), (3, 1, 3)])


def test_empty_input_and_invalid_threshold(spark):
    assert find_duplicate_groups(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        find_duplicate_groups(documents(spark, []), threshold=0)


def test_candidate_filters_have_no_false_negatives(spark):
    texts = generate_overlapping_texts()
    expected_pairs = find_similar_pairs(
        {doc_id: get_shingles(text, 1) for doc_id, text in enumerate(texts)}, 60
    )
    pairs, members = find_similar_texts(
        documents(spark, [*texts, texts[7]]), threshold=0.6, width=1
    )
    assert_same_rows(
        pairs, [(*pair, jaccard) for pair, jaccard in expected_pairs.items()]
    )
    assert_same_rows(members.filter("doc_id != text_id"), [(len(texts), 7)])


def test_additional_hubs_do_not_change_clusters(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_SHINGLE", 0)
    texts = generate_overlapping_texts()
    result = find_duplicate_groups(documents(spark, texts), threshold=0.8, width=1)
    assert_same_rows(
        result, compute_expected_clusters(dict(enumerate(texts)), percent=80, width=1)
    )


def test_comparison_count_is_linear_in_cluster_size(spark, monkeypatch):
    verified_pairs = []
    original_verify = jaccard_join._PrefixJoin.verify

    def verify_spy(*args, **kwargs):
        result = original_verify(*args, **kwargs)
        verified_pairs.extend((row.a, row.b) for row in rows_of(result))
        return result

    monkeypatch.setattr(jaccard_join._PrefixJoin, "verify", verify_spy)
    near_duplicates = [
        mutate_words(generate_text(5, 300), 2, seed) for seed in range(600)
    ]
    assert {
        row.component_id
        for row in rows_of(find_duplicate_groups(documents(spark, near_duplicates)))
    } == {0}
    assert len(set(verified_pairs)) == len(verified_pairs) < 5 * len(near_duplicates)
