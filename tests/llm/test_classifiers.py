import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sectorsift.llm import plans, quality_classifier, toxicity
from sectorsift.llm.classifiers import SampleLimits, sample_texts
from tests.helpers import assert_same_rows, rows_of, table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Made-up insults.
TOXIC_WORDS = ["grobnik", "snarfle", "vexwort", "blightoon"]


def insulting(seed):
    return f"{generate_text(seed, 40)} {' '.join(random.Random(seed).sample(TOXIC_WORDS, 2))} {generate_text(-seed, 40)}"


@pytest.mark.parametrize(
    ("plan", "label", "fold", "n_folds", "least_recall"),
    [
        (plans.toxicity_scores, "toxic", 1, 3, 0.7),
        (plans.quality_scores, "quality", 2, 4, 0.9),
    ],
)
def test_held_out_recall_on_sample(
    spark, sample_tables, plan, label, fold, n_folds, least_recall
):
    rows = {row.doc_id: row for row in rows_of(plan(spark, sample_tables))}
    assert rows.keys() == {doc.doc_id for doc in table_rows(sample_tables, "documents")}
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % n_folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = [
        entry
        for entry in table_rows(sample_tables, "labels")
        if rows[entry.doc_id].held_out
    ]
    for value, min_recall in ((0, 0.9), (1, least_recall)):
        assert (
            np.mean(
                [
                    rows[e.doc_id].predicted == value
                    for e in labels
                    if getattr(e, label) == value
                ]
            )
            >= min_recall
        )


def test_detects_toxic_texts_in_unlabelled_data():
    toxic = [insulting(seed) for seed in range(1, 151)]
    clean = [generate_text(seed, 80) for seed in range(1000, 1350)]
    positives = pa.table({"text": [insulting(seed) for seed in range(200, 240)]})
    model = toxicity.fit(positives, pa.table({"text": toxic + clean}), prior=0.3)
    assert model.probabilities(pa.array(toxic)).min() > 0.7
    assert np.mean(model.probabilities(pa.array(clean)) < 0.3) > 0.97
    assert model.probabilities(pa.array(["You GROBNIKS, you snarfled!"]))[0] > 0.7


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [
        *enumerate(
            [
                *map(insulting, range(1, 31)),
                *(generate_text(n, 80) for n in range(100, 190)),
                *EDGE_CASE_TEXTS,
            ]
        )
    ]
    rows += [
        rows[0],
        (None, insulting(7)),
        (500, f"{generate_text(1, 50_000)} {' '.join(TOXIC_WORDS * 1000)}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "label", "score", "digest")
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(127)] + [
        (None, 1),
        (0, 1),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    labels = with_conflicting_columns(
        documents(spark, labels, "doc_id bigint, label int"), "text"
    )
    results = (
        toxicity.score(
            docs, toxicity.train(docs, labels.filter("label = 1"), prior=0.25)
        ),
        quality_classifier.score(docs, quality_classifier.train(docs, labels)),
    )
    for scored_rows in map(rows_of, results):
        assert len(scored_rows) == len(rows) and all(
            0 <= row.score <= 1 for row in scored_rows
        )
        scores = dict(scored_rows)
        assert min(scores[0], scores[None], scores[500]) > 0.5 > scores[40]
        assert scores[120] == scores[121] == scores[122]


def test_scores_are_constant_without_training_examples(spark):
    docs = documents(spark, ["a", None])
    empty_docs = documents(spark, [])
    labels = documents(spark, [], "doc_id bigint, label int")
    assert_same_rows(
        toxicity.score(docs, toxicity.train(docs, labels, prior=0.2)),
        [(0, 0.2), (1, 0.2)],
    )
    model = quality_classifier.train(empty_docs, labels)
    assert_same_rows(quality_classifier.score(docs, model), [(0, 0.5), (1, 0.5)])
    assert quality_classifier.score(empty_docs, model).count() == 0


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(
        spark, ["x" * 5000, *(generate_text(seed % 60, 10) for seed in range(200))]
    )
    sample = sample_texts(
        docs, docs.select("doc_id"), SampleLimits(n_docs=150, n_bytes=2000)
    )
    texts = sample["text"].to_pylist()
    assert len(set(texts)) == len(texts) and 1900 < sum(map(len, texts)) <= 2000
    assert sample == sample_texts(
        docs.repartition(7),
        docs.select("doc_id"),
        SampleLimits(n_docs=150, n_bytes=2000),
    )
    assert len(sample_texts(docs, docs.select("doc_id"), SampleLimits(n_docs=5))) <= 5


@pytest.mark.parametrize("texts", [[""], ["one"], ["", "a b c d e f", "a b c d e f g"]])
def test_minimal_training_sets_produce_valid_probabilities(texts):
    sample = pa.table({"text": texts})
    empty_texts = pa.array([None, ""], pa.string())
    bags = list(quality_classifier._iter_feature_bags(sample))
    labels = np.ones(len(texts), int)
    models = toxicity.fit(sample, sample, 0.5), quality_classifier._fit_sgd(
        bags, labels, np.random.default_rng(0)
    )
    for model in models:
        assert all(
            0 <= score <= 1
            for batch in (empty_texts, pa.array(texts))
            for score in model.probabilities(batch)
        )
