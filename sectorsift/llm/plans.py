"""Queries that run the operators on the corpus tables with production settings, and equivalent SQL where available."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, concat_ws, crc32, lit, sha2, size

from sectorsift.llm import bpe, quality_classifier, suffix_tree, toxicity
from sectorsift.llm.boilerplate import remove_boilerplate
from sectorsift.llm.columns import split_words
from sectorsift.llm.decontamination import flag_contaminated
from sectorsift.llm.jaccard_join import find_duplicate_groups
from sectorsift.llm.quality_rules import BASE_RULES, COUNT_COLUMNS, apply_rules
from sectorsift.llm.repeated_passages import remove_repeated_passages
from sectorsift.llm.tables import read_documents, read_table

VOCABULARY_FILE = "word_bpe_49k.json"
DECISION_THRESHOLD = 0.7


def load_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary(Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return the token count and SHA-256 digests of both results."""
    vocabulary = load_vocabulary()
    decoded = bpe.decode(
        bpe.encode(read_documents(spark, folder), vocabulary, inline=True), vocabulary
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a suffix tree language model trained on six of seven folds."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(2, 7)
    tree = suffix_tree.train(docs.filter(~held_out))
    train_tokens = lit(tree.n_tokens).cast("long").alias("train_tokens")
    scores = suffix_tree.score(docs, tree).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return find_duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    return flag_contaminated(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that occur in ten or more sources from every document."""
    docs = read_documents(spark, folder).select("doc_id", "source", "text")
    return remove_boilerplate(docs).select(
        "doc_id", "source", "n_lines_removed", "text"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute text statistics for every document and evaluate the prose quality rules."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    broken_rules = concat_ws(",", "broken_rules").alias("broken_rules")
    evaluated = apply_rules(read_documents(spark, folder))
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        base_failed,
        "kept",
        broken_rules,
        *COUNT_COLUMNS[5:],
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, training on the positive labels in two of three folds."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(1, 3)
    labelled = read_table(spark, folder, "labels").filter(~held_out)
    # The labelled documents are a representative sample, so use them to estimate the toxic class prior.
    prior = labelled.selectExpr(
        "(count_if(toxic = 1) + 1) / (count(toxic) + 2)"
    ).first()[0]
    training_docs = read_table(spark, folder, "documents").filter(~held_out)
    model = toxicity.train(training_docs, labelled.filter("toxic = 1"), prior)
    return _to_predictions(toxicity.score(docs, model), held_out)


def passage_removal_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and hash the remaining words with SHA-256."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    digest = sha2(concat_ws(" ", split_words("text")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, training on the labels in three of four folds."""
    held_out = _in_fold(2, 4)
    labels = (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    model = quality_classifier.train(read_table(spark, folder, "documents"), labels)
    return _to_predictions(
        quality_classifier.score(read_documents(spark, folder), model), held_out
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _to_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


_WORDS_SQL = r"""
SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents
"""

WITHOUT_BOILERPLATE_SQL = r"""
WITH numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed FROM numbered
), judged AS (
    SELECT *, trimmed != '' AND count(DISTINCT source) OVER (PARTITION BY trimmed) >= 10 AS is_cut FROM lines
), cleaned AS (
    SELECT doc_id, count(*) FILTER (is_cut) AS n_cut,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_cut), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_cut, 0) AS n_lines_removed, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

PASSAGE_REMOVAL_DIGESTS_SQL = f"""
WITH split AS ({_WORDS_SQL}), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
), windows AS (
    SELECT *, CASE WHEN position + 49 <= n_words THEN md5(
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    ) END AS passage FROM words
), repeats AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS is_cut FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_cut), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
