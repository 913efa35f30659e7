"""Sampling and classification jobs that avoid a full scan or review and persist their samples and models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, pmod, when, xxhash64

from sectorsift.common.scratch import checkpoint
from sectorsift.functions.descent import DEFAULT_RULES, SCANNERS, ScanRules, scan_bytes
from sectorsift.operators.classifiers import fit_classifier, with_hit_features
from sectorsift.operators.reads import RANGE_KEY, flat_map_ranges, is_complete
from sectorsift.sources.store import StoredTable, publish


def sample_triage(
    reads: DataFrame,
    output_dir: str,
    sample_one_in: int = 10,
    rules: ScanRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate finding counts per class by sampling one in `sample_one_in` readable ranges.

    Each sampled range is scanned independently. Sampling hashes the path and range start, so it is
    deterministic and independent of content. The sampled ranges and their counts are written to `output_dir`.
    """

    def count_findings(content: bytes | None) -> Iterator[tuple]:
        counts = (
            Counter(kind for _, _, kind, *_ in scan_bytes(content, rules))
            if content
            else Counter()
        )
        yield content is not None, *(counts[kind] for kind in SCANNERS)

    # Keep unsampled ranges with null content so that the same pass also counts the population.
    sampled_content = when(
        pmod(xxhash64(*RANGE_KEY), sample_one_in) == 0, col("content")
    )
    population = reads.filter(is_complete()).withColumn("content", sampled_content)
    fields = ", ".join(["is_drawn boolean", *(f"n_{kind} bigint" for kind in SCANNERS)])
    range_counts = checkpoint(flat_map_ranges(population, count_findings, fields))
    publish(range_counts.filter("is_drawn").drop("is_drawn"), output_dir)

    sum_exprs = [expr(f"coalesce(sum(n_{kind}), 0) AS {kind}") for kind in SCANNERS]
    totals = range_counts.agg(
        count("*").alias("n_ranges"),
        count_if("is_drawn").alias("n_sampled"),
        *sum_exprs,
    )
    class_counts = totals.unpivot(
        ["n_ranges", "n_sampled"], list(SCANNERS), "artifact_class", "n_found"
    )
    estimate = (col("n_found") * sample_one_in).alias("approx_findings")
    return class_counts.select(
        "artifact_class", "n_ranges", "n_sampled", "n_found", estimate
    )


def train_hit_classifier(reviews: DataFrame, model_dir: str) -> None:
    """Train a classifier on the labelled reviews and publish it as the current model in `model_dir`."""
    training_data = with_hit_features(
        reviews.dropna(subset="is_genuine")
    ).withColumnRenamed("is_genuine", "label")
    model = fit_classifier(training_data)
    model_name = ""
    if model is not None:
        model_name = model.uid
        model.save(f"{model_dir}/{model_name}")
    publish(
        reviews.sparkSession.range(1, numPartitions=1).select(
            lit(model_name).alias("name")
        ),
        model_dir,
        "text",
    )


def score_hits(hits: DataFrame, model_dir: str) -> DataFrame:
    """Add `score` and `predicted_genuine` using the saved model; the score is 0.5 if training had only one class."""
    current_model = (
        StoredTable(hits.sparkSession, model_dir, "name string", file_format="text")
        .read()
        .first()
    )
    if current_model is None:
        raise ValueError(f"no classifier has been trained in {model_dir!r}")
    scored = hits.withColumn("score", lit(0.5))
    if current_model.name:
        predictions = LogisticRegressionModel.load(
            f"{model_dir}/{current_model.name}"
        ).transform(with_hit_features(hits))
        scored = predictions.select(
            *hits.columns, vector_to_array("probability")[1].alias("score")
        )
    return scored.withColumn("predicted_genuine", col("score") >= 0.5)
