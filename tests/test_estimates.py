"""Tests that validate sketch and sampling estimates against exact results, and models against held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from sectorsift.jobs import estimates as jobs
from sectorsift.operators import classifiers, clustering, prefilter, sketches
from sectorsift.operators.archive import latest_findings
from sectorsift.plans import estimates
from sectorsift.sources.store import publish
from sectorsift.sources.tables import read_table
from tests.brute_force import range_findings
from tests.builders import make_archived_finding, at
from tests.helpers import assert_same_rows, make_df, group_rows, rows_of, table_rows


def collect_latest_findings(spark, tables):
    return rows_of(latest_findings(read_table(spark, tables, "archived_findings")))


def addresses(rows) -> list[str]:
    return [
        row.artifact.lower()
        for row in rows
        if row.artifact_class == "email" and row.artifact is not None
    ]


def extract_payload_hashes(rows) -> set[str]:
    artifacts = {row.artifact or "" for row in rows if "zip" in row.artifact_class}
    return {
        artifact for artifact in artifacts if re.fullmatch("[0-9a-f]{32}", artifact)
    }


def area_under_curve(scores, labels) -> float:
    positive_scores, negative_scores = (
        np.array(scores)[[label is target for label in labels]]
        for target in (True, False)
    )
    return float((np.sign(positive_scores[:, None] - negative_scores) + 1).mean() / 2)


def test_approx_distinct_artifacts(spark, tables):
    case_id_by_path = {
        image.path: image.case_id for image in table_rows(tables, "disk_images")
    }
    findings = table_rows(tables, "archived_findings")
    findings_by_case = group_rows(
        findings, lambda row: case_id_by_path.get(row.path)
    ) | {None: findings}
    result = rows_of(estimates.approx_distinct_artifacts(spark, tables))
    assert Counter(row.case_id for row in result) == Counter(list(findings_by_case))
    for row in result:
        assert row.n_images == len(
            {finding.path for finding in findings_by_case[row.case_id]}
        )
        assert row.approx_addresses == pytest.approx(
            len(set(addresses(findings_by_case[row.case_id]))), rel=0.03
        )
        assert row.approx_payloads == pytest.approx(
            len(extract_payload_hashes(findings_by_case[row.case_id])), rel=0.03
        )


def test_case_sketches_are_size_bounded_and_mergeable(spark):
    def build_sketch(path, start_id):
        findings_df = spark.range(start_id, start_id + 300_000).selectExpr(
            f"'{path}' AS path",
            "'email' AS artifact_class",
            "concat(id, '@example.org') AS artifact",
        )
        return sketches.build_case_sketches(
            findings_df, make_df(spark, "disk_images", [])
        )

    sketches_df = build_sketch("a", 0).union(build_sketch("b", 200_000))
    assert all(len(row.addresses) < 17_000 for row in rows_of(sketches_df))
    assert rows_of(sketches.estimate_distinct_counts(sketches_df)) == [
        (None, 2, pytest.approx(500_000, rel=0.03), 0)
    ]


def test_frequent_addresses(spark, tables):
    counts = Counter(addresses(collect_latest_findings(spark, tables)))
    result = rows_of(estimates.frequent_addresses(spark, tables))
    assert {row.address for row in result} >= {
        address for address, n in counts.items() if n >= 0.002 * counts.total()
    }
    for address, approx_count, n_total in result:
        assert n_total == counts.total()
        assert counts[address] >= 0.001 * n_total >= abs(approx_count - counts[address])


def test_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = "CASE WHEN id % 500 = 0 THEN 'a' WHEN id % 1001 = 0 THEN 'b' ELSE string(id) END AS address"
    emails_df = spark.range(1_000_000).selectExpr(address_expr)
    assert rows_of(sketches.find_frequent_addresses(emails_df)) == [
        ("a", pytest.approx(2000, abs=500), 1_000_000)
    ]


def test_payload_size_quantiles(spark, tables):
    payloads = [
        row
        for row in collect_latest_findings(spark, tables)
        if "zip" in row.artifact_class and row.payload_size is not None
    ]
    groups = group_rows(
        payloads, lambda row: (row.artifact_class, row.recursion_prefix.count("ZIP"))
    )
    result = rows_of(estimates.payload_size_quantiles(spark, tables))
    expected = [(*key, pct, len(groups[key])) for key in groups for pct in (50, 90, 99)]
    assert_same_rows([row[:4] for row in result], expected)
    for row in result:
        sizes = np.array([payload.payload_size for payload in groups[row[:2]]])
        assert row.approx_size in sizes
        assert 100 * (sizes <= row.approx_size).mean() >= row.pct - 1
        assert 100 * (sizes < row.approx_size).mean() <= row.pct + 1


def test_known_hash_prefilter(spark, tables):
    known_hashes = {
        entry.md5.strip(" ").lower()
        for entry in table_rows(tables, "known_hashes")
        if entry.md5
    }
    result = rows_of(estimates.known_hash_prefilter(spark, tables))
    assert sorted(row.md5 for row in result) == sorted(
        extract_payload_hashes(table_rows(tables, "archived_findings"))
    )
    assert all(row.maybe_known for row in result if row.md5 in known_hashes)
    assert sum(
        row.maybe_known for row in result if row.md5 not in known_hashes
    ) <= 0.01 * len(result)


def test_large_prefilter_is_compact_with_low_false_positive_rate(
    spark, tmp_path, as_if_large
):
    hashes_df = spark.range(400_000).selectExpr(
        "md5(string(id)) AS md5", "id < 300000 AS is_listed"
    )
    prefilter_df = publish(
        prefilter.build_prefilter(hashes_df.filter("is_listed")), str(tmp_path)
    )
    match_counts = dict(
        rows_of(
            prefilter.probe_prefilter(hashes_df, prefilter_df)
            .filter("maybe_known")
            .groupBy("is_listed")
            .count()
        )
    )
    assert match_counts[True] == 300_000 and match_counts[False] < 500
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        < 4 * 300_000
    )


def test_sample_triage(spark, tables, tmp_path):
    result = rows_of(estimates.sample_triage(spark, tables, str(tmp_path)))
    sampled_keys = [
        row[:2] for row in rows_of(spark.read.parquet(f"{tmp_path}/000001-full"))
    ]
    population = range_findings(tables)
    sample_counts = Counter(
        finding.kind for key in sampled_keys for finding in population[key]
    )
    assert abs(len(sampled_keys) - len(population) / 10) <= 1 + 1.5 * math.sqrt(
        len(population)
    )
    expected = [
        (
            kind,
            len(population),
            len(sampled_keys),
            sample_counts[kind],
            10 * sample_counts[kind],
        )
        for kind in ("email", "gzip", "zip")
    ]
    assert_same_rows(result, expected)
    repartitioned_df = read_table(spark, tables, "image_ranges").repartition(5)
    assert_same_rows(jobs.sample_triage(repartitioned_df, str(tmp_path)), expected)


def test_hit_classifier_meets_auc_threshold(spark, sample_tables):
    reviews = table_rows(sample_tables, "hit_reviews")
    cutoff = estimates.REVIEW_TRAINING_CUTOFF
    holdout_labels = {
        hit.review_id: hit.is_genuine
        for hit in reviews
        if hit.is_genuine is None or hit.found_at >= cutoff
    }
    result = rows_of(estimates.classify_address_hits(spark, sample_tables))
    assert sorted(row.review_id for row in result) == sorted(holdout_labels)
    assert all(
        0 <= row.score <= 1 and row.predicted_genuine == (row.score >= 0.5)
        for row in result
    )
    assert (
        area_under_curve(
            [row.score for row in result],
            [holdout_labels[row.review_id] for row in result],
        )
        >= 0.9
    )


def test_hits_score_one_half_with_single_class_training_data(spark, handmade_tables):
    assert_same_rows(
        estimates.classify_address_hits(spark, handmade_tables),
        [(2, 0.5, True), (3, 0.5, True)],
    )


def test_scoring_uses_latest_model(spark, sample_tables, tmp_path):
    reviews_df = read_table(spark, sample_tables, "hit_reviews")
    with pytest.raises(ValueError, match="no classifier"):
        jobs.score_hits(reviews_df, str(tmp_path))
    jobs.train_hit_classifier(reviews_df.filter("is_genuine"), str(tmp_path))
    jobs.train_hit_classifier(reviews_df, str(tmp_path))
    hits = [
        (1, "ann.lee@corp.test", None, b"", at(0), False),
        (2, "ann.lee@corp.test", b"", None, at(9), True),
    ]
    first, second = rows_of(
        jobs.score_hits(make_df(spark, "hit_reviews", hits), str(tmp_path))
    )
    assert first.score == second.score > 0.5


def test_range_yield_model_meets_auc_threshold_using_only_first_sector(
    spark, sample_tables
):
    result = rows_of(estimates.predict_range_yield(spark, sample_tables))
    labels = [
        any(
            finding.kind == "email"
            for finding in range_findings(sample_tables)[row[:2]]
        )
        for row in result
    ]
    assert area_under_curve([row.score for row in result], labels) >= 0.8

    cutoff = estimates.READ_TRAINING_CUTOFF
    masked_reads = [
        (
            read._replace(content=read.content[:512].ljust(len(read.content)))
            if read.content and read.read_at >= cutoff
            else read
        )
        for read in table_rows(sample_tables, "image_ranges")
    ]
    rescored_df = classifiers.predict_range_yield(
        make_df(spark, "image_ranges", list(map(tuple, masked_reads))), cutoff
    )
    assert {row[:2]: row.score for row in rows_of(rescored_df)} == pytest.approx(
        {row[:2]: row.score for row in result}
    )


def validate_and_compute_inertia(assignments) -> float:
    clusters = group_rows(sorted(assignments), lambda row: row.cluster_no)
    assert list(clusters) == list(range(min(4, len({row[1:5] for row in assignments}))))
    assert len({row[1:5] for row in assignments}) == len(
        {row[1:6] for row in assignments}
    )
    for rows in clusters.values():
        profiles = np.array([row[1:5] for row in rows])
        assert [row.distance for row in rows] == pytest.approx(
            np.linalg.norm(profiles - profiles.mean(0), axis=1)
        )
    return sum(row.distance**2 for row in assignments)


def test_cluster_images(spark, tables):
    result = rows_of(estimates.cluster_images(spark, tables))
    expected = []
    findings = [
        row
        for row in collect_latest_findings(spark, tables)
        if row.artifact_class != "error"
    ]
    for path, rows in group_rows(findings, lambda row: row.path).items():
        kind_counts = Counter(row.artifact_class for row in rows)
        kind_counts["nested"] = sum(
            row.artifact_class == "email" for row in rows if row.recursion_prefix
        )
        kind_counts["email"] -= kind_counts["nested"]
        expected.append(
            (
                path,
                *(
                    kind_counts[kind] / len(rows)
                    for kind in ("email", "nested", "zip", "gzip")
                ),
            )
        )
    assert_same_rows([row[:5] for row in result], expected)

    points = np.array([row[1:] for row in expected])
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(200):
        centroids = rng.permutation(np.unique(points, axis=0))[:4]
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
            centroids = np.array(
                [
                    points[squared_distances.argmin(1) == n].mean(0)
                    for n in set(squared_distances.argmin(1))
                ]
            )
        best_inertia = min(best_inertia, squared_distances.min(1).sum())
    assert validate_and_compute_inertia(result) <= 1.2 * best_inertia


def test_clustering_is_independent_of_partitioning(spark, sample_tables, configure):
    baseline = rows_of(estimates.cluster_images(spark, sample_tables))
    configure({"spark.sql.adaptive.enabled": False})
    assert_same_rows(estimates.cluster_images(spark, sample_tables), baseline)


@pytest.mark.parametrize("n_profiles", [1, 3, 4, 5])
def test_cluster_count_is_min_of_k_and_distinct_profiles(spark, n_profiles):
    rows = [make_archived_finding(f"/{n}", 0, None, "zip") for n in range(300)]
    rows += [
        make_archived_finding(f"/{n}", offset + 1, None)
        for n in range(n_profiles)
        for offset in range(n)
    ]
    validate_and_compute_inertia(
        rows_of(clustering.cluster_images(make_df(spark, "archived_findings", rows)))
    )


def test_finds_four_clusters_across_different_distance_scales(spark):
    zip_and_total_counts = {
        "far": (1, 1),
        "near": (1, 200),
        "nearer": (1, 40_000),
        "base": (0, 1),
    }
    rows = [
        (path, "zip" if n < n_zips else "email", "")
        for path, (n_zips, n_rows) in zip_and_total_counts.items()
        for n in range(n_rows)
    ]
    findings_df = spark.createDataFrame(
        rows, "path string, artifact_class string, recursion_prefix string"
    )
    assert (
        validate_and_compute_inertia(rows_of(clustering.cluster_images(findings_df)))
        == 0
    )
