"""Logistic regression models that detect false-positive addresses and predict which byte ranges contain addresses."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from math import log2

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, when

from sectorsift.common.scratch import checkpoint, checkpoint_with_metrics
from sectorsift.functions.containers import SIGNATURES
from sectorsift.functions.descent import DEFAULT_RULES, scan_bytes
from sectorsift.operators.reads import (
    RANGE_KEY,
    compute_byte_entropy,
    flat_map_ranges,
    is_complete,
)

SECTOR_BYTES = 512
N_HASHED_FEATURES = 1 << 14

# Upper bounds of byte values: zero, control, space, punctuation, digits, punctuation, A-Z, a-z, non-ASCII.
_BYTE_CLASS_ENDS = (1, 32, 33, 48, 58, 65, 97, 128, 256)
_HEADER_LINE = re.compile(rb"\n[A-Z][A-Za-z-]+: ")


def fit_classifier(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a model that predicts the boolean `label` from `features`. Return None unless both classes are present."""
    examples, label_stats = checkpoint_with_metrics(
        examples.select("features", col("label").cast("double")),
        least=F.min("label"),
        greatest=F.max("label"),
    )
    if label_stats["least"] == label_stats["greatest"]:
        return None
    return LogisticRegression(maxIter=25, tol=1e-3, regParam=0.03).fit(examples)


def with_hit_features(hits: DataFrame) -> DataFrame:
    """Add hashed `features` that describe the shape of the `address` and of its `bytes_before` and `bytes_after`."""

    def build_shape_expr(expr: str) -> str:
        for pattern, symbol in (("[A-Za-z]+", "a"), ("[0-9]+", "0"), ("[^ -~]+", "~")):
            expr = f"regexp_replace({expr}, '{pattern}', '{symbol}')"
        return expr

    local_part = "substring_index(address, '@', 1)"
    domain = "substring_index(address, '@', -1)"
    tld = "substring_index(address, '.', -1)"
    before, after = (
        f"decode(coalesce({column}, X''), 'ISO-8859-1')"
        for column in ("bytes_before", "bytes_after")
    )
    feature_exprs = {
        "ending": f"lower({tld})",
        "ending_case": f"{tld} IN (lower({tld}), upper({tld}), initcap({tld}))",
        "ending_vowel": f"{tld} RLIKE '(?i)[aeiou]'",
        "local_shape": build_shape_expr(local_part),
        "local_length": f"least(length({local_part}) div 3, 8)",
        "domain_shape": build_shape_expr(domain),
        "domain_length": f"least(length({domain}) div 4, 8)",
        "byte_before": f"right({before}, 1)",
        "byte_after": f"left({after}, 1)",
        "lead_in": f"right({build_shape_expr(before)}, 4)",
        "lead_out": f"left({build_shape_expr(after)}, 3)",
        "noise": f"regexp_count(concat({before}, {after}), '[^ -~]') div 6",
    }
    tokens = ", ".join(
        f"concat('{name}=', string({value}))" for name, value in feature_exprs.items()
    )
    hasher = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=N_HASHED_FEATURES,
        binary=True,
    )
    return hasher.transform(hits.withColumn("traits", F.expr(f"array({tokens})"))).drop(
        "traits"
    )


def extract_sector_features(sector: bytes, range_length: int) -> list[float]:
    """Return the log range length plus byte-class, entropy, mail and container features of the range's first sector."""
    counts = np.bincount(np.frombuffer(sector, np.uint8), minlength=256)
    class_fractions = np.add.reduceat(counts, (0, *_BYTE_CLASS_ENDS[:-1])) / len(sector)
    entropy = compute_byte_entropy(sector)[1]
    indicators = (
        contains_address(sector),
        b"@" in sector,
        any(signature in sector for signature in SIGNATURES.values()),
        _HEADER_LINE.search(sector) is not None,
        sector.endswith(bytes(16)),
        *(entropy > threshold for threshold in range(8)),
    )
    return [log2(range_length), *class_fractions.tolist(), *map(float, indicators)]


def contains_address(data: bytes) -> bool:
    """Return whether the bytes contain an email address at any nesting depth, stopping at the first match."""
    return any(
        artifact_class == "email"
        for _, _, artifact_class, *_ in scan_bytes(data, DEFAULT_RULES)
    )


def predict_range_yield(reads: DataFrame, scanned_before: datetime) -> DataFrame:
    """Predict, from its first sector, the probability that each range read since `scanned_before` contains an address.

    The model is trained on the earlier ranges, which are scanned in full to label them.
    """

    def build_example(content: bytes, length: int, is_scanned: bool) -> Iterator[tuple]:
        yield extract_sector_features(content[:SECTOR_BYTES], length), (
            contains_address(content) if is_scanned else None
        )

    is_scanned = col("read_at") < scanned_before
    required_content = when(is_scanned, col("content")).otherwise(
        substring("content", 1, SECTOR_BYTES)
    )
    trimmed_columns = {
        "content": required_content,
        "range_length": F.length(required_content),
        "length": col("range_length"),
    }
    ranges = reads.filter(is_complete()).withColumns(trimmed_columns)
    fields = "evidence array<double>, label boolean"
    ranges = checkpoint(
        flat_map_ranges(ranges, build_example, fields, "length", is_scanned)
    )
    model = fit_classifier(
        ranges.filter("label IS NOT NULL").withColumn(
            "features", array_to_vector("evidence")
        )
    )
    log_odds = "0D"
    if model is not None:
        weights = model.coefficients.toArray().tolist()
        terms = (
            f"{weight!r}D * evidence[{index}]" for index, weight in enumerate(weights)
        )
        log_odds = " + ".join((f"{model.intercept!r}D", *terms))
    return ranges.filter("label IS NULL").selectExpr(
        *RANGE_KEY, f"1 / (1 + exp(-({log_odds}))) AS score"
    )
