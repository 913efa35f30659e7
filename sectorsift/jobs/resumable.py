"""A scan of individual ranges that can be interrupted at any point and resumed."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, expr, xxhash64

from sectorsift.common.joins import Lookup, lookup_join
from sectorsift.common.scratch import checkpoint
from sectorsift.functions import columns as C
from sectorsift.functions.descent import DEFAULT_RULES, ScanRules
from sectorsift.operators.reads import RANGE_KEY, is_complete
from sectorsift.operators.scan import FINDINGS_SCHEMA, SCANNED, account_for_ranges
from sectorsift.sources.store import StoredTable

_IS_PROGRESS = f"artifact_class IN ('{SCANNED}', 'error')"
_SAMPLES_PER_SLICE = 50


class ResumableScan:
    """A scan that persists its findings and progress in one table.

    Pending ranges are scanned in slices. Each slice's findings and progress rows (one per range) are
    committed in a single atomic write, so an interruption leaves either both or neither.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: ScanRules = DEFAULT_RULES
    ):
        self.table = StoredTable(
            spark, folder, f"{FINDINGS_SCHEMA}, range_start bigint"
        )
        self.rules = rules

    def run(
        self, reads: DataFrame, n_slices: int = 16, stop_after: int | None = None
    ) -> int:
        """Scan pending ranges, up to `stop_after` slices if given, and return the number of slices written.

        A failed range is retried once it has a complete read. Slices are intervals of
        (path, range_start), which allows data skipping with Parquet statistics.
        """
        finished = self._finished(reads)
        pending = (
            reads.select(*RANGE_KEY)
            .distinct()
            .join(finished, list(RANGE_KEY), "left_anti")
        )
        slice_predicates = _build_slice_predicates(pending, n_slices)[:stop_after]
        for predicate in slice_predicates:
            pending_reads = lookup_join(
                reads.filter(predicate),
                finished.filter(predicate),
                RANGE_KEY,
                "left_anti",
            )
            self.table.append(account_for_ranges(pending_reads, self.rules))
        return len(slice_predicates)

    def findings(self) -> DataFrame:
        """Return the findings stored so far."""
        return self.table.read().filter(f"NOT {_IS_PROGRESS}")

    def progress(self) -> DataFrame:
        """Return the state (`done` or `failed`), bytes scanned and finding counts of each finished range."""
        return (
            self.table.read()
            .groupBy(*RANGE_KEY)
            .agg(
                expr(
                    f"if(bool_or(artifact_class = '{SCANNED}'), 'done', 'failed') AS state"
                ),
                expr(
                    f"sum(if(artifact_class = '{SCANNED}', payload_size, 0)) AS bytes_scanned"
                ),
                count_if(C.is_email()).alias("n_emails"),
                count_if(C.is_container()).alias("n_containers"),
            )
        )

    def _finished(self, reads: DataFrame) -> DataFrame:
        ranges = self.table.read().filter(_IS_PROGRESS).groupBy(*RANGE_KEY)
        ranges = ranges.agg(bool_or(col("artifact_class") == SCANNED).alias("is_done"))
        if (
            not self.table.exists()
            or (failed := Lookup(ranges.filter("NOT is_done"))).is_empty
        ):
            return ranges.select(*RANGE_KEY)
        retryable = checkpoint(
            failed.join_to(
                reads.filter(is_complete()).select(*RANGE_KEY), RANGE_KEY, "left_semi"
            )
        )
        return ranges.select(*RANGE_KEY).join(
            retryable.distinct(), list(RANGE_KEY), "left_anti"
        )


def _build_slice_predicates(ranges: DataFrame, n_slices: int) -> list[Column]:
    """Return predicates that partition the ranges into at most `n_slices` intervals of roughly equal size."""
    random_sample = ranges.orderBy(xxhash64(*RANGE_KEY)).limit(
        n_slices * _SAMPLES_PER_SLICE
    )
    sample_keys = sorted(
        ranges.orderBy(*RANGE_KEY).limit(1).union(random_sample).collect()
    )
    if not sample_keys:
        return []
    path, range_start = map(col, RANGE_KEY)
    lower_bounds = [
        (path > boundary.path)
        | ((path == boundary.path) & (range_start >= boundary.range_start))
        for boundary in sorted(
            {sample_keys[len(sample_keys) * i // n_slices] for i in range(n_slices)}
        )
    ]
    return [
        bound & ~next_bound for bound, next_bound in pairwise(lower_bounds)
    ] + lower_bounds[-1:]
