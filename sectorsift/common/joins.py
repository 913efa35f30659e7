"""Skew-safe joins for data where one image, address or payload accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from sectorsift.common.scratch import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SHARD = 256
N_SALTS = 16


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it to `repartition` prevents AQE coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided join that spreads the hot keys of `df` across tasks.

    Adaptive query execution (AQE) splits skewed partitions only if neither input is already partitioned by
    the join key and nothing downstream relies on the join's partitioning. Adding a temporary join key
    ensures both. Without AQE skew handling, that key is a salt and `other` is replicated for each salt value.
    """
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    if all(
        df.sparkSession.conf.get(conf_key).lower() == "true" for conf_key in conf_keys
    ):
        left_key = right_key = F.hash(col(on[0]).cast("string"))
    else:
        left_key = pmod(F.hash(*df.columns), N_SALTS)
        right_key = expr(f"explode(sequence(0, {N_SALTS - 1}))")
    df, other = df.withColumn("_extra_key", left_key), other.withColumn(
        "_extra_key", right_key
    )
    return df.join(other, [*on, "_extra_key"], how).drop("_extra_key")


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, group_size_col: str
) -> DataFrame:
    """Perform a many-to-many inner join, where a small input can produce a very large output.

    `group_size_col` must be on both sides and is an upper bound on the left rows per key. These rows are salted
    into shards of about `ROWS_PER_SHARD`, and the partition count is fixed so Spark does not coalesce them.
    """
    n_shards = ceil(col(group_size_col) / ROWS_PER_SHARD)
    n_partitions = get_shuffle_partitions(left)
    on = [key, group_size_col, "_shard"]
    salted_df = left.withColumn(
        "_shard", pmod(xxhash64(*left.columns), n_shards)
    ).repartition(n_partitions, *on)
    replicated_df = right.withColumn(
        "_shard", explode(sequence(lit(0), n_shards - 1))
    ).repartition(n_partitions, *on)
    return salted_df.join(replicated_df.hint("merge"), on).drop("_shard")


class Lookup:
    """A lookup table that is materialized and measured once, for joining to much larger tables.

    It is broadcast if it fits within `MAX_BROADCAST_BYTES`, which avoids shuffling the large side.
    Otherwise the join falls back to `skew_join`.
    """

    def __init__(self, df: DataFrame):
        self.table, metrics = checkpoint_with_metrics(
            df, n_rows=count("*"), n_bytes=F.sum(_row_bytes(df))
        )
        self.n_rows = metrics["n_rows"]
        self.n_bytes = metrics["n_bytes"] or 0
        self.is_empty = not self.n_rows
        self.is_small = self.n_bytes <= MAX_BROADCAST_BYTES

    def join_to(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the lookup table to `df`, with `df` as the left side."""
        if self.is_small:
            return df.join(broadcast(self.table), list(on), how)
        return skew_join(df, self.table.hint("merge"), on, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` through a single-use `Lookup`."""
    return Lookup(lookup_df).join_to(df, on, how)


def _row_bytes(df: DataFrame) -> Column:
    fields = df.schema.fields
    size_exprs = [f"{16 * (len(fields) + 1)}L"]
    for field in fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(
                f"coalesce(octet_length(cast(`{field.name}` AS string)), 0)"
            )
    return expr(" + ".join(size_exprs))
