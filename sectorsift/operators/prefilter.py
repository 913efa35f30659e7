"""A blocked Bloom filter for compact membership tests on very large hash lists, built and probed as a table.

Each hash sets eight bits in one 64-bit word. At three bytes per hash, the false positive rate is about 0.1%.
Each row holds a shard of words. The table is broadcast if it is small enough, and otherwise joined by shard.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, count, expr, lit, pmod, xxhash64

from sectorsift.common.joins import lookup_join
from sectorsift.common.scratch import checkpoint_with_metrics
from sectorsift.functions import columns as C
from sectorsift.operators.hash_lists import normalize_hashes

BYTES_PER_HASH = 3
WORDS_PER_SHARD = 1024


def build_prefilter(known_hashes: DataFrame) -> DataFrame:
    """Build the filter from all well-formed hashes, regardless of verdict, as `n_shards`, `shard`, `words` rows."""
    valid_hashes = (
        normalize_hashes(known_hashes)
        .filter(C.full_match(col("md5"), C.MD5))
        .select("md5")
        .distinct()
    )
    valid_hashes, metrics = checkpoint_with_metrics(valid_hashes, n_hashes=count("*"))
    n_shards = max(
        1, ceil(metrics["n_hashes"] * BYTES_PER_HASH / (8 * WORDS_PER_SHARD))
    )
    empty_words = known_hashes.sparkSession.range(
        n_shards * WORDS_PER_SHARD
    ).selectExpr("id AS word_no", "0L AS bits")
    hex_words = "transform(sort_array(collect_list(struct(word_no, bits))), word -> lpad(hex(word.bits), 16, '0'))"
    return (
        empty_words.union(valid_hashes.select(_word_index(lit(n_shards)), _bit_mask()))
        .groupBy("word_no")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(
            expr(f"{n_shards}L AS n_shards"),
            expr(f"word_no div {WORDS_PER_SHARD} AS shard"),
        )
        .agg(expr(f"unhex(array_join({hex_words}, '')) AS words"))
    )


def probe_prefilter(hashes: DataFrame, prefilter: DataFrame) -> DataFrame:
    """Add `maybe_known` to rows with a lowercase `md5`. False positives are possible, but false negatives are not."""
    word_index = _word_index(lit(prefilter.select("n_shards").first().n_shards))
    probes = hashes.withColumn("word_no", word_index).withColumn(
        "shard", expr(f"word_no div {WORDS_PER_SHARD}")
    )
    word = expr(
        f"bigint(conv(hex(substring(words, 8 * (word_no % {WORDS_PER_SHARD}) + 1, 8)), 16, -10))"
    )
    maybe_known = (word.bitwiseAND(_bit_mask()) == _bit_mask()).alias("maybe_known")
    return lookup_join(probes, prefilter.select("shard", "words"), ["shard"]).select(
        *hashes.columns, maybe_known
    )


def _word_index(n_shards: Column) -> Column:
    return pmod(xxhash64("md5"), n_shards.cast("bigint") * WORDS_PER_SHARD)


def _bit_mask() -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(1, md5), {6 * n}) & 63))"
            for n in range(8)
        )
    )
