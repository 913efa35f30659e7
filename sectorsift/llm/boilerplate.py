"""Remove boilerplate lines shared by many sites, such as menus, notices and licence text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from sectorsift.common.joins import lookup_join
from sectorsift.common.scratch import spill
from sectorsift.llm.columns import WHITE_SPACE, let

MIN_SITES = 10
SKETCH_BITS = 10
# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_MARGIN_SIGMAS = 8


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    count_as: str | None = "n_lines_removed",
    copies_once: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` sites from `text`, storing the number removed in `count_as`.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are kept, and repeats
    within a single site count only once. Rows with a null site are cleaned but do not contribute to
    the site count.

    An article mirrored on enough sites would lose every line. With `copies_once`, identical texts count only for
    the site with the lowest `doc_id` (nulls first), so the article is kept and can be deduplicated as a whole.

    All rows are kept, even if their text ends up empty; null text stays null. Other columns pass through.
    """
    lines = spill(
        _hash_lines_of_distinct_texts(docs, site_col)
        if copies_once
        else _hash_lines(docs, site_col)
    )
    boilerplate = find_boilerplate_lines(lines, min_sites, sketch_bits)
    matches_by_digest = lookup_join(lines, boilerplate, ["line"], "left_semi").groupBy(
        "digest"
    )
    # Wrap each row in a struct so that input column names cannot collide with the helper columns.
    rows = docs.select(struct("*").alias("row"), _text_digest().alias("digest"))
    rows = lookup_join(
        rows,
        matches_by_digest.agg(collect_set("position").alias("cut")),
        ["digest"],
        "left",
    )

    def drop_matched_lines(text_lines: Column) -> Column:
        retained_positions = array_except(sequence(lit(0), size(text_lines) - 1), "cut")
        return concat_ws(
            "\n", transform(retained_positions, lambda position: text_lines[position])
        )

    text = when(isnull("cut"), col("row.text")).otherwise(
        let(split("row.text", "\n"), drop_matched_lines)
    )
    cleaned = col("row").withField("text", text)
    if count_as:
        cleaned = cleaned.withField(
            count_as, coalesce(array_size("cut"), lit(0)).cast("long")
        )
    return rows.select(cleaned.alias("row")).select("row.*")


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each `line` that has at least `min_sites` distinct `site` values.

    Each task shuffles one HyperLogLog sketch per line, so a very frequent line costs no more than a rare
    one. Exact distinct counts are computed only for lines whose estimate is close to the threshold.
    """
    margin = max(
        1.0, min_sites * _SKETCH_MARGIN_SIGMAS * 1.04 / math.sqrt(1 << sketch_bits)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    estimates = lines.groupBy("line").agg(estimate.alias("estimate"))
    estimates = spill(estimates.filter(col("estimate") >= min_sites - margin))
    is_above_margin = col("estimate") > min_sites + margin
    borderline = lookup_join(
        lines, estimates.filter(~is_above_margin).select("line"), ["line"], "left_semi"
    )
    exact_counts = borderline.groupBy("line").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(col("n_sites") >= min_sites)
    return (
        estimates.filter(is_above_margin).select("line").union(confirmed.select("line"))
    )


def _hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    keyed = docs.select(_text_digest().alias("digest"), _site_hash(site_col), "text")
    lines = keyed.select(
        "digest", "site", posexplode(split("text", "\n")).alias("position", "line")
    )
    return lines.withColumn("line", _line_hash(col("line"))).filter(_is_not_blank())


def _hash_lines_of_distinct_texts(docs: DataFrame, site_col: str) -> DataFrame:
    """Like `_hash_lines`, for the first copy of each text, preferring non-null sites. Only hashes are shuffled."""
    hashes = transform(split("text", "\n"), _line_hash).alias("hashes")
    doc_struct = struct(isnull(site_col), "doc_id", _site_hash(site_col), hashes).alias(
        "copy"
    )
    deduped = (
        docs.select(_text_digest().alias("digest"), doc_struct)
        .groupBy("digest")
        .agg(F.min("copy").alias("first"))
    )
    lines = deduped.select(
        "digest", "first.site", posexplode("first.hashes").alias("position", "line")
    )
    return lines.filter(_is_not_blank())


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(WHITE_SPACE)))


def _is_not_blank() -> Column:
    return col("line") != _line_hash(lit(""))


def _site_hash(site_col: str) -> Column:
    return when(isnotnull(site_col), xxhash64(site_col)).alias("site")


def _text_digest() -> Column:
    return unhex(md5("text"))
