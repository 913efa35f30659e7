"""From raw documents to training tokens: filter, strip boilerplate, deduplicate, decontaminate, tokenise.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables.
All stages but the last preserve their input columns, regardless of name. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from sectorsift.common.joins import lookup_join
from sectorsift.common.scratch import spill
from sectorsift.llm import bpe
from sectorsift.llm.boilerplate import remove_boilerplate
from sectorsift.llm.columns import WORD
from sectorsift.llm.decontamination import find_leaks
from sectorsift.llm.jaccard_join import deduplicate_documents
from sectorsift.llm.plans import load_vocabulary
from sectorsift.llm.quality_rules import verdict
from sectorsift.llm.tables import read_documents, read_table
from sectorsift.session import build_session


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return docs.filter(verdict()["kept"])


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, then drop documents with null text or no remaining words.

    Duplicate texts count as one source, so a widely mirrored article survives to be deduplicated in the next stage.
    """
    cleaned_df = remove_boilerplate(docs, count_as=None, copies_once=True).filter(
        col("text").rlike(WORD)
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Identical rows collapse to one and rows with a null id are dropped. Texts without words never match other texts.
    """
    return deduplicate_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak an item from the `benchmark` table. Rows with a null id or text are kept."""
    contaminated_ids_df = (
        find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
        .select("doc_id")
        .distinct()
    )
    return lookup_join(docs, contaminated_ids_df, ["doc_id"], "left_anti")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token count, `token_ids`, and the SHA-256 of the decoded text.

    Null or empty text produces no tokens. All other columns are dropped.
    """
    vocabulary = load_vocabulary()
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary, inline=True), vocabulary)
    return decoded_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "sha2(text, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
