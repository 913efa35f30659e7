"""Query plans for graph analysis of archived images and their addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorsift.operators import archive, communities, contacts, correlation, similarity
from sectorsift.plans.archive import IMAGE_ADDRESSES_SQL, LATEST_EMAILS_SQL
from sectorsift.sources.tables import read_table


def _read_archive(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "archived_findings")


def linked_images(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of images that share rare addresses, which suggests that their users knew each other."""
    return correlation.find_linked_images(
        archive.image_addresses(_read_archive(spark, tables))
    )


LINKED_IMAGES_SQL = f"""
WITH rare AS (SELECT *, count(*) OVER (PARTITION BY address) AS n FROM ({IMAGE_ADDRESSES_SQL}) QUALIFY n <= 10)
SELECT a.path AS path_a, b.path AS path_b, count(*) AS n_shared, sum(1 / a.n) AS link_score
FROM rare a JOIN rare b ON a.address = b.address AND a.path < b.path GROUP BY ALL HAVING n_shared >= 2
"""


def image_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group images linked by shared rare addresses into connected components."""
    return correlation.group_linked_images(_read_archive(spark, tables))


def similar_images(spark: SparkSession, tables: str) -> DataFrame:
    """Find near-duplicate images, such as backups or copies, by the Jaccard similarity of their address sets."""
    return similarity.find_similar_images(
        archive.image_addresses(_read_archive(spark, tables))
    )


SIMILAR_IMAGES_SQL = f"""
WITH held AS ({IMAGE_ADDRESSES_SQL}),
     uncommon AS (FROM held
                  QUALIFY 4 * count(*) OVER (PARTITION BY address) <= (SELECT count(DISTINCT path) FROM held)),
     sized AS (SELECT *, count(*) OVER (PARTITION BY path) AS n FROM uncommon QUALIFY n >= 5)
SELECT a.path AS path_a, b.path AS path_b, count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.address = b.address AND a.path < b.path
GROUP BY a.path, b.path, a.n, b.n HAVING similarity >= 0.5
"""


def address_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Build the contact graph's edges from pairs of addresses that co-occur at nearby byte offsets."""
    return contacts.build_contact_edges(
        archive.latest_emails(_read_archive(spark, tables))
    )


ADDRESS_NEIGHBOURS_SQL = f"""
WITH emails AS ({LATEST_EMAILS_SQL})
SELECT a.address AS address_a, b.address AS address_b, count(*) AS n_pairs, count(DISTINCT path) AS n_images
FROM emails a JOIN emails b USING (path, recursion_prefix)
WHERE a.address < b.address AND abs(a.byte_offset - b.byte_offset) <= 256 GROUP BY ALL
"""


def address_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the PageRank of each address in the contact graph."""
    return contacts.compute_pagerank(address_neighbours(spark, tables))


def watchlist_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the number of hops from each address to the nearest watchlist address in the contact graph."""
    edges = address_neighbours(spark, tables)
    terms = read_table(spark, tables, "watch_terms")
    return contacts.compute_watchlist_distance(
        edges, terms, min_blocks=spark.sparkContext.defaultParallelism
    )


def address_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Detect communities of frequently co-occurring addresses in the contact graph."""
    return communities.detect_address_communities(address_neighbours(spark, tables))
