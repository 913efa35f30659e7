"""Build and analyze the contact graph, which links addresses at nearby byte offsets, as in one mail header."""

from __future__ import annotations

import heapq
from collections import defaultdict
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from sectorsift.common.arrow import to_batch
from sectorsift.common.joins import Lookup, lookup_join, skew_join
from sectorsift.common.scratch import checkpoint, spill_measured
from sectorsift.operators.watchlists import normalize_terms

MAX_CONTACT_DISTANCE = 256
EDGES_PER_SHARD = 100_000
EDGES_PER_BLOCK = 500_000

_BLOCK_BYTES = 64 << 10
_ITERATIONS_PER_CHECKPOINT = 5
_ROUTE_SCHEMA = "address string, hops int, nearest_watched string"


def build_contact_edges(
    emails: DataFrame, max_distance: int = MAX_CONTACT_DISTANCE
) -> DataFrame:
    """Return one edge per pair of addresses found within `max_distance` bytes of each other in the same buffer.

    Buffers are partitioned and sorted in blocks that overlap the start of the next block. Each offset has at
    most one finding, so a finding pairs with at most `max_distance` later ones.
    """
    blocks = f"sequence(greatest(byte_offset - {max_distance:d}, 0) div {_BLOCK_BYTES}, byte_offset div {_BLOCK_BYTES})"
    lookahead = (
        Window.partitionBy("path", "recursion_prefix", "block")
        .orderBy("byte_offset")
        .rangeBetween(1, max_distance)
    )
    return (
        emails.withColumn("block", explode(expr(blocks)))
        .withColumn("partners", collect_list("address").over(lookahead))
        .filter(f"block = byte_offset div {_BLOCK_BYTES}")
        .select("path", "address", explode("partners").alias("partner"))
        .filter("address != partner")
        .groupBy(
            least("address", "partner").alias("address_a"),
            greatest("address", "partner").alias("address_b"),
        )
        .agg(count("*").alias("n_pairs"), count_distinct("path").alias("n_images"))
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge from `build_contact_edges` into two directed links of `address`, `neighbour` and `weight`."""
    endpoints = (
        "stack(2, address_a, address_b, address_b, address_a) AS (address, neighbour)"
    )
    return edges.selectExpr(endpoints, "n_pairs AS weight")


def _index_graph(edges: DataFrame) -> tuple[Lookup, DataFrame]:
    """Replace addresses with numeric node IDs, which makes iterations several times cheaper.

    The nodes have an `address`, its ID `node`, `n_neighbours` and `strength` (weighted degree).
    The links have a `node`, its `neighbour`, a `weight`, and the node's `n_neighbours` and `strength`.
    """
    links = symmetrize_edges(
        checkpoint(edges.select("address_a", "address_b", "n_pairs"))
    )
    degrees = links.groupBy("address").agg(
        count("*").alias("n_neighbours"), F.sum("weight").alias("strength")
    )
    nodes = Lookup(degrees.withColumn("node", monotonically_increasing_id()))
    reversed_links = nodes.join_to(links, ["address"]).selectExpr(
        "neighbour AS address", "node AS neighbour", "weight"
    )
    return nodes, nodes.join_to(reversed_links, ["address"]).drop("address")


def compute_pagerank(
    edges: DataFrame,
    n_iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each address's weighted PageRank `score` and neighbour count.

    To avoid join skew, the links of a high-degree address are sharded and its score is replicated
    to each shard, so no single task processes an entire hub in every iteration.
    """
    nodes, links = _index_graph(edges)
    n_shards = f"ceil(n_neighbours / {links_per_shard:d})"
    hubs = Lookup(
        nodes.table.selectExpr("node", f"{n_shards} AS n_shards").filter("n_shards > 1")
    )
    shard = f"pmod(xxhash64(neighbour), {n_shards}) AS shard"
    links = checkpoint(
        links.selectExpr("node", shard, "neighbour", "weight / strength AS share")
    )

    uniform_score = 1 / max(nodes.n_rows, 1)
    new_score = expr(
        f"{(1 - damping) * uniform_score!r}D + {damping!r}D * sum(score * share) AS score"
    )
    scores = nodes.table.select("node", lit(uniform_score).alias("score"))
    for iteration in range(1, n_iterations + 1):
        join_key = ["node"]
        if not hubs.is_empty:
            shards = expr("explode(sequence(0, coalesce(n_shards, 1) - 1))")
            scores = hubs.join_to(scores, join_key, "left").withColumn("shard", shards)
            join_key = ["node", "shard"]
        scores = (
            links.join(scores.hint("shuffle_hash"), join_key)
            .groupBy(col("neighbour").alias("node"))
            .agg(new_score)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.join_to(scores, ["node"]).select("address", "n_neighbours", "score")


def compute_watchlist_distance(
    edges: DataFrame,
    watch_terms: DataFrame,
    links_per_block: int = EDGES_PER_BLOCK,
    min_blocks: int = 1,
) -> DataFrame:
    """Return the shortest-path `hops` from each reachable address to its `nearest_watched` address.

    Links are hash-partitioned into blocks of bounded size. In each pass, every block extends the newest routes
    as far as its local links allow, which settles at least one more hop. Links of settled addresses are pruned,
    so after the few passes that cover the graph's core, the remaining long chains fit in few blocks and resolve
    quickly. At least `min_blocks` are used while each pass doubles the routes or prunes a quarter of the links.
    """
    links, metrics = spill_measured(
        symmetrize_edges(edges).drop("weight"), n=count("*")
    )
    watched = normalize_terms(watch_terms, "address").selectExpr("term AS address")
    sources = (
        lookup_join(links, watched, ["address"], "left_semi")
        .select("address")
        .distinct()
    )
    routes = Lookup(
        sources.selectExpr(
            "address", "0 AS hops", "address AS nearest_watched", "true AS is_new"
        )
    )
    while True:
        n_links, n_routes = metrics["n"], routes.n_rows
        n_blocks = max(ceil(n_links / links_per_block), min_blocks)
        block_id = pmod(xxhash64("address", "neighbour"), n_blocks).cast("int")
        blocks = routes.join_to(links, ["address"], "left").withColumn(
            "block", block_id
        )
        # Force one task per block; Spark would otherwise coalesce small partitions.
        blocks = blocks.repartitionById(n_blocks, "block").groupBy("block")
        new_routes = blocks.applyInArrow(_extend_routes, _ROUTE_SCHEMA).withColumn(
            "is_new", lit(True)
        )
        shortest = (
            routes.table.withColumn("is_new", lit(False))
            .union(new_routes)
            .groupBy("address")
        )
        shortest = shortest.agg(
            expr("min(struct(hops, nearest_watched, is_new)) AS route")
        )
        routes = Lookup(shortest.select("address", "route.*"))
        frontier_hops = routes.table.filter("is_new").agg(F.min("hops")).first()[0]
        if frontier_hops is None or n_blocks == 1:
            return routes.table.drop("is_new")
        settled = routes.table.filter(col("hops") < frontier_hops).select("address")
        links, metrics = spill_measured(
            skew_join(links, settled, ["address"], "left_anti"), n=count("*")
        )
        if routes.n_rows < 2 * n_routes and metrics["n"] > 0.75 * n_links:
            min_blocks = 1


def _extend_routes(links: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm from the new routes over this block's links and return the improved routes."""
    neighbours = defaultdict(list)
    best_routes = {}
    queue = []
    columns = (
        links[name].to_pylist()
        for name in ("address", "neighbour", "hops", "nearest_watched", "is_new")
    )
    for address, neighbour, hops, source, is_new in zip(*columns):
        neighbours[address].append(neighbour)
        if hops is not None:
            best_routes[address] = hops, source
        if is_new:
            queue.append((hops + 1, source, neighbour))
    heapq.heapify(queue)
    improved = []
    while queue:
        hops, source, address = heapq.heappop(queue)
        if address not in best_routes or (hops, source) < best_routes[address]:
            best_routes[address] = hops, source
            improved.append((address, hops, source))
            for neighbour in neighbours[address]:
                heapq.heappush(queue, (hops + 1, source, neighbour))
    return pa.table(
        to_batch(improved, links.select(["address", "hops", "nearest_watched"]).schema)
    )
