"""Detect communities in the contact graph by greedy modularity optimization."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct

from sectorsift.common.components import connected_components
from sectorsift.common.joins import Lookup, lookup_join, skew_join
from sectorsift.common.scratch import checkpoint_with_metrics, spill, spill_measured
from sectorsift.operators.contacts import symmetrize_edges

MIN_MODULARITY_GAIN = 0.02


def detect_address_communities(
    edges: DataFrame, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Return each address with its `strength` and `community`, labelled by the community's minimum address.

    Starting from singleton communities, alternate between merging communities and moving individual addresses
    (which corrects poor early merges) until the moves gain less than `min_gain`. Communities disconnected by
    moves are then split, which never lowers modularity. Hashing replaces randomness, so results are deterministic.
    """
    links, metrics = spill_measured(
        symmetrize_edges(edges).toDF("node", "neighbour", "weight"),
        total=F.sum("weight"),
    )
    total_weight = float(metrics["total"] or 1)
    members = (
        links.groupBy("node")
        .agg(F.sum("weight").alias("strength"))
        .withColumn("address", col("node"))
    )
    contracted, has_moved = links, False
    for round_no in count():
        members = _merge_communities(contracted, members, total_weight, min_gain)
        members, gain = _move_addresses(
            links, members, total_weight, min_gain, round_no
        )
        has_moved |= gain > 0
        if gain < min_gain:
            break
        contracted = _contract_graph(
            links, Lookup(members.selectExpr("address AS node", "node AS target"))
        )
    if has_moved:
        members = _split_disconnected(links, members)
    labels = members.groupBy("node").agg(F.min("address").alias("community"))
    return lookup_join(members, labels, ["node"]).select(
        "address", "strength", "community"
    )


def _merge_communities(
    links: DataFrame, members: DataFrame, total_weight: float, min_gain: float
) -> DataFrame:
    """Repeatedly merge each community into the neighbour with the highest modularity gain, provided that
    neighbour has greater strength and is not itself moving. The graph is contracted after each pass.
    """
    for pass_no in count():
        strengths = Lookup(links.groupBy("node").agg(F.sum("weight").alias("strength")))
        candidates, metrics = checkpoint_with_metrics(
            _find_best_neighbours(links, strengths, total_weight, pass_no),
            modularity=F.sum(
                col("inner") / total_weight - (col("strength") / total_weight) ** 2
            ),
            promised=F.sum("gain") * 2 / total_weight,
        )
        if not metrics["promised"] or (
            metrics["promised"] < min_gain and metrics["modularity"] > 0
        ):
            return spill(members)
        moves = Lookup(_filter_accepted_moves(candidates, total_weight, pass_no))
        members = _relabel_nodes(members, moves, "node")
        links = _contract_graph(links, moves)


def _move_addresses(
    links: DataFrame,
    members: DataFrame,
    total_weight: float,
    min_gain: float,
    round_no: int,
) -> tuple[DataFrame, float]:
    """Move addresses to their best community while modularity improves; return the best assignment and its gain."""
    best_members, modularities = members, []
    for pass_no in count():
        candidates, metrics = spill_measured(
            _find_best_communities(links, members, total_weight, pass_no),
            modularity=F.sum(col("staying") - col("strength") ** 2 / total_weight)
            / total_weight,
            promised=F.sum(greatest(expr("best.score - staying"), lit(0)))
            * 2
            / total_weight,
        )
        if modularities and metrics["modularity"] <= modularities[-1]:
            break
        best_members = members
        modularities = [*modularities, metrics["modularity"] or 0]
        if (metrics["promised"] or 0) < min_gain / 2:
            break
        # Skip some addresses in each pass; otherwise two neighbours could swap communities indefinitely.
        should_move = f"best.score > staying AND pmod(xxhash64(address, {round_no}, {pass_no}), 4) > 0"
        members = candidates.selectExpr(
            "address", "strength", f"if({should_move}, best.target, node) AS node"
        )
    return best_members, modularities[-1] - modularities[0]


def _find_best_communities(
    links: DataFrame, members: DataFrame, total_weight: float, pass_no: int
) -> DataFrame:
    """Score each address's modularity gain in its current (`staying`) and `best` neighbouring community."""
    community_strengths = members.groupBy("node").agg(
        F.sum("strength").cast("double").alias("size")
    )
    assignments = Lookup(skew_join(members, community_strengths, ["node"]))
    edges = assignments.join_to(
        links.toDF("address", "neighbour", "weight"), ["address"]
    )
    edges = (
        edges.groupBy("neighbour", "node", "size")
        .sum("weight")
        .toDF("address", "target", "target_size", "weight")
    )
    return (
        assignments.join_to(edges, ["address"])
        .groupBy("address", "strength", "node", "size")
        .agg(
            expr(
                f"sum(if(target = node, weight, 0)) - strength * (size - strength) / {total_weight} AS staying"
            ),
            expr(
                f"""max(struct(weight - strength * target_size / {total_weight} AS score, xxhash64(target, {pass_no}), target))
                FILTER (WHERE target != node) AS best"""
            ),
        )
    )


def _split_disconnected(links: DataFrame, members: DataFrame) -> DataFrame:
    labels = Lookup(members.selectExpr("address AS node", "node AS target"))
    edges = links.filter("node < neighbour").selectExpr(
        "node", "neighbour", "node AS a", "neighbour AS b"
    )
    internal = _relabel_nodes(
        _relabel_nodes(edges, labels, "node"), labels, "neighbour"
    ).filter("node = neighbour")
    roots = connected_components(internal.select("a", "b")).toDF("address", "root")
    return spill(
        members.join(roots, "address", "left").selectExpr(
            "address", "strength", "nvl(root, address) AS node"
        )
    )


def _contract_graph(links: DataFrame, node_mapping: Lookup) -> DataFrame:
    relabelled = _relabel_nodes(
        _relabel_nodes(links, node_mapping, "node"), node_mapping, "neighbour"
    )
    return spill(
        relabelled.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
    )


def _find_best_neighbours(
    links: DataFrame, strengths: Lookup, total_weight: float, pass_no: int
) -> DataFrame:
    """Return one row per community with its internal weight, best gain and proposed merge `target`, if any."""
    reversed_links = strengths.join_to(links, ["node"]).selectExpr(
        "neighbour AS node", "node AS neighbour", "weight", "strength AS other_strength"
    )
    gain = expr(f"weight - double(strength) * other_strength / {total_weight}")
    gains = strengths.join_to(reversed_links, ["node"]).withColumn("gain", gain)
    best_neighbours = gains.groupBy("node", "strength").agg(
        expr("sum(if(node = neighbour, weight, 0)) AS inner"),
        expr(
            """max(struct(gain, hash(node) ^ hash(neighbour), neighbour, other_strength, weight))
               FILTER (WHERE node != neighbour AND gain > 0) AS best"""
        ),
    )
    # Skip one community in sixteen per pass to break up chains in which every community proposes a move.
    should_move = f"""
        struct(strength, xxhash64(node), node) < struct(best.other_strength, xxhash64(best.neighbour), best.neighbour)
        AND pmod(xxhash64(node, {pass_no}), 16) > 0"""
    return best_neighbours.selectExpr(
        "node",
        "strength",
        "inner",
        "best.gain",
        "best.weight",
        f"if({should_move}, best.neighbour, NULL) AS target",
    )


def _filter_accepted_moves(
    candidates: DataFrame, total_weight: float, pass_no: int
) -> DataFrame:
    """Keep moves to a stationary target whose gain stays positive after its estimated growth from earlier moves."""
    targets = (
        candidates.groupBy(coalesce("target", "node").alias("host"))
        .agg(
            expr("sum(strength) FILTER (WHERE target IS NULL) AS staying"),
            expr("sum(strength) FILTER (WHERE target IS NOT NULL) AS arriving"),
        )
        .dropna()
        .withColumnRenamed("host", "target")
    )
    relative_rank = f"pmod(xxhash64({pass_no}, node), 1024) / 1024"
    return (
        lookup_join(candidates.filter("target IS NOT NULL"), targets, ["target"])
        .filter(
            f"weight > strength * (staying + {relative_rank} * (arriving - strength)) / {total_weight}"
        )
        .select("node", "target")
    )


def _relabel_nodes(df: DataFrame, node_mapping: Lookup, column: str) -> DataFrame:
    other_columns = [name for name in df.columns if name != column]
    keyed = df.select(col(column).alias("node"), struct(*other_columns).alias("others"))
    return node_mapping.join_to(keyed, ["node"], "left").select(
        coalesce("target", "node").alias(column), "others.*"
    )
