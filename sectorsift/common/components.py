"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count_if, expr, size

from sectorsift.common.joins import lookup_join
from sectorsift.common.scratch import checkpoint_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the `root` of its connected component.

    Each batch of edges is contracted to one root per local component. A node assigned several roots
    links them, forming a smaller graph of roots for the next iteration. Roots are chosen by a hash that is
    reseeded on every iteration, so even a long chain shrinks by a constant factor each time.
    """
    edges_df, levels = edges_df.toDF("a", "b"), []
    node_type = edges_df.schema["a"].dataType.simpleString()
    for seed in count():
        ranked_df = edges_df.selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
        )
        labels_df = (
            # Sort so a retried task forms the same batches, making output from different attempts safe to mix.
            ranked_df.sortWithinPartitions("a", "b")
            .mapInArrow(_collapse_batches, f"node {node_type}, root {node_type}")
            # A node has at most one root per batch of edges, regardless of its degree.
            .groupBy("node")
            .agg(
                expr(f"min_by(root, xxhash64(root, {seed})) AS root"),
                collect_set("root").alias("roots"),
            )
        )
        labels_df, metrics = checkpoint_with_metrics(
            labels_df, n_links=count_if(size("roots") > 1)
        )
        levels.append(labels_df.select("node", "root"))
        if not metrics["n_links"]:
            break
        edges_df = labels_df.selectExpr(
            "root AS a", "explode(array_remove(roots, root)) AS b"
        ).hint("rebalance", "a")
    roots_df = levels.pop()
    while levels:
        joined_df = lookup_join(
            levels.pop(), roots_df.toDF("root", "final_root"), ["root"], "left"
        )
        roots_df = joined_df.selectExpr("node", "coalesce(final_root, root) AS root")
    return roots_df


def _collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        endpoints = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), np.int64)
        ranks[endpoints] = np.concatenate([batch["rank_a"], batch["rank_b"]])
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[endpoints], 2)
        parents = np.arange(len(ranks))
        while (parents[a] != parents[b]).any():
            np.minimum.at(
                parents,
                np.maximum(parents[a], parents[b]),
                np.minimum(parents[a], parents[b]),
            )
            while (parents != parents[parents]).any():
                parents = parents[parents]
        nodes = encoded.dictionary.take(rank_order)
        yield pa.record_batch({"node": nodes, "root": nodes.take(parents)})
