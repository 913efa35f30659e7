"""Graphs and greedy choices over the archive, against plain Python. Handmade addresses are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark import TaskContext

from sectorsift.common import components
from sectorsift.operators import (
    communities,
    contacts,
    identities,
    mailboxes,
    similarity,
)
from sectorsift.operators import archive as archive_operators
from sectorsift.plans import archive, networks
from sectorsift.sources.tables import read_table
from tests import brute_force
from tests.builders import make_archived_finding
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    group_rows,
    rows_of,
    table_rows,
)

EDGES_SCHEMA = "address_a string, address_b string, n_pairs bigint"


def build_adjacency_map(edges) -> dict[str, dict[str, int]]:
    graph = defaultdict(dict)
    for a, b, weight, *_ in edges:
        graph[a][b] = graph[b][a] = weight
    return graph


def compute_shortest_distances(graph, source, allowed_nodes=None) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in graph.get(node, ()):
            if neighbour not in distances and (
                allowed_nodes is None or neighbour in allowed_nodes
            ):
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def assert_ranks(ranks_df, graph):
    strengths = {node: sum(neighbours.values()) for node, neighbours in graph.items()}
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        scores = {
            node: 0.15 / len(graph)
            + 0.85
            * sum(
                scores[other] * neighbours[other] / strengths[other]
                for other in neighbours
            )
            for node, neighbours in graph.items()
        }
    assert_same_rows(
        ranks_df, [(node, len(graph[node]), score) for node, score in scores.items()]
    )


def validate_and_compute_modularity(assignments, graph) -> float:
    assert_same_rows(
        [row[:2] for row in assignments],
        [(node, sum(neighbours.values())) for node, neighbours in graph.items()],
    )
    total_strength = sum(row.strength for row in assignments)
    modularity = 0.0
    for community_id, rows in group_rows(
        assignments, lambda row: row.community
    ).items():
        members = {row.address for row in rows}
        assert (
            community_id == min(members)
            and set(compute_shortest_distances(graph, community_id, members)) == members
        )
        internal_weight = sum(
            weight
            for node in members
            for other, weight in graph[node].items()
            if other in members
        )
        modularity += (
            internal_weight / total_strength
            - (sum(row.strength for row in rows) / total_strength) ** 2
        )
    return modularity


def test_image_groups_match_connected_components(spark, tables):
    graph = build_adjacency_map(rows_of(networks.linked_images(spark, tables)))
    groups = {
        row.path: compute_shortest_distances(graph, row.path)
        for row in table_rows(tables, "archived_findings")
    }
    expected = [(path, min(group), len(group)) for path, group in groups.items()]
    assert_same_rows(networks.image_groups(spark, tables), expected)


def test_connected_components_handles_long_chain_hub_and_random_edges(
    spark, as_if_large
):
    rng = random.Random(2)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}", 1) for n in range(1500)]
    edges += [("hub", f"leaf{n}", 1) for n in range(1000)]
    edges += [
        (f"x{rng.randrange(900)}", f"x{rng.randrange(900)}", 1) for _ in range(500)
    ] + [("loop", "loop", 1)]
    rng.shuffle(edges)
    assignments = rows_of(
        components.connected_components(
            spark.createDataFrame(edges, EDGES_SCHEMA).drop("n_pairs")
        )
    )
    graph = build_adjacency_map(edges)
    assert sorted(row.node for row in assignments) == sorted(graph)
    for root, rows in group_rows(assignments, lambda row: row.root).items():
        assert {row.node for row in rows} == set(
            compute_shortest_distances(graph, root)
        )


def test_address_rank_matches_reference_pagerank(spark, tables):
    assert_ranks(
        networks.address_rank(spark, tables),
        build_adjacency_map(rows_of(networks.address_neighbours(spark, tables))),
    )


def test_sharding_hubs_preserves_pagerank(spark, as_if_large):
    edges = [("hub", f"leaf{n}", n + 1) for n in range(40)] + [
        (f"leaf{n}", f"leaf{n + 7}", 2) for n in range(50)
    ]
    assert_ranks(
        contacts.compute_pagerank(
            spark.createDataFrame(edges, EDGES_SCHEMA), links_per_shard=2
        ),
        build_adjacency_map(edges),
    )


def test_watchlist_distance_matches_bfs(spark, tables):
    graph = build_adjacency_map(rows_of(networks.address_neighbours(spark, tables)))
    sources = {term for _, term in brute_force.terms(tables, "address")} & set(graph)
    routes = [
        (node, hops, source)
        for source in sources
        for node, hops in compute_shortest_distances(graph, source).items()
    ]
    assert routes
    assert_same_rows(
        networks.watchlist_distance(spark, tables),
        map(min, group_rows(routes, lambda row: row[0]).values()),
    )


@pytest.mark.parametrize(
    "n_hops, links_per_block, max_passes", [(200, 1000, 1), (200, 600, 6), (6, 100, 8)]
)
def test_watchlist_distance_converges_on_chain_within_max_passes(
    spark, monkeypatch, n_hops, links_per_block, max_passes
):
    spill_calls = []
    original_spill = contacts.spill_measured
    monkeypatch.setattr(
        contacts,
        "spill_measured",
        lambda df, **metrics: spill_calls.append(1) or original_spill(df, **metrics),
    )
    edges = [(f"n{n}", f"n{n + 1}", 1) for n in range(n_hops)] + [
        ("n0", f"leaf{n}", 1) for n in range(150)
    ]
    terms_df = make_df(spark, "watch_terms", [(1, "address", "n0")])
    routes_df = contacts.compute_watchlist_distance(
        spark.createDataFrame(edges, EDGES_SCHEMA), terms_df, links_per_block
    )
    assert_same_rows(
        routes_df,
        [
            (node, hops, "n0")
            for node, hops in compute_shortest_distances(
                build_adjacency_map(edges), "n0"
            ).items()
        ],
    )
    assert len(spill_calls) <= max_passes


def test_watchlist_distance_partitions_small_graph_until_only_chain_remains(
    spark, monkeypatch, tmp_path
):
    original_extend_routes = contacts._extend_routes

    def spy_extend_routes(block_edges):
        (tmp_path / f"{TaskContext.get().taskAttemptId()}-{len(block_edges)}").touch()
        return original_extend_routes(block_edges)

    monkeypatch.setattr(contacts, "_extend_routes", spy_extend_routes)
    edges = [(f"n{n}", f"n{n + 1}", 1) for n in range(100)] + [
        ("n0", f"leaf{n}", 1) for n in range(900)
    ]
    terms_df = make_df(spark, "watch_terms", [(1, "address", "n0")])
    routes_df = contacts.compute_watchlist_distance(
        spark.createDataFrame(edges, EDGES_SCHEMA), terms_df, min_blocks=4
    )
    assert_same_rows(
        routes_df,
        [
            (node, hops, "n0")
            for node, hops in compute_shortest_distances(
                build_adjacency_map(edges), "n0"
            ).items()
        ],
    )
    task_ids, block_sizes = zip(
        *(map(int, file.name.split("-")) for file in tmp_path.iterdir())
    )
    assert 4 < len(set(task_ids)) == len(task_ids) <= 21 and max(block_sizes) < len(
        edges
    )


@pytest.mark.parametrize(
    "n_circles, size, share_between", [(20, 500, 0.145), (30, 600, 0.16)]
)
def test_sparse_noisy_communities_meet_modularity_threshold(
    spark, n_circles, size, share_between
):
    rng, pairs = random.Random(n_circles), set()
    while len(pairs) < 4 * n_circles * size:
        source_community, other_community = rng.sample(range(n_circles), 2)
        community_pair = source_community, (
            other_community if rng.random() < share_between else source_community
        )
        pairs.add(
            tuple(
                sorted(
                    f"{community}.{member}"
                    for community, member in zip(
                        community_pair, rng.sample(range(size), 2)
                    )
                )
            )
        )
    edges = [(*pair, 1) for pair in sorted(pairs)]
    assignments = rows_of(
        communities.detect_address_communities(
            spark.createDataFrame(edges, EDGES_SCHEMA)
        )
    )
    assert (
        validate_and_compute_modularity(assignments, build_adjacency_map(edges)) >= 0.75
    )


def test_contact_graph_communities_meet_modularity_threshold(spark, sample_tables):
    graph = build_adjacency_map(
        rows_of(networks.address_neighbours(spark, sample_tables))
    )
    assert (
        validate_and_compute_modularity(
            rows_of(networks.address_communities(spark, sample_tables)), graph
        )
        >= 0.7
    )


@pytest.mark.parametrize(
    "edges, at_least",
    [
        ([(f"n{n}", f"n{n + 1}", 1000 + n) for n in range(200)], 0.8),
        ([(f"n{a}", f"n{b}", 1) for a, b in combinations(range(7), 2)], 0),
        ([("hub", f"n{n}", 1) for n in range(60)], 0),
    ],
    ids=["rising chain", "clique", "star"],
)
def test_community_detection_handles_pathological_graphs(spark, edges, at_least):
    assignments = rows_of(
        communities.detect_address_communities(
            spark.createDataFrame(edges, EDGES_SCHEMA)
        )
    )
    assert (
        validate_and_compute_modularity(assignments, build_adjacency_map(edges))
        >= at_least
    )


def test_detects_planted_communities_regardless_of_row_order(spark, as_if_large):
    edges = [
        (f"c{community}.{a}", f"c{community}.{b}", 3)
        for community in range(12)
        for a, b in combinations(range(5), 2)
    ]
    edges += [
        (f"c{community}.0", f"c{(community + 1) % 12}.1", 1) for community in range(12)
    ]
    forward_df, reversed_df = (
        spark.createDataFrame(rows, EDGES_SCHEMA) for rows in (edges, edges[::-1])
    )
    forward_result, reversed_result = (
        rows_of(communities.detect_address_communities(df))
        for df in (forward_df, reversed_df)
    )
    assert (
        validate_and_compute_modularity(forward_result, build_adjacency_map(edges))
        >= 0.85
    )
    assert_same_rows(forward_result, reversed_result)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_find_similar_images_returns_all_pairs_meeting_threshold(
    spark, as_if_large, threshold
):
    rng = random.Random(4)
    address_books = [rng.sample(range(400), rng.randrange(4, 30)) for _ in range(40)]
    images = {
        f"i{n}": set(
            rng.choice(address_books)[rng.randrange(3) :]
            + rng.sample(range(400), rng.choice([0, 0, 3, 9]))
        )
        for n in range(200)
    }
    scored_pairs = [
        (
            a,
            b,
            len(images[a] & images[b]),
            len(images[a] & images[b]) / len(images[a] | images[b]),
        )
        for a, b in combinations(
            sorted(path for path in images if len(images[path]) >= 5), 2
        )
    ]
    image_addresses = [
        (path, str(address))
        for path, addresses in images.items()
        for address in addresses | {"everywhere"}
    ]
    similar_df = similarity.find_similar_images(
        spark.createDataFrame(image_addresses, "path string, address string"), threshold
    )
    assert_same_rows(
        similar_df, [pair for pair in scored_pairs if pair[3] >= threshold]
    )


def test_find_similar_images_prunes_candidates_for_frequent_addresses(
    spark, monkeypatch
):
    candidate_dfs = []
    original_candidates = similarity._candidates
    monkeypatch.setattr(similarity, "WIDESPREAD_IMAGES", 16)
    monkeypatch.setattr(
        similarity,
        "_candidates",
        lambda *args: candidate_dfs.append(original_candidates(*args))
        or candidate_dfs[0],
    )
    rng = random.Random(5)
    images = [rng.sample(range(150), 12) for _ in range(500)]
    images += [addresses[2:] for addresses in images[:20]]
    image_addresses = [
        (f"{n:03}", str(address))
        for n, addresses in enumerate(images)
        for address in addresses
    ]
    similar_df = similarity.find_similar_images(
        spark.createDataFrame(image_addresses, "path string, address string")
    )
    assert_same_rows(
        similar_df, [(f"{n:03}", str(500 + n), 10, 10 / 12) for n in range(20)]
    )
    assert candidate_dfs[0].count() < 2 * len(images)


def test_address_regions_merge_across_block_boundaries(spark, tables):
    emails_df = archive_operators.latest_emails(
        read_table(spark, tables, "archived_findings")
    )
    assert_matches_sql(
        mailboxes.find_address_regions(emails_df, block_bytes=3000),
        archive.ADDRESS_REGIONS_SQL,
        tables,
    )


def test_review_order_matches_greedy_max_coverage(spark, tables):
    addresses_by_path = defaultdict(set)
    for row in table_rows(tables, "archived_findings"):
        if row.artifact_class == "email" and row.artifact is not None:
            addresses_by_path[row.path].add(row.artifact.lower())
    expected = []
    for case_id, images in group_rows(
        table_rows(tables, "disk_images"), lambda image: image.case_id
    ).items():
        covered = set()
        for pick_no in range(1, 6):
            negated_gain, path = min(
                (-len(addresses_by_path[image.path] - covered), image.path)
                for image in images
            )
            covered |= addresses_by_path[path]
            if negated_gain and case_id is not None:
                expected.append((case_id, pick_no, path, -negated_gain, len(covered)))
    assert_same_rows(archive.review_order(spark, tables), expected)


def test_resolve_identities_merges_aliases_and_separates_distinct_people(spark):
    jane = "jane.doe@corp.test"
    aliases_by_identity = {
        jane: [
            "Jane_Doe@Mail.Corp.Test",
            "jane.doe+shop@corp.test",
            "ne.doe@corp.test",
            "jane.doe@corp.te",
        ],
        **{
            address: []
            for address in (
                "support@a.test",
                "support@b.test",
                "loading@2x.png",
                "loading@3x.png",
            )
        },
        **{
            address: []
            for address in (
                "ann@a.test",
                "joann@a.test",
                "ben@a.test",
                "eben@a.test",
                "ruben@a.test",
            )
        },
    }
    aliases_by_identity[jane] += ["jane.doe@corp.tes", "doe-jane@home.test"]
    occurrences = [
        ("/a", address)
        for identity, aliases in aliases_by_identity.items()
        for address in [identity, identity, *aliases]
    ]
    occurrences += [
        ("/b", "ann@a.test"),
        ("/b", "jane.doe@elsewhere.test"),
        ("/b", None),
    ]
    rows = [
        make_archived_finding(path, n, address)
        for n, (path, address) in enumerate(occurrences)
    ]
    resolved = rows_of(
        identities.resolve_identities(make_df(spark, "archived_findings", rows * 2))
    )
    aliases_by_identity["jane.doe@elsewhere.test"] = []
    expected = [
        (address.lower(), identity, len(aliases) + 1)
        for identity, aliases in aliases_by_identity.items()
        for address in [identity, *aliases]
    ]
    assert_same_rows(
        [(row.address, row.identity, row.n_addresses) for row in resolved], expected
    )
    relation_counts = Counter(row.relation for row in resolved if row.identity == jane)
    assert relation_counts == {
        "self": 1,
        "variant": 2,
        "cut_off": 3,
        "other_mailbox": 1,
    }


def test_resolve_identities_ignores_backup_copies_and_links_uncommon_short_names(spark):
    addresses = (
        ["jane.doe@corp.test"] * 4
        + ["ne.doe@corp.test"] * 3
        + ["ann@a.test"] * 2
        + ["joann@a.test"]
    )
    addresses += [
        "li.wu@a.test",
        "wu_li@b.test",
        "zed@a.test",
        "zed@b.test",
        "tom@a.test",
        "tom@b.test",
    ]
    expected_links = {
        "ne.doe@corp.test": addresses[0],
        "wu_li@b.test": "li.wu@a.test",
        "zed@b.test": "zed@a.test",
    }
    for n_copies in (1, 5):
        rows = [
            make_archived_finding(f"/{n}", *hit)
            for n in range(n_copies)
            for hit in enumerate(addresses, 7 * n)
        ]
        rows.append(make_archived_finding("/elsewhere", 0, "tom@c.test"))
        resolved = rows_of(
            identities.resolve_identities(make_df(spark, "archived_findings", rows))
        )
        assert {
            row.address: row.identity for row in resolved if row.relation != "self"
        } == expected_links


def test_partner_hits_link_archived_addresses_but_use_separate_image_namespace(spark):
    archived_rows = [
        make_archived_finding("/a", 0, "jane.doe@corp.test"),
        make_archived_finding("/b", 0, "jane.doe@home.test"),
    ]
    archived_rows += [make_archived_finding("/a", 1, "max.roe@corp.test")]
    partner_rows = [
        ("/p", "Jane_Doe@Corp.Test"),
        ("/p", "jane.doe@home.test"),
        ("/a", "max.roe@home.test"),
        ("/p", None),
    ]
    hits_df = make_df(
        spark,
        "partner_hits",
        [(n, path, n, address) for n, (path, address) in enumerate(partner_rows)] * 2,
    )
    resolved = rows_of(
        identities.resolve_identities(
            make_df(spark, "archived_findings", archived_rows), hits_df
        )
    )
    expected_links = dict.fromkeys(
        ["jane_doe@corp.test", "jane.doe@home.test"], "jane.doe@corp.test"
    )
    assert {
        row.address: row.identity for row in resolved if row.relation != "self"
    } == expected_links
    assert len(resolved) == 5


def test_every_stored_address_resolves_to_one_identity(spark, tables):
    resolved = rows_of(archive.resolve_identities(spark, tables))
    identity_by_address = {row.address: row.identity for row in resolved}
    stored_addresses = {
        row.artifact
        for row in table_rows(tables, "archived_findings")
        if row.artifact_class == "email"
    } - {None}
    stored_addresses |= {hit.address for hit in table_rows(tables, "partner_hits")} - {
        None
    }
    assert sorted(row.address for row in resolved) == sorted(
        {address.lower() for address in stored_addresses}
    )
    assert all(
        identity_by_address[identity] == identity
        for identity in identity_by_address.values()
    )
