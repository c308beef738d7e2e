"""Tests comparing the graph and overlap operators with brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tests.builders import create_df, make_playlist_track, create_silver_df
from tests.compare import row_multiset
from tracklake.analytics.similarity import similar_playlists
from tracklake.operators.components import connected_components
from tracklake.operators.graph import (
    build_cooccurrence_graph,
    page_rank,
    propagate_labels,
)
from tracklake.operators.overlap import top_partners

MEMBERS = ["", *(f"m{number}" for number in range(40))]
GROUP_SIZES = [25, 14, 12, 9, 1, *[2, 2, 3, 4] * 6]
GROUPS = [
    random.Random(seed).sample(MEMBERS, size) for seed, size in enumerate(GROUP_SIZES)
]
GROUPS += [["m3", "twin 1", "twin 2", "twin 3"]] * 2 + [["pair 1", "pair 2"], ["alone"]]
COOCCURRENCE_COUNTS = Counter(
    pair for group in GROUPS for pair in permutations(group, 2)
)
NEIGHBOURS = defaultdict(list)
for one, other in COOCCURRENCE_COUNTS:
    NEIGHBOURS[one].append(other)


@pytest.fixture
def memberships():
    rows = (
        (group_id, member) for group_id, group in enumerate(GROUPS) for member in group
    )
    return create_df("group int, member string", rows)


@pytest.mark.parametrize("pairs_per_tile", [40, 10**6])
def test_top_partners(memberships, pairs_per_tile):
    expected = Counter()
    for member, neighbours in NEIGHBOURS.items():
        ranking = sorted(
            (-COOCCURRENCE_COUNTS[member, neighbour], neighbour)
            for neighbour in neighbours
        )
        top_neighbours = [
            (neighbour, -negated_count)
            for negated_count, neighbour in ranking[:3]
            if -negated_count >= 2
        ]
        expected.update(
            (member, *partner, rank) for rank, partner in enumerate(top_neighbours, 1)
        )
    partners_df = top_partners(
        memberships, limit=3, min_shared=2, pairs_per_tile=pairs_per_tile
    )
    assert row_multiset(partners_df, "member", "other", "shared", "rank") == expected


def test_page_rank_and_label_propagation(memberships):
    n_nodes, iterations = len(NEIGHBOURS), 2
    scores, labels = dict.fromkeys(NEIGHBOURS, 1 / n_nodes), {
        member: member for member in NEIGHBOURS
    }
    for _ in range(iterations):
        scores = {
            member: 0.15 / n_nodes
            + 0.85 * sum(scores[node] / len(NEIGHBOURS[node]) for node in neighbours)
            for member, neighbours in NEIGHBOURS.items()
        }
        votes_by_member = {
            m: sorted(labels[node] for node in [m, *neighbours])
            for m, neighbours in NEIGHBOURS.items()
        }
        labels = {
            member: max(votes, key=votes.count)
            for member, votes in votes_by_member.items()
        }

    graph = build_cooccurrence_graph(memberships)
    page_rank_rows = page_rank(graph, iterations, damping=0.85).collect()
    assert {row.member: row.score for row in page_rank_rows} == pytest.approx(
        scores, rel=1e-12
    )
    assert all(row.degree == len(NEIGHBOURS[row.member]) for row in page_rank_rows)
    assert dict(propagate_labels(graph, iterations).collect()) == labels


def test_top_partners_avoids_pair_explosion_on_large_groups(spark):
    n_members = 100_000
    memberships_df = spark.range(n_members).selectExpr(
        "explode(array(1, 2)) AS group", "id AS member"
    )
    partners_df = top_partners(memberships_df, limit=2, min_shared=2)
    assert row_multiset(partners_df.groupBy("other").count()) == Counter(
        [(0, n_members - 1), (1, n_members - 1), (2, 2)]
    )


def test_connected_components_on_long_chain_star_and_self_loop():
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((599, leaf) for leaf in range(500, 599)),
        (900, 900),
    ]
    components_df = connected_components(create_df("a int, b int", edges + edges[:5]))
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in range(501, 600)
    ]
    assert row_multiset(components_df) == Counter(expected)


@pytest.mark.parametrize("tracks_per_list", [2, 1024])
def test_similar_playlists_matches_brute_force_jaccard(monkeypatch, tracks_per_list):
    monkeypatch.setattr(
        "tracklake.analytics.similarity.TRACKS_PER_LIST", tracks_per_list
    )
    rng = random.Random(0)
    playlists = {
        "just": set("abcdefgh"),
        "enough": set("abcdefij"),
        "not quite": set("abcdefklm"),
    }
    for group_id in range(12):
        base_tracks = [
            "hit",
            *(f"t{n}" for n in rng.sample(range(45), rng.randrange(3, 14))),
        ]
        for variant in range(6):
            retained_tracks = base_tracks[rng.choice([0, 0, 1, 2, 3]) :]
            added_tracks = (
                f"t{rng.randrange(45)}" for _ in range(rng.choice([0, 0, 1, 2]))
            )
            playlists[f"p{variant}-{group_id}"] = {*retained_tracks, *added_tracks}

    expected = Counter()
    for a, b in combinations(
        sorted(p for p, tracks in playlists.items() if len(tracks) >= 5), 2
    ):
        intersection_size = len(playlists[a] & playlists[b])
        union_size = len(playlists[a] | playlists[b])
        if 5 * intersection_size >= 3 * union_size:
            expected[a, b, intersection_size, intersection_size / union_size] += 1
    assert {0.6, 1} <= {similarity for *_, similarity in expected}

    rows = [
        make_playlist_track(p, track)
        for p, tracks in playlists.items()
        for track in [*tracks, None]
    ]
    null_playlist_rows = [
        make_playlist_track(None, track) for track in playlists["p0-0"]
    ]
    assert (
        row_multiset(
            similar_playlists(create_silver_df(*rows, *rows[:40], *null_playlist_rows))
        )
        == expected
    )
