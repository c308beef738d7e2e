"""Graph analytics on tracks and artists linked by shared playlists, recordings and credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.analytics.history import current_memberships
from tracklake.functions.keys import all_not_null
from tracklake.operators.components import connected_components
from tracklake.operators.graph import (
    Graph,
    build_cooccurrence_graph,
    page_rank,
    propagate_labels,
)
from tracklake.operators.joins import lookup_join
from tracklake.operators.overlap import top_partners
from tracklake.scratch import with_scratch_cleanup, materialize, staged


@with_scratch_cleanup
def track_cooccurrence(
    silver: DataFrame, partners: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return the tracks that most often co-occur with each track in current playlists.

    Counts are exact and include playlists of any length.
    """
    memberships_df = materialize(current_memberships(silver).toDF("group", "member"))
    support_df = memberships_df.groupBy("member").agg(F.count("*").alias("n_playlists"))
    support_df = support_df.filter(f"n_playlists >= {min_shared}")
    top_pairs_df = top_partners(
        lookup_join(memberships_df, support_df, ["member"], "left_semi"),
        partners,
        min_shared,
    )
    return top_pairs_df.join(support_df, "member").selectExpr(
        "member AS id_track",
        "other AS other_track",
        "rank AS pair_rank",
        "shared AS shared_playlists",
        "shared / n_playlists AS confidence",
    )


@with_scratch_cleanup
def recording_clusters(silver: DataFrame) -> DataFrame:
    """Cluster track ids that are transitively linked by ISRC or by first artist and title."""
    tracks_df = materialize(
        silver.filter(all_not_null("id_track"))
        .selectExpr(
            "id_track", "isrc", "get(artista_track.id, 0) AS artist", "name_track"
        )
        .distinct()
    )
    match_cols = ["kind", "owner", "text"]
    match_keys_df = tracks_df.selectExpr(
        "id_track",
        f"""stack(2,
            'code', 'anyone', upper(translate(isrc, '- ', '')),
            'title', artist, lower(trim(name_track))) AS ({", ".join(match_cols)})""",
    ).filter("owner != '' AND text != ''")
    # Link each track to the minimum track id for its match key to avoid generating all pairs.
    min_ids_df = match_keys_df.groupBy(*match_cols).agg(
        F.min("id_track").alias("smallest")
    )
    components_df = connected_components(
        lookup_join(match_keys_df, min_ids_df, match_cols).select(
            "id_track", "smallest"
        )
    )
    clusters_df = (
        tracks_df.select("id_track")
        .distinct()
        .join(components_df.toDF("id_track", "root"), "id_track", "left")
        .selectExpr("id_track", "coalesce(root, id_track) AS cluster_id")
    )
    return _with_group_size(clusters_df, "cluster_id", "cluster_size")


def credit_graph(silver: DataFrame) -> Graph:
    """Build a graph linking artists credited on the same track id, even in different rows."""
    credits_df = silver.selectExpr(
        "id_track AS group", "explode(artista_track.id) AS member"
    )
    credits_df = credits_df.filter(all_not_null("group", "member")).distinct()
    with staged(credits_df) as staged_df:
        return build_cooccurrence_graph(staged_df)


@with_scratch_cleanup
def artist_rank(
    silver: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each artist who shares a credit. Scores sum to 1."""
    scores_df = page_rank(credit_graph(silver), iterations, damping)
    return scores_df.toDF("id_artist", "n_neighbours", "score")


@with_scratch_cleanup
def artist_communities(silver: DataFrame, iterations: int = 10) -> DataFrame:
    """Assign each artist who shares a credit to a community using label propagation."""
    labels_df = propagate_labels(credit_graph(silver), iterations).toDF(
        "id_artist", "community_id"
    )
    return _with_group_size(labels_df, "community_id", "community_size")


def _with_group_size(df: DataFrame, group_col: str, size_col: str) -> DataFrame:
    return lookup_join(
        df, df.groupBy(group_col).agg(F.count("*").alias(size_col)), [group_col]
    )
