"""Recommend tracks for playlists based on the contents of similar playlists.

Playlists and artists are clustered into communities by bipartite label propagation. A track scores
one point for each playlist in the community that contains it and, if its artist belongs to the
community, one for each playlist that contains it overall. All remaining tracks rank below those,
ordered by global popularity.

Tracks are ranked once per community, which avoids a cross join of playlists and tracks while still
returning the exact top results for that score. All sums are over integers, so the result does not
depend on how the data is partitioned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.keys import all_not_null
from tracklake.operators.joins import lookup_join
from tracklake.operators.ranking import (
    plurality_vote,
    row_number_per_group,
    top_per_group,
)
from tracklake.schemas import DAY
from tracklake.scratch import with_scratch_cleanup, IterationState, materialize

VOTE_SCALE = 1_000_000
PAGE = 32


@with_scratch_cleanup
def recommend_tracks(
    silver: DataFrame, last_day: str, suggestions: int = 10, iterations: int = 3
) -> DataFrame:
    """For each playlist seen up to ``last_day``, return the top tracks it has never contained."""
    history = silver.filter(
        (F.col(DAY) <= last_day) & all_not_null("id_playlist", "id_track")
    )
    lead_artist = F.expr("coalesce(min(get(artista_track.id, 0)), id_track) AS artist")
    interactions = materialize(
        history.groupBy("id_playlist", "id_track").agg(lead_artist)
    )

    playlists, artists = _detect_communities(interactions, iterations)
    sizes = interactions.groupBy("id_playlist").agg(F.count("*").alias("size"))
    playlists = materialize(playlists.join(sizes, "id_playlist"))
    scores = materialize(_scores(interactions, playlists, artists))

    candidates = _candidate_tracks(playlists, scores, suggestions)
    unseen = candidates.join(interactions, ["id_playlist", "id_track"], "left_anti")
    deduplicated = unseen.groupBy("id_playlist", "id_track").agg(
        F.max("score").alias("score")
    )
    order = [F.desc("score"), "id_track"]
    ranked = top_per_group(
        deduplicated, ["id_playlist"], order, suggestions, "suggestion_rank"
    )
    return ranked.select("id_playlist", "suggestion_rank", "id_track", "score")


def _detect_communities(
    interactions: DataFrame, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Assign a community ``label`` to each playlist and each artist.

    Edges are weighted by the artist's share of the playlist, damped by the artist's degree so
    that a very popular artist does not collapse all playlists into one community.
    """
    edges = interactions.groupBy("id_playlist", "artist").agg(
        F.count("*").alias("n_tracks")
    )
    sizes = edges.groupBy("id_playlist").agg(F.sum("n_tracks").alias("size"))
    artist_degrees = edges.groupBy("artist").agg(F.count("*").alias("fame"))
    votes_expr = f"ceil({VOTE_SCALE} * n_tracks / size / sqrt(fame)) AS votes"
    edges = lookup_join(
        lookup_join(edges, sizes, ["id_playlist"]), artist_degrees, ["artist"]
    )
    edges = materialize(edges.selectExpr("id_playlist", "artist", votes_expr))

    artists = artist_degrees.selectExpr("artist", "artist AS label")
    playlists = plurality_vote(
        edges.withColumn("label", F.col("artist")), "id_playlist"
    )
    state = IterationState()
    for _ in range(iterations):
        artists = state.advance(
            plurality_vote(lookup_join(edges, playlists, ["id_playlist"]), "artist")
        )
        playlists = plurality_vote(
            lookup_join(edges, artists, ["artist"]), "id_playlist"
        )
    return playlists, artists


def _scores(
    interactions: DataFrame, playlists: DataFrame, artists: DataFrame
) -> DataFrame:
    """Score each track per community ``label``. The null label holds global popularity."""
    by_playlist = lookup_join(interactions, playlists, ["id_playlist"]).select(
        "label", "id_track"
    )
    by_artist = lookup_join(interactions, artists, ["artist"]).select(
        "label", "id_track"
    )
    points = by_playlist.union(by_artist).union(
        interactions.selectExpr("NULL", "id_track")
    )
    return points.groupBy("label", "id_track").agg(F.count("*").alias("points"))


def _candidate_tracks(
    playlists: DataFrame, scores: DataFrame, suggestions: int
) -> DataFrame:
    """Select candidates for each playlist from the top of its community and global rankings.

    A playlist contains at most ``size`` tracks of a ranking, so its best unseen tracks are in the
    top ``size + suggestions``. Rankings are joined in pages to keep the join small.
    """
    ranked = row_number_per_group(
        scores, "label", -F.col("points"), "id_track", "place"
    )
    entry_expr = (
        "struct(id_track, IF(label IS NULL, points / (points + 1), points) AS score)"
    )
    pages = ranked.groupBy("label", F.expr(f"(place - 1) DIV {PAGE} AS page"))
    pages = pages.agg(F.expr(f"collect_list({entry_expr}) AS entries"))
    page_keys = playlists.selectExpr(
        "id_playlist", "size", "explode(array(label, NULL)) AS label"
    )
    last_page = f"(size + {suggestions} - 1) DIV {PAGE}"
    page_keys = page_keys.selectExpr(
        "id_playlist", "label", f"explode(sequence(0, {last_page})) AS page"
    )
    playlist_pages = lookup_join(page_keys, pages, ["label", "page"], match_nulls=True)
    return playlist_pages.selectExpr("id_playlist", "inline(entries)")
