"""Exact Jaccard similarity join on playlists that avoids an all-pairs comparison.

Playlists with identical track sets are grouped, and only one representative per group is joined.
Candidates come from prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008): with tracks sorted by ascending frequency, two similar playlists must share a
track in their prefixes. Popular tracks sort last, which keeps them from generating candidates.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.analytics.history import current_memberships
from tracklake.functions.keys import hash_bucket, set_fingerprint
from tracklake.operators.joins import lookup_join, salted_join
from tracklake.operators.ranking import row_number_per_group
from tracklake.scratch import with_scratch_cleanup, materialize

TRACKS_PER_LIST = 1024


@with_scratch_cleanup
def similar_playlists(
    silver: DataFrame, threshold: float = 0.6, min_tracks: int = 5
) -> DataFrame:
    """Find all playlist pairs whose current tracks have Jaccard similarity >= ``threshold``."""
    memberships = materialize(current_memberships(silver))
    playlists = materialize(_group_identical_playlists(memberships, min_tracks))
    representatives = playlists.filter("id_playlist = first")
    tracks = lookup_join(memberships, representatives, ["id_playlist"]).select(
        "head", "size", "id_track"
    )

    inter_group = _similar_group_pairs(tracks, Fraction(str(threshold)))
    intra_group = representatives.filter("copies > 1").selectExpr(
        "head", "head AS other_head", "size AS shared_tracks", "1D AS similarity"
    )
    members = playlists.select("head", "id_playlist")
    left_expanded = lookup_join(
        members, materialize(inter_group.unionByName(intra_group)), ["head"]
    )
    pairs = salted_join(
        left_expanded, members.toDF("other_head", "other_playlist"), "other_head"
    )
    return pairs.filter(
        "head != other_head OR id_playlist < other_playlist"
    ).selectExpr(
        "least(id_playlist, other_playlist) AS playlist_a",
        "greatest(id_playlist, other_playlist) AS playlist_b",
        "shared_tracks",
        "similarity",
    )


def _group_identical_playlists(memberships: DataFrame, min_tracks: int) -> DataFrame:
    """Group playlists that have identical track sets of at least ``min_tracks`` tracks.

    Return each playlist's ``size`` with its group's id (``head``), minimum playlist id
    (``first``) and playlist count (``copies``).
    """
    fingerprints = (
        memberships.groupBy("id_playlist")
        .agg(F.count("*").alias("size"), set_fingerprint("id_track").alias("content"))
        .filter(f"size >= {min_tracks}")
    )
    groups = fingerprints.groupBy("content", "size").agg(
        F.min("id_playlist").alias("first"), F.count("*").alias("copies")
    )
    indexed_groups = materialize(
        groups.withColumn("head", F.monotonically_increasing_id())
    )
    return lookup_join(fingerprints, indexed_groups, ["content", "size"]).drop(
        "content"
    )


def _similar_group_pairs(tracks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct groups that meet the threshold, with their exact overlap."""
    frequencies = tracks.groupBy("id_track").agg(F.count("*").alias("holders"))
    track_index = materialize(
        frequencies.withColumn("track", F.monotonically_increasing_id())
    )
    with_frequency = lookup_join(tracks, track_index, ["id_track"]).drop("id_track")
    ranked = row_number_per_group(
        with_frequency, "head", F.col("holders"), "track", "place"
    )
    # Positional filter: the suffix starting at the first shared track bounds the overlap.
    suffix_length = "size - place + 1 AS rest"
    shared = materialize(
        ranked.filter("holders > 1").selectExpr("track", "head", "size", suffix_length)
    )

    def meets_threshold(overlap: str, other_size: str) -> str:
        """Build a SQL predicate testing the Jaccard threshold for the given overlap and size."""
        union_size = f"(size + {other_size} - {overlap})"
        return f"{overlap} * {threshold.denominator} >= {union_size} * {threshold.numerator}"

    # Prefixes assume the best case: the longer playlist is paired with a subset of itself, and
    # the shorter with a playlist of equal size.
    longer_prefix = shared.filter(meets_threshold("rest", "rest"))
    shorter_prefix = shared.filter(meets_threshold("rest", "size"))
    shorter_prefix = shorter_prefix.toDF(
        "track", "other_head", "other_size", "other_rest"
    )
    candidates = (
        salted_join(longer_prefix, shorter_prefix, "track")
        .filter("size > other_size OR (size = other_size AND head > other_head)")
        .filter(meets_threshold("least(rest, other_rest)", "other_size"))
        .select("head", "size", "other_head", "other_size")
        .distinct()
    )
    return (
        _with_overlap(candidates, shared)
        .filter(meets_threshold("shared_tracks", "other_size"))
        .selectExpr(
            "head",
            "other_head",
            "shared_tracks",
            "shared_tracks / (size + other_size - shared_tracks) AS similarity",
        )
    )


def _with_overlap(pairs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add ``shared_tracks`` by intersecting track lists; ``head`` must be the longer playlist.

    Long playlists are hashed into buckets. The bucket count is a power of two, so each bucket of
    the longer playlist joins to only one bucket of the shorter.
    """

    def bucket_count_sql(size_col: str) -> str:
        return f"shiftleft(1, int(ceil(log2(ceil({size_col} / {TRACKS_PER_LIST})))))"

    bucket = hash_bucket("track", slots=F.expr(bucket_count_sql("size"))).alias("slot")
    track_lists = materialize(
        tracks.groupBy("head", bucket).agg(F.collect_list("track").alias("list"))
    )
    bucketed = pairs.selectExpr(
        "*", f"explode(sequence(0, {bucket_count_sql('size')} - 1)) AS slot"
    )
    bucketed = bucketed.withColumn(
        "other_slot", F.expr(f"slot % {bucket_count_sql('other_size')}")
    )
    other_track_lists = track_lists.toDF("other_head", "other_slot", "other_list")
    joined = lookup_join(bucketed, track_lists, ["head", "slot"])
    joined = lookup_join(joined, other_track_lists, ["other_head", "other_slot"])
    overlap = F.expr("sum(size(array_intersect(list, other_list))) AS shared_tracks")
    return joined.groupBy(*pairs.columns).agg(overlap)
