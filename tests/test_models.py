"""Tests for the models on held-out days and on sparse or degenerate training data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY_1,
    DAY_2,
    create_bronze_df,
    make_playlist_document,
    item,
    make_playlist_track,
    create_silver_df,
)
from tests.compare import assert_matches_sql, row_multiset, connect
from tracklake.models import queries
from tracklake.models.embeddings import track_embeddings
from tracklake.models.forecast import forecast_popularity
from tracklake.models.recommend import recommend_tracks
from tracklake.models.removal import predict_track_removal
from tracklake.models.segments import MEANS, cluster_playlists
from tracklake.models.sql import LAST_POPULARITY, PLAYLIST_PROFILES, REMOVALS
from tracklake.schemas import DAY
from tracklake.sources.export import Export


def get_tracks_by_playlist(data_dir: str, day_filter: str) -> dict[str, set[str]]:
    result = connect(data_dir).sql(
        "SELECT id_playlist, list(id_track) FROM silver_tracks "
        f"WHERE id_playlist IS NOT NULL AND id_track IS NOT NULL AND {DAY} {day_filter} GROUP BY ALL"
    )
    return {playlist: set(tracks) for playlist, tracks in result.fetchall()}


def collect_validated_suggestions(spark, data_dir: str) -> dict[str, list[str]]:
    train_tracks = get_tracks_by_playlist(data_dir, "<= '20230604'")
    suggestions = defaultdict(list)
    catalog = set().union(*train_tracks.values())
    for row in sorted(queries.recommend_tracks(spark, data_dir).collect()):
        suggestions[row.id_playlist].append(row)
    assert set(suggestions) <= set(train_tracks)
    for playlist, tracks in train_tracks.items():
        rows, candidates = suggestions[playlist], catalog - tracks
        assert [r.suggestion_rank - 1 for r in rows] == list(
            range(min(10, len(candidates)))
        )
        assert len({r.id_track for r in rows} & candidates) == len(rows)
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    return {
        playlist: [row.id_track for row in rows]
        for playlist, rows in suggestions.items()
    }


def test_every_playlist_gets_valid_suggestions(spark, odd_dir):
    collect_validated_suggestions(spark, odd_dir)


def test_suggestions_outperform_popularity_baseline(spark, learning_dir):
    train_tracks = get_tracks_by_playlist(learning_dir, "<= '20230604'")
    holdout_tracks = get_tracks_by_playlist(learning_dir, "> '20230604'")
    playlist_counts = Counter(
        track for tracks in train_tracks.values() for track in tracks
    )
    ranked_tracks = sorted(
        playlist_counts, key=lambda track: (-playlist_counts[track], track)
    )
    baseline = {
        p: [t for t in ranked_tracks if t not in tracks][:10]
        for p, tracks in train_tracks.items()
    }

    def count_hits(suggestions):
        return sum(
            len(holdout_tracks.get(p, set()) & set(tracks))
            for p, tracks in suggestions.items()
        )

    assert count_hits(collect_validated_suggestions(spark, learning_dir)) > count_hits(
        baseline
    )


def test_playlist_covering_most_of_catalog_gets_remaining_tracks():
    silver_df = create_silver_df(
        *(make_playlist_track("big", f"t{n}") for n in range(99)),
        make_playlist_track("small", "x"),
    )
    suggestions_df = recommend_tracks(silver_df, DAY_1)
    assert row_multiset(suggestions_df, "id_playlist") == {("big",): 1, ("small",): 10}


def compute_removal_auc(spark, data_dir: str) -> tuple[float, int]:
    """Return the ROC AUC of the removal predictions and the number of actual removals."""
    connection = connect(data_dir, risks=queries.predict_track_removal(spark, data_dir))
    labeled_pdf = connection.sql(
        f"FROM risks NATURAL JOIN ({REMOVALS}) WHERE removed IS NOT NULL"
    ).df()
    n_removed = labeled_pdf.removed.sum()
    n_retained = (~labeled_pdf.removed).sum()
    rank_sum = labeled_pdf.probability.rank()[labeled_pdf.removed].sum()
    return (rank_sum - n_removed * (n_removed + 1) / 2) / (
        n_removed * n_retained
    ), n_removed


def test_removal_predictions_meet_auc_threshold(spark, learning_dir):
    auc, n_removed = compute_removal_auc(spark, learning_dir)
    assert auc >= (0.7 if n_removed >= 200 else 0.6)


def test_every_playlist_track_pair_gets_a_removal_probability(spark, odd_dir):
    predictions_df = queries.predict_track_removal(spark, odd_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    pairs_sql = f"SELECT id_playlist, id_track FROM ({REMOVALS})"
    assert_matches_sql(predictions_df.drop("probability"), odd_dir, pairs_sql)


def test_forecasts_outperform_last_value_baseline(spark, learning_dir):
    connection = connect(
        learning_dir, forecasts=queries.forecast_popularity(spark, learning_dir)
    )
    ((model_mae, baseline_mae),) = connection.sql(
        """SELECT avg(abs(forecast - actual)), avg(abs(last_popularity - actual))
        FROM forecasts NATURAL JOIN (
            SELECT id_track, max(popularity_track) AS actual FROM silver_tracks
            WHERE partition_day = '20230607' GROUP BY ALL)"""
    ).fetchall()
    assert model_mae <= 0.9 * baseline_mae


def test_every_track_with_popularity_gets_a_forecast(spark, any_dir):
    forecasts_df = queries.forecast_popularity(spark, any_dir).where(
        "forecast BETWEEN 0 AND 100"
    )
    assert_matches_sql(forecasts_df.drop("forecast"), any_dir, LAST_POPULARITY)


@pytest.mark.parametrize(
    "model", [recommend_tracks, predict_track_removal, forecast_popularity]
)
def test_models_do_not_leak_future_data(spark, messy_dir, model):
    silver_df = Export(spark, messy_dir).silver()
    cutoff_day = "20230605"
    with_future = sorted(model(silver_df, cutoff_day).collect())
    without_future = sorted(
        model(silver_df.where(F.col(DAY) <= cutoff_day), cutoff_day).collect()
    )
    assert [row[:-1] for row in with_future] == [row[:-1] for row in without_future]
    assert [row[-1] for row in with_future] == pytest.approx(
        [row[-1] for row in without_future]
    )


def test_clustering_converges_to_compact_segments(spark, learning_dir):
    playlists_pdf = queries.cluster_playlists(spark, learning_dir).toPandas()
    assert set(playlists_pdf.segment) == set(range(8))
    features = playlists_pdf[list(MEANS)] / playlists_pdf[list(MEANS)].std()
    centroids = features.groupby(playlists_pdf.segment).mean().to_numpy()
    sq_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), playlists_pdf.segment
    ]
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.9


def test_every_profile_gets_a_segment(spark, any_dir):
    segments_df = queries.cluster_playlists(spark, any_dir).where(
        "segment BETWEEN 0 AND 7"
    )
    assert_matches_sql(segments_df.drop("segment"), any_dir, PLAYLIST_PROFILES)


def test_identical_playlists_share_a_segment():
    track_fields = {
        "type_track": "track",
        "popularity_track": 1,
        "duration_ms": 1,
        "release_date": "1999",
    }
    segments_df = cluster_playlists(
        create_silver_df(*(make_playlist_track(p, "t", **track_fields) for p in "abc"))
    )
    assert list(row_multiset(segments_df, "segment").values()) == [3]


def test_embedding_nearest_neighbours_share_genre():
    rng = random.Random(0)
    playlists = [
        make_playlist_document(
            f"{genre}{n}", *(item(f"{genre}{t}") for t in rng.sample(range(25), 8))
        )
        for genre in "abcd"
        for n in range(20)
    ]
    edge_cases = [
        make_playlist_document(None, None, item(None), item("lonely")),
        make_playlist_document("empty", tracks=None),
    ]
    rows = track_embeddings(
        create_bronze_df(*playlists, playlists[0] | {DAY: DAY_2}, *edge_cases)
    ).collect()
    track_ids = [row.id_track for row in rows]
    vectors = np.array([row.embedding for row in rows])
    assert len(set(track_ids)) == len(track_ids) and "lonely" in track_ids
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)
    nearest_indices = (vectors @ vectors.T - 2 * np.eye(len(track_ids))).argmax(axis=1)
    assert (
        np.mean(
            [
                track_id[0] == track_ids[i][0]
                for track_id, i in zip(track_ids, nearest_indices)
            ]
        )
        >= 0.95
    )


def test_adjacent_tracks_in_holdout_playlists_have_similar_embeddings(
    spark, learning_dir
):
    bronze_df = Export(spark, learning_dir).bronze()
    is_holdout = F.crc32("id") % 5 == 0
    embedding_rows = track_embeddings(bronze_df.where(~is_holdout)).collect()
    vectors = {row.id_track: np.array(row.embedding) for row in embedding_rows}
    track_sequences = (
        bronze_df.where(is_holdout).select("tracks.items.track.id").dropna().collect()
    )
    pairs = {
        pair for (sequence,) in track_sequences for pair in zip(sequence, sequence[1:])
    }
    pairs = sorted((a, b) for a, b in pairs if a != b and a in vectors and b in vectors)
    embedding_matrix = np.array(list(vectors.values()))
    percentile_ranks = [
        np.mean(embedding_matrix @ vectors[a] < vectors[b] @ vectors[a])
        for a, b in pairs
    ]
    assert np.mean(percentile_ranks) >= 0.6
