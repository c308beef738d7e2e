"""Predict which tracks will be removed from a playlist by its next snapshot.

Training examples come from every pair of consecutive snapshots. A logistic regression combines
the track's popularity and novelty with the playlist's historical churn. To avoid leakage, each
feature uses only data available on the day of its example.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.keys import all_not_null
from tracklake.operators.joins import lookup_join
from tracklake.schemas import DAY
from tracklake.scratch import with_scratch_cleanup, materialize, staged

# Rates are smoothed with a prior so that a playlist or track without history gets a typical value.
# The features and regularization were chosen by backtesting on the days before the scoring day.
FEATURES = {
    "popularity": "(coalesce(popularity, 50) - 50) / 25D",
    "newcomer": "double(first_snapshot > 1)",
    "held_twice": "double(copies > 1)",
    "removal_rate": "ln((removals + 0.4D) / (chances + 10))",
    "lasting_removal_rate": "ln((removals - returns + 0.4D) / (chances + 10))",
    "addition_rate": "ln((additions + 0.3D) / snapshot)",
    "size_change": "size_change",
    "growth": "greatest(size_change, 0)",
    "track_removal_rate": "ln((track_removals + 0.4D) / (track_chances + 10))",
}
REGULARIZATION = 0.01


@with_scratch_cleanup
def predict_track_removal(silver: DataFrame, day: str) -> DataFrame:
    """Train up to ``day`` and predict that day's removal ``probability`` per playlist and track."""
    examples = _build_examples(silver.filter(F.col(DAY) <= day))
    train_df = examples.filter(all_not_null("label"))
    scoring_df = examples.filter(F.col(DAY) == day)

    n_examples, n_removed = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if n_removed in (0, n_examples):
        base_rate = (n_removed + 1) / (n_examples + 2)
        return scoring_df.select(
            "id_playlist", "id_track", F.lit(base_rate).alias("probability")
        )
    model = LogisticRegression(regParam=REGULARIZATION).fit(train_df)
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(scoring_df).select("id_playlist", "id_track", probability)


def _build_examples(silver: DataFrame) -> DataFrame:
    """Build ``features`` for each playlist, track and day, with a ``label`` where it is known."""
    features_expr = f"array({', '.join(FEATURES.values())}) AS features"
    with staged(_daily_observations(silver)) as observations:
        df = lookup_join(
            observations, _playlist_history(observations), ["id_playlist", "snapshot"]
        )
        df = lookup_join(df, _track_history(observations), ["id_track", DAY])
        df = df.selectExpr(
            "id_playlist", "id_track", DAY, "double(removed) AS label", features_expr
        )
        return materialize(df).withColumn("features", array_to_vector("features"))


def _daily_observations(silver: DataFrame) -> DataFrame:
    """Return one row per playlist, track and day. ``removed`` is null on a playlist's last day."""
    valid_df = silver.filter(all_not_null("id_playlist"))
    playlist_window = Window.partitionBy("id_playlist").orderBy(DAY)
    snapshots = (
        valid_df.select("id_playlist", DAY)
        .distinct()
        .withColumn("snapshot", F.row_number().over(playlist_window))
        .withColumn("next_day", F.lead(DAY).over(playlist_window))
    )
    daily_tracks = (
        valid_df.filter(all_not_null("id_track"))
        .groupBy("id_playlist", "id_track", DAY)
        .agg(
            F.max("popularity_track").alias("popularity"), F.count("*").alias("copies")
        )
    )
    track_window = Window.partitionBy("id_playlist", "id_track").orderBy(DAY)
    is_retained = F.lead(DAY).over(track_window).eqNullSafe(F.col("next_day"))
    return lookup_join(daily_tracks, snapshots, ["id_playlist", DAY]).withColumns(
        {
            "popularity": F.last("popularity", ignorenulls=True).over(track_window),
            "first_snapshot": F.first("snapshot").over(track_window),
            "returned": F.col("snapshot") > F.lag("snapshot").over(track_window) + 1,
            "removed": F.when(all_not_null("next_day"), ~is_retained),
        }
    )


def _playlist_history(observations: DataFrame) -> DataFrame:
    """Compute each playlist's cumulative churn statistics as of each snapshot."""
    snapshots = observations.groupBy("id_playlist", "snapshot").agg(
        F.expr("count(*) AS n_held"),
        F.expr("count_if(removed) AS n_removed"),
        F.expr("count_if(returned) AS n_returned"),
        F.expr("count_if(first_snapshot = snapshot AND snapshot > 1) AS n_added"),
    )
    over_clause = "OVER (PARTITION BY id_playlist ORDER BY snapshot)"
    # Exclude the current snapshot's removals, which are not known until the next snapshot.
    return snapshots.selectExpr(
        "id_playlist",
        "snapshot",
        f"sum(sign(n_added)) {over_clause} AS additions",
        f"sum(n_returned) {over_clause} AS returns",
        f"sum(n_held) {over_clause} - n_held AS chances",
        f"sum(n_removed) {over_clause} - n_removed AS removals",
        f"coalesce(ln(n_held / lag(n_held) {over_clause}), 0) AS size_change",
    )


def _track_history(observations: DataFrame) -> DataFrame:
    """Compute each track's cumulative removal statistics across playlists, as known on each day."""
    outcomes = observations.filter(all_not_null("next_day")).select(
        "id_track", "next_day", "removed"
    )
    events = observations.selectExpr("id_track", DAY, "NULL AS removed").union(outcomes)
    over_clause = f"OVER (PARTITION BY id_track ORDER BY {DAY})"
    return events.groupBy("id_track", DAY).agg(
        F.expr(f"sum(count(removed)) {over_clause} AS track_chances"),
        F.expr(f"sum(count_if(removed)) {over_clause} AS track_removals"),
    )
