"""Playlist history derived from daily snapshots.

A playlist's snapshot days are the days on which it has at least one silver row. Rows with a null
``id_playlist`` are ignored. Data is reduced to one row per day before windowing or collecting into
arrays, so window and array sizes are bounded by the number of days, not by a playlist's row count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.days import (
    day_to_int,
    day_from_int,
    to_epoch_day,
    earliest_day,
    latest_day,
)
from tracklake.functions.keys import all_not_null
from tracklake.operators.joins import lookup_join
from tracklake.operators.ranking import top_row_per_key
from tracklake.schemas import DAY


def latest_snapshots(silver: DataFrame) -> DataFrame:
    """Return the rows of each playlist's latest snapshot."""
    latest_days_df = silver.groupBy("id_playlist").agg(latest_day().alias(DAY))
    return lookup_join(silver, latest_days_df, ["id_playlist", DAY], "left_semi")


def current_memberships(silver: DataFrame) -> DataFrame:
    """Return the distinct (id_playlist, id_track) pairs in the latest snapshots."""
    tracks_df = latest_snapshots(silver).filter(all_not_null("id_track"))
    return tracks_df.select("id_playlist", "id_track").distinct()


def current_playlist_tracks(silver: DataFrame) -> DataFrame:
    """Return the tracks in each playlist's latest snapshot, with the day each first appeared."""
    latest_days_df = silver.groupBy("id_playlist").agg(latest_day().alias("last_day"))
    return (
        lookup_join(
            silver.filter(all_not_null("id_track")), latest_days_df, ["id_playlist"]
        )
        .groupBy("id_playlist", "id_track", "last_day")
        .agg(
            F.expr(f"count_if({DAY} = last_day) AS copies"),
            F.expr(
                f"max(IF({DAY} = last_day, popularity_track, NULL)) AS popularity_track"
            ),
            earliest_day().alias("first_day"),
        )
        .filter("copies > 0")
        .withColumnRenamed("last_day", DAY)
    )


def track_membership_intervals(silver: DataFrame) -> DataFrame:
    """Return each maximal run of consecutive playlist snapshots that contain a track."""
    return _membership_intervals(silver).drop("previous_day")


def playlist_daily_changes(silver: DataFrame) -> DataFrame:
    """Return the tracks added to and removed from each playlist since its previous snapshot."""
    changes_df = _membership_intervals(silver).selectExpr(
        "id_playlist",
        "id_track",
        f"""stack(2, first_day, previous_day, 'added', removed_day, last_day, 'removed')
            AS ({DAY}, previous_day, change_type)""",
    )
    changes_df = changes_df.filter(all_not_null(DAY, "previous_day"))
    return changes_df.select(
        "id_playlist", DAY, "id_track", "previous_day", "change_type"
    )


def playlist_versions(*bronze_tables: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each playlist's (snapshot_id, name) values.

    If a day has several rows, the greatest value is used. Reverting to an earlier value creates a
    new version.
    """
    version_cols = ["snapshot_id", "name"]
    union_df = reduce(
        DataFrame.union, (df.select("id", DAY, *version_cols) for df in bronze_tables)
    )
    daily_df = top_row_per_key(
        union_df.filter(all_not_null("id")), ["id", DAY], version_cols, greatest=True
    )
    window = Window.partitionBy("id").orderBy(DAY)
    is_unchanged = F.struct(*version_cols).eqNullSafe(
        F.lag(F.struct(*version_cols)).over(window)
    )
    return (
        daily_df.withColumn("unchanged", is_unchanged)
        .filter("NOT unchanged")
        .select(
            "id",
            F.row_number().over(window).alias("version_no"),
            *version_cols,
            F.col(DAY).alias("valid_from"),
            F.lead(DAY).over(window).alias("valid_to"),
        )
    )


def follower_growth(bronze: DataFrame) -> DataFrame:
    """Return each playlist's daily follower count and the change since its previous count."""
    window = Window.partitionBy("id").orderBy(DAY)
    follower_delta = F.col("n_followers") - F.lag("n_followers").over(window)
    days_elapsed = to_epoch_day() - F.lag(to_epoch_day()).over(window)
    growth_cols = {
        "gained": follower_delta,
        "gained_per_day": follower_delta / days_elapsed,
    }
    return daily_followers(bronze).withColumns(growth_cols)


def daily_followers(bronze: DataFrame) -> DataFrame:
    """Return the maximum follower count per playlist and day as ``n_followers``."""
    valid_df = bronze.filter("id IS NOT NULL AND followers.total IS NOT NULL")
    return valid_df.groupBy("id", DAY).agg(
        F.max("followers.total").alias("n_followers")
    )


def _membership_intervals(silver: DataFrame) -> DataFrame:
    """Return membership intervals, with the playlist's snapshot days just before and after each.

    Solves gaps and islands by mapping a track's days to indices in its playlist's sorted snapshot
    days. An interval starts at each index whose predecessor is missing and ends at each index
    whose successor is missing.
    """
    valid_df = silver.filter(all_not_null("id_playlist"))
    sorted_days = F.sort_array(F.collect_set(day_to_int()))
    by_playlist = valid_df.select("id_playlist", DAY).distinct().groupBy("id_playlist")
    by_playlist_track = valid_df.filter(all_not_null("id_track")).groupBy(
        "id_playlist", "id_track"
    )
    bounds_df = (
        lookup_join(
            by_playlist_track.agg(sorted_days.alias("held")),
            by_playlist.agg(sorted_days.alias("stored")),
            ["id_playlist"],
        )
        .selectExpr(
            "*",
            "transform(held, day -> int(array_position(stored, day)) - 1) AS places",
        )
        .selectExpr(
            "*",
            """inline(arrays_zip(
                array_except(places, transform(places, place -> place + 1)),
                array_except(places, transform(places, place -> place - 1)))) AS (first, last)""",
        )
    )
    return bounds_df.select(
        "id_playlist",
        "id_track",
        _stored_day_at("first - 1").alias("previous_day"),
        _stored_day_at("first").alias("first_day"),
        _stored_day_at("last").alias("last_day"),
        F.expr("last - first + 1L AS n_days"),
        _stored_day_at("last + 1").alias("removed_day"),
    )


def _stored_day_at(index_expr: str) -> Column:
    return day_from_int(F.expr(f"get(stored, {index_expr})"))
