"""Daily summaries, charts and reach metrics. Duplicate rows are counted only where documented."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.analytics.history import daily_followers, latest_snapshots
from tracklake.functions.days import to_epoch_day, collect_ingest_days
from tracklake.functions.keys import all_not_null, hash_bucket
from tracklake.operators.joins import lookup_join
from tracklake.operators.ranking import top_per_group
from tracklake.schemas import DAY
from tracklake.scratch import materialize

MARKETS_PER_PAGE = 1000


def playlist_daily_summary(silver: DataFrame) -> DataFrame:
    """Summarize size, distinct counts, duration and popularity per playlist and day.

    The row count, total duration and mean popularity include duplicate rows.
    """
    credits = silver.filter(all_not_null("id_playlist")).selectExpr(
        "*", "posexplode_outer(artista_track.id) AS (credit, id_artist)"
    )
    first_credit_filter = "FILTER (WHERE coalesce(credit, 0) = 0)"
    return credits.groupBy("id_playlist", DAY).agg(
        F.expr(f"count(*) {first_credit_filter} AS n_rows"),
        F.expr("count(DISTINCT id_track) AS n_tracks"),
        F.expr("count(DISTINCT id_album) AS n_albums"),
        F.expr("count(DISTINCT id_artist) AS n_artists"),
        F.expr(f"sum(duration_ms) {first_credit_filter} AS total_duration_ms"),
        F.expr(f"avg(popularity_track) {first_credit_filter} AS mean_popularity"),
    )


def daily_popularity(silver: DataFrame) -> DataFrame:
    """Return the maximum ``popularity`` per track and day across all playlists."""
    valid_rows = silver.filter(all_not_null("id_track", "popularity_track"))
    return valid_rows.groupBy("id_track", DAY).agg(
        F.max("popularity_track").alias("popularity")
    )


def popularity_trend(silver: DataFrame) -> DataFrame:
    """Return each track's daily popularity, its change and its 7-calendar-day moving average."""
    track_window = Window.partitionBy("id_track").orderBy("day")
    return (
        daily_popularity(silver)
        .withColumn("day", to_epoch_day())
        .withColumns(
            {
                "popularity_change": F.col("popularity")
                - F.lag("popularity").over(track_window),
                "mean_7d": F.avg("popularity").over(track_window.rangeBetween(-6, 0)),
            }
        )
        .drop("day")
    )


def daily_top_tracks(silver: DataFrame, length: int = 100) -> DataFrame:
    """Return each day's top tracks by playlist count, with their rank in the previous chart."""
    grouped = silver.filter(all_not_null("id_playlist", "id_track")).groupBy(
        DAY, "id_track"
    )
    counts = grouped.agg(F.count_distinct("id_playlist").alias("n_playlists"))
    order_by = [F.desc("n_playlists"), "id_track"]
    charts = materialize(top_per_group(counts, [DAY], order_by, length, "chart_rank"))

    day_index = F.array_position(
        F.lit(collect_ingest_days(charts)).cast("array<string>"), F.col(DAY)
    )
    track_window = Window.partitionBy("id_track").orderBy(DAY)
    previous_rank = F.when(
        F.lag(day_index).over(track_window) == day_index - 1,
        F.lag("chart_rank").over(track_window),
    )
    return charts.select(
        DAY,
        "chart_rank",
        "id_track",
        "n_playlists",
        previous_rank.alias("previous_rank"),
    )


def artist_daily_reach(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the track count, playlist count and total playlist followers per artist and day."""
    group_keys = [DAY, "id_artist"]
    credits = silver.selectExpr("*", "explode(artista_track.id) AS id_artist")
    credits = credits.filter(all_not_null("id_artist"))
    track_counts = credits.groupBy(*group_keys).agg(
        F.count_distinct("id_track").alias("n_tracks")
    )
    followers = daily_followers(bronze).withColumnRenamed("id", "id_playlist")
    artist_playlists = credits.select(*group_keys, "id_playlist").distinct()
    playlist_stats = (
        lookup_join(artist_playlists, followers, ["id_playlist", DAY], "left")
        .groupBy(*group_keys)
        .agg(
            F.count("id_playlist").alias("n_playlists"),
            F.sum("n_followers").alias("follower_reach"),
        )
    )
    return track_counts.join(playlist_stats, group_keys)


def album_coverage(silver: DataFrame) -> DataFrame:
    """Return each album's fraction of tracks in playlists, top track and median popularity.

    The median is exact and includes duplicate rows. It is computed from a histogram, so popular
    albums do not cause skew.
    """
    album_rows = silver.filter(all_not_null("id_album"))
    track_stats = (
        album_rows.groupBy("id_album", "id_track")
        .agg(
            F.expr("count(DISTINCT id_playlist) AS reach"),
            F.expr("max(total_tracks) AS total"),
        )
        .groupBy("id_album")
        .agg(
            F.expr("count(id_track) AS n_tracks"),
            F.expr(
                "IF(max(total) > 0, count(id_track) / max(total), NULL) AS coverage"
            ),
            F.expr(
                "min_by(id_track, struct(-reach, id_track)) FILTER (WHERE id_track IS NOT NULL)"
            ).alias("top_track"),
        )
    )
    playlist_counts = album_rows.groupBy("id_album").agg(
        F.count_distinct("id_playlist").alias("n_playlists")
    )
    medians = (
        album_rows.groupBy("id_album", "popularity_track")
        .agg(F.count("*").alias("copies"))
        .groupBy("id_album")
        .agg(F.expr("percentile(popularity_track, 0.5, copies) AS median_popularity"))
    )
    albums = track_stats.join(playlist_counts, "id_album").join(medians, "id_album")
    return albums.select(
        "id_album",
        "n_tracks",
        "n_playlists",
        "coverage",
        "top_track",
        "median_popularity",
    )


def market_availability(
    silver: DataFrame, markets_per_page: int = MARKETS_PER_PAGE
) -> DataFrame:
    """Count each playlist's current tracks that are playable in each known market.

    Counts are collected into one map per playlist, and the market list is exploded last. Market
    codes are counted and sent to the tasks in pages of bounded size, usually a single page.
    """
    current_tracks = latest_snapshots(silver).filter(all_not_null("id_track"))
    # Append a null market to every track, so the null group holds the playlist's total count.
    track_markets = current_tracks.selectExpr(
        "id_playlist",
        "id_track",
        "explode(array_append(coalesce(available_markets, array()), NULL)) AS market",
    )
    track_count = F.count_distinct("id_track").alias("n")
    counts = materialize(
        track_markets.groupBy("id_playlist", "market").agg(track_count)
    )
    codes = silver.selectExpr("explode(available_markets) AS market").filter(
        all_not_null("market")
    )
    markets = materialize(codes.distinct())
    n_pages = max(1, math.ceil(markets.count() / markets_per_page))

    def build_page(page: int) -> DataFrame:
        in_page = hash_bucket("market", slots=n_pages) == page
        entries = "collect_list(struct(market, n)) FILTER (WHERE market IS NOT NULL)"
        return (
            counts.filter(in_page | F.isnull("market"))
            .groupBy("id_playlist")
            .agg(
                F.max("n").alias("n_tracks"),
                F.expr(f"map_from_entries({entries}) AS playable"),
            )
            .withColumn(
                "codes", markets.filter(in_page).agg(F.collect_list("market")).scalar()
            )
            .withColumn("market", F.explode("codes"))
            .selectExpr(
                "id_playlist",
                "market",
                "n_tracks",
                "coalesce(playable[market], 0) AS n_playable",
            )
        )

    return reduce(DataFrame.union, map(build_page, range(n_pages)))
