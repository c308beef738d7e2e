"""DuckDB reference queries over an export for the exactly reproducible parts of model output."""

from tracklake.analytics.sql import LATEST_SNAPSHOTS

LAST_POPULARITY = """
SELECT id_track,
    first(popularity_track ORDER BY partition_day DESC, popularity_track DESC) AS last_popularity
FROM silver_tracks
WHERE id_track IS NOT NULL AND popularity_track IS NOT NULL AND partition_day <= '20230604'
GROUP BY id_track"""

# Playlist-track pairs to score, with ground-truth labels (null if there is no later snapshot).
REMOVALS = """
WITH following AS (
    FROM silver_tracks WHERE partition_day > '20230605'
    QUALIFY partition_day = min(partition_day) OVER (PARTITION BY id_playlist)
)
SELECT id_playlist, held.id_track,
    CASE WHEN count(following.partition_day) > 0
        THEN count(*) FILTER (following.id_track = held.id_track) = 0 END AS removed
FROM silver_tracks AS held LEFT JOIN following USING (id_playlist)
WHERE held.partition_day = '20230605' AND id_playlist IS NOT NULL AND held.id_track IS NOT NULL
GROUP BY ALL"""

PLAYLIST_PROFILES = f"""
WITH {LATEST_SNAPSHOTS},
means AS (
    SELECT id_playlist, avg(popularity_track) AS mean_popularity,
        avg(duration_ms) AS mean_duration_ms,
        avg(CASE WHEN release_date[:4] SIMILAR TO '[12][0-9]{{3}}' THEN release_date[:4]::INT END)
            AS mean_year
    FROM latest WHERE type_track = 'track' GROUP BY id_playlist
)
FROM means WHERE COLUMNS(*) IS NOT NULL"""
