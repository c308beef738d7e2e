"""DuckDB reference queries that compute each stream's expected result from an export's tables."""

from tracklake.operators.sql import (
    KEY,
    KEY_IS_COMPLETE,
    PENDING,
    PLAYLIST_ITEMS,
    SCALARS,
    flatten_sql,
    lake_day_sql,
)
from tracklake.sources.sql import LANDING_DOCUMENTS_CTE, ITEM_COUNT_SQL

STREAM_INGEST_BRONZE = f"""
WITH {LANDING_DOCUMENTS_CTE}
SELECT id, {lake_day_sql("modified_at")} AS partition_day, snapshot_id, {ITEM_COUNT_SQL} AS n_items, file_name
FROM landed WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id, partition_day ORDER BY modified_at, file_name, position)"""

STREAM_REFRESH_SILVER = f"SELECT {SCALARS} FROM {flatten_sql(PENDING)}"

STREAM_UPSERT_TRACKS = f"""
SELECT {KEY}, run_id, popularity_track FROM track_batches WHERE {KEY_IS_COMPLETE}
QUALIFY 1 = row_number() OVER (
    PARTITION BY {KEY} ORDER BY run_id DESC, popularity_track DESC NULLS LAST)"""

STREAM_TRACKS_PER_PLAYLIST = """
SELECT id_playlist, count(*) AS qtd, max(partition_day) AS last_day
FROM silver_tracks GROUP BY ALL"""

STREAM_PLAYLIST_STATE = f"""
SELECT id, min(partition_day) OVER playlist AS first_day, partition_day AS last_day,
    count(DISTINCT snapshot_id) OVER playlist AS n_versions, snapshot_id, {ITEM_COUNT_SQL} AS n_items
FROM bronze_playlists WHERE id IS NOT NULL WINDOW playlist AS (PARTITION BY id)
QUALIFY 1 = row_number() OVER (
    playlist ORDER BY partition_day DESC, snapshot_id DESC NULLS LAST, {ITEM_COUNT_SQL} DESC)"""

STREAM_HOURLY_ADDITIONS = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', added_at))) AS hour_start,
    count(*) AS n_additions
FROM (SELECT DISTINCT id_playlist, id_track, added_at FROM ({PLAYLIST_ITEMS}))
WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""

STREAM_EDIT_SESSIONS = f"""
WITH additions AS (
    SELECT *, epoch(added_at) - epoch(lag(added_at) OVER (
        PARTITION BY id_playlist, added_by ORDER BY added_at)) >= 1800 AS opens
    FROM (SELECT DISTINCT id_playlist, added_by, id_track, added_at FROM ({PLAYLIST_ITEMS}))
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT id_playlist, added_by, min(added_at) AS session_start, max(added_at) AS session_end,
    count(*) AS n_additions
FROM (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY id_playlist, added_by ORDER BY added_at) AS session
    FROM additions)
GROUP BY id_playlist, added_by, session"""
