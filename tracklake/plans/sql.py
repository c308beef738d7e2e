"""DuckDB reference queries that compute each batch job's expected output from an export's tables."""

from tracklake.operators.sql import (
    KEY,
    KEY_IS_COMPLETE,
    PENDING,
    PLAYLIST_ITEMS,
    SCALARS,
    flatten_sql,
    lake_day_sql,
    upsert_sql,
)
from tracklake.sources.sql import LANDING_DOCUMENTS_CTE, ITEM_COUNT_SQL

_DOCUMENT_COLUMNS = f"id, partition_day, snapshot_id, {ITEM_COUNT_SQL} AS n_items, file_name, datesilver"
_RUN_TIME = "TIMESTAMPTZ '2023-06-10 02:00:00+00'"


def _with_ingest_metadata_sql(day: str) -> str:
    return f"(SELECT *, '{day}' AS partition_day, NULL::TIMESTAMPTZ AS datesilver FROM landed)"


def _inserted_rows_sql(day: str) -> str:
    return f"(FROM {_with_ingest_metadata_sql(day)} ANTI JOIN bronze_playlists USING (id, partition_day))"


def _bronze_after_ingest_sql(day: str) -> str:
    return f"(FROM bronze_playlists UNION ALL BY NAME FROM {_inserted_rows_sql(day)})"


INGEST_BRONZE = f"""
WITH {LANDING_DOCUMENTS_CTE}
SELECT id, partition_day, snapshot_id, name, owner.id AS owner_id, {ITEM_COUNT_SQL} AS n_items,
    file_name, datesilver
FROM {_bronze_after_ingest_sql("20230609")}"""

RESTART_INGEST = f"""
WITH {LANDING_DOCUMENTS_CTE}
SELECT {_DOCUMENT_COLUMNS} FROM {_bronze_after_ingest_sql("20230610")}"""

INGEST_NEW_VERSIONS = f"""
WITH {LANDING_DOCUMENTS_CTE}
SELECT id, snapshot_id, '20230610' AS partition_day, {ITEM_COUNT_SQL} AS n_items, file_name
FROM landed ANTI JOIN bronze_playlists USING (id, snapshot_id)
WHERE id IS NOT NULL AND snapshot_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id, snapshot_id ORDER BY modified_at, file_name, position)"""

INGEST_LATEST_WINS = f"""
WITH {LANDING_DOCUMENTS_CTE},
latest AS (
    FROM {_with_ingest_metadata_sql("20230609")} WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY modified_at DESC, file_name DESC, position DESC)
)
SELECT {_DOCUMENT_COLUMNS} FROM (
    SELECT * FROM bronze_playlists ANTI JOIN latest USING (id, partition_day)
    UNION ALL BY NAME
    SELECT latest.* FROM latest LEFT JOIN bronze_playlists USING (id, partition_day))"""

MIGRATE_LEGACY_BRONZE = f"""
SELECT id, partition_day, snapshot_id, followers.total AS followers_total, {ITEM_COUNT_SQL} AS n_items,
    coalesce(len(list_filter(tracks.items, lambda item: item.track IS NOT NULL)), 0) AS n_tracks,
    file_name, datesilver
FROM (
    FROM bronze_playlists
    UNION ALL BY NAME
    SELECT DISTINCT * FROM legacy_playlists ANTI JOIN bronze_playlists USING (id, partition_day)
    WHERE id IS NOT NULL)"""

REFRESH_SILVER = (
    f"SELECT {SCALARS} FROM {upsert_sql('silver_tracks', flatten_sql(PENDING))}"
)

REJECTED_TRACKS = f"""
SELECT {SCALARS} FROM {flatten_sql(PENDING)} SEMI JOIN silver_tracks USING ({KEY})
QUALIFY count(*) OVER (PARTITION BY {KEY}) > 1"""

RESOLVE_REJECTED = f"""
WITH chosen AS (
    SELECT {KEY}, max(popularity_track) AS best, true AS settled
    FROM ({REJECTED_TRACKS}) GROUP BY ALL
)
SELECT {KEY}, IF(settled, best, popularity_track) AS popularity_track
FROM ({REFRESH_SILVER}) LEFT JOIN chosen USING ({KEY})"""

RESTART_REFRESH = f"""
SELECT {KEY}, name_track, isrc, popularity_track FROM ({REFRESH_SILVER}) WHERE {KEY_IS_COMPLETE}"""

REFRESH_DURING_INGEST = f"""
WITH {LANDING_DOCUMENTS_CTE},
flag AS (SELECT CASE WHEN max({ITEM_COUNT_SQL}) > 0 THEN {_RUN_TIME} END FROM {PENDING})
SELECT {_DOCUMENT_COLUMNS} FROM (
    SELECT * REPLACE (coalesce(datesilver, (FROM flag)) AS datesilver) FROM bronze_playlists
    UNION ALL BY NAME FROM {_inserted_rows_sql("20230609")})"""

LOAD_DIRECT = f"""
WITH {LANDING_DOCUMENTS_CTE},
one_run AS (SELECT {SCALARS} FROM {flatten_sql(_with_ingest_metadata_sql("20230610"))})
FROM one_run UNION ALL FROM one_run"""

DAILY_RUN = f"""
WITH {LANDING_DOCUMENTS_CTE},
bronze AS {_bronze_after_ingest_sql("20230610")},
incoming AS {flatten_sql("(FROM bronze WHERE datesilver IS NULL)")},
silver AS {upsert_sql("silver_tracks", "incoming")}
SELECT id_playlist, partition_day, count(in_bronze) AS bronze_rows, count(in_silver) AS silver_rows,
    coalesce(sum(popularity_track), 0)::BIGINT AS popularity_sum
FROM (
    SELECT id AS id_playlist, partition_day, 1 AS in_bronze FROM bronze
    UNION ALL BY NAME
    SELECT id_playlist, partition_day, 1 AS in_silver, popularity_track FROM silver)
GROUP BY ALL"""

DAILY_RERUN = f"""
WITH {LANDING_DOCUMENTS_CTE}
SELECT id AS id_playlist, partition_day, count(*) AS bronze_rows,
    sum({ITEM_COUNT_SQL})::BIGINT AS silver_rows
FROM (
    FROM {_with_ingest_metadata_sql("20230609")}
    UNION ALL FROM {_with_ingest_metadata_sql("20230610")}
    UNION ALL FROM {_with_ingest_metadata_sql("20230610")} WHERE id IS NULL)
GROUP BY ALL"""

BOOTSTRAP_LAKE = f"""
WITH {LANDING_DOCUMENTS_CTE}
SELECT {KEY}, name_track, name_album, web, external_urls.web AS album_web,
    len(artista_track) AS n_track_artists, len(artistas_album) AS n_album_artists,
    len(available_markets) AS n_markets, artista_track[1].name AS first_artist
FROM {flatten_sql(_with_ingest_metadata_sql("20230609"))}"""

BACKFILL_RUNS = f"""
WITH {LANDING_DOCUMENTS_CTE},
runs AS (SELECT *, {lake_day_sql("started_at")} AS partition_day FROM job_runs),
reads AS (
    SELECT run_id, {ITEM_COUNT_SQL} AS n_items,
        id IS NULL OR run_id = min(run_id) OVER (PARTITION BY partition_day, id) AS inserted
    FROM runs JOIN landed ON modified_at <= started_at
)
SELECT run_id, partition_day,
    (SELECT count(*) FROM landing_files WHERE modified_at <= started_at) AS files_read,
    count(inserted) AS documents_read, count(*) FILTER (inserted) AS documents_inserted,
    coalesce(sum(n_items) FILTER (inserted), 0)::BIGINT AS track_rows_added
FROM runs LEFT JOIN reads USING (run_id)
GROUP BY run_id, partition_day, started_at"""

# Each recursive step produces a full snapshot of silver after applying the next batch.
UPSERT_BATCHES = f"""
WITH RECURSIVE batches AS (
    SELECT dense_rank() OVER (ORDER BY run_id) - 1 AS turn, {KEY}, name_track, popularity_track,
        count(*) OVER (PARTITION BY run_id, {KEY}) AS copies
    FROM track_batches
),
states AS (
    SELECT 0::BIGINT AS turn, {KEY}, name_track, popularity_track,
        len(available_markets) AS n_markets
    FROM silver_tracks
    UNION ALL (
        WITH before AS (FROM states WHERE turn IN (SELECT turn FROM batches)),
        accepted AS (
            FROM batches WHERE turn IN (SELECT turn FROM before) AND NOT EXISTS (
                FROM before JOIN batches AS b USING (turn, {KEY}) WHERE b.copies > 1))
        SELECT turn + 1, {KEY},
            IF(copies IS NULL, before.name_track, accepted.name_track),
            IF(copies IS NULL, before.popularity_track, accepted.popularity_track), n_markets
        FROM before LEFT JOIN accepted USING (turn, {KEY})
        UNION ALL
        SELECT turn + 1, {KEY}, name_track, popularity_track, NULL
        FROM accepted ANTI JOIN before USING ({KEY}))
)
SELECT * EXCLUDE (turn) FROM states WHERE turn = (SELECT max(turn) FROM states)"""

APPEND_EVOLVING = f"""
SELECT {KEY}, popularity_track, len(available_markets) AS n_markets, label, popularity_album
FROM (FROM silver_tracks UNION ALL BY NAME FROM track_batches)"""

FLATTEN_EVOLVING = f"""
WITH {LANDING_DOCUMENTS_CTE}
SELECT id AS id_playlist, item->>'$.track.id' AS id_track, item->>'$.track.album.id' AS id_album,
    item->>'$.track.album.name' AS name_album,
    (item->>'$.track.popularity')::BIGINT AS popularity_track,
    (item->>'$.track.album.popularity')::BIGINT AS popularity_album,
    item->>'$.track.album.label' AS label
FROM (SELECT id, unnest(json_extract(document, '$.tracks.items[*]')) AS item FROM landed)"""

DAILY_RUN_EVOLVING = f"""
SELECT {KEY}, popularity_track, popularity_album, label FROM (
    FROM ({REFRESH_SILVER})
    UNION ALL BY NAME SELECT *, '20230610' AS partition_day FROM ({FLATTEN_EVOLVING}))"""

REBUILD_SILVER = f"""
SELECT {SCALARS} FROM (
    SELECT * FROM silver_tracks ANTI JOIN bronze_playlists USING (partition_day)
    UNION ALL BY NAME FROM {flatten_sql("bronze_playlists")})"""

DEDUPE_SILVER = f"""
SELECT {KEY}, max(popularity_track) AS popularity_track, count(*) AS copies
FROM silver_tracks WHERE {KEY_IS_COMPLETE} GROUP BY ALL
UNION ALL
SELECT {KEY}, popularity_track, copies FROM (
    SELECT *, count(*) AS copies FROM silver_tracks WHERE NOT ({KEY_IS_COMPLETE}) GROUP BY ALL)"""

BUILD_PLAYLIST_ITEMS = PLAYLIST_ITEMS

BUILD_CATALOG = """
WITH mentions AS (
    SELECT 'track' AS entity, id_track AS entity_id, name_track AS name, partition_day, id_playlist
    FROM silver_tracks
    UNION ALL SELECT 'album', id_album, name_album, partition_day, id_playlist FROM silver_tracks
    UNION ALL SELECT 'artist', artist.id, artist.name, partition_day, id_playlist FROM (
        SELECT *, unnest(artista_track) AS artist FROM silver_tracks
        UNION ALL SELECT *, unnest(artistas_album) FROM silver_tracks)
)
SELECT entity, entity_id,
    first(name ORDER BY partition_day DESC, name) FILTER (name IS NOT NULL) AS entity_name,
    min(partition_day) AS first_day, max(partition_day) AS last_day,
    count(DISTINCT id_playlist) AS n_playlists
FROM mentions WHERE entity_id IS NOT NULL GROUP BY ALL"""

REGISTER_AND_READ_SILVER = f"SELECT {SCALARS} FROM silver_tracks"

_LAYER_COLUMNS = """(
    SELECT 'bronze' AS layer, * FROM (DESCRIBE bronze_playlists)
    UNION ALL SELECT 'silver', * FROM (DESCRIBE silver_tracks))"""

DESCRIBE_TABLES = f"""
SELECT layer, column_name,
    CASE WHEN column_type LIKE '%[]' THEN 'array' WHEN column_type = 'VARCHAR' THEN 'string'
        ELSE lower(regexp_extract(column_type, '[A-Z]+')) END AS data_type,
    column_name = 'partition_day' AS is_partition
FROM {_LAYER_COLUMNS}"""

CLEAR_TABLES = f"""
SELECT layer,
    CASE layer WHEN 'bronze' THEN (SELECT count(*) FROM bronze_playlists)
        ELSE (SELECT count(*) FROM silver_tracks) END AS rows_before,
    0::BIGINT AS rows_after, count(*) AS columns_after
FROM {_LAYER_COLUMNS} GROUP BY layer"""

SCAN_JSON_DOCUMENTS = f"""
WITH {LANDING_DOCUMENTS_CTE}
SELECT file_name, position::INT AS position, id, snapshot_id, name, {ITEM_COUNT_SQL} AS n_items
FROM landed"""

DAY_STAMP = f"""
SELECT file_name, {lake_day_sql("modified_at")} AS partition_day,
    strftime(timezone('UTC', modified_at), '%Y%m%d') AS utc_day
FROM landing_files"""

PREVIEW_INGEST = f"""
WITH {LANDING_DOCUMENTS_CTE}
SELECT id, partition_day, snapshot_id, file_name, datesilver FROM {_inserted_rows_sql("20230609")}"""

FLATTEN_TRACKS = f"SELECT {SCALARS} FROM {flatten_sql('bronze_playlists')}"

COUNT_PENDING_TRACKS = f"SELECT count(*) AS n_tracks FROM {flatten_sql(PENDING)}"

MATCHED_TRACKS = f"""
SELECT {KEY}, name_track, popularity_track
FROM silver_tracks SEMI JOIN {flatten_sql(PENDING)} USING ({KEY})"""

MERGE_INSERT_NEW = f"""
SELECT {KEY}, name_track, popularity_track FROM (
    FROM silver_tracks
    UNION ALL BY NAME FROM track_batches ANTI JOIN silver_tracks USING ({KEY}))"""

MARK_PROCESSED = f"""
SELECT id, partition_day, snapshot_id, file_name, coalesce(datesilver, {_RUN_TIME}) AS datesilver
FROM bronze_playlists"""

COMPACTED_ROWS = f"""
SELECT {SCALARS}, len(artista_track) AS n_track_artists, len(artistas_album) AS n_album_artists,
    len(available_markets) AS n_markets
FROM (
    FROM silver_tracks
    UNION ALL BY NAME SELECT * EXCLUDE (run_id, label, popularity_album) FROM track_batches)"""

ERASE_ACCOUNTS = """
WITH documents AS (
    SELECT 'bronze' AS layer, id, partition_day, owner.id AS owner_id,
        coalesce([item.added_by.id FOR item IN tracks.items], []) AS contributors
    FROM bronze_playlists
    UNION ALL
    SELECT 'legacy', id, partition_day, owner.id,
        coalesce([item.added_by.id FOR item IN tracks.items], [])
    FROM legacy_playlists
), additions AS (
    SELECT owner_id, unnest(contributors) AS account FROM documents WHERE layer = 'bronze'
), accounts AS (
    (SELECT owner_id AS account FROM documents WHERE layer = 'bronze' AND owner_id IS NOT NULL
     GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION
    (SELECT account FROM additions WHERE account != owner_id
     GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
), owned AS (
    SELECT id FROM documents SEMI JOIN accounts ON owner_id = account
), remaining AS (
    SELECT layer, id, partition_day, contributors
    FROM documents ANTI JOIN accounts ON owner_id = account
    UNION ALL
    SELECT 'silver', id_playlist, partition_day, [] FROM silver_tracks
)
SELECT layer, id AS id_playlist, partition_day, count(*) AS n_rows,
    sum(len(contributors))::BIGINT AS n_items,
    sum(len([c FOR c IN contributors IF NOT list_contains(erased, c)]))::BIGINT AS n_attributed
FROM remaining ANTI JOIN owned USING (id),
    (SELECT coalesce(list(account), []) AS erased FROM accounts)
GROUP BY ALL"""
