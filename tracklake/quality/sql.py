"""DuckDB reference queries defining each quality check's expected result on an export."""

from tracklake.operators.conform import walk
from tracklake.operators.sql import (
    KEY,
    PENDING,
    flatten_sql,
    explode_items_sql,
    lake_day_sql,
)
from tracklake.schemas import (
    BRONZE_SCHEMA,
    DAY,
    SILVER_SCHEMA,
    SILVER_SCALAR_COLUMNS,
    STRING,
)
from tracklake.sources.sql import LANDING_DOCUMENTS_CTE, ITEM_COUNT_SQL

INGEST_STATUS = "SELECT file_name, snapshot_id, id, datesilver FROM bronze_playlists"

TRACKS_PER_PLAYLIST = (
    "SELECT id_playlist, count(*) AS qtd FROM silver_tracks GROUP BY ALL"
)

PENDING_BACKLOG = f"""
SELECT partition_day, count(*) AS n_documents,
    count(*) FILTER (datesilver IS NULL) AS pending_documents,
    coalesce(sum({ITEM_COUNT_SQL}) FILTER (datesilver IS NULL), 0)::BIGINT AS pending_tracks,
    count(*) FILTER (datesilver IS NULL AND {ITEM_COUNT_SQL} = 0) AS pending_empty,
    floor(epoch(max(datesilver))
        - epoch(timezone('America/Sao_Paulo', strptime(partition_day, '%Y%m%d')))
    )::BIGINT AS max_lag_seconds
FROM bronze_playlists GROUP BY partition_day"""


def _column_profile_sql(name: str) -> str:
    measure_sql = f"length({name})" if SILVER_SCHEMA[name].dataType == STRING else name
    return f"""
SELECT partition_day, '{name}' AS column_name, count(*) AS n_rows,
    count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct,
    min({measure_sql}) AS min_value, max({measure_sql}) AS max_value
FROM silver_tracks GROUP BY partition_day"""


PROFILE_SILVER = " UNION ALL".join(
    _column_profile_sql(name) for name in SILVER_SCALAR_COLUMNS if name != DAY
)

SNAPSHOT_GAPS = f"""
WITH stored AS (
    SELECT DISTINCT id_playlist, strptime(partition_day, '%Y%m%d')::DATE AS day
    FROM silver_tracks WHERE id_playlist IS NOT NULL
),
gaps AS (
    SELECT id_playlist, strftime(previous + 1, '%Y%m%d') AS gap_start,
        strftime(day - 1, '%Y%m%d') AS gap_end, day - previous - 1 AS missing_days
    FROM (SELECT *, lag(day) OVER (PARTITION BY id_playlist ORDER BY day) AS previous FROM stored)
)
SELECT *, missing_days - (
    SELECT count(DISTINCT {lake_day_sql("started_at")}) FROM job_runs
    WHERE {lake_day_sql("started_at")} BETWEEN gap_start AND gap_end) AS days_without_run
FROM gaps WHERE missing_days > 0"""

INFER_LANDING_SCHEMA = rf"""
WITH {LANDING_DOCUMENTS_CTE},
nodes AS (
    SELECT DISTINCT regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g') AS place,
        CASE node.type WHEN 'OBJECT' THEN 'struct' WHEN 'UBIGINT' THEN 'bigint'
            WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN NULL ELSE lower(node.type) END AS kind
    FROM landed, json_tree(document) AS node WHERE node.fullkey <> '$'
),
typed AS (
    SELECT place, CASE WHEN count(kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS data_type
    FROM nodes GROUP BY place
)
SELECT regexp_replace(place, '\[\]|"', '', 'g') AS field_path, data_type,
    field_path IN {tuple(path for path, _ in walk(BRONZE_SCHEMA))} AS in_bronze
FROM typed
WHERE place NOT LIKE '%[]' AND NOT EXISTS (
    FROM typed AS outer_field WHERE outer_field.data_type = 'string' AND (
        starts_with(typed.place, outer_field.place || '.')
        OR starts_with(typed.place, outer_field.place || '[')))"""

VALIDATE_LANDING = f"""
WITH {LANDING_DOCUMENTS_CTE},
contents AS (
    SELECT file_name, bool_or(id IS NULL) AS lacks_id, bool_or(tracks.items IS NULL) AS lacks_items,
        sum({ITEM_COUNT_SQL}) AS n_items
    FROM landed GROUP BY file_name
)
SELECT file_name,
    CASE WHEN blank THEN 'blank' WHEN documents IS NULL THEN 'unreadable'
        WHEN has_trailing_text THEN 'trailing_text' WHEN len(documents) = 0 THEN 'no_documents'
        WHEN lacks_id THEN 'missing_id' WHEN lacks_items THEN 'missing_items'
        ELSE 'ok' END AS verdict,
    coalesce(len(documents), 0) AS n_documents, coalesce(n_items, 0)::BIGINT AS n_items
FROM parsed_files LEFT JOIN contents USING (file_name)"""

VALIDATE_PENDING_TRACKS = f"""
SELECT id_playlist, partition_day, file_name, item_position, id_track, id_album,
    CASE WHEN id_playlist IS NULL THEN 'no_playlist_id' WHEN item.track IS NULL THEN 'no_track'
        WHEN id_track IS NULL THEN 'no_track_id' WHEN id_album IS NULL THEN 'no_album_id'
        WHEN count(*) OVER (PARTITION BY {KEY}) > 1 THEN 'repeated_key' ELSE 'ok' END AS verdict
FROM (
    SELECT *, item.track.id AS id_track, item.track.album.id AS id_album
    FROM {explode_items_sql(PENDING)})"""

TRUNCATED_PLAYLISTS = f"""
SELECT id, partition_day, file_name, tracks.total AS stated_total, {ITEM_COUNT_SQL} AS n_items,
    CASE WHEN stated_total IS NOT NULL THEN greatest(stated_total - n_items, 0)
    END AS missing_items,
    tracks.next IS NOT NULL AS has_next
FROM bronze_playlists WHERE tracks.next IS NOT NULL OR tracks.total > {ITEM_COUNT_SQL}"""

PREVIEW_MERGE = f"""
WITH incoming AS (
    SELECT {KEY}, count(*) AS incoming_rows, any_value(arrival) AS arrival
    FROM {flatten_sql(PENDING)} AS arrival GROUP BY ALL
),
stored AS (SELECT {KEY}, silver_tracks AS held FROM silver_tracks)
SELECT {KEY}, incoming_rows, count(held) AS stored_rows,
    CASE WHEN count(held) = 0 THEN 'insert' WHEN incoming_rows > 1 THEN 'conflict'
        WHEN bool_and(held IS NOT DISTINCT FROM arrival) THEN 'unchanged'
        ELSE 'update' END AS merge_action
FROM incoming LEFT JOIN stored USING ({KEY}) GROUP BY {KEY}, incoming_rows"""

RECONCILE_LAYERS = f"""
WITH items AS (SELECT {KEY} FROM {flatten_sql("bronze_playlists")}),
tracks AS (SELECT {KEY} FROM silver_tracks SEMI JOIN bronze_playlists USING (partition_day))
SELECT id_playlist, partition_day, count(item) AS bronze_items, count(track) AS silver_rows,
    count(missing) AS missing_rows, count(extra) AS extra_rows,
    coalesce(bool_or(waiting), false) AS pending
FROM (
    SELECT id AS id_playlist, partition_day, datesilver IS NULL AS waiting FROM bronze_playlists
    UNION ALL BY NAME SELECT *, 1 AS item FROM items
    UNION ALL BY NAME SELECT *, 1 AS track FROM tracks
    UNION ALL BY NAME SELECT *, 1 AS missing FROM (FROM items EXCEPT ALL FROM tracks)
    UNION ALL BY NAME SELECT *, 1 AS extra FROM (FROM tracks EXCEPT ALL FROM items))
WHERE id_playlist IS NOT NULL GROUP BY id_playlist, partition_day"""

IGNORED_CHANGES = f"""
WITH {LANDING_DOCUMENTS_CTE},
stored AS (SELECT id, snapshot_id AS held FROM bronze_playlists WHERE partition_day = '20230609')
SELECT id, snapshot_id, count(DISTINCT file_name) AS n_files, min(modified_at) AS first_arrival,
    min(held) AS stored_snapshot_id
FROM landed JOIN stored USING (id) WHERE snapshot_id IS NOT NULL
GROUP BY id, snapshot_id HAVING count(*) FILTER (held = snapshot_id) = 0"""
