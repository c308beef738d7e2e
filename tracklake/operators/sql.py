"""DuckDB SQL reference implementations of flattening and merging, used by the job tests."""

KEY = "id_playlist, id_track, id_album, partition_day"
KEY_IS_COMPLETE = (
    "id_playlist IS NOT NULL AND id_track IS NOT NULL AND id_album IS NOT NULL"
)
SCALARS = "* EXCLUDE (artistas_album, available_markets, external_urls, artista_track)"
PENDING = "(FROM bronze_playlists WHERE datesilver IS NULL)"


def lake_day_sql(timestamp: str) -> str:
    return f"strftime(timezone('America/Sao_Paulo', {timestamp}), '%Y%m%d')"


def explode_items_sql(documents: str) -> str:
    return f"""(
    SELECT *, id AS id_playlist, unnest(tracks.items) AS item,
        generate_subscripts(tracks.items, 1)::INT AS item_position
    FROM {documents})"""


def flatten_sql(documents: str) -> str:
    return f"""(
    SELECT id_playlist, t.album.album_type, t.album.artists AS artistas_album,
        t.album.available_markets, t.album.external_urls, t.album.href AS href_album,
        t.album.id AS id_album, t.album.name AS name_album, t.album.release_date,
        t.album.release_date_precision, t.album.total_tracks, t.album.type AS type_album,
        t.album.uri AS uri_album, t.artists AS artista_track, t.duration_ms, t.external_ids.isrc,
        t.external_urls.web, t.href AS href_track, t.id AS id_track, t.name AS name_track,
        t.popularity AS popularity_track, t.track_number, t.type AS type_track,
        t.uri AS uri_track, partition_day
    FROM (SELECT id_playlist, partition_day, item.track AS t FROM {explode_items_sql(documents)}))"""


def upsert_sql(target: str, source: str) -> str:
    """Build an upsert query: unique source keys update matches; all unmatched rows are inserted."""
    return f"""(
    WITH lone AS (FROM {source} QUALIFY count(*) OVER (PARTITION BY {KEY}) = 1)
    SELECT * FROM {target} ANTI JOIN lone USING ({KEY})
    UNION ALL BY NAME SELECT lone.* FROM lone JOIN {target} USING ({KEY})
    UNION ALL BY NAME SELECT * FROM {source} ANTI JOIN {target} USING ({KEY}))"""


PLAYLIST_ITEMS = rf"""
SELECT id_playlist, partition_day, snapshot_id, item_position, item.track.id AS id_track,
    item.added_by.id AS added_by,
    CASE WHEN regexp_full_match(item.added_at, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        AND item.added_at >= '1971'
        THEN timezone('UTC', try_strptime(item.added_at, '%Y-%m-%dT%H:%M:%SZ')) END AS added_at,
    item.is_local
FROM {explode_items_sql("bronze_playlists")}"""
