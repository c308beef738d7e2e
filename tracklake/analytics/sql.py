"""Brute-force DuckDB reference queries that define each report's expected output on an export."""

_DATE = "strptime(partition_day, '%Y%m%d')::DATE"

LATEST_SNAPSHOTS = """
latest AS (
    FROM silver_tracks WHERE id_playlist IS NOT NULL
    QUALIFY partition_day = max(partition_day) OVER (PARTITION BY id_playlist)
),
current_tracks AS (SELECT DISTINCT id_playlist, id_track FROM latest WHERE id_track IS NOT NULL)"""

_HISTORY = """
stored_days AS (
    SELECT *, row_number() OVER days AS place, lag(partition_day) OVER days AS previous_day,
        lead(partition_day) OVER days AS next_day
    FROM (SELECT DISTINCT id_playlist, partition_day FROM silver_tracks)
    WINDOW days AS (PARTITION BY id_playlist ORDER BY partition_day)
),
held AS (
    SELECT DISTINCT stored_days.*, id_track
    FROM stored_days JOIN silver_tracks USING (id_playlist, partition_day)
    WHERE id_track IS NOT NULL
)"""

ARTIST_CREDITS = """
credits AS (
    SELECT *, unnest(list_transform(artista_track, lambda artist: artist.id)) AS id_artist
    FROM silver_tracks
)"""

_ARTIST_LINKS = f"""{ARTIST_CREDITS},
credited AS (SELECT DISTINCT id_track, id_artist FROM credits),
links AS MATERIALIZED (
    SELECT DISTINCT a.id_artist, b.id_artist AS neighbour
    FROM credited AS a JOIN credited AS b USING (id_track) WHERE a.id_artist <> b.id_artist
)"""

CURRENT_PLAYLIST_TRACKS = f"""
WITH {LATEST_SNAPSHOTS},
debuts AS (
    SELECT id_playlist, id_track, min(partition_day) AS first_day FROM silver_tracks GROUP BY ALL
)
SELECT id_playlist, id_track, partition_day, count(*) AS copies,
    max(popularity_track) AS popularity_track, first_day
FROM latest JOIN debuts USING (id_playlist, id_track) GROUP BY ALL"""

PLAYLIST_DAILY_CHANGES = f"""
WITH {_HISTORY},
after AS (
    SELECT id_playlist, partition_day, id_track, previous_day
    FROM held WHERE previous_day IS NOT NULL
),
before AS (
    SELECT id_playlist, next_day, id_track, partition_day FROM held WHERE next_day IS NOT NULL
)
SELECT *, 'added' AS change_type FROM (FROM after EXCEPT FROM before)
UNION ALL SELECT *, 'removed' FROM (FROM before EXCEPT FROM after)"""

TRACK_MEMBERSHIP_SPELLS = f"""
WITH {_HISTORY}
SELECT id_playlist, id_track, min(partition_day) AS first_day, max(partition_day) AS last_day,
    count(*) AS n_days, last(next_day ORDER BY place) AS removed_day
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY id_playlist, id_track ORDER BY place) AS spell
    FROM held)
GROUP BY id_playlist, id_track, spell"""

PLAYLIST_VERSIONS = """
WITH daily AS (
    FROM (
        SELECT id, partition_day, snapshot_id, name FROM bronze_playlists
        UNION ALL SELECT id, partition_day, snapshot_id, name FROM legacy_playlists)
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, partition_day ORDER BY snapshot_id DESC NULLS LAST, name DESC NULLS LAST)
),
starts AS (
    FROM daily WINDOW days AS (PARTITION BY id ORDER BY partition_day)
    QUALIFY row_number() OVER days = 1 OR snapshot_id IS DISTINCT FROM lag(snapshot_id) OVER days
        OR name IS DISTINCT FROM lag(name) OVER days
)
SELECT id, (row_number() OVER days)::INT AS version_no, snapshot_id, name,
    partition_day AS valid_from, lead(partition_day) OVER days AS valid_to
FROM starts WINDOW days AS (PARTITION BY id ORDER BY partition_day)"""

FOLLOWER_GROWTH = f"""
SELECT *, n_followers - lag(n_followers) OVER days AS gained,
    (n_followers - lag(n_followers) OVER days)
        / ({_DATE} - lag({_DATE}) OVER days) AS gained_per_day
FROM (
    SELECT id, partition_day, max(followers.total) AS n_followers FROM bronze_playlists
    WHERE id IS NOT NULL AND followers.total IS NOT NULL GROUP BY ALL)
WINDOW days AS (PARTITION BY id ORDER BY partition_day)"""

PLAYLIST_DAILY_SUMMARY = f"""
WITH {ARTIST_CREDITS},
artists AS (
    SELECT id_playlist, partition_day, count(DISTINCT id_artist) AS n FROM credits GROUP BY ALL
)
SELECT id_playlist, partition_day, count(*) AS n_rows, count(DISTINCT id_track) AS n_tracks,
    count(DISTINCT id_album) AS n_albums, coalesce(max(n), 0) AS n_artists,
    sum(duration_ms)::BIGINT AS total_duration_ms, avg(popularity_track) AS mean_popularity
FROM silver_tracks LEFT JOIN artists USING (id_playlist, partition_day)
WHERE id_playlist IS NOT NULL GROUP BY id_playlist, partition_day"""

POPULARITY_TREND = f"""
SELECT *, popularity - lag(popularity) OVER days AS popularity_change,
    avg(popularity) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS mean_7d
FROM (
    SELECT id_track, partition_day, max(popularity_track) AS popularity FROM silver_tracks
    WHERE id_track IS NOT NULL AND popularity_track IS NOT NULL GROUP BY ALL)
WINDOW days AS (PARTITION BY id_track ORDER BY {_DATE})"""

DAILY_TOP_TRACKS = """
WITH charts AS (
    SELECT *, dense_rank() OVER (ORDER BY partition_day) AS issue,
        (row_number() OVER (PARTITION BY partition_day ORDER BY n_playlists DESC, id_track))::INT
            AS chart_rank
    FROM (
        SELECT partition_day, id_track, count(DISTINCT id_playlist) AS n_playlists
        FROM silver_tracks WHERE id_playlist IS NOT NULL AND id_track IS NOT NULL GROUP BY ALL)
    QUALIFY chart_rank <= 100
)
SELECT now.partition_day, now.chart_rank, now.id_track, now.n_playlists,
    before.chart_rank AS previous_rank
FROM charts AS now
LEFT JOIN charts AS before ON before.id_track = now.id_track AND before.issue = now.issue - 1"""

ARTIST_DAILY_REACH = f"""
WITH {ARTIST_CREDITS},
followers AS (
    SELECT id AS id_playlist, partition_day, max(followers.total) AS n
    FROM bronze_playlists GROUP BY ALL
),
reach AS (
    SELECT partition_day, id_artist, sum(n)::BIGINT AS follower_reach
    FROM (SELECT DISTINCT partition_day, id_artist, id_playlist FROM credits)
    JOIN followers USING (id_playlist, partition_day) GROUP BY ALL
)
SELECT partition_day, id_artist, count(DISTINCT id_track) AS n_tracks,
    count(DISTINCT id_playlist) AS n_playlists, follower_reach
FROM credits LEFT JOIN reach USING (partition_day, id_artist)
WHERE id_artist IS NOT NULL GROUP BY ALL"""

ALBUM_COVERAGE = """
WITH leaders AS (
    SELECT id_album, id_track AS top_track FROM silver_tracks WHERE id_track IS NOT NULL
    GROUP BY id_album, id_track
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id_album ORDER BY count(DISTINCT id_playlist) DESC, id_track)
)
SELECT id_album, count(DISTINCT id_track) AS n_tracks, count(DISTINCT id_playlist) AS n_playlists,
    CASE WHEN max(total_tracks) > 0 THEN n_tracks / max(total_tracks) END AS coverage, top_track,
    median(popularity_track) AS median_popularity
FROM silver_tracks LEFT JOIN leaders USING (id_album)
WHERE id_album IS NOT NULL GROUP BY id_album, top_track"""

MARKET_AVAILABILITY = f"""
WITH {LATEST_SNAPSHOTS},
markets AS (SELECT DISTINCT unnest(available_markets) AS market FROM silver_tracks)
SELECT id_playlist, market, count(DISTINCT id_track) AS n_tracks,
    count(DISTINCT id_track) FILTER (list_contains(available_markets, market)) AS n_playable
FROM latest, markets WHERE id_track IS NOT NULL AND market IS NOT NULL GROUP BY ALL"""

TRACK_COOCCURRENCE = f"""
WITH {LATEST_SNAPSHOTS},
held AS (SELECT *, count(*) OVER (PARTITION BY id_track) AS support FROM current_tracks)
SELECT a.id_track, b.id_track AS other_track,
    (row_number() OVER (PARTITION BY a.id_track ORDER BY count(*) DESC, b.id_track))::INT
        AS pair_rank,
    count(*) AS shared_playlists, count(*) / a.support AS confidence
FROM held AS a JOIN held AS b USING (id_playlist) WHERE a.id_track <> b.id_track
GROUP BY a.id_track, b.id_track, a.support HAVING count(*) >= 2 QUALIFY pair_rank <= 10"""

SIMILAR_PLAYLISTS = f"""
WITH {LATEST_SNAPSHOTS},
held AS (
    SELECT *, count(*) OVER (PARTITION BY id_playlist) AS size FROM current_tracks QUALIFY size >= 5
)
SELECT a.id_playlist AS playlist_a, b.id_playlist AS playlist_b, count(*) AS shared_tracks,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM held AS a JOIN held AS b USING (id_track) WHERE a.id_playlist < b.id_playlist
GROUP BY a.id_playlist, b.id_playlist, a.size, b.size HAVING similarity >= 0.6"""

RECORDING_CLUSTERS = """
WITH RECURSIVE marks AS (
    SELECT id_track, [upper(regexp_replace(isrc, '[- ]', '', 'g'))] AS mark FROM silver_tracks
    UNION SELECT id_track, [artista_track[1].id, lower(trim(name_track, ' '))] FROM silver_tracks
),
valid AS (FROM marks WHERE len(list_filter(mark, lambda part: part <> '')) = len(mark)),
links AS (
    SELECT DISTINCT a.id_track AS reached, b.id_track AS neighbour
    FROM valid AS a JOIN valid AS b USING (mark) WHERE a.id_track <> b.id_track
),
paths AS (
    SELECT DISTINCT id_track, id_track AS reached FROM silver_tracks WHERE id_track IS NOT NULL
    UNION SELECT id_track, neighbour FROM paths JOIN links USING (reached)
)
SELECT id_track, min(reached) AS cluster_id, count(*) AS cluster_size FROM paths GROUP BY ALL"""

ARTIST_RANK = f"""
WITH RECURSIVE {_ARTIST_LINKS},
size AS (SELECT count(DISTINCT id_artist) FROM links),
scores AS (
    SELECT 0 AS step, id_artist, count(*) AS n_neighbours, 1 / (FROM size) AS score
    FROM links GROUP BY id_artist
    UNION ALL
    SELECT step + 1, links.id_artist, count(*),
        0.15 / (FROM size) + 0.85 * sum(score / n_neighbours)
    FROM links JOIN scores ON scores.id_artist = neighbour WHERE step < 20
    GROUP BY step, links.id_artist
)
SELECT id_artist, n_neighbours, score FROM scores WHERE step = 20"""

ARTIST_COMMUNITIES = f"""
WITH RECURSIVE {_ARTIST_LINKS},
voters AS (FROM links UNION SELECT id_artist, id_artist FROM links),
labels AS (
    SELECT DISTINCT 0 AS step, id_artist, id_artist AS label FROM links
    UNION ALL
    SELECT step + 1, id_artist, first(label ORDER BY votes DESC, label) FROM (
        SELECT step, voters.id_artist, label, count(*) AS votes
        FROM voters JOIN labels ON labels.id_artist = neighbour WHERE step < 10 GROUP BY ALL)
    GROUP BY step, id_artist
)
SELECT id_artist, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labels WHERE step = 10"""
