from collections import Counter

import pytest

from tests.builders import (
    TIME_1,
    TIME_2,
    create_bronze_df,
    make_playlist_document,
    files,
    item,
    write_landing_files,
)
from tests.compare import row_multiset
from tracklake.errors import ColumnCollisionError
from tracklake.operators.flatten import explode_items, flatten_tracks
from tracklake.plans.daily import daily_run
from tracklake.plans.evolution import adopt_new_fields, flatten_evolving
from tracklake.schemas import BRONZE_SCHEMA, DAY, SILVER_SCHEMA
from tracklake.sources.landing import read_folder


def test_emits_one_row_per_item_and_none_for_null_or_empty_arrays():
    bronze_df = create_bronze_df(
        make_playlist_document("full", item("t"), item("t"), {"track": None}, None),
        make_playlist_document("empty"),
        make_playlist_document("no list", tracks={"items": None}),
        make_playlist_document("no tracks", tracks=None),
    )
    tracks_df = flatten_tracks(bronze_df)
    assert tracks_df.schema.simpleString() == SILVER_SCHEMA.simpleString()
    assert row_multiset(tracks_df, "id_playlist", "id_track") == {
        ("full", "t"): 2,
        ("full", None): 2,
    }
    positions = row_multiset(
        explode_items(bronze_df, {"id_track": "track.id"}), "item_position", "id_track"
    )
    assert positions == Counter([(1, "t"), (2, "t"), (3, None), (4, None)])


def test_same_named_album_and_track_fields_map_to_separate_columns():
    album = {
        "name": "album",
        "external_urls": {"web": "album link"},
        "artists": [{"id": "band"}],
    }
    track = {
        "name": "track",
        "external_urls": {"web": "track link"},
        "artists": [],
        "album": album,
    }
    row = flatten_tracks(
        create_bronze_df(make_playlist_document("p", {"track": track}))
    ).first()
    assert (row.name_album, row.external_urls.web) == ("album", "album link")
    assert (row.name_track, row.web) == ("track", "track link")
    assert (row.artistas_album[0].id, row.artista_track) == ("band", [])


def test_new_album_fields_become_columns(lake):
    new_item = item(
        "new", 7, label="Indie", rights=[{"year": 2020}], extra={}, **{"odd.name": 1}
    )
    new_item["track"]["album"]["popularity"] = 40
    table = lake.table("tracks")
    flatten_evolving(
        files(
            a=make_playlist_document("p", item("old")),
            b=make_playlist_document("p", new_item),
        ),
        table,
        TIME_1,
    )
    new, old = table.read().orderBy("id_track").collect()
    assert (new.popularity_track, new.popularity_album, new.label) == (7, 40, "Indie")
    assert (new.rights[0].year, new.extra, new["odd.name"]) == (2020, "{}", 1)
    assert (old.popularity_album, old.label, old.rights) == (None, None, None)


@pytest.mark.parametrize("field", ["isrc", "ID_TRACK", "name_album", "partition_day"])
def test_rejects_album_field_with_column_name_collision(lake, field):
    landing_df = files(a=make_playlist_document("p", item("t", **{field: "x"})))
    with pytest.raises(ColumnCollisionError, match=field):
        flatten_evolving(landing_df, lake.table("tracks"), TIME_1)
    assert not lake.table("tracks").exists()


def test_schema_evolution_populates_bronze_and_silver_from_next_run(spark, lake):
    write_landing_files(
        lake,
        a=make_playlist_document(
            "p", item("t", label="Indie"), images=[{"width": 640}], followers=None
        ),
    )
    daily_run(lake, TIME_1)
    adopt_new_fields(read_folder(spark, lake.landing), lake.bronze, lake.silver)
    daily_run(lake, TIME_2)
    old, new = lake.bronze.require(BRONZE_SCHEMA).read().orderBy(DAY).collect()
    assert (old.images, new.images[0].width) == (None, 640)
    assert [row.label for row in lake.silver.read().orderBy(DAY).collect()] == [
        None,
        "Indie",
    ]


@pytest.mark.parametrize(
    "landed",
    [
        make_playlist_document("p", file_name="x"),
        make_playlist_document("p", item("t", web=1)),
    ],
)
def test_schema_evolution_rejects_column_name_collision(lake, landed):
    with pytest.raises(ColumnCollisionError):
        adopt_new_fields(files(a=landed), lake.bronze, lake.silver)
    assert (lake.bronze.schema(), lake.silver.schema()) == (
        BRONZE_SCHEMA,
        SILVER_SCHEMA,
    )
