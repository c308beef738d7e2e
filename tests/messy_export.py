"""Generate a random export with low-cardinality values to trigger every kind of collision.

All data, including the malformed files, is synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from tracklake.operators.conform import prune_schema, walk
from tracklake.schemas import (
    BRONZE_SCHEMA,
    DIRECT_BRONZE_SCHEMA,
    DOCUMENT_SCHEMA,
    FILES_SCHEMA,
    BOOLEAN,
    LONG,
    RUNS_SCHEMA,
    SILVER_SCHEMA,
    STRING,
    extend_schema,
    make_struct,
)


def drop_fields(schema: StructType, *prefixes: str) -> StructType:
    leaf_paths = [path for path, data_type in walk(schema) if not list(walk(data_type))]
    return prune_schema(
        schema, [path for path in leaf_paths if not path.startswith(prefixes)]
    )


LEGACY_SCHEMA = drop_fields(
    DIRECT_BRONZE_SCHEMA, "followers", "tracks.items.track.explicit"
)
BATCHES_SCHEMA = extend_schema(
    StructType(
        make_struct(run_id=LONG).fields
        + drop_fields(SILVER_SCHEMA, "available_markets").fields
    ),
    label=STRING,
    popularity_album=LONG,
)
SCHEMAS = {
    "landing_files": FILES_SCHEMA,
    "bronze_playlists": BRONZE_SCHEMA,
    "silver_tracks": SILVER_SCHEMA,
    "track_batches": BATCHES_SCHEMA,
    "legacy_playlists": LEGACY_SCHEMA,
    "job_runs": RUNS_SCHEMA,
}

LOCAL_MIDNIGHT = datetime(2023, 6, 8, 3, tzinfo=UTC)
TIMESTAMPS = [
    LOCAL_MIDNIGHT + timedelta(days=days, seconds=seconds)
    for days in (-6, 0, 1)
    for seconds in (-1, -0.000_001, 0, 0.5, 40_000)
]
TEXTS = ["", " ", "Été", "été ", "Été", "ПЕСНЯ", "песня", "𝄞\n", "～", "a", "B"]
FIELD_CHOICES = {
    "partition_day": [
        "20230527",
        "20230531",
        "20230604",
        "20230605",
        "20230608",
        "20230609",
    ],
    "datesilver": TIMESTAMPS + [None] * len(TIMESTAMPS),
    "run_id": [1, 2, 3, 5, 8, 9],
    "snapshot_id": ["", "s1", "S1", "s2"],
    "available_markets": ["BR", "br", "US", ""],
    "isrc": [
        "",
        "-",
        *(f"{prefix}{n}" for prefix in ("BR-", "br ", "BR") for n in range(150)),
    ],
    "release_date": ["0000", "1999", "2020-05", "2021-01-31", "20x1", "3000"],
    "type_track": ["track", "track", "track", "episode"],
    "added_at": [
        *(
            f"2023-06-01T{time}Z"
            for time in ("09:59:59", "10:00:00", "10:29:59", "10:30:00")
        ),
        *("2023-06-01T11:00:00Z", "1971-01-01T00:00:00Z", "1970-12-31T23:59:59Z"),
        *("2023-02-30T00:00:00Z", "2023-06-01 10:00:00", "2023-06-01T10:00:00Z\n", ""),
    ],
}
ID_CHOICES = {
    "playlist": ["", "p1", "P1", "p2", "p3", "p4"],
    "track": ["", "T1", *(f"t{n}" for n in range(9))],
    "album": ["al1", "al1", "AL1", ""],
    "artist": ["", *(f"ar{n}" for n in range(400))],
    "added_by": ["u1", "u2"],
}
NON_NULLABLE_FIELDS = {"partition_day", "file_name", "run_id"}


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(schema: StructType, count: int) -> list[dict]:
        records = [_random_record(rng, schema, "playlist") for _ in range(count)]
        return records + rng.choices(records, k=count // 10)

    return {
        "landing_files": [
            _random_landing_file(rng, file_index) for file_index in range(40)
        ],
        "bronze_playlists": generate_rows(BRONZE_SCHEMA, 70),
        "silver_tracks": generate_rows(SILVER_SCHEMA, 500),
        "track_batches": generate_rows(BATCHES_SCHEMA, 150),
        "legacy_playlists": generate_rows(LEGACY_SCHEMA, 30),
        "job_runs": [
            {
                "run_id": run_id,
                "started_at": rng.choice(TIMESTAMPS),
                "run_type": "manual",
            }
            for run_id in range(10)
        ],
    }


def write(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write one Parquet file per table. Tables missing from `rows_by_table` are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_record(rng: random.Random, schema: StructType, entity: str) -> dict:
    return {
        field.name: _random_value(rng, field.dataType, field.name, entity)
        for field in schema
    }


def _random_value(
    rng: random.Random, data_type: DataType, name: str, entity: str
) -> object:
    if name not in NON_NULLABLE_FIELDS and rng.random() < 0.1:
        return None
    if isinstance(data_type, StructType):
        return _random_record(
            rng, data_type, "artist" if name.startswith("artist") else name
        )
    if isinstance(data_type, ArrayType):
        length = rng.randrange(9 if name == "items" else 3)
        return [
            _random_value(rng, data_type.elementType, name, entity)
            for _ in range(length)
        ]
    if name == "id" or name.startswith("id_"):
        return rng.choice(ID_CHOICES.get(name[3:] or entity, TEXTS))
    choices_by_type = {LONG: [0, 1, 2, 3, 7, 50, 100], BOOLEAN: [True, False]}
    return rng.choice(FIELD_CHOICES.get(name) or choices_by_type.get(data_type, TEXTS))


def _random_landing_file(rng: random.Random, file_index: int) -> dict:
    documents = [_random_record(rng, DOCUMENT_SCHEMA, "playlist") for _ in range(3)]
    for document in documents:
        document["colour"] = rng.choice([7, "red", {"rgb": 1}])
        document["Name"] = rng.choice([1, 2.5, None])
        document["images"] = rng.choice([[], [{}], [{"size": None}]])
    json_options = {"indent": rng.choice([None, 1]), "ensure_ascii": rng.random() < 0.5}
    json_object = json.dumps(documents[0], **json_options)
    json_array = json.dumps(documents, **json_options)
    contents = [
        *(
            json_object,
            json_array,
            f"\r\n\t{json_object}\n",
            json_array.replace("\n", "\r\n"),
            json_object,
            json_array,
        ),
        *(
            json_object + json_object,
            f"{json_array} and more",
            f"{json_object}]",
            f"{json_object},1]",
        ),
        *("", " \r\n", "[]", "{}", "null", "<html></html>"),
        *(
            json_object[:-1],
            json_array[:-9],
            f"[{json_object}, 3]",
            f"[{json_object}, null]",
        ),
    ]
    return {
        "file_name": f"{file_index} export%20é+{rng.choice(['.json', '.gz', ''])}",
        "modified_at": rng.choice(TIMESTAMPS),
        "content": contents[file_index % len(contents)],
    }
