import inspect
from types import GenericAlias
from typing import get_type_hints

import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    TIME_1,
    make_playlist_document,
    item,
    write_landing_files,
)
from tests.compare import row_multiset
from tracklake.cli import main
from tracklake.commands import JOBS, REPORTS, STREAMS, CommandContext
from tracklake.errors import LakeError, MissingTableError
from tracklake.streaming.current import CurrentTable


@pytest.fixture(autouse=True)
def keep_the_sessions_zone(spark):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    yield
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


def test_two_daily_runs_end_to_end(spark, lake, tmp_path):
    write_landing_files(
        lake, a=make_playlist_document("p", item("t"), item("u"), owner={"id": "ann"})
    )
    for run_time in ("2023-06-10T02:00Z", "2023-06-10T00:00-03:00"):
        main(
            [
                "job",
                "daily",
                "--lake",
                lake.root,
                "--run-time",
                run_time,
                "--name",
                "cli",
            ]
        )
    assert row_multiset(spark.table("cli_silver.tracks"), "partition_day") == {
        (DAY_1,): 2,
        (DAY_2,): 2,
    }

    output_path = str(tmp_path / "report")
    main(
        ["report", "tracks-per-playlist", "--lake", lake.root, "--output", output_path]
    )
    assert row_multiset(spark.read.parquet(output_path)) == {("p", 4): 1}

    main(["stream", "track-counts", "--lake", lake.root])
    counts_df = CurrentTable(spark, lake.path("current/track-counts")).read()
    assert row_multiset(counts_df) == {("p", 4, DAY_2): 1}

    main(["job", "compact-silver", "--lake", lake.root, "--target-bytes", "1000000"])
    main(["job", "erase-accounts", "--lake", lake.root, "--accounts", "nobody", "ann"])
    main(["stream", "track-counts", "--lake", lake.root])
    assert CurrentTable(spark, lake.path("current/track-counts")).read().isEmpty()


def test_command_arguments_match_function_signatures(lake):
    context = CommandContext(
        "any", lake, TIME_1, lake.path("silver"), accounts=["someone"]
    )
    JOBS["build-sketches"](context)
    for command in (*JOBS.values(), *REPORTS.values(), *STREAMS.values()):
        values = [argument(context) for argument in command.arguments]
        type_hints = get_type_hints(command.function)
        names = inspect.signature(command.function).bind(*values).arguments
        for name, value in zip(names, values, strict=True):
            expected_type = type_hints.get(name, object)
            expected_type = (
                expected_type.__origin__
                if isinstance(expected_type, GenericAlias)
                else expected_type
            )
            assert isinstance(value, expected_type), (command.function, name)


def test_errors_are_not_swallowed(lake, tmp_path):
    with pytest.raises(MissingTableError):
        main(["job", "refresh", "--lake", str(tmp_path / "absent")])
    with pytest.raises(LakeError, match="--input"):
        main(["job", "migrate", "--lake", lake.root])
    with pytest.raises(SystemExit):
        main(["job", "daily", "--lake", lake.root, "--run-time", "2023-06-10T02:00"])
