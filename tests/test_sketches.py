"""Tests that compare sketch estimates with exact results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY_1, DAY_2
from tests.compare import connect
from tracklake.analytics import queries, sketches
from tracklake.analytics.sql import ARTIST_CREDITS
from tracklake.operators.conform import conform_to_schema
from tracklake.schemas import DAY, SILVER_SCHEMA

EXACT_DISTINCT_COUNTS = f"""
WITH {ARTIST_CREDITS}
SELECT coalesce(partition_day, 'all'), count(DISTINCT id_playlist), count(DISTINCT id_track),
    count(DISTINCT id_album), count(DISTINCT id_artist)
FROM (FROM silver_tracks UNION ALL BY NAME FROM credits) GROUP BY ROLLUP (partition_day)"""


def test_distinct_counts(spark, any_dir):
    exact_counts = {
        day: counts
        for day, *counts in connect(any_dir).sql(EXACT_DISTINCT_COUNTS).fetchall()
    }
    estimates = queries.approx_distinct_counts(spark, any_dir).collect()
    assert sorted(row[DAY] for row in estimates) == sorted(exact_counts)
    for day, *counts in estimates:
        assert counts == pytest.approx(exact_counts[day], rel=0.03)


def test_sketches_merge_across_runs(spark, lake):
    table = lake.table("sketches")
    for day, start in ((DAY_1, 0), (DAY_2, 50_000), (DAY_2, 100_000)):
        df = spark.range(start, start + 200_000).selectExpr("string(id) AS id_track")
        sketches.store_daily_sketches(
            conform_to_schema(df.withColumn(DAY, F.lit(day)), SILVER_SCHEMA), table
        )
    counts = sketches.distinct_counts(table.read()).collect()
    expected = {DAY_1: 200_000, DAY_2: 200_000, "all": 300_000}
    assert {row[DAY]: row.n_tracks for row in counts} == pytest.approx(
        expected, rel=0.03
    )
    assert {row.n_artists for row in counts} == {0}


def test_duration_quantiles(spark, any_dir):
    duration_lists = connect(any_dir).sql(
        "SELECT partition_day, album_type, list(duration_ms) FROM silver_tracks "
        "WHERE duration_ms > 0 GROUP BY ALL"
    )
    groups = {
        (day, album_type): durations
        for day, album_type, durations in duration_lists.fetchall()
    }
    for row in queries.approx_duration_quantiles(spark, any_dir).collect():
        durations = groups.pop((row[DAY], row.album_type))
        assert row.n_rows == len(durations)
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in durations
            assert (
                sum(value < row[name] for value in durations)
                <= (quantile + 0.005) * row.n_rows
            )
            assert (
                sum(value <= row[name] for value in durations)
                >= (quantile - 0.005) * row.n_rows
            )
    assert not groups


def assert_heavy_hitters(
    estimates: dict[str, int], exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {
        album for album, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for album, estimate in estimates.items():
        assert exact_counts[album] >= 0.001 * total
        assert abs(estimate - exact_counts[album]) <= 0.001 * total


def test_heavy_albums(spark, any_dir):
    count_sql = "SELECT id_album, count(id_album) FROM silver_tracks GROUP BY ALL"
    exact_counts = dict(connect(any_dir).sql(count_sql).fetchall())
    assert_heavy_hitters(
        dict(queries.approx_heavy_albums(spark, any_dir).collect()), exact_counts
    )


def test_heavy_albums_when_cardinality_far_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr("string(floor(pow(1e6, rand(0)))) AS id_album")
    exact_counts = Counter(df.toArrow()["id_album"].to_pylist())
    assert len(exact_counts) > 50_000
    assert_heavy_hitters(dict(sketches.heavy_albums(df).collect()), exact_counts)
