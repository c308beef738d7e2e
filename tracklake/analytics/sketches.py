"""Estimates from mergeable sketches and partial aggregates, which avoid shuffling raw rows."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.keys import all_not_null
from tracklake.schemas import DAY
from tracklake.sources.table import Table

# 2^14 registers take 8 KB and have a standard error of 0.8%.
REGISTER_BITS = 14
COUNTED_IDS = {
    "n_playlists": "id_playlist",
    "n_tracks": "id_track",
    "n_albums": "id_album",
    "n_artists": "id_artist",
}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_daily_sketches(silver: DataFrame, sketches: Table) -> None:
    """Write daily HyperLogLog sketches per id column, overwriting only the days in ``silver``."""
    credits = silver.selectExpr("*", "explode_outer(artista_track.id) AS id_artist")
    # Hash the ids first, because sketches ignore empty strings.
    daily_sketches = credits.groupBy(DAY).agg(
        *(
            F.hll_sketch_agg(
                F.when(all_not_null(id_col), F.xxhash64(id_col)), REGISTER_BITS
            ).alias(name)
            for name, id_col in COUNTED_IDS.items()
        )
    )
    sketches.create(daily_sketches.schema).replace_partitions(daily_sketches)


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct id counts per stored day and overall (reported as day 'all')."""
    unions = (F.hll_union_agg(name).alias(name) for name in COUNTED_IDS)
    overall = sketches.agg(F.lit("all").alias(DAY), *unions)
    estimates = (F.hll_sketch_estimate(name).alias(name) for name in COUNTED_IDS)
    return sketches.unionByName(overall).select(DAY, *estimates)


def duration_quantiles(silver: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quantiles of positive track durations per day and album type, with duplicates."""
    probabilities = list(QUANTILES.values())
    quantiles = F.percentile_approx(
        "duration_ms", probabilities, math.ceil(1 / rank_error)
    )
    return (
        silver.filter("duration_ms > 0")
        .groupBy(DAY, "album_type")
        .agg(F.count("*").alias("n_rows"), quantiles.alias("found"))
        .selectExpr(
            "* EXCEPT (found)", *(f"found[{i}] AS {q}" for i, q in enumerate(QUANTILES))
        )
    )


def heavy_albums(silver: DataFrame, share: float = 0.002) -> DataFrame:
    """Return row counts for albums with at least ``share`` of the rows that have an album id.

    Map-side partial aggregation makes exact counting cheap, so the estimates are exact.
    """
    albums = silver.filter(all_not_null("id_album"))
    counts = albums.groupBy("id_album").agg(F.count("*").alias("estimated_rows"))
    total = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.filter(F.col("estimated_rows") >= total * Decimal(str(share)))
