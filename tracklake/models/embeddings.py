"""Track embeddings learned from co-occurrence in playlists.

Co-occurrence counts are weighted by positive pointwise mutual information (PPMI), the matrix that
skip-gram models factorize (Levy and Goldberg, 2014). Random projection is then applied to a power
of that matrix (Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random
Projection", 2019). Every step is a join or an aggregation, so the full vocabulary never has to fit
on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.joins import lookup_join
from tracklake.operators.overlap import symmetrize_pairs
from tracklake.scratch import with_scratch_cleanup, IterationState, materialize


@with_scratch_cleanup
def track_embeddings(
    bronze: DataFrame, dimensions: int = 32, window: int = 3, steps: int = 3
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each track, so dot products measure similarity.

    Tracks at most ``window`` positions apart are neighbours, and ``steps`` is the number of
    propagation steps. Track sequences repeated across daily snapshots are deduplicated per
    playlist. A track with no neighbours keeps its random initial direction.
    """
    sequences = bronze.selectExpr("id", "tracks.items.track.id AS tracks").distinct()
    sequences = materialize(sequences.select(F.array_compact("tracks").alias("tracks")))
    tracks = sequences.selectExpr("explode(tracks) AS member").groupBy("member").count()
    weights = materialize(_neighbour_weights(sequences, tracks, window))

    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    sign_exprs = (
        f"IF(xxhash64(seed, {dim}) < 0, -1, 1) AS {col}"
        for dim, col in enumerate(dim_cols)
    )
    seeded = weights.withColumn("seed", F.xxhash64("other"))
    vectors = _normalized_weighted_sums(
        seeded.selectExpr("member", "weight", *sign_exprs), dim_cols
    )
    state = IterationState()
    for _ in range(steps - 1):
        neighbours = state.advance(vectors).withColumnRenamed("member", "other")
        vectors = _normalized_weighted_sums(
            lookup_join(weights, neighbours, ["other"]), dim_cols
        )
    return tracks.join(vectors, "member").select(
        F.col("member").alias("id_track"),
        F.col("count").alias("n_placements"),
        F.array(*dim_cols).alias("embedding"),
    )


def _neighbour_weights(
    sequences: DataFrame, tracks: DataFrame, window: int
) -> DataFrame:
    """Return PPMI weights for co-occurring tracks, plus a self-loop of weight 1 for each track."""
    pairs = (
        sequences.selectExpr("tracks", "posexplode(tracks) AS (index, member)")
        .selectExpr("member", f"explode(slice(tracks, index + 2, {window})) AS other")
        .filter("member != other")
    )
    counts = materialize(symmetrize_pairs(pairs).groupBy("member", "other").count())
    marginals = counts.groupBy("member").agg(F.sum("count").alias("margin"))
    with_marginals = lookup_join(counts, marginals, ["member"])
    with_marginals = lookup_join(
        with_marginals, marginals.toDF("other", "other_margin"), ["other"]
    )
    total = counts.agg(F.sum("count")).scalar()
    pmi = F.log(F.expr("count / margin / other_margin") * total).alias("weight")
    ppmi = with_marginals.select("member", "other", pmi).filter("weight > 0")
    return ppmi.union(tracks.selectExpr("member", "member", "1D"))


def _normalized_weighted_sums(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Return the L2-normalized weighted sum of vectors for each ``member``."""
    sums = vectors.groupBy("member").agg(
        *(F.expr(f"sum(weight * {c}) AS {c}") for c in dim_cols)
    )
    norm = F.sqrt(F.expr(" + ".join(f"{c} * {c}" for c in dim_cols)))
    normalized_exprs = (
        f"float(IF(length > 0, {c} / length, 0)) AS {c}" for c in dim_cols
    )
    return sums.withColumn("length", norm).selectExpr("member", *normalized_exprs)
