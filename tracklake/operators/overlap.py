"""Co-occurrence counts between group members: tracks in playlists, or artists credited on tracks.

Members that belong to exactly the same groups form a cohort, and shared groups are counted per
cohort pair. A group of a million members that occur nowhere else collapses to a single cohort.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.keys import hash_bucket, set_fingerprint
from tracklake.operators.joins import repartition_for_fanout, lookup_join, salted_join
from tracklake.operators.ranking import top_per_group
from tracklake.scratch import materialize, staged

PAIRS_PER_TILE = 2_000_000


@dataclass(frozen=True)
class Cohorts:
    """Cohort mappings for members and groups. Cohort ids are ordered by their smallest member."""

    members: DataFrame  # member, cohort
    groups: DataFrame  # group, cohort


def build_cohorts(memberships: DataFrame) -> Cohorts:
    """Build cohorts from distinct (group, member) rows."""
    fingerprints = memberships.groupBy("member").agg(
        set_fingerprint("group").alias("mark")
    )
    with staged(fingerprints) as staged_fingerprints:
        representatives = (
            staged_fingerprints.groupBy("mark")
            .agg(F.min("member").alias("member"))
            .sort("member")
        )
        with staged(
            representatives.withColumn("cohort", F.monotonically_increasing_id())
        ) as representatives:
            members = lookup_join(
                staged_fingerprints, representatives.drop("member"), ["mark"]
            ).drop("mark")
            groups = lookup_join(memberships, representatives, ["member"]).select(
                "group", "cohort"
            )
            return Cohorts(materialize(members), materialize(groups))


def top_partners(
    memberships: DataFrame,
    limit: int,
    min_shared: int,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Return each member's top ``limit`` partners by shared groups, breaking ties by smallest id.

    The columns are member, other, shared and a 1-based ``rank``. Partners must share at least
    ``min_shared`` groups.

    All members of a cohort tie, so only its smallest members can rank, and they all have the same
    top partners. ``limit + 1`` candidates are kept because one may be the member itself.
    """
    cohorts = build_cohorts(memberships)
    candidate_limit = limit + 1
    cohort_pairs = _top_partners_per_tile(
        cohorts.groups, candidate_limit, min_shared, pairs_per_tile
    )
    cohort_pairs = top_per_group(
        cohort_pairs,
        ["cohort"],
        [F.desc("shared"), "other_cohort"],
        candidate_limit,
        "rank",
    )
    other_members = cohorts.members.toDF("other", "other_cohort")
    smallest_members = top_per_group(
        other_members, ["other_cohort"], ["other"], candidate_limit, "rank"
    ).drop("rank")
    order_by = [F.desc("shared"), "other"]
    candidates = lookup_join(cohort_pairs, smallest_members, ["other_cohort"])
    top_candidates = top_per_group(
        candidates, ["cohort"], order_by, candidate_limit, "rank"
    )
    partners = lookup_join(cohorts.members, top_candidates, ["cohort"]).filter(
        "member != other"
    )
    ranked = top_per_group(partners, ["member"], order_by, limit, "rank")
    return ranked.select("member", "other", "shared", "rank")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each (member, other) pair in both directions, in a single pass."""
    value_cols = [
        column for column in pairs.columns if column not in ("member", "other")
    ]
    both_directions = (
        "inline(array(struct(member, other), struct(other AS member, member AS other)))"
    )
    return pairs.selectExpr(both_directions, *value_cols)


def _top_partners_per_tile(
    groups: DataFrame, limit: int, min_shared: int, pairs_per_tile: int
) -> DataFrame:
    """Return each cohort's top ``limit`` partner cohorts per hash bucket, including itself.

    Cohorts are hashed into buckets, which splits each group into blocks. A tile holds every group's
    blocks for one pair of buckets, so it can count those cohort pairs in full. Pairs are only
    materialized inside that task, and a skewed cohort is spread across a whole row of tiles.
    """
    (n_pairs,) = (
        groups.groupBy("group").count().selectExpr("sum(pow(count, 2))").first()
    )
    n_buckets = max(1, math.ceil(math.sqrt((n_pairs or 0) / pairs_per_tile)))
    blocks = groups.groupBy(
        "group", hash_bucket("cohort", slots=n_buckets).alias("slot")
    )
    blocks = materialize(blocks.agg(F.collect_list("cohort").alias("cohorts")))
    block_pairs = salted_join(
        blocks, blocks.toDF("group", "other_slot", "others"), "group", 8
    )

    def count_top_pairs(tile: pa.Table) -> pa.Table:
        (left_ids, left_indices), (right_ids, right_indices) = (
            np.unique(pc.list_flatten(tile[side]).to_numpy(), return_inverse=True)
            for side in ("cohorts", "others")
        )
        offsets = np.cumsum(np.append(0, pc.list_value_length(tile["others"])))
        partner_lists = pa.LargeListArray.from_arrays(offsets, right_indices).take(
            pc.list_parent_indices(tile["cohorts"].combine_chunks())
        )
        pair_codes = (
            np.repeat(left_indices * len(right_ids), partner_lists.value_lengths())
            + partner_lists.flatten().to_numpy()
        )
        pair_codes, counts = np.unique(pair_codes, return_counts=True)
        left, right = np.divmod(pair_codes[counts >= min_shared], len(right_ids))
        counts = counts[counts >= min_shared]
        top_indices = np.lexsort((-counts, left))[
            np.arange(len(left)) - np.searchsorted(left, left) < limit
        ]
        columns = [
            left_ids[left[top_indices]],
            right_ids[right[top_indices]],
            counts[top_indices],
        ]
        return pa.table(columns, ["cohort", "other_cohort", "shared"])

    tiles = repartition_for_fanout(
        block_pairs.drop("group"), "slot", "other_slot"
    ).groupBy("slot", "other_slot")
    return tiles.applyInArrow(
        count_top_pairs, "cohort long, other_cohort long, shared long"
    )
