"""PageRank and label propagation on the co-occurrence graph of members that share a group.

Members of a cohort have the same neighbours, so they always get the same score and the same label.
Both algorithms therefore run on cohorts, weighted by cohort size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.joins import lookup_join, salted_join
from tracklake.operators.overlap import build_cohorts
from tracklake.operators.ranking import plurality_vote
from tracklake.scratch import IterationState, materialize, staged

CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class Graph:
    """An undirected, unweighted graph of the members with at least one neighbour."""

    members: DataFrame  # member, cohort
    links: DataFrame  # cohort, degree (of each of its members), other, size (of the other cohort)


def build_cooccurrence_graph(memberships: DataFrame) -> Graph:
    """Build a graph connecting members that share a group, from distinct (group, member) rows."""
    cohorts = build_cohorts(memberships)
    sizes = cohorts.members.groupBy("cohort").count().toDF("other", "size")
    cohort_pairs = salted_join(
        cohorts.groups, cohorts.groups.toDF("group", "other"), "group"
    )
    with staged(
        lookup_join(cohort_pairs.drop("group").distinct(), sizes, ["other"])
    ) as edges:
        degrees = (
            edges.groupBy("cohort")
            .agg(F.expr("sum(size) - 1 AS degree"))
            .filter("degree > 0")
        )
        return Graph(
            cohorts.members, materialize(lookup_join(edges, degrees, ["cohort"]))
        )


def page_rank(graph: Graph, iterations: int, damping: float) -> DataFrame:
    """Return each member's degree and PageRank after ``iterations`` steps from uniform scores."""
    cohorts = graph.links.filter("cohort = other")
    n_members = cohorts.selectExpr("sum(size)").first()[0] or 1
    contribution_sum = F.expr("sum(share * IF(cohort = other, size - 1, size))")
    score = (F.lit((1 - damping) / n_members) + damping * contribution_sum).alias(
        "score"
    )
    scores = cohorts.select("cohort", "degree", F.lit(1 / n_members).alias("score"))
    state = IterationState()
    for iteration in range(1, iterations + 1):
        contribs = scores.selectExpr("cohort AS other", "score / degree AS share")
        scores = (
            lookup_join(graph.links, contribs, ["other"])
            .groupBy("cohort", "degree")
            .agg(score)
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = state.advance(scores)
    return lookup_join(graph.members, scores, ["cohort"]).drop("cohort")


def propagate_labels(graph: Graph, iterations: int) -> DataFrame:
    """Return each member's ``label`` after ``iterations`` synchronous rounds (at least one).

    Each member starts with its own ID as its label, then takes the most frequent label among itself
    and its neighbours, the smallest on ties. All labels tie in the first round, so every later
    label is the smallest member of a cohort and can be represented by that cohort's ID.
    """
    labels = graph.links.groupBy("cohort").agg(F.min("other").alias("label"))
    state = IterationState()
    for iteration in range(2, iterations + 1):
        votes = lookup_join(graph.links, labels.toDF("other", "label"), ["other"])
        labels = plurality_vote(votes.withColumnRenamed("size", "votes"), "cohort")
        if iteration % CHECKPOINT_INTERVAL == 0:
            labels = state.advance(labels)
    label_names = (
        graph.members.groupBy("cohort").agg(F.min("member")).toDF("label", "name")
    )
    labelled = lookup_join(
        graph.members, lookup_join(labels, label_names, ["label"]), ["cohort"]
    )
    return labelled.selectExpr("member", "name AS label")
