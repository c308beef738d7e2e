"""A random forest trained with Spark ML and compiled to a SQL expression for inference."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.scratch import staged

# Matches a split or leaf node in a fitted model's debug string.
NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """A forest stored as one SQL expression per tree, mapping a ``features`` array to 0 or 1."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls, training_df: DataFrame, *, trees: int, depth: int, seed: int
    ) -> "Forest":
        """Train on a bounded sample of rows with ``features`` and a boolean ``label``."""
        with staged(
            training_df.selectExpr("features", "double(label) AS label")
        ) as sample_df:
            if sample_df.select("label").distinct().count() < 2:
                raise ValueError("a forest needs examples of both labels")
            classifier = RandomForestClassifier(
                numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
            )
            # Use a single sorted partition so the model does not depend on input partitioning.
            sorted_df = sample_df.coalesce(1).sortWithinPartitions("features", "label")
            model = classifier.fit(
                sorted_df.withColumn("features", array_to_vector("features"))
            )
        nodes = NODE_PATTERN.finditer(model.toDebugString)
        return cls(tuple(_to_sql(nodes) for _ in range(trees)))

    def votes(self, features_column: str) -> Column:
        """Return the fraction of trees voting positive for each feature array in the column."""
        vote_fraction_sql = f"({' + '.join(self.trees)}) / {len(self.trees)}"
        return F.expr(f"transform({features_column}, features -> {vote_fraction_sql})")


def _to_sql(nodes: Iterator[re.Match]) -> str:
    feature, threshold, prediction = next(nodes).groups()
    if prediction:
        return str(round(float(prediction)))
    return (
        f"IF(features[{feature}] <= {threshold}D, {_to_sql(nodes)}, {_to_sql(nodes)})"
    )
