"""A random forest trained with MLlib and compiled to a single SQL expression for inference.

The expression can score every element of an array column within its row, which avoids exploding
the array and joining the results back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

# Matches the splits and leaves in a model's debug string, which lists each tree in preorder.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)")


@dataclass(frozen=True)
class RandomForest:
    """Trees stored as SQL expressions that each predict 0 or 1 from a feature array named ``x``."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls, examples: DataFrame, *, trees: int, depth: int, seed: int = 0
    ) -> RandomForest:
        """Train on a boolean ``label`` and ``features``, an array of non-null doubles."""
        training_df = examples.select(
            array_to_vector("features").alias("features"), col("label").cast("double")
        )
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
        )
        nodes = _NODE_PATTERN.finditer(classifier.fit(training_df).toDebugString)
        return cls(tuple(_tree_to_sql(nodes) for _ in range(trees)))

    def votes(self, column: str) -> Column:
        """Return the fraction of trees voting true for each feature array in an array column."""
        score_sql = f"({' + '.join(self.trees)}) / {len(self.trees)}"
        return expr(f"transform(`{column}`, x -> {score_sql})")


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    feature, threshold, prediction = next(nodes).groups()
    return (
        prediction
        or f"IF(x[{feature}] <= {threshold}D, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"
    )
