"""A random forest trained with Spark MLlib and evaluated as a native column expression.

Unlike a fitted MLlib model, the expression can score array elements within a row, so a scan needs
no shuffle to regroup its matches by document.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns for split and leaf nodes in MLlib's `toDebugString` output.
SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
LEAF_PATTERN = re.compile(r"Predict: (\S+)")


@dataclass
class Node:
    """A decision tree node. A leaf stores a `vote`, and both child indices point to itself."""

    below: int
    above: int
    feature: int = 0
    threshold: float = 0.0
    vote: float = 0.0


@dataclass(frozen=True)
class Forest:
    """A random forest stored as a flat node list, with root indices and a maximum depth."""

    nodes: list[Node]
    roots: list[int]
    depth: int

    @classmethod
    def fit(
        cls, train_df: DataFrame, num_trees: int, max_depth: int, seed: int = 1
    ) -> "Forest":
        """Fit on a bounded, non-empty DataFrame of `features` (doubles) and a `label` of 0 or 1."""
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        model = classifier.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        nodes: list[Node] = []
        tree_dumps = (tree.toDebugString.splitlines()[1:] for tree in model.trees)
        return cls(
            nodes, [_add_tree(iter(lines), nodes) for lines in tree_dumps], max_depth
        )

    def score(self, features: Column) -> Column:
        """Return the fraction of trees that predict 1 for a feature array."""
        schema = "array<struct<below int, above int, feature int, threshold double, vote double>>"
        nodes = F.from_json(
            F.lit(json.dumps([asdict(node) for node in self.nodes])), schema
        )
        levels = F.sequence(F.lit(1), F.lit(self.depth))

        def average_votes(values: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                goes_left = F.get(values, node.feature) <= node.threshold
                return F.get(nodes, F.when(goes_left, node.below).otherwise(node.above))

            def add_vote(acc: Column, root: Column) -> Column:
                return acc + F.aggregate(levels, F.get(nodes, root), select_child).vote

            return F.aggregate(F.lit(self.roots), F.lit(0.0), add_vote) / len(
                self.roots
            )

        # Bind the features to a lambda variable so they are evaluated once, not at every node.
        return F.transform(F.array(features), average_votes)[0]


def _add_tree(lines: Iterator[str], nodes: list[Node]) -> int:
    """Parse the next subtree from `lines`, append it to `nodes`, and return its root index."""
    root_idx, line = len(nodes), next(lines).strip()
    nodes.append(node := Node(below=root_idx, above=root_idx))
    if leaf_match := LEAF_PATTERN.fullmatch(line):
        node.vote = float(leaf_match[1])
    else:
        feature, threshold = SPLIT_PATTERN.fullmatch(line).groups()
        node.feature, node.threshold = int(feature), float(threshold)
        node.below = _add_tree(lines, nodes)
        next(lines)
        node.above = _add_tree(lines, nodes)
    return root_idx
