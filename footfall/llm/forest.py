"""Random forest trained with MLlib and evaluated as a native Spark SQL expression.

The expression can score array elements in place, which avoids exploding the rows and joining
the results back.
"""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_repeat, col, lit

from footfall.functions.columns import nested_literal
from footfall.storage.scratch import cached, work_folder


@dataclass(frozen=True)
class Forest:
    """All trees flattened into shared node arrays. Both children of a leaf point to the leaf."""

    depth: int
    roots: list[int]
    features: list[int]
    thresholds: list[float]
    children: list[list[int]]
    shares: list[float]

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for `features`, averaged over all trees."""

        def descend(node: Column, _: Column) -> Column:
            value = features[nested_literal(self.features, "array<int>")[node]]
            branch = (
                value > nested_literal(self.thresholds, "array<double>")[node]
            ).cast("int")
            return nested_literal(self.children, "array<array<int>>")[node][branch]

        def add_tree_score(acc: Column, root: Column) -> Column:
            leaf = aggregate(array_repeat(lit(0), self.depth), root, descend)
            return acc + nested_literal(self.shares, "array<double>")[leaf]

        total = aggregate(
            nested_literal(self.roots, "array<int>"), lit(0.0), add_tree_score
        )
        return total / len(self.roots)


def fit_forest(df: DataFrame, num_trees: int, depth: int, seed: int = 0) -> Forest:
    """Fit a forest on `features` (array<double>) and a boolean `label` containing both classes."""
    spark = df.sparkSession
    train_df = df.select(
        array_to_vector(col("features")).alias("features"), col("label").cast("double")
    )
    with cached(train_df), work_folder(spark) as folder:
        if train_df.select("label").distinct().count() < 2:
            raise ValueError("a forest needs both positive and negative examples")
        model = RandomForestClassifier(
            numTrees=num_trees, maxDepth=depth, seed=seed
        ).fit(train_df)
        # The Python API does not expose tree nodes, so read them from the saved model.
        model.save(f"{folder}/model")
        nodes_df = spark.read.parquet(f"{folder}/model/data").select(
            "treeID", "nodeData.*"
        )
        nodes = sorted(nodes_df.collect(), key=lambda node: (node.treeID, node.id))

    node_index = {(node.treeID, node.id): i for i, node in enumerate(nodes)}
    return Forest(
        depth=depth,
        roots=[i for i, node in enumerate(nodes) if node.id == 0],
        features=[max(node.split.featureIndex, 0) for node in nodes],
        thresholds=[
            max(node.split.leftCategoriesOrThreshold, default=0.0) for node in nodes
        ],
        children=[
            [
                node_index.get((node.treeID, child), i)
                for child in (node.leftChild, node.rightChild)
            ]
            for i, node in enumerate(nodes)
        ],
        shares=[
            node.impurityStats[1] / max(sum(node.impurityStats), 1) for node in nodes
        ],
    )
