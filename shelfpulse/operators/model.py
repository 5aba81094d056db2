"""Demand classifier: gradient-boosted trees trained with MLlib and scored with Spark SQL."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from shelfpulse.functions.numbers import finite_or_null, hash_fraction
from shelfpulse.operators.demand import DEMAND_FEATURES
from shelfpulse.sources.workspace import checkpoint

LABEL = "high_demand"
SEED = 42
TEST_FRACTION = 0.2
MAX_BINS = 256


@dataclass(frozen=True)
class Settings:
    """Ensemble size, tree depth, learning rate and random seed."""

    n_estimators: int = 10
    max_depth: int = 3
    learning_rate: float = 0.3
    seed: int = SEED


@dataclass(frozen=True)
class DemandModel:
    """A tree ensemble whose leaf values sum to the log-odds of class 1.

    A tree is either a leaf value or ``{"feature", "at_most", "low", "high"}``. Finite values take
    ``low`` if they are <= ``at_most`` or ``at_most`` is null. Missing values always take ``high``.
    """

    features: Sequence[str]
    trees: Sequence[dict | float]

    def first_trees(self, num_trees: int) -> "DemandModel":
        """Return the model truncated to its first ``num_trees`` boosting iterations."""
        return DemandModel(self.features, self.trees[:num_trees])

    def tree_scores(self) -> list[Column]:
        """Return each tree's log-odds contribution as a SQL expression that supports codegen."""
        return [expr(_tree_to_sql(tree)) for tree in self.trees]

    def log_odds(self) -> Column:
        """Return the log-odds of class 1."""
        return sum(self.tree_scores(), lit(0.0))

    def prediction(self) -> Column:
        """Return the predicted class, 0 or 1; never null."""
        return (self.log_odds() > 0).cast("int")

    def to_json(self) -> str:
        """Serialize the model to JSON that round-trips exactly through ``from_json``."""
        return json.dumps(asdict(self), indent=1)

    @classmethod
    def from_json(cls, text: str) -> "DemandModel":
        """Deserialize a model written by ``to_json``."""
        return cls(**json.loads(text))


def _tree_to_sql(tree: dict | float) -> str:
    if not isinstance(tree, dict):
        return f"{float(tree)!r}D"
    # NaN and both infinities fall outside this range, so they take the high branch, like null.
    max_double = math.nextafter(math.inf, 0)
    threshold = max_double if tree["at_most"] is None else float(tree["at_most"])
    feature = tree["feature"].replace("`", "``")
    condition = f"`{feature}` >= {-max_double!r}D AND `{feature}` <= {threshold!r}D"
    return f"IF({condition}, {_tree_to_sql(tree['low'])}, {_tree_to_sql(tree['high'])})"


@dataclass(frozen=True)
class BinnedExamples:
    """Training data aggregated to one weighted row per label and combination of feature bins.

    Trees can split only between bins. The input is scanned once instead of once per tree level.
    """

    edges: dict[str, list[float]]
    cells: DataFrame

    @classmethod
    def of(
        cls, train: DataFrame, features: Sequence[str] = DEMAND_FEATURES
    ) -> "BinnedExamples":
        """Bin each feature, with an extra bin for missing values."""
        finite_cols = (
            finite_or_null(col(name)).cast("double").alias(name) for name in features
        )
        value_counts = checkpoint(train.groupBy(*finite_cols, LABEL).count())
        edges = _compute_bin_edges(value_counts, features)
        bin_cols = [f"{name}_bin" for name in features]
        # Bins are right-inclusive, so each Bucketizer split is the next double above the edge.
        splits = [
            [
                -math.inf,
                *(math.nextafter(edge, math.inf) for edge in feature_edges),
                math.inf,
            ]
            for feature_edges in edges.values()
        ]
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=list(features),
            outputCols=bin_cols,
            handleInvalid="keep",
        )
        # The cast drops the metadata that would make MLlib treat bins as unordered categories.
        ordinal_bins = (col(name).cast("int").alias(name) for name in bin_cols)
        binned = bucketizer.transform(value_counts.fillna(math.nan, list(features)))
        bin_counts = binned.groupBy(*ordinal_bins, LABEL).agg(
            F.sum("count").alias("count")
        )
        assembled = VectorAssembler(inputCols=bin_cols, outputCol="features").transform(
            bin_counts
        )
        return cls(edges, checkpoint(assembled))

    def fit(self, settings: Settings = Settings()) -> DemandModel:
        """Fit gradient-boosted trees with logistic loss."""
        gbt_model = GBTClassifier(
            labelCol=LABEL,
            weightCol="count",
            maxIter=settings.n_estimators,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            maxBins=MAX_BINS,
            seed=settings.seed,
        ).fit(self.cells)
        # MLlib's margin is half the log-odds.
        trees = [
            self._export(tree._java_obj.rootNode(), 2 * weight)
            for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
        ]
        return DemandModel(list(self.edges), trees)

    def _export(self, node, scale: float) -> dict | float:
        """Export an MLlib tree node, mapping bin thresholds back to feature values."""
        if node.numDescendants() == 0:
            return scale * node.prediction()
        split = node.split()
        feature, edges = list(self.edges.items())[split.featureIndex()]
        last_low_bin = math.floor(split.threshold())
        return {
            "feature": feature,
            "at_most": edges[last_low_bin] if last_low_bin < len(edges) else None,
            "low": self._export(node.leftChild(), scale),
            "high": self._export(node.rightChild(), scale),
        }


def _compute_bin_edges(
    examples: DataFrame, features: Sequence[str]
) -> dict[str, list[float]]:
    """Compute evenly spaced quantiles of each class's distinct values, including min and max.

    Each class gets half the edges, so the minority class has the same resolution as the majority.
    With up to 127 distinct values in a class, each gets its own bin regardless of frequency.
    """
    num_quantiles = (MAX_BINS - 2) // 2
    probabilities = ", ".join(
        f"{i / (num_quantiles - 1)!r}D" for i in range(num_quantiles)
    )
    class_edges = (
        examples.unpivot(LABEL, list(features), "feature", "value")
        .distinct()
        .groupBy("feature", LABEL)
        .agg(expr(f"percentile_approx(value, array({probabilities}))").alias("edges"))
        .collect()
    )
    if not class_edges:
        raise ValueError("There are no rows to train on")
    edges = {name: set() for name in features}
    for row in class_edges:
        edges[row.feature].update(row.edges or [])
    return {
        name: sorted(feature_edges) or [0.0] for name, feature_edges in edges.items()
    }


def train_demand_model(
    train: DataFrame,
    features: Sequence[str] = DEMAND_FEATURES,
    settings: Settings = Settings(),
) -> DemandModel:
    """Train the ``high_demand`` classifier, treating non-finite feature values as missing."""
    return BinnedExamples.of(train, features).fit(settings)


def predict_demand(model: DemandModel, df: DataFrame) -> DataFrame:
    """Add the predicted class as ``prediction`` to a batch or streaming DataFrame."""
    return df.withColumn("prediction", model.prediction())


def split_train_test(
    df: DataFrame,
    keys: Sequence[str],
    test_size: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``side`` column, ``train`` or ``test``, based on a hash of the seed and keys.

    Unlike ``randomSplit``, the split is deterministic regardless of row order, partitioning
    and task retries.
    """
    if not 0 <= test_size < 1:
        raise ValueError(f"test_size must be at least 0 and below 1, not {test_size}")
    is_test = hash_fraction(seed, *keys) < test_size
    return df.withColumn("side", when(is_test, "test").otherwise("train"))
