"""Gradient-boosted decision trees with logistic loss, trained and scored entirely in Spark SQL.

Features are discretized into quantile bins, and identical binned rows are aggregated into counts.
Each tree level takes one aggregation, which sums gradients by node, feature and bin. Only those
sums are collected to the driver. A model compiles to a plain ``CASE`` expression.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.sql_text import identifier
from sparkmart.llm.scratch import ScratchSpace

# Per-bin (upper edge, gradient sum, Hessian sum) for one feature in one node, sorted by edge.
Histogram = Sequence[tuple[float, float, float]]


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``penalty`` is the L2 regularization on leaf values."""

    n_trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    n_bins: int = 32
    penalty: float = 1.0
    min_gain: float = 1e-3


@dataclass
class Tree:
    """Decision tree where node ``n`` has children ``2n`` (value <= threshold) and ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_values: Mapping[int, float], node: int = 1) -> str:
        """Build a SQL expression that maps each row to its leaf's entry in ``leaf_values``."""
        if node not in self.splits:
            return f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        left = self.sql(leaf_values, 2 * node)
        right = self.sql(leaf_values, 2 * node + 1)
        return f"IF({identifier(feature)} <= {threshold!r}D, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble whose log odds for label 1 are ``prior`` plus the leaf values of all trees."""

    prior: float
    trees: Sequence[Tree] = ()

    def probability(self) -> Column:
        """Return the predicted probability of label 1, resolving feature columns by name."""
        log_odds = " + ".join(
            [f"{self.prior!r}D", *(tree.sql(tree.values) for tree in self.trees)]
        )
        return 1 / (1 + F.exp(-F.expr(log_odds)))


def train_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train on all rows with a non-null boolean label. Null features fall into the highest bin.

    If there are no labeled rows, the model predicts a probability of 0.5 for every row.
    """
    scratch = ScratchSpace(df.sparkSession)
    feature_cols = [F.col(name).cast("double") for name in features]
    train_df = scratch.store(
        df.where(label.isNotNull()).select(*feature_cols, label.alias("_label"))
    )
    binned_df = scratch.store(_count_by_bin(train_df, features, params.n_bins))
    scratch.drop(train_df)
    n_rows, n_positive = (
        n or 0 for n in binned_df.agg(F.sum("_rows"), F.sum("_positive")).first()
    )
    model = BoostedTrees(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
    for _ in range(params.n_trees if n_rows else 0):
        model = BoostedTrees(
            model.prior, [*model.trees, _grow_tree(binned_df, features, model, params)]
        )
    scratch.drop(binned_df)
    return model


def _count_by_bin(
    train_df: DataFrame, features: Sequence[str], n_bins: int
) -> DataFrame:
    """Group by each feature's upper bin edge, counting total ``_rows`` and ``_positive`` labels."""
    quantile_probs = [n / n_bins for n in range(n_bins)]
    quantiles = train_df.agg(
        *[F.percentile_approx(name, quantile_probs) for name in features]
    ).first()
    binned_cols = []
    for name, edges in zip(map(identifier, features), quantiles):
        cases = [
            f"WHEN {name} <= {edge!r}D THEN {edge!r}D"
            for edge in sorted(set(edges or [0.0]))
        ]
        binned_cols.append(
            F.expr(f"CASE {' '.join(cases)} ELSE double('Infinity') END AS {name}")
        )
    count_exprs = F.count("*").alias("_rows"), F.count_if("_label").alias("_positive")
    return train_df.groupBy(*binned_cols).agg(*count_exprs)


def _grow_tree(
    binned_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    params: BoostingParams,
) -> Tree:
    """Grow the next tree level by level, taking one Newton step from the current model."""

    def compute_leaf_value(bins: Histogram) -> float:
        _, gradients, hessians = zip(*bins)
        return params.learning_rate * sum(gradients) / (sum(hessians) + params.penalty)

    tree, active_nodes = Tree(values={1: 0.0}), [1]
    for _ in range(params.depth):
        histograms = _compute_histograms(binned_df, features, model, tree, active_nodes)
        active_nodes = []
        for node, feature_hists in histograms.items():
            best_splits = {
                name: _find_best_split(feature_hists[name], params.penalty)
                for name in features
            }
            feature = max(features, key=lambda name: best_splits[name][0])
            (gain, split_idx), bins = best_splits[feature], feature_hists[feature]
            tree.values[node] = compute_leaf_value(bins)
            if gain > params.min_gain:
                tree.splits[node] = feature, bins[split_idx - 1][0]
                tree.values |= {
                    2 * node: compute_leaf_value(bins[:split_idx]),
                    2 * node + 1: compute_leaf_value(bins[split_idx:]),
                }
                active_nodes += [2 * node, 2 * node + 1]
        if not active_nodes:
            break
    return tree


def _compute_histograms(
    binned_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    tree: Tree,
    nodes: list[int],
) -> dict[int, dict[str, Histogram]]:
    probability = F.col("_chance")
    n_rows = F.col("_rows")
    residuals_df = binned_df.withColumn("_chance", model.probability()).select(
        F.expr(tree.sql({node: node for node in tree.values}))
        .cast("int")
        .alias("node"),
        (F.col("_positive") - n_rows * probability).alias("gradient"),
        (n_rows * probability * (1 - probability)).alias("curvature"),
        F.array(*features).alias("edges"),
    )
    exploded_df = residuals_df.where(F.col("node").isin(nodes)).select(
        "*", F.posexplode("edges")
    )
    sums_df = exploded_df.groupBy("node", "pos", "col").sum("gradient", "curvature")
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature_idx, *bin_stats in sorted(sums_df.collect()):
        histograms[node][features[feature_idx]].append(tuple(bin_stats))
    return histograms


def _find_best_split(bins: Histogram, penalty: float) -> tuple[float, int]:
    """Return the gain (loss reduction) of the best split and the number of bins to its left."""
    _, gradients, hessians = zip(*bins)
    gradient_sum = sum(gradients)
    hessian_sum = sum(hessians)
    left_sums = zip(accumulate(gradients[:-1]), accumulate(hessians[:-1]))
    gains = [
        g**2 / (h + penalty)
        + (gradient_sum - g) ** 2 / (hessian_sum - h + penalty)
        - gradient_sum**2 / (hessian_sum + penalty)
        for g, h in left_sums
    ]
    # Round gains so that partition-dependent floating-point error does not affect tie-breaking.
    return max(
        ((float(f"{gain:.9g}"), split_idx) for split_idx, gain in enumerate(gains, 1)),
        default=(0, 0),
    )
