"""Shared helpers for the tree model tests."""

import numpy as np

from fairnight.execution import checkpoint
from fairnight.models.predictors import TARGET


def predict_reference_tree(train_data, test_features, last_numeric_index, max_depth):
    """Fit a reference regression tree by exhaustive split search at each node and return its test predictions."""
    train_features, weights, targets = train_data

    def weighted_sse(mask):
        return (
            weights[mask]
            * (targets[mask] - np.average(targets[mask], weights=weights[mask])) ** 2
        ).sum()

    def goes_left(features, column, low, high):
        return (low <= features[:, column]) & (features[:, column] <= high)

    splits = []
    for column, unique_values in enumerate(map(np.unique, train_features.T)):
        ranges = [
            (0, midpoint) for midpoint in (unique_values[:-1] + unique_values[1:]) // 2
        ]
        splits += [
            (column, *bounds)
            for bounds in (
                ranges
                if column <= last_numeric_index or not ranges
                else zip(unique_values, unique_values)
            )
        ]
    if not max_depth or not splits:
        return np.full(len(test_features), (weights * targets).sum() // weights.sum())
    best_split = min(
        splits,
        key=lambda split: weighted_sse(goes_left(train_features, *split))
        + weighted_sse(~goes_left(train_features, *split)),
    )
    predictions = np.empty(len(test_features), np.int64)
    for is_left in (True, False):
        train_mask, test_mask = (
            goes_left(train_features, *best_split) == is_left,
            goes_left(test_features, *best_split) == is_left,
        )
        predictions[test_mask] = predict_reference_tree(
            [values[train_mask] for values in train_data],
            test_features[test_mask],
            last_numeric_index,
            max_depth - 1,
        )
    return predictions


def make_skewed_listings(spark):
    """Build listings where a third of the rows have identical predictors and test folds contain categories unseen in training."""
    df = spark.range(900, numPartitions=3).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS own", "int(id % 5) AS fold"
    )
    return checkpoint(
        df.selectExpr(
            "string(id) AS id",
            "fold",
            "own % 7 AS accommodates",
            "if(own % 11 = 1, NULL, sin(own)) AS latitude",
            "if(own % 13 = 1, NULL, string(own % 4)) AS room_type",
            "string(own % 10) AS property_type",
            f"4 + own % 7 / 5 + int(own % 4 = 2) + cos(id) / 9 AS {TARGET}",
        )
    )
