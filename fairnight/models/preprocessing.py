"""Imputation, scaling and one-hot encoding of the predictors, fitted on training rows only.

MLlib's ``Imputer`` uses an approximate median, its ``StandardScaler`` uses the sample standard deviation, and both
would rescan the table for every fold. Here each statistic is computed for all folds at once.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit

from fairnight.execution import checkpoint, run_concurrently, create_small_dataframe
from fairnight.models.predictors import Predictors
from fairnight.operators import joins, quantiles
from fairnight.operators.ranking import rank_rows


class NumericRule(NamedTuple):
    """Parameters to impute nulls with ``fill`` (the median), then standardize as ``(value - mean) / scale``."""

    fill: float
    mean: float
    scale: float


class CategoryRule(NamedTuple):
    """Parameters to impute nulls with ``fill`` (the mode), then one-hot encode with one indicator per category."""

    fill: str
    category_count: int


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing rules for the predictors with at least one non-null training value."""

    numeric: Mapping[str, NumericRule]
    categorical: Mapping[str, CategoryRule]
    # One row per indicator, with its ``predictor`` and ``feature`` name. Cardinality is unbounded.
    categories: DataFrame

    @property
    def category_counts(self) -> tuple[int, ...]:
        """The cardinality of each categorical predictor in the training data."""
        return tuple(rule.category_count for rule in self.categorical.values())

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per predictor with its fitted parameters."""
        numeric = [
            (name, "numeric", *rule, None, None) for name, rule in self.numeric.items()
        ]
        categorical = [
            (name, "categorical", None, None, None, rule.fill, rule.category_count)
            for name, rule in self.categorical.items()
        ]
        schema = (
            "predictor string, kind string, fill_number double, mean double, scale double, "
            "fill_text string, category_count bigint"
        )
        return create_small_dataframe(spark, numeric + categorical, schema)

    def long_features(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return all numeric features and nonzero indicators in long format, as ``feature`` and ``value``."""
        entries = [
            f"struct('{name}' AS feature, {name}_scaled AS value)"
            for name in self.numeric
        ]
        entries += [
            f"struct({name}_indicator.feature AS feature, if({name}_indicator IS NULL, NULL, 1D) AS value)"
            for name in self.categorical
        ]
        features = f"CAST(array({', '.join(entries)}) AS array<struct<feature: string, value: double>>)"
        return (
            self._encoded(rows)
            .selectExpr(*keep, f"inline({features})")
            .filter("value IS NOT NULL")
        )

    def with_arrays(self, rows: DataFrame) -> DataFrame:
        """Add the arrays ``numbers`` (scaled values) and ``categories`` (indices, or -1 if unseen in training)."""
        scaled = ", ".join(f"{name}_scaled" for name in self.numeric)
        indices = ", ".join(
            f"coalesce({name}_indicator.rank, 0) - 1" for name in self.categorical
        )
        arrays = (
            f"CAST(array({scaled}) AS array<double>) numbers",
            f"CAST(array({indices}) AS array<int>) categories",
        )
        return self._encoded(rows).selectExpr(*rows.columns, *arrays)

    def _encoded(self, rows: DataFrame) -> DataFrame:
        scaled = (
            f"(coalesce({name}, {rule.fill}D) - {rule.mean}D) / {rule.scale}D AS {name}_scaled"
            for name, rule in self.numeric.items()
        )
        rows = rows.selectExpr("*", *scaled)
        fill_values = {name: lit(rule.fill) for name, rule in self.categorical.items()}
        return (
            join_by_indicator(
                rows, fill_values, self._indicators, "indicator", self._indicator_count
            )
            if fill_values
            else rows
        )

    @property
    def _indicator_count(self) -> int:
        return sum(self.category_counts)

    @cached_property
    def _indicators(self) -> DataFrame:
        ranked = rank_rows(
            self.categories, ["feature"], ["predictor"], self._indicator_count
        )
        return checkpoint(
            ranked.selectExpr("feature", "struct(feature, rank) AS indicator")
        )


def indicator_name(predictor: str) -> str:
    """Return a SQL expression for a row's indicator name, ``PREDICTOR=CATEGORY`` (null if the category is null)."""
    return f"concat('{predictor}=', string({predictor}))"


def join_by_indicator(
    rows: DataFrame,
    fill_values: Mapping[str, Column],
    lookup: DataFrame,
    column: str,
    lookup_rows: int,
) -> DataFrame:
    """For each predictor in ``fill_values``, left join ``lookup`` on the indicator name to add ``PREDICTOR_COLUMN``."""
    for name, fill_value in fill_values.items():
        feature = coalesce(
            expr(indicator_name(name)), concat(lit(f"{name}="), fill_value), lit("")
        )
        keyed = rows.withColumn("feature", feature)
        joined = joins.lookup_join(
            keyed, lookup, ["feature"], "left", lookup_rows=lookup_rows
        )
        rows = joined.drop("feature").withColumnRenamed(column, f"{name}_{column}")
    return rows


def fit_preprocessors(
    rows: DataFrame, held_out: Sequence[int], *, for_other_rows: bool = True
) -> dict[int, Preprocessor]:
    """For each fold in ``held_out``, fit a preprocessor on the other folds of a materialized table.

    Set ``for_other_rows=False`` when transforming only this table, to skip the medians of predictors without nulls.
    """
    numeric_cols, categorical_cols = Predictors.of(rows)
    value_counts = _tally(rows, categorical_cols, "string", held_out).selectExpr(
        "predictor", "value", "posexplode(counts) AS (fit, uses)"
    )
    value_counts = value_counts.filter("uses > 0").withColumn(
        "predictor", lit(categorical_cols).cast("array<string>")[col("predictor")]
    )
    numeric, categorical = run_concurrently(
        rows.sparkSession,
        [
            lambda: _fit_numeric(rows, numeric_cols, held_out, for_other_rows),
            lambda: _fit_categorical(value_counts, categorical_cols, held_out),
        ],
    )
    indicators = value_counts.selectExpr(
        "fit", "predictor", "concat(predictor, '=', value) AS feature"
    )
    return {
        fold: Preprocessor(
            numeric[fold],
            categorical[fold],
            indicators.filter(f"fit = {fit_index}").drop("fit"),
        )
        for fit_index, fold in enumerate(held_out)
    }


def _unpivot(rows: DataFrame, names: Sequence[str], dtype: str) -> DataFrame:
    """Unpivot the named columns into rows of ``fold``, ``predictor`` (index into ``names``) and ``value``."""
    values = f"CAST(array({', '.join(f'{dtype}({name})' for name in names)}) AS array<{dtype}>)"
    return rows.selectExpr("fold", f"posexplode({values}) AS (predictor, value)")


def _tally(
    rows: DataFrame, names: Sequence[str], dtype: str, held_out: Sequence[int]
) -> DataFrame:
    """Count the occurrences of each non-null predictor value outside each held-out fold, as a ``counts`` array."""
    counts = expr(
        f"array({', '.join(f'count_if(fold <> {fold})' for fold in held_out)}) AS counts"
    )
    return (
        _unpivot(rows, names, dtype)
        .filter("value IS NOT NULL")
        .groupBy("predictor", "value")
        .agg(counts)
    )


def _fit_numeric(
    rows: DataFrame, names: Sequence[str], held_out: Sequence[int], all_medians: bool
) -> dict[int, dict[str, NumericRule]]:
    moments = _compute_moments(rows, names)
    impute_cols = [
        name
        for name in names
        if all_medians or any(stats.known < stats.total for stats in moments[name])
    ]
    medians = (
        _compute_medians(
            rows,
            impute_cols,
            held_out,
            sum(stats.total for stats in moments[impute_cols[0]]),
        )
        if impute_cols
        else {}
    )
    rules: dict[int, dict[str, NumericRule]] = {fold: {} for fold in held_out}
    for fold, name in itertools.product(held_out, names):
        train_stats = [stats for stats in moments[name] if stats.fold != fold]
        if any(stats.known for stats in train_stats):
            rules[fold][name] = _fit_scaling(
                medians[name][fold] if name in medians else _clamped_mean(train_stats),
                train_stats,
            )
    return rules


def _compute_moments(rows: DataFrame, names: Sequence[str]) -> dict[str, list[Row]]:
    """Compute per-fold summary statistics for each predictor."""
    agg_exprs = [
        "count(*) AS total",
        "count(value) AS known",
        "avg(value) AS mean",
        "var_pop(value) AS variance",
    ]
    agg_exprs += ["min(value) AS least", "max(value) AS greatest"]
    stats = (
        _unpivot(rows, names, "double")
        .groupBy("predictor", "fold")
        .agg(*map(expr, agg_exprs))
        .collect()
    )
    return {
        name: [row for row in stats if row.predictor == index]
        for index, name in enumerate(names)
    }


def _compute_medians(
    rows: DataFrame, names: Sequence[str], held_out: Sequence[int], row_count: int
) -> dict[str, dict[int, float | None]]:
    """Compute training medians, keyed by predictor and held-out fold."""
    measures = {
        f"median_{index}": quantiles.median("value", f"counts[{index}]")
        for index in range(len(held_out))
    }
    value_counts = _tally(rows, names, "double", held_out)
    if row_count > quantiles.GROUP_ROWS:
        value_counts = checkpoint(value_counts)
    summary = quantiles.summarize(
        value_counts, ["predictor"], measures, max_group_rows=row_count
    )
    return {
        names[predictor]: dict(zip(held_out, medians))
        for predictor, *medians in summary.collect()
    }


def _clamped_mean(fold_stats: Sequence[Row]) -> float:
    """Return a placeholder for an unused median: the first fold's mean, clamped to guard against rounding error."""
    first = min(fold_stats, key=lambda stats: stats.fold)
    return min(max(first.mean, first.least), first.greatest)


def _fit_scaling(fill_value: float, fold_stats: Sequence[Row]) -> NumericRule:
    """Pool the per-fold moments, centered on ``fill_value`` so that imputed values contribute only to the count."""
    total = sum(stats.total for stats in fold_stats)
    observed = [stats for stats in fold_stats if stats.known]
    if all(stats.least == stats.greatest == fill_value for stats in observed):
        return NumericRule(fill_value, fill_value, 1.0)
    offset = (
        math.fsum(stats.known * (stats.mean - fill_value) for stats in observed) / total
    )
    mean_square = (
        math.fsum(
            stats.known * (stats.variance + (stats.mean - fill_value) ** 2)
            for stats in observed
        )
        / total
    )
    return NumericRule(
        fill_value,
        fill_value + offset,
        math.sqrt(max(mean_square - offset**2, 0)) or 1.0,
    )


def _fit_categorical(
    value_counts: DataFrame, names: Sequence[str], held_out: Sequence[int]
) -> dict[int, dict[str, CategoryRule]]:
    """Compute each predictor's training mode and cardinality per held-out fold, breaking ties by smallest value."""
    stats = (
        value_counts.groupBy("fit", "predictor")
        .agg(expr("min(struct(-uses, value)).value"), F.count("*"))
        .collect()
    )
    rules = {
        (held_out[fit_index], name): CategoryRule(mode, count)
        for fit_index, name, mode, count in stats
    }
    return {
        fold: {name: rules[fold, name] for name in names if (fold, name) in rules}
        for fold in held_out
    }
