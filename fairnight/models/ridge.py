"""Ridge regression on log price, fitting any number of folds from one set of sufficient statistics.

Every encoded feature is a linear combination of a row's raw terms: a constant, numeric values, missing-value
indicators and category indicators. Spark therefore aggregates the cross-products of those terms once per fold, and
the normal equations of each training set, with its own imputation and scaling, are derived from the sums.
Category-by-category products are stored sparsely as co-occurrence counts. Their number can still grow with the table,
so unless they are small enough to collect they stay in Spark, where each solver iteration joins them to its vector.
The solver's memory use on the driver is then linear in the number of model weights.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    zip_with,
)

from fairnight.errors import InputError
from fairnight.execution import (
    has_at_most_rows,
    checkpoint,
    run_concurrently,
    create_small_dataframe,
)
from fairnight.models.normal_equations import NormalEquations
from fairnight.models.predictors import PREDICTION, PREDICTORS, TARGET
from fairnight.models.preprocessing import (
    NumericRule,
    Preprocessor,
    indicator_name,
    join_by_indicator,
)
from fairnight.operators.joins import lookup_join
from fairnight.sources.workspace import Workspace

INTERCEPT = "(intercept)"
# Maximum number of pair counts to collect to the driver, at about 100 bytes each.
LOCAL_PAIRS = 1_000_000
_TWO_CATEGORIES = "(category <> other_category) IS TRUE"
_CATEGORY_WEIGHTS = pa.schema([("feature", pa.string()), ("coefficient", pa.float64())])


@dataclass(frozen=True)
class RidgeModel:
    """A fitted linear model and its preprocessing parameters."""

    intercept: float
    numeric: Mapping[str, NumericRule]
    numeric_weights: Mapping[str, float]
    # Imputation values for null categories, and the ``coefficient`` of each indicator ``feature``.
    category_fills: Mapping[str, str]
    category_weights: pa.Table
    # Mean contribution of each categorical predictor over the training rows.
    category_means: Mapping[str, float] = field(default_factory=dict)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the predicted log price. Also supports streaming DataFrames."""
        return _explain(rows, [self], lit(0)).drop("base", "effects")

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and the coefficient of each feature."""
        rows = [(INTERCEPT, self.intercept), *self.numeric_weights.items()]
        numeric_df = create_small_dataframe(
            spark, rows, "feature string, coefficient double"
        )
        return numeric_df.union(spark.createDataFrame(self.category_weights))

    def save(self, workspace: Workspace, name: str) -> None:
        """Save the category weights as a table, and the other fields as JSON that references that table version."""
        table = workspace.table(f"{name}_categories")
        table.replace(workspace.spark.createDataFrame(self.category_weights))
        workspace.document(f"{name}.json").write(
            json.dumps({**vars(self), "category_weights": table.latest().path})
        )

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "RidgeModel":
        """Load a saved model losslessly."""
        saved = json.loads(workspace.document(f"{name}.json").read())
        saved["numeric"] = {
            predictor: NumericRule(*rule)
            for predictor, rule in saved["numeric"].items()
        }
        weights = workspace.spark.read.parquet(saved.pop("category_weights")).toArrow()
        return cls(**saved, category_weights=weights.sort_by("feature"))


def fit_ridge(
    rows: DataFrame, preprocessors: Mapping[int, Preprocessor], alpha: float
) -> dict[int, RidgeModel]:
    """Fit one model per held-out fold, trained on the remaining folds.

    Minimises the sum of squared errors plus ``alpha`` times the sum of squared weights. The intercept is not penalised.
    """
    terms = _Terms(list(preprocessors.values()))
    sums = terms.sum_products(rows)
    folds = set(sums.term_folds.tolist())
    if len(folds) == 1 and folds <= preprocessors.keys():
        raise InputError(
            "Too few listings: all of them are in one held-out fold, so none is left to train on"
        )
    if not folds:
        return dict.fromkeys(
            preprocessors, RidgeModel(0.0, {}, {}, {}, _CATEGORY_WEIGHTS.empty_table())
        )
    return {
        fold: _solve(sums, fold, terms, preprocessor, alpha)
        for fold, preprocessor in preprocessors.items()
    }


def predict_by_fold(rows: DataFrame, models: Mapping[int, RidgeModel]) -> DataFrame:
    """Add out-of-fold predictions for all folds in a single pass."""
    return explain_by_fold(rows, models).drop("base", "effects")


def explain_by_fold(rows: DataFrame, models: Mapping[int, RidgeModel]) -> DataFrame:
    """Like ``predict_by_fold``, but also return the additive contributions to each prediction.

    ``base`` is the model's mean training target. ``effects`` holds the contribution of each of the ``PREDICTORS``
    relative to the average training row, or 0 if the model does not use that predictor.
    """
    return _explain(
        rows,
        list(models.values()),
        array_position(lit(list(models)), col("fold")).cast("int") - 1,
    )


class _Sums(NamedTuple):
    """Cross-product sums per fold. Terms are indexed with the numeric terms first, then the ``categories``."""

    categories: pa.Array
    # Cross-products of each term with all dense terms.
    term_folds: np.ndarray
    terms: np.ndarray
    with_dense: np.ndarray
    # Co-occurrence counts of indicator pairs, in both orders.
    pair_folds: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    # Pairs of distinct categories, if too many to collect: ``fold``, ``one``, ``other``, ``count``.
    stored_pairs: DataFrame | None


class _Terms:
    """The raw terms required by a set of preprocessors.

    Dense terms come first: the constant, the target and each numeric value (0 if missing). The rest are 0/1
    indicators: one missing-value indicator per numeric predictor, and one indicator per category. A null category
    is labelled with its predictor's name.
    """

    CONSTANT, TARGET = 0, 1

    def __init__(self, preprocessors: Sequence[Preprocessor]) -> None:
        # Centre each numeric predictor on a typical value to avoid catastrophic cancellation in the sums.
        self._origins = {
            name: rule.fill
            for fitted in preprocessors
            for name, rule in fitted.numeric.items()
        }
        self._categorical = list(
            dict.fromkeys(
                name for fitted in preprocessors for name in fitted.categorical
            )
        )
        self.dense_count = 2 + len(self._origins)
        self.numeric_count = self.dense_count + len(self._origins)

    def sum_products(self, rows: DataFrame) -> _Sums:
        """Sum the cross-products of all term pairs per fold."""
        terms_df = self._plain(rows)
        dense_indices = range(self.dense_count)
        dense_terms = f"array({', '.join(f'struct({i} AS term, string(NULL) AS category)' for i in dense_indices)})"
        sums = expr(
            f"array({', '.join(f'sum(factor * get(dense, {i}))' for i in dense_indices)}) AS sums"
        )
        dense_sums_df = (
            terms_df.selectExpr(
                "fold", "dense", f"inline(concat({dense_terms}, marks))"
            )
            .withColumn("factor", expr("coalesce(get(dense, term), 1D)"))
            .groupBy("fold", "term", "category")
            .agg(sums)
        )
        # Many rows share the same indicators, so pre-aggregate to generate their pairs only once.
        pairs_df = (
            terms_df.groupBy("fold", "marks")
            .count()
            .selectExpr("*", "inline_outer(marks)")
            .selectExpr(
                "* EXCEPT (marks)",
                "inline_outer(marks) AS (other_term, other_category)",
            )
            .filter("term IS NOT NULL")
            .groupBy("fold", "term", "category", "other_term", "other_category")
            .agg(expr("sum(count) AS count"))
        )
        dense_sums, (pairs, stored_pairs) = run_concurrently(
            rows.sparkSession, [dense_sums_df.toArrow, partial(_fetch, pairs_df)]
        )
        categories = dense_sums["category"].drop_null().unique().sort()

        def get_term_indices(table: pa.Table, prefix: str = "") -> np.ndarray:
            category_indices = pc.index_in(
                table[f"{prefix}category"], categories
            ).fill_null(0)
            return table[f"{prefix}term"].to_numpy() + category_indices.to_numpy()

        return _Sums(
            categories,
            dense_sums["fold"].to_numpy(),
            get_term_indices(dense_sums),
            pc.list_flatten(dense_sums["sums"])
            .to_numpy()
            .reshape(-1, self.dense_count),
            pairs["fold"].to_numpy(),
            np.stack([get_term_indices(pairs), get_term_indices(pairs, "other_")]),
            pairs["count"].to_numpy(),
            (
                None
                if stored_pairs is None
                else _index_category_pairs(stored_pairs, categories)
            ),
        )

    def encoding(self, preprocessor: Preprocessor) -> np.ndarray:
        """Return the matrix that maps a row's numeric terms to a 1 for the intercept and its scaled features."""
        matrix = np.zeros((1 + len(preprocessor.numeric), self.numeric_count))
        matrix[0, self.CONSTANT] = 1
        for feature, (name, rule) in zip(matrix[1:], preprocessor.numeric.items()):
            index = list(self._origins).index(name)
            origin = self._origins[name]
            feature[self.CONSTANT] = (origin - rule.mean) / rule.scale
            feature[2 + index] = 1 / rule.scale
            feature[self.dense_count + index] = (rule.fill - origin) / rule.scale
        return matrix

    def _plain(self, rows: DataFrame) -> DataFrame:
        """Return each row's ``fold``, ``dense`` terms and active indicators (``marks``)."""
        offsets = ", ".join(
            f"{name} - {origin}D" for name, origin in self._origins.items()
        )
        missing_term = (
            f"struct(place + {self.dense_count} AS term, string(NULL) AS category)"
        )
        missing = f"array_compact(transform(offsets, (x, place) -> if(x IS NULL, {missing_term}, NULL)))"
        categories = ", ".join(
            f"struct({self.numeric_count} AS term, coalesce({indicator_name(name)}, '{name}') AS category)"
            for name in self._categorical
        )
        return rows.selectExpr(
            "*", f"CAST(array({offsets}) AS array<double>) AS offsets"
        ).selectExpr(
            "fold",
            f"concat(array(1D, {TARGET}), transform(offsets, x -> coalesce(x, 0D))) AS dense",
            f"concat({missing}, array({categories})) AS marks",
        )


def _fetch(pairs: DataFrame) -> tuple[pa.Table, DataFrame | None]:
    """Collect the pair counts, leaving pairs of distinct categories in Spark if they exceed ``LOCAL_PAIRS``.

    The other pairs are always collected, since their number per category is bounded.
    """
    pairs = checkpoint(pairs)
    if has_at_most_rows(pairs, LOCAL_PAIRS) or has_at_most_rows(
        pairs.filter(_TWO_CATEGORIES), LOCAL_PAIRS
    ):
        return pairs.toArrow(), None
    return pairs.filter(f"NOT {_TWO_CATEGORIES}").toArrow(), pairs.filter(
        _TWO_CATEGORIES
    )


def _index_category_pairs(pairs: DataFrame, categories: pa.Array) -> DataFrame:
    index_df = pairs.sparkSession.createDataFrame(
        pa.table({"name": categories, "number": np.arange(len(categories))})
    )
    for join_key, index_col in (("category", "one"), ("other_category", "other")):
        pairs = lookup_join(
            pairs,
            index_df.toDF(join_key, index_col),
            [join_key],
            lookup_rows=len(categories),
        )
    return checkpoint(pairs.select("fold", "one", "other", "count"))


def _multiply_by_pair_counts(
    weights: np.ndarray, pairs: DataFrame, features: np.ndarray
) -> np.ndarray:
    """Multiply the distributed co-occurrence matrix by ``weights``. ``features`` maps categories to weight indices."""
    used = np.flatnonzero(features >= 0)
    vector_df = pairs.sparkSession.createDataFrame(
        pa.table({"other": used, "weight": weights[features[used]]})
    )
    joined_df = lookup_join(pairs, vector_df, ["other"], lookup_rows=len(used))
    sums = (
        joined_df.groupBy("one").agg(expr("sum(count * weight) AS product")).toArrow()
    )
    return np.bincount(
        features[sums["one"].to_numpy()] + 1,
        sums["product"].to_numpy(),
        len(weights) + 1,
    )[1:]


def _solve(
    sums: _Sums, held_out: int, terms: _Terms, preprocessor: Preprocessor, alpha: float
) -> RidgeModel:
    """Solve the normal equations over all folds except ``held_out``."""
    fills = {name: rule.fill for name, rule in preprocessor.categorical.items()}
    is_train_term = sums.term_folds != held_out
    is_train_pair = sums.pair_folds != held_out
    n_numeric = terms.numeric_count
    features, index_map = _indicators(
        sums.categories, sums.terms[is_train_term], n_numeric, fills
    )

    # The last row accumulates terms that have no feature in this model (index -1).
    term_sums = np.zeros((n_numeric + len(features) + 1, n_numeric))
    np.add.at(
        term_sums[:, : terms.dense_count],
        index_map[sums.terms[is_train_term]],
        sums.with_dense[is_train_term],
    )
    term_sums[: terms.dense_count] = term_sums[:n_numeric, : terms.dense_count].T
    (left, right), counts = (
        index_map[sums.pairs[:, is_train_pair]],
        sums.pair_counts[is_train_pair],
    )
    has_missing = (right >= 0) & (right < n_numeric)
    has_categories = (left >= n_numeric) & (right >= n_numeric)
    np.add.at(term_sums, (left[has_missing], right[has_missing]), counts[has_missing])

    encoding = terms.encoding(preprocessor)
    feature_sums = np.vstack(
        [encoding @ term_sums[:n_numeric], term_sums[n_numeric:-1]]
    )
    sparse = (
        left[has_categories] - n_numeric,
        right[has_categories] - n_numeric,
        counts[has_categories],
    )
    equations = NormalEquations(feature_sums @ encoding.T, *sparse, alpha)
    if sums.stored_pairs is not None:
        pairs_df = sums.stored_pairs.filter(f"fold <> {held_out}")
        indices = np.maximum(index_map[n_numeric:] - n_numeric, -1)
        equations = replace(
            equations,
            elsewhere=partial(
                _multiply_by_pair_counts, pairs=pairs_df, features=indices
            ),
        )
    solution = equations.solve(feature_sums[:, terms.TARGET])

    (intercept, *numeric), categorical = (
        solution[: len(encoding)].tolist(),
        solution[len(encoding) :],
    )
    weights = pa.table([features, categorical], schema=_CATEGORY_WEIGHTS)
    contributions = (
        categorical
        * term_sums[n_numeric:-1, terms.CONSTANT]
        / term_sums[terms.CONSTANT, terms.CONSTANT]
    )
    means = {
        name: float(
            contributions[np.asarray(pc.starts_with(features, f"{name}="))].sum()
        )
        for name in fills
    }
    return RidgeModel(
        intercept,
        preprocessor.numeric,
        dict(zip(preprocessor.numeric, numeric)),
        fills,
        weights,
        means,
    )


def _indicators(
    categories: pa.Array,
    seen_terms: np.ndarray,
    n_numeric: int,
    fills: Mapping[str, str],
) -> tuple[pa.Array, np.ndarray]:
    """Return the categories seen in training and a new index for every term, mapping nulls to their fill value."""
    is_non_null = pc.match_substring(categories, "=").to_numpy(zero_copy_only=False)
    seen = np.intersect1d(seen_terms - n_numeric, np.flatnonzero(is_non_null))
    indices = np.full(len(categories), -1)
    indices[seen] = n_numeric + np.arange(len(seen))
    for name, fill in fills.items():
        if (null_index := categories.index(name).as_py()) >= 0:
            indices[null_index] = indices[categories.index(f"{name}={fill}").as_py()]
    return categories.take(seen), np.concatenate([np.arange(n_numeric), indices])


def _explain(
    rows: DataFrame, models: Sequence[RidgeModel], model_index: Column
) -> DataFrame:
    """Add ``base``, ``effects`` and the prediction to each row using ``models[model_index]``."""
    numeric_cols = {name for model in models for name in model.numeric}
    categorical_cols = list(
        dict.fromkeys(name for model in models for name in model.category_fills)
    )

    def select_by_model(per_model: Iterable, dtype: str) -> Column:
        return from_json(lit(json.dumps(list(per_model))), f"array<{dtype}>")[
            model_index
        ]

    def get_rules(model: RidgeModel) -> list[list[float]]:
        """Return each predictor's fill, mean and slope. Categorical predictors use the category weight as their value."""
        weights = model.numeric_weights
        fitted = {
            name: [rule.fill, rule.mean, weights[name] / rule.scale]
            for name, rule in model.numeric.items()
        }
        fitted |= {
            name: [0, model.category_means.get(name, 0), 1]
            for name in model.category_fills
        }
        return [fitted.get(name, [0, 0, 0]) for name in PREDICTORS]

    def get_value(name: str) -> Column:
        return (
            col(f"{name}_weights")[model_index]
            if name in categorical_cols
            else col(name) if name in numeric_cols else lit(0)
        )

    effects = zip_with(
        array(*(get_value(name).cast("double") for name in PREDICTORS)),
        select_by_model(map(get_rules, models), "array<array<double>>"),
        lambda value, rule: (coalesce(value, rule[0]) - rule[1]) * rule[2],
    )
    base = select_by_model(
        (model.intercept + sum(model.category_means.values()) for model in models),
        "double",
    )
    weights = _merge_weight_tables([model.category_weights for model in models])
    fills = {
        name: select_by_model(
            (model.category_fills.get(name) for model in models), "string"
        )
        for name in categorical_cols
    }
    joined_df = join_by_indicator(
        rows, fills, rows.sparkSession.createDataFrame(weights), "weights", len(weights)
    )
    effects_df = joined_df.withColumns({"base": base, "effects": effects}).drop(
        *(f"{name}_weights" for name in categorical_cols)
    )
    return effects_df.withColumn(
        PREDICTION, aggregate("effects", "base", lambda total, effect: total + effect)
    )


def _merge_weight_tables(tables: Sequence[pa.Table]) -> pa.Table:
    """Return one row per ``feature`` with its ``weights`` across all models, using 0 where a model lacks it."""
    features = pa.concat_tables(tables)["feature"].unique()
    weights = np.zeros((len(features), len(tables)))
    for i, table in enumerate(tables):
        weights[pc.index_in(table["feature"], features).to_numpy(), i] = table[
            "coefficient"
        ].to_numpy()
    offsets = np.arange(len(features) + 1, dtype=np.int32) * len(tables)
    return pa.table(
        {
            "feature": features,
            "weights": pa.ListArray.from_arrays(offsets, weights.ravel()),
        }
    )
