"""Grouped aggregation with exact, linearly interpolated quantiles, for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in one task, so it is applied directly only to groups
known to be small. Large groups are compressed first: values are counted in ordered buckets, the few buckets that
contain a target rank keep their values, and each run of buckets between them collapses to one weighted value.
Every target rank still maps to the same value, so the quantiles remain exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first

from fairnight.execution import (
    has_at_most_rows,
    checkpoint,
    inherit_row_bound,
    row_count,
    union_all,
)
from fairnight.operators.joins import lookup_join

# Maximum number of rows per group to process in a single task.
GROUP_ROWS = 300_000
# Buckets per power of two for each compression pass. At the final resolution a bucket spans about a
# thousand adjacent doubles, so no distribution needs a further pass.
RESOLUTIONS = (2**9, 2**20, 2**31, 2**42)


@dataclass(frozen=True)
class Quantile:
    """Quantile spec: the value at position ``(n - 1) * share`` among a column's ``n`` sorted non-null values.

    ``weight`` is an optional integer SQL expression giving each row's frequency.
    """

    column: str
    share: float
    weight: str | None = None

    @property
    def series(self) -> tuple[str, str]:
        """The ``(column, weight)`` key shared by all quantiles of the same distribution."""
        return self.column, self.weight or "1"


def median(column: str, weight: str | None = None) -> Quantile:
    """Return the ``Quantile`` spec for the median: the middle value, or the mean of the middle two."""
    return Quantile(column, 0.5, weight)


Measures = Mapping[str, Column | Quantile]


def summarize(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Aggregate like ``rows.groupBy(keys).agg(...)``, where each measure is an aggregate expression or a ``Quantile``.

    ``rows`` is scanned more than once, so it should be a stored or checkpointed table, or a cheap view of one.
    ``max_group_rows`` is an optional, guaranteed upper bound on the group size.
    """
    if (
        max_group_rows is not None and max_group_rows <= GROUP_ROWS
    ) or has_at_most_rows(rows, GROUP_ROWS):
        summary = _summarize_small(rows, keys, measures)
        return inherit_row_bound(rows, summary) if keys else summary
    if not keys:
        return _summarize_large(rows, keys, measures)

    large_group_keys = checkpoint(_large_groups(rows, keys))
    if not row_count(large_group_keys):
        return _summarize_small(rows, keys, measures)
    small_groups = lookup_join(rows, large_group_keys, keys, "left_anti")
    large_groups = lookup_join(rows, large_group_keys, keys, "left_semi")
    return _summarize_small(small_groups, keys, measures).unionByName(
        _summarize_large(large_groups, keys, measures)
    )


def quantile_of(rows: DataFrame, column: str, share: float) -> float | None:
    """Return an exact quantile of a column, or ``None`` if it has no values."""
    return summarize(rows, [], {"value": Quantile(column, share)}).first()["value"]


def _large_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.expr("count(*) AS _rows"))
        .filter(f"_rows > {GROUP_ROWS}")
        .drop("_rows")
    )


def _shares_by_series(measures: Measures) -> dict[tuple[str, str], list[float]]:
    probs_by_series: dict[tuple[str, str], list[float]] = {}
    for measure in measures.values():
        if isinstance(measure, Quantile):
            probs_by_series.setdefault(measure.series, []).append(measure.share)
    return probs_by_series


def _sql_array(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{value}D' for value in values)})"


def _summarize_small(
    rows: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    probs_by_series = _shares_by_series(measures)
    # Weighted rows are pre-aggregated, with few duplicates. Sorting them is several times faster than buffering.
    prefixes = {
        series: f"_sorted_{i}"
        for i, series in enumerate(probs_by_series)
        if keys and series[1] != "1"
    }
    total_exprs = (
        expr
        for series, prefix in prefixes.items()
        for expr in _running_totals(keys, *series, prefix)
    )

    def build_agg_expr(measure: Column | Quantile) -> Column:
        if not isinstance(measure, Quantile):
            return measure
        if measure.series in prefixes:
            return _quantile_from_running_totals(measure, prefixes[measure.series])
        # Requesting all quantiles of the series in each call lets Spark reuse one aggregation buffer.
        (column, weight), probs = measure.series, probs_by_series[measure.series]
        return F.expr(
            f"percentile({column}, {_sql_array(probs)}, {weight})[{probs.index(measure.share)}]"
        )

    agg_exprs = (
        build_agg_expr(measure).alias(name) for name, measure in measures.items()
    )
    return rows.selectExpr("*", *total_exprs).groupBy(*keys).agg(*agg_exprs)


def _running_totals(
    keys: Sequence[str], column: str, weight: str, name: str
) -> list[str]:
    """Build SQL for each group's cumulative (``NAME_through``) and total (``NAME_total``) weight of non-null values."""
    weight_sum = f"sum(if({column} IS NULL, 0, {weight}))"
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {column} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return [
        f"{weight_sum} OVER ({window} CURRENT ROW) AS {name}_through",
        f"{weight_sum} OVER ({window} UNBOUNDED FOLLOWING) AS {name}_total",
    ]


def _quantile_from_running_totals(quantile: Quantile, name: str) -> Column:
    """Interpolate the quantile with the same formula as ``percentile``, so both return identical doubles."""
    rank = f"({name}_total - 1) * {quantile.share}D"
    lower = f"double(min(if({name}_through > floor({rank}), {quantile.column}, NULL)))"
    upper = f"double(min(if({name}_through > ceil({rank}), {quantile.column}, NULL)))"
    position = f"max({rank})"
    interpolated = f"(ceil({position}) - {position}) * {lower} + ({position} - floor({position})) * {upper}"
    return F.expr(f"if({lower} = {upper}, {lower}, {interpolated})")


def _summarize_large(
    rows: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    probs_by_series = _shares_by_series(measures)
    series_keys = [*keys, "_series"]
    entries = (
        f"{i}, double({column}), bigint({weight})"
        for i, (column, weight) in enumerate(probs_by_series)
    )
    values = rows.selectExpr(
        *keys,
        f"stack({len(probs_by_series)}, {', '.join(entries)}) AS (_series, _value, _weight)",
    )
    values = values.filter("_value IS NOT NULL AND _weight > 0")
    probs_sql = f"array({', '.join(_sql_array(probs) for probs in probs_by_series.values())})[_series]"
    for resolution in RESOLUTIONS:
        values = checkpoint(
            _compress_values(values, series_keys, probs_sql, resolution)
        )
        if _large_groups(values, series_keys).isEmpty():
            break

    def quantile_expr(name: str, measure: Quantile) -> Column:
        series_values = (
            f"if(_series = {list(probs_by_series).index(measure.series)}, _value, NULL)"
        )
        return F.expr(f"percentile({series_values}, {measure.share}D, _weight)").alias(
            name
        )

    quantiles = [
        quantile_expr(name, measure)
        for name, measure in measures.items()
        if isinstance(measure, Quantile)
    ]
    other_aggs = [
        measure.alias(name)
        for name, measure in measures.items()
        if not isinstance(measure, Quantile)
    ]
    result = values.groupBy(*keys).agg(*quantiles)
    if not other_aggs:
        return result
    partial_results = union_all([result, rows.groupBy(*keys).agg(*other_aggs)])
    return partial_results.groupBy(*keys).agg(
        *(first(name, ignorenulls=True).alias(name) for name in measures)
    )


def _compress_values(
    values: DataFrame, keys: Sequence[str], probs_sql: str, resolution: int
) -> DataFrame:
    """Compress each series of weighted values, preserving its quantiles at the probabilities in ``probs_sql``."""
    bucketed = with_buckets(values, resolution)
    buckets = bucketed.groupBy(*keys, "_bucket").agg(
        F.expr("min(_value) _value"), F.expr("sum(_weight) _weight")
    )
    get_bucket_values = partial(
        lookup_join, bucketed, on=[*keys, "_bucket"], how="left_semi"
    )
    return compress_buckets(buckets, keys, probs_sql, get_bucket_values)


def with_buckets(values: DataFrame, resolution: int = RESOLUTIONS[0]) -> DataFrame:
    """Assign each ``_value`` to an order-preserving, logarithmic ``_bucket``."""
    # The offset exceeds the exponent range of doubles.
    bucket = f"coalesce(signum(_value) * floor((log2(abs(_value)) + 1100) * {resolution}), 0D)"
    return values.withColumn("_bucket", F.expr(bucket))


def compress_buckets(
    buckets: DataFrame,
    keys: Sequence[str],
    probs_sql: str,
    get_bucket_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Reduce each series to a few weighted values, preserving its quantiles at the probabilities in ``probs_sql``.

    ``buckets`` holds the minimum ``_value`` and total ``_weight`` per series and ``_bucket``. ``get_bucket_values``
    receives the few buckets that contain a target rank and returns their weighted values.
    """
    buckets = checkpoint(
        buckets.selectExpr("*", *_running_totals(keys, "_bucket", "_weight", "_bucket"))
        .withColumn(
            "_positions",
            F.expr(f"transform({probs_sql}, share -> (_bucket_total - 1) * share)"),
        )
        .withColumn(
            "_ranks",
            F.expr("flatten(transform(_positions, p -> array(floor(p), ceil(p))))"),
        )
        .selectExpr(
            *keys,
            "_bucket",
            "_value",
            "_weight",
            "exists(_ranks, r -> r >= _bucket_through - _weight AND r < _bucket_through) AS _wanted",
            "size(filter(_ranks, r -> r < _bucket_through)) AS _stretch",
        )
    )
    target_values = get_bucket_values(
        buckets.filter("_wanted").select(*keys, "_bucket")
    )
    merged_buckets = (
        buckets.filter("NOT _wanted")
        .groupBy(*keys, "_stretch")
        .agg(F.expr("min(_value) AS _value"), F.expr("sum(_weight) AS _weight"))
        .drop("_stretch")
    )
    return (
        target_values.groupBy(*keys, "_value")
        .agg(F.expr("sum(_weight) AS _weight"))
        .unionByName(merged_buckets)
    )
