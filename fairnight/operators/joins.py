"""Equi-joins that keep partitions balanced when join keys are skewed."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from fairnight.execution import checkpoint, get_row_bound, row_count

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 500_000
# Additional size limit for tables with variable-width columns. Only checked above one row per KiB of the limit.
BROADCAST_BYTES = 64 << 20
# A key with more rows than this is split into shards of about this size.
SHARD_ROWS = 200_000
# Maximum number of hot keys to salt. Any remaining key holds less than 1 / SPLIT_KEYS of the rows.
SPLIT_KEYS = 20_000
_SAMPLES_PER_SHARD = 100


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    where: str = "true",
    lookup_rows: int | None = None,
    row_weight: int = 1,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a narrow ``lookup`` table using null-safe equality.

    Broadcasts the lookup table if it is small, and otherwise falls back to ``salted_join``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and ``where`` is an extra SQL join condition.
    ``lookup_rows`` is an optional, guaranteed upper bound on the lookup row count, used to avoid counting the
    table. A lookup row containing an array counts as ``row_weight`` narrow rows.
    """
    row_limit = BROADCAST_ROWS // row_weight
    row_bound = min(
        get_row_bound(lookup), math.inf if lookup_rows is None else lookup_rows
    )
    has_variable_width = bool(
        re.search(
            r"string|binary|array<|map<|variant", " ".join(dict(lookup.dtypes).values())
        )
    )
    size_check_threshold = (
        min(row_limit, BROADCAST_BYTES >> 10) if has_variable_width else row_limit
    )
    if row_bound > size_check_threshold:
        lookup = checkpoint(lookup)
        row_bound = row_count(lookup)
    if row_bound <= size_check_threshold or (
        row_bound <= row_limit and _estimate_bytes(lookup) <= BROADCAST_BYTES
    ):
        return null_safe_join(rows, broadcast(lookup), on, how, where)
    return salted_join(rows, lookup, on, how, where=where)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    where: str = "true",
    shard_rows: int | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, but without broadcasting ``lookup``, so it may be large or wide.

    Each hot key is salted into shards of about ``shard_rows`` rows, and its lookup rows are replicated to every
    shard. The salt hashes the row's content and partition ID, so it also spreads exact duplicates and, unlike a
    random salt, is stable across task retries. Streams cannot be sampled for hot keys and are joined unsalted.
    """
    # The merge hints stop the optimizer from choosing a broadcast join when it underestimates the table size.
    hot_keys = (
        None
        if rows.isStreaming
        else checkpoint(_hot_keys(rows, on, shard_rows or SHARD_ROWS))
    )
    if hot_keys is None or not row_count(hot_keys):
        return null_safe_join(rows, lookup.hint("merge"), on, how, where)
    hot_keys = broadcast(hot_keys)
    num_shards = coalesce("_shards", lit(1))
    hashed = rows.withColumn(
        "_shard", xxhash64(spark_partition_id(), *_hashable_columns(rows))
    )
    salted = null_safe_join(hashed, hot_keys, on, "left").withColumn(
        "_shard", pmod("_shard", num_shards)
    )
    shard_ids = explode(sequence(lit(0), num_shards - 1))
    replicated = null_safe_join(lookup, hot_keys, on, "left").withColumn(
        "_shard", shard_ids
    )
    replicated = replicated.drop("_shards").hint("merge")
    return null_safe_join(
        salted.drop("_shards"), replicated, [*on, "_shard"], how, where
    ).drop("_shard")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Equi-join two DataFrames so that null keys match. Only the join key columns from ``left`` are kept."""
    right_aliases = {key: f"_right_{key}" for key in on}
    # Plain equality is faster, and sufficient when the right key is not nullable.
    operators = {key: "<=>" if right.schema[key].nullable else "=" for key in on}
    key_conditions = [
        f"{key} {operators[key]} {alias}" for key, alias in right_aliases.items()
    ]
    condition = expr(" AND ".join([*key_conditions, f"({where})"]))
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _estimate_bytes(rows: DataFrame) -> int:
    return rows.selectExpr("sum(octet_length(string(struct(*))))").first()[0]


def _hot_keys(rows: DataFrame, on: Sequence[str], shard_rows: int) -> DataFrame:
    """Estimate hot keys and their ``_shards`` counts from a sample. Sampling error affects balance, not results."""
    fraction = min(_SAMPLES_PER_SHARD / shard_rows, 1.0)
    num_shards = ceil(count("*") / (fraction * shard_rows)).alias("_shards")
    shard_counts = (
        rows.select(*on).sample(fraction=fraction, seed=0).groupBy(*on).agg(num_shards)
    )
    return shard_counts.filter("_shards > 1").orderBy(desc("_shards")).limit(SPLIT_KEYS)


def _hashable_columns(rows: DataFrame) -> list[Column]:
    return [
        rows[i]
        for i, (_, dtype) in enumerate(rows.dtypes)
        if not re.search(r"map<|\bvariant\b", dtype)
    ]
