"""Ranking and top-k operators that never sort an unbounded table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, spark_partition_id

from fairnight.execution import has_at_most_rows, checkpoint, get_row_bound
from fairnight.operators.joins import lookup_join

# Maximum number of rows to sort in a single task.
SORT_ROWS = 500_000

Order = Sequence[Column | str]


def top_rows(rows: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based ``rank`` as the first column."""
    rank = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).select(rank.alias("rank"), "*")


def top_rows_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``rank`` column.

    Spark also applies a constant rank limit before the shuffle, so skewed groups are truncated on the map side.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(f"rank <= {limit}")


def rank_rows(
    rows: DataFrame, order: Order, keys: Sequence[str] = (), max_rows: int | None = None
) -> DataFrame:
    """Add a ``rank`` column with each row's 1-based position within its group.

    Large tables are range-partitioned. Each partition is ranked independently and offset by the preceding row count.
    ``max_rows`` is an optional, guaranteed upper bound on the table's row count.
    """
    is_small = get_row_bound(rows) <= SORT_ROWS or (
        max_rows is not None and max_rows <= SORT_ROWS
    )
    if not is_small:
        rows = checkpoint(rows)
        is_small = has_at_most_rows(rows, SORT_ROWS)
    if is_small:
        return rows.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )

    partitioned = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_range"]
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = partitioned.groupBy(*partition_keys).agg(count("*").alias("_rows"))
    offsets = offsets.select(
        *partition_keys, (running_count - col("_rows")).alias("_before")
    )
    local_ranks = partitioned.withColumn(
        "rank", row_number().over(Window.partitionBy(*partition_keys).orderBy(*order))
    )
    global_ranks = lookup_join(local_ranks, offsets, partition_keys).withColumn(
        "rank", expr("int(rank + _before)")
    )
    return global_ranks.drop("_range", "_before")


def most_common_values(
    rows: DataFrame, keys: Sequence[str], column: str, name: str, limit: int = 3
) -> DataFrame:
    """Return each group's most frequent values as a string like ``a | b | c``, or ``Unknown`` if all are null."""
    counts = rows.groupBy(*keys, column).agg(count(column).alias("_uses"))
    value_list = expr(
        f"coalesce(listagg({column}, ' | ') WITHIN GROUP (ORDER BY rank), 'Unknown')"
    )
    return (
        top_rows_per_group(counts, keys, [desc("_uses"), column], limit)
        .groupBy(*keys)
        .agg(value_list.alias(name))
    )
