"""Spark execution utilities: sessions, reliable checkpoints, row count checks and concurrent jobs."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from functools import reduce
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Each poll for an observed metric blocks for up to 100 ms.
_MAX_EVENT_POLLS = 100
_SMALL_TABLE_ROWS = 10_000
# Cached row counts for materialized DataFrames, and upper bounds for DataFrames derived from them.
_CHECKPOINT_ROWS: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_ROW_BOUNDS: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def session_builder(app_name: str = "fairnight") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, where it defaults to a directory under the SQL warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss.

    The row count is cached, so ``row_count`` does not trigger a job. An existing checkpoint is returned unchanged.
    """
    if rows in _CHECKPOINT_ROWS:
        return rows
    get_shared_dir(rows.sparkSession)
    return _materialize_and_count(rows, lambda observed_df: observed_df.checkpoint())


def materialize_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Like ``checkpoint``, but write a new Parquet table under ``folder`` for compression and column pruning."""

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        observed_df.write.parquet(path, compression="zstd")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    return _materialize_and_count(rows, write_and_reload)


def _materialize_and_count(
    rows: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize ``rows`` and cache the count, falling back to ``count()`` if a busy cluster drops the metric event."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, expr("count(*) AS rows")))
    has_metrics = any(
        observation._jo.getRowOrEmpty().isDefined() for _ in range(_MAX_EVENT_POLLS)
    )
    num_rows = observation.get["rows"] if has_metrics else materialized_df.count()
    if num_rows <= _SMALL_TABLE_ROWS and materialized_df.rdd.getNumPartitions() == 1:
        # This moves no data. It tells the planner there is a single partition, avoiding a shuffle for each groupBy.
        materialized_df = materialized_df.coalesce(1)
    _CHECKPOINT_ROWS[materialized_df] = num_rows
    return materialized_df


def row_count(rows: DataFrame) -> int:
    """Return the cached row count if available; otherwise run a distributed count."""
    return _CHECKPOINT_ROWS[rows] if rows in _CHECKPOINT_ROWS else rows.count()


def get_row_bound(rows: DataFrame) -> float:
    """Return an upper bound on the row count without running a job, or infinity if none is known."""
    return _CHECKPOINT_ROWS.get(rows, _ROW_BOUNDS.get(rows, math.inf))


def inherit_row_bound(source_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Propagate the row count bound of ``source_df`` to ``rows``, e.g. after a filter or groupBy. Return ``rows``."""
    if (bound := get_row_bound(source_df)) < get_row_bound(rows):
        _ROW_BOUNDS[rows] = bound
    return rows


def has_at_most_rows(rows: DataFrame, limit: int) -> bool:
    """Return whether there are at most ``limit`` rows, counting them only if the known bound is inconclusive."""
    return get_row_bound(rows) <= limit or row_count(rows) <= limit


def estimate_task_count(rows: DataFrame) -> int:
    """Return the larger of the default parallelism and a materialized DataFrame's partition count."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, rows.rdd.getNumPartitions()
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a materialized DataFrame by ``keys`` across all cores before expensive per-row work.

    Adaptive query execution sizes partitions by bytes and would coalesce narrow rows into too few tasks.
    """
    return rows.repartition(estimate_task_count(rows), *keys)


def with_expensive_columns(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, for expensive expressions used by a downstream filter.

    Predicate pushdown inlines a projected expression into every condition that uses it; a generator prevents this.
    """
    staged_df = rows.withColumns(
        {f"_computed_{name}": column for name, column in columns.items()}
    ).drop(*columns)
    fields = ", ".join(f"_computed_{name} AS {name}" for name in columns)
    return staged_df.selectExpr("*", f"inline(array(struct({fields})))").drop(
        *(f"_computed_{name}" for name in columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid the Python workers a list would require."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_in_background(spark: SparkSession, task: Callable[[], T]) -> Future[T]:
    """Run ``task`` on a background thread, so its Spark jobs run concurrently with the caller's.

    The thread inherits the job group and tags, so cancelling the caller's jobs also cancels the task's.
    """
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(inheritable_thread_target(spark)(task))
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent tasks concurrently, waiting for all of them to finish before returning or raising."""
    futures = [run_in_background(spark, task) for task in tasks]
    wait(futures)
    return [future.result() for future in futures]
