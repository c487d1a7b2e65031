"""Shared test helpers."""

import math
import os
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fairnight.execution import session_builder, create_small_dataframe
from fairnight.sources.schemas import Schema, to_ddl


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local Spark session in a time zone with daylight saving, tuned for many small queries."""
    spark = (
        session_builder("fairnight-tests")
        .master("local[*]")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .config("spark.driver.memory", "8g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_folder(scale: str) -> str:
    """Return the input data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def raw_table(spark: SparkSession, schema: Schema, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with all columns of ``schema``, filling omitted fields with null."""
    return create_small_dataframe(
        spark, ([row.get(name) for name in schema] for row in rows), to_ddl(schema)
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def collect_by_key(df: DataFrame, key: str = "id") -> dict:
    """Collect rows into a dict indexed by the ``key`` column, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the Parquet tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-8
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        value_pairs = enumerate(zip(actual_row, expected_row, strict=True))
        mismatches = [
            (index, *pair)
            for index, pair in value_pairs
            if not _is_close(*pair, tolerance)
        ]
        assert (
            not mismatches
        ), f"In the row starting {actual_row[:3]}, (column, got, wanted): {mismatches}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected_columns, expected_rows = run_sql(sql, folder)
    assert df.columns == expected_columns
    assert_same_rows(df.collect(), expected_rows)


def assert_near_quantile(
    estimate: float | None, values: Iterable, probability: float, rank_error: float
) -> None:
    """Assert that the estimate is within ``rank_error`` of the quantile's rank among the non-null values."""
    sorted_values = sorted(value for value in values if value is not None)
    if not sorted_values:
        assert estimate is None
        return
    min_rank = max(math.floor((probability - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((probability + rank_error) * len(sorted_values)) + 1,
        len(sorted_values),
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def haversine_km(
    points_a: Sequence[Sequence[float]], points_b: Sequence[Sequence[float]]
) -> np.ndarray:
    """Compute the great-circle distance matrix, in km, between two lists of (latitude, longitude) points."""
    lat_a, lon_a = np.radians(np.reshape(points_a, (-1, 2))).T[:, :, None]
    lat_b, lon_b = np.radians(np.reshape(points_b, (-1, 2))).T[:, None, :]
    h = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371.0088 * np.arcsin(np.sqrt(np.clip(h, 0, 1)))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    scheduler = spark._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total size in bytes of the new shuffle files on disk (local mode only)."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(folder.getPath()) for folder in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            path for folder in local_dirs for path in folder.rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    total_bytes = 0
    action()
    for path in list_shuffle_files() - files_before:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    rounded = [float(f"{value:.7g}") for value in row if isinstance(value, float)]
    return (
        [
            (is_null, type(value).__name__, value)
            for is_null, value in non_floats
            if not is_null
        ],
        rounded,
        repr(row),
    )
