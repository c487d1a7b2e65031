"""Access to a study's raw input tables."""

from pyspark.sql import DataFrame, SparkSession

from fairnight.errors import MissingInputError
from fairnight.sources import files


class Inputs:
    """Registry of raw tables, passed as keyword arguments or lazily loaded from ``NAME.parquet`` in ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ) -> None:
        self.spark = spark
        self._folder = None if folder is None else str(folder).rstrip("/")
        self._tables = tables
        self._origins = dict.fromkeys(tables, "a DataFrame")

    def add(self, name: str, df: DataFrame, origin: str) -> None:
        """Register ``df`` as the table ``name``, recording ``origin`` as its source."""
        self._tables[name], self._origins[name] = df, origin

    def origin(self, name: str) -> str:
        """Return the table's registered source, or its expected Parquet path."""
        return self._origins.get(name) or f"{self._folder}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return name in self._tables or (
            self._folder is not None and files.exists(self.spark, self.origin(name))
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            location_hint = f": nothing at {self.origin(name)}" if self._folder else ""
            raise MissingInputError(f"Input table {name} is missing{location_hint}")
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(self.origin(name))
        return self._tables[name]
