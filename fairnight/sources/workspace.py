"""The output directory of a study."""

from pyspark.sql import SparkSession

from fairnight.execution import new_scratch_path
from fairnight.sources.commits import VersionedTextFile
from fairnight.sources.csv_files import CsvExport
from fairnight.sources.stored_table import StoredTable

# Intermediate tables passed between jobs.
MODEL_TABLE = "model_table"
SCORED_TABLE = "scored_table"


class Workspace:
    """Holds Parquet tables for downstream jobs, CSV exports for external tools, and human-readable documents."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared storage, for runs that need no fixed output path."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def table(self, name: str, **options) -> StoredTable:
        """Return the table ``name``, passing ``options`` to ``StoredTable``."""
        return StoredTable(self.spark, f"{self.root}/tables/{name}", **options)

    def export(self, name: str) -> CsvExport:
        """Return the CSV export ``name``."""
        return CsvExport(self.spark, f"{self.root}/exports/{name}")

    def document(self, name: str) -> VersionedTextFile:
        """Return the document ``name``. The name includes the file extension."""
        return VersionedTextFile(self.spark, f"{self.root}/documents/{name}")
