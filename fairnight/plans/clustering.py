"""Job that clusters the stored undervalued candidates."""

from pyspark.sql import DataFrame

from fairnight.operators import clusters
from fairnight.plans.pricing import store_scored_table
from fairnight.settings import Density
from fairnight.sources.workspace import SCORED_TABLE, Workspace

CLUSTER_SUMMARY = "cluster_summary"


def cluster_candidates(workspace: Workspace, density: Density = Density()) -> DataFrame:
    """Add cluster labels to the stored scored table and candidates, and export a cluster summary.

    Rerunning overwrites the labels. If there are no candidates or clusters, the outputs are empty but keep their
    schema.
    """
    clustered = store_scored_table(
        clusters.with_clusters(workspace.table(SCORED_TABLE).read(), density), workspace
    )
    workspace.export(CLUSTER_SUMMARY).write(clusters.cluster_summary(clustered))
    return clustered
