"""Generate the data quality report for a workspace's most downstream table."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row

from fairnight.errors import MissingInputError
from fairnight.execution import create_small_dataframe, union_all
from fairnight.operators import profiling
from fairnight.plans import markdown
from fairnight.plans.preparation import PROVENANCE
from fairnight.sources.workspace import MODEL_TABLE, SCORED_TABLE, Workspace

QUALITY_REPORT = "quality_report"

CAVEATS = (
    "The calendar shows what hosts offered on the day of the scrape. A closed night need not be a booked one.",
    "Prices are asking prices; guests may have paid something else.",
    "Reviews stand in for stays, though many guests leave none.",
    "A nearby station says nothing about how often or how reliably trains run.",
    "Complaints count what was reported, which also depends on crowds, policing and willingness to report.",
)


def write_quality_report(workspace: Workspace) -> DataFrame:
    """Write a quality report for the scored table, falling back to the model table if there is none.

    Overwrites both the previous report table and its Markdown document. Returns the report table.
    """
    table_name = next(
        (
            name
            for name in (SCORED_TABLE, MODEL_TABLE)
            if workspace.table(name).exists()
        ),
        None,
    )
    if table_name is None:
        raise MissingInputError(
            f"{workspace.root} has neither a scored table nor a model table to report on"
        )
    report = workspace.table(QUALITY_REPORT).replace(
        profiling.quality_report(workspace.table(table_name).read())
    )

    # Collect only the fixed-size sections; label columns such as the cluster have unbounded cardinality.
    metrics = report.filter("section <> 'values'").collect()

    def get_section_rows(name: str) -> list[Row]:
        return [row for row in metrics if row.section == name]

    sections = {
        "Subject": markdown.bullets(
            [f"Table: {table_name}", *_format_provenance(workspace)]
        ),
        "Shape": _format_pivot_table(get_section_rows("shape"), ["rows", "columns"]),
        "Coverage": _format_pivot_table(get_section_rows("coverage"), ["listings"]),
        "Missing values": _format_pivot_table(
            get_section_rows("missing"), ["missing_count", "missing_pct"]
        ),
        "Statistics": _format_pivot_table(
            get_section_rows("stats"), profiling.STATISTICS
        ),
        "How to read the data": markdown.bullets(CAVEATS),
        "Labels": markdown.table(["field", "value", "listings"], []),
    }
    text = markdown.document("Data quality report", sections).strip()
    summary_df = create_small_dataframe(workspace.spark, [[text]], "line string")
    labels_df = report.filter("section = 'values'").selectExpr(
        "field",
        "try_cast(item AS int) AS label",
        "format_string('| %s | %s | %d |', field, item, bigint(value)) line",
    )
    lines_df = (
        union_all([summary_df, labels_df]).orderBy("field", "label").select("line")
    )
    workspace.document(f"{QUALITY_REPORT}.md").write_lines(lines_df)
    return report


def _format_provenance(workspace: Workspace) -> list[str]:
    document = workspace.document(PROVENANCE)
    if not document.exists():
        return ["Inputs and study window: not recorded"]
    provenance = json.loads(document.read())
    input_lines = (
        f"Input {name}: {source}" for name, source in provenance["inputs"].items()
    )
    return [f"Study window: {provenance['start']} to {provenance['end']}", *input_lines]


def _format_pivot_table(rows: Iterable[Row], items: Sequence[str]) -> str:
    values = {(row.field, row.item): row.value for row in rows}
    fields = sorted({field for field, _ in values})
    return markdown.table(
        ["field", *items],
        ([field, *(values[field, item] for item in items)] for field in fields),
    )
