"""Tests for study stages, their outputs, restarts and the CLI."""

from dataclasses import replace

import numpy as np
import pytest

from fairnight.__main__ import main
from fairnight.errors import MissingInputError
from fairnight.plans import dashboard, figures, quality
from fairnight.sources.workspace import MODEL_TABLE, SCORED_TABLE
from tests.support import collect_tuples


def test_invalid_settings_exit_with_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", "--output", str(tmp_path), "--start", "2030-01-01"])
    assert "after its end" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job",
    [
        figures.export_figure_tables,
        dashboard.write_dashboard,
        quality.write_quality_report,
    ],
)
def test_reports_require_a_stored_table(workspace, job):
    with pytest.raises(MissingInputError):
        job(workspace)


def test_quality_report_lists_every_cluster(spark, workspace):
    scored_df = spark.range(301).selectExpr(
        "string(id) AS id", "if(id = 300, NULL, int(id % 150)) AS undervalued_cluster"
    )
    workspace.table(SCORED_TABLE).replace(scored_df)
    quality.write_quality_report(workspace)
    expected_lines = [
        "| undervalued_cluster | null | 1 |",
        *(f"| undervalued_cluster | {label} | 2 |" for label in range(150)),
    ]
    assert workspace.document("quality_report.md").read().splitlines()[-152:] == [
        "| --- | --- | --- |",
        *expected_lines,
    ]
