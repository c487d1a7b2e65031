"""Tests for the row-level transformations applied when landing a snapshot."""

import gzip
from datetime import date

from fairnight.plans import snapshot_landing
from tests.support import physical_plan, collect_tuples


def test_date_normalization_runs_once_and_preserves_time(
    workspace, tmp_path, monkeypatch
):
    raw_dates = [
        "12/31/2025",
        " 01/13/2025 08:30:00 ",
        "02/30/2025",
        "01/14/2025x",
        "2025-01-15",
    ]
    csv_text = "listing_id,date\n" + "".join(
        f"{i},{raw_date}\n" for i, raw_date in enumerate(raw_dates)
    )
    (snapshot_dir := tmp_path / "2025-04-01").mkdir()
    (snapshot_dir / snapshot_landing.SNAPSHOT_FILES["listing_calendar"]).write_bytes(
        gzip.compress(csv_text.encode())
    )
    monkeypatch.setattr(snapshot_landing, "replace_together", lambda tables, _: tables)
    (landed,) = snapshot_landing.land_snapshots(
        tmp_path, {"listing_calendar": date(2025, 4, 1)}, workspace
    ).values()
    assert physical_plan(landed.rows).count("RLIKE") == 1
    assert dict(collect_tuples(landed.rows)) == {
        "0": "2025-12-31",
        "1": "2025-01-13 08:30:00",
        "2": None,
        "3": None,
        "4": None,
    }
