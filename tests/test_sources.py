"""Tests for CSV, feed page and download page sources. All test data, including malformed input, is synthetic."""

import csv
import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from fairnight.__main__ import main
from fairnight.errors import DamagedInputError, MissingInputError
from fairnight.execution import create_small_dataframe
from fairnight.plans import ingestion
from fairnight.plans.snapshot_landing import (
    SNAPSHOT_FILES,
    land_snapshots,
    count_rows_by_day,
)
from fairnight.sources import feeds, schemas, snapshots
from fairnight.sources.csv_files import read_csv
from tests.support import collect_tuples

NOTES_SCHEMA = {"id": "bigint", "note": "string", "score": "double"}
EDGE_CASE_TEXTS = [
    " padded\t",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "\n",
    "# no comment",
    "'single'",
    "🏠 дом",
    " ",
    "n/A",
    "x" * 50_000,
]


@pytest.mark.parametrize("compressed", [False, True])
def test_csv_round_trip_preserves_all_characters(spark, workspace, compressed):
    rows = [
        (text, 9_223_372_036_854_775_000 + i, 0.1 * i)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    export = workspace.export("notes")
    export.write(
        create_small_dataframe(spark, rows, "note string, id bigint, score double"),
        gzip=compressed,
    )
    assert collect_tuples(export.read(NOTES_SCHEMA)) == sorted(rows)


def test_missing_value_markers_are_read_as_null_unless_disabled(spark, workspace):
    rows = [
        (1, "N/A", float("nan")),
        (2, "", float("inf")),
        (3, None, None),
        (None, None, None),
    ]
    export = workspace.export("notes")
    export.write(create_small_dataframe(spark, rows, schemas.to_ddl(NOTES_SCHEMA)))
    assert collect_tuples(export.read(NOTES_SCHEMA)) == [
        (note_id, None, None) for note_id in (None, 1, 2, 3)
    ]
    assert collect_tuples(
        export.read(NOTES_SCHEMA, missing_marks=False).dropna(subset="note"), "note"
    ) == [("N/A",)]


def test_empty_export_overwrites_previous_export_and_keeps_header(spark, workspace):
    notes_df = create_small_dataframe(
        spark, [(1, "a", 1.0)], schemas.to_ddl(NOTES_SCHEMA)
    )
    export = workspace.export("notes")
    export.write(notes_df)
    (csv_path,) = Path(export.write(notes_df.limit(0))).glob("*.csv")
    assert csv_path.read_text() == "id,note,score\n"
    assert (
        export.read(NOTES_SCHEMA).dtypes == notes_df.dtypes
        and export.read(NOTES_SCHEMA).isEmpty()
    )


@pytest.mark.parametrize(
    ("line_end", "encoding"),
    [("\n", "utf-8"), ("\r\n", "utf-8"), ("\r\n", "utf-8-sig")],
)
def test_external_csv_files_are_read_by_column_name(
    spark, tmp_path, line_end, encoding
):
    with gzip.open(
        tmp_path / "notes.csv.gz", "wt", newline="", encoding=encoding
    ) as file:
        rows = [
            ("extra", "id", "score", "note"),
            *(("e", "3.0", "5f", text) for text in EDGE_CASE_TEXTS),
        ]
        csv.writer(file, lineterminator=line_end).writerows(rows)
    notes_df = read_csv(spark, tmp_path / "notes.csv.gz", NOTES_SCHEMA)
    assert collect_tuples(notes_df) == [
        ("e", 3, None, text) for text in sorted(EDGE_CASE_TEXTS)
    ]


def test_landing_validates_all_files_before_replacing_tables(workspace, tmp_path):
    paths = {
        name: tmp_path / f"{name}.csv"
        for name in schemas.RAW_TABLES
        if name != "incidents"
    }
    for name in ("listings", "listing_calendar", "listing_reviews"):
        paths[name].write_text("id\n1\n")
    with pytest.raises(MissingInputError, match="stations.csv is missing"):
        ingestion.land_csv_files(paths, workspace)
    paths["stations"].touch()
    with pytest.raises(MissingInputError, match="stations.csv is empty"):
        ingestion.land_csv_files(paths, workspace)
    assert not workspace.table("listings").exists()

    for station_id in (7, 8):
        paths["stations"].write_text(f"station_id,lat\n{station_id},NaN\n")
        ingestion.land_csv_files(paths, workspace)
        assert collect_tuples(
            ingestion.resolve_study_inputs(workspace)["stations"]
        ) == [(station_id, None)]


def test_landing_normalizes_local_date_formats(workspace, tmp_path):
    raw_dates = [
        "04/30/2025",
        "2025-05-01",
        "31/31/2025",
        "4/3/2025",
        "04/30/2025 noon",
    ]
    (tmp_path / "any.csv").write_text(
        "CMPLNT_FR_DT,date\n" + "".join(f"{value},{value}\n" for value in raw_dates)
    )
    paths = dict.fromkeys(schemas.RAW_TABLES, tmp_path / "any.csv")
    landed = ingestion.land_csv_files(
        paths, workspace, dict.fromkeys(["incidents", "listing_calendar"], "M/d/yyyy")
    )
    normalized_dates = [
        "04/30/2025 noon",
        "2025-04-03",
        "2025-04-30",
        "2025-05-01",
        "31/31/2025",
    ]
    assert [
        value for value, in collect_tuples(landed["incidents"], "CMPLNT_FR_DT")
    ] == normalized_dates
    assert [
        value for value, in collect_tuples(landed["listing_calendar"], "date")
    ] == normalized_dates
    assert [
        value for value, in collect_tuples(landed["listing_reviews"], "date")
    ] == sorted(raw_dates)


MALFORMED_FILES = {
    "surplus field": "id,name\n1,a\n2,b,c\n3,d\n",
    "surplus field among line breaks": 'id,name\n1,"a\nb"\n2,b,\n',
    "cut off": "id,name\n1,a\n2",
    "unclosed quote": 'id,name\n1,a\n2,"b\n3,c\n4,d\n',
    "unclosed quote before other quotes": 'id,name\n1,"a\n2,"b"\n3,c\n',
    "unclosed quote after a bare one": 'id,name\n1,5" nail\n2,"b\n3,""\n',
}


@pytest.mark.parametrize("damage", MALFORMED_FILES)
def test_malformed_file_is_reported_and_leaves_tables_unchanged(
    spark, workspace, tmp_path, damage
):
    (tmp_path / "sound.csv").write_text("id\n1\n")
    (tmp_path / "broken.csv").write_text(MALFORMED_FILES[damage])
    workspace.table("listings").replace(
        create_small_dataframe(spark, [("old",)], "id string")
    )
    paths = {
        **dict.fromkeys(schemas.RAW_TABLES, tmp_path / "sound.csv"),
        "stations": tmp_path / "broken.csv",
    }
    with pytest.raises(DamagedInputError, match="broken.csv"):
        ingestion.land_csv_files(paths, workspace)
    assert (
        collect_tuples(workspace.table("listings").read()) == [("old",)]
        and not workspace.table("incidents").exists()
    )


@pytest.mark.parametrize("note", ["one line", '"two\nlines"'])
def test_read_csv_accepts_bare_quotes_and_blank_lines(spark, tmp_path, note):
    (tmp_path / "notes.csv").write_bytes(
        f'id,note\r\n1,5" nail\r\n\r\n2,{note}\r\n\r\n'.encode()
    )
    notes_df = read_csv(spark, tmp_path / "notes.csv", NOTES_SCHEMA)
    assert (
        collect_tuples(notes_df) == [(1, '5" nail'), (2, note.strip('"'))]
        and notes_df.count() == 2
    )


def test_snapshots_land_with_fallback_and_per_file_date_format(
    spark, workspace, tmp_path, caplog
):
    contents = {
        "2025-03-31/listings.csv.gz": "id\nmarch\n",
        "2025-04-30/listings.csv.gz": "id\napril\n",
        "2025-04-01/calendar.csv.gz": "listing_id,date\n1,04/05/2025\n1,04/05/2025\n2,2025-04-06\n",
        "2025-04-01/reviews.csv.gz": "listing_id,date\n1,04/05/2025\n2, 31/03/2026 10:00:00\n3,soon\n",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(gzip.compress(content.encode()))
    landed = land_snapshots(
        tmp_path, dict.fromkeys(SNAPSHOT_FILES, date(2025, 4, 1)), workspace
    )
    assert "of 2025-04-01; taking that of 2025-04-30" in caplog.text
    assert collect_tuples(count_rows_by_day(landed)) == [
        ("listing_calendar", "2025-04-05", "2025-04-01", "exact", "MM/dd/yyyy", 2, 2),
        ("listing_calendar", "none", "2025-04-01", "exact", "MM/dd/yyyy", 1, 0),
        ("listing_reviews", "2025-05-04", "2025-04-01", "exact", "dd/MM/yyyy", 1, 1),
        ("listing_reviews", "2026-03-31", "2025-04-01", "exact", "dd/MM/yyyy", 1, 0),
        ("listing_reviews", "none", "2025-04-01", "exact", "dd/MM/yyyy", 1, 0),
        ("listings", "none", "2025-04-30", "fallback", None, 1, 0),
    ]

    (tmp_path / "2025-04-01/reviews.csv.gz").write_bytes(
        gzip.compress(b"listing_id,date\n1,04/05/2025,surplus\n")
    )
    command = ["land-snapshots", "--archive", str(tmp_path), "--output", workspace.root]
    assert main([*command, "--listings-date", "2025-03-31"]) == 1
    assert collect_tuples(workspace.table("listings").read()) == [("april",)]
    with pytest.raises(MissingInputError, match="calendar.csv.gz"):
        land_snapshots(
            tmp_path / "elsewhere", {"listing_calendar": date(2025, 4, 1)}, workspace
        )


def make_record(complaint_number, complaint_date="2025-05-01", **fields):
    return {"cmplnt_num": complaint_number, "cmplnt_fr_dt": complaint_date, **fields}


def make_pages_df(spark, *rows):
    serialized_rows = [
        (page_id, feed, json.dumps(body) if isinstance(body, list) else body)
        for page_id, feed, body in rows
    ]
    return create_small_dataframe(
        spark, serialized_rows, "page_id bigint, feed string, body string"
    )


def test_page_body_must_be_a_single_complete_json_array(spark):
    record = json.dumps(make_record("1"))
    invalid_bodies = [
        None,
        "",
        "null",
        record,
        f"[{record}",
        f"[{record},{record[:-5]}",
        f"[{record}] tail",
        f"[{record}][{record}]",
        f"[{record}]]",
        f"[{record},]",
        f'[{record}],"more":[]',
        f"[{record}]}} []",
        f"[{record}]".replace('"', "'"),
        "<html>Busy</html>",
        f'[{record},{{"nested":[1]',
        f'[{record}]],"x":[[1]',
        f'[]],"values":[[],[{record}]',
    ]
    valid_bodies = ["[]", f" \n[{record}]\r\n"]
    rows = [
        (page_id, "current", body)
        for page_id, body in enumerate(invalid_bodies + valid_bodies)
    ]
    decoded_df = feeds.decode_pages(make_pages_df(spark, *rows))
    assert collect_tuples(feeds.unreadable_pages(decoded_df), "page_id") == [
        (page_id,) for page_id in range(len(invalid_bodies))
    ]
    assert collect_tuples(feeds.extract_page_records(decoded_df), "page_id") == [
        (len(invalid_bodies) + 1,)
    ]


def test_positions_are_assigned_before_filtering_and_end_date_is_inclusive(spark):
    body = [
        make_record("a", "2025-03-31T23:59:59"),
        None,
        7,
        [make_record("nested")],
        make_record(
            "b",
            "2026-03-31T23:59:59.000",
            ofns_desc=" N/A",
            desk={"cmplnt_num": "inner"},
        ),
        make_record("c", "2026-03-31T23:59:59.5"),
        make_record("", latitude=None),
        json.dumps(make_record("only text")),
    ]
    records_df = feeds.extract_page_records(
        feeds.decode_pages(make_pages_df(spark, (1, "current", body)))
    )
    assert collect_tuples(records_df, "position", "cmplnt_num", "ofns_desc") == [
        (4, "b", " N/A"),
        (6, "", None),
    ]


def test_deduplication_keeps_latest_record_and_all_records_without_a_key(
    spark, workspace
):
    pages_df = make_pages_df(
        spark,
        (
            9,
            "historic",
            [
                make_record("1", boro_nm="old"),
                make_record("2", boro_nm="first"),
                make_record("2", boro_nm="N/A"),
            ],
        ),
        (
            1,
            "current",
            [
                make_record("1"),
                make_record("2", "2020-01-01"),
                make_record(""),
                make_record(None),
                make_record(None),
            ],
        ),
        (2, "current", "{"),
    )
    complaints_df = ingestion.ingest_feeds(pages_df, workspace)
    assert collect_tuples(complaints_df, "cmplnt_num", "boro_nm") == [
        (None, None)
    ] * 3 + [("1", None), ("2", "N/A")]
    assert collect_tuples(
        workspace.table(ingestion.UNREADABLE_PAGES).read(), "page_id"
    ) == [(2,)]


def test_empty_feeds_fail_without_writing_complaints_export(spark, workspace):
    with pytest.raises(MissingInputError, match="no record"):
        ingestion.ingest_feeds(make_pages_df(spark, (1, "current", [])), workspace)
    assert not workspace.export(ingestion.COMPLAINTS_EXPORT).exists()


@pytest.fixture(scope="module")
def catalog(spark):
    html = " ".join(
        [
            "https://data.stays.example/a/b/c-1/2025-03-31/data/listings.csv.gz",
            "https://data.stays.example/a/b/c-1/2025-03-31/data/listings.csv.gz",
            "https://data.stays.example/a/b/c-1/2025-04-30/data/listings.csv.gz?x",
            "https://data.stays.example/a/b/c-1/2025-04-34/data/listings.csv.gz",
            "https://data-stays.example/a/b/c-1/2025-04-01/data/listings.csv.gz",
            "https://data.stays.example/A/b/c-1/2025-04-01/data/listings.csv.gz",
            "https://data.stays.example/a/b/c-1/2025-04-01/data/listings.csv",
        ]
    )
    return snapshots.snapshot_catalog(
        create_small_dataframe(spark, [(html,), (None,)], "html string")
    )


def test_catalog_matches_links_exactly_and_deduplicates(catalog):
    snapshot_dates = ("2025-03-31", "2025-04-30", "2025-04-34")
    assert collect_tuples(catalog) == [
        ("a/b/c-1", "listings.csv.gz", snapshot_date)
        for snapshot_date in snapshot_dates
    ]


@pytest.mark.parametrize(
    ("by_days", "nearest"), [(False, "2025-04-30"), (True, "2025-03-31")]
)
def test_requests_fall_back_to_the_nearest_snapshot(spark, catalog, by_days, nearest):
    target_dates = [
        date(2025, 4, 1),
        date(2025, 4, 15),
        date(2025, 3, 31),
        date(2020, 1, 1),
        None,
    ]
    rows = [
        (request_id, "a/b/c-1", "listings.csv.gz", target_date)
        for request_id, target_date in enumerate(target_dates)
    ]
    rows.append((5, None, "listings.csv.gz", target_dates[0]))
    requests_df = create_small_dataframe(
        spark,
        rows,
        "request_id bigint, market string, file_name string, target_date date",
    )
    resolved_df = snapshots.resolve_snapshots(requests_df, catalog, by_days=by_days)
    assert [
        row[1:]
        for row in collect_tuples(resolved_df, "request_id", "snapshot_date", "status")
    ] == [
        (nearest, "fallback"),
        (nearest, "fallback"),
        ("2025-03-31", "exact"),
        ("2025-03-31", "fallback"),
        (None, "unavailable"),
        (None, "unavailable"),
    ]
