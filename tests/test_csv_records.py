"""Tests for splitting CSV files on record boundaries and keeping short records. All files are synthetic."""

import csv
import gzip
import random

import pytest

from fairnight.errors import DamagedInputError
from fairnight.plans.ingestion import land_tables
from fairnight.sources import csv_records
from fairnight.sources.csv_files import read_csv
from tests.support import assert_same_rows, collect_tuples
from tests.test_sources import EDGE_CASE_TEXTS, MALFORMED_FILES, NOTES_SCHEMA


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_large_multiline_csv_is_read_in_multiple_partitions(
    spark, tmp_path, monkeypatch, line_end, encoding
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(csv_records, "CHUNK_LINES", 7)
    rng = random.Random(line_end)
    texts = [
        "".join(rng.choices(['"', ",", "\n", "\r\n", "a"], k=rng.randint(1, 9)))
        for _ in range(3000)
    ]
    # Include a value that is larger than an input split and itself looks like a CSV file.
    texts += [*EDGE_CASE_TEXTS, 'id,note\n1,"x"\n\n' * 2000]
    rows = [
        (rng.choice(texts[:3000]), row_id, text)
        for row_id, text in enumerate(rng.sample(texts, len(texts)))
    ]
    with open(tmp_path / "notes.csv", "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("first", "id", "note"), *rows]
        )
        file.write(f'5" nail,-1,"a\nb"{line_end}{line_end}')

    notes_df = read_csv(spark, tmp_path / "notes.csv", NOTES_SCHEMA)
    assert (
        notes_df.columns == ["first", "id", "note"]
        and notes_df.rdd.getNumPartitions() > 4
    )
    assert_same_rows(notes_df.collect(), [*rows, ('5" nail', -1, "a\nb")])


def test_short_records_are_kept_with_missing_field_count(workspace, tmp_path):
    header = "station_id,stop_name,line\n"
    folder = tmp_path / "stations"
    folder.mkdir()
    (folder / "a.csv").write_text(
        f'{header}1,"a,\n\nb"\n\n2\n2\n3,,\n4,\n""\n5,N/A,"x"'
    )
    (folder / "b.csv.gz").write_bytes(gzip.compress(f"{header}6, b \n".encode()))
    expected = [
        (1, "a,\n\nb", None, 1),
        *[(2, None, None, 2)] * 2,
        (3, None, None, 0),
        (4, None, None, 1),
    ]
    expected += [(None, None, None, 2), (5, None, "x", 0), (6, " b ", None, 1)]
    land_tables({"stations": folder}, workspace, keep_short=["stations"])
    assert_same_rows(collect_tuples(workspace.table("stations").read()), expected)


@pytest.mark.parametrize(
    "damage", [name for name in MALFORMED_FILES if name != "cut off"] + ["other header"]
)
def test_keep_short_still_rejects_other_malformed_input(workspace, tmp_path, damage):
    (folder := tmp_path / "stations").mkdir()
    (folder / "sound.csv").write_text("id,name\n" + "1,a\n" * 50)
    (folder / "broken.csv").write_text(MALFORMED_FILES.get(damage, "name,id\na,1\n"))
    with pytest.raises(
        DamagedInputError,
        match="broken.csv" if damage in MALFORMED_FILES else "the header",
    ):
        land_tables({"stations": folder}, workspace, keep_short=["stations"])
    assert not workspace.table("stations").exists()


@pytest.mark.parametrize("keep_short", [[], ["stations"]], ids=["strict", "lenient"])
def test_truncated_gzip_error_includes_file_name(workspace, tmp_path, keep_short):
    content = gzip.compress(
        "".join(f"{row_id},x\n" for row_id in range(90_000)).encode()
    )
    (tmp_path / "partial.csv.gz").write_bytes(content[: len(content) // 2])
    with pytest.raises(DamagedInputError, match="partial.csv.gz"):
        land_tables(
            {"stations": tmp_path / "partial.csv.gz"}, workspace, keep_short=keep_short
        )
