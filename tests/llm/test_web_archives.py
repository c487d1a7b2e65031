"""Test web archive round trips and compatibility with ``zipfile``. Pages and corrupt files are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from fairnight.llm import web_archives, zip_directory
from fairnight.llm.warc_records import format_record, parse_record
from fairnight.llm.web_archives import (
    archive_index,
    list_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from fairnight.llm.zip_directory import DamagedArchiveError
from tests.llm.support import prose, table
from tests.support import assert_same_rows, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_round_trip_preserves_pages_and_resolves_revisits(
    spark, tmp_path, any_size, monkeypatch
):
    monkeypatch.setattr(web_archives, "SPLIT_BYTES", 700)
    edge_case_text = "é" * 30 + "\r\n\r\nWARC/1.1\r\n\0PK\x05\x06" + "x" * 21
    long_text = prose("long", 3000)
    expected = [
        (5, "https://a.example/5", edge_case_text, 2),
        (2, "https://a.example/two words\r\n", edge_case_text, None),
        (2, "https://a.example/two words\r\n", edge_case_text, None),
        (9, "https://ü.example/{9}", edge_case_text, 2),
        (9, "https://ü.example/{9}", edge_case_text, 2),
        (None, "!odd", edge_case_text, None),
        (3, None, "y" * 99, None),
        (4, "", "y" * 99, None),
        (6, "https://a.example/6", None, None),
        (7, "https://a.example/7", "", None),
        (8, "https://a.example/8", long_text * 100, None),
    ]
    archives = write_archives(
        table(spark, [row[:3] for row in expected], PAGES_SCHEMA),
        tmp_path / "new folder",
    )
    (tmp_path / "new folder" / "failed-attempt.wacz").write_bytes(b"PK")
    records_df = resolve_revisits(
        read_records(archive_index(archives)), [col("page_id"), col("payload")]
    )
    result_df = records_df.selectExpr(
        "page_id",
        "string(original.payload)",
        "if(refers_to IS NULL, NULL, original.page_id)",
    )
    assert_same_rows(
        result_df.collect(),
        [(page_id, html or "", original) for page_id, _, html, original in expected],
    )
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[2], urls[3], urls[9]) == (
        "https://a.example/two%20words%0D%0A",
        "about:blank",
        expected[3][1],
    )


def test_archives_are_readable_by_standard_tools(spark, tmp_path):
    write_archives(
        table(spark, [(1, "http://www.a.example/x", "<p>Hi")], PAGES_SCHEMA),
        tmp_path / "out",
    )
    with zipfile.ZipFile(next((tmp_path / "out").glob("*.wacz"))) as archive:
        assert archive.testzip() is None
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
            )
        assert gzip.decompress(archive.read("archive/data.warc.gz")).endswith(
            b"\r\n\r\n<p>Hi\r\n\r\n"
        )
        assert archive.read("indexes/index.cdxj").startswith(b"example,a)/x 20")
    with pytest.raises(FileExistsError):
        write_archives(table(spark, [], PAGES_SCHEMA), tmp_path / "out")


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_directory_matches_zipfile(zip64, monkeypatch):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    contents = {"a": b"PK\x01\x02" * 9, "földer/b": b"", "c": b"0123456789"}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in contents.items():
            archive.writestr(name, content)
        archive.comment = b"PK\x05\x06" + b"\0" * 30
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    members = zip_directory.iter_members(pa.BufferReader(buffer.getvalue()))
    assert {
        member.name: buffer.getvalue()[member.start :][: member.size]
        for member in members
    } == contents
    for truncated in (b"", buffer.getvalue()[:-60], buffer.getvalue()[7:]):
        with pytest.raises(DamagedArchiveError):
            list(zip_directory.iter_members(pa.BufferReader(truncated)))


def write_external_archive(
    path, index_name="indexes/index.cdxj", method=zipfile.ZIP_STORED, shift=0
):
    http_header = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n"
    warc_headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    records = {
        "one.warc.gz": format_record(
            warc_headers, http_header + b"2\r\nab\r\nA;x\r\n0123456789\r\n0\r\n\r\n"
        ),
        "two.warc": gzip.decompress(format_record({"WARC-Type": "resource"}, b"plain")),
    }
    entries = (
        {
            "url": name,
            "filename": name,
            "offset": str(3 + shift),
            "length": str(len(record)),
        }
        for name, record in records.items()
    )
    lines = [
        b"!meta 0 {}\n",
        *(f"key 20200101000000 {json.dumps(entry)}\n".encode() for entry in entries),
    ]
    with zipfile.ZipFile(path, "w") as archive:
        for name, record in records.items():
            archive.writestr(f"archive/{name}", b"..." + record)
        blocks = map(gzip.compress, lines) if index_name.endswith("gz") else lines
        archive.writestr(index_name, b"".join(blocks), method)


def test_external_archives_support_full_and_filtered_reads(spark, tmp_path):
    write_external_archive(tmp_path / "plain.wacz")
    write_external_archive(tmp_path / "deflated.zip", method=zipfile.ZIP_DEFLATED)
    write_external_archive(
        tmp_path / "zipped twice.wacz", "indexes/index.cdx.gz", zipfile.ZIP_DEFLATED
    )
    index_df = archive_index(list_archives(spark, tmp_path))
    records_df = read_records(index_df).selectExpr(
        "record_type", "status", "string(payload)"
    )
    assert (
        collect_tuples(records_df)
        == [("resource", None, "plain")] * 3 + [("response", 404, "ab0123456789")] * 3
    )
    assert read_records(index_df.filter("url = 'two.warc'")).count() == 3


@pytest.mark.parametrize(
    "damage", [{"index_name": "notes.txt"}, {"shift": 1}, {"shift": -1}]
)
def test_corrupt_archive_error_includes_filename(spark, tmp_path, damage):
    write_external_archive(tmp_path / "broken.wacz", **damage)
    with pytest.raises((DamagedArchiveError, PySparkException), match="broken.wacz"):
        read_records(archive_index(list_archives(spark, tmp_path))).collect()


def test_rejects_truncated_record():
    record = format_record({"WARC-Type": "resource"}, b"0123456789")
    for truncated in (record[:-3], gzip.decompress(record)[:-6]):
        with pytest.raises(DamagedArchiveError):
            parse_record(truncated)
