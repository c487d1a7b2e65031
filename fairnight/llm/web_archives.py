"""Write and read ZIP-packaged web archives in the WACZ layout: stored WARC members with a CDXJ index.

Tasks open the files through PyArrow, so the folder must be on storage that both Spark and PyArrow can reach, such as
a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import itertools
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    raise_error,
    sha2,
    struct,
    when,
)

from fairnight.batches import Columns, map_partitions
from fairnight.execution import checkpoint, row_count, repartition_for_compute
from fairnight.llm.corpus import text_or_empty
from fairnight.llm.tasks import slice_batches
from fairnight.llm.warc_records import format_record, parse_record
from fairnight.llm.zip_directory import (
    DEFLATED,
    STORED,
    DamagedArchiveError,
    iter_members,
    read_range,
)
from fairnight.operators.joins import lookup_join, salted_join
from fairnight.sources import files

# Payloads below this size are not deduplicated, since a revisit record would be no smaller.
MIN_REVISIT_BYTES = 100
# Maximum records per archive. Index entries are buffered in memory until the archive is closed.
ARCHIVE_RECORDS = 200_000
# Archives and uncompressed indexes are distributed across tasks in splits of this size, each read in smaller chunks.
SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 20

_MANIFEST = "_manifest"
_WARC_NAME = "archive/data.warc.gz"
_INDEX_NAME = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MEMBERS_SCHEMA = "archive string, name string, method int, start bigint, size bigint, original_size bigint"
_RECORDS_SCHEMA = (
    "archive string, record_id string, record_type string, refers_to string, url string, date string, "
    "page_id bigint, status int, declared_digest string, payload binary"
)


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to archives in a new folder and return their paths.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least ``MIN_REVISIT_BYTES`` are
    deduplicated: the page with the smallest id is written as a response record and the others as revisit records.
    Rows that tie for that id and pages without an id are always responses. Spaces and control characters in a URL
    are percent-encoded, and a missing URL becomes ``about:blank``.

    Each task attempt writes its own files. The manifest lists only those of attempts that Spark commits, so losing
    an executor causes neither missing nor duplicate records.
    """
    spark = pages.sparkSession
    folder = files.get_qualified_uri(pages.sparkSession, str(folder))
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = pages.select(
        col("page_id").cast("bigint"), text_or_empty("url").alias("url"), payload
    )
    pages = pages.withColumn("digest", sha2("payload", 256))
    record_id = md5(
        concat_ws(" ", col("page_id").cast("string"), "digest", "url")
    ).alias("name")

    eligible = pages.filter(
        f"length(payload) >= {MIN_REVISIT_BYTES} AND page_id IS NOT NULL"
    )
    by_digest = eligible.groupBy("digest").agg(
        F.min(struct("page_id", record_id)).alias("first"), count("*").alias("pages")
    )
    records = lookup_join(pages, by_digest.filter("pages > 1"), ["digest"], "left")
    records = records.select(
        *pages.columns,
        record_id,
        expr("if(page_id > first.page_id, first.name, NULL) AS original"),
    )
    write_partition = partial(
        _write,
        folder=folder,
        captured_at=(captured_at or datetime.now(UTC)).astimezone(UTC),
    )
    map_partitions(records, write_partition, "archive string").write.parquet(
        f"{folder}/{_MANIFEST}"
    )
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``archive`` paths in a folder's manifest, falling back to all its ``.wacz`` and ``.zip`` files."""
    if files.exists(spark, f"{folder}/{_MANIFEST}"):
        return spark.read.parquet(f"{folder}/{_MANIFEST}")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{wacz,zip}", recursiveFileLookup="true"
    )
    return reader.load(str(folder)).select(col("path").alias("archive"))


def archive_members(archives: DataFrame) -> DataFrame:
    """List the members of each distinct ``archive`` with ``name``, compression ``method``, ``start`` and sizes."""
    return map_partitions(
        repartition_for_compute(
            archives.select("archive").dropna(), "archive"
        ).distinct(),
        _list_members,
        _MEMBERS_SCHEMA,
    )


def archive_index(archives: DataFrame) -> DataFrame:
    """Return the archives' index entries, with each record's ``start`` and ``size`` in the ``archive`` file.

    Filter the result by ``url``, ``timestamp``, ``mime`` or ``status`` to limit what ``read_records`` reads.
    Fails if an archive has WARC members but no index, or if an entry points outside a stored member.
    """
    members = checkpoint(archive_members(archives))
    is_index = col("name").rlike(r"\.cdxj?(\.gz)?$")
    is_warc = col("name").rlike(r"\.warc(\.gz)?$")
    index_status = members.groupBy("archive").agg(
        (bool_or(is_warc) & ~bool_or(is_index)).alias("unindexed")
    )
    if unindexed := index_status.filter("unindexed").agg(F.min("archive")).first()[0]:
        raise DamagedArchiveError(f"{unindexed} has no index")

    is_uncompressed = f"method = {STORED} AND NOT endswith(name, '.gz')"
    split_expr = f"explode(sequence(0L, if({is_uncompressed}, greatest(size - 1, 0), 0), {SPLIT_BYTES}L)) AS split"
    splits = repartition_for_compute(
        members.filter(is_index).selectExpr(
            "*", f"{is_uncompressed} AS plain", split_expr
        ),
        "archive",
        "name",
        "split",
    )
    lines = map_partitions(
        splits,
        partial(_read_indexes, split_bytes=SPLIT_BYTES),
        "archive string, line string",
    )
    entry_schema = "url string, mime string, status string, filename string, offset string, length string"
    entries = lines.filter("line RLIKE '^[^!\\\\s]'").selectExpr(
        "archive",
        "split_part(line, ' ', 2) AS timestamp",
        f"inline(array(from_json(substring(line, instr(line, ' {{')), '{entry_schema}')))",
    )
    stored_warcs = members.filter(is_warc & (col("method") == STORED)).selectExpr(
        "archive",
        "regexp_replace(name, '^archive/', '') AS filename",
        "start AS base",
        "size AS room",
    )
    joined = lookup_join(
        entries,
        stored_warcs,
        ["archive", "filename"],
        "left",
        lookup_rows=row_count(members),
    )
    offset = col("offset").try_cast("bigint")
    size = col("length").try_cast("bigint")
    error_message = concat(
        lit("An index entry points outside the stored WARC members of "), "archive"
    )
    in_bounds = (offset >= 0) & (size > 0) & (size <= col("room") - offset)
    start = when(in_bounds, col("base") + offset).otherwise(raise_error(error_message))
    status = col("status").try_cast("int").alias("status")
    return joined.select(
        "archive",
        "url",
        "timestamp",
        "mime",
        status,
        start.alias("start"),
        size.alias("size"),
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``archive_index`` rows using range reads, without extracting the archives.

    Returns ``archive``, ``record_id``, ``record_type``, ``refers_to`` (a record id), ``url``, ``date``, ``page_id``,
    ``status``, ``declared_digest`` and ``payload``, which is empty for revisit records. Index entries are
    deduplicated, large archives are split across tasks, and reads of nearby records are coalesced. Corrupt data
    raises an error that names the archive.
    """
    locations = index.select(
        "archive", "start", "size", expr(f"start DIV {SPLIT_BYTES} AS split")
    )
    # Set the partition count explicitly: AQE would size partitions by these narrow rows, not the bytes they reference.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_locations = (
        locations.repartition(num_partitions, "archive", "split")
        .distinct()
        .sortWithinPartitions("archive", "start")
    )
    return map_partitions(sorted_locations, _read_records, _RECORDS_SCHEMA)


def resolve_revisits(
    records: DataFrame, original_fields: Sequence[Column]
) -> DataFrame:
    """Replace the payload with ``original``, a struct of the named expressions in ``original_fields``.

    A revisit record gets the values of the record it refers to, or null if that record is missing. Other records
    get their own. Select only what is needed from a payload, such as its digest, since it is copied to every revisit.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    records = checkpoint(
        records.withColumn(
            "original", when(~is_revisit, struct(*original_fields))
        ).drop("payload")
    )
    non_revisits = records.filter(~is_revisit)
    originals = (
        non_revisits.selectExpr("record_id AS refers_to", "original")
        .dropna()
        .dropDuplicates(["refers_to"])
    )
    return non_revisits.unionByName(
        salted_join(
            records.filter(is_revisit).drop("original"),
            originals,
            ["refers_to"],
            "left",
        )
    )


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
    )


@contextmanager
def _open_archive(uri: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_file_system(uri)
    with fs.open_input_file(path) as file:
        try:
            yield file
        except (DamagedArchiveError, zlib.error) as error:
            raise DamagedArchiveError(f"{uri}: {error}") from error


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in slice_batches(batches) for row in batch.to_pylist())


def _rows_to_columns(rows: Sequence[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, captured_at: datetime
) -> Iterator[Columns]:
    pages = _rows(batches)
    for first_page in pages:
        uri = f"{folder}/{uuid.uuid4().hex}.wacz"
        fs, path = _resolve_file_system(uri)
        with fs.open_output_stream(path) as stream, zipfile.ZipFile(
            stream, "w"
        ) as archive:
            _write_archive_contents(
                archive,
                itertools.chain(
                    [first_page], itertools.islice(pages, ARCHIVE_RECORDS - 1)
                ),
                captured_at,
            )
        yield {"archive": [uri]}


def _write_archive_contents(
    archive: zipfile.ZipFile, pages: Iterable[dict], captured_at: datetime
) -> None:
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    with archive.open(_WARC_NAME, "w", force_zip64=True) as member:
        for page in pages:
            url = (
                re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), page["url"])
                or "about:blank"
            )
            record = _format_page_record(page, url, date)
            member.write(record)
            checksum.update(record)
            mime = "warc/revisit" if page["original"] else "text/html"
            location = {
                "filename": _WARC_NAME.removeprefix("archive/"),
                "offset": offset,
                "length": len(record),
            }
            entry = {
                "url": url,
                "mime": mime,
                "status": 200,
                "digest": f"sha256:{page['digest']}",
                **location,
            }
            index_lines.append(
                f"{_sort_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
            )
            offset += len(record)

    index = b"".join(sorted(index_lines))
    archive.writestr(_INDEX_NAME, index)
    contents = (_WARC_NAME, offset, checksum), (
        _INDEX_NAME,
        len(index),
        hashlib.sha256(index),
    )
    resources = [
        {
            "name": path.rpartition("/")[2],
            "path": path,
            "bytes": size,
            "hash": f"sha256:{digest.hexdigest()}",
        }
        for path, size, digest in contents
    ]
    package = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    archive.writestr("datapackage.json", json.dumps(package))


def _sort_key(url: str) -> str:
    """Build a SURT-style index key (reversed host). Percent-encoding stops a line from being parsed as a comment."""
    host, path_and_query = re.match(
        r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)([^#]*)", url.lower()
    ).groups()
    return f"{','.join(reversed(quote(host, safe=':').split('.')))}){path_and_query or '/'}"


def _format_page_record(page: dict, url: str, date: str) -> bytes:
    original_id = page["original"]
    headers = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{uuid.UUID(page['name'], version=3).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": original_id and f"<{uuid.UUID(original_id, version=3).urn}>",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Page-Number": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return format_record(
        headers,
        http_header % len(page["payload"]) + (b"" if original_id else page["payload"]),
    )


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for row in _rows(batches):
        with _open_archive(row["archive"]) as file:
            for members in itertools.batched(iter_members(file), 10_000):
                yield _rows_to_columns(
                    [{**row, **member._asdict()} for member in members]
                )


def _read_indexes(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[Columns]:
    for split in _rows(batches):
        with _open_archive(split["archive"]) as file:
            for lines in itertools.batched(
                _index_lines(file, split, split_bytes), 10_000
            ):
                decoded_lines = [line.decode("utf-8", "replace") for line in lines]
                yield {
                    "archive": [split["archive"]] * len(lines),
                    "line": decoded_lines,
                }


def _index_lines(file: pa.NativeFile, split: dict, split_bytes: int) -> Iterator[bytes]:
    """Yield the index lines that start in this split, or all lines if the index is compressed."""
    offset = max(split["split"] - 1, 0)
    end = split["start"] + split["size"]
    chunk_starts = range(split["start"] + offset, end, READ_BYTES)
    chunks = (
        read_range(file, start, min(READ_BYTES, end - start)) for start in chunk_starts
    )
    if split["method"] == DEFLATED:
        chunks = _inflate(chunks, wbits=-15)
    elif split["method"] != STORED:
        raise DamagedArchiveError(
            f"The index {split['name']} is compressed by the unknown method {split['method']}"
        )
    if split["name"].endswith(".gz"):
        chunks = _inflate(chunks, wbits=31)

    partial_line = b""
    for chunk in itertools.chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in lines:
            if split["plain"] and offset >= split["split"] + split_bytes:
                return
            if offset >= split["split"]:
                yield line
            offset += len(line) + 1


def _inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk, READ_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None:
        yield decompressor.flush()
        if not decompressor.eof:
            raise DamagedArchiveError("A compressed index is cut off")


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for archive, locations in itertools.groupby(_rows(batches), itemgetter("archive")):
        with _open_archive(archive) as file:
            for _, chunk_locations in itertools.groupby(
                locations, lambda location: location["start"] // READ_BYTES
            ):
                ranges = [
                    (location["start"], location["start"] + location["size"])
                    for location in chunk_locations
                ]
                base = ranges[0][0]
                data = read_range(file, base, max(end for _, end in ranges) - base)
                yield _rows_to_columns(
                    [
                        _record_to_row(archive, data[start - base : end - base])
                        for start, end in ranges
                    ]
                )


def _record_to_row(archive: str, data: bytes) -> dict:
    headers, status, payload = parse_record(data)
    page_id_match = re.fullmatch(r"-?[0-9]{1,19}", headers.get("warc-page-number", ""))
    return {
        "archive": archive,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": int(page_id_match[0]) if page_id_match else None,
        "status": status,
        "declared_digest": headers.get("warc-payload-digest"),
        "payload": payload,
    }
