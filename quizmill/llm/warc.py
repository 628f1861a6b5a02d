"""Convert legacy ARC files to WARC 1.1 and read WARC files.

Each ARC file becomes one WARC file with a gzip member per record. The archives are read twice: once
to compute the digests used to deduplicate payloads, and once to convert. Digests are shuffled but
payloads are not, and a task holds one record in memory at a time.
"""

import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quizmill.llm.arc import (
    ArcReader,
    ArcRecord,
    open_archive,
    parse_fields,
    split_http,
)
from quizmill.llm.binary_files import create_file, repartition_files, write_manifest
from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize, new_scratch_path
from quizmill.sources.files import Folder

MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_LEVEL = 1
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 << 20

_RESPONSE_SCHEMA = """path string, offset bigint, record_id string, url string, date string,
    http_headers map<string, string>, payload_bytes bigint, payload_digest string"""
_MANIFEST_SCHEMA = "path string, arc_path string, records bigint, revisits bigint, skipped_bytes bigint"
_RECORD_SCHEMA = """path string, record_id string, record_type string, url string, date string,
    refers_to string, payload_digest string, http_headers map<string, string>, payload binary"""


def _map_files(
    files: DataFrame, map_func: Callable[..., Iterable[dict]], ddl: str
) -> DataFrame:
    """Call ``map_func`` with each file's columns as kwargs and emit its rows in small batches."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_struct_array():
                rows, estimated_bytes = [], 0
                for row in map_func(**file.as_py()):
                    rows.append(row)
                    estimated_bytes += 1000 + len(row.get("payload", b""))
                    if estimated_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, estimated_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return repartition_files(files).mapInArrow(map_partition, ddl)


def _select_distinct_paths(files: DataFrame) -> DataFrame:
    return files.select("path").dropna().distinct()


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _record_id(arc_path: str, offset: int) -> str:
    """Build a deterministic record id, so that a task can refer to records written by another."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{arc_path}#{offset}').urn}>"


def _target_uri(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _list_responses(path: str) -> Iterator[dict]:
    with open_archive(path) as stream:
        for record in ArcReader(stream, path):
            headers, payload = split_http(record.content)
            if headers and not record.is_truncated:
                yield {
                    "path": path,
                    "offset": record.offset,
                    "record_id": _record_id(path, record.offset),
                    "url": _target_uri(record.url),
                    "date": record.date,
                    "http_headers": parse_fields(headers),
                    "payload_bytes": len(payload),
                    "payload_digest": _digest(payload),
                }


def _find_revisits_per_file(
    files: DataFrame, precedence: Column, min_bytes: int
) -> DataFrame:
    """Return, per file, the offsets of responses with duplicate payloads and their originals."""
    capture = struct(
        precedence.alias("precedence"), "path", "offset", "record_id", "url", "date"
    )
    responses = materialize(
        _map_files(files, _list_responses, _RESPONSE_SCHEMA)
        .where(col("payload_bytes") >= min_bytes)
        .select("payload_digest", capture.alias("capture"))
    )
    originals = (
        responses.groupBy("payload_digest")
        .agg(F.min("capture").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    revisit = struct(
        "capture.offset", "original.record_id", "original.url", "original.date"
    )
    return (
        lookup_join(responses, originals, ["payload_digest"], "inner")
        .where("capture.record_id != original.record_id")
        .groupBy("capture.path")
        .agg(collect_list(revisit).alias("revisits"))
    )


def _arc_to_warc_record(
    record: ArcRecord, original: Mapping | None
) -> tuple[dict[str, str], bytes]:
    """Return the type-specific WARC header fields and the content block for an ARC record."""
    headers, payload = split_http(record.content)
    if record.url.startswith("filedesc:") and not headers:
        return {"WARC-Type": "warcinfo", "Content-Type": "text/plain"}, record.content
    mime_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    fields = {
        "WARC-Type": (
            "response" if headers or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Target-URI": _target_uri(record.url),
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http;msgtype=response" if headers else mime_type,
    }
    if record.ip not in ("-", "0.0.0.0"):
        fields["WARC-IP-Address"] = record.ip
    if record.is_truncated:
        fields["WARC-Truncated"] = "unspecified"
    if original is None:
        return fields, record.content
    return (
        fields
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        },
        headers,
    )


def _serialise_record(fields: Mapping[str, str], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_FORMAT)


def convert_arc_files(
    arc_files: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each ARC file in the ``path`` column to a WARC file in a new directory.

    The ARC file header becomes ``warcinfo``, an HTTP or DNS capture ``response`` and anything else
    ``resource``. HTTP responses with the same payload of ``min_revisit_bytes`` or more are
    deduplicated: one is kept and the others become a ``revisit`` of it with only the HTTP headers.

    A truncated record is kept and marked as such; see :class:`ArcReader` for other kinds of
    corruption. Null paths, duplicate paths and other columns are ignored.

    Args:
        arc_files: The input files, plain or gzipped, in ARC version 1 or 2.
        output_dir: A directory accessible to every executor.
        precedence: Sort key for duplicates. The response with the lowest value is kept; by default
            the earliest. It may use ``url``, ``date`` and the ``http_headers`` map. Path and offset
            break ties.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are cheaper to
            store again than to reference.

    Returns:
        The manifest: ``(path, arc_path, records, revisits, skipped_bytes)`` for each new file.
    """
    output_dir = Folder(arc_files.sparkSession, output_dir).address

    def convert_file(path: str, revisits: list[dict] | None) -> Iterator[dict]:
        originals = {revisit["offset"]: revisit for revisit in revisits or []}
        stem = re.sub(r"(\.arc)?(\.gz)?$", "", posixpath.basename(path))
        warc_path = f"{output_dir}/{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
        record_count = 0
        with open_archive(path) as source, create_file(warc_path) as sink:
            reader = ArcReader(source, path)
            for record_count, record in enumerate(reader, 1):
                fields, block = _arc_to_warc_record(
                    record, originals.get(record.offset)
                )
                fields["WARC-Record-ID"] = _record_id(path, record.offset)
                fields["WARC-Date"] = record.date
                sink.write(_serialise_record(fields, block))
        yield {
            "path": warc_path,
            "arc_path": path,
            "records": record_count,
            "revisits": len(originals),
            "skipped_bytes": reader.skipped_bytes,
        }

    files = materialize(_select_distinct_paths(arc_files))
    precedence = col("date") if precedence is None else precedence
    inputs = files.join(
        _find_revisits_per_file(files, precedence, min_revisit_bytes), "path", "left"
    )
    return write_manifest(
        _map_files(inputs, convert_file, _MANIFEST_SCHEMA), output_dir
    )


def _read_records(path: str) -> Iterator[dict]:
    with open_archive(path) as stream:
        for first_line in stream:
            if first_line.isspace():
                continue
            if not first_line.startswith(b"WARC/"):
                raise ValueError(
                    f"{path} has {first_line[:40]!r} where a record should start"
                )
            header_lines = [first_line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            fields = parse_fields(b"".join(header_lines))
            length, expected_digest = int(fields["content-length"]), fields.get(
                "warc-block-digest", ""
            )
            block = stream.read(length)
            has_sha256 = re.fullmatch("sha256:[0-9a-f]{64}", expected_digest)
            if len(block) < length or (
                has_sha256 and expected_digest != _digest(block)
            ):
                raise ValueError(
                    f"{path}: the record {fields.get('warc-record-id')} is damaged"
                )
            headers, payload = split_http(block)
            yield {
                "path": path,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "refers_to": fields.get("warc-refers-to"),
                "payload_digest": fields.get("warc-payload-digest"),
                "http_headers": parse_fields(headers),
                "payload": payload,
            }


def read_warc_files(warc_files: DataFrame) -> DataFrame:
    """Read the plain or gzipped WARC files in the ``path`` column into one row per record.

    A revisit has an empty ``payload``; ``refers_to`` is the ``record_id`` of the original record.
    A record that is shorter than declared or fails its SHA-256 check raises ``ValueError``.
    """
    return _map_files(_select_distinct_paths(warc_files), _read_records, _RECORD_SCHEMA)


def run_convert_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert every ``.arc`` and ``.arc.gz`` file under a directory and return the manifest."""
    arc_files = spark.read.load(
        data_dir,
        "binaryFile",
        pathGlobFilter="*.{arc,arc.gz}",
        recursiveFileLookup=True,
    )
    return convert_arc_files(arc_files, output_dir or new_scratch_path(spark))
