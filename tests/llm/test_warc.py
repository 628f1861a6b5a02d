"""Tests for ARC parsing and WARC conversion. All archives, even the corrupt ones, are synthetic."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from quizmill import cli, llm
from quizmill.llm.arc import ArcReader
from quizmill.llm.binary_files import read_manifest
from quizmill.llm.warc import convert_arc_files, read_warc_files
from tests.llm.support import table, with_clashing_columns
from tests.support.tables import rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
# This payload mimics ARC and WARC records, so parsers must delimit it by its declared length.
EDGE_CASE_PAYLOAD = (
    b"\nhttp://x/ 1.1.1.1 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\xff\x00"
    * 3
)


def arc(version, *captures):
    """Build the bytes of an ARC file from ``(url, date, content)`` tuples."""
    version_block = (
        b"%d 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
        % version
    )
    v2_fields = " 200 5d41402a - 77 test.arc" if version == 2 else ""
    return b"".join(
        f"{url} 192.0.2.7 {date} text/html{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
        for url, date, content in [
            ("filedesc://test.arc", 19960923142103, version_block),
            *captures,
        ]
    )


def convert(spark, data_dir, files):
    for name, data in files.items():
        (data_dir / name).write_bytes(data)
    paths = [(str(data_dir / name),) for name in files]
    paths_df = with_clashing_columns(
        table(spark, "path string", [*paths, *paths, (None,)])
    )
    return convert_arc_files(paths_df, f"file://{data_dir}/new folder")


@pytest.mark.parametrize("version", [1, 2])
def test_parses_v1_and_v2_arc_headers(version):
    data = arc(
        version,
        ("http://a/b c 1", 199611041421, EDGE_CASE_PAYLOAD),
        ("dns:a", 20000229235959, b""),
    )
    _, first, second = ArcReader(io.BytesIO(data), "test")
    assert first[1:] == (
        "http://a/b c 1",
        "192.0.2.7",
        "1996-11-04T14:21:00Z",
        "text/html",
        EDGE_CASE_PAYLOAD,
        False,
    )
    assert data[second.offset :].startswith(b"dns:a ") and second.content == b""


def test_reader_skips_corrupt_record_and_flags_truncated_record():
    data = arc(
        1,
        ("http://a/", 19961399000000, b"bad date"),
        ("http://b/", 19970101000000, b"whole"),
    )
    reader = ArcReader(
        io.BytesIO(data + b"http://c/ - 19970101000000 a/b 999999999999\ncut"), "test"
    )
    assert [record[-2:] for record in reader][1:] == [(b"whole", False), (b"cut", True)]
    assert reader.skipped_bytes == len(
        b"http://a/ 192.0.2.7 19961399000000 text/html 8\nbad date\n"
    )


@pytest.mark.parametrize("data", [b"<html>\n", arc(3)])
def test_reader_rejects_unsupported_formats(data):
    with pytest.raises(ValueError, match="ARC"):
        list(ArcReader(io.BytesIO(data), "test"))


def test_conversion_preserves_payloads_and_writes_duplicates_as_revisits(
    spark, tmp_path
):
    payloads = {
        "late": EDGE_CASE_PAYLOAD,
        "small": b"s" * 99,
        "empty": b"",
        "long": b"l" * 20_000_000,
    }
    captures_a = [
        (f"http://a/{name}", 19990101000000, HTTP_HEADER + body)
        for name, body in payloads.items()
    ]
    captures_b = [
        ("http://b/ear ly", 19980101000000, HTTP_HEADER + EDGE_CASE_PAYLOAD),
        ("http://b/tied", 19980101000000, HTTP_HEADER + EDGE_CASE_PAYLOAD),
        ("http://b/small", 19980101000000, HTTP_HEADER + payloads["small"]),
        ("ftp://b/file", 19970101000000, EDGE_CASE_PAYLOAD),
    ]
    files = {
        "a.arc": arc(1, *captures_a),
        "b.arc.gz": gzip.compress(arc(2, *captures_b)),
        "none.arc": b"",
    }
    manifest = convert(spark, tmp_path, files)
    assert sorted(rows(manifest, "records", "revisits", "skipped_bytes")) == [
        (0, 0, 0),
        (5, 1, 0),
        (5, 1, 0),
    ]

    records = read_warc_files(manifest).collect()
    by_id, by_url = (
        {record[key]: record for record in records} for key in ("record_id", "url")
    )
    assert len(by_id) == 10 and by_url[None].record_type == "warcinfo"
    for url, _, content in captures_a + captures_b:
        record, payload = by_url[url.replace(" ", "%20")], content.removeprefix(
            HTTP_HEADER
        )
        assert by_id[record.refers_to or record.record_id].payload == payload
        assert record.payload_digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"
    revisits = [record for record in records if record.record_type == "revisit"]
    assert {record.url for record in revisits} == {"http://a/late", "http://b/tied"}
    assert {by_id[record.refers_to].url for record in revisits} == {"http://b/ear%20ly"}
    assert all(
        not record.payload and record.http_headers == {"server": "old"}
        for record in revisits
    )
    assert by_url["ftp://b/file"].record_type == "resource"
    assert by_url["ftp://b/file"].date == "1997-01-01T00:00:00Z"


def test_corrupted_payload_raises_on_read(spark, tmp_path):
    manifest = convert(
        spark, tmp_path, {"a.arc": arc(1, ("http://a/", 19990101000000, b"hello"))}
    )
    path = Path(manifest.first().path.removeprefix("file:"))
    path.write_bytes(gzip.decompress(path.read_bytes()).replace(b"hello", b"jello"))
    with pytest.raises(PythonException, match="is damaged"):
        read_warc_files(manifest).collect()


def test_empty_input_yields_no_records_and_existing_output_is_rejected(spark, tmp_path):
    assert read_warc_files(convert(spark, tmp_path, {})).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        convert(spark, tmp_path, {})


def test_cli_converts_archives_recursively(spark, tmp_path):
    (tmp_path / "in" / "old crawl").mkdir(parents=True)
    (tmp_path / "in" / "old crawl" / "a.arc").write_bytes(
        arc(2, ("dns:a", 19990101000000, b""))
    )
    (tmp_path / "in" / "notes.txt").write_text("no archive")
    output_dir = str(tmp_path / "out")
    cli.main(
        ["convert_archives", str(tmp_path / "in"), "--output-dir", output_dir], [llm]
    )
    records = read_warc_files(read_manifest(spark, output_dir))
    assert rows(records, "record_type") == [("warcinfo",), ("response",)]
