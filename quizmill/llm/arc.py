"""Reader for ARC files, the web archive format that preceded WARC.

A record consists of a header line, content of the declared length, and a newline::

    version 1:  URL IP date content-type length
    version 2:  URL IP date content-type status checksum location offset file-name length

The first record, ``filedesc://``, describes the file and starts with its version.
"""

import gzip
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple

from quizmill.llm.binary_files import open_file

# Crawlers left spaces in URLs and content types, and some wrote dates without seconds.
_COMMON_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12}|\d{14}) (?P<content_type>.*?)"
)
_HEADER_LINES = {
    b"1": re.compile(_COMMON_FIELDS + rb" (?P<length>\d{1,18})\r?\n"),
    b"2": re.compile(
        _COMMON_FIELDS + rb" \S+ \S+ \S+ \d+ \S+ (?P<length>\d{1,18})\r?\n"
    ),
}
_MAX_LINE_BYTES = 1 << 22
_READ_BYTES = 1 << 24
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")


class ArcRecord(NamedTuple):
    """A single capture, or the ``filedesc://`` record.

    Attributes:
        offset: Byte offset of the header line in the uncompressed file.
        url: URL that was fetched.
        ip: IP address of the server.
        date: Capture time as an ISO 8601 timestamp in UTC.
        content_type: Media type declared in the header line.
        content: Raw response, including any HTTP headers.
        is_truncated: Whether the file ended before the declared length.
    """

    offset: int
    url: str
    ip: str
    date: str
    content_type: str
    content: bytes
    is_truncated: bool


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open an archive as a byte stream, decompressing per-record or whole-file gzip if present."""
    with open_file(path) as file:
        is_gzipped = file.read(2) == b"\x1f\x8b"
        file.seek(0)
        yield (
            gzip.GzipFile(fileobj=file, mode="rb")
            if is_gzipped
            else io.BufferedReader(file)
        )


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and raw payload. Non-HTTP content is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    blank_line = _END_OF_HTTP_HEAD.search(content)
    header_end = blank_line.end() if blank_line else len(content)
    return content[:header_end], content[header_end:]


def parse_fields(headers: bytes) -> dict[str, str]:
    """Parse the ``Name: value`` headers after the first line into a dict keyed by lowercase name.

    If a header is repeated, the last value is kept.
    """
    lines = (
        line.decode(errors="replace").partition(":")
        for line in headers.splitlines()[1:]
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in lines if colon
    }


def _iso_date(digits: bytes) -> str | None:
    text = digits.decode().ljust(14, "0")
    try:
        return f"{datetime.fromisoformat(f'{text[:8]}T{text[8:]}').isoformat()}Z"
    except ValueError:
        return None


class ArcReader:
    """Streaming record reader for version 1 and 2 ARC files.

    After a malformed header line, reading resumes at the next valid one. An empty file yields no
    records, and a non-ARC file raises ``ValueError``.

    Attributes:
        skipped_bytes: Number of bytes skipped so far, excluding blank lines.
    """

    def __init__(self, stream: BinaryIO, name: str):
        self.skipped_bytes = 0
        self._stream = stream
        self._name = name
        self._offset = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        header_pattern = None
        while line := self._stream.readline(_MAX_LINE_BYTES):
            self._offset += len(line)
            if line.isspace():
                continue
            record = self._record(line, header_pattern or _HEADER_LINES[b"1"])
            if header_pattern is None:
                header_pattern = self._version_of(record)
            if record is None:
                self.skipped_bytes += len(line)
            else:
                yield record

    def _version_of(self, filedesc: ArcRecord | None) -> re.Pattern:
        if filedesc is None or not filedesc.url.startswith("filedesc:"):
            raise ValueError(f"{self._name} is not an ARC file")
        version = filedesc.content.partition(b" ")[0]
        if version not in _HEADER_LINES:
            raise ValueError(
                f"{self._name} has the unknown ARC version {version[:20]!r}"
            )
        return _HEADER_LINES[version]

    def _record(self, line: bytes, header_pattern: re.Pattern) -> ArcRecord | None:
        header = header_pattern.fullmatch(line)
        date = header and _iso_date(header["date"])
        if not date:
            return None
        offset = self._offset - len(line)
        length = int(header["length"])
        content = self._read(length)
        url, ip, content_type = (
            header[name].decode(errors="replace")
            for name in ("url", "ip", "content_type")
        )
        return ArcRecord(
            offset, url, ip, date, content_type, content, len(content) < length
        )

    def _read(self, length: int) -> bytes:
        """Read in chunks so that a corrupt ``length`` cannot cause an oversized allocation."""
        chunks = []
        while length and (chunk := self._stream.read(min(length, _READ_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
            self._offset += len(chunk)
        return b"".join(chunks)
