"""Files of length-delimited token sequences, with an index for random access.

All numbers are little-endian. A ``.rec`` file is a series of frames::

    uint64 length | uint32 checksum of the length | payload | uint32 checksum of the payload

A payload is ``int64 doc_id | uint8 has_id | uint8 width``, followed by ids of ``width`` bytes each:
two if they all fit, otherwise four. Checksums use zlib's CRC-32, *masked* with a rotation and a
constant so that they remain reliable for data with embedded checksums.

The sidecar ``.idx`` file stores the ``uint64`` offset of every frame, the file size, and a
checksum of those values.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np

from quizmill.llm.binary_files import create_file, open_file

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_PAYLOAD_HEADER_FORMAT = "<q?B"
_MASK_DELTA = 0xA282EAD8


class Record(NamedTuple):
    """The token ``ids`` of the document ``doc_id``."""

    doc_id: int | None
    ids: np.ndarray


def _append_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF
    return data + masked.to_bytes(_CHECKSUM_BYTES, "little")


def _verify_and_strip_checksum(checksummed: bytes, description: str) -> bytes:
    data = checksummed[:-_CHECKSUM_BYTES]
    if _append_checksum(data) != checksummed:
        raise ValueError(f"{description} fails its checksum")
    return data


def _serialize_record(record: Record) -> bytes:
    width = 2 if record.ids.max(initial=0) < 1 << 16 else 4
    header = struct.pack(
        _PAYLOAD_HEADER_FORMAT, record.doc_id or 0, record.doc_id is not None, width
    )
    payload = header + record.ids.astype(f"<u{width}").tobytes()
    return _append_checksum(
        len(payload).to_bytes(_LENGTH_BYTES, "little")
    ) + _append_checksum(payload)


def _index_path(path: str) -> str:
    return f"{path.removesuffix('.rec')}.idx"


def write_record_file(
    path: str, records: Iterable[Record], max_bytes: int
) -> tuple[int, int]:
    """Write records, stopping once ``max_bytes`` is reached. Return the record and token counts."""
    offsets, token_count = [0], 0
    with create_file(path) as file:
        for record in records:
            offsets.append(offsets[-1] + file.write(_serialize_record(record)))
            token_count += len(record.ids)
            if offsets[-1] >= max_bytes:
                break
    with create_file(_index_path(path)) as index_file:
        index_file.write(_append_checksum(np.array(offsets, "<u8").tobytes()))
    return len(offsets) - 1, token_count


class RecordFile(AbstractContextManager):
    """A random-access record file reader. Reading corrupt data raises ``ValueError``."""

    def __init__(self, path: str):
        with open_file(_index_path(path)) as index_file:
            self._offsets = np.frombuffer(
                _verify_and_strip_checksum(index_file.read(), f"the index of {path}"),
                "<u8",
            )
        self._path = path
        self._file = open_file(path)

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def __getitem__(self, index: int) -> Record:
        index = range(len(self))[index]
        return self._read(index, index + 1)[0]

    def shuffled(self, seed: int) -> Iterator[Record]:
        """Yield each record once, in a random order determined by ``seed``."""
        return (
            self[index] for index in np.random.default_rng(seed).permutation(len(self))
        )

    def batches(self, batch_bytes: int) -> Iterator[list[Record]]:
        """Yield all records in order, in batches of about ``batch_bytes`` with one read each."""
        batch_starts = np.unique(self._offsets[:-1] // batch_bytes, return_index=True)[
            1
        ].tolist()
        return map(self._read, batch_starts, [*batch_starts[1:], len(self)])

    def _read(self, start: int, end: int) -> list[Record]:
        base_offset = int(self._offsets[start])
        offsets = (self._offsets[start : end + 1] - base_offset).tolist()
        data = self._file.read_at(offsets[-1], base_offset)
        frames = (data[left:right] for left, right in zip(offsets, offsets[1:]))
        return [self._parse(frame, index) for index, frame in enumerate(frames, start)]

    def _parse(self, frame: bytes, index: int) -> Record:
        description = f"record {index} of {self._path}"
        header_size = _LENGTH_BYTES + _CHECKSUM_BYTES
        length = int.from_bytes(
            _verify_and_strip_checksum(
                frame[:header_size], f"the length of {description}"
            ),
            "little",
        )
        payload = _verify_and_strip_checksum(
            frame[header_size : header_size + length + _CHECKSUM_BYTES], description
        )
        doc_id, has_id, width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
        ids = np.frombuffer(
            payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
        )
        return Record(doc_id if has_id else None, ids)
