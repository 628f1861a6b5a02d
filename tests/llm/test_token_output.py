import os
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quizmill.llm import encoding, token_output
from quizmill.llm.record_files import Record, RecordFile, write_record_file
from quizmill.session import scoped_settings
from tests.llm.support import documents, generate_text
from tests.support.tables import read_records, rows

TEXT_FRAGMENTS = [*" \t\n\v\f\r\x1c\x85\xa0 \x00'sΣİé́1!😀", "<|endoftext|>", "word"]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return encoding.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_word_cache_preserves_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    expected = [encode_token_ids(tokenizer, text) for text in texts]
    assert (
        encoder.encode(pa.array(["skipped", *texts], pa.string())[1:]).to_pylist()
        == expected
    )


def test_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", 0)
    encoder, tokenizer = encoders
    for text in ("one two", "two three"):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            encode_token_ids(tokenizer, text)
        ]


def test_export_matches_reference_tokenizer_on_sample_corpus(spark, sample_dir):
    tokenizer = Tokenizer.from_file(encoding.default_vocabulary())
    expected = []
    start = 0
    for doc in sorted(
        read_records(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*encode_token_ids(tokenizer, doc["text"]), 2]
        expected.append(
            (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert sorted(rows(token_output.run_export_tokens(spark, sample_dir))) == expected


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(encoding.default_vocabulary())
    regular_records = [(n, generate_text(rng, 30)) for n in range(200)]
    sorted_records = [
        (-9, None),
        (-8, ""),
        *regular_records,
        *[(300, "twice")] * 2,
        (2**62, generate_text(rng, 50_000)),
    ]
    sorted_records.append((None, "no id"))
    docs = documents(spark, rng.sample(sorted_records, len(sorted_records)))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = token_output.write_token_files(
            docs, str(tmp_path), max_file_bytes=2000
        )
    assert manifest.count() > 16

    start = 0
    written_df = token_output.read_token_files(spark, str(tmp_path)).orderBy("start")
    for (doc_id, text), record in zip(sorted_records, rows(written_df), strict=True):
        ids = np.array([*encode_token_ids(tokenizer, text), 2], "<u4")
        assert record == (doc_id, start, len(ids), ids.tobytes())
        start += len(ids)


def test_empty_corpus_exports_no_records(spark):
    assert rows(token_output.export_tokens(documents(spark, []))) == []


@pytest.fixture
def record_path(tmp_path):
    records = (Record(n, np.arange(n % 4) * 40_000) for n in range(50))
    write_record_file(str(tmp_path / "some.rec"), records, max_bytes=10**6)
    return tmp_path / "some.rec"


def test_record_frame_binary_layout(record_path):
    def masked_crc32(data):
        crc = zlib.crc32(data)
        return (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32

    length = struct.pack("<Q", 10)
    payload = struct.pack("<qBB", 0, 1, 2)
    frame = struct.pack(
        "<8sI10sI", length, masked_crc32(length), payload, masked_crc32(payload)
    )
    assert record_path.read_bytes().startswith(frame)


def test_index_supports_shuffled_reads_and_random_access(record_path):
    with RecordFile(str(record_path)) as file:
        shuffled_ids = [record.doc_id for record in file.shuffled(seed=1)]
        assert sorted(shuffled_ids) == list(range(len(file))) != shuffled_ids
        assert shuffled_ids == [record.doc_id for record in file.shuffled(seed=1)]
        assert file[-3].ids.tolist() == [0, 40_000, 80_000]


@pytest.mark.parametrize(
    ("suffix", "place"), [(".rec", 0), (".rec", 14), (".rec", -1), (".idx", 9)]
)
def test_corrupted_byte_raises_checksum_error(record_path, suffix, place):
    data = bytearray(record_path.with_suffix(suffix).read_bytes())
    data[place] ^= 1
    record_path.with_suffix(suffix).write_bytes(data)
    with pytest.raises(ValueError, match="checksum"), RecordFile(
        str(record_path)
    ) as file:
        list(file.batches(100))
