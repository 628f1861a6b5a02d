"""Write a corpus to record files as token ids, and read them back.

Documents are range-partitioned and sorted by id. Each task encodes its partition and streams it to
files whose names sort in the same order, so the files form one globally ordered token sequence.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, crc32, lit, xxhash64

from quizmill.llm.arrays import segment_offsets
from quizmill.llm.binary_files import read_manifest, repartition_files, write_manifest
from quizmill.llm.corpus import select_id_and_text, read_corpus
from quizmill.llm.encoding import Encoder, default_vocabulary
from quizmill.llm.record_files import Record, RecordFile, write_record_file
from quizmill.llm.words import chunk_batches
from quizmill.plans.ordered import OrderedGroups, sum_before
from quizmill.plans.scratch import new_scratch_path
from quizmill.sources.files import Folder

END_ID = 2
MAX_FILE_BYTES = 256 << 20

_BATCH_BYTES = 8 << 20


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[Record]:
    for chunk in chunk_batches(batches, _BATCH_BYTES):
        encoded = encoder.encode(chunk["text"])
        # Arrow's memory pool would otherwise retain its peak allocation for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_pylist()
        for doc_id, (start, end) in zip(chunk["doc_id"].to_pylist(), pairwise(offsets)):
            yield Record(doc_id, np.append(ids[start:end], np.uint32(eos_id)))


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary_file: str | None = None,
    eos_id: int = END_ID,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write one record per ``(doc_id, text)`` row to a new folder, ordered by id.

    Null or empty texts produce only the EOS token. Null ids sort last. Rows with duplicate ids
    each get a record, ordered by text hash. Other columns are ignored.

    Args:
        docs: The corpus.
        output_dir: A folder accessible to every executor.
        vocabulary_file: A ``tokenizers`` JSON file on the driver.
        eos_id: The end-of-sequence (EOS) token id appended to each document.
        max_file_bytes: The file rollover threshold. A file's last record may take it past this.

    Returns:
        The manifest: ``(name, records, tokens)`` for each file; no rows for an empty corpus.
    """
    output_dir = Folder(docs.sparkSession, output_dir).address
    tokenizer_json = Path(vocabulary_file or default_vocabulary()).read_text(
        encoding="utf-8"
    )
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_state.value.setdefault(
            "encoder", Encoder(broadcast_state.value["definition"])
        )
        records = _encode(batches, encoder, eos_id)
        for file_index, first_record in enumerate(records):
            name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.rec"
            remaining = chain([first_record], records)
            record_count, token_count = write_record_file(
                f"{output_dir}/{name}", remaining, max_file_bytes
            )
            yield pa.record_batch(
                {"name": [name], "records": [record_count], "tokens": [token_count]}
            )

    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files = sorted_texts.mapInArrow(
        write_files, "name string, records bigint, tokens bigint"
    )
    return write_manifest(files, output_dir)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record in ``folder`` as ``(doc_id, start, n_tokens, ids)``, verifying checksums.

    ``start`` is the record's global token offset. ``ids`` holds little-endian 32-bit integers.
    """
    folder = Folder(spark, folder).address

    def read_file(name: str, start: int) -> Iterator[pa.RecordBatch]:
        with RecordFile(f"{folder}/{name}") as file:
            for records in file.batches(_BATCH_BYTES):
                offsets = start + segment_offsets(
                    [len(record.ids) for record in records]
                )
                start = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            [record.doc_id for record in records], pa.int64()
                        ),
                        "start": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": [
                            record.ids.astype("<u4").tobytes() for record in records
                        ],
                    }
                )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from read_file(**file)

    files = read_manifest(spark, folder).withColumn("corpus", lit(0))
    files_with_offsets = OrderedGroups(files, ["corpus"], ["name"]).scan(
        files, start=sum_before(files.tokens)
    )
    return repartition_files(files_with_offsets.select("name", "start")).mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, vocabulary_file: str | None = None
) -> DataFrame:
    """Write the token files and return one summary row per record.

    The columns are ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``. ``output_dir`` defaults
    to a new folder under ``spark.checkpoint.dir``.
    """
    folder = output_dir or new_scratch_path(docs.sparkSession)
    write_token_files(docs, folder, vocabulary_file)
    records = read_token_files(docs.sparkSession, folder)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def run_export_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary_file: str | None = None,
) -> DataFrame:
    """Export the documents to indexed token files and return one summary row per record."""
    return export_tokens(read_corpus(spark, data_dir), output_dir, vocabulary_file)
