"""Read and write binary files on shared storage from Spark tasks.

Spark has no binary file writer, so I/O uses Arrow file systems: local or mounted directories,
``hdfs://``, ``s3://``, ``gs://`` and ``abfs://``. A job lists its files in a Parquet *manifest*
that Spark commits. Only listed files are valid output, so orphans from failed tasks are ignored.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from quizmill.session import get_shuffle_partitions

_BUFFER_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    local_path = re.sub("^file:/+", "/", path)
    if "://" not in local_path:
        return fs.LocalFileSystem(), os.path.abspath(local_path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, resolved_path = _resolve_filesystem(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename on success, so task attempts cannot interleave."""
    file_system, resolved_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(resolved_path)
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing for parallelism; its small rows would otherwise share one task."""
    return files_df.repartition(get_shuffle_partitions(files_df.sparkSession))


def write_manifest(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Evaluate ``files_df``, write it as the manifest and read it back. Fail if one exists."""
    files_df.write.parquet(f"{output_dir}/manifest", mode="errorifexists")
    return read_manifest(files_df.sparkSession, output_dir)


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the manifest of a completed job, with one row per file."""
    return spark.read.parquet(f"{output_dir}/manifest")
