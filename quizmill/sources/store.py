"""Output tables with atomic commits, safe against job failures and retries.

Each write goes to a new directory, a *part*, and becomes visible only when a manifest lists it::

    answers/_commits/00000000.json
    answers/_commits/00000001.json
    answers/part=0000000000.5f0c9a1e/*.parquet
    answers/part=0000000001.b41d77c2/*.parquet

The latest manifest describes the whole table, and small parts are compacted as they accumulate, so
read and write overhead stays roughly constant over time. Files are never modified or deleted, so a
job can rewrite a table from its own contents without affecting concurrent readers. Concurrent
writers are not supported.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from quizmill.plans.joins import latest_per_key, lookup_join
from quizmill.plans.scratch import new_scratch_path
from quizmill.sources.files import Folder

MAX_APPENDS = 30


class _Part(NamedTuple):
    name: str
    size: int
    load_id: str | None


class _Manifest(NamedTuple):
    """A table snapshot: commit count, active ``parts`` (oldest first) and committed ``loads``.

    For each load series, only the latest load number and the parts it wrote are retained.
    """

    commits: int
    parts: list[_Part]
    loads: dict[str, tuple[int, list[str]]]

    def written_by(self, load_id: str | None) -> list[str] | None:
        """Return the part names still tracked for a committed load, or ``None`` for a new load."""
        if load_id is None:
            return None
        series, load_number = _parse_load_id(load_id)
        last_load_number, part_names = self.loads.get(series, (-1, []))
        if load_number > last_load_number:
            return None
        return part_names if load_number == last_load_number else []


def _parse_load_id(load_id: str) -> tuple[str, int]:
    if not re.fullmatch(r"[\w-]+", load_id, re.ASCII):
        raise ValueError(
            f"a load id may hold only letters, digits, '_' and '-': {load_id!r}"
        )
    match = re.fullmatch(r"(.*-)(\d+)", load_id)
    return (match[1], int(match[2])) if match else (load_id, 0)


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


@dataclass(frozen=True)
class StoredTable:
    """A manifest-based table stored in a directory.

    Writes with a ``load_id`` are idempotent. Ids such as ``drain-7`` form a series whose numbers
    must be strictly increasing.

    Attributes:
        spark: The Spark session used for reads.
        path: The table directory.
        schema: The table schema. Writes store exactly these columns.
        key: Optional upsert key. If set, :meth:`append` replaces existing rows with the same key,
            and keys must be unique within each write.
        sorted_by: The column to sort files by, which enables data skipping for filters on it.
        file_format: The format of the data files.
        write_options: Options passed to the Spark writer.
        read_options: Options passed to the Spark reader.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    sorted_by: str | None = None
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._commits().has(_manifest_name(0))

    def has_load(self, load_id: str | None) -> bool:
        """Return whether a write with this ``load_id`` has been committed."""
        return self._manifest().written_by(load_id) is not None

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally populated from ``df``."""
        if not self.exists():
            self._write(self._manifest(), [], df)

    def append(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append ``df`` and return the written rows, read back from storage."""
        manifest = self._manifest()
        # Never compact the latest load, so its rows can still be identified on a retry.
        if len(manifest.parts) > MAX_APPENDS and manifest.written_by(load_id) is None:
            self._merge_small_parts(manifest)
            manifest = self._manifest()
        return self._scan(self._write(manifest, manifest.parts, df, load_id))

    def replace(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return self._scan(self._write(self._manifest(), [], df, load_id))

    def clear(self, load_id: str | None = None) -> None:
        """Truncate the table, preserving its record of committed loads."""
        self._write(self._manifest(), [], None, load_id)

    def compact(self) -> None:
        """Rewrite the whole table as a single part."""
        self.replace(self.read())

    def read(self, without: str | None = None) -> DataFrame:
        """Return a snapshot that is unaffected by later writes, excluding load id ``without``."""
        parts = [
            part
            for part in self._manifest().parts
            if not without or part.load_id != without
        ]
        return self._current([part.name for part in parts])

    def read_writes(self) -> Iterator[DataFrame]:
        """Return one DataFrame per part, newest first."""
        return (self._scan([part.name]) for part in reversed(self._manifest().parts))

    def unused_folders(self) -> list[str]:
        """List overwritten, compacted or uncommitted part paths for a retention job to expire."""
        active_names = {part.name for part in self._manifest().parts}
        unused_names = set(Folder(self.spark, self.path).names()) - active_names
        return [
            f"{self.path}/{name}"
            for name in sorted(unused_names)
            if name.startswith("part=")
        ]

    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_commits")

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so no directory listing is needed."""
        commits_dir = self._commits()

        def is_missing(version: int) -> bool:
            return not commits_dir.has(_manifest_name(version))

        low = high = 0
        while not is_missing(high):
            low, high = high + 1, 2 * high + 1
        num_commits = bisect_left(range(high), True, low, key=is_missing)
        if not num_commits:
            return _Manifest(0, [], {})
        payload = json.loads(commits_dir.read_text(_manifest_name(num_commits - 1)))
        return _Manifest(
            num_commits, [_Part(*part) for part in payload["parts"]], payload["loads"]
        )

    def _merge_small_parts(self, manifest: _Manifest) -> None:
        """Compact the newest parts, stopping at one that exceeds their combined size.

        This limits write amplification: a row is normally rewritten only when its part can double
        in size. Larger parts are also compacted if too many would otherwise remain.
        """
        to_keep = manifest.parts[:-2]
        to_merge = manifest.parts[-2:]
        while to_keep and (
            len(to_keep) > MAX_APPENDS * 2 // 3
            or to_keep[-1].size <= sum(p.size for p in to_merge)
        ):
            to_merge.insert(0, to_keep.pop())
        df = self._current([part.name for part in to_merge])
        if self.sorted_by is None:
            df = df.hint("rebalance")
        else:
            df = df.repartitionByRange(self.sorted_by, xxhash64(*df.columns))
        self._write(manifest, to_keep, df)

    def _write(
        self,
        manifest: _Manifest,
        retained_parts: list[_Part],
        df: DataFrame | None,
        load_id: str | None = None,
    ) -> list[str]:
        """Commit a snapshot of ``retained_parts`` plus ``df``; return the part names for ``df``."""
        if (names := manifest.written_by(load_id)) is not None:
            return names
        names = [] if df is None else [self._write_part(df, manifest.commits)]
        folder = Folder(self.spark, self.path)
        parts = [
            *retained_parts,
            *(_Part(name, folder.size_of(name), load_id) for name in names),
        ]
        loads = dict(manifest.loads)
        if load_id is not None:
            series, load_number = _parse_load_id(load_id)
            loads[series] = load_number, names
        payload = json.dumps(
            {"schema": self.schema.simpleString(), "parts": parts, "loads": loads}
        )
        self._commits().create_text(_manifest_name(manifest.commits), payload)
        return names

    def _write_part(self, df: DataFrame, version: int) -> str:
        name = f"part={version:010d}.{uuid.uuid4().hex[:8]}"
        cast_exprs = [
            f"CAST({c.name} AS {c.dataType.simpleString()})" for c in self.schema
        ]
        df = df.selectExpr(*cast_exprs)
        if self.sorted_by is not None:
            df = df.sortWithinPartitions(self.sorted_by)
        df.write.options(**self.write_options).save(
            f"{self.path}/{name}", self.file_format
        )
        return name

    def _current(self, names: Sequence[str]) -> DataFrame:
        """Read the given parts, keeping only the latest row per key if the table has a key."""
        if not self.key or len(names) < 2:
            return self._scan(names)
        # Handle the oldest part separately to avoid shuffling it, as it is usually the largest.
        updates = latest_per_key(
            self._scan(names[1:], with_part=True), self.key, "part"
        )
        unchanged = lookup_join(
            self._scan(names[:1]), updates.select(*self.key), self.key, "left_anti"
        )
        return unchanged.unionByName(updates.drop("part"))

    def _scan(self, names: Sequence[str], *, with_part: bool = False) -> DataFrame:
        if not names:
            null_columns = [
                lit(None).cast(c.dataType).alias(c.name) for c in self.schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.options(**self.read_options)
        schema = self.schema
        if with_part:
            reader = reader.option("basePath", self.path)
            schema = StructType([*schema, StructField("part", StringType())])
        return reader.load(
            [f"{self.path}/{name}" for name in names], self.file_format, schema
        )


class OutputFolder:
    """The directory for a job's output tables. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark)

    def table(
        self, name: str, schema: StructType | str, key: Sequence[str] = ()
    ) -> StoredTable:
        """Return a handle to table ``name``, which may not exist yet."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return StoredTable(self.spark, f"{self.path}/{name}", schema, key)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the rows read back from storage."""
        return self.table(name, df.schema).replace(df)
