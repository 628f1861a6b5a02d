from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from quizmill.sources.files import Folder
from quizmill.sources.store import OutputFolder
from tests.support.tables import rows

SCHEMA = "key string, value int"


@pytest.fixture
def folder(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "saída, final"))


def values(spark, *pairs):
    return spark.createDataFrame(list(pairs), SCHEMA)


def test_create_is_noop_if_table_exists(spark, folder):
    table = folder.table("t", SCHEMA)
    assert not table.exists()
    table.create()
    table.create(values(spark, ("a", 1)))
    assert table.exists()
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert rows(table.read()) == []


def test_append_is_idempotent_per_load_id_even_after_clear(spark, folder):
    table = folder.table("t", SCHEMA)
    table.append(values(spark, ("a", 1)), "load-1")
    table.append(values(spark, ("a", 1)), "load-1")
    snapshot = table.read()
    table.clear()
    table.append(values(spark, ("a", 1)), "load-1")
    assert rows(snapshot) == [("a", 1)]
    assert rows(table.read()) == []


def test_append_to_keyed_table_upserts_rows(spark, folder):
    table = folder.table("t", SCHEMA, key=["key"])
    table.create(values(spark, ("a", 9), ("b", 9), (None, 9)))
    table.append(values(spark, ("a", 5), ("c", 5), (None, 5)), "z")
    table.append(values(spark, ("a", None)), "a")
    expected = {("a", None), ("b", 9), ("c", 5), (None, 5)}
    assert sorted(rows(table.read()), key=repr) == sorted(expected, key=repr)
    assert table.unused_folders() == []

    table.compact()
    assert set(rows(table.read())) == expected
    assert len(table.unused_folders()) == 3


def test_read_can_exclude_latest_load_after_compaction(spark, folder, monkeypatch):
    monkeypatch.setattr("quizmill.sources.store.MAX_APPENDS", 1)
    table = folder.table("t", SCHEMA)
    for load_id in "abcdd":
        table.append(values(spark, (load_id, 1)), load_id)
    assert len(list(table.read_writes())) == 2
    assert sorted(rows(table.read(without="d"))) == [("a", 1), ("b", 1), ("c", 1)]


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = folder.table("t", SCHEMA)
    table.create(values(spark, ("a", 1)))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            table.read().withColumn("value", raise_error("disk on fire")), "retry-me"
        )
    assert rows(table.read()) == [("a", 1)]

    table.replace(table.read().withColumn("value", lit(2)), "retry-me")
    assert rows(table.read()) == [("a", 2)]


def test_read_ignores_files_without_manifest(spark, folder, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    table = folder.table("t", SCHEMA)
    table.create()
    monkeypatch.setattr(Folder, "create_text", fail_commit)
    with pytest.raises(InterruptedError):
        table.append(values(spark, ("a", 1)))
    assert rows(table.read()) == []
    assert len(table.unused_folders()) == 1


def test_append_rejects_path_traversal_in_load_id(spark, folder):
    with pytest.raises(ValueError, match="load id"):
        folder.table("t", SCHEMA).append(values(spark, ("a", 1)), "../elsewhere")


def test_compaction_merges_small_parts_and_skips_large_part(spark, folder, monkeypatch):
    monkeypatch.setattr("quizmill.sources.store.MAX_APPENDS", 3)
    table = folder.table("t", SCHEMA, key=["key"])
    table.create(spark.range(20_000).selectExpr("string(id) AS key", "-1 AS value"))
    large_part_files = set(table.read().inputFiles())
    for batch_id in range(8):
        table.append(values(spark, (str(batch_id % 3), batch_id)), f"poll-{batch_id}")
        assert len(list(table.read_writes())) <= 4
    assert (
        large_part_files < set(table.read().inputFiles())
        and table.read().count() == 20_000
    )
    assert sorted(rows(table.read().filter("value >= 0"))) == [
        ("0", 6),
        ("1", 7),
        ("2", 5),
    ]
    assert table.has_load("poll-2") and not table.has_load("poll-8")


def test_append_to_long_commit_log_needs_no_listing_and_few_probes(
    spark, folder, monkeypatch
):
    table = folder.table("t", SCHEMA)
    table.append(values(spark, ("a", 1)), "poll-17279")
    first_manifest = Path(table.path, "_commits", "00000000.json")
    for version in range(1, 17_280):
        first_manifest.with_name(f"{version:08d}.json").hardlink_to(first_manifest)

    probes, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda self, name: probes.append(name) or original_has(self, name),
    )
    monkeypatch.delattr(Folder, "names")
    table.append(values(spark, ("b", 2)), "poll-17280")
    assert (
        len(probes) < 40
        and first_manifest.with_name("00017280.json").stat().st_size < 300
    )
    assert sorted(rows(table.read())) == [("a", 1), ("b", 2)]
