"""Tests for table store commits: atomicity, compaction, and never deleting other writers' data."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from pannier.session import create_local_df
from pannier.sinks import store as store_module
from pannier.sinks.paths import SharedPath
from pannier.sinks.store import Store, latest_by, load_table, save_table
from tests.helpers import collect_sorted_rows


def test_failed_commit_changes_no_tables_and_leaves_no_directory(spark, out_dir):
    store = Store(spark, out_dir)
    store.append({"a": spark.range(2), "b": spark.range(1)})
    with pytest.raises(Exception, match="broken"):
        store.append(
            {
                "a": spark.range(5),
                "b": spark.range(1).filter(raise_error("broken").isNull()),
            },
            label="second",
        )
    assert collect_sorted_rows(store.read("a")) == [(0,), (1,)]
    assert not store.has("second")
    assert len(list(Path(out_dir).glob("0*"))) == 1


def test_directory_without_manifest_is_ignored_and_not_deleted(spark, out_dir):
    orphan_dir = Path(out_dir) / "0000000000-abandoned"
    spark.range(9).write.parquet(str(orphan_dir / "a"))
    store = Store(spark, out_dir)
    with pytest.raises(LookupError, match="No table 'a'"):
        store.read("a")
    store.replace({"a": spark.range(1)})
    assert collect_sorted_rows(store.read("a")) == [(0,)]
    assert orphan_dir.exists()


def test_second_concurrent_writer_fails_on_commit_conflict(spark, out_dir, monkeypatch):
    stale_writer = Store(spark, out_dir)
    monkeypatch.setattr(stale_writer, "next_number", lambda: 0)
    Store(spark, out_dir).append({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.append({"a": spark.range(5)})
    assert collect_sorted_rows(stale_writer.read("a")) == [(0,)]


def test_overwrite_keeps_previous_snapshot_readable(spark, out_dir):
    first_snapshot = save_table(spark.range(3), out_dir, "numbers")
    save_table(spark.range(1), out_dir, "numbers")
    assert (first_snapshot.count(), load_table(spark, out_dir, "numbers").count()) == (
        3,
        1,
    )


def test_empty_partitioned_table_preserves_schema(spark, out_dir):
    empty_df = create_local_df(spark, [], "is_test boolean, name string")
    assert (
        save_table(empty_df, out_dir, "empty", partition_by="is_test").dtypes
        == empty_df.dtypes
    )


def test_compaction_limits_live_commits_without_rewriting_large_base(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_LIVE_COMMITS", 3)
    store = Store(spark, out_dir, {"rows": latest_by("id")})
    base_commit = store.append({"rows": store.versioned(spark.range(100_000))})
    versions = {}
    for key in (1, 2, 1, 3, 2, 1, 4):
        update = store.versioned(create_local_df(spark, [(key,)], "id bigint"))
        versions[key] = store.append({"rows": update}, label=f"key {key}").number
        store.compact_if_due()
        assert len(store.live_commits()) <= 3

    reopened = Store(spark, out_dir, {"rows": latest_by("id")})
    assert reopened.live_commits()[0] == base_commit and reopened.has("key 3")
    assert reopened.read("rows").count() == 100_000
    assert dict(reopened.read("rows").filter("version > 0").collect()) == versions


def test_restart_reads_few_manifests_with_long_commit_history(
    spark, out_dir, monkeypatch
):
    Store(spark, out_dir).append({"a": spark.range(3)}, label="first")
    manifest_dir = Path(out_dir) / "_commits"
    first_manifest = json.loads((manifest_dir / "0000000000.json").read_text())
    for number in range(1, 3000):
        (manifest_dir / f"{number:010d}.json").write_text(
            json.dumps(first_manifest | {"number": number})
        )

    calls = []
    for method in (SharedPath.exists, SharedPath.read_text):
        monkeypatch.setattr(
            SharedPath,
            method.__name__,
            lambda path, method=method: calls.append(1) or method(path),
        )
    reopened = Store(spark, out_dir)
    assert (
        reopened.next_number(),
        reopened.has("first"),
        reopened.read("a").count(),
    ) == (3000, True, 3)
    assert len(calls) < 40


def test_expire_deletes_only_superseded_directories_from_same_run(spark, out_dir):
    previous_store = Store(spark, out_dir)
    store = Store(spark, out_dir)
    commits = [
        writer.replace({"a": spark.range(1)})
        for writer in (previous_store, previous_store, store, store)
    ]
    store.expire()
    assert [(Path(out_dir) / commit.folder).exists() for commit in commits] == [
        True,
        True,
        False,
        True,
    ]
