from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from crashlens import runtime
from crashlens.sources import store as store_module
from crashlens.sources.store import TableStore
from tests.support import measured, collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t(k, v)"
    )


def test_uncommitted_changes_are_invisible_and_readers_keep_their_snapshot(
    spark, tmp_path, pairs
):
    root = str(tmp_path / "odd [name]")
    writer = TableStore(spark, root)
    writer.replace("t", pairs((1, "a")))
    assert "t" not in TableStore(spark, root)
    writer.commit(source="first")
    reader = TableStore(spark, root)

    writer.replace("t", pairs((2, "b")))
    writer.append("t", pairs((3, "c")))
    writer.commit()
    assert collect_sorted_rows(reader.read("t")) == [(1, "a")]
    latest_reader = TableStore(spark, root)
    assert (collect_sorted_rows(latest_reader.read("t")), latest_reader.notes) == (
        [(2, "b"), (3, "c")],
        {"source": "first"},
    )
    assert [Path(path).name for path in latest_reader.unused_folders()] == [
        Path(*reader.folders("t")).name
    ]


def test_store_opens_latest_version(spark, tmp_path):
    for version in range(20):
        store = TableStore(spark, str(tmp_path))
        assert store.version == version
        store.commit()


def test_conflicting_concurrent_commit_raises(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")
    assert TableStore(spark, str(tmp_path)).notes == {"by": "first"}


def test_upserts_update_and_delete_rows_across_compactions(
    strained, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 3)
    store = TableStore(strained, str(tmp_path))
    unchanged_rows = [(8, "a"), (9, "a"), (10, "a")]
    store.upsert("t", pairs((1, "a"), (2, "a"), (3, "a"), *unchanged_rows), ["k"])
    (base_dir,) = store.folders("t")
    upserted_df = store.upsert(
        "t", pairs((1, "b")), ["k"], removed=pairs((2, ""), (3, "")).select("k")
    )
    assert (
        collect_sorted_rows(upserted_df) + unchanged_rows
        == collect_sorted_rows(store.read("t"))
        == [(1, "b"), *unchanged_rows]
    )
    store.upsert("t", pairs((3, "c")), ["k"])
    store.upsert("t", pairs((4, "d")), ["k"])
    assert collect_sorted_rows(store.read("t")) == [
        (1, "b"),
        (3, "c"),
        (4, "d"),
        *unchanged_rows,
    ]
    assert collect_sorted_rows(
        store.read("t", matching=pairs((2, ""), (3, "")).select("k"))
    ) == [(3, "c")]
    assert (store.folders("t")[0], len(store.folders("t"))) == (base_dir, 2)
    store.upsert("t", pairs((4, "e")), ["k"])
    assert collect_sorted_rows(store.read("t")) == [
        (1, "b"),
        (3, "c"),
        (4, "e"),
        *unchanged_rows,
    ]
    with pytest.raises(ValueError, match="upserts"):
        store.append("t", pairs((5, "e")))


def test_upserts_exceeding_base_size_are_compacted_into_base(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    store = TableStore(spark, str(tmp_path))
    store.upsert("t", pairs((1, "a"), (2, "a")), ["k"])
    store.upsert("t", pairs((3, "b")), ["k"], removed=pairs((2, "")).select("k"))
    store.upsert("t", pairs((3, "c")), ["k"])
    (base_dir,) = store.folders("t")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{base_dir}")) == [
        (1, "a"),
        (3, "c"),
    ]
    store.upsert("t", pairs((3, "d")), ["k"])
    assert collect_sorted_rows(store.read("t")) == [(1, "a"), (3, "d")]


def test_merge_on_read_does_not_shuffle_base_data(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.upsert("t", spark.range(200_000).selectExpr("id AS k", "0 AS v"), ["k"])
    store.upsert("t", spark.range(50).selectExpr("id AS k", "1 AS v"), ["k"])
    with measured(spark) as metrics:
        assert store.read("t").selectExpr("count(*)", "sum(v)").first() == (200_000, 50)
    assert metrics["shuffled_bytes"] < 20_000


def test_appends_are_compacted_without_rewriting_base(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 3)
    store = TableStore(spark, str(tmp_path))
    store.replace("t", pairs((0, "a")))
    (base_dir,) = store.folders("t")
    for key in range(1, 11):
        assert collect_sorted_rows(store.append("t", pairs((key, "a")))) == [(key, "a")]
    assert collect_sorted_rows(store.read("t")) == [(key, "a") for key in range(11)]
    assert (store.folders("t")[0], len(store.folders("t"))) == (base_dir, 3)


def test_materialize_writes_to_shared_root_and_temporary_tables_are_deleted(spark):
    shared_dir = runtime.shared_root(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in runtime.materialize(spark.range(3)).inputFiles()
    )
    with runtime.temporary_tables(spark) as materialize_temp:
        path = Path(
            materialize_temp(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert path.exists()
    assert not path.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR):
        runtime.shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={runtime.CHECKPOINT_DIR: "hdfs:///work/"}, sparkContext=spark_context
    )
    assert runtime.shared_root(configured_session) == "hdfs:///work"


def test_local_session_needs_no_checkpoint_dir_and_is_not_modified():
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert runtime.shared_root(
        SimpleNamespace(conf={}, sparkContext=spark_context)
    ).startswith("file:/")
