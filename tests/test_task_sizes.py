"""Check that the audits limit the number of keys processed by any single task."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from crashlens.model import CODE_TABLES, FEEDS, PEOPLE, PEOPLE_FEED, REPORT_FEED, TABLES
from crashlens.quality import keys, queries, sql
from crashlens.runtime import small_tasks
from crashlens.warehouse import FeedWarehouse
from tests import golden
from tests.support import (
    assert_matches_sql,
    measured,
    make_records,
    collect_sorted_rows,
    write_data,
)

REPORT_COUNT = 20_000


@pytest.fixture(scope="module")
def many_keys_dir(tmp_path_factory):
    report_numbers = [f"R{number}" for number in range(REPORT_COUNT)]
    return write_data(
        tmp_path_factory.mktemp("many_keys"),
        make_records("numero_boletim", *zip(report_numbers)),
        people=make_records(
            "numero_boletim num_envolvido", *((number, 1) for number in report_numbers)
        ),
        files=golden.build_export_files([], [], [], []),
    )


@pytest.fixture(scope="module")
def outgrown(spark):
    """Return a session with too few shuffle partitions for its data volume."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.crashlens.smallTaskBytes", str(32 * 1024))
    return session


def test_small_tasks_only_lowers_partition_sizes_and_restores_them_on_outermost_exit(
    spark,
):
    session = spark.newSession()
    scan_conf_key = "files.maxPartitionBytes"
    shuffle_conf_key = "adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(f"spark.sql.{scan_conf_key}", "1m")
    original_conf = session.conf.getAll
    large_df = session.range(10**10)
    with pytest.raises(KeyError), small_tasks(large_df):
        with small_tasks(large_df):
            assert session.conf.get(f"spark.sql.{scan_conf_key}") == "1m"
        assert session.conf.get(f"spark.sql.{shuffle_conf_key}") == str(8 * 2**20)
        raise KeyError
    assert session.conf.getAll == original_conf


def test_foreign_keys_are_audited_in_small_tasks(outgrown, many_keys_dir):
    with measured(outgrown) as metrics:
        audit_df = queries.audit_foreign_keys(outgrown, many_keys_dir)
        actual = collect_sorted_rows(audit_df.filter("checked_rows > 0"))
    assert actual == [("warehouse", "envolvidos", "numero_boletim", REPORT_COUNT, 0, 0)]
    assert metrics["task_rows"] < REPORT_COUNT


def test_primary_keys_are_audited_in_small_tasks(outgrown, many_keys_dir):
    with measured(outgrown) as metrics:
        actual = collect_sorted_rows(
            queries.audit_primary_keys(outgrown, many_keys_dir).filter("row_count > 0")
        )
    expected_fact_rows = [
        (layer, table, REPORT_COUNT, 0, 0)
        for layer in ("raw", "warehouse")
        for table in ("boletins", "envolvidos")
    ]
    code_tables = [
        table for table in CODE_TABLES if table.feed in (REPORT_FEED, PEOPLE_FEED)
    ]
    assert actual == sorted(
        [*expected_fact_rows, *(("raw", table.name, 1, 1, 0) for table in code_tables)]
    )
    assert metrics["task_rows"] < REPORT_COUNT


def test_load_is_reconciled_in_small_tasks(outgrown, many_keys_dir):
    with measured(outgrown) as metrics:
        actual = collect_sorted_rows(
            queries.load_reconciliation(outgrown, many_keys_dir).filter("rows_in > 0")
        )
    assert actual == [
        (table, REPORT_COUNT, 0, 0, 0, 0, REPORT_COUNT)
        for table in ("boletins", "envolvidos")
    ]
    assert metrics["task_rows"] < REPORT_COUNT


@pytest.mark.parametrize(
    "name", ["audit_primary_keys", "audit_foreign_keys", "load_reconciliation"]
)
def test_large_row_group_keys_are_distributed_across_tasks(
    outgrown, many_keys_dir, name
):
    with measured(outgrown) as metrics:
        audit_df = getattr(queries, name)(outgrown, many_keys_dir)
    assert_matches_sql(audit_df, many_keys_dir, getattr(sql, name.upper()))
    assert 0 < metrics["scan_rows"] < REPORT_COUNT / 2


def test_large_row_group_is_verified_in_small_tasks(outgrown, many_keys_dir):
    warehouse = FeedWarehouse.open(outgrown, many_keys_dir)
    table_dfs = {table: warehouse.offered(table) for table in TABLES}
    table_dfs[PEOPLE] = table_dfs[PEOPLE].replace("R1", "R0")
    with measured(outgrown) as metrics:
        with pytest.raises(keys.IntegrityError, match="'duplicate_keys': 1}"):
            keys.verify_keys(table_dfs)
    assert 0 < metrics["scan_rows"] < REPORT_COUNT / 2


def test_splitting_feeds_preserves_rows_and_cleans_up_temp_files(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.crashlens.smallTaskBytes", "1024")
    warehouse = FeedWarehouse.open(session, awkward_dir)
    with warehouse.in_small_scans() as scan_warehouse:
        for feed in FEEDS:
            assert len(scan_warehouse.staged(feed).inputFiles()) > 1
            assert collect_sorted_rows(
                scan_warehouse.staged(feed)
            ) == collect_sorted_rows(warehouse.staged(feed))
        file_uris = (
            uri for feed in FEEDS for uri in scan_warehouse.staged(feed).inputFiles()
        )
        temp_paths = [Path(urlparse(uri).path) for uri in file_uris]
        assert all(map(Path.exists, temp_paths))
    assert not any(map(Path.exists, temp_paths))


def test_large_feed_with_small_row_groups_is_read_in_place(
    outgrown, many_keys_dir, tmp_path
):
    for name in (f"{feed.name}.parquet" for feed in FEEDS):
        arrow_table = pq.read_table(f"{many_keys_dir}/{name}")
        pq.write_table(arrow_table, tmp_path / name, row_group_size=500)
    warehouse = FeedWarehouse.open(outgrown, str(tmp_path))
    with warehouse.in_small_scans() as scan_warehouse:
        assert all(
            scan_warehouse.staged(feed) is warehouse.staged(feed) for feed in FEEDS
        )
