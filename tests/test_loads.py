"""Tests for the load plans' guarantees: atomicity, resumability and idempotency."""

from __future__ import annotations

import shutil
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from crashlens import model
from crashlens.plans import history, incremental, mart, monthly, parking, rebuild
from crashlens.quality import keys
from crashlens.sources.store import TableStore
from crashlens.warehouse import FeedWarehouse, StoredWarehouse
from tests import golden
from tests.support import (
    measured,
    make_records,
    collect_sorted_rows,
    write_data,
    write_raw,
)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return FeedWarehouse.open(
        spark, write_data(tmp_path_factory.mktemp("feeds"), *golden.FEED_ROWS)
    )


@pytest.fixture(scope="module")
def built(feeds, tmp_path_factory):
    return rebuild.build_warehouse(feeds, str(tmp_path_factory.mktemp("built")))


@pytest.fixture
def warehouse_dir(built, tmp_path):
    """Return the path to a copy of the built warehouse that a test can safely modify."""
    return str(shutil.copytree(built.store.root, tmp_path / "warehouse"))


def test_rejected_rebuild_leaves_warehouse_unchanged(spark, warehouse_dir, tmp_path):
    files = golden.build_export_files(*golden.FEED_ROWS)
    complete_dir = write_raw(tmp_path / "whole", files)
    partial_dir = write_raw(
        tmp_path / "partial", {n: f for n, f in files.items() if "-env-" not in n}
    )
    paths_before = sorted(tmp_path.rglob("*"))
    for raw_dir, delimiter, outcome in [
        (partial_dir, ";", "missing_feed"),
        (complete_dir, "|", "bad_layout"),
    ]:
        result = collect_sorted_rows(
            rebuild.attempt_rebuild(spark, raw_dir, warehouse_dir, delimiter)
        )
        assert ("boletins", outcome, 5) in result
    assert sorted(tmp_path.rglob("*")) == paths_before

    first_attempt_df = rebuild.attempt_rebuild(
        spark, partial_dir, str(tmp_path / "none yet")
    )
    assert set(collect_sorted_rows(first_attempt_df, "outcome", "row_count")) == {
        ("missing_feed", None)
    }


def test_rebuild_overwrites_tables_even_with_resume_enabled(
    spark, warehouse_dir, tmp_path
):
    raw_dir = write_raw(
        tmp_path / "raw",
        golden.build_export_files(golden.REPORTS[:1], [], [], golden.PEOPLE),
    )
    rebuild.rebuild_warehouse(spark, raw_dir, warehouse_dir, resume=True)
    people_df = StoredWarehouse.open(spark, warehouse_dir).table(model.PEOPLE, [])
    assert collect_sorted_rows(people_df) == [("B1", 1), ("B1", 2)]


def test_failed_rebuild_resumes_without_rewriting_completed_tables(
    spark, feeds, built, tmp_path
):
    def stage_with_failure(feed):
        df = feeds.staged(feed)
        if feed is model.LOCATION_FEED:
            return df.withColumn(
                "numero_imovel", raise_error("lost disk").cast("string")
            )
        return df

    with pytest.raises(PySparkException, match="lost disk"):
        rebuild.build_warehouse(FeedWarehouse(spark, stage_with_failure), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        StoredWarehouse.open(spark, str(tmp_path))
    completed_tables = TableStore(spark, str(tmp_path), log="progress").tables
    assert rebuild.find_removable_folders(spark, str(tmp_path)) == []

    def resume_run():
        source_id = TableStore(spark, str(tmp_path), log="progress").notes["source_id"]
        return rebuild.RebuildRun(
            spark, str(tmp_path), resume=True, source_id=source_id
        )

    # Simulate a second run that is killed after writing the table's files and cannot clean up.
    resume_run().write(feeds, model.REPORT_STREETS)
    (orphaned_folder,) = rebuild.find_removable_folders(spark, str(tmp_path))
    assert "/boletim_logradouros/" in orphaned_folder

    with resume_run() as resumed_run:
        assert resumed_run.pending() == [model.REPORT_STREETS]
        warehouse = resumed_run.finish(feeds)
    assert [resumed_run.completed_in(table) for table in model.FACT_TABLES] == [
        1,
        3,
        1,
        1,
    ]
    assert rebuild.find_removable_folders(spark, str(tmp_path)) == [orphaned_folder]
    assert {
        name: warehouse.store.tables[name] for name in completed_tables
    } == completed_tables
    assert collect_sorted_rows(
        warehouse.table(model.REPORT_STREETS)
    ) == collect_sorted_rows(built.table(model.REPORT_STREETS))


def test_rebuild_does_not_resume_from_different_source(spark, feeds, tmp_path):
    def start_run(source_id):
        return rebuild.RebuildRun(
            spark, str(tmp_path), resume=True, source_id=source_id
        )

    start_run("monday").complete(feeds, [model.WEATHER])
    assert model.WEATHER not in start_run("monday").pending()
    assert model.WEATHER in start_run("tuesday").pending()


def test_interrupted_rebuild_discards_uncommitted_table(spark, feeds, tmp_path):
    with pytest.raises(KeyboardInterrupt), rebuild.RebuildRun(
        spark, str(tmp_path)
    ) as interrupted_run:
        interrupted_run.complete(feeds, rebuild.PARENTS)
        committed_mtimes = {
            path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
        }
        interrupted_run.write(feeds, model.REPORT_STREETS)
        raise KeyboardInterrupt
    assert set(tmp_path.rglob("*.parquet")) == set(committed_mtimes)

    with rebuild.RebuildRun(spark, str(tmp_path), resume=True) as resumed_run:
        resumed_run.finish(feeds)
    assert len(list(tmp_path.glob("tables/*/*"))) == len(model.TABLES)
    assert {
        path: path.stat().st_mtime_ns for path in committed_mtimes
    } == committed_mtimes


@pytest.mark.parametrize("from_exports", [True, False])
def test_resume_loads_new_data_after_source_file_is_replaced(
    spark, tmp_path, monkeypatch, from_exports
):
    source_dir = tmp_path / "in put"
    warehouse_dir = str(tmp_path / "warehouse")

    def load_report(report_number):
        reports = make_records("numero_boletim", (report_number,))
        if from_exports:
            raw_dir = write_raw(
                source_dir, golden.build_export_files(reports, [], [], [])
            )
            return rebuild.rebuild_warehouse(spark, raw_dir, warehouse_dir, resume=True)
        feeds = FeedWarehouse.open(spark, write_data(source_dir, reports))
        return rebuild.build_warehouse(feeds, warehouse_dir, resume=True)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(
            rebuild, "verify_keys", Mock(side_effect=RuntimeError("power cut"))
        )
        load_report("OLD")
    assert collect_sorted_rows(load_report("NEW").table(model.REPORTS, [])) == [
        ("NEW",)
    ]


def test_hot_keys_are_persisted_and_read_without_table_scan(
    strained, awkward_dir, tmp_path
):
    source = FeedWarehouse.open(strained, awkward_dir)
    rebuild.build_warehouse(source, str(tmp_path))
    warehouse = StoredWarehouse.open(strained, str(tmp_path))
    with measured(strained) as metrics:
        street_skew = warehouse.skew(model.REPORT_STREETS, model.STREET_ID)
    assert street_skew.hot and street_skew == source.skew(
        model.REPORT_STREETS, model.STREET_ID
    )
    assert metrics["rows_read"] == 0


def test_rebuild_shuffles_child_rows_once_without_hot_key_duplicates(
    strained, tmp_path
):
    report_numbers = [f"R{number}" for number in range(300)]
    valid_rows = [
        (number, person, 20) for number in report_numbers for person in range(10)
    ] + [("ALL", 1, 20)]
    rejected_rows = [("R1", 1, 30), ("R1", None, 9), (None, 1, 9), ("LOST", 1, 9)]
    duplicate_rows = [("ALL", 1, 30), ("ALL LOST", 1, 9)] * 2_000
    columns = "numero_boletim num_envolvido idade"
    reports = make_records("numero_boletim", *zip([*report_numbers, "ALL"]))
    people = make_records(columns, *valid_rows, *rejected_rows, *duplicate_rows)
    source = FeedWarehouse.open(
        strained, write_data(tmp_path / "data", reports, people=people)
    )
    source.skew(model.PEOPLE, model.REPORT_NUMBER)
    with rebuild.RebuildRun(strained, str(tmp_path / "warehouse")) as run:
        run.write(source, model.REPORTS)
        with measured(strained) as metrics:
            run.write(source, model.PEOPLE)
        assert collect_sorted_rows(
            run.progress.read(model.PEOPLE.name), *columns.split()
        ) == sorted(valid_rows)
    assert metrics["shuffled_rows"] < 1.2 * len(valid_rows)


def test_verify_keys_detects_primary_and_foreign_key_violations(built):
    tables = built.tables()
    tables[model.STREETS] = tables[model.STREETS].union(tables[model.STREETS].limit(1))
    tables[model.REPORTS] = tables[model.REPORTS].filter("numero_boletim != 'B3'")
    with pytest.raises(keys.IntegrityError) as exc_info:
        keys.verify_keys(tables)
    assert "'table_name': 'logradouro'" in str(exc_info.value)
    assert "'child_table': 'envolvidos'" in str(exc_info.value)
    assert "veiculos" not in str(exc_info.value)


def test_incremental_load_inserts_only_new_rows_and_is_idempotent(
    spark, warehouse_dir, tmp_path
):
    reports = make_records(
        "numero_boletim tipo_acidente desc_tipo_acidente",
        ("B1", "H00", "A"),
        ("B9", "H01", "Z"),
    )
    people = make_records(
        "numero_boletim num_envolvido", ("B1", 1), ("B5", 1), ("B9", 2), ("B8", 1)
    )
    raw_dir = write_raw(
        tmp_path / "raw", golden.build_export_files(reports, [], [], people)
    )

    def load_and_collect_changes(**options):
        load_stats_df = incremental.load_exports(
            spark, raw_dir, warehouse_dir, **options
        )
        return collect_sorted_rows(
            load_stats_df.filter("rows_inserted + rows_updated > 0")
        )

    assert load_and_collect_changes(verify=True) == [
        ("boletins", 5, 1, 0, 6),
        ("envolvidos", 8, 2, 0, 10),
        ("tipo_acidente", 4, 1, 1, 5),
    ]
    assert load_and_collect_changes() == []
    stored_df = StoredWarehouse.open(spark, warehouse_dir).table(
        model.REPORTS, ["tipo_acidente"]
    )
    assert ("B1", "H01") in collect_sorted_rows(stored_df)


def test_incremental_load_avoids_rescans_for_code_tables_and_row_counts(
    spark, tmp_path
):
    def make_batch(name, vehicle_count):
        reports = make_records("numero_boletim", (name,))
        vehicles = make_records(
            "numero_boletim seq_veic", *((name, seq) for seq in range(vehicle_count))
        )
        return FeedWarehouse.open(
            spark, write_data(tmp_path / name, reports, vehicles=vehicles)
        )

    warehouse = rebuild.build_warehouse(
        make_batch("OLD", 5_000), str(tmp_path / "ware [house]")
    )
    original_conf = spark.conf.getAll
    with measured(spark) as metrics:
        load_stats = collect_sorted_rows(
            incremental.load_batch(warehouse, make_batch("NEW", 1_000))
        )
    assert {("veiculos", 5_000, 1_000, 0, 6_000), ("envolvidos", 0, 0, 0, 0)} <= set(
        load_stats
    )
    # Allow one scan of the stored keys and three of the batch: codes, rows and the insert count.
    assert metrics["rows_read"] < 5_000 + 3.5 * 1_000
    assert spark.conf.getAll == original_conf


def test_null_key_and_duplicate_batch_rows_still_populate_code_tables(
    spark, warehouse_dir, tmp_path
):
    vehicles = make_records(
        "numero_boletim seq_veic cod_especie desc_especie cod_categ",
        *[("B1", 2, 6, None, 1)] * 2,
        (None, 1, 4, "MOTONETA", None),
        ("B1", None, 9, None, None),
        ("B1", 1, None, "TRATOR", None),
        (None, None, None, None, None),
    )
    batch = FeedWarehouse.open(spark, write_data(tmp_path / "batch", vehicles=vehicles))
    load_stats_df = incremental.load_batch(
        StoredWarehouse.open(spark, warehouse_dir), batch
    )
    assert collect_sorted_rows(
        load_stats_df.filter("rows_inserted + rows_updated > 0")
    ) == [
        ("categoria_veiculo", 0, 1, 0, 1),
        ("especie_veiculo", 4, 1, 1, 5),
        ("veiculos", 2, 1, 0, 3),
    ]
    vehicle_kinds_df = StoredWarehouse.open(spark, warehouse_dir).table(
        model.VEHICLE_KINDS
    )
    assert {(4, "MOTONETA"), (6, "AUTOMÓVEL"), (9, None)} <= set(
        collect_sorted_rows(vehicle_kinds_df)
    )


def test_read_candidate_rows_does_not_collect_new_keys_to_driver(strained, tmp_path):
    def make_report_keys(*range_args):
        return strained.range(*range_args, numPartitions=2).selectExpr(
            "'R' || id AS numero_boletim"
        )

    store = TableStore(strained, str(tmp_path))
    store.replace(model.REPORTS.name, make_report_keys(1_000_000, 1_100_000))
    existing_keys_df = make_report_keys(1_000_000, 1_100_000, 500)
    with measured(strained) as metrics:
        batch_df = make_report_keys(2_000_000, 2_200_000).union(existing_keys_df)
        candidates = set(
            collect_sorted_rows(
                incremental.read_candidate_rows(store, model.REPORTS, batch_df)
            )
        )
    assert (
        set(collect_sorted_rows(existing_keys_df)) <= candidates
        and len(candidates) < 600
    )
    assert metrics["collected_bytes"] < 500_000


def test_upsert_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    source = FeedWarehouse.open(spark, awkward_dir)
    early_batch = source.received(before=datetime(2021, 1, 1))
    late_batch = source.received(since=datetime(2021, 1, 1))

    def upsert_batches(name, *batches):
        store = TableStore(spark, str(tmp_path / name))
        for batch in batches:
            incremental.upsert_people(store, batch, source.table(model.REPORTS, []))
        return collect_sorted_rows(store.read(incremental.CURRENT_PEOPLE))

    assert upsert_batches(
        "shuffled", late_batch, early_batch, late_batch
    ) == upsert_batches("at once", source)


def test_reverting_to_earlier_values_creates_new_version(spark, tmp_path):
    days = [datetime(2021, 1, day) for day in range(1, 6)]
    reports = make_records(
        "numero_boletim cod_tempo received_at",
        *zip("AAAAA", [1, 1, None, None, 1], days),
    )
    versions_df = history.report_versions(
        FeedWarehouse.open(spark, write_data(tmp_path, reports))
    )
    assert collect_sorted_rows(
        versions_df, "version", "cod_tempo", "valid_from", "valid_to"
    ) == [
        (1, 1, days[0], days[2]),
        (2, None, days[2], days[4]),
        (3, 1, days[4], None),
    ]
    assert collect_sorted_rows(
        history.reports_as_of(versions_df, days[2]), "cod_tempo"
    ) == [(None,)]


def test_child_rows_stay_pending_until_parent_arrives(spark, tmp_path):
    first_arrival = datetime(2020, 12, 31)
    second_arrival = datetime(2021, 1, 1)
    reports = make_records("numero_boletim received_at", ("LATE", second_arrival))
    people = make_records(
        "numero_boletim num_envolvido idade received_at",
        ("LATE", 1, 50, first_arrival),
        ("LATE", 1, 20, second_arrival),
        ("NEVER", 1, 30, first_arrival),
    )
    source = FeedWarehouse.open(
        spark, write_data(tmp_path / "data", reports, people=people)
    )
    parking.load_year(TableStore(spark, str(tmp_path)), source, 2020)
    store = TableStore(spark, str(tmp_path))
    pending_table = parking.pending_table_name(model.PEOPLE)
    assert collect_sorted_rows(store.read(pending_table), "numero_boletim") == [
        ("LATE",),
        ("NEVER",),
    ]

    parking.load_all_years(store, source)
    assert store.notes["years"] == [2020, 2021]
    assert collect_sorted_rows(store.read(pending_table), "numero_boletim") == [
        ("NEVER",)
    ]
    assert collect_sorted_rows(
        store.read(model.PEOPLE.name), "numero_boletim", "idade"
    ) == [("LATE", 50)]


@pytest.mark.parametrize("loaded_before", [[], [2019], [2019, 2020, 2021]])
def test_routing_of_duplicate_and_null_key_child_rows_is_independent_of_resume_point(
    spark, tmp_path, loaded_before
):
    ts_2019, ts_2020, ts_2021, ts_2022 = (
        datetime(year, 6, 1) for year in range(2019, 2023)
    )
    reports = make_records(
        "numero_boletim received_at",
        ("A", ts_2019),
        ("A", ts_2021),
        ("B", ts_2021),
        (None, ts_2019),
    )
    people = make_records(
        "numero_boletim num_envolvido idade received_at",
        *[
            ("A", 1, None, ts_2019),
            ("A", 1, 40, ts_2019),
            ("A", 1, 40, ts_2019),
            ("A", 1, 10, ts_2020),
        ],
        *[("A", 2, None, ts_2020), ("A", 2, 10, ts_2021), ("A", None, 10, ts_2020)],
        *[
            ("B", 1, 50, ts_2019),
            ("B", 1, 10, ts_2020),
            ("B", 1, 5, ts_2021),
            ("B", 2, 60, ts_2021),
        ],
        *[("", 1, 70, ts_2020), (None, 1, 10, ts_2022)],
    )
    source = FeedWarehouse.open(
        spark, write_data(tmp_path / "data", reports, people=people)
    )
    for year in loaded_before:
        parking.load_year(TableStore(spark, str(tmp_path)), source, year)
    store = TableStore(spark, str(tmp_path))
    parking.load_all_years(store, source)

    route_summary_df = (
        parking.summarize_child_routes(store)
        .filter("table_name = 'envolvidos'")
        .drop("table_name")
    )
    assert collect_sorted_rows(route_summary_df) == [
        (2019, 1, 1, 0, 1),
        (2020, 1, 1, 0, 2),
        (2021, 1, 0, 1, 1),
        (2022, 0, 0, 0, 1),
    ]
    columns = [*model.PEOPLE.key, "idade"]
    expected = [("A", 1, 40), ("A", 2, None), ("B", 1, 50), ("B", 2, 60)]
    assert collect_sorted_rows(store.read(model.PEOPLE.name), *columns) == expected
    assert collect_sorted_rows(
        store.read(parking.pending_table_name(model.PEOPLE)), *columns
    ) == [("", 1, 70)]
    assert store.version == 4


def test_multi_year_load_does_not_rescan_child_rows_from_earlier_years(spark, tmp_path):
    arrivals = [
        (f"R{number}", datetime(2016 + number % 6, 6, 1)) for number in range(120)
    ]
    reports = make_records("numero_boletim received_at", *arrivals)
    people = [
        {**report, "num_envolvido": person}
        for report in reports
        for person in range(50)
    ]
    source = FeedWarehouse.open(
        spark, write_data(tmp_path / "data", reports, people=people)
    )
    store = TableStore(spark, str(tmp_path))
    with measured(spark) as metrics:
        parking.load_all_years(store, source)
    assert store.read(model.PEOPLE.name).count() == len(people)
    assert metrics["rows_read"] < 2.5 * len(people)


def test_refresh_rewrites_only_changed_month_partitions(spark, tmp_path):
    before_cutoff = datetime(2021, 6, 1)
    cutoff = datetime(2021, 7, 1)
    reports = make_records(
        "numero_boletim data_hora_boletim received_at",
        ("STAYS", "1/1/2021 0:00", before_cutoff),
        ("GROWS", "1/2/2021 0:00", before_cutoff),
        ("MOVES", "1/4/2021 0:00", before_cutoff),
        ("MOVES", "1/3/2021 0:00", cutoff),
    )
    people = make_records(
        "numero_boletim num_envolvido cod_severidade received_at",
        ("GROWS", 1, 2, cutoff),
    )
    source = FeedWarehouse.open(
        spark, write_data(tmp_path / "data", reports, people=people)
    )
    store = TableStore(spark, str(tmp_path))
    monthly.refresh_monthly_casualties(store, source, before=cutoff)
    old_folders = set(store.folders(monthly.SUMMARY_TABLE))

    assert collect_sorted_rows(monthly.refresh_monthly_casualties(store, source)) == [
        (date(2021, 1, 1), 1, 0, 0, "unchanged"),
        (date(2021, 2, 1), 1, 1, 1, "changed"),
        (date(2021, 3, 1), 1, 0, 0, "added"),
        (date(2021, 4, 1), 0, 0, 0, "removed"),
    ]
    (unchanged_folder,) = old_folders & set(store.folders(monthly.SUMMARY_TABLE))
    assert unchanged_folder.endswith("2021-01-01")
    assert collect_sorted_rows(
        store.read(monthly.SUMMARY_TABLE)
    ) == collect_sorted_rows(monthly.monthly_casualties(source))
    rerun_df = monthly.refresh_monthly_casualties(
        TableStore(spark, str(tmp_path)), source
    )
    assert collect_sorted_rows(rerun_df, "refresh_action") == [("unchanged",)] * 3


def test_mart_year_filter_uses_partition_pruning(spark, built, tmp_path):
    year_df = mart.publish_mart(built, TableStore(spark, str(tmp_path))).filter(
        "accident_year = 2018"
    )
    assert collect_sorted_rows(
        year_df, "numero_boletim", "nome_logradouro", "deaths"
    ) == [("B3", "BETA", 1)]
    plan = year_df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(accident_year" in plan
